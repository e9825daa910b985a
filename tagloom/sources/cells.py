"""Rows to wide-column cells and back.

A cell is (row_key, family, qualifier, value) text, as a wide-column store
loads it; nulls give no cell. Reading cells back keeps, per row key and
qualifier, the cell with the highest version; absent cells read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType, TimestampType

from tagloom.functions.times import utc_text


def cell_text(df: DataFrame, column: str) -> F.Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, TimestampType):
        return utc_text(c)
    if isinstance(dtype, TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, DecimalType):
        return c.cast("string")
    return c.cast("string")


def to_cells(df: DataFrame, key: str, family: str) -> DataFrame:
    """One text cell per non-null value of every non-key column."""
    cols = [c for c in df.columns if c != key]
    cells = df.select(
        F.col(key).cast("string").alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"), cell_text(df, c).alias("value")) for c in cols]))
        .alias("c"),
    )
    return cells.select("row_key", F.lit(family).alias("family"), "c.qualifier", "c.value") \
        .where(F.col("value").isNotNull() & F.col("row_key").isNotNull())


def sorted_cells(cells: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cells range-partitioned and sorted by row key, then qualifier (byte order of UTF-8 text)."""
    key = [F.col("row_key").cast("binary"), F.col("qualifier").cast("binary")]
    ranged = cells.repartitionByRange(partitions, *key) if partitions else cells.repartitionByRange(*key)
    return ranged.sortWithinPartitions(*key)


def write_cells(cells: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write cells as sorted files, ready for a bulk load that needs key order."""
    sorted_cells(cells, partitions).write.mode("overwrite").parquet(path)


def from_cells(cells: DataFrame, family: str, fields: list[str], version: str = "version") -> DataFrame:
    """Rows back from versioned cells: the newest version of each field, null when absent; a key with none of the fields is a row of nulls."""
    def newest(field: str) -> F.Column:
        own = (F.col("family") == family) & (F.col("qualifier") == field)
        return F.max_by(F.when(own, F.col("value")), F.when(own, F.col(version))).alias(field)

    return cells.groupBy("row_key").agg(*[newest(f) for f in fields])
