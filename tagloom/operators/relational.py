"""Everyday table operations: filters, splits, routes, recodes, unions, sequences, profiles of columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType, TimestampNTZType

from tagloom.functions.times import utc_text
from tagloom.session import cut_lineage

COMPARATORS = {
    "eq": operator.eq, "ne": operator.ne, "gt": operator.gt,
    "ge": operator.ge, "lt": operator.lt, "le": operator.le,
}


def filter_compare(df: DataFrame, conditions: list[tuple[str, str, object]], mode: str = "and") -> DataFrame:
    """Keep rows meeting typed comparisons (column, op, value) joined by AND or OR.

    A comparison with null is null, which a filter treats as not true, so
    SQL null rules hold and the comparisons can be pushed to the scan.
    """
    preds = [COMPARATORS[op](F.col(c), F.lit(v)) for c, op, v in conditions]
    joined = reduce(operator.and_ if mode.lower() == "and" else operator.or_, preds)
    return df.where(joined)


def filter_presence(df: DataFrame, column: str, present: bool) -> DataFrame:
    return df.where(F.col(column).isNotNull() if present else F.col(column).isNull())


def filter_text(df: DataFrame, column: str, text: str, mode: str = "contains") -> DataFrame:
    """Substring match ignoring case, or a regular expression found anywhere; null never matches."""
    c = F.col(column)
    if mode == "regex":
        return df.where(c.rlike(text))
    return df.where(F.lower(c).contains(text.lower()))


def count_matching(df: DataFrame, column: str, text: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).contains(text)).alias("matching"), F.count("*").alias("rows"))


def lookup_keys(df: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is among ``keys`` (each row once however often its key repeats)."""
    return df.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(), key, "left_semi")


def scan_range(df: DataFrame, column: str, start, stop) -> DataFrame:
    c = F.col(column)
    return df.where((c >= F.lit(start)) & (c < F.lit(stop)))


def split_rows(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(true rows, false rows); a null predicate goes to false."""
    p = F.coalesce(predicate, F.lit(False))
    return df.where(p), df.where(~p)


def route_rows(df: DataFrame, value: Column, cases: list[str], default: str = "other") -> DataFrame:
    route = reduce(lambda e, c: e.when(value == F.lit(c), F.lit(c)), cases[1:],
                   F.when(value == F.lit(cases[0]), F.lit(cases[0]))).otherwise(F.lit(default))
    return df.withColumn("route", route)


def map_values(df: DataFrame, column: str, mapping: dict, default, out: str) -> DataFrame:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out, F.coalesce(F.try_element_at(m, F.col(column)), F.lit(default)))


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames).distinct()


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def add_sequence(df: DataFrame, order: list[str], start: int = 1, step: int = 1, keep=("id",)) -> DataFrame:
    """Gap-free sequence numbers in a total order, without a single-task window.

    The rows are range-sorted into many partitions; each row gets a
    per-partition ordinal from ``monotonically_increasing_id`` (partition
    index in the high bits). The sorted result is checkpointed, so both uses
    below see the same partitions; then per-partition counts (one row per
    partition) give each partition's offset.
    """
    sorted_rows = df.select(*keep, *[c for c in order if c not in keep]).orderBy(*order) \
        .withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = cut_lineage(sorted_rows)
    part = F.shiftright("_mid", 33)
    counts = sorted_rows.groupBy(part.alias("_p")).agg(F.count("*").alias("_n"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    within = F.col("_mid") - F.shiftleft(F.col("_p"), 33)
    return (
        sorted_rows.withColumn("_p", part).join(F.broadcast(offsets), "_p")
        .select(*keep, (F.lit(start) + F.lit(step) * (F.col("_off") + within)).cast("bigint").alias("seq"))
    )


def value_text(df: DataFrame, column: str) -> Column:
    """A column's values as text: dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss UTC."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return utc_text(F.col(column)) if isinstance(dtype, TimestampType) else F.date_format(column, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, DateType):
        return F.date_format(column, "yyyy-MM-dd")
    return F.col(column).cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: non-null values, distinct values, null share and the most frequent value."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), value_text(df, c).alias("value")) for c in df.columns
    ])).alias("cell")).select("cell.column", "cell.value")
    rows = df.count()
    counts = cells.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n"))
    per = counts.groupBy("column").agg(
        F.sum("n").alias("non_null"), F.count("*").alias("distinct"),
        F.min_by("value", F.struct(F.negative("n"), F.col("value"))).alias("top_value"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    share = (F.lit(1.0) - F.col("non_null") / F.lit(rows)) if rows else F.lit(0.0)
    return names.join(per, "column", "left").select(
        "column", F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        F.when(F.col("non_null").isNull(), F.lit(1.0 if rows else 0.0)).otherwise(share).alias("null_share"),
        "top_value")


def missing(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, StringType):
        t = F.lower(F.trim(c))
        return c.isNull() | t.isin("", "na", "nan", "null")
    if dtype.typeName() in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_missing(df: DataFrame, key: str, max_null_share: float = 0.5) -> DataFrame:
    """Drop columns mostly missing; fill integers with the rounded mean and text with 'unknown'."""
    cols = [c for c in df.columns if c != key]
    stats = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(missing(df, c)).alias(f"m_{c}") for c in cols],
        *[F.avg(F.when(~missing(df, c), F.col(c))).alias(f"a_{c}") for c in cols
          if not isinstance(df.schema[c].dataType, StringType)],
    ).first()
    rows = stats["_rows"] or 0
    out = [F.col(key)]
    for c in cols:
        share = (stats[f"m_{c}"] / rows) if rows else 0.0
        if share > max_null_share:
            continue
        dtype = df.schema[c].dataType
        if isinstance(dtype, StringType):
            fill = F.lit("unknown")
        else:
            mean = stats[f"a_{c}"]
            fill = F.lit(None) if mean is None else F.round(F.lit(mean), 0)
        out.append(F.when(missing(df, c), fill.cast(dtype)).otherwise(F.col(c)).alias(c))
    return df.select(*out)


def reshape_columns(df: DataFrame, rename: dict[str, str], casts: dict[str, str] | None = None,
                    keep_only: bool = True) -> DataFrame:
    """Rename, cast (bad values become null) and drop the columns not listed."""
    casts = casts or {}
    cols = [F.col(src).try_cast(casts[dst]).alias(dst) if dst in casts else F.col(src).alias(dst)
            for src, dst in rename.items()]
    return df.select(*cols) if keep_only else df.select("*", *cols)


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their rank (a per-group limit, pushed before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def constant_rows(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A small inline table."""
    return spark.createDataFrame(rows, schema)


def repeat_row(spark, values: dict, n: int) -> DataFrame:
    """``n`` copies of one row, generated on the executors."""
    return spark.range(n).select(*[F.lit(v).alias(k) for k, v in values.items()])


def spread_left_join(rows: DataFrame, lookup: DataFrame, key: str, row_id: str, spread: int = 16) -> DataFrame:
    """Left join with a narrow ``lookup`` of unique keys, where a few keys (or null) hold a large share of ``rows``.

    The rows of each key are dealt over ``spread`` tasks by a hash of ``row_id``; every one of them gets a copy of the lookup row.
    The copies are always shuffled: Spark estimates their size without the factor ``spread`` and could broadcast far too many.
    """
    part = F.pmod(F.xxhash64(row_id), F.lit(spread)).cast("int")
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return rows.withColumn("_part", part).join(copies.hint("merge"), [key, "_part"], "left").drop("_part")
