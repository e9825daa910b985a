"""Steps shared by the corpus operators: table access, written stages and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.session import work_dir
from tagloom.sources.tables import read_table

#: White space of the word pattern: space and the control characters tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


#: Bytes of the texts that a Python worker gets at once, about.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """From now on, this session hands rows to Python workers by size, not ten thousand texts at a time however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def documents(spark: SparkSession, root: str) -> DataFrame:
    bound_batches(spark)
    return read_table(spark, root, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Later uses read the files, so nothing is computed twice and a lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_hash(text: str = "text") -> Column:
    """With doc_id, what tells one row from another where a doc_id repeats; rows equal in both are copies."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_marked(docs: DataFrame, marked: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` that are (``left_semi``) or aren't (``left_anti``) in ``marked`` (doc_id, text_hash), all columns as they were."""
    d, m = docs.alias("d"), marked.select("doc_id", "text_hash").alias("m")
    return d.join(m, F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (text_hash("d.text") == F.col("m.text_hash")), how)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once a row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fold_shifted(values: Column, shifts: tuple[int, ...]) -> Column:
    """At each position, one hash of the values at that position plus each of ``shifts``, the first of which is 0.

    The last ``max(shifts)`` positions lack some of their values; the caller cuts them off.
    """
    folded = values
    for k in shifts[1:]:
        folded = F.zip_with(folded, F.slice(values, F.lit(k + 1), F.size(values)), lambda a, b: F.xxhash64(a, b))
    return folded


def id_checksum(doc_id: str = "doc_id") -> Column:
    """crc32 of doc_id as text, by which documents are held out from learning; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")))


def sample_evenly(rows: DataFrame, column: str, per_value: int) -> DataFrame:
    """About ``per_value`` rows of each value of ``column``, chosen by a hash of doc_id; all rows of rarer values."""
    counts = {r[column]: r["count"] for r in rows.groupBy(column).count().collect()}
    share = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col(column) == F.lit(value), F.lit(min(SHARES, -(-SHARES * per_value // n)))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(SHARES)) < share)


SHARES = 1 << 48
