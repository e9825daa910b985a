"""Reproducible shuffle of a corpus into shards by a keyed permutation of global row numbers."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.common import documents

HALF_ROUNDS = 6


def permuted(number: Column, high: int, low: int, seed: int) -> Column:
    """A keyed Feistel permutation of 0 .. high*low-1; the two halves are the quotient and the remainder by ``low``."""
    left, right = F.call_function("div", number, F.lit(low)), number % F.lit(low)
    for k in range(HALF_ROUNDS):
        if k % 2 == 0:
            left = (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), right), F.lit(high))) % F.lit(high)
        else:
            right = (right + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), left), F.lit(low))) % F.lit(low)
    return left * F.lit(low) + right


def shuffled_number(spark: SparkSession, number: Column, rows: int, seed: int) -> Column:
    """``number`` permuted within 0 .. rows-1 by cycle walking.

    The Feistel domain has fewer than sqrt(rows)+1 numbers too many. A row whose number lands there walks on until
    it is back in range; since every walk leads through those few numbers only, walking from each of them tells how
    many steps suffice for all rows.
    """
    high = max(1, math.isqrt(rows - 1) + 1)
    low = -(-rows // high)

    def walked(start: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start,
                           lambda x, _: F.when(x < rows, x).otherwise(permuted(x, high, low, seed)))

    steps, outside = 4, high * low - rows
    # numbers outside may lead to each other only; no row gets there, and no row's walk is longer than there are such numbers
    while steps < outside and not spark.range(rows, high * low).where(walked(F.col("id"), steps) >= rows).isEmpty():
        steps *= 2
    once = permuted(number, high, low, seed)
    return F.when(once < rows, once).otherwise(walked(once, steps))


def assign_shards(docs: DataFrame, shards: int = 24, seed: int = 20190901, buckets: int = 4096) -> DataFrame:
    """Shard and slot of every document, with row counts at most one apart between shards.

    Rows are numbered without a gap by hash bucket and, within it, by doc_id, size and checksum of the text; the
    buckets' counts (``buckets`` numbers) give each bucket's first number. The permuted number's remainder by
    ``shards`` is the shard, its quotient the slot, so any row's place can be computed from its number alone.

    A null text has size 8 and checksum 0. Rows that repeat a doc_id or a whole row get places of their own. An
    empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(buckets)).cast("int"))
    counts = {r["bucket"]: r["count"] for r in rows.groupBy("bucket").count().collect()}
    total = sum(counts.values())
    firsts = accumulate((counts.get(b, 0) for b in range(buckets)), initial=0)
    offsets = docs.sparkSession.createDataFrame(list(zip(range(buckets), firsts)), "bucket int, first bigint")
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id", "size", "text_crc32")) - 1
    numbered = rows.withColumn("within", within).join(F.broadcast(offsets), "bucket") \
        .withColumn("number", F.col("first") + F.col("within"))
    place = shuffled_number(docs.sparkSession, F.col("number"), total, seed) if total else F.col("number")
    return numbered.withColumn("place", place).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), (F.col("place") % shards).cast("int").alias("shard"),
        F.call_function("div", "place", F.lit(shards)).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot in a shuffled corpus of 24 shards."""
    return assign_shards(documents(spark, root))
