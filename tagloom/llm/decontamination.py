"""Search for benchmark passages in documents by spaced-seed hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.common import documents, fold_shifted, let, text_hash, written
from tagloom.sources.tables import broadcast_if_small, read_table

#: Each seed compares six words: those at the positions given by three pairs. A word exchanged elsewhere hides nothing.
#: For every n, one of them leaves a remainder modulo n free, so a passage with each n-th word exchanged is found.
#: The keys are the distance of a pair's two words, the values where the pairs of each seed start.
PAIRS_AT = {1: ((0, 3, 7), (0, 4, 7), (0, 2, 5), (0, 3, 6)), 2: ((0, 4, 8),)}
SPAN = 9
MIN_ITEM_WORDS = 5
#: Words by which line-ups of one passage may differ, where some were left out or put in.
MOVED = 8


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits, so that case and punctuation don't count."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def with_seeds(df: DataFrame, words: str, short: list[int]) -> DataFrame:
    """One row for each seed of ``df``'s rows, with its ``position``; runs of ``short`` words are seeds as well."""
    def cut(seeds: Column, span: int) -> Column:
        return F.slice(seeds, F.lit(1), F.greatest(F.size(words) - span + 1, F.lit(0)))

    def spaced(apart: int) -> Column:
        return let(fold_shifted(F.col(words), (0, apart)), lambda p: F.array(
            *[cut(fold_shifted(p, at), at[-1] + apart + 1) for at in PAIRS_AT[apart]]))

    kinds = F.concat(*[spaced(apart) for apart in PAIRS_AT])
    if short:
        kinds = F.concat(kinds, F.array(*[cut(fold_shifted(F.col(words), tuple(range(n))), n) for n in short]))
    rest = [c for c in df.columns if c != words]
    return df.select(*rest, F.explode(kinds).alias("seeds")).select(*rest, F.posexplode("seeds").alias("position", "seed"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, enough_words: int = 20) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    The seeds of both sides are joined; each hit lines the item up with the document, and around the hits the equal
    words are counted. A pair is reported if they are at least ``min_share`` of the item's words, or ``enough_words``.
    Since a seed looks at six words with gaps between them, words may be exchanged, also every second one. Line-ups that differ
    by up to 8 words count together, so words may be left out or put in; those farther apart are other places and don't add up.

    An item of 5 to 8 words is sought as a whole; one with fewer words, or null, never matches. Documents that are
    null or empty match nothing. Rows that repeat a doc_id are told apart by ``text_hash``.
    """
    items = written(benchmark.select("item_id", word_hashes(F.col("text")).alias("item_words"))
                    .where(F.size("item_words") >= MIN_ITEM_WORDS).distinct(), "benchmark-words")
    lengths = items.where(F.size("item_words") < SPAN).select(F.size("item_words").alias("n")).distinct()
    short = sorted(r["n"] for r in lengths.collect())
    item_seeds = with_seeds(items, "item_words", short).withColumnRenamed("position", "item_position")
    item_seeds = broadcast_if_small(item_seeds, 2_000_000, 128 * 1024 * 1024)
    rows = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    hits = with_seeds(rows.select("doc_id", "text_hash", word_hashes(F.col("text")).alias("words")), "words", short) \
        .join(item_seeds, "seed").groupBy("doc_id", "text_hash", "item_id") \
        .agg(F.collect_set(F.col("position") - F.col("item_position")).alias("shifts"))
    hits = written(hits, "seed-hits").alias("h")
    found = rows.alias("w").join(hits, F.col("w.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("w.text_hash") == F.col("h.text_hash"))) \
        .join(items, "item_id").select("w.doc_id", "w.text_hash", "item_id", "item_words", "shifts", word_hashes(F.col("text")).alias("words"))
    def equal_words(shift: Column) -> Column:
        near = F.filter("shifts", lambda d: F.abs(d - shift) <= MOVED)
        return let(near, lambda ds: F.size(F.filter(F.sequence(F.lit(0), F.size("item_words") - 1), lambda j: F.exists(
            ds, lambda d: (d + j >= 0) & (F.get("words", d + j) == F.get("item_words", j))))))

    equal = F.array_max(F.transform("shifts", equal_words))
    return found.select("doc_id", "text_hash", "item_id", F.size("item_words").alias("item_length"), equal.alias("equal_words")) \
        .where(F.col("equal_words") >= F.least(F.lit(enough_words), F.ceil(F.col("item_length") * min_share))).distinct()


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return find_contamination(documents(spark, root), read_table(spark, root, "benchmark"))
