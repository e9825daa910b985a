"""Quality rules for documents, and verdicts on the hosts they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.common import SPACES, documents, fold_shifted, let, written

SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOLS_PERCENT = 10
MAX_DUP_LINES_PERCENT = 50
#: Mean length of the words of a text that is written in sentences.
WORD_CHARS = (3, 10)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in an 8-word run found twice or more in ``words``."""
    def hashes(w: Column) -> Column:
        # runs of 8 from two runs of 4, those from two of 2
        twos = let(F.transform(w, lambda x: F.xxhash64(x)), lambda r: fold_shifted(r, (0, 1)))
        fours = let(twos, lambda r: fold_shifted(r, (0, 2)))
        return F.slice(let(fours, lambda r: fold_shifted(r, (0, 4))), F.lit(1), F.size(w) - WINDOW + 1)

    def starts(h: Column) -> Column:
        # sorted by hash, a run found twice has an equal neighbour
        at = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(at, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])), lambda x: x["i"])))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    # most texts repeat nothing; a count of distinct runs spares them the sort
    counted = let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(starts(h), covered)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(counted).cast("bigint")


def rule_counts(docs: DataFrame) -> DataFrame:
    """What the rules count in each document, and whether the document fails them.

    ``base_failed`` goes by the number of words and by repeated words; ``failed`` also by symbols, the words' mean
    length and repeated lines.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.col("source").alias("host"), text.alias("text"),
                       F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.ltrim(x, F.lit(SPACES)) != "")
    counts = rows.select(
        "doc_id", "host", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))
    counts = counts.withColumn("n_dup_lines", (F.col("lines.n") - F.col("lines.distinct")).cast("bigint"))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    more = (100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("n_words")) \
        | ~F.col("word_chars").between(WORD_CHARS[0] * F.col("n_words"), WORD_CHARS[1] * F.col("n_words")) \
        | (100 * F.col("n_dup_lines") > MAX_DUP_LINES_PERCENT * F.col("lines.n"))
    return counts.withColumn("base_failed", base).withColumn("failed", base | more).drop("lines")


def host_rates(counts: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk towards the corpus by a beta prior.

    The prior's mean and strength come from all hosts by the method of moments: the more the hosts' own rates differ
    beyond what their document counts explain, the weaker the prior. A host with few documents therefore stays near
    the corpus rate, whatever happened to them.
    """
    hosts = counts.groupBy("host").agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("bigint")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    moments = hosts.agg(
        F.sum("documents").alias("n"), (F.sum("failures") / F.sum("documents")).alias("mean"), F.count("*").alias("hosts"),
        F.sum(rate * rate * F.col("documents")).alias("squares"), F.sum(F.col("documents") * F.col("documents")).alias("sizes"))
    spread = (F.col("squares") - F.col("n") * F.col("mean") * F.col("mean"))
    noise = F.col("mean") * (1 - F.col("mean"))
    between = (spread - (F.col("hosts") - 1) * noise) / (F.col("n") - F.col("sizes") / F.col("n"))
    # a single host or no spread beyond chance: the prior weighs as much as the whole corpus
    strength = F.when((F.col("hosts") > 1) & (between > 0), F.greatest(F.lit(1.0), noise / between - 1)).otherwise(F.col("n"))
    prior = moments.select("mean", F.least(strength, F.col("n")).alias("strength"))
    return hosts.join(F.broadcast(prior)).select(
        "host", "documents", "failures",
        ((F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))).alias("host_rate"))


def judge_documents(docs: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """The rules' counts of every document, with the verdict on its host joined back.

    A document is kept if it passes all rules itself and its host's shrunk failure rate is at most ``max_host_rate``.
    The host is the column ``source``; rows without one count as one host. A null or empty text has no words and
    fails. Rows that repeat a doc_id are judged one by one.
    """
    counts = written(rule_counts(docs), "rule-counts")
    rates = host_rates(counts).withColumnRenamed("host", "rated")
    return counts.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"), "host", "host_rate")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return judge_documents(documents(spark, root))
