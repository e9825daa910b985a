"""URL filters: host and path rules, and character language models for the URLs that no rule covers."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.common import let, written
from tagloom.sources.tables import broadcast_if_small, read_table

ALLOW, BLOCK = "allow", "block"
ORDER = 5  # characters of the longest n-gram
SMOOTHING = 2.0  # what the shorter context's estimate counts for, in characters seen
CHARACTERS = 256  # with no context at all, a character has this share's probability
STEPS = 100  # the threshold is found to this part of a unit of the mean log-likelihood difference
MAX_BROADCAST_GRAMS = 2_000_000
START, END = "\x02", "\x03"


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


CORPUS_RULES = (Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "example.com", "/de/"), Rule(ALLOW, "org", "/fr/"))


def url_host(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#', with A-Z in lower case; empty without '://'."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end to the next '?' or '#'; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits the columns ``host`` and ``path``; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def grams(text: Column) -> Column:
    """Each character of ``text``, and its end, with the ORDER - 1 characters before it."""
    around = F.concat(F.array(*[F.lit(START)] * (ORDER - 1)), F.filter(F.split(text, ""), lambda c: c != ""), F.array(F.lit(END)))
    return let(around, lambda c: F.transform(F.sequence(F.lit(0), F.size(c) - ORDER), lambda i: F.concat(*[F.get(c, i + k) for k in range(ORDER)])))


def gram_weights(counts: DataFrame) -> DataFrame:
    """Per n-gram, the log of how much likelier its last character is in accepted URLs than in rejected ones.

    ``counts`` (gram, accepted, rejected) has every n-gram that is to be weighed, unseen ones with zeros. A character's
    probability after a context mixes its share there with its probability after the context without its first
    character; the rarer a context, the more the shorter one decides.
    """
    known = None
    for n in range(1, ORDER + 1):
        level = counts.groupBy(F.substring("gram", -n, n).alias("gram")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        context = Window.partitionBy(F.substring("gram", 1, n - 1))
        seen = level.select("gram", F.substring("gram", 2, n - 1).alias("shorter"), "accepted", "rejected",
                            F.sum("accepted").over(context).alias("all_accepted"), F.sum("rejected").over(context).alias("all_rejected"))
        if known is None:
            seen = seen.withColumns({"p": F.lit(1 / CHARACTERS), "q": F.lit(1 / CHARACTERS)})
        else:
            seen = seen.join(known.withColumnRenamed("gram", "shorter"), "shorter")
        known = seen.select("gram", ((F.col("accepted") + SMOOTHING * F.col("p")) / (F.col("all_accepted") + SMOOTHING)).alias("p"),
                            ((F.col("rejected") + SMOOTHING * F.col("q")) / (F.col("all_rejected") + SMOOTHING)).alias("q"))
    return known.select("gram", F.ln(F.col("p") / F.col("q")).alias("weight"))


def calibrated_threshold(scored: DataFrame) -> float | None:
    """The score that best separates held-out accepted URLs from rejected ones; None without either.

    The share of accepted URLs above it plus that of rejected ones below it is greatest; it lies halfway to the next lower score.
    """
    steps = scored.groupBy(F.floor(F.col("score") * STEPS).alias("step")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    gain = F.coalesce(F.sum("rejected").over(below), F.lit(0)) / F.sum("rejected").over(whole) \
        - F.coalesce(F.sum("accepted").over(below), F.lit(0)) / F.sum("accepted").over(whole)
    both = steps.withColumns({"a": F.sum("accepted").over(whole), "r": F.sum("rejected").over(whole)}).where("a > 0 and r > 0")
    middle = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, F.col("step"))) / 2
    best = both.select(middle.alias("middle"), gain.alias("gain")).orderBy(F.desc("gain"), F.abs("middle"), "middle").first()
    return None if best is None else best["middle"] / STEPS


def score_urls(urls: DataFrame) -> tuple[DataFrame, float]:
    """Scores of distinct URLs (url, accepted: true, false or null), and the threshold from which on one is accepted.

    The score is the mean over a URL's characters of the log-likelihood difference between a model of accepted and one
    of rejected URLs. Four fifths of the URLs with a verdict, chosen by a hash, are learnt from; the rest set the threshold.
    """
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    learnt = lambda accepted: F.count_if(F.col("accepted").eqNullSafe(accepted) & ~F.col("held_out"))
    found = urls.select("url", "accepted", held_out.alias("held_out"), F.explode(grams(F.col("url"))).alias("gram"))
    counts = found.groupBy("gram").agg(learnt(True).alias("accepted"), learnt(False).alias("rejected"))
    weights = written(gram_weights(written(counts, "url-grams")), "url-gram-weights")
    scores = found.join(broadcast_if_small(weights, MAX_BROADCAST_GRAMS), "gram").groupBy("url", "accepted", "held_out").agg(F.avg("weight").alias("score"))
    scores = written(scores, "url-scores")
    threshold = calibrated_threshold(scores.where("held_out and accepted is not null"))
    return scores.select("url", "score"), float("-inf") if threshold is None else threshold


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = CORPUS_RULES) -> DataFrame:
    """Every row of ``pages`` (page_id, url) with its host, path, rule and verdict, and its score.

    The longest rule that fits decides. The URLs that rules decide are the examples from which the language models
    learn to judge the others, by host and path alone. If rules accept or reject no URL at all, the others are allowed.
    A null url, or one without '://', has an empty host and path; it is judged like any other text. Rows that
    repeat a page or a URL each get the same verdict; an empty table gives no rows.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.select("*", matching_rule(rules, lambda r: r.text).alias("rule"), matching_rule(rules, lambda r: r.verdict).alias("ruled"),
                       F.concat("host", "path").alias("url"))
    urls = written(rows.select("url", (F.col("ruled") == ALLOW).alias("accepted")).distinct(), "urls")
    scores, threshold = score_urls(urls)
    judged = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    return rows.join(scores, "url", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "score")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URLs of the table ``pages``."""
    return judge_urls(read_table(spark, root, "pages"))
