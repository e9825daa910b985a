"""Clickstream: raw access lines to hits, page views (sessions) and visits.

Sessionization is skew-safe. Hits are windowed per (visitor, time bucket),
not per visitor, so a visitor holding a large share of all hits is spread
over many tasks. A second, small window over one summary row per bucket
carries session starts, step offsets and the stay of each bucket's last hit
across bucket edges. The result does not depend on the bucket size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.times import parse_utc
from tagloom.session import cut_lineage

# Static pages dropped from hits by default.
DEFAULT_EXCLUDED = ("/static/app.js", "/static/logo.png", "/favicon.ico")
SESSION_GAP_SECONDS = 30 * 60
LAST_STAY_MS = 60_000
DEFAULT_BUCKET_SECONDS = 3600


def _strip_quotes(c: Column) -> Column:
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def split_lines(lines: DataFrame) -> DataFrame:
    """Every line split on single spaces into typed hit fields.

    ``well_formed`` tells whether it has 12 tokens and an integer status (token 9); only then do the other fields mean
    anything. A hit is ``valid`` when its status is below 400 and its time is readable.
    """
    tok = F.split(F.col("line"), " ")
    tk, n = F.col("tok"), F.size("tok")
    time_local = parse_utc(F.concat_ws(" ", F.get(tk, 4), F.get(tk, 5)))
    agent = F.array_join(F.slice(tk, 13, F.greatest(n - 12, F.lit(0))), " ")
    return lines.select("line", "dt", tok.alias("tok"), F.get(tok, 9).try_cast("int").alias("status")).select(
        "line",
        F.get(tk, 0).alias("guid"),
        F.get(tk, 1).alias("remote_addr"),
        F.get(tk, 2).alias("remote_user"),
        time_local.alias("time_local"),
        F.get(tk, 7).alias("request"),
        "status",
        F.get(tk, 10).try_cast("bigint").alias("body_bytes"),
        _strip_quotes(F.get(tk, 11)).alias("referrer"),
        _strip_quotes(agent).alias("agent"),
        ((F.col("status") < 400) & time_local.isNotNull()).alias("valid"),
        "dt",
        ((n >= 12) & F.col("status").isNotNull()).alias("well_formed"),
    )


def parse_access_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hits, malformed): the fields of well-formed lines, and the other lines with their dt."""
    fields = split_lines(lines)
    return fields.where("well_formed").drop("well_formed"), fields.where(~F.col("well_formed")).select("line", "dt")


def distinct_lines(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Each distinct line once (per ``keys``), with its smallest dt."""
    return lines.groupBy(*keys, "line").agg(F.min("dt").alias("dt"))


def clean_hits(lines: DataFrame, excluded=DEFAULT_EXCLUDED) -> DataFrame:
    """Valid, well-formed hits, each distinct line once, without the excluded pages."""
    hits, _ = parse_access_log(distinct_lines(lines))
    return hits.where(F.col("valid") & ~F.col("request").isin(*excluded)).select(
        "line", "guid", "remote_addr", "time_local", "request", "status", "referrer", "agent", "dt")


def sessionize(hits: DataFrame, keys: list[str], time_col: str, tie_col: str,
               gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               last_stay_ms: int = LAST_STAY_MS, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add session_start, step and stay_ms to every hit.

    Per key, hits in (time, tie) order; a hit more than ``gap_seconds`` after
    the previous one starts a session (exactly the gap continues). Steps count
    from 1; stay is the milliseconds to the next hit of the session, and
    ``last_stay_ms`` for a session's last hit. ``keep`` names the columns of the
    hits to return, all by default; others aren't stored on the way.
    """
    keep = tuple(hits.columns) if keep is None else keep
    gap = gap_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    us = F.unix_micros(F.col(time_col))
    df = hits.withColumn("_t", us).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)))

    wb = Window.partitionBy(*keys, "_b").orderBy("_t", tie_col)
    running = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.select("*", F.lag("_t").over(wb).alias("_prev"), F.lead("_t").over(wb).alias("_next"),
                   F.row_number().over(wb).alias("_rn"))
    brk = F.col("_prev").isNotNull() & ((F.col("_t") - F.col("_prev")) > gap)
    df = df.withColumn("_brk", brk)
    df = df.select("*", F.max(F.when(F.col("_brk"), F.col("_rn"))).over(running).alias("_lbrn"),
                   F.max(F.when(F.col("_brk"), F.col("_t"))).over(running).alias("_lbt"))
    # The windowed hits feed both the bucket summaries and the final rows; materialise them once.
    df = cut_lineage(df.select(*dict.fromkeys([*keys, *keep]), "_t", "_b", "_next", "_rn", "_brk", "_lbrn", "_lbt"))

    summary = df.groupBy(*keys, "_b").agg(
        F.min("_t").alias("first_t"), F.max("_t").alias("last_t"), F.count("*").alias("n"),
        F.max(F.col("_brk").cast("int")).alias("has_brk"),
        F.max(F.when(F.col("_brk"), F.col("_t"))).alias("brk_t"),
        F.max(F.when(F.col("_brk"), F.col("_rn"))).alias("brk_rn"),
    )
    ws = Window.partitionBy(*keys).orderBy("_b")
    srun = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("last_t").over(ws)
    summary = summary.select(
        "*",
        (prev_last.isNull() | ((F.col("first_t") - prev_last) > gap)).alias("head_new"),
        F.sum("n").over(srun).alias("cum"),
        F.lead("first_t").over(ws).alias("next_first"),
    )
    has_brk = F.col("has_brk") == 1
    own_start = F.when(has_brk, F.col("brk_t")).when(F.col("head_new"), F.col("first_t"))
    base = F.when(has_brk, F.col("n") - F.col("brk_rn") + 1).when(F.col("head_new"), F.col("n"))
    summary = summary.select(
        "*",
        F.last(own_start, ignorenulls=True).over(srun).alias("open_start"),
        (F.last(base - F.col("cum"), ignorenulls=True).over(srun) + F.col("cum")).alias("open_steps"),
    )
    tail_gap = F.col("next_first") - F.col("last_t")
    summary = summary.select(
        *keys, "_b",
        F.when(F.col("head_new"), F.col("first_t")).otherwise(F.lag("open_start").over(ws)).alias("head_start"),
        F.when(F.col("head_new"), F.lit(0)).otherwise(F.lag("open_steps").over(ws)).alias("head_offset"),
        F.when(F.col("next_first").isNotNull() & (tail_gap <= gap), F.floor(tail_gap / 1000))
        .otherwise(F.lit(last_stay_ms)).alias("tail_stay"),
    )

    joined = df.join(summary, [*keys, "_b"])
    gap_next = F.col("_next") - F.col("_t")
    local_stay = F.when(gap_next <= gap, F.floor(gap_next / 1000)).otherwise(F.lit(last_stay_ms))
    out = joined.select(
        *keep,
        F.timestamp_micros(F.coalesce(F.col("_lbt"), F.col("head_start"))).alias("session_start"),
        F.when(F.col("_lbrn").isNull(), F.col("head_offset") + F.col("_rn"))
        .otherwise(F.col("_rn") - F.col("_lbrn") + 1).cast("int").alias("step"),
        F.when(F.col("_next").isNotNull(), local_stay).otherwise(F.col("tail_stay")).cast("bigint").alias("stay_ms"),
    )
    return out


PAGE_VIEW_COLUMNS = ("guid", "session_start", "step", "time_local", "request", "remote_addr", "referrer", "stay_ms")
#: What page views take over from hits.
HIT_COLUMNS = ("guid", "time_local", "request", "remote_addr", "referrer")


def page_views(hits: DataFrame, keys: tuple[str, ...] = (), bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sessions of clean hits per visitor (and ``keys``), ties by line text."""
    pv = sessionize(hits, [*keys, "guid"], "time_local", "line", bucket_seconds=bucket_seconds, keep=(*keys, *HIT_COLUMNS))
    return pv.select(*keys, *PAGE_VIEW_COLUMNS)


def summarize_visits(pv: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: first IP and referrer, entry and exit, page count."""
    return (
        pv.groupBy(*keys, "guid", "session_start")
        .agg(
            F.min_by(F.struct("remote_addr", "referrer", "time_local", "request"), "step").alias("f"),
            F.max_by(F.struct("time_local", "request"), "step").alias("l"),
            F.count("*").alias("page_visits"),
        )
        .select(
            *keys, "guid", "session_start", F.col("f.remote_addr").alias("remote_addr"),
            F.col("f.referrer").alias("referrer"), F.col("f.time_local").alias("in_time"),
            F.col("f.request").alias("in_page"), F.col("l.time_local").alias("out_time"),
            F.col("l.request").alias("out_page"), "page_visits",
        )
    )
