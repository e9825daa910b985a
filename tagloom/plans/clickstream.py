"""Clickstream jobs over the raw access lines and the site page logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import epoch_seconds_to_ts, ts_to_date
from tagloom.operators import attribution as A
from tagloom.operators import clickstream as C
from tagloom.operators.funnel import funnel, shop_stages
from tagloom.operators.weblogs import member_hits, timed_rows
from tagloom.plans.common import Tables
from tagloom.session import work_dir
from tagloom.sources.sinks import replace_days, write_partitions


def parse_access_log(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed hit fields of every well-formed line; malformed lines are kept aside by dt."""
    hits, malformed = C.parse_access_log(Tables(spark, root).access_lines)
    write_partitions(malformed, quarantine or work_dir(spark, "access-quarantine"), "dt")
    return hits.drop("line")


def days_of(lines: DataFrame) -> list[str]:
    return [r[0] for r in lines.select("dt").distinct().collect()]


def clean_hits(spark: SparkSession, root: str, out: str | None = None,
               excluded=C.DEFAULT_EXCLUDED) -> DataFrame:
    """Valid hits, each distinct line once, written by dt (only the days that lines arrived on are replaced)."""
    out = out or work_dir(spark, "clean-hits")
    lines = Tables(spark, root).access_lines
    hits = C.clean_hits(lines, excluded)
    return replace_days(hits, out, "dt", days_of(lines)).select(*hits.columns)


def sessionize(spark: SparkSession, root: str, out: str | None = None,
               bucket_seconds: int = C.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Page views: sessions cut at gaps over 30 minutes, with steps and stays, written by dt."""
    out = out or work_dir(spark, "page-views")
    lines = Tables(spark, root).access_lines
    hits = C.clean_hits(lines)
    pv = C.sessionize(hits, ["guid"], "time_local", "line", bucket_seconds=bucket_seconds, keep=(*C.HIT_COLUMNS, "dt"))
    return replace_days(pv.select(*C.PAGE_VIEW_COLUMNS, "dt"), out, "dt", days_of(lines)).select(*C.PAGE_VIEW_COLUMNS)


def sessionize_skewed(spark: SparkSession, root: str, bucket_seconds: int = 600) -> DataFrame:
    """Page views with small time buckets, for visitors too large for one task."""
    return sessionize(spark, root, bucket_seconds=bucket_seconds)


def summarize_visits(spark: SparkSession, root: str) -> DataFrame:
    return C.summarize_visits(sessionize(spark, root))


def clickstream_daily_etl(spark: SparkSession, root: str, days: list[str] | None = None,
                          out: str | None = None) -> DataFrame:
    """Lines of each day to hits, page views and visits of that day alone.

    Each output is written partitioned by dt under ``out`` (a new work folder
    when not given); only the processed days' partitions are replaced, so a
    rerun of a day rewrites the same rows. Malformed lines go to a quarantine
    output per day. Returns the visits of the processed days.
    """
    out = out or work_dir(spark, "clickstream")
    lines = Tables(spark, root).access_lines
    if days is not None:
        lines = lines.where(F.col("dt").isin(*days))

    present = days_of(lines)
    processed = sorted({*(days or []), *present})

    def write(df: DataFrame, name: str) -> DataFrame:
        return replace_days(df, f"{out}/{name}", "dt", processed).where(F.col("dt").isin(*processed))

    _, malformed = C.parse_access_log(lines)
    write(malformed, "quarantine")
    parsed, _ = C.parse_access_log(lines.select("dt", "line").distinct())
    hits = parsed.where(F.col("valid") & ~F.col("request").isin(*C.DEFAULT_EXCLUDED)).select(
        "line", "guid", "remote_addr", "time_local", "request", "status", "referrer", "agent", "dt")
    views = write(C.page_views(write(hits, "hits"), ("dt",)), "page_views")
    return write(C.summarize_visits(views, ("dt",)), "visits").select("dt", "guid", "session_start", "in_time", "in_page", "out_time", "out_page",
                                 "page_visits")


def monthly_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Page views per client IP, year and month of the UTC time."""
    rows = timed_rows(Tables(spark, root).page_logs).where(F.col("remote_ip").isNotNull())
    day = ts_to_date("ts")
    return rows.groupBy("remote_ip", F.year(day).alias("year"), F.month(day).alias("month")) \
        .agg(F.count("*").alias("pageviews"))


def approx_daily_visitors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact clean hits and estimated distinct visitors per UTC day."""
    hits = C.clean_hits(Tables(spark, root).access_lines)
    return hits.groupBy(ts_to_date("time_local").alias("day")).agg(
        F.count("*").alias("hits"), F.approx_count_distinct("guid", rsd).alias("visitors"))


def attribute_orders(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each paid order with the site visit before it and the site that visit came from."""
    t = Tables(spark, root)
    visits = A.visit_starts(member_hits(t.page_logs, columns=("ref_url",)))
    orders = t.shop_orders.where("pay_time > 0").select(F.col("id").alias("order_id"), "member_id", epoch_seconds_to_ts("add_time").alias("ts"))
    return A.attribute_orders(orders, visits, days)


def visit_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the visits that get from a product page to the cart and on to checkout."""
    return funnel(C.page_views(C.clean_hits(Tables(spark, root).access_lines)), shop_stages())
