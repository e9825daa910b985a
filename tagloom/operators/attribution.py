"""Orders credited to the site visit that came before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.times import ts_to_date
from tagloom.operators.clickstream import sessionize


def referring_host(url: Column) -> Column:
    """The lower-case host in a referrer, 'direct' if there is none."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?//([^/?#:]*)", 1))
    return F.when(host != "", host).otherwise("direct")


def visit_starts(hits: DataFrame) -> DataFrame:
    """(member_id, visit_start, source) of every visit in ``hits`` (id, member_id, ts, ref_url)."""
    first = sessionize(hits, ["member_id"], "ts", "id").where("step = 1")
    return first.select("member_id", F.col("ts").alias("visit_start"), referring_host(F.col("ref_url")).alias("source"))


def attribute_orders(orders: DataFrame, visits: DataFrame, days: int = 7) -> DataFrame:
    """Every order (order_id, member_id, ts) with its member's latest visit at most ``days`` days before it.

    An as-of join by member and day: a visit of the order's own day comes from a window over that day, an earlier one from
    a window over one row a day. A member with very many orders and visits is therefore spread over as many tasks as
    there are days.
    """
    visit = F.struct("visit_start", "source")
    events = orders.select("member_id", "ts", "order_id", F.lit(None).cast("struct<visit_start:timestamp,source:string>").alias("visit")) \
        .unionByName(visits.select("member_id", F.col("visit_start").alias("ts"), F.lit(None).cast("bigint").alias("order_id"), visit.alias("visit"))) \
        .withColumn("day", F.unix_date(ts_to_date("ts")))
    same_day = Window.partitionBy("member_id", "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_days = Window.partitionBy("member_id").orderBy("day").rangeBetween(-days, -1)
    daily = events.groupBy("member_id", "day").agg(F.max("visit").alias("visit")).select("member_id", "day", F.max("visit").over(earlier_days).alias("before"))
    found = events.withColumn("last", F.max("visit").over(same_day)).where("order_id is not null").join(daily, ["member_id", "day"])
    latest = F.coalesce("last", "before")
    recent = F.unix_micros("ts") - F.unix_micros(latest["visit_start"]) <= days * 86_400_000_000
    return found.select("order_id", "member_id", F.when(recent, latest).alias("visit")).select(
        "order_id", "member_id", F.col("visit.visit_start").alias("visit_start"), F.col("visit.source").alias("source"))
