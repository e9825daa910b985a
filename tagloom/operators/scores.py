"""Customer metrics and banded scores: RFM, RFE, price sensitivity, activity.

Each metric is one aggregation per member (partial aggregation keeps a
member holding many rows cheap). Bands are lists of (lower bound, score)
checked from the highest bound down; a value below every bound gets the
default, so no member is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.times import epoch_seconds_to_date, ts_to_date, as_date
from tagloom.operators.clickstream import sessionize
from tagloom.operators.tags import finished_before

# (lower bound, score) pairs; the first satisfied bound wins.
RFM_RECENCY_BANDS = ((16, 1), (10, 2), (7, 3), (4, 4))
RFM_RECENCY_DEFAULT = 5
RFM_FREQUENCY_BANDS = ((200, 5), (150, 4), (100, 3), (50, 2))
RFM_MONETARY_BANDS = ((200000, 5), (100000, 4), (50000, 3), (10000, 2))
RFE_RECENCY_BANDS = RFM_RECENCY_BANDS
RFE_FREQUENCY_BANDS = ((400, 5), (300, 4), (200, 3), (100, 2))
RFE_ENGAGEMENT_BANDS = ((250, 5), (230, 4), (210, 3), (200, 2))
ACTIVITY_RECENCY_BANDS = ((15, 1), (8, 2), (6, 3), (4, 4), (2, 5))
ACTIVITY_RECENCY_DEFAULT = 6
ACTIVITY_VISIT_BANDS = ((10, 6), (8, 5), (6, 4), (4, 3), (2, 2))
ACTIVITY_VIEW_BANDS = ((6, 6), (5, 5), (4, 4), (3, 3), (2, 2))


def band_score(value: Column, bands, default: int = 1) -> Column:
    expr = None
    for bound, score in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("int")


def rfm_metrics(orders: DataFrame, as_of) -> DataFrame:
    """Recency (days since the last finished order), frequency and monetary per member."""
    return (
        orders.where(finished_before(as_of))
        .groupBy("member_id")
        .agg(F.max("finish_time").alias("last"), F.count("id").alias("frequency"),
             F.sum("order_amount").cast("decimal(20,2)").alias("monetary"))
        .select("member_id",
                F.datediff(F.lit(as_date(as_of)), epoch_seconds_to_date("last")).alias("recency"),
                "frequency", "monetary")
    )


def rfm_scores(metrics: DataFrame, recency=RFM_RECENCY_BANDS, frequency=RFM_FREQUENCY_BANDS,
               monetary=RFM_MONETARY_BANDS) -> DataFrame:
    return metrics.select(
        "*",
        band_score(F.col("recency"), recency, RFM_RECENCY_DEFAULT).alias("r_score"),
        band_score(F.col("frequency"), frequency).alias("f_score"),
        band_score(F.col("monetary"), monetary).alias("m_score"),
    )


def rfe_metrics(hits: DataFrame, as_of) -> DataFrame:
    """Days since the last hit, hits and distinct pages per member."""
    return (
        hits.groupBy("member_id")
        .agg(F.max("ts").alias("last"), F.count("*").alias("frequency"),
             F.count_distinct("loc_url").alias("engagement"))
        .select("member_id", F.datediff(F.lit(as_date(as_of)), ts_to_date("last")).alias("recency"),
                "frequency", "engagement")
    )


def rfe_scores(metrics: DataFrame, recency=RFE_RECENCY_BANDS, frequency=RFE_FREQUENCY_BANDS,
               engagement=RFE_ENGAGEMENT_BANDS) -> DataFrame:
    return metrics.select(
        "*",
        band_score(F.col("recency"), recency, RFM_RECENCY_DEFAULT).alias("r_score"),
        band_score(F.col("frequency"), frequency).alias("f_score"),
        band_score(F.col("engagement"), engagement).alias("e_score"),
    )


def price_sensitivity(orders: DataFrame) -> DataFrame:
    """d/n + (D/d)/(G/n) + D/G per member; a term with a zero denominator is 0.

    n orders, d of them discounted, D the total discount and G the total
    paid plus D.
    """
    discount = F.coalesce(F.col("coupon_code_value"), F.lit(0))
    per = orders.groupBy("member_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("coupon_code_value") > 0).alias("discounted"),
        F.sum(discount).cast("decimal(20,2)").alias("total_discount"),
        (F.sum("order_amount") + F.sum(discount)).cast("decimal(20,2)").alias("total_gross"),
    )
    n = F.col("orders").cast("double")
    d = F.col("discounted").cast("double")
    big_d = F.col("total_discount").cast("double")
    g = F.col("total_gross").cast("double")

    def term(x):
        return F.coalesce(x, F.lit(0.0))

    score = term(F.try_divide(d, n)) + term(F.try_divide(F.try_divide(big_d, d), F.try_divide(g, n))) \
        + term(F.try_divide(big_d, g))
    return per.select("member_id", "orders", "discounted", "total_discount", "total_gross",
                      score.alias("score"))


def activity_score(hits: DataFrame, as_of) -> DataFrame:
    """Banded recency, visits (30-minute sessions) and page views, added up."""
    sessions = sessionize(hits.select("id", "member_id", "ts"), ["member_id"], "ts", "id")
    per = sessions.groupBy("member_id").agg(
        F.max("ts").alias("last"), F.count_if(F.col("step") == 1).alias("visits"),
        F.count("*").alias("page_views"))
    recency = F.datediff(F.lit(as_date(as_of)), ts_to_date("last"))
    return per.select("member_id", recency.alias("recency"), "visits", "page_views").select(
        "*",
        (band_score(F.col("recency"), ACTIVITY_RECENCY_BANDS, ACTIVITY_RECENCY_DEFAULT)
         + band_score(F.col("visits"), ACTIVITY_VISIT_BANDS)
         + band_score(F.col("page_views"), ACTIVITY_VIEW_BANDS)).cast("int").alias("score"),
    )


def monthly_scores(orders: DataFrame, months: list[str]) -> DataFrame:
    """(member_id, month, score): r, f and m score added up, as of each of ``months`` by which a member has a finished order.

    One pass over the orders counts each in the first of the months after it; per member, running totals over at most as
    many rows as there are months give the metrics of all of them.
    """
    starts = [as_date(m) for m in sorted(months)]
    finished = orders.where(finished_before(starts[-1]))
    first = F.lit(len(starts) - 1)
    for k in range(len(starts) - 2, -1, -1):
        first = F.when(finished_before(starts[k]), k).otherwise(first)
    per_month = finished.groupBy("member_id", first.alias("k")).agg(
        F.max("finish_time").alias("last"), F.count("id").alias("frequency"), F.sum("order_amount").alias("monetary"))
    later = per_month.select("member_id", "last", "frequency", "monetary", F.explode(F.sequence("k", F.lit(len(starts) - 1))).alias("k"))
    totals = later.groupBy("member_id", "k").agg(F.max("last").alias("last"), F.sum("frequency").alias("frequency"), F.sum("monetary").alias("monetary"))
    month = F.element_at(F.array(*[F.lit(s) for s in starts]), F.col("k") + 1)
    metrics = totals.select("member_id", month.alias("month"), F.datediff(month, epoch_seconds_to_date("last")).alias("recency"), "frequency", "monetary")
    return rfm_scores(metrics).select("member_id", "month", (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("score"))


def score_moves(scores: DataFrame) -> DataFrame:
    """Members by their score at one month start and the next (month, from_score, to_score, members); 0 is a member without an order yet."""
    before = F.lag("score", 1, 0).over(Window.partitionBy("member_id").orderBy("month"))
    return scores.select("month", before.alias("from_score"), F.col("score").alias("to_score")) \
        .groupBy("month", "from_score", "to_score").agg(F.count("*").alias("members"))
