"""How far sessions get through an ordered sequence of steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.times import ts_to_date
from tagloom.session import cut_lineage


def shop_stages(request: str = "request") -> list[Column]:
    """Whether a hit is on a product page, the cart, the checkout."""
    path = F.substring_index(request, "?", 1)
    return [path.startswith("/product/"), path == "/cart", path == "/checkout"]


def funnel(views: DataFrame, stages: list[Column]) -> DataFrame:
    """Per day and stage, the sessions in ``views`` (guid, session_start, step, ...) with a hit on each stage up to it, in that order.

    Stage 0 is every session. A stage is reached at the first hit on it after the one before was reached, so one small
    aggregation for each stage does, however long a session is; other hits are left out at the start.
    """
    session = ["guid", "session_start"]
    day = ts_to_date("session_start").alias("day")
    marked = views.select(*session, "step", *[s.alias(f"on{k}") for k, s in enumerate(stages, 1)])
    sessions = marked.where("step = 1").groupBy(day).agg(F.count("*").alias("sessions"))
    hits = cut_lineage(marked.where(reduce(lambda a, b: a | b, [F.col(f"on{k}") for k in range(1, len(stages) + 1)], F.lit(False))))
    reached, counts = None, [sessions.withColumn("stage", F.lit(0))]
    for k in range(1, len(stages) + 1):
        on = hits.where(f"on{k}").select(*session, "step")
        if reached is not None:
            on = on.join(reached, session).where("step > reached")
        reached = on.groupBy(*session).agg(F.min("step").alias("reached"))
        counts.append(reached.groupBy(day).agg(F.count("*").alias("sessions")).withColumn("stage", F.lit(k)))
    every = F.explode(F.sequence(F.lit(0), F.lit(len(stages)))).alias("stage")
    return sessions.select("day", every).join(reduce(DataFrame.unionByName, counts), ["day", "stage"], "left") \
        .select("day", "stage", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
