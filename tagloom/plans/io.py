"""Jobs that move shop tables in and out of other layouts and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import ts_to_date
from tagloom.operators.weblogs import timed_rows
from tagloom.plans.common import Tables
from tagloom.session import work_dir
from tagloom.sources import cells as CL
from tagloom.sources import keyed as K
from tagloom.sources.sinks import append_days
from tagloom.sources.store import VersionedTable


def to_cells(spark: SparkSession, root: str, family: str = "detail", out: str | None = None) -> DataFrame:
    """Member rows as text cells, written sorted by row key and qualifier for a bulk load."""
    cells = CL.to_cells(Tables(spark, root).members, "id", family)
    out = out or work_dir(spark, "member-cells")
    CL.write_cells(cells, out)
    return cells


def delete_orders(spark: SparkSession, root: str, member: int = 7, store: str | None = None) -> DataFrame:
    """Orders without those of one member, staged and published in one step."""
    orders = Tables(spark, root).shop_orders
    keys = orders.where(F.col("member_id") == member).select("id")
    remaining = K.delete_rows(orders, keys, "id")
    table = VersionedTable(spark, store or work_dir(spark, "orders"))
    return table.write(remaining).select("id", "member_id", "order_amount")


def append_page_logs(spark: SparkSession, root: str, days: list[str] | None = None,
                     target: str | None = None) -> DataFrame:
    """Append each day's readable page-log rows once to a warehouse table partitioned by day."""
    rows = timed_rows(Tables(spark, root).page_logs).select(
        "id", ts_to_date("ts").alias("day"), "global_user_id", "loc_url")
    if days is None:
        days = [r[0].isoformat() for r in rows.select("day").distinct().orderBy("day").collect()]
    target = target or work_dir(spark, "page-log-warehouse")
    append_days(spark, rows, target, "day", days)
    return spark.read.parquet(target).select("id", "day", "global_user_id", "loc_url")
