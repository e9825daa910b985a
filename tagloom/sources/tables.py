"""Access to the shop's stored tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = (
    "members", "shop_orders", "order_goods", "products", "areas", "page_logs",
    "access_lines", "refund_changes", "tag_catalog", "tag_terms", "holidays",
    "profile_tags",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Broadcast hint only when the table is proven small; else leave the join to a shuffle.

    The row count is exact (it stops counting past ``max_rows``); the size is
    the optimizer's estimate of the projected columns.
    """
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        return df
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(df) if size <= max_bytes else df


def read_partition(spark: SparkSession, path: str, column: str | None = None, value: str | None = None) -> DataFrame:
    """Read a partitioned warehouse table, or only one partition of it (pruned at listing time)."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(path)
    return df if column is None else df.where(F.col(column) == F.lit(value))
