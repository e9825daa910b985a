"""Refund history from a stream of change rows, micro-batch by dt.

Each micro-batch is split by dt in ascending order. Rows up to the snapshot
day build the initial history; every later dt is applied as a batch. A dt
split over two micro-batches is still right: a newer row of a day already
applied replaces that day's version, and a replayed row changes nothing.
Only the creation-day partitions a batch touches are rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import history as H
from tagloom.sources import fs
from tagloom.sources.sinks import read_by_day

CHANGE_SCHEMA = ("id bigint, order_id bigint, goods_id bigint, back_money decimal(10,2), refund_status int, "
                 "create_time timestamp, modified_time timestamp, dt string")


def _rewrite(spark: SparkSession, path: str, touched: list[str], merged_of) -> None:
    stored = read_by_day(spark, path, "part_day").where(F.col("part_day").isin(touched)) \
        if fs.exists(spark, path) else None
    merged = merged_of(stored)
    staging = f"{path}_staging/{uuid.uuid4().hex[:12]}"
    merged.select(*H.HISTORY_COLUMNS).write.mode("overwrite").partitionBy("part_day").parquet(staging)
    read_by_day(spark, staging, "part_day").select(*H.HISTORY_COLUMNS).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("part_day").parquet(path)


def apply_changes(spark: SparkSession, path: str, rows: DataFrame, snapshot_day: str) -> None:
    rows = rows.persist()
    days = sorted(r[0] for r in rows.select("dt").distinct().collect())
    for day in days:
        part = rows.where(F.col("dt") == day)
        touched = sorted(r[0] for r in part.select(H.part_day()).distinct().collect())
        if day <= snapshot_day:
            def merged_of(stored, part=part):
                new = H.history_initial(part, snapshot_day)
                if stored is None:
                    return new
                both = stored.select("id", *H.VALUE_COLUMNS, F.lit(day).alias("dt")) \
                    .unionByName(part.select("id", *H.VALUE_COLUMNS, "dt"))
                return H.history_initial(both, snapshot_day)
        else:
            def merged_of(stored, part=part, day=day):
                if stored is None:
                    stored = spark.createDataFrame([], H.history_initial(part, day).schema)
                return H.apply_batch(stored.select(*H.HISTORY_COLUMNS), part, day)
        _rewrite(spark, path, touched, merged_of)
    rows.unpersist()


def stream_history_merge(spark: SparkSession, source: str, checkpoint: str, path: str,
                         snapshot_day: str = "2019-09-01", max_files: int = 1, once: bool = True) -> DataFrame:
    changes = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)
    query = (
        changes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: apply_changes(spark, path, df, snapshot_day))
    )
    query = query.trigger(availableNow=True).start() if once else query.start()
    query.awaitTermination()
    return read_by_day(spark, path, "part_day").select("id", "dw_start_date", "dw_end_date", "refund_status", "part_day")
