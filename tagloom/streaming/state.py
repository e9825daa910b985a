"""Partitions of a stream's state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """A stream started for the first time within this block keeps its state in so many partitions.

    Every micro-batch opens and stores each of them, whether it has rows or not. The default is therefore two for each core of the session,
    or ``spark.sql.shuffle.partitions`` if that is less. A stream that goes on from its checkpoint keeps the number it began with.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(partitions or min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)
