"""Conversation turns in order, and hashes that tell one text from another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.common import written


def turn_hashes(*more: Column) -> list[Column]:
    """Two 64-bit hashes of role and text (and ``more``): together they differ wherever those do."""
    return [F.xxhash64(F.lit(k), "role", "text", *more).alias(f"h{k}") for k in (1, 2)]


def _count_along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, last, count = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_numpy()
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        lengths = np.diff(np.append(starts, len(ids)))
        position = np.arange(len(ids)) - np.repeat(starts, lengths)
        if ids[0] == last:
            position[: lengths[0]] += count
        last, count = ids[-1], position[-1] + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(position), pa.array(np.full(len(ids), part, np.int32))],
                                         [*batch.schema.names, "position", "part"])


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, position): the turns of each conversation numbered from 0.

    They are ordered by turn, nulls first; of equal turns by role and text. A null role or text counts as empty, and rows
    without a conv_id belong to no conversation. Tasks number ranges of rows, so that a conversation of any length is
    spread over many; the few that cross from one range to the next are numbered on from where the last one ended.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text")]  # sampled by Spark, so no whole texts
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "conv_id bigint, turn bigint, role string, text string, position bigint, part int"
    counted = written(ranges.mapInArrow(_count_along, schema), "numbered-turns")
    # one row for each range of rows
    parts = counted.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "position")).alias("last")).orderBy("part").collect()
    offsets, open_id, count = [], None, 0
    for p in parts:
        before = count if p["first"] == open_id else 0
        offsets.append((p["part"], p["first"], before))
        open_id, same = p["last"]["conv_id"], p["first"] == p["last"]["conv_id"]
        count = p["last"]["position"] + 1 + (before if same else 0)
    table = turns.sparkSession.createDataFrame([o for o in offsets if o[2]], "part int, conv_id bigint, before bigint")
    return counted.join(F.broadcast(table), ["part", "conv_id"], "left").select(
        "conv_id", "turn", "role", "text", (F.col("position") + F.coalesce("before", F.lit(0))).alias("position"))
