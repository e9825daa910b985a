"""Site page logs as member hits.

Page logs arrive with text member ids and mixed time formats, and about one
row in a hundred is delivered twice (same id, identical row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.times import parse_log_time, date_to_epoch_seconds


def member_id(c: str = "global_user_id") -> Column:
    """Trimmed all-digit text as bigint; anything else is no member."""
    v = F.trim(F.col(c))
    return F.when(v.rlike("^[0-9]+$"), v.try_cast("bigint"))


def unique_rows(logs: DataFrame) -> DataFrame:
    """One row per log id: repeated deliveries are identical copies."""
    return logs.dropDuplicates(["id"])


def member_hits(logs: DataFrame, as_of=None, need_time: bool = True,
                columns: tuple[str, ...] = ()) -> DataFrame:
    """(id, member_id, ts, *columns) for rows with a member id, repeats once.

    With ``need_time`` rows whose time is unreadable are dropped, and so are
    rows at or after ``as_of`` (UTC midnight) when it is given.
    """
    hits = logs.select(
        "id", member_id().alias("member_id"), parse_log_time(F.col("log_time")).alias("ts"), *columns
    ).where(F.col("member_id").isNotNull())
    if need_time:
        hits = hits.where(F.col("ts").isNotNull())
        if as_of is not None:
            hits = hits.where(F.col("ts") < F.timestamp_seconds(F.lit(date_to_epoch_seconds(as_of))))
    return unique_rows(hits)


def timed_rows(logs: DataFrame) -> DataFrame:
    """Rows with a readable time as (id, ts, ...all columns), repeats once."""
    return unique_rows(logs.withColumn("ts", parse_log_time(F.col("log_time"))).where(F.col("ts").isNotNull()))
