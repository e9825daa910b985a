"""Date dimension table with Monday-based weeks and holiday day types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import as_date
from tagloom.sources.tables import broadcast_if_small

#: Holidays up to which they are broadcast.
MAX_BROADCAST = 1_000_000


def iso_weekday(d) -> F.Column:
    """Monday 1 ... Sunday 7."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def date_dimension(spark: SparkSession, holidays: DataFrame, start, end) -> DataFrame:
    start, end = as_date(start), as_date(end)
    n = (end - start).days + 1
    days = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    d = F.col("day")
    first = F.trunc(d, "month")
    wom = F.floor((F.dayofmonth(d) - 1 + iso_weekday(first) - 1) / 7) + 1
    cal = days.select(
        "day",
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        F.dayofyear(d).cast("int").alias("day_of_year"), F.dayofmonth(d).cast("int").alias("day_of_month"),
        (F.dayofmonth(d) == 1).alias("is_first_day"), (d == F.last_day(d)).alias("is_last_day"),
        iso_weekday(d).alias("weekday"), wom.cast("int").alias("week_of_month"),
        F.month(d).cast("int").alias("month"), F.quarter(d).cast("int").alias("quarter"),
    )
    hol = holidays.select(F.col("day"), "holiday_name", "is_workday")
    joined = cal.join(broadcast_if_small(hol, MAX_BROADCAST), "day", "left")
    day_type = (
        F.when(~F.col("is_workday"), F.lit("holiday"))
        .when(F.col("is_workday"), F.lit("workday"))
        .when(F.col("weekday") >= 6, F.lit("weekend"))
        .otherwise(F.lit("workday"))
    )
    return joined.select(*cal.columns, day_type.alias("day_type"), "holiday_name")
