"""Time parsing and calendar keys that do not depend on the session time zone.

Shop times are stored as epoch seconds (UTC), log times as mixed text. Every
helper here yields exact UTC instants and UTC calendar dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text written in ``pattern`` as a UTC time; unreadable text gives null."""
    return F.try_to_timestamp(F.concat(col_(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def epoch_seconds_to_ts(c) -> Column:
    return F.timestamp_seconds(col_(c))


def epoch_seconds_to_date(c) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(col_(c) / F.lit(86400)).cast("int"))


def ts_to_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_to_epoch_seconds(day) -> int:
    """Epoch seconds of UTC midnight starting ``day`` (a date or yyyy-MM-dd text)."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp())


def as_date(day) -> _dt.date:
    return _dt.date.fromisoformat(day) if isinstance(day, str) else day


def parse_log_time(text) -> Column:
    """Read a log time written in one of the collected formats.

    'yyyy-MM-dd HH:mm:ss' and 'yyyy/MM/dd HH:mm:ss' are UTC text; all-digit
    values of up to 10 digits are epoch seconds and of 13 digits epoch
    milliseconds. Zero, other text, impossible dates and null give null.
    """
    t = col_(text)
    digits = t.rlike("^[0-9]+$")
    n = F.length(t)
    as_long = t.try_cast("bigint")
    epoch = (
        F.when(digits & (n <= 10) & (as_long > 0), F.timestamp_seconds(as_long))
        .when(digits & (n == 13) & (as_long > 0), F.timestamp_millis(as_long))
    )
    return (
        F.when(digits, epoch)
        .otherwise(F.coalesce(parse_utc(t, "yyyy-MM-dd HH:mm:ss"), parse_utc(t, "yyyy/MM/dd HH:mm:ss")))
    )


def day_key(ts) -> Column:
    """yyyyMMdd of the UTC date as an int."""
    d = ts_to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def micros_of_day(ts) -> Column:
    return F.pmod(F.unix_micros(col_(ts)), F.lit(MICROS_PER_DAY))


def utc_hour(ts) -> Column:
    return (micros_of_day(ts) / F.lit(3_600_000_000)).cast("int")


def utc_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a timestamp in UTC."""
    seconds = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_SECOND))
    d = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    sod = F.pmod(seconds, F.lit(86400))
    return F.concat(
        F.date_format(d, "yyyy-MM-dd"), F.lit(" "),
        F.lpad((sod / 3600).cast("int").cast("string"), 2, "0"), F.lit(":"),
        F.lpad(((sod / 60).cast("int") % 60).cast("string"), 2, "0"), F.lit(":"),
        F.lpad((sod % 60).cast("int").cast("string"), 2, "0"),
    )
