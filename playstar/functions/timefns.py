"""Time conversions on epoch values, all in timestamp_ntz so that no session
time zone changes a result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch() -> Column:
    """1970-01-01 00:00:00 as a timestamp without time zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_div_1000(ts: Column | str) -> Column:
    """Whole seconds of an epoch-millisecond value, truncated toward zero like
    SQL integer division (``ts div 1000``)."""
    ms = _c(ts).cast("bigint")
    return ((ms - ms % 1000) / 1000).cast("bigint")


def millis_to_second(ts: Column | str) -> Column:
    """Epoch milliseconds to a whole-second timestamp (milliseconds dropped)."""
    return F.timestamp_add("SECOND", millis_div_1000(ts), epoch())


def millis_to_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds to a timestamp keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _c(ts).cast("bigint"), epoch())


def seconds_to_timestamp(ts: Column | str) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_add("SECOND", _c(ts).cast("bigint"), epoch())


def utc_date_of_millis(ts: Column | str) -> Column:
    """Calendar date (UTC) of an epoch-millisecond value."""
    return F.to_date(millis_to_timestamp(ts))


def weekday_sunday0(t: Column | str) -> Column:
    """Day of week with 0 = Sunday to 6 = Saturday."""
    return (F.dayofweek(_c(t)) - 1).cast("int")


def calendar_parts(t: Column | str, weekday: str = "day") -> list[Column]:
    """hour, day, week (ISO), month, year and weekday of a timestamp.

    ``weekday='week'`` repeats the ISO week number in the weekday column, as
    the original warehouse statement does.
    """
    t = _c(t)
    wd = F.weekofyear(t) if weekday == "week" else weekday_sunday0(t)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        wd.cast("int").alias("weekday"),
    ]


def date_from_file_name(path: Column | str) -> Column:
    """The YYYY-MM-DD date carried in a daily log file name."""
    return F.to_date(F.regexp_extract(_c(path), r"(\d{4}-\d{2}-\d{2})", 1))
