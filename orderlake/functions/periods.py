"""Calendar arithmetic on ``timestamp_ntz``, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, hour, lit, make_dt_interval, minute, trunc

GRAINS = ("day", "week", "month", "quarter", "year")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def period_start(timestamp: Column, grain: str) -> Column:
    """Return the first date of the period containing ``timestamp``. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    day = timestamp.cast("date")
    return day if grain == "day" else trunc(day, grain)


def truncate_time(timestamp: Column, grain: str) -> Column:
    """Truncate ``timestamp`` to midnight on the first day of its period."""
    return period_start(timestamp, grain).cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return datediff(end.cast("date"), start.cast("date"))


def minutes_interval(minutes: Column | int) -> Column:
    """Build a day-time interval of the given number of minutes."""
    return make_dt_interval(mins=lit(minutes))


def time_bucket_start(timestamp: Column, bucket_minutes: int) -> Column:
    """Return the start of the bucket containing ``timestamp``. Buckets restart at midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return truncate_time(timestamp, "day") + minutes_interval(
        minute_of_day - minute_of_day % bucket_minutes
    )
