"""Date arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def subtract_weeks(day: Column, weeks: int) -> Column:
    return F.date_sub(day, 7 * weeks)


def in_date_range(day: Column, start: Column | date, end: Column | date) -> Column:
    """Check whether ``start <= day < end``. A null date never matches."""
    return (day >= start) & (day < end)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def to_utc_midnight(day: Column | str) -> Column:
    """Convert a date to midnight UTC, so that event-time windows are 24 hours long in any session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date. This is the inverse of :func:`to_utc_midnight`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
