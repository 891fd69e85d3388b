"""Date and time expressions that do not depend on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def time_slot(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.pmod(time_slot(timestamp, HOUR), F.lit(24)).cast("int")


def local_weekday(timestamp: Column | str, timezone: Column) -> Column:
    """Return the ISO weekday (1 = Monday, 7 = Sunday) in the given time zone."""
    return F.weekday(utc_date(F.from_utc_timestamp(timestamp, timezone))) + 1


def local_hour(timestamp: Column | str, timezone: Column) -> Column:
    """Return the hour (0-23) in the given time zone."""
    return utc_hour(F.from_utc_timestamp(timestamp, timezone))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed hours between two timestamps, without rounding."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_microseconds(HOUR)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")
