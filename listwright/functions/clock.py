"""Column expressions for dates and timestamps.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from listwright.config import to_naive_utc


def timestamp_literal(value: dt.datetime | dt.date) -> Column:
    """Return a ``timestamp_ntz`` literal for a datetime, or for midnight on a date."""
    if isinstance(value, dt.datetime):
        value = to_naive_utc(value)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
    return timestamp_literal(dt.date(1970, 1, 1)) + since_epoch


def local_date(timestamp: Column, time_zone: str) -> Column:
    """Return the date of a UTC timestamp in the given time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp).cast("date")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _at_hour(timestamp.cast("date"), F.hour(timestamp))


def next_day_at(timestamp: Column, hour: int, time_zone: str) -> Column:
    """Return the UTC timestamp of local ``hour`` on the next day in ``time_zone``."""
    local_timestamp = _at_hour(
        F.date_add(local_date(timestamp, time_zone), 1), F.lit(hour)
    )
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), local_timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def format_duration(seconds: Column) -> Column:
    """Format a duration as ``HH:MM:SS``, wrapping at 24 hours."""
    hours = F.floor(seconds / 3600)
    minutes = F.floor(seconds / 60)
    return F.format_string(
        "%02d:%02d:%02d", hours % 24, minutes % 60, F.floor(seconds) % 60
    )


def _at_hour(date: Column, hour: Column) -> Column:
    return date.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
