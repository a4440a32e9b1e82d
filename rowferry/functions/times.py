"""Timestamp arithmetic on epoch microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark reader and writer options for UTC timestamp strings with microsecond precision.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

TimestampLike = Column | str | datetime


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(timestamp: TimestampLike) -> Column:
    """Convert a timestamp column or ``datetime`` to microseconds since the epoch."""
    return unix_micros(lit(timestamp) if isinstance(timestamp, datetime) else timestamp)


def seconds_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (to_epoch_micros(end) - to_epoch_micros(start)) / 1e6


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact across the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def floor_timestamp(timestamp: TimestampLike, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its UTC ``interval``, such as a second, hour or day."""
    return timestamp_micros(
        to_epoch_micros(timestamp)
        - pmod(to_epoch_micros(timestamp), lit(duration_micros(interval)))
    )


def utc_date(timestamp: TimestampLike) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(
        floor_div(to_epoch_micros(timestamp), duration_micros(DAY)).cast("int")
    )


def add_duration(timestamp: TimestampLike, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return timestamp_micros(to_epoch_micros(timestamp) + duration_micros(duration))
