"""Arithmetic on ``TIMESTAMP_NTZ`` values that represent UTC.

``unix_micros``, ``date_trunc`` and datetime literals all apply a time zone conversion, which shifts values around
DST transitions. These helpers do not, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, hour, make_dt_interval

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def from_epoch_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a naive datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A timezone-aware datetime is converted to UTC first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def micros_between(start: Column, end: Column) -> Column:
    """Return the whole microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add a whole number of hours to a timestamp."""
    return timestamp + make_dt_interval(hours=hours)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), hour(timestamp))
