"""Arithmetic on epoch milliseconds, independent of the session time zone."""

import time
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def utc_ms(iso_time: str) -> int:
    """Parse an ISO date or datetime to epoch milliseconds, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(iso_time)
    return round(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp() * SECOND_MS)


def now_ms() -> int:
    return int(time.time() * SECOND_MS)


def format_duration(ms: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{ms} milliseconds"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", _to_column(dividend), F.lit(divisor))


def slot(value: Column | str, width: Column | int) -> Column:
    """Return the bucket index of `value`, using floor division so all buckets span `width`."""
    value = _to_column(value)
    return integer_divide(value, width) - (value % width < 0).cast("bigint")


def truncate_to_unit(ms: Column | str, unit: int) -> Column:
    """Truncate `ms` toward zero to a multiple of `unit`. Event times are bucketed this way."""
    ms = _to_column(ms)
    return ms - ms % unit


def floor_to_unit(ms: Column | str, unit: int) -> Column:
    """Round `ms` down (toward negative infinity) to a multiple of `unit`."""
    return _to_column(ms) - F.pmod(ms, F.lit(unit))


def saturating_subtract(end_ms: Column | str, start_ms: Column | str) -> Column:
    """Return `end_ms - start_ms`, clamped to 64 bits so a bad timestamp cannot fail the job."""
    end_ms = _to_column(end_ms)
    start_ms = _to_column(start_ms)
    limit = F.when(end_ms > start_ms, LONG_MAX).when(end_ms < start_ms, LONG_MIN)
    return F.coalesce(F.try_subtract(end_ms, start_ms), limit)


def saturating_add(ms: Column | str, delta_ms: int) -> Column:
    """Return `ms + delta_ms`, clamped to 64 bits."""
    return saturating_subtract(ms, F.lit(-delta_ms))


def timestamp_day() -> Column:
    """Truncate an activity's `timestamp_hour` to the day."""
    return F.expr(f"timestamp_hour - timestamp_hour % {DAY_MS} AS timestamp_day")


def hour_of_day() -> Column:
    """Extract the UTC hour (0 to 23) from an activity's `timestamp_hour`."""
    return F.expr(f"pmod(timestamp_hour, {DAY_MS}) div {HOUR_MS} AS hour_of_day")


def broker_ms() -> Column:
    """Return a message's broker arrival time in epoch milliseconds."""
    return F.expr("unix_millis(broker_ts) AS broker_ms")


def is_hour_in_range(start_ms: int, end_ms: int) -> Column:
    """Check whether `timestamp_hour` is in the half-open range `[start_ms, end_ms)`."""
    return (F.col("timestamp_hour") >= start_ms) & (F.col("timestamp_hour") < end_ms)
