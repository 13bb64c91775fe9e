"""UTC time arithmetic in integer microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Sentinel in epoch microseconds, later than any event but with headroom to avoid overflow.
END_OF_TIME = 2**62


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, which stays exact beyond double precision."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing a timestamp, counted from the epoch."""
    return floor_div(unix_micros(ts), to_micros(period))


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Return the start of the period containing a timestamp."""
    return timestamp_micros(period_index(ts, period) * to_micros(period))


def period_end(ts: Column | str, period: timedelta) -> Column:
    """Return the exclusive end of the period containing a timestamp."""
    return timestamp_micros((period_index(ts, period) + 1) * to_micros(period))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(ts, HOUR), lit(24)).cast("int")


def format_timestamp(ts: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp in ``zone`` with fractional seconds, e.g. ``2024-02-27 09:05:00.0``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ts = timestamp_add("MICROSECOND", unix_micros(ts), epoch)
    text = convert_timezone(lit("UTC"), lit(zone), utc_ts).cast("string")
    return when(text.contains("."), text).otherwise(concat(text, lit(".0")))
