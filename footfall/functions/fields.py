"""Strict parsers for log fields. Each returns null for invalid input."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    substring,
    timestamp_seconds,
    try_make_timestamp_ltz,
    when,
)

# Event times must fall in the years 1970 to 2099, which also rejects epoch milliseconds.
LAST_EPOCH_SECOND = int(datetime(2100, 1, 1, tzinfo=timezone.utc).timestamp()) - 1

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Access log timestamp format: dd/MM/yyyy:HH:mm:ss.
_ACCESS_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"


def parse_strict_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits, rejecting whitespace, decimals and overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds into a timestamp."""
    seconds = parse_strict_integer(text)
    return timestamp_seconds(when(seconds.between(0, LAST_EPOCH_SECOND), seconds))


def parse_access_time(text: Column, zone: str = "UTC") -> Column:
    """Parse a valid, zero-padded ``dd/MM/yyyy:HH:mm:ss`` timestamp in the given time zone."""
    day, month, year, hour, minute, second = (
        substring(text, start, length).try_cast("int")
        for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
    )
    ts = try_make_timestamp_ltz(year, month, day, hour, minute, second, lit(zone))
    return when(text.rlike(_ACCESS_TIME_PATTERN) & year.between(1970, 2099), ts)
