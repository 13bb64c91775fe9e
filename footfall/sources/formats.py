"""Parsing and validation for the four log line formats."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    is_valid_utf8,
    size,
    split,
    struct,
    try_validate_utf8,
    when,
)

from footfall.functions.fields import (
    parse_access_time,
    parse_epoch_seconds,
    parse_strict_integer,
)


class FieldType(Enum):
    """A field type, with its SQL type and the rejection reason used when parsing fails."""

    ID = ("bigint", "bad_id", "integer")
    SMALL_ID = ("int", "bad_id", "integer")
    EPOCH_TIME = ("timestamp", "bad_time", "epoch seconds")
    ACCESS_TIME = ("timestamp", "bad_time", "dd/MM/yyyy:HH:mm:ss")
    URL = ("string", "empty_url", "non-empty text")
    TEXT = ("string", None, "any text")

    def __init__(self, sql_type: str, reason: str | None, description: str) -> None:
        self.sql_type = sql_type
        self.reason = reason
        self.description = description

    def read(self, text: Column, zone: str) -> Column:
        """Parse ``text`` as this type, returning null if it is invalid."""
        match self:
            case FieldType.ID | FieldType.SMALL_ID:
                return parse_strict_integer(text, self.sql_type)
            case FieldType.EPOCH_TIME:
                return parse_epoch_seconds(text)
            case FieldType.ACCESS_TIME:
                return parse_access_time(text, zone)
            case FieldType.URL:
                return when(text != "", text)
            case FieldType.TEXT:
                return text


@dataclass(frozen=True)
class LineFormat:
    """A delimited, positional format with no quoting or trimming. Extra fields are ignored."""

    separator: str
    fields: Mapping[str, tuple[int, FieldType]]

    @property
    def schema(self) -> str:
        """The DDL schema of a parsed line."""
        return ", ".join(
            f"{name} {field_type.sql_type}"
            for name, (_, field_type) in self.fields.items()
        )

    def parse(self, lines: DataFrame, zone: str = "UTC") -> DataFrame:
        """Parse ``raw_line`` into typed columns, adding a rejection ``reason`` for malformed lines.

        The reason is the first validation failure from left to right. ``raw_line`` is kept only for
        malformed lines. Supports both batch and streaming DataFrames.
        """
        min_fields = 1 + max(position for position, _ in self.fields.values())
        split_lines = lines.withColumn(
            "_parts", split("raw_line", self.separator, min_fields + 1)
        )
        parsed_cols = [
            field_type.read(get("_parts", position), zone).alias(name)
            for name, (position, field_type) in self.fields.items()
        ]
        reason = when(
            col("_parts").isNull() | (size("_parts") < min_fields), "too_few_fields"
        )
        for name, (_, field_type) in self.fields.items():
            if field_type.reason:
                reason = reason.when(col(name).isNull(), field_type.reason)
        # The inline generator blocks predicate pushdown, which would parse each line again.
        return (
            split_lines.select("*", inline(array(struct(*parsed_cols))))
            .withColumn("reason", reason)
            .withColumn("raw_line", when(col("reason").isNotNull(), col("raw_line")))
            .drop("_parts")
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode each binary ``payload`` as one UTF-8 line and parse it as in :meth:`parse`."""
        text = col("payload").cast("string")
        parsed = self.parse(messages.withColumn("raw_line", try_validate_utf8(text)))
        reason = (
            when(col("payload").isNull(), "null_payload")
            .when(~is_valid_utf8(text), "invalid_utf8")
            .otherwise(col("reason"))
        )
        return (
            parsed.withColumn("reason", reason)
            .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
            .drop("raw_line")
        )


BEHAVIOR = LineFormat(
    ",",
    {
        "user_id": (0, FieldType.ID),
        "item_id": (1, FieldType.ID),
        "category_id": (2, FieldType.SMALL_ID),
        "behavior": (3, FieldType.TEXT),
        "ts": (4, FieldType.EPOCH_TIME),
    },
)
ACCESS = LineFormat(
    " ",
    {
        "ip": (0, FieldType.TEXT),
        "ts": (3, FieldType.ACCESS_TIME),
        "http_method": (5, FieldType.TEXT),
        "url": (6, FieldType.URL),
    },
)
AD_CLICK = LineFormat(
    ",",
    {
        "user_id": (0, FieldType.ID),
        "ad_id": (1, FieldType.ID),
        "province": (2, FieldType.TEXT),
        "city": (3, FieldType.TEXT),
        "ts": (4, FieldType.EPOCH_TIME),
    },
)
LOGIN = LineFormat(
    ",",
    {
        "user_id": (0, FieldType.ID),
        "ip": (1, FieldType.TEXT),
        "event_type": (2, FieldType.TEXT),
        "ts": (3, FieldType.EPOCH_TIME),
    },
)
