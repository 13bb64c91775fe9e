"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, xxhash64


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def text_hash(text: Column | str) -> Column:
    """Return a 64-bit hash used to distinguish different texts that share an id."""
    return xxhash64(text_or_empty(text))


def assign_fold(key: Column | str, num_folds: int) -> Column:
    """Return a key's zero-based fold: the CRC-32 of its decimal string, modulo ``num_folds``."""
    key = col(key) if isinstance(key, str) else key
    return crc32(key.cast("string")) % num_folds


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    struct_column = unused_column_name(df, "_fields")
    df = df.withColumn(struct_column, struct)
    names = df.schema[struct_column].dataType.names
    return df.withColumns({name: col(struct_column)[name] for name in names}).drop(
        struct_column
    )
