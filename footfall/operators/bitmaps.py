"""Bitmaps stored as ``word`` and ``bits`` columns, with one row per non-zero 64-bit word.

Sparse bitmaps take very little space, and dense ones are distributed across many tasks. Building,
merging, counting and probing are ordinary aggregations and equi-joins on the word index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col

from footfall.functions.bits import bit_mask, has_bits, word_index


def build_bitmaps(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Build one bitmap per key, setting the bit at each row's position."""
    bits = bit_or(bit_mask(col(position_col))).alias("bits")
    return df.groupBy(*keys, word_index(position_col).alias("word")).agg(bits)


def merge_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge bitmaps with the same key using bitwise OR."""
    return bitmaps.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))


def count_bits(bitmaps: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Count the set bits per key. The input must be unique by key and word."""
    return bitmaps.groupBy(*keys).agg(F.sum(bit_count("bits")).alias(count_col))


def filter_unset_bits(
    df: DataFrame, bitmaps: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return the rows whose bit is not set in their key's bitmap.

    Deduplicate ``df`` by key and position first. At most 64 rows then match a word, avoiding skew.
    """
    stored = bitmaps.select(
        *[col(name).alias(f"stored_{name}") for name in (*keys, "word", "bits")]
    )
    conditions = [
        *[col(key) == col(f"stored_{key}") for key in keys],
        word_index(position_col) == col("stored_word"),
        has_bits(col("stored_bits"), bit_mask(col(position_col))),
    ]
    return df.join(stored, conditions, "left_anti")
