"""Bit positions, and their place in a bitmap kept as rows of 64-bit words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    element_at,
    expr,
    lit,
    shiftright,
    when,
)

# The visitor bitmap: the multiplier of its string hash, and its size as a power of two.
HASH_MULTIPLIER = 61
BITMAP_SIZE_LOG2 = 29

_MAX_DIGITS = 19


def word_index(position: Column | str) -> Column:
    """The number of the word that holds a bit position."""
    return shiftright(position, 6)


def bit_mask(position: Column) -> Column:
    """A word with only the given position's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def has_bits(word: Column, mask: Column) -> Column:
    """Whether a word has every bit of a mask. A missing word has none."""
    return word.bitwiseAND(mask).eqNullSafe(mask)


def visitor_bit_position(user_id: str, size_log2: int = BITMAP_SIZE_LOG2) -> Column:
    """The position of the user named by a column in a bitmap of ``2 ** size_log2`` bits.

    The position is the polynomial hash of the id's decimal text. It is linear in the characters,
    so it splits into a weighted sum of the digits and a term that depends only on the sign and
    the length. That keeps it plain integer arithmetic inside generated code.
    """
    if not 0 < size_log2 <= 32:
        raise ValueError(f"size_log2 must lie between 1 and 32, got {size_log2}")
    size = 1 << size_log2
    weights = [pow(HASH_MULTIPLIER, place, size) for place in range(_MAX_DIGITS + 1)]
    digits = " + ".join(
        f"abs(`{user_id}` div {10**place}L % 10) * {weights[place]}L"
        for place in range(_MAX_DIGITS)
    )
    zeros = [ord("0") * sum(weights[:length]) for length in range(_MAX_DIGITS + 1)]
    negative_zeros = [zero + ord("-") * weight for zero, weight in zip(zeros, weights)]
    by_length = when(col(user_id) < 0, _long_array(negative_zeros)).otherwise(
        _long_array(zeros[1:])
    )
    frame = element_at(by_length, F.length(col(user_id).cast("string")))
    return (expr(digits) + frame).bitwiseAND(size - 1)


def _long_array(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
