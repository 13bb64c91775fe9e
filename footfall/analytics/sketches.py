"""Approximate analytics using mergeable sketches and Bloom filters."""

from __future__ import annotations

import functools
import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from footfall.analytics.events import views
from footfall.functions.bits import bit_mask, has_bits
from footfall.functions.times import DAY, HOUR, period_start, utc_day
from footfall.operators.skew import join_group_totals, join_skewed
from footfall.operators.sliding import SlidingWindow
from footfall.operators.timeline import RunningCount, Timeline
from footfall.session import get_shuffle_partitions
from footfall.sinks.scratch import Stage

# Standard error is about 0.8% for HLL (at most 16 KB) and 1.1% for theta (at most 128 KB).
HLL_SIZE_LOG2 = 14
THETA_SIZE_LOG2 = 13

# These settings give the Bloom filter a false positive rate of about 0.4%.
BLOOM_BITS_PER_USER = 16
BLOOM_NUM_HASHES = 6


def visitor_sketch_agg() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of ``user_id``."""
    return hll_sketch_agg("user_id", HLL_SIZE_LOG2)


def build_hourly_category_sketches(behavior: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of visitors per category and hour."""
    return (
        views(behavior, "user_id", "category_id", "ts")
        .groupBy("category_id", period_start("ts", HOUR).alias("hour_start"))
        .agg(visitor_sketch_agg().alias("sketch"))
    )


def estimate_rolling_visitors(
    sketches: DataFrame, window_duration: timedelta = DAY
) -> DataFrame:
    """Estimate unique visitors per category over a trailing window that slides hourly."""
    window = SlidingWindow(window_duration, HOUR)
    window_indices = sequence(window.first("hour_start"), window.last("hour_start"))
    return (
        sketches.withColumn("number", explode(window_indices))
        .groupBy(window.end(col("number")).alias("window_end"), "category_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))
    )


def find_frequent_items(
    behavior: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find items with at least ``min_share`` of a day's views, using daily frequent-items sketches.

    Sketch size depends only on ``max_error``. A sketch never undercounts a tracked item, and
    overcounts by at most ``max_error`` times the day's views.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and smaller than the share")
    num_candidates = math.ceil(1 / (min_share - max_error))
    num_counters = math.ceil(3 / max_error)
    top_items = expr(
        f"approx_top_k(item_id, {num_candidates}, {max(num_candidates, num_counters)})"
    )
    return (
        views(behavior, "item_id", "ts")
        .groupBy(utc_day("ts").alias("event_day"))
        .agg(top_items.alias("top"), count("*").alias("day_views"))
        .select("event_day", inline("top").alias("item_id", "views"), "day_views")
        .filter(col("views") / col("day_views") >= min_share)
    )


def build_category_sketches(behavior: DataFrame) -> DataFrame:
    """Build a theta sketch of visitors per category."""
    return (
        views(behavior, "user_id", "category_id")
        .groupBy("category_id")
        .agg(theta_sketch_agg("user_id", THETA_SIZE_LOG2).alias("sketch"))
    )


def estimate_category_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the audience intersection and union sizes for every pair of categories.

    Categories are numbered and each is equi-joined to all lower-numbered ones, so the cost is one
    sketch operation per output row, regardless of the number of users.
    """
    numbered = Stage(
        Timeline.of(sketches, [], ["category_id"]).scan(number=RunningCount()).rows
    )
    sketches_a = numbered.rows.select(
        "number", col("category_id").alias("category_a"), "sketch"
    )
    repartitioned = numbered.rows.repartition(
        get_shuffle_partitions(sketches.sparkSession), "number"
    )
    sketches_b = repartitioned.filter(col("number") > 1).select(
        explode(sequence(lit(1), col("number") - 1)).alias("number"),
        col("category_id").alias("category_b"),
        col("sketch").alias("other"),
    )
    intersection_size = theta_sketch_estimate(theta_intersection("sketch", "other"))
    union_size = theta_sketch_estimate(theta_union("sketch", "other", THETA_SIZE_LOG2))
    pairs = join_skewed(
        sketches_b, sketches_a, ["number"], "left", numbered.bytes, salt_by="category_b"
    )
    return pairs.select(
        "category_a",
        "category_b",
        least(intersection_size, union_size).alias("in_both"),
        union_size.alias("in_either"),
    )


def build_bloom_filters(audience: DataFrame) -> DataFrame:
    """Build a Bloom filter of each day's audience, as rows of 64-bit words without user IDs.

    All of a user's bits fall in one word, so the filter is built with one aggregation, probed with
    one equi-join, and never has to fit on one machine. ``words`` is the filter's size in words.
    """
    num_words = ceil(count("*") * BLOOM_BITS_PER_USER / 64).alias("words")
    with_size = join_group_totals(
        audience, audience.groupBy("event_day").agg(num_words), ["event_day"]
    )
    return with_size.groupBy(
        "event_day", "words", _bloom_word_index().alias("word")
    ).agg(bit_or(_bloom_bit_mask()).alias("bits"))


def probe_bloom_filters(users: DataFrame, filters: DataFrame) -> DataFrame:
    """Add ``maybe_member`` to rows of ``event_day`` and ``user_id``, with no false negatives."""
    filter_sizes = filters.select("event_day", "words").distinct()
    return (
        join_group_totals(users, filter_sizes, ["event_day"], "left")
        .withColumn("word", coalesce(_bloom_word_index(), "user_id"))
        .join(filters.drop("words"), ["event_day", "word"], "left")
        .select(
            *users.columns,
            has_bits(col("bits"), _bloom_bit_mask()).alias("maybe_member"),
        )
    )


def _bloom_word_index() -> Column:
    return pmod(xxhash64("event_day", "user_id"), "words")


def _bloom_bit_mask() -> Column:
    user_hash = xxhash64("user_id", "event_day", lit("bits"))
    bits = [bit_mask(shiftright(user_hash, 6 * i)) for i in range(BLOOM_NUM_HASHES)]
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
