"""Unique visitor counts and cohort retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    explode,
    expr,
    lit,
    struct,
    when,
)

from footfall.analytics.events import VIEW, filter_not_null, is_behavior, views
from footfall.functions.bits import BITMAP_SIZE_LOG2, visitor_bit_position
from footfall.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    period_end,
    period_start,
    utc_day,
)
from footfall.operators.bitmaps import build_bitmaps, count_bits
from footfall.operators.lateness import LatenessPolicy, add_event_clock
from footfall.operators.sliding import SlidingWindow
from footfall.operators.timeline import RunningSum, Timeline

VISITOR_WATERMARK_DELAY = 500 * MILLISECOND
CANDIDATE_SIZES_LOG2 = (8, 12, 16, 20, BITMAP_SIZE_LOG2)


def visits(behavior: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Return views with a non-null user and timestamp, adding their period's ``window_end``."""
    return views(behavior, "user_id", "ts").withColumn(
        "window_end", period_end("ts", period)
    )


def get_visits_with_bit_position(
    behavior: DataFrame, period: timedelta = HOUR, size_log2: int = BITMAP_SIZE_LOG2
) -> DataFrame:
    """Return :func:`visits` with each user's ``bit_position`` in the visitor bitmap."""
    position = visitor_bit_position("user_id", size_log2)
    return visits(behavior, period).withColumn("bit_position", position)


def count_visitors(behavior: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Count exact unique visitors per period. Spark partitions each period by user first."""
    visitors = count_distinct("user_id").alias("visitors")
    return visits(behavior, period).groupBy("window_end").agg(visitors)


def build_visitor_bitmaps(
    behavior: DataFrame, period: timedelta = HOUR, size_log2: int = BITMAP_SIZE_LOG2
) -> DataFrame:
    """Build one visitor bitmap per period."""
    visits_df = get_visits_with_bit_position(behavior, period, size_log2)
    return build_bitmaps(visits_df, ["window_end"], "bit_position")


def measure_bitmap_undercount(
    behavior: DataFrame,
    sizes_log2: Sequence[int] = CANDIDATE_SIZES_LOG2,
    period: timedelta = HOUR,
) -> DataFrame:
    """Measure the visitor undercount caused by hash collisions, per period and bitmap size.

    A position in a small bitmap is the low bits of the position in a large one, so each user is
    hashed only once.
    """
    users = visits(behavior, period).select("window_end", "user_id").distinct()
    exact_counts = users.groupBy("window_end").agg(count("*").alias("exact_visitors"))
    positions = (
        users.withColumn("widest", visitor_bit_position("user_id", max(sizes_log2)))
        .withColumn("size_log2", explode(lit(list(sizes_log2))))
        .withColumn("position", expr("widest & (shiftleft(1L, size_log2) - 1)"))
    )
    keys = ["window_end", "size_log2"]
    estimates = count_bits(
        build_bitmaps(positions, keys, "position"), keys, "bitmap_visitors"
    )
    return estimates.join(exact_counts, "window_end").select(
        *keys,
        "exact_visitors",
        "bitmap_visitors",
        (col("exact_visitors") - col("bitmap_visitors")).alias("undercount"),
    )


def get_first_visits(visits_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the ``order_cols`` of the first visit for each period and bit position."""
    first_visit = F.min(struct(*order_cols)).alias("first")
    first_visits = visits_df.groupBy("window_end", "bit_position").agg(first_visit)
    return first_visits.select("window_end", "bit_position", "first.*")


def with_cumulative_visitors(
    visits_df: DataFrame, increments: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add to each visit its period's running sum of ``increments.visitors``, by ``order_cols``.

    The increments are unioned with the visits rather than joined, because a join would shuffle all
    views of a very active user into one partition and cause skew.
    """
    flagged_visits = visits_df.withColumn("is_visit", lit(1))
    combined = flagged_visits.unionByName(
        increments.withColumn("is_visit", lit(0)), allowMissingColumns=True
    )
    timeline = Timeline.of(
        combined, ["window_end"], [*order_cols, "is_visit"], like=flagged_visits
    )
    running_counts = timeline.scan(visitors=RunningSum(col("visitors"))).rows
    return running_counts.filter(col("is_visit") == 1).select(
        *visits_df.columns, "visitors"
    )


def compute_running_visitor_counts(
    behavior: DataFrame, period: timedelta = HOUR, size_log2: int = BITMAP_SIZE_LOG2
) -> DataFrame:
    """Compute each period's bitmap visitor count after every view, in event-time order."""
    order_cols = ["ts", "seq"]
    visits_df = get_visits_with_bit_position(behavior, period, size_log2)
    visits_df = visits_df.select(*order_cols, "window_end", "bit_position")
    increments = get_first_visits(visits_df, order_cols).withColumn("visitors", lit(1))
    return with_cumulative_visitors(visits_df, increments, order_cols).drop("ts")


def measure_late_visitor_loss(
    behavior: DataFrame,
    period: timedelta = HOUR,
    watermark_delay: timedelta = VISITOR_WATERMARK_DELAY,
) -> DataFrame:
    """Compare each period's full visitor count with a streaming job's, which drops late views."""
    window = SlidingWindow(period, period)
    viewer_id = when(is_behavior(VIEW), col("user_id")).alias("user_id")
    events_with_clock = add_event_clock(
        filter_not_null(behavior, "ts").select("seq", "ts", viewer_id)
    )
    is_late = LatenessPolicy(watermark_delay).first_accepted(window) > window.last()
    per_user = (
        filter_not_null(events_with_clock, "user_id")
        .groupBy(period_end("ts", period).alias("window_end"), "user_id")
        .agg(count_if(is_late).alias("late_views"), bool_and(is_late).alias("lost"))
    )
    return per_user.groupBy("window_end").agg(
        count("*").alias("visitors"),
        count_if(~col("lost")).alias("live_visitors"),
        count_if("lost").alias("lost_visitors"),
        F.sum("late_views").alias("late_views"),
    )


def summarize_traffic(behavior: DataFrame) -> DataFrame:
    """Count hourly and daily views and exact visitors per category, with an ``all`` rollup."""
    per_user = (
        views(behavior, "ts")
        .groupBy(period_start("ts", HOUR).alias("hour"), "category_id", "user_id")
        .agg(count("*").alias("views"))
    )
    periods = create_map(lit("hour"), "hour", lit("day"), period_start("hour", DAY))
    category = coalesce(col("category_id").cast("string"), lit("unknown"))
    return (
        per_user.select("*", explode(periods).alias("grain", "period_start"))
        .withColumn("category", explode(array(category, lit("all"))))
        .groupBy("grain", "period_start", "category")
        .agg(F.sum("views").alias("views"), count_distinct("user_id").alias("visitors"))
    )


def retention(behavior: DataFrame) -> DataFrame:
    """Compute daily retention for visitor cohorts defined by the day of their first view."""
    active_days = views(behavior, "user_id", "ts").select(
        "user_id", utc_day("ts").alias("day")
    )
    cohort_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_counts = (
        active_days.distinct()
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("visitors"))
    )
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_day"))
    return cohort_counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", col("visitors") / col("cohort_size")
    )
