"""Item popularity: view counts, rankings, streaks and trends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, timestamp_micros

from footfall.analytics.events import views
from footfall.functions.reports import ITEM_LINE_TEMPLATE, render_report
from footfall.functions.times import HOUR, MINUTE, to_micros, period_index, utc_day
from footfall.operators.ranking import take_top_n_per_group
from footfall.operators.skew import join_group_totals
from footfall.operators.sliding import (
    SlidingWindow,
    build_distinct_spans,
    build_row_spans,
    count_per_window,
    rank_per_window,
)

ITEM_WINDOW = SlidingWindow(HOUR, 5 * MINUTE)
TOP_ITEMS = 5


def count_item_views(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Count views per item and sliding window."""
    spans = build_row_spans(views(behavior, "item_id", "ts"), ["item_id"], window)
    return count_per_window(spans, ["item_id"], window, "views")


def rank_items(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW, top_n: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed items per sliding window. Ties go to the smaller item id."""
    spans = build_row_spans(views(behavior, "item_id", "ts"), ["item_id"], window)
    return rank_per_window(spans, "item_id", window, "views", top_n)


def format_item_reports(ranking: DataFrame, zone: str = "UTC") -> DataFrame:
    """Format one console report per window of an item ranking, using the time zone ``zone``."""
    report = render_report(ITEM_LINE_TEMPLATE, "item_id", "views", zone)
    return ranking.groupBy("window_end").agg(report.alias("report"))


def rank_items_per_category(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW, top_n: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed items per window and category, with the category's total views."""
    page_views = views(behavior, "item_id", "category_id", "ts")
    spans = build_row_spans(page_views, ["category_id", "item_id"], window)
    ranking = rank_per_window(
        spans, "item_id", window, "views", top_n, groups=["category_id"]
    )
    category_spans = build_row_spans(page_views, ["category_id"], window)
    totals = count_per_window(category_spans, ["category_id"], window, "category_views")
    return ranking.join(totals, ["window_end", "category_id"])


def rank_items_by_visitors(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW, top_n: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by distinct viewers, so reloads and crawlers cannot inflate the ranking."""
    page_views = views(behavior, "user_id", "item_id", "ts")
    spans = build_distinct_spans(page_views, ["item_id"], "user_id", window)
    return rank_per_window(spans, "item_id", window, "visitors", top_n)


def exclude_flagged_users(behavior: DataFrame, flagged_users: DataFrame) -> DataFrame:
    """Drop events whose (``event_day``, ``user_id``) pair appears in ``flagged_users``."""
    dated_events = behavior.withColumn("event_day", utc_day("ts"))
    unflagged_events = join_group_totals(
        dated_events, flagged_users, ["event_day", "user_id"], "left_anti"
    )
    return unflagged_events.select(*behavior.columns)


def find_ranking_streaks(
    ranking: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Find each streak of consecutive windows in which an item is ranked.

    An item has at most one row per window, so its partition grows with the time range, not traffic.
    """
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        ranking.withColumn(
            "streak", period_index("window_end", window.slide) - row_number
        )
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            count("*").alias("window_count"),
            F.min("rank_no").alias("best_rank"),
            F.max("views").alias("peak_views"),
        )
        .drop("streak")
    )


def find_trending_items(
    behavior: DataFrame, period: timedelta = HOUR, top_n: int = TOP_ITEMS
) -> DataFrame:
    """Find the items with the largest increase in views over the immediately preceding period."""
    counts = (
        views(behavior, "item_id", "ts")
        .groupBy("item_id", period_index("ts", period).alias("period"))
        .agg(count("*").alias("views"))
    )
    previous_period_window = (
        Window.partitionBy("item_id").orderBy("period").rangeBetween(-1, -1)
    )
    previous_views = coalesce(F.sum("views").over(previous_period_window), lit(0))
    trending_items = (
        counts.withColumn("previous_views", previous_views)
        .withColumn("gain", col("views") - col("previous_views"))
        .filter(col("gain") > 0)
        .withColumn(
            "window_end", timestamp_micros((col("period") + 1) * to_micros(period))
        )
    )
    ranked = take_top_n_per_group(
        trending_items, ["window_end"], [desc("gain"), "item_id"], top_n
    )
    return ranked.select(
        "window_end", "rank_no", "item_id", "views", "previous_views", "gain"
    )
