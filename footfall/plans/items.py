"""Item rankings over the behaviour tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import ads, items
from footfall.analytics.events import views
from footfall.plans.common import (
    create_job,
    resolve_output_dir,
    run_to_completion,
    create_table_feed,
)
from footfall.sinks.counts import SlidingCountTable
from footfall.sinks.files import Location
from footfall.sinks.text import store_reports
from footfall.sources.feeds import EARLIEST
from footfall.sources.offsets import Subscription
from footfall.sources.tables import iter_daily_loads, read_table
from footfall.streaming.rankings import HotItemsJob, LandedHotItemsJob


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in one-hour windows sliding every five minutes."""
    return items.count_item_views(read_table(spark, data_dir, "user_behavior"))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by views in one-hour windows sliding every five minutes."""
    return items.rank_items(read_table(spark, data_dir, "user_behavior"))


def hot_items_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Format each window's item ranking as a console report and write it to text files."""
    return store_reports(
        items.format_item_reports(hot_items(spark, data_dir)),
        resolve_output_dir(spark, output),
    )


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by views per category and one-hour sliding window."""
    return items.rank_items_per_category(read_table(spark, data_dir, "user_behavior"))


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by distinct viewers per one-hour sliding window."""
    return items.rank_items_by_visitors(read_table(spark, data_dir, "user_behavior"))


def hot_items_without_flagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items, excluding views from users who exceeded the ad click cap that day."""
    flagged_users = ads.find_users_over_cap(read_table(spark, data_dir, "ad_click_log"))
    view_events = views(read_table(spark, data_dir, "user_behavior"), "item_id", "ts")
    return items.rank_items(items.exclude_flagged_users(view_events, flagged_users))


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's streaks of consecutive windows in the top five."""
    return items.find_ranking_streaks(hot_items(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top five items by hour-over-hour increase in views."""
    return items.find_trending_items(read_table(spark, data_dir, "user_behavior"))


def item_view_counts_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge one load per arrival day into a table of views per item and one-hour sliding window."""
    table_dir = Location(spark, resolve_output_dir(spark, output)) / "counts"
    table = SlidingCountTable(table_dir, "item_id bigint", "views", items.ITEM_WINDOW)
    view_events = views(read_table(spark, data_dir, "user_behavior"), "item_id", "ts")
    for day, daily_load in iter_daily_loads(view_events, "item_id", "ts"):
        table.add_load(daily_load, name=day.isoformat())
    return table.read()


def hot_items_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the streaming item ranking job to completion on the stored behaviour topic."""
    return run_to_completion(
        HotItemsJob, spark, create_table_feed(data_dir, "behavior_topic"), output
    )


def hot_items_live_subscription(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    subscription: Subscription | None = None,
) -> DataFrame:
    """Rank items through a consumer group, committing offsets as messages are read.

    With a ``subscription``, each call resumes from the group's committed offsets, or the latest
    offsets if there are none, and leaves the most recent windows open. Otherwise, a new group
    reads the entire stored topic from the earliest offsets and closes all windows.
    """
    if subscription is not None:
        return create_job(HotItemsJob, spark, subscription, output).catch_up()
    output_dir = resolve_output_dir(spark, output)
    topic = create_table_feed(data_dir, "behavior_topic")
    replay_subscription = Subscription(
        topic, "item-ranking", f"{output_dir}/offsets", start=EARLIEST
    )
    return run_to_completion(HotItemsJob, spark, replay_subscription, output_dir)


def stream_hot_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update item rankings by streaming the landed table, accepting arbitrarily late views."""
    return run_to_completion(
        LandedHotItemsJob, spark, create_table_feed(data_dir, "user_behavior"), output
    )
