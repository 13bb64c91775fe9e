"""Visitor count plans over the user behaviour tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.analytics import visitors
from footfall.analytics.events import views
from footfall.functions.times import DAY, HOUR, utc_day
from footfall.operators.bitmaps import count_bits
from footfall.plans.common import (
    resolve_output_dir,
    run_to_completion,
    create_table_feed,
)
from footfall.sinks.counts import VisitorBitmapTable
from footfall.sinks.files import Location
from footfall.sinks.scratch import materialize_parquet
from footfall.sources.tables import iter_daily_loads, read_table
from footfall.streaming.traffic import (
    BitmapVisitorsJob,
    SlidingVisitorsJob,
    UniqueVisitorsJob,
)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users with a page view in each hour."""
    return visitors.count_visitors(read_table(spark, data_dir, "user_behavior"))


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly visitors in historical data using the streaming bitmap job's method."""
    bitmaps = visitors.build_visitor_bitmaps(
        read_table(spark, data_dir, "user_behavior")
    )
    return count_bits(bitmaps, ["window_end"], "visitors")


def bitmap_size_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly visitor undercount for five bitmap sizes."""
    return visitors.measure_bitmap_undercount(
        read_table(spark, data_dir, "user_behavior")
    )


def running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's running bitmap visitor count after every view, in event-time order."""
    return visitors.compute_running_visitor_counts(
        read_table(spark, data_dir, "user_behavior")
    )


def unique_visitors_late_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many visitors each hourly streaming count misses by dropping late views."""
    return visitors.measure_late_visitor_loss(
        read_table(spark, data_dir, "user_behavior")
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each day's cohort of new visitors."""
    return visitors.retention(read_table(spark, data_dir, "user_behavior"))


def traffic_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dashboard table of hourly and daily views and visitors, partitioned by day."""
    summary = visitors.summarize_traffic(read_table(spark, data_dir, "user_behavior"))
    with_day = summary.withColumn("event_day", utc_day("period_start"))
    return materialize_parquet(
        with_day, f"{resolve_output_dir(spark, output)}/traffic", "event_day"
    ).drop("event_day")


def visitor_bitmap_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge one load per arrival day into a bitmap table, then count hourly and daily visitors."""
    table = VisitorBitmapTable(
        Location(spark, resolve_output_dir(spark, output)) / "bitmaps"
    )
    page_views = views(read_table(spark, data_dir, "user_behavior"), "user_id", "ts")
    for _, daily_load in iter_daily_loads(page_views, "user_id", "behavior", "ts"):
        table.add(visitors.build_visitor_bitmaps(daily_load))
    hourly = table.visitors(HOUR).select(lit("hour").alias("grain"), "*")
    return hourly.union(table.visitors(DAY).select(lit("day"), "*"))


def unique_visitors_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the exact visitor streaming job to completion over the raw behaviour lines."""
    return run_to_completion(
        UniqueVisitorsJob, spark, create_table_feed(data_dir, "behavior_lines"), output
    )


def bitmap_visitors_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the bitmap visitor streaming job to completion over the raw behaviour lines."""
    return run_to_completion(
        BitmapVisitorsJob, spark, create_table_feed(data_dir, "behavior_lines"), output
    )


def stream_sliding_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream exact visitor counts over a one-hour window that slides every five minutes."""
    return run_to_completion(
        SlidingVisitorsJob, spark, create_table_feed(data_dir, "user_behavior"), output
    )
