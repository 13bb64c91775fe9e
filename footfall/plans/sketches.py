"""Approximate queries using compact stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from footfall.analytics import audiences, sketches
from footfall.analytics.events import views
from footfall.plans.common import (
    resolve_output_dir,
    run_to_completion,
    create_table_feed,
)
from footfall.sinks.scratch import materialize_parquet
from footfall.sources.tables import read_table
from footfall.streaming.traffic import ApproxVisitorsJob


def approx_unique_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate hourly unique visitors from a stream, using fixed-size state per hour."""
    return run_to_completion(
        ApproxVisitorsJob, spark, create_table_feed(data_dir, "user_behavior"), output
    )


def approx_rolling_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate rolling 24-hour unique visitors per category from stored hourly sketches."""
    hourly_sketches = sketches.build_hourly_category_sketches(
        read_table(spark, data_dir, "user_behavior")
    )
    return sketches.estimate_rolling_visitors(
        materialize_parquet(
            hourly_sketches, f"{resolve_output_dir(spark, output)}/sketches"
        )
    )


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with at least 0.5% of a day's views, without counting every item."""
    return sketches.find_frequent_items(read_table(spark, data_dir, "user_behavior"))


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate audience intersection and union sizes per category pair from stored sketches."""
    category_sketches = sketches.build_category_sketches(
        read_table(spark, data_dir, "user_behavior")
    )
    return sketches.estimate_category_overlap(
        materialize_parquet(
            category_sketches, f"{resolve_output_dir(spark, output)}/sketches"
        )
    )


def approx_audience_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check each day's ad clickers against a stored Bloom filter of that day's viewers."""
    viewers = audiences.get_daily_audience(
        views(read_table(spark, data_dir, "user_behavior"))
    )
    bloom_filters = materialize_parquet(
        sketches.build_bloom_filters(viewers),
        f"{resolve_output_dir(spark, output)}/filters",
    )
    clicks = audiences.with_event_day(read_table(spark, data_dir, "ad_click_log"))
    clickers = clicks.groupBy(*audiences.AUDIENCE_KEYS).agg(count("*").alias("clicks"))
    return sketches.probe_bloom_filters(clickers, bloom_filters)
