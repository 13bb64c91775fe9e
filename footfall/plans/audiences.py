"""Queries that compare the viewer and ad clicker audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import audiences
from footfall.analytics.events import views
from footfall.plans.common import resolve_output_dir
from footfall.sinks.scratch import materialize_parquet
from footfall.sources.tables import read_table


def _read_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audiences.get_daily_audience(
        views(read_table(spark, data_dir, "user_behavior"))
    )


def _read_daily_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audiences.get_daily_audience(read_table(spark, data_dir, "ad_click_log"))


def audience_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who both viewed an item and clicked an ad, per day."""
    return audiences.in_both(
        _read_daily_viewers(spark, data_dir), _read_daily_clickers(spark, data_dir)
    )


def audience_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who viewed an item but did not click an ad, per day."""
    return audiences.subtract_audience(
        _read_daily_viewers(spark, data_dir), _read_daily_clickers(spark, data_dir)
    )


def audience_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who viewed an item or clicked an ad, per day."""
    return audiences.union_audiences(
        viewed=_read_daily_viewers(spark, data_dir),
        clicked=_read_daily_clickers(spark, data_dir),
    )


def audience_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the viewer audience partitioned by day, and return those users' same-day ad clicks."""
    viewers = materialize_parquet(
        _read_daily_viewers(spark, data_dir),
        f"{resolve_output_dir(spark, output)}/viewers",
        "event_day",
    )
    clicks = audiences.filter_by_audience(
        read_table(spark, data_dir, "ad_click_log"), viewers
    )
    return clicks.select("seq", "event_day", "user_id", "ad_id", "audience_size")


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared, exclusive and combined viewers for each pair of categories."""
    return audiences.compute_category_overlap(
        read_table(spark, data_dir, "user_behavior")
    )
