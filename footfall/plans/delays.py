"""Arrival delay queries across the four logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import delays
from footfall.sources.tables import read_table

LOGS = ("user_behavior", "access_log", "ad_click_log", "login_log")


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per log that would be late under each of eight watermark delays."""
    return delays.count_late_rows_by_watermark_delay(
        {name: read_table(spark, data_dir, name) for name in LOGS}
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of event arrival delay per log and day."""
    return delays.compute_delay_quantiles(
        {name: read_table(spark, data_dir, name) for name in LOGS}
    )
