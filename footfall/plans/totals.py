"""Running and current totals per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics.totals import running_totals
from footfall.plans.common import run_to_completion, create_table_feed
from footfall.sources.tables import read_table
from footfall.streaming.totals import KeyTotalsJob, RunningSumJob


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value with the running total for its key."""
    return running_totals(read_table(spark, data_dir, "keyed_values"))


def running_sum_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all keyed values and compute the running total per key."""
    return run_to_completion(
        RunningSumJob, spark, create_table_feed(data_dir, "keyed_values"), output
    )


def stream_key_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream keyed values and upsert each key's current total into a table."""
    return run_to_completion(
        KeyTotalsJob, spark, create_table_feed(data_dir, "keyed_values"), output
    )
