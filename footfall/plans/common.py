"""Shared helpers for running jobs on stored tables and writing their output."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.sinks.files import Location
from footfall.sinks.scratch import new_scratch_path
from footfall.sources.feeds import Feed, FileFeed
from footfall.sources.tables import table_path
from footfall.streaming.job import StreamJob

logger = logging.getLogger(__name__)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch path on shared storage."""
    output_dir = new_scratch_path(spark, "output") if output is None else str(output)
    logger.info("writing to %s", output_dir)
    return output_dir


def report(spark: SparkSession, path: str, metrics: dict[str, Any]) -> None:
    """Log the metrics and write them to a JSON file."""
    logger.info("%s: %s", path, metrics)
    Location(spark, path).publish_json(metrics)


def create_table_feed(data_dir: str, table_name: str) -> FileFeed:
    """Create a streaming source from a stored table."""
    return FileFeed(table_path(data_dir, table_name))


def create_job(
    job: type[StreamJob],
    spark: SparkSession,
    feed: Feed,
    output: str | None,
    **settings: Any,
) -> StreamJob:
    """Create a job that writes its tables and checkpoint under one output directory."""
    output_dir = resolve_output_dir(spark, output)
    return job(spark, feed, output_dir, f"{output_dir}/_checkpoint", **settings)


def run_to_completion(
    job: type[StreamJob],
    spark: SparkSession,
    feed: Feed,
    output: str | None,
    **settings: Any,
) -> DataFrame:
    """Run a streaming job over a bounded input and read back its output."""
    return create_job(job, spark, feed, output, **settings).finish()
