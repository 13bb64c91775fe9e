"""Ingestion of raw logs into typed tables.

Loads are incremental: rerunning with the same ``output`` ingests only new files. The settings are
``text_dir`` (read a directory of plain-text log files instead of the stored lines), ``strict``
(fail on a malformed line) and, for the access log, ``zone`` (the time zone of its timestamps).
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics.quality import count_ingested_lines, find_malformed_lines
from footfall.plans.common import (
    create_job,
    resolve_output_dir,
    report,
    create_table_feed,
)
from footfall.sinks.scratch import materialize_parquet
from footfall.sources import formats
from footfall.sources.feeds import FileFeed
from footfall.sources.tables import read_table, table_path
from footfall.streaming.consumers import ConsumerGroupsJob
from footfall.streaming.ingestion import (
    IngestAccessLogJob,
    IngestAdClicksJob,
    IngestBehaviorJob,
    IngestBehaviorTopicJob,
    IngestJob,
    IngestLoginsJob,
)

LINE_TABLES = {
    "behavior_lines": formats.BEHAVIOR,
    "access_lines": formats.ACCESS,
    "ad_click_lines": formats.AD_CLICK,
    "login_lines": formats.LOGIN,
}


def ingest_behavior(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings: Any
) -> DataFrame:
    """Load the well-formed behaviour lines into a typed table and return it."""
    return _run_ingest_job(
        IngestBehaviorJob, spark, data_dir, "behavior_lines", output, **settings
    )


def ingest_behavior_topic(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings: Any
) -> DataFrame:
    """Load the deduplicated, well-formed behaviour messages into a typed table and return it."""
    return _run_ingest_job(
        IngestBehaviorTopicJob, spark, data_dir, "behavior_topic", output, **settings
    )


def consumer_group_resume_job(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings: Any
) -> DataFrame:
    """Deliver each consumer group's topic backlog exactly once and return each group's progress."""
    feed = create_table_feed(data_dir, "behavior_topic")
    settings.setdefault("committed", table_path(data_dir, "consumer_offsets"))
    return create_job(ConsumerGroupsJob, spark, feed, output, **settings).catch_up()


def ingest_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings: Any
) -> DataFrame:
    """Load the well-formed access log lines into a typed table and return it."""
    return _run_ingest_job(
        IngestAccessLogJob, spark, data_dir, "access_lines", output, **settings
    )


def ingest_ad_clicks(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings: Any
) -> DataFrame:
    """Load the well-formed ad click lines into a typed table and return it."""
    return _run_ingest_job(
        IngestAdClicksJob, spark, data_dir, "ad_click_lines", output, **settings
    )


def ingest_logins(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings: Any
) -> DataFrame:
    """Load the well-formed login lines into a typed table and return it."""
    return _run_ingest_job(
        IngestLoginsJob, spark, data_dir, "login_lines", output, **settings
    )


def _run_ingest_job(
    job: type[IngestJob],
    spark: SparkSession,
    data_dir: str,
    table: str,
    output: str | None,
    text_dir: str | None = None,
    **settings: Any,
) -> DataFrame:
    feed = (
        FileFeed(text_dir, text=True)
        if text_dir
        else create_table_feed(data_dir, table)
    )
    return create_job(job, spark, feed, output, **settings).catch_up()


def ingest_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from all four logs with their reasons, and write per-log totals."""
    output_dir = resolve_output_dir(spark, output)
    logs = {name: read_table(spark, data_dir, name) for name in LINE_TABLES}
    malformed_lines = materialize_parquet(
        find_malformed_lines(logs, LINE_TABLES), f"{output_dir}/quarantine", "log_name"
    )
    report(
        spark, f"{output_dir}/totals.json", count_ingested_lines(logs, malformed_lines)
    )
    return malformed_lines
