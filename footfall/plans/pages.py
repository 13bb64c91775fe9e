"""Page rankings over the access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import pages
from footfall.plans.common import (
    resolve_output_dir,
    run_to_completion,
    create_table_feed,
)
from footfall.sinks.text import store_reports
from footfall.sources.tables import read_table
from footfall.streaming.rankings import HotPagesJob, LivePageReportsJob
from footfall.streaming.traffic import PageViewCountsJob


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL in ten-minute windows sliding every five seconds."""
    return pages.page_view_counts(read_table(spark, data_dir, "access_log"))


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three URLs by requests in ten-minute windows sliding every five seconds."""
    return pages.rank_pages(read_table(spark, data_dir, "access_log"))


def hot_pages_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Format each window's page ranking as a console report and write it to text files."""
    return store_reports(
        pages.format_page_reports(hot_pages(spark, data_dir)),
        resolve_output_dir(spark, output),
    )


def late_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ranking windows that each request reaches on time, revises or misses."""
    return pages.audit_lateness(read_table(spark, data_dir, "access_log"))


def page_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions that late requests make to previously published page counts."""
    return pages.compute_count_revisions(read_table(spark, data_dir, "access_log"))


def hot_pages_revised_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranks in each window where late requests change the initially published URL."""
    return pages.find_revised_ranks(read_table(spark, data_dir, "access_log"))


def hot_pages_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the streaming page ranking job to completion on the raw access lines."""
    return run_to_completion(
        HotPagesJob, spark, create_table_feed(data_dir, "access_lines"), output
    )


def hot_pages_live_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all streaming page reports, emitted on window close and after late requests."""
    return run_to_completion(
        LivePageReportsJob, spark, create_table_feed(data_dir, "access_log"), output
    )


def stream_page_view_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream requests and upsert counts per URL and ten-minute sliding window into a table."""
    return run_to_completion(
        PageViewCountsJob, spark, create_table_feed(data_dir, "access_log"), output
    )
