"""Session, navigation and purchase analytics over the behaviour and access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import journeys
from footfall.plans.common import (
    resolve_output_dir,
    run_to_completion,
    create_table_feed,
)
from footfall.sinks.files import Location
from footfall.sinks.scratch import Stage, passing_stages
from footfall.sinks.tables import UpsertTable
from footfall.sources import formats
from footfall.sources.tables import LINE_SCHEMA, read_table
from footfall.streaming.matching import AbandonedCartsJob, ClicksAfterViewJob

_PAGE_VISITS_SCHEMA = (
    "event_day date, url string, requests bigint, entries bigint, exits bigint, bounces bigint, "
    "dwell_seconds bigint"
)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap."""
    return journeys.build_sessions(read_table(spark, data_dir, "user_behavior"))


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items most often viewed immediately after each item."""
    return journeys.rank_next_items(read_table(spark, data_dir, "user_behavior"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased items for each item, with confidence and lift."""
    return journeys.find_co_purchased_items(
        read_table(spark, data_dir, "user_behavior")
    )


def page_visits_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily entries, exits, bounces and dwell time per page from raw access lines.

    Results are written to the ``visits`` table and malformed lines to ``quarantine``. Rerunning
    with the same ``output`` writes only the changes since the previous run.
    """
    output_dir = Location(spark, resolve_output_dir(spark, output))
    visits = UpsertTable(
        output_dir / "visits", _PAGE_VISITS_SCHEMA, ["event_day", "url"]
    )
    quarantine = UpsertTable(
        output_dir / "quarantine", f"{LINE_SCHEMA}, reason string", ["seq"]
    )
    with passing_stages():
        parsed_lines = Stage(
            formats.ACCESS.parse(read_table(spark, data_dir, "access_lines"))
        ).rows
        for table, df in (
            (quarantine, parsed_lines.filter("reason IS NOT NULL")),
            (
                visits,
                journeys.compute_page_session_stats(
                    parsed_lines.filter("reason IS NULL")
                ),
            ),
        ):
            table.replace(table.read(), df, len(table.batch_ids()))
    return visits.read()


def view_cart_buy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per item at each ordered funnel step: view, add to cart, purchase."""
    return journeys.build_purchase_funnel(read_table(spark, data_dir, "user_behavior"))


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit streaming alerts for cart additions with no matching purchase within 30 minutes."""
    return run_to_completion(
        AbandonedCartsJob, spark, create_table_feed(data_dir, "user_behavior"), output
    )


def stream_clicks_after_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match two streams to find ad clicks whose user viewed an item in the preceding hour."""
    click_feed = create_table_feed(data_dir, "ad_click_log")
    behavior_feed = create_table_feed(data_dir, "user_behavior")
    return run_to_completion(
        ClicksAfterViewJob, spark, click_feed, output, behavior_feed=behavior_feed
    )
