"""Click cap and ad statistics queries over the ad click logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.analytics import ads
from footfall.plans.common import (
    resolve_output_dir,
    run_to_completion,
    create_table_feed,
)
from footfall.sinks.scratch import materialize_parquet, write_parquet
from footfall.sources.tables import read_table
from footfall.streaming.ads import AdBlacklistJob, AdStatisticsJob
from footfall.streaming.billing import AdBillingJob


def ad_clicks_tagged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tag each click as pass, warn or drop; write passed clicks and warnings to separate tables."""
    output_dir = resolve_output_dir(spark, output)
    click_log = read_table(spark, data_dir, "ad_click_log")
    tagged = materialize_parquet(ads.tag_clicks(click_log), f"{output_dir}/tagged")
    passed = tagged.filter(col("status") == ads.PASS).select(*click_log.columns)
    write_parquet(passed, f"{output_dir}/passed")
    write_parquet(
        ads.build_cap_warnings(tagged).hint("rebalance"), f"{output_dir}/warnings"
    )
    return tagged.select("seq", "user_id", "ad_id", "ts", "click_no", "status")


def ad_clicks_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable clicks: the first 100 per user, ad and day."""
    passed = ads.filter_clicks_within_cap(read_table(spark, data_dir, "ad_click_log"))
    return passed.select("seq", "user_id", "ad_id", "province", "city", "ts")


def ad_blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user, ad and day that exceeds the cap in the historical data."""
    return ads.build_cap_warnings(
        ads.tag_clicks(read_table(spark, data_dir, "ad_click_log"))
    )


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks within the cap per province, in one-hour windows sliding every five seconds."""
    return ads.count_clicks_per_province(read_table(spark, data_dir, "ad_click_log"))


def ad_warnings_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blacklist warnings of a live run with counters reset at midnight collector time."""
    return ads.build_warnings_by_arrival_day(
        read_table(spark, data_dir, "ad_click_log")
    )


def ad_cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks and users that each of six daily caps would block."""
    return ads.compare_caps(read_table(spark, data_dir, "ad_click_log"))


def hot_ads_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked ads per province and hour, after applying the cap."""
    return ads.rank_ads_per_province(read_table(spark, data_dir, "ad_click_log"))


def ad_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last passed ad click in the prior 24 hours, if any."""
    behavior = read_table(spark, data_dir, "user_behavior")
    return ads.attribute_purchases(
        behavior, read_table(spark, data_dir, "ad_click_log")
    )


def ad_statistics_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all raw click lines, apply the cap and count clicks per province."""
    return run_to_completion(
        AdStatisticsJob, spark, create_table_feed(data_dir, "ad_click_lines"), output
    )


def ad_daily_billing_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cap: int = ads.DAILY_CLICK_CAP,
) -> DataFrame:
    """Stream the click log and compute billing, resetting the cap at midnight collector time."""
    return run_to_completion(
        AdBillingJob,
        spark,
        create_table_feed(data_dir, "ad_click_log"),
        output,
        cap=cap,
    )


def ad_blacklist_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all raw click lines, apply the cap and return the warnings."""
    return run_to_completion(
        AdBlacklistJob, spark, create_table_feed(data_dir, "ad_click_lines"), output
    )
