"""Graph analyses of the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import networks
from footfall.sources.tables import read_table


def login_attack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by failed logins from shared IPs."""
    return networks.find_attack_clusters(read_table(spark, data_dir, "login_log"))


def click_farm_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect click fraud rings whose users each click three or more shared ads at least three times."""
    return networks.detect_click_rings(read_table(spark, data_dir, "ad_click_log"))


def item_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank over item-to-item browsing transitions."""
    return networks.compute_item_pagerank(read_table(spark, data_dir, "user_behavior"))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's shortest-path distance from the home page over observed transitions."""
    return networks.compute_click_depth(read_table(spark, data_dir, "access_log"))
