"""Graph analytics on the logs: attack campaigns, click rings and browsing paths."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from footfall.analytics.events import SESSION_GAP, filter_not_null, views
from footfall.analytics.journeys import count_transitions
from footfall.analytics.logins import failed
from footfall.operators.graphs import (
    bipartite_core,
    connected_components,
    hop_distances,
    page_rank,
)
from footfall.operators.skew import join_skewed
from footfall.sinks.scratch import Stage


def find_attack_clusters(logins: DataFrame) -> DataFrame:
    """Cluster accounts that are connected by failed logins from shared IP addresses.

    Each IP is represented by its smallest account id, so a gateway shared by a million
    accounts adds a million edges rather than one per pair of accounts.
    """
    failures = filter_not_null(logins.filter(failed()), "user_id", "ip")
    account_ips = Stage(failures.select("user_id", "ip").distinct())
    hubs = account_ips.rows.groupBy("ip").agg(F.min("user_id").alias("hub"))
    edges = Stage(
        join_skewed(
            account_ips.rows, hubs, ["ip"], table_bytes=account_ips.bytes
        ).select(col("user_id").alias("src"), col("hub").alias("dst"))
    )
    account_ips.discard()

    hub_ip_count = count_if(col("src") == col("dst")).alias("addresses")
    members = Stage(
        edges.rows.groupBy(col("src").alias("node"))
        .agg(hub_ip_count)
        .join(connected_components(edges.rows), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    edges.discard()

    clusters = members.rows.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("accounts"),
        F.sum("addresses").alias("addresses"),
    )
    accounts = members.rows.select(col("node").alias("user_id"), "component")
    return join_skewed(accounts, clusters, ["component"]).drop("component")


def detect_click_rings(
    click_log: DataFrame, min_clicks: int = 3, min_degree: int = 3
) -> DataFrame:
    """Find the k-core of the bipartite graph of users and the ads they click repeatedly."""
    edges = (
        filter_not_null(click_log, "user_id", "ad_id")
        .groupBy("user_id", "ad_id")
        .agg(count("*").alias("clicks"))
        .filter(col("clicks") >= min_clicks)
    )
    return bipartite_core(
        edges, {"user_id": "user_links", "ad_id": "ad_links"}, min_degree
    )


def compute_item_pagerank(
    behavior: DataFrame, damping: float = 0.85, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the PageRank of every viewed item over the item-to-item transition graph."""
    page_views = views(behavior, "user_id", "item_id", "ts")
    transitions = count_transitions(page_views, "user_id", "item_id", gap)
    return page_rank(page_views.select("item_id"), transitions, damping).toDF(
        "item_id", "score"
    )


def compute_click_depth(
    access_log: DataFrame, home_url: str = "/", gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the fewest observed hops from the home page to each URL; null if unreachable."""
    requests = filter_not_null(access_log, "ip", "url", "ts")
    edges = Stage(count_transitions(requests, "ip", "url", gap).select("src", "dst"))
    urls = requests.select("url").distinct()
    depths = hop_distances(edges.rows, urls.filter(col("url") == home_url))
    edges.discard()
    return urls.join(depths.toDF("url", "depth"), "url", "left")
