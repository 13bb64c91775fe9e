"""User journey analytics: sessions, item transitions, co-purchases and the purchase funnel."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from footfall.analytics.events import (
    CART,
    PURCHASE,
    VIEW,
    SESSION_GAP,
    filter_not_null,
    is_behavior,
    views,
)
from footfall.functions.times import (
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    utc_day,
)
from footfall.operators.companions import rank_cooccurring_items
from footfall.operators.ranking import take_top_n_per_group
from footfall.operators.skew import SkewJoin
from footfall.operators.timeline import (
    PrecedingMax,
    Following,
    Previous,
    RunningCount,
    Timeline,
)
from footfall.sinks.scratch import Stage


def build_sessions(behavior: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session. Inactivity of ``gap`` or more ends a session."""
    timeline = Timeline.of(
        filter_not_null(behavior, "user_id", "ts"), ["user_id"], ["ts", "seq"]
    )
    is_new_session = micros_between("last_seen", "ts") >= to_micros(gap)
    sessionized = timeline.scan(last_seen=PrecedingMax(col("ts"))).scan(
        visit=RunningCount(is_new_session)
    )
    return (
        sessionized.rows.groupBy("user_id", "visit")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("actions"),
            count_if(is_behavior(VIEW)).alias("views"),
            count_if(is_behavior(PURCHASE)).alias("purchases"),
            count_distinct("item_id").alias("distinct_items"),
        )
        .drop("visit")
    )


def compute_page_session_stats(
    requests: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute requests, entries, exits, bounces and dwell time per UTC day and URL.

    Sessions are keyed by IP address, end after inactivity of ``gap`` or more, and can span midnight.
    Dwell time is the time until the next request in the same session.
    """
    timeline = Timeline.of(
        requests.select("seq", "ip", "url", "ts"), ["ip"], ["ts", "seq"]
    )
    with_neighbours = timeline.scan(
        before=Previous(col("ts")), after=Following(col("ts"))
    ).rows
    dwell_micros = when(
        micros_between("ts", "after") < to_micros(gap), micros_between("ts", "after")
    )
    is_entry = coalesce(micros_between("before", "ts") >= to_micros(gap), lit(True))
    return with_neighbours.groupBy(utc_day("ts").alias("event_day"), "url").agg(
        count("*").alias("requests"),
        count_if(is_entry).alias("entries"),
        count_if(dwell_micros.isNull()).alias("exits"),
        count_if(is_entry & dwell_micros.isNull()).alias("bounces"),
        floor_div(F.sum(zeroifnull(dwell_micros)), to_micros(SECOND)).alias(
            "dwell_seconds"
        ),
    )


def find_co_purchased_items(behavior: DataFrame, top_n: int = 5) -> DataFrame:
    """Find the items most often bought in the same basket as each item, with confidence and lift.

    A basket is the set of items that one user buys on one UTC day.
    """
    purchases = filter_not_null(
        behavior.filter(col("behavior") == PURCHASE), "user_id", "item_id", "ts"
    )
    basket = struct("user_id", utc_day("ts").alias("day")).alias("basket")
    basket_items = Stage(
        purchases.select(basket, col("item_id").alias("item")).distinct(),
        baskets=count_distinct("basket"),
    )
    item_counts = Stage(basket_items.rows.groupBy("item").count())
    ranked_pairs = Stage(rank_cooccurring_items(basket_items.rows, top_n)).rows
    total_baskets = basket_items.measures["baskets"]
    basket_items.discard()
    with_counts = ranked_pairs
    for join_key in ("item", "other"):
        renamed_counts = item_counts.rows.toDF(join_key, f"with_{join_key}")
        with_counts = SkewJoin(ranked_pairs, [join_key]).join(
            with_counts, renamed_counts, table_bytes=item_counts.bytes
        )
    confidence = col("shared") / col("with_item")
    other_support = try_divide("with_other", lit(total_baskets))
    return with_counts.select(
        col("item").alias("item_id"),
        "rank_no",
        col("other").alias("other_item_id"),
        col("shared").alias("baskets"),
        confidence.alias("confidence"),
        (confidence / other_support).alias("lift"),
    )


def count_transitions(
    df: DataFrame, visitor_col: str, node_col: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count direct in-session transitions from ``src`` to a different node ``dst`` as ``weight``."""
    timeline = Timeline.of(df, [visitor_col], ["ts", "seq"])
    with_previous = timeline.scan(
        before=Previous(struct(col(node_col).alias("place"), "ts"))
    ).rows
    return (
        with_previous.filter(col("before.place") != col(node_col))
        .filter(micros_between("before.ts", "ts") < to_micros(gap))
        .groupBy(col("before.place").alias("src"), col(node_col).alias("dst"))
        .agg(count("*").alias("weight"))
    )


def rank_next_items(
    behavior: DataFrame, top_n: int = 5, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """For each item, rank the other items most often viewed next in the same session."""
    transitions = count_transitions(
        views(behavior, "user_id", "item_id", "ts"), "user_id", "item_id", gap
    )
    return take_top_n_per_group(
        transitions, ["src"], [desc("weight"), "dst"], top_n
    ).select(
        col("src").alias("item_id"),
        "rank_no",
        col("dst").alias("next_item_id"),
        col("weight").alias("moves"),
    )


def build_purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count the users per item who reach each funnel step in order: view, add to cart, purchase."""
    funnel_events = filter_not_null(behavior, "user_id", "item_id", "ts").filter(
        col("behavior").isin(VIEW, CART, PURCHASE)
    )
    scanned = Timeline.of(funnel_events, ["user_id", "item_id"], ["ts", "seq"]).scan(
        viewed_before=Previous(when(is_behavior(VIEW), True)),
        bought_after=Following(when(is_behavior(PURCHASE), True)),
    )
    is_cart_after_view = is_behavior(CART) & col("viewed_before")
    user_flags = scanned.rows.groupBy("user_id", "item_id").agg(
        bool_or(is_behavior(VIEW)).alias("viewers"),
        bool_or(is_cart_after_view).alias("carted"),
        bool_or(is_cart_after_view & col("bought_after")).alias("bought"),
    )
    step_counts = [
        count_if(name).alias(name) for name in ("viewers", "carted", "bought")
    ]
    return user_flags.filter("viewers").groupBy("item_id").agg(*step_counts)
