"""Daily ad click capping and statistics on the clicks within the cap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from footfall.analytics.events import PURCHASE, filter_not_null, is_behavior
from footfall.functions.times import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    period_end,
    utc_day,
)
from footfall.operators.ranking import take_top_n_per_group
from footfall.operators.sliding import SlidingWindow, build_row_spans, count_per_window
from footfall.operators.timeline import Previous, RunningCount, Timeline

# Maximum clicks per user, ad and day, and the warning for the first click over that limit.
DAILY_CLICK_CAP = 100
CAP_WARNING = "Click over {cap} times today."

CAP_GROUP_KEYS = ("user_id", "ad_id", "event_day")
PROVINCE_WINDOW = SlidingWindow(HOUR, 5 * SECOND)
TOP_ADS = 3
CANDIDATE_CAPS = (5, 10, 20, 50, 100, 200)

PASS, WARN, DROP = "pass", "warn", "drop"


def dated_clicks(click_log: DataFrame) -> DataFrame:
    """Drop clicks with a null user, ad or timestamp, and add the UTC ``event_day``."""
    return filter_not_null(click_log, "user_id", "ad_id", "ts").withColumn(
        "event_day", utc_day("ts")
    )


def cap_status(click_no: Column, cap: int) -> Column:
    """Return ``PASS`` for clicks within the cap, ``WARN`` for the next and ``DROP`` for the rest."""
    return when(click_no <= cap, PASS).when(click_no == cap + 1, WARN).otherwise(DROP)


def tag_clicks(
    click_log: DataFrame,
    cap: int = DAILY_CLICK_CAP,
    day_of: str | None = "ts",
    order: Sequence[str] = ("ts", "seq"),
) -> DataFrame:
    """Add a running ``click_no`` per user, ad and day, and the resulting cap ``status``.

    The count resets at UTC midnight of the ``day_of`` column, or never if ``day_of`` is ``None``.
    """
    day = utc_day(day_of) if day_of else lit(None).cast("date")
    timeline = Timeline.of(
        dated_clicks(click_log).withColumn("event_day", day), CAP_GROUP_KEYS, order
    )
    numbered = timeline.scan(click_no=RunningCount()).rows
    return numbered.withColumn("status", cap_status(col("click_no"), cap))


def build_cap_warnings(
    tagged_clicks: DataFrame, cap: int = DAILY_CLICK_CAP
) -> DataFrame:
    """Build a warning for each tagged click that is the first to exceed the cap."""
    message = lit(CAP_WARNING.format(cap=cap)).alias("msg")
    return tagged_clicks.filter(col("status") == WARN).select(
        "seq", "user_id", "ad_id", "ts", message
    )


def filter_clicks_within_cap(
    click_log: DataFrame, cap: int = DAILY_CLICK_CAP
) -> DataFrame:
    """Keep clicks within the cap. Cheaper than tagging, as hot keys are trimmed before the shuffle."""
    return take_top_n_per_group(
        dated_clicks(click_log), CAP_GROUP_KEYS, ["ts", "seq"], cap, "click_no"
    )


def count_clicks_per_group(click_log: DataFrame) -> DataFrame:
    """Count ``clicks`` per user, ad and day, without applying the cap."""
    return (
        dated_clicks(click_log).groupBy(*CAP_GROUP_KEYS).agg(count("*").alias("clicks"))
    )


def find_users_over_cap(click_log: DataFrame, cap: int = DAILY_CLICK_CAP) -> DataFrame:
    """Find the users over the cap each day, with the number of affected ads as ``capped_ads``."""
    over_cap = count_clicks_per_group(click_log).filter(col("clicks") > cap)
    return over_cap.groupBy("event_day", "user_id").agg(count("*").alias("capped_ads"))


def count_clicks_per_province(
    click_log: DataFrame,
    cap: int = DAILY_CLICK_CAP,
    window: SlidingWindow = PROVINCE_WINDOW,
) -> DataFrame:
    """Count clicks within the cap per province and sliding window.

    Clicks with a null province still count toward the cap.
    """
    spans = build_row_spans(
        filter_not_null(filter_clicks_within_cap(click_log, cap), "province"),
        ["province"],
        window,
    )
    return count_per_window(spans, ["province"], window, "clicks")


def rank_ads_per_province(
    click_log: DataFrame,
    cap: int = DAILY_CLICK_CAP,
    period: timedelta = HOUR,
    top_n: int = TOP_ADS,
) -> DataFrame:
    """Return the top ads per province and period, ranked by clicks within the cap."""
    counts = (
        filter_not_null(filter_clicks_within_cap(click_log, cap), "province")
        .groupBy(period_end("ts", period).alias("window_end"), "province", "ad_id")
        .agg(count("*").alias("clicks"), count_distinct("user_id").alias("clickers"))
    )
    ranked = take_top_n_per_group(
        counts, ["window_end", "province"], [desc("clicks"), "ad_id"], top_n
    )
    return ranked.select(
        "window_end", "province", "rank_no", "ad_id", "clicks", "clickers"
    )


def build_warnings_by_arrival_day(
    click_log: DataFrame, cap: int = DAILY_CLICK_CAP
) -> DataFrame:
    """Reproduce the warnings of a streaming job whose counters reset at midnight in arrival time."""
    group_keys = ["user_id", "ad_id", "arrival_day"]
    clicks = filter_not_null(click_log, "user_id", "ad_id").select(
        "user_id", "ad_id", utc_day("received_at").alias("arrival_day"), "seq"
    )
    warning_clicks = take_top_n_per_group(
        clicks, group_keys, ["seq"], cap + 1, "click_no"
    ).filter(col("click_no") == cap + 1)
    blocked_counts = clicks.groupBy(*group_keys).agg(
        (count("*") - cap).alias("blocked_clicks")
    )
    return warning_clicks.join(
        blocked_counts.filter(col("blocked_clicks") > 0), group_keys
    ).select(
        *group_keys,
        col("seq").alias("warn_seq"),
        "blocked_clicks",
        lit(CAP_WARNING.format(cap=cap)).alias("msg"),
    )


def compare_caps(
    click_log: DataFrame, caps: Sequence[int] = CANDIDATE_CAPS
) -> DataFrame:
    """Count passed clicks, blocked clicks, warnings and warned users per day and candidate cap."""
    excess = greatest(col("clicks") - col("cap"), lit(0))
    return (
        count_clicks_per_group(click_log)
        .withColumn("cap", explode(lit(list(caps))))
        .groupBy("event_day", "cap")
        .agg(
            F.sum(col("clicks") - excess).alias("passed"),
            F.sum(excess).alias("blocked"),
            count_if(excess > 0).alias("warnings"),
            count_distinct(when(excess > 0, col("user_id"))).alias("warned_users"),
        )
    )


def attribute_purchases(
    behavior: DataFrame,
    click_log: DataFrame,
    cap: int = DAILY_CLICK_CAP,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Attribute each purchase to the user's last within-cap click less than ``lookback`` before it.

    Clicks and purchases are unioned into one timeline per user to avoid a many-to-many join.
    """
    purchases = filter_not_null(
        behavior.filter(is_behavior(PURCHASE)), "user_id", "ts"
    ).select(
        "user_id",
        "ts",
        lit(1).alias("is_purchase"),
        "seq",
        col("item_id").alias("subject"),
    )

    def union_with_purchases(clicks: DataFrame) -> DataFrame:
        return purchases.union(clicks.select("user_id", "ts", lit(0), "seq", "ad_id"))

    timeline = Timeline.of(
        union_with_purchases(filter_clicks_within_cap(click_log, cap)),
        ["user_id"],
        ["ts", "is_purchase", "seq"],
        like=union_with_purchases(dated_clicks(click_log)),
    )
    click = when(col("is_purchase") == 0, struct("seq", "subject", "ts"))
    attributed_click = when(
        micros_between("click.ts", "ts") < to_micros(lookback), col("click")
    )
    return (
        timeline.scan(click=Previous(click))
        .rows.filter(col("is_purchase") == 1)
        .select(
            "seq",
            "user_id",
            col("subject").alias("item_id"),
            attributed_click["seq"].alias("click_seq"),
            attributed_click["subject"].alias("ad_id"),
            attributed_click["ts"].alias("click_ts"),
        )
    )
