"""Anomaly scoring of login attempts against each account's history.

For each profile feature, an attempt's surprisal is ``-log2`` of the frequency of its value among
the account's *earlier* successful logins. Failed logins do not update the profile, so a sustained
attack never becomes the baseline. Later logins do not affect earlier scores, so an account takeover
cannot mask its first attempts. Accounts with little history are smoothed towards a prior based on
the earlier successful logins of all accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log,
    log2,
    struct,
    when,
)

from footfall.analytics.logins import build_account_timeline, is_success
from footfall.functions.times import SECOND, to_micros, micros_between, utc_hour_of_day
from footfall.operators.timeline import PrecedingMax, RunningCount, Timeline

PROFILE_FEATURES = ("hour", "address", "pace")
HOURS_PER_BUCKET = 3
INTERVAL_BUCKET_RATIO = 8
PRIOR_LOGINS = 2.0
NEW_ADDRESS_PROBABILITY = 0.25
TYPICAL_NUM_BUCKETS = 8


def extract_attempt_features(logins_df: DataFrame) -> DataFrame:
    """Return each attempt with its hour bucket, IP and bucketed time since the previous attempt."""
    lagged_df = (
        build_account_timeline(logins_df).scan(last_ts=PrecedingMax(col("ts"))).rows
    )
    interval_seconds = micros_between("last_ts", "ts") / to_micros(SECOND)
    features = {
        "hour": floor(utc_hour_of_day("ts") / HOURS_PER_BUCKET),
        "address": col("ip"),
        "pace": floor(log(float(INTERVAL_BUCKET_RATIO), interval_seconds + 1)),
    }
    feature_cols = [
        coalesce(features[name].cast("string"), lit("")).alias(name)
        for name in PROFILE_FEATURES
    ]
    return lagged_df.select("seq", "user_id", "ip", "event_type", "ts", *feature_cols)


def build_login_profiles(attempts_df: DataFrame) -> DataFrame:
    """Count successful ``logins`` per account, feature and value over all attempts."""
    unpivoted_df = attempts_df.filter(is_success()).unpivot(
        "user_id", list(PROFILE_FEATURES), "habit", "value"
    )
    return unpivoted_df.groupBy("user_id", "habit", "value").agg(
        F.count("*").alias("logins")
    )


def score_attempts(attempts_df: DataFrame) -> DataFrame:
    """Return each attempt with its per-feature surprisal in bits, and their sum as ``score``.

    Each attempt is exploded into eight counters: per account and global, both overall and for each
    feature. A single running count keyed by counter gives the history before the attempt in each.
    """
    scopes = {"own": col("user_id"), "shop": lit(0).cast("long")}
    dimensions = {
        "any": lit(""),
        **{feature: col(feature) for feature in PROFILE_FEATURES},
    }
    counter_keys = {
        f"{scope}_{dimension}": (scope_id.alias("owner"), value.alias("value"))
        for scope, scope_id in scopes.items()
        for dimension, value in dimensions.items()
    }
    counters = array(
        *[
            struct(lit(name).alias("tally"), *counter_keys[name])
            for name in counter_keys
        ]
    )
    exploded_df = attempts_df.select(
        "seq", "ts", is_success().alias("success"), inline(counters)
    )
    timeline = Timeline.of(exploded_df, ["tally", "owner", "value"], ["ts", "seq"])
    running_counts_df = timeline.scan(
        successes=RunningCount(col("success")), tries=RunningCount()
    ).rows

    def get_count(counter: str, count: Column) -> Column:
        return F.max(when(col("tally") == counter, count))

    previous_successes = col("successes") - col("success").cast("int")
    counts_df = running_counts_df.groupBy("seq").agg(
        *[
            get_count(counter, previous_successes).alias(counter)
            for counter in counter_keys
        ],
        get_count("shop_address", col("tries")).alias("address_tries"),
    )
    surprisals = {
        f"{feature}_surprise": _surprise(feature) for feature in PROFILE_FEATURES
    }
    scored_df = attempts_df.join(counts_df, "seq").withColumns(surprisals)
    score = sum(map(col, surprisals), lit(0.0)).alias("score")
    return scored_df.select(
        "seq", "user_id", "ip", "event_type", "ts", *surprisals, score
    )


def _surprise(feature: str) -> Column:
    global_count = col(f"shop_{feature}") + 1
    if feature == "address":
        # A legitimate user is unlikely to log in from an IP address where most attempts fail.
        prior = NEW_ADDRESS_PROBABILITY * global_count / col("address_tries")
    else:
        prior = global_count / (col("shop_any") + TYPICAL_NUM_BUCKETS)
    smoothed_count = col(f"own_{feature}") + PRIOR_LOGINS * prior
    return log2((col("own_any") + PRIOR_LOGINS) / smoothed_count)
