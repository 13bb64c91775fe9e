"""Daily report of suspicious users, built from the ad click, login and behavior logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from footfall.analytics.ads import DAILY_CLICK_CAP, find_users_over_cap
from footfall.analytics.audiences import AUDIENCE_KEYS, with_event_day
from footfall.analytics.events import views
from footfall.analytics.logins import QUICK_RETRY_INTERVAL, failure_pairs
from footfall.functions.times import utc_day


def build_daily_risk_report(
    click_log: DataFrame,
    logins: DataFrame,
    behavior: DataFrame,
    cap: int = DAILY_CLICK_CAP,
    retry_interval: timedelta = QUICK_RETRY_INTERVAL,
) -> DataFrame:
    """Return each day's users over the click cap or with a login warning, and their view counts."""
    login_warnings = (
        failure_pairs(logins, retry_interval)
        .filter("within_bound")
        .groupBy(utc_day("last_fail_ts").alias("event_day"), "user_id")
        .agg(count("*").alias("login_warnings"))
    )
    view_counts = (
        with_event_day(views(behavior))
        .groupBy(*AUDIENCE_KEYS)
        .agg(count("*").alias("views"))
    )
    metrics = find_users_over_cap(click_log, cap)
    for df in (login_warnings, view_counts):
        metrics = metrics.unionByName(df, allowMissingColumns=True)
    metric_cols = ("capped_ads", "login_warnings", "views")
    return (
        metrics.groupBy(*AUDIENCE_KEYS)
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols])
        .filter((col("capped_ads") > 0) | (col("login_warnings") > 0))
    )
