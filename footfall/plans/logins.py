"""Pattern detection over the login logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import logins
from footfall.analytics.risk import build_daily_risk_report
from footfall.plans.common import run_to_completion, create_table_feed
from footfall.sources.tables import read_table
from footfall.streaming.logins import LoginFailJob, LoginLockoutJob, LoginSequenceJob


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of consecutive failures per user, flagging those under three seconds apart."""
    return logins.failure_pairs(read_table(spark, data_dir, "login_log"))


def login_next_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each failure with the same user's next failure, skipping intervening events."""
    return logins.next_failures(read_table(spark, data_dir, "login_log"))


def login_fail_then_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of consecutive failures eventually followed by three successful logins."""
    return logins.pairs_then_successes(read_table(spark, data_dir, "login_log"))


def login_fail_not_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of consecutive failures immediately followed by a non-failure event."""
    return logins.ended_runs(read_table(spark, data_dir, "login_log"))


def login_fail_runs(spark: SparkSession, data_dir: str, length: int = 3) -> DataFrame:
    """Find every sequence of ``length`` consecutive failures per user."""
    return logins.find_consecutive_failures(
        read_table(spark, data_dir, "login_log"), length
    )


def login_fail_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match two failures, optionally three successes, a non-failure and then a later failure."""
    return logins.find_failure_sequences(read_table(spark, data_dir, "login_log")).drop(
        "closing_ts"
    )


def login_spray_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with failed logins on ten or more accounts in a one-hour sliding window."""
    return logins.detect_password_spraying(read_table(spark, data_dir, "login_log"))


def login_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins from a new IP immediately after three or more failures."""
    return logins.detect_account_takeovers(read_table(spark, data_dir, "login_log"))


def daily_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users with ad or login warnings per day, along with their view counts."""
    table_names = ("ad_click_log", "login_log", "user_behavior")
    return build_daily_risk_report(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def login_fail_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all raw login lines and detect pairs of failures in quick succession."""
    return run_to_completion(
        LoginFailJob, spark, create_table_feed(data_dir, "login_lines"), output
    )


def login_sequence_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all raw login lines and detect the full login failure sequence."""
    return run_to_completion(
        LoginSequenceJob, spark, create_table_feed(data_dir, "login_lines"), output
    )


def stream_login_lockouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream login events and emit one lockout per run of five or more consecutive failures."""
    return run_to_completion(
        LoginLockoutJob, spark, create_table_feed(data_dir, "login_log"), output
    )
