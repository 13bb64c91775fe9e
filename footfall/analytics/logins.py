"""Detection of suspicious login sequences per account.

An account's events are ordered by event time, then by arrival. Any non-failure event, including one
with a null type, breaks a run of failures, and matches may overlap. Each pattern is matched with a
timeline scan, so a service account with millions of events is split across tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    create_map,
    explode,
    lit,
    struct,
    when,
)

from footfall.analytics.events import filter_not_null
from footfall.functions.times import HOUR, MINUTE, SECOND, to_micros, micros_between
from footfall.operators.skew import join_group_totals
from footfall.operators.sliding import (
    SlidingWindow,
    build_distinct_spans,
    build_row_spans,
    count_per_window,
)
from footfall.operators.timeline import Following, Previous, RunningCount, Timeline

# Values of the event_type column, and the text of a login warning.
FAILURE = "fail"
SUCCESS = "success"
LOGIN_WARNING = "login fail"

QUICK_RETRY_INTERVAL = 3 * SECOND
SUCCESSES_BETWEEN = 3
LOCKOUT_FAILURES = 5
SPRAY_WINDOW = SlidingWindow(HOUR, 5 * MINUTE)


def failed() -> Column:
    """Return a null-safe predicate matching failed logins."""
    return col("event_type").eqNullSafe(FAILURE)


def is_success() -> Column:
    """Return a null-safe predicate matching successful logins."""
    return col("event_type").eqNullSafe(SUCCESS)


def build_account_timeline(logins: DataFrame) -> Timeline:
    """Build an ordered timeline per account, dropping events with a null user or timestamp."""
    return Timeline.of(
        filter_not_null(logins, "user_id", "ts"), ["user_id"], ["ts", "seq"]
    )


def event_struct() -> Column:
    """Pack an event into a struct for lag and lead lookups. The structs compare in timeline order."""
    return struct("ts", "seq", failed().alias("failed"))


def is_consecutive_failure() -> Column:
    """Return a predicate matching failures whose previous event (``before``) also failed."""
    return failed() & col("before.failed")


def _failure_pair_columns() -> list[Column]:
    return [
        col("before.seq").alias("first_seq"),
        col("user_id"),
        col("before.ts").alias("first_fail_ts"),
        col("ts").alias("last_fail_ts"),
    ]


def failure_pairs(
    logins: DataFrame, within: timedelta = QUICK_RETRY_INTERVAL
) -> DataFrame:
    """Find all pairs of consecutive failures and flag those less than ``within`` apart."""
    pairs = find_consecutive_failures(logins, length=2)
    is_quick_retry = micros_between("first_fail_ts", "last_fail_ts") < to_micros(within)
    return pairs.withColumns(
        {"within_bound": is_quick_retry, "msg": lit(LOGIN_WARNING)}
    )


def find_consecutive_failures(logins: DataFrame, length: int = 3) -> DataFrame:
    """Find sequences of ``length`` consecutive failures. A run of n yields n - length + 1 matches."""
    return _find_failure_run_ends(logins, length).select(
        col("first.seq").alias("first_seq"),
        col("seq").alias("last_seq"),
        "user_id",
        col("first.ts").alias("first_fail_ts"),
        col("ts").alias("last_fail_ts"),
    )


def lockouts(logins: DataFrame, length: int = LOCKOUT_FAILURES) -> DataFrame:
    """Return one lockout per run of failures, triggered when the run reaches ``length``."""
    runs = _find_failure_run_ends(
        logins, length, failed_before_run=Previous(failed(), length)
    )
    return runs.filter(~col("failed_before_run").eqNullSafe(True)).select(
        col("first.seq").alias("first_seq"),
        "user_id",
        col("first.ts").alias("first_fail_ts"),
        col("seq").alias("lock_seq"),
        col("ts").alias("lock_ts"),
    )


def _find_failure_run_ends(
    logins: DataFrame, length: int, **scans: Previous
) -> DataFrame:
    """Return each row that ends ``length`` consecutive failures, with the earliest as ``first``."""
    if length < 2:
        raise ValueError(f"a run needs at least 2 failures, got {length}")
    scans["first"] = Previous(event_struct(), length - 1)
    is_run = failed() & col("first.failed")
    if length > 2:
        scans["pause"] = Previous(when(~failed(), event_struct()))
        is_run &= col("pause").isNull() | (col("pause") < col("first"))
    return build_account_timeline(logins).scan(**scans).rows.filter(is_run)


def next_failures(logins: DataFrame) -> DataFrame:
    """Pair each failure with the account's next failure and count the events between them."""
    numbered = build_account_timeline(logins).scan(event_no=RunningCount())
    failure = when(failed(), struct("seq", "ts", "event_no"))
    with_previous = numbered.scan(earlier=Previous(failure)).rows
    return with_previous.filter(failed() & col("earlier").isNotNull()).select(
        col("earlier.seq").alias("first_seq"),
        col("seq").alias("next_seq"),
        "user_id",
        col("earlier.ts").alias("first_fail_ts"),
        col("ts").alias("next_fail_ts"),
        (col("event_no") - col("earlier.event_no") - 1).alias("skipped"),
    )


def pairs_then_successes(
    logins: DataFrame, successes: int = SUCCESSES_BETWEEN
) -> DataFrame:
    """Find consecutive failure pairs followed, at any distance, by the given number of successes."""
    scanned = build_account_timeline(logins).scan(
        before=Previous(event_struct()),
        success=Following(when(is_success(), event_struct()), successes),
    )
    return scanned.rows.filter(
        is_consecutive_failure() & col("success").isNotNull()
    ).select(
        *_failure_pair_columns(),
        col("success.seq").alias("success_seq"),
        col("success.ts").alias("success_ts"),
    )


def ended_runs(logins: DataFrame) -> DataFrame:
    """Find consecutive failure pairs immediately followed by a non-failure event."""
    scanned = build_account_timeline(logins).scan(
        before=Previous(event_struct()),
        after=Following(struct("seq", "event_type", failed().alias("failed"))),
    )
    return scanned.rows.filter(is_consecutive_failure() & ~col("after.failed")).select(
        *_failure_pair_columns(),
        col("after.seq").alias("next_seq"),
        col("after.event_type").alias("next_event_type"),
    )


def find_failure_sequences(
    logins: DataFrame, successes: int = SUCCESSES_BETWEEN
) -> DataFrame:
    """Match two consecutive failures, optional successes, a non-failure, and then a later failure.

    Each pair is checked from two anchors: its second failure, and the nth success after it, where
    n is ``successes``. An anchor matches if the next event is a non-failure and a failure occurs
    later. ``closing_seq`` and ``closing_ts`` identify that failure, and ``with_successes``
    indicates which anchor matched.
    """
    with_neighbours = build_account_timeline(logins).scan(
        before=Previous(event_struct()),
        next_failed=Following(failed()),
        next_failure=Following(when(failed(), event_struct())),
    )
    closing_failure = when(~col("next_failed"), col("next_failure"))
    with_anchors = with_neighbours.scan(
        last_success=Following(
            when(is_success(), struct(closing_failure.alias("closing"))), successes
        )
    )
    closing_by_anchor = create_map(
        lit(False), closing_failure, lit(True), col("last_success.closing")
    )
    first_seq, *pair_columns = _failure_pair_columns()
    return (
        with_anchors.rows.filter(is_consecutive_failure())
        .select("*", explode(closing_by_anchor).alias("with_successes", "closing"))
        .filter(col("closing").isNotNull())
        .select(
            first_seq,
            "with_successes",
            *pair_columns,
            col("closing.seq").alias("closing_seq"),
            col("closing.ts").alias("closing_ts"),
        )
    )


def detect_account_takeovers(logins: DataFrame, min_failures: int = 3) -> DataFrame:
    """Flag an account's first successful login from an IP if it directly follows a run of failures."""
    numbered = build_account_timeline(logins).scan(event_no=RunningCount())
    scanned = numbered.scan(pause_no=Previous(when(~failed(), col("event_no")))).rows
    run_length = col("event_no") - 1 - coalesce("pause_no", lit(0))
    takeover_candidates = scanned.filter(
        is_success() & (run_length >= min_failures)
    ).select("seq", "user_id", "ip", "ts", run_length.alias("failures"))
    first_successes = (
        filter_not_null(logins.filter(is_success()), "user_id", "ts", "ip")
        .groupBy("user_id", "ip")
        .agg(F.min(struct("ts", "seq"))["seq"].alias("seq"))
    )
    return takeover_candidates.join(first_successes, "seq", "left_semi")


def detect_password_spraying(
    logins: DataFrame, window: SlidingWindow = SPRAY_WINDOW, min_accounts: int = 10
) -> DataFrame:
    """Find windows where one IP has failed logins on at least ``min_accounts`` distinct accounts."""
    failures = filter_not_null(logins.filter(failed()), "user_id", "ip", "ts")
    accounts_per_ip = failures.groupBy("ip").agg(
        count_distinct("user_id").alias("accounts")
    )
    candidate_ips = accounts_per_ip.filter(col("accounts") >= min_accounts).select("ip")
    attempts = join_group_totals(failures, candidate_ips, ["ip"], "left_semi")
    account_spans = build_distinct_spans(attempts, ["ip"], "user_id", window)
    account_counts = count_per_window(account_spans, ["ip"], window, "accounts")
    failure_counts = count_per_window(
        build_row_spans(attempts, ["ip"], window), ["ip"], window, "failures"
    )
    return account_counts.filter(col("accounts") >= min_accounts).join(
        failure_counts, ["window_end", "ip"]
    )
