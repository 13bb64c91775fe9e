"""Streaming login warnings, using the same pattern matching as the batch analytics.

State is stored as event rows rather than one value per account, so an account's state does not have
to fit in a single task. Each batch searches only accounts with new activity and writes only their
changes.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from footfall.analytics import logins
from footfall.analytics.events import filter_not_null
from footfall.functions.times import SECOND, to_micros
from footfall.operators.lateness import add_event_clock
from footfall.operators.ranking import take_top_n_per_group
from footfall.operators.skew import join_group_totals
from footfall.operators.timeline import Previous, RunningCount
from footfall.sinks.tables import AppendOnlyTable, CompactingTable, UpsertTable
from footfall.sources import formats
from footfall.sources.tables import LINE_SCHEMA, SCHEMAS
from footfall.streaming.intake import LineValidator
from footfall.streaming.job import Batch, StreamJob
from footfall.streaming.spool import ExpiringBatchStore

_EVENT_SCHEMA = "seq bigint, user_id bigint, event_type string, ts timestamp"
_ACCOUNT_ORDER = ("user_id", "seq")
_WARNING_SCHEMA = (
    "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, msg string"
)


def _is_older_than(time_col: str, clock: int | None, age: timedelta) -> Column:
    """Return whether ``time_col`` is more than ``age`` behind ``clock``, or false if it is unset."""
    return (
        lit(False) if clock is None else unix_micros(time_col) < clock - to_micros(age)
    )


@dataclass(kw_only=True)
class LoginWarningJob(StreamJob):
    """Match login patterns in event-time order, dropping events more than ``disorder`` late.

    The watermark trails the event-time clock by ``disorder``. An event is *finalized* once it is
    behind the watermark, because no earlier event can still be accepted. A match is written in the
    batch that finalizes its last event.
    """

    disorder: timedelta = 3 * SECOND

    def open(self) -> None:
        self.intake = LineValidator(self.outputs)
        self._recent = ExpiringBatchStore(self.state / "recent_events", _EVENT_SCHEMA)

    @property
    def reach(self) -> timedelta:
        """The lookback period, measured from the clock, for events passed to :meth:`search`."""
        return self.disorder

    @abstractmethod
    def search(self, finalized_df: DataFrame, batch: Batch) -> DataFrame:
        """Return warnings for the events, with the time of each match's last event as ``closing_ts``."""

    def stream(self) -> DataFrame:
        return formats.LOGIN.parse(self.feed.stream(self.spark, LINE_SCHEMA))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        valid_df = self.intake.accept(batch_df, batch)
        if batch.clock is None:
            return
        lateness = coalesce(col("clock") - unix_micros("ts"), lit(0))
        on_time_df = add_event_clock(valid_df, start=batch.clock_before).filter(
            lateness <= to_micros(self.disorder)
        )
        on_time_df = batch.hold(on_time_df.select(*self._recent.columns))
        if not batch.is_last:
            retained_df = on_time_df.filter(
                ~_is_older_than("ts", batch.clock, self.reach)
            )
            self._recent.add(
                retained_df, batch, until=batch.clock + to_micros(self.reach)
            )

        buffered_df = self._recent.read(batch).filter(
            ~_is_older_than("ts", batch.clock_before, self.reach)
        )
        finalized_df = on_time_df.union(buffered_df).filter(
            _is_older_than("ts", batch.clock, self.disorder)
        )
        already_emitted = _is_older_than(
            "closing_ts", batch.clock_before, self.disorder
        )
        new_warnings_df = self.search(finalized_df, batch).filter(~already_emitted)
        self.warnings.write(
            new_warnings_df.withColumn("msg", lit(logins.LOGIN_WARNING)), batch.id
        )

    def result(self) -> DataFrame:
        return self.warnings.read()


@dataclass(kw_only=True)
class LoginFailJob(LoginWarningJob):
    """Warn about each pair of consecutive failed logins by a user less than ``within`` apart."""

    within: timedelta = logins.QUICK_RETRY_INTERVAL

    def open(self) -> None:
        super().open()
        self.warnings = AppendOnlyTable(
            self.outputs / "warnings", f"first_seq bigint, {_WARNING_SCHEMA}"
        )

    @property
    def reach(self) -> timedelta:
        return self.disorder + self.within

    def search(self, finalized_df: DataFrame, batch: Batch) -> DataFrame:
        pairs_df = logins.failure_pairs(finalized_df, self.within).filter(
            "within_bound"
        )
        return pairs_df.withColumn("closing_ts", col("last_fail_ts"))


@dataclass(kw_only=True)
class LoginSequenceJob(LoginWarningJob):
    """Warn about two failures, optionally some successes, a non-failure and a later failure."""

    successes: int = logins.SUCCESSES_BETWEEN

    def open(self) -> None:
        super().open()
        schema = f"first_seq bigint, with_successes boolean, {_WARNING_SCHEMA}"
        self.warnings = AppendOnlyTable(self.outputs / "warnings", schema)
        self._undecided = UpsertTable(
            self.state / "undecided", _EVENT_SCHEMA, _ACCOUNT_ORDER, private=True
        )

    def search(self, finalized_df: DataFrame, batch: Batch) -> DataFrame:
        pending_df = batch.hold(
            self._undecided.read(batch.id, keys=finalized_df.select("user_id"))
        )
        events_df = finalized_df.union(pending_df)
        if not batch.is_last:
            self._undecided.replace(
                pending_df, self._still_needed(events_df, batch), batch.id
            )
        return logins.find_failure_sequences(events_df, self.successes)

    def _still_needed(self, finalized_df: DataFrame, batch: Batch) -> DataFrame:
        """Return the events around the last failure of each account with a partial match.

        A failure resolves every match anchored before it. A failure pair therefore stays open only
        if fewer than the required successes separate it from the last failure. After that failure,
        events are only needed up to the one following the last required success.
        """
        timeline = logins.build_account_timeline(finalized_df).scan(
            before=Previous(logins.event_struct()),
            event_no=RunningCount(),
            success_no=RunningCount(logins.is_success()),
        )
        numbered_df = timeline.rows.withColumn(
            "is_pair", logins.is_consecutive_failure()
        ).drop("before")
        batch.hold(numbered_df)
        accounts_df = numbered_df.groupBy("user_id").agg(
            F.max(when(logins.failed(), col("success_no"))).alias("at_failure"),
            F.max(when(col("is_pair"), col("success_no"))).alias("at_pair"),
            max_by(logins.failed(), "event_no").alias("just_failed"),
        )
        has_open_pair = col("at_failure") - col("at_pair") < self.successes
        pending_accounts_df = accounts_df.filter(has_open_pair | col("just_failed"))
        success_offset = col("success_no") - col("at_failure")
        return join_group_totals(numbered_df, pending_accounts_df, ["user_id"]).filter(
            success_offset.between(1 - self.successes, self.successes + 1)
        )


@dataclass(kw_only=True)
class LoginLockoutJob(StreamJob):
    """Emit one lockout per run of consecutive failed logins, accepting arbitrarily late events.

    After each batch, the table holds exactly the lockouts for the events seen so far. A late failure
    within a run updates its lockout, and a late success that breaks the run retracts it.

    New events only affect runs within ``failures`` events of them, so an account's latest events
    are usually enough context. The archive is only read for accounts that receive an older event.
    """

    failures: int = logins.LOCKOUT_FAILURES

    def open(self) -> None:
        self.lockouts = UpsertTable(
            self.outputs / "lockouts",
            "first_seq bigint, user_id bigint, first_fail_ts timestamp, "
            "lock_seq bigint, lock_ts timestamp",
            key=["first_seq"],
        )
        self._archive = CompactingTable(
            self.state / "archive", _EVENT_SCHEMA, _ACCOUNT_ORDER, private=True
        )
        self._tails = UpsertTable(
            self.state / "tails", _EVENT_SCHEMA, _ACCOUNT_ORDER, private=True
        )
        self._tail_length = 2 * self.failures

    def stream(self) -> DataFrame:
        events_df = filter_not_null(
            self.feed.stream(self.spark, SCHEMAS["login_log"]), "user_id", "ts"
        )
        return events_df.select(*self._archive.columns)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        recent_df = batch.hold(
            self._tails.read(batch.id, keys=batch.hold(batch_df).select("user_id"))
        )
        context_df = (
            batch.hold(self._context(batch_df, recent_df, batch))
            if batch.id
            else recent_df
        )
        old_lockouts_df = logins.lockouts(context_df, self.failures)
        self.lockouts.replace(
            old_lockouts_df,
            logins.lockouts(batch_df.union(context_df), self.failures),
            batch.id,
        )
        if not batch.is_last:
            self._archive.write(batch_df, batch.id)
            self._tails.replace(
                recent_df,
                _latest(batch_df.union(recent_df), self._tail_length),
                batch.id,
            )

    def _context(
        self, batch_df: DataFrame, recent_df: DataFrame, batch: Batch
    ) -> DataFrame:
        """Return each account's history from at least ``failures`` events before its first new one."""
        sort_key = struct("ts", "seq")
        first_new_df = batch_df.groupBy("user_id").agg(
            F.min(sort_key).alias("first_new")
        )
        is_before = sort_key < col("first_new")
        counts = recent_df.join(first_new_df, "user_id").groupBy("user_id", "first_new")
        counts = counts.agg(
            count("*").alias("held"), count_if(is_before).alias("before")
        )
        needs_archive = (col("held") == self._tail_length) & (
            col("before") < self.failures
        )
        late_accounts_df = batch.hold(
            counts.filter(needs_archive).select("user_id", "first_new")
        )
        if late_accounts_df.isEmpty():
            return recent_df
        history_df = self._archive.read(
            batch.id, keys=late_accounts_df.select("user_id")
        )
        history_df = join_group_totals(history_df, late_accounts_df, ["user_id"])
        late_context_df = history_df.filter(~is_before).union(
            _latest(history_df.filter(is_before), self.failures)
        )
        recent_context_df = recent_df.join(late_accounts_df, "user_id", "left_anti")
        return recent_context_df.unionByName(late_context_df.drop("first_new")).select(
            *batch_df.columns
        )

    def result(self) -> DataFrame:
        return self.lockouts.read()


def _latest(events_df: DataFrame, n: int) -> DataFrame:
    return take_top_n_per_group(
        events_df, ["user_id"], [desc("ts"), desc("seq")], n
    ).drop("rank_no")
