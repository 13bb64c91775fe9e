"""Daily billable ad clicks, with a click cap that resets at midnight UTC in ingestion time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from footfall.analytics import ads
from footfall.analytics.events import filter_not_null
from footfall.functions.times import DAY, to_micros, period_start, utc_day
from footfall.operators.lateness import add_event_clock
from footfall.sinks.tables import AppendOnlyTable, UpsertTable
from footfall.sources.feeds import FileFeed
from footfall.sources.tables import SCHEMAS
from footfall.streaming.ads import tag_within_cap
from footfall.streaming.job import Batch, StreamJob
from footfall.streaming.spool import ExpiringBatchStore

_DATED_CLICK_SCHEMA = (
    f"{SCHEMAS['ad_click_log']}, midnight timestamp, whole_day boolean"
)
_GROUP_KEYS = ("user_id", "ad_id", "midnight")
_SUM_COLUMNS = ("passed", "blocked", "warned_users")


def _is_whole_day(batch: Batch) -> Column:
    """Return whether the day starting at ``midnight`` falls entirely within the batch."""
    day_start = unix_micros("midnight")
    has_ended = day_start + to_micros(DAY) <= batch.clock
    return (
        has_ended
        if batch.clock_before is None
        else has_ended & (day_start > batch.clock_before)
    )


def _needs_counter() -> Column:
    """Return whether a row's billing day may span multiple batches."""
    return ~col("whole_day").eqNullSafe(True)


@dataclass(kw_only=True)
class DatedClickCapJob(StreamJob):
    """Apply the cap to clicks whose ``midnight`` column holds the start of their billing day.

    Billing days never decrease, so the watermark can evict a day's counters as soon as the next
    day starts without dropping any click as late.

    State is only needed to carry counts across batches. Clicks flagged ``whole_day`` are all
    counted within one batch, so the scan that feeds the state store filters them out.
    """

    cap: int

    def open(self) -> None:
        day_field = "billing_day date"
        self.passed = AppendOnlyTable(
            self.outputs / "passed", f"{SCHEMAS['ad_click_log']}, {day_field}"
        )
        warning_schema = (
            f"seq bigint, user_id bigint, ad_id bigint, {day_field}, msg string"
        )
        self.warnings = AppendOnlyTable(self.outputs / "warnings", warning_schema)
        totals_schema = f"{day_field}, ad_id bigint, {', '.join(f'{name} bigint' for name in _SUM_COLUMNS)}"
        self.totals = UpsertTable(
            self.outputs / "totals", totals_schema, ["billing_day", "ad_id"]
        )

    def stream(self) -> DataFrame:
        clicks_df = self.feed.stream(self.spark, _DATED_CLICK_SCHEMA)
        stateful_clicks_df = clicks_df.filter(_needs_counter())
        grouped = stateful_clicks_df.withWatermark("midnight", "1 second").groupBy(
            *_GROUP_KEYS
        )
        return clicks_df.unionByName(
            grouped.agg(count("*").alias("total")), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        if not batch.hold(batch_df).count():
            return
        batch_df = batch_df.withColumn("billing_day", utc_day("midnight"))
        tagged_df = batch.hold(
            tag_within_cap(batch_df, _GROUP_KEYS, self.cap, _needs_counter())
        )
        is_passed = col("status") == ads.PASS
        is_warning = col("status") == ads.WARN
        self.passed.write(tagged_df.filter(is_passed), batch.id)
        message = lit(ads.CAP_WARNING.format(cap=self.cap))
        self.warnings.write(
            tagged_df.filter(is_warning).withColumn("msg", message), batch.id
        )

        # Count every click as blocked, then subtract those that passed.
        key_cols = self.totals.key
        passed_flag = is_passed.cast("long")
        clicks_df = batch_df.filter("total IS NULL").select(
            *key_cols, lit(0), lit(1), lit(0)
        )
        deltas_df = tagged_df.select(
            *key_cols, passed_flag, -passed_flag, is_warning.cast("long")
        ).union(clicks_df)
        deltas_df = batch.hold(self._summed(deltas_df.toDF(*key_cols, *_SUM_COLUMNS)))
        prior_totals_df = self.totals.read(batch.id, keys=deltas_df.select(*key_cols))
        self.totals.upsert(self._summed(deltas_df.union(prior_totals_df)), batch.id)

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.totals.key).agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        )

    def result(self) -> DataFrame:
        return self.totals.read()


@dataclass(kw_only=True)
class AdBillingJob(StreamJob):
    """Maintain billable and blocked click counts per ad and ingestion day.

    A click's billing day is the UTC day of the running maximum of ``received_at``, so a closed day
    never reopens and the sender's timestamp is ignored. That maximum depends on preceding rows,
    which a streaming aggregation cannot access. This job therefore assigns the billing days and
    forwards each batch to the ``billing`` job, which writes ``passed``, ``warnings`` and
    ``totals`` to its own directory.
    """

    cap: int = ads.DAILY_CLICK_CAP

    def open(self) -> None:
        self._dated = ExpiringBatchStore(
            self.state / "dated_clicks", _DATED_CLICK_SCHEMA
        )
        self.billing = DatedClickCapJob(
            self.spark,
            FileFeed(f"{self._dated.folder.path}/[0-9]*"),
            f"{self.output}/billing",
            f"{self.checkpoint}/billing",
            cap=self.cap,
            console_rows=self.console_rows,
        )

    def stream(self) -> DataFrame:
        return self.feed.stream(self.spark, SCHEMAS["ad_click_log"])

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.hold_events(batch_df, "received_at")
        if batch_df.isEmpty():
            return
        with_clock_df = add_event_clock(
            batch_df, start=batch.clock_before, time="received_at"
        )
        max_received_at = timestamp_micros(
            greatest("clock", unix_micros("received_at"))
        )
        dated_df = with_clock_df.withColumn(
            "midnight", period_start(max_received_at, DAY)
        )
        clicks_df = filter_not_null(dated_df, "user_id", "ad_id").withColumn(
            "whole_day", _is_whole_day(batch)
        )
        self._dated.add(clicks_df, batch, until=batch.clock - 1)
        self.billing.take_arrivals()

    def result(self) -> DataFrame:
        return self.billing.result()
