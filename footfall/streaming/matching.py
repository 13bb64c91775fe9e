"""Time-interval matching of two event types, regardless of arrival order or lateness.

Spark's stream-stream joins drop late rows and compare every pair of rows that share a join key.
These jobs instead check new rows against a summary of partner events in Spark's state store.
Unmatched rows are buffered in a table, and a batch reads only the keys it has new partners for.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from footfall.analytics.events import (
    CART,
    PURCHASE,
    filter_not_null,
    is_behavior,
    views,
)
from footfall.functions.times import END_OF_TIME, HOUR, MINUTE, to_micros
from footfall.operators.intervals import PartnerInterval
from footfall.sinks.files import Location
from footfall.sinks.tables import AppendOnlyTable, UpsertTable
from footfall.sources.feeds import Feed
from footfall.sources.tables import SCHEMAS
from footfall.streaming.job import Batch, StreamJob

_CART_SCHEMA = "seq bigint, user_id bigint, item_id bigint, ts timestamp"
_CLICK_SCHEMA = "seq bigint, user_id bigint, ad_id bigint, ts timestamp"


class IntervalMatcher:
    """Matches rows against all partner events so far, buffering unmatched rows in ``waiting``."""

    def __init__(
        self,
        state_dir: Location,
        interval: PartnerInterval,
        schema: str,
        is_partner: Column,
    ) -> None:
        self._slot = ["slot", *interval.keys]
        key_cols = [*self._slot, "seq"]
        self.waiting = UpsertTable(
            state_dir / "waiting", f"{schema}, slot timestamp", key_cols, private=True
        )
        self._interval = interval
        self._is_partner = is_partner

    def stream(self, events: DataFrame) -> DataFrame:
        """Union the event stream with the partner summaries that it updates."""
        summaries = self._interval.summarise(events, self._is_partner)
        return events.unionByName(summaries, allowMissingColumns=True)

    def advance(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        """Match a batch and update the ``waiting`` table.

        Return the new rows (``is_new``) and the buffered rows that have a new partner event, each
        with a ``matched`` flag.
        """
        interval = self._interval
        is_event = col("ts").isNotNull()
        events = batch_df.filter(is_event).drop(
            "slot", "latest", "next_earliest", "rows"
        )
        summary = batch_df.filter(~is_event).select(
            *self._slot, "latest", "next_earliest", "rows"
        )
        batch_summary = interval.summarise(events, self._is_partner)
        batch_summary = batch_summary.toDF(
            *self._slot, "own_latest", "own_earliest", "own_rows"
        )
        updated_slots = summary.join(batch_summary, self._slot).filter(
            "rows > own_rows AND (latest = own_latest OR next_earliest = own_earliest)"
        )
        pending = self.waiting.read(
            batch.id, keys=batch.hold(updated_slots.select(*self._slot))
        )
        new_rows = interval.with_slot(events.filter(~self._is_partner)).select(
            *pending.columns
        )
        candidates = new_rows.withColumn("is_new", lit(True))
        candidates = candidates.union(pending.withColumn("is_new", lit(False)))
        match_results = batch.hold(interval.match(candidates, summary))
        self.waiting.upsert(
            match_results.filter("is_new AND NOT matched"),
            batch.id,
            deleted=match_results.filter("matched AND NOT is_new"),
        )
        return match_results


@dataclass(kw_only=True)
class AbandonedCartsJob(StreamJob):
    """Alert when an item added to the cart is not purchased ``within`` the given time.

    An alert is written once, when the event clock passes the cart's deadline or the job finishes.
    The alert is retracted if a purchase made before the deadline arrives late.
    """

    within: timedelta = 30 * MINUTE

    def open(self) -> None:
        interval = PartnerInterval(["user_id", "item_id"], timedelta(0), self.within)
        self._matcher = IntervalMatcher(
            self.state, interval, _CART_SCHEMA, is_behavior(PURCHASE)
        )
        self.alerts = UpsertTable(self.outputs / "alerts", _CART_SCHEMA, ["seq"])

    def stream(self) -> DataFrame:
        behavior = self.feed.stream(self.spark, SCHEMAS["user_behavior"])
        events = behavior.filter(col("behavior").isin(CART, PURCHASE))
        events = filter_not_null(events, "user_id", "item_id", "ts").drop(
            "category_id", "received_at"
        )
        return self._matcher.stream(events)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        match_results = self._matcher.advance(batch.hold_events(batch_df), batch)
        was_due = self._is_due(batch.clock_before)
        is_due = self._is_due(batch.clock)
        expiring = self._matcher.waiting.read(batch.id, where=is_due & ~was_due)
        newly_due = expiring.join(match_results.filter("matched"), "seq", "left_anti")
        overdue_on_arrival = match_results.filter(is_due).filter(
            "is_new AND NOT matched"
        )
        retractions = match_results.filter(was_due).filter("matched AND NOT is_new")
        new_alerts = newly_due.union(overdue_on_arrival.select(*newly_due.columns))
        self.alerts.upsert(new_alerts, batch.id, deleted=retractions)

    def _is_due(self, clock: int | None) -> Column:
        if clock is None or clock == END_OF_TIME:
            return lit(clock is not None)
        return col("ts") <= timestamp_micros(lit(clock - to_micros(self.within)))

    def result(self) -> DataFrame:
        return self.alerts.read()


@dataclass(kw_only=True)
class ClicksAfterViewJob(StreamJob):
    """Emit each ad click once if its user viewed an item less than ``within`` before the click.

    ``feed`` is the source of ad clicks and ``behavior_feed`` is the source of views.
    """

    behavior_feed: Feed = field(compare=False)
    within: timedelta = HOUR

    def open(self) -> None:
        offset = timedelta(microseconds=1) - self.within
        interval = PartnerInterval(["user_id"], offset, self.within)
        self._matcher = IntervalMatcher(
            self.state, interval, _CLICK_SCHEMA, ~col("is_click")
        )
        self.clicks = AppendOnlyTable(self.outputs / "matched_clicks", _CLICK_SCHEMA)

    def stream(self) -> DataFrame:
        clicks = self.feed.stream(self.spark, SCHEMAS["ad_click_log"]).select(
            *self.clicks.columns
        )
        view_events = views(
            self.behavior_feed.stream(self.spark, SCHEMAS["user_behavior"])
        )
        events = clicks.withColumn("is_click", lit(True)).unionByName(
            view_events.select("user_id", "ts", lit(False).alias("is_click")),
            allowMissingColumns=True,
        )
        return self._matcher.stream(filter_not_null(events, "user_id", "ts"))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        match_results = self._matcher.advance(batch.hold(batch_df), batch)
        self.clicks.write(match_results.filter("matched"), batch.id)

    def result(self) -> DataFrame:
        return self.clicks.read()
