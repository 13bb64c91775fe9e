"""Streaming top-N rankings of items and pages over sliding windows."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_micros, zeroifnull

from footfall.analytics import items, pages
from footfall.analytics.events import views
from footfall.functions.times import END_OF_TIME, MILLISECOND, SECOND, to_micros
from footfall.operators.lateness import LatenessPolicy, add_event_clock
from footfall.operators.ranking import take_top_n_per_group
from footfall.operators.skew import join_group_totals
from footfall.operators.sliding import (
    SlidingWindow,
    count_per_block,
    clip_spans,
    build_row_spans,
    explode_blocks,
    rank_per_window,
)
from footfall.sinks.scratch import Stage
from footfall.sinks.tables import CompactingTable, UpsertTable
from footfall.sinks.text import repartition_by_window_range, write_reports
from footfall.sources import formats
from footfall.sources.tables import LINE_SCHEMA, MESSAGE_SCHEMA, SCHEMAS
from footfall.streaming.intake import LineValidator, MessageValidator
from footfall.streaming.job import Batch, StreamJob
from footfall.streaming.spool import ExpiringBatchStore

_RANK_KEYS = ["window_end", "rank_no"]


@dataclass(kw_only=True)
class ClosingWindowsJob(StreamJob):
    """Counts rows per sliding window, publishing on close and updating until the window expires.

    Each batch stores the window spans of its rows, which are evicted when their last window
    expires. It reads earlier spans only if it closes or revises a window, and then ranks only from
    the first such window on. Report timestamps are formatted in ``zone``.
    """

    span_keys: ClassVar[str]

    window: timedelta
    slide: timedelta
    disorder: timedelta
    lateness: timedelta
    top: int
    zone: str = "UTC"

    def open(self) -> None:
        self.windows = SlidingWindow(self.window, self.slide)
        self.patience = LatenessPolicy(self.disorder, self.lateness)
        schema = f"{self.span_keys}, first bigint, last bigint, weight bigint"
        self._spans = ExpiringBatchStore(self.state / "spans", schema)

    @abstractmethod
    def stamped(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        """Advance the batch's event clock and return the rows to count, with a ``clock`` column."""

    @abstractmethod
    def publish(
        self, events: DataFrame, new_spans: DataFrame, due_windows: range, batch: Batch
    ) -> None:
        """Publish changes to ``due_windows``, given the batch's events and their window spans."""

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        events = self.stamped(batch_df, batch)
        if batch.clock is None:
            return
        first_accepted = self.patience.first_accepted(self.windows)
        new_spans = build_row_spans(
            events, self._spans.columns[:-3], self.windows, first_accepted
        )
        first_due = self.first_open(batch.clock_before)
        if batch.id > 0:
            (first_affected,) = batch.hold(new_spans).agg(F.min("first")).first()
            first_due = (
                first_due if first_affected is None else min(first_due, first_affected)
            )
        if not batch.is_last:
            ttl_micros = to_micros(self.window + self.disorder + self.lateness)
            self._spans.add(
                batch.hold(new_spans), batch, until=batch.clock + ttl_micros
            )
        if due_windows := range(first_due, self.first_open(batch.clock)):
            self.publish(events, new_spans, due_windows, batch)

    def first_open(self, clock: int | None) -> int:
        """Return the index of the first window that is still open at ``clock``."""
        watermark = -END_OF_TIME if clock is None else clock - to_micros(self.disorder)
        return self.windows.number_after(watermark)

    def with_earlier(
        self, spans: DataFrame, due_windows: range, batch: Batch
    ) -> DataFrame:
        """Union ``spans`` with those of earlier batches and clip the result to ``due_windows``."""
        all_spans = spans.unionByName(self._spans.read(batch))
        return clip_spans(all_spans, lit(due_windows.start), lit(due_windows.stop - 1))

    def published(
        self, table: CompactingTable, due_windows: range, batch: Batch
    ) -> DataFrame:
        """Read the rows that earlier batches wrote to ``table`` for ``due_windows``."""
        is_due = col("window_end") >= self.windows.end(
            lit(due_windows.start).cast("long")
        )
        return table.read(
            batch.id, where=is_due if batch.clock_before is not None else None
        )

    def write_reports(self, reports: DataFrame, batch: Batch, *sort_cols: str) -> None:
        """Write reports, already range-partitioned by window, as text under ``reports``."""
        output_dir = self.outputs / f"reports/batch_id={batch.id}"
        output_dir.publish(lambda path: write_reports(reports, path, sort_cols))


class RankingJob(ClosingWindowsJob):
    """Maintains each closed window's ``ranking`` and writes a text report whenever one changes."""

    key: ClassVar[str]
    measure: ClassVar[str]

    def open(self) -> None:
        super().open()
        self.intake = LineValidator(self.outputs)
        schema = f"window_end timestamp, rank_no int, {self.span_keys}, {self.measure} bigint"
        self.ranking = UpsertTable(self.outputs / "ranking", schema, _RANK_KEYS)

    def counted(self, events: DataFrame) -> DataFrame:
        """Return the events to include in the ranking. The others only advance the event clock."""
        return events

    @abstractmethod
    def render(self, ranking: DataFrame) -> DataFrame:
        """Format the ranking as one report per window."""

    def stamped(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        events = self.intake.accept(batch_df, batch)
        return self.counted(
            add_event_clock(events, self.intake.arrival, start=batch.clock_before)
        )

    def publish(
        self, events: DataFrame, new_spans: DataFrame, due_windows: range, batch: Batch
    ) -> None:
        spans = self.with_earlier(new_spans, due_windows, batch)
        ranking = rank_per_window(spans, self.key, self.windows, self.measure, self.top)
        if due_windows.start < self.first_open(batch.clock_before):
            previous_ranking = self.published(self.ranking, due_windows, batch)
            changes = batch.hold(ranking).join(
                previous_ranking, ranking.columns, "left_anti"
            )
            ranking = ranking.join(changes, "window_end", "left_semi")
        self.ranking.upsert(ranking, batch.id)
        published = repartition_by_window_range(self.ranking.read_batches([batch.id]))
        self.write_reports(self.render(published), batch, "window_end")

    def result(self) -> DataFrame:
        return self.ranking.read()


@dataclass(kw_only=True)
class HotItemsFromLinesJob(RankingJob):
    """Rank the most viewed items per sliding window from behaviour log lines."""

    span_keys, key, measure = "item_id bigint", "item_id", "views"

    window: timedelta = items.ITEM_WINDOW.size
    slide: timedelta = items.ITEM_WINDOW.slide
    disorder: timedelta = 500 * MILLISECOND
    lateness: timedelta = 5 * SECOND
    top: int = items.TOP_ITEMS

    def stream(self) -> DataFrame:
        return formats.BEHAVIOR.parse(self.feed.stream(self.spark, LINE_SCHEMA))

    def counted(self, events: DataFrame) -> DataFrame:
        return views(events)

    def render(self, ranking: DataFrame) -> DataFrame:
        return items.format_item_reports(ranking, self.zone)


class HotItemsJob(HotItemsFromLinesJob):
    """Rank the most viewed items per sliding window from a topic of behaviour messages."""

    def open(self) -> None:
        super().open()
        self.intake = MessageValidator(formats.BEHAVIOR, self.outputs, self.state)

    def stream(self) -> DataFrame:
        return self.feed.stream(self.spark, MESSAGE_SCHEMA)


@dataclass(kw_only=True)
class PageWindowsJob(ClosingWindowsJob):
    """Base class with the default settings for page ranking jobs."""

    window: timedelta = pages.PAGE_WINDOW.size
    slide: timedelta = pages.PAGE_WINDOW.slide
    disorder: timedelta = pages.PAGE_LATENESS_POLICY.disorder
    lateness: timedelta = pages.PAGE_LATENESS_POLICY.lateness
    top: int = pages.TOP_PAGES


class HotPagesJob(PageWindowsJob, RankingJob):
    """Rank the most requested URLs per sliding window from access log lines.

    Log timestamps are parsed in ``zone``.
    """

    span_keys, key, measure = "url string", "url", "requests"

    def stream(self) -> DataFrame:
        return formats.ACCESS.parse(
            self.feed.stream(self.spark, LINE_SCHEMA), self.zone
        )

    def render(self, ranking: DataFrame) -> DataFrame:
        return pages.format_page_reports(ranking, zone=self.zone)


class LivePageReportsJob(PageWindowsJob):
    """Publish each window's page report when it closes, and again when late requests change it.

    ``editions`` stores every published report. Revision 0 is a snapshot of the window at close,
    and each late request that changes the report adds a revision, regardless of batch boundaries.
    A window with only late requests starts at revision 1.
    """

    span_keys = "url string"

    def open(self) -> None:
        super().open()
        schema = "window_end timestamp, revision int, report string"
        self.editions = CompactingTable(
            self.outputs / "editions", schema, ["window_end", "revision"]
        )

    def stream(self) -> DataFrame:
        return pages.requests(self.feed.stream(self.spark, SCHEMAS["access_log"]))

    def stamped(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        return batch.hold(
            add_event_clock(batch.hold_events(batch_df), start=batch.clock_before)
        )

    def publish(
        self, events: DataFrame, new_spans: DataFrame, due_windows: range, batch: Batch
    ) -> None:
        windows, policy = self.windows, self.patience
        on_time_spans = build_row_spans(
            events, ["url"], windows, policy.first_on_time(windows)
        )
        base_spans = self.with_earlier(on_time_spans, due_windows, batch)
        base_ranking = Stage(
            rank_per_window(base_spans, "url", windows, "requests", self.top)
        ).rows
        late_spans = pages.build_late_spans(events, windows, policy)
        corrections = Stage(
            pages.compute_corrected_counts(late_spans, base_spans, windows, policy)
        ).rows

        latest_revisions = self.published(self.editions, due_windows, batch).groupBy(
            "window_end"
        )
        latest_revisions = latest_revisions.agg(F.max("revision").alias("revision"))
        changes = pages.compute_ranking_changes(base_ranking, corrections, self.top)
        revision = (zeroifnull("revision") + col("change")).cast("int")
        revised = join_group_totals(changes, latest_revisions, ["window_end"], "left")
        first_new_end = windows.end(
            lit(self.first_open(batch.clock_before)).cast("long")
        )
        newly_closed = base_ranking.filter(
            unix_micros("window_end") >= unix_micros(first_new_end)
        )
        rankings = newly_closed.withColumn("revision", lit(0)).unionByName(
            revised.withColumn("revision", revision).drop("change")
        )
        self.editions.write(
            pages.format_page_reports(rankings, ["revision"], self.zone), batch.id
        )
        published = repartition_by_window_range(self.editions.read_batches([batch.id]))
        self.write_reports(published, batch, "window_end", "revision")

    def result(self) -> DataFrame:
        return self.editions.read()


@dataclass(kw_only=True)
class LandedHotItemsJob(StreamJob):
    """Incrementally rank items from the landed behaviour table, accepting arbitrarily late views.

    Spark's state store holds each item's view counts and emits those that a batch updates.
    Counts only increase, so a window's new top N comes from the updated items and its previous
    top N. A late view therefore never requires re-ranking a whole window.
    """

    window: timedelta = items.ITEM_WINDOW.size
    slide: timedelta = items.ITEM_WINDOW.slide
    top: int = items.TOP_ITEMS

    def open(self) -> None:
        self.windows = SlidingWindow(self.window, self.slide)
        schema = "window_end timestamp, rank_no int, item_id bigint, views bigint"
        self.ranking = UpsertTable(self.outputs / "ranking", schema, _RANK_KEYS)

    def stream(self) -> DataFrame:
        view_events = views(
            self.feed.stream(self.spark, SCHEMAS["user_behavior"]), "item_id", "ts"
        )
        return explode_blocks(
            count_per_block(view_events, ["item_id"], self.windows),
            self.windows,
            "views",
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        sort_cols = [desc("views"), "item_id"]
        batch_top_n = batch.hold(
            take_top_n_per_group(batch_df, ["window_end"], sort_cols, self.top)
        )
        previous_top_n = self.ranking.read(
            batch.id, keys=batch_top_n.select("window_end")
        )
        candidates = batch_top_n.unionByName(previous_top_n).groupBy(
            "window_end", "item_id"
        )
        counts = candidates.agg(F.max("views").alias("views"))
        ranking = take_top_n_per_group(counts, ["window_end"], sort_cols, self.top)
        self.ranking.upsert(
            ranking.join(previous_top_n, ranking.columns, "left_anti"), batch.id
        )

    def result(self) -> DataFrame:
        return self.ranking.read()
