"""Streaming counts of visitors and requests."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_estimate,
    lit,
    posexplode,
    unix_micros,
)

from footfall.analytics import pages, visitors
from footfall.analytics.events import views
from footfall.analytics.sketches import visitor_sketch_agg
from footfall.functions.bits import BITMAP_SIZE_LOG2
from footfall.functions.times import (
    END_OF_TIME,
    HOUR,
    MINUTE,
    format_interval,
    to_micros,
)
from footfall.operators.bitmaps import build_bitmaps
from footfall.operators.lateness import add_event_clock
from footfall.operators.sliding import SlidingWindow, count_per_block, explode_blocks
from footfall.sinks.counts import VisitorBitmapTable
from footfall.sinks.tables import AppendOnlyTable, UpsertTable
from footfall.sources import formats
from footfall.sources.tables import LINE_SCHEMA, SCHEMAS
from footfall.streaming.intake import LineValidator
from footfall.streaming.job import Batch, StreamJob
from footfall.streaming.spool import ExpiringBatchStore

_VISITORS_SCHEMA = "window_end timestamp, visitors bigint"
_BIT_KEYS = ("window_end", "bit_position")


@dataclass(kw_only=True)
class UniqueVisitorsJob(StreamJob):
    """Compute each window's exact distinct visitor count from behaviour lines and write it once.

    A window closes when any event is ``disorder`` past its end, and later views for it are dropped.
    Each batch stores its distinct users, which are counted when the window closes and then evicted.
    """

    window: timedelta = HOUR
    disorder: timedelta = visitors.VISITOR_WATERMARK_DELAY

    def open(self) -> None:
        self.intake = LineValidator(self.outputs)
        self.counts = AppendOnlyTable(self.outputs / "visitors", _VISITORS_SCHEMA)
        self._users = ExpiringBatchStore(
            self.state / "users", "window_end timestamp, user_id bigint"
        )

    def stream(self) -> DataFrame:
        return formats.BEHAVIOR.parse(self.feed.stream(self.spark, LINE_SCHEMA))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        events = self.intake.accept(batch_df, batch)
        closes_at = unix_micros("window_end") + to_micros(self.disorder)
        visits = visitors.visits(
            add_event_clock(events, start=batch.clock_before), self.window
        )
        on_time_visits = visits.filter(
            col("clock").isNull() | (col("clock") < closes_at)
        )
        users = on_time_visits.select(*self._users.columns)
        if batch.clock is None:
            return
        if not batch.is_last:
            last_window_end = (batch.clock // to_micros(self.window) + 1) * to_micros(
                self.window
            )
            users = batch.hold(users.distinct())
            self._users.add(
                users, batch, until=last_window_end + to_micros(self.disorder) - 1
            )
        previous_end = self._last_closed(batch.clock_before)
        current_end = self._last_closed(batch.clock)
        if previous_end < current_end:
            is_newly_closed = unix_micros("window_end").between(
                previous_end + 1, current_end
            )
            by_window = (
                users.union(self._users.read(batch))
                .filter(is_newly_closed)
                .groupBy("window_end")
            )
            self.counts.write(
                by_window.agg(count_distinct("user_id").alias("visitors")), batch.id
            )

    def _last_closed(self, clock: int | None) -> int:
        """Return the end of the last window closed as of ``clock``, in epoch microseconds."""
        watermark = -END_OF_TIME if clock is None else clock - to_micros(self.disorder)
        return watermark - watermark % to_micros(self.window)

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass(kw_only=True)
class BitmapVisitorsJob(StreamJob):
    """Count visitors per window from behaviour lines, emitting the running count at every view.

    ``bitmaps`` holds a bitmap of ``2 ** size_log2`` bits per window, ``counts`` the latest
    counts, and ``updates`` the count after every view. Users that collide on a bit count as one.
    Spark's state store counts views per bit, so a bit is new if all its views are in this batch.
    """

    window: timedelta = HOUR
    size_log2: int = BITMAP_SIZE_LOG2

    def open(self) -> None:
        self.intake = LineValidator(self.outputs)
        self.bitmaps = VisitorBitmapTable(self.outputs / "bitmaps")
        self.counts = UpsertTable(
            self.outputs / "counts", _VISITORS_SCHEMA, ["window_end"]
        )
        self.updates = AppendOnlyTable(
            self.outputs / "updates", f"seq bigint, {_VISITORS_SCHEMA}"
        )

    def stream(self) -> DataFrame:
        lines = formats.BEHAVIOR.parse(self.feed.stream(self.spark, LINE_SCHEMA))
        by_bit = self._visits(lines.filter(col("reason").isNull())).groupBy(*_BIT_KEYS)
        return lines.unionByName(
            by_bit.agg(count("*").alias("total")), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        events = self.intake.accept(batch_df, batch)
        visits = self._visits(events)
        totals = events.filter(col("total").isNotNull()).select(*_BIT_KEYS, "total")
        by_bit = visits.unionByName(totals, allowMissingColumns=True).groupBy(
            *_BIT_KEYS
        )
        is_new = (count("seq") == F.max("total")).alias("is_new")
        new_bits = batch.hold(
            by_bit.agg(F.min("seq").alias("seq"), is_new).filter("is_new")
        )
        self.bitmaps.write(
            build_bitmaps(new_bits, ["window_end"], "bit_position"), batch.id
        )

        previous_counts = self.counts.read(batch.id, keys=totals.select("window_end"))
        increments = new_bits.select(
            "window_end", "seq", lit(1).alias("visitors")
        ).unionByName(previous_counts.withColumn("seq", lit(-(2**63))))
        latest_counts = increments.groupBy("window_end").agg(
            F.sum("visitors").alias("visitors")
        )
        self.counts.upsert(latest_counts, batch.id)
        self.updates.write(
            visitors.with_cumulative_visitors(visits, increments, ["seq"]), batch.id
        )

    def _visits(self, events: DataFrame) -> DataFrame:
        return visitors.get_visits_with_bit_position(
            events, self.window, self.size_log2
        ).select("seq", *_BIT_KEYS)

    def result(self) -> DataFrame:
        return self.updates.read()


@dataclass(kw_only=True)
class ApproxVisitorsJob(StreamJob):
    """Estimate each window's visitors with a fixed-size HLL sketch in Spark's state store."""

    window: timedelta = HOUR

    def open(self) -> None:
        schema = "window_end timestamp, views bigint, visitors bigint"
        self.counts = UpsertTable(self.outputs / "counts", schema, ["window_end"])

    def stream(self) -> DataFrame:
        view_events = views(
            self.feed.stream(self.spark, SCHEMAS["user_behavior"]), "user_id", "ts"
        )
        estimate = hll_sketch_estimate(visitor_sketch_agg())
        return (
            view_events.groupBy(F.window("ts", format_interval(self.window)))
            .agg(count("*").alias("views"), estimate.alias("visitors"))
            .select(col("window.end").alias("window_end"), "views", "visitors")
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.counts.upsert(batch_df, batch.id)

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass(kw_only=True)
class SlidingVisitorsJob(StreamJob):
    """Track exact distinct visitor and view counts per sliding window.

    Spark's state store counts each user's views per window. A user is new to a window if all those
    views are in this batch, regardless of lateness, so only the users in the batch are checked.
    A backfill runs as a single batch whose counts are the totals, so it reads and aggregates once.
    """

    window: timedelta = HOUR
    slide: timedelta = 5 * MINUTE

    def open(self) -> None:
        self.windows = SlidingWindow(self.window, self.slide)
        schema = f"{_VISITORS_SCHEMA}, views bigint"
        self.counts = UpsertTable(self.outputs / "counts", schema, ["window_end"])

    def stream(self) -> DataFrame:
        view_events = views(
            self.feed.stream(self.spark, SCHEMAS["user_behavior"]), "user_id", "ts"
        )
        if self.is_backfill():
            return view_events.select("user_id", "ts")
        totals = count_per_block(view_events, ["user_id"], self.windows)
        return view_events.select("user_id", "ts").unionByName(
            totals, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        blocks = self._counts_and_totals(batch_df, batch)
        counts = blocks.select(
            "block", "totals", posexplode("counts").alias("offset", "views")
        )
        window_index = col("block") * self.windows.block_length + col("offset")
        deltas = counts.filter("views > 0").groupBy(
            self.windows.end(window_index).alias("window_end")
        )
        new_visitors = count_if(expr("views = totals[offset]")).alias("visitors")
        deltas = batch.hold(deltas.agg(new_visitors, F.sum("views").alias("views")))

        previous_counts = self.counts.read(batch.id, keys=deltas.select("window_end"))
        sums = [F.sum(name).alias(name) for name in ("visitors", "views")]
        self.counts.upsert(
            deltas.union(previous_counts).groupBy("window_end").agg(*sums), batch.id
        )

    def _counts_and_totals(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        """Return the batch's ``counts`` and cumulative ``totals`` per user and block of windows."""
        is_view = col("ts").isNotNull()
        batch_counts = count_per_block(
            batch_df.filter(is_view), ["user_id"], self.windows
        )
        if self.is_backfill():
            return batch_counts.withColumn("totals", col("counts"))
        totals = (
            batch.hold(batch_df)
            .filter(~is_view)
            .selectExpr("user_id", "block", "counts AS totals")
        )
        return batch_counts.join(totals, ["user_id", "block"])

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass(kw_only=True)
class PageViewCountsJob(StreamJob):
    """Maintain the latest request count per URL and window, accepting arbitrarily late rows.

    Spark's state store holds the counts, and each batch upserts the window blocks that it updates.
    """

    window: timedelta = pages.PAGE_WINDOW.size
    slide: timedelta = pages.PAGE_WINDOW.slide

    def open(self) -> None:
        self.windows = SlidingWindow(self.window, self.slide)
        schema = "window_end timestamp, url string, requests bigint"
        self.counts = UpsertTable(
            self.outputs / "counts", schema, ["window_end", "url"]
        )

    def stream(self) -> DataFrame:
        requests = pages.requests(self.feed.stream(self.spark, SCHEMAS["access_log"]))
        return count_per_block(requests, ["url"], self.windows)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.counts.upsert(explode_blocks(batch_df, self.windows, "requests"), batch.id)

    def result(self) -> DataFrame:
        return self.counts.read()
