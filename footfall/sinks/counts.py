"""Incrementally updated tables of sliding window counts and visitor bitmaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from footfall.functions.times import period_end
from footfall.operators.bitmaps import count_bits, merge_bitmaps
from footfall.operators.sliding import (
    SlidingWindow,
    compute_changed_counts,
    build_row_spans,
    split_spans,
)
from footfall.sinks.files import Location
from footfall.sinks.scratch import passing_stages
from footfall.sinks.tables import CompactingTable, UpsertTable


class SlidingCountTable(UpsertTable):
    """A table of the latest count per window and key that accepts arbitrarily late rows.

    The much smaller spans that the counts derive from are stored under ``_spans``, split into
    blocks of windows. Each batch reads only the blocks for its affected keys and upserts only the
    changed counts.
    """

    def __init__(
        self, folder: Location, keys: str, count_col: str, window: SlidingWindow
    ) -> None:
        self._keys = StructType.fromDDL(keys).names
        self._count = count_col
        self._window = window
        span_schema = f"block bigint, {keys}, first bigint, last bigint, weight bigint"
        self._spans = CompactingTable(
            folder / "_spans", span_schema, ["block", *self._keys], self._add_up
        )
        schema = f"window_end timestamp, {keys}, {count_col} bigint"
        super().__init__(folder, schema, ["window_end", *self._keys])

    def add(self, rows: DataFrame, batch_id: int, label: str | None = None) -> None:
        """Idempotently add a batch to the counts. ``rows`` must have the key columns and ``ts``."""
        spans = build_row_spans(rows, self._keys, self._window)
        self._spans.write(split_spans(spans, self._window.overlap), batch_id, label)
        self._update_counts(batch_id)

    def add_load(self, rows: DataFrame, name: str) -> None:
        """Add a named load to the counts exactly once, regardless of load order or retries."""
        span_batch_ids = self._spans.batch_ids()
        for incomplete_batch_id in set(span_batch_ids) - set(self.batch_ids()):
            self._update_counts(incomplete_batch_id)
        if name not in self._spans.labels():
            self.add(rows, len(span_batch_ids), label=name)

    def _update_counts(self, batch_id: int) -> None:
        new_spans = self._spans.read_batches([batch_id]).select(*self._spans.columns)
        with passing_stages():
            stored_spans = self._spans.read(
                batch_id, keys=new_spans.select(*self._spans.key)
            )
            counts = compute_changed_counts(
                new_spans, stored_spans, self._keys, self._window, self._count
            )
            self.upsert(counts, batch_id)

    def _add_up(self, spans: DataFrame) -> DataFrame:
        return spans.groupBy(*self._spans.columns[:-1]).agg(
            F.sum("weight").alias("weight")
        )


class VisitorBitmapTable(CompactingTable):
    """A table with one bitmap per ``window_end``. Each batch stores only its newly set bits."""

    def __init__(self, folder: Location) -> None:
        schema = "window_end timestamp, word bigint, bits bigint"
        key = ["window_end", "word"]
        super().__init__(
            folder, schema, key, lambda words: merge_bitmaps(words, ["window_end"])
        )

    def add(self, bitmaps: DataFrame) -> None:
        """Merge bitmaps into the table. Adding the same visitors again leaves them unchanged."""
        batch_id = len(self.batch_ids())
        with passing_stages():
            stored = self.read(batch_id, keys=bitmaps.select("window_end"))
            joined = bitmaps.join(
                stored.withColumnRenamed("bits", "stored"), self.key, "left"
            )
            new_bits = joined.withColumn("bits", expr("bits & ~coalesce(stored, 0)"))
            self.write(new_bits.filter("bits != 0"), batch_id)

    def visitors(self, period: timedelta) -> DataFrame:
        """Count visitors per period as the set bits in the union of that period's bitmaps."""
        inclusive_end = timestamp_micros(unix_micros("window_end") - 1)
        words = self.read_batches(self.batch_ids())
        words = words.withColumn("window_end", period_end(inclusive_end, period))
        return count_bits(
            merge_bitmaps(words, ["window_end"]), ["window_end"], "visitors"
        )
