"""Per-row late data handling that is independent of batch boundaries.

Spark's built-in watermark advances once per micro-batch. The event *clock* advances per row: it is
the maximum event time of all rows that arrived earlier. The same lateness rule therefore applies
to both streaming and historical data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    unix_micros,
)

from footfall.functions.times import to_micros
from footfall.operators.skew import (
    LEAST_ROWS_OF_SLICE,
    MAX_SLICES,
    SLICES_PER_PARTITION,
)
from footfall.operators.sliding import SlidingWindow
from footfall.operators.timeline import PrecedingMax, Timeline, to_sort_position
from footfall.session import get_shuffle_partitions


def add_event_clock(
    df: DataFrame,
    arrival: Sequence[str] = ("seq",),
    logs: Sequence[str] = (),
    start: int | None = None,
    time: str = "ts",
) -> DataFrame:
    """Add ``clock``, the maximum preceding ``time`` in epoch microseconds; null for the first row.

    ``logs`` lists partition columns, with a separate clock per partition. ``start`` is the initial
    clock value carried over from earlier batches.
    """
    event_micros = unix_micros(time)
    with_clock = (
        None if logs else _add_clock_by_fixed_ranges(df, arrival, event_micros, start)
    )
    if with_clock is not None:
        return with_clock
    timeline = Timeline.of(df, logs, arrival).scan(clock=PrecedingMax(event_micros))
    return timeline.rows.withColumn("clock", greatest("clock", lit(start).cast("long")))


def _add_clock_by_fixed_ranges(
    df: DataFrame, arrival: Sequence[str], event_micros: Column, start: int | None
) -> DataFrame | None:
    """Add ``clock`` using equal-width arrival ranges, or return ``None`` if they are skewed.

    No sampling or join is needed: only each range's row count and maximum time are collected.
    """
    num_partitions = min(
        get_shuffle_partitions(df.sparkSession), MAX_SLICES // SLICES_PER_PARTITION
    )
    position = to_sort_position(df, arrival[0])
    low, high = (
        bound or 0 for bound in df.agg(F.min(position), F.max(position)).first()
    )
    shift = ((high - low) // (SLICES_PER_PARTITION * num_partitions)).bit_length()
    range_id = (shiftright(position, shift) - (low >> shift)).cast("int")
    range_stats = df.groupBy(range_id).agg(F.max(event_micros), count("*")).collect()
    sizes = [size for *_, size in range_stats]
    if max(sizes, default=0) > 2 * sum(sizes) / num_partitions + LEAST_ROWS_OF_SLICE:
        return None

    max_times = {index: max_time for index, max_time, _ in range_stats}
    clocks = [start]
    for index in range(max(max_times, default=0)):
        clocks.append(max({clocks[-1], max_times.get(index)} - {None}, default=None))
    range_start_clock = expr(
        f"from_json('{json.dumps(clocks)}', 'array<bigint>')[_range]"
    )
    window = Window.partitionBy("_range").orderBy(*arrival)
    running_max = F.max(event_micros).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    partitioned = df.withColumn("_range", range_id).repartitionById(
        num_partitions, "_range"
    )
    return partitioned.withColumn(
        "clock", greatest(running_max, range_start_clock)
    ).drop("_range")


@dataclass(frozen=True)
class LatenessPolicy:
    """Defines how long a window accepts out-of-order and late rows.

    A window *closes* and is emitted when the clock is ``disorder`` past its end. Late rows can
    update it for a further ``lateness``, after which it *expires*.
    """

    disorder: timedelta
    lateness: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if min(self.disorder, self.lateness) < timedelta(0):
            raise ValueError("disorder and lateness must not be negative")

    def first_open(self, window: SlidingWindow, clock: Column) -> Column:
        """Return the first window that has not closed as of ``clock``."""
        return window.first_ending_after(clock - to_micros(self.disorder))

    def first_alive(self, window: SlidingWindow, clock: Column) -> Column:
        """Return the first window that has not expired as of ``clock``."""
        return window.first_ending_after(
            clock - to_micros(self.disorder + self.lateness)
        )

    def first_on_time(self, window: SlidingWindow) -> Column:
        """Return the first of a row's windows that is still open when the row arrives."""
        return greatest(window.first(), self.first_open(window, col("clock")))

    def last_closed(self, window: SlidingWindow) -> Column:
        """Return the last of a row's windows that has already closed when the row arrives."""
        return least(self.first_on_time(window) - 1, window.last())

    def first_accepted(self, window: SlidingWindow) -> Column:
        """Return the first of a row's windows that has not expired when the row arrives."""
        return greatest(window.first(), self.first_alive(window, col("clock")))
