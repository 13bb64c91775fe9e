"""Skew-resistant window functions over each key's ordered rows.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task. Here a hot key is
range-partitioned into slices. Each slice is scanned independently and combined with a *carry*: the
contribution of the key's other slices, computed from one summary row per slice. Other keys form a
single slice, and an input without hot keys uses only the plain window function.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from footfall.operators.skew import HotKeyPartitioner

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def to_sort_position(df: DataFrame, col_name: str) -> Column:
    """Convert an integer or timestamp column to a 64-bit integer, preserving sort order."""
    if isinstance(df.schema[col_name].dataType, TimestampType):
        return unix_micros(col_name)
    return col(col_name).cast("long")


class Scan(ABC):
    """A window function that can be computed per slice and then merged."""

    def __init__(self, value: Column) -> None:
        self.value = value

    @abstractmethod
    def within(self, value_col: str, row_window: WindowSpec) -> Column:
        """Return the partial result within the row's own slice."""

    def contribution(self, value_col: str, row_window: WindowSpec) -> Column:
        """Return the row's input to its slice summary."""
        return col(value_col)

    @abstractmethod
    def summary(self, contribution_col: str, sort_key: Column) -> Column:
        """Return the aggregate expression that summarises a slice."""

    @abstractmethod
    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        """Return the value carried into a slice from the key's other slices."""

    @abstractmethod
    def complete(self, value_col: str, row_window: WindowSpec, carry: Column) -> Column:
        """Return the result over the whole key. ``carry`` is null if there is nothing to merge."""


class RunningSum(Scan):
    """The cumulative sum of a value up to and including each row. Nulls count as zero."""

    def within(self, value_col: str, row_window: WindowSpec) -> Column:
        return coalesce(
            F.sum(value_col).over(row_window.rowsBetween(*_RUNNING_FRAME)), lit(0)
        )

    def summary(self, contribution_col: str, sort_key: Column) -> Column:
        return F.sum(contribution_col)

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(slice_window.rowsBetween(*_PRECEDING_FRAME))

    def complete(self, value_col: str, row_window: WindowSpec, carry: Column) -> Column:
        return self.within(value_col, row_window) + coalesce(carry, lit(0))


class RunningCount(RunningSum):
    """The cumulative count of rows matching a condition, or the 1-based row number without one."""

    def __init__(self, condition: Column | None = None) -> None:
        super().__init__(lit(1) if condition is None else condition.cast("int"))


class PrecedingMax(Scan):
    """The maximum value over all preceding rows; null for the first row."""

    def within(self, value_col: str, row_window: WindowSpec) -> Column:
        return F.max(value_col).over(row_window.rowsBetween(*_PRECEDING_FRAME))

    def summary(self, contribution_col: str, sort_key: Column) -> Column:
        return F.max(contribution_col)

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return self.within(summary_col, slice_window)

    def complete(self, value_col: str, row_window: WindowSpec, carry: Column) -> Column:
        return greatest(self.within(value_col, row_window), carry)


class PrecedingMin(PrecedingMax):
    """The minimum value over all preceding rows; null for the first row."""

    def within(self, value_col: str, row_window: WindowSpec) -> Column:
        return F.min(value_col).over(row_window.rowsBetween(*_PRECEDING_FRAME))

    def summary(self, contribution_col: str, sort_key: Column) -> Column:
        return F.min(contribution_col)

    def complete(self, value_col: str, row_window: WindowSpec, carry: Column) -> Column:
        return least(self.within(value_col, row_window), carry)


class _OffsetScan(Scan):
    """The ``nth`` non-null value before (lag) or after (lead) each row.

    A slice's summary holds up to ``nth`` boundary values that other slices may need, nearest first.
    """

    offset_function: str

    def __init__(self, value: Column, nth: int = 1) -> None:
        if nth < 1:
            raise ValueError(f"nth must be at least 1, got {nth}")
        super().__init__(value)
        self.nth = nth

    @abstractmethod
    def _ahead(self, value_col: str, row_window: WindowSpec) -> Column:
        """Count the non-null values in the offset direction within the row's own slice."""

    def _offset(self, col_name: str, nth: int, window: WindowSpec) -> Column:
        return expr(f"{self.offset_function}(`{col_name}`, {nth}) IGNORE NULLS").over(
            window
        )

    def within(self, value_col: str, row_window: WindowSpec) -> Column:
        return self._offset(value_col, self.nth, row_window)

    def contribution(self, value_col: str, row_window: WindowSpec) -> Column:
        if self.nth == 1:
            return col(value_col)
        depth = F.count(value_col).over(
            row_window.rowsBetween(*_UNBOUNDED_FRAME)
        ) - self._ahead(value_col, row_window)
        is_boundary_value = col(value_col).isNotNull() & (depth <= self.nth)
        return when(
            is_boundary_value,
            struct(depth.alias("depth"), col(value_col).alias("value")),
        )

    def summary(self, contribution_col: str, sort_key: Column) -> Column:
        if self.nth == 1:
            select_nearest = max_by if self.offset_function == "lag" else min_by
            values = array(
                select_nearest(
                    contribution_col, when(col(contribution_col).isNotNull(), sort_key)
                )
            )
        else:
            values = sort_array(collect_list(contribution_col))["value"]
        return when(F.count(contribution_col) > 0, values)

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        nearest_summaries = [
            self._offset(summary_col, step + 1, slice_window)
            for step in range(self.nth)
        ]
        return F.slice(flatten(array_compact(array(*nearest_summaries))), 1, self.nth)

    def complete(self, value_col: str, row_window: WindowSpec, carry: Column) -> Column:
        index = (
            lit(0)
            if self.nth == 1
            else self.nth - 1 - self._ahead(value_col, row_window)
        )
        return coalesce(
            self.within(value_col, row_window), get(carry, index.cast("int"))
        )


class Previous(_OffsetScan):
    """The ``nth`` non-null value before each row."""

    offset_function = "lag"

    def _ahead(self, value_col: str, row_window: WindowSpec) -> Column:
        return F.count(value_col).over(row_window.rowsBetween(*_PRECEDING_FRAME))


class Following(_OffsetScan):
    """The ``nth`` non-null value after each row."""

    offset_function = "lead"

    def _ahead(self, value_col: str, row_window: WindowSpec) -> Column:
        count = F.count(value_col)
        return count.over(row_window.rowsBetween(*_UNBOUNDED_FRAME)) - count.over(
            row_window.rowsBetween(*_RUNNING_FRAME)
        )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key. Successive scans share one shuffle and one sort of all rows.

    If there are hot keys, each scan makes one extra pass over their rows to compute its carries.
    The carries are materialised before another scan depends on them, so the query plan does not
    double in size with each scan.
    """

    _rows: DataFrame
    _order: tuple[str, ...]
    _hot: HotKeyPartitioner
    _settled: Callable[[], DataFrame] | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        like: DataFrame | None = None,
    ) -> Timeline:
        """Order ``df`` per key, or as one series if there are no keys.

        ``order_cols`` must be non-null integer or timestamp columns. Hot keys are detected eagerly;
        if ``df`` is expensive, pass a cheaper DataFrame with the same distribution as ``like``.
        """
        sort_position = [to_sort_position(df, name) for name in order_cols]
        partitioner = HotKeyPartitioner.find(
            df if like is None else like, keys, sort_position
        )
        return cls(
            partitioner.with_slice(df, _SLICE, sort_position),
            tuple(order_cols),
            partitioner,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with all scan columns added so far."""
        return self._rows.drop(_SLICE)

    def scan(self, **scans: Scan) -> Timeline:
        """Add one column per named scan. A later call may use the columns of an earlier one."""
        keys = self._hot.keys
        partition_cols = [*keys, _SLICE] if self._hot else keys
        row_window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._settled() if self._settled else self._rows
        df = df.withColumns({name: scan.value for name, scan in scans.items()})
        if not self._hot:
            results = {
                name: scan.within(name, row_window) for name, scan in scans.items()
            }
            return replace(self, _rows=df.withColumns(results))

        def apply_carries(carries: DataFrame) -> DataFrame:
            # Safe to broadcast: one carry per hot-key slice, so at most two per split point
            # regardless of input size.
            join_condition = struct(*partition_cols) == col("_owner")
            results = {
                name: scan.complete(name, row_window, col(f"_carry_{name}"))
                for name, scan in scans.items()
            }
            joined = df.join(broadcast(carries), join_condition, "left")
            return joined.withColumns(results).select(*df.columns)

        def apply_materialized_carries() -> DataFrame:
            return apply_carries(
                df.sparkSession.createDataFrame(carries.toArrow(), carries.schema)
            )

        carries = self._carries(df, scans, row_window)
        return replace(
            self, _rows=apply_carries(carries), _settled=apply_materialized_carries
        )

    def _carries(
        self, df: DataFrame, scans: dict[str, Scan], row_window: WindowSpec
    ) -> DataFrame:
        keys = self._hot.keys
        sort_key = struct(*self._order)
        slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
        return (
            df.filter(self._hot.is_hot())
            .withColumns(
                {
                    name: scan.contribution(name, row_window)
                    for name, scan in scans.items()
                }
            )
            .groupBy(*keys, _SLICE)
            .agg(
                *[
                    scan.summary(name, sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
            .select(
                struct(*keys, _SLICE).alias("_owner"),
                *[
                    scan.carry(name, slice_window).alias(f"_carry_{name}")
                    for name, scan in scans.items()
                ],
            )
        )
