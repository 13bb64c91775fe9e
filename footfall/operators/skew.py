"""Finding the keys that are too large for one task, and joins that spread them."""

from __future__ import annotations

import functools
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from footfall.session import get_shuffle_partitions
from footfall.sinks.scratch import Stage

SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
LEAST_ROWS_OF_SLICE = 200
SAMPLES_PER_SLICE = 16
MIN_SLICES_PER_HOT_KEY = 4
MAX_BROADCAST_BYTES = 64 << 20

_SALT = "_salt"
_SALT_RANGE = {"_lowest": -(2**63), "_highest": 2**63 - 1}


@dataclass(frozen=True)
class HotKeyPartitioner:
    """Cut points that divide every oversized key into slices of about equal size.

    A cut is a key's hash followed by a position among that key's rows. The executors choose the
    cuts from a sample of 128 rows per shuffle partition, and only the cuts are collected, a few
    thousand at most. They decide only which task handles a row, so a poor sample can cost balance
    but cannot change a result.
    """

    keys: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], position: Sequence[Column]
    ) -> HotKeyPartitioner:
        """Cut, along integer ``position`` columns, each key that would fill half a partition."""
        total = rows.count()
        wanted = SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        slices = min(wanted, MAX_SLICES, total // LEAST_ROWS_OF_SLICE)
        if slices < MIN_SLICES_PER_HOT_KEY:
            return cls(tuple(keys), ())
        sample = rows.sample(slices * SAMPLES_PER_SLICE / total, seed=0)
        points = sort_array(collect_list(array(_key_hash(keys), *position)))
        by_key = sample.groupBy(_key_hash(keys).alias("_hash")).agg(
            points.alias("points")
        )
        hot = by_key.filter(
            size("points") >= MIN_SLICES_PER_HOT_KEY * SAMPLES_PER_SLICE
        )
        spaced = f"filter(points, (point, place) -> place > 0 AND place % {SAMPLES_PER_SLICE} = 0)"
        cuts = hot.selectExpr(f"explode({spaced})").collect()
        return cls(tuple(keys), tuple(sorted(tuple(cut) for (cut,) in cuts)))

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def is_hot(self) -> Column:
        """Whether a row belongs to a key that is cut."""
        hashes = ", ".join(
            f"{value}L" for value in sorted({cut[0] for cut in self.cuts})
        )
        return expr(f"{_key_hash_sql(self.keys)} IN ({hashes})")

    def with_slice(
        self, rows: DataFrame, name: str, position: Sequence[Column]
    ) -> DataFrame:
        """Add the number of cuts at or before each row. All rows of a cold key get the same.

        This is a binary search with one projection per step, which stays inside generated code.
        """
        point = array(_key_hash(self.keys), *position)
        searching = rows.withColumns({"_point": point, name: lit(0)})
        for level in reversed(range(len(self.cuts).bit_length())):
            stride = 1 << level
            middles = json.dumps(self.cuts[stride - 1 :: 2 * stride])
            middle = f"get(from_json('{middles}', 'array<array<bigint>>'), {name})"
            step = f"2 * {name} + if({middle} <= _point, 1, 0)"
            searching = searching.withColumn(name, expr(step))
        return searching.drop("_point")


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


def _key_hash(keys: Sequence[str]) -> Column:
    return expr(_key_hash_sql(keys))


class SkewJoin:
    """Joins skewed rows to tables of any size that have one row, or a few, per key.

    A table whose measured size bound is small is broadcast. Otherwise the rows of hot keys are
    salted by a column that tells them apart, or by all columns, and only those keys' rows of the
    table are copied, once per salt. The hot keys are looked for once, among the rows ``like``.
    """

    def __init__(
        self, like: DataFrame, keys: Sequence[str], salt_by: str | None = None
    ) -> None:
        self._like = like
        self._keys = list(keys)
        self._content = [salt_by] if salt_by else like.columns

    @functools.cached_property
    def _hot(self) -> HotKeyPartitioner:
        return HotKeyPartitioner.find(
            self._like, self._keys, [xxhash64(*self._content)]
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "inner",
        table_bytes: int | None = None,
    ) -> DataFrame:
        """Join on the keys. ``how`` is an inner or a left join type."""
        keys = self._keys
        if table_bytes is not None and table_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(table), keys, how)
        if not self._hot:
            return rows.join(table, keys, how)
        same_types = {key: col(key).cast(rows.schema[key].dataType) for key in keys}
        copies = table.withColumns(same_types)
        for name, edge in _SALT_RANGE.items():
            copies = self._hot.with_slice(copies, name, [lit(edge)])
        copies = copies.withColumn(_SALT, explode(sequence(*_SALT_RANGE))).drop(
            *_SALT_RANGE
        )
        salted = self._hot.with_slice(rows, _SALT, [xxhash64(*self._content)])
        return salted.join(copies, [*keys, _SALT], how).drop(_SALT)


def join_skewed(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """A single :class:`SkewJoin`. It samples ``rows``, which should be cheap to read again."""
    return SkewJoin(rows, keys, salt_by).join(rows, table, how, table_bytes)


def join_group_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to the totals of their groups, such as one per day, after measuring those."""
    measured = Stage(totals)
    return join_skewed(rows, measured.rows, keys, how, measured.bytes)
