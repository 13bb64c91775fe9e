"""Sliding-window counts and rankings that avoid exploding each row into every window.

Windows are indexed, so the windows that contain a row form a *span* from ``first`` to ``last``.
Rows are pre-aggregated into weighted spans before any shuffle. A key's count changes only where
one of its spans starts or ends, so a running sum over those edges gives every window's count. The
shuffle size is the same whether a row falls in 12 windows or in 720.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    nth_value,
    pmod,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from footfall.functions.times import floor_div, to_micros
from footfall.operators.ranking import take_top_n_per_group
from footfall.session import get_shuffle_partitions

MAX_HASH_BUCKETS = 1_024
MAX_COUNT_COLUMNS = 12
# A span is two blocks long, so one in eight crosses a chunk boundary and is shuffled twice.
BLOCKS_PER_CHUNK = 16


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open event-time windows. Window ``n`` starts ``n`` slides after the epoch."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain a single timestamp."""
        return -(-self.size // self.slide)

    @property
    def block_length(self) -> int:
        """The number of consecutive windows that share one streaming state entry."""
        return min(-(-self.overlap // 2), MAX_COUNT_COLUMNS)

    def number_after(self, epoch_micros: int) -> int:
        """Compute :meth:`first_ending_after` for a Python integer."""
        return (epoch_micros - to_micros(self.size)) // to_micros(self.slide) + 1

    def first_ending_after(self, epoch_micros: Column) -> Column:
        """Return the index of the first window that ends after ``epoch_micros``."""
        return floor_div(epoch_micros - to_micros(self.size), to_micros(self.slide)) + 1

    def first(self, ts_col: str = "ts") -> Column:
        """Return the index of the first window that contains the timestamp."""
        return self.first_ending_after(unix_micros(ts_col))

    def last(self, ts_col: str = "ts") -> Column:
        """Return the index of the last window that contains the timestamp."""
        return floor_div(unix_micros(ts_col), to_micros(self.slide))

    def end(self, window_index: Column) -> Column:
        """Return the exclusive end timestamp of the given window."""
        return timestamp_micros(
            window_index * to_micros(self.slide) + to_micros(self.size)
        )


def build_row_spans(
    df: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Count rows per key and span. ``first`` and ``last`` narrow each row's window range."""
    first = window.first() if first is None else first
    last = window.last() if last is None else last
    return (
        df.groupBy(*keys, first.alias("first"), last.alias("last"))
        .agg(count("*").alias("weight"))
        .filter(col("first") <= col("last"))
    )


def build_distinct_spans(
    df: DataFrame, keys: Sequence[str], member_col: str, window: SlidingWindow
) -> DataFrame:
    """Build spans that count each distinct ``member_col`` value once per key and window."""
    return deduplicate_member_spans(
        build_row_spans(df, [*keys, member_col], window), keys, member_col
    )


def deduplicate_member_spans(
    spans: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Trim each member's spans so that they do not overlap, and count the members per span.

    A member has about one span per slide regardless of row count, which bounds each task's sort.
    """
    previous_last = lag("last").over(
        Window.partitionBy(*keys, member_col).orderBy("last", "first")
    )
    return (
        spans.withColumn("first", greatest("first", previous_last + 1))
        .filter(col("first") <= col("last"))
        .groupBy(*keys, "first", "last")
        .agg(count("*").alias("weight"))
    )


def clip_spans(
    spans: DataFrame, first: Column | None = None, last: Column | None = None
) -> DataFrame:
    """Restrict spans to a range of windows, which may be unbounded on either side."""
    if first is not None:
        spans = spans.withColumn("first", greatest("first", first))
    if last is not None:
        spans = spans.withColumn("last", least("last", last))
    return spans.filter(col("first") <= col("last"))


def count_per_window(
    spans: DataFrame, keys: Sequence[str], window: SlidingWindow, count_col: str
) -> DataFrame:
    """Return ``window_end``, the keys and the count for each window and key covered by a span."""
    partition_cols = [*keys, "block"]
    block_spans = _repartition_spans(split_spans(spans, window.overlap), partition_cols)
    return _sweep_span_edges(block_spans, partition_cols, window, count_col).select(
        "window_end", *keys, count_col
    )


def compute_changed_counts(
    new_spans: DataFrame,
    stored_spans: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    count_col: str,
) -> DataFrame:
    """Return the combined counts for the windows and keys affected by ``new_spans``.

    Both inputs must already be split into blocks.
    """
    partition_cols = [*keys, "block"]
    all_spans = new_spans.withColumn("news", lit(1)).unionByName(
        stored_spans.withColumn("news", lit(0))
    )
    counts = _sweep_span_edges(
        _repartition_spans(all_spans, partition_cols),
        partition_cols,
        window,
        count_col,
        "news",
    )
    return counts.select("window_end", *keys, count_col)


def count_per_block(
    df: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Return an array of per-window row ``counts`` for each key and ``block`` of windows.

    This is a single aggregation, so in a streaming query Spark's state store holds the counts, and
    a micro-batch reads, writes and emits only the blocks that its rows fall in.
    """
    spans = df.select(
        *keys,
        window.first().alias("first"),
        window.last().alias("last"),
        lit(1).alias("weight"),
    )
    block_spans = split_spans(spans, window.block_length)
    return _count_each_window(
        block_spans.groupBy(*keys, "block"), window.block_length
    ).select(*keys, "block", "counts")


def explode_blocks(
    blocks: DataFrame, window: SlidingWindow, count_col: str
) -> DataFrame:
    """Explode :func:`count_per_block` output to one row per key and non-empty window."""
    counts = blocks.select("*", posexplode("counts").alias("offset", count_col))
    window_index = col("block") * window.block_length + col("offset")
    window_counts = counts.filter(col(count_col) > 0).withColumn(
        "window_end", window.end(window_index)
    )
    return window_counts.drop("block", "counts", "offset")


def rank_per_window(
    spans: DataFrame,
    key: str,
    window: SlidingWindow,
    count_col: str,
    top_n: int,
    groups: Sequence[str] = (),
    editions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the ``top_n`` keys per window and group, by count descending and then by key.

    Keys are first pruned within hash buckets of each block of windows, which removes the long tail
    before it is exploded into individual windows. A key is pruned only if it cannot reach the top
    N, so the result is exact. The buckets also spread high-traffic periods across the cluster.

    With ``editions``, the same spans give one ranking per revision, named in the ``edition``
    column. Each name maps to the column that it counts: ``weight`` or a component of it.
    """
    block_length = max(1, window.overlap // 2)
    partition_cols = ["block", "lane", *groups]
    block_spans = split_spans(
        _repartition_by_bucket(spans, [key, *groups], block_length), block_length
    )
    by_key = block_spans.groupBy(key, *partition_cols)

    if block_length <= MAX_COUNT_COLUMNS and not editions:
        candidates = _prune_top_n_candidates(
            _count_each_window(by_key, block_length), partition_cols, key, top_n
        )
        window_index = col("block") * block_length + col("offset")
        counts = candidates.select("*", posexplode("counts").alias("offset", count_col))
        counts = counts.filter(col(count_col) > 0).withColumn(
            "window_end", window.end(window_index)
        )
    else:
        parts = sorted(set(editions.values()) - {"weight"}) if editions else []
        candidates = _prune_top_n_candidates(
            _collect_block_spans(by_key, block_length, parts),
            partition_cols,
            key,
            top_n,
        )
        candidate_spans = candidates.select("*", inline("pieces"))
        counts = _sweep_span_edges(
            candidate_spans, [key, *partition_cols], window, count_col, parts=parts
        )

    if editions:
        counts = _count_per_revision(counts, key, count_col, top_n, groups, editions)
        groups = [*groups, "edition"]
    ranked = take_top_n_per_group(
        counts, ["window_end", *groups], [desc(count_col), key], top_n
    )
    return ranked.select("window_end", *groups, "rank_no", key, count_col)


def split_spans(spans: DataFrame, block_length: int) -> DataFrame:
    """Split spans into blocks of ``block_length`` windows, indexed by the ``block`` column."""
    blocks = sequence(
        floor_div(col("first"), block_length), floor_div(col("last"), block_length)
    )
    block_start = col("block") * block_length
    return spans.withColumn("block", explode(blocks)).withColumns(
        {
            "first": greatest("first", block_start),
            "last": least("last", block_start + block_length - 1),
        }
    )


def _repartition_spans(spans: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    # An explicit partition count stops AQE from coalescing partitions ahead of a large explode.
    return spans.repartition(
        get_shuffle_partitions(spans.sparkSession), *partition_cols
    )


def _repartition_by_bucket(
    spans: DataFrame, keys: Sequence[str], block_length: int
) -> DataFrame:
    """Shuffle spans to a hash bucket (``lane``) per key and chunk, before splitting into blocks.

    A chunk's buckets go to different tasks, and a hot key is rehashed for every chunk.
    """
    num_partitions = get_shuffle_partitions(spans.sparkSession)
    num_buckets = min(max(1, num_partitions // 2), MAX_HASH_BUCKETS)
    chunk_spans = split_spans(spans, block_length * BLOCKS_PER_CHUNK).withColumnRenamed(
        "block", "stretch"
    )
    bucket = col("stretch") * num_buckets + pmod(
        xxhash64(*keys, "stretch"), lit(num_buckets)
    )
    bucketed = chunk_spans.withColumn(
        "lane", pmod(bucket, lit(num_partitions)).cast("int")
    )
    return bucketed.drop("stretch").repartitionById(num_partitions, "lane")


def _count_each_window(by_key: GroupedData, block_length: int) -> DataFrame:
    """Compute each key's per-window ``counts`` in a short block, with their minimum and maximum."""
    sums = [
        expr(
            f"sum(if(block * {block_length} + {offset} BETWEEN first AND last, weight, 0))"
        )
        for offset in range(block_length)
    ]
    bounds = {"at_least": array_min("counts"), "at_most": array_max("counts")}
    return by_key.agg(array(*sums).alias("counts")).withColumns(bounds)


def _collect_block_spans(
    by_key: GroupedData, block_length: int, parts: Sequence[str]
) -> DataFrame:
    """Collect each key's spans in a long block, with bounds on its count in any of the windows.

    The ``pieces`` array has one entry per span rather than per row, so the window size and slide
    limit its length. The count bounds also hold for each weight component in ``parts``.
    """
    covers_block = col("last") - col("first") == block_length - 1
    min_weight = least("weight", *parts) if parts else col("weight")
    return by_key.agg(
        F.sum(when(covers_block, min_weight).otherwise(0)).alias("at_least"),
        F.sum("weight").alias("at_most"),
        collect_list(struct("first", "last", "weight", *parts)).alias("pieces"),
    )


def _prune_top_n_candidates(
    bounds: DataFrame, partition_cols: Sequence[str], key: str, top_n: int
) -> DataFrame:
    """Drop keys whose upper bound ranks below the lower bounds of ``top_n`` other keys."""

    def build_sort_key(bound_col: str) -> Column:
        return struct((-col(bound_col)).alias("behind"), key)

    by_lower_bound = Window.partitionBy(*partition_cols).orderBy(desc("at_least"), key)
    running_frame = by_lower_bound.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_threshold = bounds.withColumn(
        "bar", nth_value(build_sort_key("at_least"), top_n).over(running_frame)
    )
    return with_threshold.filter(
        col("bar").isNull() | (build_sort_key("at_most") <= col("bar"))
    )


def _count_per_revision(
    counts: DataFrame,
    key: str,
    count_col: str,
    top_n: int,
    groups: Sequence[str],
    editions: Mapping[str, str],
) -> DataFrame:
    """Return per-revision (``edition``) counts for the top-N candidates in each hash bucket.

    When all revisions have the same count, a single row with a null ``edition`` is sorted and
    shuffled in their place. All revisions of a window end up in the same partition.
    """
    partition_cols = ["window_end", *groups]
    revision = col("edition")
    names = lit(list(editions))
    values = array(*editions.values())
    counts_differ = array_min(values) < array_max(values)
    revision_counts = (
        counts.withColumn("edition", explode_outer(when(counts_differ, names)))
        .withColumn(
            count_col, coalesce(map_from_arrays(names, values)[revision], values[0])
        )
        .filter(col(count_col) > 0)
    )
    candidates = take_top_n_per_group(
        revision_counts,
        [*partition_cols, "lane", "edition"],
        [desc(count_col), key],
        top_n,
    )
    applicable_revisions = when(revision.isNull(), names).otherwise(array(revision))
    return _repartition_spans(candidates, partition_cols).withColumn(
        "edition", explode(applicable_revisions)
    )


def _sweep_span_edges(
    spans: DataFrame,
    partition_cols: Sequence[str],
    window: SlidingWindow,
    count_col: str,
    filter_col: str = "weight",
    parts: Sequence[str] = (),
) -> DataFrame:
    """Compute per-window counts as a running sum over each partition's span edges.

    Each sum is forward-filled up to the next edge. A window is emitted only if the spans covering
    it have a positive sum of ``filter_col``. Weight components in ``parts`` are summed as well.
    """
    sum_cols = sorted({"weight", filter_col, *parts})
    edges = array(
        struct(col("first").alias("at"), *sum_cols),
        struct(
            (col("last") + 1).alias("at"),
            *[(-col(name)).alias(name) for name in sum_cols],
        ),
    )
    by_position = Window.partitionBy(*partition_cols).orderBy("at")
    running_frame = by_position.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {name: F.sum(name).over(running_frame) for name in sum_cols}
    return (
        spans.select(*partition_cols, inline(edges))
        .withColumns({**running_sums, "until": lead("at").over(by_position)})
        .filter((col(filter_col) > 0) & (col("until") > col("at")))
        .withColumn("number", explode(sequence("at", col("until") - 1)))
        .withColumns(
            {"window_end": window.end(col("number")), count_col: col("weight")}
        )
    )
