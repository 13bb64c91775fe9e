"""Uniform random shuffle into exact-size shards, using a hypergeometric communication matrix.

Based on Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003).
The senders are *blocks*: contiguous row ranges in the table's files. The receivers are *pieces*:
contiguous slot ranges in a shard, so that no single task has to process a whole shard. The matrix
gives the number of rows each block sends to each piece. Each block randomly assigns its rows to
pieces, the rows are exchanged in a single shuffle, and each piece randomly permutes its rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, floor, lit, row_number, struct, xxhash64

from footfall.llm.columns import unused_column_name
from footfall.llm.workers import map_batches
from footfall.session import get_shuffle_partitions
from footfall.sinks.scratch import new_scratch_path, write_parquet

BLOCK_ROWS = 1 << 18


def draw_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return the count per category among ``sample_size`` items drawn without replacement.

    NumPy's sampler is limited to a population of one billion. This one takes a Bernoulli sample of
    roughly the right size, then adds or removes uniformly chosen items to make the size exact.
    """
    sampled = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    surplus = int(sampled.sum()) - sample_size
    pool = sampled if surplus > 0 else counts - sampled
    indices = rng.choice(pool.sum(), abs(surplus), replace=False)
    correction = np.bincount(
        np.searchsorted(pool.cumsum(), indices, "right"), minlength=len(counts)
    )
    return sampled - np.sign(surplus) * correction


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix with fixed row and column sums, as induced by a uniform permutation.

    The full matrix is never materialised. The block range is bisected recursively, and each split
    divides the pieces' capacity using its own seed, so any task can compute any block's row.
    """

    block_starts: np.ndarray
    piece_sizes: np.ndarray
    seed: int

    def row(self, block: int) -> np.ndarray:
        """Return the number of rows a block sends to each piece."""
        capacity = self.piece_sizes
        low = 0
        high = len(self.block_starts) - 1
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            num_rows = int(self.block_starts[middle] - self.block_starts[low])
            lower_counts = draw_hypergeometric(rng, capacity, num_rows)
            if block < middle:
                capacity, high = lower_counts, middle
            else:
                capacity, low = capacity - lower_counts, middle
        return capacity

    def deal(self, block: int) -> np.ndarray:
        """Randomly assign each row of a block to a piece, matching the counts in the matrix."""
        pieces = np.repeat(
            np.arange(len(self.piece_sizes), dtype=np.int32), self.row(block)
        )
        return np.random.default_rng([self.seed, block, block + 1]).permutation(pieces)


class _RowAssigner:
    """Maps each row's file and position to its target piece and global row index."""

    def __init__(
        self, file_row_counts: dict[int, int], piece_sizes: np.ndarray, seed: int
    ) -> None:
        self._first_block, starts = {}, [0]
        for file, row_count in file_row_counts.items():
            self._first_block[file] = len(starts) - 1
            end = starts[-1] + row_count
            starts += [*range(starts[-1] + BLOCK_ROWS, end, BLOCK_ROWS), end]
        self._matrix = CommunicationMatrix(np.array(starts), piece_sizes, seed)
        self._block_rows = BLOCK_ROWS
        self._dealt: dict[int, np.ndarray] = {}

    def __call__(self, locations: pa.StructArray) -> pa.StructArray:
        block_offsets, positions = np.divmod(
            locations.field("position").to_numpy(), self._block_rows
        )
        blocks = block_offsets + [
            self._first_block[file] for file in locations.field("file").to_pylist()
        ]
        pieces = np.empty(len(locations), np.int32)
        for block in dict.fromkeys(blocks.tolist()):
            if block not in self._dealt:
                self._dealt = {block: self._matrix.deal(block)}
            pieces[blocks == block] = self._dealt[block][positions[blocks == block]]
        row_indices = self._matrix.block_starts[blocks] + positions
        return pa.StructArray.from_arrays([pieces, row_indices], ["piece", "number"])


def shard_table(
    spark: SparkSession, path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Randomly shuffle a Parquet table, assigning each row a zero-based ``shard`` and ``slot``.

    Shard sizes differ by at most one, and slots are contiguous within a shard. Rows are identified
    only by file and position, so the same files and seed give the same result on any cluster and
    after any retry. Content is ignored: nulls, empty or long texts and duplicate rows each get
    their own slot. With fewer rows than shards, the last shards are empty. Existing ``shard`` and
    ``slot`` columns are replaced, and empty input gives empty output. One row count per file is
    collected to the driver.
    """
    if shards < 1 or seed < 0:
        raise ValueError(
            f"need at least one shard and a seed of 0 or more, got {shards}, {seed}"
        )
    df = spark.read.parquet(path)
    metadata = df.metadataColumn("_metadata")
    file_path = metadata["file_path"]
    file_stats = sorted(df.groupBy(file_path, xxhash64(file_path)).count().collect())
    file_row_counts = {file_hash: row_count for _, file_hash, row_count in file_stats}

    total_rows = sum(file_row_counts.values())
    shard_sizes = total_rows // shards + (np.arange(shards) < total_rows % shards)
    rows_per_piece = math.isqrt(total_rows) + 1
    slot_offsets = np.arange(0, max(shard_sizes[0], 1), rows_per_piece)
    piece_sizes = np.clip(
        shard_sizes[:, None] - slot_offsets, 0, rows_per_piece
    ).ravel()

    piece_col = unused_column_name(df, "_piece")
    index_col = unused_column_name(df, "_number")
    location = struct(
        xxhash64(file_path).alias("file"), metadata["row_index"].alias("position")
    )
    assigner = _RowAssigner(file_row_counts, piece_sizes, seed)
    assigned_df = df.withColumn(
        piece_col, map_batches(spark, assigner, location, "piece int, number bigint")
    )
    assigned_df = assigned_df.withColumns(
        {index_col: col(piece_col)["number"], piece_col: col(piece_col)["piece"]}
    )
    shuffled_df = assigned_df.repartitionById(get_shuffle_partitions(spark), piece_col)

    window = Window.partitionBy(piece_col).orderBy(
        xxhash64(lit(seed), index_col), index_col
    )
    slot_offset = (col(piece_col) % len(slot_offsets)).cast("long") * rows_per_piece
    shard_columns = {
        "shard": floor(col(piece_col) / len(slot_offsets)).cast("int"),
        "slot": slot_offset + row_number().over(window) - 1,
    }
    return shuffled_df.withColumns(shard_columns).drop(piece_col, index_col)


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Apply :func:`shard_table` to a DataFrame, writing it out first for stable row positions."""
    data_df = rows.drop("shard", "slot")
    path = new_scratch_path(rows.sparkSession, "unsharded")
    write_parquet(data_df.toDF(*[f"c{i}" for i in range(len(data_df.columns))]), path)
    return shard_table(rows.sparkSession, path, shards, seed).toDF(
        *data_df.columns, "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new table partitioned by ``shard``, with each file sorted by ``slot``."""
    write_parquet(sharded_df.sortWithinPartitions("shard", "slot"), path, "shard")
