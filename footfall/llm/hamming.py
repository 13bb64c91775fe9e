"""Link all 64-bit fingerprints within a given Hamming distance, using pigeonhole blocking.

If the bits are split into ``b`` blocks, two fingerprints that differ in at most ``k`` bits match in
at least ``b - k`` blocks (Manku, Jain and Das Sarma, 2007). Fingerprints are therefore bucketed on
every combination of that many blocks, and the distance is verified within each bucket.

Oversized buckets are never compared pairwise. The bits that still vary within such a bucket are
split into ``k + 1`` blocks, and its members are rebucketed on each block until all buckets are
small. The pigeonhole principle holds at every depth, so no link is missed.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)

from footfall.llm.workers import ship_library
from footfall.operators.skew import join_skewed
from footfall.sinks.scratch import Stage

BITS = 64
# Two of five blocks give keys of about 26 bits, keeping buckets small for billions of fingerprints.
BLOCKS_PER_KEY = 2
BUCKET_LIMIT = 1024
BUCKETS_PER_BATCH = 1024


def block_masks(max_distance: int) -> list[int]:
    """Return a bitmask for each combination of blocks, as signed 64-bit integers."""
    num_blocks = max_distance + BLOCKS_PER_KEY
    blocks = [
        sum(1 << bit for bit in range(start, BITS, num_blocks))
        for start in range(num_blocks)
    ]
    masks = map(sum, itertools.combinations(blocks, BLOCKS_PER_KEY))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as the near-duplicate graph.

    ``fingerprints`` has one column of distinct values. Each task returns a spanning forest of its
    verified pairs, so the edge count is roughly linear in cluster size rather than quadratic.
    """
    if not 0 <= max_distance <= BITS - BLOCKS_PER_KEY or bucket_limit < 1:
        raise ValueError(
            f"cannot link at {max_distance} bits in buckets of {bucket_limit}"
        )
    ship_library(fingerprints.sparkSession)
    value = col("value")
    root_bucket = fingerprints.toDF("value").withColumn("bucket", lit(0))
    entries = _explode_by_mask(
        root_bucket, lit(block_masks(max_distance)).cast("array<bigint>")
    )
    verify = functools.partial(_verify_buckets, max_distance)
    edge_dfs = []
    while True:
        bucket_stats = entries.groupBy("bucket").agg(
            count("*").alias("members"),
            bit_or(value).bitwiseXOR(bit_and(value)).alias("varying"),
            F.min(value).alias("least"),
        )
        oversized = bucket_stats.filter(col("members") > bucket_limit)
        oversized = Stage(
            oversized.select("bucket", "least", _blocks_of_varying_bits(max_distance))
        )
        flagged = join_skewed(
            entries, oversized.rows, ["bucket"], "left", oversized.bytes, "value"
        )
        small_buckets = flagged.filter("least IS NULL").groupBy("bucket")
        small_buckets = small_buckets.agg(collect_list(value).alias("values")).filter(
            "size(values) > 1"
        )
        edge_dfs.append(
            small_buckets.select("values").mapInArrow(verify, "src bigint, dst bigint")
        )
        if not oversized.size:
            return functools.reduce(DataFrame.union, edge_dfs)
        remaining = Stage(flagged.filter("least IS NOT NULL")).rows
        edge_dfs.append(remaining.filter("masks IS NULL").select("value", "least"))
        entries = _explode_by_mask(remaining, col("masks"))


def _explode_by_mask(entries: DataFrame, masks: Column) -> DataFrame:
    """Emit one entry per mask. Hash collisions only merge buckets, so no pair is missed."""
    masked = entries.withColumn("mask", explode(masks))
    key = xxhash64("bucket", "mask", col("value").bitwiseAND(col("mask")))
    return masked.select(key.alias("bucket"), "value")


def _blocks_of_varying_bits(max_distance: int) -> Column:
    """Split a bucket's varying bits round-robin into block masks.

    Returns null if at most ``max_distance`` bits vary, since all members are then near-duplicates.
    """
    num_blocks = max_distance + 1
    return expr(
        f"""IF(bit_count(varying) < {num_blocks}, NULL, transform(sequence(0, {num_blocks - 1}), block ->
            aggregate(
                filter(
                    filter(sequence(0, {BITS - 1}), bit -> bit_get(varying, bit) = 1),
                    (bit, place) -> place % {num_blocks} = block),
                0L, (mask, bit) -> mask | shiftleft(1L, bit)))) AS masks"""
    )


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BUCKETS_PER_BATCH):
            buckets = batch.column(0).slice(start, BUCKETS_PER_BATCH)
            bucket_sizes = buckets.value_lengths().to_numpy()
            src, dst = build_spanning_forest(
                buckets.flatten().to_numpy(), bucket_sizes, max_distance
            )
            yield pa.record_batch({"src": src, "dst": dst})


def build_spanning_forest(
    values: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each value in the flattened buckets to the minimum of its near-duplicate component."""
    nodes, node_indices = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = values.view(np.uint64)
    bucket_ends = np.repeat(bucket_sizes.cumsum(), bucket_sizes)
    left = np.arange(len(values))
    for offset in range(1, bucket_sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = _union_roots(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find, linking larger roots to smaller ones until every pair shares a root."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
