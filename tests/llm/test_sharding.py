"""Test that sharding is a uniform permutation with exact shard sizes on any cluster."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import sharding
from footfall.llm.sharding import (
    CommunicationMatrix,
    draw_hypergeometric,
    shard_rows,
    shard_table,
    write_shards,
)
from tests.helpers import assert_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_with_extra_columns


def expected_shard_positions(num_rows, num_shards):
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


def write_ids(output_dir, *file_sizes):
    for file_index, (end, size) in enumerate(
        zip(itertools.accumulate(file_sizes), file_sizes)
    ):
        table = pa.table({"id": np.arange(end - size, end)})
        pq.write_table(table, output_dir / f"{file_index}.parquet", row_group_size=500)
    return str(output_dir)


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    group_sizes = np.array([3, 0, 2, 4])
    trials = 6000
    observed = Counter(
        tuple(draw_hypergeometric(rng, group_sizes, 4)) for _ in range(trials)
    )
    assert len(observed) == 11
    for outcome, count in observed.items():
        expected = (
            trials * math.prod(map(math.comb, group_sizes, outcome)) / math.comb(9, 4)
        )
        assert sum(outcome) == 4 and abs(count - expected) < 4 * expected**0.5


def test_matrix_marginals_are_exact_for_100_billion_rows():
    block_offsets = np.array([0, 1, 3, 3, 7, 10]) * 10**10
    piece_sizes = np.array([5, 0, 1, 4]) * 10**10
    matrix = np.array(
        [
            CommunicationMatrix(block_offsets, piece_sizes, 3).row(block)
            for block in range(5)
        ]
    )
    assert (matrix.sum(axis=1) == np.diff(block_offsets)).all() and (
        matrix.sum(axis=0) == piece_sizes
    ).all()


def test_row_assignments_are_uniformly_distributed():
    def sample_assignment(seed):
        matrix = CommunicationMatrix(np.array([0, 2, 3, 4]), np.array([2, 1, 1]), seed)
        return tuple(np.concatenate([matrix.deal(block) for block in range(3)]))

    observed = Counter(map(sample_assignment, range(1200)))
    assert len(observed) == 12 and all(60 < count < 140 for count in observed.values())


def test_shards_have_exact_sizes_and_are_uncorrelated_with_input_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 700)
    sharded_df = shard_table(spark, write_ids(tmp_path, 3000, 0, 1, 2002), shards=7)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    ids, shards, slots = np.array(sorted(collect_tuples(sharded_df))).T
    assert ids.tolist() == list(range(5003))
    assert sorted(zip(shards, slots)) == sorted(expected_shard_positions(5003, 7))
    assert abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.05
    assert np.mean(np.diff(ids[np.lexsort([slots, shards])]) > 0) == pytest.approx(
        0.5, abs=0.02
    )


def test_sharding_depends_on_seed_but_not_partitioning(spark, tmp_path):
    path = write_ids(tmp_path, 2500, 1200)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    small_split_session.conf.set("spark.sql.shuffle.partitions", "3")
    baseline = sorted(collect_tuples(shard_table(spark, path, 4)))
    assert sorted(collect_tuples(shard_table(small_split_session, path, 4))) == baseline
    assert sorted(collect_tuples(shard_table(spark, path, 4, seed=1))) != baseline


@pytest.mark.parametrize(
    ("rows", "shards"), [(EDGE_CASE_ROWS, 3), (EDGE_CASE_ROWS[:2], 16), ([], 2)]
)
def test_assigns_shard_and_slot_to_edge_case_rows(spark, rows, shards):
    docs_df = make_documents_with_extra_columns(spark, rows)
    sharded_df = shard_rows(docs_df, shards)
    assert_rows(
        sharded_df.drop("shard", "slot"), collect_tuples(docs_df.drop("shard", "slot"))
    )
    assert_rows(
        sharded_df.select("shard", "slot"), expected_shard_positions(len(rows), shards)
    )


def test_written_shards_are_sorted_by_slot_and_preserve_conflicting_columns(
    spark, tmp_path
):
    make_documents_with_extra_columns(spark).write.parquet(f"{tmp_path}/in")
    write_shards(shard_table(spark, f"{tmp_path}/in", 2), f"{tmp_path}/out")
    tables = [pq.read_table(path) for path in tmp_path.glob("out/shard=*/*.parquet")]
    assert sum(map(len, tables)) == len(EDGE_CASE_ROWS)
    assert all(
        table["slot"].to_pylist() == sorted(table["slot"].to_pylist())
        for table in tables
    )
    assert {value for table in tables for value in table["_piece"].to_pylist()} == {
        "mine"
    }
