"""Tests for exact deduplication against a Python reference that groups by text."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from footfall.llm import exact_dedup, groups
from footfall.llm.digest_index import DigestIndex
from footfall.llm.exact_dedup import (
    DedupHistory,
    drop_exact_duplicates,
    find_duplicates,
)
from footfall.llm.perfect_hash import PerfectHash
from footfall.operators import skew
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_with_extra_columns,
    documents,
)

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]
SKEWED_ROWS = [
    (n, "hot" if n % 3 == 0 else f"text {n * n % 211}") for n in range(100, 1000)
]
NEAR_DUPLICATE_ROWS = list(
    enumerate(["a b", "A b", "a b ", "é", "e\N{COMBINING ACUTE ACCENT}"], 20)
)


def reference_dedup_results(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = max(set(ids) - {None}, default=None)
        for position, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), position == ids.index(keep_id)


@pytest.mark.parametrize("size", [0, 1, 2, 20_000])
def test_hash_is_perfect_and_minimal(size):
    keys = np.zeros((size, 4), np.uint64)
    keys[:, 3] = np.arange(size)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 3.5 * size + 32


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


@pytest.mark.parametrize(
    "rows",
    [
        SKEWED_ROWS,
        [*EDGE_CASE_ROWS, *NEAR_DUPLICATE_ROWS, (30, LONG_TEXT + ".")],
        [(None, "a")] * 2,
        [],
    ],
    ids=["skewed", "odd", "nameless", "empty"],
)
def test_keeps_max_doc_id_per_text(spark, rows):
    assert_rows(
        find_duplicates(make_documents_with_extra_columns(spark, rows)).select(
            *DEDUP_COLUMNS
        ),
        reference_dedup_results(rows),
    )


def test_returns_one_unmodified_row_per_text(spark):
    docs_df = make_documents_with_extra_columns(spark)
    deduped_df = drop_exact_duplicates(docs_df)
    rows = collect_tuples(deduped_df)
    assert deduped_df.columns == docs_df.columns and set(rows) <= set(
        collect_tuples(docs_df)
    )
    assert sorted(row[1] or "" for row in rows) == sorted(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )
    expected_ids = [
        doc_id
        for doc_id, *_, is_kept in reference_dedup_results(EDGE_CASE_ROWS)
        if is_kept
    ]
    assert Counter(row[0] for row in rows) == Counter(expected_ids)


def test_deduplicates_against_saved_history_ignoring_deleted_documents(spark, tmp_path):
    history_df = documents(
        spark, [(1, "seen"), (2, "seen"), (3, "withdrawn"), (4, "again")]
    )
    DedupHistory.of(history_df).index.save(f"{tmp_path}/index")
    history = DedupHistory(
        history_df.filter("doc_id != 3"), DigestIndex.load(spark, f"{tmp_path}/index")
    )
    new_rows = [(4, "again"), (10, "seen"), (11, "new"), (12, "new"), (13, "withdrawn")]
    result_df = find_duplicates(documents(spark, new_rows), history).select(
        *DEDUP_COLUMNS
    )
    duplicates = [(10, 2, 1, False), (11, 12, 2, False)]
    assert_rows(
        result_df, [*duplicates, (4, 4, 1, True), (12, 12, 2, True), (13, 13, 1, True)]
    )


def test_handles_digest_collisions_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: expr("unhex(sha2(right(text, 1), 256))")
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(groups, "HASH_TABLE_BYTES", 10_000)
    assert_rows(
        find_duplicates(documents(spark, SKEWED_ROWS)).select(*DEDUP_COLUMNS),
        reference_dedup_results(SKEWED_ROWS),
    )


def test_hot_digest_lookups_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    digest_expr = "unhex(sha2(string(if(id % 3 = 0, 0, id)), 256)) AS digest"
    digests_df = session.range(6000).selectExpr("id", "id AS row", digest_expr)
    result_df = DigestIndex.build(digests_df.filter("id < 3000"), 3000).look_up(
        digests_df, 6000
    )
    rows = collect_tuples(result_df.select("id", "winner", spark_partition_id()))
    for row_id, keep_id, _ in rows:
        assert keep_id == (
            2997 if row_id % 3 == 0 else row_id if row_id < 3000 else None
        )
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 1500
