"""Test SimHash and near-duplicate clustering against a brute-force pairwise reference."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from footfall.llm.hamming import block_masks, find_near_duplicate_edges
from footfall.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_with_extra_columns,
    generate_text,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_pairs_within_distance(fingerprints, max_distance=3):
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def reference_components(rows):
    """Yield each row's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = [reference_simhash(row[1]) for row in rows]
    for index, component in find_connected_components(
        range(len(rows)), find_pairs_within_distance(fingerprints)
    ).items():
        doc_ids = {rows[member][0] for member in component} - {None}
        yield rows[index][0], fingerprints[index], min(doc_ids, default=None)


def make_near_duplicates():
    rng, rows = random.Random(0), []
    for doc_id in range(100, 400):
        words = generate_text(0 if doc_id % 3 == 0 else doc_id % 70, 400).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(400)] = "changed"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("length", [1, 3, 5])
@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a b c d",
        "É\xa0x \x0bY\x1cz a a a",
        "a" + " " * 600_000 + "b",
        LONG_TEXT,
    ],
    ids=len,
)
def test_simhash_matches_reference(text, length):
    assert simhash(text, length) == reference_simhash(text, length)


def test_any_three_bit_flips_leave_a_blocking_key_unchanged():
    masks = block_masks(3)
    for flipped_bits in itertools.combinations(range(64), 3):
        assert not all(mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize(
    ("distance", "limit"), [(3, 1024), (3, 40), (3, 4), (1, 20), (6, 1024)]
)
def test_components_match_brute_force_even_with_oversized_buckets(
    spark, distance, limit
):
    rng = random.Random(limit)
    fingerprints = {rng.getrandbits(64) for _ in range(50)} | set(range(8))
    for centre in (rng.getrandbits(64) for _ in range(3)):
        variable_bits = [63, *rng.sample(range(63), 17)]
        for _ in range(min(8 * limit, 400)):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(9)))
            )
    fingerprints = sorted(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "value long"
    )
    edges = collect_tuples(find_near_duplicate_edges(fingerprints_df, distance, limit))
    pairs = [
        (fingerprints[i], fingerprints[j])
        for i, j in find_pairs_within_distance(fingerprints, distance)
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    assert (
        find_near_duplicate_edges(spark.range(1024), 3).count()
        < len(find_pairs_within_distance(range(1024))) / 30
    )


@pytest.mark.parametrize(
    "rows", [make_near_duplicates(), EDGE_CASE_ROWS, []], ids=["edited", "odd", "empty"]
)
def test_component_id_is_minimum_doc_id(spark, rows):
    components_df = find_near_duplicates(make_documents_with_extra_columns(spark, rows))
    assert_rows(
        components_df.select("doc_id", "fingerprint", "component_id"),
        reference_components(rows),
    )


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    docs_df = make_documents_with_extra_columns(
        spark, [*EDGE_CASE_ROWS, (20, LONG_TEXT.replace("vik", "VIK") + " and more")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        collect_tuples(deduplicated_df)
    ) <= set(collect_tuples(docs_df))
    expected_ids = [1, 4, 5, 6, 7, 7, 9, None, -(2**63), 2**63 - 1]
    assert_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
