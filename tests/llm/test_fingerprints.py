"""Tests that the multiset hash matches a reference implementation and is homomorphic."""

import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from footfall.llm import fingerprints
from footfall.llm.fingerprints import (
    compare_versions,
    multiset_hash,
    to_hex,
    with_fingerprint,
)
from tests.helpers import assert_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_with_extra_columns


def reference_fingerprint(text):
    lane_sums = [0] * 64
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane in range(64):
            seed = xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
            lane_sums[lane] += int.from_bytes(
                xxhash.xxh64_digest(digest, seed)[:2], "big", signed=True
            )
    return "".join(f"{total % 2**32:08x}" for total in lane_sums)


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_fingerprints_match_reference_without_python_udfs(spark, rows):
    docs_df = make_documents_with_extra_columns(spark, rows)
    fingerprinted_df = with_fingerprint(docs_df)
    assert (
        fingerprinted_df.columns == docs_df.columns
        and "Python" not in get_physical_plan(fingerprinted_df)
    )
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    assert_rows(fingerprinted_df.select("doc_id", to_hex(col("fingerprint"))), expected)


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts_df = spark.createDataFrame(
        [("a\nb\nb",), ("b\n\na\nb\n",), ("a\nb",)], "text string"
    )
    original, reordered, deduped = [
        row[1] for row in collect_tuples(with_fingerprint(texts_df))
    ]
    assert original == reordered != deduped


def test_paragraphs_are_added_and_deleted_incrementally(spark):
    updated = fingerprints.add_to_fingerprint(
        multiset_hash(lit(["a", "b"])), lit(["c", "a"])
    )
    assert evaluate_expression(spark, to_hex(updated)) == reference_fingerprint(
        "a\na\nb\nc"
    )
    assert evaluate_expression(
        spark, to_hex(fingerprints.delete(updated, lit(["a", "b"])))
    ) == reference_fingerprint("c\na")


def test_lane_overflow_wraps_and_is_reversible(spark):
    boundary_values = [2**31 - 1, -(2**31)] * 32
    paragraphs = lit(["a", "b"])
    wrapped = fingerprints.add_to_fingerprint(lit(boundary_values), paragraphs)
    assert (
        np.sign(evaluate_expression(spark, wrapped)) != np.sign(boundary_values)
    ).any()
    assert (
        evaluate_expression(spark, fingerprints.delete(wrapped, paragraphs))
        == boundary_values
    )


def test_compare_versions_updates_fingerprints_and_estimates_paragraph_overlap(spark):
    def make_text(start):
        return "\n".join(f"line {n}" for n in range(start, start + 40))

    approx_cases = [
        (make_text(n), make_text(n + offset), 1 - offset / 40)
        for n in range(0, 900, 45)
        for offset in (10, 40)
    ]
    exact_cases = [
        (None, "", 1.0),
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a\nb", "b\na", 1.0),
    ]
    versions_df = spark.createDataFrame(
        approx_cases + exact_cases, "text string, other string, shared double"
    )
    compared_df = compare_versions(versions_df, {"new": "other"})
    rows = collect_tuples(
        compared_df.select(
            "other", to_hex(col("new_fingerprint")), "near_new", "shared"
        )
    )
    assert all(
        fingerprint == reference_fingerprint(text) and 0 <= similarity <= 1
        for text, fingerprint, similarity, _ in rows
    )
    errors = [abs(similarity - overlap) for *_, similarity, overlap in rows]
    assert np.mean(errors) < 0.08 and not any(errors[len(approx_cases) :])
