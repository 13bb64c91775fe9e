"""Tests for source mixing against reference targets computed with exact fractions."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from footfall.llm.groups import with_exclusive_running_sum
from footfall.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_with_extra_columns,
    documents,
)

RECIPE = MixConfig((5, 2, 1), volume=1.5, max_repeats=2)


def make_skewed_rows():
    rng = random.Random(0)
    sources = ["web"] * 4 + ["Zines", "a", "é", "\U0001f600", "～", "", None]
    rows = [
        (n, "w " * int(rng.paretovariate(1.2)), None, rng.choice(sources))
        for n in range(900)
    ]
    return [*rows, (900, None, None, "b"), (901, "a\xa0b\x1cc\x0bd", None, "a")]


def reference_targets(source_sizes, config):
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: config.weights[i % len(config.weights)]
        for i, source in enumerate(sources)
    }
    max_sizes = {
        source: config.max_repeats * source_sizes[source] for source in sources
    }
    targets = {}
    total_target = Fraction(config.volume) * sum(source_sizes.values())
    while weights:
        size_per_weight = (total_target - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if size_per_weight * weights[source] > max_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = max_sizes[source]
            del weights[source]
    return targets


def assert_near_targets(plan_df, rows, config):
    expected_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, _, source in rows
    ]
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, source, size in expected_sizes:
        source_sizes[source] += size
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    actual_sizes = [
        (row.doc_id, row.source, row.size)
        for source_rows in rows_by_source.values()
        for row in source_rows
    ]
    assert Counter(actual_sizes) == Counter(expected_sizes)
    for source, target in reference_targets(source_sizes, config).items():
        source_rows, sampling_rate = rows_by_source[source], Fraction(target) / (
            source_sizes[source] or 1
        )
        (reported_totals,) = {(row.source_size, row.target) for row in source_rows}
        assert reported_totals == (source_sizes[source], pytest.approx(target))
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


@pytest.mark.parametrize(
    ("rows", "recipe"),
    [
        (make_skewed_rows(), RECIPE),
        (make_skewed_rows(), MixConfig((1, 3), volume=0.2)),
        (make_skewed_rows(), MixConfig((1,), volume=9, max_repeats=3)),
        (EDGE_CASE_ROWS, RECIPE),
        (EDGE_CASE_ROWS[:3], RECIPE),
        ([], RECIPE),
    ],
    ids=["skewed", "thinned", "all full", "odd", "wordless", "empty"],
)
def test_each_source_is_within_tolerance_of_target(spark, rows, recipe):
    assert_near_targets(
        plan_mix(make_documents_with_extra_columns(spark, rows), recipe), rows, recipe
    )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = make_documents_with_extra_columns(
        spark, EDGE_CASE_ROWS + make_skewed_rows()[100:300] * 2
    )
    plan_rows = collect_tuples(
        plan_mix(docs_df.repartition(5), RECIPE).select("doc_id", "source", "copies")
    )
    mixed_df = mix_sources(docs_df, RECIPE)
    assert mixed_df.columns == docs_df.columns and set(collect_tuples(mixed_df)) <= set(
        collect_tuples(docs_df)
    )
    expected = [
        (doc_id, source)
        for doc_id, source, num_copies in plan_rows
        for _ in range(num_copies)
    ]
    assert_rows(mixed_df.select("doc_id", "source"), expected)


def test_named_weights_exclude_unlisted_sources_and_seed_changes_sample(spark):
    docs_df = documents(
        spark, [(n, "word", None, ["a", "b", None][n % 3]) for n in range(120)]
    )
    mixes = [
        collect_tuples(
            mix_sources(docs_df, MixConfig({"a": 2, None: 1}, 0.25, seed=seed))
        )
        for seed in (0, 1)
    ]
    assert all(Counter(row[3] for row in mix) == {"a": 20, None: 10} for mix in mixes)
    assert set(mixes[0]) != set(mixes[1])


def test_running_sum_spans_range_partitions_and_resets_per_key(spark):
    df = spark.range(600).selectExpr("id", "if(id % 6 = 0, 'rare', NULL) AS key")
    result_df = with_exclusive_running_sum(df, "before", col("id"), col("key"), ["id"])
    expected = [
        (n, sum(m for m in range(n) if (m % 6 == 0) == (n % 6 == 0)))
        for n in range(600)
    ]
    assert_rows(result_df.select("id", "before"), expected)
