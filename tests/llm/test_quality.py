"""Tests for the quality classifier's gradients, full-text coverage and accuracy."""

import random

import numpy as np
import pytest

from footfall.llm import quality
from footfall.llm.quality import (
    ByteNetwork,
    chunk_starts,
    fit_quality_model,
    score_quality,
)
from footfall.llm.sampling import SampleBounds, draw_sample, sampling_columns
from tests.helpers import assert_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_with_extra_columns,
    documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed):
    """Generate synthetic text deliberately corrupted with all caps, repeated words or symbols."""
    words = generate_text(seed).split()
    corrupted_variants = [
        [f"{word.upper()}!!" for word in words],
        [word for word in words[:4] for _ in range(40)],
        [word + random.Random(word).choice("#$%") * 3 for word in words],
    ]
    return " ".join(corrupted_variants[seed % 3])


@pytest.fixture(scope="module")
def network(spark):
    rows = [(n, generate_text(n) if n % 4 else junk(n)) for n in range(100, 400)]
    labels = [(n, int(n % 4 > 0)) for n, _ in rows] + [
        (1, None),
        (None, 1),
        (2, 7),
        (999, 0),
    ]
    return fit_quality_model(
        make_documents_with_extra_columns(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels * 2, LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = ByteNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in ByteNetwork.untrained(rng))
    )
    chunks = rng.integers(0, 257, (3, 2, quality.CHUNK_SIZE))
    labels = np.array([1, 0, 1])

    def compute_loss(net):
        windows = np.lib.stride_tricks.sliding_window_view(
            chunks, quality.KERNEL_SIZE, axis=2
        )
        pooled = (
            net.embedding[windows].reshape(*windows.shape[:3], -1) @ net.filters.T
        ).max(axis=2)
        logits = (
            np.tanh(pooled @ net.hidden + net.hidden_bias) @ net.output
            + net.output_bias
        )
        return np.logaddexp(0, (1 - 2 * labels) * logits.mean(axis=1)).sum()

    for name, gradient in weights.gradients(chunks, labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = weights._replace(**{name: getattr(weights, name) + delta})
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_chunks_cover_every_convolution_window():
    for length in range(quality.CHUNK_SIZE, 5 * quality.CHUNK_SIZE):
        window_starts = chunk_starts(length)[:, None] + np.arange(
            quality.CHUNK_SIZE - quality.KERNEL_SIZE + 1
        )
        assert set(window_starts.ravel()) == set(
            range(length - quality.KERNEL_SIZE + 1)
        )


def test_classifies_holdout_texts(network):
    assert (
        np.mean(
            [network.probability(generate_text(n)) > 0.5 for n in range(1000, 1060)]
        )
        >= 0.95
    )
    assert (
        np.mean([network.probability(junk(n)) < 0.3 for n in range(1000, 1060)]) >= 0.95
    )


def test_long_text_is_scored_without_truncation(network):
    assert (
        network.probability(LONG_TEXT)
        > 0.9
        > network.probability(LONG_TEXT + junk(0) * 2000)
    )


def test_edge_case_scores_depend_only_on_text(spark, network):
    docs_df = make_documents_with_extra_columns(spark)
    scored_df = score_quality(docs_df, network)
    assert (
        scored_df.columns == docs_df.columns
        and get_physical_plan(scored_df).count("Exchange") == 1
    )
    assert_rows(scored_df.drop("score"), collect_tuples(docs_df.drop("score")))
    for text, score in collect_tuples(scored_df.select("text", "score")):
        assert 0 <= score <= 1 and score == pytest.approx(
            network.probability(text or ""), abs=1e-5
        )


def test_scores_default_to_one_half_without_labels(spark):
    network = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    scored_df = score_quality(documents(spark, EDGE_CASE_ROWS), network)
    assert_rows(scored_df.select("score"), [(0.5,)] * len(EDGE_CASE_ROWS))
    assert score_quality(documents(spark, []), network).count() == 0


def test_sample_respects_bounds_and_includes_rare_label(spark):
    rows = [(n, generate_text(n % 90, 10), "common") for n in range(300)]
    docs_df = documents(
        spark, [*rows, (300, LONG_TEXT, "rare"), (301, "short", "rare"), (302, "no")]
    )

    def repartition_and_sample(num_partitions):
        repartitioned_df = docs_df.repartition(num_partitions)
        candidates_df = repartitioned_df.select(
            repartitioned_df["lang"].alias("label"), *sampling_columns("text")
        )
        return draw_sample(
            candidates_df,
            repartitioned_df.select("text"),
            SampleBounds(rows=20, bytes=5000),
        )

    sample = repartition_and_sample(1)
    assert (
        sample.texts == repartition_and_sample(5).texts
        and len(set(sample.texts)) == 11
        and "short" in sample.texts
    )
    assert sample.weights.sum() == pytest.approx(92)
