"""Deterministic, size-bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    lit,
    make_valid_utf8,
    octet_length,
)

from footfall.llm.columns import text_hash, text_or_empty
from footfall.operators.ranking import take_top_n_per_group
from footfall.sinks.scratch import Stage


@dataclass(frozen=True)
class SampleBounds:
    """Maximum row count and total bytes of the untruncated texts collected for training."""

    rows: int = 4_000
    bytes: int = 32 << 20


@dataclass(frozen=True)
class Sample:
    """Sampled texts and labels, each weighted by the number of labelled texts it represents."""

    texts: list[str]
    labels: list[Any]
    weights: np.ndarray


def sampling_columns(text: Column | str) -> list[Column]:
    """Return the hash and byte length to sample on, so only the sampled texts are shuffled."""
    return [
        text_hash(text).alias("draw"),
        octet_length(text_or_empty(text)).alias("bytes"),
    ]


def draw_sample(
    candidates_df: DataFrame, texts_df: DataFrame, bounds: SampleBounds
) -> Sample:
    """Sample from ``candidates_df``, which has the :func:`sampling_columns` and a ``label``.

    ``texts_df`` has the texts as its only column. Every label gets the same row quota, so rare
    labels are learned too. Texts are deduplicated per label, null labels are ignored, and a text is
    skipped if it exceeds the remaining byte budget. The result is independent of input order and
    partitioning.
    """
    labelled_df = candidates_df.filter(col("label").isNotNull()).select(
        "label", "draw", "bytes"
    )
    deduped = Stage(labelled_df.distinct(), labels=count_distinct("label"))
    if not deduped.size:
        return Sample([], [], np.zeros(0))
    if deduped.measures["labels"] > bounds.rows:
        raise ValueError(
            f"{bounds.rows} rows cannot hold {deduped.measures['labels']} labels"
        )
    quota = bounds.rows // deduped.measures["labels"]
    label_counts = dict(deduped.rows.groupBy("label").count().collect())
    # Hashes are uniform, so pre-filter each label to about twice its quota before the shuffle.
    count_map = create_map(
        *[lit(value) for entry in label_counts.items() for value in entry]
    )
    prefilter = (col("draw") / 2.0**64 + 0.5) * count_map[
        col("label")
    ] <= 2 * quota + 50
    sampled = take_top_n_per_group(
        deduped.rows.filter(prefilter), ["label"], ["draw"], quota
    ).collect()
    deduped.discard()

    selected, remaining_bytes = [], bounds.bytes
    for row in sorted(sampled, key=lambda row: (row.rank_no, row.label)):
        if row.bytes <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.bytes
    text_by_hash = _fetch_sampled_texts(
        texts_df.toDF("text"), [row.draw for row in selected]
    )
    labels = [row.label for row in selected]
    label_weights = {
        label: label_counts[label] / labels.count(label) for label in set(labels)
    }
    weights = np.array([label_weights[label] for label in labels])
    return Sample([text_by_hash[row.draw] for row in selected], labels, weights)


def _fetch_sampled_texts(texts_df: DataFrame, hashes: list[int]) -> dict[int, str]:
    if not hashes:
        return {}
    hashed_df = texts_df.select(
        text_hash("text").alias("draw"), text_or_empty("text").alias("text")
    )
    sampled_df = hashed_df.filter(
        f"draw IN ({', '.join(f'{value}L' for value in hashes)})"
    )
    return dict(
        sampled_df.groupBy("draw").agg(make_valid_utf8(F.min("text"))).collect()
    )
