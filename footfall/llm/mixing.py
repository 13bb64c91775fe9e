"""Mix sources to target weights using systematic sampling.

Within a source, a running sum of expected copy counts, starting at a random offset, assigns each
document an interval. The document is emitted once per integer in that interval, which is the floor
or ceiling of its expected count. Documents are sorted by size, so all sizes are sampled evenly and
each source deviates from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    least,
    lit,
    pmod,
    rint,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from footfall.llm.columns import text_hash
from footfall.llm.groups import replicate_rows, with_exclusive_running_sum
from footfall.llm.words import word_count
from footfall.operators.skew import join_skewed
from footfall.sinks.scratch import Stage

# Expected copy counts are fixed-point integers, so sums are exact in any order.
_FRACTION_BITS = 26


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence of weights is
    assigned round-robin to the sources in code point order, nulls last. The word budget is
    ``volume`` times the corpus word count, allocated by weight. Each source is sampled at most
    ``max_repeats`` times, and any shortfall is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its amounts may be negative"
            )


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of ``copies`` of each row from its ``doc_id``, ``source`` and ``text``.

    Also returns ``doc_id``, ``source``, ``text_hash`` and three word counts: the row's ``size``
    and its source's ``source_size`` and ``target``. Other columns are ignored. Null is treated as
    its own source. Null and empty texts have size 0, and a source with no words gets no copies.
    Duplicate rows and rows with null ids each count as a document. Ties in size are broken by a
    seeded hash of id and text, so results are deterministic regardless of partitioning. Empty
    input returns an empty DataFrame.
    """
    sizes_stage = Stage(
        docs_df.select(*_identity().values(), word_count("text")).toDF(
            *_identity(), "size"
        )
    )
    df = sizes_stage.rows.withColumn("origin", struct("source"))
    sources_df = df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets_stage = Stage(
        _with_targets(_with_weights(sources_df, config.weights), config)
    )

    df = join_skewed(
        df,
        targets_stage.rows,
        ["origin"],
        table_bytes=targets_stage.bytes,
        salt_by="doc_id",
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
    expected_copies = rint(sampling_rate * (1 << _FRACTION_BITS)).cast("long")
    df = df.drop("origin").withColumn("expected", expected_copies)
    sort_keys = ["size", xxhash64(lit(config.seed), "doc_id", "text_hash"), "doc_id"]
    df = with_exclusive_running_sum(
        df, "before", col("expected"), col("source"), sort_keys
    )

    offset = pmod(xxhash64(lit(config.seed), "source"), lit(1 << _FRACTION_BITS))
    start = col("before") + offset
    end = start + col("expected")
    num_copies = shiftright(end, _FRACTION_BITS) - shiftright(start, _FRACTION_BITS)
    return df.select(
        *_identity(), "size", "source_size", "target", num_copies.alias("copies")
    )


def mix_sources(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, preserving all columns."""
    return replicate_rows(docs_df, _identity(), plan_mix(docs_df, config))


def _identity() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id"),
        "source": col("source"),
        "text_hash": text_hash("text"),
    }


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source_col = col("origin.source")
    if isinstance(weights, Mapping):
        weight_rows = [((source,), float(weight)) for source, weight in weights.items()]
        schema = "origin struct<source: string>, weight double"
        weights_df = sources_df.sparkSession.createDataFrame(weight_rows, schema)
        return sources_df.join(broadcast(weights_df), "origin", "left").fillna(
            0.0, "weight"
        )
    ranked_df = with_exclusive_running_sum(
        sources_df, "place", lit(1), lit(0), [source_col.isNull(), source_col]
    )
    weights_array = lit([float(weight) for weight in weights])
    return ranked_df.withColumn(
        "weight", get(weights_array, (col("place") % len(weights)).cast("int"))
    )


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by water-filling until it is used up or all sources are capped."""
    sources_stage = Stage(sources_df, words=F.sum("source_size"))
    word_budget = config.volume * (sources_stage.measures["words"] or 0)
    capacity = col("source_size") * config.max_repeats
    weight = col("weight")
    scale, previous_scale = 0.0, -1.0
    while scale > previous_scale:
        is_capped = weight * scale >= capacity
        capped_words, uncapped_weight = sources_stage.rows.agg(
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        previous_scale = scale
        scale = max(
            scale,
            (word_budget - capped_words) / uncapped_weight if uncapped_weight else 0,
        )
    target = least(weight * scale, capacity.cast("double"))
    return sources_stage.rows.select("origin", "source_size", target.alias("target"))
