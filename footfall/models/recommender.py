"""Recommend the items that each user is most likely to view for the first time.

An item's score for a user is its viewer count times the user's ``lift`` for its category. Scores
follow popularity within a category, and across all categories that the user never visited. The top
unseen items therefore come from the top of a few popularity rankings, no deeper than the number
requested plus the number already seen. Using those as candidates gives the exact top N at a cost
proportional to the view history, without scoring every user-item pair.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
)

from footfall.operators.ranking import take_top_n_per_group
from footfall.operators.skew import join_group_totals, join_skewed
from footfall.operators.timeline import RunningCount, Timeline
from footfall.session import get_shuffle_partitions
from footfall.sinks.scratch import Stage, materialize_parquet

# Some browsing is assumed to be random: a fixed item count plus a share of the user's history.
ITEM_SMOOTHING = 2.0
RANDOM_BROWSE_SHARE = 0.5

RANKS_PER_CHUNK = 1_000

_ALL_CATEGORIES = "all"
_UNKNOWN_CATEGORY = "unknown"


@dataclass(frozen=True)
class Recommender:
    """A trained recommendation model, stored as three tables.

    ``seen`` holds the items each user viewed. ``shelves`` holds item popularity ranks (``place``)
    per category (``shelf``) and overall. ``tastes`` holds each user's ``lift`` and viewed item
    count (``seen``) per category.
    """

    seen: DataFrame
    shelves: DataFrame
    tastes: DataFrame

    @classmethod
    def train(cls, views: DataFrame, path: str) -> Recommender:
        """Train on views with non-null user and item IDs, and save the model to a new directory."""
        category = coalesce(F.min("category_id").cast("string"), lit(_UNKNOWN_CATEGORY))
        seen = materialize_parquet(
            views.groupBy("user_id", "item_id").agg(category.alias("shelf")),
            f"{path}/seen",
        )
        rankings = materialize_parquet(_rank_items_by_category(seen), f"{path}/shelves")
        return cls(
            seen,
            rankings,
            materialize_parquet(
                _compute_category_affinities(seen, rankings), f"{path}/tastes"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        """Load a saved model."""
        return cls(
            *[spark.read.parquet(f"{path}/{table.name}") for table in fields(cls)]
        )

    def recommend(self, top_n: int = 10, personal: bool = True) -> DataFrame:
        """Return each user's top unseen items, by popularity alone if ``personal`` is false."""
        affinities = (
            self.tastes
            if personal
            else self.tastes.filter(col("shelf") == _ALL_CATEGORIES)
        )
        candidate_ranks = _expand_candidate_ranks(affinities, top_n)
        candidates = join_skewed(
            candidate_ranks, self.shelves, ["shelf", "place"], salt_by="user_id"
        ).select("user_id", "item_id", (col("viewers") * col("lift")).alias("score"))
        unseen = (
            candidates.groupBy("user_id", "item_id")
            .agg(F.max("score").alias("score"))
            .join(self.seen, ["user_id", "item_id"], "left_anti")
        )
        top_items = take_top_n_per_group(
            unseen, ["user_id"], [desc("score"), "item_id"], top_n
        )
        return top_items.select("user_id", "rank_no", "item_id")


def _expand_candidate_ranks(affinities: DataFrame, top_n: int) -> DataFrame:
    """Generate candidate ranks per user and category, in chunks to avoid skew from crawlers."""
    max_rank = col("seen") + top_n
    chunk_starts = sequence(lit(1).cast("long"), max_rank, lit(RANKS_PER_CHUNK))
    chunks = affinities.withColumn("start", explode(chunk_starts)).repartition(
        get_shuffle_partitions(affinities.sparkSession), "user_id", "start"
    )
    ranks = sequence("start", least(col("start") + RANKS_PER_CHUNK - 1, max_rank))
    return chunks.select("user_id", "shelf", "lift", explode(ranks).alias("place"))


def _rank_items_by_category(seen: DataFrame) -> DataFrame:
    """Rank each item by viewer count, both within its most common category and overall."""
    items = Stage(
        seen.groupBy("item_id", "shelf")
        .agg(count("*").alias("viewers"))
        .groupBy("item_id")
        .agg(
            F.sum("viewers").alias("viewers"),
            max_by("shelf", struct("viewers", "shelf")).alias("shelf"),
        )
    ).rows
    exploded = items.withColumn("shelf", explode(array("shelf", lit(_ALL_CATEGORIES))))
    exploded = exploded.withColumn("rarity", -col("viewers"))
    ranked = Timeline.of(exploded, ["shelf"], ["rarity", "item_id"]).scan(
        place=RunningCount()
    )
    return ranked.rows.drop("rarity")


def _compute_category_affinities(seen: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute each user's lift per category, relative to random browsing."""
    item_categories = rankings.filter(col("shelf") != _ALL_CATEGORIES)
    category_totals = item_categories.groupBy("shelf").agg(
        F.sum("viewers").alias("viewers")
    )
    share = col("viewers") / category_totals.agg(F.sum("viewers")).scalar()
    seen_counts = (
        join_skewed(
            seen.drop("shelf"), item_categories.select("item_id", "shelf"), ["item_id"]
        )
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("seen"))
    )
    baseline = ITEM_SMOOTHING + RANDOM_BROWSE_SHARE * F.sum("seen").over(
        Window.partitionBy("user_id")
    )
    affinities = join_group_totals(
        seen_counts, category_totals.select("shelf", share.alias("share")), ["shelf"]
    ).select(
        "user_id",
        "shelf",
        "seen",
        (1 + col("seen") / col("share") / baseline).alias("lift"),
    )
    overall = seen_counts.groupBy("user_id").agg(
        lit(_ALL_CATEGORIES), F.sum("seen"), lit(1.0)
    )
    return affinities.union(overall)


def evaluate_hit_rates(
    seen: DataFrame, test_views: DataFrame, **recommendations: DataFrame
) -> dict[str, float | None]:
    """Count the known users who later view a new item, and compute each model's hit rate."""
    join_keys = ["user_id", "item_id"]
    new_views = (
        test_views.select(*join_keys).distinct().join(seen, join_keys, "left_anti")
    )
    for name, recommended in recommendations.items():
        new_views = new_views.join(
            recommended.select(*join_keys, lit(1).alias(name)), join_keys, "left"
        )
    per_user = new_views.groupBy("user_id").agg(
        *[F.max(name).alias(name) for name in recommendations]
    )
    per_user = per_user.join(seen.select("user_id").distinct(), "user_id", "left_semi")
    hit_rates = [
        try_divide(count(name), count("*")).alias(name) for name in recommendations
    ]
    return per_user.agg(count("*").alias("test_users"), *hit_rates).first().asDict()
