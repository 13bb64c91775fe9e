"""Exact top-N item co-occurrence for baskets of any size.

Small baskets are exploded into item pairs, which has a bounded fan-out per row. For large baskets,
items that appear in exactly the same ones form an *equivalence class*, and co-occurrence is counted
between classes. Ignoring small baskets, all items in a class tie, so only the first few can reach
the top N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    sort_array,
    zeroifnull,
)

from footfall.operators.ranking import take_top_n_per_group
from footfall.operators.skew import SkewJoin, join_group_totals
from footfall.sinks.scratch import Stage

MAX_SMALL_BASKET_SIZE = 64


def rank_cooccurring_items(basket_items: DataFrame, top_n: int) -> DataFrame:
    """Find the ``top_n`` co-occurring items per item, given distinct (``basket``, ``item``) rows.

    Returns ``item``, ``other``, ``shared`` and ``rank_no``. Ties are broken by ascending ``other``.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = Stage(
        basket_sizes.filter(col("size") > MAX_SMALL_BASKET_SIZE).drop("size")
    )
    basket_join = SkewJoin(basket_items, ["basket"])
    pairs = _count_small_basket_pairs(
        basket_join.join(
            basket_items, large_baskets.rows, "left_anti", large_baskets.bytes
        )
    )
    if large_baskets.size:
        large_basket_items = basket_join.join(
            basket_items, large_baskets.rows, "left_semi", large_baskets.bytes
        )
        class_key = sort_array(collect_list("basket")).alias("class")
        item_classes = Stage(large_basket_items.groupBy("item").agg(class_key))
        candidates = _add_large_basket_counts(pairs, item_classes).union(
            _find_top_large_basket_pairs(item_classes.rows, top_n)
        )
        pairs = candidates.groupBy("item", "other").agg(F.max("shared").alias("shared"))
    return take_top_n_per_group(pairs, ["item"], [desc("shared"), "other"], top_n)


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(collect_list("item").alias("items"))
    pairs = baskets.withColumn("item", explode("items")).withColumn(
        "other", explode("items")
    )
    return (
        pairs.filter("item != other")
        .groupBy("item", "other")
        .agg(count("*").alias("shared"))
    )


def _add_large_basket_counts(pairs: DataFrame, item_classes: Stage) -> DataFrame:
    """Increase each pair's count by the number of large baskets containing both items."""
    original_pairs = pairs
    for item_col in ("item", "other"):
        class_lookup = item_classes.rows.toDF(item_col, f"{item_col}_class")
        pairs = SkewJoin(original_pairs, [item_col]).join(
            pairs, class_lookup, "left", item_classes.bytes
        )
    large_count = array_size(array_intersect("item_class", "other_class"))
    return pairs.select(
        "item", "other", (col("shared") + zeroifnull(large_count)).alias("shared")
    )


def _find_top_large_basket_pairs(item_classes: DataFrame, top_n: int) -> DataFrame:
    """Find each item's top co-occurring items in large baskets only, computed once per class."""
    candidates = take_top_n_per_group(item_classes, ["class"], ["item"], top_n + 1)
    candidates = candidates.select(
        explode("class").alias("basket"), col("item").alias("other")
    )
    class_baskets = (
        item_classes.select("class").distinct().withColumn("basket", explode("class"))
    )
    grouped = join_group_totals(class_baskets, candidates, ["basket"]).groupBy(
        "class", "other"
    )
    shared_counts = grouped.agg(count("*").alias("shared"))
    top_per_class = take_top_n_per_group(
        shared_counts, ["class"], [desc("shared"), "other"], top_n + 1
    )
    pairs = join_group_totals(item_classes, top_per_class, ["class"]).filter(
        "item != other"
    )
    return pairs.select("item", "other", "shared")
