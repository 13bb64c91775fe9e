"""Audiences: sets of users per day or category, and how they overlap.

A daily audience is a DataFrame of distinct (``event_day``, ``user_id``) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from footfall.analytics.events import filter_not_null, views
from footfall.functions.times import utc_day
from footfall.operators.overlap import compute_intersection_sizes
from footfall.operators.skew import join_group_totals, join_skewed

AUDIENCE_KEYS = ["event_day", "user_id"]


def with_event_day(df: DataFrame) -> DataFrame:
    """Drop rows with a null user or timestamp, and add the UTC ``event_day``."""
    return filter_not_null(df, "user_id", "ts").withColumn("event_day", utc_day("ts"))


def get_daily_audience(df: DataFrame) -> DataFrame:
    """Return the distinct active users for each day."""
    return with_event_day(df).select(*AUDIENCE_KEYS).distinct()


def in_both(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the intersection of two daily audiences."""
    return left.join(right, AUDIENCE_KEYS, "left_semi")


def subtract_audience(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the members of the daily audience ``left`` that are not in ``right``."""
    return left.join(right, AUDIENCE_KEYS, "left_anti")


def union_audiences(**audiences: DataFrame) -> DataFrame:
    """Return the union of the named daily audiences, with a membership flag for each."""
    combined, *others = [
        df.withColumn(name, lit(True)) for name, df in audiences.items()
    ]
    for other in others:
        combined = combined.join(other, AUDIENCE_KEYS, "full")
    return combined.fillna(False, list(audiences))


def filter_by_audience(df: DataFrame, audience: DataFrame) -> DataFrame:
    """Keep rows whose user is in that day's audience, and add the ``audience_size``."""
    sizes = audience.groupBy("event_day").agg(count("*").alias("audience_size"))
    members = join_group_totals(audience, sizes, ["event_day"])
    return join_skewed(with_event_day(df), members, AUDIENCE_KEYS, salt_by="seq")


def compute_category_overlap(behavior: DataFrame) -> DataFrame:
    """Compute viewer overlap counts and Jaccard similarity for category pairs sharing a viewer."""
    viewers = views(behavior, "user_id", "category_id")
    intersections = compute_intersection_sizes(viewers, "user_id", "category_id")
    category_size = when(col("a") == col("b"), col("shared"))
    size_a, size_b = (
        F.max(category_size).over(Window.partitionBy(side)) for side in "ab"
    )
    union_size = size_a + size_b - col("shared")
    return intersections.select(
        col("a").alias("category_a"),
        col("b").alias("category_b"),
        col("shared").alias("in_both"),
        (size_a - col("shared")).alias("only_a"),
        (size_b - col("shared")).alias("only_b"),
        union_size.alias("in_either"),
        (col("shared") / union_size).alias("jaccard"),
    ).filter(col("category_a") < col("category_b"))
