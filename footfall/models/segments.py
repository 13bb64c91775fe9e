"""K-means user segmentation based on view, favourite, cart and purchase counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, count_if, lit, log1p

from footfall.analytics.events import BEHAVIORS, filter_not_null, is_behavior

NUM_SEGMENTS = 4
KMEANS_RESTARTS = 10


def build_activity_features(events: DataFrame) -> DataFrame:
    """Return each user's event count per behaviour, scaled as ``ln(1 + n)``."""
    counts = {
        name: count_if(is_behavior(behavior)) for name, behavior in BEHAVIORS.items()
    }
    log_counts = [log1p(count).alias(name) for name, count in counts.items()]
    return filter_not_null(events, "user_id").groupBy("user_id").agg(*log_counts)


def assign_segments(features: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a k-means ``segment`` column, numbered in ascending order of centroid activity."""
    weighted_points = _add_feature_vector(
        features.groupBy(*BEHAVIORS).agg(F.count("*").alias("users"))
    ).persist()
    try:
        num_segments = min(num_segments, weighted_points.count())
        if num_segments < 2:
            return features.withColumn("segment", lit(0))
        model = _fit(weighted_points, num_segments)
    finally:
        weighted_points.unpersist()
    activity = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(activity)), key=activity.__getitem__)
    segment = (array_position(lit(cluster_order), col("prediction")) - 1).cast("int")
    return model.transform(_add_feature_vector(features)).select(
        *features.columns, segment.alias("segment")
    )


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return the user count and centroid of each segment."""
    centroid = [avg(name).alias(name) for name in BEHAVIORS]
    return assignments.groupBy("segment").agg(F.count("*").alias("users"), *centroid)


def _add_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*BEHAVIORS)))


def _fit(weighted_points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means on distinct points weighted by user count, restarting if a cluster is empty."""
    kmeans = KMeans(k=num_segments, weightCol="users", maxIter=100, tol=1e-3)
    for seed in range(KMEANS_RESTARTS):
        model = (
            kmeans.setSeed(seed)
            .setInitMode("random" if seed else "k-means||")
            .fit(weighted_points)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model
