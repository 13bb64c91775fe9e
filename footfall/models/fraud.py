"""Click fraud model for users who click ads, including those below the daily cap."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, log, log1p

from footfall.analytics.events import filter_not_null
from footfall.functions.times import MINUTE, period_index, utc_hour_of_day
from footfall.models.classifier import train_classifier

FEATURES = (
    "clicks",
    "most_on_one_ad",
    "repeated_ads",
    "per_ad",
    "per_burst",
    "at_night",
    "places",
)
BURST_WINDOW = 10 * MINUTE
NIGHT_END_HOUR = 6
MIN_REPEAT_CLICKS = 3


def build_click_features(click_log_df: DataFrame) -> DataFrame:
    """Build per-user features for click volume, repetition, timing and location."""
    clicks_df = filter_not_null(click_log_df, "user_id")
    ad_counts_df = clicks_df.groupBy("user_id", "ad_id").agg(count("*").alias("n"))
    repetition_df = ad_counts_df.groupBy("user_id").agg(
        log(F.max("n")).alias("most_on_one_ad"),
        log1p(count_if(col("n") >= MIN_REPEAT_CLICKS)).alias("repeated_ads"),
        log(avg("n")).alias("per_ad"),
    )
    num_bursts = count_distinct(period_index("ts", BURST_WINDOW))
    activity_df = clicks_df.groupBy("user_id").agg(
        log(count("*")).alias("clicks"),
        log((count("ts") + 1) / (num_bursts + 1)).alias("per_burst"),
        (count_if(utc_hour_of_day("ts") < NIGHT_END_HOUR) / (count("ts") + 2)).alias(
            "at_night"
        ),
        log1p(count_distinct("province")).alias("places"),
    )
    return activity_df.join(repetition_df, "user_id")


def split_labels(labels_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split non-null labels (``user_id``, ``label``) by review date: before cutoff, and on or after."""
    labelled_df = filter_not_null(labels_df, "is_fraud").withColumnRenamed(
        "is_fraud", "label"
    )
    before_cutoff = col("reviewed_on") < cutoff
    return labelled_df.filter(before_cutoff).drop("reviewed_on"), labelled_df.filter(
        ~before_cutoff
    ).drop("reviewed_on")


def train_fraud_model(features_df: DataFrame, labels_df: DataFrame) -> PipelineModel:
    """Train the fraud classifier on labelled users who have clicks."""
    return train_classifier(features_df.join(labels_df, "user_id"), FEATURES)
