"""Next-day purchase propensity model."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log1p, sqrt, when

from footfall.analytics.events import (
    BEHAVIORS,
    CART,
    PURCHASE,
    filter_not_null,
    is_behavior,
)
from footfall.functions.times import DAY, to_micros, micros_between
from footfall.models.classifier import train_classifier

FEATURES = (*BEHAVIORS, "cart_rate", "purchase_rate")
HALF_LIFE = 2 * DAY
PRIOR_ACTIONS = 10


def build_user_features(behavior_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Build per-user time-decayed counts and smoothed rates from events before the cutoff."""
    history_df = filter_not_null(behavior_df, "user_id").filter(col("ts") < cutoff)
    weight = F.pow(lit(0.5), micros_between("ts", lit(cutoff)) / to_micros(HALF_LIFE))

    def compute_rate(event_type: str) -> Column:
        return sqrt(count_if(is_behavior(event_type)) / (count("*") + PRIOR_ACTIONS))

    return history_df.groupBy("user_id").agg(
        *[
            log1p(F.sum(when(is_behavior(event_type), weight).otherwise(0.0))).alias(
                name
            )
            for name, event_type in BEHAVIORS.items()
        ],
        compute_rate(CART).alias("cart_rate"),
        compute_rate(PURCHASE).alias("purchase_rate"),
    )


def add_purchase_labels(
    users_df: DataFrame, behavior_df: DataFrame, start: datetime
) -> DataFrame:
    """Add ``label``: whether the user makes a purchase in the 24 hours from ``start``."""
    day_events_df = behavior_df.filter((col("ts") >= start) & (col("ts") < start + DAY))
    buyers_df = day_events_df.filter(is_behavior(PURCHASE)).select(
        "user_id", lit(True).alias("label")
    )
    return users_df.join(buyers_df.distinct(), "user_id", "left").fillna(
        {"label": False}
    )


def train_propensity(behavior_df: DataFrame, cutoff: datetime) -> PipelineModel:
    """Train on labels from the last day before the cutoff and features from the preceding days."""
    label_start = cutoff - DAY
    return train_classifier(
        add_purchase_labels(
            build_user_features(behavior_df, label_start), behavior_df, label_start
        ),
        FEATURES,
    )
