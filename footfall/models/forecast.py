"""Next-day hourly page view forecasts per category."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from footfall.analytics.events import views
from footfall.functions.times import HOUR, floor_div, to_micros, micros_between
from footfall.sinks.scratch import Stage

RECENT_DAYS = 3
DAY_WEIGHT_DECAY = 0.6
SPIKE_FACTOR = 2.0
SPIKE_TOLERANCE = 3.0


def hourly_views(behavior_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Count views per category, ``day`` and ``hour``. Day 0 begins at the cutoff."""
    hour_offset = floor_div(micros_between(lit(cutoff), "ts"), to_micros(HOUR))
    day = floor_div(hour_offset, 24).alias("day")
    hour = pmod(hour_offset, lit(24)).alias("hour")
    views_df = views(behavior_df, "category_id", "ts")
    return views_df.groupBy("category_id", day, hour).agg(count("*").alias("views"))


def forecast_views(history_df: DataFrame) -> DataFrame:
    """Return the day 0 ``forecast`` per recently viewed category and ``hour``, from all prior days.

    The forecast is the category's daily volume times that hour's share of site-wide views.
    Promotions cause one-off spikes, so hours far above an initial fit are capped before refitting.
    """
    cap = col("forecast") * SPIKE_FACTOR + SPIKE_TOLERANCE
    initial_fit_df = history_df.join(_fit(history_df), ["category_id", "hour"])
    forecast_df = _fit(
        Stage(initial_fit_df.withColumn("views", least("views", cap))).rows
    )
    return forecast_df.join(
        history_df.filter(col("day") >= -RECENT_DAYS), "category_id", "left_semi"
    )


def _fit(history_df: DataFrame) -> DataFrame:
    # Weight each day by recency and by its logged views: a day that is barely covered by the log
    # is not representative of a full day's volume.
    age = history_df.agg(F.max("day")).scalar() - col("day")
    days_df = history_df.groupBy("day").agg(F.sum("views").alias("views"))
    days_df = days_df.select(
        "day", (DAY_WEIGHT_DECAY**age * col("views")).alias("weight")
    )
    volumes = history_df.join(days_df, "day").groupBy("category_id")
    volumes = volumes.agg(F.sum(col("views") * col("weight")).alias("weighted"))
    daily_volume = col("weighted") / days_df.agg(F.sum("weight")).scalar()

    # Broadcast the hourly profile, which has at most 24 rows.
    hourly_profile_df = broadcast(
        history_df.groupBy("hour").agg(F.sum("views").alias("in_hour"))
    )
    hourly_share = zeroifnull("in_hour") / history_df.agg(F.sum("views")).scalar()
    return (
        volumes.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(hourly_profile_df, "hour", "left")
        .select("category_id", "hour", (daily_volume * hourly_share).alias("forecast"))
    )


def evaluate_forecast(
    forecast_df: DataFrame, history_df: DataFrame, actual_df: DataFrame
) -> dict[str, float | None]:
    """Compare the forecast's squared error to a baseline of each category's recent hourly mean."""
    recent_by_category = history_df.filter(col("day") >= -RECENT_DAYS).groupBy(
        "category_id"
    )
    baseline_df = recent_by_category.agg(
        (F.sum("views") / (24 * RECENT_DAYS)).alias("flat")
    )
    joined_df = forecast_df.join(baseline_df, "category_id").join(
        actual_df, ["category_id", "hour"], "left"
    )
    actual_views = coalesce("views", lit(0))
    errors_df = joined_df.agg(
        F.sum(actual_views).alias("views"),
        F.sum((col("forecast") - actual_views) ** 2).alias("squared_error"),
        F.sum((col("flat") - actual_views) ** 2).alias("flat_squared_error"),
    )
    return errors_df.first().asDict()
