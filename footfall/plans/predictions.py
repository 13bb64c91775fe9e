"""Model training on historical data and evaluation on data from the cutoff onward.

Queries save their ``model`` under ``output``, along with an ``evaluation.json`` when held-out
data is available.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from footfall.analytics.events import filter_not_null, views
from footfall.functions.times import HOUR, to_micros
from footfall.models import anomalies, forecast, fraud, propensity, segments
from footfall.models.classifier import evaluate_scores, score_users
from footfall.models.recommender import Recommender, evaluate_hit_rates
from footfall.plans.common import resolve_output_dir, report
from footfall.sinks.files import Location
from footfall.sinks.scratch import Stage, passing_stages, materialize_parquet
from footfall.sources.tables import read_table, table_path

EVENT_CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)
VERDICT_CUTOFF = date(2024, 3, 7)


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = EVENT_CUTOFF,
) -> DataFrame:
    """Recommend ten unseen items per user and compare the hit rate with a popularity baseline."""
    output_dir = resolve_output_dir(spark, output)
    view_events = views(
        read_table(spark, data_dir, "user_behavior"), "user_id", "item_id"
    )
    with passing_stages():
        model = Recommender.train(
            view_events.filter(col("ts") < cutoff), f"{output_dir}/model"
        )
        recommendations = materialize_parquet(
            model.recommend(), f"{output_dir}/recommendations"
        )
    metrics = evaluate_hit_rates(
        model.seen,
        view_events.filter(col("ts") >= cutoff),
        hit_rate=recommendations,
        popularity_hit_rate=model.recommend(personal=False),
    )
    report(spark, f"{output_dir}/evaluation.json", metrics)
    return recommendations


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = EVENT_CUTOFF,
) -> DataFrame:
    """Predict each user's purchase probability for the 24 hours starting at the cutoff."""
    output_dir = resolve_output_dir(spark, output)
    behavior = read_table(spark, data_dir, "user_behavior")
    model = propensity.train_propensity(behavior, cutoff)
    model.save(f"{output_dir}/model")
    features = propensity.build_user_features(behavior, cutoff)
    scores = materialize_parquet(score_users(model, features), f"{output_dir}/scores")
    labeled_scores = propensity.add_purchase_labels(scores, behavior, cutoff)
    report(spark, f"{output_dir}/evaluation.json", evaluate_scores(labeled_scores))
    return scores


def click_fraud_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = VERDICT_CUTOFF,
) -> DataFrame:
    """Predict each ad clicker's fraud probability, training on manual labels before the cutoff."""
    output_dir = resolve_output_dir(spark, output)
    click_features = fraud.build_click_features(
        read_table(spark, data_dir, "ad_click_log")
    )
    features = materialize_parquet(click_features, f"{output_dir}/features")
    train_labels, test_labels = fraud.split_labels(
        read_table(spark, data_dir, "clicker_labels"), cutoff
    )
    model = fraud.train_fraud_model(features, train_labels)
    model.save(f"{output_dir}/model")
    scores = materialize_parquet(score_users(model, features), f"{output_dir}/scores")
    report(
        spark,
        f"{output_dir}/evaluation.json",
        evaluate_scores(scores.join(test_labels, "user_id")),
    )
    return scores


def visitor_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into four activity segments and save each segment's centroid and size."""
    output_dir = resolve_output_dir(spark, output)
    features = segments.build_activity_features(
        read_table(spark, data_dir, "user_behavior")
    )
    assignments = segments.assign_segments(
        materialize_parquet(features, f"{output_dir}/points")
    )
    segments.describe_segments(assignments).write.parquet(f"{output_dir}/model")
    return assignments.select("user_id", "segment")


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = EVENT_CUTOFF,
) -> DataFrame:
    """Forecast hourly views per category for the 24 hours starting at the cutoff."""
    output_dir = resolve_output_dir(spark, output)
    hourly_counts = forecast.hourly_views(
        read_table(spark, data_dir, "user_behavior"), cutoff
    )
    hourly_counts = materialize_parquet(hourly_counts, f"{output_dir}/hourly_views")
    history = hourly_counts.filter("day < 0")
    actuals = hourly_counts.filter("day = 0")
    with passing_stages():
        predictions = materialize_parquet(
            forecast.forecast_views(history), f"{output_dir}/forecast"
        )
    metrics = forecast.evaluate_forecast(predictions, history, actuals)
    report(spark, f"{output_dir}/evaluation.json", metrics)
    hour_end_micros = unix_micros(lit(cutoff)) + (col("hour") + 1) * to_micros(HOUR)
    window_end = timestamp_micros(hour_end_micros).alias("window_end")
    return predictions.select("category_id", window_end, "forecast")


def login_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score how anomalous each login's hour, IP and pace are given the account's prior logins.

    Scores are surprisal in bits. Manual labels, if available, are used only for evaluation.
    """
    output_dir = resolve_output_dir(spark, output)
    with passing_stages():
        attempts = Stage(
            anomalies.extract_attempt_features(read_table(spark, data_dir, "login_log"))
        ).rows
        materialize_parquet(
            anomalies.build_login_profiles(attempts), f"{output_dir}/model"
        )
        scores = materialize_parquet(
            anomalies.score_attempts(attempts), f"{output_dir}/scores"
        )
    if Location(spark, table_path(data_dir, "login_labels")).exists():
        labels = filter_not_null(
            read_table(spark, data_dir, "login_labels"), "is_attack"
        )
        labels = labels.select("seq", col("is_attack").alias("label"))
        report(
            spark,
            f"{output_dir}/evaluation.json",
            evaluate_scores(scores.join(labels, "seq")),
        )
    return scores
