"""Tests that each model beats its baseline on held-out data, without data leakage."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.ml import PipelineModel

from footfall.models import anomalies, forecast, segments
from footfall.models.recommender import Recommender
from footfall.plans import common_sql as sql
from footfall.plans import predictions
from footfall.plans.predictions import EVENT_CUTOFF, VERDICT_CUTOFF
from tests.awkward_shop import write_tables
from tests.helpers import at, create_table_df, run_sql, collect_tuples

CUTOFF = int(EVENT_CUTOFF.timestamp()) * sql.SECOND


def evaluation(output_dir):
    return json.loads((output_dir / "evaluation.json").read_text())


def area_under_roc(scores, labels):
    is_positive = np.array(list(labels.values()))
    positive_ranks = pd.Series([scores[key] for key in labels]).rank()[is_positive]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        ~is_positive
    ).sum()


def viewed_items(data_dir, predicate):
    views_sql = sql.views("user_id", "item_id")
    query = f"SELECT user_id, list(DISTINCT item_id) FROM {views_sql} WHERE {predicate} GROUP BY ALL"
    return {
        user: set(items) for user, items in collect_tuples(run_sql(data_dir, query))
    }


def group_recommendations(recommendations):
    recs_by_user = defaultdict(list)
    for user, rank_no, item in sorted(collect_tuples(recommendations)):
        recs_by_user[user].append(item)
        assert rank_no == len(set(recs_by_user[user]))
    return recs_by_user


def test_recommendations_beat_popularity_baseline(spark, large_shop, tmp_path):
    recs_by_user = group_recommendations(
        predictions.item_recommendations(spark, large_shop, tmp_path)
    )
    seen, held_out = (
        viewed_items(large_shop, f"t {op} {CUTOFF}") for op in ("<", ">=")
    )
    assert set(recs_by_user) == set(seen)
    assert all(len(set(recs_by_user[user]) - seen[user]) == 10 for user in seen)

    viewer_counts = Counter(item for items in seen.values() for item in items)
    popular = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    relevant_by_user = {
        user: relevant
        for user in seen
        if (relevant := held_out.get(user, set()) - seen[user])
    }
    hits = sum(
        bool(relevant & set(recs_by_user[user]))
        for user, relevant in relevant_by_user.items()
    )
    baseline_hits = sum(
        bool(
            relevant
            & set(
                [i for i in popular[: 10 + len(seen[user])] if i not in seen[user]][:10]
            )
        )
        for user, relevant in relevant_by_user.items()
    )
    assert hits >= 1.1 * baseline_hits
    assert evaluation(tmp_path) == {
        "test_users": len(relevant_by_user),
        "hit_rate": pytest.approx(hits / len(relevant_by_user)),
        "popularity_hit_rate": pytest.approx(baseline_hits / len(relevant_by_user)),
    }


def test_recommendations_are_top_scoring_unseen_items(spark, odd_shop, tmp_path):
    recs_by_user = group_recommendations(
        predictions.item_recommendations(spark, odd_shop, tmp_path)
    )
    model = Recommender.load(spark, f"{tmp_path}/model")
    lifts = {
        row[:2]: row[2]
        for row in collect_tuples(model.tastes.select("user_id", "shelf", "lift"))
    }
    items = collect_tuples(
        model.shelves.where("shelf <> 'all'").select("item_id", "shelf", "viewers")
    )
    for user, seen in viewed_items(odd_shop, f"t < {CUTOFF}").items():
        scored = sorted(
            (-n * lifts.get((user, category), 1), item) for item, category, n in items
        )
        assert (
            recs_by_user[user] == [item for _, item in scored if item not in seen][:10]
        )


def test_propensity_ranks_next_day_buyers(spark, large_shop, tmp_path):
    scores = dict(
        collect_tuples(predictions.purchase_propensity(spark, large_shop, tmp_path))
    )
    query = f"""
        SELECT user_id,
            count(*) FILTER (behavior = 'buy' AND t - {CUTOFF} BETWEEN 0 AND {sql.DAY - 1}) > 0
        FROM {sql.records("user_behavior", "user_id")} GROUP BY ALL HAVING min(t) < {CUTOFF}
    """
    labels = dict(collect_tuples(run_sql(large_shop, query)))
    assert set(scores) == set(labels) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert evaluation(tmp_path)["auc"] == pytest.approx(area_under_roc(scores, labels))
    assert evaluation(tmp_path)["auc"] >= 0.75
    assert PipelineModel.load(f"{tmp_path}/model").stages


def test_fraud_scores_predict_held_out_labels(spark, large_shop, tmp_path):
    scores = dict(
        collect_tuples(predictions.click_fraud_scores(spark, large_shop, tmp_path))
    )
    clickers_sql = (
        f"SELECT DISTINCT user_id FROM {sql.records('ad_click_log', 'user_id')}"
    )
    assert set(scores) == {
        user for (user,) in collect_tuples(run_sql(large_shop, clickers_sql))
    }
    query = f"""
        SELECT user_id, is_fraud FROM clicker_labels
        WHERE is_fraud IS NOT NULL AND reviewed_on >= '{VERDICT_CUTOFF}' AND user_id IN ({clickers_sql})
    """
    labels = dict(collect_tuples(run_sql(large_shop, query)))
    assert evaluation(tmp_path)["auc"] == pytest.approx(area_under_roc(scores, labels))
    assert evaluation(tmp_path)["auc"] >= 0.88


def test_segments_have_low_within_cluster_variance(spark, large_shop, tmp_path):
    assignments = dict(
        collect_tuples(predictions.visitor_segments(spark, large_shop, tmp_path))
    )
    counts_sql = ", ".join(
        f"count(*) FILTER (behavior = '{b}')" for b in ("pv", "fav", "cart", "buy")
    )
    query = f"SELECT user_id, {counts_sql} FROM user_behavior WHERE user_id IS NOT NULL GROUP BY ALL"
    rows = collect_tuples(run_sql(large_shop, query))
    points = np.log1p([row[1:] for row in rows])
    labels = np.array([assignments[row[0]] for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    saved_model = np.array(
        sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/model")))
    )
    assert saved_model[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(labels), centroids])
    )


@pytest.mark.parametrize("view_counts", [[1, 1], [1, 2, 2], [1, 200, 201, 202, 1, 1]])
def test_few_distinct_points_each_get_a_segment(spark, view_counts):
    users = [user for user, count in enumerate(view_counts) for _ in range(count)]
    rows = [(seq, user, 1, 1, "pv", None, at(0)) for seq, user in enumerate(users)]
    features = segments.build_activity_features(
        create_table_df(spark, "user_behavior", rows)
    )
    assignments = dict(
        collect_tuples(segments.assign_segments(features).select("user_id", "segment"))
    )
    distinct_counts = sorted(set(view_counts))
    assert assignments == {
        user: distinct_counts.index(count) for user, count in enumerate(view_counts)
    }


def test_forecast_beats_mean_baseline(spark, small_shop, tmp_path):
    rows = collect_tuples(predictions.traffic_forecast(spark, small_shop, tmp_path))
    hourly_views_sql = sql.assign_windows(
        sql.views("category_id", "ts"), sql.HOUR, sql.HOUR
    )
    hourly_counts = collect_tuples(
        run_sql(small_shop, sql.counts(hourly_views_sql, "category_id", "views"))
    )
    actual = Counter(
        {(category, hour): views for hour, category, views in hourly_counts}
    )
    query = f"""
        SELECT category_id, count(*) / 72 FROM {hourly_views_sql}
        WHERE t >= {CUTOFF - 3 * sql.DAY} AND t < {CUTOFF} GROUP BY ALL
    """
    baseline = dict(collect_tuples(run_sql(small_shop, query)))
    assert Counter(category for category, *_ in rows) == dict.fromkeys(baseline, 24)
    error = sum((value - actual[category, hour]) ** 2 for category, hour, value in rows)
    baseline_error = sum(
        (baseline[category] - actual[category, hour]) ** 2 for category, hour, _ in rows
    )
    assert error <= 0.9 * baseline_error
    assert evaluation(tmp_path)["squared_error"] == pytest.approx(error)
    assert evaluation(tmp_path)["flat_squared_error"] == pytest.approx(baseline_error)


def test_views_older_than_three_days_affect_forecast(spark):
    def forecast_daily_views(*rows):
        history = spark.createDataFrame(
            rows, "category_id int, day long, hour long, views long"
        )
        return dict(
            collect_tuples(
                forecast.forecast_views(history).groupBy("category_id").sum("forecast")
            )
        )

    recent = [(1, day, 20, 100) for day in (-3, -2, -1)]
    assert forecast_daily_views(*recent) == {1: pytest.approx(100)}
    with_older = forecast_daily_views(
        *recent, (1, -4, 20, 150), (2, -4, 20, 9), (1, -1500, 0, 1)
    )
    assert with_older.keys() == {1} and 102 < with_older[1] < 120


def anomaly_scores(spark, logins):
    attempts = anomalies.extract_attempt_features(
        create_table_df(spark, "login_log", logins)
    )
    return dict(
        collect_tuples(anomalies.score_attempts(attempts).select("seq", "score"))
    )


def test_nighttime_burst_from_new_ip_scores_higher_than_normal_logins(spark):
    # Synthetic data: an account that logs in daily at noon, followed by a brute-force attack.
    normal = [(n, 1, "192.0.2.1", "success", at(86_400 * n), at(0)) for n in range(30)]
    attack = [
        (100 + n, 1, "203.0.113.9", "fail", at(2_645_600 + n), at(0)) for n in range(50)
    ]
    scores = anomaly_scores(spark, normal + attack)
    assert min(scores[seq] for seq, *_ in attack) > max(
        scores[seq] for seq, *_ in normal
    )


def test_first_takeover_login_stays_anomalous_after_later_logins(spark):
    # Synthetic data: the account owner's logins, followed by as many from an attacker.
    normal = [(n, 1, "192.0.2.1", "success", at(86_400 * n), at(0)) for n in range(30)]
    attack_times = [at(86_400 * n + 54_000) for n in range(30, 60)]
    attack = [
        (100 + n, 1, "203.0.113.9", "success", ts, at(0))
        for n, ts in enumerate(attack_times)
    ]
    initial_scores, final_scores = (
        anomaly_scores(spark, normal + rows) for rows in (attack[:1], attack)
    )
    assert initial_scores == {seq: final_scores[seq] for seq in initial_scores}
    assert final_scores[100] > 10 + final_scores[29]


def test_anomaly_scores_predict_held_out_labels(spark, small_shop, tmp_path):
    scored = predictions.login_anomaly_scores(spark, small_shop, tmp_path)
    scores = dict(collect_tuples(scored.select("seq", "score")))
    labels_sql = "SELECT seq, is_attack FROM login_labels WHERE is_attack IS NOT NULL"
    labels = run_sql(small_shop, labels_sql)
    auc = area_under_roc(
        scores, {seq: label for seq, label in collect_tuples(labels) if seq in scores}
    )
    assert evaluation(tmp_path)["auc"] == pytest.approx(auc)
    assert auc > 0.7


def test_every_attempt_gets_a_finite_anomaly_score(spark, odd_shop):
    scores = collect_tuples(
        predictions.login_anomaly_scores(spark, odd_shop).select("seq", "score")
    )
    attempts = run_sql(
        odd_shop, f"SELECT seq FROM {sql.records('login_log', 'user_id', 'ts')}"
    )
    assert sorted(seq for seq, _ in scores) == sorted(attempts["seq"].to_pylist())
    assert all(0 <= score < math.inf for _, score in scores)


@pytest.mark.parametrize(
    "query",
    [
        predictions.item_recommendations,
        predictions.purchase_propensity,
        predictions.click_fraud_scores,
        predictions.traffic_forecast,
    ],
)
def test_post_cutoff_data_does_not_leak_into_model(
    spark, awkward_tables, odd_shop, tmp_path, query
):
    behavior = awkward_tables["user_behavior"]
    labels = awkward_tables["clicker_labels"]
    train_tables = {
        "user_behavior": behavior.filter(pc.field("ts") < EVENT_CUTOFF),
        "clicker_labels": labels.filter(pc.field("reviewed_on") < VERDICT_CUTOFF),
    }
    assert all(
        0 < len(train_tables[name]) < 0.9 * len(awkward_tables[name])
        for name in train_tables
    )
    expected = sorted(
        collect_tuples(
            query(spark, write_tables({**awkward_tables, **train_tables}, tmp_path))
        )
    )
    assert expected and sorted(collect_tuples(query(spark, odd_shop))) == [
        (*row[:-1], pytest.approx(row[-1], abs=1e-4)) for row in expected
    ]


@pytest.mark.parametrize(
    "query",
    [
        predictions.item_recommendations,
        predictions.purchase_propensity,
        predictions.click_fraud_scores,
        predictions.visitor_segments,
        predictions.traffic_forecast,
        predictions.login_anomaly_scores,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_shop, query):
    assert collect_tuples(query(spark, empty_shop)) == []
