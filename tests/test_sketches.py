"""Sketch estimates stay within their stated error bounds of the exact results."""

import itertools
import math
from bisect import bisect_left, bisect_right

import pytest

from footfall.analytics.sketches import find_frequent_items
from footfall.plans import common_sql as sql
from footfall.plans import delays, sketches
from tests.helpers import run_sql, collect_tuples

parametrize_shops = pytest.mark.parametrize("shop", ["large", "odd", "empty"])


def index_by_key(result, num_key_cols):
    rows = collect_tuples(result)
    by_key = {row[:num_key_cols]: row[num_key_cols:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


@parametrize_shops
def test_hourly_visitors(spark, shops, shop):
    data_dir = shops[shop]
    windowed_views = sql.assign_windows(sql.views("user_id", "ts"), sql.HOUR, sql.HOUR)
    query = f"SELECT window_end, count(*), count(DISTINCT user_id) FROM {windowed_views} GROUP BY ALL"
    exact = index_by_key(run_sql(data_dir, query), 1)
    estimated = index_by_key(sketches.approx_unique_visitors(spark, data_dir), 1)
    assert estimated == {
        hour: (views, pytest.approx(visitors, rel=0.05, abs=2))
        for hour, (views, visitors) in exact.items()
    }


@parametrize_shops
def test_rolling_visitors(spark, shops, shop):
    data_dir = shops[shop]
    windowed_views = sql.assign_windows(
        sql.views("user_id", "category_id", "ts"), sql.DAY, sql.HOUR
    )
    query = f"SELECT window_end, category_id, count(DISTINCT user_id) FROM {windowed_views} GROUP BY ALL"
    exact = index_by_key(run_sql(data_dir, query), 2)
    estimated = index_by_key(sketches.approx_rolling_visitors(spark, data_dir), 2)
    assert estimated == {
        key: pytest.approx(count, rel=0.05, abs=2) for key, count in exact.items()
    }


@parametrize_shops
def test_frequent_items(spark, shops, shop):
    data_dir = shops[shop]
    query = f"""
        SELECT *, CAST(sum(views) OVER (PARTITION BY day) AS BIGINT) FROM (
            SELECT {sql.day()} AS day, item_id, count(*) AS views
            FROM {sql.views("item_id", "ts")} GROUP BY ALL
        )
    """
    exact = index_by_key(run_sql(data_dir, query), 2)
    estimated = index_by_key(sketches.approx_hot_items(spark, data_dir), 2)
    assert {
        key for key, (views, total) in exact.items() if 200 * views >= total
    } <= set(estimated)
    for key, (estimate, day_views) in estimated.items():
        views, total = exact[key]
        assert day_views == total and views >= 0.004 * total
        assert abs(estimate - views) <= math.ceil(total / 1000)


@pytest.mark.parametrize(
    ("day_views", "views"), [(599, 2), (600, 3), (400_000, 1599), (400_000, 2000)]
)
def test_frequent_item_threshold_with_high_cardinality(spark, day_views, views):
    behavior_df = spark.range(day_views).selectExpr(
        f"if(id < {views}, -1, id) AS item_id",
        "'pv' AS behavior",
        "timestamp_seconds(0) AS ts",
    )
    frequent_items = collect_tuples(find_frequent_items(behavior_df).select("item_id"))
    assert frequent_items == ([(-1,)] if 200 * views >= day_views else [])


@parametrize_shops
def test_audience_overlap(spark, shops, shop):
    data_dir = shops[shop]
    views_sql = sql.views("user_id", "category_id")
    query = f"SELECT category_id, list(DISTINCT user_id) FROM {views_sql} GROUP BY ALL"
    audiences = {
        category: set(users)
        for category, users in collect_tuples(run_sql(data_dir, query))
    }
    estimated = index_by_key(sketches.approx_audience_overlap(spark, data_dir), 2)
    assert set(estimated) == set(itertools.combinations(sorted(audiences), 2))
    for (a, b), (intersection_size, union_size) in estimated.items():
        exact = len(audiences[a] & audiences[b]), len(audiences[a] | audiences[b])
        assert (intersection_size, union_size) == pytest.approx(
            exact, abs=max(2, 0.06 * exact[1])
        )
        assert 0 <= intersection_size <= union_size


@parametrize_shops
def test_membership_filter(spark, shops, shop):
    data_dir = shops[shop]
    clicks_sql = sql.records("ad_click_log", "user_id", "ts")
    query = f"""
        SELECT day, user_id, count(*), bool_or(v.member) IS TRUE
        FROM (SELECT {sql.day()} AS day, user_id FROM {clicks_sql})
        LEFT JOIN (
            SELECT DISTINCT {sql.day()} AS day, user_id, true AS member
            FROM {sql.views("user_id", "ts")}
        ) v USING (day, user_id) GROUP BY ALL
    """
    exact = index_by_key(run_sql(data_dir, query), 2)
    estimated = index_by_key(sketches.approx_audience_members(spark, data_dir), 2)
    assert {key: row[0] for key, row in estimated.items()} == {
        k: row[0] for k, row in exact.items()
    }
    assert all(estimated[key][1] for key, (_, is_member) in exact.items() if is_member)
    false_positive_flags = [
        estimated[key][1] for key, (_, is_member) in exact.items() if not is_member
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


@parametrize_shops
def test_delay_quantiles(spark, shops, shop):
    data_dir = shops[shop]
    query = " UNION ALL ".join(
        f"""SELECT '{log}', {sql.day("epoch_us(received_at)")}, list(epoch_us(received_at) - t)
        FROM {sql.records(log, "ts")} GROUP BY ALL"""
        for log in delays.LOGS
    )
    exact = index_by_key(run_sql(data_dir, query), 2)
    estimated = index_by_key(delays.approx_arrival_delay_quantiles(spark, data_dir), 3)
    assert len(estimated) == 5 * len(exact)
    for (log, day, permille), (total_rows, delay) in estimated.items():
        sorted_delays = sorted(micros // 1000 for micros in exact[log, day][0])
        min_rank = bisect_left(sorted_delays, delay) + 1
        max_rank = bisect_right(sorted_delays, delay)
        tolerance = total_rows / 1000 + 1
        assert total_rows == len(sorted_delays) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= total_rows * permille / 1000 <= max_rank + tolerance
        )
