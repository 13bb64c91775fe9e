"""Sliced scans and salted joins spread hot keys across tasks without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from footfall.operators import skew
from footfall.operators.lateness import add_event_clock
from footfall.operators.ranking import take_top_n_per_group
from footfall.operators.skew import (
    MAX_BROADCAST_BYTES,
    HotKeyPartitioner,
    join_group_totals,
    join_skewed,
)
from footfall.operators.timeline import (
    PrecedingMax,
    Following,
    Previous,
    RunningCount,
    RunningSum,
    Timeline,
)
from footfall.plans.journeys import user_sessions
from footfall.plans.logins import login_fail_sequence
from tests.helpers import assert_rows, get_physical_plan, collect_tuples

SCHEMA = "key string, tick bigint, seq bigint, value bigint"


def make_rows(keys, non_null_fraction):
    rng = random.Random(1)
    return [
        (
            (rng.choice(keys), rng.randint(-3, 3), seq, rng.randint(-9, 99))
            if rng.random() < non_null_fraction
            else (rng.choice(keys), rng.randint(-3, 3), seq, None)
        )
        for seq in range(1500)
    ]


def reference_scan(rows):
    def nth(values, n):
        return values[n - 1] if len(values) >= n else None

    for index, row in enumerate(rows):
        preceding = [value for *_, value in reversed(rows[:index]) if value is not None]
        following = [value for *_, value in rows[index + 1 :] if value is not None]
        running_aggs = (
            index + 1,
            sum(preceding) + (row[-1] or 0),
            max(preceding, default=None),
        )
        yield (
            *row,
            *running_aggs,
            nth(preceding, 1),
            nth(preceding, 3),
            nth(following, 1),
            nth(following, 4),
        )


def scan_with_spark(df, keys):
    value = col("value")
    timeline = Timeline.of(df, keys, ["tick", "seq"]).scan(
        number=RunningCount(),
        total=RunningSum(value),
        peak=PrecedingMax(value),
        before=Previous(value),
        third_before=Previous(value, 3),
        after=Following(value),
        fourth_after=Following(value, 4),
    )
    return timeline.rows


SKEWED_KEYS = ["hot"] * 40 + [None] * 25 + [f"cold{n}" for n in range(35)]
UNIFORM_KEYS = [f"key{n}" for n in range(100)]


@pytest.mark.parametrize(
    ("keys", "filled"),
    [(SKEWED_KEYS, 0.9), (SKEWED_KEYS, 0.02), (SKEWED_KEYS, 0), (UNIFORM_KEYS, 0.5)],
)
def test_keyed_scans_match_reference(spark, keys, filled):
    rows = sorted(make_rows(keys, filled), key=lambda row: (str(row[0]), *row[1:3]))
    groups = [list(group) for _, group in groupby(rows, key=lambda row: row[0])]
    expected = [row for group in groups for row in reference_scan(group)]
    assert_rows(scan_with_spark(spark.createDataFrame(rows, SCHEMA), ["key"]), expected)


def test_global_scans_match_reference(spark):
    rows = make_rows(UNIFORM_KEYS, 0.05)
    expected = reference_scan(sorted(rows, key=lambda row: row[1:3]))
    assert_rows(scan_with_spark(spark.createDataFrame(rows, SCHEMA), []), expected)


def test_scans_can_be_chained(spark):
    df = spark.range(3000).select(lit(1).alias("key"), "id")
    numbered = Timeline.of(df, ["key"], ["id"]).scan(number=RunningCount())
    scanned = numbered.scan(mark=Previous(when(col("id") % 1000 == 0, col("number"))))
    expected = [(n, (n - 1) // 1000 * 1000 + 1 if n else None) for n in range(3000)]
    assert_rows(scanned.rows.select("id", "mark"), expected)


def test_uniform_keys_use_one_shuffle_and_no_join(spark):
    plan = get_physical_plan(
        scan_with_spark(
            spark.createDataFrame(make_rows(UNIFORM_KEYS, 1), SCHEMA), ["key"]
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("query", [login_fail_sequence, user_sessions])
def test_hot_key_scans_do_not_duplicate_query_plan(spark, odd_shop, query):
    plan = get_physical_plan(query(spark, odd_shop))
    assert "_carry" in plan and plan.count("FileScan") == 2


@pytest.mark.parametrize("start", [None, 40_000_000])
@pytest.mark.parametrize(
    "outliers", [[], [-(2**63), 2**63 - 1]], ids=["even", "bunched"]
)
def test_event_clock_is_max_preceding_event_time(spark, start, outliers):
    rows = [(key, tick + 3, *rest) for key, tick, *rest in make_rows(UNIFORM_KEYS, 0.3)]
    rows += [("key", tick, tick, 5) for tick in outliers]
    rows.sort(key=lambda row: row[1:3])
    events_df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "ts", timestamp_seconds("value")
    )
    clock, expected = start, []
    for *_, seq, value in rows:
        expected.append((seq, clock))
        if value is not None and (clock is None or value * 10**6 > clock):
            clock = value * 10**6
    with_clock_df = add_event_clock(events_df, ["tick", "seq"], start=start)
    assert ("_slice" in get_physical_plan(with_clock_df)) == bool(outliers)
    assert_rows(with_clock_df.select("seq", "clock"), expected)


def skewed(spark, num_rows=90_000):
    """Build a skewed DataFrame where a third of the rows share the same key and time."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000).alias("key")
    return spark.range(num_rows).select(key, lit(0).alias("tick"), "id")


def test_hot_key_is_split_into_small_slices(spark):
    df = skewed(spark)
    order_cols = [col("tick"), col("id")]
    sliced_df = HotKeyPartitioner.find(df, ["key"], order_cols).with_slice(
        df, "slice", order_cols
    )
    slice_sizes = collect_tuples(sliced_df.groupBy("key", "slice").count())
    assert max(size for *_, size in slice_sizes) < 90_000 / 12
    assert sum(key != -1 for key, *_ in slice_sizes) == 5000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_join(spark, how):
    df = skewed(spark, 6000)
    lookup_df = spark.range(-1, 900).select(
        col("id").cast("int").alias("key"), -col("id")
    )
    expected = collect_tuples(df.join(lookup_df, "key", how))
    assert_rows(join_skewed(df, lookup_df, ["key"], how), expected)
    assert_rows(join_group_totals(df, lookup_df, ["key"], how), expected)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_salt_lookup_is_not_inlined_into_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "SLICES_PER_PARTITION", 128)
    joined_df = join_skewed(skewed(spark), spark.range(-1, 9).toDF("key"), ["key"], how)
    assert get_physical_plan(joined_df).count("if (") < 40


def test_table_is_broadcast_only_within_size_threshold(spark):
    df = skewed(spark, 6000)
    lookup_df = spark.range(9).toDF("key")
    assert "_salt" not in get_physical_plan(
        join_skewed(df, lookup_df, ["key"], table_bytes=MAX_BROADCAST_BYTES)
    )
    assert "_salt" in get_physical_plan(
        join_skewed(df, lookup_df, ["key"], table_bytes=MAX_BROADCAST_BYTES + 1)
    )


@pytest.mark.parametrize("limit", [0, 2, 1200])
def test_top_n_rows_of_large_group(spark, limit):
    top_n_df = take_top_n_per_group(skewed(spark, 6000), ["key"], ["id"], limit).filter(
        "key = -1"
    )
    assert_rows(
        top_n_df.select("rank_no", "id"), [(n + 1, 3 * n) for n in range(limit)]
    )


def test_group_limit_is_applied_before_shuffle(spark):
    pre_shuffle_plan = get_physical_plan(
        take_top_n_per_group(skewed(spark), ["key"], ["id"], 100)
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
