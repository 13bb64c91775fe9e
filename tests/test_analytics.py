"""Edge cases for the batch analytics, with hand-computed results. All login data is synthetic."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from footfall.analytics import ads, journeys, logins, visitors
from footfall.analytics.totals import running_totals
from footfall.functions.bits import visitor_bit_position
from footfall.operators import overlap
from footfall.sources.tables import read_table
from tests.awkward_shop import to_arrow_table, write_tables
from tests.helpers import assert_rows, at, create_table_df, collect_tuples

EVENT_TYPES = {"F": "fail", "S": "success", "o": None}


@pytest.mark.parametrize("size_log2", [6, 29, 32])
def test_bit_position_is_hash_of_decimal_user_id(spark, size_log2):
    boundary_ids = [10**digits + offset for digits in range(19) for offset in (0, -1)]
    user_ids = [
        42,
        543462,
        2**63 - 1,
        -(2**63),
        *boundary_ids,
        *[-user for user in boundary_ids],
    ]
    users_df = spark.createDataFrame(
        [(user,) for user in [*user_ids, None]], "user_id bigint"
    )
    expected = [
        (
            user,
            sum(ord(c) * 61**n for n, c in enumerate(reversed(str(user))))
            % 2**size_log2,
        )
        for user in user_ids
    ]
    positions_df = users_df.select(
        "user_id", visitor_bit_position("user_id", size_log2)
    )
    assert_rows(positions_df, [*expected, (None, None)])


def test_bitmap_counts_colliding_users_once(spark):
    rows = [
        (seq, user, 1, 1, "pv", at(seq), at(0))
        for seq, user in enumerate([20, 20, 33, 21])
    ]
    behavior_df = create_table_df(spark, "user_behavior", rows)
    undercount_df = visitors.measure_bitmap_undercount(behavior_df, [6, 29]).drop(
        "window_end"
    )
    assert_rows(undercount_df, [(6, 3, 2, 1), (29, 3, 3, 0)])
    counts_df = visitors.compute_running_visitor_counts(
        behavior_df, size_log2=6
    ).select("seq", "visitors")
    assert_rows(counts_df, [(0, 1), (1, 1), (2, 1), (3, 2)])


def test_running_totals_are_exact_at_int64_limits(spark):
    int64_max = 2**63 - 1
    rows = [
        (seq, 1, amount)
        for seq, amount in enumerate([-int64_max, int64_max, None, int64_max, 1, -2])
    ]
    totals_df = running_totals(create_table_df(spark, "keyed_values", rows)).orderBy(
        "seq"
    )
    assert [row[-1] for row in collect_tuples(totals_df)] == [
        -int64_max,
        0,
        0,
        int64_max,
        None,
        int64_max - 1,
    ]


def clicks(spark, times_by_user):
    events = [(user, time) for user, times in times_by_user.items() for time in times]
    rows = [
        (seq, user, 1, "north", "", at(t), at(t))
        for seq, (user, t) in enumerate(events)
    ]
    return create_table_df(spark, "ad_click_log", rows)


def test_click_cap_warns_once_and_resets_at_midnight(spark):
    midnight = 12 * 3600
    times_by_user = {
        1: [0] * 100,
        2: [0] * 101,
        3: [0] * 102,
        4: [midnight - 1, midnight] * 101,
    }
    tagged_df = ads.tag_clicks(clicks(spark, times_by_user))
    counts_df = (
        tagged_df.groupBy("user_id")
        .pivot("status", ["pass", "warn", "drop"])
        .count()
        .fillna(0)
    )
    assert_rows(
        counts_df, [(1, 100, 0, 0), (2, 100, 1, 0), (3, 100, 1, 1), (4, 200, 2, 0)]
    )


def test_click_cap_supports_arrival_order_without_daily_reset(spark):
    clicks_df = clicks(spark, {1: [86_400 * (70 - n) for n in range(70)]})
    tagged_df = ads.tag_clicks(clicks_df, cap=2, day_of=None, order=["seq"])
    retained_df = tagged_df.filter("status <> 'drop'").select("seq", "status")
    assert_rows(retained_df, [(0, "pass"), (1, "pass"), (2, "warn")])


def test_attributes_purchase_to_last_passed_click_under_24_hours_old(spark):
    times = [-1, 0, 5, 86_400, 86_401]
    rows = [
        (seq, 1, None, None, "buy", at(time), at(time))
        for seq, time in enumerate(times)
    ]
    behavior_df = create_table_df(spark, "user_behavior", rows)
    clicks_df = clicks(spark, {1: [0, 1, 2]})
    attributed_df = ads.attribute_purchases(behavior_df, clicks_df, cap=2).select(
        "seq", "click_seq"
    )
    assert_rows(attributed_df, [(0, None), (1, 0), (2, 1), (3, 1), (4, None)])


def test_gap_of_exactly_30_minutes_starts_new_session(spark):
    rows = [(t, 1, None, None, None, at(t), at(t)) for t in (0, 1799, 3599)]
    sessions_df = journeys.build_sessions(create_table_df(spark, "user_behavior", rows))
    assert_rows(
        sessions_df,
        [(1, at(0), at(1799), 2, 0, 0, 0), (1, at(3599), at(3599), 1, 0, 0, 0)],
    )


@pytest.fixture(scope="module")
def histories():
    """Return every eight-event login history, plus one long enough to span multiple slices."""
    short_histories = [
        "".join(codes) for codes in itertools.product(EVENT_TYPES, repeat=8)
    ]
    return [*short_histories, "".join(random.Random(2).choices("FFFSSo", k=30_000))]


@pytest.fixture(scope="module")
def login_log(spark, histories, tmp_path_factory):
    rows = [
        (
            user * 10**6 + index,
            user,
            "192.0.2.1",
            EVENT_TYPES[code],
            at(index // 2),
            at(0),
        )
        for user, history in enumerate(histories)
        for index, code in enumerate(history)
    ]
    tables = {"login_log": to_arrow_table("login_log", rows)}
    return read_table(
        spark, write_tables(tables, tmp_path_factory.mktemp("log")), "login_log"
    )


def find_match_starts(histories, pattern):
    return [
        (user * 10**6 + match.start(),)
        for user, history in enumerate(histories)
        for match in re.finditer(f"(?={pattern})", history)
    ]


PATTERN_QUERIES = {
    "FF": logins.failure_pairs,
    "F[^F]*F": logins.next_failures,
    "FF[^F]": logins.ended_runs,
    "F{4}": lambda df: logins.find_consecutive_failures(df, 4),
    "(?<!F)F{5}": logins.lockouts,
    "FF([^S]*S){3}": logins.pairs_then_successes,
    "FF[^F]+F": lambda df: logins.find_failure_sequences(df).filter(
        "NOT with_successes"
    ),
    "FF([^S]*S){3}[^F]+F": lambda df: logins.find_failure_sequences(df).filter(
        "with_successes"
    ),
    "FF[^S]*S[^F]+F": lambda df: logins.find_failure_sequences(df, 1).filter(
        "with_successes"
    ),
}


@pytest.mark.parametrize("pattern", PATTERN_QUERIES)
def test_login_pattern_queries_match_equivalent_regex(histories, login_log, pattern):
    assert_rows(
        PATTERN_QUERIES[pattern](login_log).select("first_seq"),
        find_match_starts(histories, pattern),
    )


def test_failure_pair_time_bound_is_exclusive(spark):
    rows = [
        (seq, 1, None, "fail", at(t), at(t))
        for seq, t in enumerate([0, 2.999999, 5.999999])
    ]
    pairs_df = logins.failure_pairs(create_table_df(spark, "login_log", rows))
    assert_rows(pairs_df.select("first_seq", "within_bound"), [(0, True), (1, False)])


def test_intersection_sizes_are_independent_of_matrix_chunking(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MAX_MATRIX_CELLS", 30)
    memberships_df = spark.range(400).select(col("id") % 70, pmod(F.hash("id"), lit(9)))
    memberships_df = memberships_df.toDF("member", "a")
    pairs_df = memberships_df.distinct().join(
        memberships_df.distinct().toDF("member", "b"), "member"
    )
    expected = collect_tuples(pairs_df.filter("a <= b").groupBy("a", "b").count())
    assert_rows(
        overlap.compute_intersection_sizes(memberships_df, "member", "a"), expected
    )
