"""Boundary-value tests for each query, with hand-computed results. All rows are synthetic."""

from datetime import timedelta

from footfall.analytics import (
    ads,
    audiences,
    delays,
    items,
    journeys,
    logins,
    pages,
    visitors,
)
from footfall.analytics.risk import build_daily_risk_report
from footfall.operators.sliding import SlidingWindow
from footfall.plans.ads import ad_clicks_tagged
from footfall.plans.journeys import page_visits_job
from tests.awkward_shop import to_arrow_table, write_tables
from tests.helpers import assert_rows, at, epoch, create_table_df, collect_tuples

TICK = 1e-6
MIDNIGHT = 43_200
TODAY = at(0).date()
TOMORROW = at(MIDNIGHT).date()
HOURLY = SlidingWindow(timedelta(hours=1), timedelta(hours=1))


def actions(spark, *events):
    """Build a behavior log from (user, item, behavior, time) tuples in arrival order."""
    rows = [
        (seq, user, item, 1, behavior, at(t), at(t))
        for seq, (user, item, behavior, t) in enumerate(events)
    ]
    return create_table_df(spark, "user_behavior", rows)


def make_views_df(spark, *events):
    """Build a behavior log of page views from (user, item, time) tuples."""
    return actions(spark, *[(user, item, "pv", time) for user, item, time in events])


def requests(spark, *events):
    """Build an access log from (URL, time) tuples."""
    rows = [
        (seq, "192.0.2.1", "GET", url, at(t), at(t))
        for seq, (url, t) in enumerate(events)
    ]
    return create_table_df(spark, "access_log", rows)


def make_click_rows(*events):
    """Build ad click log rows from (user, ad, time) tuples."""
    return [
        (seq, user, ad, "north", "lakeside", at(t), at(t))
        for seq, (user, ad, t) in enumerate(events)
    ]


def clicks(spark, *events):
    return create_table_df(spark, "ad_click_log", make_click_rows(*events))


def make_logins_df(spark, *events):
    """Build a login log from (user, IP address, event type, time) tuples."""
    rows = [
        (seq, user, ip, event_type, at(t), at(t))
        for seq, (user, ip, event_type, t) in enumerate(events)
    ]
    return create_table_df(spark, "login_log", rows)


def test_ranking_streak_ends_after_one_missed_window(spark):
    views_df = make_views_df(
        spark, (1, 5, 0), (1, 5, 3900 - TICK), (1, 6, 0), (1, 6, 3900)
    )
    expected = [
        (5, at(300), at(7200), 24, 1, 1),
        (6, at(300), at(3600), 12, 2, 1),
        (6, at(4200), at(7500), 12, 1, 1),
    ]
    assert_rows(items.find_ranking_streaks(items.rank_items(views_df)), expected)


def test_trending_items_require_more_views_than_previous_hour(spark):
    views = [
        (5, 3600 - TICK),
        (5, 3600),
        (6, 0),
        (6, 3600),
        (6, 3601),
        (7, 0),
        (7, 7200),
    ]
    trending_df = items.find_trending_items(
        make_views_df(spark, *[(1, item, time) for item, time in views])
    )
    first_hour = [(at(3600), rank, rank + 4, 1, 0, 1) for rank in (1, 2, 3)]
    assert_rows(
        trending_df,
        [*first_hour, (at(7200), 1, 6, 2, 1, 1), (at(10_800), 1, 7, 1, 0, 1)],
    )


def test_window_closes_after_1_second_and_expires_after_61_seconds(spark):
    max_event_times = (6 - TICK, 6, 66 - TICK, 66)
    requests_df = requests(
        spark, *[row for time in max_event_times for row in (("/z", time), ("/a", 0))]
    )
    audit_df = pages.audit_lateness(requests_df).filter("seq % 2 = 1")
    expected = [(1, 5999, 120, 0, 0), (3, 6000, 119, 1, 0), (5, 65_999, 108, 12, 0)]
    assert_rows(audit_df, [*expected, (7, 66_000, 107, 12, 1)])
    revisions = [
        row
        for row in collect_tuples(pages.compute_count_revisions(requests_df))
        if row[1] <= at(10)
    ]
    expected = [(3, at(5), 2), (5, at(5), 3), (5, at(10), 3), (7, at(10), 4)]
    assert sorted(revisions) == [
        (seq, end, "/a", count) for seq, end, count in expected
    ]


def test_only_requests_within_allowed_lateness_revise_ranks(spark):
    initial_events = [
        ("/b", 0),
        ("/z", 3601 - TICK),
        ("/c", 0),
        ("/z", 3601),
        ("/a", 0),
    ]
    requests_df = requests(spark, *initial_events, ("/z", 3661), ("/c", 0))
    expected = [(1, "/b", 1, "/a", 1), (2, "/c", 1, "/b", 1), (3, None, None, "/c", 1)]
    assert_rows(
        pages.find_revised_ranks(requests_df, HOURLY),
        [(at(3600), *row) for row in expected],
    )


def test_revised_ranks_skip_nulls_and_count_duplicates_across_unix_epoch(spark):
    epoch_offset = -epoch(0)
    null_rows = [(None, at(epoch_offset + 900)), ("/b", None)]
    rows = [
        *null_rows,
        ("/z", at(epoch_offset + 6)),
        *[("", at(epoch_offset - 10))] * 2,
        ("/a", at(epoch_offset - 1)),
    ]
    requests_df = create_table_df(
        spark,
        "access_log",
        [(seq, None, "GET", *row, at(0)) for seq, row in enumerate(rows)],
    )
    rank_1_rows = [(at(epoch_offset + end), 1, None, None, "", 2) for end in (-5, 0, 5)]
    rank_2_rows = [(at(epoch_offset + end), 2, None, None, "/a", 1) for end in (0, 5)]
    assert_rows(pages.find_revised_ranks(requests_df), rank_1_rows + rank_2_rows)
    assert_rows(pages.find_revised_ranks(requests_df.filter("seq < 2")), [])


def test_late_visitors_are_dropped_from_500_ms_after_window_end(spark):
    events = [
        (9, "buy", 3600.5 - TICK),
        (1, "pv", 0),
        (9, "buy", 3600.5),
        (1, "pv", 1),
        (2, "pv", 2),
    ]
    behavior_df = actions(
        spark, *[(user, 5, behavior, time) for user, behavior, time in events]
    )
    assert_rows(
        visitors.measure_late_visitor_loss(behavior_df), [(at(3600), 2, 1, 1, 2)]
    )


def test_cohorts_and_rollups_split_at_midnight(spark):
    views_df = make_views_df(
        spark, (1, 5, MIDNIGHT - TICK), (1, 5, MIDNIGHT), (2, 5, 0), (3, 5, MIDNIGHT)
    )
    expected = [(TODAY, 0, 2, 2, 1.0), (TODAY, 1, 1, 2, 0.5), (TOMORROW, 0, 1, 1, 1.0)]
    assert_rows(visitors.retention(views_df), expected)
    hours = [("hour", 0, 1), ("hour", MIDNIGHT - 3600, 1), ("hour", MIDNIGHT, 2)]
    periods = [*hours, ("day", -MIDNIGHT, 2), ("day", MIDNIGHT, 2)]
    expected = [
        (grain, at(t), category, n, n)
        for grain, t, n in periods
        for category in ("1", "all")
    ]
    assert_rows(visitors.summarize_traffic(views_df), expected)


def test_click_cap_blocks_and_warns_only_when_exceeded(spark):
    clicks_df = clicks(spark, *[(1, 1, 0)] * 2, *[(1, 2, 0)] * 3, (2, 1, 0))
    expected = [(TODAY, 1, 3, 3, 2, 1), (TODAY, 2, 5, 1, 1, 1), (TODAY, 3, 6, 0, 0, 0)]
    assert_rows(ads.compare_caps(clicks_df, [1, 2, 3]), expected)


def test_warnings_by_arrival_day_ignore_event_time(spark):
    arrival_times = [MIDNIGHT - TICK] * 2 + [MIDNIGHT] * 4
    rows = [
        (seq, 1, 1, None, None, None, at(time))
        for seq, time in enumerate(arrival_times)
    ]
    warnings_df = ads.build_warnings_by_arrival_day(
        create_table_df(spark, "ad_click_log", rows), cap=2
    )
    assert_rows(warnings_df, [(1, 1, TOMORROW, 4, 2, "Click over 2 times today.")])


def test_tagged_clicks_are_written_to_passed_and_warnings_tables(spark, tmp_path):
    rows = make_click_rows(
        *[(1, 1, n) for n in range(103)], *[(2, 1, n) for n in range(100)]
    )
    data_dir = write_tables(
        {"ad_click_log": to_arrow_table("ad_click_log", rows)}, tmp_path
    )
    ad_clicks_tagged(spark, data_dir, tmp_path)
    assert_rows(spark.read.parquet(f"{tmp_path}/passed"), rows[:100] + rows[103:])
    expected_warning = (100, 1, 1, at(100), "Click over 100 times today.")
    assert_rows(spark.read.parquet(f"{tmp_path}/warnings"), [expected_warning])


def test_password_spraying_requires_ten_accounts_in_one_window(spark):
    first_nine_accounts = [(user, ip, "fail", 0) for user in range(9) for ip in "abc"]
    tenth_account = [
        (9, "a", "fail", 3600 - TICK),
        (9, "b", "fail", 3600),
        (9, "c", "FAIL", 0),
    ]
    logins_df = make_logins_df(
        spark,
        *first_nine_accounts,
        *tenth_account,
        (0, "a", "fail", 1),
        (0, "c", "fail", 1),
    )
    assert_rows(logins.detect_password_spraying(logins_df), [(at(3600), "a", 10, 11)])


def test_account_takeover_requires_three_failures_and_unknown_ip(spark):
    event_types = {"F": "fail", "o": "captcha"}
    histories = {1: "FFFa", 2: "FFa", 3: "aFFFa", 4: "aFFFFb", 5: "FFFoa"}
    events = [
        (user, code, event_types.get(code, "success"), time)
        for user, history in histories.items()
        for time, code in enumerate(history)
    ]
    alerts_df = logins.detect_account_takeovers(make_logins_df(spark, *events)).drop(
        "seq"
    )
    assert_rows(alerts_df, [(1, "a", at(3), 3), (4, "b", at(5), 4)])


def test_risk_report_flags_clicks_over_cap_and_failures_under_3_seconds_apart(spark):
    clicks_df = clicks(spark, *[(1, 1, 0)] * 2, *[(2, 1, 0)] * 3)
    failures = [(3, 0), (3, 3), (4, MIDNIGHT - 3 + TICK), (4, MIDNIGHT)]
    logins_df = make_logins_df(
        spark, *[(user, "a", "fail", time) for user, time in failures]
    )
    risk_df = build_daily_risk_report(
        clicks_df,
        logins_df,
        make_views_df(spark, (1, 5, 0), (2, 5, 0), (4, 5, 0)),
        cap=2,
    )
    assert_rows(risk_df, [(TODAY, 2, 1, 0, 1), (TOMORROW, 4, 0, 1, 0)])


def test_audience_set_operations_apply_per_day(spark):
    viewers_df = audiences.get_daily_audience(
        make_views_df(spark, (1, 5, 9), (1, 5, 9), (2, 5, MIDNIGHT - TICK))
    )
    clicks_df = clicks(spark, (1, 1, 0), (2, 1, MIDNIGHT), (None, 1, 0))
    clickers_df = audiences.get_daily_audience(clicks_df)
    assert_rows(audiences.in_both(viewers_df, clickers_df), [(TODAY, 1)])
    assert_rows(audiences.subtract_audience(viewers_df, clickers_df), [(TODAY, 2)])
    expected_union = [
        (TODAY, 1, True, True),
        (TODAY, 2, True, False),
        (TOMORROW, 2, False, True),
    ]
    assert_rows(
        audiences.union_audiences(viewed=viewers_df, clicked=clickers_df),
        expected_union,
    )
    filtered_df = audiences.filter_by_audience(clicks_df, viewers_df)
    assert_rows(filtered_df.select("seq", "audience_size"), [(0, 2)])


def test_transition_requires_different_item_and_gap_under_30_minutes(spark):
    views_df = make_views_df(
        spark, (1, 5, 0), (1, 6, 1800 - TICK), (2, 5, 0), (2, 7, 1800), (2, 7, 1801)
    )
    assert_rows(journeys.rank_next_items(views_df), [(5, 1, 6, 1)])


def test_funnel_requires_ordered_steps_and_breaks_ties_by_arrival(spark):
    steps = {
        1: ["pv", "cart", "buy"],
        2: ["pv", "buy", "cart"],
        3: ["cart", "pv", "buy"],
    }
    behavior_df = actions(
        spark, *[(user, 5, step, 0) for user in steps for step in steps[user]]
    )
    assert_rows(journeys.build_purchase_funnel(behavior_df), [(5, 3, 2, 1)])


def test_row_is_late_only_beyond_watermark_delay(spark):
    requests_df = requests(spark, ("/", 10), ("/", 10), ("/", 9.5), ("/", 9.5 - TICK))
    assert_rows(
        delays.count_late_rows_by_watermark_delay({"a": requests_df}, [0, 500]),
        [("a", 0, 4, 2), ("a", 500, 4, 1)],
    )


def test_baskets_split_at_midnight_and_lift_includes_single_item_baskets(spark):
    purchases = [
        (1, 5, 0),
        (1, 5, 1),
        (1, 6, MIDNIGHT - TICK),
        (1, 7, MIDNIGHT),
        (2, 5, 0),
        (3, 8, 0),
    ]
    behavior_df = actions(
        spark, *[(user, item, "buy", time) for user, item, time in purchases]
    )
    assert_rows(
        journeys.find_co_purchased_items(behavior_df),
        [(5, 1, 6, 1, 0.5, 2.0), (6, 1, 5, 1, 1.0, 2.0)],
    )


def test_page_visits_time_out_after_30_minutes_and_job_is_idempotent(spark, tmp_path):
    events = [("/a", MIDNIGHT - 1), ("/b", MIDNIGHT + 1798), ("/b", MIDNIGHT + 3598)]
    lines = [
        f"- - - {at(time):%d/%m/%Y:%H:%M:%S} +0000 GET {url}" for url, time in events
    ]
    write_tables(
        {"access_lines": to_arrow_table("access_lines", enumerate([*lines, "junk"]))},
        tmp_path,
    )
    for _ in range(2):
        visits_df = page_visits_job(spark, str(tmp_path), tmp_path)
        assert_rows(
            visits_df,
            [(TODAY, "/a", 1, 1, 0, 0, 1799), (TOMORROW, "/b", 2, 1, 2, 1, 0)],
        )
    assert spark.read.parquet(f"{tmp_path}/visits").count() == 2
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(quarantine_df.select("seq", "reason"), [(3, "too_few_fields")])
