"""Batch boundaries, stops and crashes leave every streaming job's result as it is."""

import contextlib
import itertools
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.plans import (
    ads_sql,
    common_sql,
    ingestion_sql,
    items_sql,
    journeys_sql,
    logins_sql,
    pages_sql,
    totals_sql,
    visitors_sql,
)
from footfall.sinks import tables
from footfall.sinks.files import Location
from footfall.sources.feeds import FileFeed
from footfall.sources.tables import table_path
from footfall.streaming import (
    ads,
    ingestion,
    logins,
    matching,
    rankings,
    totals,
    traffic,
)
from footfall.streaming.billing import AdBillingJob
from footfall.streaming.consumers import ConsumerGroupsJob
from tests.awkward_shop import write_tables
from tests.helpers import StreamJobHarness, assert_matches_sql, cut, collect_tuples

JOBS = [
    (ingestion.IngestAccessLogJob, "access_lines", ingestion_sql.ACCESS_RECORDS),
    (
        ingestion.IngestBehaviorTopicJob,
        "behavior_topic",
        ingestion_sql.BEHAVIOR_MESSAGE_RECORDS,
    ),
    (rankings.HotItemsJob, "behavior_topic", items_sql.HOT_ITEMS_FROM_TOPIC),
    (rankings.LandedHotItemsJob, "user_behavior", items_sql.HOT_ITEMS),
    (rankings.HotPagesJob, "access_lines", pages_sql.HOT_PAGES_FROM_LINES),
    (rankings.LivePageReportsJob, "access_log", pages_sql.PAGE_REPORT_EDITIONS),
    (traffic.PageViewCountsJob, "access_log", pages_sql.PAGE_VIEW_COUNTS),
    (
        traffic.UniqueVisitorsJob,
        "behavior_lines",
        visitors_sql.UNIQUE_VISITORS_FROM_LINES,
    ),
    (
        traffic.BitmapVisitorsJob,
        "behavior_lines",
        visitors_sql.RUNNING_VISITORS_FROM_LINES,
    ),
    (traffic.SlidingVisitorsJob, "user_behavior", visitors_sql.SLIDING_VISITORS),
    (ads.AdStatisticsJob, "ad_click_lines", ads_sql.AD_CLICKS_BY_PROVINCE_FROM_LINES),
    (ads.AdBlacklistJob, "ad_click_lines", ads_sql.AD_WARNINGS_FROM_LINES),
    (AdBillingJob, "ad_click_log", ads_sql.AD_DAILY_BILLING),
    (logins.LoginFailJob, "login_lines", logins_sql.QUICK_FAIL_PAIRS_FROM_LINES),
    (logins.LoginSequenceJob, "login_lines", logins_sql.LOGIN_FAIL_SEQUENCE_FROM_LINES),
    (logins.LoginLockoutJob, "login_log", logins_sql.LOGIN_LOCKOUTS),
    (matching.AbandonedCartsJob, "user_behavior", journeys_sql.ABANDONED_CARTS),
    (totals.RunningSumJob, "keyed_values", totals_sql.RUNNING_TOTALS),
    (totals.KeyTotalsJob, "keyed_values", totals_sql.KEY_TOTALS),
]


class Crash(Exception):
    """Stands for the loss of the whole application."""


CRASHING_FOLDERS = set()


@pytest.fixture(scope="module", autouse=True)
def frequent_merges_and_crashes():
    publish = Location.publish

    def publish_and_crash(location, write):
        is_new = publish(location, write)
        if is_new and location.path.startswith(tuple(CRASHING_FOLDERS)):
            raise Crash
        return is_new

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish", publish_and_crash)
        patch.setattr(tables, "MERGE_EVERY", 2)
        yield


def run_with_crashes(site, run):
    """Repeat a run until it completes, crashing it after every single thing that it writes."""
    CRASHING_FOLDERS.add(f"{site.folder}/")
    for crashes in itertools.count():
        with contextlib.suppress(Crash):
            result = run()
            CRASHING_FOLDERS.remove(f"{site.folder}/")
            assert crashes > 1
            return result


def closed_windows(lines, disorder):
    def due(query):
        clock = f"(SELECT max(t) FROM {lines})"
        return f"FROM ({query}) WHERE epoch_us(window_end) + {disorder} <= {clock}"

    return due


def settled_logins(query):
    """The same query, over only the lines that no later line can come before."""
    lines = common_sql.filter_well_formed(common_sql.LOGIN_LINES)
    return f"""
        WITH settled AS (
            SELECT seq, raw_line FROM {common_sql.add_event_clock(lines)}
            WHERE t < (SELECT max(t) FROM {lines}) - 3000000 AND coalesce(clock - t, 0) <= 3000000
        ) FROM ({query.replace("login_lines", "settled")})
    """


def overdue_carts(query):
    where = "behavior IN ('cart', 'buy')"
    steps = common_sql.records("user_behavior", "user_id", "item_id", "ts", where=where)
    return f"FROM ({query}) WHERE epoch_us(ts) + 1800000000 <= (SELECT max(t) FROM {steps})"


# For the jobs that wait for their clock, the part of the final result that is due before the end.
EXPECTED_SO_FAR = {
    rankings.HotItemsJob: closed_windows(
        common_sql.filter_well_formed(common_sql.BEHAVIOR_MESSAGES), 500_000
    ),
    rankings.HotPagesJob: closed_windows(
        common_sql.filter_well_formed(common_sql.ACCESS_LINES), 10**6
    ),
    rankings.LivePageReportsJob: closed_windows(
        common_sql.records("access_log", "url"), 10**6
    ),
    traffic.UniqueVisitorsJob: closed_windows(
        common_sql.filter_well_formed(common_sql.BEHAVIOR_LINES), 500_000
    ),
    logins.LoginFailJob: settled_logins,
    logins.LoginSequenceJob: settled_logins,
    matching.AbandonedCartsJob: overdue_carts,
}


def assert_up_to_date(site, result, tables, table, rows, sql):
    """The result is what the SQL gives for the rows of a table that were delivered so far."""
    folder = site.folder / f"after-{len(rows)}"
    folder.mkdir()
    assert_matches_sql(result, write_tables({**tables, table: rows}, folder), sql)


@pytest.mark.parametrize(
    ("job", "table", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_result_survives_batches_stops_and_crashes(
    site, awkward_tables, odd_shop, job, table, sql
):
    def check(result, *parts):
        so_far = EXPECTED_SO_FAR.get(job, str)(sql)
        assert_up_to_date(
            site, result, awkward_tables, table, pa.concat_tables(parts), so_far
        )

    first, second, third, fourth = cut(awkward_tables[table], 4)
    site.deliver(first.slice(0, 0), first, second)
    check(site.start(job).catch_up(), first, second)
    site.deliver(third)
    check(
        run_with_crashes(site, lambda: site.start(job).catch_up()), first, second, third
    )
    site.deliver(fourth)
    check(site.start(job).catch_up(), first, second, third, fourth)
    assert_matches_sql(
        run_with_crashes(site, lambda: site.start(job).finish()), odd_shop, sql
    )


def test_a_backfill_survives_crashes(site, odd_shop):
    feed = FileFeed(table_path(odd_shop, "ad_click_lines"))
    warnings = run_with_crashes(
        site, lambda: site.start(ads.AdBlacklistJob, feed).finish()
    )
    assert_matches_sql(warnings, odd_shop, ads_sql.AD_WARNINGS_FROM_LINES)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(*case, id=case[0].__name__)
        for case in JOBS
        if case[0] in (traffic.SlidingVisitorsJob, AdBillingJob)
    ],
)
def test_a_backfill_without_stored_counters_survives_crashes(
    site, odd_shop, job, table, sql
):
    feed = FileFeed(table_path(odd_shop, table))
    assert_matches_sql(
        run_with_crashes(site, lambda: site.start(job, feed).finish()), odd_shop, sql
    )


def shuffled(table, seed=3):
    return table.take(random.Random(seed).sample(range(len(table)), len(table)))


ORDER_INDEPENDENT_JOBS = (
    ingestion.IngestBehaviorTopicJob,
    rankings.LandedHotItemsJob,
    traffic.PageViewCountsJob,
    traffic.SlidingVisitorsJob,
    matching.AbandonedCartsJob,
)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(*case, id=case[0].__name__)
        for case in JOBS
        if case[0] in ORDER_INDEPENDENT_JOBS
    ],
)
def test_no_row_is_too_late(site, awkward_tables, odd_shop, job, table, sql):
    site.deliver(*cut(shuffled(awkward_tables[table]), 3))
    assert_matches_sql(site.start(job).finish(), odd_shop, sql)


@pytest.mark.parametrize("order", ["shuffled", "as sent"])
def test_lockouts_are_right_after_every_batch(site, awkward_tables, order):
    events = awkward_tables["login_log"]
    parts = cut(shuffled(events) if order == "shuffled" else events, 5)
    job = site.start(logins.LoginLockoutJob)
    sql = logins_sql.LOGIN_LOCKOUTS
    for number, part in enumerate(parts, 1):
        site.deliver(part)
        so_far = pa.concat_tables(parts[:number])
        assert_up_to_date(
            site, job.catch_up(), awkward_tables, "login_log", so_far, sql
        )


def test_clicks_match_views_whichever_stream_is_ahead(site, awkward_tables, odd_shop):
    other = StreamJobHarness(site.spark, site.folder / "behavior")

    def job():
        return site.start(
            matching.ClicksAfterViewJob, behavior_feed=FileFeed(other.inbox)
        )

    clicks = cut(awkward_tables["ad_click_log"], 3)
    behavior = cut(awkward_tables["user_behavior"], 3)
    for number, (some_clicks, some_behavior) in enumerate(
        zip(clicks, reversed(behavior))
    ):
        site.deliver(some_clicks)
        other.deliver(some_behavior)
        if number == 1:
            run_with_crashes(site, lambda: job().catch_up())
        job().catch_up()
    assert_matches_sql(job().finish(), odd_shop, journeys_sql.CLICKS_AFTER_VIEW)


def test_six_files_give_the_editions_of_one(site, awkward_tables, odd_shop):
    site.deliver(*cut(awkward_tables["access_log"], 6))
    expected = EXPECTED_SO_FAR[rankings.LivePageReportsJob](
        pages_sql.PAGE_REPORT_EDITIONS
    )
    assert_matches_sql(
        site.start(rankings.LivePageReportsJob).catch_up(), odd_shop, expected
    )


@pytest.mark.parametrize("checkpoints", ["kept", "lost"])
def test_groups_get_each_message_once_through_crashes(
    site, awkward_tables, odd_shop, checkpoints
):
    def run():
        if (
            checkpoints == "lost"
            and len(list(site.output.glob("deliveries/batch_id=*"))) > 1
        ):
            site.checkpoint = site.folder / "new state"
        return site.start(ConsumerGroupsJob, committed=committed).catch_up()

    committed = table_path(odd_shop, "consumer_offsets")
    site.deliver(*cut(shuffled(awkward_tables["behavior_topic"]), 2))
    progress = run_with_crashes(site, run)
    assert_matches_sql(progress, odd_shop, ingestion_sql.CONSUMER_GROUP_PROGRESS)
    deliveries = site.spark.read.parquet(f"{site.output}/deliveries")
    keys = collect_tuples(deliveries.select("group_id", "partition_id", "msg_offset"))
    assert (
        len(keys) == len(set(keys)) == sum(row[-2] for row in collect_tuples(progress))
    )
    malformed = deliveries.filter("outcome = 'quarantine' AND reason IS NOT NULL")
    assert malformed.count() == sum(row[-1] for row in collect_tuples(progress)) > 0


def count_rows_per_file(folder):
    return {file: pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")}


@pytest.mark.parametrize(
    ("job", "table"),
    [pytest.param(*case[:2], id=case[0].__name__) for case in JOBS[1:]],
)
def test_a_small_batch_after_a_large_one_writes_little_state(
    site, awkward_tables, job, table
):
    rows = awkward_tables[table]
    site.deliver(rows.slice(0, len(rows) - 3))
    query = site.start(job).start(every=timedelta(milliseconds=100))
    try:
        query.processAllAvailable()
        before = count_rows_per_file(site.checkpoint)
        batches = len(query.recentProgress)
        site.deliver(rows.slice(len(rows) - 3))
        query.processAllAvailable()
    finally:
        query.stop()
    after = count_rows_per_file(site.checkpoint)
    assert sum(after[file] for file in after.keys() - before.keys()) <= 30
    small = [
        progress for progress in query.recentProgress[batches:] if progress.batchId > 0
    ]
    assert (
        sum(state.numRowsUpdated for one in small for state in one.stateOperators) <= 33
    )
