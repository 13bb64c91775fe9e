"""Tests for streaming job output and emission timing. All data, including logins, is synthetic."""

import json
import os
from datetime import timedelta

import pytest

from footfall.cli import JOBS, build_parser, find_queries, main
from footfall.plans.ingestion import (
    ingest_access_log,
    ingest_behavior,
    ingest_quarantine,
)
from footfall.plans.items import hot_items_live_subscription
from footfall.sinks.files import Location
from footfall.sources.feeds import FileFeed, TopicFeed, rename_kafka_columns
from footfall.sources.offsets import Subscription
from footfall.streaming.ads import AdBlacklistJob, AdStatisticsJob
from footfall.streaming.billing import AdBillingJob
from footfall.streaming.consumers import ConsumerGroupsJob
from footfall.streaming.ingestion import IngestBehaviorTopicJob, IngestLoginsJob
from footfall.streaming.intake import MalformedInputError
from footfall.streaming.job import JobError
from footfall.streaming.logins import LoginFailJob, LoginLockoutJob, LoginSequenceJob
from footfall.streaming.matching import AbandonedCartsJob
from footfall.streaming.rankings import (
    HotItemsFromLinesJob,
    HotItemsJob,
    HotPagesJob,
    LivePageReportsJob,
)
from footfall.streaming.totals import RunningSumJob
from footfall.streaming.traffic import (
    ApproxVisitorsJob,
    BitmapVisitorsJob,
    SlidingVisitorsJob,
    UniqueVisitorsJob,
)
from tests.awkward_shop import to_arrow_table
from tests.helpers import (
    StreamJobHarness,
    assert_rows,
    at,
    epoch,
    create_table_df,
    collect_tuples,
)

SECOND = timedelta(seconds=1)


def read_report_lines(harness):
    files = sorted(harness.output.glob("reports/*/part-*"))
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def messages(*views):
    """Build a behavior topic table from (offset, item ID, event time) tuples."""
    rows = [
        (0, n, at(n), f"1,{item},1,pv,{epoch(time)}".encode())
        for n, item, time in views
    ]
    return to_arrow_table("behavior_topic", rows)


def test_text_lines_are_numbered_by_file_and_line_across_splits_and_runs(spark, site):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    job = IngestLoginsJob(
        session, FileFeed(site.inbox, text=True), site.output, site.checkpoint
    )
    lines = [
        f"{n},192.0.2.1,fail,{epoch(200 * n)}" if n % 50 else "junk" for n in range(600)
    ]
    site.deliver(lines[:200], name="z.log")
    site.deliver(lines[200:400], name="a.log")
    job.catch_up()
    records = site.step(job, lines[400:])
    assert [row[:2] for row in records] == [(n, n) for n in range(600) if n % 50]
    expected = [(n, "junk", "too_few_fields") for n in range(0, 600, 50)]
    assert_rows(job.intake.quarantine.read(), expected)
    partitions = {path.name for path in site.output.glob("records/*/event_day=*")}
    assert partitions == {"event_day=2024-02-27", "event_day=2024-02-28"}


def test_ingestion_is_idempotent(spark, odd_shop, awkward_tables, tmp_path):
    records = collect_tuples(ingest_behavior(spark, odd_shop, tmp_path))
    assert_rows(ingest_behavior(spark, odd_shop, tmp_path), records)
    output_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("records", "quarantine")
    ]
    assert sum(df.count() for df in output_dfs) == len(awkward_tables["behavior_lines"])


def test_access_log_ingestion_uses_configured_time_zone(spark, site):
    site.deliver(["192.0.2.7 - - 27/02/2024:20:00:00 +0800 GET /a"])
    records = ingest_access_log(
        spark, "", text_dir=site.inbox, zone="Asia/Shanghai", strict=True
    )
    assert_rows(records, [(0, "192.0.2.7", None, at(0), "GET", "/a")])


def test_quarantine_reports_totals_per_log(spark, odd_shop, awkward_tables, tmp_path):
    rejected = collect_tuples(
        ingest_quarantine(spark, odd_shop, tmp_path).groupBy("log_name").count()
    )
    assert json.loads((tmp_path / "totals.json").read_text()) == {
        log: {"accepted": len(awkward_tables[log]) - n, "rejected": n}
        for log, n in rejected
    }


def test_strict_ingestion_fails_before_writing_and_can_resume_in_lenient_mode(site):
    site.deliver(["7,192.0.2.1,fail,1", "7,192.0.2.1,fail,soon"])
    strict_job = site.start(IngestLoginsJob, text=True, strict=True)
    with pytest.raises(MalformedInputError, match="bad_time"):
        strict_job.catch_up()
    assert strict_job.result().count() == 0
    assert site.start(IngestLoginsJob, text=True).catch_up().count() == 1


def test_redelivered_malformed_message_is_quarantined_once_with_raw_bytes(site):
    job = site.start(IngestBehaviorTopicJob)
    message = (3, 64, at(0), b"\xfe\xff")
    for _ in range(2):
        assert (
            site.step(job, to_arrow_table("behavior_topic", [message, message])) == []
        )
    assert_rows(job.intake.quarantine.read(), [(*message, "invalid_utf8")])


def test_window_is_emitted_on_close_and_updated_only_within_allowed_lateness(site):
    job = site.start(
        HotItemsJob, window=10 * SECOND, slide=10 * SECOND, disorder=SECOND, top=1
    )
    assert site.step(job, messages((0, 7, 1), (1, 9, 10))) == []
    assert site.step(job, messages((2, 9, 11))) == [(at(10), 1, 7, 1)]
    assert site.step(job, messages((3, 8, 2))) == [(at(10), 1, 7, 1)]
    revised = [(at(10), 1, 8, 2)]
    assert site.step(job, messages((4, 8, 3), (5, 9, 16), (6, 8, 4))) == revised
    assert_rows(job.finish(), [*revised, (at(20), 1, 9, 3)])
    assert [line for line in read_report_lines(site) if line.startswith("No")] == [
        "No1:  商品ID=7  浏览量=1",
        "No1:  商品ID=8  浏览量=2",
        "No1:  商品ID=9  浏览量=3",
    ]


def test_items_can_be_ranked_from_log_files(site):
    site.deliver([f"1,{item},1,pv,{epoch(0)}" for item in (4, 5, 5)])
    job = site.start(HotItemsFromLinesJob, text=True, window=SECOND, slide=SECOND)
    assert_rows(job.finish(), [(at(1), 1, 5, 2), (at(1), 2, 4, 1)])


def test_page_timestamps_are_parsed_and_reported_in_same_time_zone(site):
    site.deliver(["192.0.2.7 - - 27/02/2024:20:00:00 +0800 GET /"])
    job = site.start(
        HotPagesJob, text=True, window=SECOND, slide=SECOND, zone="Asia/Shanghai"
    )
    assert_rows(job.finish(), [(at(1), 1, "/", 1)])
    assert "时间: 2024-02-27 20:00:01.0" in read_report_lines(site)


def test_incompatible_feed_type_is_rejected(site):
    with pytest.raises(ValueError, match="text files hold log lines"):
        site.start(RunningSumJob, text=True).catch_up()


def test_consumer_group_starts_at_latest_offsets_and_then_resumes(spark, site):
    def get_first_window_views():
        subscription = Subscription(
            FileFeed(site.inbox), "ranking", site.folder / "commits"
        )
        ranking = hot_items_live_subscription(spark, "", site.output, subscription)
        return [row[2:] for row in collect_tuples(ranking) if row[0] == at(300)]

    site.deliver(messages((0, 6, 0)))
    assert get_first_window_views() == []
    site.deliver(messages((1, 7, 0), (2, 9, 301)))
    assert get_first_window_views() == [(7, 1)]
    site.deliver(messages((3, 7, 0)))
    assert get_first_window_views() == [(7, 2)]


def test_existing_group_with_new_checkpoint_resumes_without_gaps_or_duplicates(
    spark, site
):
    def consume_offsets(run_name, group="loader", start=None):
        feed = Subscription(
            FileFeed(site.inbox), group, site.folder / "commits", start or {0: 1}
        )
        records = (
            StreamJobHarness(spark, site.folder / run_name)
            .start(IngestBehaviorTopicJob, feed)
            .catch_up()
        )
        return sorted(offset for _, offset, *_ in collect_tuples(records))

    site.deliver(messages((0, 6, 0), (1, 6, 0), (2, 6, 0)))
    assert consume_offsets("first") == [1, 2]
    site.deliver(messages((2, 6, 0), (3, 6, 0), (5, 6, 0)))
    assert consume_offsets("second") == [3, 5]
    assert consume_offsets("third") == []
    assert consume_offsets("fourth", group="Loader", start="earliest") == [
        0,
        1,
        2,
        3,
        5,
    ]


def test_ranking_starts_from_offsets_committed_by_consumer_groups_job(spark, site):
    site.deliver(messages((0, 6, 0), (1, 6, 0), (2, 6, 0)))
    starting_offsets = {"ranking": {0: 1}, "at the end": {0: 3}, "past the end": {0: 4}}
    groups_job = site.start(ConsumerGroupsJob, starting_offsets=starting_offsets)
    assert sorted(collect_tuples(groups_job.catch_up())) == [
        ("at the end", 0, 3, False, 3, 0, 0),
        ("past the end", 0, 3, True, 3, 0, 0),
        ("ranking", 0, 1, False, 3, 2, 0),
    ]
    site.deliver(messages((3, 8, 0)))
    path_args = [
        "--output",
        f"{site.folder}/ranked",
        "--checkpoint",
        f"{site.folder}/resumed",
    ]
    source_args = [
        "--input",
        str(site.inbox),
        "--subscribe",
        "ranking",
        f"{site.output}/offsets",
    ]
    main(["job", "hot-items", *source_args, *path_args, "--until", "finished"], spark)
    ranking = spark.read.parquet(f"{site.folder}/ranked/ranking")
    assert set(collect_tuples(ranking.select("item_id", "views"))) == {(8, 1)}

    progress = site.step(
        groups_job, to_arrow_table("behavior_topic", [(1, 0, at(9), None)])
    )
    assert progress[-2:] == [
        ("ranking", 0, 1, False, 4, 3, 0),
        ("ranking", 1, 0, True, 1, 1, 1),
    ]


def test_late_file_with_month_old_mtime_is_ingested(site):
    job = site.start(IngestLoginsJob, text=True)
    site.step(job, logins("F"))
    site.deliver(logins("SS"), name="restored.log")
    os.utime(site.inbox / "restored.log", (epoch(-30 * 86_400),) * 2)
    assert job.catch_up().count() == 3


def test_each_late_request_that_changes_a_report_emits_a_revision(site):
    requests = [
        ("/a", 1),
        ("/a", 2),
        ("/z", 11),
        ("/b", 3),
        ("/b", 4),
        ("/b", 5),
        ("/a", 6),
    ]
    rows = [
        (seq, None, None, url, at(time), at(0))
        for seq, (url, time) in enumerate(requests)
    ]
    job = site.start(LivePageReportsJob, window=10 * SECOND, slide=10 * SECOND, top=1)
    revisions = site.step(job, to_arrow_table("access_log", rows))
    assert [
        (revision, report.splitlines()[2]) for _, revision, report in revisions
    ] == [
        (0, "Top1:  页面URL=/a 访问量=2"),
        (1, "Top1:  页面URL=/b 访问量=3"),
        (2, "Top1:  页面URL=/a 访问量=3"),
    ]


def test_kafka_options_and_records(spark):
    assert TopicFeed("broker.example:9092", "behavior", "ranking").options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.group.id": "ranking",
        "subscribe": "behavior",
        "startingOffsets": "latest",
    }
    resume_options = TopicFeed(
        "broker.example:9092", "behavior", "ranking", {0: 5}, 1000
    ).options()
    assert json.loads(resume_options["startingOffsets"]) == {"behavior": {"0": 5}}
    assert resume_options["maxOffsetsPerTrigger"] == "1000"

    schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    records = rename_kafka_columns(
        spark.createDataFrame([(b"x", "behavior", 2, 5, at(0))], schema)
    )
    assert records.dtypes == create_table_df(spark, "behavior_topic", []).dtypes
    assert collect_tuples(records) == [(2, 5, at(0), b"x")]


def test_kafka_consumer_group_commits_offsets_for_idle_partitions(spark, tmp_path):
    # Synthetic Spark offset log entry: version, batch metadata and offsets.
    (tmp_path / "0").write_text('v1\n{}\n{"behavior":{"0":12,"1":7}}')
    topic = TopicFeed("broker.example:9092", "behavior", "ranking")
    subscription = Subscription(topic, "ranking", tmp_path / "commits")
    base_dir = Location(spark, tmp_path)
    assert subscription.pinned(base_dir / "first.json").start == "latest"
    subscription.commit(
        create_table_df(spark, "behavior_topic", []), base_dir / "0", None
    )
    assert subscription.pinned(base_dir / "second.json").start == {0: 12, 1: 7}


def test_hourly_count_is_emitted_once_when_any_event_type_closes_the_window(site):
    job = site.start(UniqueVisitorsJob, text=True)
    assert site.step(job, [f"7,1,1,pv,{epoch(0)}", f"9,1,1,buy,{epoch(3600)}"]) == []
    lines = [
        f"007,1,1,pv,{epoch(1)}",
        f"8,1,1,pv,{epoch(2)}",
        f"9,1,1,buy,{epoch(3601)}",
    ]
    assert site.step(job, [*lines, f"10,1,1,pv,{epoch(3)}"]) == [(at(3600), 2)]
    assert_rows(job.finish(), [(at(3600), 2)])


def test_stored_bitmaps_and_counts_are_updated_incrementally(site):
    job = site.start(BitmapVisitorsJob, text=True, size_log2=6)
    site.step(job, [f"20,1,1,pv,{epoch(0)}", f"20,1,1,pv,{epoch(3600)}"])
    updates = site.step(job, [f"33,1,1,pv,{epoch(5)}", f"21,1,1,pv,{epoch(6)}"])
    assert [visitors for *_, visitors in updates] == [1, 1, 1, 2]
    assert_rows(job.counts.read(), [(at(3600), 2), (at(7200), 1)])
    assert_rows(
        job.bitmaps.visitors(timedelta(hours=1)), [(at(3600), 2), (at(7200), 1)]
    )


def test_blacklist_job_splits_clicks_includes_cap_in_warning_and_prints_both_outputs(
    site, capsys
):
    job = site.start(AdBlacklistJob, text=True, cap=2, console_rows=5)
    click = f"7,31,north,lakeside,{epoch(0)}"
    assert site.step(job, [click, "junk"]) == []
    expected_warnings = [(3, 7, 31, at(0), "Click over 2 times today.")]
    assert site.step(job, [click] * 3) == expected_warnings
    assert_rows(job.passed.read().select("seq"), [(0,), (2,)])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("passed, batch 0", "warnings, batch 1", "over 2 times")
    )


def test_ad_statistics_accepts_arbitrarily_late_clicks_without_duplicate_warnings(site):
    job = site.start(AdStatisticsJob, text=True, cap=1, window=SECOND, slide=SECOND)
    old, new = (f"7,31,north,lakeside,{epoch(time)}" for time in (0, 200_000))
    for lines in ([old, old], [new], [old, old.replace("7,", "8,", 1), new]):
        counts = site.step(job, lines)
    assert counts == [(at(1), "north", 2), (at(200_001), "north", 1)]
    assert_rows(job.warnings.read().select("seq", "user_id"), [(1, 7), (5, 7)])


def test_billing_days_never_reopen_and_their_state_is_evicted_across_restarts(
    spark, site
):
    def run_batch(*clicks):
        rows = [
            (seq, user, 31, None, None, None, at(43_200 + time))
            for seq, user, time in clicks
        ]
        return site.step(
            site.start(AdBillingJob, cap=2), to_arrow_table("ad_click_log", rows)
        )

    today, tomorrow = at(0).date(), at(43_200).date()
    assert run_batch((0, 7, -3), (1, 7, -2), (2, 8, -1)) == [(today, 31, 3, 0, 0)]
    assert run_batch((3, 7, -1), (4, None, 0), (5, 7, -1)) == [
        (today, 31, 3, 1, 1),
        (tomorrow, 31, 1, 0, 0),
    ]
    assert run_batch((6, 7, -300_000), (7, 7, 1), (8, 7, 2))[1] == (
        tomorrow,
        31,
        2,
        2,
        1,
    )

    billing = site.start(AdBillingJob, cap=2).billing
    assert_rows(billing.passed.read().select("seq"), [(0,), (1,), (2,), (5,), (6,)])
    assert_rows(
        billing.warnings.read().select("seq", "billing_day"),
        [(3, today), (7, tomorrow)],
    )
    assert (
        spark.read.format("statestore").load(f"{billing.checkpoint}/stream").count()
        == 1
    )


def test_state_is_stored_only_for_billing_days_that_span_batches(spark, site):
    def run_batch(*clicks):
        rows = [
            (seq, user, 31, None, None, None, at(time)) for seq, user, time in clicks
        ]
        return site.step(
            site.start(AdBillingJob, cap=2), to_arrow_table("ad_click_log", rows)
        )

    def read_days_in_state():
        batch_id = billing.totals.batch_ids()[-1]
        reader = spark.read.format("statestore").option("batchId", batch_id)
        return reader.load(f"{billing.checkpoint}/stream").select("key.midnight")

    billing = site.start(AdBillingJob, cap=2).billing
    days = day1, day2, day3, day4 = [43_200 + 86_400 * day for day in range(4)]
    run_batch((0, 7, day1), (1, 7, day2), (2, 7, day3 - 1e-6))
    assert_rows(read_days_in_state(), [(at(day2),)])
    run_batch(
        (3, 7, day2),
        (4, 7, day3),
        (5, 7, day1),
        (6, 7, day3),
        (7, 7, day3),
        (8, 7, day4),
    )
    assert_rows(read_days_in_state(), [(at(day2),), (at(day4),)])

    daily_totals = [(1, 0, 0), (2, 1, 1), (2, 2, 1), (2, 1, 1)]
    expected = [(at(day).date(), 31, *row) for day, row in zip(days, daily_totals)]
    assert run_batch((9, 7, day4), (10, 7, day4), (11, None, day4 + 86_400)) == expected
    assert_rows(billing.warnings.read().select("seq"), [(3,), (6,), (10,)])


@pytest.mark.parametrize("batch_limit", [None, 1], ids=["backfill", "live"])
def test_billing_counts_duplicates_and_null_timestamps_but_skips_null_keys(
    site, batch_limit
):
    clicks = [
        (0, 7, 31, None),
        (1, None, 31, at(0)),
        (2, 7, None, at(0)),
        *[(3, 7, 31, at(1))] * 4,
    ]
    rows = [(seq, user, ad, None, None, None, time) for seq, user, ad, time in clicks]
    click_log = to_arrow_table("ad_click_log", rows)
    site.deliver(click_log.slice(0, 0), click_log)
    job = site.start(AdBillingJob, FileFeed(site.inbox, batch_limit=batch_limit), cap=2)
    assert_rows(job.finish(), [(None, 31, 1, 0, 0), (at(0).date(), 31, 2, 2, 1)])
    assert_rows(job.billing.passed.read().select("seq"), [(0,), (3,), (3,)])
    assert_rows(job.billing.warnings.read().select("seq"), [(3,)])


def test_sliding_visitors_backfill_scans_source_once(site):
    site.deliver(
        to_arrow_table("user_behavior", [(0, 7, 4001, 12, "pv", at(0), at(0))])
    )
    job = site.start(SlidingVisitorsJob, FileFeed(site.inbox))
    assert_rows(job.finish(), [(at(300 * step), 1, 1) for step in range(1, 13)])
    assert job.stream()._jdf.queryExecution().analyzed().collectLeaves().size() == 1


@pytest.mark.parametrize("run", ["backfill", "file by file", "resumed"])
def test_sliding_visitors_counts_duplicate_and_late_views_but_skips_nulls(site, run):
    def deliver_events(*events):
        rows = [
            (0, user, None, None, behavior, time, at(0))
            for user, behavior, time in events
        ]
        site.deliver(to_arrow_table("user_behavior", rows))

    feed = FileFeed(site.inbox, batch_limit=1 if run == "file by file" else None)
    job = site.start(SlidingVisitorsJob, feed, window=2 * SECOND, slide=SECOND)
    deliver_events(
        *[(7, "pv", at(1))] * 2, (None, "pv", at(1)), (8, "pv", None), (8, None, at(1))
    )
    if run == "resumed":
        job.catch_up()
    deliver_events((7, "pv", at(0)), (8, "pv", at(2)), (9, "PV", at(2)))
    assert_rows(
        job.finish(), [(at(1), 1, 1), (at(2), 1, 3), (at(3), 2, 3), (at(4), 1, 1)]
    )


def logins(outcome_codes, start=0):
    outcomes = {"F": "fail", "S": "success"}
    return [
        f"7,192.0.2.1,{outcomes[code]},{epoch(start + n)}"
        for n, code in enumerate(outcome_codes)
    ]


def test_out_of_order_success_within_watermark_delay_separates_two_failures(site):
    job = site.start(LoginFailJob, text=True)
    assert site.step(job, logins("F") + logins("FF", start=2)) == []
    assert site.step(job, logins("S", start=1)) == []
    assert_rows(job.finish(), [(1, 7, at(2), at(3), "login fail")])


def test_partial_match_is_retained_without_buffering_all_later_events(spark, site):
    job = site.start(LoginSequenceJob, text=True)
    assert site.step(job, logins("S" * 50 + "FF" + "S" * 200)) == []
    assert spark.read.parquet(f"{site.checkpoint}/undecided").count() < 20
    warnings = site.step(job, logins("FSSSS", start=900))
    assert [row[:2] for row in warnings] == [(50, False), (50, True)]


def make_login_events(*rows):
    return to_arrow_table(
        "login_log", [(seq, 7, None, outcome, at(t), at(t)) for seq, outcome, t in rows]
    )


def test_failures_two_hours_late_immediately_trigger_and_update_lockout(site):
    job = site.start(LoginLockoutJob)
    assert (
        site.step(
            job, make_login_events(*[(n, "success", 7200 + n) for n in range(20)])
        )
        == []
    )
    late_failures = [(20 + n, "fail", 2 * n) for n in range(5)]
    assert site.step(job, make_login_events(*late_failures)) == [
        (20, 7, at(0), 24, at(8))
    ]
    assert site.step(job, make_login_events((25, "fail", 1))) == [
        (20, 7, at(0), 23, at(6))
    ]
    assert_rows(
        job.lockouts.read_batches([2]).select("first_seq", "deleted"), [(20, False)]
    )


def test_late_success_retracts_lockout(site):
    job = site.start(LoginLockoutJob, failures=2)
    lockout = [(0, 7, at(0), 1, at(2))]
    assert site.step(job, make_login_events((0, "fail", 0), (1, "fail", 2))) == lockout
    assert site.step(job, make_login_events((2, "fail", 3))) == lockout
    assert job.lockouts.read_batches([1]).count() == 0
    assert site.step(job, make_login_events((3, "success", 1))) == [
        (1, 7, at(2), 2, at(3))
    ]


def test_abandoned_cart_is_emitted_at_deadline_and_retracted_by_late_purchase(site):
    def make_event(seq, item, behavior, time):
        return to_arrow_table(
            "user_behavior", [(seq, 7, item, 1, behavior, at(time), at(time))]
        )

    job = site.start(AbandonedCartsJob)
    assert site.step(job, make_event(0, 1, "cart", 0)) == []
    assert site.step(job, make_event(1, 1, "buy", 1800)) == [(0, 7, 1, at(0))]
    assert site.step(job, make_event(2, 1, "buy", 1799)) == []


def test_visitor_sketches_accumulate_across_restarts(site):
    for users in (range(30), range(20, 50)):
        views = to_arrow_table(
            "user_behavior", [(n, n, 1, 1, "pv", at(n), at(n)) for n in users]
        )
        counts = site.step(site.start(ApproxVisitorsJob), views)
    assert counts == [(at(3600), 60, 50)]


def test_running_job_processes_files_as_they_arrive(site):
    job = site.start(RunningSumJob)
    site.deliver(to_arrow_table("keyed_values", [(0, 1, 10), (1, 2, -4)]))
    query = job.start(every=SECOND / 10)
    try:
        query.processAllAvailable()
        site.deliver(to_arrow_table("keyed_values", [(2, 1, None), (3, 1, 6)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [(0, 1, 10), (1, 2, -4), (2, 1, 10), (3, 1, 16)])


def test_checkpoint_rejects_changed_settings_mismatched_output_and_input_after_finish(
    site,
):
    job = site.start(UniqueVisitorsJob, text=True)
    site.step(job, [f"7,1,1,pv,{epoch(0)}"])
    with pytest.raises(JobError, match="was made with"):
        site.start(UniqueVisitorsJob, text=True, window=SECOND).catch_up()
    other_dir = site.folder / "other"
    for output, checkpoint in ((site.output, other_dir), (other_dir, site.checkpoint)):
        with pytest.raises(JobError, match="not written from"):
            UniqueVisitorsJob(site.spark, job.feed, output, checkpoint).catch_up()
    assert (
        collect_tuples(job.finish()) == collect_tuples(job.finish()) == [(at(3600), 1)]
    )
    with pytest.raises(JobError, match="was finished"):
        job.catch_up()


def test_cli_runs_job_on_single_file(spark, site):
    site.deliver(logins("FFSF") + logins("F", start=9), name="logins [1].log")
    path_args = ["--output", str(site.output), "--checkpoint", str(site.checkpoint)]
    options = [
        "--text",
        f"{site.inbox}/logins [1].log",
        "--within",
        "10s",
        "--until",
        "finished",
    ]
    main(["job", "login-fail", *path_args, *options], spark)
    assert_rows(
        spark.read.parquet(f"{site.output}/warnings").select("first_seq"), [(0,), (3,)]
    )


def test_cli_runs_query(spark, odd_shop, tmp_path, capsys):
    main(
        ["query", "traffic_rollup", "--data", odd_shop, "--output", str(tmp_path)],
        spark,
    )
    assert "period_start" in capsys.readouterr().out
    assert (tmp_path / "traffic" / "event_day=2024-03-01").is_dir()


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for command in [["job", name] for name in JOBS] + [
        ["query", name] for name in find_queries()
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "--output" in capsys.readouterr().out
