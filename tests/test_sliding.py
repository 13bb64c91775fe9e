"""Span-based counts match Spark's built-in sliding window aggregations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from footfall.analytics import items, pages
from footfall.operators.lateness import add_event_clock
from footfall.operators.sliding import (
    SlidingWindow,
    count_per_block,
    compute_changed_counts,
    build_distinct_spans,
    build_row_spans,
    split_spans,
    explode_blocks,
    count_per_window,
    rank_per_window,
)
from footfall.sinks.text import store_reports
from footfall.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    at,
    create_table_df,
    get_physical_plan,
    collect_tuples,
)

WINDOW_SPECS = [(60, 5), (120, 2), (75, 2), (60, 60), (10, 5), (35, 5), (25, 10)]


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(5)
    rows = [
        (
            int(rng.paretovariate(0.7)),
            rng.randrange(9),
            at(rng.randrange(-800, 800) / 2),
        )
        for _ in range(1500)
    ]
    return spark.createDataFrame(rows, "key bigint, member bigint, ts timestamp")


def make_sliding_window(size, slide):
    return SlidingWindow(timedelta(seconds=size), timedelta(seconds=slide))


def count_with_builtin_window(df, size, slide, count_expr):
    window = F.window("ts", f"{size} seconds", f"{slide} seconds")
    return (
        df.groupBy(window, "key")
        .agg(count_expr.alias("n"))
        .select("window.end", "key", "n")
    )


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
def test_counts_and_rankings(events, size, slide):
    window = make_sliding_window(size, slide)
    expected = count_with_builtin_window(events, size, slide, count("*"))
    spans_df = build_row_spans(events, ["key"], window)
    assert_rows(
        count_per_window(spans_df, ["key"], window, "n"), collect_tuples(expected)
    )

    rank = (
        row_number()
        .over(Window.partitionBy("end").orderBy(desc("n"), "key"))
        .alias("rank")
    )
    top_n_df = expected.select("end", rank, "key", "n").filter("rank <= 4")
    assert_rows(
        rank_per_window(spans_df, "key", window, "n", 4), collect_tuples(top_n_df)
    )


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
def test_result_versions_are_ranked_independently(events, size, slide):
    window = make_sliding_window(size, slide)
    in_subset = (col("key") + col("member")) % 3 == 0
    spans_df = build_row_spans(events, ["key", "member"], window)
    spans_df = spans_df.withColumn("part", when(in_subset, col("weight")).otherwise(0))
    ranking_df = rank_per_window(
        spans_df, "key", window, "n", 4, editions={"a": "part", "b": "weight"}
    )

    rank = (
        row_number()
        .over(Window.partitionBy("end").orderBy(desc("n"), "key"))
        .alias("rank")
    )
    subset_df, full_df = (
        count_with_builtin_window(df, size, slide, count("*")).select(
            "end", lit(version), rank, "key", "n"
        )
        for version, df in (("a", events.filter(in_subset)), ("b", events))
    )
    assert_rows(
        ranking_df, collect_tuples(subset_df.union(full_df).filter("rank <= 4"))
    )


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
def test_distinct_counts(events, size, slide):
    window = make_sliding_window(size, slide)
    counts_df = count_per_window(
        build_distinct_spans(events, ["key"], "member", window), ["key"], window, "n"
    )
    assert_rows(
        counts_df,
        collect_tuples(
            count_with_builtin_window(events, size, slide, count_distinct("member"))
        ),
    )


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
def test_exploded_block_counts_match_builtin_window(events, size, slide):
    window = make_sliding_window(size, slide)
    counts_df = explode_blocks(count_per_block(events, ["key"], window), window, "n")
    expected = collect_tuples(
        count_with_builtin_window(events, size, slide, count("*"))
    )
    assert_rows(counts_df.select("window_end", "key", "n"), expected)


def test_only_changed_counts_are_emitted(events):
    window = make_sliding_window(60, 5)
    is_new = col("member") == 0
    new_df, stored_df = (
        split_spans(
            build_row_spans(events.filter(condition), ["key"], window), window.overlap
        )
        for condition in (is_new, ~is_new)
    )
    previous_counts_df = count_with_builtin_window(
        events.filter(~is_new), 60, 5, count("*")
    )
    expected = count_with_builtin_window(events, 60, 5, count("*")).subtract(
        previous_counts_df
    )
    assert_rows(
        compute_changed_counts(new_df, stored_df, ["key"], window, "n"),
        collect_tuples(expected),
    )


@pytest.mark.parametrize(("size", "slide"), [(5, 10), (5, 0), (-5, -5)])
def test_invalid_windows_are_rejected(size, slide):
    with pytest.raises(ValueError):
        make_sliding_window(size, slide)


def test_item_ranking_reads_three_columns_and_shuffles_three_times(spark, small_shop):
    plan = get_physical_plan(
        items.rank_items(read_table(spark, small_shop, "user_behavior"))
    )
    assert "EqualTo(behavior,pv)" in plan
    assert "struct<item_id:bigint,behavior:string,ts:timestamp>" in plan
    assert plan.count("Exchange") == 3


def test_page_ranking_versions_share_spans_and_four_shuffles(spark):
    rows = [(seq, None, "GET", f"/{seq}", at(seq), at(seq)) for seq in range(20)]
    log_df = create_table_df(spark, "access_log", rows)
    with_clock_df = add_event_clock(pages.requests(log_df))
    assert (
        pages.build_result_version_spans(
            with_clock_df, pages.PAGE_WINDOW, pages.PAGE_LATENESS_POLICY
        ).count()
        == 20
    )
    assert get_physical_plan(pages.find_revised_ranks(log_df)).count("Exchange") == 4


def make_views_df(spark, item_ids):
    rows = [(seq, 1, item, 1, "pv", at(0), at(0)) for seq, item in enumerate(item_ids)]
    return create_table_df(spark, "user_behavior", rows)


def test_view_on_window_boundary_belongs_to_next_twelve_windows(spark):
    expected = [(at(300 * step), 9, 1) for step in range(1, 13)]
    assert_rows(items.count_item_views(make_views_df(spark, [9])), expected)


def test_ties_are_broken_by_lowest_item_id(spark):
    ranking_df = items.rank_items(make_views_df(spark, [6, 5, 4, 3, 2, 1, 9, 9]))
    first_window_df = ranking_df.filter(col("window_end") == at(300)).drop("window_end")
    assert_rows(
        first_window_df, [(1, 9, 2), (2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 4, 1)]
    )


def test_item_reports_are_written_as_text_in_order(spark, tmp_path):
    reports_df = items.format_item_reports(
        items.rank_items(make_views_df(spark, [7, 7, -2]))
    )
    texts = [
        text
        for _, text in sorted(collect_tuples(store_reports(reports_df, str(tmp_path))))
    ]
    assert texts[0] == (
        "====================================\n"
        "时间: 2024-02-27 12:05:00.0\n"
        "No1:  商品ID=7  浏览量=2\n"
        "No2:  商品ID=-2  浏览量=1\n"
        "====================================\n\n"
    )
    files = sorted((tmp_path / "text").glob("part-*"))
    assert "".join(file.read_text(encoding="utf-8") for file in files) == "".join(texts)


def test_reports_can_show_local_time(spark):
    reports_df = items.format_item_reports(
        items.rank_items(make_views_df(spark, [7])), zone="Asia/Shanghai"
    )
    assert "时间: 2024-02-27 20:05:00.0\n" in min(collect_tuples(reports_df))[1]


def test_page_reports_preserve_urls_and_fractional_seconds(spark):
    log_df = create_table_df(
        spark, "access_log", [(1, None, "GET", "/a%sb", at(0), at(0))]
    )
    ((_, text),) = collect_tuples(
        pages.format_page_reports(
            pages.rank_pages(log_df, make_sliding_window(0.25, 0.25))
        )
    )
    assert text.splitlines()[1:3] == [
        "时间: 2024-02-27 12:00:00.25",
        "Top1:  页面URL=/a%sb 访问量=1",
    ]
