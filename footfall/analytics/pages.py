"""Top URLs by request count, and the effect of late requests on the ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_sort,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    unix_micros,
    when,
)

from footfall.analytics.events import filter_not_null
from footfall.functions.reports import PAGE_LINE_TEMPLATE, render_report
from footfall.functions.times import MILLISECOND, MINUTE, SECOND, floor_div, to_micros
from footfall.operators.lateness import LatenessPolicy, add_event_clock
from footfall.operators.sliding import (
    SlidingWindow,
    build_row_spans,
    split_spans,
    count_per_window,
    rank_per_window,
)
from footfall.operators.timeline import PrecedingMin, RunningCount, RunningSum, Timeline
from footfall.sinks.scratch import Stage

PAGE_WINDOW = SlidingWindow(10 * MINUTE, 5 * SECOND)
PAGE_LATENESS_POLICY = LatenessPolicy(disorder=SECOND, lateness=MINUTE)
TOP_PAGES = 3

# Result versions of a window's counts: as first emitted, and including all accepted late requests.
FIRST, FINAL = "first", "final"
RESULT_VERSION_WEIGHT_COLUMNS = {FIRST: "on_time", FINAL: "weight"}


def requests(access_log: DataFrame) -> DataFrame:
    """Return requests with a non-null URL and timestamp, regardless of method or IP address."""
    return filter_not_null(access_log, "url", "ts").select("seq", "url", "ts")


def page_view_counts(
    access_log: DataFrame, window: SlidingWindow = PAGE_WINDOW
) -> DataFrame:
    """Count requests per URL and sliding window."""
    spans = build_row_spans(requests(access_log), ["url"], window)
    return count_per_window(spans, ["url"], window, "requests")


def rank_pages(
    access_log: DataFrame, window: SlidingWindow = PAGE_WINDOW, top_n: int = TOP_PAGES
) -> DataFrame:
    """Return the ``top_n`` most requested URLs per sliding window, with ties ordered by URL."""
    spans = build_row_spans(requests(access_log), ["url"], window)
    return rank_per_window(spans, "url", window, "requests", top_n)


def format_page_reports(
    ranking: DataFrame, group_cols: Sequence[str] = (), zone: str = "UTC"
) -> DataFrame:
    """Format a page ranking as one console report per window and group, with times in ``zone``."""
    report = render_report(PAGE_LINE_TEMPLATE, "url", "requests", zone)
    return ranking.groupBy("window_end", *group_cols).agg(report.alias("report"))


def build_result_version_spans(
    requests_df: DataFrame, window: SlidingWindow, policy: LatenessPolicy
) -> DataFrame:
    """Build window spans with a total ``weight`` and its ``on_time`` portion.

    ``requests_df`` must have a ``clock`` column. Both result versions share a request's span. Only
    late requests get a second span, covering the windows they revise.
    """
    is_late = col("is_late")
    first = when(is_late, policy.first_accepted(window)).otherwise(
        policy.first_on_time(window)
    )
    last = when(is_late, policy.last_closed(window)).otherwise(window.last())
    exploded = requests_df.withColumn("is_late", explode(lit([False, True])))
    spans = build_row_spans(exploded, ["url", "is_late"], window, first, last)
    return spans.withColumn("on_time", when(is_late, 0).otherwise(col("weight"))).drop(
        "is_late"
    )


def audit_lateness(
    access_log: DataFrame,
    window: SlidingWindow = PAGE_WINDOW,
    policy: LatenessPolicy = PAGE_LATENESS_POLICY,
) -> DataFrame:
    """Count the windows that each request is on time for, revises, or misses."""

    def count_windows_from(first: Column) -> Column:
        return greatest(window.last() + 1 - first, lit(0)).cast("int")

    on_time = count_windows_from(policy.first_on_time(window))
    accepted = count_windows_from(policy.first_accepted(window))
    lag_ms = floor_div(col("clock") - unix_micros("ts"), to_micros(MILLISECOND))
    return add_event_clock(requests(access_log).drop("url")).select(
        "seq",
        greatest(lag_ms, lit(0)).alias("behind_ms"),
        on_time.alias("on_time"),
        (accepted - on_time).alias("revised"),
        (count_windows_from(window.first()) - accepted).alias("missed"),
    )


def compute_count_revisions(
    access_log: DataFrame,
    window: SlidingWindow = PAGE_WINDOW,
    policy: LatenessPolicy = PAGE_LATENESS_POLICY,
) -> DataFrame:
    """Return the corrected count for each late request and already emitted window it revises."""
    late_requests = add_event_clock(requests(access_log)).filter(
        policy.first_on_time(window) > window.first()
    )
    late_requests = Stage(late_requests).rows
    # To get on-time counts, subtract each late request from the windows that closed before it came.
    closed_spans = build_row_spans(
        late_requests, ["url"], window, last=policy.last_closed(window)
    )
    on_time_spans = build_row_spans(requests(access_log), ["url"], window).union(
        closed_spans.withColumn("weight", -col("weight"))
    )
    return compute_corrected_counts(
        build_late_spans(late_requests, window, policy), on_time_spans, window, policy
    )


def build_late_spans(
    requests_df: DataFrame, window: SlidingWindow, policy: LatenessPolicy
) -> DataFrame:
    """Return the span of closed windows each request revises, if any. Requires ``clock``."""
    first = policy.first_accepted(window)
    last = policy.last_closed(window)
    spans = requests_df.select("seq", "url", first.alias("first"), last.alias("last"))
    return spans.filter(col("first") <= col("last"))


def compute_corrected_counts(
    late_spans: DataFrame,
    base_spans: DataFrame,
    window: SlidingWindow,
    policy: LatenessPolicy,
) -> DataFrame:
    """Return the count per URL and window after each late request, starting from ``base_spans``.

    ``late_spans`` comes from :func:`build_late_spans`. The event clock is monotonic, so all of a
    window's on-time requests arrive before any late one. A corrected count is therefore the base
    count plus the running count of late requests.
    """
    revisions = late_spans.withColumn(
        "number", explode(sequence("first", "last"))
    ).select(
        window.end(col("number")).alias("window_end"),
        "url",
        lit(1).alias("is_late"),
        "seq",
        lit(1).cast("long").alias("requests"),
    )

    block_size = -(-policy.lateness // window.slide) + 1
    revised_blocks = (
        split_spans(late_spans, block_size).select("url", "block").distinct()
    )
    affected_spans = split_spans(base_spans, block_size).join(
        revised_blocks, ["url", "block"], "left_semi"
    )
    base_counts = count_per_window(
        affected_spans, ["url"], window, "requests"
    ).withColumns({"is_late": lit(0), "seq": lit(0).cast("long")})

    timeline = Timeline.of(
        revisions.unionByName(base_counts),
        ["window_end", "url"],
        ["is_late", "seq"],
        like=revisions,
    )
    corrected = timeline.scan(requests=RunningSum(col("requests"))).rows
    return corrected.filter(col("is_late") == 1).select(
        "seq", "window_end", "url", "requests"
    )


def compute_ranking_changes(
    base_ranking: DataFrame, corrections: DataFrame, top_n: int
) -> DataFrame:
    """Return a window's ranking after each correction that changes it. ``change`` starts at 1.

    Counts only increase, so rank 1 is the highest count so far. At each rank, the current entry is
    compared with a candidate, and the lower-ranked one becomes the candidate for the next rank.
    Each rank is thus one running minimum over negated counts, which can be parallelized across
    tasks regardless of how many corrections a window has.
    """
    entries = base_ranking.select(
        lit(0).alias("is_late"),
        col("rank_no").alias("seq"),
        "window_end",
        "url",
        "requests",
    ).unionByName(corrections.withColumn("is_late", lit(1)))
    timeline = Timeline.of(entries, ["window_end"], ["is_late", "seq"])
    entry = struct((-col("requests")).alias("behind"), "url")
    candidate, ranked_entries = entry, []
    for rank_index in range(top_n):
        timeline = timeline.scan(**{f"holder{rank_index}": PrecedingMin(candidate)})
        previous_entry = col(f"holder{rank_index}")
        other_url_entry = when(previous_entry["url"] != col("url"), previous_entry)
        ranked_entries.append(other_url_entry)
        candidate = get(
            array_sort(array_compact(array(entry, *ranked_entries))), rank_index + 1
        )
    ranking = F.slice(
        array_sort(array_compact(array(entry, *ranked_entries))), 1, top_n
    )
    is_change = (col("is_late") == 1) & array_contains(ranking, entry)
    changes = timeline.scan(change=RunningCount(is_change)).rows.filter(is_change)
    return changes.select("window_end", "change", posexplode(ranking)).select(
        "window_end",
        "change",
        (col("pos") + 1).alias("rank_no"),
        "col.url",
        (-col("col.behind")).alias("requests"),
    )


def find_revised_ranks(
    access_log: DataFrame,
    window: SlidingWindow = PAGE_WINDOW,
    policy: LatenessPolicy = PAGE_LATENESS_POLICY,
    top_n: int = TOP_PAGES,
) -> DataFrame:
    """Return the ranks where late requests changed the URL from the one first emitted."""
    spans = build_result_version_spans(
        add_event_clock(requests(access_log)), window, policy
    )
    rankings = rank_per_window(
        spans, "url", window, "requests", top_n, editions=RESULT_VERSION_WEIGHT_COLUMNS
    )
    pivoted = rankings.groupBy("window_end", "rank_no").agg(
        *[
            F.max(when(col("edition") == version, col(name))).alias(f"{version}_{name}")
            for version in (FIRST, FINAL)
            for name in ("url", "requests")
        ]
    )
    return pivoted.filter(~col("first_url").eqNullSafe(col("final_url")))
