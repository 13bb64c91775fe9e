"""DuckDB SQL versions of the page queries."""

from footfall.plans import common_sql as sql
from footfall.plans.common_sql import MINUTE, SECOND

_WINDOW = (10 * MINUTE, 5 * SECOND)
_REQUESTS = sql.assign_windows(
    sql.add_event_clock(sql.records("access_log", "url", "ts")), *_WINDOW
)
_ON_TIME = sql.arrived_within(SECOND)
_REVISION_KEYS = "window_end, seq"
_ACCEPTED = sql.arrived_within(61 * SECOND)


def _rank_pages(windowed_sql: str, where: str = "true") -> str:
    return sql.ranking(
        sql.counts(windowed_sql, "url", "requests", where), "url", "requests", 3
    )


def _format_reports(ranking_sql: str, group_by: str = "window_end") -> str:
    return f"""
        SELECT {group_by}, concat_ws(
            chr(10),
            repeat('=', 36),
            '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0'),
            string_agg(
                concat('Top', rank_no, ':  页面URL=', url, ' 访问量=', requests),
                chr(10) ORDER BY rank_no
            ),
            repeat('=', 36),
            chr(10)
        ) AS report
        FROM ({ranking_sql}) GROUP BY {group_by}
    """


PAGE_VIEW_COUNTS = sql.counts(_REQUESTS, "url", "requests")

HOT_PAGES = _rank_pages(_REQUESTS)

HOT_PAGES_REPORT = _format_reports(HOT_PAGES)

HOT_PAGES_FROM_LINES = _rank_pages(
    sql.assign_windows(
        sql.add_event_clock(sql.filter_well_formed(sql.ACCESS_LINES)), *_WINDOW
    ),
    _ACCEPTED,
)

LATE_REQUEST_AUDIT = f"""
    SELECT seq, greatest(coalesce(clock - t, 0), 0) // 1000 AS behind_ms,
        CAST(count_if({_ON_TIME}) AS INT) AS on_time,
        CAST(count_if({_ACCEPTED} AND NOT {_ON_TIME}) AS INT) AS revised,
        CAST(count_if(NOT {_ACCEPTED}) AS INT) AS missed
    FROM {_REQUESTS} GROUP BY ALL
"""

PAGE_COUNT_REVISIONS = f"""
    SELECT seq, window_end, url, count(*) OVER (PARTITION BY w, url ORDER BY seq) AS requests
    FROM {_REQUESTS} WHERE {_ACCEPTED} QUALIFY NOT {_ON_TIME}
"""

HOT_PAGES_REVISED_WINDOWS = f"""
    SELECT window_end, rank_no, a.url AS first_url, a.requests AS first_requests,
        b.url AS final_url, b.requests AS final_requests
    FROM ({_rank_pages(_REQUESTS, _ACCEPTED)}) b
    LEFT JOIN ({_rank_pages(_REQUESTS, _ON_TIME)}) a USING (window_end, rank_no)
    WHERE a.url IS DISTINCT FROM b.url
"""

_COUNTS_AFTER_LATE_REQUESTS = f"""
    SELECT window_end, late.seq, late.url AS late_url, counted.url, count(*) AS requests
    FROM (SELECT * FROM {_REQUESTS} WHERE {_ACCEPTED} AND NOT {_ON_TIME}) late
    JOIN (SELECT * FROM {_REQUESTS} WHERE {_ACCEPTED}) counted USING (window_end)
    WHERE counted.seq <= late.seq GROUP BY ALL
"""

_CHANGED_RANKINGS = f"""
    SELECT * FROM ({sql.ranking(_COUNTS_AFTER_LATE_REQUESTS, "url", "requests", 3, _REVISION_KEYS)})
    QUALIFY bool_or(url = late_url) OVER (PARTITION BY window_end, seq)
"""

PAGE_REPORT_EDITIONS = f"""
    SELECT window_end, 0 AS revision, report FROM ({_format_reports(_rank_pages(_REQUESTS, _ON_TIME))})
    UNION ALL
    SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY seq) AS INT), report
    FROM ({_format_reports(_CHANGED_RANKINGS, _REVISION_KEYS)})
"""
