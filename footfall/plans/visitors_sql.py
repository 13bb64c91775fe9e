"""The visitor queries in plain DuckDB SQL."""

from footfall.plans import common_sql as sql
from footfall.plans.common_sql import DAY, HOUR, MINUTE

_VIEWS = sql.views("user_id", "ts")
_HOURLY = sql.assign_windows(_VIEWS, HOUR, HOUR)
_HOURLY_LINES = sql.assign_windows(
    sql.add_event_clock(sql.filter_well_formed(sql.BEHAVIOR_LINES)), HOUR, HOUR
)
_ON_TIME = sql.arrived_within(500_000)


def _count_bitmap_visitors(period: int) -> str:
    return f"""
        SELECT window_end, count(DISTINCT {sql.position()}) AS visitors
        FROM {sql.assign_windows(_VIEWS, period, period)} GROUP BY ALL
    """


def _count_running_visitors(views: str, order_by: str) -> str:
    return f"""
        SELECT seq, window_end, bit_position,
            count(DISTINCT bit_position) OVER (PARTITION BY w ORDER BY {order_by}) AS visitors
        FROM (SELECT *, {sql.position()} AS bit_position FROM {views} WHERE behavior = 'pv')
    """


UNIQUE_VISITORS = f"""
    SELECT window_end, count(DISTINCT user_id) AS visitors FROM {_HOURLY} GROUP BY ALL
"""

BITMAP_VISITORS = _count_bitmap_visitors(HOUR)

BITMAP_VISITORS_BY_GRAIN = f"""
    SELECT 'hour' AS grain, * FROM ({_count_bitmap_visitors(HOUR)})
    UNION ALL SELECT 'day', * FROM ({_count_bitmap_visitors(DAY)})
"""

BITMAP_SIZE_ERROR = f"""
    SELECT window_end, size_log2, count(DISTINCT user_id) AS exact_visitors,
        count(DISTINCT {sql.position("size_log2")}) AS bitmap_visitors,
        exact_visitors - bitmap_visitors AS undercount
    FROM (SELECT *, unnest([8, 12, 16, 20, 29]) AS size_log2 FROM {_HOURLY})
    GROUP BY window_end, size_log2
"""

RUNNING_VISITORS = _count_running_visitors(_HOURLY, "t, seq")

RUNNING_VISITORS_FROM_LINES = f"""
    SELECT seq, window_end, visitors FROM ({_count_running_visitors(_HOURLY_LINES, "seq")})
"""

UNIQUE_VISITORS_FROM_LINES = f"""
    SELECT window_end, count(DISTINCT user_id) AS visitors
    FROM {_HOURLY_LINES} WHERE behavior = 'pv' AND {_ON_TIME} GROUP BY ALL
"""

UNIQUE_VISITORS_LATE_LOSS = f"""
    SELECT window_end, count(DISTINCT user_id) AS visitors,
        count(DISTINCT user_id) FILTER ({_ON_TIME}) AS live_visitors,
        visitors - live_visitors AS lost_visitors,
        count(*) FILTER (NOT {_ON_TIME}) AS late_views
    FROM {sql.assign_windows(sql.add_event_clock(sql.records("user_behavior", "ts")), HOUR, HOUR)}
    WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY window_end
"""

SLIDING_VISITORS = f"""
    SELECT window_end, count(DISTINCT user_id) AS visitors, count(*) AS views
    FROM {sql.assign_windows(_VIEWS, HOUR, 5 * MINUTE)} GROUP BY ALL
"""

VISITOR_RETENTION = f"""
    WITH members AS (SELECT user_id, min({sql.day()}) AS cohort_day FROM {_VIEWS} GROUP BY ALL),
    sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM members GROUP BY ALL)
    SELECT cohort_day, CAST({sql.day()} - cohort_day AS INT) AS day_offset,
        count(DISTINCT user_id) AS visitors, cohort_size, visitors / cohort_size AS retention
    FROM {_VIEWS} JOIN members USING (user_id) JOIN sizes USING (cohort_day)
    GROUP BY cohort_day, day_offset, cohort_size
"""

TRAFFIC_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, make_timestamp({sql.period_start(period)}) AS period_start,
        {category} AS category, count(*) AS views, count(DISTINCT user_id) AS visitors
    FROM {sql.views("ts")} GROUP BY ALL
    """
    for grain, period in (("hour", HOUR), ("day", DAY))
    for category in ("'all'", "coalesce(CAST(category_id AS VARCHAR), 'unknown')")
)
