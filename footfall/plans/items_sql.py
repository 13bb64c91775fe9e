"""DuckDB SQL versions of the item queries."""

from footfall.plans import common_sql as sql
from footfall.plans.ads_sql import FLAGGED_USERS
from footfall.plans.common_sql import HOUR, MINUTE

_WINDOW = (HOUR, 5 * MINUTE)
_VIEWS = sql.views("item_id", "ts")


def _rank_items(views_sql: str, where: str = "true") -> str:
    counts_sql = sql.counts(
        sql.assign_windows(views_sql, *_WINDOW), "item_id", "views", where
    )
    return sql.ranking(counts_sql, "item_id", "views", 5)


ITEM_VIEW_COUNTS = sql.counts(sql.assign_windows(_VIEWS, *_WINDOW), "item_id", "views")

HOT_ITEMS = _rank_items(_VIEWS)

HOT_ITEMS_REPORT = f"""
    SELECT window_end, concat_ws(
        chr(10),
        repeat('=', 36),
        '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0'),
        string_agg(
            printf('No%d:  商品ID=%d  浏览量=%d', rank_no, item_id, views), chr(10) ORDER BY rank_no
        ),
        repeat('=', 36),
        chr(10)
    ) AS report
    FROM ({HOT_ITEMS}) GROUP BY window_end
"""

HOT_ITEMS_PER_CATEGORY = sql.ranking(
    f"""
    SELECT window_end, category_id, item_id, count(*) AS views,
        CAST(sum(count(*)) OVER (PARTITION BY window_end, category_id) AS BIGINT) AS category_views
    FROM {sql.assign_windows(sql.views("item_id", "category_id", "ts"), *_WINDOW)}
    GROUP BY window_end, category_id, item_id
    """,
    "item_id",
    "views",
    top=5,
    groups="window_end, category_id",
)

HOT_ITEMS_BY_VISITORS = sql.ranking(
    f"""
    SELECT window_end, item_id, count(DISTINCT user_id) AS visitors
    FROM {sql.assign_windows(sql.views("user_id", "item_id", "ts"), *_WINDOW)} GROUP BY ALL
    """,
    "item_id",
    "visitors",
    top=5,
)

HOT_ITEMS_WITHOUT_FLAGGED_USERS = _rank_items(f"""(
    SELECT * FROM {_VIEWS} v WHERE NOT EXISTS (
        SELECT 1 FROM ({FLAGGED_USERS}) f WHERE f.user_id = v.user_id AND f.event_day = {sql.day()}
    )
)""")

HOT_ITEM_STREAKS = f"""
    WITH marked AS (
        SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
            IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS begins
        FROM ({HOT_ITEMS})
    ), numbered AS (
        SELECT *, count_if(begins) OVER (PARTITION BY item_id ORDER BY window_end) AS streak
        FROM marked
    )
    SELECT item_id, min(window_end) AS first_end, max(window_end) AS last_end,
        count(*) AS window_count, min(rank_no) AS best_rank, max(views) AS peak_views
    FROM numbered GROUP BY item_id, streak
"""

TRENDING_ITEMS = sql.ranking(
    f"""
    WITH hourly AS ({sql.counts(sql.assign_windows(_VIEWS, HOUR, HOUR), "item_id", "views")})
    SELECT h.window_end, h.item_id, h.views, coalesce(p.views, 0) AS previous_views,
        h.views - previous_views AS gain
    FROM hourly h LEFT JOIN hourly p
        ON p.item_id = h.item_id AND p.window_end = h.window_end - INTERVAL 1 HOUR
    WHERE gain > 0
    """,
    "item_id",
    "gain",
    top=5,
)

_MESSAGES = sql.filter_well_formed(sql.BEHAVIOR_MESSAGES)

HOT_ITEMS_FROM_TOPIC = _rank_items(
    sql.add_event_clock(_MESSAGES, arrival="broker_ts, partition_id, msg_offset"),
    where=f"behavior = 'pv' AND {sql.arrived_within(5_500_000)}",
)
