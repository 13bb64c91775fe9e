"""DuckDB SQL versions of the session and purchase queries."""

from footfall.plans import common_sql as sql
from footfall.plans.common_sql import HOUR, MINUTE

_BEHAVIOR_EVENTS = sql.records("user_behavior", "user_id", "item_id", "ts")

USER_SESSIONS = f"""
    WITH marked AS (
        SELECT *, coalesce(t - lag(t) OVER visitor >= {30 * MINUTE}, true) AS begins
        FROM {sql.records("user_behavior", "user_id", "ts")}
        WINDOW visitor AS (PARTITION BY user_id ORDER BY t, seq)
    ), numbered AS (
        SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY t, seq) AS visit FROM marked
    )
    SELECT user_id, make_timestamp(min(t)) AS first_ts, make_timestamp(max(t)) AS last_ts,
        count(*) AS actions, count(*) FILTER (behavior = 'pv') AS views,
        count(*) FILTER (behavior = 'buy') AS purchases, count(DISTINCT item_id) AS distinct_items
    FROM numbered GROUP BY user_id, visit
"""

ITEM_MOVES = f"""
    SELECT item_id, next_item_id, count(*) AS moves FROM (
        SELECT item_id, lead(item_id) OVER visitor AS next_item_id, lead(t) OVER visitor - t AS gap
        FROM {sql.views("user_id", "item_id", "ts")}
        WINDOW visitor AS (PARTITION BY user_id ORDER BY t, seq)
    ) WHERE next_item_id <> item_id AND gap < {30 * MINUTE} GROUP BY ALL
"""

NEXT_VIEWED_ITEMS = sql.ranking(
    ITEM_MOVES, "next_item_id", "moves", top=5, groups="item_id"
)

VIEW_CART_BUY_FUNNEL = f"""
    WITH histories AS (
        SELECT item_id, string_agg(behavior, ' ' ORDER BY t, seq) AS history
        FROM {_BEHAVIOR_EVENTS} WHERE behavior IN ('pv', 'cart', 'buy') GROUP BY item_id, user_id
    )
    SELECT item_id, count(*) AS viewers, count(*) FILTER (history LIKE '%pv%cart%') AS carted,
        count(*) FILTER (history LIKE '%pv%cart%buy%') AS bought
    FROM histories WHERE history LIKE '%pv%' GROUP BY item_id
"""

ABANDONED_CARTS = f"""
    SELECT seq, user_id, item_id, make_timestamp(t) AS ts FROM {_BEHAVIOR_EVENTS} c
    WHERE behavior = 'cart' AND NOT EXISTS (
        SELECT 1 FROM {_BEHAVIOR_EVENTS} p
        WHERE p.behavior = 'buy' AND p.user_id = c.user_id AND p.item_id = c.item_id
            AND p.t >= c.t AND p.t < c.t + {30 * MINUTE}
    )
"""

CLICKS_AFTER_VIEW = f"""
    SELECT seq, user_id, ad_id, make_timestamp(t) AS ts
    FROM {sql.records("ad_click_log", "user_id", "ts")} c
    WHERE EXISTS (
        SELECT 1 FROM {sql.views("user_id", "ts")} v
        WHERE v.user_id = c.user_id AND v.t <= c.t AND v.t > c.t - {HOUR}
    )
"""

PAGE_VISITS = f"""
    WITH linked AS (
        SELECT {sql.day()} AS event_day, url, lead(t) OVER visitor - t AS stay,
            coalesce(t - lag(t) OVER visitor >= {30 * sql.MINUTE}, true) AS enters,
            coalesce(stay >= {30 * sql.MINUTE}, true) AS leaves
        FROM {sql.filter_well_formed(sql.ACCESS_LINES)}
        WINDOW visitor AS (PARTITION BY ip ORDER BY t, seq)
    )
    SELECT event_day, url, count(*) AS requests, count(*) FILTER (enters) AS entries,
        count(*) FILTER (leaves) AS exits, count(*) FILTER (enters AND leaves) AS bounces,
        CAST(sum(if(leaves, 0, stay)) // {sql.SECOND} AS BIGINT) AS dwell_seconds
    FROM linked GROUP BY ALL
"""

ITEMS_BOUGHT_TOGETHER = f"""
    WITH contents AS (
        SELECT DISTINCT (user_id, {sql.day()}) AS basket, item_id
        FROM {sql.records("user_behavior", "user_id", "item_id", "ts", where="behavior = 'buy'")}
    ), counted AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS holding FROM contents
    ), pairs AS (
        SELECT a.item_id, b.item_id AS other_item_id, count(*) AS baskets,
            count(*) / a.holding AS confidence,
            confidence / (b.holding / (SELECT count(DISTINCT basket) FROM contents)) AS lift
        FROM counted a JOIN counted b USING (basket) WHERE a.item_id != b.item_id
        GROUP BY a.item_id, b.item_id, a.holding, b.holding
    )
    {sql.ranking("FROM pairs", "other_item_id", "baskets", 5, groups="item_id")}
"""
