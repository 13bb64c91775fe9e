"""DuckDB reference SQL for the ad queries."""

from footfall.plans import common_sql as sql
from footfall.plans.common_sql import DAY, HOUR, SECOND

_WARNING = "'Click over 100 times today.' AS msg"
_CLICKS = sql.records("ad_click_log", "user_id", "ad_id", "ts")
_GROUPS = f"""(
    SELECT user_id, ad_id, {sql.day()} AS event_day, count(*) AS clicks FROM {_CLICKS} GROUP BY ALL
)"""


def _number_clicks(clicks: str, order_by: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, {sql.day()} ORDER BY {order_by})
            AS click_no
        FROM {clicks}
    )"""


def _count_by_province(numbered_clicks: str) -> str:
    passed = f"(SELECT province, t FROM {numbered_clicks} WHERE click_no <= 100 AND province IS NOT NULL)"
    return sql.counts(
        sql.assign_windows(passed, HOUR, 5 * SECOND), "province", "clicks"
    )


_STORED = _number_clicks(_CLICKS, "t, seq")
_STREAMED = _number_clicks(sql.filter_well_formed(sql.AD_CLICK_LINES), "seq")

FLAGGED_USERS = f"""
    SELECT event_day, user_id, count(*) AS capped_ads FROM {_GROUPS} WHERE clicks > 100 GROUP BY ALL
"""

AD_CLICKS_TAGGED = f"""
    SELECT seq, user_id, ad_id, make_timestamp(t) AS ts, click_no,
        CASE WHEN click_no <= 100 THEN 'pass' WHEN click_no = 101 THEN 'warn' ELSE 'drop' END
            AS status
    FROM {_STORED}
"""

AD_CLICKS_CAPPED = f"""
    SELECT seq, user_id, ad_id, province, city, make_timestamp(t) AS ts
    FROM {_STORED} WHERE click_no <= 100
"""

AD_BLACKLIST_WARNINGS = f"""
    SELECT seq, user_id, ad_id, ts, {_WARNING} FROM ({AD_CLICKS_TAGGED}) WHERE click_no = 101
"""

AD_CLICKS_BY_PROVINCE = _count_by_province(_STORED)

AD_CLICKS_BY_PROVINCE_FROM_LINES = _count_by_province(_STREAMED)

AD_WARNINGS_FROM_LINES = f"""
    SELECT seq, user_id, ad_id, ts, {_WARNING} FROM {_STREAMED} WHERE click_no = 101
"""

AD_WARNINGS_BY_ARRIVAL_DAY = f"""
    SELECT user_id, ad_id, {sql.day("epoch_us(received_at)")} AS arrival_day,
        list(seq ORDER BY seq)[101] AS warn_seq, count(*) - 100 AS blocked_clicks, {_WARNING}
    FROM {sql.records("ad_click_log", "user_id", "ad_id")} GROUP BY ALL HAVING count(*) > 100
"""

AD_CAP_SWEEP = f"""
    SELECT event_day, cap, CAST(sum(least(clicks, cap)) AS BIGINT) AS passed,
        CAST(sum(clicks) - passed AS BIGINT) AS blocked,
        count(*) FILTER (clicks > cap) AS warnings,
        count(DISTINCT user_id) FILTER (clicks > cap) AS warned_users
    FROM (SELECT *, unnest([5, 10, 20, 50, 100, 200]) AS cap FROM {_GROUPS})
    GROUP BY event_day, cap
"""

HOT_ADS_PER_PROVINCE = sql.ranking(
    f"""
    SELECT window_end, province, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers
    FROM {sql.assign_windows(_STORED, HOUR, HOUR)}
    WHERE click_no <= 100 AND province IS NOT NULL GROUP BY ALL
    """,
    "ad_id",
    "clicks",
    top=3,
    groups="window_end, province",
)

AD_CLICK_ATTRIBUTION = f"""
    SELECT p.seq, p.user_id, p.item_id, c.seq AS click_seq, c.ad_id, make_timestamp(c.t) AS click_ts
    FROM {sql.records("user_behavior", "user_id", "ts", where="behavior = 'buy'")} p
    LEFT JOIN (SELECT * FROM {_STORED} WHERE click_no <= 100) c
        ON c.user_id = p.user_id AND c.t <= p.t AND c.t > p.t - {DAY}
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY c.t DESC, c.seq DESC) = 1
"""

AD_DAILY_BILLING = f"""
    WITH dated AS (
        SELECT *, {sql.day("max(epoch_us(received_at)) OVER (ORDER BY seq)")} AS billing_day
        FROM ad_click_log
    ), numbered AS (
        SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, billing_day ORDER BY seq) AS n
        FROM dated WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
    )
    SELECT billing_day, ad_id, count(*) FILTER (n <= 100) AS passed,
        count(*) FILTER (n > 100) AS blocked, count(*) FILTER (n = 101) AS warned_users
    FROM numbered GROUP BY ALL
"""
