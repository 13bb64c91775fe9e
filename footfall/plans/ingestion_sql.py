"""DuckDB SQL queries for parsed records, malformed lines and consumer group progress."""

from footfall.plans import common_sql as sql

BEHAVIOR_RECORDS = f"""
    SELECT seq, user_id, item_id, category_id, behavior, ts
    FROM {sql.filter_well_formed(sql.BEHAVIOR_LINES)}
"""

BEHAVIOR_MESSAGE_RECORDS = f"""
    SELECT partition_id, msg_offset, user_id, item_id, category_id, behavior, ts
    FROM {sql.filter_well_formed(sql.BEHAVIOR_MESSAGES)}
"""

ACCESS_RECORDS = f"""
    SELECT seq, ip, CAST(NULL AS VARCHAR) AS user_id, ts, http_method, url
    FROM {sql.filter_well_formed(sql.ACCESS_LINES)}
"""

AD_CLICK_RECORDS = f"""
    SELECT seq, user_id, ad_id, province, city, ts FROM {sql.filter_well_formed(sql.AD_CLICK_LINES)}
"""

LOGIN_RECORDS = f"SELECT seq, user_id, ip, event_type, ts FROM {sql.filter_well_formed(sql.LOGIN_LINES)}"

MALFORMED_LINES = " UNION ALL ".join(
    f"SELECT '{name}' AS log_name, seq, raw_line, reason FROM {parsed} WHERE reason IS NOT NULL"
    for name, parsed in (
        ("behavior_lines", sql.BEHAVIOR_LINES),
        ("access_lines", sql.ACCESS_LINES),
        ("ad_click_lines", sql.AD_CLICK_LINES),
        ("login_lines", sql.LOGIN_LINES),
    )
)

CONSUMER_GROUP_PROGRESS = f"""
    WITH ranges AS (
        SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
        FROM behavior_topic GROUP BY ALL
    ), commits AS (
        SELECT group_id, partition_id, arg_max(next_offset, seq) AS committed
        FROM consumer_offsets WHERE next_offset IS NOT NULL GROUP BY ALL
    ), starts AS (
        SELECT *, NOT coalesce(committed BETWEEN first_offset AND end_offset, false) AS was_reset,
            if(was_reset, end_offset, committed) AS start_offset
        FROM (SELECT * FROM (SELECT DISTINCT group_id FROM consumer_offsets), ranges)
        LEFT JOIN commits USING (group_id, partition_id)
    )
    SELECT group_id, partition_id, start_offset, was_reset, end_offset,
        count(*) FILTER (msg_offset >= start_offset) AS messages,
        count(reason) FILTER (msg_offset >= start_offset) AS malformed
    FROM starts JOIN {sql.BEHAVIOR_MESSAGES} USING (partition_id) GROUP BY ALL
"""
