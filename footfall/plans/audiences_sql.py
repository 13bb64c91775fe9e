"""DuckDB reference SQL for the audience queries."""

from footfall.plans import common_sql as sql

_CLICKS = sql.records("ad_click_log", "user_id", "ts")
_VIEWERS = f"(SELECT DISTINCT {sql.day()} AS event_day, user_id FROM {sql.views('user_id', 'ts')})"
_CLICKERS = f"(SELECT DISTINCT {sql.day()} AS event_day, user_id FROM {_CLICKS})"

AUDIENCE_INTERSECT = f"{_VIEWERS} INTERSECT {_CLICKERS}"

AUDIENCE_EXCEPT = f"{_VIEWERS} EXCEPT {_CLICKERS}"

AUDIENCE_UNION = f"""
    SELECT event_day, user_id, bool_or(is_view) AS viewed, bool_or(NOT is_view) AS clicked
    FROM (SELECT *, true AS is_view FROM {_VIEWERS} UNION ALL SELECT *, false FROM {_CLICKERS})
    GROUP BY ALL
"""

AUDIENCE_MEMBERS = f"""
    SELECT seq, event_day, user_id, ad_id, audience_size
    FROM (SELECT *, {sql.day()} AS event_day FROM {_CLICKS})
    JOIN (SELECT *, count(*) OVER (PARTITION BY event_day) AS audience_size FROM {_VIEWERS})
    USING (event_day, user_id)
"""

CATEGORY_AUDIENCE_OVERLAP = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY category_id) AS size
        FROM (SELECT DISTINCT category_id, user_id FROM {sql.views("user_id", "category_id")})
    )
    SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS in_both,
        a.size - in_both AS only_a, b.size - in_both AS only_b,
        a.size + b.size - in_both AS in_either, in_both / in_either AS jaccard
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.category_id < b.category_id
    GROUP BY category_a, category_b, a.size, b.size
"""
