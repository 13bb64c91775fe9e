"""DuckDB SQL versions of the login queries, using joins on per-account event sequence numbers."""

from footfall.plans import common_sql as sql
from footfall.plans.ads_sql import FLAGGED_USERS
from footfall.plans.common_sql import HOUR, MINUTE, SECOND


def _build_login_ctes(events_sql: str) -> str:
    """Build CTEs for numbered ``events``, ``failures``, ``successes`` and failure ``pairs``."""
    return f"""
    WITH events AS (
        SELECT seq, user_id, ip, event_type, t, make_timestamp(t) AS ts,
            event_type IS NOT DISTINCT FROM 'fail' AS failed,
            row_number() OVER account AS n,
            count(*) FILTER (event_type = 'fail') OVER account AS failure_no,
            count(*) FILTER (event_type = 'success') OVER account AS success_no
        FROM {events_sql} WINDOW account AS (PARTITION BY user_id ORDER BY t, seq)
    ),
    failures AS (SELECT * FROM events WHERE failed),
    successes AS (SELECT * FROM events WHERE event_type = 'success'),
    pairs AS (
        SELECT a.seq AS first_seq, b.seq AS last_seq, a.user_id, a.ts AS first_fail_ts,
            b.ts AS last_fail_ts, b.t - a.t < {3 * SECOND} AS within_bound, b.n, b.success_no
        FROM failures a JOIN failures b ON b.user_id = a.user_id AND b.n = a.n + 1
    )"""


def _match_sequences(login_ctes: str, last_column: str) -> str:
    return f"""{login_ctes},
    anchors AS (
        SELECT *, false AS with_successes, n AS anchor FROM pairs
        UNION ALL
        SELECT p.*, true, s.n FROM pairs p
        JOIN successes s ON s.user_id = p.user_id AND s.success_no = p.success_no + 3
    )
    SELECT first_seq, with_successes, a.user_id, first_fail_ts, last_fail_ts, {last_column}
    FROM anchors a
    JOIN events e ON e.user_id = a.user_id AND e.n = a.anchor + 1 AND NOT e.failed
    JOIN failures f ON f.user_id = a.user_id AND f.failure_no = e.failure_no + 1
    """


_STORED = _build_login_ctes(sql.records("login_log", "user_id", "ts"))
_STREAMED = _build_login_ctes(f"""(
    SELECT * FROM {sql.add_event_clock(sql.filter_well_formed(sql.LOGIN_LINES))}
    WHERE clock IS NULL OR clock - t <= {3 * SECOND}
)""")

LOGIN_FAIL_PAIRS = (
    f"{_STORED} SELECT * EXCLUDE (n, success_no), 'login fail' AS msg FROM pairs"
)

QUICK_FAIL_PAIRS_FROM_LINES = f"""{_STREAMED}
    SELECT first_seq, user_id, first_fail_ts, last_fail_ts, 'login fail' AS msg
    FROM pairs WHERE within_bound
"""

LOGIN_FAIL_SEQUENCE = _match_sequences(_STORED, "f.seq AS closing_seq")

LOGIN_FAIL_SEQUENCE_FROM_LINES = _match_sequences(_STREAMED, "'login fail' AS msg")

LOGIN_NEXT_FAILURE = f"""{_STORED}
    SELECT a.seq AS first_seq, b.seq AS next_seq, a.user_id, a.ts AS first_fail_ts,
        b.ts AS next_fail_ts, b.n - a.n - 1 AS skipped
    FROM failures a JOIN failures b ON b.user_id = a.user_id AND b.failure_no = a.failure_no + 1
"""

LOGIN_FAIL_THEN_SUCCESSES = f"""{_STORED}
    SELECT first_seq, p.user_id, first_fail_ts, last_fail_ts,
        s.seq AS success_seq, s.ts AS success_ts
    FROM pairs p JOIN successes s ON s.user_id = p.user_id AND s.success_no = p.success_no + 3
"""

LOGIN_FAIL_NOT_NEXT = f"""{_STORED}
    SELECT first_seq, p.user_id, first_fail_ts, last_fail_ts,
        e.seq AS next_seq, e.event_type AS next_event_type
    FROM pairs p JOIN events e ON e.user_id = p.user_id AND e.n = p.n + 1 AND NOT e.failed
"""

LOGIN_FAIL_RUNS = f"""{_STORED}
    SELECT a.seq AS first_seq, b.seq AS last_seq, a.user_id,
        a.ts AS first_fail_ts, b.ts AS last_fail_ts
    FROM failures a JOIN failures b
        ON b.user_id = a.user_id AND b.n = a.n + 2 AND b.failure_no = a.failure_no + 2
"""

LOGIN_LOCKOUTS = f"""{_STORED}
    SELECT arg_min(seq, n) AS first_seq, user_id, min(ts) AS first_fail_ts,
        list(seq ORDER BY n)[5] AS lock_seq, list(ts ORDER BY n)[5] AS lock_ts
    FROM failures GROUP BY user_id, n - failure_no HAVING count(*) >= 5
"""

LOGIN_TAKEOVER_ALERTS = f"""{_STORED},
    runs AS (
        SELECT user_id, max(n) + 1 AS n, count(*) AS failures
        FROM failures GROUP BY user_id, n - failure_no
    ),
    newcomers AS (
        SELECT * FROM successes WHERE ip IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, ip ORDER BY n) = 1
    )
    SELECT seq, user_id, ip, ts, failures
    FROM newcomers JOIN runs USING (user_id, n) WHERE failures >= 3
"""

_FAILURES = sql.records("login_log", "user_id", "ip", "ts", where="event_type = 'fail'")

LOGIN_SPRAY_BY_IP = f"""
    SELECT window_end, ip, count(DISTINCT user_id) AS accounts, count(*) AS failures
    FROM {sql.assign_windows(_FAILURES, HOUR, 5 * MINUTE)} GROUP BY ALL HAVING accounts >= 10
"""

DAILY_USER_RISK = f"""{_STORED},
    warned AS (
        SELECT CAST(last_fail_ts AS DATE) AS event_day, user_id, count(*) AS login_warnings
        FROM pairs WHERE within_bound GROUP BY ALL
    ),
    browsing AS (
        SELECT {sql.day()} AS event_day, user_id, count(*) AS views
        FROM {sql.views("user_id", "ts")} GROUP BY ALL
    )
    SELECT event_day, user_id, coalesce(capped_ads, 0) AS capped_ads,
        coalesce(login_warnings, 0) AS login_warnings, coalesce(views, 0) AS views
    FROM ({FLAGGED_USERS}) FULL JOIN warned USING (event_day, user_id)
    LEFT JOIN browsing USING (event_day, user_id)
"""
