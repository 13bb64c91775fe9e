"""DuckDB reference SQL for the late row counts."""

from footfall.plans import common_sql as sql

WATERMARK_DELAY_TRADEOFF = " UNION ALL ".join(
    f"""
    SELECT '{log_name}' AS log_name, CAST({delay_ms} AS BIGINT) AS wait_ms, count(*) AS total_rows,
        count(*) FILTER (clock - t > {delay_ms * 1000}) AS late_rows
    FROM {sql.add_event_clock(sql.records(log_name, "ts"))}
    """
    for log_name in ("user_behavior", "access_log", "ad_click_log", "login_log")
    for delay_ms in (0, 500, 1_000, 3_000, 5_500, 61_000, 600_000, 3_600_000)
)
