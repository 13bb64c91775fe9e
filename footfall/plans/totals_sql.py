"""DuckDB SQL versions of the per-key total queries."""

RUNNING_SUM = """
    SELECT seq, key_id, amount,
        TRY_CAST(sum(coalesce(amount, 0)) OVER (PARTITION BY key_id ORDER BY seq) AS BIGINT)
            AS running_total
    FROM keyed_values WHERE key_id IS NOT NULL
"""

RUNNING_TOTALS = f"SELECT seq, key_id, running_total FROM ({RUNNING_SUM})"

KEY_TOTALS = """
    SELECT key_id, TRY_CAST(sum(coalesce(amount, 0)) AS BIGINT) AS total,
        count(*) AS updates, max(seq) AS last_seq
    FROM keyed_values WHERE key_id IS NOT NULL GROUP BY key_id
"""
