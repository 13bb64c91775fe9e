"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL favours simplicity over scalability, exploding each row into every window that
contains it. A column named ``t`` is an event time in epoch microseconds.
"""

from __future__ import annotations

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_start(length: int, time_expr: str = "t") -> str:
    """Round a time down to the start of its period."""
    return f"({time_expr} - ({time_expr} % {length} + {length}) % {length})"


def day(time_expr: str = "t") -> str:
    """Convert epoch microseconds to a UTC date."""
    return f"CAST(make_timestamp({time_expr}) AS DATE)"


def records(table: str, *required_cols: str, where: str = "true") -> str:
    """Select the rows whose required columns are non-null, adding the event time ``t``."""
    conditions = " AND ".join(
        [where, *[f"{name} IS NOT NULL" for name in required_cols]]
    )
    return f"(SELECT *, epoch_us(ts) AS t FROM {table} WHERE {conditions})"


def views(*required_cols: str) -> str:
    """Select the page views whose required columns are non-null."""
    return records("user_behavior", *required_cols, where="behavior = 'pv'")


def add_event_clock(relation: str, arrival: str = "seq") -> str:
    """Add ``clock``, the maximum event time among the rows that arrived earlier."""
    frame = f"ORDER BY {arrival} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"(SELECT *, max(t) OVER ({frame}) AS clock FROM {relation})"


def assign_windows(relation: str, size: int, slide: int) -> str:
    """Explode each row into its windows, adding the window end as ``w`` and ``window_end``."""
    return f"""(
        SELECT *, {period_start(slide)} + step * {slide} AS w, make_timestamp(w) AS window_end
        FROM (SELECT *, unnest(generate_series(1, {size // slide})) AS step FROM {relation})
    )"""


def arrived_within(delay: int) -> str:
    """Build a predicate for rows that arrive before ``clock`` is ``delay`` past the window end."""
    return f"(clock IS NULL OR clock < w + {delay})"


def counts(windowed_rows: str, key: str, count_col: str, where: str = "true") -> str:
    """Count rows per window and key."""
    return f"""
        SELECT window_end, {key}, count(*) AS {count_col} FROM {windowed_rows} WHERE {where} GROUP BY ALL
    """


def ranking(
    counts_query: str, key: str, count_col: str, top: int, groups: str = "window_end"
) -> str:
    """Select the ``top`` rows per group, by count descending and then by key."""
    rank = f"row_number() OVER (PARTITION BY {groups} ORDER BY {count_col} DESC, {key})"
    return f"""
        SELECT {groups}, CAST({rank} AS INT) AS rank_no, * EXCLUDE ({groups})
        FROM ({counts_query}) QUALIFY rank_no <= {top}
    """


def position(size_log2: str = "29") -> str:
    """Compute a user's bitmap position as a polynomial hash of the characters of ``user_id``."""
    char_codes = (
        "[CAST(ascii(c) AS BIGINT) FOR c IN string_split(CAST(user_id AS VARCHAR), '')]"
    )
    size = f"(CAST(1 AS BIGINT) << {size_log2})"
    return f"list_reduce({char_codes}, lambda h, c: (61 * h + c) % {size}) % {size}"


def _parse_integer(field_index: int, sql_type: str = "BIGINT") -> str:
    is_integer = f"regexp_full_match(f[{field_index}], '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(f[{field_index}] AS {sql_type}) END"


def _parse_lines(
    lines: str, separator: str, width: int, columns: str, bad_id: str, seconds: str
) -> str:
    return f"""(
        SELECT *, {columns}, {seconds} AS seconds,
            CASE WHEN seconds BETWEEN 0 AND 4102444799 THEN seconds * {SECOND} END AS t,
            make_timestamp(t) AS ts,
            CASE
                WHEN len(f) < {width} THEN 'too_few_fields'
                WHEN {bad_id} THEN 'bad_id'
                WHEN t IS NULL THEN 'bad_time'
                WHEN {width} = 7 AND f[7] = '' THEN 'empty_url'
            END AS reason
        FROM (SELECT *, string_split(raw_line, '{separator}') AS f FROM {lines})
    )"""


def _parse_behavior(lines: str) -> str:
    id_cols = f"{_parse_integer(1)} AS user_id, {_parse_integer(2)} AS item_id, {_parse_integer(3, 'INT')} AS category_id"
    bad_id = "user_id IS NULL OR item_id IS NULL OR category_id IS NULL"
    return _parse_lines(
        lines, ",", 5, f"{id_cols}, f[4] AS behavior", bad_id, _parse_integer(5)
    )


def filter_well_formed(parsed_lines: str) -> str:
    """Select the parsed lines that passed validation."""
    return f"(SELECT * FROM {parsed_lines} WHERE reason IS NULL)"


_ACCESS_TIME = "try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')"

BEHAVIOR_LINES = _parse_behavior("behavior_lines")
BEHAVIOR_MESSAGES = _parse_behavior(
    "(SELECT DISTINCT *, try(decode(payload)) AS raw_line FROM behavior_topic)"
)
AD_CLICK_LINES = _parse_lines(
    "ad_click_lines",
    separator=",",
    width=5,
    columns=f"{_parse_integer(1)} AS user_id, {_parse_integer(2)} AS ad_id, f[3] AS province, f[4] AS city",
    bad_id="user_id IS NULL OR ad_id IS NULL",
    seconds=_parse_integer(5),
)
LOGIN_LINES = _parse_lines(
    "login_lines",
    separator=",",
    width=4,
    columns=f"{_parse_integer(1)} AS user_id, f[2] AS ip, f[3] AS event_type",
    bad_id="user_id IS NULL",
    seconds=_parse_integer(4),
)
ACCESS_LINES = _parse_lines(
    "access_lines",
    separator=" ",
    width=7,
    columns="f[1] AS ip, f[6] AS http_method, f[7] AS url",
    bad_id="false",
    seconds=f"""CASE WHEN strftime({_ACCESS_TIME}, '%d/%m/%Y:%H:%M:%S') = f[4]
        THEN epoch_us({_ACCESS_TIME}) // {SECOND} END""",
)
