"""Key lookups with predicate pushdown on tables sorted by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date, unix_micros

from footfall.operators.skew import join_group_totals

MAX_PUSHDOWN_KEYS = 1_024

# Maps each supported key type to its numeric conversion and SQL literal template.
_LITERAL_FORMATS = {
    "bigint": (col, "{}L"),
    "date": (unix_date, "date_from_unix_date({})"),
    "timestamp": (unix_micros, "timestamp_micros({}L)"),
}


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching ``keys``, whose first column must be a bigint, date or timestamp.

    If that column has few distinct values, they are pushed down so Parquet can skip row groups and
    pages. Any remaining filtering uses a size-aware semi join on the keys, before any shuffle.
    """
    key_col, key_type = keys.dtypes[0]
    to_number, literal_format = _LITERAL_FORMATS[key_type]
    key_values = (
        keys.select(to_number(key_col))
        .distinct()
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .collect()
    )
    if not key_values:
        return df.filter("false")
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        df = df.filter(
            f"`{key_col}` IN ({', '.join(literal_format.format(*key) for key in key_values)})"
        )
        if len(keys.columns) == 1:
            return df
    return join_group_totals(df, keys.distinct(), keys.columns, "left_semi")
