"""Definitions shared by the analytics modules: behavior types, event filters and the session gap."""

from __future__ import annotations

import functools
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Values of the behavior column. Matching is exact, so "PV" and "pv " do not match any of them.
VIEW = "pv"
FAVOURITE = "fav"
CART = "cart"
PURCHASE = "buy"
BEHAVIORS = {
    "views": VIEW,
    "favourites": FAVOURITE,
    "carts": CART,
    "purchases": PURCHASE,
}

SESSION_GAP = timedelta(minutes=30)


def is_behavior(behavior: str) -> Column:
    """Return a null-safe predicate matching rows with exactly this behavior."""
    return col("behavior").eqNullSafe(behavior)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that push down to the Parquet scan."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def union_logs(logs: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several logs, tagging each row with its ``log_name``."""
    tagged_logs = [
        log.select(lit(name).alias("log_name"), *columns) for name, log in logs.items()
    ]
    return functools.reduce(DataFrame.union, tagged_logs)


def views(behavior: DataFrame, *required_columns: str) -> DataFrame:
    """Return the page views with no nulls in ``required_columns``."""
    return filter_not_null(behavior.filter(col("behavior") == VIEW), *required_columns)
