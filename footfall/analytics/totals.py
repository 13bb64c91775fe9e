"""Running totals of amounts per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from footfall.analytics.events import filter_not_null
from footfall.operators.timeline import RunningSum, Timeline


def widened_amount() -> Column:
    """Cast ``amount`` to a wide decimal so partial sums cannot overflow, treating null as 0."""
    return coalesce("amount", lit(0)).cast("decimal(38, 0)")


def running_totals(df: DataFrame) -> DataFrame:
    """Add a running total per key, in arrival order. Totals that overflow 64 bits are null."""
    timeline = Timeline.of(filter_not_null(df, "key_id"), ["key_id"], ["seq"])
    totals = timeline.scan(running_total=RunningSum(widened_amount())).rows
    return totals.withColumn("running_total", col("running_total").try_cast("long"))
