"""Arrival delay statistics for choosing streaming watermark delays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    unix_micros,
)

from footfall.analytics.events import filter_not_null, union_logs
from footfall.functions.times import (
    MILLISECOND,
    floor_div,
    to_micros,
    micros_between,
    utc_day,
)
from footfall.operators.lateness import add_event_clock

CANDIDATE_WATERMARK_DELAYS_MS = (
    0,
    500,
    1_000,
    3_000,
    5_500,
    61_000,
    600_000,
    3_600_000,
)
DELAY_PERMILLES = (500, 900, 950, 990, 995)


def count_late_rows_by_watermark_delay(
    logs: Mapping[str, DataFrame],
    delays_ms: Sequence[int] = CANDIDATE_WATERMARK_DELAYS_MS,
) -> DataFrame:
    """Count the rows in each log that lag the event-time clock by more than each watermark delay."""
    events = filter_not_null(union_logs(logs, "seq", "ts"), "ts")
    lags = add_event_clock(events, logs=["log_name"]).select(
        "log_name", coalesce(col("clock") - unix_micros("ts"), lit(0)).alias("behind")
    )
    # A null placeholder row per log keeps empty logs in the result without affecting the counts.
    log_names = explode(lit(list(logs)))
    placeholders = events.sparkSession.range(1, numPartitions=1).select(
        log_names, lit(None)
    )
    delay_aggs = [
        struct(
            lit(delay_ms).cast("long").alias("wait_ms"),
            count("behind").alias("total_rows"),
            count_if(col("behind") > to_micros(delay_ms * MILLISECOND)).alias(
                "late_rows"
            ),
        )
        for delay_ms in delays_ms
    ]
    counts = (
        lags.union(placeholders)
        .groupBy("log_name")
        .agg(array(*delay_aggs).alias("waits"))
    )
    return counts.select("log_name", inline("waits"))


def compute_delay_quantiles(
    logs: Mapping[str, DataFrame],
    permilles: Sequence[int] = DELAY_PERMILLES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate arrival delay quantiles per log and day, with relative rank error ``1 / accuracy``."""
    delay_ms = floor_div(micros_between("ts", "received_at"), to_micros(MILLISECOND))
    quantiles = percentile_approx(
        delay_ms, [permille / 1000 for permille in permilles], accuracy
    )
    delay_by_permille = map_from_arrays(lit(list(permilles)), "quantiles")
    return (
        filter_not_null(union_logs(logs, "ts", "received_at"), "ts")
        .groupBy("log_name", utc_day("received_at").alias("arrival_day"))
        .agg(count("*").alias("total_rows"), quantiles.alias("quantiles"))
        .select("*", explode(delay_by_permille).alias("permille", "delay_ms"))
        .select("log_name", "arrival_day", "permille", "total_rows", "delay_ms")
    )
