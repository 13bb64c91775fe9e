"""Running totals per key on a stream.

A stateful Python function would pass every row of a key through one task. Instead, a built-in
aggregation maintains each key's total, with partial aggregation before the shuffle, and a batch
receives those totals together with its rows. A row's running total is the key's new total minus
the amounts of the rows that follow it in the batch, which a :class:`Timeline` computes in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count, lit

from footfall.analytics.events import filter_not_null
from footfall.analytics.totals import widened_amount
from footfall.operators.timeline import RunningSum, Timeline
from footfall.sinks.tables import AppendOnlyTable, UpsertTable
from footfall.sources.tables import SCHEMAS
from footfall.streaming.job import Batch, StreamJob


def derive_running_totals(
    batch_df: DataFrame, keys: Sequence[str], amount: Column
) -> DataFrame:
    """Compute each event's running total from a batch of events plus one new ``total`` per key."""
    is_event = col("total").isNull()
    with_sort_keys = batch_df.withColumns(
        {"_is_row": is_event.cast("int"), "_age": coalesce(bitwise_not("seq"), lit(0))}
    )
    timeline = Timeline.of(with_sort_keys, keys, ["_is_row", "_age"])
    reverse_scan = timeline.scan(total=RunningSum(coalesce("total", -amount))).rows
    return (
        reverse_scan.filter(col("_is_row") == 1)
        .withColumn("total", col("total") + amount)
        .drop("_is_row", "_age")
    )


class RunningSumJob(StreamJob):
    """Emit the per-key running sum for every value. A total that overflows 64 bits is null."""

    def open(self) -> None:
        schema = "seq bigint, key_id bigint, running_total bigint"
        self.totals = AppendOnlyTable(self.outputs / "running_totals", schema)

    def stream(self) -> DataFrame:
        values = filter_not_null(
            self.feed.stream(self.spark, SCHEMAS["keyed_values"]), "key_id"
        )
        totals = values.groupBy("key_id").agg(F.sum(widened_amount()).alias("total"))
        return values.unionByName(totals, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        totals = derive_running_totals(
            batch.hold(batch_df), ["key_id"], widened_amount()
        )
        running_total = col("total").try_cast("long")
        self.totals.write(totals.withColumn("running_total", running_total), batch.id)

    def result(self) -> DataFrame:
        return self.totals.read()


class KeyTotalsJob(StreamJob):
    """Maintain a table of every key's current total, upserting the keys that each batch changes."""

    def open(self) -> None:
        schema = "key_id bigint, total bigint, updates bigint, last_seq bigint"
        self.totals = UpsertTable(self.outputs / "totals", schema, ["key_id"])

    def stream(self) -> DataFrame:
        values = filter_not_null(
            self.feed.stream(self.spark, SCHEMAS["keyed_values"]), "key_id"
        )
        return values.groupBy("key_id").agg(
            F.sum(widened_amount()).try_cast("long").alias("total"),
            count("*").alias("updates"),
            F.max("seq").alias("last_seq"),
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.totals.upsert(batch_df, batch.id)

    def result(self) -> DataFrame:
        return self.totals.read()
