"""Check whether a row has a matching event (a *partner*) in a time interval, without a range join.

Time is bucketed into slots of the same length as the interval. An interval spans the end of one
slot and the start of the next, so it contains a partner if and only if it contains the first slot's
latest partner or the second slot's earliest. Two timestamps per key and slot are therefore enough
for any number of partners.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from footfall.functions.times import to_micros, period_start
from footfall.operators.skew import join_group_totals


@dataclass(frozen=True)
class PartnerInterval:
    """Matches rows to events with equal ``keys`` in ``[ts + offset, ts + offset + length)``."""

    keys: Sequence[str]
    offset: timedelta
    length: timedelta

    def __post_init__(self) -> None:
        if self.length <= timedelta(0):
            raise ValueError("the interval's length must be positive")

    def with_slot(self, df: DataFrame) -> DataFrame:
        """Add the ``slot`` in which each row's interval begins."""
        return df.withColumn(
            "slot", period_start(timestamp_micros(self._start()), self.length)
        )

    def summarise(self, events: DataFrame, is_partner: Column) -> DataFrame:
        """Aggregate boundary partner timestamps and count non-partner ``rows`` per key and slot.

        This is a single aggregation, so in a streaming query Spark keeps it in the state store, and
        each micro-batch gets the summary of every slot for which it has a row or a partner.
        """
        event_micros = unix_micros("ts")
        null_long = lit(None).cast("long")

        def build_entry(
            micros: Column, latest: Column, next_earliest: Column
        ) -> Column:
            slot = period_start(timestamp_micros(micros), self.length).alias("slot")
            return struct(
                slot, latest.alias("latest"), next_earliest.alias("next_earliest")
            )

        partner_entries = array(
            build_entry(event_micros, event_micros, null_long),
            build_entry(event_micros - to_micros(self.length), null_long, event_micros),
        )
        entries = when(is_partner, partner_entries).otherwise(
            array(build_entry(self._start(), null_long, null_long))
        )
        exploded = events.select(
            *self.keys, (~is_partner).alias("is_row"), inline(entries)
        )
        return exploded.groupBy("slot", *self.keys).agg(
            F.max("latest").alias("latest"),
            F.min("next_earliest").alias("next_earliest"),
            count_if("is_row").alias("rows"),
        )

    def match(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        """Add a ``matched`` flag for rows with a partner in ``summary``. Requires ``slot``."""
        end = self._start() + to_micros(self.length)
        is_matched = (col("latest") >= self._start()) | (col("next_earliest") < end)
        candidate_slots = summary.filter(
            "rows > 0 AND coalesce(latest, next_earliest) IS NOT NULL"
        )
        return join_group_totals(
            df, candidate_slots, ["slot", *self.keys], "left"
        ).select(*df.columns, coalesce(is_matched, lit(False)).alias("matched"))

    def _start(self) -> Column:
        return unix_micros("ts") + to_micros(self.offset)
