"""Validate a job's raw input, keeping valid rows and quarantining malformed ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from footfall.functions.times import MINUTE, period_start
from footfall.operators.bitmaps import build_bitmaps, merge_bitmaps, filter_unset_bits
from footfall.sinks.files import Location
from footfall.sinks.tables import AppendOnlyTable, CompactingTable
from footfall.sources.feeds import ORIGIN, number_lines
from footfall.sources.formats import LineFormat
from footfall.sources.tables import LINE_SCHEMA, MESSAGE_SCHEMA
from footfall.streaming.job import Batch, JobError


class MalformedInputError(JobError):
    """Raised when a job in strict mode receives malformed input."""


class LineValidator:
    """Validate parsed lines, writing malformed ones to ``quarantine`` or raising if ``strict``."""

    schema = LINE_SCHEMA
    arrival: Sequence[str] = ("seq",)

    def __init__(self, output_dir: Location, strict: bool = False) -> None:
        self.quarantine = AppendOnlyTable(
            output_dir / "quarantine", f"{self.schema}, reason string"
        )
        self._strict = strict

    def accept(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        """Return the batch's valid rows, cached, and advance its clock to their maximum event time."""
        if ORIGIN in batch_df.columns:
            batch_df = number_lines(
                batch.hold(batch_df), start=batch.previous.get("received", 0)
            )
        return self._sort_out(batch.hold(batch_df), batch)

    def _sort_out(self, parsed_df: DataFrame, batch: Batch) -> DataFrame:
        is_valid = col("reason").isNull()
        received_count, rejected_count, max_event_time = parsed_df.agg(
            count(self.quarantine.columns[0]),
            count("reason"),
            F.max(when(is_valid, unix_micros("ts"))),
        ).first()
        batch.add(received=received_count, rejected=rejected_count)
        batch.advance_clock(max_event_time)
        if rejected_count:
            rejected_df = parsed_df.filter(~is_valid).select(*self.quarantine.columns)
            if self._strict:
                raise MalformedInputError(
                    f"{rejected_count} malformed rows, such as {rejected_df.first()}"
                )
            self.quarantine.write(rejected_df.hint("rebalance"), batch.id)
        return parsed_df.filter(is_valid).drop("reason", "raw_line", "payload")


class MessageValidator(LineValidator):
    """Deduplicate, decode and validate raw messages, ignoring redeliveries.

    Seen offsets are tracked in bitmaps, one bit per offset. Unlike a high-water mark per partition,
    this stays correct when messages arrive out of order.
    """

    schema = MESSAGE_SCHEMA
    arrival = ("broker_ts", "partition_id", "msg_offset")
    _KEYS = ("partition_id", "broker_period")
    _PERIOD = 10 * MINUTE

    def __init__(
        self,
        line_format: LineFormat,
        output_dir: Location,
        state_dir: Location,
        strict: bool = False,
    ) -> None:
        super().__init__(output_dir, strict)
        self._format = line_format
        self._seen = CompactingTable(
            state_dir / "seen_offsets",
            "partition_id bigint, broker_period timestamp, word bigint, bits bigint",
            key=["broker_period", "partition_id", "word"],
            reduce=lambda bitmaps_df: merge_bitmaps(bitmaps_df, self._KEYS),
            private=True,
        )

    def accept(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        messages_df = batch_df.withColumn(
            "broker_period", period_start("broker_ts", self._PERIOD)
        )
        seen_df = self._seen.read(batch.id, keys=messages_df.select("broker_period"))
        new_df = filter_unset_bits(
            messages_df.distinct(), seen_df, self._KEYS, "msg_offset"
        )
        decoded_df = batch.hold(self._format.decode(new_df))
        if not batch.is_last:
            self._seen.write(
                build_bitmaps(decoded_df, self._KEYS, "msg_offset"), batch.id
            )
        return self._sort_out(decoded_df, batch).drop("broker_period")
