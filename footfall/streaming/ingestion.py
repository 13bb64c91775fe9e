"""Ingest raw lines and messages into typed tables.

The checkpoint tracks which files or offsets have been loaded, so rerunning a job appends only new
data.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from footfall.functions.times import utc_day
from footfall.sinks.tables import AppendOnlyTable
from footfall.sources import formats
from footfall.sources.tables import LINE_SCHEMA, MESSAGE_SCHEMA
from footfall.streaming.intake import LineValidator, MessageValidator
from footfall.streaming.job import Batch, StreamJob


@dataclass(kw_only=True)
class IngestJob(StreamJob):
    """Load valid lines into ``records``, partitioned by UTC event day, and quarantine the rest."""

    line_format: ClassVar[formats.LineFormat]
    schema: ClassVar[str]

    strict: bool = field(default=False, compare=False)

    def open(self) -> None:
        self.intake = LineValidator(self.outputs, self.strict)
        self.records = AppendOnlyTable(
            self.outputs / "records",
            f"{self.schema}, event_day date",
            partition_by="event_day",
        )

    def stream(self) -> DataFrame:
        return self.line_format.parse(self.feed.stream(self.spark, LINE_SCHEMA))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        valid_df = self.intake.accept(batch_df, batch)
        self.records.write(valid_df.withColumn("event_day", utc_day("ts")), batch.id)

    def result(self) -> DataFrame:
        return self.records.read().drop("event_day")


class IngestBehaviorJob(IngestJob):
    """Load behaviour log lines into a typed table."""

    line_format = formats.BEHAVIOR
    schema = f"seq bigint, {line_format.schema}"


class IngestAdClicksJob(IngestJob):
    """Load ad click log lines into a typed table."""

    line_format = formats.AD_CLICK
    schema = f"seq bigint, {line_format.schema}"


class IngestLoginsJob(IngestJob):
    """Load login log lines into a typed table."""

    line_format = formats.LOGIN
    schema = f"seq bigint, {line_format.schema}"


@dataclass(kw_only=True)
class IngestAccessLogJob(IngestJob):
    """Load web access log lines into a typed table.

    Timestamps are parsed in ``zone``. The log does not identify users, so ``user_id`` is always null.
    """

    line_format = formats.ACCESS
    schema = "seq bigint, ip string, user_id string, ts timestamp, http_method string, url string"

    zone: str = "UTC"

    def stream(self) -> DataFrame:
        parsed_df = self.line_format.parse(
            self.feed.stream(self.spark, LINE_SCHEMA), self.zone
        )
        return parsed_df.withColumn("user_id", lit(None).cast("string"))


class IngestBehaviorTopicJob(IngestJob):
    """Load a topic of behaviour messages into a typed table, each message exactly once."""

    line_format = formats.BEHAVIOR
    schema = f"partition_id bigint, msg_offset bigint, {line_format.schema}"

    def open(self) -> None:
        super().open()
        self.intake = MessageValidator(
            self.line_format, self.outputs, self.state, self.strict
        )

    def stream(self) -> DataFrame:
        return self.feed.stream(self.spark, MESSAGE_SCHEMA)
