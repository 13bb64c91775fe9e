"""File and Kafka sources for streaming jobs."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from footfall.operators.skew import join_group_totals
from footfall.sinks.files import Location
from footfall.sources.tables import LINE_SCHEMA, MESSAGE_SCHEMA

ORIGIN = "origin"
EARLIEST, LATEST = "earliest", "latest"

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


@runtime_checkable
class Feed(Protocol):
    """A streaming source that reads at most ``batch_limit`` units (files or offsets) per batch."""

    batch_limit: int | None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame with the given schema."""


@dataclass(frozen=True)
class FileFeed:
    """A source that streams a file, or a directory's new files oldest first, with no age limit.

    Parquet files must match the job's input schema. If ``text`` is set, the files contain plain log
    lines, which the job numbers in arrival order. ``batch_limit`` caps the files per batch. If it
    is unset, each batch reads all available files, which is the fastest way to clear a backlog.
    """

    path: str
    text: bool = False
    batch_limit: int | None = None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        if self.text and schema != LINE_SCHEMA:
            raise ValueError(
                f"text files hold log lines, but the job reads rows of {schema}"
            )
        reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        path = str(self.path)
        if Location(spark, path).is_file():
            # Spark streams only from directories and globs, so convert the file path to a glob.
            parent, separator, name = re.sub(
                r"([\\*?\[\]{},])", r"\\\1", path
            ).rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        if not self.text:
            return reader.schema(schema).parquet(path)
        origin_cols = [
            f"_metadata.file_{name}"
            for name in ("modification_time", "path", "block_start")
        ]
        return reader.text(path).select(
            lit(None).cast("long").alias("seq"),
            col("value").alias("raw_line"),
            struct(*origin_cols).alias(ORIGIN),
        )

    def snapshot(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the currently available Parquet files as a batch DataFrame."""
        return spark.read.schema(schema).parquet(str(self.path))


def number_lines(lines: DataFrame, start: int) -> DataFrame:
    """Assign consecutive ``seq`` values from ``start`` to text lines, ordered by file and line.

    ``lines`` must come directly from the file scan, with no shuffle. Each file block is then read
    in order by a single task, even on retry, so only a running total of lines per block is needed.
    Rows with a null origin pass through.
    """
    with_row_id = lines.withColumn("_row", monotonically_increasing_id())
    blocks = (
        with_row_id.filter(col(ORIGIN).isNotNull())
        .groupBy(ORIGIN)
        .agg(count("*").alias("lines"), F.min("_row").alias("first_row"))
    )
    # This unpartitioned window runs in a single task, but it has only one row per block, no more
    # than Spark already lists to plan the scan.
    cumulative_lines = F.sum("lines").over(Window.orderBy(ORIGIN))
    seq_offset = cumulative_lines - col("lines") - col("first_row") + start
    joined = join_group_totals(
        with_row_id, blocks.select(ORIGIN, seq_offset.alias("_shift")), [ORIGIN], "left"
    )
    return joined.withColumn("seq", col("_row") + col("_shift")).drop(
        ORIGIN, "_row", "_shift"
    )


@dataclass(frozen=True)
class TopicFeed:
    """A Kafka topic source. Requires the ``spark-sql-kafka`` connector.

    A new checkpoint starts at ``starting_offsets``: latest, earliest, or an explicit offset per
    partition. To resume from the group's committed offsets, wrap the feed in a ``Subscription``.
    """

    brokers: str
    topic: str
    group: str
    starting_offsets: str | Mapping[int, int] = LATEST
    batch_limit: int | None = None

    def options(self) -> dict[str, str]:
        """Build the options for Spark's Kafka source."""
        starting_offsets = self.starting_offsets
        if isinstance(starting_offsets, Mapping):
            starting_offsets = json.dumps({self.topic: dict(starting_offsets)})
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.group.id": self.group,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
        }
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return options

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        if schema != MESSAGE_SCHEMA:
            raise ValueError(
                f"a topic holds messages, but the job reads rows of {schema}"
            )
        return rename_kafka_columns(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


def rename_kafka_columns(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the stored topic schema."""
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_ts"),
        col("value").alias("payload"),
    )
