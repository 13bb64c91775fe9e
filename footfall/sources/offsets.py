"""Consumer group offset tracking that persists across checkpoints.

Spark neither reads nor commits Kafka consumer group offsets, so they are stored in a table instead.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from footfall.sinks.files import Location
from footfall.sinks.tables import AppendOnlyTable
from footfall.sources.feeds import EARLIEST, LATEST, FileFeed, TopicFeed
from footfall.sources.tables import MESSAGE_SCHEMA, SCHEMAS

GROUP_PARTITION_KEYS = ["group_id", "partition_id"]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per group and partition, even after a rewind."""
    successful = commits.filter(col("next_offset").isNotNull())
    latest_offset = max_by("next_offset", "seq").alias("next_offset")
    return successful.groupBy(*GROUP_PARTITION_KEYS).agg(latest_offset)


def get_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return each partition's ``first_offset`` (inclusive) and ``end_offset`` (exclusive)."""
    return messages.groupBy("partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


class CommitLog(AppendOnlyTable):
    """A log of committed consumer group offsets, using the ``consumer_offsets`` schema."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder, SCHEMAS["consumer_offsets"])

    def commit(self, offsets: DataFrame, commit_id: int | None = None) -> None:
        """Commit one ``next_offset`` per group and partition, as ``commit_id`` or the next ID."""
        commit_id = len(self.batch_ids()) if commit_id is None else commit_id
        self.write(offsets.withColumn("seq", lit(commit_id).cast("long")), commit_id)


@dataclass(frozen=True)
class Subscription:
    """A feed that resumes a Kafka or file-backed topic from the committed offsets of ``group``.

    ``commits`` is the directory of a :class:`CommitLog`, where the job appends the group's next
    offsets after every batch. A group with no commits begins at ``start``: latest, earliest, or an
    explicit offset per partition. An interrupted batch is not committed, so resume from its
    checkpoint once before discarding that checkpoint.
    """

    topic: FileFeed | TopicFeed
    group: str
    commits: str
    start: str | Mapping[int, int] = LATEST

    @property
    def batch_limit(self) -> int | None:
        """The batch limit of the underlying feed."""
        return self.topic.batch_limit

    def pinned(self, offsets_file: Location) -> Subscription:
        """Return a copy with ``start`` resolved, saved once per checkpoint in ``offsets_file``."""
        if not offsets_file.exists():
            offsets_file.publish_json(self._first_offsets(offsets_file.spark))
        start = offsets_file.read_json()
        if isinstance(start, Mapping):
            start = {int(partition): offset for partition, offset in start.items()}
        return replace(self, start=start)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        if isinstance(self.topic, TopicFeed):
            return replace(self.topic, starting_offsets=self.start).stream(
                spark, schema
            )
        messages = self.topic.stream(spark, schema)
        if self.start == EARLIEST:
            return messages
        start_offsets_sql = ", ".join(
            f"{partition}L, {offset}L" for partition, offset in self.start.items()
        )
        return messages.filter(
            f"(msg_offset < map({start_offsets_sql})[partition_id]) IS NOT TRUE"
        )

    def commit(
        self,
        messages: DataFrame,
        offset_log_file: Location,
        previous_offsets: Mapping[str, int] | None,
    ) -> dict[str, int]:
        """Commit a batch's end offsets and return them as the next call's ``previous_offsets``.

        ``offset_log_file`` is the batch's entry in Spark's offset log. For Kafka it lists the end
        offset of every partition, including idle ones, so no messages need to be fetched again.
        """
        spark = messages.sparkSession
        if isinstance(self.topic, FileFeed):
            end_offsets = {
                str(partition): end
                for partition, _, end in get_offset_ranges(messages).collect()
            }
        elif offset_log_file.exists():
            end_offsets = json.loads(offset_log_file.read_bytes().splitlines()[-1])[
                self.topic.topic
            ]
        else:
            end_offsets = {}
        start_offsets = self.start if isinstance(self.start, Mapping) else {}
        offsets = {
            str(partition): offset
            for partition, offset in (previous_offsets or start_offsets).items()
        }
        for partition, end in end_offsets.items():
            offsets[partition] = max(end, offsets.get(partition, end))
        if offsets != previous_offsets:
            self._write(spark, offsets)
        return offsets

    def _first_offsets(self, spark: SparkSession) -> str | dict[int, int]:
        commits = CommitLog(Location(spark, self.commits)).read()
        group_commits = get_latest_commits(
            commits.filter(col("group_id") == self.group)
        ).drop("group_id")
        if committed_offsets := dict(group_commits.collect()):
            return committed_offsets
        if self.start == LATEST and isinstance(self.topic, FileFeed):
            offset_ranges = get_offset_ranges(
                self.topic.snapshot(spark, MESSAGE_SCHEMA)
            )
            end_offsets = {
                partition: end for partition, _, end in offset_ranges.collect()
            }
            self._write(spark, end_offsets)
            return end_offsets or EARLIEST
        return (
            self.start if isinstance(self.start, str) else dict(self.start) or EARLIEST
        )

    def _write(self, spark: SparkSession, offsets: Mapping[int | str, int]) -> None:
        rows = [
            (self.group, int(partition), offset)
            for partition, offset in offsets.items()
        ]
        schema = "group_id string, partition_id bigint, next_offset bigint"
        commit_log = CommitLog(Location(spark, self.commits))
        commit_log.commit(spark.createDataFrame(rows, schema).repartition(1))
