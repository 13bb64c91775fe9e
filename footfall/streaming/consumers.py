"""Deliver a stored topic to multiple consumer groups, each from its own offsets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from footfall.functions.bits import word_index
from footfall.operators.bitmaps import build_bitmaps, merge_bitmaps, filter_unset_bits
from footfall.operators.skew import join_group_totals
from footfall.sinks.tables import AppendOnlyTable, CompactingTable, create_empty_df
from footfall.sources import formats
from footfall.sources.feeds import FileFeed
from footfall.sources.offsets import (
    GROUP_PARTITION_KEYS,
    CommitLog,
    get_latest_commits,
    get_offset_ranges,
)
from footfall.sources.tables import MESSAGE_SCHEMA, SCHEMAS
from footfall.streaming.job import Batch, JobError, StreamJob

_DELIVERY_SCHEMA = f"group_id string, {MESSAGE_SCHEMA}, {formats.BEHAVIOR.schema}, reason string, outcome string"
_PROGRESS_SCHEMA = (
    "group_id string, partition_id bigint, start_offset bigint, was_reset boolean, "
    "end_offset bigint, messages bigint, malformed bigint, next_offset bigint"
)
RECORD, QUARANTINE = "record", "quarantine"


def resolve_start_offsets(commits_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the start offset for each group in ``commits_df`` and partition in ``ranges_df``.

    The committed offset is used if it lies between ``first_offset`` and ``end_offset``, inclusive.
    Otherwise the group starts at the partition's ``reset_offset`` and ``was_reset`` is true.
    """
    group_ids = commits_df.agg(collect_set("group_id")).scalar()
    group_partitions_df = ranges_df.withColumn("groups", group_ids).withColumn(
        "group_id", explode("groups")
    )
    committed = col("next_offset")
    valid_offset = when(
        committed.between(col("first_offset"), col("end_offset")), committed
    )
    return group_partitions_df.join(
        get_latest_commits(commits_df), GROUP_PARTITION_KEYS, "left"
    ).select(
        *GROUP_PARTITION_KEYS,
        coalesce(valid_offset, "reset_offset").alias("start_offset"),
        valid_offset.isNull().alias("was_reset"),
        "end_offset",
    )


@dataclass(kw_only=True)
class ConsumerGroupsJob(StreamJob):
    """Deliver each group's backlog of behaviour messages exactly once, and commit its new offsets.

    Groups and their offsets are read from the table at ``committed``, and ``starting_offsets``
    (keyed by group, then partition) overrides them. A group without a valid offset starts after
    the last message present when the job first runs. Partitions discovered later are read from
    the beginning.

    ``deliveries`` holds each group's valid records and malformed messages in separate partitions.
    ``offsets`` is a commit log that any other job can subscribe from. Delivery state is stored
    entirely in the output, so the job can switch to a new checkpoint at any time.
    """

    outlives_checkpoint = True

    committed: str | None = field(default=None, compare=False)
    starting_offsets: Mapping[str, Mapping[int, int]] | None = field(
        default=None, compare=False
    )

    def open(self) -> None:
        if not isinstance(self.feed, FileFeed):
            raise JobError(
                "several groups can only be served from a stored copy of the topic"
            )
        self.deliveries = AppendOnlyTable(
            self.outputs / "deliveries", _DELIVERY_SCHEMA, "outcome"
        )
        self.progress = AppendOnlyTable(self.outputs / "progress", _PROGRESS_SCHEMA)
        self.offsets = CommitLog(self.outputs / "offsets")
        self._seen = CompactingTable(
            self.outputs / "_seen_offsets",
            "word bigint, partition_id bigint, bits bigint",
            ["word", "partition_id"],
            reduce=lambda bitmaps_df: merge_bitmaps(bitmaps_df, ["partition_id"]),
            private=True,
        )

    def stream(self) -> DataFrame:
        return self.feed.stream(self.spark, MESSAGE_SCHEMA)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        output_batch_id = self._first_number() + batch.id
        messages_df = batch.hold(batch_df.distinct())
        progress_df = batch.hold(self._standing(output_batch_id, messages_df))
        keys_df = messages_df.select(word_index("msg_offset").alias("word"))
        new_df = filter_unset_bits(
            messages_df,
            self._seen.read(output_batch_id, keys_df),
            ["partition_id"],
            "msg_offset",
        )
        start_offsets_df = progress_df.select(*GROUP_PARTITION_KEYS, "start_offset")
        candidates_df = join_group_totals(
            formats.BEHAVIOR.decode(new_df), start_offsets_df, ["partition_id"]
        )
        outcome = when(col("reason").isNull(), RECORD).otherwise(QUARANTINE)
        deliveries_df = candidates_df.filter("msg_offset >= start_offset").withColumn(
            "outcome", outcome
        )
        self.deliveries.write(deliveries_df, output_batch_id)
        self._account_for(output_batch_id, progress_df)

    def result(self) -> DataFrame:
        latest_df = self.progress.read_batches(self.progress.batch_ids()[-1:])
        return latest_df.drop("next_offset", "batch_id")

    def _first_number(self) -> int:
        """Return the output batch ID for this checkpoint's first batch.

        Also commit any batch that an earlier checkpoint delivered but left uncommitted.
        """
        first_id_path = self.state / "first_number.json"
        if not first_id_path.exists():
            delivered_ids = self.deliveries.batch_ids()
            for batch_id in set(delivered_ids) - set(self.offsets.batch_ids()):
                messages_df = self.deliveries.read_batches([batch_id])
                self._account_for(batch_id, self._standing(batch_id, messages_df))
            first_id_path.publish_json(len(delivered_ids))
        return first_id_path.read_json()

    def _standing(self, batch_id: int, messages_df: DataFrame) -> DataFrame:
        """Return the previous progress, with new partitions added and end offsets updated."""
        prior_df = self.progress.read_batches([batch_id - 1] if batch_id else []).drop(
            "batch_id"
        )
        if batch_id:
            ranges_df = get_offset_ranges(messages_df).withColumn(
                "reset_offset", lit(0)
            )
        else:
            ranges_df = get_offset_ranges(
                self.feed.snapshot(self.spark, MESSAGE_SCHEMA)
            )
            ranges_df = ranges_df.withColumn("reset_offset", col("end_offset"))
        added_df = resolve_start_offsets(
            self._commits(), ranges_df.join(prior_df, "partition_id", "left_anti")
        )
        end_offsets_df = ranges_df.select(
            "partition_id", col("end_offset").alias("new_end")
        )
        updated_df = prior_df.join(end_offsets_df, "partition_id", "left")
        updated_df = updated_df.withColumn(
            "end_offset", greatest("end_offset", "new_end")
        ).drop("new_end")
        return updated_df.unionByName(added_df, allowMissingColumns=True)

    def _commits(self) -> DataFrame:
        schema = SCHEMAS["consumer_offsets"]
        commits_df = create_empty_df(self.spark, schema)
        if self.committed:
            commits_df = self.spark.read.schema(schema).parquet(str(self.committed))
        overrides = [
            (2**63 - 1, group, int(partition), offset)
            for group, offsets in (self.starting_offsets or {}).items()
            for partition, offset in offsets.items()
        ]
        return (
            commits_df.union(self.spark.createDataFrame(overrides, schema))
            if overrides
            else commits_df
        )

    def _account_for(self, batch_id: int, progress_df: DataFrame) -> None:
        """Record the seen offsets and progress of a delivered batch, committing its offsets last."""
        delivered_df = self.deliveries.read_batches([batch_id])
        self._seen.write(
            build_bitmaps(delivered_df, ["partition_id"], "msg_offset"), batch_id
        )
        deltas_df = delivered_df.groupBy(*GROUP_PARTITION_KEYS).agg(
            count("*").alias("more_messages"),
            count("reason").alias("more_malformed"),
            (F.max("msg_offset") + 1).alias("reached"),
        )
        totals = {
            name: zeroifnull(name) + zeroifnull(f"more_{name}")
            for name in ("messages", "malformed")
        }
        updated_df = progress_df.join(
            deltas_df, GROUP_PARTITION_KEYS, "left"
        ).withColumns(
            {
                **totals,
                "next_offset": greatest("start_offset", "next_offset", "reached"),
            }
        )
        self.progress.write(updated_df, batch_id)
        self.offsets.commit(self.progress.read_batches([batch_id]), batch_id)
