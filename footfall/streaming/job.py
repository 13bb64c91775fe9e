"""The lifecycle shared by all streaming jobs: start, resume and finish.

Spark's checkpoint records each batch's input and replays any interrupted batch. A job reads only
state written by earlier batches and all its writes are idempotent, so a replay fills in missing
outputs without creating duplicates.
"""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass, field, fields
from datetime import timedelta
from typing import Any, ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import END_OF_TIME, SECOND, format_interval
from footfall.session import set_default_state_store
from footfall.sinks.files import Location
from footfall.sinks.scratch import passing_stages
from footfall.sinks.tables import AppendOnlyTable, create_empty_df
from footfall.sources.feeds import Feed
from footfall.sources.offsets import Subscription

logger = logging.getLogger(__name__)


class JobError(RuntimeError):
    """Raised when a job cannot continue without producing incorrect results."""


class Batch:
    """Micro-batch context: its ID, cached DataFrames, and metadata (``memo``) for the next batch.

    In the final batch of a finished job, the event-time clock is past every window and deadline.
    """

    def __init__(self, batch_id: int, previous: dict[str, Any], is_last: bool) -> None:
        self.id = batch_id
        self.is_last = is_last
        self.previous = previous
        self.memo = {**previous, "clock": END_OF_TIME} if is_last else dict(previous)
        self._held: list[DataFrame] = []

    @property
    def clock_before(self) -> int | None:
        """The maximum event time across all earlier batches, in epoch microseconds."""
        return self.previous.get("clock")

    @property
    def clock(self) -> int | None:
        """The maximum event time seen so far, in epoch microseconds."""
        return self.memo.get("clock")

    def advance_clock(self, event_time: int | None) -> None:
        """Advance the clock to ``event_time`` if it is later than the current value."""
        if event_time is not None and (self.clock is None or event_time > self.clock):
            self.memo["clock"] = event_time

    def add(self, **counts: int) -> None:
        """Increment the job's named counters."""
        for name, count in counts.items():
            self.memo[name] = self.memo.get(name, 0) + count

    def hold(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch ends. Partitions on a lost executor are recomputed."""
        self._held.append(df.persist())
        return df

    def hold_events(self, events_df: DataFrame, time_col: str = "ts") -> DataFrame:
        """Cache the batch's events and advance the clock to the maximum of ``time_col``."""
        self.advance_clock(
            self.hold(events_df).agg(F.max(unix_micros(time_col))).first()[0]
        )
        return events_df

    def release(self) -> None:
        for df in reversed(self._held):
            df.unpersist()


@dataclass
class StreamJob(ABC):
    """A job that reads ``feed``, writes under ``output`` and resumes from ``checkpoint``.

    Fields added by subclasses are the job's settings. They cannot change for the lifetime of a
    checkpoint, unless declared with ``compare=False``. If ``console_rows`` is set, up to that many
    rows of each batch's output are also printed under the table's name. An output directory is
    tied to a single checkpoint, unless the job class sets ``outlives_checkpoint``.
    """

    outlives_checkpoint: ClassVar[bool] = False

    spark: SparkSession = field(compare=False)
    feed: Feed = field(compare=False)
    output: str = field(compare=False)
    checkpoint: str = field(compare=False)
    console_rows: int = field(default=0, compare=False, kw_only=True)

    def __post_init__(self) -> None:
        self.outputs = Location(self.spark, self.output)
        self.state = Location(self.spark, self.checkpoint)
        self._ending = self.state / "ending.json"
        self._failure: Exception | None = None
        self._may_replay = False
        self.open()

    @abstractmethod
    def open(self) -> None:
        """Declare the job's tables under ``self.outputs`` and ``self.state``."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose updates are passed to :meth:`process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch and write its outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output as written so far."""

    def start(self, every: timedelta = SECOND) -> StreamingQuery:
        """Start and return a query that triggers at the given interval until it is stopped."""
        self._refuse_if_finished()
        return self._start(None, processingTime=format_interval(every))

    def take_arrivals(self) -> None:
        """Process all available input and stop, leaving windows and partial matches open."""
        self._refuse_if_finished()
        self._drain(None)

    def catch_up(self) -> DataFrame:
        """Run :meth:`take_arrivals` and return the current result."""
        self.take_arrivals()
        return self.result()

    def finish(self) -> DataFrame:
        """Process all input, mark the stream as ended, and finalize all windows and matches.

        A backfill (a first run with no batch limit) does this in a single batch. Otherwise an
        extra empty batch performs the finalization.
        """
        self._check_locations()
        if not self._ending.exists():
            feeds = [value for value in vars(self).values() if isinstance(value, Feed)]
            is_backfill = not self._has_run() and not any(
                feed.batch_limit for feed in feeds
            )
            if not is_backfill:
                self._drain(None)
            self._ending.publish_json(
                {"last_batch": self._batches_done(), "backfill": is_backfill}
            )
        end_marker = self._ending.read_json()
        last_batch_id = end_marker["last_batch"]
        if end_marker["backfill"] and self._batches_done() <= last_batch_id:
            self._drain(last_batch_id)
        if self._batches_done() <= last_batch_id:
            self._run_batch(
                create_empty_df(self.spark, self.stream().schema),
                last_batch_id,
                is_last=True,
            )
        return self.result()

    def is_backfill(self) -> bool:
        """Return whether :meth:`finish` processes all input in one batch. Stable across restarts."""
        return self._ending.exists() and self._ending.read_json()["backfill"]

    def _has_run(self) -> bool:
        return (self.state / "stream").exists()

    def _batches_done(self) -> int:
        return sum(name.endswith(".json") for name in (self.state / "memos").names())

    def _refuse_if_finished(self) -> None:
        if self._ending.exists():
            raise JobError(
                f"the job at {self.checkpoint} was finished and takes no more input"
            )

    def _check_locations(self) -> None:
        """Validate that the checkpoint matches the job's settings and output directory."""
        settings = {
            f.name: str(getattr(self, f.name)) for f in fields(self) if f.compare
        }
        settings["job"] = type(self).__name__
        checkpoint_marker = self.state / "job.json"
        output_marker = self.outputs / "_job.json"
        if output_marker.exists() and self.outlives_checkpoint:
            checkpoint_marker.publish_json(output_marker.read_json())
        if not output_marker.exists() and not self._has_run():
            checkpoint_marker.publish_json(
                {"id": uuid.uuid4().hex, "settings": settings}
            )
            output_marker.publish_json(checkpoint_marker.read_json())
        metadata = checkpoint_marker.read_json() if checkpoint_marker.exists() else None
        if not output_marker.exists() or output_marker.read_json() != metadata:
            raise JobError(
                f"{self.output} was not written from the checkpoint {self.checkpoint}"
            )
        if metadata["settings"] != settings:
            raise JobError(
                f"the checkpoint was made with {metadata['settings']}, not {settings}"
            )
        if isinstance(self.feed, Subscription):
            self.feed = self.feed.pinned(self.state / "first_offsets.json")

    def _drain(self, last_batch_id: int | None) -> None:
        query = self._start(last_batch_id, availableNow=True)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if self._failure is not None:
                raise self._failure from None
            raise
        finally:
            query.stop()

    def _start(
        self, last_batch_id: int | None, **trigger_options: Any
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                # The union rebinds the batch to the job's own session, where AQE is enabled.
                batch_df = create_empty_df(self.spark, batch_df.schema).union(batch_df)
                if last_batch_id is None or batch_id <= last_batch_id:
                    self._run_batch(
                        batch_df, batch_id, is_last=batch_id == last_batch_id
                    )
                elif batch_df.count():
                    self._refuse_if_finished()
            except Exception as exc:
                self._failure = exc
                raise

        self._check_locations()
        self._failure, self._may_replay = None, self._has_run()
        set_default_state_store(self.spark)
        return (
            self.stream()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.state.path}/stream")
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
            .start()
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int, is_last: bool) -> None:
        metadata_dir = self.state / "memos"
        prior_metadata = (
            (metadata_dir / f"{batch_id - 1}.json").read_json() if batch_id else {}
        )
        batch = Batch(batch_id, prior_metadata, is_last)
        try:
            if self._may_replay:
                # Spark's state store needs every batch evaluated, even if a replay skips all writes.
                batch.hold(batch_df).count()
                self._may_replay = False
            with passing_stages():
                self.process(batch_df, batch)
            if isinstance(self.feed, Subscription):
                offsets_path = self.state / f"stream/offsets/{batch_id}"
                batch.memo["offsets"] = self.feed.commit(
                    batch_df, offsets_path, prior_metadata.get("offsets")
                )
            (metadata_dir / f"{batch_id}.json").publish_json(batch.memo)
        finally:
            batch.release()
        logger.info(
            "%s finished batch %d: %s", type(self).__name__, batch_id, batch.memo
        )
        if self.console_rows:
            self._print_outputs(batch_id)

    def _print_outputs(self, batch_id: int) -> None:
        for name, table in vars(self).items():
            if isinstance(table, AppendOnlyTable) and not name.startswith("_"):
                print(f"{name}, batch {batch_id}")
                written_ids = [
                    written_id
                    for written_id in table.batch_ids()[-1:]
                    if written_id >= batch_id
                ]
                output_df = table.read_batches(written_ids).select(*table.columns)
                output_df.show(self.console_rows, truncate=False)
