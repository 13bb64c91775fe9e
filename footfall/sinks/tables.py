"""Parquet tables that append one ``batch_id=N`` partition per batch.

Each partition is written atomically and is immutable. Writes are therefore idempotent, and a
replayed batch can read the same snapshot as its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from footfall.operators.pruning import filter_by_keys
from footfall.sinks.files import Location
from footfall.sinks.scratch import write_parquet

MERGE_EVERY = 16


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


class AppendOnlyTable:
    """An append-only table that any Parquet reader can read directly."""

    def __init__(
        self, folder: Location, schema: str, partition_by: str | None = None
    ) -> None:
        self.folder = folder
        self.columns = StructType.fromDDL(schema).names
        self._spark = folder.spark
        self._stored_schema = f"{schema}, batch_id bigint"
        self._partition_by = partition_by

    def batch_ids(self) -> list[int]:
        """Return the IDs of the stored batches in ascending order."""
        name_parts = [name.partition("=") for name in self.folder.names()]
        return sorted(int(value) for name, _, value in name_parts if name == "batch_id")

    def labels(self) -> list[str]:
        """Return the batch labels, skipping batches without one."""
        files = [
            self.folder / f"batch_id={batch_id}/_label.json"
            for batch_id in self.batch_ids()
        ]
        return [file.read_json() for file in files if file.exists()]

    def write(
        self, rows: DataFrame, batch_id: int, label: str | None = None
    ) -> Location:
        """Atomically write a batch and its optional label, unless the batch already exists."""

        def write_batch(path: str) -> None:
            write_parquet(rows.select(*self.columns), path, self._partition_by)
            if label is not None:
                Location(self._spark, f"{path}/_label.json").publish_json(label)

        batch_dir = self.folder / f"batch_id={batch_id}"
        batch_dir.publish(write_batch)
        return batch_dir

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self.read_batches(self.batch_ids()).select(*self.columns)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        if not batch_ids:
            return create_empty_df(self._spark, self._stored_schema)
        reader = self._spark.read.schema(self._stored_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *[f"{self.folder.path}/batch_id={batch_id}" for batch_id in batch_ids]
        )


class CompactingTable(AppendOnlyTable):
    """A table compacted for lookups by the job writing it. ``reduce`` merges rows across batches.

    To limit the files opened per read, every ``MERGE_EVERY`` directories in a size tier are
    compacted into one run under ``_merged``. Compacted runs are sorted by ``key`` for data
    skipping. Compaction deletes the compacted runs it supersedes and, if the table is ``private``
    to its job, the source batches too.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        private: bool = False,
    ) -> None:
        super().__init__(folder, schema)
        self.key = list(key)
        self._reduce = reduce
        self._private = private
        self._own: dict[range, Location] = {}

    def write(
        self, rows: DataFrame, batch_id: int, label: str | None = None
    ) -> Location:
        batch_dir = super().write(rows, batch_id, label)
        if self._private:
            self._own[range(batch_id, batch_id + 1)] = batch_dir
        return batch_dir

    def read(
        self,
        before: int | None = None,
        keys: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the one ``before`` a given batch, with optional filters.

        ``keys`` holds a subset of the key columns. The ``where`` predicate must give the same
        result for every version of a key.
        """
        if before is None:
            runs = self._runs(max(self.batch_ids(), default=-1) + 1)
        else:
            runs = self._merged(self._runs(before))
        rows = self._scan(runs)
        if where is not None:
            rows = rows.filter(where)
        if keys is not None and runs:
            rows = filter_by_keys(rows, keys)
        if self._reduce and sum(map(len, runs)) > 1:
            rows = self._reduce(rows)
        return rows.select(*self.columns)

    def _runs(self, end: int) -> list[range]:
        """Return the fewest compacted runs and single batches covering batch IDs below ``end``."""
        names = (self.folder / "_merged").names() if end >= MERGE_EVERY else []
        compacted_ranges = sorted(
            tuple(map(int, name.split("-"))) for name in names if name[0].isdigit()
        )
        max_stop_by_start = {
            start: stop for start, stop in compacted_ranges if stop <= end
        }
        runs, start = [], 0
        while start < end:
            runs.append(range(start, start := max_stop_by_start.get(start, start + 1)))
        return runs

    def _merged(self, runs: list[range]) -> list[range]:
        tier_size = MERGE_EVERY
        while (
            len(small_runs := [run for run in runs if len(run) < tier_size])
            >= MERGE_EVERY
        ):
            older_runs = runs[: runs.index(small_runs[0])]
            input_runs = runs[runs.index(small_runs[0]) :]
            compacted_run = range(input_runs[0].start, input_runs[-1].stop)
            rows = (
                self._reduce(self._scan(input_runs))
                if self._reduce
                else self._scan(input_runs)
            )
            if not older_runs and "deleted" in self.columns:
                rows = rows.filter("NOT deleted")
            rows = rows.withColumn(
                "batch_id", lit(compacted_run[-1]).cast("long")
            ).orderBy(*self.key)
            compacted_dir = self._own[compacted_run] = Location(
                self._spark, self._path(compacted_run)
            )
            compacted_dir.publish(lambda path, rows=rows: write_parquet(rows, path))
            for input_run in input_runs:
                if superseded := self._own.pop(input_run, None):
                    superseded.discard()
            runs, tier_size = [*older_runs, compacted_run], tier_size * MERGE_EVERY
        return runs

    def _scan(self, runs: list[range]) -> DataFrame:
        batch_ids = [run.start for run in runs if len(run) == 1]
        rows = self.read_batches(
            [n for n in batch_ids if (self.folder / f"batch_id={n}").exists()]
        )
        if compacted_paths := [self._path(run) for run in runs if len(run) > 1]:
            rows = rows.unionByName(
                self._spark.read.schema(self._stored_schema).parquet(*compacted_paths)
            )
        return rows

    def _path(self, run: range) -> str:
        return f"{self.folder.path}/_merged/{run.start}-{run.stop}"


class UpsertTable(CompactingTable):
    """A changelog of upserts and deletes. Reads resolve each key to its latest batch's row."""

    def __init__(
        self, folder: Location, schema: str, key: Sequence[str], private: bool = False
    ) -> None:
        super().__init__(
            folder, f"{schema}, deleted boolean", key, self._latest, private
        )

    def upsert(
        self, rows: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and write tombstones for ``deleted``. Keys must be unique per batch."""
        changes = rows.withColumn("deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.withColumn("deleted", lit(True))
            changes = changes.select(*self.columns).union(
                tombstones.select(*self.columns)
            )
        self.write(changes, batch_id)

    def replace(self, old: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Write the minimal set of upserts and deletes that turns ``old`` into ``new``."""
        data_cols = self.columns[:-1]
        versions = old.select(*data_cols, lit(True).alias("deleted"))
        versions = versions.union(new.select(*data_cols, lit(False)))
        row = struct("deleted", struct(*data_cols).alias("row"))
        version_pairs = versions.groupBy(*self.key).agg(
            F.min(row).alias("now"), F.max(row).alias("then")
        )
        changes = version_pairs.filter(
            "now.deleted = then.deleted OR now.row != then.row"
        )
        self.write(changes.select("now.row.*", "now.deleted"), batch_id)

    def read(
        self,
        before: int | None = None,
        keys: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        return super().read(before, keys, where).filter("NOT deleted").drop("deleted")

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_cols = [name for name in self.columns if name not in self.key]
        return versions.groupBy(*self.key).agg(
            *[max_by(name, "batch_id").alias(name) for name in value_cols]
        )
