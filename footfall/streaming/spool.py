"""File-backed storage for per-batch state with event-time expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from footfall.sinks.files import Location
from footfall.sinks.scratch import write_parquet
from footfall.sinks.tables import create_empty_df
from footfall.streaming.job import Batch


class ExpiringBatchStore:
    """Stores each batch's rows in a directory named with the batch ID and expiry time.

    Each batch writes its rows once, and they are never rewritten. Spark's state store cannot hold
    these rows, because whether a row is counted depends on its own event clock value.
    """

    def __init__(self, base_dir: Location, schema: str) -> None:
        self.columns = StructType.fromDDL(schema).names
        self.folder = base_dir
        self._schema = schema
        self._own: dict[tuple[int, int], Location] = {}

    def add(self, df: DataFrame, batch: Batch, until: int) -> None:
        """Retain rows for later batches while the clock is at most ``until`` (epoch microseconds).

        Expired data written earlier in this run is deleted once no batch replay can need it.
        """
        batch_dir = self._own.setdefault(
            (batch.id, until), self.folder / f"{batch.id}_{until}"
        )
        batch_dir.publish(lambda path: write_parquet(df.select(*self.columns), path))
        for expired_key in [
            key for key in self._own if key[0] < batch.id and _is_expired(key[1], batch)
        ]:
            self._own.pop(expired_key).discard()

    def read(self, batch: Batch) -> DataFrame:
        """Read the rows from earlier batches that had not expired when this batch started."""
        entries = [name.split("_") for name in self.folder.names() if name[0].isdigit()]
        paths = [
            f"{self.folder.path}/{batch_id}_{until}"
            for batch_id, until in entries
            if int(batch_id) < batch.id and not _is_expired(int(until), batch)
        ]
        if not paths:
            return create_empty_df(self.folder.spark, self._schema)
        return self.folder.spark.read.schema(self._schema).parquet(*paths)


def _is_expired(until: int, batch: Batch) -> bool:
    return batch.clock_before is not None and until < batch.clock_before
