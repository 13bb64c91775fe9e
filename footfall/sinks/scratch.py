"""Scratch directories on shared storage, so intermediate tables survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from footfall.sinks.files import Location

_TEMPORARY_STAGES: ContextVar[list[Stage] | None] = ContextVar(
    "passing stages", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The name of a new folder under the cluster's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_scratch_root().name
    return f"{root.rstrip('/')}/footfall/{prefix}-{uuid.uuid4().hex}"


@functools.cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="footfall-", ignore_cleanup_errors=True)


def materialize_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists.

    The rebalance hint avoids small files while still splitting large partitions across tasks.
    """
    rebalanced = rows.hint("rebalance", partition_by) if partition_by else rows
    write_parquet(rebalanced, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet files to a new directory, optionally partitioned by a column."""
    rows.write.parquet(path, partitionBy=partition_by)


class Stage:
    """An intermediate result materialized to shared storage to truncate its lineage.

    Unlike a cached DataFrame, it survives executor loss. It exposes its row count (``size``),
    estimated in-memory size (``bytes``) and any named aggregates (``measures``). All are computed
    in a single pass on first access, which must happen before the stage is discarded.
    """

    def __init__(self, rows: DataFrame, **measures: Column) -> None:
        spark = rows.sparkSession
        self._location = Location(spark, new_scratch_path(spark, "stage"))
        self._location.create(functools.partial(write_parquet, rows))
        if (temporary_stages := _TEMPORARY_STAGES.get()) is not None:
            temporary_stages.append(self)
        self.rows = spark.read.schema(rows.schema).parquet(self._location.path)
        self._aggregates = measures

    @functools.cached_property
    def measures(self) -> dict[str, Any]:
        agg_exprs = {
            **self._aggregates,
            "size": count("*"),
            "bytes": F.sum(estimate_row_bytes(self.rows)),
        }
        aggregated = self.rows.agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        return aggregated.first().asDict()

    @property
    def size(self) -> int:
        return self.measures["size"]

    @property
    def bytes(self) -> int:
        return self.measures["bytes"] or 0

    def discard(self) -> None:
        """Delete the stage's files. Call this only after all reads have finished."""
        self._location.discard()


@contextmanager
def passing_stages() -> Iterator[None]:
    """Discard all stages created in the block on exit. Results must be written before then."""
    stages: list[Stage] = []
    token = _TEMPORARY_STAGES.set(stages)
    try:
        yield
    finally:
        _TEMPORARY_STAGES.reset(token)
        for stage in stages:
            stage.discard()


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate row size: 8 bytes per field, 8 for the null bitmap, plus variable-length data."""
    quoted_names = [f"`{name.replace('`', '``')}`" for name in rows.columns]
    return _estimate_struct_bytes([col(name) for name in quoted_names], rows.schema)


def _estimate_struct_bytes(columns: list[Column], schema: StructType) -> Column:
    variable_sizes = (
        _estimate_variable_bytes(column, field.dataType)
        for column, field in zip(columns, schema)
    )
    non_null_sizes = (
        coalesce(size, lit(0)) for size in variable_sizes if size is not None
    )
    return sum(non_null_sizes, lit(8 * (len(columns) + 1)).cast("long"))


def _estimate_variable_bytes(column: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, StringType | BinaryType):
        return octet_length(column)
    if isinstance(data_type, StructType):
        return _estimate_struct_bytes(
            [column[name] for name in data_type.names], data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.size(column) * 8 + 16
    if isinstance(data_type, ArrayType | MapType):
        return F.size(column) * 16 + octet_length(column.cast("string"))
    return None
