"""Helpers for applying Python functions to a column on the executors, in Arrow batches."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from footfall.llm.columns import sanitize_text
from footfall.sinks.files import Location
from footfall.sinks.scratch import new_scratch_path

# Results can be several times larger than the input texts, so keep output batches small.
ROWS_PER_OUTPUT_BATCH = 256


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without having it installed."""
    shipped = _shipped_archives(spark.sparkContext)
    if shipped:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
    archive_path.publish_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.path)
    shipped.append(archive_path.path)


@functools.lru_cache(maxsize=1)
def _shipped_archives(context: SparkContext) -> list[str]:
    return []


def map_batches(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    input_col: Column,
    return_type: str,
    batch_size: int = ROWS_PER_OUTPUT_BATCH,
) -> Column:
    """Apply a function that maps an Arrow array to another of the same length.

    The function is broadcast along with any model it is bound to, so each worker unpickles it once
    and reuses its caches across tasks. Only ``input_col`` is transferred out of the JVM.
    """
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(function)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield broadcast_func.value(batch.slice(start, batch_size))

    # The UDF is deterministic, but marking it otherwise stops Spark re-evaluating it for a filter.
    return arrow_udf(apply, return_type).asNondeterministic()(input_col)


def map_texts(
    spark: SparkSession,
    function: Callable[[str], Any],
    text: Column | str,
    return_type: str,
) -> Column:
    """Apply a function to each full text. Null is read as empty, and invalid UTF-8 as U+FFFD."""
    batch_func = functools.partial(
        _map_text_batch, function, to_arrow_type(DataType.fromDDL(return_type))
    )
    return map_batches(spark, batch_func, sanitize_text(text), return_type)


def _map_text_batch(
    function: Callable[[str], Any], result: pa.DataType, texts: pa.Array
) -> pa.Array:
    return pa.array([function(text.as_py()) for text in texts], result)
