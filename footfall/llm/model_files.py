"""Save and load a fitted model as one file of named arrays, on any file system Spark supports."""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from footfall.sinks.files import Location


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Atomically write the arrays to a new file. Raise ``FileExistsError`` if it already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    if not Location(spark, path).publish_bytes(buffer.getvalue()):
        raise FileExistsError(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load arrays written by :func:`save_arrays`. Pickle is disabled to prevent code execution."""
    with np.load(
        io.BytesIO(Location(spark, path).read_bytes()), allow_pickle=False
    ) as arrays:
        return dict(arrays)
