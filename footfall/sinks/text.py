"""Write reports as UTF-8 text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import left, length

from footfall.sinks.scratch import materialize_parquet


def repartition_by_window_range(rows: DataFrame) -> DataFrame:
    """Range-partition by ``window_end``. This samples the input, so materialize it first."""
    return rows.repartitionByRange("window_end")


def write_reports(
    reports: DataFrame, path: str, order_by: Sequence[str] = ("window_end",)
) -> None:
    """Write the ``report`` column as text files in a new directory.

    ``reports`` must be partitioned with :func:`repartition_by_window_range`. Reading the files in
    name order then yields the reports sorted by ``order_by``.
    """
    without_trailing_newline = left("report", length("report") - 1)
    reports.sortWithinPartitions(*order_by).select(without_trailing_newline).write.text(
        path
    )


def store_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Write reports to the ``table`` (Parquet) and ``text`` subdirectories and return the table."""
    materialized = materialize_parquet(reports, f"{output_dir}/table")
    write_reports(repartition_by_window_range(materialized), f"{output_dir}/text")
    return materialized
