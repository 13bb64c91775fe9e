"""Data quality metrics for raw logs: malformed line counts and rejection reasons."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame

from footfall.analytics.events import filter_not_null, union_logs
from footfall.sources.formats import LineFormat


def find_malformed_lines(
    logs: Mapping[str, DataFrame], formats: Mapping[str, LineFormat]
) -> DataFrame:
    """Return the lines that fail to parse, with the reason. ``formats`` is keyed by log name."""
    parsed = {name: formats[name].parse(lines) for name, lines in logs.items()}
    return filter_not_null(union_logs(parsed, "seq", "raw_line", "reason"), "reason")


def count_ingested_lines(
    logs: Mapping[str, DataFrame], malformed: DataFrame
) -> dict[str, dict[str, int]]:
    """Count the ``accepted`` and ``rejected`` lines in each log."""
    received, rejected = (
        Counter(dict(lines.groupBy("log_name").count().collect()))
        for lines in (union_logs(logs), malformed)
    )
    return {
        name: {"accepted": received[name] - rejected[name], "rejected": rejected[name]}
        for name in logs
    }
