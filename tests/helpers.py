"""Test helpers for comparing results and feeding input to streaming jobs."""

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.feeds import FileFeed
from footfall.sources.tables import SCHEMAS, table_path
from tests.awkward_shop import to_arrow_table

NOON = datetime(2024, 2, 27, 12, tzinfo=timezone.utc)


def at(seconds):
    """Return the timestamp ``seconds`` after noon on the first day of the logs."""
    return NOON + timedelta(seconds=seconds)


def epoch(seconds):
    """Return ``at(seconds)`` as Unix epoch seconds, the format used in log lines."""
    return int(at(seconds).timestamp())


def _convert_to_utc(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    return list(
        zip(*[column.to_pylist() for column in _convert_to_utc(result).columns])
    )


def assert_rows(result, expected):
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(collect_tuples(result))
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result, data_dir, sql):
    """Assert that the result has the same schema and rows as the DuckDB query."""
    actual = _convert_to_utc(result)
    expected = _convert_to_utc(run_sql(data_dir, sql))
    assert actual.schema == expected.schema
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if not actual.sort_by(sort_keys).equals(expected.sort_by(sort_keys)):
        assert_rows(actual, collect_tuples(expected))


def create_table_df(spark, name, rows):
    """Create a DataFrame from tuples using the named table's schema."""
    return spark.createDataFrame(to_arrow_table(name, rows))


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class StreamJobHarness:
    """Share input, output and checkpoint directories across job instances to simulate restarts."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.inbox = base_dir / "in"
        self.output = base_dir / "out"
        self.checkpoint = base_dir / "state"

    def start(self, job_cls, feed=None, text=False, **job_kwargs):
        """Create a job that, by default, reads one input file per micro-batch."""
        feed = feed or FileFeed(self.inbox, text=text, batch_limit=1)
        return job_cls(self.spark, feed, self.output, self.checkpoint, **job_kwargs)

    def deliver(self, *batches, name=None):
        """Write each Arrow table or list of lines as the newest file in the input directory."""
        self.inbox.mkdir(parents=True, exist_ok=True)
        for batch in batches:
            file_index = len(list(self.inbox.iterdir()))
            temp_path = self.inbox / ".incoming"
            if isinstance(batch, pa.Table):
                pq.write_table(batch, temp_path)
            else:
                temp_path.write_text("\n".join(batch), encoding="utf-8")
            os.utime(temp_path, (epoch(file_index), epoch(file_index)))
            temp_path.rename(self.inbox / (name or f"part-{file_index}"))

    def step(self, job, batch):
        """Write one input file, process it and return the job's sorted result rows."""
        self.deliver(batch)
        return sorted(collect_tuples(job.catch_up()))


def cut(table, num_slices):
    """Split a table into consecutive slices of roughly equal size."""
    slice_size = -(-len(table) // num_slices)
    return [
        table.slice(start, slice_size) for start in range(0, len(table), slice_size)
    ]
