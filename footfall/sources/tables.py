"""Schemas and readers for the shop's source tables."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import utc_day
from footfall.sinks.files import Location
from footfall.sinks.scratch import new_scratch_path, write_parquet

LINE_SCHEMA = "seq bigint, raw_line string"
MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, broker_ts timestamp, payload binary"
)

_TIMESTAMP_FIELDS = "ts timestamp, received_at timestamp"

SCHEMAS = {
    "user_behavior": (
        f"seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, {_TIMESTAMP_FIELDS}"
    ),
    "access_log": f"seq bigint, ip string, http_method string, url string, {_TIMESTAMP_FIELDS}",
    "ad_click_log": (
        f"seq bigint, user_id bigint, ad_id bigint, province string, city string, {_TIMESTAMP_FIELDS}"
    ),
    "login_log": f"seq bigint, user_id bigint, ip string, event_type string, {_TIMESTAMP_FIELDS}",
    "keyed_values": "seq bigint, key_id bigint, amount bigint",
    "clicker_labels": "user_id bigint, is_fraud boolean, reviewed_on date",
    "login_labels": "seq bigint, is_attack boolean, reviewed_on date",
    "consumer_offsets": "seq bigint, group_id string, partition_id bigint, next_offset bigint",
    "behavior_topic": MESSAGE_SCHEMA,
    "behavior_lines": LINE_SCHEMA,
    "access_lines": LINE_SCHEMA,
    "ad_click_lines": LINE_SCHEMA,
    "login_lines": LINE_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def iter_daily_loads(
    log_df: DataFrame, *columns: str
) -> Iterator[tuple[date, DataFrame]]:
    """Yield ``(day, df)`` with the selected columns for each UTC day of ``received_at``, in order.

    The log is scanned once and staged in a scratch directory partitioned by day. The yielded
    DataFrames are only readable until the iterator is exhausted.
    """
    spark = log_df.sparkSession
    dated_df = log_df.select(*columns, utc_day("received_at").alias("day"))
    staging_dir = Location(spark, new_scratch_path(spark, "loads"))
    staging_dir.create(lambda path: write_parquet(dated_df, path, "day"))
    for partition in sorted(
        name for name in staging_dir.names() if name.startswith("day=")
    ):
        daily_df = spark.read.schema(dated_df.drop("day").schema).parquet(
            (staging_dir / partition).path
        )
        yield date.fromisoformat(partition.removeprefix("day=")), daily_df
    staging_dir.discard()
