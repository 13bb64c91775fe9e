"""Spark session settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Keep streaming state off-heap in RocksDB and upload only each batch's changelog on commit.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session, leaving master, sizes and ``spark.checkpoint.dir`` to the deployment."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Reduce overhead: every micro-batch plans and compiles the same dozens of small queries.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        # Unlike the default INT96, this type has statistics, so time filters can skip data.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        **STATE_STORE_SETTINGS,
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_default_state_store(spark: SparkSession) -> None:
    """Apply defaults for any unset state store settings. They last for the rest of the session."""
    for key, value in STATE_STORE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
