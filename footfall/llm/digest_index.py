"""A distributed minimal perfect hash table mapping text digests to document ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from footfall.llm.perfect_hash import PerfectHash
from footfall.llm.workers import ship_library
from footfall.operators.skew import join_skewed
from footfall.session import get_shuffle_partitions
from footfall.sinks.scratch import Stage, write_parquet

DIGEST_BYTES = 32
DIGESTS_PER_BUCKET = 1 << 17

_BUCKET_SCHEMA = "bucket bigint, levels array<bigint>, bits binary, digests binary, winners array<bigint>"


@dataclass(frozen=True)
class DigestIndex:
    """A digest index with one row per bucket, holding its hash function and ordered slots.

    Slots are densely packed, and each stores a full digest and its canonical document id. Distinct
    digests are evenly distributed, so a bucket is a few megabytes regardless of corpus skew.
    """

    table: DataFrame
    buckets: int

    @classmethod
    def build(cls, df: DataFrame, num_rows: int) -> DigestIndex:
        """Index approximately ``num_rows`` rows, keeping the largest ``id`` for each ``digest``."""
        ship_library(df.sparkSession)
        num_buckets = max(
            get_shuffle_partitions(df.sparkSession), num_rows // DIGESTS_PER_BUCKET
        )
        canonical_ids = df.groupBy("digest").agg(F.max("id").alias("winner"))
        bucketed = canonical_ids.withColumn("bucket", _bucket_id(num_buckets)).groupBy(
            "bucket"
        )
        return cls(bucketed.applyInArrow(_build_bucket, _BUCKET_SCHEMA), num_buckets)

    def save(self, path: str) -> None:
        """Write the index as a new Parquet table."""
        write_parquet(
            self.table.withColumn("buckets", lit(self.buckets).cast("long")), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load a saved index."""
        table = spark.read.schema(f"{_BUCKET_SCHEMA}, buckets bigint").parquet(path)
        (num_buckets,) = table.select("buckets").first() or (1,)
        return cls(table.drop("buckets"), num_buckets)

    def look_up(self, df: DataFrame, num_rows: int) -> DataFrame:
        """Look up each ``digest``, adding a ``member`` flag and, on a match, the ``winner`` id.

        To handle skew, a bucket that receives over twice its share of ``num_rows`` is replicated
        across several salt values (``lane``). Input rows are salted by their unique ``row`` column.
        """
        ship_library(df.sparkSession)
        rows_per_salt = 2 * min(num_rows // self.buckets + 1, DIGESTS_PER_BUCKET)
        bucketed = df.withColumn("bucket", _bucket_id(self.buckets))
        num_salts = ceil(count("*") / rows_per_salt).alias("lanes")
        salt_counts = Stage(bucketed.groupBy("bucket").agg(num_salts))
        probes = join_skewed(
            bucketed,
            salt_counts.rows,
            ["bucket"],
            table_bytes=salt_counts.bytes,
            salt_by="row",
        )
        probes = probes.withColumn("lane", pmod(xxhash64("row"), "lanes")).drop("lanes")
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        replicated = self.table.join(salt_counts.rows, "bucket").withColumn(
            "lane", all_salts
        )
        cogrouped = probes.groupBy("bucket", "lane").cogroup(
            replicated.groupBy("bucket", "lane")
        )
        result_fields = [
            StructField("member", BooleanType()),
            StructField("winner", LongType()),
        ]
        return cogrouped.applyInArrow(
            _probe_bucket, StructType([*df.schema, *result_fields])
        )


def _bucket_id(num_buckets: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_buckets))


def _to_uint64_words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, DIGEST_BYTES // 8)


def _build_bucket(entries: pa.Table) -> pa.Table:
    digests = _to_uint64_words(b"".join(entries["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(digests)
    slot_order = perfect_hash.slots(digests).argsort()
    canonical_ids = entries["winner"].take(slot_order).combine_chunks()
    return pa.table(
        {
            "bucket": entries["bucket"][:1],
            "levels": [perfect_hash.levels],
            "bits": [perfect_hash.bits],
            "digests": [digests[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays([0, len(canonical_ids)], canonical_ids),
        }
    )


def _probe_bucket(probes: pa.Table, bucket: pa.Table) -> pa.Table:
    is_member = np.zeros(len(probes), bool)
    canonical_ids = pa.nulls(len(probes), pa.int64())
    if len(probes) and len(bucket):
        digests = _to_uint64_words(b"".join(probes["digest"].to_pylist()))
        slots = PerfectHash(
            bucket["levels"][0].as_py(), bucket["bits"][0].as_py()
        ).slots(digests)
        # A digest that is not in the index can hash to any slot, so compare the full digest.
        is_member = (
            _to_uint64_words(bucket["digests"][0].as_py())[slots] == digests
        ).all(axis=1)
        canonical_ids = bucket["winners"][0].values.take(
            pa.array(slots, mask=~is_member)
        )
    result = probes.drop_columns(["bucket", "lane"])
    return result.append_column("member", pa.array(is_member)).append_column(
        "winner", canonical_ids
    )
