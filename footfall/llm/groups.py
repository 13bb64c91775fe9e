"""Skew-tolerant joins and running sums, and per-document row replication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from footfall.llm.columns import unused_column_name
from footfall.operators.ranking import take_top_n_per_group
from footfall.session import get_shuffle_partitions
from footfall.sinks.scratch import Stage

HASH_TABLE_BYTES = 32 << 20


def salted_join(rows: DataFrame, table: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Left-join to a table with one row per key, salting to spread each key across all tasks.

    Table rows are replicated only for the salts that occur with their key, so a rare key costs
    one copy and a hot key one per partition. An inner join would let Spark broadcast ``rows``,
    which would put all of a key's output in the single task that replicated its table row.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(num_salts)))
    replicated = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def join_texts(
    docs: DataFrame, table: Stage, key: str, match_count: Column, how: str
) -> DataFrame:
    """Join documents to a narrow table without sorting their texts. ``how`` is inner or left.

    A table within ``HASH_TABLE_BYTES`` is broadcast. A larger one uses a shuffle hash join with
    build-side partitions of that size, shuffling the texts once. ``match_count`` is the number of
    documents that each table row represents. Keys with more than one partition's share of them are
    salted across all partitions; there are always fewer such hot keys than partitions.
    """
    if table.bytes <= HASH_TABLE_BYTES:
        return docs.join(broadcast(table.rows), key, how)
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession), table.bytes // HASH_TABLE_BYTES + 1
    )
    (total_matches,) = table.rows.agg(F.sum(match_count)).first()
    is_hot = match_count > total_matches / num_partitions
    salt_column = unused_column_name(docs, "_lane")

    hot_keys = broadcast(
        table.rows.filter(is_hot)
        .select(key, lit(num_partitions).alias(salt_column))
        .distinct()
    )
    # Duplicate rows may be identical in every column, so salt by partition id.
    salt = zeroifnull(spark_partition_id() % col(salt_column))
    salted = (
        docs.join(hot_keys, key, "left")
        .withColumn(salt_column, salt)
        .repartition(num_partitions, key, salt_column)
    )
    all_salts = explode(sequence(lit(0), zeroifnull(col(salt_column) - 1)))
    replicated = table.rows.join(hot_keys, key, "left").withColumn(
        salt_column, all_salts
    )
    build_side = replicated.repartition(num_partitions, key, salt_column).hint(
        "shuffle_hash"
    )
    return salted.join(build_side, [key, salt_column], how).drop(salt_column)


def with_exclusive_running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    key: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows with the same key. Null keys are allowed.

    Rows are range-partitioned evenly regardless of key skew, then materialized to keep the
    boundaries stable. Each partition computes a local running sum, offset by the key's total in
    the preceding partitions.
    """
    keyed = rows.withColumns({"_key": key, "_value": value})
    partitioned = keyed.repartitionByRange("_key", *order)
    partitioned = Stage(
        partitioned.withColumn("_range", struct("_key", spark_partition_id()))
    ).rows
    frame = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy("_range._key").orderBy("_range").rowsBetween(*frame)
    )
    local_window = Window.partitionBy("_range").orderBy(*order).rowsBetween(*frame)

    def sum_over(window: Window) -> Column:
        return coalesce(F.sum("_value").over(window), lit(0))

    totals = partitioned.groupBy("_range").agg(F.sum("_value").alias("_value"))
    offsets = totals.select("_range", sum_over(offset_window).alias("_start"))
    summed = partitioned.join(offsets, "_range").withColumn(
        name, col("_start") + sum_over(local_window)
    )
    return summed.drop("_key", "_value", "_range", "_start")


def replicate_rows(
    docs: DataFrame, key_exprs: dict[str, Column], plan: DataFrame
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan`` specifies, with its columns unchanged.

    ``plan`` has one row per row of ``docs``, with a ``copies`` count and the key columns defined by
    ``key_exprs``. Rows with the same key (null-safe) are indistinguishable; if their count changes,
    one representative row supplies all the copies. Only keys whose count changes are joined, so
    the texts are shuffled at most once and are not sorted.
    """
    key_column, change_column, copy_column = (
        unused_column_name(docs, name) for name in ("_identity", "_change", "_copy")
    )
    counts = struct(count("*").alias("rows"), F.sum("copies").alias("copies"))
    num_rows = col(change_column)["rows"]
    num_copies = col(change_column)["copies"]
    is_ambiguous = coalesce((num_rows > 1) & (num_copies > 0), lit(False))
    totals = plan.groupBy(struct(*key_exprs).alias(key_column)).agg(
        counts.alias(change_column)
    )
    changes = Stage(
        totals.filter(num_rows != num_copies), ambiguous=bool_or(is_ambiguous)
    )

    doc_key = struct(*[expr.alias(name) for name, expr in key_exprs.items()])
    joined = join_texts(
        docs.withColumn(key_column, doc_key), changes, key_column, num_rows, "left"
    )
    selected = joined.filter(~is_ambiguous)
    if changes.measures["ambiguous"]:
        content_hash = xxhash64(to_json(struct("*")))
        duplicates = joined.filter(is_ambiguous).withColumn(copy_column, content_hash)
        selected = selected.union(
            take_top_n_per_group(
                duplicates, [key_column], [copy_column], 1, copy_column
            ).drop(copy_column)
        )
    copy_array = array_repeat(lit(0), coalesce(num_copies, lit(1)).cast("int"))
    return selected.withColumn(copy_column, explode(copy_array)).drop(
        key_column, change_column, copy_column
    )
