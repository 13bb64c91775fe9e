"""Tests for joining per-group results to documents by broadcast or shuffle, on synthetic rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, lit, pmod, spark_partition_id

from footfall.llm import groups
from footfall.llm.columns import text_hash
from footfall.sinks.scratch import Stage
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_with_extra_columns


@pytest.mark.parametrize(
    "limit", [groups.HASH_TABLE_BYTES, 200], ids=["broadcast", "shuffle"]
)
def test_replicate_rows_matches_planned_counts(spark, monkeypatch, limit):
    monkeypatch.setattr(groups, "HASH_TABLE_BYTES", limit)
    docs_df = make_documents_with_extra_columns(
        spark, EDGE_CASE_ROWS + [(None, "flood")] * 40
    )
    join_keys = {"doc_id": col("doc_id"), "text_hash": text_hash("text")}
    num_copies = coalesce(pmod("doc_id", lit(3)), lit(2))
    plan_df = docs_df.select(*join_keys.values(), num_copies).toDF(*join_keys, "copies")
    replicated_df = groups.replicate_rows(docs_df, join_keys, plan_df)
    expected = [
        row
        for row in collect_tuples(docs_df)
        for _ in range(2 if row[0] is None else row[0] % 3)
    ]
    assert replicated_df.columns == docs_df.columns and Counter(
        collect_tuples(replicated_df)
    ) == Counter(expected)


def test_large_table_join_avoids_sort_and_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(groups, "HASH_TABLE_BYTES", 4000)
    docs_df = spark.range(0, 4000, 1, 40).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "'x' AS text"
    )
    staged_counts = Stage(docs_df.filter("key != 1").groupBy("key").count())
    joined_df = groups.join_texts(docs_df, staged_counts, "key", col("count"), "left")
    assert "ShuffledHashJoin" in get_physical_plan(
        joined_df
    ) and "Sort" not in get_physical_plan(joined_df)

    rows = collect_tuples(joined_df.select("count", spark_partition_id()))
    assert Counter(count for count, _ in rows) == {2000: 2000, 1: 1999, None: 1}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1000


def test_salted_join_distributes_hot_key_when_input_is_broadcastable(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(0, 4000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, -1, id) AS key"
    )
    joined_df = groups.salted_join(
        skewed_df, skewed_df.filter("key != 1").groupBy("key").count(), "key", "id"
    )

    rows = collect_tuples(joined_df.select("count", spark_partition_id()))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1500
    assert Counter(count for count, _ in rows) == {2000: 2000, 1: 1999, None: 1}
