"""Tests for table sinks: idempotent and interrupted writes, compaction and cleanup."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from footfall.analytics import items, visitors
from footfall.analytics.events import views
from footfall.plans import items_sql, visitors_sql
from footfall.sinks import tables
from footfall.sinks.counts import SlidingCountTable, VisitorBitmapTable
from footfall.sinks.files import Location
from footfall.sinks.scratch import Stage, passing_stages, new_scratch_path
from footfall.sinks.tables import AppendOnlyTable, CompactingTable, UpsertTable
from footfall.sources.tables import iter_daily_loads, read_table
from footfall.streaming.job import Batch
from footfall.streaming.spool import ExpiringBatchStore
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_tuples,
)


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    folder = Location(spark, tmp_path)
    table = AppendOnlyTable(folder, "id bigint")
    with pytest.raises(Exception, match="disk full"):
        table.write(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), id) AS id"),
            0,
        )
    assert table.batch_ids() == []
    table.write(spark.range(2), 0)
    table.write(spark.range(5), 0)
    assert_rows(spark.read.parquet(folder.path), [(0, 0), (1, 0)])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    folder = Location(spark, tmp_path)
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    table = UpsertTable(folder, "key int, value int", ["key"])
    snapshots = [{}]
    for batch_id in range(7):
        updates_df = spark.sql(
            f"SELECT {batch_id % 3} AS key, nullif({batch_id}, 4) AS value"
        )
        deletes_df = spark.sql("SELECT 0 AS key, 0 AS value") if batch_id == 5 else None
        table.upsert(updates_df, batch_id, deletes_df)
        snapshots.append(
            {**snapshots[-1], batch_id % 3: None if batch_id == 4 else batch_id}
        )
        if deletes_df is not None:
            del snapshots[-1][0]
    for before_batch_id, snapshot in enumerate(snapshots):
        assert_rows(table.read(before_batch_id), snapshot.items())
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 3


@pytest.mark.parametrize("private", [False, True])
def test_compaction_removes_superseded_files(spark, tmp_path, monkeypatch, private):
    folder = Location(spark, tmp_path)
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    table = CompactingTable(folder, "id bigint", ["id"], private=private)
    for batch_id in (0, 1, 3):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
        assert table.read(batch_id + 1).count() == min(batch_id + 1, 3)
    assert (folder / "_merged").names() == ["0-4"]
    assert table.batch_ids() == ([] if private else [0, 1, 3])


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = UpsertTable(Location(spark, tmp_path), "key int, value int", ["key"])
    old_df = spark.createDataFrame(
        [(1, 1), (2, 2), (3, 3), (5, None)], "key int, value int"
    )
    new_df = spark.createDataFrame(
        [(1, 1), (2, None), (4, 4), (5, None)], "key int, value int"
    )
    table.upsert(old_df, 0)
    table.replace(old_df, new_df, 1)
    assert_rows(
        table.read_batches([1]),
        [(2, None, False, 1), (3, 3, True, 1), (4, 4, False, 1)],
    )
    assert_rows(table.read(), collect_tuples(new_df))


def test_read_by_keys_returns_only_matching_rows(spark, tmp_path):
    table = UpsertTable(
        Location(spark, tmp_path), "ts timestamp, n bigint", ["ts", "n"]
    )
    df = spark.range(6000).selectExpr("timestamp_seconds(id div 2) AS ts", "id AS n")
    table.upsert(df, 0)
    small_result_df = table.read(1, keys=df.filter("n IN (3, 40)").select("ts"))
    assert_rows(small_result_df.select("n"), [(2,), (3,), (40,), (41,)])
    assert "In(ts" in get_physical_plan(
        small_result_df
    ) and "Join" not in get_physical_plan(small_result_df)
    large_result_df = table.read(1, keys=df.filter("n % 3 = 0"))
    assert_rows(large_result_df.select("n"), [(n,) for n in range(0, 6000, 3)])
    assert table.read(1, keys=df.limit(0)).count() == 0


def test_only_expired_batches_from_current_run_are_deleted(spark, tmp_path):
    def make_batch(batch_id):
        return Batch(batch_id, {"clock": 10 * batch_id}, is_last=False)

    folder = Location(spark, tmp_path)
    ExpiringBatchStore(folder, "id bigint").add(spark.range(1), make_batch(0), until=15)
    resumed_store = ExpiringBatchStore(folder, "id bigint")
    for batch_id in range(4):
        resumed_store.add(
            spark.range(batch_id, batch_id + 1),
            make_batch(batch_id),
            until=10 * batch_id + 15,
        )
    folder.discard()
    assert sorted(folder.names()) == ["0_15", "2_35", "3_45"]
    assert_rows(resumed_store.read(make_batch(3)), [(2,)])


def test_only_scoped_stages_are_deleted_on_exit(spark):
    outer_stage = Stage(spark.range(3))
    with passing_stages():
        files = Stage(outer_stage.rows).rows.inputFiles()
    assert files and not any(Location(spark, file).exists() for file in files)
    assert outer_stage.rows.count() == 3


def test_stages_use_checkpoint_dir_and_report_size(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    stage = Stage(spark.range(10).selectExpr("id", "repeat('x', 100) AS text"))
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert all(checkpoint_dir in file for file in stage.rows.inputFiles())
    assert (stage.size, stage.bytes) == (10, 1240)
    assert Stage(stage.rows.selectExpr("struct(*) AS nested")).bytes == 1240 + 160


def test_stage_metrics_are_computed_lazily_and_cached(spark):
    failing_stage = Stage(spark.range(3), trap=F.max(raise_error("measured")))
    with pytest.raises(Exception, match="measured"):
        assert failing_stage.size
    stage = Stage(spark.range(3), top=F.max("id"))
    assert stage.size == 3
    stage.discard()
    assert stage.measures["top"] == 2


@pytest.fixture(scope="module")
def loads(spark, odd_shop):
    behavior_df = read_table(spark, odd_shop, "user_behavior")
    daily_loads = iter_daily_loads(behavior_df, *behavior_df.columns)
    first, second = [(day, Stage(load_df).rows) for day, load_df in daily_loads]
    return [second, first, second]


def test_out_of_order_loads_are_counted_once_after_failure(
    spark, tmp_path, loads, odd_shop, monkeypatch
):
    folder = Location(spark, tmp_path)

    def add_load(day, load_df):
        table = SlidingCountTable(folder, "item_id bigint", "views", items.ITEM_WINDOW)
        table.add_load(views(load_df, "item_id", "ts"), str(day))
        return table

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SlidingCountTable, "upsert", lambda *_: 1 / 0)
        add_load(*loads[0])
    add_load(*loads[1])
    assert_matches_sql(add_load(*loads[2]).read(), odd_shop, items_sql.ITEM_VIEW_COUNTS)


def test_replayed_load_leaves_bitmaps_unchanged(spark, tmp_path, loads, odd_shop):
    table = VisitorBitmapTable(Location(spark, tmp_path))
    for _, load_df in loads:
        table.add(visitors.build_visitor_bitmaps(load_df))
    assert table.read_batches([2]).count() == 0
    assert_matches_sql(
        table.visitors(timedelta(hours=1)), odd_shop, visitors_sql.BITMAP_VISITORS
    )
