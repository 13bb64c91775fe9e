"""Tests that recomputing lost shuffle files does not change results. All text is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, make_documents_table

NUM_FILES = 4


def find_upstream_shuffles(rdd):
    dependencies = rdd.dependencies()
    for dependency in map(dependencies.apply, range(dependencies.size())):
        if dependency.getClass().getSimpleName() == "ShuffleDependency":
            yield dependency.shuffleId(), dependency.rdd().getNumPartitions()
        yield from find_upstream_shuffles(dependency.rdd())


class ShuffleFiles:
    """Track the shuffle map outputs that a computed DataFrame depends on."""

    def __init__(self, df):
        spark_env = df.sparkSession._jsc.sc().env()
        self._tracker = spark_env.mapOutputTracker()
        self._executor = spark_env.blockManager().blockManagerId()
        self._tasks = dict(find_upstream_shuffles(df._jdf.queryExecution().toRdd()))

    def count(self):
        return sum(map(self._tracker.getNumAvailableOutputs, self._tasks))

    def lose_every_other(self):
        """Unregister every other map output to simulate losing one of two executors."""
        for shuffle_id, num_map_tasks in self._tasks.items():
            for map_index in range(0, num_map_tasks, 2):
                self._tracker.unregisterMapOutput(shuffle_id, map_index, self._executor)


@pytest.mark.parametrize(
    "query",
    [
        queries.shuffled_shards,
        queries.exact_copies,
        queries.near_copies,
        queries.source_mix,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, tmp_path, query):
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(n % 30, 20), "north", f"site{n % 4}") for n in range(100, 300)
    ]
    table_dir = tmp_path / "documents.parquet"
    table_dir.mkdir()
    for file_index in range(NUM_FILES):
        pq.write_table(
            make_documents_table(rows[file_index::NUM_FILES]),
            table_dir / f"{file_index}.parquet",
        )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = query(session, str(tmp_path))
    expected = [tuple(row) for row in result_df.collect()]
    shuffle_files = ShuffleFiles(result_df)
    initial_count = shuffle_files.count()
    shuffle_files.lose_every_other()
    remaining_count = shuffle_files.count()
    recovered = [tuple(row) for row in result_df.collect()]

    assert remaining_count < initial_count and remaining_count < shuffle_files.count()
    assert len(recovered) == len(rows) and Counter(recovered) == Counter(expected)
