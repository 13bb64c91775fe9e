"""Test graph algorithms against brute-force references, using broadcast and salted joins."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from footfall.operators import graphs, skew
from footfall.operators.companions import rank_cooccurring_items
from footfall.plans import common_sql, journeys_sql
from footfall.plans.networks import item_browse_rank
from footfall.sinks.scratch import Stage
from tests.helpers import assert_rows, get_physical_plan, run_sql, collect_tuples


@pytest.fixture(params=["broadcast", "salted"])
def joins(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint")


def stationary_scores(nodes, edges, damping=0.85):
    node_index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transitions[node_index[src], node_index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def test_connected_components_of_chain_star_and_pair(spark, joins):
    chain, star = range(600), range(1000, 1400)
    star_edges = [(1000, leaf) for leaf in star]
    edges = [*zip(chain, chain[1:]), *star_edges, (-1, 2**63 - 1), (5000, 5000)]
    labels = dict(
        collect_tuples(graphs.connected_components(make_edges_df(spark, edges)))
    )
    components = [
        {n for n in labels if labels[n] == label} for label in set(labels.values())
    ]
    assert sorted(components, key=len) == [{-1, 2**63 - 1}, set(star), set(chain)]


def test_bipartite_core_matches_iterative_degree_pruning(spark, joins):
    rng = random.Random(4)
    edges = {
        (rng.randrange(70), rng.choice([0, *rng.sample(range(40), 3)]))
        for _ in range(300)
    }
    core_df = graphs.bipartite_core(
        make_edges_df(spark, list(edges)), {"src": "a", "dst": "b"}, 3
    )
    for _ in range(len(edges)):
        src_degrees, dst_degrees = Counter(src for src, _ in edges), Counter(
            dst for _, dst in edges
        )
        edges = {
            (src, dst)
            for src, dst in edges
            if src_degrees[src] >= 3 and dst_degrees[dst] >= 3
        }
    assert edges
    assert_rows(
        core_df, [(src, dst, src_degrees[src], dst_degrees[dst]) for src, dst in edges]
    )


def test_hop_distances_follow_shortest_directed_paths(spark, joins):
    leaves = range(10, 200)
    edges = [
        (0, 1),
        (1, 2),
        (2, 3),
        (0, 2),
        (3, 0),
        (9, 0),
        *[(3, leaf) for leaf in leaves],
    ]
    distances_df = graphs.hop_distances(make_edges_df(spark, edges), spark.range(1))
    assert_rows(
        distances_df, [(0, 0), (1, 1), (2, 1), (3, 2), *[(leaf, 3) for leaf in leaves]]
    )


def test_hop_distances_and_bipartite_core_converge_on_long_chains(spark):
    chain_df = make_edges_df(
        spark, [(n, n + 1) for n in range(41)] + [(n, 0) for n in range(1, 41)]
    )
    assert_rows(
        graphs.hop_distances(chain_df, spark.range(1)), [(n, n) for n in range(42)]
    )
    cycle_edges = [(0, 0), (0, -1), (-1, 0), (-1, -1)]
    path_edges = [(n + 1, n + offset) for n in range(9) for offset in (0, 1)]
    core_df = graphs.bipartite_core(
        make_edges_df(spark, cycle_edges + path_edges), {"src": "a", "dst": "b"}, 2
    )
    assert_rows(core_df, [(*edge, 2, 2) for edge in cycle_edges])


def test_ranks_cooccurring_items_in_small_and_large_baskets(spark, joins):
    rng = random.Random(2)
    sizes = [1, 2, 3, 5, 64] * 12 + [65, 90, 150, 200]
    baskets = [rng.sample(range(-5, 220), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    ranked_pairs = sorted(
        (item, -count, other) for (item, other), count in pair_counts.items()
    )
    expected = [
        (item, other, -count, rank)
        for _, candidates in itertools.groupby(ranked_pairs, key=lambda row: row[0])
        for rank, (item, count, other) in zip(range(1, 4), candidates)
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows(
        rank_cooccurring_items(
            spark.createDataFrame(rows, "basket long, item long"), 3
        ),
        expected,
    )


def test_page_rank_handles_hub_dangling_nodes_and_closed_cycle(spark, joins):
    edges = [
        (1, 2, 1),
        (2, 1, 5),
        (3, 0, 2),
        *[(0, leaf, leaf) for leaf in range(1, 90)],
    ]
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    scores = dict(
        collect_tuples(graphs.page_rank(spark.range(95), edges_df, damping=0.3))
    )
    assert scores == pytest.approx(
        stationary_scores(range(95), edges, damping=0.3), rel=1e-6
    )


@pytest.mark.parametrize("leaves, is_salted", [(5, False), (200, True)])
def test_page_rank_never_broadcasts_scores(spark, monkeypatch, leaves, is_salted):
    plans = []

    def capture_stage_plan(df, **metrics):
        df.collect()  # Adaptive query execution only finalizes the join strategy at runtime.
        plans.append(get_physical_plan(df))
        return Stage(df, **metrics)

    monkeypatch.setattr(graphs, "Stage", capture_stage_plan)
    edges = [(1, 0, 2), *[(0, leaf, leaf) for leaf in range(1, leaves)]]
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    scores = dict(
        collect_tuples(graphs.page_rank(spark.range(leaves), edges_df, damping=0.3))
    )
    assert scores == pytest.approx(
        stationary_scores(range(leaves), edges, damping=0.3), rel=1e-6
    )
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
    assert any("_salt" in plan for plan in plans) == is_salted


@pytest.mark.parametrize("shop", ["small", "odd", "empty"])
def test_item_browse_rank_matches_stationary_distribution(spark, shops, shop):
    data_dir = shops[shop]
    views_sql = common_sql.views("user_id", "item_id", "ts")
    nodes = run_sql(data_dir, f"SELECT DISTINCT item_id FROM {views_sql}")[
        "item_id"
    ].to_pylist()
    expected = stationary_scores(
        nodes, collect_tuples(run_sql(data_dir, journeys_sql.ITEM_MOVES))
    )
    assert dict(collect_tuples(item_browse_rank(spark, data_dir))) == pytest.approx(
        expected, rel=1e-6
    )
