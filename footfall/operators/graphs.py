"""Iterative graph algorithms on edge lists.

Each algorithm runs to convergence and materializes intermediate results in the shared directory. A
node table is broadcast only if its measured size allows; otherwise the edges of high-degree nodes
are salted. PageRank scores are never broadcast, because they all change on every iteration.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    try_divide,
    when,
    xxhash64,
)

from footfall.operators.skew import SkewJoin, join_skewed
from footfall.sinks.scratch import Stage

STEPS_PER_STAGE = 6
POINTER_JUMPS_PER_PASS = 4
HOPS_PER_STAGE = 4
LAYERS_PER_STAGE = 2
MAX_UNCOMPACTED_STAGES = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` with an edge (``src``, ``dst``) to another.

    Each pass points every node to its neighbour with the smallest hash, as in Boruvka's algorithm,
    and contracts the resulting trees. Rehashing on each pass shrinks the graph by a constant
    factor, so even a long chain takes few passes. Each label is a node in the component.
    """
    graph = Stage(_to_undirected(edges))
    merges: list[Stage] = []
    while graph.size:
        merge = Stage(_find_merge_targets(graph, salt=len(merges)))
        merges.append(merge)
        relabelled = graph.rows
        for endpoint in ("src", "dst"):
            targets = merge.rows.toDF(endpoint, f"new_{endpoint}")
            relabelled = SkewJoin(graph.rows, [endpoint]).join(
                relabelled, targets, table_bytes=merge.bytes
            )
        graph = _replace(
            graph,
            _to_undirected(relabelled.select("new_src", "new_dst").toDF("src", "dst")),
        )

    labels = graph.rows.toDF("node", "component")
    labels_bytes = 0
    for merge in reversed(merges):
        final_labels = labels.toDF("component", "final")
        labels = join_skewed(
            merge.rows, final_labels, ["component"], "left", labels_bytes
        ).select("node", coalesce("final", "component").alias("component"))
        labels_bytes = merge.bytes
    return labels


def _find_merge_targets(graph: Stage, salt: int) -> DataFrame:
    """Find each node's merge target by following a fixed number of parent pointers.

    Each tree is rooted in a two-node cycle, so the smaller of the last two nodes is the label.
    """
    adjacency = graph.rows.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)"
    )
    parent = min_by("neighbour", xxhash64("neighbour", lit(salt)))
    parents = adjacency.groupBy("node").agg(parent.alias("stop"))
    parent_join = SkewJoin(parents, ["stop"], salt_by="node")
    paths = parents
    for _ in range(POINTER_JUMPS_PER_PASS - 1):
        # There are at most twice as many nodes as edges.
        paths = parent_join.join(
            paths, parents.toDF("stop", "next"), "left", 2 * graph.bytes
        )
        paths = paths.select(
            "node", col("stop").alias("before"), col("next").alias("stop")
        )
    return paths.select("node", least("before", "stop").alias("component"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [
        least("src", "dst").alias("src"),
        greatest("src", "dst").alias("dst"),
    ]
    return edges.filter(col("src") != col("dst")).select(*sorted_endpoints).distinct()


def _replace(stage: Stage, rows: DataFrame, **measures: Column) -> Stage:
    new_stage = Stage(rows, **measures)
    stage.discard()
    return new_stage


def bipartite_core(
    links: DataFrame, degree_cols: dict[str, str], min_degree: int
) -> DataFrame:
    """Return the k-core: the largest subgraph where every node has at least ``min_degree`` edges.

    ``degree_cols`` maps each of the two node columns to an output column for its in-core degree.
    Each stage peels several layers and writes only the newly removed nodes. The edge list is
    rewritten only once half of the edges are removed, or too many stages have accumulated.
    """
    left, right = degree_cols
    core, removal_stages = Stage(links), []
    joins = {side: SkewJoin(core.rows, [side]) for side in degree_cols}

    def join_nodes(rows: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
        return joins[nodes.columns[0]].join(rows, nodes, how, core.bytes)

    def find_low_degree_nodes(side: str, removed: DataFrame) -> DataFrame:
        """Return nodes below ``min_degree`` without ``removed``, with their total ``links``."""
        flagged = join_nodes(
            core.rows.select(left, right),
            removed.toDF(removed.columns[0], "lost"),
            "left",
        )
        degrees = flagged.groupBy(side).agg(
            count("*").alias("links"), count("lost").alias("n")
        )
        return degrees.filter(col("links") - col("n") < min_degree).drop("n")

    def prune_edges(removed: DataFrame) -> DataFrame:
        remaining = join_nodes(
            join_nodes(core.rows, removed, "left_anti"),
            find_low_degree_nodes(left, removed),
            "left_anti",
        )
        return remaining.select(*links.columns)

    while True:
        empty = core.rows.select(right, lit(0).cast("long").alias("links")).limit(0)
        already_removed = removed = _union_stages(removal_stages, empty)
        for _ in range(LAYERS_PER_STAGE):
            removed = find_low_degree_nodes(right, find_low_degree_nodes(left, removed))
        removal_stages.append(
            Stage(
                removed.join(already_removed, right, "left_anti"), links=F.sum("links")
            )
        )
        has_converged = not removal_stages[-1].size
        num_removed_edges = sum(
            stage.measures["links"] or 0 for stage in removal_stages
        )
        if (
            has_converged
            or 2 * num_removed_edges >= core.size
            or len(removal_stages) >= MAX_UNCOMPACTED_STAGES
        ):
            core = _replace(core, prune_edges(_union_stages(removal_stages, empty)))
            joins = {side: SkewJoin(core.rows, [side]) for side in degree_cols}
            while removal_stages:
                removal_stages.pop().discard()
        if has_converged:
            break

    result = core.rows
    for side, degree_col in degree_cols.items():
        result = join_nodes(
            result, core.rows.groupBy(side).agg(count("*").alias(degree_col)), "inner"
        )
    return result.select(*links.columns, *degree_cols.values())


def hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum hop count (``depth``) from any source to every reachable ``node``.

    Each stage runs several breadth-first steps and writes only the newly visited nodes. Edges into
    visited nodes are pruned once they make up a large share, or too many stages have accumulated.
    """
    remaining = Stage(edges.select("src", "dst"), targets=approx_count_distinct("dst"))
    visited = [Stage(sources.toDF("node").distinct().withColumn("depth", lit(0)))]
    recent_stages, depth, has_frontier = visited[:], 0, bool(visited[0].size)
    while has_frontier and remaining.size:
        source_join = SkewJoin(remaining.rows, ["src"])
        frontiers = [visited[-1].rows.filter(col("depth") == depth)]
        for depth in range(depth + 1, depth + HOPS_PER_STAGE + 1):
            frontier = frontiers[-1].select(col("node").alias("src"))
            out_edges = source_join.join(
                remaining.rows,
                frontier,
                "left_semi",
                max(remaining.bytes, visited[-1].bytes),
            )
            frontiers.append(
                out_edges.selectExpr("dst AS node", f"{depth} AS depth").distinct()
            )
        min_depths = functools.reduce(DataFrame.union, frontiers[1:]).groupBy("node")
        min_depths = min_depths.agg(F.min("depth").alias("depth"))
        new_nodes = min_depths.join(
            _union_stages(recent_stages, min_depths.limit(0)), "node", "left_anti"
        )
        visited.append(Stage(new_nodes, deepest=F.max("depth")))
        recent_stages.append(visited[-1])
        has_frontier = visited[-1].measures["deepest"] == depth
        is_half_visited = (
            2 * sum(stage.size for stage in recent_stages)
            >= remaining.measures["targets"]
        )
        if has_frontier and (
            is_half_visited or len(recent_stages) >= MAX_UNCOMPACTED_STAGES
        ):
            recent_nodes = _union_stages(recent_stages, min_depths.limit(0)).selectExpr(
                "node AS dst"
            )
            recent_bytes = sum(stage.bytes for stage in recent_stages)
            unvisited_edges = join_skewed(
                remaining.rows, recent_nodes, ["dst"], "left_anti", recent_bytes
            )
            remaining, recent_stages = (
                _replace(
                    remaining, unvisited_edges, targets=approx_count_distinct("dst")
                ),
                [],
            )
    remaining.discard()
    return _union_stages(visited[1:], visited[0].rows)


def _union_stages(stages: list[Stage], first: DataFrame) -> DataFrame:
    return functools.reduce(DataFrame.union, [stage.rows for stage in stages], first)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, using each edge's ``weight``.

    The random walk teleports to any node with probability ``1 - damping``, and always from a
    dangling node. Iteration stops once the L1 change over a multi-step stage is below
    ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and less than 1, got {damping}")
    graph = Stage(edges)
    source_join = SkewJoin(graph.rows, ["src"])
    out_weights = nodes.toDF("node").withColumn("out_weight", lit(0))
    out_weights = out_weights.union(graph.rows.select("src", "weight"))
    node_weights = out_weights.groupBy("node").agg(
        F.sum("out_weight").alias("out_weight")
    )
    score_totals = {
        "total": F.sum("score"),
        "walking": F.sum(when(col("out_weight") > 0, col("score")).otherwise(0.0)),
    }
    ranks = Stage(node_weights.withColumn("score", lit(1.0)), **score_totals)

    while ranks.size and ranks.measures.get("change", 1.0) >= tolerance:
        # The teleport probability is computed once per stage, which does not alter the fixed point.
        total = ranks.measures["total"]
        teleport_prob = (1 - damping * ranks.measures["walking"] / total) / ranks.size
        scores = ranks.rows.select(
            "node", "out_weight", (col("score") / total).alias("score")
        )
        teleport_scores = scores.withColumns(
            {"previous": col("score"), "score": lit(teleport_prob)}
        )
        for _ in range(STEPS_PER_STAGE):
            shares = scores.select(
                col("node").alias("src"),
                try_divide("score", "out_weight").alias("share"),
            )
            # Without the hint, Spark would collect and broadcast the shares on every iteration if
            # their estimated size is small. A hash join also avoids sorting the edges each time.
            contributions = source_join.join(
                graph.rows, shares.hint("shuffle_hash")
            ).select(
                col("dst").alias("node"),
                (col("share") * col("weight") * damping).alias("score"),
            )
            scores = (
                teleport_scores.unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    *[
                        F.sum(name).alias(name)
                        for name in ("out_weight", "score", "previous")
                    ]
                )
            )
        l1_change = F.sum(F.abs(col("score") - col("previous")))
        ranks = _replace(ranks, scores, change=l1_change, **score_totals)

    graph.discard()
    return ranks.rows.select(
        "node", (col("score") / ranks.measures["total"]).alias("score")
    )
