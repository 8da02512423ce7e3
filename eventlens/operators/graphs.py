"""Graph algorithms as iterative joins. Nodes are ``BIGINT`` ids; edges point from ``src`` to ``dst``.

Each pass checkpoints its result to shared storage and deletes the previous checkpoint, so lineage
stays short and a lost executor costs at most one pass.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from eventlens.folders import Workspace
from eventlens.operators.joins import build_lookup_table

# Number of steps chained into one job between convergence checks.
WALK_STEPS_PER_PASS = 10
PATH_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge other than a self-loop.

    Edges are treated as undirected, and ``component`` is the id of one of its nodes. In each pass a node
    points to its neighbour with the smallest hash, follows two such pointers, and merges into whichever
    of those two nodes has the smaller hash. A star contracts in one pass, and even a chain shrinks by a
    constant factor (based on Bögeholz et al., "In-database connected component analysis", 2020).
    """
    workspace = Workspace(edges.sparkSession, "components")
    remaining_edges = workspace.save(_to_undirected(edges))
    mappings = []
    for seed in itertools.count():
        pointers = build_lookup_table(
            remaining_edges, "src", expr(f"min_by(dst, xxhash64({seed}, dst)) AS near")
        )
        representative = (
            f"if(xxhash64({seed}, near) < xxhash64({seed}, far), near, far)"
        )
        two_hops = pointers.join(pointers.toDF("near", "far"), "near")
        mapping = workspace.save(
            two_hops.selectExpr("src AS node", f"{representative} AS component")
        )
        mappings.append(mapping)
        contracted = _to_undirected(
            _relabel_nodes(
                _relabel_nodes(remaining_edges, "src", mapping), "dst", mapping
            )
        )
        remaining_edges = workspace.save(contracted, replacing=remaining_edges)
        if remaining_edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def random_walk_scores(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank, the stationary distribution of a random walk, as ``node, score``.

    With probability ``damping`` the walk follows an edge chosen in proportion to ``weight``. Otherwise,
    and at dangling nodes, it restarts at a random node. Iterates until another step would change
    no score by more than the relative ``tolerance``.

    The scores are proportional to the expected visit counts when one walk starts at each node and
    terminates instead of restarting. Those counts need no global sum, so steps can be chained.
    """
    workspace = Workspace(edges.sparkSession, "walk")
    # A node has at most one edge to each other node, however many records the weights represent.
    probability = f"{damping}D * weight / sum(weight) OVER (PARTITION BY src)"
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    # A self-loop per node adds its initial visit and carries its previous iterates through the steps.
    transitions = workspace.save(
        edges.selectExpr(
            "src AS node", "dst", f"{probability} AS chance", "0D AS own"
        ).union(nodes.selectExpr("node", "node AS dst", "0D AS chance", "1D AS own"))
    )
    steps = range(1, WALK_STEPS_PER_PASS + 1)
    visits = transitions.where("own = 1").selectExpr("node", "1D AS v0")
    checkpoint = None
    while True:
        for step in steps:
            previous_iterates = (expr(f"sum(own * v{i}) AS v{i}") for i in range(step))
            visits = (
                visits.join(transitions, "node")
                .groupBy(col("dst").alias("node"))
                .agg(
                    *previous_iterates,
                    expr(f"sum(own + chance * v{step - 1}) AS v{step}"),
                )
            )
        checkpoint = workspace.save(visits, replacing=checkpoint)
        weights = list(
            zip(steps, _extrapolation_weights(checkpoint, len(steps)), strict=True)
        )
        extrapolated = " + ".join(f"{weight}D * v{i}" for i, weight in weights)
        residual = " + ".join(f"{weight}D * (v{i} - v{i - 1})" for i, weight in weights)
        visits = checkpoint.selectExpr(
            "node", f"greatest({extrapolated}, 1D) AS v0", f"{residual} AS change"
        )
        total, max_relative_change = visits.selectExpr(
            "sum(v0)", "max(abs(change) / v0)"
        ).first()
        if not max_relative_change or max_relative_change <= tolerance:
            return visits.select("node", (col("v0") / total).alias("score"))


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node, cost, hops`` for every node reachable from a ``node`` in ``sources``.

    ``cost`` is the minimum sum of the edges' non-negative integer ``cost``, and ``hops`` is the fewest
    edges on a path with that cost.
    """
    workspace = Workspace(edges.sparkSession, "paths")
    # A zero-cost self-loop preserves each node's best path, so a step reads the paths only once.
    edges_with_self_loops = (
        edges.selectExpr(
            "stack(2, src, dst, BIGINT(cost), 1L, dst, dst, 0L, 0L) AS (node, dst, price, length)"
        )
        .unionByName(
            sources.selectExpr("node", "node AS dst", "0L AS price", "0L AS length")
        )
        .distinct()
    )
    transitions = workspace.save(edges_with_self_loops)
    best_paths = workspace.save(sources.selectExpr("node", "0L AS cost", "0L AS hops"))
    for num_steps in itertools.count(PATH_STEPS_PER_PASS, PATH_STEPS_PER_PASS):
        paths = best_paths
        for _ in range(PATH_STEPS_PER_PASS):
            paths = (
                transitions.join(paths, "node")
                .groupBy("dst")
                .agg(
                    expr(
                        "min(struct(cost + price AS cost, hops + length AS hops)) AS path"
                    )
                )
                .selectExpr("dst AS node", "path.cost", "path.hops")
            )
        best_paths = workspace.save(paths, replacing=best_paths)
        # A path improved in step n has exactly n hops, so finding none means convergence.
        if best_paths.where(f"hops = {num_steps}").isEmpty():
            break
    return best_paths


def _extrapolation_weights(iterates: DataFrame, num_steps: int) -> list[float]:
    """Return the weights for combining ``v1`` to ``v<num_steps>`` that minimize the residual.

    This cancels the slowest-decaying error terms and eliminates most iterations (reduced rank
    extrapolation; Sidi, "Vector extrapolation methods with applications to PageRank", 2008).
    """
    deltas = f"array({', '.join(f'v{i + 1} - v{i}' for i in range(num_steps))})"
    inner_products = (
        iterates.selectExpr("*", f"posexplode({deltas}) AS (i, one)")
        .selectExpr("*", f"posexplode({deltas}) AS (j, other)")
        .groupBy("i", "j")
        .agg(expr(f"sum(one * other / v{num_steps})"))
    )
    gram = np.zeros((num_steps, num_steps))
    for i, j, total in inner_products.collect():
        gram[i, j] = total
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return np.eye(num_steps)[-1].tolist()
    weights = np.linalg.solve(
        gram / np.outer(norms, norms) + 1e-14 * np.eye(num_steps), 1 / norms
    )
    return (weights / norms / np.sum(weights / norms)).tolist()


def _to_undirected(edges: DataFrame) -> DataFrame:
    bidirectional = edges.where("src != dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    return bidirectional.distinct()


def _relabel_nodes(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace node ids in ``node_col`` with their component ids, leaving unmapped nodes unchanged."""
    mapping = components.selectExpr(f"node AS {node_col}", "component AS _renamed")
    relabelled = df.join(mapping, node_col, "left").withColumn(
        node_col, coalesce("_renamed", node_col)
    )
    return relabelled.select(*df.columns)
