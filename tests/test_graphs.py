"""Tests for graph algorithms, using exact reference solutions and long chains."""

from collections import defaultdict

import numpy as np
import pytest

from eventlens.operators.graphs import (
    connected_components,
    random_walk_scores,
    shortest_paths,
)
from eventlens.plans import network
from eventlens.plans.shared_sql import ROUTES
from tests.tables import collect_sorted_rows, run_sql


def solve_stationary_distribution(edges):
    """Solve the PageRank balance equations for ``(source, target)`` edges; duplicates add weight."""
    nodes = sorted({node for edge in edges for node in edge})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transitions[nodes.index(source), nodes.index(target)] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    restart_probs = np.full(len(nodes), 0.15 / max(len(nodes), 1))
    stationary_probs = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T, restart_probs
    )
    return dict(zip(nodes, stationary_probs, strict=True))


@pytest.mark.parametrize("tables", ["recorded", "awkward", "empty"])
def test_cell_scores_match_stationary_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    routes = run_sql(
        data_dir, f"SELECT from_x, from_y, to_x, to_y FROM {ROUTES}"
    ).fetchall()
    edges = [(route[:2], route[2:]) for route in routes]
    cells = {
        (row.x, row.y): row for row in network.cell_flow_rank(spark, data_dir).collect()
    }

    scores = {cell: row.score for cell, row in cells.items()}
    assert scores == pytest.approx(solve_stationary_distribution(edges), rel=1e-8)
    for cell, row in cells.items():
        assert row.departures == sum(source == cell for source, _ in edges)
        assert row.arrivals == sum(target == cell for _, target in edges)


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 1)],
        [(1, 2)],
        [(0, 1), (1, 2), (2, 3), (3, 1), (4, 4), (5, 6), (6, 5), (6, 7)],
    ],
    ids=["loop", "dead end", "cycles"],
)
def test_random_walk_handles_self_loops_dangling_nodes_and_cycles(spark, edges):
    edges_df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT").selectExpr(
        "*", "1L AS weight"
    )
    scores = dict(collect_sorted_rows(random_walk_scores(edges_df)))
    assert scores == pytest.approx(solve_stationary_distribution(edges), rel=1e-8)


def test_connected_components_of_long_chain_and_star(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(700, 1000)]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    )
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(700, 1001)),
    ]


def test_shortest_paths_minimize_cost_then_hop_count(spark):
    chain_edges = [(n, n + 1, 1) for n in range(14)]
    extra_edges = [(0, 14, 15), (0, 2, 2), (14, 0, 1), (99, 0, 1)]
    edges_df = spark.createDataFrame(
        chain_edges + extra_edges, "src BIGINT, dst BIGINT, cost BIGINT"
    )
    paths_df = shortest_paths(edges_df, spark.range(1).toDF("node"))
    assert collect_sorted_rows(paths_df) == [
        (n, n, n if n < 2 else n - 1) for n in range(15)
    ]
