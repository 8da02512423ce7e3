"""Shared helpers for similarity joins: bounded-size tiling and link count aggregation.

The number of links in a group of near-duplicates is quadratic in its size. Instead of listing every
pair, each tile emits one row per linked node with its link count and the root of its connected
component within the tile. For the largest groups, :func:`find_preclusters` avoids most of the
pairwise comparisons entirely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, count, explode, expr, lit, xxhash64

from eventlens.folders import Workspace
from eventlens.llm.workers import distribute_library
from eventlens.operators.graphs import connected_components
from eventlens.operators.joins import build_lookup_table

# Takes a tile's probe and build sides and yields the probe and build row indices of linked pairs.
Matcher = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]

LINK_COUNTS_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"
# Minimum precluster size. For smaller groups, pairwise comparison is faster than preclustering.
MIN_CLAN_NODES = 4096


def assign_blocks(
    nodes: DataFrame, group_col: str, num_splits: Column, workspace: Workspace
) -> DataFrame:
    """Add a ``block`` id by salting ``group_col`` evenly, with the aggregate ``num_splits`` as the block count."""
    return (
        nodes.join(_count_blocks(nodes, group_col, num_splits, workspace), group_col)
        .withColumn(
            "block", expr(f"xxhash64({group_col}, pmod(xxhash64(node), parts))")
        )
        .drop("parts")
    )


def count_block_links(
    probe: DataFrame,
    build: DataFrame,
    num_splits: Column,
    match: Matcher,
    workspace: Workspace,
) -> DataFrame:
    """Match probe rows against build rows within each ``block`` and return ``node, root, links``.

    Each node represents ``copies`` identical rows, so links to it are weighted by that count. The aggregate
    ``num_splits`` gives the number of tiles per block. Probe rows are split across those tiles, and build
    rows are replicated to all of them.
    """
    distribute_library(build.sparkSession)
    tile_counts = _count_blocks(probe, "block", num_splits, workspace)
    # Blocks were assigned by hashing the node alone, so tiles need an independent hash.
    probe_tiles = probe.join(tile_counts, "block").withColumn(
        "tile", expr("pmod(xxhash64(block, node), parts)")
    )
    build_tiles = build.join(tile_counts, "block").withColumn(
        "tile", expr("explode(sequence(0L, parts - 1))")
    )

    def count_links(probe_tile: pa.Table, build_tile: pa.Table) -> pa.Table:
        return _count_tile_links(probe_tile, build_tile, match)

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    build_tiles = build_tiles.toDF(*build_tiles.columns)
    tiles = probe_tiles.groupBy("block", "tile").cogroup(
        build_tiles.groupBy("block", "tile")
    )
    return tiles.applyInArrow(count_links, LINK_COUNTS_SCHEMA)


def find_preclusters(
    nodes: DataFrame,
    blocking_keys: Sequence[str],
    num_splits: Column,
    match: Matcher,
    workspace: Workspace,
) -> DataFrame | None:
    """Find large connected sets of nodes at a constant cost per node.

    For each of the ``blocking_keys``, large groups are hash-partitioned into the number of blocks given by
    the aggregate ``num_splits``, and each block is matched only against itself. Blocks from different keys
    overlap, so these few links are enough to connect a near-duplicate group of any size.

    Returns ``node, clan``, where ``clan`` identifies the precluster by one of its node ids, or ``None`` if
    no group has at least ``MIN_CLAN_NODES`` nodes.
    """
    distribute_library(nodes.sparkSession)
    group_ids = array(*(xxhash64(lit(key), key) for key in blocking_keys))
    members = nodes.withColumn("group", explode(group_ids))
    groups = members.groupBy("group").agg(
        count("*").alias("members"), ceil(num_splits).cast("long").alias("parts")
    )
    large_groups = workspace.save(groups.where(f"members >= {MIN_CLAN_NODES}"))
    if large_groups.isEmpty():
        return None

    def count_links(block: pa.Table) -> pa.Table:
        return _count_tile_links(block, block, match)

    salted = members.join(large_groups, "group").withColumn(
        "part", expr("pmod(xxhash64(group, node), parts)")
    )
    components = workspace.save(
        _find_components(
            salted.groupBy("group", "part").applyInArrow(
                count_links, LINK_COUNTS_SCHEMA
            )
        )
    )
    component_sizes = components.groupBy("component").count()
    large_components = workspace.save(
        component_sizes.where(f"count >= {MIN_CLAN_NODES}")
    )
    return components.join(large_components, "component").selectExpr(
        "node", "component AS clan"
    )


def with_components(
    nodes: DataFrame, link_counts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to deduplicated nodes with columns ``node, first_id, copies``.

    ``n_links`` is the number of other rows linked to any one of the node's rows, including its duplicates.
    ``component_id`` is the smallest ``first_id`` in the node's connected component.
    """
    link_counts = workspace.save(link_counts)
    linked_nodes = workspace.save(
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_find_components(link_counts), "node")
        .join(nodes.select("node", "first_id"), "node")
    )
    min_ids = build_lookup_table(
        linked_nodes, "component", F.min("first_id").alias("smallest")
    )
    labels = linked_nodes.join(min_ids, "component").select("node", "links", "smallest")
    return nodes.join(labels, "node", "left").selectExpr(
        *nodes.columns,
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(smallest, first_id) AS component_id",
    )


def _find_components(link_counts: DataFrame) -> DataFrame:
    return connected_components(
        link_counts.where("node != root").selectExpr("node AS src", "root AS dst")
    )


def _count_blocks(
    df: DataFrame, key: str, num_splits: Column, workspace: Workspace
) -> DataFrame:
    # Materialise the counts so the planner sees they are small and broadcasts them instead of shuffling wide rows.
    return workspace.save(
        df.groupBy(key).agg(ceil(num_splits).cast("long").alias("parts"))
    )


def _count_tile_links(probe: pa.Table, build: pa.Table, match: Matcher) -> pa.Table:
    def concat_column(column: str) -> np.ndarray:
        return np.concatenate([probe[column].to_numpy(), build[column].to_numpy()])

    nodes, first_row, row_to_node = np.unique(
        concat_column("node"), return_index=True, return_inverse=True
    )
    copies = concat_column("copies")[first_row]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for probe_rows, build_rows in match(probe, build):
        left = row_to_node[probe_rows]
        right = row_to_node[len(probe) + build_rows]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _union_sets(roots, left, right)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets containing each ``left[i]`` and ``right[i]`` using vectorised union-find.

    ``roots`` maps each element to the smallest member of its set.
    """
    while True:
        needs_merge = roots[left] != roots[right]
        if not needs_merge.any():
            return roots
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
