"""Embedding deduplication using an exact range join with pivot-based (Voronoi) partitioning.

For unit vectors, cosine similarity of at least ``c`` is equivalent to a distance of at most
``radius = sqrt(2 - 2c)``. Each vector is assigned to the cell of its nearest pivot. By the triangle
inequality, the distances from two vectors to the boundary between their cells sum to at most the
distance between the vectors. At least one vector of any linked pair is therefore within ``radius / 2``
of that boundary, and replicating those vectors to the neighbouring cell lets each cell be joined
independently. Likewise, all vectors within half the threshold angle of a pivot form a clique, so
links within large cliques are counted without pairwise comparisons.

Pivot selection affects only the amount of replication, not the result. Clustered embeddings need
little replication. Uniformly distributed high-dimensional vectors lie near many boundaries, and no
exact method prunes them well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from eventlens.folders import Workspace
from eventlens.llm.arrays import RaggedArray, concat_ranges
from eventlens.llm.links import assign_blocks, count_block_links, with_components
from eventlens.llm.workers import map_batches

MIN_PIVOTS = 16
# Rows per matrix multiplication when comparing vectors with pivots or with a tile's build side.
CHUNK_ROWS = 512
# Well above the floating-point error of a dot product of unit vectors.
ROUNDING_TOLERANCE = 1e-9


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    cell_rows: int = 4096,
    max_pivots: int = 2048,
) -> DataFrame:
    """Cluster rows by linking ``embedding`` pairs with cosine similarity of at least ``min_cosine``.

    Returns ``vec_id, n_links, component_id, kept`` for each row: its id, the number of other rows it
    links to directly, the smallest id in its connected component, and whether that id is its own.
    Similarities are computed in double precision, and no link is missed.

    One pivot is sampled per ``cell_rows`` distinct vectors, up to ``max_pivots``, which limits the data
    collected and broadcast. Identical vectors are deduplicated before comparison, and oversized cells
    are split across tasks into tiles of about ``cell_rows`` by ``cell_rows``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions never link. Duplicate rows count separately and link to each other.
    Null ids are ignored when choosing ``component_id``, which is null only if the component has no
    non-null id. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    radius = math.sqrt(2 - 2 * min_cosine + ROUNDING_TOLERANCE)
    workspace = Workspace(vectors.sparkSession, "embeddings")
    is_valid = """exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"""
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"if({is_valid}, embedding, NULL) AS vector"
    )
    nodes = workspace.save(
        rows.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    pivot_count = min(max(nodes.count() // cell_rows, MIN_PIVOTS), max_pivots)
    assigned = workspace.save(
        _place(nodes, _choose_pivots(nodes, pivot_count, radius), radius, min_cosine)
    )
    link_counts = _compute_link_counts(assigned, min_cosine, cell_rows, workspace)

    digest = expr("(xxhash64(vector), xxhash64(1, vector)) AS digest")
    components = with_components(
        nodes.select(digest, "node", "first_id", "copies"), link_counts, workspace
    )
    return workspace.finish(
        rows.select("vec_id", digest)
        .join(components, "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _choose_pivots(unique_vectors: DataFrame, count: int, radius: float) -> np.ndarray:
    """Sample up to ``count`` unit vectors by hash, dropping any within ``radius`` of an earlier one."""
    sample = RaggedArray.of_lists(
        unique_vectors.select("vector")
        .orderBy(xxhash64("vector"))
        .limit(count)
        .toArrow()[0]
    )
    if not len(sample):
        return np.ones((1, 1))
    unit_vectors = _normalize_vectors(sample, sample.sizes.max())
    within_radius = _pairwise_distances(unit_vectors) <= radius
    return unit_vectors[~np.tril(within_radius, -1).any(axis=1)]


def _place(
    unique_vectors: DataFrame, pivots: np.ndarray, radius: float, min_cosine: float
) -> DataFrame:
    """Assign each vector to a cell (``home``) and list the other cells to replicate it to (``near``).

    A vector is flagged ``central`` if its angle to the pivot is less than half the threshold angle.
    """
    central_cosine = math.sqrt((1 + min_cosine) / 2) + ROUNDING_TOLERANCE
    broadcast_pivots = unique_vectors.sparkSession.sparkContext.broadcast(
        (pivots, _pairwise_distances(pivots))
    )

    def assign_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        pivots, pivot_distances = broadcast_pivots.value
        home_cells = []
        central_flags = []
        replica_cells = []
        for start in range(0, len(batch), CHUNK_ROWS):
            chunk = RaggedArray.of_lists(batch["vector"][start : start + CHUNK_ROWS])
            cosines = _normalize_vectors(chunk, pivots.shape[1]) @ pivots.T
            nearest_pivot = cosines.argmax(axis=1)
            # The distance to a cell boundary is the cosine margin divided by the distance between the two pivots.
            margin = cosines.max(axis=1, keepdims=True) - cosines
            replicate = (
                margin
                <= pivot_distances[nearest_pivot] * radius / 2 + ROUNDING_TOLERANCE
            )
            replicate[np.arange(len(nearest_pivot)), nearest_pivot] = False
            home_cells.append(nearest_pivot)
            central_flags.append(cosines.max(axis=1) >= central_cosine)
            replica_cells.append(
                RaggedArray.of_sizes(
                    np.nonzero(replicate)[1].copy(), replicate.sum(axis=1)
                ).to_lists()
            )
        return (
            batch.append_column("home", pa.array(np.concatenate(home_cells)))
            .append_column("central", pa.array(np.concatenate(central_flags)))
            .append_column("near", pa.concat_arrays(replica_cells))
        )

    nodes = unique_vectors.select("node", "copies", "vector")
    return map_batches(
        nodes,
        assign_cells,
        f"{nodes.schema.toDDL()}, home BIGINT, central BOOLEAN, near ARRAY<BIGINT>",
    )


def _compute_link_counts(
    assigned: DataFrame, min_cosine: float, cell_rows: int, workspace: Workspace
) -> DataFrame:
    """Return per-tile ``node, root, links`` rows, plus one row for each clique member.

    ``room`` is a partition key combining vector dimension and cell. If a partition has more than ``cell_rows``
    central vectors, they move to a clique partition under the negated key. That partition receives the same
    probe rows as the original, except for the clique's own members.
    """
    nodes = assigned.withColumn(
        "room", expr("shiftleft(bigint(size(vector)), 32) + home")
    )
    cliques = workspace.save(
        nodes.where("central")
        .groupBy("room", "central")
        .agg(
            F.min("node").alias("root"),
            F.sum("copies").alias("total"),
            F.count("*").alias("members"),
        )
        .where(f"members > {cell_rows}")
        .drop("members")
    )
    nodes = nodes.join(cliques, ["room", "central"], "left").withColumn(
        "room", expr("nvl2(root, -room, room)")
    )
    num_splits = F.count("*") / cell_rows
    blocked = workspace.save(
        assign_blocks(nodes, "room", num_splits, workspace), replacing=assigned
    )
    probe = (
        blocked.withColumn("cell", expr("explode(array_append(near, home))"))
        .withColumn(
            "visited",
            expr("explode(array(abs(room) - home + cell, home - cell - abs(room)))"),
        )
        .where("visited > 0 OR visited != room")
        .selectExpr("node", "copies", "vector", "home", "visited AS room")
        .join(workspace.save(blocked.select("room", "block").distinct()), "room")
    )
    build = blocked.select("block", "node", "copies", "vector", "home", "near")
    link_counts = count_block_links(
        probe, build, num_splits, partial(_match_tile, min_cosine=min_cosine), workspace
    )
    return link_counts.union(
        blocked.where("room < 0").selectExpr("node", "root", "total - copies")
    )


def _match_tile(
    visitors: pa.Table, hosts: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of linked pairs in a tile's probe (``visitors``) and build (``hosts``) sides.

    A pair replicated in both directions is emitted only by the cell with the lower id.
    """
    build_cell = hosts["home"][0].as_py()
    probe_cells = visitors["home"].to_numpy()
    probe_nodes = visitors["node"].to_numpy()
    build_nodes = hosts["node"].to_numpy()
    replica_cells = RaggedArray.of_lists(hosts["near"])
    replicated_to = np.zeros(
        (len(hosts), max(probe_cells.max(), replica_cells.values.max(initial=0)) + 1),
        bool,
    )
    replicated_to[replica_cells.owners, replica_cells.values] = True
    build_vectors, build_sq_norms = _to_scaled_matrix(hosts["vector"])

    for start in range(0, len(visitors), CHUNK_ROWS):
        probe_vectors, probe_sq_norms = _to_scaled_matrix(
            visitors["vector"][start : start + CHUNK_ROWS]
        )
        dot_products = probe_vectors @ build_vectors.T
        lower_bounds = (
            (min_cosine - ROUNDING_TOLERANCE)
            * np.sqrt(probe_sq_norms)[:, None]
            * np.sqrt(build_sq_norms)
        )
        row, col = np.nonzero(dot_products >= lower_bounds)
        is_linked = (
            dot_products[row, col] / np.sqrt(probe_sq_norms[row] * build_sq_norms[col])
            >= min_cosine
        )
        row, col = row[is_linked] + start, col[is_linked]
        cell = probe_cells[row]
        emit = np.where(
            cell == build_cell,
            probe_nodes[row] < build_nodes[col],
            (cell > build_cell) | ~replicated_to[col, cell],
        )
        yield row[emit], col[emit]


def _scale_vectors(vectors: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and squared norms after scaling each vector by a power of two to avoid overflow."""
    values = vectors.values.astype(np.float64)
    starts = vectors.offsets[:-1]
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -np.repeat(exponents, vectors.sizes))
    return values, np.add.reduceat(values * values, starts)


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    values, sq_norms = _scale_vectors(RaggedArray.of_lists(vectors))
    return values.reshape(len(vectors), -1), sq_norms


def _normalize_vectors(vectors: RaggedArray, width: int) -> np.ndarray:
    """L2-normalise the vectors, then truncate or zero-pad them to ``width``, which never increases distances."""
    values, sq_norms = _scale_vectors(vectors)
    unit_vectors = RaggedArray(
        values / np.repeat(np.sqrt(sq_norms), vectors.sizes), vectors.offsets
    )
    unit_vectors = unit_vectors.heads(np.minimum(unit_vectors.sizes, width))
    matrix = np.zeros((len(unit_vectors), width))
    matrix[unit_vectors.owners, concat_ranges(0, unit_vectors.sizes)] = (
        unit_vectors.values
    )
    return matrix


def _pairwise_distances(unit_vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ unit_vectors.T, 0))
