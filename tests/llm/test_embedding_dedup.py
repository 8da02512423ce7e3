"""Test that the embedding range join finds exactly the same matches as a brute-force comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import embedding_dedup, queries
from eventlens.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpus import (
    collect_row_counts,
    brute_force_components,
    stored_rows,
    with_conflicting_columns,
)


def make_embeddings_df(spark, rows, element_type="FLOAT"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>")
    )


def brute_force_dedup(rows, min_cosine):
    def normalize(vector):
        is_valid = (
            vector
            and any(vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        )
        return [x / math.hypot(*vector) for x in vector] if is_valid else []

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]

    def is_similar(i, j):
        return (
            len(unit_vectors[i]) == len(unit_vectors[j]) > 0
            and math.dist(unit_vectors[i], unit_vectors[j]) ** 2 <= 2 - 2 * min_cosine
        )

    return Counter(
        (vec_id, degree, cluster_id, vec_id == cluster_id)
        for vec_id, (degree, cluster_id) in zip(
            ids, brute_force_components(ids, is_similar)
        )
    )


@pytest.mark.parametrize(
    "dimensions, min_cosine, cell_rows", [(4, 0.95, 4096), (3, 0.99, 12), (24, 0.5, 30)]
)
def test_clustering_matches_brute_force(spark, dimensions, min_cosine, cell_rows):
    rng = np.random.default_rng(dimensions)
    random_points = rng.normal(size=(300, dimensions))
    dense_cluster = random_points[0] + 0.15 * rng.normal(size=(150, dimensions))
    points = (
        np.vstack(
            [random_points, dense_cluster, random_points[:5], 8 * random_points[5:10]]
        )
        .astype(np.float32)
        .tolist()
    )
    invalid_vectors = [
        [x, *points[0][1:]] for x in (None, math.nan, math.inf, -math.inf)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * dimensions,
        *invalid_vectors,
        [1.0, 2.0],
        points[1] + [0.0],
    ]
    rows = [
        *enumerate(points + edge_cases + edge_cases),
        (None, points[3]),
        (None, None),
        (3, points[3]),
    ]
    assert collect_row_counts(
        cluster_embeddings(make_embeddings_df(spark, rows), min_cosine, cell_rows)
    ) == brute_force_dedup(rows, min_cosine)


def test_dense_cluster_avoids_all_pairs_comparison(spark, comparisons):
    comparison_count = comparisons(embedding_dedup)
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=32)
    noise = np.repeat([0.01, 0.3, 5.0], [800, 20, 20])[:, None] * rng.normal(
        size=(840, 32)
    )
    points = (centroid + noise).astype(np.float32).tolist()
    rows = list(enumerate(points + points[:3]))
    assert collect_row_counts(
        cluster_embeddings(make_embeddings_df(spark, rows), cell_rows=100)
    ) == brute_force_dedup(rows, 0.95)
    assert 0 < comparison_count.value < len(rows) ** 2 / 10


def test_cosine_threshold_is_inclusive_at_any_magnitude(spark):
    rows = [
        (1, [2.0**1000, 0.0]),
        (2, [4 * 2.0**-1000, 3 * 2.0**-1000]),
        (3, [4.0, -3.000001]),
    ]
    clustered_df = cluster_embeddings(
        make_embeddings_df(spark, rows, "DOUBLE"), min_cosine=0.8
    )
    assert collect_row_counts(clustered_df) == Counter(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_empty_input_returns_empty_result(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).isEmpty()


def test_near_duplicate_query_matches_brute_force(spark, recorded):
    rows = stored_rows(recorded, "embeddings", "vec_id", "embedding")
    assert collect_row_counts(
        queries.near_duplicate_embeddings(spark, recorded)
    ) == brute_force_dedup(rows, 0.95)
