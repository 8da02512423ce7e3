"""Small models trained on the full dataset. Only coefficients or centroids are collected to the driver."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import asinh, expr, lit, sinh

from eventlens.folders import Workspace

# Keeps the normal equations solvable with collinear features or few rows.
RIDGE = 1e-4
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

Point = tuple[float, float]


def fit_log_linear(
    train_df: DataFrame, label_col: str, features: Sequence[str], default: float
) -> Column:
    """Regress log-scaled ``label_col`` on the SQL expressions ``features`` and return the prediction.

    The log scale limits the influence of outliers and keeps the prediction near the median. The
    transform is ``asinh``, which also handles zero and negative labels. The prediction is clipped to
    the range of the training labels, and is ``default`` if there are none.
    """
    feature_vector = array_to_vector(
        expr(f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)")
    )
    examples = train_df.select(
        asinh(label_col).alias("label"), feature_vector.alias("features")
    )
    min_label, max_label = examples.selectExpr("min(label)", "max(label)").first()
    if min_label is None:
        return lit(float(default))
    if min_label == max_label:
        return sinh(lit(min_label))
    model = LinearRegression(solver="normal", regParam=RIDGE).fit(examples)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    weighted_sum = " + ".join(f"({feature}) * {weight}D" for feature, weight in terms)
    return expr(
        f"sinh(least(greatest({model.intercept}D + {weighted_sum}, {min_label}D), {max_label}D))"
    )


def k_means(
    df: DataFrame, x_col: str, y_col: str, k: int, tolerance: float
) -> DataFrame:
    """Return each ``cluster`` with its centroid coordinates and ``size``, numbered from 1 in centroid order.

    There are exactly ``k`` non-empty clusters, unless there are fewer distinct points. Each centroid
    is within ``tolerance`` of the mean of its points. The model is fitted on weighted grid cells of
    that width, whose number plateaus as the data grows; only the final iterations read every point.
    """
    workspace = Workspace(df.sparkSession, "clusters")
    points = workspace.save(df.selectExpr(f"{x_col} AS x", f"{y_col} AS y"))
    cells = points.groupBy(
        expr(f"floor(x / {tolerance}D)"), expr(f"floor(y / {tolerance}D)")
    )
    grid = cells.agg(expr("array(avg(x), avg(y)) AS mean"), expr("count(*) AS weight"))
    grid = workspace.save(grid.select("mean", "weight"))

    centroids = [tuple(cell.mean) for cell in grid.take(k + 1)]
    if len(centroids) > k:
        estimator = KMeans(
            k=k, weightCol="weight", seed=0, maxIter=100, tol=tolerance / 2
        )
        model = estimator.fit(
            grid.select(array_to_vector("mean").alias("features"), "weight")
        )
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]

    clusters = None
    while centroids is not None:
        clusters = workspace.save(
            _aggregate_clusters(points, sorted(set(centroids))), replacing=clusters
        )
        centroids = _update_centroids(clusters.collect(), k, tolerance)
    return clusters.selectExpr("cluster", f"x AS {x_col}", f"y AS {y_col}", "size")


def robust_z_scores(df: DataFrame, min_scales: dict[str, float]) -> dict[str, Column]:
    """Return a robust z-score expression per column, based on the median and interquartile range.

    ``min_scales`` maps each column to a minimum standard deviation, which guards against nearly
    constant columns. Null values score 0.
    """
    quartiles = df.agg(
        *(
            expr(f"percentile_approx({name}, array(0.25, 0.5, 0.75)) AS {name}")
            for name in min_scales
        )
    ).first()
    scores = {}
    for name, min_scale in min_scales.items():
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / NORMAL_IQR, min_scale)
        scores[name] = expr(f"coalesce(({name} - {median}D) / {scale}D, 0D)")
    return scores


def _aggregate_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Assign each point to its nearest centroid (the first on ties) and compute per-cluster statistics."""
    xs, ys = (
        ", ".join(f"{centroid[axis]}D" for centroid in centroids) or "0D"
        for axis in (0, 1)
    )
    squared_distances = ", ".join(
        f"(x - {x}D) * (x - {x}D) + (y - {y}D) * (y - {y}D)" for x, y in centroids
    )
    return (
        points.selectExpr("*", f"array({squared_distances or '0D'}) AS distances")
        .selectExpr("*", "array_min(distances) AS distance")
        .groupBy(expr("array_position(distances, distance) AS cluster"))
        .agg(
            expr("count(*) AS size"),
            expr("array(avg(x), avg(y)) AS mean"),
            expr("min(x) < max(x) OR min(y) < max(y) AS can_split"),
            expr("max(distance) AS reach"),
            expr("array(max_by(x, distance), max_by(y, distance)) AS farthest"),
        )
        .selectExpr(
            "*", f"array({xs})[cluster - 1] AS x", f"array({ys})[cluster - 1] AS y"
        )
    )


def _update_centroids(
    clusters: Sequence[Row], k: int, tolerance: float
) -> list[Point] | None:
    """Return the next centroids, reseeding missing ones from the farthest points, or ``None`` if converged."""
    splittable = sorted(
        (row for row in clusters if row.can_split), key=lambda row: -row.reach
    )
    new_centroids = [tuple(row.farthest) for row in splittable[: k - len(clusters)]]
    if not new_centroids and all(
        math.dist((row.x, row.y), row.mean) <= tolerance for row in clusters
    ):
        return None
    return [tuple(row.mean) for row in clusters] + new_centroids
