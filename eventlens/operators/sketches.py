"""Approximate windowed aggregations using fixed-size sketches, for when exact ones would not fit in memory."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, percentile_approx

from eventlens.operators.windows import Sliding

# 2^14 HyperLogLog registers: at most 16 kB per sketch, for a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def distinct_sketch(value_col: str) -> Column:
    """Aggregate values into a HyperLogLog sketch that :func:`estimate_distinct` can merge with others."""
    return hll_sketch_agg(value_col, DISTINCT_PRECISION)


def estimate_distinct(sketch_expr: str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return expr(f"hll_sketch_estimate(hll_union_agg({sketch_expr}))")


def sliding_distinct(
    df: DataFrame, value_col: str, time_col: str, window: Sliding
) -> DataFrame:
    """Return ``window_end``, the exact row count ``occurrences`` and the approximate distinct count ``estimate``.

    Streaming input needs a watermark on ``time_col``; its state is one sketch per open pane and window.
    """
    panes = df.groupBy(window.pane_of(time_col).alias("pane")).agg(
        expr("count(*) AS occurrences"), distinct_sketch(value_col).alias("summary")
    )
    return (
        panes.groupBy(window.of("pane"))
        .agg(
            expr("sum(occurrences) AS occurrences"),
            estimate_distinct("summary").alias("estimate"),
        )
        .selectExpr("window.end AS window_end", "occurrences", "estimate")
    )


def sliding_heavy_hitters(
    df: DataFrame, value_col: str, time_col: str, window: Sliding, share: float
) -> DataFrame:
    """Return each heavy hitter's ``window_end``, value and ``est_cnt``, with the window's exact ``occurrences``.

    Includes every value that makes up at least ``share`` of a window, and none below half of that. Each
    pane is reduced to a Misra-Gries sketch, sized to keep the frequency error under a quarter of ``share``.
    """
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    panes = df.groupBy(window.pane_of(time_col).alias("pane")).agg(
        expr("count(*) AS occurrences"),
        expr(f"approx_top_k_accumulate({value_col}, {max_items_tracked}) AS summary"),
    )
    return (
        panes.groupBy(window.of("pane"))
        .agg(
            expr("sum(occurrences) AS occurrences"),
            expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"),
        )
        .selectExpr(
            "window", "occurrences", f"inline(approx_top_k_estimate(summary, {top_k}))"
        )
        .where(f"count >= occurrences * {0.75 * share}D")
        .selectExpr(
            "window.end AS window_end",
            f"item AS {value_col}",
            "count AS est_cnt",
            "occurrences",
        )
    )


def sliding_quantiles(
    df: DataFrame,
    value_col: str,
    time_col: str,
    window: Sliding,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``window_end``, the exact non-null count ``cnt`` and the approximate quantiles per window."""
    return (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(window.of(time_col))
        .agg(
            expr("count(*) AS cnt"),
            percentile_approx(
                value_col, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
        .selectExpr(
            "window.end AS window_end",
            "cnt",
            *(f"found[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )
