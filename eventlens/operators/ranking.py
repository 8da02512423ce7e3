"""Rankings within windows or other groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from eventlens.folders import Workspace
from eventlens.operators.ordered import (
    OrderedGroups,
    lead_value,
    max_before,
    sum_before,
)


def top_n_per_window(
    df: DataFrame,
    score_col: str,
    n: int,
    tie_breakers: Sequence[str | Column],
    per: Sequence[str] = ("window_end",),
) -> DataFrame:
    """Return the top ``n`` rows per group by ``score_col``, with rank ``rnk``. Ties get distinct ranks.

    Spark applies the limit in each task before the shuffle, so no task receives a large group in full.
    """
    window_spec = Window.partitionBy(*per).orderBy(desc(score_col), *tie_breakers)
    other_cols = [column for column in df.columns if column not in per]
    return (
        df.withColumn("rnk", row_number().over(window_spec))
        .where(f"rnk <= {n}")
        .selectExpr(*per, "CAST(rnk AS BIGINT) AS rnk", *other_cols)
    )


def top_n_distinct_scores(
    df: DataFrame,
    score_col: str,
    n: int,
    key: str,
    per: Sequence[str] = ("window_end",),
) -> DataFrame:
    """Return the top ``n`` distinct scores per group, keeping the largest ``key`` for each score."""
    scores = (
        df.groupBy(*per, score_col)
        .agg(F.max(key).alias(key))
        .select(*per, key, score_col)
    )
    return top_n_per_window(scores, score_col, n, [], per)


def rank_all(df: DataFrame, score_col: str, key: str) -> DataFrame:
    """Add a global 1-based rank ``rnk``, ordered by ``score_col`` descending and then by the unique ``key``."""
    scores, groups = _order_by_score_desc(df, score_col, key, per=[])
    return groups.scan(scores, ahead=sum_before("1")).selectExpr(
        *df.columns, "ahead + 1 AS rnk"
    )


def dense_rank_by_score(
    df: DataFrame, score_col: str, key: str, per: Sequence[str]
) -> DataFrame:
    """Add each row's dense rank ``rnk`` by ``score_col`` descending, and its group's ``top_score``."""
    scores, groups = _order_by_score_desc(df, score_col, key, per)
    scores = groups.scan(
        scores, next_score=lead_value(score_col), best_ahead=max_before(score_col)
    )
    scores = groups.scan(
        scores, scores_ahead=sum_before(f"if(next_score < {score_col}, 1, 0)")
    )
    return scores.selectExpr(
        *df.columns,
        "scores_ahead + 1 AS rnk",
        f"coalesce(best_ahead, {score_col}) AS top_score",
    )


def _order_by_score_desc(
    df: DataFrame, score_col: str, key: str, per: Sequence[str]
) -> tuple[DataFrame, OrderedGroups]:
    # Materialize the scores: they are expensive aggregates, read once for range boundaries and again for ranking.
    materialized = Workspace(df.sparkSession, "scores").save(df)
    scores = materialized.selectExpr("*", f"-{score_col} AS _descending")
    return scores, OrderedGroups(scores, per, ["_descending", key])
