"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_width: int | None = None,
) -> DataFrame:
    """Return each group's keys, row count ``records``, non-null count ``n`` and requested percentiles.

    Uses the nearest-rank method: percentile ``p`` is the value at ascending rank ``p * n / 100``,
    rounded up and at least 1. It is null if ``n`` is 0.

    Rows are pre-aggregated by value, so a task holds at most a group's distinct values. For unbounded
    cardinality, set ``bucket_width``: a histogram with buckets of that width then identifies the buckets
    containing the target ranks, and only the values in those buckets are sorted.
    """
    partition_by = ", ".join(keys)
    target_ranks = {
        name: f"greatest((n * {p} + 99) div 100, 1)" for name, p in percentiles.items()
    }
    rank_conditions = {
        name: f"below < {rank} AND {rank} <= below + cnt"
        for name, rank in target_ranks.items()
    }

    def with_cumulative_counts(counts: DataFrame, order_col: str) -> DataFrame:
        return counts.selectExpr(
            *keys,
            order_col,
            "cnt",
            f"sum(cnt) OVER (PARTITION BY {partition_by} ORDER BY {order_col}) - cnt AS below",
            f"sum(cnt) OVER (PARTITION BY {partition_by}) AS n",
            f"sum(copies) OVER (PARTITION BY {partition_by}) AS records",
        )

    counts = (
        df.groupBy(*keys, value_col)
        .agg(expr("count(*) AS copies"))
        .selectExpr("*", f"if({value_col} IS NULL, 0, copies) AS cnt")
    )
    if bucket_width is None:
        ranked_values = with_cumulative_counts(counts, value_col)
    else:
        counts = counts.selectExpr("*", f"floor({value_col} / {bucket_width}) AS band")
        buckets = counts.groupBy(*keys, "band").agg(
            expr("sum(copies) AS copies"), expr("sum(cnt) AS cnt")
        )
        target_buckets = (
            with_cumulative_counts(buckets, "band")
            .where(" OR ".join(["n = 0", *rank_conditions.values()]))
            .drop("cnt")
        )
        join_condition = " AND ".join(
            f"c.{column} <=> w.{column}" for column in [*keys, "band"]
        )
        offset_in_bucket = f"sum(cnt) OVER (PARTITION BY {partition_by}, band ORDER BY {value_col}) - cnt"
        ranked_values = (
            counts.alias("c")
            .join(target_buckets.alias("w"), expr(join_condition))
            .select("c.*", "below", "n", "records")
            .withColumn("below", expr(f"below + {offset_in_bucket}"))
        )
    return ranked_values.groupBy(*keys, "records", "n").agg(
        *(
            expr(f"max(if({condition}, {value_col}, NULL)) AS {name}")
            for name, condition in rank_conditions.items()
        )
    )
