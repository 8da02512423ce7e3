"""Sweep-line algorithms over half-open time intervals, ``[start_time, end_time)``.

Each sweep expands rows into a few events and computes running sums, avoiding pairwise comparisons.
``like`` is a cheap proxy for the input, such as the feed before deduplication, that is used to
detect hot keys; see :class:`~eventlens.operators.ordered.OrderedGroups`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, sequence

from eventlens.functions.clock import floor_time, period_number, period_start
from eventlens.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    max_before,
    sum_before,
)


def split_by_period(intervals: DataFrame, width: timedelta) -> DataFrame:
    """Split non-empty intervals into one row per overlapping period, adding ``period_start``."""
    first_period = period_number("start_time", width)
    last_period = period_number("end_time - INTERVAL '0.000001' SECOND", width)
    start = period_start("_period", width)
    return (
        intervals.withColumn("_period", explode(sequence(first_period, last_period)))
        .withColumns(
            {
                "period_start": start,
                "start_time": greatest("start_time", start),
                "end_time": least("end_time", start + width),
            }
        )
        .drop("_period")
    )


def peak_concurrency(
    intervals: DataFrame, width: timedelta, like: DataFrame | None = None
) -> DataFrame:
    """Return the count of ``intervals``, ``peak`` concurrency and first ``peak_at`` per ``period_start``."""
    deltas = (
        split_by_period(intervals, width)
        .selectExpr(
            "period_start", "stack(2, start_time, 1, end_time, -1) AS (instant, change)"
        )
        .groupBy("period_start", "instant")
        .agg(expr("sum(change) AS net"), expr("count_if(change > 0) AS opened"))
    )
    starts = _assign_first_period(intervals if like is None else like, width)
    groups = OrderedGroups(
        starts.withColumnRenamed("start_time", "instant"), ["period_start"], ["instant"]
    )
    return (
        groups.scan(deltas, open_before=sum_before("net"))
        .groupBy("period_start")
        .agg(
            expr("sum(opened) AS intervals"),
            expr("min(struct(-(open_before + net) AS depth, instant)) AS top"),
        )
        .selectExpr(
            "period_start", "intervals", "-top.depth AS peak", "top.instant AS peak_at"
        )
    )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    id_col: str,
    width: timedelta,
    like: DataFrame | None = None,
) -> DataFrame:
    """Merge the overlapping or adjacent intervals of each ``key`` within each period.

    Returns the key, ``period_start``, the number of merged intervals (``stretches``), their total
    duration (``busy``) and the longest gap between consecutive ones (``longest_idle``).
    """
    starts = _assign_first_period(intervals if like is None else like, width)
    groups = OrderedGroups(starts, [key, "period_start"], ["start_time", id_col])
    scanned = groups.scan(
        split_by_period(intervals, width), reach=max_before("end_time")
    )
    return scanned.groupBy(key, "period_start").agg(
        expr("count_if(reach IS NULL OR start_time > reach) AS stretches"),
        expr("sum(greatest(end_time, reach) - greatest(start_time, reach)) AS busy"),
        expr("max(if(start_time > reach, start_time - reach, NULL)) AS longest_idle"),
    )


def count_overlaps(
    intervals: DataFrame, key: str, id_col: str, like: DataFrame | None = None
) -> DataFrame:
    """For each non-empty interval, count the other intervals with the same ``key`` that overlap it.

    ``n_overlaps`` counts the intervals that start before it ends, minus those that end at or before
    its start, minus the interval itself.
    """

    def to_events(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            key,
            id_col,
            "stack(2, start_time, 1, end_time, end_time, 0, start_time) AS (instant, opens, other)",
        )

    scanned = _run_sweep_line(
        intervals,
        like,
        to_events,
        [key],
        ["instant", "opens", id_col],
        begun=sum_before("opens"),
        ended=sum_before("1 - opens"),
    )
    return scanned.groupBy(
        id_col,
        key,
        expr("least(instant, other) AS start_time"),
        expr("greatest(instant, other) AS end_time"),
    ).agg(expr("sum(if(opens = 1, -ended, begun)) - 1 AS n_overlaps"))


def trailing_sum(
    df: DataFrame,
    key: str,
    id_col: str,
    time_col: str,
    value_col: str,
    lookback: timedelta,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return each row's rolling ``cnt`` and ``total`` per key over ``(time_col - lookback, time_col]``.

    Each value is added to a running sum at its timestamp and subtracted ``lookback`` later. A row reads
    the sum after all updates at its own timestamp. A range frame would recompute the sum for every row.
    """

    def to_events(input_df: DataFrame) -> DataFrame:
        return (
            input_df.select(
                key,
                id_col,
                time_col,
                value_col,
                (col(time_col) + lookback).alias("expiry"),
            )
            .selectExpr(
                key,
                id_col,
                value_col,
                f"stack(3, {time_col}, 1, expiry, -1, {time_col}, 0) AS (instant, sign)",
            )
            .selectExpr("*", "sign = 0 AS reads")
        )

    scanned = _run_sweep_line(
        df,
        like,
        to_events,
        [key],
        ["instant", "reads", id_col],
        cnt=sum_before("sign"),
        total=sum_before(
            f"CASE sign WHEN 1 THEN {value_col} WHEN -1 THEN -{value_col} END"
        ),
    )
    return scanned.where("reads").selectExpr(
        id_col, key, f"instant AS {time_col}", "cnt", "total"
    )


def group_consecutive_periods(
    df: DataFrame, key: str, time_col: str, step: timedelta
) -> GroupedData:
    """Group each key's rows into runs of consecutive periods (gaps and islands).

    Expects one row per ``key`` and period, so task size does not depend on the raw record count.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(time_col))
    return df.withColumn("run", period_number(time_col, step) - row_number).groupBy(
        key, "run"
    )


def _assign_first_period(intervals: DataFrame, width: timedelta) -> DataFrame:
    """Assign each interval its first period, approximating :func:`split_by_period` for skew detection."""
    return intervals.withColumn("period_start", floor_time("start_time", width))


def _run_sweep_line(
    df: DataFrame,
    like: DataFrame | None,
    to_events: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    events = to_events(df)
    groups = OrderedGroups(events if like is None else to_events(like), keys, order_by)
    return groups.scan(events, **aggregates)
