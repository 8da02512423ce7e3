"""Epoch-aligned sliding time windows with an inclusive start and an exclusive end."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from eventlens.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    format_duration,
    period_number,
    period_start,
)
from eventlens.session import shuffle_partitions, estimate_task_count

# Length of a sweep's time span, in window sizes. At most 1 / SWEEP_WINDOWS of the counts fall in two spans.
SWEEP_WINDOWS = 32


@dataclass(frozen=True)
class Sliding:
    """Windows of length ``size`` that start every ``slide``. A pane is a slide-length slice of a window."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size or self.size % self.slide:
            raise ValueError("A window's size must be a positive multiple of its slide")

    @property
    def panes(self) -> int:
        """The number of panes per window, which is also the number of windows each row belongs to."""
        return self.size // self.slide

    def of(self, time_col: str) -> Column:
        """Return ``struct<start, end>`` for each window containing ``time_col``. Null timestamps are dropped."""
        return F.window(
            time_col, format_duration(self.size), format_duration(self.slide)
        )

    def pane_of(self, time_col: str) -> Column:
        """Return ``struct<start, end>`` for the pane containing ``time_col``. Null timestamps are dropped."""
        return F.window(time_col, format_duration(self.slide))

    def ends_from(self, first_end: Column) -> Column:
        """Explode into one row for ``first_end`` and one for the end of each later overlapping window."""
        return explode(array(*(first_end + self.slide * i for i in range(self.panes))))


def tumbling(size: timedelta) -> Sliding:
    """Define contiguous, non-overlapping windows of length ``size``."""
    return Sliding(size, size)


WORD_WINDOW = Sliding(30 * SECOND, 5 * SECOND)
REVENUE_WINDOW = Sliding(HOUR, 30 * MINUTE)


def with_window_end(df: DataFrame, time_col: str, window: Sliding) -> DataFrame:
    """Replicate each row for every window that contains it, adding ``window_end``."""
    return df.select("*", window.of(time_col)["end"].alias("window_end"))


def pane_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window: Sliding,
    sparse_row_count: int = 0,
) -> DataFrame:
    """Count rows per key and non-empty pane, returning ``pane_end``, the keys and ``cnt``.

    If keys rarely repeat within a pane, partial aggregation before the shuffle only wastes memory. In that
    case, pass the approximate input size as ``sparse_row_count`` to repartition into fixed-size tasks first.
    """
    pane_rows = df.select(window.pane_of(time_col)["end"].alias("pane_end"), *keys)
    if sparse_row_count:
        pane_rows = _repartition_by_volume(
            pane_rows, ["pane_end", *keys], sparse_row_count
        )
    return pane_rows.groupBy("pane_end", *keys).agg(expr("count(*) AS cnt"))


def sliding_count(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window: Sliding = WORD_WINDOW,
    expected_rows: int = 0,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Count rows per key and non-empty window, returning ``window_start, window_end``, the keys and ``cnt``.

    Rows are pre-aggregated by pane, and only those counts are replicated across overlapping windows
    (Li et al., "No Pane, No Gain", 2005). Streaming input needs a watermark on ``time_col``.

    For batch input, a rough ``expected_rows`` keeps task size bounded as the input grows. ``partition_cols``
    is a subset of the keys that splits the input into many small groups; each group's counts are co-located
    in one partition, ready for ranking. Neither hint affects the result.
    """
    if df.isStreaming or window.panes == 1:
        return _flatten_window_bounds(
            sliding_count_with_window_struct(df, keys, time_col, window)
        )
    panes = pane_counts(
        df, keys, time_col, window, expected_rows if partition_cols else 0
    )
    return combine_panes(panes, keys, window, expected_rows, partition_cols)


def sliding_count_with_window_struct(
    df: DataFrame, keys: Sequence[str], time_col: str, window: Sliding
) -> DataFrame:
    """Count like :func:`sliding_count`, but keep the ``window`` struct for chained streaming aggregations."""
    if window.panes == 1:
        return df.groupBy(window.of(time_col), *keys).agg(expr("count(*) AS cnt"))
    panes = df.groupBy(window.pane_of(time_col).alias("pane"), *keys).count()
    return panes.groupBy(window.of("pane"), *keys).agg(expr("sum(count) AS cnt"))


def expand_panes_to_windows(
    panes: DataFrame,
    partition_cols: Sequence[str],
    window: Sliding,
    expected_rows: int = 0,
) -> DataFrame:
    """Replicate :func:`pane_counts` rows for every window that contains them, adding ``window_end``.

    The result is partitioned by ``partition_cols``. Adaptive query execution would size the partitions
    before the explode, so pass an approximate ``expected_rows`` for large inputs.
    """
    # Repartition before the explode: with a key's panes co-located, replicating them adds no shuffle
    # volume. Even the hottest key has only one row per pane.
    repartitioned = _repartition_by_volume(
        panes, partition_cols, expected_rows * window.panes
    )
    return repartitioned.withColumn("window_end", window.ends_from(col("pane_end")))


def combine_panes(
    panes: DataFrame,
    keys: Sequence[str],
    window: Sliding,
    expected_rows: int = 0,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Roll up :func:`pane_counts` into counts for every window that contains at least one of the panes.

    See :func:`sliding_count` for ``expected_rows`` and ``partition_cols``.
    """
    return (
        expand_panes_to_windows(panes, partition_cols or keys, window, expected_rows)
        .groupBy("window_end", *keys)
        .agg(expr("sum(cnt) AS cnt"))
        .select((col("window_end") - window.size).alias("window_start"), "*")
    )


def sweep_counts(
    counts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window: Sliding,
    lower_bound: int,
    upper_bound: int,
    expected_rows: int = 0,
) -> DataFrame:
    """Count like :func:`sliding_count`, for a batch of about ``expected_rows`` rows, each weighted by ``cnt``.

    Returns the windows that end in ``(lower_bound, upper_bound]``, given in epoch microseconds.

    Uses a sweep line to avoid replicating counts for every window: each count is added to its key's running
    sum at the end of its pane and subtracted one window length later. Time spans are swept independently,
    which spreads a hot key across partitions.
    """
    # From here on, times are measured in slides since the epoch.
    lower_bound, upper_bound = (
        bound // (window.slide // MICROSECOND) for bound in (lower_bound, upper_bound)
    )
    span_size = SWEEP_WINDOWS * window.panes
    span_counts = (
        counts.select(*keys, "cnt", window.pane_of(time_col).alias("pane"))
        .select(*keys, "cnt", period_number("pane.end", window.slide).alias("enters"))
        .selectExpr(
            "*",
            f"explode(sequence(enters div {span_size}, (enters + {window.panes - 1}) div {span_size})) AS span",
        )
    )
    partition_cols = [*keys, "span"]
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY since"
    running_counts = (
        _repartition_by_volume(span_counts, partition_cols, 2 * expected_rows)
        .selectExpr(
            *partition_cols,
            f"stack(2, enters, cnt, enters + {window.panes}, -cnt) AS (since, change)",
        )
        .selectExpr(
            *partition_cols,
            "since",
            f"lead(since) OVER ({window_spec}) AS until",
            f"sum(change) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS cnt",
        )
    )
    return (
        running_counts.where("cnt > 0 AND since < until")
        .selectExpr("*", "explode(sequence(since, until - 1)) AS ends")
        .where(
            f"ends div {span_size} = span AND ends > {lower_bound} AND ends <= {upper_bound}"
        )
        .select(
            period_start(f"ends - {window.panes}", window.slide).alias("window_start"),
            period_start("ends", window.slide).alias("window_end"),
            *keys,
            "cnt",
        )
    )


def sliding_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    time_col: str,
    window: Sliding = REVENUE_WINDOW,
) -> DataFrame:
    """Return ``window_start, window_end``, the keys, ``cnt`` and the exact ``total`` of ``value_col``.

    Streaming input needs a watermark on ``time_col``.
    """
    sums = df.groupBy(window.of(time_col), *keys).agg(
        expr("count(*) AS cnt"), expr(f"sum({value_col}) AS total")
    )
    return _flatten_window_bounds(sums)


def assign_outer_windows(
    results: DataFrame,
    window: Sliding,
    inner_end_col: str,
    outer_end_col: str,
    lag: int = 0,
) -> DataFrame:
    """Replicate each windowed result for every second-stage window that contains it, adding ``outer_end_col``.

    In event time, a result is timestamped at the last instant of its window, so the first outer window has
    the same end. In processing time, it is emitted just afterwards and falls one slide later: use ``lag=1``.
    """
    return results.withColumn(
        outer_end_col, window.ends_from(col(inner_end_col) + window.slide * lag)
    )


def running_total(
    value_col: str, period_col: str, partition_cols: Sequence[str] = ()
) -> Column:
    """Return the running sum of ``value_col`` by ``period_col`` within each ``partition_cols`` group.

    Use only on data pre-aggregated to one row per period and group, so task size is independent of raw volume.
    """
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return expr(
        f"sum({value_col}) OVER ({partition_clause} ORDER BY {period_col} ROWS UNBOUNDED PRECEDING)"
    )


def _repartition_by_volume(
    df: DataFrame, partition_cols: Sequence[str], expected_rows: int
) -> DataFrame:
    """Repartition ``df`` by ``partition_cols`` into enough partitions for ``expected_rows``."""
    spark = df.sparkSession
    num_partitions = estimate_task_count(expected_rows)
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    ):
        return df.repartition(*partition_cols)
    return df.repartition(num_partitions, *partition_cols)


def _flatten_window_bounds(df: DataFrame) -> DataFrame:
    other_cols = [column for column in df.columns if column != "window"]
    return df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", *other_cols
    )
