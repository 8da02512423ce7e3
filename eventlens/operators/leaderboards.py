"""Word and driver leaderboards and their report lines, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, pmod, xxhash64

from eventlens.folders import Workspace
from eventlens.functions.clock import MICROSECOND, from_instant, period_start
from eventlens.operators.joins import broadcast_if_small
from eventlens.operators.ranking import top_n_distinct_scores, top_n_per_window
from eventlens.operators.records import TOTAL_TYPE, filter_complete_fares
from eventlens.operators.windows import (
    REVENUE_WINDOW,
    WORD_WINDOW,
    Sliding,
    combine_panes,
    assign_outer_windows,
    sliding_sum,
)

TOP_WORDS = 2
TOP_DRIVERS = 3

WORD_COUNTS_SCHEMA = (
    "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, word STRING, cnt BIGINT"
)

# Report line templates. The colon after "total" is the full-width U+FF1A.
WORD_COUNT_TEMPLATE = "%s word: %s count: %s"
LEADERBOARD_TEMPLATE = "driverId: %s total：%s at %s"


def revenue_per_driver(fares: DataFrame, window: Sliding = REVENUE_WINDOW) -> DataFrame:
    """Return the number of ``fares`` and their ``total`` per ``window_start, window_end, driver_id``."""
    totals = sliding_sum(
        filter_complete_fares(fares), ["driver_id"], "total_fare", "start_time", window
    )
    return totals.withColumnRenamed("cnt", "fares")


def sum_driver_totals(amounts: DataFrame) -> DataFrame:
    """Sum amounts or partial totals into one exact ``total`` per ``window_end`` and ``driver_id``."""
    return amounts.groupBy("window_end", "driver_id").agg(
        expr(f"CAST(sum(total) AS {TOTAL_TYPE}) AS total")
    )


def driver_leaderboard(revenue: DataFrame, n: int = TOP_DRIVERS) -> DataFrame:
    """Return ``window_end, rnk, driver_id, total`` for each window's ``n`` highest distinct totals."""
    return top_n_distinct_scores(revenue, "total", n, "driver_id")


def expand_leaderboard_by_slide(
    leaderboard: DataFrame, window: Sliding = REVENUE_WINDOW
) -> DataFrame:
    """Repeat each leaderboard row for every slide (``emitted_at``) whose outer window includes it."""
    return assign_outer_windows(leaderboard, window, "window_end", "emitted_at").select(
        "emitted_at", *leaderboard.columns
    )


def most_frequent(
    panes: DataFrame, key: str, n: int = TOP_WORDS, window: Sliding = WORD_WINDOW
) -> DataFrame:
    """Return ``window_end, rnk``, the key and ``cnt`` for each window's ``n`` most frequent keys.

    ``panes`` is the output of :func:`~eventlens.operators.windows.pane_counts`. A top-n key's window
    count is at least the n-th highest count in any of the window's panes, so in some pane it reaches
    that threshold divided by the panes per window. Keys that never do are pruned before aggregating
    into windows (Cao and Wang, "Efficient top-k query calculation in distributed networks", 2004).
    """
    panes = Workspace(panes.sparkSession, "panes").save(panes)
    # Thresholds of at most one occurrence per pane prune nothing, so skip computing them.
    high_counts = panes.where(f"cnt > {window.panes}").selectExpr(
        "pane_end AS bar_at", "cnt AS bar"
    )
    thresholds = top_n_per_window(high_counts, "bar", n, [], ["bar_at"]).where(
        f"rnk = {n}"
    )
    candidate_keys = (
        panes.join(broadcast_if_small(thresholds), expr("pane_end = bar_at"), "left")
        .where(f"cnt * {window.panes} >= coalesce(bar, 0)")
        .selectExpr(f"{key} AS contender")
        .distinct()
    )
    candidate_panes = panes.join(
        broadcast_if_small(candidate_keys), expr(f"{key} <=> contender"), "left_semi"
    )
    counts = combine_panes(candidate_panes, [key], window, panes.count()).drop(
        "window_start"
    )
    return top_n_per_window(counts, "cnt", n, [key])


def top_recent_counts(
    top_words: DataFrame, n: int = TOP_WORDS, window: Sliding = WORD_WINDOW
) -> DataFrame:
    """Return each slide's ``n`` highest counts among windows that closed in the last ``window.size``.

    Counts are ranked together without being summed, so a word can hold several ranks. Only each
    window's own top ``n`` can qualify, so ``top_words`` is the output of :func:`most_frequent`.
    """
    inner_counts = top_words.selectExpr("word", "cnt", "window_end AS inner_end")
    recent_counts = assign_outer_windows(
        inner_counts, window, "inner_end", "window_end", lag=1
    )
    return top_n_per_window(recent_counts, "cnt", n, [desc("inner_end"), "word"])


def top_recent_counts_streaming(
    counts: DataFrame, n: int = TOP_WORDS, window: Sliding = WORD_WINDOW
) -> DataFrame:
    """Compute :func:`top_recent_counts` on a stream.

    ``counts`` is the output of :func:`~eventlens.operators.windows.sliding_count_with_window_struct`.
    Streams do not support ranking functions, so the top ``n`` are kept in sorted arrays: first per
    hash bucket (one per core) of a closed window's words, then per second-stage window. Only these
    short arrays are kept as state between micro-batches.
    """
    bucket = pmod(
        xxhash64("word"), lit(counts.sparkSession.sparkContext.defaultParallelism)
    )
    sort_key = "struct(-cnt AS lack, -unix_micros(window.end) AS age, word)"
    return (
        counts.groupBy("window", bucket)
        .agg(expr(f"slice(sort_array(collect_list({sort_key})), 1, {n}) AS best"))
        .withColumnRenamed("window", "counted")
        .groupBy(window.of("counted"))
        .agg(expr(f"slice(sort_array(flatten(collect_list(best))), 1, {n}) AS best"))
        .selectExpr("window", "posexplode(best) AS (place, entry)")
        .select(
            # A count is emitted just after its window ends, so it belongs to the next slide.
            (from_instant("window.end") + window.slide).alias("window_end"),
            expr("place + 1L AS rnk"),
            "entry.word",
            expr("-entry.lack AS cnt"),
            period_start("-entry.age", MICROSECOND).alias("inner_end"),
        )
    )


def word_count_report(counts: DataFrame) -> DataFrame:
    """Add a formatted ``report`` line to each word count."""
    return _with_report(counts, WORD_COUNT_TEMPLATE, "window_end", "word", "cnt")


def leaderboard_report(leaderboard: DataFrame) -> DataFrame:
    """Add a formatted ``report`` line to each driver leaderboard row."""
    return _with_report(
        leaderboard, LEADERBOARD_TEMPLATE, "driver_id", "total", "window_end"
    )


def _with_report(df: DataFrame, template: str, *columns: str) -> DataFrame:
    # Concatenation is several times faster than format_string, which builds a formatter per row.
    concat_args = (
        "'"
        + template % tuple(f"', CAST({column} AS STRING), '" for column in columns)
        + "'"
    )
    return df.withColumn("report", expr(f"concat({concat_args})"))
