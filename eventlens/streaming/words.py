"""Streaming word statistics.

``lines`` is a directory where Parquet files of text lines arrive in ``arrived_at`` order, and
``files`` is a directory of plain text files. Each job returns the output it has written so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from eventlens.functions.clock import from_instant
from eventlens.operators.leaderboards import (
    TOP_WORDS,
    WORD_COUNTS_SCHEMA,
    top_recent_counts_streaming,
    word_count_report,
)
from eventlens.operators.sketches import sliding_distinct
from eventlens.operators.text import tokenize
from eventlens.operators.windows import (
    WORD_WINDOW,
    Sliding,
    sliding_count_with_window_struct,
    sweep_counts,
    tumbling,
)
from eventlens.sources.layered import LayeredTable, UpsertSpec
from eventlens.sources.tables import append_batch, read_table_or_empty, write_report
from eventlens.sources.text_files import scan_files
from eventlens.streaming.runner import (
    Run,
    read_feed,
    run_batches,
    run_to_table,
    with_arrival_time,
    with_end_marker,
    with_watermark,
)
from eventlens.streaming.steps import Progress, Step, run_by_watermark

TOP_COUNTS_SCHEMA = """
    window_end TIMESTAMP_NTZ, rnk BIGINT, word STRING, cnt BIGINT, inner_end TIMESTAMP_NTZ,
    report STRING"""
WORD_TOTALS_UPSERT = UpsertSpec(
    "word STRING, cnt BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ",
    key=["word"],
    combine=[
        "sum(cnt) AS cnt",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    ],
)


def count_words(
    spark: SparkSession, lines: str, run: Run, window: Sliding = WORD_WINDOW
) -> DataFrame:
    """Count words per sliding window, writing closed windows to ``word_counts`` and ``report``."""
    return _publish_counts(read_feed(spark, lines, "text_lines", run), run, window)


def count_words_by_wall_clock(
    spark: SparkSession, files: str, run: Run, window: Sliding = WORD_WINDOW
) -> DataFrame:
    """Count words by processing time, for lines without a timestamp."""
    return _publish_counts(_read_lines_with_heartbeat(spark, files, run), run, window)


def rank_words(
    spark: SparkSession,
    lines: str,
    run: Run,
    n: int = TOP_WORDS,
    window: Sliding = WORD_WINDOW,
) -> DataFrame:
    """At every slide, write the highest recent word counts to ``top_words`` and ``report``."""
    return _publish_ranking(read_feed(spark, lines, "text_lines", run), run, n, window)


def rank_words_by_wall_clock(
    spark: SparkSession,
    files: str,
    run: Run,
    n: int = TOP_WORDS,
    window: Sliding = WORD_WINDOW,
) -> DataFrame:
    """Rank recent word counts by processing time, for lines without a timestamp."""
    return _publish_ranking(
        _read_lines_with_heartbeat(spark, files, run), run, n, window
    )


def estimate_distinct_words(
    spark: SparkSession, lines: str, run: Run, window: Sliding = WORD_WINDOW
) -> DataFrame:
    """Write the approximate distinct word count of each sliding window to ``distinct_words``."""
    lines_df = with_watermark(
        with_end_marker(read_feed(spark, lines, "text_lines", run), run), run
    )
    estimates_df = sliding_distinct(
        tokenize(lines_df), "word", "event_time", window
    ).select(
        from_instant("window_end").alias("window_end"),
        "occurrences",
        expr("estimate AS est_words"),
    )
    return run_to_table(estimates_df, run, "distinct_words")


def track_word_totals(spark: SparkSession, lines: str, run: Run) -> DataFrame:
    """Upsert each word's count and first/last seen times into ``word_totals``. Input may be out of order."""
    table = LayeredTable(spark, f"{run.output}/word_totals", WORD_TOTALS_UPSERT)
    occurrences_df = tokenize(read_feed(spark, lines, "text_lines", run)).selectExpr(
        "word", "1L AS cnt", "arrived_at AS first_seen", "arrived_at AS last_seen"
    )
    run_batches(occurrences_df, run, table.merge)
    return table.read()


def ingest_text_files(spark: SparkSession, files: str, run: Run) -> DataFrame:
    """Append every line of the text files, with its length in characters, to ``lines``."""
    lines_df = scan_files(spark, files, streaming=True, options=run.source_options)
    return run_to_table(
        lines_df.selectExpr("line", "BIGINT(length(line)) AS n_chars"), run, "lines"
    )


def _read_lines_with_heartbeat(spark: SparkSession, files: str, run: Run) -> DataFrame:
    lines_df = scan_files(
        spark, files, streaming=True, options=run.source_options
    ).select("line")
    # An empty line in every micro-batch advances the watermark, so windows close even when the feed is idle.
    heartbeat_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return with_arrival_time(lines_df.union(heartbeat_df.select(lit(""))))


def _count_words_in_closed_windows(
    lines_df: DataFrame, run: Run, window: Sliding
) -> DataFrame:
    return sliding_count_with_window_struct(
        tokenize(with_watermark(lines_df, run)), ["word"], "event_time", window
    )


def _publish_counts(lines_df: DataFrame, run: Run, window: Sliding) -> DataFrame:
    """Count words per pane in Spark's state store, then sum the panes of each window once it closes."""
    spark = lines_df.sparkSession
    table_path = f"{run.output}/word_counts"

    def publish_batch(
        step: Step, closed_panes_df: DataFrame, progress: Progress
    ) -> None:
        new_panes_df = step.cache(
            closed_panes_df.select(
                from_instant("window.start").alias("pane_start"), "word", "cnt"
            )
        )
        # Retain each pane until the window that starts with it has closed.
        expiry = progress.less(window.size)
        step.keep(
            "panes",
            new_panes_df.where(col("pane_start") > expiry.now),
            under="pane_start",
        )
        panes_df = new_panes_df.union(
            step.recall("panes", new_panes_df.schema, expiry.start)
        )
        counts_df = sweep_counts(
            panes_df,
            ["word"],
            "pane_start",
            window,
            progress.start,
            progress.end,
            panes_df.count(),
        )
        written_df = append_batch(counts_df, table_path, step.number)
        write_report(word_count_report(written_df), run.output, batch_id=step.number)

    run_by_watermark(
        _count_words_in_closed_windows(
            with_end_marker(lines_df, run), run, tumbling(window.slide)
        ),
        run,
        publish_batch,
    )
    return word_count_report(read_table_or_empty(spark, table_path, WORD_COUNTS_SCHEMA))


def _publish_ranking(
    lines_df: DataFrame, run: Run, n: int, window: Sliding
) -> DataFrame:
    spark = lines_df.sparkSession
    table_path = f"{run.output}/top_words"

    def publish_batch(ranked_df: DataFrame, batch_id: int) -> None:
        written_df = append_batch(word_count_report(ranked_df), table_path, batch_id)
        write_report(written_df, run.output, ["window_end"], batch_id)

    counts_df = _count_words_in_closed_windows(
        with_end_marker(lines_df, run), run, window
    )
    run_batches(top_recent_counts_streaming(counts_df, n, window), run, publish_batch)
    return read_table_or_empty(spark, table_path, TOP_COUNTS_SCHEMA)
