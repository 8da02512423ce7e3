"""Streaming jobs for the raw feeds. ``fares`` and ``rides`` are landing directories for gzip files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import DataStreamWriter

from eventlens.folders import Workspace
from eventlens.operators import leaderboards
from eventlens.operators.leaderboards import TOP_DRIVERS
from eventlens.operators.pairing import find_unpaired_records
from eventlens.operators.records import HOLDOUT_MODULUS, modulo_holdout, ride_starts
from eventlens.operators.windows import REVENUE_WINDOW, Sliding
from eventlens.session import concurrently
from eventlens.sources.feed_store import FeedStore
from eventlens.sources.feeds import (
    FARES,
    LAYOUTS,
    RIDES,
    InvalidRecordError,
    FeedLayout,
    parse_feed_lines,
    find_first_error,
)
from eventlens.sources.tables import write_report, write_table
from eventlens.sources.text_files import number_lines, scan_files
from eventlens.streaming.runner import Run, run_queries


class FeedLoader:
    """Parses and stores micro-batches of feed lines.

    Run the stream inside this context manager to get the original validation error in strict mode.
    """

    def __init__(self, output: str, strict: bool) -> None:
        self._output = output
        self._strict = strict
        self._rejections: list[InvalidRecordError] = []

    def add(self, lines_df: DataFrame, layout: FeedLayout, batch_id: int) -> None:
        """Store numbered lines as one feed batch. In strict mode, raise instead if any line is invalid."""
        parsed_df = parse_feed_lines(
            lines_df.select("file_name", "line_no", "line"), layout
        )
        if self._strict and (error := find_first_error(parsed_df)):
            self._rejections.append(error)
            raise error
        FeedStore(lines_df.sparkSession, self._output, layout).add(parsed_df, batch_id)

    def __enter__(self) -> FeedLoader:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        # Spark propagates only the message of an exception raised in a sink, so re-raise the original.
        if self._rejections and isinstance(exc_value, StreamingQueryException):
            raise self._rejections[0] from exc_value


def load_feeds(
    spark: SparkSession, fares: str, rides: str, run: Run, strict: bool = False
) -> DataFrame:
    """Ingest new files into ``fare_feed`` and ``ride_feed``, and return daily counts of the stored data.

    Invalid lines are quarantined. With ``strict``, the first invalid line fails the job before its
    micro-batch is written.
    """
    _run_feed_load(spark, fares, rides, run, strict)
    fares_df, rides_df = (
        FeedStore(spark, run.output, layout)
        .records()
        .selectExpr(
            f"'{layout.feed}' AS feed",
            "to_date(event_time) AS event_date",
            "ride_id",
            "file_name",
        )
        for layout in LAYOUTS
    )
    return (
        fares_df.union(rides_df)
        .groupBy("feed", "event_date")
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT ride_id) AS rides"),
            expr("count(DISTINCT file_name) AS files"),
        )
    )


def rank_drivers(
    spark: SparkSession,
    fares: str,
    rides: str,
    run: Run,
    strict: bool = False,
    n: int = TOP_DRIVERS,
    holdout: int | None = HOLDOUT_MODULUS,
    window: Sliding = REVENUE_WINDOW,
) -> DataFrame | None:
    """Ingest raw files and report the top drivers by revenue per sliding window (one hour by default).

    Every run ingests new files like :func:`load_feeds`. A ride's fare and start event may arrive any
    number of files apart, so no window is complete until the input ends, and only the final run ranks
    drivers. It writes ``pairs``, ``unpaired_fares``, ``unpaired_rides``, ``leaderboard`` and ``report``,
    and returns the leaderboard. Start events for one in every ``holdout`` ride IDs are excluded.
    """
    _run_feed_load(spark, fares, rides, run, strict)
    if not run.final:
        return None

    fares_df = FeedStore(spark, run.output, FARES).records()
    starts_df = ride_starts(FeedStore(spark, run.output, RIDES).records())
    if holdout:
        starts_df = modulo_holdout(starts_df, "ride_id", holdout)
    first_fares_df = _get_first_record_per_ride(
        fares_df, "fare", "driver_id", "start_time", "total_fare"
    )
    pairs_df = write_table(
        first_fares_df.join(_get_first_record_per_ride(starts_df, "ride"), "ride_id"),
        run.output,
        "pairs",
    )

    revenue_df = leaderboards.revenue_per_driver(pairs_df.select("fare.*"), window)
    rankings_df = leaderboards.expand_leaderboard_by_slide(
        leaderboards.driver_leaderboard(revenue_df, n), window
    )
    tables = {
        "leaderboard": leaderboards.leaderboard_report(rankings_df),
        "unpaired_fares": find_unpaired_records(fares_df, pairs_df, "fare"),
        "unpaired_rides": find_unpaired_records(starts_df, pairs_df, "ride"),
    }
    leaderboard_df, *_ = concurrently(
        spark, lambda name: write_table(tables[name], run.output, name), list(tables)
    )
    write_report(leaderboard_df, run.output, ["emitted_at", "window_end"])
    return leaderboard_df


def _run_feed_load(
    spark: SparkSession, fares: str, rides: str, run: Run, strict: bool
) -> None:
    feed_loader = FeedLoader(run.output, strict)

    def build_writer(layout: FeedLayout, landing_dir: str) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with workspace:
                feed_loader.add(number_lines(batch_df, workspace), layout, batch_id)

        workspace = Workspace(spark, "lines")
        lines_df = scan_files(
            spark, landing_dir, streaming=True, options=run.source_options
        )
        return lines_df.writeStream.foreachBatch(write_batch)

    # Ingestion is stateless, so a final run has nothing to flush and is treated like any other run.
    writers = {"fares": build_writer(FARES, fares), "rides": build_writer(RIDES, rides)}
    with feed_loader:
        run_queries(spark, writers, replace(run, final=False))


def _get_first_record_per_ride(
    records_df: DataFrame, struct_name: str, *columns: str
) -> DataFrame:
    """Return each ride's first record, by file name and line number, as the struct ``struct_name``."""
    first_record = F.min(struct("file_name", "line_no", *columns))
    return records_df.groupBy("ride_id").agg(first_record.alias(struct_name))
