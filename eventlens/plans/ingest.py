"""Batch ingestion of the raw feed files.

``load_feed`` and ``load_clean_files`` take a folder of delivered files. The jobs that take a
``data_dir`` reload the deliveries archived there as the tables ``fare_lines`` and ``ride_lines``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from eventlens.folders import HadoopDirectory, Workspace
from eventlens.session import concurrently, new_scratch_path
from eventlens.sources import feeds
from eventlens.sources.feed_store import QUARANTINE_COLUMNS, FeedStore
from eventlens.sources.feeds import (
    FARES,
    LAYOUTS,
    RIDES,
    InvalidRecordError,
    FeedLayout,
    parse_feed_lines,
)
from eventlens.sources.tables import read_spread, read_table, write_table
from eventlens.sources.text_files import read_numbered_lines, restore_files


def load_feed(
    spark: SparkSession, folder: str, layout: FeedLayout, output: str
) -> DataFrame:
    """Load a folder of feed files into a typed table, quarantining invalid lines."""
    store = FeedStore(spark, output, layout)
    with Workspace(spark, "lines") as workspace:
        store.replace(
            parse_feed_lines(read_numbered_lines(spark, folder, workspace), layout)
        )
    return store.records()


def load_clean_files(
    spark: SparkSession, folder: str, layout: FeedLayout, output: str
) -> DataFrame:
    """Load only the files with no invalid lines into ``<output>/clean_<feed>s``.

    Returns one row per file with its line count, first invalid line (if any) and ``loaded`` count.
    """
    with Workspace(spark, "lines") as workspace:
        lines = read_numbered_lines(spark, folder, workspace)
        report = write_table(
            _findings(parse_feed_lines(lines, layout)),
            output,
            f"{layout.feed}_findings",
        )
        clean_lines = lines.join(
            report.where("first_bad_line IS NULL"), "file_name", "left_semi"
        )
        records = feeds.with_event_time(
            feeds.validate_records(clean_lines, layout, "skip"), layout
        )
        loaded_counts = (
            write_table(records, output, f"clean_{layout.feed}s")
            .groupBy("file_name")
            .count()
        )
    return report.join(loaded_counts, "file_name", "left").selectExpr(
        f"'{layout.feed}' AS feed", *report.columns, "coalesce(count, 0) AS loaded"
    )


def load_strictly(
    spark: SparkSession, fares: str, rides: str, output: str
) -> DataFrame:
    """Load the valid files from both feed folders, then raise the first validation error, if any."""
    folders = {FARES.feed: fares, RIDES.feed: rides}
    report = _load_all_feeds(
        spark,
        lambda layout: load_clean_files(spark, folders[layout.feed], layout, output),
    )
    first_error = (
        report.where("message IS NOT NULL").orderBy("feed", "file_name").first()
    )
    if first_error:
        raise InvalidRecordError(
            f"{first_error.message} ({first_error.file_name}:{first_error.first_bad_line})"
        )
    return report


def fare_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived fare files into a typed table, with event time in epoch milliseconds."""
    return _load_from_archive(spark, data_dir, load_feed, output, FARES).drop(
        "event_time"
    )


def ride_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived ride files into a typed table of start and end events, with event time."""
    return _load_from_archive(spark, data_dir, load_feed, output, RIDES).drop(
        "event_ms"
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both archived feeds' invalid lines and rejection reasons to ``<output>/quarantine``."""

    def read_invalid_lines(layout: FeedLayout) -> DataFrame:
        parsed_lines = parse_feed_lines(
            read_spread(spark, data_dir, f"{layout.feed}_lines"), layout
        )
        invalid_lines = parsed_lines.where("reason IS NOT NULL")
        return invalid_lines.selectExpr(f"'{layout.feed}' AS feed", *QUARANTINE_COLUMNS)

    return write_table(
        read_invalid_lines(FARES).union(read_invalid_lines(RIDES)),
        output,
        "quarantine",
        ["feed"],
    )


def feed_strict_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both archived feeds, skipping files with any invalid line, and return a per-file report."""
    return _load_all_feeds(
        spark, partial(_load_from_archive, spark, data_dir, load_clean_files, output)
    )


def _findings(parsed_lines: DataFrame) -> DataFrame:
    return (
        parsed_lines.groupBy("file_name")
        .agg(
            expr("count(*) AS line_count"),
            expr("min(if(reason IS NULL, NULL, struct(line_no, line))) AS bad"),
        )
        .selectExpr(
            "file_name",
            "line_count",
            "bad.line_no AS first_bad_line",
            f"concat('{feeds.INVALID_RECORD_PREFIX}', bad.line) AS message",
        )
    )


def _load_all_feeds(
    spark: SparkSession, load: Callable[[FeedLayout], DataFrame]
) -> DataFrame:
    return reduce(DataFrame.unionByName, concurrently(spark, load, LAYOUTS))


def _load_from_archive(
    spark: SparkSession,
    data_dir: str,
    load: Callable[[SparkSession, str, FeedLayout, str], DataFrame],
    output: str | None,
    layout: FeedLayout,
) -> DataFrame:
    """Restore a feed's archived files to a temporary folder, call ``load`` on it, then clean up."""
    scratch_dir = HadoopDirectory(spark, new_scratch_path(spark, "reload"))
    restore_path = scratch_dir.claim("files")
    try:
        restore_files(read_table(spark, data_dir, f"{layout.feed}_lines"), restore_path)
        return load(spark, restore_path, layout, output or f"{scratch_dir.path}/output")
    finally:
        scratch_dir.release()
