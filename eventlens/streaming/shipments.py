"""Publish the driver leaderboard incrementally as raw feed files arrive.

Depots send both feeds in shipments. A file's shipment is the text between the first and the last hyphen
of its name, such as ``20240311-06`` in ``fares-20240311-06-d001.csv.gz``, or empty if there is none.
Each feed's shipments arrive in name order. A shipment is complete once both feeds have started a later one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct

from eventlens.folders import Workspace
from eventlens.functions.clock import MICROSECOND, period_number
from eventlens.operators import leaderboards
from eventlens.operators.joins import broadcast_if_small
from eventlens.operators.leaderboards import TOP_DRIVERS
from eventlens.operators.pairing import find_unpaired_records
from eventlens.operators.records import (
    HOLDOUT_MODULUS,
    TOTAL_TYPE,
    modulo_holdout,
    ride_starts,
)
from eventlens.operators.windows import REVENUE_WINDOW, Sliding, with_window_end
from eventlens.session import concurrently
from eventlens.sources.feed_store import FeedStore
from eventlens.sources.feeds import FARES, LAYOUTS, RIDES, FeedLayout
from eventlens.sources.layered import LayeredTable, UpsertSpec
from eventlens.sources.tables import read_table_or_empty, write_table
from eventlens.sources.text_files import number_lines, scan_files
from eventlens.streaming.files import FeedLoader
from eventlens.streaming.runner import Run, warn_of_late_rows, with_end_marker
from eventlens.streaming.steps import MIN_WATERMARK, Step, advance_clocks, run_steps

SHIPMENT_EXPR = "regexp_extract(substring_index(file_name, '/', -1), '(?s)-(.*)-')"
REPORT = f"""
    emitted_at TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, rnk BIGINT, driver_id BIGINT, total {TOTAL_TYPE},
    report STRING"""

_MAX_SHIPMENT_SENTINEL = chr(0x10FFFF)
# Ordering by step first keeps a ride's first record stable, even if a file arrives out of order.
_LINEAGE_SCHEMA = "step BIGINT, shipment STRING, file_name STRING, line_no BIGINT"
_FIRST_RECORDS_UPSERT = UpsertSpec(
    f"ride_id BIGINT, fare STRUCT<{_LINEAGE_SCHEMA}, {FARES.schema}>, ride STRUCT<{_LINEAGE_SCHEMA}, {RIDES.schema}>",
    key=["ride_id"],
    combine=["min(fare) AS fare", "min(ride) AS ride"],
)


def publish_leaderboards(
    spark: SparkSession,
    fares: str,
    rides: str,
    run: Run,
    lateness: timedelta = timedelta(0),
    strict: bool = False,
    n: int = TOP_DRIVERS,
    holdout: int | None = HOLDOUT_MODULUS,
    window: Sliding = REVENUE_WINDOW,
) -> DataFrame:
    """Stream raw files into ``leaderboard`` and ``report``, emitting each window once, when it closes.

    Only a ride's first fare and first start are paired, and both full records are stored in ``pairs``.
    After each shipment, a window closes if its end is at least ``lateness`` behind the latest start time
    of any pair. A late pair is written to ``missed`` with each of its windows that has already closed.
    The final run closes all remaining windows and writes ``unpaired_fares`` and ``unpaired_rides``.
    Lines are loaded as in :func:`~eventlens.streaming.files.load_feeds`, and the starts of one in every
    ``holdout`` ride ids are held out.
    """
    loader = FeedLoader(run.output, strict)
    workspace = Workspace(spark, "lines")
    first_records = LayeredTable(
        spark, f"{run.output}/first_records", _FIRST_RECORDS_UPSERT
    )

    def read_pairable_records(
        session: SparkSession, layout: FeedLayout, batch_id: int | None = None
    ) -> DataFrame:
        records_df = FeedStore(session, run.output, layout).records(batch_id)
        if layout is FARES:
            return records_df
        return (
            modulo_holdout(ride_starts(records_df), "ride_id", holdout)
            if holdout
            else ride_starts(records_df)
        )

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        previous_shipment, current_shipment = _load_batch(
            step, batch_df, loader, workspace, run
        )
        fares_df, starts_df = (
            _to_feed_struct(
                read_pairable_records(batch_df.sparkSession, layout, step.number),
                layout,
            )
            for layout in LAYOUTS
        )
        incoming_df = fares_df.unionByName(starts_df, True)
        is_complete = col("shipment") < current_shipment
        step.keep("incomplete", incoming_df.where(~is_complete), under="shipment")
        complete_df = incoming_df.where(is_complete).union(
            step.recall(
                "incomplete", incoming_df.schema, previous_shipment, current_shipment
            )
        )

        pairs_df = step.cache(_find_new_pairs(complete_df, first_records, step.number))
        step.append("pairs", pairs_df)
        totals_df = _update_and_close_windows(
            step,
            pairs_df,
            window,
            lateness,
            has_ended=current_shipment == _MAX_SHIPMENT_SENTINEL,
        )
        ranked_df = leaderboards.expand_leaderboard_by_slide(
            leaderboards.driver_leaderboard(totals_df, n), window
        )
        report_df = step.cache(leaderboards.leaderboard_report(ranked_df))
        step.append("leaderboard", report_df)
        step.report(report_df, ["emitted_at", "window_end"])

    def write_unpaired(layout: FeedLayout) -> None:
        pairs_df = read_table_or_empty(
            spark, f"{run.output}/pairs", _FIRST_RECORDS_UPSERT.schema
        )
        unpaired_df = find_unpaired_records(
            read_pairable_records(spark, layout), pairs_df, layout.feed
        )
        write_table(unpaired_df, run.output, f"unpaired_{layout.feed}s")

    fare_lines_df, ride_lines_df = (
        scan_files(spark, input_dir, True, run.source_options).withColumn(
            "feed", lit(layout.feed)
        )
        for input_dir, layout in zip((fares, rides), LAYOUTS, strict=True)
    )
    with loader:
        run_steps(
            with_end_marker(fare_lines_df.union(ride_lines_df), run), run, process_batch
        )
    if run.final:
        concurrently(spark, write_unpaired, LAYOUTS)
    return read_table_or_empty(spark, f"{run.output}/leaderboard", REPORT)


def _load_batch(
    step: Step, batch_df: DataFrame, loader: FeedLoader, workspace: Workspace, run: Run
) -> tuple[str, str]:
    """Store a micro-batch's lines and return the first incomplete shipment before and after the batch."""
    with workspace:
        lines_df = number_lines(batch_df, workspace)
        concurrently(
            batch_df.sparkSession,
            lambda layout: loader.add(
                lines_df.where(f"feed = '{layout.feed}'"), layout, step.number
            ),
            LAYOUTS,
        )
        latest_exprs = [
            f"max({SHIPMENT_EXPR}) FILTER (WHERE feed = '{layout.feed}')"
            for layout in LAYOUTS
        ]
        earliest, *latest = lines_df.selectExpr(
            f"min({SHIPMENT_EXPR})", *latest_exprs
        ).first()
    if not batch_df.where("feed IS NULL").isEmpty():
        latest = [_MAX_SHIPMENT_SENTINEL] * len(LAYOUTS)
    watermarks = step.notes.get("shipments", [""] * len(LAYOUTS))
    step.notes["shipments"] = advance_clocks(watermarks, latest)
    if earliest is not None and earliest < min(watermarks):
        warn_of_late_rows(run)
    return min(watermarks), min(step.notes["shipments"])


def _to_feed_struct(records_df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Select ``ride_id``, ``shipment`` and the full record as a struct named after its feed."""
    record_struct = struct("file_name", "line_no", *layout.fields).alias(layout.feed)
    return records_df.select(
        "ride_id", expr(f"{SHIPMENT_EXPR} AS shipment"), record_struct
    )


def _find_new_pairs(
    records_df: DataFrame, first_records: LayeredTable, batch_id: int
) -> DataFrame:
    """Upsert records and return new pairs as ``ride_id, fare, ride`` plus the ``shipment`` that completed them."""
    lineage_exprs = (
        f"if({side} IS NULL, NULL, struct({batch_id}L AS step, shipment, {side}.*)) AS {side}"
        for side in ("fare", "ride")
    )
    first_records.merge(records_df.selectExpr("ride_id", *lineage_exprs), batch_id)
    return (
        first_records.look_up(records_df.select("ride_id").distinct())
        .where(
            f"fare IS NOT NULL AND ride IS NOT NULL AND greatest(fare.step, ride.step) = {batch_id}"
        )
        .withColumn("shipment", greatest("fare.shipment", "ride.shipment"))
    )


def _update_and_close_windows(
    step: Step,
    pairs_df: DataFrame,
    window: Sliding,
    lateness: timedelta,
    has_ended: bool,
) -> DataFrame:
    """Aggregate pairs into their open windows and return driver totals for the windows that close."""
    previous_watermark = step.notes.get("closed", MIN_WATERMARK)
    watermark_expr = (
        period_number("max(fare.start_time)", MICROSECOND) - lateness // MICROSECOND
    )
    (current_watermark,) = advance_clocks(
        [previous_watermark],
        [-MIN_WATERMARK] if has_ended else pairs_df.select(watermark_expr).first(),
    )
    step.notes["closed"] = current_watermark

    # A micro-batch may complete several shipments, so each uses the watermark set by the preceding ones.
    preceding_shipments = Window.orderBy("shipment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = (
        pairs_df.groupBy("shipment")
        .agg(watermark_expr.alias("closes"))
        .select(
            "shipment",
            greatest(
                F.max("closes").over(preceding_shipments), lit(previous_watermark)
            ).alias("closed"),
        )
    )
    windowed_df = with_window_end(
        pairs_df.join(broadcast_if_small(watermarks_df), "shipment"),
        "fare.start_time",
        window,
    )
    window_end = period_number("window_end", MICROSECOND)
    step.append("missed", windowed_df.where(window_end <= col("closed")).drop("closed"))

    new_totals_df = leaderboards.sum_driver_totals(
        windowed_df.where(window_end > col("closed")).selectExpr(
            "window_end", "fare.driver_id", "fare.total_fare AS total"
        )
    )
    step.keep(
        "open_totals",
        new_totals_df.where(window_end > current_watermark),
        under="window_end",
    )
    stored_totals_df = step.recall(
        "open_totals",
        new_totals_df.schema,
        previous_watermark + 1,
        current_watermark + 1,
    )
    return leaderboards.sum_driver_totals(
        stored_totals_df.union(new_totals_df.where(window_end <= current_watermark))
    )
