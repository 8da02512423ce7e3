"""Streaming jobs over a single taxi feed.

``fares`` and ``rides`` are landing directories for Parquet files, which must arrive in ``arrived_at``
order unless a job states otherwise. Each job returns the output it has written so far.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, session_window

from eventlens.folders import Workspace
from eventlens.functions.clock import HOUR, format_duration, to_instant
from eventlens.operators.joins import MAX_BROADCAST_ROWS, join_nearest_in_time
from eventlens.operators.records import (
    FARE_FIELDS,
    TOTAL_TYPE,
    filter_complete_fares,
    ride_ends,
    ride_starts,
)
from eventlens.operators.windows import REVENUE_WINDOW, Sliding, with_window_end
from eventlens.sources.layered import (
    LayeredTable,
    UpsertSpec,
    latest_by,
    size_partitions_for,
)
from eventlens.sources.tables import read_table_or_empty
from eventlens.streaming.runner import (
    END_OF_INPUT,
    Run,
    read_feed,
    run_batches,
    run_to_table,
    with_end_marker,
    with_watermark,
)
from eventlens.streaming.steps import Progress, Step, run_in_arrival_order

DEDUP_HORIZON = HOUR
OPEN_RIDE_TIMEOUT = 2 * HOUR
SHIFT_SESSION_GAP = 2 * HOUR
SHIFT_FARE_DELAY = 2 * HOUR

ALERTS_SCHEMA = "event_id BIGINT, ride_id BIGINT, taxi_id BIGINT, driver_id BIGINT, alert_at TIMESTAMP_NTZ"
REVENUE_UPSERT = UpsertSpec(
    f"window_end TIMESTAMP_NTZ, driver_id BIGINT, rides BIGINT, total {TOTAL_TYPE}",
    key=["window_end", "driver_id"],
    combine=["sum(rides) AS rides", "sum(total) AS total"],
    keep="rides != 0 OR total != 0",
)
LATEST_FARES_UPSERT = UpsertSpec(
    """ride_id BIGINT, arrived_at TIMESTAMP_NTZ, fare_id BIGINT,
    driver_id BIGINT, start_time TIMESTAMP_NTZ, total_fare DECIMAL(12,2)""",
    key=["ride_id"],
    combine=latest_by(
        ["arrived_at", "fare_id"], "driver_id", "start_time", "total_fare"
    ),
)
TAXI_STATUS_UPSERT = UpsertSpec(
    """taxi_id BIGINT, as_of TIMESTAMP_NTZ, occupied BOOLEAN, ride_id BIGINT, driver_id BIGINT,
    lon DOUBLE, lat DOUBLE, arrived_at TIMESTAMP_NTZ, event_id BIGINT""",
    key=["taxi_id"],
    combine=latest_by(
        ["as_of", "occupied", "arrived_at", "event_id"],
        "ride_id",
        "driver_id",
        "lon",
        "lat",
    ),
)


def drop_repeated_fares(
    spark: SparkSession, fares: str, run: Run, horizon: timedelta = DEDUP_HORIZON
) -> DataFrame:
    """Deduplicate the fare feed and append the result to the ``fares`` table.

    A fare is dropped if an identical one, even a dropped one, arrived up to ``horizon`` before it.
    Duplicates form a session window, whose first fare is appended once the session closes.
    """
    dedup_columns = ["ride_id", *FARE_FIELDS]
    first_fares = (
        with_watermark(
            with_end_marker(read_feed(spark, fares, "taxi_fares", run), run), run
        )
        .where(col("event_time") < to_instant(END_OF_INPUT))
        .groupBy(*dedup_columns, session_window("event_time", format_duration(horizon)))
        .agg(expr("min(struct(arrived_at, fare_id)) AS first"))
    )
    return run_to_table(
        first_fares.select("first.fare_id", "first.arrived_at", *dedup_columns),
        run,
        "fares",
    )


def alert_on_open_rides(
    spark: SparkSession, rides: str, run: Run, limit: timedelta = OPEN_RIDE_TIMEOUT
) -> DataFrame:
    """Append to ``alerts`` each ride start with no end event arriving within ``limit`` before or after it."""

    def emit_alerts(step: Step, batch: DataFrame, progress: Progress) -> None:
        events = batch.where("ride_id IS NOT NULL")
        starts = ride_starts(events)
        ends = ride_ends(events).select("ride_id", "arrived_at", "event_id")
        # Each start is evaluated once, at its timeout. An end stays in state until all starts it can match time out.
        alert_at = col("arrived_at") + limit
        expired_range = progress.less(limit)
        step.keep("starts", starts.where(alert_at >= progress.now), under="arrived_at")
        step.keep(
            "ends", ends.where(alert_at + limit >= progress.now), under="arrived_at"
        )
        starts_with_nearest_end = join_nearest_in_time(
            step.recall(
                "starts", starts.schema, expired_range.start, expired_range.end
            ).union(starts.where(alert_at < progress.now)),
            step.recall("ends", ends.schema, expired_range.less(limit).start).union(
                ends
            ),
            ["ride_id"],
            "arrived_at",
            ("event_id", "event_id"),
            limit,
        )
        open_rides = starts_with_nearest_end.where("nearest IS NULL").withColumn(
            "alert_at", alert_at
        )
        step.append("alerts", open_rides.drop("nearest", "arrived_at", "is_start"))

    feed = read_feed(spark, rides, "ride_events", run).select(
        "event_id", "ride_id", "taxi_id", "driver_id", "arrived_at", "is_start"
    )
    run_in_arrival_order(with_end_marker(feed, run), run, emit_alerts)
    return read_table_or_empty(spark, f"{run.output}/alerts", ALERTS_SCHEMA)


def group_shifts(
    spark: SparkSession,
    fares: str,
    run: Run,
    longest_break: timedelta = SHIFT_SESSION_GAP,
    longest_delay: timedelta = SHIFT_FARE_DELAY,
) -> DataFrame:
    """Sessionize fares into driver shifts, appending each to ``shifts`` once no late fare can change it.

    A gap of more than ``longest_break`` ends a shift. Fares that arrive before their ``start_time``, or
    more than ``longest_delay`` after it, are excluded.
    """
    valid_fares = (
        read_feed(spark, fares, "taxi_fares", run)
        .where("driver_id IS NOT NULL")
        .where(expr("arrived_at - start_time").between(timedelta(0), longest_delay))
    )
    feed = with_end_marker(valid_fares, run, start_time="arrived_at")
    shifts = (
        with_watermark(feed, run, "start_time", longest_delay)
        .where(col("event_time") < to_instant(END_OF_INPUT))
        .groupBy(
            "driver_id", session_window("event_time", format_duration(longest_break))
        )
        .agg(
            expr("min(start_time) AS first_start"),
            expr("max(start_time) AS last_start"),
            expr("count(*) AS fares"),
            expr("coalesce(sum(total_fare), 0) AS total"),
        )
    )
    return run_to_table(shifts.drop("session_window"), run, "shifts")


def track_revenue(
    spark: SparkSession, fares: str, run: Run, window: Sliding = REVENUE_WINDOW
) -> DataFrame:
    """Upsert totals per window and driver into ``revenue``, using each ride's latest fare.

    Fares may arrive out of order and arbitrarily late. The ``ledger`` table stores each ride's latest
    fare so that its contribution can be retracted when a correction arrives.
    """
    revenue_table = LayeredTable(spark, f"{run.output}/revenue", REVENUE_UPSERT)
    ledger = LayeredTable(spark, f"{run.output}/ledger", LATEST_FARES_UPSERT)

    def compute_deltas(ride_fares: DataFrame, sign: int) -> DataFrame:
        return with_window_end(
            filter_complete_fares(ride_fares), "start_time", window
        ).selectExpr(
            "window_end",
            "driver_id",
            f"{sign}L AS rides",
            f"{sign} * total_fare AS total",
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        row_count = batch.count()
        # Each fare can produce one addition and one retraction for every overlapping window.
        max_rows = max(2 * window.panes * row_count, ledger.stored_rows)
        with size_partitions_for(batch.sparkSession, max_rows), Workspace(
            spark, "revenue"
        ) as workspace:
            # Materialize these to avoid re-sorting them on every use, several times within one task.
            incoming = workspace.save(LATEST_FARES_UPSERT.apply(batch))
            previous = workspace.save(
                ledger.look_up(
                    incoming.hint("merge")
                    if row_count > MAX_BROADCAST_ROWS
                    else incoming
                )
            )
            latest = LATEST_FARES_UPSERT.apply(previous.union(incoming))
            # Merge the ledger last, so a micro-batch retried after a crash still sees its previous state.
            revenue_table.merge(
                compute_deltas(latest, 1).union(compute_deltas(previous, -1)), batch_id
            )
            ledger.merge(incoming, batch_id)

    run_batches(
        read_feed(spark, fares, "taxi_fares", run).where("ride_id IS NOT NULL"),
        run,
        upsert_batch,
    )
    return revenue_table.read()


def track_taxis(spark: SparkSession, rides: str, run: Run) -> DataFrame:
    """Upsert each taxi's latest state and position into ``taxi_status``. Events may arrive in any order."""
    status_table = LayeredTable(spark, f"{run.output}/taxi_status", TAXI_STATUS_UPSERT)
    status_updates = (
        read_feed(spark, rides, "ride_events", run)
        .selectExpr(
            "taxi_id",
            "if(is_start, start_time, end_time) AS as_of",
            "is_start AS occupied",
            "ride_id",
            "driver_id",
            "if(is_start, start_lon, end_lon) AS lon",
            "if(is_start, start_lat, end_lat) AS lat",
            "arrived_at",
            "event_id",
        )
        .where("taxi_id IS NOT NULL AND as_of IS NOT NULL")
    )
    run_batches(status_updates, run, status_table.merge)
    return status_table.read().drop("arrived_at", "event_id")
