"""Reconcile the deadline-bound results of streaming jobs once all records have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from eventlens.operators.joins import build_lookup_table
from eventlens.operators.leaderboards import (
    TOP_DRIVERS,
    driver_leaderboard,
    revenue_per_driver,
)
from eventlens.operators.pairing import matched_fares
from eventlens.operators.records import POSITION_COLUMNS, latest_fares, ride_starts
from eventlens.operators.windows import REVENUE_WINDOW, Sliding
from eventlens.sources.tables import write_table
from eventlens.streaming.pairing import pair_feeds, read_pairs
from eventlens.streaming.runner import Run


def pair_and_settle(spark: SparkSession, fares: str, rides: str, run: Run) -> DataFrame:
    """Run the streaming fare-to-ride join, then recover rides whose fare and start were left unmatched."""
    pair_feeds(spark, fares, rides, run)
    return settle_pairs(spark, run.output)


def settle_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Pair the streaming join's unmatched records, using only its ``output``, into ``<output>/recovered``.

    For each ride with no matched pair, the latest unmatched fare and start are paired regardless of the
    gap between their arrival times. The streaming output is not modified. Returns all pairs and remaining
    unmatched records with all their fields.
    """
    live_df = read_pairs(spark, output)
    unmatched_df = live_df.where("outcome IN ('unmatched_fare', 'unmatched_ride')")
    # Matched pairs are only used to exclude their rides, so skip reading their record columns.
    matched_df = live_df.where("outcome = 'matched'").select("ride_id", "outcome")
    rides = build_lookup_table(
        unmatched_df.unionByName(matched_df, allowMissingColumns=True),
        "ride_id",
        expr("bool_or(outcome = 'matched') AS is_paired"),
        *(
            expr(
                f"max_by({side}, ({side}.arrived_at, {side}.{id_col})) FILTER (WHERE {is_unmatched}) AS {side}"
            )
            for side, id_col, is_unmatched in (
                ("fare", "fare_id", "outcome = 'unmatched_fare'"),
                ("ride", "event_id", "outcome = 'unmatched_ride'"),
            )
        ),
    )
    missed_df = rides.where("NOT is_paired AND fare IS NOT NULL AND ride IS NOT NULL")
    recovered_df = write_table(
        missed_df.selectExpr("ride_id", "'recovered' AS outcome", "fare", "ride"),
        output,
        "recovered",
    )

    recovered_ids_df = recovered_df.selectExpr(
        "stack(2, fare.fare_id, NULL, NULL, ride.event_id) AS (used_fare, used_ride)"
    )
    is_recovered = expr("fare.fare_id <=> used_fare AND ride.event_id <=> used_ride")
    # Only unpaired records can have been recovered, so pairs bypass the anti join and its shuffle.
    is_unpaired = expr("fare.fare_id IS NULL OR ride.event_id IS NULL")
    remaining_df = live_df.where(~is_unpaired).union(
        live_df.where(is_unpaired).join(recovered_ids_df, is_recovered, "left_anti")
    )
    shared_cols = ("arrived_at", "taxi_id", "driver_id", "start_time")
    return remaining_df.unionByName(recovered_df).selectExpr(
        "fare.fare_id",
        "ride.event_id",
        "ride_id",
        "outcome",
        *(f"fare.{name} AS fare_{name}" for name in shared_cols),
        *(f"fare.{name}" for name in ("payment_type", "tip", "tolls", "total_fare")),
        *(f"ride.{name} AS ride_{name}" for name in shared_cols),
        *(f"ride.{name}" for name in ("end_time", *POSITION_COLUMNS, "passenger_cnt")),
    )


def audit_leaderboard(
    published_df: DataFrame,
    fares: DataFrame,
    events_df: DataFrame,
    n: int = TOP_DRIVERS,
    window: Sliding = REVENUE_WINDOW,
) -> DataFrame:
    """Compare a published leaderboard with the final one, labeling each rank with a ``verdict``.

    The final leaderboard counts the latest fare of every ride with a start once, however late it arrived.
    """
    matched_df = matched_fares(
        latest_fares(fares, "driver_id", "start_time", "total_fare"),
        ride_starts(events_df),
    )
    live_df, final_df = (
        df.selectExpr(
            "window_end",
            "rnk",
            f"driver_id AS {prefix}_driver_id",
            f"total AS {prefix}_total",
        )
        for prefix, df in (
            ("live", published_df),
            ("final", driver_leaderboard(revenue_per_driver(matched_df, window), n)),
        )
    )
    verdict_expr = """CASE
        WHEN live_total IS NULL THEN 'added'
        WHEN final_total IS NULL THEN 'withdrawn'
        WHEN live_driver_id != final_driver_id THEN 'driver_changed'
        WHEN live_total != final_total THEN 'total_changed'
        ELSE 'confirmed' END"""
    return live_df.join(final_df, ["window_end", "rnk"], "full").withColumn(
        "verdict", expr(verdict_expr)
    )
