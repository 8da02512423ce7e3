"""Reconciliation of the fare feed against the ride feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from eventlens.folders import Workspace
from eventlens.functions.clock import MINUTE, SECOND, elapsed
from eventlens.operators import pairing
from eventlens.operators.joins import build_lookup_table, join_nearest_in_time
from eventlens.operators.records import (
    FARE_FIELDS,
    latest_fares,
    latest_starts,
    modulo_holdout,
    ride_starts,
)
from eventlens.session import concurrently
from eventlens.sources.tables import read_table, write_table

RECOVERY_TOLERANCE = 5 * MINUTE

# Ride attributes present in both fares and ride events.
_SHARED_COLUMNS = ("taxi_id", "driver_id", "start_time")


def ride_start_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride starts that remain after holding out one in 1,000 ride ids."""
    filtered_starts = modulo_holdout(_read_ride_starts(spark, data_dir), "ride_id")
    return filtered_starts.select(
        "event_id", "ride_id", "start_time", "taxi_id", "driver_id"
    )


def ride_fare_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fares to ride starts on ``ride_id``, regardless of arrival order.

    Duplicate join keys fan out, so the result shows every version of a ride but must not be summed.
    Use :func:`pair_once` for totals.
    """
    joined = pairing.join_rides_fares(
        _read_fares(spark, data_dir), _read_ride_starts(spark, data_dir)
    )
    return joined.selectExpr(
        "fare.fare_id",
        "ride.event_id",
        "ride_id",
        "fare.driver_id",
        "fare.start_time",
        "fare.payment_type",
        "fare.total_fare",
        "ride.driver_id AS ride_driver_id",
        "ride.start_lon",
        "ride.start_lat",
        "ride.passenger_cnt",
    )


def matched_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fares that have a matching ride start and can therefore count as revenue."""
    matched = pairing.matched_fares(
        _read_fares(spark, data_dir), _read_ride_starts(spark, data_dir)
    )
    return matched.select("fare_id", "ride_id", *FARE_FIELDS)


def unmatched_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fares with no matching ride start. ``has_end`` flags those with an end event."""
    events = read_table(spark, data_dir, "ride_events")
    rides = build_lookup_table(events, "ride_id", expr("max(is_start) AS has_start"))
    return (
        _read_fares(spark, data_dir)
        .join(rides, "ride_id", "left")
        .where("has_start IS NOT TRUE")
        .selectExpr(
            "fare_id",
            "ride_id",
            *_SHARED_COLUMNS,
            "total_fare",
            "has_start IS NOT NULL AS has_end",
        )
    )


def unmatched_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride starts with no matching fare."""
    unmatched = pairing.unmatched_rides(
        _read_fares(spark, data_dir), _read_ride_starts(spark, data_dir)
    )
    return unmatched.select("event_id", "ride_id", *_SHARED_COLUMNS, "passenger_cnt")


def pair_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair fares and starts one-to-one in arrival order, so duplicate ride ids do not fan out.

    Every record appears once, as ``matched``, ``overwritten`` (superseded by a duplicate before it
    was matched), ``unmatched_fare`` or ``unmatched_ride``.
    """
    pairs = pairing.pair_once(
        _read_fares(spark, data_dir).select(
            "ride_id", "arrived_at", "fare_id", "total_fare"
        ),
        _read_ride_starts(spark, data_dir).select("ride_id", "arrived_at", "event_id"),
    )
    return pairs.select(
        "fare.fare_id", "ride.event_id", "ride_id", "outcome", "fare.total_fare"
    )


def route_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pairing results with full records to ``<output>/outcomes``, partitioned by outcome.

    Returns daily counts and totals of the written rows, for reconciliation against the feeds.
    """
    outcomes = pairing.to_record_structs(
        pairing.pair_once(
            _read_fares(spark, data_dir), _read_ride_starts(spark, data_dir)
        )
    )
    arrival_date = expr(
        "to_date(greatest(fare.arrived_at, ride.arrived_at)) AS arrival_date"
    )
    return (
        write_table(outcomes, output, "outcomes", ["outcome"])
        .groupBy(arrival_date, "outcome")
        .agg(
            expr("count(fare.arrived_at) AS fares"),
            expr("count(ride.arrived_at) AS starts"),
            expr("coalesce(sum(fare.total_fare), 0) AS total"),
        )
    )


def pair_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides whose latest fare and start disagree, which can misattribute revenue."""
    fares = latest_fares(_read_fares(spark, data_dir), *_SHARED_COLUMNS, "total_fare")
    starts = latest_starts(read_table(spark, data_dir, "ride_events"), *_SHARED_COLUMNS)
    return (
        pairing.join_rides_fares(fares, starts, repeats=False)
        .selectExpr(
            "ride_id",
            "fare.driver_id AS fare_driver_id",
            "ride.driver_id AS ride_driver_id",
            "fare.driver_id IS DISTINCT FROM ride.driver_id AS driver_differs",
            "fare.taxi_id IS DISTINCT FROM ride.taxi_id AS taxi_differs",
            "fare.start_time IS DISTINCT FROM ride.start_time AS time_differs",
            "fare.total_fare",
        )
        .where("driver_differs OR taxi_differs OR time_differs")
    )


def orphan_fare_recovery(
    spark: SparkSession, data_dir: str, within: timedelta = RECOVERY_TOLERANCE
) -> DataFrame:
    """Suggest a ride for each unmatched fare: the same taxi's unmatched start nearest in time.

    Offline terminals generate their own ride ids, leaving both the fare and the start unmatched. A
    fare with no start inside the ``within`` tolerance gets nulls, and one start may be suggested for
    several fares.
    """
    fares = _read_fares(spark, data_dir).select(
        "fare_id", "ride_id", "taxi_id", "start_time"
    )
    starts = _read_ride_starts(spark, data_dir).select(
        "event_id", "ride_id", "taxi_id", "start_time"
    )
    # Materialize the orphans: they are read several times, and their skew can't be inferred from the feeds.
    orphans = concurrently(
        spark,
        lambda df: Workspace(spark, "orphans").save(df),
        [
            pairing.unmatched_fares(fares, starts),
            pairing.unmatched_rides(fares, starts),
        ],
    )
    matches = join_nearest_in_time(
        *orphans, ["taxi_id"], "start_time", ("fare_id", "event_id"), within
    )
    gap = elapsed("start_time", "nearest.start_time", SECOND)
    return matches.select(
        "fare_id", "nearest.event_id", "nearest.ride_id", gap.alias("gap_seconds")
    )


def trip_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per ride to ``<output>/trips``, combining its latest start, end and fare.

    On conflict, the order of precedence is start, end, then fare. ``has_start``, ``has_end`` and
    ``has_fare`` indicate which records exist.
    """
    events = read_table(spark, data_dir, "ride_events")
    pickup_columns = ("start_lon", "start_lat", "passenger_cnt")
    payment_columns = ("payment_type", "tip", "total_fare")
    event_fields = ", ".join(
        ["arrived_at", "event_id", *_SHARED_COLUMNS, *pickup_columns]
    )
    # Aggregating the union of both feeds takes one shuffle; two full outer joins would take four.
    rides = (
        events.selectExpr(
            "ride_id",
            f"if(is_start, struct({event_fields}), NULL) AS s",
            f"if(is_start, NULL, struct({event_fields}, end_time, end_lon, end_lat)) AS e",
        )
        .unionByName(
            _read_fares(spark, data_dir).select(
                "ride_id",
                struct(
                    "arrived_at", "fare_id", *_SHARED_COLUMNS, *payment_columns
                ).alias("f"),
            ),
            allowMissingColumns=True,
        )
        .where("ride_id IS NOT NULL")
        .groupBy("ride_id")
        .agg(*(F.max(name).alias(name) for name in "sef"))
    )
    pickup_exprs = {
        name: f"if(s IS NULL, e.{name}, s.{name}) AS {name}" for name in pickup_columns
    }
    trips = rides.selectExpr(
        "ride_id",
        *(
            f"coalesce(s.{name}, e.{name}, f.{name}) AS {name}"
            for name in _SHARED_COLUMNS
        ),
        "e.end_time",
        pickup_exprs["start_lon"],
        pickup_exprs["start_lat"],
        "e.end_lon",
        "e.end_lat",
        pickup_exprs["passenger_cnt"],
        *(f"f.{name}" for name in payment_columns),
        "s IS NOT NULL AS has_start",
        "e IS NOT NULL AS has_end",
        "f IS NOT NULL AS has_fare",
    )
    return write_table(trips, output, "trips")


def _read_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_fares")


def _read_ride_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_starts(read_table(spark, data_dir, "ride_events"))
