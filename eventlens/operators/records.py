"""Filtering, deduplication and validation of fare and ride records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from eventlens.functions import geo
from eventlens.functions.clock import DAY

HOLDOUT_MODULUS = 1000
MAX_RIDE_DURATION = DAY

# SQL type for exact sums of monetary amounts.
TOTAL_TYPE = "DECIMAL(22,2)"

FARE_FIELDS = (
    "taxi_id",
    "driver_id",
    "start_time",
    "payment_type",
    "tip",
    "tolls",
    "total_fare",
)
POSITION_COLUMNS = ("start_lon", "start_lat", "end_lon", "end_lat")
ROUTE_COLUMNS = ("from_x", "from_y", "to_x", "to_y")


def ride_starts(events: DataFrame) -> DataFrame:
    """Return the ride start events."""
    return events.where("is_start")


def ride_ends(events: DataFrame) -> DataFrame:
    """Return the ride end events."""
    return events.where("NOT is_start")


def modulo_holdout(
    df: DataFrame, key: str, modulus: int = HOLDOUT_MODULUS
) -> DataFrame:
    """Sample deterministically by dropping rows whose key is null or a multiple of ``modulus``."""
    return df.where(f"{key} % {modulus} != 0")


def latest_per_key(
    df: DataFrame, key: str, order_cols: tuple[str, ...], *columns: str
) -> DataFrame:
    """Return ``key`` and ``columns`` from the latest row by ``order_cols`` for each non-null key.

    Uses an aggregation, so hot keys are partially aggregated in each task before the shuffle.
    """
    fields = ", ".join(dict.fromkeys([*order_cols, *columns]))
    return (
        df.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(expr(f"max(struct({fields})) AS latest"))
        .selectExpr(key, *(f"latest.{column} AS {column}" for column in columns))
    )


def latest_fares(fares: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate fares, keeping the latest arrival for each ride."""
    return latest_per_key(fares, "ride_id", ("arrived_at", "fare_id"), *columns)


def latest_starts(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate start events, keeping the latest arrival for each ride."""
    return latest_per_key(
        ride_starts(events), "ride_id", ("arrived_at", "event_id"), *columns
    )


def latest_ends(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate end events, keeping the latest arrival for each ride."""
    return latest_per_key(
        ride_ends(events), "ride_id", ("arrived_at", "event_id"), *columns
    )


def filter_complete_fares(fares: DataFrame) -> DataFrame:
    """Keep the fares with non-null ``driver_id``, ``start_time`` and ``total_fare``."""
    return fares.where(
        "driver_id IS NOT NULL AND start_time IS NOT NULL AND total_fare IS NOT NULL"
    )


def pickups(events: DataFrame, *columns: str) -> DataFrame:
    """Return the coordinates and ``columns`` of each ride's latest start, if the coordinates are valid."""
    starts = latest_starts(events, "start_lon", "start_lat", *columns)
    return starts.where(geo.is_valid_position("start_lon", "start_lat"))


def has_plausible_times() -> Column:
    """Check that a ride's duration is positive and at most one day."""
    return expr("end_time > start_time") & (
        expr("end_time - start_time") <= MAX_RIDE_DURATION
    )


def has_valid_route() -> Column:
    """Check that a ride's start and end coordinates are both valid."""
    return geo.is_valid_position("start_lon", "start_lat") & geo.is_valid_position(
        "end_lon", "end_lat"
    )


def with_route(rides: DataFrame) -> DataFrame:
    """Keep the rides with a valid route and add their origin and destination grid cells."""
    cells = {
        name: geo.cell_index(coord_col)
        for name, coord_col in zip(ROUTE_COLUMNS, POSITION_COLUMNS, strict=True)
    }
    return rides.where(has_valid_route()).withColumns(cells)


def with_pickup_area(starts: DataFrame) -> DataFrame:
    """Add ``area_x`` and ``area_y``, derived from the start coordinates."""
    return starts.withColumns(
        {"area_x": geo.area_index("start_lon"), "area_y": geo.area_index("start_lat")}
    )
