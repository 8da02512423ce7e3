"""Fleet activity by location and time, and ride anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from eventlens.folders import Workspace
from eventlens.functions import geo
from eventlens.functions.clock import DAY, HOUR
from eventlens.operators import intervals, records
from eventlens.operators.joins import broadcast_if_small
from eventlens.operators.quantiles import exact_percentiles
from eventlens.operators.ranking import top_n_per_window
from eventlens.operators.records import (
    POSITION_COLUMNS,
    ROUTE_COLUMNS,
    latest_ends,
    latest_fares,
    with_route,
)
from eventlens.operators.windows import REVENUE_WINDOW, with_window_end
from eventlens.sources.tables import read_table

# A fare is an outlier if it differs from its distance's median by more than this factor, given enough rides.
OUTLIER_FACTOR = 3
OUTLIER_MIN_RIDES = 20
# Width of the histogram buckets used to locate the median fare before sorting.
FARE_BUCKET_WIDTH = 100


def busiest_pickup_cells(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` grid cells by pickup count in each one-hour sliding window.

    Each ride is counted once, using its latest start event, which must have a start time and valid
    coordinates. Ties are broken by the westernmost cell, then the southernmost.
    """
    starts = records.pickups(
        _read_ride_events(spark, data_dir), "start_time", "passenger_cnt"
    )
    counts = (
        with_window_end(starts, "start_time", REVENUE_WINDOW)
        .groupBy(
            "window_end",
            geo.cell_index("start_lon").alias("x"),
            geo.cell_index("start_lat").alias("y"),
        )
        .agg(
            expr("count(*) AS pickups"),
            expr("coalesce(sum(passenger_cnt), 0) AS passengers"),
        )
    )
    return top_n_per_window(counts, "pickups", n, ["x", "y"])


def top_routes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` routes between grid cells by revenue.

    The route and date come from a ride's latest end event, and the revenue from its latest fare.
    """
    totals = (
        _read_routes_with_fares(spark, data_dir, from_end=["start_time"], from_fare=[])
        .groupBy(to_date("start_time").alias("ride_date"), *ROUTE_COLUMNS)
        .agg(expr("count(*) AS rides"), expr("sum(total_fare) AS total"))
    )
    return top_n_per_window(totals, "total", n, ROUTE_COLUMNS, ["ride_date"])


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fares far above or below the median for rides of the same distance.

    ``distance`` is the Manhattan distance in grid cells. Distances with too few rides for a
    reliable median are skipped.
    """
    rides = Workspace(spark, "priced_rides").save(
        _read_routes_with_fares(
            spark, data_dir, from_end=[], from_fare=["driver_id"]
        ).selectExpr(
            "ride_id",
            "driver_id",
            "abs(to_x - from_x) + abs(to_y - from_y) AS distance",
            "total_fare",
        )
    )
    medians = (
        exact_percentiles(
            rides, ["distance"], "total_fare", {"median_fare": 50}, FARE_BUCKET_WIDTH
        )
        .where(f"n >= {OUTLIER_MIN_RIDES}")
        .select("distance", "median_fare")
    )
    too_high = f"total_fare > median_fare * {OUTLIER_FACTOR}"
    too_low = f"total_fare * {OUTLIER_FACTOR} < median_fare"
    return (
        rides.join(broadcast_if_small(medians), "distance")
        .where(f"{too_high} OR {too_low}")
        .select(*rides.columns, "median_fare")
    )


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active rides and the peak concurrency for each clock hour.

    Useful for sizing the fleet for peak demand. Times come from each ride's latest end event; rides
    with a non-positive duration or lasting over a day are excluded as clock errors.
    """
    rides, raw_ends = _read_rides_with_valid_times(spark, data_dir)
    hourly_peaks = intervals.peak_concurrency(rides, HOUR, like=raw_ends)
    return hourly_peaks.withColumnsRenamed(
        {"period_start": "hour_start", "intervals": "rides"}
    )


def taxi_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busy time and the longest idle gap between rides for each taxi and day.

    Overlapping or adjacent rides are merged into one interval to avoid double counting, and
    intervals that cross midnight are split at the day boundary.
    """
    rides, raw_ends = _read_rides_with_valid_times(spark, data_dir, "taxi_id")
    return intervals.merge_intervals(
        rides, "taxi_id", "ride_id", DAY, like=raw_ends
    ).selectExpr(
        "taxi_id",
        "to_date(period_start) AS work_date",
        "stretches",
        "busy div INTERVAL 1 SECOND AS busy_seconds",
        "longest_idle div INTERVAL 1 SECOND AS longest_idle_seconds",
    )


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides that overlap another ride by the same driver, a sign of a shared account.

    ``n_overlaps`` counts those other rides, in any taxi. Rides that only share an endpoint do not overlap.
    """
    rides, raw_ends = _read_rides_with_valid_times(spark, data_dir, "driver_id")
    overlap_counts = intervals.count_overlaps(
        rides, "driver_id", "ride_id", like=raw_ends
    )
    return overlap_counts.where("n_overlaps > 0")


def _read_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events")


def _read_rides_with_valid_times(
    spark: SparkSession, data_dir: str, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return rides with valid times and non-null ``keys``, and the raw end events as a proxy for their distribution."""
    events = _read_ride_events(spark, data_dir)
    rides = latest_ends(events, *keys, "start_time", "end_time").where(
        records.has_plausible_times()
    )
    required_cols = ["ride_id", *keys]
    return rides.dropna(subset=required_cols), records.ride_ends(events).dropna(
        subset=required_cols
    )


def _read_routes_with_fares(
    spark: SparkSession, data_dir: str, from_end: list[str], from_fare: list[str]
) -> DataFrame:
    """Return rides with a valid route and a non-null ``total_fare``, plus the requested end event and fare columns."""
    routes = with_route(
        latest_ends(_read_ride_events(spark, data_dir), *POSITION_COLUMNS, *from_end)
    )
    fares = latest_fares(
        read_table(spark, data_dir, "taxi_fares"), "total_fare", *from_fare
    )
    return routes.dropna().join(fares.where("total_fare IS NOT NULL"), "ride_id")
