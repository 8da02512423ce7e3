"""Models trained on ride data: pickup zones, fares, durations, demand and driver anomalies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, hypot, lit, sqrt, struct, to_date

from eventlens.folders import Workspace
from eventlens.functions import geo
from eventlens.functions.clock import HOUR, SECOND, elapsed
from eventlens.operators import records
from eventlens.operators.forecast import weekly_forecast
from eventlens.operators.learning import fit_log_linear, k_means, robust_z_scores
from eventlens.operators.records import (
    POSITION_COLUMNS,
    latest_ends,
    latest_fares,
    latest_starts,
)
from eventlens.plans.fleet import overlapping_rides
from eventlens.sources.tables import read_table

# Hold out one in five ride ids from training as the test set.
IS_TEST_RIDE = "ride_id % 5 = 0"

# In seconds. A ride whose duration truncates to 0 still took some time.
MIN_PREDICTED_DURATION = 0.5

# In degrees; about 100 metres.
ZONE_TOLERANCE = 0.001

FORECAST_START_DATE = date(2024, 3, 8)
FORECAST_HOURS = 72

# Daily driver metrics, each mapped to the minimum scale used for its robust z-score.
DAILY_METRICS = {
    "fare_count": 0.25,
    "fare_level": 0.1,
    "tip_share": 0.03,
    "unbacked_fares": 0.05,
    "unpaid_rides": 0.05,
    "overlaps": 0.05,
}
# Added to the denominators of daily error rates so that one bad record does not inflate the score.
SMOOTHING_RECORDS = 3


def pickup_zones(spark: SparkSession, data_dir: str, zones: int = 12) -> DataFrame:
    """Return pickup cluster centroids as candidate sites for taxi stands.

    Zones are k-means clusters of start positions, in unprojected degrees, numbered from west to east.
    """
    starts = records.pickups(read_table(spark, data_dir, "ride_events"))
    clusters = k_means(starts, "start_lon", "start_lat", zones, ZONE_TOLERANCE)
    return clusters.toDF("zone_no", "lon", "lat", "pickups")


def lost_fare_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``missing`` fares, along with the fares of ``test`` rides to measure model error.

    The model is trained on all other rides, using distance, duration and passenger count.
    """
    fares = latest_fares(read_table(spark, data_dir, "taxi_fares"), "total_fare")
    rides = Workspace(spark, "priced_rides").save(
        _build_ride_features(spark, data_dir)
        .join(fares.withColumnRenamed("total_fare", "actual"), "ride_id", "left")
        .selectExpr(
            "*",
            f"CASE WHEN actual IS NULL THEN 'missing' WHEN {IS_TEST_RIDE} THEN 'test' END AS kind",
        )
    )
    features = [
        *_build_hinge_features("log1p(km)", 1, 2, 3),
        *_build_hinge_features("log1p(seconds / 60)", 2, 3, 4),
        "log1p(street_km)",
        "passengers",
    ]
    prediction = fit_log_linear(
        rides.where("kind IS NULL"), "actual", features, default=0
    )
    return rides.where("kind IS NOT NULL").select(
        "ride_id", "kind", "actual", F.round(prediction, 2).alias("estimate")
    )


def ride_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each test ride.

    The model is trained on all other rides, using distance, time of day, a weekend flag and
    passenger count.
    """
    rides = Workspace(spark, "timed_rides").save(_build_ride_features(spark, data_dir))
    # Traffic has a daily seasonality that differs between weekdays and weekends.
    fourier_terms = [
        f"{func}(day_angle * {n})" for n in (1, 2, 3) for func in ("sin", "cos")
    ]
    features = [
        *_build_hinge_features("log1p(km)", 0.5, 1, 2, 3),
        "log1p(street_km)",
        "passengers",
        "weekend",
        *fourier_terms,
        *(f"weekend * {term}" for term in fourier_terms),
    ]
    prediction = fit_log_linear(
        rides.where(f"NOT {IS_TEST_RIDE}"), "seconds", features, default=1
    )
    predicted_seconds = greatest(prediction, lit(MIN_PREDICTED_DURATION))
    return rides.where(IS_TEST_RIDE).select(
        "ride_id",
        expr("seconds AS actual_seconds"),
        F.round(predicted_seconds, 1).alias("predicted_seconds"),
    )


def pickup_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_START_DATE,
    hours: int = FORECAST_HOURS,
) -> DataFrame:
    """Forecast each area's hourly pickups from ``cutoff`` on, using only the pickups before it.

    Every area with earlier pickups gets a row per hour, with the ``actual`` count for comparison.
    """
    starts = records.pickups(read_table(spark, data_dir, "ride_events"), "start_time")
    cutoff_ts = f"TIMESTAMP_NTZ '{cutoff}'"
    area_columns = ["area_x", "area_y"]
    hourly_counts = Workspace(spark, "demand").save(
        records.with_pickup_area(starts)
        .withColumn("hour", elapsed(cutoff_ts, "start_time", HOUR))
        .where(f"hour < {hours}")
        .groupBy(*area_columns, "hour")
        .agg(expr("count(*) AS cnt"))
    )
    return (
        weekly_forecast(hourly_counts.where("hour < 0"), area_columns, hours)
        .join(hourly_counts.where("hour >= 0"), [*area_columns, "hour"], "left")
        .selectExpr(
            *area_columns,
            f"{cutoff_ts} + hour * INTERVAL 1 HOUR AS hour_start",
            "coalesce(cnt, 0) AS actual",
            "round(forecast, 4) AS forecast",
        )
    )


def driver_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per driver and day against the fleet baseline, for auditing.

    Each of :data:`DAILY_METRICS` is converted to a robust z-score using its median and spread over
    all driver days. ``score`` is the root mean square of the z-scores, about 1 or less for a typical
    day, and ``top_reason`` names the metric with the largest absolute z-score.
    """
    driver_days = Workspace(spark, "driver_days").save(
        _aggregate_driver_days(spark, data_dir)
    )
    metrics = driver_days.selectExpr(
        "*",
        "log1p(fares) AS fare_count",
        "asinh(try_divide(DOUBLE(total), fares)) AS fare_level",
        "try_divide(DOUBLE(tips), abs(DOUBLE(total)) + abs(DOUBLE(tips))) AS tip_share",
        f"unmatched_fares / (fares + {SMOOTHING_RECORDS}) AS unbacked_fares",
        f"unmatched_rides / (rides + {SMOOTHING_RECORDS}) AS unpaid_rides",
        f"overlapping_rides / (rides + {SMOOTHING_RECORDS}) AS overlaps",
    )
    z_scores = robust_z_scores(metrics, DAILY_METRICS)
    mean_square = sum(z * z for z in z_scores.values()) / len(z_scores)
    reasons = (
        struct(F.abs(z), lit(name).alias("name")) for name, z in z_scores.items()
    )
    return metrics.select(
        *driver_days.columns,
        F.round(sqrt(mean_square), 3).alias("score"),
        greatest(*reasons)["name"].alias("top_reason"),
    )


def _build_ride_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for completed rides with valid timestamps and coordinates."""
    events = read_table(spark, data_dir, "ride_events")
    dx_km = geo.east_west_km("start_lon", "end_lon", "start_lat")
    dy_km = geo.north_south_km("start_lat", "end_lat")
    return (
        latest_ends(
            events, "start_time", "end_time", *POSITION_COLUMNS, "passenger_cnt"
        )
        .where(records.has_plausible_times() & records.has_valid_route())
        .select(
            "ride_id",
            elapsed("start_time", "end_time", SECOND).alias("seconds"),
            hypot(dx_km, dy_km).alias("km"),
            (dx_km + dy_km).alias("street_km"),
            expr(
                "radians(15 * (hour(start_time) + minute(start_time) / 60)) AS day_angle"
            ),
            expr("INT(weekday(start_time) >= 5) AS weekend"),
            expr("if(passenger_cnt BETWEEN 1 AND 8, passenger_cnt, 1) AS passengers"),
        )
    )


def _build_hinge_features(value: str, *knots: float) -> list[str]:
    """Build features for a piecewise linear fit on ``value``, with a slope change at each knot."""
    return [value, *(f"greatest({value} - {knot}, 0)" for knot in knots)]


def _aggregate_driver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest fares and rides by driver and date, with unmatched and overlap counts."""
    common_columns = ("driver_id", "start_time")
    fares = latest_fares(
        read_table(spark, data_dir, "taxi_fares"), *common_columns, "tip", "total_fare"
    )
    starts = latest_starts(read_table(spark, data_dir, "ride_events"), *common_columns)
    # Unpivot after the join so each fare and ride is counted under its own driver_id and date.
    entries = (
        fares.selectExpr("ride_id", "struct(*) AS fare")
        .join(starts.selectExpr("ride_id", "struct(*) AS ride"), "ride_id", "full")
        .selectExpr(
            "fare IS NULL OR ride IS NULL AS alone",
            "stack(2, 'fare', fare.driver_id, fare.start_time, fare.total_fare, fare.tip,"
            " 'ride', ride.driver_id, ride.start_time, NULL, NULL)"
            " AS (kind, driver_id, start_time, total_fare, tip)",
        )
        .unionByName(
            overlapping_rides(spark, data_dir).selectExpr(
                "'overlap' AS kind", *common_columns
            ),
            allowMissingColumns=True,
        )
    )
    return (
        entries.dropna(subset=list(common_columns))
        .groupBy("driver_id", to_date("start_time").alias("work_date"))
        .agg(
            expr("count_if(kind = 'fare') AS fares"),
            expr("count_if(kind = 'ride') AS rides"),
            expr("coalesce(sum(total_fare), 0) AS total"),
            expr("coalesce(sum(tip), 0) AS tips"),
            expr("count_if(kind = 'fare' AND alone) AS unmatched_fares"),
            expr("count_if(kind = 'ride' AND alone) AS unmatched_rides"),
            expr("count_if(kind = 'overlap') AS overlapping_rides"),
        )
    )
