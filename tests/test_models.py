"""Tests that models beat simple baselines on held-out rides, avoid target leakage and handle edge cases."""

import math
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import fmean, median

import numpy as np
import pytest

from eventlens.plans import models
from eventlens.plans.shared_sql import (
    LATEST_FARES,
    LATEST_STARTS,
    HAS_VALID_TIMES,
    ROUTES,
    HAS_VALID_START_COORDS,
)
from tests.tables import (
    at,
    end,
    fare,
    read_rows,
    collect_sorted_rows,
    run_sql,
    start,
    write_tables,
)

CUTOFF = datetime(2024, 3, 8)


def read_ride_durations_and_fares(data_dir):
    """Return each ride's duration in seconds and total fare, keyed by ride ID."""
    sql = f"""SELECT ride_id, epoch_us(end_time - r.start_time) // 1000000, total_fare
              FROM (FROM {ROUTES} WHERE {HAS_VALID_TIMES}) r LEFT JOIN {LATEST_FARES} USING (ride_id)"""
    return {ride_id: labels for ride_id, *labels in run_sql(data_dir, sql).fetchall()}


def read_pickups(data_dir):
    sql = f"SELECT start_lon, start_lat, start_time FROM {LATEST_STARTS} WHERE {HAS_VALID_START_COORDS}"
    return run_sql(data_dir, sql).fetchall()


def squared_distances(points, centroids):
    return ((points[:, None, :] - np.array(centroids)[None, :, :]) ** 2).sum(axis=2)


def get_validated_zones(spark, data_dir):
    """Assert that the pickup zones are consistent, then return the pickup points and zone centroids."""
    points = np.array([pickup[:2] for pickup in read_pickups(data_dir)])
    zones = collect_sorted_rows(models.pickup_zones(spark, data_dir))
    centroids = [zone[1:3] for zone in zones]
    assignments = squared_distances(points, centroids).argmin(axis=1)

    assert centroids == sorted(centroids)
    assert len(zones) == min(12, len(np.unique(points, axis=0)))
    for index, (zone_no, lon, lat, pickup_count) in enumerate(zones):
        assert (zone_no, pickup_count) == (index + 1, np.sum(assignments == index))
        assert math.dist((lon, lat), points[assignments == index].mean(axis=0)) <= 0.002
    return points, centroids


@pytest.mark.parametrize("tables", ["recorded", "recorded_medium", "awkward"])
def test_zones_beat_busiest_cells_baseline(spark, request, tables):
    points, centroids = get_validated_zones(spark, request.getfixturevalue(tables))
    cell_counts = Counter(sorted(map(tuple, (np.floor(points * 128) + 0.5) / 128)))
    busiest_cells = [cell for cell, _ in cell_counts.most_common(12)]
    sse, baseline_sse = (
        squared_distances(points, c).min(axis=1).sum()
        for c in (centroids, busiest_cells)
    )
    assert sse <= baseline_sse / 2


@pytest.mark.parametrize("positions", [1, 12, 13])
def test_zones_handle_few_near_duplicate_points(spark, tmp_path, positions):
    longitudes = [10 + 1e-9 * n for n in range(positions)] + [10.0] * 500
    starts = [
        start(n, n, at(), start_lon=lon, start_lat=50.0)
        for n, lon in enumerate(longitudes)
    ]
    get_validated_zones(spark, write_tables(tmp_path, ride_events=starts))


def test_fare_model_beats_median_baseline_without_leakage(
    spark, recorded_medium, tmp_path
):
    rides = read_ride_durations_and_fares(recorded_medium)
    median_fare = median(
        total
        for ride_id, (_, total) in rides.items()
        if ride_id % 5 and total is not None
    )
    estimates_df = models.lost_fare_estimate(spark, recorded_medium)
    test_rows = collect_sorted_rows(
        estimates_df.where("kind = 'test'"), "actual", "estimate"
    )
    mae = fmean(abs(float(actual) - estimate) for actual, estimate in test_rows)
    assert mae <= 0.6 * fmean(abs(actual - median_fare) for actual, _ in test_rows)

    fares = read_rows(recorded_medium, "taxi_fares")
    for row in fares:
        if row["total_fare"] is not None and (row["ride_id"] or 1) % 5 == 0:
            row["total_fare"] += 500
    events = read_rows(recorded_medium, "ride_events")
    rerun_df = models.lost_fare_estimate(
        spark, write_tables(tmp_path, taxi_fares=fares, ride_events=events)
    )
    assert collect_sorted_rows(rerun_df, "ride_id", "estimate") == collect_sorted_rows(
        estimates_df, "ride_id", "estimate"
    )


def test_duration_model_beats_median_baseline_without_leakage(
    spark, recorded_medium, tmp_path
):
    median_seconds = median(
        seconds
        for ride_id, (seconds, _) in read_ride_durations_and_fares(
            recorded_medium
        ).items()
        if ride_id % 5
    )
    test_rows = collect_sorted_rows(models.ride_duration_model(spark, recorded_medium))
    mae = fmean(abs(actual - predicted) for _, actual, predicted in test_rows)
    assert mae <= 0.7 * fmean(
        abs(actual - median_seconds) for _, actual, _ in test_rows
    )

    predictions = {ride_id: predicted for ride_id, _, predicted in test_rows}
    events = read_rows(recorded_medium, "ride_events")
    for row in events:
        if row["ride_id"] in predictions and row["start_time"]:
            row["end_time"] = row["start_time"] + timedelta(hours=9)
    rerun_df = models.ride_duration_model(
        spark, write_tables(tmp_path, ride_events=events)
    )
    assert (
        dict(collect_sorted_rows(rerun_df, "ride_id", "predicted_seconds"))
        == predictions
    )


def test_edge_case_rides_get_finite_predictions(spark, awkward):
    rides = sorted(read_ride_durations_and_fares(awkward).items())
    fare_rows = collect_sorted_rows(models.lost_fare_estimate(spark, awkward))
    assert [row[:3] for row in fare_rows] == [
        (ride_id, "missing" if total is None else "test", total)
        for ride_id, (_, total) in rides
        if total is None or ride_id % 5 == 0
    ]
    duration_rows = collect_sorted_rows(models.ride_duration_model(spark, awkward))
    assert [row[:2] for row in duration_rows] == [
        (ride_id, labels[0]) for ride_id, labels in rides if ride_id % 5 == 0
    ]
    assert all(0 < row[-1] < math.inf for row in fare_rows + duration_rows)


@pytest.mark.parametrize(
    "ride_ids", [[5], [4, 5], [3, 4, 5]], ids=["none", "one", "two"]
)
def test_models_handle_empty_or_tiny_training_sets(spark, tmp_path, ride_ids):
    route = {"start_lon": 1.0, "start_lat": 1.0, "end_lon": 1.0, "end_lat": 1.0}
    data_dir = write_tables(
        tmp_path,
        ride_events=[end(n, n, at(0, n), start_time=at(), **route) for n in ride_ids],
        taxi_fares=[fare(n, n, at(), n) for n in ride_ids],
    )
    assert 0 <= models.lost_fare_estimate(spark, data_dir).first().estimate <= 4
    assert (
        0 < models.ride_duration_model(spark, data_dir).first().predicted_seconds <= 240
    )


def test_forecast_beats_mean_baseline_without_leakage(spark, recorded_medium, tmp_path):
    hourly_counts = Counter(
        (
            math.floor(lon * 32),
            math.floor(lat * 32),
            (start_time - CUTOFF) // timedelta(hours=1),
        )
        for lon, lat, start_time in read_pickups(recorded_medium)
        if start_time
    )
    areas = sorted({(x, y) for x, y, hour in hourly_counts if hour < 0})
    baseline = {
        (x, y): fmean(hourly_counts[x, y, hour] for hour in range(-168, 0))
        for x, y in areas
    }
    forecast_rows = collect_sorted_rows(
        models.pickup_demand_forecast(spark, recorded_medium)
    )

    assert [row[:4] for row in forecast_rows] == [
        (x, y, CUTOFF + timedelta(hours=hour), hourly_counts[x, y, hour])
        for x, y in areas
        for hour in range(72)
    ]
    sse = sum((actual - forecast) ** 2 for *_, actual, forecast in forecast_rows)
    assert sse <= 0.9 * sum(
        (actual - baseline[x, y]) ** 2 for x, y, _, actual, _ in forecast_rows
    )

    events = read_rows(recorded_medium, "ride_events")
    for row in events:
        if row["start_time"] and row["start_time"] >= CUTOFF:
            row["start_time"] = CUTOFF
    rerun_df = models.pickup_demand_forecast(
        spark, write_tables(tmp_path, ride_events=events)
    )
    assert [row[-1] for row in collect_sorted_rows(rerun_df)] == [
        row[-1] for row in forecast_rows
    ]


@pytest.mark.parametrize("weeks_ago", [6, 1200])
def test_forecast_uses_history_of_any_age(spark, tmp_path, weeks_ago):
    timestamps = [
        CUTOFF + timedelta(weeks=-weeks_ago, hours=hour) for hour in range(168)
    ]
    starts = [
        start(n, n, ts, start_lon=1.0, start_lat=1.0) for n, ts in enumerate(timestamps)
    ]
    forecast_df = models.pickup_demand_forecast(
        spark, write_tables(tmp_path, ride_events=starts)
    )
    assert collect_sorted_rows(forecast_df, "actual", "forecast") == [(0, 1.0)] * 72


def test_training_includes_refunds_and_subsecond_rides(spark, tmp_path):
    route = {"start_lon": 1.0, "start_lat": 1.0, "end_lon": 1.0, "end_lat": 1.0}
    data_dir = write_tables(
        tmp_path,
        ride_events=[
            end(n, n, at(microseconds=1), start_time=at(), **route)
            for n in (2, 3, 4, 5)
        ],
        taxi_fares=[
            fare(n, n, at(), total) for n, total in [(2, 10), (3, 0), (4, -10), (5, 1)]
        ],
    )
    assert models.lost_fare_estimate(spark, data_dir).first().estimate == 0
    assert models.ride_duration_model(spark, data_dir).first().predicted_seconds == 0.5


def test_each_anomaly_type_scores_above_normal_days(spark, tmp_path):
    anomaly_by_driver = {
        1: "fare_level",
        2: "tip_share",
        3: "unbacked_fares",
        4: "unpaid_rides",
        5: "overlaps",
    }
    fares, events = [], []
    for ride_id in range(400):
        driver_id, hour = divmod(ride_id, 10)
        anomaly = anomaly_by_driver.get(driver_id) if hour % 2 else None
        shared_fields = {"driver_id": driver_id, "start_time": at(hour)}
        total = 200 if anomaly == "fare_level" else 10 + ride_id % 3
        tip = Decimal(total) / (1 if anomaly == "tip_share" else 10)
        if anomaly != "unpaid_rides":
            fares.append(
                fare(ride_id, ride_id, at(hour), total, tip=tip, **shared_fields)
            )
        if anomaly != "unbacked_fares":
            events.append(start(2 * ride_id, ride_id, at(hour), **shared_fields))
        events.append(
            end(
                2 * ride_id + 1,
                ride_id,
                at(hour, 90 if anomaly == "overlaps" else 9),
                **shared_fields,
            )
        )
    data_dir = write_tables(tmp_path, taxi_fares=fares, ride_events=events)

    driver_days = sorted(
        models.driver_anomaly_scores(spark, data_dir).collect(),
        key=lambda row: -row.score,
    )
    assert {
        row.driver_id: row.top_reason for row in driver_days[:5]
    } == anomaly_by_driver
    assert driver_days[4].score > 2 > 0.5 > driver_days[5].score


def test_anomaly_scores_count_all_fares_with_driver_and_start_time(spark, awkward):
    driver_days = models.driver_anomaly_scores(spark, awkward).collect()
    sql = f"SELECT count(*) FROM {LATEST_FARES} WHERE driver_id IS NOT NULL AND start_time IS NOT NULL"
    assert (sum(row.fares for row in driver_days),) == run_sql(awkward, sql).fetchone()
    assert all(0 <= row.score < math.inf for row in driver_days)


@pytest.mark.parametrize(
    "job",
    [
        models.pickup_zones,
        models.lost_fare_estimate,
        models.ride_duration_model,
        models.pickup_demand_forecast,
        models.driver_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
