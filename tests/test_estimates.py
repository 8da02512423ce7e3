"""Tests that approximate aggregations stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from eventlens.plans import estimates
from eventlens.plans.shared_sql import (
    STARTS,
    HAS_VALID_START_COORDS,
    assign_sliding_hour_windows,
)
from eventlens.plans.words_sql import WORD_COUNTS
from eventlens.streaming import replay
from tests.tables import (
    at,
    fare,
    line,
    collect_sorted_rows,
    run_sql,
    start,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a dataset whose words, drivers and fares per window far exceed sketch capacity."""
    rng = random.Random(0)

    def random_word():
        return (
            f"w{int(rng.paretovariate(0.6))}"
            if rng.random() < 0.5
            else f"r{rng.random():.8f}"
        )

    coords = {"start_lon": -37.3, "start_lat": 36.4}
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        text_lines=[
            line(at(0, 0, n % 12), " ".join(random_word() for _ in range(40)))
            for n in range(1500)
        ],
        taxi_fares=[
            fare(n, n, at(0, n % 50), rng.randrange(-99, 9999)) for n in range(30_000)
        ],
        ride_events=[
            start(n, n, at(48 * (n % 5)), driver_id=rng.randrange(40_000), **coords)
            for n in range(50_000)
        ],
    )


@pytest.fixture(params=["crowded", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def exact_word_counts(data_dir):
    counts_by_window = defaultdict(Counter)
    for _, window_end, word, count in run_sql(data_dir, WORD_COUNTS).fetchall():
        counts_by_window[window_end][word] = count
    return counts_by_window


def test_frequent_words(spark, tables):
    exact = exact_word_counts(tables)
    rows = collect_sorted_rows(estimates.approx_frequent_words(spark, tables))

    for window_end, word, estimate, occurrences in rows:
        assert occurrences == exact[window_end].total()
        assert (
            abs(estimate - exact[window_end][word])
            <= occurrences / 200
            <= exact[window_end][word]
        )
    reported = {row[:2] for row in rows}
    for window_end, counts in exact.items():
        threshold = counts.total() / 100
        assert {
            (window_end, word) for word in counts if counts[word] >= threshold
        } <= reported


def test_distinct_words(spark, tables):
    assert collect_sorted_rows(replay.approx_distinct_words(spark, tables)) == [
        (window_end, counts.total(), pytest.approx(len(counts), rel=0.03))
        for window_end, counts in sorted(exact_word_counts(tables).items())
    ]


def test_fare_quantiles(spark, tables):
    sql = f"""SELECT window_end, list(total_fare ORDER BY total_fare)
              FROM {assign_sliding_hour_windows("taxi_fares")} WHERE total_fare IS NOT NULL GROUP BY ALL"""
    exact = dict(run_sql(tables, sql).fetchall())
    rows = estimates.approx_fare_quantiles(spark, tables).collect()

    assert {row.window_end: row.fares for row in rows} == {
        w: len(v) for w, v in exact.items()
    }
    for row in rows:
        for name, quantile in estimates.FARE_QUANTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(exact[row.window_end], 1)
                if value == row[name]
            ]
            assert (
                min(abs(rank - quantile * row.fares) for rank in ranks)
                <= row.fares / 200 + 1
            )


def test_active_drivers_by_day_week_and_date_range(spark, tables, tmp_path):
    sql = f"""SELECT floor(start_lon * 32), floor(start_lat * 32), start_time::DATE, list(driver_id)
              FROM {STARTS} WHERE driver_id IS NOT NULL AND start_time IS NOT NULL AND {HAS_VALID_START_COORDS}
              GROUP BY ALL ORDER BY ALL"""
    daily_rows = run_sql(tables, sql).fetchall()

    def expected_count(x, y, start_date, end_date):
        driver_lists = [
            row[3]
            for row in daily_rows
            if row[:2] == (x, y) and start_date <= row[2] <= end_date
        ]
        return pytest.approx(len(set().union(*driver_lists)), rel=0.03)

    assert collect_sorted_rows(
        estimates.approx_active_drivers(spark, tables, str(tmp_path))
    ) == [
        (
            x,
            y,
            day,
            expected_count(x, y, day, day),
            expected_count(x, y, day - timedelta(days=6), day),
        )
        for x, y, day, _ in daily_rows
    ]
    date_range = date(2024, 3, 10), date(2024, 3, 12)
    areas = sorted(
        {row[:2] for row in daily_rows if date_range[0] <= row[2] <= date_range[1]}
    )
    range_df = estimates.estimate_active_drivers_between(
        spark, str(tmp_path), *date_range
    )
    assert collect_sorted_rows(range_df) == [
        (x, y, expected_count(x, y, *date_range)) for x, y in areas
    ]
