"""Forecast hourly counts from daily and weekly seasonality."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

HOURS_PER_WEEK = 168
# Smoothing prior: above this count for an hour of day, a key's own seasonality outweighs the global one.
KEY_SEASONALITY_PRIOR_COUNT = 40
# Smoothing prior that shrinks each hour of the week toward the same hour averaged over all days.
WEEKDAY_PRIOR_COUNT = 10


def weekly_forecast(
    history: DataFrame, keys: Sequence[str], horizon_hours: int
) -> DataFrame:
    """Return a ``forecast`` for each key in ``history`` and each ``hour`` in ``[0, horizon_hours)``.

    ``history`` holds a ``cnt`` per key and negative ``hour``. A global rate for each hour of the week
    is estimated across all keys, then scaled by each key's share. That share is specific to the hour
    of day when the key has enough data, and shrinks toward the key's overall share otherwise.
    """
    totals, effective_days = _sum_by_weekday_and_hour(history)
    hourly_totals = totals.sum(axis=0)

    shares = history.groupBy(*keys).agg(
        expr(f"sum(cnt) / {max(totals.sum(), 1)}D AS share"),
        array(
            *(expr(f"sum(if(pmod(hour, 24) = {h}, cnt, 0))") for h in range(24))
        ).alias("seen"),
    )
    rates = _array_sql(_weekly_rates(totals, effective_days))
    expected = f"share * {_array_sql(hourly_totals)}[hour % 24]"
    seasonality = f"(seen[hour % 24] + {KEY_SEASONALITY_PRIOR_COUNT}) / ({expected} + {KEY_SEASONALITY_PRIOR_COUNT})"
    return shares.selectExpr(
        "*", f"explode(sequence(0, {horizon_hours - 1})) AS hour"
    ).selectExpr(
        *keys,
        "hour",
        f"{rates}[hour % {HOURS_PER_WEEK}] * share * {seasonality} AS forecast",
    )


def _sum_by_weekday_and_hour(history: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return total counts by weekday and hour of day, and the effective number of days per weekday.

    Days are weighted by volume, so a few records with bad timestamps do not count as a low-traffic day.
    """
    hourly_sums = [
        f"sum(if(pmod(hour, 24) = {h}, cnt, 0)) AS at_{h}" for h in range(24)
    ]
    daily_totals = history.groupBy(expr("floor(hour / 24) AS day")).agg(
        expr("double(sum(cnt)) AS cnt"), *map(expr, hourly_sums)
    )
    weekday_totals = daily_totals.groupBy(expr("pmod(day, 7)")).agg(
        expr("sum(cnt) * sum(cnt) / sum(cnt * cnt)"),
        *(F.sum(f"at_{h}") for h in range(24)),
    )
    totals = np.zeros((7, 24))
    effective_days = np.zeros((7, 1))
    for weekday, day_count, *counts in weekday_totals.collect():
        totals[weekday], effective_days[weekday] = counts, day_count
    return totals, effective_days


def _weekly_rates(totals: np.ndarray, effective_days: np.ndarray) -> np.ndarray:
    """Return the expected count per hour of the week. Weekdays without data use the average day."""
    baseline = totals.sum(axis=0) / max(effective_days.sum(), 1)
    return (
        baseline
        * (totals + WEEKDAY_PRIOR_COUNT)
        / (baseline * effective_days + WEEKDAY_PRIOR_COUNT)
    ).ravel()


def _array_sql(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value}D' for value in values.tolist())})"
