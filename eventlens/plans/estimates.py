"""Approximate statistics whose memory usage does not grow with the number of words, drivers or fares."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date

from eventlens.functions import geo
from eventlens.operators import sketches
from eventlens.operators.records import ride_starts, with_pickup_area
from eventlens.operators.text import tokenize
from eventlens.operators.windows import REVENUE_WINDOW, WORD_WINDOW
from eventlens.sources.tables import read_spread, read_table, write_table

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return the words that make up at least ``share`` of a sliding window. May include words just below it."""
    tokens = tokenize(read_spread(spark, data_dir, "text_lines"))
    return sketches.sliding_heavy_hitters(
        tokens, "word", "arrived_at", WORD_WINDOW, share
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 fares in each one-hour sliding window."""
    fares = read_table(spark, data_dir, "taxi_fares")
    quantiles = sketches.sliding_quantiles(
        fares, "total_fare", "start_time", REVENUE_WINDOW, FARE_QUANTILES
    )
    return quantiles.withColumnRenamed("cnt", "fares")


def approx_active_drivers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct drivers per pickup area for each day and its trailing seven-day window.

    Writes one sketch per area and day to ``<output>/driver_summaries``, which
    :func:`estimate_active_drivers_between` can query for any other date range.
    """
    starts = (
        ride_starts(read_table(spark, data_dir, "ride_events"))
        .where("driver_id IS NOT NULL AND start_time IS NOT NULL")
        .where(geo.is_valid_position("start_lon", "start_lat"))
    )
    daily_sketches = (
        with_pickup_area(starts)
        .groupBy("area_x", "area_y", to_date("start_time").alias("ride_date"))
        .agg(sketches.distinct_sketch("driver_id").alias("summary"))
    )
    return (
        write_table(daily_sketches, output, "driver_summaries")
        .selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("area_x", "area_y", expr("date_add(ride_date, age) AS ride_date"))
        .agg(
            sketches.estimate_distinct("if(age = 0, summary, NULL)").alias("est_day"),
            sketches.estimate_distinct("summary").alias("est_week"),
        )
        .where("est_day > 0")
    )


def estimate_active_drivers_between(
    spark: SparkSession, output: str, first: date, last: date
) -> DataFrame:
    """Estimate the distinct ``drivers`` per area over an inclusive date range, using the stored sketches."""
    return (
        spark.read.parquet(f"{output}/driver_summaries")
        .where(col("ride_date").between(first, last))
        .groupBy("area_x", "area_y")
        .agg(sketches.estimate_distinct("summary").alias("drivers"))
    )
