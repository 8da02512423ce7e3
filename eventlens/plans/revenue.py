"""Driver revenue, leaderboards and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag, lit, to_date, when

from eventlens.functions.clock import HOUR
from eventlens.operators import leaderboards, records
from eventlens.operators.intervals import group_consecutive_periods, trailing_sum
from eventlens.operators.leaderboards import (
    TOP_DRIVERS,
    driver_leaderboard,
    revenue_per_driver,
)
from eventlens.operators.pairing import pair_once
from eventlens.operators.ranking import (
    dense_rank_by_score,
    top_n_distinct_scores,
    top_n_per_window,
)
from eventlens.operators.records import (
    HOLDOUT_MODULUS,
    TOTAL_TYPE,
    filter_complete_fares,
    latest_fares,
    ride_starts,
)
from eventlens.operators.windows import (
    REVENUE_WINDOW,
    Sliding,
    sliding_sum,
    running_total,
    tumbling,
)
from eventlens.session import new_scratch_path
from eventlens.sources.tables import read_table, write_report, write_table

_REVENUE_COLUMNS = ("driver_id", "start_time", "total_fare")


def driver_revenue(
    spark: SparkSession, data_dir: str, window: Sliding = REVENUE_WINDOW
) -> DataFrame:
    """Aggregate all received fares by driver and sliding window.

    Fares are neither deduplicated nor matched to rides, so this is the gross baseline for comparison
    with the leaderboards.
    """
    return revenue_per_driver(read_table(spark, data_dir, "taxi_fares"), window)


def top_drivers(
    spark: SparkSession,
    data_dir: str,
    n: int = TOP_DRIVERS,
    holdout: int | None = HOLDOUT_MODULUS,
    window: Sliding = REVENUE_WINDOW,
) -> DataFrame:
    """Return the top drivers by revenue per sliding window, using only fares matched to a ride start.

    Rides whose id is a multiple of ``holdout`` are held out, so their fares add no revenue.
    """
    fares = read_table(spark, data_dir, "taxi_fares").where("ride_id IS NOT NULL")
    starts = ride_starts(read_table(spark, data_dir, "ride_events")).where(
        "ride_id IS NOT NULL"
    )
    if holdout:
        fares, starts = (
            records.modulo_holdout(df, "ride_id", holdout) for df in (fares, starts)
        )
    pairs = pair_once(
        fares.select("ride_id", "arrived_at", "fare_id", *_REVENUE_COLUMNS),
        starts.select("ride_id", "arrived_at", "event_id"),
    )
    matched_fares = pairs.where("outcome = 'matched'").select("fare.*")
    return driver_leaderboard(revenue_per_driver(matched_fares, window), n)


def top_drivers_rewindowed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the leaderboard report in batch, emitting each window at its end and again one slide later.

    Writes the table ``<output>/leaderboard`` and the text files ``<output>/report``.
    """
    output = output or new_scratch_path(spark, "leaderboard")
    expanded_leaderboard = leaderboards.expand_leaderboard_by_slide(
        top_drivers(spark, data_dir)
    )
    report = write_table(
        leaderboards.leaderboard_report(expanded_leaderboard), output, "leaderboard"
    )
    write_report(report, output, ["emitted_at", "window_end"])
    return report


def hourly_top_tips(
    spark: SparkSession, data_dir: str, n: int = TOP_DRIVERS
) -> DataFrame:
    """Return the top drivers by total tips per hourly tumbling window, using each ride's latest fare.

    Ties get separate ranks, ordered by ascending ``driver_id``.
    """
    fares = read_table(spark, data_dir, "taxi_fares")
    latest_tips = latest_fares(fares, "driver_id", "start_time", "tip").dropna()
    hourly_totals = sliding_sum(
        latest_tips, ["driver_id"], "tip", "start_time", tumbling(HOUR)
    )
    tips = hourly_totals.selectExpr("window_end", "driver_id", "total AS tips")
    return top_n_per_window(tips, "tips", n, ["driver_id"])


def driver_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver's trailing one-hour revenue as of each ride's latest fare.

    The window includes the current fare and any others with the same start time.
    """
    fares = read_table(spark, data_dir, "taxi_fares")
    deduplicated_fares = filter_complete_fares(latest_fares(fares, *_REVENUE_COLUMNS))
    trailing_revenue = trailing_sum(
        deduplicated_fares,
        "driver_id",
        "ride_id",
        "start_time",
        "total_fare",
        HOUR,
        like=filter_complete_fares(fares),
    )
    return trailing_revenue.withColumnRenamed("cnt", "fares")


def driver_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's rank per sliding window, rank one slide earlier, and gap to the top total.

    Uses each ride's latest fare. Equal totals share a rank, and ``prev_rnk`` is null if the driver
    had no fares in the previous window.
    """
    revenue = _compute_corrected_revenue(spark, data_dir).select(
        "window_end", "driver_id", "total"
    )
    # Each driver's partition has one row per window, regardless of fare count.
    driver_window = Window.partitionBy("driver_id").orderBy("window_end")
    has_prev_rank = lag("window_end").over(driver_window) + REVENUE_WINDOW.slide == col(
        "window_end"
    )
    return dense_rank_by_score(revenue, "total", "driver_id", ["window_end"]).select(
        *revenue.columns,
        "rnk",
        when(has_prev_rank, lag("rnk").over(driver_window)).alias("prev_rnk"),
        expr(f"CAST(top_score - total AS {TOTAL_TYPE}) AS behind"),
    )


def leaderboard_streaks(
    spark: SparkSession, data_dir: str, n: int = TOP_DRIVERS
) -> DataFrame:
    """Find streaks of consecutive windows in which a driver stayed on the leaderboard.

    Rankings use each ride's latest fare, with or without a matching ride start.
    """
    leaderboard = driver_leaderboard(_compute_corrected_revenue(spark, data_dir), n)
    streaks = group_consecutive_periods(
        leaderboard, "driver_id", "window_end", REVENUE_WINDOW.slide
    ).agg(
        expr("min(window_end) AS first_end"),
        expr("max(window_end) AS last_end"),
        expr("count(*) AS n_windows"),
        expr("min(rnk) AS best_rnk"),
    )
    return streaks.drop("run")


def top_drivers_per_area(
    spark: SparkSession, data_dir: str, n: int = TOP_DRIVERS
) -> DataFrame:
    """Return the top drivers by revenue per day and pickup area.

    The date, driver and amount come from the ride's latest fare, and the area from its latest start event.
    """
    fares = filter_complete_fares(
        latest_fares(read_table(spark, data_dir, "taxi_fares"), *_REVENUE_COLUMNS)
    )
    areas = records.with_pickup_area(
        records.pickups(read_table(spark, data_dir, "ride_events"))
    )
    group_cols = ["ride_date", "area_x", "area_y"]
    totals = (
        fares.join(areas, "ride_id")
        .withColumn("ride_date", to_date("start_time"))
        .groupBy(*group_cols, "driver_id")
        .agg(expr("sum(total_fare) AS total"))
    )
    return top_n_distinct_scores(totals, "total", n, "driver_id", group_cols)


def driver_daily_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each driver's daily earnings and running balance to ``<output>/statements``.

    Fares without a matching ride start count toward ``held`` instead of ``earned``.
    """
    fares = latest_fares(
        read_table(spark, data_dir, "taxi_fares"), *_REVENUE_COLUMNS, "tip", "tolls"
    )
    started_ride_ids = (
        ride_starts(read_table(spark, data_dir, "ride_events"))
        .select("ride_id")
        .distinct()
    )
    statements = (
        fares.where("driver_id IS NOT NULL AND start_time IS NOT NULL")
        .join(started_ride_ids.withColumn("backed", lit(True)), "ride_id", "left")
        .groupBy("driver_id", to_date("start_time").alias("ride_date"))
        .agg(
            expr("count(backed) AS rides"),
            expr("coalesce(sum(total_fare) FILTER (WHERE backed), 0) AS earned"),
            expr("coalesce(sum(tip) FILTER (WHERE backed), 0) AS tips"),
            expr("coalesce(sum(tolls) FILTER (WHERE backed), 0) AS tolls"),
            expr("coalesce(sum(total_fare) FILTER (WHERE backed IS NULL), 0) AS held"),
        )
        .withColumn(
            "balance",
            running_total("earned", "ride_date", ["driver_id"]).cast(TOTAL_TYPE),
        )
    )
    return write_table(statements, output, "statements")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, drivers, revenue and tips by day and payment type, with subtotals and a grand total.

    Uses each ride's latest fare. Payment types are not normalized, and ``grain`` distinguishes
    subtotal rows from rows with a null payment type.
    """
    fares = read_table(spark, data_dir, "taxi_fares")
    # Pre-aggregate by driver so the cube does not replicate every fare for each grouping set.
    driver_totals = (
        latest_fares(fares, *_REVENUE_COLUMNS, "payment_type", "tip")
        .where("start_time IS NOT NULL")
        .groupBy(to_date("start_time").alias("ride_date"), "payment_type", "driver_id")
        .agg(
            expr("count(*) AS rides"),
            expr("sum(total_fare) AS total"),
            expr("sum(tip) AS tips"),
        )
    )
    cube = driver_totals.cube("ride_date", "payment_type").agg(
        expr(
            "elt(INT(grouping_id()) + 1, 'date_payment', 'date', 'payment', 'all') AS grain"
        ),
        expr("sum(rides) AS rides"),
        expr("count(DISTINCT driver_id) AS drivers"),
        expr(f"CAST(coalesce(sum(total), 0) AS {TOTAL_TYPE}) AS total"),
        expr(f"CAST(coalesce(sum(tips), 0) AS {TOTAL_TYPE}) AS tips"),
    )
    return cube.select(
        "grain", "ride_date", "payment_type", "rides", "drivers", "total", "tips"
    )


def _compute_corrected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_per_driver(
        latest_fares(read_table(spark, data_dir, "taxi_fares"), *_REVENUE_COLUMNS)
    )
