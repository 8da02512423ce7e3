"""Feed lateness metrics and the impact of watermark and timeout settings on streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, to_date, when

from eventlens.functions.clock import HOUR, MILLISECOND, MINUTE, elapsed, floor_time
from eventlens.operators.lateness import with_ascending_watermark, drop_late, mark_late
from eventlens.operators.ordered import OrderedGroups, max_before
from eventlens.operators.quantiles import exact_percentiles
from eventlens.operators.records import filter_complete_fares, ride_starts
from eventlens.operators.windows import (
    REVENUE_WINDOW,
    running_total,
    tumbling,
    with_window_end,
)
from eventlens.session import concurrently
from eventlens.sources.tables import read_table, write_table

WATERMARK_DELAYS = (0, 10, 60, 600, 3600, 21600, 86400)
PAIRING_TIMEOUTS = (1, 10, 60, 600, 1800, 3600, 86400)
BACKLOG_PERIOD = 30 * MINUTE
# Bucket width in milliseconds, used to locate each percentile before sorting the lags.
LAG_BUCKET_MS = 60_000

_FARE_ARRIVAL_ORDER = ("arrived_at", "fare_id")
_DELIVERY_KINDS = ("first", "repeat", "correction")


def fare_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark at each fare's arrival and whether the fare was out of order.

    The watermark is the maximum start time of all previously received fares minus one millisecond, so
    a single terminal with a fast clock advances it globally.
    """
    fares = read_table(spark, data_dir, "taxi_fares").select(
        *_FARE_ARRIVAL_ORDER, "start_time"
    )
    watermarked = with_ascending_watermark(fares, "start_time", _FARE_ARRIVAL_ORDER)
    return watermarked.select("fare_id", "start_time", "watermark", "out_of_order")


def driver_revenue_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window driver revenue as a streaming job with zero allowed lateness would.

    A fare is dropped from any window already closed by the start time of a previously received fare.
    """
    fares = read_table(spark, data_dir, "taxi_fares")
    return (
        filter_complete_fares(
            drop_late(fares, "start_time", REVENUE_WINDOW, _FARE_ARRIVAL_ORDER)
        )
        .groupBy("window_end", "driver_id")
        .agg(expr("count(*) AS fares"), expr("sum(total_fare) AS total"))
    )


def late_fares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each late fare and missed window to ``<output>/late_fares``, with the fare that closed the window."""
    fares = read_table(spark, data_dir, "taxi_fares")
    missed_windows = mark_late(
        fares, "start_time", REVENUE_WINDOW, _FARE_ARRIVAL_ORDER
    ).where("is_late")
    late_records = missed_windows.selectExpr(
        "fare_id",
        "window_end",
        "closer.fare_id AS closed_by",
        "closer.arrived_at AS closed_at",
        "driver_id",
        "total_fare",
    )
    return write_table(late_records, output, "late_fares")


def watermark_delay_tradeoff(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Count fares by number of missed windows and sum lost revenue for each watermark delay in seconds.

    Each fare belongs to two windows. ``lost_total`` sums the fares that would miss both.
    """
    fares = read_table(spark, data_dir, "taxi_fares")
    watermarked = with_ascending_watermark(
        fares.select(*_FARE_ARRIVAL_ORDER, "start_time", "total_fare"),
        "start_time",
        _FARE_ARRIVAL_ORDER,
    )
    # Lateness is how far the maximum event time had advanced past the end of each of the fare's windows.
    first_window_lateness = (
        col("latest_seen") - REVENUE_WINDOW.pane_of("start_time")["end"]
    )
    lateness = watermarked.select(
        "total_fare", first_window_lateness.alias("past_first")
    ).withColumn("past_last", col("past_first") - REVENUE_WINDOW.slide)
    return _compare_settings(
        lateness,
        "delay_seconds",
        delays,
        lambda delay: {
            "missed_none": f"count_if(past_first IS NULL OR past_first < {delay})",
            "missed_one": f"count_if(past_first >= {delay} AND past_last < {delay})",
            "missed_both": f"count_if(past_last >= {delay})",
            "lost_total": f"coalesce(sum(total_fare) FILTER (WHERE past_last >= {delay}), 0)",
        },
    )


def pairing_timeout_tradeoff(
    spark: SparkSession, data_dir: str, timeouts: Sequence[int] = PAIRING_TIMEOUTS
) -> DataFrame:
    """Count paired and timed-out rides and sum lost revenue for each pairing timeout in seconds.

    The wait is the time between the arrivals of a ride's first fare and first start event. Rides
    missing either record are excluded, because they stay unmatched regardless of the timeout.
    """
    first_fares = (
        read_table(spark, data_dir, "taxi_fares")
        .groupBy("ride_id")
        .agg(expr("min(struct(arrived_at, fare_id, total_fare)) AS fare"))
    )
    first_starts = (
        ride_starts(read_table(spark, data_dir, "ride_events"))
        .groupBy("ride_id")
        .agg(expr("min(arrived_at) AS start_at"))
    )
    wait_times = first_fares.join(first_starts, "ride_id").selectExpr(
        "fare.arrived_at - start_at AS wait", "fare.total_fare"
    )
    return _compare_settings(
        wait_times,
        "timeout_seconds",
        timeouts,
        lambda timeout: {
            "paired": f"count_if(abs(wait) <= {timeout})",
            "fare_late": f"count_if(wait > {timeout})",
            "start_late": f"count_if(-wait > {timeout})",
            "lost_total": f"coalesce(sum(total_fare) FILTER (WHERE abs(wait) > {timeout}), 0)",
        },
    )


def pairing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched and paired rides as of the end of each 30-minute period with arrivals.

    No timeout is applied, so the waiting counts show the state size of unbounded pairing.
    """
    fares = read_table(spark, data_dir, "taxi_fares")
    starts = ride_starts(read_table(spark, data_dir, "ride_events"))
    arrivals = fares.selectExpr("ride_id", "arrived_at", "true AS is_fare").union(
        starts.selectExpr("ride_id", "arrived_at", "false AS is_fare")
    )
    records = with_window_end(
        arrivals.where("ride_id IS NOT NULL"), "arrived_at", tumbling(BACKLOG_PERIOD)
    )
    state_transitions = (
        records.groupBy("ride_id")
        .agg(
            expr("min(window_end) FILTER (WHERE is_fare) AS fare_at"),
            expr("min(window_end) FILTER (WHERE NOT is_fare) AS start_at"),
        )
        .selectExpr(
            "stack(3, fare_at, 'fare', start_at, 'start',"
            " CASE WHEN fare_at > start_at THEN fare_at WHEN fare_at <= start_at THEN start_at END,"
            " 'both') AS (as_of, reached)"
        )
        .where("as_of IS NOT NULL")
    )
    # Periods containing only duplicates have no state transitions but must still be reported.
    periods = records.selectExpr("window_end AS as_of", "'nothing' AS reached")
    states = ("fare", "start", "both")
    return (
        state_transitions.union(periods)
        .groupBy("as_of")
        .agg(
            *(expr(f"count_if(reached = '{state}') AS new_{state}") for state in states)
        )
        .withColumns(
            {
                f"with_{state}": running_total(f"new_{state}", "as_of")
                for state in states
            }
        )
        .selectExpr(
            "as_of",
            "with_fare - with_both AS waiting_fares",
            "with_start - with_both AS waiting_rides",
            "with_both AS paired",
        )
    )


def feed_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingestion lag percentiles per record type and arrival hour.

    Lag is arrival time minus event time, and can be negative if the source clock runs fast.
    Records with a null event time are counted as ``untimed``.
    """
    fares = read_table(spark, data_dir, "taxi_fares").selectExpr(
        "'fare' AS kind", "arrived_at", "start_time AS event_time"
    )
    events = read_table(spark, data_dir, "ride_events").selectExpr(
        "if(is_start, 'start', 'end') AS kind",
        "arrived_at",
        "if(is_start, start_time, end_time) AS event_time",
    )
    lags = fares.union(events).select(
        "kind",
        floor_time("arrived_at", HOUR).alias("arrival_hour"),
        elapsed("event_time", "arrived_at", MILLISECOND).alias("lag_ms"),
    )
    percentiles = {"min_ms": 0, "median_ms": 50, "p99_ms": 99, "max_ms": 100}
    profile = exact_percentiles(
        lags, ["kind", "arrival_hour"], "lag_ms", percentiles, LAG_BUCKET_MS
    )
    return profile.selectExpr(
        "kind", "arrival_hour", "records", "records - n AS untimed", *percentiles
    )


def feed_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of first deliveries, exact duplicates and corrections per feed and day.

    A record is a duplicate if the same payload arrived at any earlier time, and otherwise a correction if its
    ride already had a record of that type. Gaps between duplicates show how long to retain deduplication state.
    """
    fares, events = (
        read_table(spark, data_dir, table)
        .withColumnRenamed(id_col, "record_id")
        .withColumn("feed", lit(feed))
        for feed, table, id_col in (
            ("fare", "taxi_fares", "fare_id"),
            ("ride", "ride_events", "event_id"),
        )
    )
    group_cols = ["feed", "arrival_date"]
    gap_percentiles = {"median_gap_ms": 50, "p99_gap_ms": 99, "max_gap_ms": 100}
    duplicate_gaps = DataFrame.union(
        *concurrently(spark, _compute_duplicate_gaps, [fares, events])
    )
    duplicate_stats = exact_percentiles(
        duplicate_gaps, group_cols, "gap_ms", gap_percentiles, LAG_BUCKET_MS
    )
    first_arrivals = _get_first_arrivals(fares, ["ride_id"]).union(
        _get_first_arrivals(events, ["ride_id", "is_start"])
    )
    first_arrivals = first_arrivals.groupBy(*group_cols).count()
    counts = duplicate_stats.join(first_arrivals, group_cols, "left").selectExpr(
        *group_cols,
        "records",
        "coalesce(count, 0) AS firsts",
        "n AS repeats",
        *gap_percentiles,
    )
    return counts.withColumn(
        "corrections", expr("records - firsts - repeats")
    ).selectExpr(
        *group_cols,
        "records",
        *(f"{kind}s" for kind in _DELIVERY_KINDS),
        *(f"{kind}s / records AS {kind}_share" for kind in _DELIVERY_KINDS),
        *gap_percentiles,
    )


def _get_payload_columns(records: DataFrame) -> list[str]:
    return records.drop("record_id", "arrived_at").columns


def _compute_duplicate_gaps(records: DataFrame) -> DataFrame:
    """Return ``feed, arrival_date, gap_ms`` per record; the gap is null for a payload's first occurrence."""
    payload_groups = OrderedGroups(
        records, _get_payload_columns(records), ["arrived_at", "record_id"]
    )
    return payload_groups.scan(records, last_copy=max_before("arrived_at")).select(
        "feed",
        to_date("arrived_at").alias("arrival_date"),
        elapsed("last_copy", "arrived_at", MILLISECOND).alias("gap_ms"),
    )


def _get_first_arrivals(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``feed, arrival_date`` of the first record per key, keying by payload if ``ride_id`` is null."""
    fallback_key = when(isnull("ride_id"), struct(*_get_payload_columns(records)))
    earliest = records.groupBy("feed", *key_cols, fallback_key).agg(
        expr("to_date(min(arrived_at)) AS arrival_date")
    )
    return earliest.select("feed", "arrival_date")


def _compare_settings(
    df: DataFrame,
    name: str,
    seconds: Sequence[int],
    build_aggregates: Callable[[str], dict[str, str]],
) -> DataFrame:
    """Compute one row per setting in one pass. ``build_aggregates`` maps a SQL interval to named aggregates."""
    struct_exprs = []
    for setting in seconds:
        aggregates = build_aggregates(f"INTERVAL '{setting}' SECOND").items()
        fields = ", ".join(
            f"{aggregate} AS {column}" for column, aggregate in aggregates
        )
        struct_exprs.append(f"struct({setting}L AS {name}, {fields})")
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
