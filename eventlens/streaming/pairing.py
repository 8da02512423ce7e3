"""Streaming jobs that pair and join the fare and ride feeds.

``fares`` and ``rides`` are landing directories for Parquet files, which must arrive in ``arrived_at`` order.
Either feed may lag behind the other. Each job returns the output it has written so far.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, greatest, lit, sequence

from eventlens.folders import Workspace
from eventlens.functions.clock import MICROSECOND, MINUTE, period_number
from eventlens.operators.joins import find_hot_keys
from eventlens.operators.leaderboards import (
    TOP_DRIVERS,
    sum_driver_totals,
    driver_leaderboard,
)
from eventlens.operators.pairing import (
    ARRIVAL_ORDER,
    arrivals,
    pair_by_arrival,
    to_record_structs,
)
from eventlens.operators.records import TOTAL_TYPE, filter_complete_fares, ride_starts
from eventlens.operators.windows import REVENUE_WINDOW, Sliding, with_window_end
from eventlens.session import shuffle_partitions
from eventlens.sources.tables import SCHEMAS, read_table_or_empty
from eventlens.streaming.runner import Run, read_feed, with_end_marker
from eventlens.streaming.steps import Progress, Step, run_in_arrival_order

PAIRING_TIMEOUT = 30 * MINUTE
# Grace period after a window ends during which it still accepts pairs.
PUBLISH_DELAY = 10 * MINUTE
# Width of the stream join's time buckets, as a multiple of its time bound.
TIME_BUCKET_FACTOR = 8
JOIN_SALT_BUCKETS = 8

_FARE, _RIDE = (
    SCHEMAS[table].replace("ride_id BIGINT,", "")
    for table in ("taxi_fares", "ride_events")
)
PAIRS_SCHEMA = (
    f"ride_id BIGINT, fare STRUCT<{_FARE}>, ride STRUCT<{_RIDE}>, outcome STRING"
)
JOINED_SCHEMA = """
    fare_id BIGINT, event_id BIGINT, ride_id BIGINT, outcome STRING,
    driver_id BIGINT, total_fare DECIMAL(12,2), passenger_cnt SMALLINT"""
LEADERBOARD_SCHEMA = (
    f"window_end TIMESTAMP_NTZ, rnk BIGINT, driver_id BIGINT, total {TOTAL_TYPE}"
)


def pair_feeds(
    spark: SparkSession,
    fares: str,
    rides: str,
    run: Run,
    timeout: timedelta = PAIRING_TIMEOUT,
) -> DataFrame:
    """Match fares and ride starts one-to-one, and write them to ``pairs`` partitioned by outcome.

    A record pending for longer than ``timeout`` is emitted as unmatched and evicted from state. Returns
    the ids and outcomes; use :func:`read_pairs` for the full records.
    """

    def write_pairs(step: Step, outcomes: DataFrame, progress: Progress) -> None:
        step.route("pairs", to_record_structs(outcomes), split_by="outcome")

    fare_feed = read_feed(spark, fares, "taxi_fares", run)
    _run_pairing(
        fare_feed,
        read_feed(spark, rides, "ride_events", run),
        run,
        timeout,
        write_pairs,
    )
    return read_pairs(spark, run.output).select(
        "fare.fare_id", "ride.event_id", "ride_id", "outcome"
    )


def read_pairs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of :func:`pair_feeds`: ``ride_id``, the ``fare`` and ``ride`` structs, and ``outcome``."""
    return read_table_or_empty(spark, f"{output_dir}/pairs", PAIRS_SCHEMA)


def rank_drivers_live(
    spark: SparkSession,
    fares: str,
    rides: str,
    run: Run,
    n: int = TOP_DRIVERS,
    window: Sliding = REVENUE_WINDOW,
    timeout: timedelta = PAIRING_TIMEOUT,
    publish_after: timedelta = PUBLISH_DELAY,
) -> DataFrame:
    """Append each window's top drivers by revenue to ``leaderboard``. Published windows are never updated.

    A pair counts if it completes before the window closes, which is ``publish_after`` past its end.
    Otherwise it is written to ``missed`` with that window.
    """

    def publish_leaderboard(
        step: Step, outcomes: DataFrame, progress: Progress
    ) -> None:
        publish_at = col("window_end") + publish_after
        pairs = outcomes.where("outcome = 'matched'").selectExpr(
            "ride_id", "ride.event_id", "fare.*", "partner_at AS completed_at"
        )
        windowed = with_window_end(filter_complete_fares(pairs), "start_time", window)
        # A file that lands out of order must not reopen a window that is already published.
        is_on_time = greatest("completed_at", progress.before) < publish_at
        step.append("missed", windowed.where(~is_on_time))

        on_time_fares = windowed.where(is_on_time).selectExpr(
            "window_end", "driver_id", f"CAST(total_fare AS {TOTAL_TYPE}) AS total"
        )
        closing_range = progress.less(publish_after - MICROSECOND)
        # Previous totals are loaded only for closing windows, so they are never written back to state.
        previous_totals = step.recall(
            "open_totals", on_time_fares.schema, closing_range.start, closing_range.end
        )
        totals = step.compute(sum_driver_totals(previous_totals.union(on_time_fares)))
        step.keep(
            "open_totals", totals.where(publish_at > progress.now), under="window_end"
        )
        step.append(
            "leaderboard",
            driver_leaderboard(totals.where(publish_at <= progress.now), n),
        )

    fare_feed = read_feed(spark, fares, "taxi_fares", run).drop(
        "taxi_id", "payment_type", "tip", "tolls"
    )
    ride_feed = read_feed(spark, rides, "ride_events", run).select(
        "ride_id", "arrived_at", "event_id", "is_start"
    )
    _run_pairing(fare_feed, ride_feed, run, timeout, publish_leaderboard)
    return read_table_or_empty(spark, f"{run.output}/leaderboard", LEADERBOARD_SCHEMA)


def join_feeds(
    spark: SparkSession,
    fares: str,
    rides: str,
    run: Run,
    within: timedelta = PAIRING_TIMEOUT,
    lanes: int = JOIN_SALT_BUCKETS,
) -> DataFrame:
    """Full outer join each ride's fares and starts that arrive ``within`` each other, appending to ``joined``.

    Unmatched records are appended once they expire. Only records that can still match stay in state
    between micro-batches, each stored once. A hot ride id is spread over ``lanes`` salt buckets.
    """
    workspace = Workspace(spark, "joined")
    # Records that share this key have the same matches.
    match_key = ["ride_id", "is_fare", "arrived_at"]

    def join_batch(step: Step, batch: DataFrame, progress: Progress) -> None:
        since = progress.less(within).start
        is_unexpired = col("arrived_at") + within >= progress.now
        buffered = step.recall("waiting", batch.schema, since)
        previous_matches = step.recall(
            "answered", batch.select(match_key).schema, since
        )
        records = batch.withColumn("is_new", lit(True)).union(
            buffered.withColumn("is_new", lit(False))
        )
        joined = workspace.finish(
            _join_fares_and_starts(
                _with_salt_bucket_count(records, lanes, workspace), within
            )
        )

        pairs = joined.where("outcome = 'matched'")
        matched_keys = pairs.selectExpr(
            "ride_id",
            "stack(2, true, fare_at, false, start_at) AS (is_fare, arrived_at)",
        )
        step.keep("waiting", batch.where(is_unexpired), under="arrived_at")
        step.keep(
            "answered",
            matched_keys.where(is_unexpired).subtract(previous_matches),
            under="arrived_at",
        )

        # A start is unmatched only if it has no match in any of its salt buckets.
        unmatched_buckets_sql = "size(collect_set(lane) OVER (PARTITION BY fare_id, event_id, ride_id, arrived_at))"
        unmatched = (
            joined.where("outcome != 'matched'")
            .selectExpr(
                "*",
                "fare_at IS NOT NULL AS is_fare",
                "coalesce(fare_at, start_at) AS arrived_at",
            )
            .where(~is_unexpired)
            .withColumn("lonely_lanes", expr(unmatched_buckets_sql))
            .where("lane = 0 AND lonely_lanes = lanes")
            .join(previous_matches, match_key, "left_anti")
        )
        matched = pairs.drop("fare_at", "start_at", "lane", "lanes")
        step.append("joined", matched.union(unmatched.select(matched.columns)))

    fare_feed = read_feed(spark, fares, "taxi_fares", run)
    start_feed = ride_starts(read_feed(spark, rides, "ride_events", run))
    combined_feed = arrivals(
        with_end_marker(
            fare_feed.select(
                "ride_id", "arrived_at", "fare_id", "driver_id", "total_fare"
            ),
            run,
        ),
        with_end_marker(
            start_feed.select("ride_id", "arrived_at", "event_id", "passenger_cnt"), run
        ),
    )
    with workspace:
        run_in_arrival_order(
            combined_feed, run, join_batch, feeds=("is_fare", "NOT is_fare")
        )
    return read_table_or_empty(spark, f"{run.output}/joined", JOINED_SCHEMA)


def _with_salt_bucket_count(
    records: DataFrame, lanes: int, workspace: Workspace
) -> DataFrame:
    """Add a ``lanes`` column with each ride's salt bucket count, which is 1 unless its id is a hot key."""
    if (hot_keys := find_hot_keys(records, "ride_id", workspace)) is None:
        return records.withColumn("lanes", lit(1))
    return records.join(
        hot_keys.withColumn("lanes", lit(lanes)), "ride_id", "left"
    ).fillna({"lanes": 1})


def _join_fares_and_starts(records: DataFrame, within: timedelta) -> DataFrame:
    """Full outer join fares and starts, matching only pairs in which at least one side ``is_new``.

    A fare is hashed to one salt bucket and a start is replicated to all, so a start has an outcome per ``lane``.
    """
    join_keys = ["ride_id", "span", "lane"]
    num_partitions = shuffle_partitions(records.sparkSession)

    def prepare_side(
        condition: str, side: str, id_column: str, salt_sql: str
    ) -> DataFrame:
        side_records = records.where(condition).select(
            "ride_id", "arrived_at", "is_new", "lanes", f"{side}.*"
        )
        salted = _with_time_buckets(side_records, id_column, within).withColumn(
            "lane", expr(salt_sql)
        )
        # Repartition explicitly, or AQE would coalesce the salt buckets based on their small input size.
        return salted.repartition(num_partitions, *join_keys).hint("merge").alias(side)

    fares = prepare_side(
        "is_fare", "fare", "fare_id", "int(pmod(xxhash64(fare_id), lanes))"
    )
    starts = prepare_side(
        "NOT is_fare", "ride", "event_id", "explode(sequence(0, lanes - 1))"
    )
    keys_match = expr(
        " AND ".join(f"fare.{column} = ride.{column}" for column in join_keys)
    )
    is_within_bound = expr("abs(fare.arrived_at - ride.arrived_at)") <= within
    return (
        fares.join(
            starts,
            keys_match & is_within_bound & expr("fare.is_new OR ride.is_new"),
            "full",
        )
        .where("coalesce(fare.is_home, ride.is_home)")
        .selectExpr(
            "fare_id",
            "event_id",
            "coalesce(fare.ride_id, ride.ride_id) AS ride_id",
            "CASE WHEN event_id IS NULL THEN 'unmatched_fare'"
            " WHEN fare_id IS NULL THEN 'unmatched_ride' ELSE 'matched' END AS outcome",
            "driver_id",
            "total_fare",
            "passenger_cnt",
            "fare.arrived_at AS fare_at",
            "ride.arrived_at AS start_at",
            "coalesce(ride.lane, 0) AS lane",
            "coalesce(ride.lanes, 1) AS lanes",
        )
    )


def _with_time_buckets(
    records: DataFrame, id_column: str, within: timedelta
) -> DataFrame:
    """Add the time bucket ``span`` as a join key, to split hot ride ids and limit comparisons.

    A record near a bucket boundary is replicated to the adjacent bucket. Every record therefore finds
    all its matches in its own bucket (``is_home``), and only that outcome counts. Records with a null
    ride id never match, and are distributed by ``id_column`` to avoid skew.
    """
    bucket_width = within * TIME_BUCKET_FACTOR
    arrived_at = col("arrived_at")
    with_bounds = records.withColumns(
        {"earliest": arrived_at - within, "latest": arrived_at + within}
    )
    buckets = sequence(
        period_number("earliest", bucket_width), period_number("latest", bucket_width)
    )
    return with_bounds.withColumn("span", explode(buckets)).withColumns(
        {
            "is_home": col("span") == period_number("arrived_at", bucket_width),
            "span": expr(f"if(ride_id IS NULL, {id_column}, span)"),
        }
    )


def _run_pairing(
    fares: DataFrame,
    events: DataFrame,
    run: Run,
    timeout: timedelta,
    handle_outcomes: Callable[[Step, DataFrame, Progress], None],
) -> None:
    """Pass each step's final pairing outcomes to ``handle_outcomes``, and buffer pending records in state.

    A pending record is written once. If it is resolved before it expires, a tombstone is added to ``answered``.
    """
    record_key = list(ARRIVAL_ORDER)

    def pair_batch(step: Step, batch: DataFrame, progress: Progress) -> None:
        # End events are only needed to advance the ride feed's watermark, so drop them here.
        incoming = batch.where("is_fare OR ride.is_start")
        new_records = incoming.drop("may_be_hot")
        since = progress.less(timeout).start
        resolved_keys = step.recall(
            "answered", new_records.select(record_key).schema, since
        )
        buffered = step.recall("waiting", new_records.schema, since).join(
            resolved_keys, record_key, "left_anti"
        )
        records = incoming.unionByName(buffered.withColumn("may_be_hot", lit(True)))
        outcomes = step.compute(
            pair_by_arrival(records, timeout, may_be_hot="may_be_hot")
        )

        is_unexpired = col("arrived_at") + timeout >= progress.now
        is_pending = (
            expr("outcome LIKE 'unmatched%' AND ride_id IS NOT NULL") & is_unexpired
        )
        pending = outcomes.where(is_pending).select(*new_records.columns)
        step.keep(
            "waiting",
            pending.join(buffered, record_key, "left_anti"),
            under="arrived_at",
        )
        newly_resolved_keys = (
            buffered.where(is_unexpired)
            .select(record_key)
            .join(pending, record_key, "left_anti")
        )
        step.keep("answered", newly_resolved_keys, under="arrived_at")
        handle_outcomes(step, outcomes.where(~is_pending), progress)

    combined_feed = arrivals(with_end_marker(fares, run), with_end_marker(events, run))
    run_in_arrival_order(
        combined_feed, run, pair_batch, feeds=("is_fare", "NOT is_fare"), key="ride_id"
    )
