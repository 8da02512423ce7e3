"""Replay recorded feeds through the streaming jobs to rebuild their output or test a change.

The recorded rows land unchanged, split into several deliveries. The job stops after each delivery and
resumes from its checkpoint, as it would under a scheduler. The last run is marked final.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx, size

from eventlens.folders import HadoopDirectory
from eventlens.functions.clock import SECOND, period_number
from eventlens.session import changed_settings, concurrently, new_scratch_path
from eventlens.sources.tables import read_spread, read_table
from eventlens.sources.text_files import restore_files
from eventlens.streaming import files, fleet, pairing, settlement, shipments, words
from eventlens.streaming.runner import Run

# Each delivery is one micro-batch. Use more deliveries for a long recording to keep batches small.
DEFAULT_NUM_DELIVERIES = 2
# Concurrent writers let a task keep one file open per delivery, which avoids sorting before the write.
_CONCURRENT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# A streaming job takes the session, one landing directory per feed, and the run config.
Job = Callable[..., DataFrame | None]


def replay_deliveries(
    spark: SparkSession,
    job: Job,
    feeds: Sequence[str],
    stage: Callable[[str, str], None],
    deliveries: int,
    stage_settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Land one delivery at a time, run ``job`` after each, and return its final result.

    ``stage(feed, path)`` writes all of a feed's files at once, partitioned by ``delivery``.
    ``stage_settings`` are applied to the session during staging.
    """
    root = HadoopDirectory(spark, new_scratch_path(spark, "replay"))
    staging_dir = root.claim("staged")
    landing_dirs = [root.claim(feed) for feed in feeds]
    try:
        with changed_settings(spark, stage_settings or {}):
            concurrently(
                spark, lambda feed: stage(feed, f"{staging_dir}/{feed}"), feeds
            )
        for landing_dir in landing_dirs:
            HadoopDirectory(spark, landing_dir).create()
        for delivery in range(deliveries):
            for partition_path in (f"{feed}/delivery={delivery}" for feed in feeds):
                if root.has(f"staged/{partition_path}"):
                    root.move(f"staged/{partition_path}", partition_path)
            is_last = delivery == deliveries - 1
            run = Run(f"{root.path}/output", f"{root.path}/checkpoint", final=is_last)
            result = job(spark, *landing_dirs, run)
        return result
    finally:
        root.release()


def replay_records(
    spark: SparkSession,
    data_dir: str,
    job: Job,
    *tables: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay tables in ``arrived_at`` order, in deliveries that split the first table about evenly."""
    arrival_second = period_number("arrived_at", SECOND)
    quantiles = [index / deliveries for index in range(deliveries)]
    (lower_bounds,) = (
        read_table(spark, data_dir, tables[0])
        .select(percentile_approx(arrival_second, quantiles, 1000))
        .first()
    )
    delivery = _get_delivery_number(arrival_second, lower_bounds or [])

    def stage_table(table: str, path: str) -> None:
        read = read_spread if table == "text_lines" else read_table
        records = read(spark, data_dir, table).withColumn("delivery", delivery)
        records.write.partitionBy("delivery").parquet(path)

    return replay_deliveries(
        spark, job, tables, stage_table, deliveries, _CONCURRENT_WRITE_SETTINGS
    )


def replay_files(
    spark: SparkSession,
    data_dir: str,
    job: Job,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the archived fare and ride files in no particular order."""
    return _replay_files(
        spark,
        data_dir,
        job,
        expr(f"pmod(xxhash64(file_name), {deliveries})"),
        deliveries,
    )


def replay_shipments(
    spark: SparkSession,
    data_dir: str,
    job: Job,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the archived fare and ride files in shipment order, splitting shipments evenly across deliveries."""
    shipment = expr(shipments.SHIPMENT_EXPR)
    file_names = (
        read_table(spark, data_dir, "fare_lines").select("file_name").distinct()
    )
    shipment_names = file_names.select(shipment.alias("name")).distinct()
    by_delivery = shipment_names.selectExpr(
        "name", f"ntile({deliveries}) OVER (ORDER BY name) AS part"
    ).groupBy("part")
    delivery = _get_delivery_number(
        shipment, sorted(bound for _, bound in by_delivery.agg(F.min("name")).collect())
    )
    return _replay_files(spark, data_dir, job, delivery, deliveries)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming sliding-window word counts, with their report lines."""
    return replay_records(spark, data_dir, words.count_words, "text_lines")


def top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming ranking of recent word counts, with its report lines."""
    return replay_records(spark, data_dir, words.rank_words, "text_lines")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct word count per sliding window."""
    return replay_records(spark, data_dir, words.estimate_distinct_words, "text_lines")


def word_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word totals table after replaying the whole feed."""
    return replay_records(spark, data_dir, words.track_word_totals, "text_lines")


def top_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue leaderboard built from raw files, with its report lines."""
    return replay_files(spark, data_dir, files.rank_drivers)


def feed_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental load's counts per feed and day after all files have landed."""
    return replay_files(spark, data_dir, files.load_feeds)


def pair_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every fare and ride start under streaming pairing with a timeout."""
    return replay_records(
        spark, data_dir, pairing.pair_feeds, "taxi_fares", "ride_events"
    )


def ride_fare_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-bounded streaming full outer join of fares and ride starts."""
    return replay_records(
        spark, data_dir, pairing.join_feeds, "taxi_fares", "ride_events"
    )


def top_drivers_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue leaderboards as they would have been published live."""
    return replay_records(
        spark, data_dir, pairing.rank_drivers_live, "taxi_fares", "ride_events"
    )


def driver_revenue_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver revenue per sliding window after applying all fares and corrections."""
    return replay_records(spark, data_dir, fleet.track_revenue, "taxi_fares")


def fare_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated fare feed."""
    return replay_records(spark, data_dir, fleet.drop_repeated_fares, "taxi_fares")


def driver_shifts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's shifts and the revenue per shift."""
    return replay_records(spark, data_dir, fleet.group_shifts, "taxi_fares")


def open_ride_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for rides with no end event within the timeout."""
    return replay_records(spark, data_dir, fleet.alert_on_open_rides, "ride_events")


def taxi_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's state and position after replaying the whole feed."""
    return replay_records(spark, data_dir, fleet.track_taxis, "ride_events")


def top_drivers_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard report as it would have been published while the raw files landed."""
    return replay_shipments(spark, data_dir, shipments.publish_leaderboards)


def pair_settlement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fare and ride start with its streaming outcome, or with the match recovered by settlement."""
    return replay_records(
        spark, data_dir, settlement.pair_and_settle, "taxi_fares", "ride_events"
    )


def leaderboard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live leaderboard rank with the final ranking after all fares and corrections."""
    fares, events = (
        read_table(spark, data_dir, table) for table in ("taxi_fares", "ride_events")
    )
    return settlement.audit_leaderboard(
        top_drivers_live_stream(spark, data_dir), fares, events
    )


def _get_delivery_number(sort_key: Column, lower_bounds: Sequence[int | str]) -> Column:
    """Return the index of the delivery that contains ``sort_key``, given each delivery's lower bound."""
    if len(lower_bounds) < 2:
        return lit(0)
    return size(F.filter(lit(list(lower_bounds[1:])), lambda bound: bound <= sort_key))


def _replay_files(
    spark: SparkSession, data_dir: str, job: Job, delivery: Column, deliveries: int
) -> DataFrame:
    def stage_files(table: str, path: str) -> None:
        lines = read_table(spark, data_dir, table).withColumn("delivery", delivery)
        restore_files(lines, path, ["delivery"])

    return replay_deliveries(
        spark, job, ["fare_lines", "ride_lines"], stage_files, deliveries
    )
