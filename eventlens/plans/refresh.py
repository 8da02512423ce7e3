"""Incremental batch refresh of the sliding-window revenue table and the per-ride fare table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from eventlens.operators.records import (
    FARE_FIELDS,
    TOTAL_TYPE,
    filter_complete_fares,
    latest_fares,
    latest_per_key,
)
from eventlens.operators.windows import sliding_sum, running_total
from eventlens.session import new_scratch_path
from eventlens.sources.feed_store import FeedStore
from eventlens.sources.feeds import FARES, parse_feed_lines
from eventlens.sources.layered import LayeredTable, UpsertSpec, latest_by
from eventlens.sources.tables import (
    read_spread,
    read_table_or_empty,
    read_table,
    route_batch,
)
from eventlens.sources.versioned import VersionedTable, by_date

FARE_UPSERT = UpsertSpec(
    f"{FARES.schema}, added_in INT, changed_in INT",
    key=["ride_id"],
    combine=["min(added_in) AS added_in", *latest_by(["changed_in"], *FARE_FIELDS)],
)
REVENUE_SCHEMA = f"window_end TIMESTAMP_NTZ, driver_id BIGINT, total {TOTAL_TYPE}"
CHANGE_LOG_SCHEMA = f"""
    load_date DATE, window_end TIMESTAMP_NTZ, driver_id BIGINT,
    added {TOTAL_TYPE}, total {TOTAL_TYPE}, restated BOOLEAN"""

_REVENUE_KEY = ["window_end", "driver_id"]
_INITIAL_LOAD_VERSION = -1


def refresh_revenue(fares: DataFrame, output: str, through: date) -> None:
    """Merge the fares that arrived since the last refresh, up to and including ``through``.

    ``through`` must be a complete day. ``<output>/revenue`` holds the total per window and driver,
    and ``<output>/changes`` logs the delta for each load date. The table version is the last date
    merged, so no date is counted twice. The log is written first; if a run fails before the merge,
    the retry rewrites it.
    """
    spark = fares.sparkSession
    table = VersionedTable(
        spark, f"{output}/revenue", REVENUE_SCHEMA, by_date("window_end")
    )
    if through.toordinal() <= table.version:
        return
    is_new = col("load_date") <= through
    if table.version > 0:
        is_new &= col("load_date") > date.fromordinal(table.version)

    new_fares = (
        filter_complete_fares(fares)
        .withColumn("load_date", to_date("arrived_at"))
        .where(is_new)
    )
    entries = sliding_sum(
        new_fares, ["load_date", "driver_id"], "total_fare", "start_time"
    )
    entries = entries.select("load_date", *_REVENUE_KEY, "total")
    if table.version > 0:
        # Existing totals have a null load date, so they sort first and seed the running total.
        existing_totals = table.read_around(entries).join(
            entries, _REVENUE_KEY, "left_semi"
        )
        entries = entries.unionByName(existing_totals, allowMissingColumns=True)
    change_log = entries.select(
        "load_date",
        *_REVENUE_KEY,
        col("total").alias("added"),
        running_total("total", "load_date", _REVENUE_KEY)
        .cast(TOTAL_TYPE)
        .alias("total"),
        (running_total("1", "load_date", _REVENUE_KEY) > 1).alias("restated"),
    ).where("load_date IS NOT NULL")
    batch_id = table.version + 1
    route_batch(change_log, f"{output}/changes", batch_id, split_by="load_date")

    latest_totals = (
        read_table_or_empty(
            spark, f"{output}/changes", CHANGE_LOG_SCHEMA, f"batch = {batch_id}"
        )
        .groupBy(*_REVENUE_KEY)
        .agg(expr("max_by(total, load_date) AS total"))
    )
    table.merge(
        latest_totals,
        through.toordinal(),
        lambda existing, updates: updates.unionByName(
            existing.join(updates, _REVENUE_KEY, "left_anti")
        ),
    )


def read_revenue_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read the change log of :func:`refresh_revenue`. ``restated`` flags updates to existing totals."""
    return read_table_or_empty(spark, f"{output}/changes", CHANGE_LOG_SCHEMA)


def revenue_daily_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the revenue table as in production, and return its change log.

    The first run backfills the history and the second merges the latest day.
    """
    output = output or new_scratch_path(spark, "refresh")
    fares = read_table(spark, data_dir, "taxi_fares")
    max_date_expr = "to_date(max(arrived_at))"
    for end_date in fares.selectExpr(
        f"date_sub({max_date_expr}, 1)", max_date_expr
    ).first():
        if end_date:
            refresh_revenue(fares, output, end_date)
    return read_revenue_changes(spark, output)


def create_fare_table(fares: DataFrame, output: str) -> None:
    """Initialize ``<output>/fares`` with the latest fare per ride, unless already initialized.

    Previously merged deliveries take precedence over these fares.
    """
    table = _open_fare_table(fares.sparkSession, output)
    if table.read().where(f"added_in = {_INITIAL_LOAD_VERSION}").isEmpty():
        _merge_fares(table, latest_fares(fares, *FARE_FIELDS), _INITIAL_LOAD_VERSION)


def merge_fare_lines(lines: DataFrame, output: str) -> DataFrame:
    """Upsert delivered lines into ``<output>/fares``, keeping the last valid line per ride.

    The delivery, including quarantined lines, is written to ``<output>/deliveries/<version>``.
    Returns the merged table, with ``merge_result`` marking each ride as inserted, updated or kept.
    """
    spark = lines.sparkSession
    table = _open_fare_table(spark, output)
    version = table.version + 1
    delivery_store = FeedStore(spark, f"{output}/deliveries/{version}", FARES)
    delivery_store.replace(parse_feed_lines(lines, FARES))
    changes = latest_per_key(
        delivery_store.records(), "ride_id", ("file_name", "line_no"), *FARE_FIELDS
    )
    _merge_fares(table, changes, version)
    return table.read().selectExpr(
        "ride_id",
        *FARE_FIELDS,
        f"CASE {version} WHEN added_in THEN 'inserted' WHEN changed_in THEN 'updated' ELSE 'kept' END"
        " AS merge_result",
    )


def fare_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the per-ride fare table from ``taxi_fares``, then upsert the delivered files."""
    output = output or new_scratch_path(spark, "fare_table")
    create_fare_table(read_table(spark, data_dir, "taxi_fares"), output)
    return merge_fare_lines(read_spread(spark, data_dir, "fare_lines"), output)


def _open_fare_table(spark: SparkSession, output: str) -> LayeredTable:
    return LayeredTable(spark, f"{output}/fares", FARE_UPSERT)


def _merge_fares(table: LayeredTable, fares: DataFrame, version: int) -> None:
    table.merge(
        fares.withColumns({"added_in": lit(version), "changed_in": lit(version)}),
        table.version + 1,
    )
