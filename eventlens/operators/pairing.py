"""Join and pair fares with ride starts on ``ride_id``. Null join keys never match."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from eventlens.operators.joins import build_lookup_table, join_many_to_many
from eventlens.operators.ordered import (
    OrderedGroups,
    lead_value,
    max_before,
    sum_before,
)

# Starts sort before fares with the same arrival timestamp.
ARRIVAL_ORDER = ("arrived_at", "is_fare", "record_id")


def join_rides_fares(
    fares: DataFrame, starts: DataFrame, repeats: bool = True
) -> DataFrame:
    """Inner join fares to starts, returning ``ride_id`` and the ``fare`` and ``ride`` structs.

    Duplicate keys fan out; see :func:`pair_once` for one-to-one pairing. ``repeats=False`` assumes
    one start per ride and skips the detection of keys with high fan-out.
    """
    left = fares.selectExpr("ride_id", "struct(*) AS fare")
    right = starts.selectExpr("ride_id", "struct(*) AS ride")
    return (
        join_many_to_many(left, right, "ride_id")
        if repeats
        else left.join(right, "ride_id")
    )


def matched_fares(fares: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the fares that have a matching ride start."""
    return fares.join(build_lookup_table(starts, "ride_id"), "ride_id", "left_semi")


def unmatched_fares(fares: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the fares that have no matching ride start."""
    return fares.join(build_lookup_table(starts, "ride_id"), "ride_id", "left_anti")


def unmatched_rides(fares: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the ride starts that have no matching fare."""
    return starts.join(build_lookup_table(fares, "ride_id"), "ride_id", "left_anti")


def arrivals(fares: DataFrame, events: DataFrame) -> DataFrame:
    """Union both feeds into rows of ``ride_id``, the arrival order columns, and a ``fare`` or ``ride`` struct.

    The structs contain all remaining columns, so prune unneeded columns first.
    """

    def normalize_feed(
        df: DataFrame, is_fare: bool, id_col: str, struct_col: str
    ) -> DataFrame:
        fields = [
            column for column in df.columns if column not in ("ride_id", "arrived_at")
        ]
        return df.selectExpr(
            "ride_id",
            "arrived_at",
            f"{is_fare} AS is_fare",
            f"{id_col} AS record_id",
            f"struct({', '.join(fields)}) AS {struct_col}",
        )

    return normalize_feed(fares, True, "fare_id", "fare").unionByName(
        normalize_feed(events, False, "event_id", "ride"), allowMissingColumns=True
    )


def pair_once(
    fares: DataFrame, starts: DataFrame, timeout: timedelta | None = None
) -> DataFrame:
    """Pair fares and starts one-to-one in arrival order; see :func:`pair_by_arrival`."""
    return pair_by_arrival(arrivals(fares, starts), timeout, save_hot_rows=True)


def pair_by_arrival(
    records: DataFrame,
    timeout: timedelta | None = None,
    save_hot_rows: bool = False,
    may_be_hot: str = "true",
) -> DataFrame:
    """Pair the output of :func:`arrivals`, returning one row per pair or unpaired record.

    Each ride has at most one pending record. The next record pairs with it if it comes from the other
    feed (``matched``) and replaces it otherwise (``overwritten``). If no record follows, or none within
    ``timeout``, the pending record is ``unmatched_fare`` or ``unmatched_ride``.

    Each output row is a pending record with its ``outcome``. For a match, the partner populates the
    other struct and ``partner_at`` is its arrival time.

    No state machine is needed: when adjacent records cannot pair, the later one always becomes pending.
    Between such breaks, every second record is pending and its successor determines its outcome. Hot keys
    need two extra passes, over ``records`` or, with ``save_hot_rows``, over a materialized copy of their rows.
    The ``may_be_hot`` predicate limits the records scanned for hot keys and never affects the result.
    """
    # Salt null ride ids: they never match and would otherwise form one large, skewed group.
    records = records.withColumn("loner", expr("if(ride_id IS NULL, record_id, 0)"))
    ride_groups = OrderedGroups(
        records.where(may_be_hot), ["ride_id", "loner"], ARRIVAL_ORDER
    )
    if save_hot_rows:
        records = ride_groups.with_hot_rows_saved(records)
    has_next_in_time = expr("next IS NOT NULL AND ride_id IS NOT NULL")
    if timeout is not None:
        has_next_in_time &= expr("next.arrived_at - arrived_at") <= timeout
    outcome = when(
        has_next_in_time, expr("if(next.is_fare = is_fare, 'overwritten', 'matched')")
    )

    numbered = ride_groups.scan(
        records,
        seq=sum_before("1"),
        next=lead_value("struct(arrived_at, is_fare, fare, ride)"),
    ).withColumn(
        "outcome",
        outcome.otherwise(expr("if(is_fare, 'unmatched_fare', 'unmatched_ride')")),
    )
    return (
        ride_groups.scan(
            numbered, last_break=max_before("if(outcome = 'matched', NULL, seq)")
        )
        .where("(seq - coalesce(last_break, -1)) % 2 = 1")
        .withColumn("partner", expr("if(outcome = 'matched', next, NULL)"))
        .selectExpr(
            "ride_id",
            *ARRIVAL_ORDER,
            "coalesce(fare, partner.fare) AS fare",
            "coalesce(ride, partner.ride) AS ride",
            "partner.arrived_at AS partner_at",
            "outcome",
        )
    )


def to_record_structs(outcomes: DataFrame) -> DataFrame:
    """Select ``ride_id, outcome, fare, ride`` from :func:`pair_by_arrival`, adding ``arrived_at`` to each struct."""
    return outcomes.select(
        "ride_id",
        "outcome",
        col("fare")
        .withField("arrived_at", expr("if(is_fare, arrived_at, partner_at)"))
        .alias("fare"),
        col("ride")
        .withField("arrived_at", expr("if(is_fare, partner_at, arrived_at)"))
        .alias("ride"),
    )


def find_unpaired_records(
    records: DataFrame, pairs: DataFrame, struct_col: str
) -> DataFrame:
    """Return the file records that do not appear in ``struct_col`` of their ride's pair.

    ``reason`` is ``no_partner`` if the ride has no pair, or ``repeat`` if the pair uses another record.
    """
    paired_lines = pairs.selectExpr(
        "ride_id",
        f"{struct_col}.file_name AS used_file",
        f"{struct_col}.line_no AS used_line",
    )
    return (
        records.join(paired_lines, "ride_id", "left")
        .where("NOT (file_name <=> used_file AND line_no <=> used_line)")
        .selectExpr(
            *records.columns, "if(used_line IS NULL, 'no_partner', 'repeat') AS reason"
        )
    )
