"""SCD Type 2 history of each ride's fare, for auditing corrections and point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from eventlens.folders import Workspace
from eventlens.operators.ordered import (
    OrderedGroups,
    lead_value,
    max_before,
    sum_before,
)
from eventlens.operators.records import FARE_FIELDS
from eventlens.session import new_scratch_path
from eventlens.sources.feeds import FARES
from eventlens.sources.layered import LayeredTable, UpsertSpec, latest_by
from eventlens.sources.tables import SCHEMAS, read_table

_FIELDS = ", ".join(f"{name} {FARES.fields[name].sql_type}" for name in FARE_FIELDS)
_HISTORY_UPSERT = UpsertSpec(
    f"""ride_id BIGINT, version_no BIGINT, fare_id BIGINT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ,
    {_FIELDS}, load_no BIGINT""",
    key=["ride_id", "version_no"],
    combine=latest_by(["load_no"], "fare_id", "valid_from", "valid_to", *FARE_FIELDS),
    found_by=["ride_id"],
)
_FARE_LOG_UPSERT = UpsertSpec(
    SCHEMAS["taxi_fares"],
    key=["ride_id", "fare_id"],
    combine=latest_by(["arrived_at"], *FARE_FIELDS),
    found_by=["ride_id"],
)


def load_fare_history(fares: DataFrame, output: str) -> DataFrame:
    """Upsert new versions from ``fares`` into ``<output>/fare_history`` and close the versions they supersede.

    A fare starts a new version if any field differs from the ride's previous fare. A version is valid from
    that fare's arrival until the next version's. ``<output>/ledger`` records the loaded fares, so out-of-order
    and replayed input is safe. Each load reads and writes only the rides present in ``fares``.
    Returns the stored history.
    """
    spark = fares.sparkSession
    fares = fares.where("ride_id IS NOT NULL")
    fare_log = LayeredTable(spark, f"{output}/ledger", _FARE_LOG_UPSERT)
    history = LayeredTable(spark, f"{output}/fare_history", _HISTORY_UPSERT)
    fare_log.merge(fares, fare_log.version + 1)
    ride_ids = fares.select("ride_id").distinct()
    with Workspace(spark, "history") as workspace:
        versions = _build_fare_versions(
            workspace.save(fare_log.look_up(ride_ids)), workspace
        )
        changed_versions = versions.exceptAll(history.look_up(ride_ids).drop("load_no"))
        history.merge(
            changed_versions.withColumn("load_no", lit(fare_log.version)),
            fare_log.version,
        )
    return history.read().drop("load_no")


def get_fares_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each ride's fare that was valid at the timezone-naive timestamp ``as_of``."""
    as_of_sql = f"TIMESTAMP_NTZ '{as_of}'"
    return history.where(
        f"valid_from <= {as_of_sql} AND (valid_to IS NULL OR {as_of_sql} < valid_to)"
    )


def fare_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and return the fare version history using the production load pattern.

    Runs a backfill of earlier days, followed by an incremental load of the latest day.
    """
    output = output or new_scratch_path(spark, "fare_history")
    fares = read_table(spark, data_dir, "taxi_fares")
    is_latest_day = (
        to_date("arrived_at") == fares.selectExpr("to_date(max(arrived_at))").first()[0]
    )
    load_fare_history(fares.where(~is_latest_day), output)
    return load_fare_history(fares.where(is_latest_day), output)


def _build_fare_versions(fares: DataFrame, workspace: Workspace) -> DataFrame:
    """Build each ride's fare versions. ``fares`` must contain every fare record for those rides."""
    ride_groups = OrderedGroups(fares, ["ride_id"], ["arrived_at", "fare_id"])
    fare_struct = f"struct({', '.join(FARE_FIELDS)})"
    with_previous = ride_groups.scan(
        fares,
        previous=max_before(f"struct(arrived_at, fare_id, {fare_struct} AS content)"),
    )
    changes = workspace.save(
        with_previous.where(f"NOT previous.content <=> {fare_struct}").drop("previous")
    )
    return ride_groups.scan(
        changes, earlier=sum_before("1"), valid_to=lead_value("arrived_at")
    ).selectExpr(
        "ride_id",
        "earlier + 1 AS version_no",
        "fare_id",
        "arrived_at AS valid_from",
        "valid_to",
        *FARE_FIELDS,
    )
