"""Storage for an ingested feed's typed records and quarantined lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from eventlens.sources.feeds import FeedLayout, with_event_time
from eventlens.sources.tables import read_table_or_empty, route_batch, write_table

QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason", "field_no")


class FeedStore:
    """The table ``<output>/<feed>_feed``, partitioned into ``status=loaded`` and ``status=quarantined``.

    A single write produces both partitions, so each line is parsed once and lands in exactly one.
    """

    def __init__(self, spark: SparkSession, output: str, layout: FeedLayout) -> None:
        self._spark = spark
        self._layout = layout
        self._output = output
        self._name = f"{layout.feed}_feed"
        self._path = f"{output}/{self._name}"

    def replace(self, parsed_df: DataFrame) -> None:
        """Overwrite the table with the given numbered, parsed lines."""
        write_table(self._routed(parsed_df), self._output, self._name, ["status"])

    def add(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Append numbered, parsed lines as one batch. The write is idempotent per ``batch_id``."""
        route_batch(self._routed(parsed_df), self._path, batch_id, split_by="status")

    def records(self, batch_id: int | None = None) -> DataFrame:
        """Return valid records with source file, line number and event time, optionally for one batch."""
        lineage_schema = "file_name STRING, line_no BIGINT"
        event_time_schema = "event_time TIMESTAMP_NTZ, event_ms BIGINT"
        schema = f"{lineage_schema}, {self._layout.schema}, {event_time_schema}"
        if batch_id is None:
            return self._read("loaded", schema)
        return read_table_or_empty(
            self._spark, f"{self._path}/status=loaded/batch={batch_id}", schema
        )

    def quarantined(self) -> DataFrame:
        """Return the raw invalid lines with their rejection reasons."""
        schema = "file_name STRING, line_no BIGINT, line STRING, reason STRING, field_no BIGINT"
        return self._read("quarantined", schema)

    def _routed(self, parsed_df: DataFrame) -> DataFrame:
        return with_event_time(parsed_df, self._layout).withColumns(
            {
                "line": expr("if(reason IS NULL, NULL, line)"),
                "status": expr("if(reason IS NULL, 'loaded', 'quarantined')"),
            }
        )

    def _read(self, status: str, schema: str) -> DataFrame:
        stored_df = read_table_or_empty(
            self._spark, self._path, f"{schema}, status STRING"
        )
        return stored_df.where(f"status = '{status}'").drop("status")
