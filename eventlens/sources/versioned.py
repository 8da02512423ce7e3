"""A Parquet table with atomic partition overwrites, for batch jobs that restate whole dates."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from eventlens.folders import HadoopDirectory
from eventlens.session import generate_unique_name
from eventlens.sources.tables import create_empty_df

# Partition IDs are taken modulo this value, which bounds the size of a commit file.
MAX_PARTITIONS = 4096

_PARTITION_COLUMN = "part"


def by_date(time_column: str) -> str:
    """Return a SQL expression that partitions by date, so that a merge rewrites only affected dates."""
    return f"unix_date(CAST({time_column} AS DATE))"


@dataclass(frozen=True)
class _Commit:
    version: int
    schema: str
    # Maps each partition ID to the data directory of the merge that last wrote it.
    partitions: dict[str, str]


class VersionedTable:
    """A single-writer, copy-on-write table updated by versioned merges.

    A merge writes the affected partitions to a new directory and then publishes a small commit file
    listing the current directory of every partition. Merges are therefore atomic and idempotent:
    readers never see a partial merge, an interrupted merge loses no data, and an already committed
    version is skipped.

    ``partition_expr`` is an integer SQL expression over the table's key. Readers need only the ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_expr: str = "0",
    ) -> None:
        self._spark = spark
        self._partition = f"pmod({partition_expr}, {MAX_PARTITIONS})"
        self._data = HadoopDirectory(spark, f"{path}/data")
        self._commits = HadoopDirectory(spark, f"{path}/commits")
        latest_commit_file = max(self._commits.names(), default=None)
        if latest_commit_file:
            self._current = _Commit(
                **json.loads(self._commits.read(latest_commit_file))
            )
        elif schema:
            self._current = _Commit(-1, schema, {})
        else:
            raise FileNotFoundError(f"No table at {path}")

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first merge."""
        return self._current.version

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._read(self._spark, self._current.partitions)

    def read_around(self, changes_df: DataFrame) -> DataFrame:
        """Read only the partitions affected by ``changes_df``."""
        return self._read(self._spark, self._touched_by(changes_df))

    def unused_folders(self) -> list[str]:
        """List data directories the latest commit does not reference, for cleanup while no job is running."""
        unreferenced = set(self._data.names()) - set(self._current.partitions.values())
        return [f"{self._data.path}/{name}" for name in sorted(unreferenced)]

    def merge(
        self,
        changes_df: DataFrame,
        version: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge ``changes_df`` as ``version``. Do nothing if the table is already at or past that version.

        ``merge_fn(existing_df, changes_df)`` returns the new contents of the affected partitions. If no
        existing partition is affected, the changes are written as is.
        """
        if version <= self.version:
            return
        old_partitions = self._current.partitions
        name = generate_unique_name()
        path = self._data.claim(name)
        try:
            affected_ids = (
                self._touched_by(changes_df.persist()) if old_partitions else set()
            )
            df = (
                merge_fn(self._read(changes_df.sparkSession, affected_ids), changes_df)
                if affected_ids
                else changes_df
            )
            df.withColumn(_PARTITION_COLUMN, expr(self._partition)).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(path)
        finally:
            changes_df.unpersist()

        new_partitions = {
            key: folder
            for key, folder in old_partitions.items()
            if key not in affected_ids
        }
        new_partitions.update(
            {
                entry.partition("=")[2]: name
                for entry in HadoopDirectory(self._spark, path).names()
            }
        )
        commit = _Commit(version, self._current.schema, new_partitions)
        self._commits.publish(f"{version:020d}.json", json.dumps(asdict(commit)))
        self._current = commit
        # Retain the previous version for in-flight readers.
        self._data.release(keep=[*old_partitions.values(), *new_partitions.values()])

    def _touched_by(self, changes_df: DataFrame) -> set[str]:
        partition_ids = changes_df.selectExpr(self._partition).distinct().collect()
        return {str(partition_id) for (partition_id,) in partition_ids} & set(
            self._current.partitions
        )

    def _read(self, spark: SparkSession, partition_ids: Iterable[str]) -> DataFrame:
        folders = self._current.partitions
        paths = [
            f"{self._data.path}/{folders[key]}/{_PARTITION_COLUMN}={key}"
            for key in partition_ids
        ]
        schema = self._current.schema
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )
