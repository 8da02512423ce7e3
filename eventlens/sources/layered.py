"""A keyed merge-on-read Parquet table for frequent small upserts that write only the changed rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from eventlens.folders import HadoopDirectory
from eventlens.session import (
    changed_settings,
    shuffle_partitions,
    estimate_task_count,
    generate_unique_name,
)
from eventlens.sources.tables import create_empty_df
from eventlens.sources.versioned import MAX_PARTITIONS

# Target rows per bucket directory. A single-key lookup scans one bucket in each layer.
BUCKET_ROWS = 200_000

# Narrow rows expand to ten times their on-disk size when sorted. Explicit session settings take precedence.
_SMALL_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "8m",
}


def size_partitions_for(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Temporarily scale the partition count to the row count ``rows`` so that tasks stay small."""
    task_count = estimate_task_count(rows)
    settings = {}
    if task_count > 1:
        settings = {
            key: value
            for key, value in _SMALL_TASKS.items()
            if spark.conf.get(key, None) is None
        }
    if task_count > shuffle_partitions(spark):
        settings["spark.sql.shuffle.partitions"] = str(task_count)
    return changed_settings(spark, settings)


@dataclass(frozen=True)
class UpsertSpec:
    """Rules for merging rows with the same key. The merge must be commutative and associative.

    Attributes:
        schema: The table schema as a DDL string.
        key: The primary key columns.
        combine: An aliased SQL aggregate expression for each non-key column.
        keep: A SQL predicate. Merged rows that fail it have cancelled out and are dropped.
        found_by: The subset of key columns used for lookups. Defaults to the full key.
    """

    schema: str
    key: Sequence[str]
    combine: Sequence[str]
    keep: str = "true"
    found_by: Sequence[str] = ()

    def apply(self, rows: DataFrame) -> DataFrame:
        """Aggregate to one row per key, dropping rows that fail ``keep``."""
        merged_df = (
            rows.groupBy(*self.key).agg(*map(expr, self.combine)).where(self.keep)
        )
        return merged_df.to(create_empty_df(rows.sparkSession, self.schema).schema)

    def bucket(self, bucket_count: int) -> Column:
        """Return a row's hash bucket ID in a layer with ``bucket_count`` buckets."""
        return pmod(xxhash64(*(self.found_by or self.key)), lit(bucket_count))


def latest_by(order_by: Sequence[str], *columns: str) -> list[str]:
    """Build SQL aggregates that take ``order_by`` and ``columns`` from the latest row by ``order_by``."""
    fields = [*order_by, *columns]
    return [f"max(struct({', '.join(fields)})).{field} AS {field}" for field in fields]


class _Layer(NamedTuple):
    folder: str
    rows: int
    # A power of two, so that a key's bucket in the largest layer determines its bucket in every layer.
    buckets: int


class LayeredTable:
    """A single-writer table updated by versioned merges. Readers need only the ``path``.

    Each merge writes a new layer, and layers are merged on read. A new layer is compacted with preceding
    layers that are less than twice its size, which keeps both the layer count and the write amplification
    logarithmic. A small commit file lists the layers, making merges atomic and idempotent: readers never
    see a partial merge, an interrupted merge loses no data, and an already committed version is skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, upsert: UpsertSpec | None = None
    ) -> None:
        self._spark = spark
        self._data = HadoopDirectory(spark, f"{path}/data")
        self._commits = HadoopDirectory(spark, f"{path}/commits")
        self.version = -1
        self._upsert = upsert
        self._layers = []
        if latest_commit_file := max(self._commits.names(), default=None):
            commit = json.loads(self._commits.read(latest_commit_file))
            self.version = commit["version"]
            self._upsert = UpsertSpec(**commit["upsert"])
            self._layers = [_Layer(*layer) for layer in commit["layers"]]
        elif upsert is None:
            raise FileNotFoundError(f"No table at {path}")

    @property
    def stored_rows(self) -> int:
        """The total row count across all layers, before merging by key."""
        return sum(layer.rows for layer in self._layers)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        rows = self._scan(self._spark, [layer.folder for layer in self._layers])
        return self._upsert.apply(rows) if len(self._layers) > 1 else rows

    def look_up(self, wanted: DataFrame) -> DataFrame:
        """Return the rows matching the keys in ``wanted``, scanning only the buckets for those keys."""
        max_buckets = max((layer.buckets for layer in self._layers), default=1)
        bucket_ids = (
            wanted.select(self._upsert.bucket(max_buckets)).distinct().collect()
            if max_buckets > 1
            else [[0]]
        )
        folders = []
        for layer in self._layers:
            required_buckets = {
                f"bucket={bucket_id % layer.buckets}" for (bucket_id,) in bucket_ids
            }
            existing_buckets = HadoopDirectory(
                self._spark, f"{self._data.path}/{layer.folder}"
            ).names()
            folders += [
                f"{layer.folder}/{name}"
                for name in required_buckets.intersection(existing_buckets)
            ]
        join_keys = list(self._upsert.found_by or self._upsert.key)
        return self._upsert.apply(
            self._scan(wanted.sparkSession, folders).join(
                wanted, join_keys, "left_semi"
            )
        )

    def unused_folders(self) -> list[str]:
        """List data directories the latest commit does not reference, for cleanup while no job is running."""
        unreferenced = set(self._data.names()) - {
            layer.folder for layer in self._layers
        }
        return [f"{self._data.path}/{name}" for name in sorted(unreferenced)]

    def merge(self, changes_df: DataFrame, version: int) -> None:
        """Upsert ``changes_df`` as ``version``. Do nothing if the table is already at or past that version."""
        if version <= self.version:
            return
        previous_layers = self._layers
        layers = list(self._layers)
        changes_df = self._upsert.apply(changes_df).persist()
        try:
            if row_count := changes_df.count():
                to_compact = []
                while layers and layers[-1].rows < 2 * row_count:
                    row_count += layers[-1].rows
                    to_compact.append(layers.pop().folder)
                union_df = changes_df.union(
                    self._scan(changes_df.sparkSession, to_compact)
                )
                with size_partitions_for(changes_df.sparkSession, row_count):
                    layers.append(
                        self._write(
                            self._upsert.apply(union_df) if to_compact else changes_df,
                            row_count,
                        )
                    )
        finally:
            changes_df.unpersist()
        commit = {"version": version, "upsert": asdict(self._upsert), "layers": layers}
        self._commits.publish(f"{version:020d}.json", json.dumps(commit))
        self.version, self._layers = version, layers
        # Retain the previous version for in-flight readers.
        self._data.release(keep=[layer.folder for layer in previous_layers + layers])

    def _write(self, rows: DataFrame, max_rows: int) -> _Layer:
        name = generate_unique_name()
        bucket_count = min(1 << (max_rows // BUCKET_ROWS).bit_length(), MAX_PARTITIONS)
        bucketed_df = rows.withColumn("bucket", self._upsert.bucket(bucket_count))
        if bucket_count > 1:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(self._data.claim(name))
        return _Layer(name, self._scan(rows.sparkSession, [name]).count(), bucket_count)

    def _scan(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        schema = self._upsert.schema
        if not paths:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
