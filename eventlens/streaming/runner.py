"""Shared streaming utilities: sources, watermarks, query lifecycle, checkpoints and end-of-input handling."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.folders import HadoopDirectory
from eventlens.functions.clock import (
    MILLISECOND,
    format_duration,
    from_instant,
    to_instant,
)
from eventlens.session import is_local, generate_unique_name
from eventlens.sources.tables import SCHEMAS, read_table_or_empty

log = logging.getLogger(__name__)

# Sentinel later than any real record. Rows at or after it are end markers; see :func:`with_end_marker`.
END_OF_INPUT = "TIMESTAMP_NTZ '+10001-01-01 00:00:00'"

# These are all defaults; values already set on the session take precedence.
_STREAM_SETTINGS = {
    # Merge a hot key's session windows within each task before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # The jobs load no custom classes, so disable isolation to reuse compiled code across runs.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep partitions small: a task may sort its entire input, which takes ten times the file size.
    "spark.sql.files.maxPartitionBytes": "16m",
}
# On a cluster, state is stored off-heap and checkpointed incrementally.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a POSIX file system a plain rename is atomic, and far cheaper than the default checkpoint manager's.
_POSIX_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_settings_lock = threading.Lock()

_JOB_ID_FILE = "_job_id"

# Polling interval for a running query's progress.
WATCH_SECONDS = 5


@dataclass(frozen=True)
class Run:
    """Configuration for one run of a streaming job. By default it processes the available files and stops.

    Attributes:
        output: Output directory for the job's tables and reports.
        checkpoint: Checkpoint directory from which the next run resumes.
        final: Whether the input has ended, in which case all pending results are emitted too.
        every: Trigger interval. If set, the job keeps running and polls for new files.
        max_files: Maximum number of files per feed and micro-batch.
        disorder: Allowed lateness: how far a row's ``arrived_at`` may lag rows that landed before it.
            It must be the same for all runs that share a checkpoint.
        max_bytes: Approximate maximum bytes per feed and micro-batch, as an alternative to ``max_files``.
    """

    output: str
    checkpoint: str
    final: bool = False
    every: timedelta | None = None
    max_files: int | None = None
    disorder: timedelta = timedelta(0)
    max_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.final and self.every is not None:
            raise ValueError("A run cannot both keep going and be the final one")

    @property
    def trigger(self) -> dict[str, object]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        if self.every is None:
            return {"availableNow": True}
        return {"processingTime": format_duration(self.every)}

    @property
    def source_options(self) -> dict[str, str]:
        """File source options. File age is effectively unlimited, since copies may keep their modification times."""
        limits = {
            "maxFilesPerTrigger": self.max_files,
            "maxBytesPerTrigger": self.max_bytes,
        }
        return {
            "maxFileAge": "36500d",
            **{name: str(limit) for name, limit in limits.items() if limit},
        }


def read_feed(spark: SparkSession, folder: str, table: str, run: Run) -> DataFrame:
    """Stream the Parquet files that land under ``folder``, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(**run.source_options)
    return reader.parquet(folder, recursiveFileLookup=True)


def with_end_marker(feed: DataFrame, run: Run, **column_exprs: str) -> DataFrame:
    """In a final run, add a far-future sentinel row that flushes all pending state.

    Spark has no end-of-input signal; only new rows advance the watermark. The marker's other columns
    are null unless given as SQL expressions in ``column_exprs``.
    """
    marker_dir = _get_end_marker_dir(feed.sparkSession, run)
    if marker_dir.names() and not run.final:
        raise ValueError(
            f"The input of {run.checkpoint} has ended; any further row would be late"
        )
    marker_dir.create()
    marker_rows = (
        feed.sparkSession.readStream.text(marker_dir.path)
        .selectExpr(f"{END_OF_INPUT} + INTERVAL 1 YEAR AS arrived_at")
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in column_exprs.items()))
    )
    return feed.unionByName(marker_rows, allowMissingColumns=True)


def with_watermark(
    feed: DataFrame,
    run: Run,
    time_column: str = "arrived_at",
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Add a watermarked ``event_time`` column derived from ``time_column``.

    The watermark delay is at least a millisecond, so rows that tie with the latest are not treated as late.
    """
    watermark_delay = format_duration(delay + run.disorder + MILLISECOND)
    return feed.withColumn("event_time", to_instant(time_column)).withWatermark(
        "event_time", watermark_delay
    )


def with_arrival_time(df: DataFrame, clock: str | None = None) -> DataFrame:
    """Add ``arrived_at`` from the column named by ``clock``, defaulting to processing time."""
    return df.withColumn(
        "arrived_at", col(clock) if clock else from_instant("current_timestamp()")
    )


def warn_of_late_rows(run: Run) -> None:
    """Log a warning that rows exceeded the allowed lateness."""
    log.warning(
        "Rows landed more than %s out of order, and may be missing from %s",
        run.disorder,
        run.output,
    )


def run_batches(
    stream: DataFrame, run: Run, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Run a stream, passing each micro-batch and its id to ``process_batch``, which must be idempotent."""
    run_queries(
        stream.sparkSession,
        {"query": stream.writeStream.foreachBatch(process_batch)},
        run,
    )


def read_batch_watermark(spark: SparkSession, run: Run, number: int) -> int:
    """Read the watermark of a :func:`run_batches` micro-batch from the offset log, in microseconds.

    Spark logs it before the micro-batch starts, and reuses it if the batch is retried.
    """
    _version, metadata, *_offsets = (
        HadoopDirectory(spark, run.checkpoint)
        .read(f"query/offsets/{number}")
        .splitlines()
    )
    return json.loads(metadata)["batchWatermarkMs"] * 1000


def run_to_table(stream: DataFrame, run: Run, name: str) -> DataFrame:
    """Write a stream to ``<output>/<name>`` with exactly-once semantics, and return the table."""
    spark = stream.sparkSession
    path = f"{run.output}/{name}"
    run_queries(
        spark, {"query": stream.writeStream.format("parquet").option("path", path)}, run
    )
    return read_table_or_empty(spark, path, stream.schema)


def run_queries(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter], run: Run
) -> None:
    """Run named queries concurrently until all terminate. If one fails, the others are stopped."""
    _bind_output_to_checkpoint(spark, run)
    if run.final:
        # With rate limits, drain the backlog first so the marker is not processed ahead of queued files.
        if run.max_files or run.max_bytes:
            _start_and_await_queries(spark, writers, run)
        # Write a new marker each time so that an interrupted final run also completes on retry.
        _get_end_marker_dir(spark, run).publish(generate_unique_name(), "end\n")
    _start_and_await_queries(spark, writers, run)


def _start_and_await_queries(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter], run: Run
) -> None:
    queries: list[StreamingQuery] = []
    with ThreadPoolExecutor(len(writers)) as pool:
        try:
            with _apply_stream_settings(spark, run):
                for name, writer in writers.items():
                    checkpoint_path = f"{run.checkpoint}/{name}"
                    queries.append(
                        writer.trigger(**run.trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
            for future in as_completed(
                pool.submit(_watch, query, run) for query in queries
            ):
                future.result()
        finally:
            for query in queries:
                query.stop()


def _watch(query: StreamingQuery, run: Run) -> None:
    """Wait for a query to terminate, logging a warning whenever its watermark drops rows."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(WATCH_SECONDS)
        # Skip idle progress reports, which carry the id of the next batch.
        batches = [
            batch
            for batch in query.recentProgress
            if batch.batchId > last_batch_id and batch.numInputRows
        ]
        if any(
            state.numRowsDroppedByWatermark
            for batch in batches
            for state in batch.stateOperators
        ):
            warn_of_late_rows(run)
        last_batch_id = max([last_batch_id, *(batch.batchId for batch in batches)])


def _bind_output_to_checkpoint(spark: SparkSession, run: Run) -> None:
    """Refuse an output written under another checkpoint, whose batch numbers would pass for ours."""
    checkpoint_dir = HadoopDirectory(spark, run.checkpoint)
    output_dir = HadoopDirectory(spark, run.output)
    if not checkpoint_dir.has(_JOB_ID_FILE):
        checkpoint_dir.publish(_JOB_ID_FILE, generate_unique_name())
    job_id = checkpoint_dir.read(_JOB_ID_FILE)
    if not output_dir.has(_JOB_ID_FILE):
        output_dir.publish(_JOB_ID_FILE, job_id)
    elif output_dir.read(_JOB_ID_FILE) != job_id:
        raise ValueError(
            f"{run.output} belongs to another checkpoint than {run.checkpoint}"
        )


def _get_end_marker_dir(spark: SparkSession, run: Run) -> HadoopDirectory:
    return HadoopDirectory(spark, f"{run.checkpoint}/end_of_input")


@contextmanager
def _apply_stream_settings(spark: SparkSession, run: Run) -> Iterator[None]:
    """Apply the streaming defaults while queries start and copy them, then restore the session config."""
    settings = dict(_STREAM_SETTINGS)
    if HadoopDirectory(spark, run.checkpoint).is_posix:
        settings.update(_POSIX_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        settings.update(ROCKSDB_STATE)
    with _settings_lock:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in missing_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
