"""Run batch operators on a stream, persisting state tables between micro-batches.

This is for logic that Spark's stateful operators cannot express without sending a hot key to one task.
Each state row is written once, by the micro-batch that creates it, and indexed by the time at which it
will be needed. Later micro-batches read only the files that overlap the requested time range, so a
backlog adds no processing cost until it is due.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod
from pyspark.sql.types import StructType, TimestampNTZType

from eventlens.folders import HadoopDirectory
from eventlens.functions.clock import MICROSECOND, period_number, period_start
from eventlens.operators import ordered
from eventlens.session import concurrently, shuffle_partitions
from eventlens.sources.tables import (
    append_batch,
    create_empty_df,
    route_batch,
    write_report,
)
from eventlens.streaming.runner import (
    END_OF_INPUT,
    Run,
    read_batch_watermark,
    run_batches,
    warn_of_late_rows,
)

# Epoch microseconds, more than ten thousand years before the epoch.
MIN_WATERMARK = -(2**59)

_STATE_FILE = "_handover.json"

# The value that state rows are indexed by: a timestamp in epoch microseconds, or a name.
Position = int | str


class _StateSegment(NamedTuple):
    """Metadata for the rows that one step added to a state table."""

    step: int
    name: str
    first: Position
    last: Position


class Step:
    """Context for one micro-batch: restores earlier state and commits queued writes on successful exit.

    ``notes`` holds a few JSON-serializable values passed to the next step, which may belong to a later run.
    """

    def __init__(
        self, spark: SparkSession, output: str, carried: HadoopDirectory, number: int
    ) -> None:
        self.number = number
        self._spark = spark
        self._output = output
        self._carried = carried
        state = (
            json.loads(carried.read(f"{number - 1}/{_STATE_FILE}")) if number else {}
        )
        self.notes = state.get("notes", {})
        self._taken_over = [
            _StateSegment(*segment) for segment in state.get("kept", [])
        ]
        self._handed_on = set(self._taken_over)
        self._folder = carried.claim(str(number))
        self._cached: list[DataFrame] = []
        self._writes: list[Callable[[], object]] = []

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until the step ends."""
        self._cached.append(df.persist())
        return df

    def compute(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` eagerly so that concurrent writes do not each compute the uncached partitions."""
        self.cache(df).count()
        return df

    def keep(self, name: str, df: DataFrame, under: str) -> None:
        """Queue an append to the state table ``name``, indexed by the timestamp or string column ``under``."""
        is_timestamp = isinstance(df.schema[under].dataType, TimestampNTZType)
        indexed_df = df.withColumn(
            "_at", period_number(under, MICROSECOND) if is_timestamp else col(under)
        )

        def write_segment() -> None:
            indexed_df.write.parquet(f"{self._folder}/{name}")
            written_df = self._spark.read.schema(indexed_df.schema).parquet(
                f"{self._folder}/{name}"
            )
            first, last = written_df.selectExpr("min(_at)", "max(_at)").first()
            if first is not None:
                self._handed_on.add(_StateSegment(self.number, name, first, last))

        self._writes.append(write_segment)

    def recall(
        self,
        name: str,
        schema: StructType,
        start: Position,
        end: Position | None = None,
    ) -> DataFrame:
        """Read earlier steps' state rows in ``[start, end)``, evicting segments that end before ``start``."""
        segments = {segment for segment in self._taken_over if segment.name == name}
        expired = {segment for segment in segments if segment.last < start}
        self._handed_on -= expired
        batch_ids = sorted(
            segment.step
            for segment in segments - expired
            if end is None or segment.first < end
        )
        if not batch_ids:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(
            StructType(list(schema)).add("_at", _infer_sql_type(start))
        )
        state_df = reader.parquet(
            *(f"{self._carried.path}/{batch_id}/{name}" for batch_id in batch_ids)
        )
        state_df = state_df.where(col("_at") >= start)
        return (state_df if end is None else state_df.where(col("_at") < end)).drop(
            "_at"
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Queue an append of ``df`` to the table ``<output>/<name>``."""
        path = f"{self._output}/{name}"
        self._writes.append(lambda: append_batch(df, path, self.number))

    def route(self, name: str, df: DataFrame, split_by: str) -> None:
        """Queue an append of ``df`` to ``<output>/<name>``, partitioned by the column ``split_by``."""
        path = f"{self._output}/{name}"
        self._writes.append(lambda: route_batch(df, path, self.number, split_by))

    def report(self, df: DataFrame, section_cols: Sequence[str]) -> None:
        """Queue an append of ranked report lines to the text files under ``<output>/report``."""
        self._writes.append(
            lambda: write_report(df, self._output, section_cols, self.number)
        )

    def __enter__(self) -> Step:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._finish()
        finally:
            for df in reversed(self._cached):
                df.unpersist()

    def _finish(self) -> None:
        if self._writes:
            concurrently(self._spark, lambda write: write(), self._writes)
        state = {"notes": self.notes, "kept": sorted(self._handed_on)}
        HadoopDirectory(self._spark, self._folder).publish(
            _STATE_FILE, json.dumps(state)
        )
        # Spark only ever replays the latest micro-batch, which needs only the state it started with.
        retained_batch_ids = [segment.step for segment in self._taken_over] + [
            self.number - 1,
            self.number,
        ]
        self._carried.release(keep=map(str, retained_batch_ids))


def run_steps(
    stream_df: DataFrame, run: Run, process: Callable[[Step, DataFrame], None]
) -> None:
    """Run a stream, passing each micro-batch to ``process`` with its :class:`Step`."""
    state_dir = HadoopDirectory(stream_df.sparkSession, f"{run.checkpoint}/carried")

    def process_batch(batch_df: DataFrame, number: int) -> None:
        with Step(batch_df.sparkSession, run.output, state_dir, number) as step:
            process(step, batch_df)

    run_batches(stream_df, run, process_batch)


@dataclass(frozen=True)
class Progress:
    """The arrival-time watermark across all feeds at the ``start`` and ``end`` of a step, in microseconds."""

    start: int
    end: int

    @property
    def before(self) -> Column:
        """The watermark before the step, as a timestamp column."""
        return period_start(f"{self.start}L", MICROSECOND)

    @property
    def now(self) -> Column:
        """The watermark after the step, as a timestamp column."""
        return period_start(f"{self.end}L", MICROSECOND)

    def less(self, span: timedelta) -> Progress:
        """Return this interval shifted back by ``span``."""
        return Progress(
            self.start - span // MICROSECOND, self.end - span // MICROSECOND
        )


def run_by_watermark(
    stream_df: DataFrame, run: Run, process: Callable[[Step, DataFrame, Progress], None]
) -> None:
    """Run a watermarked aggregation, passing finalized rows and watermark progress to ``process``."""

    def process_batch(step: Step, finalized_df: DataFrame) -> None:
        previous_watermark = step.notes.get("watermark", MIN_WATERMARK)
        step.notes["watermark"] = read_batch_watermark(
            stream_df.sparkSession, run, step.number
        )
        process(
            step, finalized_df, Progress(previous_watermark, step.notes["watermark"])
        )

    run_steps(stream_df, run, process_batch)


def run_in_arrival_order(
    stream_df: DataFrame,
    run: Run,
    process: Callable[[Step, DataFrame, Progress], None],
    feeds: Sequence[str] = ("true",),
    key: str | None = None,
) -> None:
    """Run a stream with end markers, buffering rows until the watermark passes their arrival time.

    ``process`` receives the new rows that arrived before ``progress.now``. Later rows are buffered, so
    neither ties across micro-batches nor a lagging feed change a result. ``feeds`` holds one SQL
    predicate identifying each feed in a merged stream.

    Every action on a micro-batch rereads its files. When ``key`` is given, rows get a ``may_be_hot``
    column so that hot key detection can skip a micro-batch that is known to have none.
    """

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        is_record = f"arrived_at < {END_OF_INPUT}"
        is_skewed, earliest, last_record_time, *latest = _summarize_batch(
            batch_df, key, [is_record, *feeds]
        )
        watermarks = step.notes.get("clocks", [MIN_WATERMARK] * len(feeds))
        step.notes["clocks"] = advance_clocks(watermarks, latest)
        progress = Progress(min(watermarks), min(step.notes["clocks"])).less(
            run.disorder
        )
        if has_late_rows := earliest is not None and earliest < progress.start:
            warn_of_late_rows(run)

        records_df = batch_df.where(is_record)
        is_ready = col("arrived_at") < progress.now
        if last_record_time is not None and last_record_time >= progress.end:
            step.keep("held_back", records_df.where(~is_ready), under="arrived_at")
        if has_late_rows or progress.end > progress.start:
            released_df = step.recall(
                "held_back", records_df.schema, progress.start, progress.end
            )
            new_df = records_df.where(is_ready)
            if key:
                released_df = released_df.withColumn("may_be_hot", lit(True))
                new_df = new_df.withColumn("may_be_hot", lit(bool(is_skewed)))
            process(step, released_df.union(new_df), progress)

    run_steps(stream_df, run, process_batch)


def advance_clocks(
    watermarks: Sequence[Position], latest: Sequence[Position | None]
) -> list[Position]:
    """Advance each feed's high watermark to its ``latest`` position, which is ``None`` for an idle feed."""
    return [
        current if new is None else max(current, new)
        for current, new in zip(watermarks, latest, strict=True)
    ]


def _summarize_batch(
    batch_df: DataFrame, key: str | None, predicates: Sequence[str]
) -> Row:
    """Return whether ``key`` is skewed, the earliest arrival time, and the latest one for each predicate.

    Keys are counted in several hash buckets per task, so a bucket's size bounds the row count of its keys.
    If no bucket exceeds twice the average, no key exceeds a task's fair share. Null keys are ignored.
    """
    num_buckets = (
        min(shuffle_partitions(batch_df.sparkSession), ordered.MAX_TASKS)
        * ordered.SEGMENTS_PER_TASK
    )
    key_col = col(key) if key else lit(None)
    bucket_stats_df = batch_df.groupBy(pmod(F.hash(key_col), lit(num_buckets))).agg(
        count(key_col).alias("size"),
        expr("min(arrived_at) AS earliest"),
        *(
            expr(f"max(arrived_at) FILTER (WHERE {predicate}) AS latest_{i}")
            for i, predicate in enumerate(predicates)
        ),
    )
    is_skewed = expr(
        f"max(size) > greatest(2 * sum(size) / {num_buckets}, {ordered.MIN_HOT_ROWS})"
    )
    bounds = ["min(earliest)", *(f"max(latest_{i})" for i in range(len(predicates)))]
    return bucket_stats_df.select(
        is_skewed, *(period_number(bound, MICROSECOND) for bound in bounds)
    ).first()


def _infer_sql_type(position: Position) -> str:
    return "string" if isinstance(position, str) else "long"
