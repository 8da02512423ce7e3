"""Run this package's Arrow functions on executors that do not have it installed."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from eventlens.folders import HadoopDirectory
from eventlens.llm.arrays import slice_by_bytes
from eventlens.session import new_scratch_path, generate_unique_name

# Small enough for the arrays built from a batch of texts to fit in the CPU cache.
BATCH_BYTES = 1 << 18

# Spark's default 64 MB batches are copied several times off-heap, in both the JVM and Python, per running task.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 1 << 22

_library_distributed_to = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Distribute the library to the executors via the shared scratch directory, once per application.

    Also limits Arrow batches to ``TRANSFER_BYTES``, unless the session already configures a limit.
    """
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)
    sc = spark.sparkContext
    if sc in _library_distributed_to:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(
            resources.files("eventlens"), "eventlens"
        ):
            archive.writestr(name, source)
    directory = HadoopDirectory(spark, new_scratch_path(spark, "library"))
    name = f"eventlens-{generate_unique_name()}.zip"
    directory.publish(name, zip_buffer.getvalue())
    sc.addPyFile(f"{directory.path}/{name}")
    _library_distributed_to.add(sc)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sized_by: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to record batches, each with about ``batch_bytes`` in the column ``sized_by``."""
    distribute_library(df.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in (
                slice_by_bytes(batch[sized_by], batch_bytes)
                if sized_by
                else [slice(None)]
            ):
                yield func(batch[batch_slice])

    return df.mapInArrow(apply, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``batch_bytes`` of text at a time."""
    distribute_library(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in slice_by_bytes(texts, batch_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
