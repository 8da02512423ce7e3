"""Read WARC archives (ISO 28500) into a DataFrame with one row per record."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.llm.workers import distribute_library

# Maps output column names to WARC header field names.
WARC_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
HTTP_RESPONSE_SCHEMA = (
    "status INT, headers ARRAY<STRUCT<name: STRING, value: STRING>>, payload BINARY"
)
BATCH_BYTES = 1 << 22
MAX_RECORD_BYTES = 1 << 30

_HEADER_PATTERN = re.compile(r"^([^\s:]+):[ \t]*(.*)", re.MULTILINE)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all archives under ``path``. Each file is read by one task and must fit in its memory."""
    return parse_warc(
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse one or more WARC records, plain or gzipped, from each row's ``content``.

    Returns the ``WARC_FIELDS``, with ``captured_at`` as a UTC ``timestamp_ntz``, plus ``status``,
    ``headers`` and ``payload`` for HTTP responses. For any other record, the payload is the whole block.
    Records are delimited by their Content-Length, so a payload may itself look like an archive.

    Null or empty content yields no records. Missing fields and unparseable dates are null. If an
    archive is corrupt, its remainder is reported as one row with only ``error`` set. Records are not
    deduplicated, and other columns are ignored.
    """
    distribute_library(archives.sparkSession)
    schema = StructType.fromDDL(
        ", ".join(
            [
                *(f"{name} STRING" for name in WARC_FIELDS),
                HTTP_RESPONSE_SCHEMA,
                "error STRING",
            ]
        )
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for content in batch["content"].drop_null():
                for row, size in _iter_records(content.as_py()):
                    rows.append(row)
                    buffered_bytes += size
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    records = archives.select("content").mapInArrow(parse_batches, schema)
    return records.withColumn(
        "captured_at", col("captured_at").try_cast("timestamp_ntz")
    )


def _iter_records(content: bytes) -> Iterator[tuple[tuple, int]]:
    """Yield each record as a row, with its size in bytes."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        while header_block := _read_header_block(stream):
            if not header_block.startswith(b"WARC/"):
                raise ValueError("No record begins here")
            fields = {
                name.lower(): value
                for name, value in _parse_headers(header_block.decode(errors="replace"))
            }
            length = int(fields.get("content-length", "-1"))
            if (
                not 0 <= length <= MAX_RECORD_BYTES
                or len(block := stream.read(length)) < length
            ):
                raise ValueError("The record does not have the length that it states")
            yield (
                *map(fields.get, WARC_FIELDS.values()),
                *_parse_http_response(block),
                None,
            ), len(header_block) + length
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield (*[None] * (len(WARC_FIELDS) + 3), str(error)), len(str(error))


def _read_header_block(stream: BinaryIO) -> bytes:
    """Skip leading blank lines and read up to the next blank line. Return empty bytes at EOF."""
    lines = []
    for line in stream:
        if not line.isspace():
            lines.append(line)
        elif lines:
            break
    return b"".join(lines)


def _parse_http_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]], bytes]:
    status_match = _STATUS_LINE_PATTERN.match(block)
    if not status_match:
        return None, [], block
    header_block, *payload = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
    return (
        int(status_match[1]),
        _parse_headers(header_block.decode("latin-1")),
        b"".join(payload),
    )


def _parse_headers(header_block: str) -> list[tuple[str, str]]:
    if "\n " in header_block or "\n\t" in header_block:
        header_block = _LINE_FOLD_PATTERN.sub(" ", header_block)
    return [
        (name, value.rstrip(" \t\r"))
        for name, value in _HEADER_PATTERN.findall(header_block)
    ]
