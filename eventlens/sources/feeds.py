"""Parsing and validation of the raw fare and ride feeds (CSV with no header or quoting)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, struct

from eventlens.functions import fields
from eventlens.functions.clock import MILLISECOND, period_number
from eventlens.sources.text_files import read_lines

INVALID_RECORD_PREFIX = "Invalid record: "

OnError = Literal["fail", "skip"]


class InvalidRecordError(ValueError):
    """Raised in strict mode when a line does not match its feed layout."""


class FieldType(NamedTuple):
    """A field's parser, its SQL type, and the rejection reason used when parsing fails."""

    read: Callable[[str], Column]
    sql_type: str
    reason: str


ID = FieldType(fields.identifier, "BIGINT", "number")
COUNT = FieldType(fields.small_count, "SMALLINT", "number")
AMOUNT = FieldType(fields.amount, "DECIMAL(12,2)", "number")
COORDINATE = FieldType(fields.coordinate, "DOUBLE", "number")
TIME = FieldType(fields.time, "TIMESTAMP_NTZ", "time")
TAG = FieldType(fields.start_tag, "BOOLEAN", "tag")
TEXT = FieldType(fields.free_text, "STRING", "text")


@dataclass(frozen=True)
class FeedLayout:
    """A feed's fields in file order, and their mapping to record columns."""

    feed: str
    fields: dict[str, FieldType]
    # SQL expressions for columns that are not copied directly from the field of the same name.
    derived: dict[str, str]
    event_time: str

    @property
    def schema(self) -> str:
        """The record schema as a DDL string."""
        return ", ".join(
            f"{name} {field_type.sql_type}" for name, field_type in self.fields.items()
        )


FARES = FeedLayout(
    feed="fare",
    fields={
        "ride_id": ID,
        "taxi_id": ID,
        "driver_id": ID,
        "start_time": TIME,
        "payment_type": TEXT,
        "tip": AMOUNT,
        "tolls": AMOUNT,
        "total_fare": AMOUNT,
    },
    derived={},
    event_time="start_time",
)

RIDES = FeedLayout(
    feed="ride",
    fields={
        "ride_id": ID,
        "is_start": TAG,
        "start_time": TIME,
        "end_time": TIME,
        "start_lon": COORDINATE,
        "start_lat": COORDINATE,
        "end_lon": COORDINATE,
        "end_lat": COORDINATE,
        "passenger_cnt": COUNT,
        "taxi_id": ID,
        "driver_id": ID,
    },
    # END lines list the end time first, so swap the two timestamps.
    derived={
        "start_time": "if(is_start, start_time, end_time)",
        "end_time": "if(is_start, end_time, start_time)",
    },
    event_time="if(is_start, start_time, end_time)",
)

LAYOUTS = (FARES, RIDES)


def parse_feed_lines(lines_df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Parse each ``line``, adding the typed record columns, ``field_no`` and ``reason``.

    ``reason`` is null for a valid line. It is ``field_count`` if the number of fields is wrong after
    dropping trailing empty ones. Otherwise it is the rejection reason of the first invalid field,
    and ``field_no`` is that field's 1-based position.
    """
    field_count = len(layout.fields)
    parsed_columns = [
        field_type.read(f"get(_fields, {i})").alias(name)
        for i, (name, field_type) in enumerate(layout.fields.items())
    ]
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN {i}L" for i, name in enumerate(layout.fields, 1)
    )
    reasons = ", ".join(
        f"'{field_type.reason}'" for field_type in layout.fields.values()
    )
    # Single-row generators (explode, inline) evaluate the split and each field only once. With plain
    # projections, predicate pushdown would re-evaluate them for every reference in a later filter.
    split_expr = f"split(trim(TRAILING ',' FROM line), ',', {field_count + 1})"
    return (
        lines_df.selectExpr("*", f"explode(array({split_expr})) AS _fields")
        .select("*", inline(array(struct(*parsed_columns))))
        .selectExpr(
            "*",
            f"CASE WHEN size(_fields) != {field_count} THEN NULL {null_checks} END AS field_no",
        )
        .selectExpr(
            *lines_df.columns,
            *(f"{layout.derived.get(name, name)} AS {name}" for name in layout.fields),
            f"if(size(_fields) = {field_count}, elt(INT(field_no), {reasons}), 'field_count') AS reason",
            "field_no",
        )
    )


def validate_records(
    lines_df: DataFrame, layout: FeedLayout, on_error: OnError = "fail"
) -> DataFrame:
    """Parse lines into typed records. Invalid lines fail the job or are skipped, per ``on_error``."""
    predicate = {
        "fail": f"if(reason IS NULL, true, raise_error(concat('{INVALID_RECORD_PREFIX}', line)))",
        "skip": "reason IS NULL",
    }[on_error]
    return (
        parse_feed_lines(lines_df, layout)
        .where(predicate)
        .drop("line", "reason", "field_no")
    )


def find_first_error(parsed_df: DataFrame) -> InvalidRecordError | None:
    """Return the first error in :func:`parse_feed_lines` output by file and line number, or None."""
    row = parsed_df.where("reason IS NOT NULL").orderBy("file_name", "line_no").first()
    if row is None:
        return None
    return InvalidRecordError(
        f"{INVALID_RECORD_PREFIX}{row.line} ({row.file_name}:{row.line_no})"
    )


def with_event_time(records_df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Add the ``event_time`` timestamp and its value in epoch milliseconds, ``event_ms``."""
    return records_df.withColumns(
        {
            "event_time": expr(layout.event_time),
            "event_ms": period_number(layout.event_time, MILLISECOND),
        }
    )


def read_fares(
    spark: SparkSession, path: str, streaming: bool = False, on_error: OnError = "fail"
) -> DataFrame:
    """Read the files under ``path`` as typed fare records with event time columns."""
    lines_df = read_lines(spark, path, streaming)
    return with_event_time(validate_records(lines_df, FARES, on_error), FARES)


def read_rides(
    spark: SparkSession, path: str, streaming: bool = False, on_error: OnError = "fail"
) -> DataFrame:
    """Read the files under ``path`` as typed ride events with event time columns."""
    lines_df = read_lines(spark, path, streaming)
    return with_event_time(validate_records(lines_df, RIDES, on_error), RIDES)
