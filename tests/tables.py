"""Helpers for creating test tables and files, and comparing results against DuckDB."""

import gzip
import uuid
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TIME = pa.timestamp("us")
TEXT = pa.string()
MONEY = pa.decimal128(12, 2)
LINE_COLUMNS = {"file_name": TEXT, "line_no": ID, "line": TEXT}
COLUMNS = {
    "taxi_fares": {
        **dict.fromkeys(["fare_id", "ride_id", "taxi_id", "driver_id"], ID),
        **dict.fromkeys(["arrived_at", "start_time"], TIME),
        **dict.fromkeys(["tip", "tolls", "total_fare"], MONEY),
        "payment_type": TEXT,
    },
    "ride_events": {
        **dict.fromkeys(["event_id", "ride_id", "taxi_id", "driver_id"], ID),
        **dict.fromkeys(["arrived_at", "start_time", "end_time"], TIME),
        **dict.fromkeys(["start_lon", "start_lat", "end_lon", "end_lat"], pa.float64()),
        "is_start": pa.bool_(),
        "passenger_cnt": pa.int16(),
    },
    "fare_lines": LINE_COLUMNS,
    "ride_lines": LINE_COLUMNS,
    "text_lines": {"line_id": ID, "arrived_at": TIME, "sender": TEXT, "line": TEXT},
    "documents": {"doc_id": ID, "text": TEXT},
}

SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
MIDNIGHT = datetime(2024, 3, 10)


def at(hours=0, minutes=0, seconds=0, microseconds=0):
    """Return the timestamp at the given offset from ``MIDNIGHT``."""
    offset = timedelta(
        hours=hours, minutes=minutes, seconds=seconds, microseconds=microseconds
    )
    return MIDNIGHT + offset


def fare(fare_id, ride_id, arrived_at, total=10, **columns):
    """Build a fare row. ``driver_id`` defaults to 1 and ``start_time`` to ``arrived_at``."""
    row = {
        "fare_id": fare_id,
        "ride_id": ride_id,
        "arrived_at": arrived_at,
        "driver_id": 1,
    }
    return {**row, "start_time": arrived_at, "total_fare": Decimal(total), **columns}


def start(event_id, ride_id, arrived_at, **columns):
    """Build a ride start event. ``start_time`` defaults to ``arrived_at``."""
    row = {"event_id": event_id, "ride_id": ride_id, "arrived_at": arrived_at}
    return {**row, "is_start": True, "start_time": arrived_at, **columns}


def end(event_id, ride_id, arrived_at, **columns):
    """Build a ride end event. ``end_time`` defaults to ``arrived_at``."""
    row = {"event_id": event_id, "ride_id": ride_id, "arrived_at": arrived_at}
    return {**row, "is_start": False, "end_time": arrived_at, **columns}


def line(arrived_at, text):
    """Build a ``text_lines`` row."""
    return {"line_id": 1, "arrived_at": arrived_at, "line": text}


def write_tables(data_dir, **rows_by_table):
    """Write all tables to ``data_dir``. Omitted tables are empty and omitted columns are null."""
    for table in COLUMNS:
        _write(Path(data_dir, f"{table}.parquet"), table, rows_by_table.get(table, []))
    return str(data_dir)


def read_rows(data_dir, table):
    """Read a table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def land_parquet(landing_dir, table, rows):
    """Atomically write a Parquet file to a landing directory."""
    file_name = f"{uuid.uuid4().hex}.parquet"
    _write(Path(landing_dir, f".{file_name}"), table, rows)
    Path(landing_dir, f".{file_name}").rename(Path(landing_dir, file_name))
    return str(landing_dir)


def land_gzip(landing_dir, file_name, lines):
    """Write a gzipped feed file to a landing directory."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    Path(landing_dir, file_name).write_bytes(
        gzip.compress("".join(f"{text}\n" for text in lines).encode())
    )
    return str(landing_dir)


def count_rows_per_file(directory):
    """Return the row count of each Parquet part file under ``directory``."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    }


def read_report_lines(report_dir):
    """Read the lines of all part files under ``report_dir``, in path order."""
    files = sorted(Path(report_dir).rglob("part-*"))
    return [
        text for file in files for text in file.read_text(encoding="utf-8").splitlines()
    ]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the tables in ``data_dir``."""
    conn = duckdb.connect()
    for table in COLUMNS:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return conn.execute(sql)


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same schema and rows as the result of ``sql``, ignoring row order."""
    cursor = run_sql(data_dir, sql)
    sql_types = [(name, str(dtype).lower()) for name, dtype, *_ in cursor.description]
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_types
    ]
    actual = Counter(map(tuple, df.collect()))
    expected = Counter(cursor.fetchall())
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        actual == expected
    ), f"{data_dir}: unexpected: {extra[:3]}, missing: {missing[:3]}"


def _write(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(COLUMNS[table])), path)
