"""Tests for reading and validating raw feed lines. All lines, valid or malformed, are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from eventlens.plans import ingest
from eventlens.sources.feed_store import FeedStore
from eventlens.sources.feeds import (
    FARES,
    RIDES,
    InvalidRecordError,
    parse_feed_lines,
    read_fares,
    read_rides,
)
from eventlens.sources.text_files import read_lines, read_numbered_lines, restore_files
from eventlens.streaming.runner import Run, run_to_table
from tests.tables import land_gzip, collect_sorted_rows

FARE_LINE = "1,10,100,2013-01-01 00:00:00,CSH,1.5,0,12.5"
START = "1,START,2013-01-01 00:00:00,2013-01-01 00:10:00,-74,40.5,,,1,10,100"
END = "1,END,2013-01-01 00:10:00,2013-01-01 00:00:00,-74,40.5,-73.5,41,1,10,100"

# For one field of each type, maps raw input to its expected parsed value (None if rejected).
FIELD_PARSING_CASES = {
    (FARES.feed, "taxi_id", "number"): {
        "+007": 7,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "1": 1,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "",
                " 1",
                "1 ",
                "1.0",
                "1e1",
                "+",
                "\u0661",
                "1\u2028",
            ]
        ),
    },
    (FARES.feed, "start_time", "time"): {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:60"]
        ),
        **dict.fromkeys(
            ["2024-1-1 00:00:00", "2024-01-01T00:00:00", "2024-01-01 00:00:00.5"]
        ),
        **dict.fromkeys(
            ["0000-01-01 00:00:00", " 2024-01-01 00:00:00", "2024-01-01", ""]
        ),
    },
    (FARES.feed, "tip", "number"): {
        "": 0,
        " 1.25E1 ": Decimal("12.50"),
        "-7.125": Decimal("-7.13"),
        "1.005": Decimal("1.01"),
        "0.00499999999999999999999999999999999999999999": 0,
        "+.5": Decimal("0.50"),
        "5.": 5,
        "1e-999999999": 0,
        "0e999999999": 0,
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            ["9999999999.995", "1e2147483647", "NaN", "Infinity", "1.5f", " ", "."]
        ),
        **dict.fromkeys(["1e", "0x10", "1 5", "9" * 5000 + "x"]),
    },
    (RIDES.feed, "is_start", "tag"): {
        "START": True,
        "END": False,
        **dict.fromkeys(["start", "END ", ""]),
    },
    (RIDES.feed, "start_lat", "number"): {
        "": 0.0,
        " -3.64125E2 ": -364.125,
        **dict.fromkeys(["1e999", "NaN", "inf", "1d", " ", "36°24"]),
    },
    (RIDES.feed, "passenger_cnt", "number"): {
        "-32768": -32768,
        "32768": None,
        "": None,
    },
}


def collect_parsed_lines(spark, layout, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line STRING")
    return parse_feed_lines(df, layout).collect()


@pytest.mark.parametrize(("feed", "field", "reason"), FIELD_PARSING_CASES)
def test_parses_fields_strictly(spark, feed, field, reason):
    layout, valid_line = (FARES, FARE_LINE) if feed == FARES.feed else (RIDES, START)
    field_index = list(layout.fields).index(field)
    parts = valid_line.split(",")
    cases = FIELD_PARSING_CASES[feed, field, reason]
    lines = [
        ",".join([*parts[:field_index], text, *parts[field_index + 1 :]])
        for text in cases
    ]

    for (text, value), row in zip(
        cases.items(), collect_parsed_lines(spark, layout, lines), strict=True
    ):
        expected_error = (reason, field_index + 1) if value is None else (None, None)
        assert (row[field], row.reason, row.field_no) == (value, *expected_error), text


def test_checks_field_count_before_reporting_first_invalid_field(spark):
    expected_errors = {
        f"{FARE_LINE},,": (None, None),
        f"{FARE_LINE},, ": ("field_count", None),
        f"{FARE_LINE},{FARE_LINE}": ("field_count", None),
        "x,10,100,2013-01-01 00:00:00,CSH,0,0,": ("field_count", None),
        "": ("field_count", None),
        ",,,,,,,": ("field_count", None),
        "1,10,100,soon,CSH,x,0,8": ("time", 4),
    }
    rows = collect_parsed_lines(spark, FARES, expected_errors)
    assert {row.line: (row.reason, row.field_no) for row in rows} == expected_errors


def test_end_event_parses_first_timestamp_as_end_time(spark, tmp_path):
    rides_df = read_rides(spark, land_gzip(tmp_path, "rides.gz", [START, END]))
    start_time = datetime(2013, 1, 1)
    end_time = datetime(2013, 1, 1, 0, 10)
    assert collect_sorted_rows(
        rides_df, "is_start", "start_time", "end_time", "event_time", "event_ms"
    ) == [
        (False, start_time, end_time, end_time, 1_356_999_000_000),
        (True, start_time, end_time, start_time, 1_356_998_400_000),
    ]


def test_reader_raises_on_invalid_line_unless_on_error_is_skip(spark, tmp_path):
    input_dir = land_gzip(tmp_path, "fares.gz", [FARE_LINE, "cut,off"])
    with pytest.raises(PySparkException, match="Invalid record: cut,off"):
        read_fares(spark, input_dir).count()
    assert read_fares(spark, input_dir, on_error="skip").count() == 1


def test_streaming_read_matches_batch_read(spark, tmp_path):
    input_dir = land_gzip(tmp_path / "in", "fares.gz", [FARE_LINE, FARE_LINE])
    config = Run(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    streamed_df = run_to_table(
        read_fares(spark, input_dir, streaming=True), config, "fares"
    )
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        read_fares(spark, input_dir)
    )


def test_only_lf_and_cr_are_line_terminators(spark, tmp_path):
    (tmp_path / "text").write_bytes(" a\r\nb\rc\u2028d\x0be\n\nf\n".encode())
    lines = [row.line for row in read_lines(spark, str(tmp_path)).collect()]
    assert lines == [" a", "b", "c\u2028d\x0be", "", "f"]


@pytest.mark.parametrize("broadcast_rows", [1000, 2])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, settings, monkeypatch, tmp_path, broadcast_rows
):
    monkeypatch.setattr("eventlens.operators.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    (tmp_path / "a b+c.csv").write_text("".join(f"{n}\n" for n in range(1, 1001)))
    land_gzip(tmp_path, "z.gz", range(1, 301))

    assert collect_sorted_rows(read_numbered_lines(spark, str(tmp_path))) == [
        (name, n, str(n))
        for name, line_count in [("a b+c.csv", 1000), ("z.gz", 300)]
        for n in range(1, line_count + 1)
    ]


def test_line_numbers_are_stable_when_scan_partitioning_changes(
    spark, settings, tmp_path
):
    for name in "abcd":
        land_gzip(tmp_path, f"{name}.gz", range(1, 4))
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    # Simulate how losing all but one executor affects file scan planning.
    settings({"spark.sql.leafNodeDefaultParallelism": "1"})
    assert collect_sorted_rows(numbered_df) == [
        (f"{name}.gz", n, str(n)) for name in "abcd" for n in range(1, 4)
    ]


def test_large_file_is_spread_across_partitions(spark, tmp_path):
    land_gzip(tmp_path, "small.gz", range(10))
    numbered_df = read_numbered_lines(
        spark, land_gzip(tmp_path, "huge.gz", range(4000))
    )
    partition_counts_df = (
        numbered_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 1000


def test_restored_files_round_trip(spark, tmp_path):
    lines = ["\ufeffmarked", "", " padded ", "券", ""]
    rows = sorted(
        (name, n, text) for name in (".a", "b%20.gz") for n, text in enumerate(lines, 1)
    )
    archive_df = spark.createDataFrame(
        rows, "file_name STRING, line_no BIGINT, line STRING"
    )
    restore_files(archive_df, str(tmp_path))

    assert len(list(tmp_path.rglob("part-*.gz"))) == 2
    assert collect_sorted_rows(read_numbered_lines(spark, str(tmp_path))) == rows


def test_load_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    input_dir = land_gzip(
        tmp_path / "in", "fares.gz", [FARE_LINE, " cut,off ", FARE_LINE]
    )
    for _ in range(2):
        loaded_df = ingest.load_feed(spark, input_dir, FARES, f"{tmp_path}/out")

    assert collect_sorted_rows(loaded_df, "line_no") == [(1,), (3,)]
    quarantined_df = FeedStore(spark, f"{tmp_path}/out", FARES).quarantined()
    assert collect_sorted_rows(quarantined_df) == [
        ("fares.gz", 2, " cut,off ", "field_count", None)
    ]


def test_strict_load_writes_valid_files_before_raising(spark, tmp_path):
    land_gzip(tmp_path / "fares", "clean.gz", [FARE_LINE, FARE_LINE])
    fares_dir = land_gzip(
        tmp_path / "fares", "dirty.gz", [FARE_LINE, "first", "second"]
    )
    rides_dir = land_gzip(tmp_path / "rides", "clean.gz", [START])

    with pytest.raises(
        InvalidRecordError, match=r"Invalid record: first \(dirty.gz:2\)"
    ):
        ingest.load_strictly(spark, fares_dir, rides_dir, f"{tmp_path}/out")
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/clean_fares"), "file_name"
        )
        == [("clean.gz",)] * 2
    )
    assert spark.read.parquet(f"{tmp_path}/out/clean_rides").count() == 1


@pytest.mark.parametrize("pattern", ["", "/", "/d*/*.gz"])
def test_files_with_same_basename_are_validated_independently(spark, tmp_path, pattern):
    land_gzip(tmp_path / "in/d1", "fares.gz", [FARE_LINE])
    land_gzip(tmp_path / "in/d2", "fares.gz", ["made-up junk"])
    files_df = ingest.load_clean_files(
        spark, f"{tmp_path}/in{pattern}", FARES, f"{tmp_path}/out"
    )
    assert collect_sorted_rows(files_df, "file_name", "loaded") == [
        ("d1/fares.gz", 1),
        ("d2/fares.gz", 0),
    ]


def test_file_is_decompressed_only_once(spark, tmp_path):
    numbered_df = read_numbered_lines(
        spark, land_gzip(tmp_path, "a.gz", "xy") + "/a.gz"
    )
    (tmp_path / "a.gz").unlink()
    assert collect_sorted_rows(numbered_df) == [("a.gz", 1, "x"), ("a.gz", 2, "y")]
