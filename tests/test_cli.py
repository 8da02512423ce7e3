"""Tests for CLI job dispatch and error reporting."""

import pytest

from eventlens import cli
from eventlens.plans import reconciliation_sql
from eventlens.sources.layered import LayeredTable
from tests.tables import (
    assert_matches_sql,
    at,
    land_parquet,
    land_gzip,
    line,
    read_report_lines,
    collect_sorted_rows,
)

FARE_LINE = "1,10,100,2013-01-01 00:00:00,CSH,1.5,0,12.5"


@pytest.mark.parametrize(
    "command", [[], ["query"], *([name] for name in cli.STREAMING_JOBS)]
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: eventlens" in capsys.readouterr().out


def test_query_writes_result(spark, recorded, tmp_path):
    assert (
        cli.main(["query", "trip_table", "--data", recorded, "--output", str(tmp_path)])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), recorded, reconciliation_sql.TRIPS
    )
    assert (tmp_path / "trips").is_dir()


def test_streaming_job_accepts_input_output_and_checkpoint_paths(spark, tmp_path):
    input_dir = land_parquet(tmp_path / "in", "text_lines", [line(at(), "b a b")])
    path_args = [
        "--lines",
        input_dir,
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/state",
    ]
    assert cli.main(["rank-words", *path_args, "--final"]) == 0
    first_window = [
        text
        for text in read_report_lines(tmp_path / "out/report")
        if "00:00:10" in text
    ]
    assert first_window == [
        "2024-03-10 00:00:10 word: b count: 2",
        "2024-03-10 00:00:10 word: a count: 1",
    ]


def test_loads_and_merges_landed_files(spark, tmp_path):
    path_args = [
        "--files",
        land_gzip(tmp_path / "in", "a.gz", [FARE_LINE]),
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["load-feed", "fare", *path_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/fare_feed/status=loaded").count() == 1
    assert cli.main(["merge-fares", *path_args]) == 0
    assert collect_sorted_rows(
        LayeredTable(spark, f"{tmp_path}/fares").read(), "total_fare"
    ) == [(12.5,)]


def test_refreshes_revenue_through_given_date(spark, recorded, tmp_path):
    args = ["--data", recorded, "--output", str(tmp_path), "--through", "2024-02-26"]
    assert cli.main(["refresh-revenue", *args]) == 0
    assert [path.name for path in tmp_path.glob("changes/load_date=*")] == [
        "load_date=2024-02-26"
    ]


def test_strict_load_exits_with_error_on_invalid_record(spark, tmp_path, capsys):
    # Synthetic malformed record.
    input_dir = land_gzip(tmp_path / "in", "a.gz", ["cut,off"])
    path_args = [
        "--fares",
        input_dir,
        "--rides",
        input_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main(["load-strictly", *path_args]) == 1
    assert "Invalid record: cut,off" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["rank-drivers", "publish-leaderboards"])
def test_applies_holdout_top_and_window_options(spark, tmp_path, command):
    ts = "2013-01-01 00:00:00"
    fares_dir = land_gzip(
        tmp_path / "fares", "a.gz", [f"{n},1,{n},{ts},CSH,0,0,{n}" for n in (1, 1000)]
    )
    rides_dir = land_gzip(
        tmp_path / "rides",
        "a.gz",
        [f"{n},START,{ts},{ts},,,,,1,1,5" for n in (1, 1000)],
    )
    path_args = [
        "--fares",
        fares_dir,
        "--rides",
        rides_dir,
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/c",
    ]
    assert (
        cli.main(
            [
                command,
                *path_args,
                "--final",
                "--holdout",
                "0",
                "--top",
                "1",
                "--window",
                "60",
            ]
        )
        == 0
    )
    assert read_report_lines(tmp_path / "out/report") == [
        "driverId: 1000 total：1000.00 at 2013-01-01 00:01:00"
    ]
