"""Tests that table writes are idempotent, recover from failures and delete only files they own."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from eventlens import session
from eventlens.folders import HadoopDirectory, Workspace
from eventlens.plans import refresh, refresh_sql, words
from eventlens.plans.shared_sql import build_revenue_sql
from eventlens.sources.layered import LayeredTable
from eventlens.sources.tables import (
    append_batch,
    read_table_or_empty,
    read_table,
    route_batch,
    write_table,
)
from eventlens.sources.versioned import VersionedTable
from tests.tables import assert_matches_sql, at, line, collect_sorted_rows, write_tables


def make_numbers_table(spark, path):
    return VersionedTable(spark, str(path), "id BIGINT", "id div 10")


def fail_to_publish(*_):
    raise ConnectionError("stopped before the commit")


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_numbers_table(spark, tmp_path)
    table.merge(spark.range(8, 12), 0, DataFrame.union)
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        make_numbers_table(spark, tmp_path).merge(
            spark.range(12, 13), 1, DataFrame.union
        )

    current_df = VersionedTable(spark, str(tmp_path)).read()
    assert collect_sorted_rows(current_df) == [(n,) for n in range(8, 13)]
    unchanged_files = initial_files & set(current_df.inputFiles())
    assert unchanged_files == {file for file in initial_files if "/part=0/" in file}
    assert set(table.read_around(spark.range(1)).inputFiles()) == unchanged_files


def test_merge_drops_empty_partitions(spark, tmp_path):
    table = make_numbers_table(spark, tmp_path)
    table.merge(spark.range(9, 11), 0, DataFrame.subtract)
    table.merge(spark.range(10, 11), 1, DataFrame.subtract)
    assert collect_sorted_rows(table.read()) == [(9,)]


def test_cleanup_deletes_old_versions_from_current_run_only(spark, tmp_path):
    make_numbers_table(spark, tmp_path).merge(spark.range(1), 0, DataFrame.union)
    previous_run_dirs = set((tmp_path / "data").iterdir())
    table = make_numbers_table(spark, tmp_path)
    for version in range(1, 5):
        table.merge(spark.range(version, version + 1), version, DataFrame.union)

    remaining_dirs = set((tmp_path / "data").iterdir())
    assert previous_run_dirs < remaining_dirs
    assert len(remaining_dirs) == 3
    assert previous_run_dirs < set(map(Path, table.unused_folders())) < remaining_dirs
    assert table.read().count() == 5


def test_overwrite_backs_up_existing_table(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers/notes.txt").write_text("not ours")
    assert collect_sorted_rows(
        write_table(spark.range(1), str(tmp_path), "numbers")
    ) == [(0,)]
    assert [file.read_text() for file in tmp_path.glob("_replaced/*/numbers/*")] == [
        "not ours"
    ]


@pytest.mark.parametrize("add", [append_batch, partial(route_batch, split_by="parity")])
def test_retried_batch_fully_overwrites_previous_attempt(spark, tmp_path, add):
    for batch_id, start_id, end_id in [(0, 0, 2), (1, 2, 4), (1, 4, 5)]:
        batch_df = spark.range(start_id, end_id).selectExpr("id", "id % 2 AS parity")
        add(batch_df, str(tmp_path), batch_id)
    assert collect_sorted_rows(
        read_table_or_empty(spark, str(tmp_path), batch_df.schema)
    ) == [(0, 0), (1, 1), (4, 0)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path))


def test_interrupted_fare_merge_can_be_retried(spark, awkward, monkeypatch, tmp_path):
    output = str(tmp_path)
    lines = read_table(spark, awkward, "fare_lines")
    refresh.create_fare_table(read_table(spark, awkward, "taxi_fares"), output)
    initial_rows = collect_sorted_rows(LayeredTable(spark, f"{output}/fares").read())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopDirectory, "publish", fail_to_publish)
        refresh.merge_fare_lines(lines, output)
    assert (
        collect_sorted_rows(LayeredTable(spark, f"{output}/fares").read())
        == initial_rows
    )

    merged = refresh.merge_fare_lines(lines, output)
    assert_matches_sql(merged, awkward, refresh_sql.MERGED_FARES)
    remerged = refresh.merge_fare_lines(lines, output)
    assert collect_sorted_rows(remerged.drop("merge_result")) == collect_sorted_rows(
        merged.drop("merge_result")
    )


def test_daily_refresh_handles_reruns_failures_and_multi_day_catch_up(
    spark, awkward, monkeypatch, tmp_path
):
    output = str(tmp_path)
    fares = read_table(spark, awkward, "taxi_fares")
    first_day = date(2024, 3, 9)
    for day in (first_day - timedelta(days=1), first_day, first_day):
        refresh.refresh_revenue(fares, output, day)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopDirectory, "publish", fail_to_publish)
        refresh.refresh_revenue(fares, output, first_day + timedelta(days=1))
    for day in (first_day + timedelta(days=5), first_day):
        refresh.refresh_revenue(fares, output, day)

    assert_matches_sql(
        refresh.read_revenue_changes(spark, output),
        awkward,
        refresh_sql.REVENUE_CHANGE_LOG,
    )
    expected_sql = (
        f"SELECT window_end, driver_id, total FROM {build_revenue_sql('taxi_fares')}"
    )
    assert_matches_sql(
        VersionedTable(spark, f"{output}/revenue").read(), awkward, expected_sql
    )


def test_backfill_overwrites_only_affected_windows(spark, tmp_path):
    initial_input = write_tables(
        tmp_path / "a", text_lines=[line(at(1), "old both"), line(at(2), "kept")]
    )
    backfill_input = write_tables(tmp_path / "b", text_lines=[line(at(1), "new both")])
    words.word_counts(spark, initial_input, str(tmp_path))
    counts = words.word_counts(spark, backfill_input, str(tmp_path))
    assert collect_sorted_rows(counts.groupBy("word").sum("cnt")) == [
        ("both", 6),
        ("kept", 6),
        ("new", 6),
    ]


def test_intermediate_tables_are_stored_in_shared_dir_until_replaced(spark):
    workspace = Workspace(spark, "test")
    initial_df = workspace.save(spark.range(3))
    file = Path(initial_df.inputFiles()[0].removeprefix("file:"))
    assert file.is_relative_to(session.get_shared_dir(spark).removeprefix("file:"))

    assert workspace.save(initial_df.where("id > 0"), replacing=initial_df).count() == 2
    assert not file.exists()


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_DIR", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_dir(spark)
