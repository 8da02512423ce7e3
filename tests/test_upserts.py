"""Tests that upsert I/O scales with the change set and results do not depend on order or batching."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from eventlens.plans import history, history_sql, refresh
from eventlens.sources import layered
from eventlens.sources.layered import LayeredTable, UpsertSpec
from eventlens.sources.tables import read_table
from eventlens.streaming import fleet, words
from eventlens.streaming.runner import Run
from tests.tables import (
    assert_matches_sql,
    at,
    fare,
    land_parquet,
    line,
    collect_sorted_rows,
    count_rows_per_file,
    write_tables,
)

BALANCES_UPSERT = UpsertSpec(
    "id BIGINT, amount BIGINT", ["id"], ["sum(amount) AS amount"], keep="amount != 0"
)
LARGE_ROW_COUNT = 5000


@pytest.fixture
def cost_of(tmp_path, monkeypatch):
    """Return a function that counts the rows an action reads from layered tables and writes to the output directory."""
    scanned_files = set()
    original_scan = LayeredTable._scan

    def spy_scan(table, spark, folders):
        df = original_scan(table, spark, folders)
        scanned_files.update(
            Path(unquote(urlparse(file).path)) for file in df.inputFiles()
        )
        return df

    def measure_io(action):
        initial_row_counts = count_rows_per_file(tmp_path / "out")
        scanned_files.clear()
        action()
        new_row_counts = (
            count
            for file, count in count_rows_per_file(tmp_path / "out").items()
            if file not in initial_row_counts
        )
        return sum(initial_row_counts.get(file, 0) for file in scanned_files), sum(
            new_row_counts
        )

    monkeypatch.setattr(layered, "BUCKET_ROWS", 400)
    monkeypatch.setattr(LayeredTable, "_scan", spy_scan)
    return measure_io


def test_repeated_merges_compact_layers_and_produce_correct_rows(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), BALANCES_UPSERT)
    balances = Counter()
    for version in range(9):
        changes = [(version, 1), (version + 100, 1), (version - 3, -1), (-1, version)]
        for _ in range(2):
            table.merge(
                spark.createDataFrame(changes, BALANCES_UPSERT.schema).coalesce(1),
                version,
            )
        for key, amount in changes:
            balances[key] += amount

    reader = LayeredTable(spark, str(tmp_path))
    assert collect_sorted_rows(reader.read()) == sorted(
        item for item in balances.items() if item[1]
    )
    assert collect_sorted_rows(reader.look_up(spark.range(4, 8))) == [(6, 1), (7, 1)]
    assert len(list((tmp_path / "data").iterdir())) - len(reader.unused_folders()) <= 3


def test_small_word_totals_upsert_writes_only_changed_rows(spark, tmp_path, cost_of):
    def run_batch(numbers):
        lines = land_parquet(
            tmp_path / "in", "text_lines", [line(at(), " ".join(map(str, numbers)))]
        )
        words.track_word_totals(
            spark, lines, Run(f"{tmp_path}/out", f"{tmp_path}/state")
        )

    run_batch(range(LARGE_ROW_COUNT))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LayeredTable, "read", lambda table: None)
        assert cost_of(
            lambda: run_batch(range(LARGE_ROW_COUNT - 15, LARGE_ROW_COUNT + 15))
        ) == (0, 30)
    totals = LayeredTable(spark, f"{tmp_path}/out/word_totals").read()
    assert collect_sorted_rows(totals.groupBy("cnt").count()) == [
        (1, LARGE_ROW_COUNT),
        (2, 15),
    ]


def test_fare_correction_reads_and_writes_few_ledger_and_revenue_rows(
    spark, tmp_path, cost_of, monkeypatch
):
    def run_batch(rows):
        fares = land_parquet(tmp_path / "in", "taxi_fares", rows)
        fleet.track_revenue(spark, fares, Run(f"{tmp_path}/out", f"{tmp_path}/state"))

    monkeypatch.setattr(LayeredTable, "read", lambda table: None)
    run_batch([fare(n, n, at(), driver_id=n) for n in range(LARGE_ROW_COUNT)])
    rows_read, rows_written = cost_of(
        lambda: run_batch([fare(-1, 7, at(0, 1), 99, driver_id=7)])
    )
    assert 0 < rows_read < LARGE_ROW_COUNT / 10 and rows_written == 3


def test_partition_size_stays_bounded_for_large_upsert(
    spark, tmp_path, settings, monkeypatch
):
    partition_sizes = []
    original_merge = LayeredTable.merge

    def spy_merge(table, changes, version):
        partition_sizes.extend(
            size for _, size in changes.groupBy(spark_partition_id()).count().collect()
        )
        original_merge(table, changes, version)

    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("eventlens.session.TASK_ROWS", 2000)
    monkeypatch.setattr(LayeredTable, "merge", spy_merge)
    fares = land_parquet(
        tmp_path / "in",
        "taxi_fares",
        [fare(n, n, at()) for n in range(LARGE_ROW_COUNT)],
    )
    revenue = fleet.track_revenue(
        spark, fares, Run(f"{tmp_path}/out", f"{tmp_path}/state")
    )
    assert collect_sorted_rows(revenue) == [
        (at(0, 30), 1, LARGE_ROW_COUNT, 10 * LARGE_ROW_COUNT),
        (at(1), 1, LARGE_ROW_COUNT, 10 * LARGE_ROW_COUNT),
    ]
    assert max(partition_sizes) <= 2000


def test_small_upsert_does_not_rewrite_fare_table(spark, tmp_path, cost_of):
    tables = write_tables(
        tmp_path,
        taxi_fares=[fare(n, n, at()) for n in range(LARGE_ROW_COUNT)],
        fare_lines=[
            {"file_name": "a.gz", "line_no": 1, "line": f"7,1,5,{at()},CSH,0,0,8"}
        ],
    )
    refresh.create_fare_table(
        read_table(spark, tables, "taxi_fares"), f"{tmp_path}/out"
    )
    _, rows_written = cost_of(
        lambda: refresh.merge_fare_lines(
            read_table(spark, tables, "fare_lines"), f"{tmp_path}/out"
        )
    )
    assert rows_written == 2


def test_initial_load_does_not_override_earlier_upsert(spark, recorded, tmp_path):
    refresh.merge_fare_lines(read_table(spark, recorded, "fare_lines"), str(tmp_path))
    refresh.create_fare_table(read_table(spark, recorded, "taxi_fares"), str(tmp_path))
    expected = refresh.fare_table_merge(spark, recorded).drop("merge_result")
    assert collect_sorted_rows(
        LayeredTable(spark, f"{tmp_path}/fares").read(), *expected.columns
    ) == collect_sorted_rows(expected)


def test_fare_history_load_is_order_independent_and_idempotent(
    spark, awkward, tmp_path
):
    fares = read_table(spark, awkward, "taxi_fares")
    for parity in (1, 0):
        versions = history.load_fare_history(
            fares.where(f"abs(fare_id % 2) = {parity}"), str(tmp_path)
        )
    assert_matches_sql(versions, awkward, history_sql.FARE_VERSIONS)

    initial_row_counts = count_rows_per_file(tmp_path / "fare_history")
    history.load_fare_history(fares, str(tmp_path))
    assert count_rows_per_file(tmp_path / "fare_history") == initial_row_counts

    as_of_sql = f"""SELECT ride_id, total_fare FROM taxi_fares WHERE ride_id IS NOT NULL AND arrived_at <= '{at(2)}'
        QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at DESC, fare_id DESC) = 1"""
    assert_matches_sql(
        history.get_fares_as_of(versions, at(2)).select("ride_id", "total_fare"),
        awkward,
        as_of_sql,
    )
