"""Tests for streaming output timing and consistent results across batching, restarts and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from eventlens.functions.clock import from_instant
from eventlens.operators.leaderboards import WORD_COUNTS_SCHEMA
from eventlens.operators.text import tokenize
from eventlens.operators.windows import (
    WORD_WINDOW,
    Sliding,
    sliding_count,
    sliding_sum,
    tumbling,
)
from eventlens.plans import words_sql
from eventlens.sources.feed_store import FeedStore
from eventlens.sources.feeds import FARES, InvalidRecordError
from eventlens.sources.tables import read_table_or_empty
from eventlens.streaming import (
    files,
    fleet,
    pairing,
    replay,
    replay_sql,
    runner,
    settlement,
    shipments,
    steps,
    words,
)
from eventlens.streaming.runner import (
    ROCKSDB_STATE,
    Run,
    read_feed,
    run_to_table,
    with_arrival_time,
    with_end_marker,
    with_watermark,
)
from tests.tables import (
    assert_matches_sql,
    at,
    end,
    fare,
    land_parquet,
    land_gzip,
    line,
    read_rows,
    read_report_lines,
    collect_sorted_rows,
    count_rows_per_file,
    start,
)
from tests.test_plans import get_query_plan

FEEDS = ["taxi_fares", "ride_events"]
JOBS = {
    words.count_words: (["text_lines"], replay_sql.WORD_COUNT_REPORT),
    words.rank_words: (["text_lines"], words_sql.TOP_RECENT_COUNTS),
    words.track_word_totals: (["text_lines"], replay_sql.WORD_TOTALS),
    pairing.pair_feeds: (FEEDS, replay_sql.LIVE_PAIRING_OUTCOMES),
    pairing.join_feeds: (FEEDS, replay_sql.FARES_WITH_NEARBY_STARTS),
    pairing.rank_drivers_live: (FEEDS, replay_sql.LIVE_LEADERBOARD),
    fleet.drop_repeated_fares: (["taxi_fares"], replay_sql.DEDUPLICATED_FARES),
    fleet.group_shifts: (["taxi_fares"], replay_sql.DRIVER_SHIFTS),
    fleet.track_revenue: (["taxi_fares"], replay_sql.CORRECTED_REVENUE),
    fleet.alert_on_open_rides: (["ride_events"], replay_sql.OPEN_RIDE_ALERTS),
    fleet.track_taxis: (["ride_events"], replay_sql.TAXI_STATUS),
}


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/output", f"{tmp_path}/checkpoint")


def delete_last_commit(config):
    """Delete the latest commit to simulate a crash between writing a micro-batch and committing it."""
    for commits_dir in Path(config.checkpoint).glob("*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_unaffected_by_batch_boundaries_feed_lag_and_crash(
    spark, awkward, tmp_path, run, job
):
    tables, sql = JOBS[job]
    # A third of each feed shares one arrival time, and some batch boundaries split those rows.
    split_percents = [[0, 50, 70, 100], [0, 0, 85, 100]]
    for batch in range(3):
        for table, boundaries in zip(tables, split_percents, strict=False):
            rows = sorted(read_rows(awkward, table), key=lambda row: row["arrived_at"])
            start_index, end_index = (
                len(rows) * percent // 100 for percent in boundaries[batch : batch + 2]
            )
            land_parquet(tmp_path / table, table, rows[start_index:end_index])
        if batch == 2:
            delete_last_commit(run)
        landing_dirs = [str(tmp_path / table) for table in tables]
        result = job(spark, *landing_dirs, replace(run, final=batch == 2))

    assert_matches_sql(result, awkward, sql)
    if "report" in result.columns:
        report_lines = sorted(read_report_lines(f"{run.output}/report"))
        assert report_lines == [
            text for (text,) in collect_sorted_rows(result, "report")
        ]


@pytest.mark.parametrize(
    "job", [words.count_words, words.rank_words, pairing.join_feeds, fleet.group_shifts]
)
def test_results_match_sql_with_rocksdb_state_store(spark, settings, awkward, job):
    settings(ROCKSDB_STATE)
    tables, sql = JOBS[job]
    assert_matches_sql(
        replay.replay_records(spark, awkward, job, *tables), awkward, sql
    )


def test_windows_are_emitted_on_close_and_flushed_on_final_run(spark, tmp_path, run):
    lines = land_parquet(
        tmp_path / "in",
        "text_lines",
        [line(at(0, 0, 1), "a a"), line(at(0, 0, 11), "b")],
    )
    settings_before = spark.conf.getAll
    words.count_words(spark, lines, run)
    assert sorted(read_report_lines(f"{run.output}/report")) == [
        "2024-03-10 00:00:05 word: a count: 2",
        "2024-03-10 00:00:10 word: a count: 2",
    ]
    for _ in range(2):
        assert words.count_words(spark, lines, replace(run, final=True)).count() == 12
    assert spark.conf.getAll == settings_before
    with pytest.raises(ValueError, match="has ended"):
        words.count_words(spark, lines, run)


def test_word_count_state_retains_only_panes_of_open_windows(spark, tmp_path, run):
    feed = [line(at(), "gone"), line(at(0, 1, 1), "a a"), line(at(0, 1, 11), "b")]
    words.count_words(spark, land_parquet(tmp_path / "in", "text_lines", feed), run)

    checkpoint_dir = f"{run.checkpoint}/query"
    assert spark.read.format("state-metadata").load(checkpoint_dir).count() == 1
    assert collect_sorted_rows(
        spark.read.format("statestore").load(checkpoint_dir), "key.word"
    ) == [("b",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{run.checkpoint}/carried/1/panes"), "word", "cnt"
    ) == [("a", 2)]


@pytest.mark.parametrize("window", [WORD_WINDOW, tumbling(timedelta(seconds=5))])
def test_word_counts_are_complete_after_each_batch_with_edge_cases_and_late_data(
    spark, tmp_path, run, window
):
    batches = [
        [
            line(at(0, 0, 0), "a b"),
            line(at(0, 0, 0), "a b"),
            line(at(0, 0, 5), "a"),
            line(at(0, 0, 11), None),
        ],
        [line(at(0, 0, 10), "a é"), line(at(0, 0, 30), "")],
        [line(at(0, 0, 41), "?!")],
    ]
    for batch in batches:
        late_rows = [] if batch is batches[0] else [line(at(0, 0, 9), "late")]
        counts = words.count_words(
            spark,
            land_parquet(tmp_path / "in", "text_lines", batch + late_rows),
            run,
            window,
        )

        on_time_df = spark.read.parquet(
            land_parquet(tmp_path / "in_time", "text_lines", batch)
        )
        expected = collect_sorted_rows(
            sliding_count(tokenize(on_time_df), ["word"], "arrived_at", window)
        )
        assert collect_sorted_rows(counts.drop("report")) == [
            row for row in expected if row[1] < batch[-1]["arrived_at"]
        ]


def test_resuming_output_with_different_checkpoint_raises(spark, tmp_path, run):
    lines = land_parquet(tmp_path / "in", "text_lines", [line(at(), "a")])
    words.track_word_totals(spark, lines, run)
    with pytest.raises(ValueError, match="another checkpoint"):
        words.track_word_totals(
            spark, lines, replace(run, checkpoint=f"{tmp_path}/other")
        )


@pytest.mark.parametrize(
    ("job", "rows"), [(words.count_words, 18), (words.rank_words, 60)]
)
def test_rate_limited_micro_batches_handle_out_of_order_files(
    spark, tmp_path, run, job, rows
):
    for minute in (4, 2, 0):
        lines = land_parquet(tmp_path / "in", "text_lines", [line(at(0, minute), "a")])
        time.sleep(0.01)
    config = replace(run, final=True, max_files=1, disorder=timedelta(minutes=4))
    assert job(spark, lines, config).count() == rows


@pytest.mark.parametrize("job", [words.count_words, words.rank_words])
def test_logs_warning_for_late_rows(spark, tmp_path, run, caplog, job):
    for minute, is_late in [(5, False), (5, False), (0, True)]:
        job(
            spark,
            land_parquet(tmp_path / "in", "text_lines", [line(at(0, minute), "a")]),
            run,
        )
        assert ("out of order" in caplog.text) == is_late


def test_watermarked_sum_drops_late_rows_from_closed_windows_only(spark, tmp_path, run):
    batches = [[(40, 1), (70, 10)], [(71, 0)], [(45, 100), (5, 1000)]]
    for batch in batches:
        rows = [
            fare(1, 1, at(9), total, start_time=at(0, minute))
            for minute, total in batch
        ]
        config = replace(run, final=batch is batches[-1])
        fares = read_feed(
            spark,
            land_parquet(tmp_path / "in", "taxi_fares", rows),
            "taxi_fares",
            config,
        )
        feed = with_end_marker(with_arrival_time(fares, clock="start_time"), config)
        sums = sliding_sum(
            with_watermark(feed, config), ["driver_id"], "total_fare", "event_time"
        )
        totals = sums.select(from_instant("window_end").alias("window_end"), "total")
        result = run_to_table(totals, config, "sums")
    assert collect_sorted_rows(result) == [(at(1), 1), (at(1, 30), 111), (at(2), 10)]


def test_expired_record_is_emitted_and_evicted_while_others_stay_pending(
    spark, tmp_path, run
):
    feed = [fare(1, 1, at(0)), fare(2, 2, at(0, 20)), fare(3, 3, at(0, 40))]
    fares = land_parquet(tmp_path / "fares", "taxi_fares", feed)
    rides = land_parquet(tmp_path / "rides", "ride_events", [end(1, 9, at(0, 31))])

    assert collect_sorted_rows(pairing.pair_feeds(spark, fares, rides, run)) == [
        (1, None, 1, "unmatched_fare")
    ]
    assert Path(run.output, "pairs/outcome=unmatched_fare").is_dir()
    assert collect_sorted_rows(
        spark.read.parquet(f"{run.checkpoint}/carried/0/waiting"), "ride_id"
    ) == [(2,)]


def test_published_leaderboard_is_immutable(spark, tmp_path, run):
    def run_batch(ride_id, arrived_at, total, advance_to):
        ride_fare = fare(ride_id, ride_id, arrived_at, total, start_time=at(0, 10))
        fares = land_parquet(
            tmp_path / "fares",
            "taxi_fares",
            [ride_fare, fare(-ride_id, None, advance_to)],
        )
        events = [
            start(ride_id, ride_id, arrived_at),
            end(-ride_id, ride_id, advance_to),
        ]
        rides = land_parquet(tmp_path / "rides", "ride_events", events)
        return collect_sorted_rows(
            pairing.rank_drivers_live(spark, fares, rides, run), "window_end", "total"
        )

    assert run_batch(1, at(0, 10), 1, advance_to=at(0, 40)) == [(at(0, 30), 1)]
    assert run_batch(2, at(0, 40), 10, advance_to=at(0, 50)) == [(at(0, 30), 1)]
    # This pair has an on-time arrival timestamp, but lands after its first window was published.
    assert run_batch(3, at(0, 20), 100, advance_to=at(1, 10)) == [
        (at(0, 30), 1),
        (at(1), 111),
    ]
    missed = spark.read.parquet(f"{run.output}/missed")
    assert collect_sorted_rows(missed, "ride_id", "window_end") == [
        (2, at(0, 30)),
        (3, at(0, 30)),
    ]


def test_pairs_and_totals_are_materialized_before_concurrent_writes(
    spark, tmp_path, run, monkeypatch
):
    def get_fully_cached_rdd_ids():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            rdd.id()
            for rdd in storage_info
            if rdd.numCachedPartitions() == rdd.numPartitions()
        }

    initial_rdd_ids = get_fully_cached_rdd_ids()
    cached_counts = []
    concurrently = steps.concurrently

    def spy_concurrently(*args):
        cached_counts.append(len(get_fully_cached_rdd_ids() - initial_rdd_ids))
        return concurrently(*args)

    monkeypatch.setattr(steps, "concurrently", spy_concurrently)
    fare_rows = [
        fare(1, 1, at()),
        fare(1, 1, at()),
        fare(2, 2, at(), driver_id=None),
        fare(3, None, at()),
    ]
    fares = land_parquet(tmp_path / "fares", "taxi_fares", fare_rows)
    rides = land_parquet(
        tmp_path / "rides",
        "ride_events",
        [start(1, 1, at()), start(2, 2, at()), start(3, None, at())],
    )
    leaderboard = pairing.rank_drivers_live(
        spark, fares, rides, replace(run, final=True)
    )

    assert collect_sorted_rows(leaderboard) == [
        (at(0, 30), 1, 1, 10),
        (at(1), 1, 1, 10),
    ]
    assert cached_counts == [2]
    assert get_fully_cached_rdd_ids() <= initial_rdd_ids


def test_open_ride_alert_fires_after_two_hours(spark, tmp_path, run):
    events = [
        start(1, 1, at(0)),
        start(2, 2, at(0)),
        end(3, 2, at(2)),
        start(4, 4, at(1)),
    ]
    rides = land_parquet(
        tmp_path / "rides", "ride_events", [*events, end(5, 1, at(2, 0, 0, 1))]
    )
    alerts = fleet.alert_on_open_rides(spark, rides, run)
    assert collect_sorted_rows(alerts, "event_id", "alert_at") == [(1, at(2))]


def test_delayed_fare_merges_two_shifts(spark, tmp_path, run):
    fares = land_parquet(
        tmp_path / "fares", "taxi_fares", [fare(1, 1, at(0)), fare(2, 2, at(4))]
    )
    assert fleet.group_shifts(spark, fares, run).isEmpty()
    land_parquet(
        fares, "taxi_fares", [fare(3, 3, at(4), start_time=at(2)), fare(4, 4, at(9))]
    )
    assert collect_sorted_rows(fleet.group_shifts(spark, fares, run)) == [
        (1, at(0), at(4), 3, 30)
    ]


def test_correction_retracts_revenue_and_stale_fare_is_ignored(spark, tmp_path, run):
    def run_batch(row):
        revenue = fleet.track_revenue(
            spark, land_parquet(tmp_path / "fares", "taxi_fares", [row]), run
        )
        return collect_sorted_rows(revenue)

    assert run_batch(fare(1, 7, at(1))) == [(at(1, 30), 1, 1, 10), (at(2), 1, 1, 10)]
    corrected = [(at(50, 30), 2, 1, 0), (at(51), 2, 1, 0)]
    assert run_batch(fare(2, 7, at(50), 0, driver_id=2)) == corrected
    assert run_batch(fare(3, 7, at(2), 99)) == corrected


def test_file_job_routes_unpaired_and_invalid_records_to_side_outputs(
    spark, tmp_path, run
):
    def make_fare_line(ride_id, total):
        return f"{ride_id},1,5,2024-03-10 02:10:00,CSH,0,0,{total}"

    def make_start_line(ride_id):
        return f"{ride_id},START,2024-03-10 02:10:00,1970-01-01 00:00:00,,,,,1,1,5"

    fares = land_gzip(
        tmp_path / "fares",
        "b.gz",
        [make_fare_line(1, 99), "", make_fare_line(1000, 99)],
    )
    rides = land_gzip(tmp_path / "rides", "a.gz", map(make_start_line, [1, 1, 2, 1000]))
    assert files.rank_drivers(spark, fares, rides, run) is None
    delete_last_commit(run)
    land_gzip(fares, "a.gz", [make_fare_line(1, 8)])
    files.rank_drivers(spark, fares, rides, replace(run, final=True))

    def read_unpaired(feed_name):
        return collect_sorted_rows(
            spark.read.parquet(f"{run.output}/unpaired_{feed_name}"),
            "ride_id",
            "reason",
        )

    assert read_unpaired("fares") == [(1, "repeat"), (1000, "no_partner")]
    assert read_unpaired("rides") == [(1, "repeat"), (2, "no_partner")]
    assert collect_sorted_rows(
        FeedStore(spark, run.output, FARES).quarantined(), "line_no"
    ) == [(2,)]
    assert sorted(read_report_lines(f"{run.output}/report")) == [
        f"driverId: 5 total：8.00 at 2024-03-10 {window_end}:00"
        for window_end in ("02:30", "02:30", "03:00", "03:00")
    ]


def test_strict_mode_fails_on_first_invalid_line(spark, tmp_path, run):
    # Synthetic malformed records.
    fares = land_gzip(tmp_path / "fares", "a.gz", ["first", "second"])
    rides = land_gzip(tmp_path / "rides", "a.gz", [])
    with pytest.raises(InvalidRecordError, match=r"Invalid record: first \(a.gz:1\)"):
        files.rank_drivers(
            spark, fares, rides, replace(run, every=timedelta(seconds=1)), strict=True
        )
    assert FeedStore(spark, run.output, FARES).quarantined().isEmpty()
    assert spark.streams.active == []


def test_processing_time_windows_close_while_feed_is_idle(spark, tmp_path, run):
    second = timedelta(seconds=1)
    input_dir = land_gzip(tmp_path / "in", "text.gz", ["a b a"])
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)

    with ThreadPoolExecutor(1) as pool:
        config = replace(run, every=second)
        window = Sliding(2 * second, second)
        future = pool.submit(
            words.count_words_by_wall_clock, spark, input_dir, config, window
        )
        deadline = time.monotonic() + 120
        while not future.done() and time.monotonic() < deadline:
            success_markers = Path(run.output).glob("report/batch=*/_SUCCESS")
            if (
                sum(len(read_report_lines(marker.parent)) for marker in success_markers)
                == 4
            ):
                break
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()

    counts = read_table_or_empty(spark, f"{run.output}/word_counts", WORD_COUNTS_SCHEMA)
    assert collect_sorted_rows(counts, "word", "cnt") == [
        ("a", 2),
        ("a", 2),
        ("b", 1),
        ("b", 1),
    ]
    assert all(
        started_at < row.window_end < started_at + 120 * second
        for row in counts.collect()
    )


def test_ranks_words_in_processing_time_windows(spark, tmp_path, run):
    input_dir = land_gzip(tmp_path / "in", "text.gz", ["a a a b"])
    ranked = words.rank_words_by_wall_clock(spark, input_dir, replace(run, final=True))
    runners_up = [
        word
        for _, word in collect_sorted_rows(
            ranked.where("rnk = 2"), "window_end", "word"
        )
    ]
    assert runners_up == ["b", *"a" * 9, "b"]


def test_load_without_new_files_is_noop(spark, tmp_path, run):
    fares = land_gzip(
        tmp_path / "fares", "a.gz", ["1,1,5,2024-03-10 02:10:00,CSH,0,0,8"] * 2
    )
    rides = land_gzip(tmp_path / "rides", "a.gz", [])
    loaded = collect_sorted_rows(files.load_feeds(spark, fares, rides, run))
    initial_paths = set(Path(run.output).rglob("*"))

    assert (
        collect_sorted_rows(files.load_feeds(spark, fares, rides, run))
        == loaded
        == [("fare", at().date(), 2, 1, 1)]
    )
    assert set(Path(run.output).rglob("*")) == initial_paths


def test_final_run_rejects_trigger_interval(run):
    with pytest.raises(ValueError, match="final"):
        replace(run, final=True, every=timedelta(seconds=1))


def wait_for(condition, future):
    """Poll until ``condition`` is true, failing on timeout or if the background job exits first."""
    deadline = time.monotonic() + 120
    while not condition():
        assert not future.done() and time.monotonic() < deadline
        time.sleep(0.1)


def test_logs_warning_for_late_rows_while_query_is_active(
    spark, tmp_path, run, caplog, monkeypatch
):
    monkeypatch.setattr("eventlens.streaming.runner.WATCH_SECONDS", 0.2)
    lines = land_parquet(tmp_path / "in", "text_lines", [line(at(0, 5), "a")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            words.count_words, spark, lines, replace(run, every=timedelta(seconds=0.2))
        )
        try:
            wait_for(Path(run.checkpoint, "query/commits/1").exists, future)
            land_parquet(lines, "text_lines", [line(at(0, 0), "late")])
            wait_for(lambda: "out of order" in caplog.text, future)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_text_files_are_ingested_exactly_once_after_crash(spark, tmp_path, run):
    input_dir = land_gzip(tmp_path / "in", "a.gz", ["één", ""])
    words.ingest_text_files(spark, input_dir, run)
    delete_last_commit(run)
    land_gzip(input_dir, "b.gz", ["één"])
    ingested = words.ingest_text_files(spark, input_dir, replace(run, max_bytes=1))
    assert collect_sorted_rows(ingested) == [("", 0), ("één", 3), ("één", 3)]


def test_backlog_is_written_once_while_other_feed_is_idle(spark, tmp_path, run):
    rides = land_parquet(tmp_path / "rides", "ride_events", [])
    for batch in range(10):
        fare_rows = [
            fare(n, n, at(0, batch)) for n in range(100 * batch, 100 * batch + 100)
        ]
        fares = land_parquet(tmp_path / "fares", "taxi_fares", fare_rows)
    assert pairing.pair_feeds(spark, fares, rides, replace(run, max_files=1)).isEmpty()
    rows_written = [
        sum(count_rows_per_file(f"{run.checkpoint}/carried/{batch}").values())
        for batch in range(10)
    ]
    assert rows_written == [100] * 10

    land_parquet(rides, "ride_events", [start(n, n, at(0, 20)) for n in range(1000)])
    paired = pairing.pair_feeds(spark, fares, rides, replace(run, final=True))
    assert collect_sorted_rows(paired) == [(n, n, n, "matched") for n in range(1000)]


def test_pending_record_is_written_once_and_matched_at_most_once(spark, tmp_path, run):
    for minute in range(4):
        fare_rows = [fare(n, n, at()) for n in (1, 2) if minute == 0] + [
            fare(-minute, None, at(0, minute, 30))
        ]
        events = [start(minute, 1, at(0, minute))] * (minute > 1) + [
            end(-minute, 1, at(0, minute, 30))
        ]
        feeds = land_parquet(tmp_path / "fares", "taxi_fares", fare_rows), land_parquet(
            tmp_path / "rides", "ride_events", events
        )
        pairing.pair_feeds(spark, *feeds, run)
    rows_written = [
        sum(count_rows_per_file(f"{run.checkpoint}/carried/{batch}/waiting").values())
        for batch in range(4)
    ]
    assert rows_written == [2, 0, 0, 1]
    paired = pairing.pair_feeds(spark, *feeds, replace(run, final=True)).where(
        "ride_id IS NOT NULL"
    )
    assert collect_sorted_rows(paired) == [
        (None, 3, 1, "unmatched_ride"),
        (1, 2, 1, "matched"),
        (2, None, 2, "unmatched_fare"),
    ]


@pytest.mark.parametrize(
    ("job", "final", "passes"),
    [(settlement.pair_and_settle, False, 3), (pairing.rank_drivers_live, True, 2)],
)
def test_skips_hot_key_detection_for_uniform_ride_ids(
    spark, tmp_path, run, monkeypatch, job, final, passes
):
    rows_read, original_watch = [], runner._watch

    def spy_watch(query, run):
        original_watch(query, run)
        rows_read.extend(
            progress.sources[0].numInputRows for progress in query.recentProgress
        )

    monkeypatch.setattr(runner, "_watch", spy_watch)
    ride_ids = list(enumerate([None] * 1000 + [*range(1000)] * 2))
    fares = land_parquet(
        tmp_path / "fares",
        "taxi_fares",
        [fare(n, ride_id, at(0, n)) for n, ride_id in ride_ids],
    )
    rides = land_parquet(
        tmp_path / "rides",
        "ride_events",
        [start(n, ride_id, at(0, n)) for n, ride_id in ride_ids],
    )
    assert not job(spark, fares, rides, replace(run, final=final)).isEmpty()
    assert sum(rows_read) == passes * len(ride_ids)


@pytest.mark.parametrize("is_backlog", [False, True])
def test_hot_key_pairing_is_spread_across_tasks(spark, tmp_path, run, is_backlog):
    fares = land_parquet(
        tmp_path / "fares", "taxi_fares", [fare(n, 7, at(1)) for n in range(2000)]
    )
    rides = land_parquet(tmp_path / "rides", "ride_events", [])
    if is_backlog:
        pairing.pair_feeds(spark, fares, rides, run)
    paired = pairing.pair_feeds(spark, fares, rides, replace(run, final=True))
    assert collect_sorted_rows(paired.groupBy("outcome").count()) == [
        ("overwritten", 1999),
        ("unmatched_fare", 1),
    ]
    assert max(count_rows_per_file(f"{run.output}/pairs").values()) < 1000


def test_hot_key_join_is_spread_across_tasks(spark, tmp_path, run):
    fares = land_parquet(
        tmp_path / "fares", "taxi_fares", [fare(n, 1, at(1)) for n in range(200)]
    )
    rides = land_parquet(
        tmp_path / "rides",
        "ride_events",
        [start(n, 1 + n // 200, at(1)) for n in range(201)],
    )
    joined = pairing.join_feeds(spark, fares, rides, replace(run, final=True))
    assert collect_sorted_rows(joined.groupBy("outcome").count()) == [
        ("matched", 40_000),
        ("unmatched_ride", 1),
    ]
    assert max(count_rows_per_file(f"{run.output}/joined").values()) < 20_000


def test_join_state_retains_only_records_that_can_still_match(spark, tmp_path, run):
    minutes = range(20_000)
    fares = land_parquet(
        tmp_path / "in/fares", "taxi_fares", [fare(n, n, at(0, n)) for n in minutes]
    )
    rides = land_parquet(
        tmp_path / "in/rides", "ride_events", [start(n, n, at(0, n)) for n in minutes]
    )

    def get_dir_size(directory):
        return sum(
            file.stat().st_size for file in Path(directory).rglob("*") if file.is_file()
        )

    assert not pairing.join_feeds(spark, fares, rides, run).isEmpty()
    assert get_dir_size(run.checkpoint) < get_dir_size(tmp_path / "in") / 10

    land_parquet(
        fares,
        "taxi_fares",
        [fare(-1, 19_970, at(0, 20_000)), fare(-2, 19_969, at(0, 20_000))],
    )
    joined = pairing.join_feeds(spark, fares, rides, replace(run, final=True))
    assert collect_sorted_rows(joined, "fare_id", "event_id") == [
        (-2, None),
        (-1, 19_970),
        *((n, n) for n in minutes),
    ]


def test_settlement_recovers_late_fare_and_is_idempotent(spark, tmp_path, run):
    fares = land_parquet(
        tmp_path / "fares", "taxi_fares", [fare(1, 7, at(2), 5), fare(2, 7, at(3), 6)]
    )
    rides = land_parquet(
        tmp_path / "rides", "ride_events", [start(1, 7, at(0), passenger_cnt=4)]
    )
    columns = ("fare_id", "outcome", "total_fare", "passenger_cnt")
    settled = collect_sorted_rows(
        settlement.pair_and_settle(spark, fares, rides, replace(run, final=True)),
        *columns,
    )
    initial_row_counts = count_rows_per_file(f"{run.output}/pairs")

    assert settled == [(1, "unmatched_fare", 5, None), (2, "recovered", 6, 4)]
    assert (
        collect_sorted_rows(settlement.settle_pairs(spark, run.output), *columns)
        == settled
    )
    assert count_rows_per_file(f"{run.output}/pairs") == initial_row_counts


def test_settlement_handles_edge_cases_without_shuffling_pairs(
    spark, settings, tmp_path, run
):
    duplicate_fares = [fare(1, 1, at(2))] * 2
    match_then_late_fares = [fare(2, 2, at()), fare(3, 2, at(2))]
    other_fares = [
        fare(4, None, at(2)),
        fare(5, 3, at(2)),
        fare(6, 3, at(2), total_fare=None),
    ]
    fares = land_parquet(
        tmp_path / "fares",
        "taxi_fares",
        duplicate_fares + match_then_late_fares + other_fares,
    )
    starts = [
        start(1, 1, at()),
        start(2, 2, at()),
        start(3, 2, at(4)),
        start(4, None, at()),
        start(5, 3, at()),
    ]
    rides = land_parquet(tmp_path / "rides", "ride_events", starts)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settled = settlement.pair_and_settle(spark, fares, rides, replace(run, final=True))

    assert collect_sorted_rows(settled, "fare_id", "event_id", "outcome") == [
        (None, 3, "unmatched_ride"),
        (None, 4, "unmatched_ride"),
        (1, 1, "recovered"),
        (2, 2, "matched"),
        (3, None, "unmatched_fare"),
        (4, None, "unmatched_fare"),
        (5, None, "overwritten"),
        (6, 5, "recovered"),
    ]
    plan = get_query_plan(settled)
    assert plan.index("FileScan") < plan.index("Join") < plan.index("Exchange")


def test_reports_from_raw_files_are_incremental_and_immutable(spark, tmp_path, run):
    def process_shipment(shipment, fares, started_ride_ids, final=False):
        fare_lines = [
            f"{ride_id},1,5,{start_time},CSH,0,0,{total}"
            for ride_id, start_time, total in fares
        ]
        start_lines = [
            f"{ride_id},START,{at()},{at()},,,,,3,1,5" for ride_id in started_ride_ids
        ]
        shipments.publish_leaderboards(
            spark,
            land_gzip(tmp_path / "fares", f"fares-{shipment}-d1.gz", fare_lines),
            land_gzip(tmp_path / "rides", f"rides-{shipment}-d1.gz", start_lines),
            replace(run, final=final),
        )
        return sorted(
            text.removeprefix("driverId: 5 total：")
            for text in read_report_lines(f"{run.output}/report")
        )

    def read_output(name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{run.output}/{name}"), "ride_id", *columns
        )

    first_reports = [f"1.00 at {at(0, 30)}"] * 2
    assert (
        process_shipment(
            "a", [(1, at(0, 10), 1), (2, at(0, 30), 10), (3, at(0, 20), 100)], [1, 2]
        )
        == []
    )
    assert process_shipment("b", [(1, at(5), 999)], [3, 4]) == first_reports
    delete_last_commit(run)
    remaining_reports = [f"10.00 at {at(1, 30)}"] * 2 + [f"111.00 at {at(1)}"] * 2
    assert (
        process_shipment("c", [(5, at(9), 7)], [], final=True)
        == first_reports + remaining_reports
    )
    assert read_output(
        "missed", "window_end", "fare.total_fare", "ride.passenger_cnt"
    ) == [(3, at(0, 30), 100, 3)]
    assert read_output("unpaired_fares", "reason", "total_fare") == [
        (1, "repeat", 999),
        (5, "no_partner", 7),
    ]
    assert read_output("unpaired_rides", "reason") == [(4, "no_partner")]
