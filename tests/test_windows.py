"""Tests for tokenization, windows, rankings, reports and late data, using hand-computed examples."""

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from eventlens.functions.clock import SECOND, period_start
from eventlens.operators.ranking import (
    dense_rank_by_score,
    top_n_distinct_scores,
    top_n_per_window,
)
from eventlens.operators.windows import (
    WORD_WINDOW,
    Sliding,
    sliding_count,
    sweep_counts,
    tumbling,
)
from eventlens.plans import revenue, timeliness, words, words_sql
from tests.tables import (
    assert_matches_sql,
    at,
    fare,
    line,
    read_report_lines,
    collect_sorted_rows,
    start,
    write_tables,
)


def test_tokenizer_defaults_to_ascii_with_optional_unicode(spark, tmp_path):
    tables = write_tables(
        tmp_path, text_lines=[line(at(), "Hi hi café a_b don't 42 中文")]
    )
    ascii_tokens = [
        word
        for _, word in collect_sorted_rows(
            words.tokenize_lines(spark, tables), "pos", "word"
        )
    ]
    assert ascii_tokens == ["Hi", "hi", "caf", "a_b", "don", "t", "42"]
    unicode_tokens = {
        row.word for row in words.word_counts_unicode(spark, tables).collect()
    }
    assert unicode_tokens - set(ascii_tokens) == {"café", "中文"}


def test_window_start_is_inclusive_and_end_is_exclusive(spark, tmp_path):
    fares = [fare(1, 1, at(0, 29, 59), 10), fare(2, 2, at(0, 30), 20)]
    totals = revenue.driver_revenue(spark, write_tables(tmp_path, taxi_fares=fares))
    assert collect_sorted_rows(totals, "window_end", "total") == [
        (at(0, 30), 10),
        (at(1), 30),
        (at(1, 30), 20),
    ]


@pytest.mark.parametrize(("size", "slide"), [(10, 3), (5, 10), (5, 0)])
def test_window_size_must_be_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple"):
        Sliding(size * SECOND, slide * SECOND)


@pytest.mark.parametrize("window", [WORD_WINDOW, tumbling(5 * SECOND)])
def test_sweep_matches_sliding_count_across_spans_gaps_and_epoch(spark, window):
    key = expr(
        "CASE WHEN id % 11 = 0 THEN NULL WHEN id % 10 = 0 THEN 'rare' ELSE 'hot' END AS key"
    )
    df = spark.range(-700, 700).select(
        key, period_start("nullif(id, 5) * 3", SECOND).alias("time")
    )
    expected = collect_sorted_rows(sliding_count(df.union(df), ["key"], "time", window))

    def sweep_range(lower_bound, upper_bound):
        return sweep_counts(
            df.withColumn("cnt", lit(2)),
            ["key"],
            "time",
            window,
            lower_bound,
            upper_bound,
        )

    assert (
        collect_sorted_rows(
            sweep_range(-(10**10), -(10**7)).union(sweep_range(-(10**7), 10**10))
        )
        == expected
    )


def test_tie_handling_for_each_ranking_strategy(spark):
    rows = [(0, key, score) for key, score in enumerate([50, 50, 40, 30, 20], 1)]
    scores = spark.createDataFrame(rows, "window_end INT, key INT, score INT")

    row_number_ranks = top_n_per_window(scores, "score", 3, ["key"])
    assert collect_sorted_rows(row_number_ranks, "rnk", "key") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    distinct_score_ranks = top_n_distinct_scores(scores, "score", 3, "key")
    assert collect_sorted_rows(distinct_score_ranks, "rnk", "key") == [
        (1, 2),
        (2, 3),
        (3, 4),
    ]
    dense_ranks = dense_rank_by_score(scores, "score", "key", ["window_end"])
    assert collect_sorted_rows(dense_ranks, "rnk", "key") == [
        (1, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]


def test_same_word_can_hold_both_ranks_after_rewindowing(spark, tmp_path):
    tables = write_tables(tmp_path, text_lines=[line(at(2, 0, 1), "a a a b")])
    ranked = words.top_words_rewindowed(spark, tables)

    runners_up = collect_sorted_rows(ranked.where("rnk = 2"), "window_end", "word")
    assert runners_up == [
        (at(2, 0, s), "b" if s in (10, 60) else "a") for s in range(10, 65, 5)
    ]
    assert collect_sorted_rows(ranked, "report")[0] == (
        "2024-03-10 02:00:10 word: a count: 3",
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (words.top_words_per_sender, words_sql.TOP_WORDS_PER_SENDER),
        (words.trending_words, words_sql.TRENDING_WORDS),
    ],
    ids=["per_sender", "trending"],
)
def test_partition_size_stays_bounded_for_large_vocabulary(
    spark, tmp_path, settings, monkeypatch, job, sql
):
    max_partition_sizes = []

    def spy_top_n(counts, *args):
        max_partition_sizes.append(
            max(
                size
                for _, size in counts.groupBy(spark_partition_id()).count().collect()
            )
        )
        return top_n_per_window(counts, *args)

    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("eventlens.session.TASK_ROWS", 1000)
    monkeypatch.setattr(words, "top_n_per_window", spy_top_n)
    lines = [
        {
            **line(at(0, 0, n % 7), f"w{n:04d}"),
            "sender": f"s{n % 100}" if n % 2 else None,
        }
        for n in range(2000)
    ]
    tables = write_tables(tmp_path, text_lines=lines + lines[::9])
    assert_matches_sql(job(spark, tables), tables, sql)
    assert max_partition_sizes[0] < 3000


def test_leaderboard_report_is_sorted_by_rank_and_lists_each_window_twice(
    spark, tmp_path
):
    revenue_by_driver = {1: "7.5", 2: "20", 1000: "99"}
    tables = write_tables(
        tmp_path / "in",
        taxi_fares=[
            fare(n, n, at(1, 45), total, driver_id=n)
            for n, total in revenue_by_driver.items()
        ],
        ride_events=[start(n, n, at(1, 45)) for n in revenue_by_driver],
    )
    revenue.top_drivers_rewindowed(spark, tables, str(tmp_path))

    lines = read_report_lines(tmp_path / "report")
    assert sorted(zip(lines[::2], lines[1::2], strict=True)) == [
        (
            f"driverId: 2 total：20.00 at {window_end}",
            f"driverId: 1 total：7.50 at {window_end}",
        )
        for window_end in ["2024-03-10 02:00:00"] * 2 + ["2024-03-10 02:30:00"] * 2
    ]
    without_holdout = revenue.top_drivers(spark, tables, n=1, holdout=None)
    assert collect_sorted_rows(without_holdout, "driver_id") == [(1000,), (1000,)]


def test_late_fare_is_counted_in_open_windows_only(spark, tmp_path):
    feed = [(at(0, 40), 1), (at(1, 10), 10), (at(0, 45), 100), (at(0, 5), 1000)]
    fares = [
        fare(n, n, at(5), total, start_time=event_time)
        for n, (event_time, total) in enumerate(feed, 1)
    ]
    tables = write_tables(tmp_path, taxi_fares=fares)

    totals = timeliness.driver_revenue_drop_late(spark, tables)
    assert collect_sorted_rows(totals, "window_end", "total") == [
        (at(1), 1),
        (at(1, 30), 111),
        (at(2), 10),
    ]
    late_fares = timeliness.late_fares(spark, tables)
    assert collect_sorted_rows(late_fares, "fare_id", "window_end", "closed_by") == [
        (3, at(1), 2),
        (4, at(0, 30), 1),
        (4, at(1), 2),
    ]
