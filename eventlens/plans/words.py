"""Word statistics over recorded text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr

from eventlens.functions.clock import MINUTE
from eventlens.functions.text import ASCII_WORD_PATTERN, UNICODE_WORD_PATTERN
from eventlens.operators import leaderboards
from eventlens.operators.intervals import group_consecutive_periods
from eventlens.operators.leaderboards import TOP_WORDS, WORD_COUNTS_SCHEMA
from eventlens.operators.ranking import rank_all, top_n_per_window
from eventlens.operators.text import explode_bigrams, tokenize
from eventlens.operators.windows import (
    WORD_WINDOW,
    Sliding,
    pane_counts,
    expand_panes_to_windows,
    sliding_count,
    running_total,
    tumbling,
)
from eventlens.session import (
    MAX_ESTIMATED_TASKS,
    new_scratch_path,
    shuffle_partitions,
    estimate_task_count,
)
from eventlens.sources.tables import read_spread, read_table
from eventlens.sources.versioned import VersionedTable, by_date

# Per-minute surge thresholds: the minimum count and the minimum multiple of the word's baseline frequency.
SURGE_MIN_COUNT = 5
SURGE_FACTOR = 5
# Average word length including its separator, used to estimate the workload from the text size.
AVG_BYTES_PER_WORD = 6
# Several salt buckets per task even out hash collisions between the buckets of skewed senders.
SALT_BUCKETS_PER_TASK = 4


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence, with its line id and position in the line."""
    return _words(spark, data_dir).select("line_id", "arrived_at", "pos", "word")


def word_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: Sliding = WORD_WINDOW,
) -> DataFrame:
    """Backfill sliding word counts into the table ``<output>/word_counts``, and return that table.

    The windows that the recorded lines reach are replaced; other stored windows stay.
    """
    counts = sliding_count(
        _words(spark, data_dir),
        ["word"],
        "arrived_at",
        window,
        _estimate_word_count(spark, data_dir),
    )
    output = output or new_scratch_path(spark, "backfill")
    table = VersionedTable(
        spark, f"{output}/word_counts", WORD_COUNTS_SCHEMA, by_date("window_end")
    )

    def replace_windows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = existing.join(
            updates.select("window_end").distinct(), "window_end", "left_anti"
        )
        return updates.unionByName(unchanged)

    table.merge(counts, table.version + 1, replace_windows)
    return table.read()


def top_words(
    spark: SparkSession,
    data_dir: str,
    n: int = TOP_WORDS,
    window: Sliding = WORD_WINDOW,
) -> DataFrame:
    """Return the most frequent words per sliding window."""
    panes = pane_counts(_words(spark, data_dir), ["word"], "arrived_at", window)
    return leaderboards.most_frequent(panes, "word", n, window)


def top_words_rewindowed(
    spark: SparkSession,
    data_dir: str,
    n: int = TOP_WORDS,
    window: Sliding = WORD_WINDOW,
) -> DataFrame:
    """Recompute the streaming top-words report in batch, for backfill or validation."""
    top_counts = leaderboards.top_recent_counts(
        top_words(spark, data_dir, n, window), n, window
    )
    return leaderboards.word_count_report(top_counts)


def top_words_per_sender(
    spark: SparkSession, data_dir: str, n: int = TOP_WORDS
) -> DataFrame:
    """Return each sender's most frequent words per sliding window. Null senders form one group.

    A sender's words are counted in one task, so only the top ``n`` per window are shuffled afterwards.
    Skewed senders are salted by word hash into several buckets, whose top results are then merged.
    """
    estimated_words = _estimate_word_count(spark, data_dir)
    tokens = (
        _words(spark, data_dir)
        .join(
            broadcast(_find_skewed_senders(spark, data_dir, estimated_words)),
            expr("sender <=> busy_sender"),
            "left",
        )
        .withColumn("lane", expr("pmod(xxhash64(word), coalesce(lanes, 1))"))
    )
    salted_keys = ["sender", "lane"]
    rank_partition_cols = ["window_end", "sender"]
    counts = sliding_count(
        tokens,
        [*salted_keys, "word"],
        "arrived_at",
        WORD_WINDOW,
        estimated_words,
        salted_keys,
    )
    return top_n_per_window(
        counts.drop("window_start", "lane"), "cnt", n, ["word"], rank_partition_cols
    )


def top_phrases(spark: SparkSession, data_dir: str, n: int = TOP_WORDS) -> DataFrame:
    """Return the most frequent bigrams per sliding window.

    A bigram is two consecutive words on the same line, regardless of the separator.
    """
    lines = read_spread(spark, data_dir, "text_lines")
    panes = pane_counts(explode_bigrams(lines), ["phrase"], "arrived_at", WORD_WINDOW)
    return leaderboards.most_frequent(panes, "phrase", n)


def trending_words(
    spark: SparkSession,
    data_dir: str,
    n: int = TOP_WORDS,
    window: Sliding = WORD_WINDOW,
) -> DataFrame:
    """Return the words per sliding window whose counts rose most over the preceding period of equal length.

    Ranking by increase surfaces new trends, whereas raw counts always favor the same few words.
    """
    # A double-length window covers both periods, which avoids a self-join on the counts.
    combined_window = Sliding(2 * window.size, window.slide)
    panes = pane_counts(_words(spark, data_dir), ["word"], "arrived_at", window)
    gains = (
        expand_panes_to_windows(
            panes, ["word"], combined_window, _estimate_word_count(spark, data_dir)
        )
        .withColumn("is_recent", expr("window_end - pane_end") < window.size)
        .groupBy("window_end", "word")
        .agg(
            expr("sum(if(is_recent, cnt, 0)) AS cnt"),
            expr("sum(if(is_recent, 0, cnt)) AS prev_cnt"),
        )
        .selectExpr("*", "cnt - prev_cnt AS gain")
    )
    return top_n_per_window(gains.where("gain > 0"), "gain", n, ["word"])


def word_counts_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per minute using Unicode-aware tokenization."""
    tokens = _words(spark, data_dir, UNICODE_WORD_PATTERN)
    return sliding_count(tokens, ["word"], "arrived_at", tumbling(MINUTE)).drop(
        "window_start"
    )


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and frequency rank of every word in the stored documents."""
    tokens = tokenize(read_spread(spark, data_dir, "documents"), "text")
    return rank_all(tokens.groupBy("word").agg(expr("count(*) AS cnt")), "cnt", "word")


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive minutes in which a word's relative frequency far exceeds its baseline.

    The baseline is the word's relative frequency across the whole input. A burst ends at the first
    minute that falls below a surge threshold or has no data.
    """
    counts = _count_words_per_minute(spark, data_dir)
    minute_totals = (
        counts.groupBy("pane_end")
        .agg(expr("sum(cnt) AS in_minute"))
        .selectExpr(
            "pane_end AS minute", "in_minute", "sum(in_minute) OVER () AS in_feed"
        )
    )
    # Compare the ratios by cross-multiplying, using decimals because the products can overflow 64 bits.
    surges = (
        counts.selectExpr("*", "sum(cnt) OVER (PARTITION BY word) AS of_word")
        .where(f"cnt >= {SURGE_MIN_COUNT}")
        .join(minute_totals, expr("pane_end <=> minute"))
        .where(
            "CAST(cnt AS DECIMAL(19)) * in_feed"
            f" >= CAST(of_word AS DECIMAL(19)) * in_minute * {SURGE_FACTOR}"
        )
    )
    bursts = group_consecutive_periods(surges, "word", "pane_end", MINUTE).agg(
        (F.min("pane_end") - MINUTE).alias("burst_start"),
        expr("max(pane_end) AS burst_end"),
        expr("sum(cnt) AS cnt"),
        expr("max(cnt) AS peak_cnt"),
    )
    return bursts.drop("run")


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, distinct and new word counts per minute, with the cumulative vocabulary size."""
    return (
        _count_words_per_minute(spark, data_dir)
        .selectExpr(
            "pane_end AS window_end",
            "cnt",
            "min(pane_end) OVER (PARTITION BY word) AS debut",
        )
        .groupBy("window_end")
        .agg(
            expr("sum(cnt) AS occurrences"),
            expr("count(*) AS distinct_words"),
            expr("count_if(window_end = debut) AS new_words"),
        )
        .withColumn("vocabulary", running_total("new_words", "window_end"))
    )


def _words(
    spark: SparkSession, data_dir: str, pattern: str = ASCII_WORD_PATTERN
) -> DataFrame:
    return tokenize(read_spread(spark, data_dir, "text_lines"), pattern=pattern)


def _build_word_estimate_expr() -> Column:
    return expr(f"coalesce(sum(octet_length(line)), 0) div {AVG_BYTES_PER_WORD}")


def _estimate_word_count(spark: SparkSession, data_dir: str) -> int:
    """Estimate the number of words in the recorded lines from their size in bytes."""
    return (
        read_table(spark, data_dir, "text_lines")
        .select(_build_word_estimate_expr())
        .first()[0]
    )


def _find_skewed_senders(
    spark: SparkSession, data_dir: str, all_words: int
) -> DataFrame:
    """Return each skewed sender with its salt bucket count (``lanes``); at most a few rows per task."""
    num_tasks = max(
        estimate_task_count(all_words * WORD_WINDOW.panes),
        min(shuffle_partitions(spark), MAX_ESTIMATED_TASKS),
    )
    words_per_bucket = all_words // (num_tasks * SALT_BUCKETS_PER_TASK) + 1
    return (
        read_table(spark, data_dir, "text_lines")
        .groupBy(col("sender").alias("busy_sender"))
        .agg(ceil(_build_word_estimate_expr() / words_per_bucket).alias("lanes"))
        .where("lanes > 1")
    )


def _count_words_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate to one row per word and minute, so window partitions stay small even for hot keys."""
    return pane_counts(
        _words(spark, data_dir), ["word"], "arrived_at", tumbling(MINUTE)
    )
