"""Tests that physical plans are suitable for large and skewed inputs."""

import contextlib
import io

import pytest
from pyspark.sql.functions import spark_partition_id

from eventlens.operators import joins, pairing
from eventlens.plans import fleet, reconciliation, revenue, timeliness, words


def get_query_plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.fixture(autouse=True)
def large_tables(settings):
    """Disable automatic broadcast joins so that queries are planned as for large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


@pytest.mark.parametrize(
    "job",
    [
        revenue.top_drivers,
        revenue.driver_trailing_revenue,
        revenue.driver_rank_changes,
        reconciliation.orphan_fare_recovery,
        timeliness.feed_lag_profile,
        fleet.overlapping_rides,
        fleet.rides_in_progress,
        words.trending_words,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(spark, awkward, job):
    plan = get_query_plan(job(spark, awkward))
    for operator in ("Python", "Pandas", "Cartesian", "NestedLoop", "SinglePartition"):
        assert operator not in plan


def test_leaderboard_prunes_columns_and_pushes_down_filter_and_limit(spark, recorded):
    plan = get_query_plan(revenue.top_drivers(spark, recorded))
    assert (
        "struct<event_id:bigint,arrived_at:timestamp_ntz,ride_id:bigint,is_start:boolean>"
        in plan
    )
    assert "EqualTo(is_start,true)" in plan
    assert "row_number(), 3, Partial" in plan
    assert plan.count("Exchange") == 4


@pytest.mark.parametrize(
    "join", [pairing.matched_fares, pairing.unmatched_fares, pairing.join_rides_fares]
)
def test_hot_ride_id_triggers_adaptive_skew_join(spark, settings, join):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fares = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS ride_id", "xxhash64(id) AS total"
    )
    joined = join(fares, spark.range(20_000).toDF("ride_id"))
    joined.collect()
    assert "skew=true" in get_query_plan(joined)


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_within_row_limit(spark, monkeypatch, rows, is_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    joined = spark.range(100).join(joins.broadcast_if_small(spark.range(rows)), "id")
    assert ("Broadcast" in get_query_plan(joined)) == is_broadcast
    assert joined.count() == rows


@pytest.mark.parametrize("job", [timeliness.feed_lag_profile, words.word_bursts])
def test_shared_counts_reuse_exchange(spark, recorded, job):
    result = job(spark, recorded)
    result.collect()
    assert "ReusedExchange" in get_query_plan(result)


def test_top_words_shuffles_only_candidates_after_pane_aggregation(spark, recorded):
    plan = get_query_plan(words.top_words(spark, recorded))
    assert plan.count("FileScan") == 1 and "text_lines" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_hot_key_pairing_plan_scans_each_feed_once(spark, awkward):
    plan = get_query_plan(reconciliation.pair_once(spark, awkward))
    assert "hot_rows" in plan
    assert plan.count("taxi_fares.parquet") == plan.count("ride_events.parquet") == 1


def test_null_ride_id_is_not_treated_as_hot_key(spark):
    records = spark.range(3000).selectExpr(
        "if(id % 2 = 0, id, NULL) AS ride_id", "0 AS arrived_at", "id"
    )
    paired = pairing.pair_once(
        *(records.withColumnRenamed("id", name) for name in ("fare_id", "event_id"))
    )
    assert "_segment" not in get_query_plan(paired)


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_join_output_is_spread_across_tasks_when_both_sides_are_skewed(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    records = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS ride_id", "id")
    joined = pairing.join_rides_fares(records, records)
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined.distinct().count() == 300 * 300 + 600
    assert max(partition_sizes) < sum(partition_sizes) / 3
