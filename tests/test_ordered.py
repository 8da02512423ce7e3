"""Tests that running aggregates do not depend on where skewed groups are split."""

import random

import pytest

from eventlens.operators.ordered import (
    OrderedGroups,
    lead_value,
    max_before,
    min_after,
    sum_before,
)
from tests.tables import collect_sorted_rows

SCHEMA = "key STRING, tick INT, id INT, value INT"


def make_skewed_rows(seed):
    rng = random.Random(seed)
    keys = ["hot"] * 5 + [None] * 4 + list("abcdef")
    return [
        (
            rng.choice(keys),
            rng.choice([None, 1, 1, 1, 2, 3]),
            n,
            rng.choice([None, None, n % 17]),
        )
        for n in range(600)
    ]


def brute_force(rows, keyed):
    sorted_rows = sorted(rows, key=lambda row: (row[1] or 0, row[2]))
    for row in sorted_rows:
        group = [other for other in sorted_rows if not keyed or other[0] == row[0]]
        preceding, following = group[: group.index(row)], group[group.index(row) + 1 :]
        values_before = [other[3] for other in preceding if other[3] is not None]
        values_after = [other[3] for other in following if other[3] is not None]
        next_id = following[0][2] if following else None
        yield row[2], sum(values_before), max(values_before, default=None), min(
            values_after, default=None
        ), next_id


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
@pytest.mark.parametrize(
    "sample",
    [make_skewed_rows(1), make_skewed_rows(2)[:90], []],
    ids=["same", "similar", "none"],
)
def test_scan_matches_brute_force(spark, keys, sample):
    rows = make_skewed_rows(1)
    groups = OrderedGroups(spark.createDataFrame(sample, SCHEMA), keys, ["tick", "id"])
    result_df = groups.scan(
        spark.createDataFrame(rows, SCHEMA),
        total=sum_before("value"),
        high=max_before("value"),
        low=min_after("value"),
        next_id=lead_value("id"),
    )

    assert (groups.cut_count > 0) == bool(sample)
    actual = collect_sorted_rows(result_df, "id", "total", "high", "low", "next_id")
    assert actual == sorted(brute_force(rows, keyed=bool(keys)))


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
@pytest.mark.parametrize("kind", ["TIMESTAMP_NTZ", "TIMESTAMP"])
def test_splits_skewed_group_with_identical_timestamps(spark, keys, kind):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key",
        f"{kind} '2024-03-01 12:00:00.123456' + INTERVAL 1 SECOND * (key + 1) AS tick",
        "id",
    )
    result_df = OrderedGroups(df, keys, ["tick", "id"]).scan(df, seq=sum_before("1"))

    max_segment_rows = (
        result_df.groupBy(*keys, "_segment").count().agg({"count": "max"}).first()[0]
    )
    assert max_segment_rows < 90_000 / 16
    assert result_df.where("key = -1 AND seq * 3 != id").isEmpty()


def test_split_planning_scales_to_thousands_of_partitions(spark, monkeypatch):
    monkeypatch.setattr(
        "eventlens.operators.ordered.shuffle_partitions", lambda _: 10_000
    )
    df = spark.range(16_000).selectExpr("0 * id AS key", "id")
    groups = OrderedGroups(df, ["key"], ["id"])
    assert groups.cut_count > 15_000
    assert groups.scan(df, seq=sum_before("1")).where("seq != id").isEmpty()


def test_evenly_sized_groups_are_not_split(spark):
    df = spark.range(10_000).selectExpr("id % 100 AS key", "id")
    assert OrderedGroups(df, ["key"], ["id"]).cut_count == 0
