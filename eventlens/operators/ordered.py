"""Running aggregates over ordered groups that may be heavily skewed.

A plain window function sends each group to one task. Here a hot group is first range-partitioned
into segments. The window runs within each segment, and a summary of one row per segment carries
the result across boundaries. The choice of boundaries affects load balance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, get, lit, to_json, when

from eventlens.folders import Workspace
from eventlens.session import shuffle_partitions

# Using several segments per task evens out the imbalance caused by hash collisions.
SEGMENTS_PER_TASK = 4
# Bounds on the planned task count. The maximum caps the boundaries, the sample and the broadcast summary.
MIN_TASKS = 4
MAX_TASKS = 4096
SAMPLES_PER_SEGMENT = 50
# Below this row count, scanning in one task is faster than splitting.
MIN_HOT_ROWS = 20_000

_SEGMENT_COLUMN = "_segment"
# JSON truncates timestamps to milliseconds by default, which would shift a boundary too early.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the other rows of a group, defined by three SQL templates."""

    value: str
    # Window expression, applied both to a segment's rows and to a group's segment summaries.
    window: str
    # Aggregates one segment to a single value.
    summary: str
    # Combines the result within the segment with the one carried over from other segments.
    merge: str


def sum_before(value: str) -> RunningAggregate:
    """Build an aggregate for the sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        "coalesce(sum({value}) OVER ({earlier}), 0)",
        "sum({value})",
        "{0} + coalesce({1}, 0)",
    )


def max_before(value: str) -> RunningAggregate:
    """Build an aggregate for the maximum non-null value over preceding rows."""
    return RunningAggregate(
        value, "max({value}) OVER ({earlier})", "max({value})", "greatest({0}, {1})"
    )


def min_after(value: str) -> RunningAggregate:
    """Build an aggregate for the minimum non-null value over following rows."""
    return RunningAggregate(
        value, "min({value}) OVER ({later})", "min({value})", "least({0}, {1})"
    )


def lead_value(value: str) -> RunningAggregate:
    """Build an aggregate for the next row's value (null for the last row). ``value`` must never be null."""
    return RunningAggregate(
        value,
        "lead({value}) OVER ({forward})",
        "min_by({value}, {place})",
        "coalesce({0}, {1})",
    )


class OrderedGroups:
    """Rows grouped by the ``keys`` columns and sorted ascending by the ``order_by`` columns.

    ``order_by`` must be unique within a group. Without keys, all rows form one group. Segment boundaries
    come from a sample of ``like``, which may be the DataFrame to scan or any cheaper one with the same
    columns and roughly the same distribution. A group is split if it exceeds one task's share of the
    rows; if none does, a scan is a plain window function.
    """

    def __init__(
        self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        self._place = f"struct({', '.join([*keys, *order_by])})"
        self._group_hash = f"hash({', '.join(keys)})" if keys else "0"
        self._place_type = (
            like.select(*keys, *order_by).schema.toNullable().simpleString()
        )
        self._cuts, hot_hashes = self._choose_cuts(like)
        self._is_cut = f"{self._group_hash} IN ({', '.join(map(str, hot_hashes))})"

    @property
    def cut_count(self) -> int:
        """The number of segment boundaries across all groups."""
        return len(self._cuts)

    def with_hot_rows_saved(self, df: DataFrame) -> DataFrame:
        """Materialize the hot groups of ``df`` so repeated scans summarize them without rereading the input."""
        if not self._cuts:
            return df
        hot_rows = Workspace(df.sparkSession, "hot_rows").save(
            self._with_segment(df.where(self._is_cut))
        )
        return hot_rows.union(
            df.where(f"NOT {self._is_cut}").withColumn(_SEGMENT_COLUMN, lit(-1))
        )

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate. Scanning the result again needs no further shuffle."""
        if not self._cuts:
            return df.selectExpr(
                "*", *_window_expressions(aggregates, self._keys, self._order)
            )
        if _SEGMENT_COLUMN not in df.columns:
            df = self._with_segment(df)
        segment_keys = [*self._keys, _SEGMENT_COLUMN]
        join_condition = " AND ".join(
            f"{column} <=> _carried_{column}" for column in segment_keys
        )
        partial_results = df.selectExpr(
            "*", *_window_expressions(aggregates, segment_keys, self._order)
        )
        merged_cols = [
            expr(agg.merge.format(name, f"_carried_{name}"))
            .cast(partial_results.schema.toNullable()[name].dataType)
            .alias(name)
            for name, agg in aggregates.items()
        ]
        carryover = broadcast(self._carried(df, aggregates))
        return partial_results.join(carryover, expr(join_condition), "left").select(
            *df.columns, *merged_cols
        )

    def _choose_cuts(self, like: DataFrame) -> tuple[list[str], set[int]]:
        """Return the sorted boundaries, as JSON of ``struct(keys, order_by)``, and their groups' hashes."""
        row_count = like.count()
        if row_count <= (MIN_HOT_ROWS if self._keys else 0):
            return [], set()
        target_tasks = max(row_count // MIN_HOT_ROWS, MIN_TASKS)
        num_segments = (
            min(shuffle_partitions(like.sparkSession), target_tasks, MAX_TASKS)
            * SEGMENTS_PER_TASK
        )
        sample_size = min(row_count, num_segments * SAMPLES_PER_SEGMENT)
        stride = math.ceil(sample_size / num_segments)
        skew_threshold = stride * SEGMENTS_PER_TASK if self._keys else 0
        boundaries = (
            like.select(*self._keys, *self._order)
            .sample(fraction=sample_size / row_count, seed=0)
            .groupBy(*self._keys)
            .agg(expr(f"sort_array(collect_list({self._place})) AS places"))
            .where(f"size(places) > {skew_threshold}")
            .selectExpr(
                f"{self._group_hash} AS group_hash", "posexplode(places) AS (i, place)"
            )
            .where(f"i > 0 AND i % {stride} = 0")
            .orderBy("place")
            # Expect about one boundary per segment; dropping extras only makes segments longer.
            .limit(2 * num_segments)
            .select(
                to_json("place", _TIMESTAMP_FORMAT_OPTIONS).alias("place"), "group_hash"
            )
            .collect()
        )
        return [row.place for row in boundaries], {row.group_hash for row in boundaries}

    def _with_segment(self, df: DataFrame) -> DataFrame:
        """Add a segment id: the number of boundaries at or before each row of a hot group.

        Uses a binary search in which each projection resolves one bit from one level of the search tree.
        """
        sort_key = (
            f"CAST(if({self._is_cut}, {self._place}, NULL) AS {self._place_type})"
        )
        search_df = df.selectExpr("*", f"{sort_key} AS _place", "0 AS _bits")
        for bit in reversed(range(len(self._cuts).bit_length())):
            level_json = ",".join(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            level_boundaries = from_json(
                lit(f"[{level_json}]"), f"array<{self._place_type}>"
            )
            bit_value = when(
                get(level_boundaries, "_bits") <= expr("_place"), 1
            ).otherwise(0)
            search_df = search_df.withColumn("_bits", expr("2 * _bits") + bit_value)
        # The explode acts as an optimizer barrier. Without it, the search would be inlined
        # into one expression that doubles in size with every level.
        return search_df.selectExpr(
            *df.columns, f"explode(array(_bits)) AS {_SEGMENT_COLUMN}"
        )

    def _carried(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the values carried into each segment of a hot group from its other segments.

        Only groups with multiple segments are kept, so there are at most two rows per boundary.
        """
        segment_keys = [*self._keys, _SEGMENT_COLUMN]
        summary_cols = [
            expr(agg.summary.format(value=agg.value, place=self._place)).alias(name)
            for name, agg in aggregates.items()
        ]
        cross_segment_aggs = {
            name: replace(agg, value=name) for name, agg in aggregates.items()
        }
        return (
            df.where(f"{self._is_cut} AND {_SEGMENT_COLUMN} >= 0")
            .groupBy(*segment_keys)
            .agg(*summary_cols)
            .selectExpr(
                *segment_keys,
                *_window_expressions(cross_segment_aggs, self._keys, [_SEGMENT_COLUMN]),
                f"count(*) OVER ({_partition_by_sql(self._keys)}) AS _pieces",
            )
            .where("_pieces > 1")
            .selectExpr(
                *(
                    f"{column} AS _carried_{column}"
                    for column in [*segment_keys, *aggregates]
                )
            )
        )


def _partition_by_sql(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def _window_expressions(
    aggregates: dict[str, RunningAggregate],
    keys: Sequence[str],
    order_by: Sequence[str],
) -> list[str]:
    asc_spec = f"{_partition_by_sql(keys)} ORDER BY {', '.join(order_by)}"
    # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so use a preceding frame in reverse order.
    desc_spec = f"{_partition_by_sql(keys)} ORDER BY {', '.join(f'{name} DESC' for name in order_by)}"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    specs = {
        "forward": asc_spec,
        "earlier": f"{asc_spec} {frame}",
        "later": f"{desc_spec} {frame}",
    }
    return [
        f"{agg.window.format(value=agg.value, **specs)} AS {name}"
        for name, agg in aggregates.items()
    ]
