"""Join helpers that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from eventlens.folders import Workspace
from eventlens.operators.ordered import OrderedGroups, max_before, min_after
from eventlens.session import shuffle_partitions

# Tens of megabytes for rows with a few short columns.
MAX_BROADCAST_ROWS = 200_000
# Join keys with a fan-out above roughly this value are spread across all tasks.
MAX_FAN_OUT = 100
# Sampling rate for hot key detection. Misses fewer than 1 in 10,000 keys at 3 * MAX_FAN_OUT rows.
FAN_OUT_SAMPLE_FRACTION = 0.1


def build_lookup_table(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per non-null ``key``, for joining to potentially skewed data.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle.
    Grouping by the key's hash as well keeps the join from reusing this aggregate's partitioning.
    """
    hashed = df.where(f"{key} IS NOT NULL").withColumn("_hash", F.hash(key))
    if aggregates:
        return hashed.groupBy(key, "_hash").agg(*aggregates).drop("_hash")
    return hashed.select(key, "_hash").distinct().drop("_hash")


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it is small enough to broadcast; otherwise return ``None``."""
    head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    return head if head.num_rows <= MAX_BROADCAST_ROWS else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` and broadcast it if it is small enough; otherwise return it unchanged.

    The planner estimates an aggregate to be as large as its input, and would shuffle the other side
    of a join before discovering that a broadcast was possible.
    """
    collected = collect_if_small(df)
    if collected is None:
        return df
    return broadcast(df.sparkSession.createDataFrame(collected, df.schema))


def find_hot_keys(df: DataFrame, key: str, workspace: Workspace) -> DataFrame | None:
    """Return the ``key`` values estimated by sampling to exceed ``MAX_FAN_OUT`` rows, or ``None``."""
    counts = (
        df.select(key)
        .dropna()
        .sample(FAN_OUT_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_rows"))
    )
    hot_keys = counts.where(
        col("_rows") > MAX_FAN_OUT * FAN_OUT_SAMPLE_FRACTION
    ).select(key)
    if (collected := collect_if_small(hot_keys)) is None:
        # Materialize the keys so that every join sees the same set, even if a task is retried.
        return workspace.save(hot_keys)
    return (
        broadcast(df.sparkSession.createDataFrame(collected, hot_keys.schema))
        if collected.num_rows
        else None
    )


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, salting hot keys to spread them across tasks.

    Adaptive execution detects skew by input size, so it misses keys with small input but large output.
    These keys are salted over a grid: each left row is replicated across one grid row, and each right
    row across one grid column. Hot keys are found by sampling, which affects the plan but not the result.
    """
    spark = left.sparkSession
    if (hot_keys := find_hot_keys(right, key, Workspace(spark, "hot-keys"))) is None:
        return left.join(right, key)
    num_partitions = shuffle_partitions(spark)
    grid_size = math.isqrt(4 * num_partitions)
    salted_keys = [key, "_row", "_column"]

    def salt_hot_rows(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(hot_keys, key, "left_semi")
            .withColumn(salt_col, pmod(xxhash64(*df.columns), lit(grid_size)))
            .withColumn(replica_col, expr(f"explode(sequence(0L, {grid_size - 1}L))"))
            .repartition(num_partitions, *salted_keys)
        )

    salted_join = salt_hot_rows(left, "_row", "_column").join(
        salt_hot_rows(right, "_column", "_row"), salted_keys
    )
    unsalted_join = left.join(hot_keys, key, "left_anti").join(right, key)
    return unsalted_join.unionByName(salted_join.drop("_row", "_column"))


def join_nearest_in_time(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ids: tuple[str, str],
    tolerance: timedelta,
) -> DataFrame:
    """As-of join each probe on ``keys`` to the target nearest in ``time_col``, in either direction.

    Adds ``nearest``, a struct of the target's columns, which is null if no target is within
    ``tolerance``. ``ids`` names the unique integer id columns of the probes and the targets; ties are
    broken by the smaller target id. Null keys and timestamps never match. Both sides are unioned
    into one timeline per key, so no candidate pairs are generated.
    """
    probe_id, target_id = ids
    timeline = probes.selectExpr(
        *keys, time_col, "true AS is_probe", f"{probe_id} AS id", "struct(*) AS probe"
    ).unionByName(
        targets.dropna(subset=[*keys, time_col]).selectExpr(
            *keys,
            time_col,
            "false AS is_probe",
            f"{target_id} AS id",
            "struct(*) AS target",
        ),
        allowMissingColumns=True,
    )
    neighbours = OrderedGroups(timeline, keys, [time_col, "is_probe", "id"]).scan(
        timeline,
        before=max_before(
            f"if(is_probe, NULL, struct({time_col}, ~id AS rank, target))"
        ),
        after=min_after(f"if(is_probe, NULL, struct({time_col}, id AS rank, target))"),
    )

    def build_candidate(direction: str) -> Column:
        gap = expr(f"abs({direction}.{time_col} - {time_col})")
        candidate = struct(
            gap.alias("gap"), f"{direction}.target.{target_id}", f"{direction}.target"
        )
        return when(gap <= tolerance, candidate)

    nearest = least(build_candidate("before"), build_candidate("after"))["target"]
    return neighbours.where("is_probe").select("probe.*", nearest.alias("nearest"))
