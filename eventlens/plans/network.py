"""Graph analytics on drivers connected by shared taxis and grid cells connected by rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr

from eventlens.folders import Workspace
from eventlens.functions import geo
from eventlens.functions.clock import SECOND, elapsed
from eventlens.operators.graphs import (
    connected_components,
    random_walk_scores,
    shortest_paths,
)
from eventlens.operators.joins import build_lookup_table
from eventlens.operators.quantiles import exact_percentiles
from eventlens.operators.records import (
    POSITION_COLUMNS,
    has_plausible_times,
    latest_ends,
    with_route,
)
from eventlens.sources.tables import read_table


def driver_taxi_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each driver to a fleet, defined as a connected component of the driver-taxi graph.

    Any ride event links its driver and taxi. A fleet is identified by its smallest ``driver_id``.
    """
    workspace = Workspace(spark, "fleets")
    events = read_table(spark, data_dir, "ride_events")
    edges = workspace.save(events.select("driver_id", "taxi_id").dropna().distinct())
    # Connect each taxi's drivers to one representative to avoid generating all driver pairs.
    representatives = build_lookup_table(
        edges, "taxi_id", expr("min(driver_id) AS keeper")
    )
    driver_edges = edges.join(representatives, "taxi_id")
    components = connected_components(
        driver_edges.selectExpr("driver_id AS src", "keeper AS dst")
    )
    members = workspace.save(
        driver_edges.groupBy("driver_id")
        .agg(expr("count_if(driver_id = keeper) AS taxis_kept"))
        .join(components.withColumnRenamed("node", "driver_id"), "driver_id", "left")
        .withColumn("component", coalesce("component", "driver_id"))
    )
    fleets = build_lookup_table(
        members,
        "component",
        expr("min(driver_id) AS fleet_id"),
        expr("count(*) AS drivers"),
        expr("sum(taxis_kept) AS taxis"),
    )
    return members.join(fleets, "component").select(
        "driver_id", "fleet_id", "drivers", "taxis"
    )


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over grid cells, with one edge per completed ride.

    The score is the share of time a taxi on a random walk would spend in the cell. Unlike
    ``arrivals``, it gives more weight to rides from other busy cells. Scores sum to 1.
    """
    rides = _read_cell_edges(spark, data_dir)
    flows = Workspace(spark, "flows").save(
        rides.groupBy("src", "dst").agg(expr("count(*) AS weight"))
    )
    traffic = (
        flows.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, leaving, entering)"
        )
        .groupBy("node")
        .agg(expr("sum(leaving) AS departures"), expr("sum(entering) AS arrivals"))
    )
    cell_scores = random_walk_scores(flows).join(traffic, "node")
    return cell_scores.select(
        *geo.decode_cell_id("node"), "score", "departures", "arrivals"
    )


def cell_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest pickup cell to every other cell.

    The rides from one cell to another form a directed edge weighted by their median duration.
    Unreachable cells are omitted.
    """
    timed_rides = _read_cell_edges(spark, data_dir, "start_time", "end_time")
    seconds_rounded_up = -elapsed("end_time", "start_time", SECOND)
    rides = Workspace(spark, "rides").save(
        timed_rides.where(has_plausible_times()).select(
            "src", "dst", seconds_rounded_up.alias("seconds")
        )
    )
    # A ride lasts at most a day, which bounds the number of distinct durations per edge.
    edges = exact_percentiles(
        rides.where("src != dst"), ["src", "dst"], "seconds", {"cost": 50}
    )
    origin = (
        rides.groupBy(col("src").alias("node"))
        .count()
        .orderBy(desc("count"), "node")
        .limit(1)
    )
    return shortest_paths(edges, origin).select(
        *geo.decode_cell_id("node"),
        expr("cost AS travel_seconds"),
        expr("hops AS legs"),
    )


def _read_cell_edges(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    rides = with_route(
        latest_ends(
            read_table(spark, data_dir, "ride_events"), *POSITION_COLUMNS, *columns
        )
    )
    return rides.select(
        geo.cell_id("from_x", "from_y").alias("src"),
        geo.cell_id("to_x", "to_y").alias("dst"),
        *columns,
    )
