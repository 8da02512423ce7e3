"""DuckDB SQL equivalents of the jobs in :mod:`eventlens.plans.network` that SQL can reproduce exactly."""

from eventlens.plans.shared_sql import HAS_VALID_TIMES, ROUTES

DRIVER_FLEETS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT driver_id, taxi_id FROM ride_events
    WHERE driver_id IS NOT NULL AND taxi_id IS NOT NULL
), colleagues AS MATERIALIZED (
    SELECT DISTINCT a.driver_id, b.driver_id AS other FROM links a JOIN links b USING (taxi_id)
), reached AS (
    SELECT driver_id, driver_id AS other FROM links
    UNION
    SELECT r.driver_id, c.other FROM reached r JOIN colleagues c ON c.driver_id = r.other
), members AS (
    SELECT driver_id, min(other) AS fleet_id FROM reached GROUP BY ALL
), fleets AS (
    SELECT fleet_id, count(DISTINCT driver_id) AS drivers, count(DISTINCT taxi_id) AS taxis
    FROM members JOIN links USING (driver_id) GROUP BY ALL
)
SELECT driver_id, fleet_id, drivers, taxis FROM members JOIN fleets USING (fleet_id)
"""

CELL_TRAVEL_TIMES = f"""
WITH RECURSIVE rides AS MATERIALIZED (
    SELECT *, (epoch_us(end_time) - epoch_us(start_time) + 999999) // 1000000 AS seconds
    FROM {ROUTES} WHERE {HAS_VALID_TIMES}
), connections AS MATERIALIZED (
    SELECT from_x, from_y, to_x, to_y, list_sort(list(seconds))[(count(*) + 1) // 2] AS seconds
    FROM rides WHERE from_x <> to_x OR from_y <> to_y GROUP BY from_x, from_y, to_x, to_y
), best(x, y, way) USING KEY (x, y) AS (
    (SELECT from_x, from_y, [0, 0]::BIGINT[] FROM rides
     GROUP BY from_x, from_y ORDER BY count(*) DESC, from_x, from_y LIMIT 1)
    UNION ALL
    SELECT to_x, to_y, found.way
    FROM (SELECT to_x, to_y, min([way[1] + seconds, way[2] + 1]) AS way
          FROM best JOIN connections ON from_x = x AND from_y = y GROUP BY to_x, to_y) found
    LEFT JOIN recurring.best known ON known.x = to_x AND known.y = to_y
    WHERE known.way IS NULL OR found.way < known.way
)
SELECT x, y, way[1] AS travel_seconds, way[2] AS legs FROM best
"""
