"""DuckDB reference queries for the final results of the jobs in :mod:`eventlens.streaming.replay`."""

from eventlens.plans.ingest_sql import PARSED_LINES, VALID_FARES, VALID_RIDES
from eventlens.plans.revenue_sql import build_leaderboard_report_sql
from eventlens.plans.shared_sql import (
    HAS_REVENUE_FIELDS,
    FARE_COLUMNS,
    LATEST_FARES,
    STARTS,
    WORDS,
    assign_sliding_hour_windows,
    build_leaderboard_sql,
    build_pairing_outcomes_sql,
    build_revenue_sql,
)
from eventlens.plans.words_sql import WORD_COUNTS, WORD_REPORT_LINE

_LIVE_PAIRING = build_pairing_outcomes_sql("next_at <= arrived_at + INTERVAL 30 MINUTE")

_FIRST_MATCHED_FARES = f"""(
    SELECT * FROM ({VALID_FARES})
    WHERE ride_id IN (SELECT ride_id FROM ({VALID_RIDES}) WHERE is_start AND ride_id % 1000 <> 0)
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY file_name, line_no) = 1)"""

WORD_COUNT_REPORT = f"SELECT *, {WORD_REPORT_LINE} AS report FROM ({WORD_COUNTS})"

WORD_TOTALS = f"""
SELECT word, count(*) AS cnt, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM {WORDS} GROUP BY word
"""

FILE_LEADERBOARD_REPORT = build_leaderboard_report_sql(
    build_leaderboard_sql(build_revenue_sql(_FIRST_MATCHED_FARES))
)

LOADED_PER_DAY = f"""
SELECT feed, event_time::DATE AS event_date, count(*) AS records,
       count(DISTINCT ride_id) AS rides, count(DISTINCT file_name) AS files
FROM {PARSED_LINES} WHERE reason IS NULL GROUP BY ALL
"""

LIVE_PAIRING_OUTCOMES = (
    f"SELECT fare_id, event_id, ride_id, outcome FROM {_LIVE_PAIRING}"
)

FARES_WITH_NEARBY_STARTS = f"""
SELECT fare_id, event_id, coalesce(f.ride_id, s.ride_id) AS ride_id,
       CASE WHEN event_id IS NULL THEN 'unmatched_fare'
            WHEN fare_id IS NULL THEN 'unmatched_ride' ELSE 'matched' END AS outcome,
       f.driver_id, total_fare, passenger_cnt
FROM taxi_fares f FULL JOIN {STARTS} s ON f.ride_id = s.ride_id
 AND s.arrived_at >= f.arrived_at - INTERVAL 30 MINUTE
 AND s.arrived_at <= f.arrived_at + INTERVAL 30 MINUTE
"""

LIVE_LEADERBOARD = f"""
WITH pairs AS (
    SELECT f.*, next_at FROM {_LIVE_PAIRING} p JOIN taxi_fares f USING (fare_id)
    WHERE outcome = 'matched' AND {HAS_REVENUE_FIELDS}
), totals AS (
    SELECT window_end, driver_id, sum(total_fare)::DECIMAL(22,2) AS total
    FROM {assign_sliding_hour_windows("pairs")} WHERE next_at < window_end + INTERVAL 10 MINUTE GROUP BY ALL
)
SELECT * FROM {build_leaderboard_sql("totals")}
"""

CORRECTED_REVENUE = f"""
SELECT window_end, driver_id, fares AS rides, total FROM {build_revenue_sql(LATEST_FARES)}
"""

DEDUPLICATED_FARES = f"""
SELECT fare_id, arrived_at, {FARE_COLUMNS} FROM taxi_fares
QUALIFY coalesce(arrived_at - INTERVAL 1 HOUR > lag(arrived_at) OVER (
    PARTITION BY {FARE_COLUMNS} ORDER BY arrived_at, fare_id), true)
"""

OPEN_RIDE_ALERTS = f"""
SELECT event_id, ride_id, taxi_id, driver_id, arrived_at + INTERVAL 2 HOUR AS alert_at
FROM {STARTS} s WHERE ride_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ride_events e WHERE NOT e.is_start AND e.ride_id = s.ride_id
      AND e.arrived_at BETWEEN s.arrived_at - INTERVAL 2 HOUR AND s.arrived_at + INTERVAL 2 HOUR)
"""

DRIVER_SHIFTS = """
WITH fares AS (
    SELECT *, start_time - INTERVAL 2 HOUR
                  > lag(start_time) OVER (PARTITION BY driver_id ORDER BY start_time) AS after_break
    FROM taxi_fares
    WHERE driver_id IS NOT NULL AND arrived_at BETWEEN start_time AND start_time + INTERVAL 2 HOUR
)
SELECT driver_id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS fares,
       coalesce(sum(total_fare), 0)::DECIMAL(22,2) AS total
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY driver_id ORDER BY start_time) AS shift
      FROM fares)
GROUP BY driver_id, shift
"""

TAXI_STATUS = """
SELECT taxi_id, if(is_start, start_time, end_time) AS as_of, is_start AS occupied, ride_id, driver_id,
       if(is_start, start_lon, end_lon) AS lon, if(is_start, start_lat, end_lat) AS lat
FROM ride_events WHERE taxi_id IS NOT NULL AND as_of IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY taxi_id ORDER BY as_of DESC, is_start DESC, arrived_at DESC, event_id DESC) = 1
"""

SETTLED_PAIRS = f"""
WITH live AS MATERIALIZED (
    SELECT p.* EXCLUDE (next_at), coalesce(f.arrived_at, e.arrived_at) AS arrived_at
    FROM {_LIVE_PAIRING} p LEFT JOIN taxi_fares f USING (fare_id) LEFT JOIN ride_events e USING (event_id)
), marked AS (
    SELECT *, ride_id IS NOT NULL AND outcome LIKE 'unmatched%'
              AND NOT bool_or(outcome = 'matched') OVER (PARTITION BY ride_id)
              AND row_number() OVER (
                  PARTITION BY ride_id, outcome ORDER BY arrived_at DESC, fare_id DESC, event_id DESC) = 1 AS is_last
    FROM live
), judged AS (
    SELECT *, is_last AND count(*) FILTER (is_last) OVER (PARTITION BY ride_id) = 2 AS is_recovered FROM marked
), settled AS (
    SELECT fare_id, event_id, ride_id, outcome FROM judged WHERE NOT is_recovered
    UNION ALL
    SELECT max(fare_id), max(event_id), ride_id, 'recovered' FROM judged WHERE is_recovered GROUP BY ride_id
)
SELECT s.*, f.arrived_at AS fare_arrived_at, f.taxi_id AS fare_taxi_id, f.driver_id AS fare_driver_id,
       f.start_time AS fare_start_time, payment_type, tip, tolls, total_fare,
       e.arrived_at AS ride_arrived_at, e.taxi_id AS ride_taxi_id, e.driver_id AS ride_driver_id,
       e.start_time AS ride_start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt
FROM settled s LEFT JOIN taxi_fares f USING (fare_id) LEFT JOIN ride_events e USING (event_id)
"""

_FINAL_FARES = (
    f"(SELECT * FROM {LATEST_FARES} WHERE ride_id IN (SELECT ride_id FROM {STARTS}))"
)

LEADERBOARD_AUDIT = f"""
WITH l AS ({LIVE_LEADERBOARD}), f AS {build_leaderboard_sql(build_revenue_sql(_FINAL_FARES))}
SELECT window_end, rnk, l.driver_id AS live_driver_id, l.total AS live_total,
       f.driver_id AS final_driver_id, f.total AS final_total,
       CASE WHEN l.total IS NULL THEN 'added' WHEN f.total IS NULL THEN 'withdrawn'
            WHEN l.driver_id <> f.driver_id THEN 'driver_changed'
            WHEN l.total <> f.total THEN 'total_changed' ELSE 'confirmed' END AS verdict
FROM l FULL JOIN f USING (window_end, rnk)
"""


def _build_first_shipped_sql(source_sql: str) -> str:
    return f"""(
    SELECT *, regexp_extract(file_name, '-(.*)-', 1) AS shipment FROM {source_sql}
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY shipment, file_name, line_no) = 1)"""


_ON_TIME_TOTALS = f"""(
    WITH pairs AS MATERIALIZED (
        SELECT f.driver_id, f.start_time, f.total_fare, greatest(f.shipment, s.shipment) AS shipment
        FROM {_build_first_shipped_sql(f"({VALID_FARES})")} f
        JOIN {_build_first_shipped_sql(f"({VALID_RIDES}) WHERE is_start AND ride_id % 1000 <> 0")} s USING (ride_id)
    )
    SELECT window_end, driver_id, sum(total_fare)::DECIMAL(22,2) AS total FROM {assign_sliding_hour_windows("pairs")} p
    WHERE coalesce(window_end > (SELECT max(start_time) FROM pairs WHERE shipment < p.shipment), true)
    GROUP BY ALL)"""

LIVE_FILE_LEADERBOARD_REPORT = build_leaderboard_report_sql(
    build_leaderboard_sql(_ON_TIME_TOTALS)
)
