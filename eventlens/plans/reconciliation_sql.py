"""DuckDB SQL equivalents of the jobs in :mod:`eventlens.plans.reconciliation`."""

from eventlens.plans.shared_sql import (
    FARE_COLUMNS,
    LATEST_ENDS,
    LATEST_FARES,
    LATEST_STARTS,
    STARTS,
    build_pairing_outcomes_sql,
)

FILTERED_STARTS = f"""
SELECT event_id, ride_id, start_time, taxi_id, driver_id FROM {STARTS} WHERE ride_id % 1000 <> 0
"""

FARES_WITH_STARTS = f"""
SELECT fare_id, event_id, ride_id, f.driver_id, f.start_time, payment_type, total_fare,
       s.driver_id AS ride_driver_id, start_lon, start_lat, passenger_cnt
FROM taxi_fares f JOIN {STARTS} s USING (ride_id)
"""

MATCHED_FARES = f"""
SELECT fare_id, {FARE_COLUMNS} FROM taxi_fares SEMI JOIN {STARTS} s USING (ride_id)
"""

UNMATCHED_FARES = f"""
SELECT fare_id, ride_id, taxi_id, driver_id, start_time, total_fare,
       EXISTS (SELECT 1 FROM ride_events e WHERE e.ride_id = f.ride_id AND NOT is_start) AS has_end
FROM taxi_fares f ANTI JOIN {STARTS} s USING (ride_id)
"""

UNMATCHED_RIDES = f"""
SELECT event_id, ride_id, taxi_id, driver_id, start_time, passenger_cnt
FROM {STARTS} s ANTI JOIN taxi_fares USING (ride_id)
"""

PAIRING_OUTCOMES = f"""
SELECT p.fare_id, event_id, p.ride_id, outcome, total_fare
FROM {build_pairing_outcomes_sql()} p LEFT JOIN taxi_fares USING (fare_id)
"""

DAILY_OUTCOMES = f"""
SELECT greatest(f.arrived_at, e.arrived_at)::DATE AS arrival_date, outcome,
       count(f.fare_id) AS fares, count(e.event_id) AS starts,
       coalesce(sum(total_fare), 0)::DECIMAL(22,2) AS total
FROM {build_pairing_outcomes_sql()} p
LEFT JOIN taxi_fares f USING (fare_id) LEFT JOIN ride_events e USING (event_id)
GROUP BY ALL
"""

PAIR_MISMATCHES = f"""
SELECT ride_id, f.driver_id AS fare_driver_id, s.driver_id AS ride_driver_id,
       f.driver_id IS DISTINCT FROM s.driver_id AS driver_differs,
       f.taxi_id IS DISTINCT FROM s.taxi_id AS taxi_differs,
       f.start_time IS DISTINCT FROM s.start_time AS time_differs, total_fare
FROM {LATEST_FARES} f JOIN {LATEST_STARTS} s USING (ride_id)
WHERE driver_differs OR taxi_differs OR time_differs
"""

SUGGESTED_RIDES = f"""
SELECT fare_id, event_id, s.ride_id,
       floor((epoch_us(s.start_time) - epoch_us(f.start_time)) / 1e6)::BIGINT AS gap_seconds
FROM ({UNMATCHED_FARES}) f LEFT JOIN ({UNMATCHED_RIDES}) s
  ON s.taxi_id = f.taxi_id AND abs(epoch_us(s.start_time) - epoch_us(f.start_time)) <= 300000000
QUALIFY row_number() OVER (
    PARTITION BY fare_id ORDER BY abs(epoch_us(s.start_time) - epoch_us(f.start_time)), event_id) = 1
"""

TRIPS = f"""
SELECT ride_id, coalesce(s.taxi_id, e.taxi_id, f.taxi_id) AS taxi_id,
       coalesce(s.driver_id, e.driver_id, f.driver_id) AS driver_id,
       coalesce(s.start_time, e.start_time, f.start_time) AS start_time, e.end_time,
       if(s.event_id IS NULL, e.start_lon, s.start_lon) AS start_lon,
       if(s.event_id IS NULL, e.start_lat, s.start_lat) AS start_lat, e.end_lon, e.end_lat,
       if(s.event_id IS NULL, e.passenger_cnt, s.passenger_cnt) AS passenger_cnt,
       payment_type, tip, total_fare, s.event_id IS NOT NULL AS has_start,
       e.event_id IS NOT NULL AS has_end, fare_id IS NOT NULL AS has_fare
FROM {LATEST_STARTS} s FULL JOIN {LATEST_ENDS} e USING (ride_id)
FULL JOIN {LATEST_FARES} f USING (ride_id)
"""
