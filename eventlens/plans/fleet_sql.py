"""DuckDB reference queries for :mod:`eventlens.plans.fleet`."""

from eventlens.plans.shared_sql import (
    LATEST_ENDS,
    LATEST_FARES,
    LATEST_STARTS,
    HAS_VALID_TIMES,
    ROUTES,
    HAS_VALID_START_COORDS,
    assign_sliding_hour_windows,
)

_RIDES_WITH_VALID_TIMES = f"(SELECT * FROM {LATEST_ENDS} WHERE {HAS_VALID_TIMES})"

BUSIEST_PICKUP_CELLS = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY pickups DESC, x, y) AS rnk,
       x, y, pickups, passengers
FROM (SELECT window_end, floor(start_lon * 128)::BIGINT AS x, floor(start_lat * 128)::BIGINT AS y,
             count(*) AS pickups, coalesce(sum(passenger_cnt), 0)::BIGINT AS passengers
      FROM {assign_sliding_hour_windows(LATEST_STARTS)} WHERE {HAS_VALID_START_COORDS} GROUP BY ALL)
QUALIFY rnk <= 3
"""

TOP_ROUTES = f"""
SELECT ride_date,
       row_number() OVER (PARTITION BY ride_date ORDER BY total DESC, from_x, from_y, to_x, to_y) AS rnk,
       from_x, from_y, to_x, to_y, rides, total
FROM (SELECT r.start_time::DATE AS ride_date, from_x, from_y, to_x, to_y, count(*) AS rides,
             sum(total_fare)::DECIMAL(22,2) AS total
      FROM {ROUTES} r JOIN {LATEST_FARES} f USING (ride_id)
      WHERE r.start_time IS NOT NULL AND total_fare IS NOT NULL GROUP BY ALL)
QUALIFY rnk <= 10
"""

FARE_OUTLIERS = f"""
WITH rides AS (
    SELECT ride_id, f.driver_id, abs(to_x - from_x) + abs(to_y - from_y) AS distance, total_fare
    FROM {ROUTES} r JOIN {LATEST_FARES} f USING (ride_id) WHERE total_fare IS NOT NULL
), medians AS (
    SELECT distance, list_sort(list(total_fare))[(count(*) + 1) // 2] AS median_fare
    FROM rides GROUP BY distance HAVING count(*) >= 20
)
SELECT rides.*, median_fare FROM rides JOIN medians USING (distance)
WHERE total_fare > 3 * median_fare OR 3 * total_fare < median_fare
"""

RIDES_IN_PROGRESS = f"""
WITH rides AS {_RIDES_WITH_VALID_TIMES}, hours AS (
    SELECT hour_start, count(*) AS rides
    FROM (SELECT unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
          FROM rides)
    GROUP BY ALL
), loads AS (
    SELECT date_trunc('hour', instant) AS hour_start, instant, count(*) AS under_way
    FROM (SELECT hour_start AS instant FROM hours UNION SELECT start_time FROM rides)
    JOIN rides ON start_time <= instant AND instant < end_time GROUP BY ALL
)
SELECT hour_start, rides, under_way AS peak, instant AS peak_at FROM hours JOIN loads USING (hour_start)
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY under_way DESC, instant) = 1
"""

TAXI_UTILIZATION = f"""
WITH pieces AS (
    SELECT taxi_id, ride_id, day, epoch_us(greatest(start_time, day)) AS since,
           epoch_us(least(end_time, day + INTERVAL 1 DAY)) AS until
    FROM (SELECT *, unnest(range(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS day
          FROM {_RIDES_WITH_VALID_TIMES} WHERE taxi_id IS NOT NULL)
), openings AS (
    SELECT DISTINCT taxi_id, day, since FROM pieces p
    WHERE NOT EXISTS (SELECT 1 FROM pieces o WHERE o.taxi_id = p.taxi_id AND o.day = p.day
                                               AND o.since < p.since AND o.until >= p.since)
), stretches AS (
    SELECT p.taxi_id, p.day, o.since, max(until) AS until
    FROM pieces p ASOF JOIN openings o ON p.taxi_id = o.taxi_id AND p.day = o.day AND p.since >= o.since
    GROUP BY ALL
)
SELECT taxi_id, day::DATE AS work_date, count(*) AS stretches,
       (sum(until - since) // 1000000)::BIGINT AS busy_seconds,
       max(idle) // 1000000 AS longest_idle_seconds
FROM (SELECT *, since - lag(until) OVER (PARTITION BY taxi_id, day ORDER BY since) AS idle
      FROM stretches)
GROUP BY ALL
"""

OVERLAPPING_RIDES = f"""
WITH rides AS {_RIDES_WITH_VALID_TIMES}
SELECT r.ride_id, r.driver_id, r.start_time, r.end_time, count(*) AS n_overlaps
FROM rides r JOIN rides o ON o.driver_id = r.driver_id AND o.ride_id <> r.ride_id
 AND o.start_time < r.end_time AND r.start_time < o.end_time
GROUP BY ALL
"""
