"""DuckDB reference queries for :mod:`eventlens.plans.revenue`."""

from eventlens.plans.shared_sql import (
    HAS_REVENUE_FIELDS,
    LATEST_FARES,
    LATEST_STARTS,
    STARTS,
    HAS_VALID_START_COORDS,
    build_leaderboard_sql,
    build_pairing_outcomes_sql,
    build_revenue_sql,
)


def build_leaderboard_report_sql(leaderboard: str) -> str:
    """Build SQL that emits each leaderboard row with its report line at window end and 30 minutes later."""
    return f"""
SELECT window_end + to_minutes(unnest([0, 30])) AS emitted_at, *,
       'driverId: ' || driver_id || ' total：' || total || ' at '
           || strftime(window_end, '%Y-%m-%d %H:%M:%S') AS report
FROM {leaderboard}
"""


DRIVER_REVENUE = f"""
SELECT window_end - INTERVAL 1 HOUR AS window_start, * FROM {build_revenue_sql("taxi_fares")}
"""

TOP_DRIVERS = f"""
WITH paid AS (
    SELECT * FROM taxi_fares WHERE ride_id % 1000 <> 0
      AND fare_id IN (SELECT fare_id FROM {build_pairing_outcomes_sql()} WHERE outcome = 'matched')
)
SELECT * FROM {build_leaderboard_sql(build_revenue_sql("paid"))}
"""

TOP_DRIVERS_REPORT = build_leaderboard_report_sql(f"({TOP_DRIVERS})")

HOURLY_TOP_TIPS = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, driver_id) AS rnk,
       driver_id, tips
FROM (SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id,
             sum(tip)::DECIMAL(22,2) AS tips
      FROM {LATEST_FARES}
      WHERE driver_id IS NOT NULL AND start_time IS NOT NULL AND tip IS NOT NULL GROUP BY ALL)
QUALIFY rnk <= 3
"""

DRIVER_TRAILING_REVENUE = f"""
SELECT ride_id, driver_id, start_time, count(*) OVER last_hour AS fares,
       (sum(total_fare) OVER last_hour)::DECIMAL(22,2) AS total
FROM {LATEST_FARES} WHERE {HAS_REVENUE_FIELDS}
WINDOW last_hour AS (PARTITION BY driver_id ORDER BY epoch_us(start_time) RANGE 3599999999 PRECEDING)
"""

DRIVER_RANK_CHANGES = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY window_end ORDER BY total DESC) AS rnk,
           max(total) OVER (PARTITION BY window_end) - total AS behind
    FROM {build_revenue_sql(LATEST_FARES)}
)
SELECT r.window_end, r.driver_id, r.total, r.rnk, p.rnk AS prev_rnk, r.behind::DECIMAL(22,2) AS behind
FROM ranked r LEFT JOIN ranked p
  ON p.driver_id = r.driver_id AND p.window_end = r.window_end - INTERVAL 30 MINUTE
"""

LEADERBOARD_STREAKS = f"""
SELECT driver_id, min(window_end) AS first_end, max(window_end) AS last_end,
       count(*) AS n_windows, min(rnk) AS best_rnk
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY window_end) AS appearance
      FROM {build_leaderboard_sql(build_revenue_sql(LATEST_FARES))})
GROUP BY driver_id, window_end - to_minutes(30 * appearance)
"""

TOP_DRIVERS_PER_AREA = f"""
WITH totals AS (
    SELECT start_time::DATE AS ride_date, floor(start_lon * 32)::BIGINT AS area_x,
           floor(start_lat * 32)::BIGINT AS area_y, driver_id, sum(total_fare)::DECIMAL(22,2) AS total
    FROM {LATEST_FARES} JOIN (SELECT ride_id, start_lon, start_lat FROM {LATEST_STARTS}) USING (ride_id)
    WHERE {HAS_REVENUE_FIELDS} AND {HAS_VALID_START_COORDS} GROUP BY ALL
)
SELECT * FROM {build_leaderboard_sql("totals", "ride_date, area_x, area_y")}
"""

DRIVER_DAILY_STATEMENTS = f"""
WITH fares AS (
    SELECT *, EXISTS (SELECT 1 FROM {STARTS} s WHERE s.ride_id = f.ride_id) AS backed
    FROM {LATEST_FARES} f WHERE driver_id IS NOT NULL AND start_time IS NOT NULL
), days AS (
    SELECT driver_id, start_time::DATE AS ride_date, count(*) FILTER (backed) AS rides,
           coalesce(sum(total_fare) FILTER (backed), 0)::DECIMAL(22,2) AS earned,
           coalesce(sum(tip) FILTER (backed), 0)::DECIMAL(22,2) AS tips,
           coalesce(sum(tolls) FILTER (backed), 0)::DECIMAL(22,2) AS tolls,
           coalesce(sum(total_fare) FILTER (NOT backed), 0)::DECIMAL(22,2) AS held
    FROM fares GROUP BY ALL
)
SELECT *, (sum(earned) OVER (PARTITION BY driver_id ORDER BY ride_date))::DECIMAL(22,2) AS balance
FROM days
"""

REVENUE_ROLLUP = f"""
SELECT ['date_payment', 'date', 'payment', 'all'][grouping(ride_date, payment_type) + 1] AS grain,
       ride_date, payment_type, count(*) AS rides, count(DISTINCT driver_id) AS drivers,
       coalesce(sum(total_fare), 0)::DECIMAL(22,2) AS total,
       coalesce(sum(tip), 0)::DECIMAL(22,2) AS tips
FROM (SELECT *, start_time::DATE AS ride_date FROM {LATEST_FARES} WHERE start_time IS NOT NULL)
GROUP BY CUBE (ride_date, payment_type) HAVING count(*) > 0
"""
