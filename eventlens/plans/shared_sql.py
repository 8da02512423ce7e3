"""Shared DuckDB SQL fragments used to build the jobs' reference queries."""

STARTS = "(SELECT * FROM ride_events WHERE is_start)"

LATEST_FARES = """(
    SELECT * FROM taxi_fares WHERE ride_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at DESC, fare_id DESC) = 1)"""

LATEST_STARTS = """(
    SELECT * FROM ride_events WHERE is_start AND ride_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at DESC, event_id DESC) = 1)"""

LATEST_ENDS = """(
    SELECT * FROM ride_events WHERE NOT is_start AND ride_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at DESC, event_id DESC) = 1)"""

FARE_COLUMNS = (
    "ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare"
)

HAS_REVENUE_FIELDS = (
    "driver_id IS NOT NULL AND start_time IS NOT NULL AND total_fare IS NOT NULL"
)

HAS_VALID_TIMES = "end_time > start_time AND end_time <= start_time + INTERVAL 24 HOUR"

HAS_VALID_START_COORDS = """
    start_lon <> 0 AND abs(start_lon) <= 180 AND start_lat <> 0 AND abs(start_lat) <= 90"""

ROUTES = f"""(
    SELECT *,
           floor(start_lon * 128)::BIGINT AS from_x, floor(start_lat * 128)::BIGINT AS from_y,
           floor(end_lon * 128)::BIGINT AS to_x, floor(end_lat * 128)::BIGINT AS to_y
    FROM {LATEST_ENDS}
    WHERE {HAS_VALID_START_COORDS}
      AND end_lon <> 0 AND abs(end_lon) <= 180 AND end_lat <> 0 AND abs(end_lat) <= 90)"""

WORDS = """(
    SELECT arrived_at, sender, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word
    FROM text_lines)"""


def assign_sliding_hour_windows(relation: str) -> str:
    """Build SQL that assigns each row to the two one-hour sliding windows containing its ``start_time``."""
    return f"""(
    SELECT *, time_bucket(INTERVAL 30 MINUTE, start_time) + to_minutes(unnest([30, 60])) AS window_end
    FROM {relation} WHERE start_time IS NOT NULL)"""


def assign_word_windows(relation: str) -> str:
    """Build SQL that assigns each row to the six sliding windows containing its ``arrived_at``."""
    return f"""(
    SELECT *,
           time_bucket(INTERVAL 5 SECOND, arrived_at) + to_seconds(unnest(range(5, 35, 5))) AS window_end
    FROM {relation})"""


def build_revenue_sql(fares: str) -> str:
    """Build SQL for the fare count and total revenue per one-hour sliding window and driver."""
    return f"""(
    SELECT window_end, driver_id, count(*) AS fares, sum(total_fare)::DECIMAL(22,2) AS total
    FROM {assign_sliding_hour_windows(fares)} WHERE {HAS_REVENUE_FIELDS} GROUP BY ALL)"""


def build_leaderboard_sql(totals: str, partition_by: str = "window_end") -> str:
    """Build SQL for the top three distinct totals per group, keeping the largest driver id on ties."""
    return f"""(
    SELECT {partition_by}, row_number() OVER (PARTITION BY {partition_by} ORDER BY total DESC) AS rnk, driver_id, total
    FROM (SELECT {partition_by}, total, max(driver_id) AS driver_id FROM {totals} GROUP BY ALL)
    QUALIFY rnk <= 3)"""


def build_pairing_outcomes_sql(within_timeout: str = "true") -> str:
    """Build SQL that replays pairing in arrival order. ``within_timeout`` is a predicate on ``next_at``."""
    return f"""(
    WITH RECURSIVE records AS MATERIALIZED (
        SELECT *, row_number() OVER ride AS seq, lead(is_fare) OVER ride AS next_is_fare,
               lead(arrived_at) OVER ride AS next_at, lead(id) OVER ride AS next_id
        FROM (SELECT ride_id, arrived_at, true AS is_fare, fare_id AS id FROM taxi_fares
              UNION ALL SELECT ride_id, arrived_at, false, event_id FROM {STARTS})
        WINDOW ride AS (PARTITION BY ride_id ORDER BY arrived_at, is_fare, id)
    ), fates AS MATERIALIZED (
        SELECT *, CASE WHEN ride_id IS NULL OR next_at IS NULL OR NOT ({within_timeout})
                       THEN if(is_fare, 'unmatched_fare', 'unmatched_ride')
                       WHEN next_is_fare = is_fare THEN 'overwritten' ELSE 'matched' END AS outcome
        FROM records
    ), waiting AS (
        SELECT * FROM fates WHERE seq = 1 OR ride_id IS NULL
        UNION ALL
        SELECT f.* FROM waiting w JOIN fates f
          ON f.ride_id = w.ride_id AND f.seq = w.seq + if(w.outcome = 'matched', 2, 1)
    )
    SELECT CASE WHEN is_fare THEN id WHEN outcome = 'matched' THEN next_id END AS fare_id,
           CASE WHEN NOT is_fare THEN id WHEN outcome = 'matched' THEN next_id END AS event_id,
           ride_id, outcome, next_at
    FROM waiting)"""
