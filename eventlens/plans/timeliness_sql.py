"""DuckDB reference queries for :mod:`eventlens.plans.timeliness`."""

from eventlens.plans.shared_sql import (
    HAS_REVENUE_FIELDS,
    STARTS,
    assign_sliding_hour_windows,
)

_FARE_FEED = """(
    SELECT *, row_number() OVER (ORDER BY arrived_at, fare_id) AS seq,
           max(start_time) OVER (ORDER BY arrived_at, fare_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM taxi_fares WHERE start_time IS NOT NULL)"""

FARE_WATERMARKS = f"""
SELECT fare_id, start_time, seen - INTERVAL 1 MILLISECOND AS watermark,
       coalesce(start_time < seen, false) AS out_of_order
FROM {_FARE_FEED}
"""

REVENUE_WITHOUT_LATE_FARES = f"""
SELECT window_end, driver_id, count(*) AS fares, sum(total_fare)::DECIMAL(22,2) AS total
FROM {assign_sliding_hour_windows(_FARE_FEED)} WHERE {HAS_REVENUE_FIELDS} AND (seen IS NULL OR seen < window_end)
GROUP BY ALL
"""

LATE_FARES = f"""
WITH feed AS {_FARE_FEED}, late AS (
    SELECT * FROM {assign_sliding_hour_windows("feed")} WHERE seen >= window_end
), closers AS (
    SELECT window_end, arg_min(fare_id, seq) AS closed_by, min(arrived_at) AS closed_at
    FROM (SELECT DISTINCT window_end FROM late) JOIN feed ON start_time >= window_end GROUP BY ALL
)
SELECT fare_id, window_end, closed_by, closed_at, driver_id, total_fare
FROM late JOIN closers USING (window_end)
"""

LOSSES_BY_WATERMARK_DELAY = f"""
WITH delays AS (
    SELECT unnest([0, 10, 60, 600, 3600, 21600, 86400])::BIGINT AS delay_seconds
), misses AS (
    SELECT delay_seconds, fare_id, total_fare, count(*) AS missed
    FROM delays JOIN {assign_sliding_hour_windows(_FARE_FEED)} ON seen >= window_end + to_seconds(delay_seconds)
    GROUP BY ALL
)
SELECT delay_seconds, (SELECT count(start_time) FROM taxi_fares) - count(missed) AS missed_none,
       count(*) FILTER (missed = 1) AS missed_one, count(*) FILTER (missed = 2) AS missed_both,
       coalesce(sum(total_fare) FILTER (missed = 2), 0)::DECIMAL(22,2) AS lost_total
FROM delays LEFT JOIN misses USING (delay_seconds) GROUP BY delay_seconds
"""

LOSSES_BY_PAIRING_TIMEOUT = f"""
WITH waits AS (
    SELECT epoch_us(arrived_at) - epoch_us(start_at) AS wait, total_fare
    FROM (SELECT * FROM taxi_fares
          QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at, fare_id) = 1)
    JOIN (SELECT ride_id, min(arrived_at) AS start_at FROM {STARTS} GROUP BY ALL) USING (ride_id)
), timeouts AS (
    SELECT unnest([1, 10, 60, 600, 1800, 3600, 86400])::BIGINT * 1000000 AS timeout
)
SELECT timeout // 1000000 AS timeout_seconds,
       (SELECT count(*) FROM waits WHERE abs(wait) <= timeout) AS paired,
       (SELECT count(*) FROM waits WHERE wait > timeout) AS fare_late,
       (SELECT count(*) FROM waits WHERE wait < -timeout) AS start_late,
       (SELECT coalesce(sum(total_fare), 0)::DECIMAL(22,2) FROM waits WHERE abs(wait) > timeout)
           AS lost_total
FROM timeouts
"""

PAIRING_BACKLOG = f"""
WITH records AS (
    SELECT ride_id, arrived_at, true AS is_fare FROM taxi_fares WHERE ride_id IS NOT NULL
    UNION ALL SELECT ride_id, arrived_at, false FROM {STARTS} WHERE ride_id IS NOT NULL
), periods AS (
    SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, arrived_at) + INTERVAL 30 MINUTE AS as_of
    FROM records
), rides AS (
    SELECT coalesce(min(arrived_at) FILTER (is_fare), 'infinity') AS fare_at,
           coalesce(min(arrived_at) FILTER (NOT is_fare), 'infinity') AS start_at
    FROM records GROUP BY ride_id
)
SELECT as_of, count(*) FILTER (start_at >= as_of) AS waiting_fares,
       count(*) FILTER (fare_at >= as_of) AS waiting_rides,
       count(*) FILTER (fare_at < as_of AND start_at < as_of) AS paired
FROM periods JOIN rides ON least(fare_at, start_at) < as_of GROUP BY as_of
"""

FEED_LAG_PROFILE = """
WITH records AS (
    SELECT 'fare' AS kind, arrived_at, start_time AS event_time FROM taxi_fares
    UNION ALL
    SELECT if(is_start, 'start', 'end'), arrived_at, if(is_start, start_time, end_time)
    FROM ride_events
), hours AS (
    SELECT kind, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS records,
           count(event_time) AS n,
           list_sort(list(if(micros < 0, micros - 999, micros) // 1000), 'ASC', 'NULLS LAST') AS lags
    FROM (SELECT *, epoch_us(arrived_at) - epoch_us(event_time) AS micros FROM records) GROUP BY ALL
)
SELECT kind, arrival_hour, records, records - n AS untimed, lags[1] AS min_ms,
       lags[(n + 1) // 2] AS median_ms, lags[(99 * n + 99) // 100] AS p99_ms, lags[n] AS max_ms
FROM hours
"""


def _build_deliveries_sql(feed: str, table: str, id_col: str, key_cols: str) -> str:
    order_by = f"ORDER BY arrived_at, {id_col}"
    return f"""
    SELECT '{feed}' AS feed, arrived_at::DATE AS arrival_date,
           (epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY content {order_by})) // 1000 AS gap,
           ride_id IS NOT NULL AND row_number() OVER (PARTITION BY {key_cols} {order_by}) > 1 AS is_known
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE ({id_col}, arrived_at))) AS content FROM {table})"""


FEED_DUPLICATE_RATES = f"""
WITH days AS (
    SELECT feed, arrival_date, count(*) AS records, count(*) FILTER (gap IS NULL AND NOT is_known) AS firsts,
           count(gap) AS repeats, count(*) FILTER (gap IS NULL AND is_known) AS corrections,
           list_sort(list(gap), 'ASC', 'NULLS LAST') AS gaps
    FROM ({_build_deliveries_sql("fare", "taxi_fares", "fare_id", "ride_id")}
          UNION ALL {_build_deliveries_sql("ride", "ride_events", "event_id", "ride_id, is_start")})
    GROUP BY ALL
)
SELECT * EXCLUDE (gaps), firsts / records AS first_share, repeats / records AS repeat_share,
       corrections / records AS correction_share, gaps[(repeats + 1) // 2] AS median_gap_ms,
       gaps[(99 * repeats + 99) // 100] AS p99_gap_ms, gaps[repeats] AS max_gap_ms
FROM days
"""
