"""DuckDB SQL equivalents of the jobs in :mod:`eventlens.plans.refresh`."""

from eventlens.plans.ingest_sql import VALID_FARES
from eventlens.plans.shared_sql import (
    HAS_REVENUE_FIELDS,
    FARE_COLUMNS,
    LATEST_FARES,
    assign_sliding_hour_windows,
)

REVENUE_CHANGE_LOG = f"""
SELECT *, (sum(added) OVER so_far)::DECIMAL(22,2) AS total, count(*) OVER so_far > 1 AS restated
FROM (SELECT arrived_at::DATE AS load_date, window_end, driver_id,
             sum(total_fare)::DECIMAL(22,2) AS added
      FROM {assign_sliding_hour_windows("taxi_fares")} WHERE {HAS_REVENUE_FIELDS} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY window_end, driver_id ORDER BY load_date)
"""

MERGED_FARES = f"""
WITH stored AS (
    SELECT {FARE_COLUMNS} FROM {LATEST_FARES}
), changes AS (
    SELECT {FARE_COLUMNS} FROM ({VALID_FARES})
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, if(ride_id IN (SELECT ride_id FROM stored), 'updated', 'inserted') AS merge_result
FROM changes
UNION ALL
SELECT *, 'kept' FROM stored WHERE ride_id NOT IN (SELECT ride_id FROM changes)
"""
