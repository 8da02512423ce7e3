"""DuckDB reference query for :mod:`eventlens.plans.history`."""

_FIELDS = "taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare"

FARE_VERSIONS = f"""
SELECT ride_id, row_number() OVER ride AS version_no, fare_id, arrived_at AS valid_from,
       lead(arrived_at) OVER ride AS valid_to, {_FIELDS}
FROM (SELECT * FROM taxi_fares WHERE ride_id IS NOT NULL
      QUALIFY struct_pack({_FIELDS}) IS DISTINCT FROM
          lag(struct_pack({_FIELDS})) OVER (PARTITION BY ride_id ORDER BY arrived_at, fare_id))
WINDOW ride AS (PARTITION BY ride_id ORDER BY arrived_at, fare_id)
"""
