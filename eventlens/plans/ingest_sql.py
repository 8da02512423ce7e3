"""DuckDB SQL equivalents of the jobs in :mod:`eventlens.plans.ingest`."""

_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def _parse_integer(field_no: int, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match(f[{field_no}], '[+-]?[0-9]+'), try_cast(f[{field_no}] AS {sql_type}), NULL)"


def _parse_timestamp(field_no: int) -> str:
    parsed = f"try_strptime(f[{field_no}], '%Y-%m-%d %H:%M:%S')"
    formatted = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S')"
    return f"if({formatted} = f[{field_no}] AND year({parsed}) > 0, {parsed}, NULL)"


def _parse_number(field_no: int, sql_type: str) -> str:
    value = f"try_cast(trim(f[{field_no}]) AS {sql_type})"
    return f"""CASE WHEN f[{field_no}] = '' THEN 0
        WHEN regexp_full_match(f[{field_no}], '{_DECIMAL_PATTERN}') AND isfinite({value}) THEN {value} END"""


def _split_fields(table: str) -> str:
    return f"(SELECT *, string_split(rtrim(line, ','), ',') AS f FROM {table})"


PARSED_FARES = f"""(
    SELECT *, len(f) = 8 AS whole,
           list_position([ride_id IS NULL, taxi_id IS NULL, driver_id IS NULL, start_time IS NULL,
                          false, tip IS NULL, tolls IS NULL, total_fare IS NULL], true) AS bad,
           CASE WHEN NOT whole THEN 'field_count' WHEN bad = 4 THEN 'time'
                WHEN bad > 0 THEN 'number' END AS reason
    FROM (SELECT *, {_parse_integer(1)} AS ride_id, {_parse_integer(2)} AS taxi_id, {_parse_integer(3)} AS driver_id,
                 {_parse_timestamp(4)} AS start_time, f[5] AS payment_type,
                 {_parse_number(6, "DECIMAL(12,2)")} AS tip, {_parse_number(7, "DECIMAL(12,2)")} AS tolls,
                 {_parse_number(8, "DECIMAL(12,2)")} AS total_fare
          FROM {_split_fields("fare_lines")}))"""

PARSED_RIDES = f"""(
    SELECT *, len(f) = 11 AS whole,
           list_position([ride_id IS NULL, is_start IS NULL, event_time IS NULL, other_time IS NULL,
                          start_lon IS NULL, start_lat IS NULL, end_lon IS NULL, end_lat IS NULL,
                          passenger_cnt IS NULL, taxi_id IS NULL, driver_id IS NULL], true) AS bad,
           CASE WHEN NOT whole THEN 'field_count' WHEN bad = 2 THEN 'tag'
                WHEN bad IN (3, 4) THEN 'time' WHEN bad > 0 THEN 'number' END AS reason
    FROM (SELECT *, {_parse_integer(1)} AS ride_id,
                 CASE f[2] WHEN 'START' THEN true WHEN 'END' THEN false END AS is_start,
                 {_parse_timestamp(3)} AS event_time, {_parse_timestamp(4)} AS other_time,
                 {_parse_number(5, "DOUBLE")} AS start_lon, {_parse_number(6, "DOUBLE")} AS start_lat,
                 {_parse_number(7, "DOUBLE")} AS end_lon, {_parse_number(8, "DOUBLE")} AS end_lat,
                 {_parse_integer(9, "SMALLINT")} AS passenger_cnt,
                 {_parse_integer(10)} AS taxi_id, {_parse_integer(11)} AS driver_id
          FROM {_split_fields("ride_lines")}))"""

PARSED_LINES = f"""(
    SELECT 'fare' AS feed, file_name, line_no, line, reason, if(whole, bad, NULL)::BIGINT AS field_no,
           ride_id, start_time AS event_time
    FROM {PARSED_FARES}
    UNION ALL
    SELECT 'ride', file_name, line_no, line, reason, if(whole, bad, NULL), ride_id, event_time
    FROM {PARSED_RIDES})"""

VALID_FARES = f"""
SELECT file_name, line_no, ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls,
       total_fare, epoch_ms(start_time) AS event_ms
FROM {PARSED_FARES} WHERE reason IS NULL
"""

VALID_RIDES = f"""
SELECT file_name, line_no, ride_id, is_start,
       if(is_start, event_time, other_time) AS start_time,
       if(is_start, other_time, event_time) AS end_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id, event_time
FROM {PARSED_RIDES} WHERE reason IS NULL
"""

INVALID_LINES = f"""
SELECT feed, file_name, line_no, line, reason, field_no FROM {PARSED_LINES} WHERE reason IS NOT NULL
"""

FILE_VALIDATION_RESULTS = f"""
SELECT feed, file_name, count(*) AS line_count,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       'Invalid record: ' || arg_min(line, line_no) FILTER (reason IS NOT NULL) AS message,
       if(count(reason) = 0, count(*), 0) AS loaded
FROM {PARSED_LINES} GROUP BY feed, file_name
"""
