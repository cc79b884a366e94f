"""DuckDB batch queries that compute each stream's expected final result. Tests compare them with the stream output."""

from skyledger.etl.check_sql import (
    CLASSIFIED_ROWS_CTE,
    NEW_FLIGHTS,
    RECORDS_CTE,
    date,
    number,
    text,
)
from skyledger.reports.check_sql import FLAT_FLIGHTS

STREAM_FILE_INGEST_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_name AS source_file, coalesce(reporting_airline, '') AS reporting_airline, count(*) AS bronze_rows,
    count(*) FILTER (coalesce(arrdelay, '') = '') AS blank_arrdelay_rows
FROM records WHERE is_whole GROUP BY 1, 2
"""

STREAM_SILVER_CLEAN_SQL = f"""
WITH {CLASSIFIED_ROWS_CTE}
SELECT bronze_id, source_row_hash, outcome, if(outcome = 'loaded', {date("flightdate")}, NULL) AS flight_date,
    if(outcome = 'loaded', {text("origin")} || '-' || {text("dest")}, NULL) AS route_code,
    if(outcome = 'loaded', {number("arrdelay")}, NULL) AS arrival_delay_minutes
FROM triaged
"""

STREAM_FACT_LOAD_SQL = f"""
SELECT *,
    if(airline_key + origin_airport_key + destination_airport_key + route_key IS NULL, 'held', 'loaded') AS outcome
FROM (
    SELECT source_row_hash, silver_id,
        coalesce(
            (SELECT min(date_key) FROM dim_date WHERE full_date = flight_date), strftime(flight_date, '%Y%m%d')::BIGINT
        ) AS date_key,
        (SELECT min(airline_key) FROM dim_airline d WHERE d.reporting_airline = s.reporting_airline) AS airline_key,
        (SELECT min(airport_key) FROM dim_airport WHERE airport_id = origin_airport_id) AS origin_airport_key,
        (SELECT min(airport_key) FROM dim_airport WHERE airport_id = destination_airport_id) AS destination_airport_key,
        (SELECT min(route_key) FROM dim_route d WHERE d.route_code = s.route_code) AS route_key
    FROM {NEW_FLIGHTS} s
)
"""

STREAM_AIRPORT_DAILY_DELAYS_SQL = f"""
SELECT origin_id AS airport_id, flight_date,
    (SELECT min(airport_code) FROM dim_airport d WHERE d.airport_id = origin_id) AS airport_code,
    count(*) AS total_flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(departure_delay_minutes) AS eligible_departures,
    count(departure_delay_minutes) FILTER (dep_del15 = 1) AS delayed_departures,
    avg(departure_delay_minutes) AS avg_dep_delay, max(departure_delay_minutes) AS max_dep_delay
FROM {FLAT_FLIGHTS} WHERE origin_id IS NOT NULL AND flight_date IS NOT NULL GROUP BY origin_id, flight_date
"""

STREAM_TARMAC_ALERTS_SQL = f"""
SELECT flight_key, origin_id AS airport_id, flight_date, taxi_out_minutes,
    CASE WHEN taxi_out_minutes < 120 THEN 'yellow' WHEN taxi_out_minutes <= 180 THEN 'return' ELSE 'violation' END
        AS alert_level,
    row_number() OVER (PARTITION BY origin_id, flight_date ORDER BY flight_key)::INT AS alert_no
FROM (
    FROM {FLAT_FLIGHTS} WHERE taxi_out_minutes >= 90 AND origin_id IS NOT NULL AND flight_date IS NOT NULL
    QUALIFY flight_key = min(flight_key) OVER (PARTITION BY source_row_hash)
)
"""

HELD_FLIGHT_RELEASE_WITHOUT_KEYS = f"""
SELECT source_row_hash, silver_id,
    concat_ws(',', if(airline_key IS NULL, 'airline', NULL), if(origin_airport_key IS NULL, 'origin', NULL),
        if(destination_airport_key IS NULL, 'destination', NULL), if(route_key IS NULL, 'route', NULL)) AS held_for,
    flight_date AS full_date, reporting_airline, origin_airport_id, destination_airport_id, route_code, flight_number,
    arrival_delay_minutes, cancelled, arrival_delay_flag, 1::BIGINT AS fact_copies
FROM ({STREAM_FACT_LOAD_SQL}) JOIN silver_flights USING (source_row_hash, silver_id) WHERE outcome = 'held'
"""

# Flights that the scoring stream must score exactly once.
FLIGHTS_TO_SCORE = (
    f"SELECT source_row_hash, silver_id, arrival_delay_flag AS label FROM {NEW_FLIGHTS}"
)
