"""What each load returns, stated again in DuckDB's SQL. The tests compare the two.

The statements that end in `_WITHOUT_KEYS` leave out a new surrogate key, whose value is free.
"""

from skyledger.reports.check_sql import round_sql
from skyledger.schemas import RAW_COLUMNS, REQUIRED_FIELDS, SOURCE_FIELDS


def _trim(raw: str) -> str:
    return f"trim({raw}, ' ' || chr(9) || chr(13) || chr(10))"


def text(raw: str) -> str:
    return f"if(lower({_trim(raw)}) IN ('', 'none', 'null'), NULL, {_trim(raw)})"


def number(raw: str) -> str:
    value = f"try_cast({_trim(raw)} AS DOUBLE)"
    spelled = (
        rf"regexp_full_match({_trim(raw)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"if({spelled} AND isfinite({value}), {value}, NULL)"


def integer(raw: str, sql_type: str = "INT") -> str:
    return f"if(regexp_full_match({raw}, '[^.]*[eE][^.]*'), NULL, try_cast(trunc({number(raw)}) AS {sql_type}))"


def identifier(raw: str) -> str:
    return integer(raw, "BIGINT")


def date(raw: str) -> str:
    day = f"try_strptime({_trim(raw)}, ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d'])::DATE"
    spelled = rf"regexp_full_match({_trim(raw)}, '\d{{4}}-\d\d?-\d\d?|\d{{4}}/\d\d?/\d\d?|\d\d?/\d\d?/\d{{4}}')"
    return f"if({spelled} AND year({day}) BETWEEN 1980 AND 2040, {day}, NULL)"


def exact_date(raw: str) -> str:
    return rf"if(regexp_full_match({raw}, '\d{{4}}-\d\d-\d\d') AND {raw} >= '0001', try_cast({raw} AS DATE), NULL)"


def _format_hhmm(digits: str) -> str:
    hhmm = f"if(length({digits}) <= 4, try_cast({digits} AS INT), NULL)"
    return f"if({hhmm} <= 2400 AND {hhmm} % 100 < 60, printf('%02d:%02d', {hhmm} // 100 % 24, {hhmm} % 100), NULL)"


def _parse_time(raw: str) -> str:
    return _format_hhmm(rf"regexp_replace(split_part({raw}, '.', 1), '\D', '', 'g')")


def _leading_digits(raw: str) -> str:
    return rf"regexp_extract({raw}, '^\d{{1,4}}')"


def leading_hour(raw: str) -> str:
    hour = f"try_cast({_leading_digits(raw)} AS INT) // 100"
    return f"if({hour} <= 24, {hour} % 24, NULL)"


def _fields(line: str) -> str:
    pattern = """',(?:"((?:[^"]|"")*)"?)?([^,]*)'"""
    quoted, rest = (
        f"regexp_extract_all(',' || {line}, {pattern}, {group})" for group in (1, 2)
    )
    joined = f"""[concat(replace(part[1], '""', '"'), part[2]) FOR part IN list_zip({quoted}, {rest})]"""
    return f"if({line} = '', [], {joined})"


# Common table expressions: the CSV files, their lines, and each line after a header as a record.
_FILES_CTE = """
files AS (SELECT file_name, count(line_text) AS line_count FROM csv_lines WHERE suffix(file_name, '.csv') GROUP BY ALL),
lines AS MATERIALIZED (
    SELECT file_name, line_text, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_index
    FROM csv_lines WHERE suffix(file_name, '.csv') AND line_text IS NOT NULL
)"""
RECORDS_CTE = f"""{_FILES_CTE},
parsed AS MATERIALIZED (SELECT *, {_fields("line_text")} AS fields FROM lines),
headers AS (
    SELECT file_name, [lower({_trim("name")}) FOR name IN fields] AS names FROM parsed WHERE row_index = 0
),
records AS MATERIALIZED (
    SELECT file_name, row_index, line_text, len(fields) >= len(list_filter(names, lambda name: name != '')) AS is_whole,
        {", ".join(f"fields[list_position(names, '{column}')] AS {column}" for column in RAW_COLUMNS)}
    FROM parsed JOIN headers USING (file_name) WHERE row_index > 0
)"""
CONTENT_KEY = ", ".join(f"coalesce({column}, '')" for column in RAW_COLUMNS)
IS_VALID = f"""({date("flightdate")} IS NOT NULL
    AND {text("reporting_airline")} || {text("origin")} || {text("dest")} IS NOT NULL
    AND coalesce({identifier("originairportid")}, 0) != 0 AND coalesce({identifier("destairportid")}, 0) != 0)"""
CLASSIFIED_ROWS_CTE = f"""triaged AS MATERIALIZED (
    SELECT *, CASE
        WHEN source_row_hash IN (SELECT source_row_hash FROM silver_flights) THEN 'known'
        WHEN bool_or(is_valid) OVER (
            PARTITION BY source_row_hash ORDER BY bronze_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) THEN 'duplicate'
        WHEN is_valid THEN 'loaded' ELSE 'invalid' END AS outcome
    FROM (SELECT *, {IS_VALID} AS is_valid FROM bronze_flights)
)"""
NEW_FLIGHTS = """(
    FROM silver_flights WHERE source_row_hash NOT IN (SELECT source_row_hash FROM fact_flight)
    QUALIFY silver_id = min(silver_id) OVER (PARTITION BY source_row_hash)
)"""

RAW_FILE_VALIDATION_SQL = f"""
WITH {_FILES_CTE},
contents AS (
    SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY row_index) AS content, count(*) - 1 AS row_count,
        [lower(trim({_trim("piece")}, '"')) FOR piece IN split(arg_min(line_text, row_index), ',')
            IF {_trim("piece")} != ''] AS names
    FROM lines GROUP BY file_name
)
SELECT file_name, coalesce(strlen(content), 0) AS file_size_bytes, sha256(content) AS sha256, row_count,
    len(names)::INT AS column_count,
    if(content IS NULL, NULL, coalesce(array_to_string(missing, ','), '')) AS missing_required,
    CASE WHEN content IS NULL THEN 'FAILED' WHEN len(missing) = 0 THEN 'PASSED' ELSE 'WARNING' END AS validation_status
FROM files LEFT JOIN (
    SELECT *, [field FOR field IN {list(REQUIRED_FIELDS)} IF NOT list_contains(names, lower(field))] AS missing
    FROM contents
) USING (file_name)
"""

YEARLY_FILE_ASSEMBLY_SQL = rf"""
WITH {_FILES_CTE}
SELECT source_year, row_number() OVER (PARTITION BY source_year ORDER BY file_name, row_index) - 1 AS line_position,
    line_text
FROM (
    SELECT *, try_cast(file_name[9:12] AS INT) AS source_year
    FROM lines WHERE regexp_matches(file_name, '^flights_\d{{4}}_\d\d')
    QUALIFY row_index > 0 OR file_name = min(file_name) OVER (PARTITION BY source_year)
)
"""

BRONZE_FULL_LOAD_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_name AS source_file, {integer("year")} AS source_year,
    sha256(concat_ws('||', {", ".join(f"coalesce({field}, '')" for field in sorted(SOURCE_FIELDS))}))
        AS source_row_hash,
    {", ".join(f"nullif({column}, '') AS {column}" for column in (
        "flightdate", "reporting_airline", "tail_number", "origin", "origincityname", "dest", "crsdeptime", "arrdelay",
        "cancelled", "lateaircraftdelay", "div1airport",
    ))}
FROM records WHERE prefix(file_name, 'flights_') AND line_text != ''
"""

_HASHED_FIELDS = (
    "flightdate",
    "reporting_airline",
    "flight_number_reporting_airline",
    "tail_number",
    "if(origin != '', origin, originairportid)",
    "if(dest != '', dest, destairportid)",
    "crsdeptime",
    "deptime",
)
_HASHED_PARTS = ", ".join(
    rf"regexp_replace(coalesce({_trim(field)}, ''), '\.00$', '')"
    for field in _HASHED_FIELDS
)

BRONZE_LINEAGE_ROWS_SQL = rf"""
WITH {RECORDS_CTE}
SELECT file_name AS source_file, row_index,
    coalesce(
        try_cast(regexp_extract(file_name, '(?:^|[_.])(\d{{4}})[_.]', 1) AS INT),
        try_cast(regexp_extract(year, '^\d+$') AS INT)
    ) AS source_year,
    sha256(concat_ws('|', file_name, {_HASHED_PARTS}, row_index)) AS source_row_hash,
    flightdate, origincityname, carrierdelay
FROM records WHERE is_whole
"""

_FILE_COUNTS_CTE = f"""{RECORDS_CTE},
deliveries AS (
    SELECT file_name, line_count, count(*) FILTER (is_whole) AS accepted
    FROM files LEFT JOIN records USING (file_name) GROUP BY ALL
),
stored AS (SELECT source_file AS file_name, count(*) AS stored_rows FROM bronze_flights GROUP BY ALL),
entries AS (
    SELECT filename AS file_name, status, row_count FROM bronze_manifest
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY status != 'SUCCESS', ingested_at DESC, file_id DESC) = 1
)"""

BRONZE_INCREMENTAL_INGEST_SQL = f"""
WITH {_FILE_COUNTS_CTE}
SELECT file_name, outcome AS status,
    CASE outcome WHEN 'SKIPPED' THEN row_count WHEN 'SUCCESS' THEN line_count - 1 ELSE 0 END AS rows_read,
    if(outcome = 'SUCCESS', accepted, 0) AS rows_inserted,
    if(outcome = 'SUCCESS', line_count - 1 - accepted, 0) AS rejected_rows,
    if(outcome = 'SUCCESS', accepted, coalesce(stored_rows, 0)) AS bronze_rows
FROM (
    SELECT *,
        CASE WHEN status = 'SUCCESS' THEN 'SKIPPED' WHEN line_count = 0 THEN 'FAILED' ELSE 'SUCCESS' END AS outcome
    FROM deliveries LEFT JOIN stored USING (file_name) LEFT JOIN entries USING (file_name)
)
"""

BRONZE_FORCED_RELOAD_SQL = f"""
WITH {_FILE_COUNTS_CTE}
SELECT file_name, accepted IS NOT NULL AS reloaded, if(reloaded, 'SUCCESS', status) AS status,
    coalesce(accepted, row_count) AS row_count, coalesce(accepted, stored_rows, 0) AS bronze_rows
FROM (FROM deliveries WHERE line_count > 0) FULL JOIN stored USING (file_name) FULL JOIN entries USING (file_name)
"""

DISTINCT_BRONZE = f"""(
    FROM bronze_flights WHERE bronze_id IN (SELECT min(bronze_id) FROM bronze_flights GROUP BY {CONTENT_KEY})
)"""

SILVER_FULL_REFRESH_SQL = f"""
SELECT bronze_id, {exact_date("flightdate")} AS flight_date, year(flight_date)::INT AS year,
    quarter(flight_date)::INT AS quarter, month(flight_date)::INT AS month,
    (dayofweek(flight_date) + 1)::INT AS day_of_week, {integer("cancelled")} AS cancelled,
    {integer("diverted")} AS diverted, {number("depdelay")} AS depdelay, {number("arrdelay")} AS arrdelay,
    {number("distance")} AS distance, {number("carrierdelay")} AS carrierdelay,
    {_format_hhmm(_leading_digits("crsdeptime"))} AS crsdeptime_formatted,
    {_format_hhmm(_leading_digits("arrtime"))} AS arrtime_formatted,
    {leading_hour("crsdeptime")} AS departure_hour, {leading_hour("crsarrtime")} AS arrival_hour,
    nullif(origin, '') || '-' || nullif(dest, '') AS route_code,
    CASE WHEN {number("arrdel15")} IN (0, 1) THEN {number("arrdel15")}::INT
        WHEN {number("arrdelayminutes")} >= 15 THEN 1 ELSE 0 END AS delay_flag
FROM {DISTINCT_BRONZE}
"""

SILVER_QUALITY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM bronze_flights) AS bronze_input_rows, count(*) AS silver_rows,
    (SELECT count(*) FROM bronze_flights) - count(*) AS duplicates_removed, min(flight_date) AS min_flight_date,
    max(flight_date) AS max_flight_date, count(*) - count(flight_date) AS invalid_dates,
    count(*) FILTER (cancelled = 1) AS cancelled_flights, count(*) FILTER (diverted = 1) AS diverted_flights,
    count(*) FILTER (delay_flag = 1) AS delayed_flights, {round_sql("avg(arrdelay)")} AS avg_arrival_delay,
    {round_sql("avg(depdelay)")} AS avg_departure_delay,
    count(*) FILTER (crsdeptime != '' AND crsdeptime_formatted IS NULL) AS invalid_times
FROM ({SILVER_FULL_REFRESH_SQL}) JOIN (SELECT bronze_id, crsdeptime FROM bronze_flights) USING (bronze_id)
"""

BRONZE_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS bronze_rows, count(DISTINCT source_file) AS source_files,
    coalesce(array_to_string(list_sort(list_distinct(list(source_year))), ','), '') AS distinct_years,
    min(nullif(flightdate, '')) AS min_flight_date, max(nullif(flightdate, '')) AS max_flight_date,
    count(*) - (SELECT count(*) FROM {DISTINCT_BRONZE}) AS duplicate_rows,
    {", ".join(f"count(*) FILTER (coalesce({field}, '') = '') AS blank_{field}" for field in (
        "flightdate", "reporting_airline", "origin", "dest", "deptime", "arrtime",
    ))}
FROM bronze_flights
"""

RAW_COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT unnest({list(RAW_COLUMNS)}) AS column_name, unnest([{", ".join(RAW_COLUMNS)}]) AS raw FROM bronze_flights
),
filled AS (
    SELECT column_name, {text("raw")} AS value, count(*) AS times FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM bronze_flights) - coalesce(sum(times), 0)::BIGINT AS missing_count,
    coalesce(sum(times), 0)::BIGINT AS filled_count, count(value) AS distinct_count,
    max(length(value))::INT AS max_length, first(value ORDER BY times DESC, value) AS top_value,
    coalesce(max(times), 0) AS top_count,
    coalesce(sum(times) FILTER ({number("value")} IS NOT NULL), 0)::BIGINT AS numeric_count,
    min({number("value")}) AS min_number, max({number("value")}) AS max_number
FROM (SELECT unnest({list(RAW_COLUMNS)}) AS column_name) LEFT JOIN filled USING (column_name) GROUP BY column_name
"""


def _clean_airport(end: str, raw: str) -> str:
    return f"""{identifier(f"{raw}airportid")} AS {end}_airport_id,
    {identifier(f"{raw}airportseqid")} AS {end}_airport_seq_id,
    {identifier(f"{raw}citymarketid")} AS {end}_city_market_id, {text(raw)} AS {end}_airport_code,
    {text(f"{raw}cityname")} AS {end}_city, {text(f"{raw}state")} AS {end}_state,
    {text(f"{raw}statefips")} AS {end}_state_fips, {text(f"{raw}statename")} AS {end}_state_name,
    {integer(f"{raw}wac")} AS {end}_wac"""


_REPORTED_MONTH = f"coalesce(nullif({integer('b.month')}, 0), month(flight_date))"

SILVER_INCREMENTAL_CLEAN_SQL = f"""
WITH {CLASSIFIED_ROWS_CTE}
SELECT source_row_hash, bronze_id, source_file, source_year, {date("flightdate")} AS flight_date,
    coalesce(nullif({integer("b.year")}, 0), year(flight_date))::INT AS year,
    coalesce(nullif({integer("b.quarter")}, 0), floor(({_REPORTED_MONTH} - 1) / 3) + 1)::INT AS quarter,
    {_REPORTED_MONTH}::INT AS month,
    coalesce(nullif({integer("dayofmonth")}, 0), day(flight_date))::INT AS day_of_month,
    coalesce({integer("dayofweek")}, isodow(flight_date))::INT AS day_of_week,
    {text("reporting_airline")} AS reporting_airline,
    {identifier("dot_id_reporting_airline")} AS dot_id_reporting_airline,
    {text("iata_code_reporting_airline")} AS iata_code_reporting_airline,
    {_clean_airport("origin", "origin")}, {_clean_airport("destination", "dest")},
    {text("flight_number_reporting_airline")} AS flight_number, {text("tail_number")} AS tail_number,
    {_parse_time("crsdeptime")} AS scheduled_departure_time, {_parse_time("deptime")} AS actual_departure_time,
    {_parse_time("crsarrtime")} AS scheduled_arrival_time, {_parse_time("arrtime")} AS actual_arrival_time,
    {number("depdelay")} AS departure_delay_minutes, {number("arrdelay")} AS arrival_delay_minutes,
    {number("taxiout")} AS taxi_out_minutes, {number("taxiin")} AS taxi_in_minutes,
    {number("crselapsedtime")} AS scheduled_elapsed_minutes, {number("actualelapsedtime")} AS actual_elapsed_minutes,
    {number("airtime")} AS air_time_minutes, coalesce(nullif({number("flights")}, 0), 1) AS flights,
    {number("distance")} AS distance_miles, {integer("distancegroup")} AS distance_group,
    coalesce({integer("cancelled")}, 0) AS cancelled, {text("cancellationcode")} AS cancellation_code,
    coalesce({integer("diverted")}, 0) AS diverted, {number("carrierdelay")} AS carrier_delay_minutes,
    {number("weatherdelay")} AS weather_delay_minutes, {number("nasdelay")} AS nas_delay_minutes,
    {number("securitydelay")} AS security_delay_minutes, {number("lateaircraftdelay")} AS late_aircraft_delay_minutes,
    scheduled_departure_time[1:2]::INT AS departure_hour, scheduled_arrival_time[1:2]::INT AS arrival_hour,
    origin_airport_code || '-' || destination_airport_code AS route_code,
    CASE WHEN {integer("b.cancelled")} = 1 THEN NULL
        WHEN {integer("b.diverted")} = 1 THEN (arrival_delay_minutes >= 15)::INT
        WHEN {number("arrdel15")} = 1 OR arrival_delay_minutes >= 15 THEN 1
        WHEN {number("arrdel15")} = 0 OR arrival_delay_minutes < 15 THEN 0 END AS arrival_delay_flag
FROM triaged b WHERE outcome = 'loaded'
"""


def _airport_rejection_reason(end: str, field: str) -> str:
    code = text(field)
    airport_id = identifier(f"{field}AirportID")
    return f"""WHEN {code} IS NULL OR coalesce({airport_id}, 0) = 0 THEN printf(
        'Missing {end} airport identifiers ({field}=''%s'', ID=''%s'')',
        coalesce({code}, 'None'), coalesce({airport_id}::VARCHAR, 'None')
    )"""


SILVER_QUARANTINE_SQL = f"""
WITH {CLASSIFIED_ROWS_CTE}
SELECT bronze_id, source_file, source_row_hash, CASE
    WHEN outcome = 'duplicate' THEN 'Duplicate source_row_hash in current ingestion'
    WHEN {date("flightdate")} IS NULL THEN printf('Invalid or missing FlightDate: ''%s''', coalesce(flightdate, 'None'))
    {_airport_rejection_reason("origin", "Origin")} {_airport_rejection_reason("destination", "Dest")}
    ELSE 'Missing Reporting_Airline' END AS rejection_reason
FROM triaged WHERE outcome IN ('duplicate', 'invalid')
"""

SILVER_LOAD_REPORT_SQL = f"""
WITH {CLASSIFIED_ROWS_CTE}
SELECT count(*) AS input_bronze_rows, count(*) FILTER (kept) AS output_silver_rows,
    count(*) FILTER (NOT kept) AS rejected_rows,
    count(*) FILTER (kept AND {integer("cancelled")} = 1) AS cancellation_count,
    count(*) FILTER (kept AND {integer("diverted")} = 1) AS diversion_count,
    count(*) FILTER (kept AND ({integer("cancelled")} = 1 OR {number("arrdelay")} IS NULL
        AND ({integer("diverted")} = 1 OR coalesce({number("arrdel15")}, 2) NOT IN (0, 1)))) AS null_outcome_count,
    count(*) FILTER (kept AND crsdeptime != '' AND {_parse_time("crsdeptime")} IS NULL) AS invalid_time_count
FROM (SELECT *, outcome = 'loaded' AS kept FROM triaged WHERE outcome != 'known')
"""

DIM_DATE_CALENDAR_SQL = """
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name, day(d)::INT AS day,
    (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name, week(d)::INT AS week_of_year,
    (isodow(d) > 5)::INT AS is_weekend
FROM (
    SELECT unnest(generate_series(
        coalesce(min(flight_date), '2024-01-01'), coalesce(max(flight_date), '2025-12-31'), INTERVAL 1 DAY
    )) AS d
    FROM silver_flights
)
"""

_AIRLINE_COLUMNS = (
    "reporting_airline",
    "dot_id_reporting_airline",
    "iata_code_reporting_airline",
)
_AIRPORT_COLUMNS = tuple(
    "airport_id airport_seq_id city_market_id airport_code city state state_fips state_name wac".split()
)
_ROUTE_COLUMNS = (
    "route_code",
    "origin_airport_code",
    "destination_airport_code",
    "origin_airport_id",
    "destination_airport_id",
)
_AIRPORT_OCCURRENCES = " UNION ALL ".join(
    f"SELECT silver_id, {side} AS side, {', '.join(f'{end}_{name} AS {name}' for name in _AIRPORT_COLUMNS)} FROM silver_flights"
    for side, end in enumerate(("origin", "destination"))
)


def _surrogate_key_sql(columns: tuple[str, ...]) -> str:
    return f"dense_rank() OVER (ORDER BY {', '.join(f'{column} NULLS FIRST' for column in columns)})"


DIM_AIRLINE_REBUILD_SQL = f"""
SELECT DISTINCT {_surrogate_key_sql(_AIRLINE_COLUMNS)} AS airline_key, reporting_airline AS reporting_airline_code,
    dot_id_reporting_airline AS dot_airline_id, iata_code_reporting_airline AS iata_airline_code
FROM silver_flights
"""

DIM_AIRPORT_REBUILD_SQL = f"""
SELECT DISTINCT {_surrogate_key_sql(_AIRPORT_COLUMNS)} AS airport_key, * EXCLUDE (silver_id, side) RENAME (city AS city_name)
FROM ({_AIRPORT_OCCURRENCES})
"""

DIM_ROUTE_REBUILD_SQL = f"SELECT DISTINCT {_surrogate_key_sql(_ROUTE_COLUMNS)} AS route_key, {', '.join(_ROUTE_COLUMNS)} FROM silver_flights"

STAR_FULL_REBUILD_SQL = f"""
WITH ends AS (
    SELECT silver_id, list(airport_key ORDER BY side) AS airport_keys
    FROM (SELECT *, {_surrogate_key_sql(_AIRPORT_COLUMNS)} AS airport_key FROM ({_AIRPORT_OCCURRENCES})) GROUP BY silver_id
)
SELECT source_row_hash AS flight_key, strftime(flight_date, '%Y%m%d')::BIGINT AS date_key,
    {_surrogate_key_sql(_AIRLINE_COLUMNS)} AS airline_key, airport_keys[1] AS origin_airport_key,
    airport_keys[2] AS destination_airport_key, {_surrogate_key_sql(_ROUTE_COLUMNS)} AS route_key,
    replace(scheduled_departure_time, ':', '')::INT AS crs_dep_time,
    replace(actual_arrival_time, ':', '')::INT AS arr_time, departure_delay_minutes AS dep_delay,
    arrival_delay_minutes AS arr_delay, carrier_delay_minutes AS carrier_delay, cancelled,
    coalesce(arrival_delay_flag, 0) AS delay_flag
FROM silver_flights JOIN ends USING (silver_id)
QUALIFY silver_id = min(silver_id) OVER (PARTITION BY source_row_hash)
"""

STAR_QUALITY_REPORT_SQL = f"""
SELECT count(DISTINCT source_row_hash) AS fact_rows,
    (SELECT count(*) FROM ({DIM_DATE_CALENDAR_SQL})) AS dim_date_rows,
    (SELECT count(*) FROM ({DIM_AIRLINE_REBUILD_SQL})) AS dim_airline_rows,
    (SELECT count(*) FROM ({DIM_AIRPORT_REBUILD_SQL})) AS dim_airport_rows,
    (SELECT count(*) FROM ({DIM_ROUTE_REBUILD_SQL})) AS dim_route_rows,
    0::BIGINT AS unresolved_rows, true AS integrity_passed
FROM silver_flights
"""

DIM_DATE_UPSERT_SQL = """
SELECT full_date, * EXCLUDE (full_date), false AS is_new FROM dim_date
UNION ALL
SELECT DISTINCT d, strftime(d, '%Y%m%d')::BIGINT, day(d)::INT, isodow(d)::INT, dayname(d), month(d)::INT,
    monthname(d), quarter(d)::INT, year(d)::INT, week(d)::INT, (isodow(d) > 5)::INT, true
FROM (SELECT flight_date AS d FROM silver_flights EXCEPT SELECT full_date FROM dim_date)
"""

DIM_AIRLINE_UPSERT_WITHOUT_KEYS = """
SELECT reporting_airline, airline_key AS previous_key,
    if(silver_id IS NULL, d.dot_id_reporting_airline, s.dot_id_reporting_airline) AS dot_id_reporting_airline,
    if(silver_id IS NULL, d.iata_code_reporting_airline, s.iata_code_reporting_airline) AS iata_code_reporting_airline
FROM dim_airline d
FULL JOIN (FROM silver_flights QUALIFY silver_id = max(silver_id) OVER (PARTITION BY reporting_airline)) s
USING (reporting_airline)
"""

DIM_AIRPORT_UPSERT_WITHOUT_KEYS = f"""
WITH mentions AS (
    SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY silver_id, side) AS n FROM ({_AIRPORT_OCCURRENCES})
)
SELECT airport_id, airport_key AS previous_key,
    if(airport_key IS NULL, oldest.airport_seq_id, d.airport_sequence_id) AS airport_sequence_id,
    if(airport_key IS NULL, oldest.city_market_id, d.city_market_id) AS city_market_id,
    if(newest.n IS NULL, d.airport_code, newest.airport_code) AS airport_code,
    if(newest.n IS NULL, d.city_name, newest.city) AS city_name,
    if(newest.n IS NULL, d.state_code, newest.state) AS state_code,
    if(airport_key IS NULL, oldest.state_fips, d.state_fips) AS state_fips,
    if(airport_key IS NULL, oldest.state_name, d.state_name) AS state_name,
    if(airport_key IS NULL, oldest.wac, d.world_area_code) AS world_area_code
FROM (FROM mentions WHERE n = 1) oldest
JOIN (FROM mentions QUALIFY n = max(n) OVER (PARTITION BY airport_id)) newest USING (airport_id)
FULL JOIN dim_airport d USING (airport_id)
"""

DIM_ROUTE_INSERT_NEW_WITHOUT_KEYS = """
SELECT route_code, route_key AS previous_key,
    (SELECT airport_id FROM dim_airport WHERE airport_key = origin_airport_key) AS origin_airport_id,
    (SELECT airport_id FROM dim_airport WHERE airport_key = destination_airport_key) AS destination_airport_id
FROM dim_route
UNION ALL
SELECT route_code, NULL, arg_min(origin_airport_id, silver_id), arg_min(destination_airport_id, silver_id)
FROM silver_flights WHERE route_code NOT IN (SELECT route_code FROM dim_route) GROUP BY route_code
"""

FACT_INCREMENTAL_LOAD_WITHOUT_KEYS = f"""
SELECT source_row_hash, flight_date AS full_date, reporting_airline, origin_airport_id, destination_airport_id,
    route_code, flight_number, tail_number, scheduled_departure_time, departure_delay_minutes, arrival_delay_minutes,
    (departure_delay_minutes >= 15)::DOUBLE AS dep_del15, (arrival_delay_minutes >= 15)::DOUBLE AS arr_del15,
    carrier_delay_minutes, cancelled, diverted, arrival_delay_flag, source_file
FROM {NEW_FLIGHTS}
"""

_PRIMARY_KEYS = {
    "fact_flight": "flight_key",
    "dim_date": "date_key",
    "dim_airline": "airline_key",
    "dim_airport": "airport_key",
    "dim_route": "route_key",
}
_FOREIGN_KEYS = {
    "date_key": "dim_date",
    "airline_key": "dim_airline",
    "origin_airport_key": "dim_airport",
    "destination_airport_key": "dim_airport",
    "route_key": "dim_route",
}

WAREHOUSE_VALIDATION_SQL = f"""
SELECT (SELECT count(*) FROM bronze_flights) AS bronze_flights_rows,
    (SELECT count(*) FROM silver_flights) AS silver_flights_rows,
    {", ".join(f"(SELECT count(*) FROM {table}) AS {table}_rows" for table in _PRIMARY_KEYS)},
    {", ".join(f"count(*) FILTER (lacks_{key}) AS unresolved_{key}" for key in _FOREIGN_KEYS)},
    {" + ".join(f"unresolved_{key}" for key in _FOREIGN_KEYS)} AS total_unresolved,
    count(*) - count(DISTINCT source_row_hash) AS duplicate_grain,
    count(*) FILTER (cancelled = 1) AS cancelled_flights, count(*) FILTER (diverted = 1) AS diverted_flights,
    count(*) FILTER (arrival_delay_flag = 1) AS delayed_flights,
    count(*) FILTER (arrival_delay_flag = 0) AS ontime_flights,
    count(*) - count(arrival_delay_flag) AS unknown_flights,
    if(total_unresolved + duplicate_grain = 0, 'PASSED', 'FAILED') AS status
FROM (
    SELECT *, {", ".join(
        f"NOT EXISTS (FROM {table} d WHERE d.{_PRIMARY_KEYS[table]} = f.{key}) AS lacks_{key}"
        for key, table in _FOREIGN_KEYS.items()
    )}
    FROM fact_flight f
)
"""

WAREHOUSE_INSPECTION_SQL = " UNION ALL ".join(
    f"""(SELECT '{table}' AS table_name, row_number() OVER (ORDER BY {key})::INT AS preview_no, {key} AS row_key,
        count(*) OVER () AS total_rows FROM {table} QUALIFY preview_no <= 10)
    UNION ALL SELECT '{table}', 0, NULL, 0 WHERE NOT EXISTS (FROM {table})"""
    for table, key in _PRIMARY_KEYS.items()
)

DUPLICATE_FLIGHT_AUDIT_SQL = """
SELECT min(flight_key) AS first_flight_key, max(flight_key) AS last_flight_key, count(*) AS copies,
    count(DISTINCT source_row_hash) AS distinct_hashes, count(DISTINCT source_file) AS distinct_files,
    distinct_hashes < copies AS loaded_twice
FROM fact_flight
GROUP BY date_key, airline_key, flight_number, tail_number, origin_airport_key, destination_airport_key,
    scheduled_departure_time, actual_departure_time
HAVING count(*) > 1
"""

_OUTCOME_ARRAY = "[cancelled, diverted, departure_delay_minutes, arrival_delay_minutes, arrival_delay_flag]"


def _aggregate_by_hash_sql(table: str, order: str, more: str) -> str:
    return f"""(SELECT source_row_hash, count(*) AS copies, arg_min(coalesce(source_file, ''), {order}) AS file, {more}
    FROM {table} GROUP BY source_row_hash)"""


LAYER_RECONCILIATION_SQL = f"""
SELECT coalesce(b.file, s.file, f.file) AS source_file,
    CASE WHEN f.copies > 0 THEN 'in_fact' WHEN s.copies > 0 THEN 'awaiting_fact' WHEN b.is_valid THEN 'awaiting_silver'
        ELSE 'invalid' END AS load_state,
    count(*) AS hashes, coalesce(sum(b.copies), 0)::BIGINT AS bronze_rows,
    coalesce(sum(s.copies), 0)::BIGINT AS silver_rows, coalesce(sum(f.copies), 0)::BIGINT AS fact_rows,
    count(*) FILTER (b.copies > 1 OR s.copies > 1 OR f.copies > 1) AS repeated_hashes,
    count(*) FILTER (s.copies > 0 AND f.copies > 0 AND s.outcome IS DISTINCT FROM f.outcome) AS altered_hashes
FROM {_aggregate_by_hash_sql("bronze_flights", "bronze_id", f"bool_or({IS_VALID}) AS is_valid")} b
FULL JOIN {_aggregate_by_hash_sql("silver_flights", "silver_id", f"arg_min({_OUTCOME_ARRAY}, silver_id) AS outcome")} s
    USING (source_row_hash)
FULL JOIN {_aggregate_by_hash_sql("fact_flight", "flight_key", f"arg_min({_OUTCOME_ARRAY}, flight_key) AS outcome")} f
    USING (source_row_hash)
GROUP BY 1, 2
"""


def _block(raw: str) -> str:
    hour = f"({_parse_time(raw)})[1:2]"
    return f"if({hour} < '06', '0001-0559', {hour} || '00-' || {hour} || '59')"


_EXPECTED_FIELDS = {
    **{
        part: f"{part}({date('flightdate')})"
        for part in ("year", "quarter", "month", "dayofmonth")
    },
    "dayofweek": f"isodow({date('flightdate')})",
    **{f"{side}timeblk": _block(f"crs{side}time") for side in ("dep", "arr")},
    **{
        f"{side}del15": f"({number(f'{side}delay')} >= 15)::INT"
        for side in ("dep", "arr")
    },
}

RAW_CONSISTENCY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT bronze_id, '{field}' AS field_name, source_file, if(found IS NULL, 'missing', 'conflict') AS finding,
        {field} AS reported_value, wanted::VARCHAR AS expected_value
    FROM (
        SELECT *, {(text if field.endswith("blk") else integer)(field)} AS found, {expected} AS wanted
        FROM bronze_flights
    ) WHERE wanted IS NOT NULL AND found IS DISTINCT FROM wanted"""
    for field, expected in _EXPECTED_FIELDS.items()
)
