"""DuckDB reference queries that compute each pipeline's expected output from the raw CSV lines, for use in tests."""

from skyledger.etl.check_sql import (
    CONTENT_KEY,
    IS_VALID,
    RECORDS_CTE,
    exact_date,
    identifier,
    integer,
)


def _airports_sql(prefix: str) -> str:
    return f"""SELECT {prefix}_id, {identifier(f"{prefix}airportseqid")}, {identifier(f"{prefix}citymarketid")}, {prefix}_code,
        nullif({prefix}cityname, ''), nullif({prefix}state, ''), {integer(f"{prefix}statefips")}, nullif({prefix}statename, ''),
        {integer(f"{prefix}wac")}
    FROM silver WHERE {prefix}_id IS NOT NULL"""


_FULL_REFRESH_CTES = f"""{RECORDS_CTE},
bronze AS (FROM records WHERE prefix(file_name, 'flights_') AND line_text != ''),
silver AS MATERIALIZED (
    SELECT DISTINCT ON ({CONTENT_KEY}) *, {exact_date("flightdate")} AS flown, nullif(reporting_airline, '') AS airline,
        nullif(origin, '') AS origin_code, nullif(dest, '') AS dest_code,
        {identifier("originairportid")} AS origin_id, {identifier("destairportid")} AS dest_id
    FROM bronze
)"""
_UNRESOLVED_COUNT_SQL = "count(*) FILTER (airline || flown || origin_code || dest_code || origin_id || dest_id IS NULL)"

WAREHOUSE_FULL_RUN_SQL = f"""
WITH {_FULL_REFRESH_CTES}
SELECT (SELECT count(*) FROM bronze) AS bronze_rows, count(*) AS silver_rows,
    (SELECT count(*) FROM bronze) - count(*) AS duplicates_removed, count(*) AS fact_rows,
    coalesce(max(flown) - min(flown) + 1, 731) AS dim_date_rows,
    count(DISTINCT (airline, {identifier("dot_id_reporting_airline")}, nullif(iata_code_reporting_airline, '')))
        FILTER (airline IS NOT NULL) AS dim_airline_rows,
    (SELECT count(*) FROM ({_airports_sql("origin")} UNION {_airports_sql("dest")})) AS dim_airport_rows,
    count(DISTINCT (origin_code, dest_code, origin_id, dest_id))
        FILTER (origin_code || dest_code IS NOT NULL) AS dim_route_rows,
    {_UNRESOLVED_COUNT_SQL} AS unresolved_rows, unresolved_rows = 0 AS integrity_passed
FROM silver
"""

WAREHOUSE_INCREMENTAL_RUN_SQL = f"""
WITH {RECORDS_CTE},
counts AS (
    SELECT count(*) AS delivered, count(*) FILTER (is_whole) AS whole, count(*) FILTER (is_whole AND {IS_VALID}) AS good
    FROM records
)
SELECT 'bronze' AS stage, if(EXISTS (FROM files WHERE line_count = 0), 'PARTIAL_FAILURE', 'SUCCESS') AS status,
    delivered AS input_rows, whole AS inserted_rows, delivered - whole AS rejected_rows
FROM counts
UNION ALL SELECT 'silver', 'SUCCESS', whole, good, whole - good FROM counts
UNION ALL SELECT 'gold', 'SUCCESS', 0, good, 0 FROM counts
"""

# Contents of the landing directory after the next delivery arrives.
_LANDED_CTE = """landed AS (
    FROM csv_next_delivery UNION ALL FROM csv_lines WHERE file_name NOT IN (SELECT file_name FROM csv_next_delivery)
)"""
_LOAD_COUNTS_SQL = f"""(
    WITH {RECORDS_CTE}
    SELECT count(*) AS delivered, count(*) FILTER (is_whole) AS whole,
        count(*) FILTER (is_whole AND {IS_VALID}) AS good, EXISTS (FROM files WHERE line_count = 0) AS has_empty_file
    FROM records
)"""

WAREHOUSE_SECOND_RUN_SQL = f"""
WITH {_LANDED_CTE},
unseen AS (FROM landed WHERE file_name NOT IN (SELECT file_name FROM csv_lines WHERE line_text IS NOT NULL)),
runs AS (
    SELECT *, (sum(whole) OVER (ORDER BY run_no))::BIGINT AS all_whole,
        (sum(good) OVER (ORDER BY run_no))::BIGINT AS all_good
    FROM (
        SELECT 1 AS run_no, * FROM {_LOAD_COUNTS_SQL}
        UNION ALL SELECT 2, * FROM {_LOAD_COUNTS_SQL.replace("csv_lines", "unseen")}
    )
)
SELECT run_no, 'bronze' AS stage, if(has_empty_file, 'PARTIAL_FAILURE', 'SUCCESS') AS status,
    delivered + all_whole - whole AS input_rows, whole AS inserted_rows, delivered - whole AS rejected_rows,
    all_whole AS stored_rows
FROM runs
UNION ALL SELECT run_no, 'silver', 'SUCCESS', whole, good, whole - good, all_good FROM runs
UNION ALL SELECT run_no, 'gold', 'SUCCESS', 0, good, 0, all_good FROM runs
"""

_REFRESH_QUALITY_SQL = f"""(
    WITH {_FULL_REFRESH_CTES}
    SELECT (SELECT coalesce(string_agg(DISTINCT file_name, ',' ORDER BY file_name), '') FROM bronze) AS source_files,
        (SELECT count(*) FROM bronze) AS source_rows, count(*) AS silver_input_rows,
        (SELECT count(*) FROM bronze) - count(*) AS duplicates_removed, count(*) AS fact_rows,
        min(flown) AS min_flight_date, max(flown) AS max_flight_date, count(*) - count(flown) AS invalid_dates,
        {_UNRESOLVED_COUNT_SQL} AS unresolved_rows
    FROM silver
)"""

QUALITY_REPORT_HISTORY_SQL = f"""
WITH {_LANDED_CTE}
SELECT 1 AS run_no, * FROM {_REFRESH_QUALITY_SQL}
UNION ALL SELECT 2, * FROM {_REFRESH_QUALITY_SQL.replace("csv_lines", "landed")}
"""
