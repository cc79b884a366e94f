"""Source fields of the on-time performance files and the declared schema of every warehouse table.

Incremental loads maintain the live tables. A full refresh builds the self-contained `snapshot_` tables.
"""

from __future__ import annotations

from typing import NamedTuple

# The 109 source fields, spelled and ordered as in the CSV header. Div1 to Div5 are diversion stops.
SOURCE_FIELDS = tuple("""
    Year Quarter Month DayofMonth DayOfWeek FlightDate
    Reporting_Airline DOT_ID_Reporting_Airline IATA_CODE_Reporting_Airline Tail_Number Flight_Number_Reporting_Airline
    OriginAirportID OriginAirportSeqID OriginCityMarketID Origin OriginCityName OriginState OriginStateFips
    OriginStateName OriginWac
    DestAirportID DestAirportSeqID DestCityMarketID Dest DestCityName DestState DestStateFips DestStateName DestWac
    CRSDepTime DepTime DepDelay DepDelayMinutes DepDel15 DepartureDelayGroups DepTimeBlk TaxiOut WheelsOff
    WheelsOn TaxiIn CRSArrTime ArrTime ArrDelay ArrDelayMinutes ArrDel15 ArrivalDelayGroups ArrTimeBlk
    Cancelled CancellationCode Diverted CRSElapsedTime ActualElapsedTime AirTime Flights Distance DistanceGroup
    CarrierDelay WeatherDelay NASDelay SecurityDelay LateAircraftDelay FirstDepTime TotalAddGTime LongestAddGTime
    DivAirportLandings DivReachedDest DivActualElapsedTime DivArrDelay DivDistance
    Div1Airport Div1AirportID Div1AirportSeqID Div1WheelsOn Div1TotalGTime Div1LongestGTime Div1WheelsOff Div1TailNum
    Div2Airport Div2AirportID Div2AirportSeqID Div2WheelsOn Div2TotalGTime Div2LongestGTime Div2WheelsOff Div2TailNum
    Div3Airport Div3AirportID Div3AirportSeqID Div3WheelsOn Div3TotalGTime Div3LongestGTime Div3WheelsOff Div3TailNum
    Div4Airport Div4AirportID Div4AirportSeqID Div4WheelsOn Div4TotalGTime Div4LongestGTime Div4WheelsOff Div4TailNum
    Div5Airport Div5AirportID Div5AirportSeqID Div5WheelsOn Div5TotalGTime Div5LongestGTime Div5WheelsOff Div5TailNum
    """.split())

# The 52 fields that a complete source file must have.
REQUIRED_FIELDS = tuple("""
    Year Quarter Month DayofMonth DayOfWeek FlightDate
    Reporting_Airline DOT_ID_Reporting_Airline IATA_CODE_Reporting_Airline Flight_Number_Reporting_Airline Tail_Number
    OriginAirportID OriginAirportSeqID Origin OriginCityName OriginState OriginStateName
    DestAirportID DestAirportSeqID Dest DestCityName DestState DestStateName
    CRSDepTime DepTime DepDelay DepDelayMinutes DepDel15 DepartureDelayGroups DepTimeBlk TaxiOut
    CRSArrTime ArrTime ArrDelay ArrDelayMinutes ArrDel15 ArrivalDelayGroups ArrTimeBlk TaxiIn
    Cancelled CancellationCode Diverted CRSElapsedTime ActualElapsedTime AirTime Distance DistanceGroup
    CarrierDelay WeatherDelay NASDelay SecurityDelay LateAircraftDelay
    """.split())

# Bronze keeps the source fields under their lower-case names.
RAW_COLUMNS = tuple(field.lower() for field in SOURCE_FIELDS)

_BRONZE_SCHEMA = f"""
    bronze_id bigint NOT NULL COMMENT 'load order', source_file string NOT NULL, source_year int,
    ingestion_timestamp timestamp_ntz NOT NULL, source_row_hash string NOT NULL,
    {", ".join(f"{column} string" for column in RAW_COLUMNS)}
"""

_DELAY_CAUSE_DDL = """
    carrier_delay_minutes double, weather_delay_minutes double, nas_delay_minutes double,
    security_delay_minutes double, late_aircraft_delay_minutes double
"""

_SILVER_SCHEMA = f"""
    silver_id bigint NOT NULL COMMENT 'load order', bronze_id bigint, source_file string, source_year int,
    source_row_hash string NOT NULL,
    flight_date date NOT NULL, year int NOT NULL, quarter int NOT NULL, month int NOT NULL,
    day_of_month int NOT NULL, day_of_week int NOT NULL COMMENT '1 is Monday',
    reporting_airline string NOT NULL, dot_id_reporting_airline bigint, iata_code_reporting_airline string,
    origin_airport_id bigint NOT NULL, origin_airport_seq_id bigint, origin_city_market_id bigint,
    origin_airport_code string NOT NULL, origin_city string, origin_state string, origin_state_fips string,
    origin_state_name string, origin_wac int,
    destination_airport_id bigint NOT NULL, destination_airport_seq_id bigint, destination_city_market_id bigint,
    destination_airport_code string NOT NULL, destination_city string, destination_state string,
    destination_state_fips string, destination_state_name string, destination_wac int,
    flight_number string, tail_number string,
    scheduled_departure_time string, actual_departure_time string, departure_delay_minutes double,
    scheduled_arrival_time string, actual_arrival_time string, arrival_delay_minutes double,
    taxi_out_minutes double, taxi_in_minutes double, scheduled_elapsed_minutes double,
    actual_elapsed_minutes double, air_time_minutes double, flights double, distance_miles double,
    cancelled int NOT NULL, cancellation_code string, diverted int NOT NULL, {_DELAY_CAUSE_DDL},
    departure_hour int, arrival_hour int, distance_group int, route_code string NOT NULL,
    arrival_delay_flag int COMMENT '1 is 15 or more minutes late, 0 on time, null unknown'
"""

_ARCHIVED_LINES_SCHEMA = (
    "file_name string NOT NULL, line_no bigint NOT NULL, line_text string"
)

TABLE_SCHEMAS = {
    "csv_lines": _ARCHIVED_LINES_SCHEMA,
    "csv_next_delivery": _ARCHIVED_LINES_SCHEMA,
    "bronze_manifest": """
        file_id bigint NOT NULL, filename string NOT NULL, source_year int, file_hash string, row_count bigint,
        ingested_at timestamp_ntz NOT NULL, status string NOT NULL
    """,
    "bronze_flights": _BRONZE_SCHEMA,
    "silver_flights": _SILVER_SCHEMA,
    "silver_quarantine": """
        bronze_id bigint NOT NULL, source_file string, source_row_hash string, rejection_reason string NOT NULL,
        raw_row string COMMENT 'the whole bronze row as JSON', rejected_at timestamp_ntz NOT NULL
    """,
    "silver_skipped": "bronze_id bigint NOT NULL, source_row_hash string NOT NULL",
    "held_flights": _SILVER_SCHEMA,
    "fact_load_log": """
        source_row_hash string NOT NULL, silver_id bigint NOT NULL, date_key bigint, airline_key bigint,
        origin_airport_key bigint, destination_airport_key bigint, route_key bigint, outcome string NOT NULL
    """,
    "fact_flight": f"""
        flight_key bigint NOT NULL COMMENT 'load order', date_key bigint, airline_key bigint,
        origin_airport_key bigint, destination_airport_key bigint, route_key bigint,
        flight_number string, tail_number string,
        scheduled_departure_time string, actual_departure_time string, departure_delay_minutes double,
        scheduled_arrival_time string, actual_arrival_time string, arrival_delay_minutes double,
        taxi_out_minutes double, taxi_in_minutes double, scheduled_elapsed_minutes double,
        actual_elapsed_minutes double, air_time_minutes double, flights double, distance_miles double,
        cancelled int NOT NULL, cancellation_code string, diverted int NOT NULL, {_DELAY_CAUSE_DDL},
        departure_hour int, dep_del15 double, arr_del15 double, arrival_delay_flag int,
        source_file string, source_row_hash string NOT NULL
    """,
    "dim_date": """
        date_key bigint NOT NULL, full_date date NOT NULL, day_of_month int NOT NULL,
        day_of_week int NOT NULL COMMENT '1 is Monday', day_name string NOT NULL, month int NOT NULL,
        month_name string NOT NULL, quarter int NOT NULL, year int NOT NULL, week_of_year int NOT NULL,
        is_weekend int NOT NULL
    """,
    "dim_airline": """
        airline_key bigint NOT NULL, reporting_airline string NOT NULL, dot_id_reporting_airline bigint,
        iata_code_reporting_airline string
    """,
    "dim_airport": """
        airport_key bigint NOT NULL, airport_id bigint NOT NULL, airport_sequence_id bigint, city_market_id bigint,
        airport_code string NOT NULL, city_name string, state_code string, state_fips string, state_name string,
        world_area_code int
    """,
    "dim_route": """
        route_key bigint NOT NULL, origin_airport_key bigint NOT NULL, destination_airport_key bigint NOT NULL,
        route_code string NOT NULL
    """,
    "filter_requests": """
        request_id bigint NOT NULL, years array<int>, year int, quarters array<int>, quarter int,
        months array<int>, month int, airlines array<string>, airline string, origins array<string>, origin string,
        destinations array<string>, destination string, routes array<string>, weekdays array<int>,
        departure_hours array<int>
    """,
    "risk_requests": "request_id bigint NOT NULL, airline string, route string, day_of_week int, departure_hour int",
    "airport_daily_delays": """
        airport_id bigint NOT NULL, flight_date date NOT NULL, airport_code string, total_flights bigint,
        cancelled_flights bigint, eligible_departures bigint, delayed_departures bigint, avg_dep_delay double,
        max_dep_delay double
    """,
    "tarmac_alerts": """
        flight_key bigint NOT NULL, airport_id bigint NOT NULL, flight_date date NOT NULL, taxi_out_minutes double,
        alert_level string, alert_no int, source_row_hash string NOT NULL
    """,
    "delay_scores": """
        source_row_hash string NOT NULL, silver_id bigint NOT NULL, label int, probability double NOT NULL
    """,
    "run_log": """
        run_id string NOT NULL, stage string NOT NULL, status string NOT NULL, started_at timestamp NOT NULL,
        ended_at timestamp, duration_seconds double, source_files array<string>, input_rows bigint,
        inserted_rows bigint, updated_rows bigint, rejected_rows bigint, duplicate_rows bigint,
        stored_rows bigint COMMENT 'the size of the layer afterwards', error_message string
    """,
    "snapshot_bronze": _BRONZE_SCHEMA,
    "snapshot_dim_date": """
        date_key bigint NOT NULL COMMENT 'yyyyMMdd', full_date date NOT NULL, year int NOT NULL,
        quarter int NOT NULL, month int NOT NULL, month_name string NOT NULL, day int NOT NULL,
        day_of_week int NOT NULL COMMENT '1 is Sunday', day_name string NOT NULL, week_of_year int NOT NULL,
        is_weekend int NOT NULL
    """,
    "snapshot_dim_airline": """
        airline_key bigint NOT NULL, reporting_airline_code string NOT NULL, dot_airline_id bigint,
        iata_airline_code string
    """,
    "snapshot_dim_airport": """
        airport_key bigint NOT NULL, airport_id bigint NOT NULL, airport_seq_id bigint, city_market_id bigint,
        airport_code string, city_name string, state string, state_fips string, state_name string, wac int
    """,
    "snapshot_dim_route": """
        route_key bigint NOT NULL, route_code string NOT NULL, origin_airport_code string,
        destination_airport_code string, origin_airport_id bigint, destination_airport_id bigint
    """,
    "snapshot_fact_flight": """
        flight_key string NOT NULL COMMENT 'the hash of the source row', date_key bigint, airline_key bigint,
        origin_airport_key bigint, destination_airport_key bigint, route_key bigint,
        flight_number string, tail_number string,
        crs_dep_time int COMMENT 'HHMM, like all clock columns', dep_time int, crs_arr_time int, arr_time int,
        departure_hour int, arrival_hour int, dep_time_block string COMMENT 'as delivered',
        wheels_off int, wheels_on int,
        dep_delay double, dep_delay_minutes double, dep_del15 double, departure_delay_groups double,
        arr_delay double, arr_delay_minutes double, arr_del15 double, arrival_delay_groups double,
        delay_flag int NOT NULL, taxi_out double, taxi_in double, crs_elapsed_time double,
        actual_elapsed_time double, air_time double, flights double, distance double, distance_group int,
        cancelled int, cancellation_code string, diverted int,
        carrier_delay double, weather_delay double, nas_delay double, security_delay double,
        late_aircraft_delay double, source_year int, source_file string, source_row_hash string NOT NULL
    """,
}


class Partitioning(NamedTuple):
    """A table's partition spec: the partition `column` is derived from `expression`, and rows are sorted by `order`."""

    column: str
    expression: str
    order: str


# With yyyyMMdd keys, each block of 100 date keys is one month. Only partition size depends on this assumption.
BY_DATE_BLOCK = Partitioning("date_block", "date_key DIV 100", "date_key")

# Every write to these tables uses this partitioning, regardless of size.
PARTITIONINGS = {
    "fact_flight": BY_DATE_BLOCK,
    "snapshot_fact_flight": BY_DATE_BLOCK,
    "cube_flights_flat": Partitioning("year", "year", "flight_date"),
}


def missing_required_fields(names) -> list[str]:
    """Return the required fields missing from the given column names, ignoring case."""
    present = {name.lower() for name in names}
    return [field for field in REQUIRED_FIELDS if field.lower() not in present]
