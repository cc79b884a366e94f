"""What each report returns, stated again in DuckDB's SQL. The tests compare the two."""


def round_sql(value: str, places: int = 2) -> str:
    """Halves away from zero. Going through a decimal keeps a half that binary can't hold exactly a half."""
    return f"round(({value})::DECIMAL(28, 10), {places})::DOUBLE"


def _avg_completed_delay_sql(delay: str) -> str:
    return round_sql(
        f"avg(CASE WHEN cancelled = 0 AND diverted = 0 THEN {delay}_delay_minutes END)"
    )


# Every flight with the attributes of its dimensions, null where a key matches nothing.
FLAT_FLIGHTS = """(
    SELECT f.*, d.* EXCLUDE (date_key, full_date), d.full_date AS flight_date, a.reporting_airline, r.route_code,
        o.airport_id AS origin_id, o.airport_code AS origin_airport_code, o.city_name AS origin_city_name,
        o.state_code AS origin_state, t.airport_id AS dest_id, t.airport_code AS dest_airport_code,
        t.city_name AS dest_city_name, t.state_code AS dest_state,
        f.cancelled = 0 AND f.arrival_delay_minutes IS NOT NULL AS eligible
    FROM fact_flight f
    LEFT JOIN dim_date d ON d.date_key = f.date_key
    LEFT JOIN dim_airline a ON a.airline_key = f.airline_key
    LEFT JOIN dim_route r ON r.route_key = f.route_key
    LEFT JOIN dim_airport o ON o.airport_key = f.origin_airport_key
    LEFT JOIN dim_airport t ON t.airport_key = f.destination_airport_key
)"""

_ARRIVAL_DELAY_RATE = round_sql(
    "100 * count(*) FILTER (arrival_delay_flag = 1) / nullif(count(arrival_delay_flag), 0)"
)

MONTHLY_DELAY_SUMMARY_SQL = f"""
SELECT year, month, month_name, count(*) AS total_flights,
    count(*) FILTER (cancelled = 0 AND diverted = 0) AS completed_flights,
    {_avg_completed_delay_sql("arrival")} AS avg_arrival_delay_minutes,
    {_avg_completed_delay_sql("departure")} AS avg_departure_delay_minutes,
    count(*) FILTER (arrival_delay_flag = 1) AS delayed_flights_count, {_ARRIVAL_DELAY_RATE} AS delay_rate_pct
FROM {FLAT_FLIGHTS} WHERE year IS NOT NULL GROUP BY ALL
"""

AIRLINE_DELAY_RATE_SQL = f"""
SELECT reporting_airline, count(*) AS total_flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (diverted = 1) AS diverted_flights, count(*) FILTER (arrival_delay_flag = 1) AS delayed_flights,
    count(*) FILTER (arrival_delay_flag = 0) AS ontime_flights, {_ARRIVAL_DELAY_RATE} AS delay_rate_pct,
    {_avg_completed_delay_sql("arrival")} AS avg_arrival_delay_minutes
FROM {FLAT_FLIGHTS} WHERE reporting_airline IS NOT NULL GROUP BY ALL
"""

AIRPORT_DELAY_PERFORMANCE_SQL = f"""
SELECT * FROM (
    SELECT origin_airport_code AS airport_code, origin_city_name AS city_name, origin_state AS state_code,
        count(*) AS total_departures, {round_sql("avg(departure_delay_minutes)")} AS avg_departure_delay,
        {round_sql("100 * count(*) FILTER (departure_delay_minutes >= 15) / count(*)")} AS dep_delay_rate_pct
    FROM {FLAT_FLIGHTS} WHERE cancelled = 0 AND origin_id IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT dest_airport_code AS airport_code, count(*) AS total_arrivals,
        {round_sql("avg(arrival_delay_minutes)")} AS avg_arrival_delay, {_ARRIVAL_DELAY_RATE} AS arr_delay_rate_pct
    FROM {FLAT_FLIGHTS} WHERE cancelled = 0 AND diverted = 0 GROUP BY ALL
) USING (airport_code)
"""

TOP_ROUTES_BY_DELAY_SQL = f"""
SELECT row_number() OVER (
    ORDER BY avg_arrival_delay_minutes DESC NULLS LAST, route_code, origin_code, dest_code
)::INT AS rank_no, *
FROM (
    SELECT route_code, origin_airport_code AS origin_code, dest_airport_code AS dest_code, count(*) AS total_flights,
        {_avg_completed_delay_sql("arrival")} AS avg_arrival_delay_minutes, {_ARRIVAL_DELAY_RATE} AS delay_rate_pct
    FROM {FLAT_FLIGHTS} WHERE route_code IS NOT NULL AND origin_id IS NOT NULL AND dest_id IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 10
) QUALIFY rank_no <= 20
"""

CANCELLATION_DIVERSION_RATES_SQL = f"""
SELECT reporting_airline, count(*) AS total_scheduled_flights,
    count(*) FILTER (cancelled = 1) AS total_cancelled,
    {round_sql("100 * total_cancelled / count(*)")} AS cancellation_rate_pct,
    count(*) FILTER (diverted = 1) AS total_diverted,
    {round_sql("100 * total_diverted / count(*)")} AS diversion_rate_pct,
    count(*) FILTER (cancellation_code = 'A') AS cancel_carrier,
    count(*) FILTER (cancellation_code = 'B') AS cancel_weather,
    count(*) FILTER (cancellation_code = 'C') AS cancel_nas,
    count(*) FILTER (cancellation_code = 'D') AS cancel_security
FROM {FLAT_FLIGHTS} WHERE reporting_airline IS NOT NULL GROUP BY reporting_airline
"""

_CAUSE_SUMS = {
    cause: f"sum(coalesce({cause}_delay_minutes, 0))"
    for cause in ("carrier", "weather", "nas", "security", "late_aircraft")
}
_CARRIER_SHARE = (
    f"100 * {_CAUSE_SUMS['carrier']} / nullif({' + '.join(_CAUSE_SUMS.values())}, 0)"
)

AIRLINE_DELAY_CAUSES_SQL = f"""
SELECT reporting_airline, count(*) AS total_delayed_flights,
    {", ".join(f"{round_sql(total, 1)} AS total_{cause}_delay_mins" for cause, total in _CAUSE_SUMS.items())},
    {round_sql(_CARRIER_SHARE)} AS carrier_delay_share_pct
FROM {FLAT_FLIGHTS} WHERE reporting_airline IS NOT NULL AND arrival_delay_flag = 1 GROUP BY ALL
"""

FLIGHTS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT day_of_week, day_name, scheduled_departure_time[1:2] AS dep_hour, count(*) AS flight_count,
    {_avg_completed_delay_sql("departure")} AS avg_dep_delay, {_ARRIVAL_DELAY_RATE} AS delay_rate_pct
FROM {FLAT_FLIGHTS} WHERE day_name IS NOT NULL AND scheduled_departure_time IS NOT NULL GROUP BY ALL
"""

AIRLINE_MONTH_DRILLDOWN_SQL = f"""
SELECT year, quarter, month, reporting_airline, count(*) AS total_flights,
    {_avg_completed_delay_sql("arrival")} AS avg_arr_delay, {_ARRIVAL_DELAY_RATE} AS delay_rate_pct
FROM {FLAT_FLIGHTS} WHERE year IS NOT NULL AND reporting_airline IS NOT NULL GROUP BY ALL
"""

BUSIEST_AIRLINE_ROUTES_SQL = f"""
SELECT row_number() OVER (
    ORDER BY flight_count DESC, year, reporting_airline, origin_airport, destination_airport
)::INT AS rank_no, *
FROM (
    SELECT year, reporting_airline, origin_airport_code AS origin_airport, dest_airport_code AS destination_airport,
        count(*) AS flight_count, {round_sql("avg(departure_delay_minutes)")} AS avg_dep_delay,
        {round_sql("avg(arrival_delay_minutes)")} AS avg_arr_delay, count(*) FILTER (cancelled = 1) AS cancellations
    FROM {FLAT_FLIGHTS}
    WHERE year IN (2024, 2025) AND reporting_airline IS NOT NULL AND origin_id IS NOT NULL AND dest_id IS NOT NULL
    GROUP BY ALL
) QUALIFY rank_no <= 25
"""

DELAY_LABEL_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{category}' AS flight_category, count(*) AS total_records,
        count(*) FILTER (arrival_delay_flag = 0) AS marked_ontime, count(*) - count(arrival_delay_flag) AS marked_null
    FROM fact_flight WHERE {condition}"""
    for category, condition in {
        "Cancelled Flights": "cancelled = 1",
        "Diverted Flights (No Arrival Delay Recorded)": "diverted = 1 AND arrival_delay_minutes IS NULL",
        "Completed On-Time Flights (< 15 mins)": "cancelled = 0 AND diverted = 0 AND arrival_delay_minutes < 15",
    }.items()
)

REPORT_BATCH_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, 'SUCCESS' AS status, count(*) AS row_count FROM ({report})"
    for name, report in {
        "monthly_delay_summary": MONTHLY_DELAY_SUMMARY_SQL,
        "airline_delay_rate": AIRLINE_DELAY_RATE_SQL,
        "airport_delay_performance": AIRPORT_DELAY_PERFORMANCE_SQL,
        "top_routes_by_delay": TOP_ROUTES_BY_DELAY_SQL,
        "cancellation_diversion_rates": CANCELLATION_DIVERSION_RATES_SQL,
        "airline_delay_causes": AIRLINE_DELAY_CAUSES_SQL,
        "flights_by_weekday_hour": FLIGHTS_BY_WEEKDAY_HOUR_SQL,
        "airline_month_drilldown": AIRLINE_MONTH_DRILLDOWN_SQL,
        "busiest_airline_routes": BUSIEST_AIRLINE_ROUTES_SQL,
        "delay_label_check": DELAY_LABEL_CHECK_SQL,
    }.items()
)

GUARDED_ADHOC_SELECT_SQL = f"""
SELECT origin_state AS state_code, is_weekend, count(*) AS flights,
    avg(departure_delay_minutes) AS avg_departure_delay, count(*) OVER () AS row_count
FROM {FLAT_FLIGHTS} WHERE year IS NOT NULL AND origin_id IS NOT NULL GROUP BY origin_state, is_weekend
"""
