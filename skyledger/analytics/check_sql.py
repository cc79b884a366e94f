"""What each dashboard query returns, stated again in DuckDB's SQL. The tests compare the two."""

from skyledger.etl.check_sql import (
    DISTINCT_BRONZE,
    NEW_FLIGHTS,
    integer,
    leading_hour,
    number,
)
from skyledger.functions.periods import DAY_NAMES, MONTH_NAMES
from skyledger.reports.check_sql import FLAT_FLIGHTS, round_sql


def _count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _percent(part: str, whole: str = "true") -> str:
    return round_sql(f"100 * {_count_if(part)} / nullif({_count_if(whole)}, 0)")


def _top_n_sql(rows: str, order: str, limit: int, rank: str = "rank_no") -> str:
    return f"SELECT row_number() OVER (ORDER BY {order})::INT AS {rank}, * FROM ({rows}) QUALIFY {rank} <= {limit}"


def _aggregate_by_dimensions_sql(
    name: str,
    members: dict[str, str],
    figures: str,
    flights: str = FLAT_FLIGHTS,
    within: str = "",
) -> str:
    return " UNION ALL ".join(
        f"""SELECT {within} '{label}' AS {name}, ({member})::VARCHAR AS member, {figures}
        FROM {flights} WHERE {member} IS NOT NULL GROUP BY {within} {name}, member"""
        for label, member in members.items()
    )


_DEPARTED = "departure_delay_minutes IS NOT NULL"
_ELIGIBLE_COUNT = _count_if("eligible")
_DELAY_RATE = f"coalesce({_percent('eligible AND arr_del15 = 1', 'eligible')}, 0)"
_KPI_DELAY_RATE = _percent("cancelled = 0 AND arr_del15 = 1", "eligible")
_DEPARTURE_DELAY_RATE = (
    f"coalesce({_percent(f'{_DEPARTED} AND dep_del15 = 1', _DEPARTED)}, 0)"
)
_REPORTED_DELAY_RATE = round_sql("100 * avg(arr_del15)")
_CANCEL_RATE = _percent("cancelled = 1")
_DIVERT_RATE = _percent("diverted = 1")
_MEAN_DELAY = round_sql("avg(arrival_delay_minutes) FILTER (eligible)")
_MEAN_POSITIVE_DELAY = round_sql(
    "avg(arrival_delay_minutes) FILTER (eligible AND arrival_delay_minutes > 0)"
)
_REPORTED_MEAN_DELAY = round_sql("avg(arrival_delay_minutes)")
_MEAN_DEPARTURE_DELAY = round_sql("avg(departure_delay_minutes)")
_NET_DELAY_MINUTES = "coalesce(sum(arrival_delay_minutes) FILTER (eligible), 0)"
_POSITIVE_DELAY_MINUTES = "coalesce(sum(arrival_delay_minutes) FILTER (eligible AND arrival_delay_minutes > 0), 0)"
_TIME_DIMENSIONS = {
    "month": "month_name",
    "weekday": "day_name",
    "hour": "departure_hour",
}
_YEAR_MONTH = "strftime(flight_date, '%Y-%m')"
_CAUSES = ("carrier", "late_aircraft", "nas", "weather", "security")

EXECUTIVE_KPIS_SQL = f"""
SELECT count(*) AS total_flights, {_ELIGIBLE_COUNT} AS eligible_arrivals,
    {_count_if("cancelled = 0 AND arr_del15 = 1")} AS delayed_arrivals,
    {_count_if("cancelled = 0 AND arr_del15 = 0")} AS ontime_early_arrivals,
    {_count_if("cancelled = 1")} AS cancelled_flights, {_count_if("diverted = 1")} AS diverted_flights,
    {_KPI_DELAY_RATE} AS arr_delay_rate, {round_sql("100 - arr_delay_rate")} AS ontime_rate,
    {_CANCEL_RATE} AS cancel_rate, {_DIVERT_RATE} AS divert_rate, {_MEAN_DELAY} AS avg_arrival_delay_signed,
    {_MEAN_POSITIVE_DELAY} AS avg_arrival_delay_positive, {_POSITIVE_DELAY_MINUTES} AS total_delay_burden_minutes
FROM {FLAT_FLIGHTS}
"""

MONTHLY_TREND_SQL = f"""
SELECT year, month, strftime(min(flight_date), '%Y %b') AS period_label, count(*) AS total_flights,
    100 * count(*) / max(count(*)) OVER () AS volume_pct, {_ELIGIBLE_COUNT} AS eligible_arrivals,
    {_count_if("cancelled = 0 AND arr_del15 = 1")} AS delayed_arrivals, {_KPI_DELAY_RATE} AS delay_rate,
    {_MEAN_DELAY} AS avg_arrival_delay, {_CANCEL_RATE} AS cancel_rate, {_DIVERT_RATE} AS divert_rate
FROM {FLAT_FLIGHTS} WHERE year IS NOT NULL GROUP BY year, month
"""

FLIGHT_OUTCOMES_SQL = " UNION ALL ".join(
    f"""SELECT '{outcome}' AS outcome, {_count_if(condition)} AS flight_count, {_percent(condition)} AS percentage
    FROM {FLAT_FLIGHTS} HAVING count(*) > 0"""
    for outcome, condition in {
        "On-Time / Early (<15 min delay)": "eligible AND arr_del15 = 0",
        "Delayed (>=15 min delay)": "eligible AND arr_del15 = 1",
        "Cancelled": "cancelled = 1",
        "Diverted": "diverted = 1",
    }.items()
)

_DELAY_BURDEN_BY_ENTITY = _aggregate_by_dimensions_sql(
    "entity",
    {"airline": "reporting_airline", "route": "route_code"},
    f"""count(*) AS total_flights, {_ELIGIBLE_COUNT} AS eligible_arrivals, {_POSITIVE_DELAY_MINUTES} AS delay_minutes_positive,
    {_NET_DELAY_MINUTES} AS delay_minutes_signed, {_DELAY_RATE} AS delay_rate, coalesce({_MEAN_DELAY}, 0) AS avg_delay""",
)

TOP_DELAY_BURDEN_SQL = f"""
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY delay_minutes_positive DESC, member)::INT AS rank_no,
    * EXCLUDE (entity)
FROM ({_DELAY_BURDEN_BY_ENTITY}) QUALIFY rank_no <= 10
"""

AIRLINE_SCORECARD_SQL = f"""
SELECT reporting_airline, row_number() OVER (ORDER BY {_POSITIVE_DELAY_MINUTES} DESC, reporting_airline)::INT AS rank_no,
    count(*) AS total_flights, {_ELIGIBLE_COUNT} AS eligible_arrivals,
    {_count_if("cancelled = 0 AND arr_del15 = 1")} AS delayed_arrivals, {_KPI_DELAY_RATE} AS delay_rate,
    {_MEAN_DELAY} AS avg_arr_delay_signed, {_MEAN_POSITIVE_DELAY} AS avg_arr_delay_pos, {_NET_DELAY_MINUTES} AS total_delay_minutes_signed,
    {_POSITIVE_DELAY_MINUTES} AS total_delay_minutes_positive, {_CANCEL_RATE} AS cancel_rate, {_DIVERT_RATE} AS divert_rate
FROM {FLAT_FLIGHTS} WHERE reporting_airline IS NOT NULL GROUP BY reporting_airline
"""

_AIRLINE_METRICS_BY_PERIOD = _aggregate_by_dimensions_sql(
    "dimension",
    _TIME_DIMENSIONS,
    f"""count(*) AS total_flights, {_ELIGIBLE_COUNT} AS eligible_flights,
    {_count_if("eligible AND arr_del15 = 1")} AS delayed_flights, {_DELAY_RATE} AS delay_rate,
    coalesce({_MEAN_DELAY}, 0) AS avg_arrival_delay""",
    within="reporting_airline,",
)

AIRLINE_TIME_DRILLDOWN_SQL = f"""
SELECT * FROM ({_AIRLINE_METRICS_BY_PERIOD})
FULL JOIN (SELECT DISTINCT reporting_airline, 'weekday' AS dimension, unnest({list(DAY_NAMES)}) AS member FROM {FLAT_FLIGHTS})
USING (reporting_airline, dimension, member)
WHERE reporting_airline IS NOT NULL
"""

WORST_ORIGIN_AIRPORTS_SQL = _top_n_sql(
    f"""SELECT origin_airport_code AS airport_code, count(*) AS eligible_departures,
        {_count_if("dep_del15 = 1")} AS delayed_departures, {_percent("dep_del15 = 1")} AS dep_delay_rate,
        {_MEAN_DEPARTURE_DELAY} AS avg_dep_delay
    FROM {FLAT_FLIGHTS} WHERE {_DEPARTED} AND origin_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20""",
    "dep_delay_rate DESC, airport_code",
    15,
)

WORST_DESTINATION_AIRPORTS_SQL = _top_n_sql(
    f"""SELECT dest_airport_code AS airport_code, count(*) AS eligible_arrivals,
        {_count_if("arr_del15 = 1")} AS delayed_arrivals, {_DELAY_RATE} AS arr_delay_rate, {_MEAN_DELAY} AS avg_arr_delay
    FROM {FLAT_FLIGHTS} WHERE eligible AND dest_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20""",
    "arr_delay_rate DESC, airport_code",
    15,
)

ROUTE_PERFORMANCE_SQL = f"""
WITH routes AS (
    SELECT route_code, count(*) AS flight_volume, {_ELIGIBLE_COUNT} AS eligible_arrivals, {_DELAY_RATE} AS arr_delay_rate,
        coalesce({_MEAN_DELAY}, 0) AS avg_delay, {_POSITIVE_DELAY_MINUTES} AS delay_burden_minutes,
        row_number() OVER (ORDER BY {_POSITIVE_DELAY_MINUTES} DESC, route_code)::INT AS burden_rank
    FROM {FLAT_FLIGHTS} WHERE route_code IS NOT NULL GROUP BY route_code HAVING count(*) >= 15
)
SELECT * FROM routes LEFT JOIN (
    SELECT route_code, row_number() OVER (ORDER BY arr_delay_rate DESC, route_code)::INT AS rate_rank
    FROM routes WHERE burden_rank <= 30
) USING (route_code)
"""

_BUSIEST_ROUTES = _top_n_sql(
    f"SELECT route_code, count(*) AS volume FROM {FLAT_FLIGHTS} WHERE route_code IS NOT NULL GROUP BY ALL",
    "volume DESC, route_code",
    20,
    rank="route_rank",
)

ROUTE_AIRLINE_COMPARISON_SQL = f"""
SELECT route_code, reporting_airline, route_rank, count(*) AS total_flights, {_ELIGIBLE_COUNT} AS eligible_arrivals,
    {_DELAY_RATE} AS delay_rate, coalesce({_MEAN_DELAY}, 0) AS avg_arrival_delay, {_CANCEL_RATE} AS cancel_rate
FROM {FLAT_FLIGHTS} JOIN ({_BUSIEST_ROUTES}) USING (route_code) WHERE reporting_airline IS NOT NULL GROUP BY ALL
"""

ROUTE_AIRLINE_REPORTED_SQL = f"""
SELECT route_code, reporting_airline, route_rank, count(*) AS total_flights, {_REPORTED_DELAY_RATE} AS delay_rate,
    {_REPORTED_MEAN_DELAY} AS avg_delay, {_CANCEL_RATE} AS cancel_rate
FROM {FLAT_FLIGHTS} JOIN ({_BUSIEST_ROUTES}) USING (route_code) WHERE reporting_airline IS NOT NULL GROUP BY ALL
"""

AIRLINE_ROUTE_RISK_SQL = _top_n_sql(
    f"""SELECT reporting_airline, route_code, count(*) AS sample_size, {_DELAY_RATE} AS delay_probability,
        {_MEAN_DELAY} AS avg_arrival_delay,
        CASE WHEN count(*) >= 100 THEN 'High Confidence (N >= 100)'
            WHEN count(*) >= 50 THEN 'Moderate Confidence (50-99)' ELSE 'Low Confidence (<50)' END AS confidence
    FROM {FLAT_FLIGHTS} WHERE eligible AND reporting_airline IS NOT NULL AND route_code IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 25""",
    "delay_probability DESC, reporting_airline, route_code",
    20,
)

AIRLINE_ROUTE_RELIABILITY_SQL = _top_n_sql(
    f"""SELECT reporting_airline, route_code, count(*) AS flights, {_REPORTED_DELAY_RATE} AS delay_rate,
        {_REPORTED_MEAN_DELAY} AS avg_delay, if(count(*) >= 100, 'High (N≥100)', 'Moderate (30-99)') AS reliability
    FROM {FLAT_FLIGHTS} WHERE reporting_airline IS NOT NULL AND route_code IS NOT NULL GROUP BY ALL HAVING count(*) >= 30""",
    "delay_rate DESC NULLS LAST, reporting_airline, route_code",
    20,
)

_RISK_REQUEST_JOIN = f"""risk_requests q LEFT JOIN {FLAT_FLIGHTS} f
    ON (coalesce(q.airline, '') = '' OR q.airline = f.reporting_airline)
    AND (coalesce(q.route, '') = '' OR q.route = f.route_code)
    AND (coalesce(q.day_of_week, 0) = 0 OR q.day_of_week = f.day_of_week)
    AND (q.departure_hour IS NULL OR q.departure_hour = f.departure_hour)"""

RISK_CALCULATOR_SQL = f"""
SELECT request_id, {_ELIGIBLE_COUNT} AS sample_size, {_DELAY_RATE} AS delay_probability, coalesce({_MEAN_DELAY}, 0) AS avg_delay,
    CASE WHEN sample_size >= 50 THEN 'High Confidence' WHEN sample_size >= 20 THEN 'Moderate Confidence'
        WHEN sample_size >= 1 THEN 'Low Sample (Caution)' ELSE 'Insufficient Data' END AS confidence
FROM {_RISK_REQUEST_JOIN} GROUP BY request_id
"""

GATED_RISK_CALCULATOR_SQL = f"""
SELECT request_id, count(flight_key) AS sample_size,
    if(sample_size >= 20, coalesce({_percent("arr_del15 = 1", "cancelled = 0")}, 0), NULL) AS delay_probability,
    if(sample_size >= 20, {_MEAN_DELAY}, NULL) AS avg_delay,
    CASE WHEN sample_size >= 100 THEN 'High Confidence (N ≥ 100)'
        WHEN sample_size >= 20 THEN 'Moderate Confidence (20–99)' ELSE 'Insufficient sample size' END AS confidence
FROM {_RISK_REQUEST_JOIN} GROUP BY request_id
"""

SEASONAL_PATTERN_SQL = f"""
SELECT month, quarter, month_name, count(*) AS total_flights, {_ELIGIBLE_COUNT} AS eligible_flights, {_DELAY_RATE} AS delay_rate,
    coalesce({_MEAN_DELAY}, 0) AS avg_arrival_delay, {_CANCEL_RATE} AS cancel_rate, {_DIVERT_RATE} AS divert_rate
FROM {FLAT_FLIGHTS} WHERE month IS NOT NULL GROUP BY ALL
"""

WEEKDAY_PATTERN_SQL = f"""
SELECT day_of_week, day_name, count(*) AS total_flights, {_ELIGIBLE_COUNT} AS eligible_arrivals,
    {_KPI_DELAY_RATE} AS delay_rate, {_MEAN_DELAY} AS avg_arrival_delay, {_POSITIVE_DELAY_MINUTES} AS total_delay_minutes
FROM {FLAT_FLIGHTS} WHERE day_name IS NOT NULL GROUP BY ALL
"""

HOURLY_PATTERN_SQL = f"""
SELECT departure_hour, count(*) AS total_flights, {_count_if(_DEPARTED)} AS eligible_departures,
    {_percent("dep_del15 = 1", _DEPARTED)} AS dep_delay_rate, {_KPI_DELAY_RATE} AS arr_delay_rate,
    {_MEAN_DEPARTURE_DELAY} AS avg_dep_delay, {_MEAN_DELAY} AS avg_arrival_delay
FROM {FLAT_FLIGHTS} WHERE departure_hour IS NOT NULL GROUP BY ALL
"""

DEPARTURE_BLOCK_PATTERN_SQL = f"""
SELECT departure_hour, dep_time_block,
    {_count_if(_DEPARTED)} AS eligible_departures, {_DEPARTURE_DELAY_RATE} AS dep_delay_rate, {_DELAY_RATE} AS arr_delay_rate,
    {_MEAN_DEPARTURE_DELAY} AS avg_dep_delay, {_MEAN_DELAY} AS avg_arrival_delay
FROM (
    SELECT {leading_hour("crsdeptime")} AS departure_hour, deptimeblk AS dep_time_block,
        {number("depdelay")} AS departure_delay_minutes, {number("arrdelay")} AS arrival_delay_minutes,
        {number("depdel15")} AS dep_del15, {number("arrdel15")} AS arr_del15,
        {integer("cancelled")} = 0 AND arrival_delay_minutes IS NOT NULL AS eligible
    FROM {DISTINCT_BRONZE}
) WHERE departure_hour IS NOT NULL AND dep_time_block != '' GROUP BY ALL
"""

DISRUPTIONS_BY_PERIOD_SQL = _aggregate_by_dimensions_sql(
    "dimension",
    _TIME_DIMENSIONS,
    f"count(*) AS total_flights, {_CANCEL_RATE} AS cancel_rate, {_DIVERT_RATE} AS divert_rate",
)

_PERIODS = {"year": "year", "quarter": "year || ' Q' || quarter"}
_METRICS_BY_TIME_LEVEL = _aggregate_by_dimensions_sql(
    "time_level",
    _PERIODS | {"month": "strftime(flight_date, '%Y %b')", "day": "flight_date"},
    f"""count(*) AS total_flights, {_ELIGIBLE_COUNT} AS eligible_arrivals, {_DELAY_RATE} AS delay_rate,
    coalesce({_MEAN_DELAY}, 0) AS avg_arrival_delay, {_POSITIVE_DELAY_MINUTES} AS total_delay_minutes""",
)

TIME_ROLLUP_SQL = (
    f"SELECT * RENAME (member AS period_label) FROM ({_METRICS_BY_TIME_LEVEL})"
)

_UNWEIGHTED_PERIOD_METRICS = _aggregate_by_dimensions_sql(
    "time_level",
    _PERIODS,
    """sum(scheduled)::BIGINT AS total_flights, sum(arrived)::BIGINT AS eligible_arrivals, avg(rate) AS delay_rate,
    avg(delay) AS avg_arrival_delay""",
    f"""(SELECT year, quarter, month, count(*) AS scheduled, {_ELIGIBLE_COUNT} AS arrived, {_KPI_DELAY_RATE} AS rate,
    {_MEAN_DELAY} AS delay FROM {FLAT_FLIGHTS} GROUP BY ALL)""",
)

UNWEIGHTED_ROLLUP_SQL = (
    f"SELECT * RENAME (member AS period_label) FROM ({_UNWEIGHTED_PERIOD_METRICS})"
)

_MONTH_RATES = (
    round_sql(f"100 * avg(arr_del15) FILTER (month = {month})")
    for month in range(1, 13)
)

AIRLINE_MONTH_PIVOT_SQL = f"""
SELECT reporting_airline,
    {", ".join(f"coalesce({rate}, 0) AS {name.lower()}" for name, rate in zip(MONTH_NAMES, _MONTH_RATES))}
FROM {FLAT_FLIGHTS} WHERE arr_del15 IS NOT NULL AND reporting_airline IS NOT NULL AND month IS NOT NULL GROUP BY ALL
"""

AIRLINE_WEEKDAY_SLICE_SQL = f"""
SELECT reporting_airline, day_name, count(*) AS total_flights, {_REPORTED_DELAY_RATE} AS delay_rate,
    {_REPORTED_MEAN_DELAY} AS avg_delay
FROM {FLAT_FLIGHTS} WHERE reporting_airline IS NOT NULL AND day_of_week IN (5, 7, 1) GROUP BY ALL
"""

DELAY_CAUSE_SHARES_SQL = f"""
SELECT cause, row_number() OVER (ORDER BY delay_minutes DESC, place)::INT AS rank_no, delay_minutes,
    {round_sql("100 * delay_minutes / coalesce(nullif(sum(delay_minutes) OVER (), 0), 1)")} AS share_pct
FROM (
    SELECT unnest(range(5)) AS place,
        unnest(['Carrier Delay', 'Late Aircraft Delay', 'National Airspace System (NAS)', 'Weather Delay',
            'Security Delay']) AS cause,
        unnest([{", ".join(f"coalesce(sum({cause}_delay_minutes), 0)" for cause in _CAUSES)}]) AS delay_minutes
    FROM fact_flight WHERE arr_del15 = 1
)
"""

DELAY_CAUSE_TOTALS_SQL = _aggregate_by_dimensions_sql(
    "dimension",
    {"month": "month_name", "airline": "reporting_airline"},
    ", ".join(
        f"sum(coalesce({cause}_delay_minutes, 0)) AS {cause}_delay" for cause in _CAUSES
    ),
    f"(FROM {FLAT_FLIGHTS} WHERE arr_del15 = 1)",
)

DELAY_CORRELATION_SQL = f"""
SELECT count(*) AS flight_count,
    CASE WHEN count(*) < 2 THEN 0 WHEN min(x) < max(x) AND min(y) < max(y) THEN {round_sql("corr(y, x)", 3)} END
        AS correlation,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope, if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT departure_delay_minutes AS x, arrival_delay_minutes AS y FROM fact_flight WHERE cancelled = 0)
WHERE x > -30 AND y > -40
"""

FLIGHTS_FLAT_SQL = f"""
SELECT flight_key, flight_number, tail_number, flight_date, year, quarter, month, month_name, day_of_month,
    day_of_week, day_name, is_weekend, reporting_airline, origin_airport_code, origin_city_name, dest_airport_code,
    dest_city_name, route_code, scheduled_departure_time, actual_departure_time, scheduled_arrival_time,
    actual_arrival_time, departure_hour, departure_delay_minutes, dep_del15, arrival_delay_minutes, arr_del15,
    cancelled, cancellation_code, diverted, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes,
    security_delay_minutes, late_aircraft_delay_minutes, distance_miles
FROM {FLAT_FLIGHTS}
"""

DRILL_THROUGH_SQL = f"""
SELECT flight_key, flight_date, reporting_airline, flight_number, tail_number, origin_airport_code,
    dest_airport_code, scheduled_departure_time, actual_departure_time, departure_delay_minutes,
    scheduled_arrival_time, actual_arrival_time, arrival_delay_minutes, cancelled, diverted, carrier_delay_minutes,
    weather_delay_minutes, nas_delay_minutes, late_aircraft_delay_minutes
FROM {FLAT_FLIGHTS} WHERE arr_del15 = 1 AND reporting_airline IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reporting_airline ORDER BY flight_key) <= 50
"""

_SLICERS = _aggregate_by_dimensions_sql(
    "slicer",
    {"airline": "reporting_airline", "year": "year", "route": "route_code"},
    "count(*)",
)

SLICER_VALUES_SQL = f"""
SELECT slicer, member AS slicer_value, row_number() OVER (PARTITION BY slicer ORDER BY member)::INT AS sort_position
FROM ({_SLICERS})
"""

_FILTER_CONDITION = " AND ".join(
    f"""CASE WHEN len(q.{listed}) > 0 THEN list_contains(q.{listed}, f.{attribute})
    ELSE {single} IS NULL OR {single} = f.{attribute} END"""
    for listed, single, attribute in (
        ("years", "q.year", "year"),
        ("quarters", "q.quarter", "quarter"),
        ("months", "q.month", "month"),
        ("weekdays", "NULL", "day_of_week"),
        ("departure_hours", "NULL", "departure_hour"),
        ("airlines", "q.airline", "reporting_airline"),
        ("origins", "q.origin", "origin_airport_code"),
        ("destinations", "q.destination", "dest_airport_code"),
        ("routes", "NULL", "route_code"),
    )
)
_FILTERED_FLIGHTS = f"(SELECT q.request_id, f.* FROM filter_requests q LEFT JOIN {FLAT_FLIGHTS} f ON {_FILTER_CONDITION})"

FILTERED_KPIS_SQL = f"""
SELECT request_id, count(flight_key) AS total_flights, {_ELIGIBLE_COUNT} AS eligible_arrivals,
    {_count_if("eligible AND arr_del15 = 1")} AS delayed_arrivals, {_DELAY_RATE} AS arr_delay_rate,
    {_count_if("cancelled = 1")} AS cancelled_flights, {_CANCEL_RATE} AS cancel_rate,
    {_count_if("diverted = 1")} AS diverted_flights, {_DIVERT_RATE} AS divert_rate,
    coalesce({_MEAN_DELAY}, 0) AS avg_arrival_delay_signed,
    if(eligible_arrivals = 0, 0, {_MEAN_POSITIVE_DELAY}) AS avg_arrival_delay_positive,
    {_POSITIVE_DELAY_MINUTES} AS total_delay_burden_minutes
FROM {_FILTERED_FLIGHTS} GROUP BY request_id
"""

FILTERED_BREAKDOWNS_SQL = f"""
WITH selected AS MATERIALIZED {_FILTERED_FLIGHTS}
SELECT request_id, 'month' AS section, {_YEAR_MONTH} AS member, {_ELIGIBLE_COUNT} AS eligible_flights,
    {_count_if("eligible AND arr_del15 = 1")} AS delayed_flights,
    coalesce(100 * delayed_flights / nullif(eligible_flights, 0), 0) AS delay_rate
FROM selected WHERE flight_date IS NOT NULL GROUP BY request_id, member
UNION ALL
SELECT request_id, 'airline', reporting_airline, {_ELIGIBLE_COUNT}, {_count_if("eligible AND arr_del15 = 1")}, {_DELAY_RATE}
FROM selected WHERE reporting_airline IS NOT NULL GROUP BY ALL
UNION ALL
SELECT request_id, 'origin', origin_airport_code, count(*), {_count_if("dep_del15 = 1")}, {_DEPARTURE_DELAY_RATE} AS rate
FROM selected WHERE origin_id IS NOT NULL AND {_DEPARTED} GROUP BY request_id, origin_airport_code
HAVING count(*) >= 20 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rate DESC, origin_airport_code) <= 15
"""

_COMPARISONS = _aggregate_by_dimensions_sql(
    "dimension",
    {"route": "route_code", **_TIME_DIMENSIONS},
    f"""count(*) AS total_flights, {_ELIGIBLE_COUNT} AS eligible_arrivals, {_DELAY_RATE} AS delay_rate,
    coalesce({_MEAN_DELAY}, 0) AS avg_arrival_delay, {_CANCEL_RATE} AS cancel_rate""",
    "selected",
    within="request_id, reporting_airline,",
)

FILTERED_AIRLINE_COMPARISON_SQL = f"""
WITH selected AS MATERIALIZED (FROM {_FILTERED_FLIGHTS} WHERE reporting_airline IS NOT NULL)
SELECT request_id, dimension, member, reporting_airline,
    row_number() OVER (PARTITION BY request_id, dimension, member ORDER BY delay_rate DESC, reporting_airline)::INT
        AS rank_no,
    total_flights, eligible_arrivals, delay_rate, avg_arrival_delay, cancel_rate
FROM ({_COMPARISONS})
"""

FILTERED_FLIGHT_RECORDS_SQL = f"""
SELECT request_id, flight_key, row_number() OVER (PARTITION BY request_id ORDER BY flight_key) AS record_no,
    flight_date, reporting_airline, flight_number, tail_number, origin_airport_code, dest_airport_code,
    scheduled_departure_time, actual_departure_time, departure_delay_minutes,
    scheduled_arrival_time, actual_arrival_time, arrival_delay_minutes,
    cancelled, diverted, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, late_aircraft_delay_minutes
FROM {_FILTERED_FLIGHTS} WHERE arr_del15 = 1
"""

DELAY_DISTRIBUTION_SQL = f"""
SELECT *, flight_count / sum(flight_count) OVER whole AS share,
    sum(flight_count) OVER (whole ORDER BY delay_group) / sum(flight_count) OVER whole AS cumulative_share
FROM (
    SELECT reporting_airline, measure, greatest(-2, least(12, floor(delay / 15)))::INT AS delay_group,
        count(*) AS flight_count
    FROM (
        SELECT reporting_airline, unnest(['departure', 'arrival']) AS measure,
            unnest([departure_delay_minutes, arrival_delay_minutes]) AS delay
        FROM {FLAT_FLIGHTS} WHERE cancelled = 0 AND reporting_airline IS NOT NULL
    ) WHERE delay IS NOT NULL GROUP BY ALL
) WINDOW whole AS (PARTITION BY reporting_airline, measure)
"""

DELAY_OUTLIERS_SQL = f"""
SELECT flight_key, route_code, arrival_delay_minutes, q1, q3,
    if(arrival_delay_minutes < q1, 'early', 'late') AS direction
FROM {FLAT_FLIGHTS} JOIN (
    SELECT route_code, quantile_cont(arrival_delay_minutes, 0.25) AS q1,
        quantile_cont(arrival_delay_minutes, 0.75) AS q3
    FROM {FLAT_FLIGHTS} WHERE eligible GROUP BY ALL HAVING count(*) >= 15
) USING (route_code)
WHERE eligible AND arrival_delay_minutes NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

APPROX_DELAY_PERCENTILES_SQL = _aggregate_by_dimensions_sql(
    "dimension",
    {
        "all": "'all'",
        "airline": "reporting_airline",
        "origin": "origin_airport_code",
        "route": "route_code",
    },
    "count(*) AS flight_count, "
    + ", ".join(
        f"list_sort(list(arrival_delay_minutes))[(count(*) * {p} + 99) // 100] AS p{p}"
        for p in (50, 90, 99)
    ),
    f"(FROM {FLAT_FLIGHTS} WHERE eligible)",
)

# The true counts, which `approx_distinct_counts` estimates.
EXACT_DISTINCT_COUNTS = f"""
SELECT reporting_airline, period_label, count(*) AS flight_count, count(DISTINCT tail_number) AS aircraft,
    count(DISTINCT route_key) AS routes,
    count(DISTINCT flight_number || ' ' || route_key || ' ' || scheduled_departure_time) AS services
FROM (SELECT *, unnest([{_YEAR_MONTH}, year::VARCHAR, 'all']) AS period_label FROM {FLAT_FLIGHTS})
WHERE reporting_airline IS NOT NULL AND year IS NOT NULL GROUP BY ALL
"""


def _airport_cube_sql(end: str, eligible: str, mark: str) -> str:
    member = f"{end}_airport_code || '|' || coalesce({end}_city_name, '') || '|' || coalesce({end}_state, '')"
    airports = f"""SELECT {member} AS member, count(*) AS flights, {_percent(f"{mark} = 1")} AS delay_rate
        FROM {FLAT_FLIGHTS} WHERE {eligible} AND {end}_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 1000"""
    return _top_n_sql(airports, "delay_rate DESC, member", 25)


def _route_cube_sql(flights: str) -> str:
    routes = f"""SELECT route_code AS member, count(*) AS flights, {_KPI_DELAY_RATE} AS delay_rate, {_POSITIVE_DELAY_MINUTES} AS burden
        FROM {flights} WHERE route_code IS NOT NULL GROUP BY ALL HAVING count(*) >= 2000"""
    return _top_n_sql(routes, "burden DESC, member", 30)


_ORIGIN_CUBE = _airport_cube_sql("origin", _DEPARTED, "dep_del15")
_DESTINATION_CUBE = _airport_cube_sql("dest", "eligible", "arr_del15")
_ROUTE_CUBE = _route_cube_sql(FLAT_FLIGHTS)
_UNTRUNCATED_CUBES = {
    "kpis": "'all'",
    "monthly_trend": _YEAR_MONTH,
    "airline_performance": "reporting_airline",
    "weekday_patterns": "day_name",
    "hourly_patterns": "departure_hour",
    "pivot_data": "reporting_airline || '|' || month_name",
}

OLAP_CUBE_REFRESH_SQL = f"""
{_aggregate_by_dimensions_sql("cube_name", _UNTRUNCATED_CUBES, f"count(*) AS flights, {_KPI_DELAY_RATE} AS delay_rate")}
UNION ALL SELECT 'kpis', 'all', 0, NULL WHERE NOT EXISTS (FROM fact_flight)
UNION ALL SELECT 'routes', member, flights, delay_rate FROM ({_ROUTE_CUBE})
UNION ALL SELECT 'origin_airports', member, flights, delay_rate FROM ({_ORIGIN_CUBE})
UNION ALL SELECT 'dest_airports', member, flights, delay_rate FROM ({_DESTINATION_CUBE})
"""

DASHBOARD_LEADERBOARDS_SQL = " UNION ALL ".join(
    f"""SELECT '{board}' AS board, *
    FROM ({_top_n_sql(f"SELECT member, {score} AS score FROM ({cube})", "score DESC, member", bars)})"""
    for board, cube, score, bars in (
        (
            "airline_burden",
            f"FROM ({_DELAY_BURDEN_BY_ENTITY}) WHERE entity = 'airline'",
            "delay_minutes_positive",
            8,
        ),
        ("origin_delay_rate", _ORIGIN_CUBE, "delay_rate", 10),
        ("destination_delay_rate", _DESTINATION_CUBE, "delay_rate", 10),
        ("route_delay_rate", _ROUTE_CUBE, "delay_rate", 10),
        ("route_burden", _ROUTE_CUBE, "burden", 10),
    )
)

_FLIGHTS_AFTER_LOAD = f"""(
    FROM {FLAT_FLIGHTS} UNION ALL BY NAME
    SELECT flight_date, reporting_airline, route_code, cancelled, arrival_delay_minutes,
        (arrival_delay_minutes >= 15)::DOUBLE AS arr_del15,
        cancelled = 0 AND arrival_delay_minutes IS NOT NULL AS eligible
    FROM {NEW_FLIGHTS}
)"""


def _dashboard_response_sql(request: str, flights: str) -> str:
    figures = f"count(*) AS flights, {_KPI_DELAY_RATE} AS delay_rate, NULL AS origin_code, NULL AS dest_code"
    by_member = _aggregate_by_dimensions_sql(
        "cube_name",
        {"monthly_trend": _YEAR_MONTH, "airline_performance": "reporting_airline"},
        figures,
        flights,
    )
    dash = "nullif(instr(member, '-'), 0)"
    return f"""SELECT '{request}' AS request_name, * FROM (
        {by_member} UNION ALL SELECT 'kpis', 'all', {figures} FROM {flights}
        UNION ALL SELECT 'routes', member, flights, delay_rate, left(member, {dash} - 1), substr(member, {dash} + 1)
        FROM ({_route_cube_sql(flights)})
    )"""


DASHBOARD_CUBE_SERVING_SQL = " UNION ALL ".join(
    map(
        _dashboard_response_sql,
        ("cached", "fallback", "refreshed"),
        (FLAT_FLIGHTS, FLAT_FLIGHTS, _FLIGHTS_AFTER_LOAD),
    )
)
