"""What each analysis returns, stated again in DuckDB's SQL by listing the pairs. The tests compare the two."""

from skyledger.reports.check_sql import FLAT_FLIGHTS

_TIMED_FLIGHTS_SQL = f"""(
    SELECT *, epoch(flight_date + scheduled_departure_time::TIME) / 60 AS departure
    FROM {FLAT_FLIGHTS} WHERE flight_date IS NOT NULL AND scheduled_departure_time IS NOT NULL
)"""

_LEGS_CTE = f"""legs AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY departure) AS leg_no
    FROM (
        FROM {_TIMED_FLIGHTS_SQL} WHERE cancelled = 0 AND tail_number IS NOT NULL
        QUALIFY flight_key = min(flight_key) OVER (PARTITION BY tail_number, departure)
    )
)"""
_CONSECUTIVE_LEGS_JOIN = """legs a JOIN legs b
    ON a.tail_number = b.tail_number AND a.leg_no + 1 = b.leg_no AND a.destination_airport_key = b.origin_airport_key"""

TURNAROUND_KNOCK_ON_SQL = f"""
WITH {_LEGS_CTE}
SELECT b.reporting_airline,
    greatest(0, least(120, 15 * floor((b.departure - a.departure - a.scheduled_elapsed_minutes) / 15)))::INT
        AS ground_band,
    count(*) AS turns, count(*) FILTER (a.arrival_delay_minutes >= 15) AS late_inbound,
    count(*) FILTER (a.arrival_delay_minutes >= 15 AND b.departure_delay_minutes >= 15) AS knock_on,
    knock_on / nullif(late_inbound, 0) AS knock_on_rate
FROM {_CONSECUTIVE_LEGS_JOIN}
WHERE a.flight_date = b.flight_date AND b.reporting_airline IS NOT NULL
    AND a.scheduled_elapsed_minutes + a.arrival_delay_minutes + b.departure_delay_minutes IS NOT NULL
GROUP BY 1, 2
"""

DELAY_PROPAGATION_CHAINS_SQL = f"""
WITH RECURSIVE {_LEGS_CTE},
links AS MATERIALIZED (
    SELECT a.flight_key AS earlier, b.flight_key AS later, b.late_aircraft_delay_minutes AS minutes
    FROM {_CONSECUTIVE_LEGS_JOIN}
    WHERE b.late_aircraft_delay_minutes > 0 AND a.arrival_delay_minutes > 0 AND b.departure - a.departure <= 1440
),
chains AS (
    SELECT earlier AS flight_key, earlier AS root_flight_key, 0 AS depth, 0::DOUBLE AS minutes
    FROM links WHERE earlier NOT IN (SELECT later FROM links)
    UNION ALL
    SELECT later, root_flight_key, depth + 1, links.minutes FROM chains JOIN links ON earlier = flight_key
)
SELECT flight_key, root_flight_key, depth, (count(*) OVER whole)::INT AS chain_legs,
    sum(minutes) OVER whole AS chain_minutes
FROM chains WINDOW whole AS (PARTITION BY root_flight_key)
"""

_AIRPORT_CODES_SQL = "(SELECT airport_id, min(airport_code) AS airport_code FROM dim_airport GROUP BY ALL)"

MISSED_CONNECTION_RISK_SQL = f"""
WITH pairs AS (
    SELECT a.dest_id AS airport_id, b.departure - a.departure - a.scheduled_elapsed_minutes AS gap,
        a.cancelled = 1 OR b.cancelled = 1 OR a.diverted = 1
            OR gap + coalesce(b.departure_delay_minutes, 0) - coalesce(a.arrival_delay_minutes, 0) < 25 AS is_missed
    FROM {_TIMED_FLIGHTS_SQL} a JOIN {_TIMED_FLIGHTS_SQL} b ON a.airline_key = b.airline_key AND a.dest_id = b.origin_id
    WHERE a.flight_key != b.flight_key AND gap BETWEEN 30 AND 120
)
SELECT airport_id, if(gap < 50, 'tight', 'normal') AS layover, airport_code, count(*) AS connections,
    count(*) FILTER (is_missed) AS missed, 100 * count(*) FILTER (NOT is_missed) / count(*) AS safety_score
FROM pairs JOIN {_AIRPORT_CODES_SQL} USING (airport_id) GROUP BY ALL
"""

TAXI_QUEUE_CONGESTION_SQL = f"""
WITH taxiing AS MATERIALIZED (
    SELECT flight_key, origin_id AS airport_id, taxi_out_minutes, departure + departure_delay_minutes AS pushback
    FROM {_TIMED_FLIGHTS_SQL} WHERE cancelled = 0 AND taxi_out_minutes > 0 AND departure_delay_minutes IS NOT NULL
),
queues AS (
    SELECT me.flight_key, me.airport_id, me.taxi_out_minutes, count(ahead.flight_key) AS queue_length
    FROM taxiing me LEFT JOIN taxiing ahead ON ahead.airport_id = me.airport_id
        AND ahead.pushback < me.pushback AND ahead.pushback + ahead.taxi_out_minutes > me.pushback
    GROUP BY ALL
)
SELECT airport_id, queue_length, airport_code, count(*) AS departures, avg(taxi_out_minutes) AS avg_taxi_out,
    max(taxi_out_minutes) AS max_taxi_out
FROM queues JOIN {_AIRPORT_CODES_SQL} USING (airport_id) GROUP BY ALL
"""

# The graph on which `airport_delay_influence` ranks airports.
DELAY_MINUTES_BETWEEN_AIRPORTS = f"""
SELECT origin_id, dest_id, sum(arrival_delay_minutes) AS minutes
FROM {FLAT_FLIGHTS} WHERE cancelled = 0 AND arrival_delay_minutes > 0 AND origin_id != dest_id GROUP BY ALL
"""
