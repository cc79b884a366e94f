-- Flights that never arrived should carry an unknown label, and must not be counted as on time.
-- The categories overlap, so all three are counted in one scan and then turned into rows.
WITH flights AS (
    SELECT
        cancelled = 1 AS called_off,
        diverted = 1 AND arrival_delay_minutes IS NULL AS unresolved,
        cancelled = 0 AND diverted = 0 AND arrival_delay_minutes < 15 AS punctual,
        arrival_delay_flag = 0 AS on_time,
        arrival_delay_flag IS NULL AS unlabelled
    FROM fact_flight
)
SELECT stack(
    3,
    'Cancelled Flights',
    count_if(called_off), count_if(called_off AND on_time), count_if(called_off AND unlabelled),
    'Diverted Flights (No Arrival Delay Recorded)',
    count_if(unresolved), count_if(unresolved AND on_time), count_if(unresolved AND unlabelled),
    'Completed On-Time Flights (< 15 mins)',
    count_if(punctual), count_if(punctual AND on_time), count_if(punctual AND unlabelled)
) AS (flight_category, total_records, marked_ontime, marked_null)
FROM flights
