-- Each airport's departures beside its arrivals. Airports that share a code share their arrival figures.
-- The fact is scanned once, into sums per pair of airports, and each pair then counts at both of its ends.
WITH pairs AS (
    SELECT
        origin_airport_key,
        destination_airport_key,
        count(*) AS departures,
        count(departure_delay_minutes) AS timed_departures,
        sum(departure_delay_minutes) AS departure_minutes,
        count_if(departure_delay_minutes >= 15) AS late_departures,
        count_if(diverted = 0) AS arrivals,
        count(arrival_delay_minutes) FILTER (WHERE diverted = 0) AS timed_arrivals,
        sum(arrival_delay_minutes) FILTER (WHERE diverted = 0) AS arrival_minutes,
        count(arrival_delay_flag) FILTER (WHERE diverted = 0) AS labelled_arrivals,
        count_if(diverted = 0 AND arrival_delay_flag = 1) AS late_arrivals
    FROM fact_flight
    WHERE cancelled = 0
    GROUP BY ALL
),
ends AS (
    SELECT *, stack(2, true, origin_airport_key, false, destination_airport_key) AS (leaving, airport_key) FROM pairs
),
airports AS (
    SELECT
        airport_code,
        city_name,
        state_code,
        sum(IF(leaving, departures, 0)) AS total_departures,
        sum(IF(leaving, timed_departures, 0)) AS timed_out,
        sum(IF(leaving, departure_minutes, 0)) AS minutes_out,
        sum(IF(leaving, late_departures, 0)) AS late_out,
        sum(sum(IF(leaving, 0, arrivals))) OVER same_code AS all_in,
        sum(sum(IF(leaving, 0, timed_arrivals))) OVER same_code AS timed_in,
        sum(sum(IF(leaving, 0, arrival_minutes))) OVER same_code AS minutes_in,
        sum(sum(IF(leaving, 0, labelled_arrivals))) OVER same_code AS labelled_in,
        sum(sum(IF(leaving, 0, late_arrivals))) OVER same_code AS late_in
    FROM ends JOIN dim_airport USING (airport_key)
    GROUP BY airport_code, city_name, state_code
    WINDOW same_code AS (PARTITION BY airport_code)
)
SELECT
    airport_code,
    city_name,
    state_code,
    total_departures,
    round(try_divide(minutes_out, timed_out), 2) AS avg_departure_delay,
    round(try_divide(100D * late_out, total_departures), 2) AS dep_delay_rate_pct,
    nullif(all_in, 0) AS total_arrivals,
    round(try_divide(minutes_in, timed_in), 2) AS avg_arrival_delay,
    round(try_divide(100D * late_in, labelled_in), 2) AS arr_delay_rate_pct
FROM airports
WHERE total_departures > 0
ORDER BY total_departures DESC, airport_code, city_name, state_code
