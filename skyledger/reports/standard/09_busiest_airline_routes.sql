-- The 25 busiest combinations of year, airline, origin and destination in the chosen years.
WITH origins AS (SELECT airport_key AS origin_airport_key, airport_code AS origin_airport FROM dim_airport),
destinations AS (SELECT airport_key AS destination_airport_key, airport_code AS destination_airport FROM dim_airport),
chosen_days AS (SELECT date_key, year FROM dim_date WHERE array_contains(:years, year)),
busiest AS (
    SELECT
        year,
        reporting_airline,
        origin_airport,
        destination_airport,
        count(*) AS flight_count,
        round(avg(departure_delay_minutes), 2) AS avg_dep_delay,
        round(avg(arrival_delay_minutes), 2) AS avg_arr_delay,
        count_if(cancelled = 1) AS cancellations
    FROM fact_flight
    JOIN chosen_days USING (date_key)
    JOIN dim_airline USING (airline_key)
    JOIN origins USING (origin_airport_key)
    JOIN destinations USING (destination_airport_key)
    GROUP BY ALL
    ORDER BY flight_count DESC, year, reporting_airline, origin_airport, destination_airport
    LIMIT 25
)
SELECT
    row_number() OVER (
        ORDER BY flight_count DESC, year, reporting_airline, origin_airport, destination_airport
    ) AS rank_no,
    *
FROM busiest
