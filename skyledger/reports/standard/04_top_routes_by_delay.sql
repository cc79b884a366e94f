-- The 20 routes with the worst mean arrival delay, among those with at least 10 flights.
WITH origins AS (SELECT airport_key AS origin_airport_key, airport_code AS origin_code FROM dim_airport),
destinations AS (SELECT airport_key AS destination_airport_key, airport_code AS dest_code FROM dim_airport),
routes AS (SELECT route_key, route_code FROM dim_route),
worst AS (
    SELECT
        route_code,
        origin_code,
        dest_code,
        count(*) AS total_flights,
        round(avg(arrival_delay_minutes) FILTER (WHERE cancelled = 0 AND diverted = 0), 2) AS avg_arrival_delay_minutes,
        round(avg(100 * arrival_delay_flag), 2) AS delay_rate_pct
    FROM fact_flight
    JOIN routes USING (route_key)
    JOIN origins USING (origin_airport_key)
    JOIN destinations USING (destination_airport_key)
    GROUP BY ALL
    HAVING total_flights >= 10
    ORDER BY avg_arrival_delay_minutes DESC, route_code, origin_code, dest_code
    LIMIT 20
)
SELECT row_number() OVER (ORDER BY avg_arrival_delay_minutes DESC, route_code, origin_code, dest_code) AS rank_no, *
FROM worst
