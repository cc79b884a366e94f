-- Flights, completed flights, mean delays and the delay rate for each month.
WITH flights AS (SELECT *, cancelled = 0 AND diverted = 0 AS completed FROM fact_flight)
SELECT
    year,
    month,
    month_name,
    count(*) AS total_flights,
    count_if(completed) AS completed_flights,
    round(avg(arrival_delay_minutes) FILTER (WHERE completed), 2) AS avg_arrival_delay_minutes,
    round(avg(departure_delay_minutes) FILTER (WHERE completed), 2) AS avg_departure_delay_minutes,
    count_if(arrival_delay_flag = 1) AS delayed_flights_count,
    round(avg(100 * arrival_delay_flag), 2) AS delay_rate_pct
FROM flights JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY year, month
