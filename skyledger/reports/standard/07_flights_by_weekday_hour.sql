-- Traffic and delays for each weekday and scheduled departure hour.
SELECT
    day_of_week,
    day_name,
    left(scheduled_departure_time, 2) AS dep_hour,
    count(*) AS flight_count,
    round(avg(departure_delay_minutes) FILTER (WHERE cancelled = 0 AND diverted = 0), 2) AS avg_dep_delay,
    round(avg(100 * arrival_delay_flag), 2) AS delay_rate_pct
FROM fact_flight JOIN dim_date USING (date_key)
WHERE scheduled_departure_time IS NOT NULL
GROUP BY ALL
ORDER BY day_of_week, dep_hour
