-- Airlines by flight outcomes, arrival delay rate and mean arrival delay. An unknown label counts in no rate.
SELECT
    reporting_airline,
    count(*) AS total_flights,
    count_if(cancelled = 1) AS cancelled_flights,
    count_if(diverted = 1) AS diverted_flights,
    count_if(arrival_delay_flag = 1) AS delayed_flights,
    count_if(arrival_delay_flag = 0) AS ontime_flights,
    round(avg(100 * arrival_delay_flag), 2) AS delay_rate_pct,
    round(avg(arrival_delay_minutes) FILTER (WHERE cancelled = 0 AND diverted = 0), 2) AS avg_arrival_delay_minutes
FROM fact_flight JOIN dim_airline USING (airline_key)
GROUP BY ALL
ORDER BY delay_rate_pct DESC, reporting_airline
