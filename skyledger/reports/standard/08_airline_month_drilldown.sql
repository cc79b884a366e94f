-- From year through quarter and month down to airline, without subtotals.
SELECT
    year,
    quarter,
    month,
    reporting_airline,
    count(*) AS total_flights,
    round(avg(arrival_delay_minutes) FILTER (WHERE cancelled = 0 AND diverted = 0), 2) AS avg_arr_delay,
    round(avg(100 * arrival_delay_flag), 2) AS delay_rate_pct
FROM fact_flight JOIN dim_date USING (date_key) JOIN dim_airline USING (airline_key)
GROUP BY ALL
ORDER BY year, month, total_flights DESC, reporting_airline
