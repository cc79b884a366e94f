-- Each airline's cancellation and diversion rates. Reason codes: A carrier, B weather, C airspace, D security.
SELECT
    reporting_airline,
    count(*) AS total_scheduled_flights,
    count_if(cancelled = 1) AS total_cancelled,
    round(avg(IF(cancelled = 1, 100, 0)), 2) AS cancellation_rate_pct,
    count_if(diverted = 1) AS total_diverted,
    round(avg(IF(diverted = 1, 100, 0)), 2) AS diversion_rate_pct,
    count_if(cancellation_code = 'A') AS cancel_carrier,
    count_if(cancellation_code = 'B') AS cancel_weather,
    count_if(cancellation_code = 'C') AS cancel_nas,
    count_if(cancellation_code = 'D') AS cancel_security
FROM fact_flight JOIN dim_airline USING (airline_key)
GROUP BY ALL
ORDER BY cancellation_rate_pct DESC, reporting_airline
