-- The minutes of each airline's late flights by recorded cause, and the share that the airline caused itself.
WITH minutes AS (
    SELECT
        reporting_airline,
        count(*) AS late_flights,
        zeroifnull(sum(carrier_delay_minutes)) AS carrier,
        zeroifnull(sum(weather_delay_minutes)) AS weather,
        zeroifnull(sum(nas_delay_minutes)) AS airspace,
        zeroifnull(sum(security_delay_minutes)) AS screening,
        zeroifnull(sum(late_aircraft_delay_minutes)) AS late_aircraft
    FROM fact_flight JOIN dim_airline USING (airline_key)
    WHERE arrival_delay_flag = 1
    GROUP BY ALL
)
SELECT
    reporting_airline,
    late_flights AS total_delayed_flights,
    round(carrier, 1) AS total_carrier_delay_mins,
    round(weather, 1) AS total_weather_delay_mins,
    round(airspace, 1) AS total_nas_delay_mins,
    round(screening, 1) AS total_security_delay_mins,
    round(late_aircraft, 1) AS total_late_aircraft_delay_mins,
    round(try_divide(100 * carrier, carrier + weather + airspace + screening + late_aircraft), 2)
        AS carrier_delay_share_pct
FROM minutes
ORDER BY total_delayed_flights DESC, reporting_airline
