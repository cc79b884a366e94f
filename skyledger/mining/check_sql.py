"""What the mining queries without a learned model return, stated again in DuckDB's SQL. The tests compare the two."""

from skyledger.reports.check_sql import FLAT_FLIGHTS

FLIGHT_FEATURES_SQL = f"""
SELECT flight_key, month, day_of_week, is_weekend, departure_hour,
    if(distance_miles IS NULL, NULL, least(floor(distance_miles / 250) + 1, 11))::INT AS distance_category,
    floor(scheduled_elapsed_minutes / 60)::INT AS duration_category,
    if(route_key IS NULL, 0, count(arrival_delay_flag) OVER recent) AS route_prior_flights,
    if(route_key IS NULL, NULL, avg(arrival_delay_flag) OVER recent) AS route_prior_delay_rate,
    arrival_delay_flag AS label,
    if(eligible, greatest(-2, least(12, floor(arrival_delay_minutes / 15))), NULL)::INT AS delay_category
FROM {FLAT_FLIGHTS} WHERE cancelled = 0 AND flight_date IS NOT NULL
WINDOW recent AS (
    PARTITION BY route_key ORDER BY flight_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""

_BEHAVIOUR_FEATURES_SQL = """count(*) AS total_flights, count(*) FILTER (cancelled = 1) / count(*) AS cancel_rate,
    coalesce(avg(arrival_delay_flag), 0) AS delay_rate,
    coalesce(avg(arrival_delay_minutes) FILTER (cancelled = 0), 0) AS avg_arrival_delay,
    coalesce(avg(departure_delay_minutes) FILTER (cancelled = 0), 0) AS avg_departure_delay"""

# The members that `airport_clusters` and `route_clusters` group.
AIRPORT_BEHAVIOUR_QUERY = f"""
SELECT origin_id AS airport_id, min(origin_airport_code) AS airport_code, {_BEHAVIOUR_FEATURES_SQL}
FROM {FLAT_FLIGHTS} WHERE origin_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
"""
ROUTE_BEHAVIOUR_QUERY = f"""
SELECT route_code, {_BEHAVIOUR_FEATURES_SQL} FROM {FLAT_FLIGHTS} WHERE route_code IS NOT NULL GROUP BY ALL HAVING count(*) >= 15
"""

DELAY_ASSOCIATION_RULES_SQL = f"""
WITH baskets AS MATERIALIZED (
    SELECT arrival_delay_flag AS late, list_sort(list_distinct([
        'airline=' || reporting_airline, 'origin=' || origin_airport_code, 'dest=' || dest_airport_code,
        'month=' || month_name, 'weekday=' || day_name,
        'time=' || ['night', 'morning', 'afternoon', 'evening'][departure_hour // 6 + 1]
    ])) AS items
    FROM {FLAT_FLIGHTS} WHERE cancelled = 0 AND arrival_delay_flag IS NOT NULL
),
subsets AS (
    SELECT late,
        array_to_string(list_filter(items, lambda item, place: (picks >> (place - 1)) & 1 = 1), ',') AS antecedent
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS picks FROM baskets)
)
SELECT antecedent, count(*) AS flight_count, sum(late)::BIGINT AS delayed_count,
    delayed_count / (SELECT count(*) FROM baskets) AS support, delayed_count / flight_count AS confidence,
    confidence / (SELECT sum(late) / count(*) FROM baskets) AS lift
FROM subsets GROUP BY antecedent
HAVING delayed_count >= 5 AND delayed_count * 1000 >= (SELECT count(*) FROM baskets)
    AND delayed_count * (SELECT count(*) FROM baskets) > flight_count * (SELECT sum(late) FROM baskets)
"""
