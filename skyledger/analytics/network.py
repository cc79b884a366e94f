"""Airport and route delay rankings, and airline performance comparisons by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import measures as m
from skyledger.analytics.selection import ALL_FLIGHTS, Slice
from skyledger.operators.frames import known, project
from skyledger.operators.ranking import top

DEPARTURE_METRICS = {
    "eligible_departures": "n_departures",
    "delayed_departures": "n_late_departures",
    "dep_delay_rate": m.DEPARTURE_DELAY_RATE,
    "avg_dep_delay": m.MEAN_DEPARTURE_DELAY,
}
ARRIVAL_METRICS = {
    "eligible_arrivals": "n_arrivals",
    "delayed_arrivals": "n_late",
    "arr_delay_rate": m.DELAY_RATE,
    "avg_arr_delay": m.MEAN_DELAY,
}


def rank_origins_by_delay_rate(
    flights: DataFrame, min_flights: int = 20, count: int = 15
) -> DataFrame:
    """Rank origin airports by departure delay rate. `min_flights` excludes airports with small samples."""
    airports = m.aggregate_by_non_null_keys(flights, "origin_airport_code").filter(
        f"n_departures >= {max(min_flights, 1)}"
    )
    metrics = project(airports, airport_code="origin_airport_code", **DEPARTURE_METRICS)
    return top(metrics, count, F.desc("dep_delay_rate"), "airport_code")


def rank_destinations_by_delay_rate(
    flights: DataFrame, min_flights: int = 20, count: int = 15
) -> DataFrame:
    """Rank destination airports with at least `min_flights` eligible arrivals by arrival delay rate."""
    airports = m.aggregate_by_non_null_keys(flights, "dest_airport_code").filter(
        f"n_arrivals >= {max(min_flights, 1)}"
    )
    metrics = project(airports, airport_code="dest_airport_code", **ARRIVAL_METRICS)
    return top(metrics, count, F.desc("arr_delay_rate"), "airport_code")


def route_burden(
    flights: DataFrame, min_flights: int = 15, top_n: int = 30
) -> DataFrame:
    """Rank routes by delay burden (total positive delay minutes), then rank the `top_n` by delay rate.

    The unpartitioned windows process one row per route, so their input is bounded by the route dimension's size.
    """
    routes = project(
        m.aggregate_by_non_null_keys(flights, "route_code").filter(
            f"n_flights >= {min_flights}"
        ),
        "route_code",
        flight_volume="n_flights",
        eligible_arrivals="n_arrivals",
        arr_delay_rate=m.DELAY_RATE,
        avg_delay=m.MEAN_DELAY,
        delay_burden_minutes="burden_minutes",
        burden_rank="row_number() OVER (ORDER BY burden_minutes DESC, route_code)",
    )
    rate_rank_expr = f"row_number() OVER (ORDER BY burden_rank > {top_n}, arr_delay_rate DESC, route_code)"
    return project(
        routes, "*", rate_rank=f"IF(burden_rank <= {top_n}, {rate_rank_expr}, NULL)"
    )


def aggregate_airlines_on_busiest_routes(
    flights: DataFrame, top_n: int = 20
) -> DataFrame:
    """Aggregate measures per airline on the `top_n` busiest routes and add `route_rank`. Flights with a null airline
    still count toward a route's rank."""
    pairs = m.aggregate_measures(
        known(flights, "route_code"), "route_code", "reporting_airline"
    )
    pairs = project(pairs, "*", volume="sum(n_flights) OVER (PARTITION BY route_code)")
    ranked = project(
        pairs, "*", route_rank="dense_rank() OVER (ORDER BY volume DESC, route_code)"
    )
    return known(ranked.filter(f"route_rank <= {top_n}"), "reporting_airline")


def worst_origin_airports(
    spark: SparkSession,
    data_dir: str,
    min_flights: int = 20,
    count: int = 15,
    selection: Slice = ALL_FLIGHTS,
) -> DataFrame:
    """Return the origin airports with the highest departure delay rates."""
    return rank_origins_by_delay_rate(
        selection.read(spark, data_dir, "origin"), min_flights, count
    )


def worst_destination_airports(
    spark: SparkSession,
    data_dir: str,
    min_flights: int = 20,
    count: int = 15,
    selection: Slice = ALL_FLIGHTS,
) -> DataFrame:
    """Return the destination airports with the highest arrival delay rates."""
    return rank_destinations_by_delay_rate(
        selection.read(spark, data_dir, "dest"), min_flights, count
    )


def route_performance(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return the delay rate and delay burden of each route that meets the minimum flight count."""
    return route_burden(selection.read(spark, data_dir, "route"))


def route_airline_comparison(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Compare airlines on the selection's 20 busiest routes, using eligible arrivals for delay metrics."""
    return project(
        aggregate_airlines_on_busiest_routes(
            selection.read(spark, data_dir, "route", "airline")
        ),
        "route_code",
        "reporting_airline",
        "route_rank",
        total_flights="n_flights",
        eligible_arrivals="n_arrivals",
        delay_rate=m.DELAY_RATE,
        avg_arrival_delay=m.MEAN_DELAY,
        cancel_rate=m.CANCEL_RATE,
    )


def route_airline_reported(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Compare airlines on the 20 busiest routes, using simple averages of reported delay flags and minutes."""
    return project(
        aggregate_airlines_on_busiest_routes(
            selection.read(spark, data_dir, "route", "airline")
        ),
        "route_code",
        "reporting_airline",
        "route_rank",
        total_flights="n_flights",
        delay_rate=m.REPORTED_DELAY_RATE,
        avg_delay=m.REPORTED_MEAN_DELAY,
        cancel_rate=m.CANCEL_RATE,
    )
