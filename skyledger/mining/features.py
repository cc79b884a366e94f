"""The feature table for delay mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.delays import delay_group
from skyledger.operators.frames import aggregate, known, project
from skyledger.sources.star import read_flights
from skyledger.sources.storage import materialize
from skyledger.sources.tables import Warehouse

# A history of this size takes about 200 MB as a broadcast hash table, which is worth it to avoid shuffling the flights.
MAX_BROADCAST_ROUTE_DAYS = 2_000_000


def route_history(flights: DataFrame, days: int) -> DataFrame:
    """Return the labelled flight count and delay rate over the preceding `days` days, per route_key and flight_date.

    Flights are pre-aggregated to one row per route and day, so busy routes don't skew the window.
    """
    daily_counts = aggregate(
        known(flights, "route_key"),
        "route_key",
        "flight_date",
        labelled="count(arrival_delay_flag)",
        late="sum(arrival_delay_flag)",
    )
    window = f"(PARTITION BY route_key ORDER BY unix_date(flight_date) RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"
    return project(
        daily_counts,
        "route_key",
        "flight_date",
        route_prior_flights=f"sum(labelled) OVER {window}",
        route_prior_delay_rate=f"try_divide(sum(late) OVER {window}, sum(labelled) OVER {window})",
    )


def build_feature_table(flights: DataFrame, history_days: int = 28) -> DataFrame:
    """Build one feature row per non-cancelled flight with a non-null date.

    To avoid target leakage, no feature uses outcomes from the day of the flight or later.
    """
    operated_flights = known(flights.filter("cancelled = 0"), "flight_date")
    history = materialize(
        route_history(operated_flights, history_days), "route-history"
    )
    if history.count() <= MAX_BROADCAST_ROUTE_DAYS:
        history = F.broadcast(history)
    return project(
        operated_flights.join(history, ["route_key", "flight_date"], "left"),
        "flight_key",
        "month",
        "day_of_week",
        "is_weekend",
        "departure_hour",
        distance_category="IF(distance_miles >= 2500, 11, try_cast(floor(distance_miles / 250) + 1 AS INT))",
        duration_category="try_cast(floor(scheduled_elapsed_minutes / 60) AS INT)",
        route_prior_flights="coalesce(route_prior_flights, 0)",
        route_prior_delay_rate="route_prior_delay_rate",
        label="arrival_delay_flag",
        delay_category=delay_group("arrival_delay_minutes"),
    )


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: time, distance, duration, recent route history, and labels."""
    features = build_feature_table(read_flights(spark, data_dir, "date"))
    return Warehouse.scratch(spark).table("flight_features").overwrite(features)
