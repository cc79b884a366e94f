"""Historical delay risk estimates, with confidence labels based on sample size."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import measures as m
from skyledger.analytics.selection import ALL_FLIGHTS, Slice
from skyledger.functions.delays import bucket_label
from skyledger.functions.ratios import percent_or_zero
from skyledger.operators.frames import project
from skyledger.operators.ranking import top
from skyledger.sources.star import read_flights
from skyledger.sources.storage import materialize
from skyledger.sources.tables import read_table

# Confidence labels keyed by minimum sample size.
PAIR_CONFIDENCE = {
    100: "High Confidence (N >= 100)",
    50: "Moderate Confidence (50-99)",
    0: "Low Confidence (<50)",
}
PAIR_RELIABILITY = {100: "High (N≥100)", 0: "Moderate (30-99)"}
ANSWER_CONFIDENCE = {
    50: "High Confidence",
    20: "Moderate Confidence",
    1: "Low Sample (Caution)",
    0: "Insufficient Data",
}
GATED_CONFIDENCE = {
    100: "High Confidence (N ≥ 100)",
    20: "Moderate Confidence (20–99)",
    0: "Insufficient sample size",
}

# Maps each filterable flight attribute to the SQL expression for its request value. Null means no filter.
_QUESTION = {
    "reporting_airline": "nullif(airline, '')",
    "route_code": "nullif(route, '')",
    "day_of_week": "nullif(day_of_week, 0)",
    "departure_hour": "departure_hour",
}
_PAIR = ("reporting_airline", "route_code")


def rank_pairs_by_delay_risk(
    flights: DataFrame, min_flights: int = 25, count: int = 20
) -> DataFrame:
    """Rank airline-route pairs by the percentage of eligible arrivals that were late."""
    pairs = project(
        m.aggregate_by_non_null_keys(flights, *_PAIR).filter(
            f"n_arrivals >= {max(min_flights, 1)}"
        ),
        *_PAIR,
        sample_size="n_arrivals",
        delay_probability=m.DELAY_RATE,
        avg_arrival_delay=m.MEAN_DELAY,
        confidence=bucket_label("n_arrivals", PAIR_CONFIDENCE),
    )
    return top(pairs, count, F.desc("delay_probability"), *_PAIR)


def rank_pairs_by_reported_delay_rate(flights: DataFrame, count: int = 20) -> DataFrame:
    """Rank airline-route pairs with at least 30 scheduled flights by the mean of their reported delay flags."""
    pairs = project(
        m.aggregate_by_non_null_keys(flights, *_PAIR).filter("n_flights >= 30"),
        *_PAIR,
        flights="n_flights",
        delay_rate=m.REPORTED_DELAY_RATE,
        avg_delay=m.REPORTED_MEAN_DELAY,
        reliability=bucket_label("n_flights", PAIR_RELIABILITY),
    )
    return top(pairs, count, F.desc("delay_rate"), *_PAIR)


def compute_request_metrics(
    flights: DataFrame, requests: DataFrame, **figures: str
) -> DataFrame:
    """Evaluate `figures` per request_id over the measures of its matching flights. Measures are 0 if none match.

    Joining requests directly to flights would need a nested loop join. Instead, flights are aggregated for all 16
    combinations of filter columns (bounded by dimension cardinality) and equi-joined to the distinct request keys.
    The results are materialized so that Spark sees their small size and can avoid a shuffle on skewed request keys.
    """
    grouping_sets = [
        keys
        for size in range(len(_QUESTION) + 1)
        for keys in combinations(_QUESTION, size)
    ]
    cube = m.aggregate_grouping_sets(
        flights, {" ".join(keys): keys for keys in grouping_sets}
    )
    # Drop groups where a null is a missing value rather than a wildcard, so they can't match a request.
    non_null_names = ", ".join(
        f"IF({attribute} IS NULL, NULL, '{attribute}')" for attribute in _QUESTION
    )
    cube = cube.filter(f"grouped_by = concat_ws(' ', {non_null_names})")

    # Use a struct as a null-safe join key: null fields in structs compare as equal.
    join_key = f"struct({', '.join(_QUESTION)})"
    keyed_requests = project(
        project(requests, "request_id", **_QUESTION), "request_id", question=join_key
    )
    joined = (
        keyed_requests.select("question")
        .distinct()
        .join(project(cube, *m.BASE_AGGREGATES, question=join_key), "question", "left")
    )
    metrics = materialize(project(joined.fillna(0), "question", **figures), "answers")
    return keyed_requests.join(metrics, "question", "left").drop("question")


def _compute_stored_request_metrics(
    spark: SparkSession, data_dir: str, **figures: str
) -> DataFrame:
    flights = read_flights(spark, data_dir, "date", "airline", "route")
    return compute_request_metrics(
        flights, read_table(spark, data_dir, "risk_requests"), **figures
    )


def airline_route_risk(
    spark: SparkSession,
    data_dir: str,
    min_flights: int = 25,
    count: int = 20,
    selection: Slice = ALL_FLIGHTS,
) -> DataFrame:
    """Return the airline-route pairs with the highest historical delay probability."""
    return rank_pairs_by_delay_risk(
        selection.read(spark, data_dir, "airline", "route"), min_flights, count
    )


def airline_route_reliability(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return the 20 airline-route pairs with the highest reported delay rate."""
    return rank_pairs_by_reported_delay_rate(
        selection.read(spark, data_dir, "airline", "route")
    )


def risk_calculator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical delay risk for each requested combination of airline, route, weekday and hour."""
    return _compute_stored_request_metrics(
        spark,
        data_dir,
        sample_size="n_arrivals",
        delay_probability=m.DELAY_RATE,
        avg_delay=m.MEAN_DELAY,
        confidence=bucket_label("n_arrivals", ANSWER_CONFIDENCE),
    )


def gated_risk_calculator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traveller-facing risk (late flags per flown flight). Estimates are null below 20 scheduled flights."""
    return _compute_stored_request_metrics(
        spark,
        data_dir,
        sample_size="n_flights",
        delay_probability=f"IF(n_flights >= 20, {percent_or_zero('n_marked_late', 'n_flown')}, NULL)",
        avg_delay=f"IF(n_flights >= 20, {m.KPI_MEAN_DELAY}, NULL)",
        confidence=bucket_label("n_flights", GATED_CONFIDENCE),
    )
