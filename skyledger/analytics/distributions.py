"""Delay distributions, outliers and percentiles, plus approximate distinct counts per airline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.measures import with_member_label
from skyledger.analytics.selection import ALL_FLIGHTS, Slice
from skyledger.functions.delays import ELIGIBLE_ARRIVAL, delay_group
from skyledger.functions.periods import YEAR_LABEL, YEAR_MONTH
from skyledger.operators.frames import aggregate, aggregate_by_each, known, project
from skyledger.operators.running import interpolated_quantiles, values_at_positions
from skyledger.sources.storage import materialize

# Each theta sketch retains 2^14 hashes: exact up to that many distinct values, with about 0.8% error above it.
_SKETCH_BITS = 14
_DISTINCT_COUNT_COLUMNS = {
    "aircraft": ("tail_number",),
    "routes": ("route_key",),
    "services": ("flight_number", "route_key", "scheduled_departure_time"),
}


def bucket_delays(flights: DataFrame, key: str) -> DataFrame:
    """Count non-cancelled flights per `key` in 15-minute departure and arrival delay buckets."""
    bucketed = project(
        known(flights.filter("cancelled = 0"), key),
        key,
        departure=delay_group("departure_delay_minutes"),
        arrival=delay_group("arrival_delay_minutes"),
    )
    bucket_counts = aggregate(bucketed, key, "departure", "arrival", flights="count(1)")
    unpivoted = known(
        bucket_counts.unpivot([key, "flights"], None, "measure", "delay_group"),
        "delay_group",
    )
    total = f"sum(flight_count) OVER (PARTITION BY {key}, measure)"
    return project(
        aggregate(
            unpivoted, key, "measure", "delay_group", flight_count="sum(flights)"
        ),
        "*",
        share=f"flight_count / {total}",
        cumulative_share=f"sum(flight_count) OVER (PARTITION BY {key}, measure ORDER BY delay_group) / {total}",
    )


def _build_arrival_delay_histogram(
    flights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    arrivals = project(
        flights.filter(ELIGIBLE_ARRIVAL), *keys, value="arrival_delay_minutes"
    )
    return aggregate(arrivals, *keys, "value", frequency="count(1)")


def find_delay_outliers(
    flights: DataFrame, key: str, min_flights: int = 15, iqr_factor: float = 1.5
) -> DataFrame:
    """Return arrivals whose delay is more than `iqr_factor` * IQR outside the exact quartiles for their `key`."""
    flights = known(flights, key)
    quartiles = interpolated_quantiles(
        _build_arrival_delay_histogram(flights, [key]), [key], {"q1": 0.25, "q3": 0.75}
    )
    quartiles = materialize(quartiles.filter(f"n >= {min_flights}"), "quartiles")
    direction = f"""CASE
        WHEN arrival_delay_minutes < q1 - {iqr_factor}D * (q3 - q1) THEN 'early'
        WHEN arrival_delay_minutes > q3 + {iqr_factor}D * (q3 - q1) THEN 'late'
    END"""
    arrivals = flights.filter(ELIGIBLE_ARRIVAL).join(quartiles, key)
    flagged = project(
        arrivals,
        "flight_key",
        key,
        "arrival_delay_minutes",
        "q1",
        "q3",
        direction=direction,
    )
    return known(flagged, "direction")


def compute_delay_percentiles(
    flights: DataFrame,
    dimensions: Mapping[str, str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute nearest-rank arrival delay percentiles overall and for each of `dimensions` (name to column).

    Delays have only a few thousand distinct values, so a histogram is mergeable and no larger than a quantile sketch.
    It needs only a hash aggregate and gives exact results.
    """
    groupings = {"all": ("value",)} | {
        name: (column, "value") for name, column in dimensions.items()
    }
    base_histogram = _build_arrival_delay_histogram(flights, list(dimensions.values()))
    histogram = aggregate_by_each(base_histogram, groupings, frequency="sum(frequency)")
    labelled = with_member_label(histogram, {"all": "'all'", **dimensions}).drop(
        *dimensions.values()
    )
    positions = {
        f"p{percentile}": f"(n * {percentile} + 99) DIV 100"
        for percentile in percentiles
    }
    percentile_values = values_at_positions(
        labelled, ["grouped_by", "member"], positions
    )
    return percentile_values.withColumnsRenamed(
        {"grouped_by": "dimension", "n": "flight_count"}
    )


def estimate_distinct_counts(flights: DataFrame) -> DataFrame:
    """Estimate distinct aircraft, routes and services per airline by month, by year and overall.

    Monthly theta sketches are built once and unioned for the coarser levels. A sketch depends only on the set of
    values, so duplicate flights and row order don't affect the estimates.
    """
    sketches = {}
    for name, columns in _DISTINCT_COUNT_COLUMNS.items():
        not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        sketches[name] = (
            f"theta_sketch_agg(IF({not_null}, xxhash64({', '.join(columns)}), NULL), {_SKETCH_BITS})"
        )
    airline = "reporting_airline"
    periods = aggregate_by_each(
        aggregate(
            known(flights, airline, "year"),
            airline,
            "year",
            "month",
            flight_count="count(1)",
            **sketches,
        ),
        {
            "month": (airline, "year", "month"),
            "year": (airline, "year"),
            "all": (airline,),
        },
        flight_count="sum(flight_count)",
        **{
            name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}))"
            for name in sketches
        },
    )
    labelled = with_member_label(
        periods, {"month": YEAR_MONTH, "year": YEAR_LABEL, "all": "'all'"}
    )
    return labelled.selectExpr(
        airline, "member AS period_label", "flight_count", *sketches
    )


def delay_distribution(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return each airline's departure and arrival delays in 15-minute buckets, with shares and cumulative shares."""
    return bucket_delays(
        selection.read(spark, data_dir, "airline"), "reporting_airline"
    )


def delay_outliers(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return flights whose arrival delay is an outlier for their route."""
    return find_delay_outliers(selection.read(spark, data_dir, "route"), "route_code")


def approx_delay_percentiles(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return the p50, p90 and p99 arrival delay overall and per airline, origin and route."""
    flights = selection.read(spark, data_dir, "airline", "origin", "route")
    dimensions = {
        "airline": "reporting_airline",
        "origin": "origin_airport_code",
        "route": "route_code",
    }
    return compute_delay_percentiles(flights, dimensions)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Estimate distinct aircraft, routes and scheduled services per airline by month, by year and overall."""
    return estimate_distinct_counts(selection.read(spark, data_dir, "airline", "date"))
