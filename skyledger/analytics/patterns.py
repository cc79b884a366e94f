"""Delay patterns by month, weekday and hour, and the correlation between departure and arrival delay."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import measures as m
from skyledger.analytics.airlines import TIME_DIMENSIONS
from skyledger.analytics.selection import ALL_FLIGHTS, Slice
from skyledger.etl.snapshot_layers import deduplicate_by_content, parse_source_fields
from skyledger.etl.snapshot_star import snapshot_silver_to_flights
from skyledger.functions.ratios import percent
from skyledger.operators.frames import aggregate, project
from skyledger.sources.star import Star
from skyledger.sources.tables import read_table

# Exclude implausibly early flights: they are recording errors and would stretch the scatter plot axes.
PLAUSIBLE_DELAY_FILTER = (
    "cancelled = 0 AND departure_delay_minutes > -30 AND arrival_delay_minutes > -40"
)


def aggregate_by_calendar_month(flights: DataFrame) -> DataFrame:
    """Aggregate metrics across years for each calendar month that has flights."""
    return project(
        m.aggregate_by_non_null_keys(flights, "month", "quarter", "month_name"),
        "month",
        "quarter",
        "month_name",
        total_flights="n_flights",
        eligible_flights="n_arrivals",
        delay_rate=m.DELAY_RATE,
        avg_arrival_delay=m.MEAN_DELAY,
        cancel_rate=m.CANCEL_RATE,
        divert_rate=m.DIVERT_RATE,
    )


def by_weekday(flights: DataFrame) -> DataFrame:
    """Aggregate metrics for each weekday that has flights. Weekday 1 is Monday."""
    return project(
        m.aggregate_by_non_null_keys(flights, "day_of_week", "day_name"),
        "day_of_week",
        "day_name",
        total_flights="n_flights",
        eligible_arrivals="n_arrivals",
        delay_rate=m.KPI_DELAY_RATE,
        avg_arrival_delay=m.KPI_MEAN_DELAY,
        total_delay_minutes="burden_minutes",
    )


def by_hour(flights: DataFrame) -> DataFrame:
    """Aggregate by scheduled departure hour. Rates divide late flags, even with a null delay, by eligible flights."""
    return project(
        m.aggregate_by_non_null_keys(flights, "departure_hour"),
        "departure_hour",
        total_flights="n_flights",
        eligible_departures="n_departures",
        dep_delay_rate=percent("n_marked_late_departures", "n_departures"),
        arr_delay_rate=m.KPI_DELAY_RATE,
        avg_dep_delay=m.MEAN_DEPARTURE_DELAY,
        avg_arrival_delay=m.KPI_MEAN_DELAY,
    )


def aggregate_by_hour_and_block(flights: DataFrame) -> DataFrame:
    """Aggregate by scheduled departure hour and reported `dep_time_block`. Rates use only eligible flights."""
    return project(
        m.aggregate_by_non_null_keys(flights, "departure_hour", "dep_time_block"),
        "departure_hour",
        "dep_time_block",
        eligible_departures="n_departures",
        dep_delay_rate=m.DEPARTURE_DELAY_RATE,
        arr_delay_rate=m.DELAY_RATE,
        avg_dep_delay=m.MEAN_DEPARTURE_DELAY,
        avg_arrival_delay=m.KPI_MEAN_DELAY,
    )


def compute_disruption_rates(
    flights: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    """Compute cancellation and diversion rates for each of `dimensions` (name to column)."""
    return project(
        m.aggregate_by_dimensions(flights, dimensions),
        dimension="grouped_by",
        member="member",
        total_flights="n_flights",
        cancel_rate=m.CANCEL_RATE,
        divert_rate=m.DIVERT_RATE,
    )


def fit_delay_regression(flights: DataFrame) -> DataFrame:
    """Compute Pearson's r and the least-squares fit of arrival delay on departure delay. Zero variance gives nulls."""
    moments = aggregate(
        project(
            flights.filter(PLAUSIBLE_DELAY_FILTER),
            x="departure_delay_minutes",
            y="arrival_delay_minutes",
        ),
        flight_count="count(1)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        covariance="covar_pop(x, y)",
        variance_x="IF(min(x) < max(x), var_pop(x), NULL)",
        variance_y="IF(min(y) < max(y), var_pop(y), NULL)",
    )
    r = "try_divide(covariance, sqrt(variance_x * variance_y))"
    slope = "try_divide(covariance, variance_x)"
    return project(
        moments,
        "flight_count",
        correlation=f"IF(flight_count < 2, 0D, round({r}, 3))",
        slope=slope,
        intercept=f"mean_y - {slope} * mean_x",
        r_squared=f"pow({r}, 2)",
    )


def sample_scatter_points(
    flights: DataFrame, sample_size: int = 1000, seed: int = 42
) -> DataFrame:
    """Sample flights uniformly by lowest key hash. The result is independent of row order and partitioning."""
    key_hash = F.xxhash64(F.lit(seed), "flight_key")
    return (
        flights.filter(PLAUSIBLE_DELAY_FILTER)
        .orderBy(key_hash, "flight_key")
        .limit(sample_size)
    )


def seasonal_pattern(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return delay, cancellation and diversion metrics by calendar month, aggregated across years."""
    return aggregate_by_calendar_month(selection.read(spark, data_dir, "date"))


def weekday_pattern(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return flight volume, delay rate and delay burden by day of the week."""
    return by_weekday(selection.read(spark, data_dir, "date"))


def hourly_pattern(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return departure and arrival delay metrics by scheduled departure hour."""
    return by_hour(selection.read(spark, data_dir))


def departure_block_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay rates by scheduled hour and source departure time block, from deduplicated bronze flights."""
    silver = parse_source_fields(
        deduplicate_by_content(read_table(spark, data_dir, "bronze_flights"))
    )
    return aggregate_by_hour_and_block(snapshot_silver_to_flights(silver))


def disruptions_by_period(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return cancellation and diversion rates by calendar month, weekday and scheduled hour."""
    return compute_disruption_rates(
        selection.read(spark, data_dir, "date"), TIME_DIMENSIONS
    )


def delay_correlation(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return the correlation and linear fit between departure and arrival delay for flights with plausible delays."""
    return fit_delay_regression(selection.read(spark, data_dir))


def delay_scatter_sample(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return a deterministic sample of up to 1000 flights for the departure vs. arrival delay scatter plot."""
    star = Star.at(spark, data_dir)
    return star.describe(
        sample_scatter_points(selection.of(star)), "airline", "route"
    ).select(
        "flight_key",
        "departure_delay_minutes",
        "arrival_delay_minutes",
        "reporting_airline",
        "route_code",
    )
