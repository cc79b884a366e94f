"""Airline performance: a ranked scorecard, and each airline's punctuality over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.analytics import measures as m
from skyledger.analytics.selection import ALL_FLIGHTS, Slice
from skyledger.functions.periods import DAY_NAMES
from skyledger.operators.frames import aggregate, project

TIME_DIMENSIONS = {
    "month": "month_name",
    "weekday": "day_name",
    "hour": "departure_hour",
}


def scorecard(
    flights: DataFrame,
    rank_by: str = "total_delay_minutes_positive",
    descending: bool = True,
) -> DataFrame:
    """Return one row per airline, ranked by `rank_by` with nulls last. Ties are broken by ascending airline code."""
    airlines = project(
        m.aggregate_by_non_null_keys(flights, "reporting_airline"),
        "reporting_airline",
        total_flights="n_flights",
        eligible_arrivals="n_arrivals",
        delayed_arrivals="n_flown_late",
        delay_rate=m.KPI_DELAY_RATE,
        avg_arr_delay_signed=m.KPI_MEAN_DELAY,
        avg_arr_delay_pos=m.MEAN_POSITIVE_DELAY,
        total_delay_minutes_signed="arrival_minutes",
        total_delay_minutes_positive="burden_minutes",
        cancel_rate=m.CANCEL_RATE,
        divert_rate=m.DIVERT_RATE,
    )
    window = Window.orderBy(
        (F.desc_nulls_last if descending else F.asc_nulls_last)(rank_by),
        "reporting_airline",
    )
    return airlines.select(
        "reporting_airline",
        F.row_number().over(window).alias("rank_no"),
        *airlines.columns[1:],
    )


def get_punctuality_by_period(flights: DataFrame) -> DataFrame:
    """Return each airline's punctuality by month, weekday and hour. Weekdays without flights have null metrics."""
    metrics = {
        "total_flights": "n_flights",
        "eligible_flights": "n_arrivals",
        "delayed_flights": "n_late",
        "delay_rate": m.DELAY_RATE,
        "avg_arrival_delay": m.MEAN_DELAY,
    }
    groupings = {
        name: ("reporting_airline", column) for name, column in TIME_DIMENSIONS.items()
    }
    cells = m.aggregate_grouping_sets(
        flights.filter("reporting_airline IS NOT NULL"), groupings
    )
    cells = project(
        cells,
        "*",
        dimension="grouped_by",
        own="coalesce(month_name, day_name, string(departure_hour))",
    )
    # Explode each weekday row (null dates included) to all seven days to fill gaps. Only the matching day gets metrics.
    exploded = project(
        cells,
        "*",
        member=f"explode(IF(dimension = 'weekday', array{DAY_NAMES}, array(own)))",
    )
    return aggregate(
        exploded.filter("member IS NOT NULL"),
        "reporting_airline",
        "dimension",
        "member",
        **{
            name: f"max(IF(member = own, {expr}, NULL))"
            for name, expr in metrics.items()
        },
    )


def airline_scorecard(
    spark: SparkSession,
    data_dir: str,
    rank_by: str = "total_delay_minutes_positive",
    descending: bool = True,
    selection: Slice = ALL_FLIGHTS,
) -> DataFrame:
    """Return ranked airlines with delay rate, signed and positive delay, delay burden, cancellations and diversions."""
    return scorecard(selection.read(spark, data_dir, "airline"), rank_by, descending)


def airline_time_drilldown(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return each airline's punctuality by calendar month, weekday and scheduled departure hour."""
    return get_punctuality_by_period(selection.read(spark, data_dir, "airline", "date"))
