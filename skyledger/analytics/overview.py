"""Executive overview queries: KPIs, monthly trends, flight outcomes and delay burden rankings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import measures as m
from skyledger.analytics.selection import ALL_FLIGHTS, Slice
from skyledger.functions.periods import MONTH_LABEL
from skyledger.functions.ratios import percent
from skyledger.operators.frames import project

# Maps each dashboard outcome label to its count measure. Outcomes are not mutually exclusive.
OUTCOMES = {
    "On-Time / Early (<15 min delay)": "n_on_time",
    "Delayed (>=15 min delay)": "n_late",
    "Cancelled": "n_cancelled",
    "Diverted": "n_diverted",
}


def headline_figures(flights: DataFrame) -> DataFrame:
    """Compute one row of KPIs. Delay burden sums only positive delays, so early arrivals don't offset late ones."""
    return project(
        m.aggregate_measures(flights),
        total_flights="n_flights",
        eligible_arrivals="n_arrivals",
        delayed_arrivals="n_flown_late",
        ontime_early_arrivals="n_flown_on_time",
        cancelled_flights="n_cancelled",
        diverted_flights="n_diverted",
        arr_delay_rate=m.KPI_DELAY_RATE,
        ontime_rate=f"round(100 - {m.KPI_DELAY_RATE}, 2)",
        cancel_rate=m.CANCEL_RATE,
        divert_rate=m.DIVERT_RATE,
        avg_arrival_delay_signed=m.KPI_MEAN_DELAY,
        avg_arrival_delay_positive=m.MEAN_POSITIVE_DELAY,
        total_delay_burden_minutes="burden_minutes",
    )


def trend_by_month(flights: DataFrame) -> DataFrame:
    """Compute monthly KPIs. `volume_pct` is flight volume as a percentage of the busiest month's, for bar charts."""
    return project(
        m.aggregate_by_non_null_keys(flights, "year", "month", "month_name"),
        "year",
        "month",
        period_label=MONTH_LABEL,
        total_flights="n_flights",
        volume_pct="100D * n_flights / max(n_flights) OVER ()",
        eligible_arrivals="n_arrivals",
        delayed_arrivals="n_flown_late",
        delay_rate=m.KPI_DELAY_RATE,
        avg_arrival_delay=m.KPI_MEAN_DELAY,
        cancel_rate=m.CANCEL_RATE,
        divert_rate=m.DIVERT_RATE,
    )


def compute_outcome_shares(flights: DataFrame) -> DataFrame:
    """Compute the flight count and percentage for each outcome. Empty input yields no rows."""
    totals = project(
        m.aggregate_measures(flights).filter("n_flights > 0"), "n_flights", **OUTCOMES
    )
    counts = totals.unpivot("n_flights", None, "outcome", "flight_count")
    return project(
        counts,
        "outcome",
        "flight_count",
        percentage=percent("flight_count", "n_flights"),
    )


def rank_by_delay_burden(
    flights: DataFrame, dimensions: Mapping[str, str], count: int = 10
) -> DataFrame:
    """Return the top `count` members of each of `dimensions` (name to column) by total positive delay minutes."""
    return project(
        m.aggregate_by_dimensions(flights, dimensions),
        entity="grouped_by",
        rank_no="row_number() OVER (PARTITION BY grouped_by ORDER BY burden_minutes DESC, member)",
        member="member",
        total_flights="n_flights",
        eligible_arrivals="n_arrivals",
        delay_minutes_positive="burden_minutes",
        delay_minutes_signed="arrival_minutes",
        delay_rate=m.DELAY_RATE,
        avg_delay=m.MEAN_DELAY,
    ).filter(f"rank_no <= {count}")


def executive_kpis(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return one row of on-time, cancellation, diversion and delay burden KPIs for the selected flights."""
    return headline_figures(selection.read(spark, data_dir))


def monthly_trend(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return flight volume and delay, cancellation and diversion metrics by month."""
    return trend_by_month(selection.read(spark, data_dir, "date"))


def flight_outcomes(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return counts and percentages of on-time, delayed, cancelled and diverted flights."""
    return compute_outcome_shares(selection.read(spark, data_dir))


def top_delay_burden(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return the top ten airlines and top ten routes by total positive arrival delay minutes."""
    flights = selection.read(spark, data_dir, "airline", "route")
    return rank_by_delay_burden(
        flights, {"airline": "reporting_airline", "route": "route_code"}
    )
