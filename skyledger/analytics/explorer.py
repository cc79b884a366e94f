"""OLAP explorer queries: denormalized flight table, roll-up, pivot, dice, drill-through and slicer values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import measures as m
from skyledger.analytics.network import ARRIVAL_METRICS, DEPARTURE_METRICS
from skyledger.analytics.selection import ALL_FLIGHTS, Slice
from skyledger.functions.periods import (
    DAY_NAMES,
    MONTH_LABEL,
    MONTH_NAMES,
    QUARTER_LABEL,
    YEAR_LABEL,
)
from skyledger.operators.frames import aggregate_by_each, project
from skyledger.operators.ranking import lowest_n_per_key
from skyledger.sources.star import (
    DIMENSION_ROLES,
    Star,
    read_flights,
    get_roles_for_columns,
)

FLAT_COLUMNS = (
    "flight_key",
    "flight_number",
    "tail_number",
    "flight_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "day_of_month",
    "day_of_week",
    "day_name",
    "is_weekend",
    "reporting_airline",
    "origin_airport_code",
    "origin_city_name",
    "dest_airport_code",
    "dest_city_name",
    "route_code",
    "scheduled_departure_time",
    "actual_departure_time",
    "scheduled_arrival_time",
    "actual_arrival_time",
    "departure_hour",
    "departure_delay_minutes",
    "dep_del15",
    "arrival_delay_minutes",
    "arr_del15",
    "cancelled",
    "cancellation_code",
    "diverted",
    "carrier_delay_minutes",
    "weather_delay_minutes",
    "nas_delay_minutes",
    "security_delay_minutes",
    "late_aircraft_delay_minutes",
    "distance_miles",
)
RECORD_COLUMNS = (
    "flight_key",
    "flight_date",
    "reporting_airline",
    "flight_number",
    "tail_number",
    "origin_airport_code",
    "dest_airport_code",
    "scheduled_departure_time",
    "actual_departure_time",
    "departure_delay_minutes",
    "scheduled_arrival_time",
    "actual_arrival_time",
    "arrival_delay_minutes",
    "cancelled",
    "diverted",
    "carrier_delay_minutes",
    "weather_delay_minutes",
    "nas_delay_minutes",
    "late_aircraft_delay_minutes",
)

# Grouping columns and label expression for each level of the time hierarchy.
TIME_LEVELS = {
    "year": (("year",), YEAR_LABEL),
    "quarter": (("year", "quarter"), QUARTER_LABEL),
    "month": (("year", "month_name"), MONTH_LABEL),
    "day": (("flight_date",), "flight_date"),
}
_CALENDAR_ORDER = {"month_name": MONTH_NAMES, "day_name": DAY_NAMES}


def flatten(star: Star) -> DataFrame:
    """Denormalize the star schema to one row per fact. Flights with unmatched keys are kept with null attributes."""
    return star.flights(*DIMENSION_ROLES).select(*FLAT_COLUMNS)


def compute_breakdown(flights: DataFrame, *keys: str) -> DataFrame:
    """Compute all drill-down metrics, grouped and sorted by `keys`. Rows with null keys are excluded.

    Combine with a `Slice` for ad hoc breakdowns that have no dedicated query, such as one airline by hour.
    """
    return project(
        m.aggregate_by_non_null_keys(flights, *keys),
        *keys,
        total_flights="n_flights",
        cancelled_flights="n_cancelled",
        cancel_rate=m.CANCEL_RATE,
        diverted_flights="n_diverted",
        divert_rate=m.DIVERT_RATE,
        **DEPARTURE_METRICS,
        **ARRIVAL_METRICS,
        avg_arr_delay_positive=m.MEAN_POSITIVE_DELAY,
        delay_minutes_signed="arrival_minutes",
        delay_minutes_positive="burden_minutes",
    ).orderBy(*keys)


def _get_time_level_keys(levels: Sequence[str]) -> dict[str, tuple[str, ...]]:
    return {level: TIME_LEVELS[level][0] for level in levels}


def _with_period_label(aggregated: DataFrame, levels: Sequence[str]) -> DataFrame:
    labelled = m.with_member_label(
        aggregated, {level: TIME_LEVELS[level][1] for level in levels}
    )
    return labelled.withColumnsRenamed(
        {"grouped_by": "time_level", "member": "period_label"}
    )


def roll_up(
    flights: DataFrame, levels: Sequence[str] = tuple(TIME_LEVELS)
) -> DataFrame:
    """Aggregate by period at each time level. Flights are weighted equally, so child totals sum to their parent."""
    return project(
        _with_period_label(
            m.aggregate_grouping_sets(flights, _get_time_level_keys(levels)), levels
        ),
        "time_level",
        "period_label",
        total_flights="n_flights",
        eligible_arrivals="n_arrivals",
        delay_rate=m.DELAY_RATE,
        avg_arrival_delay=m.MEAN_DELAY,
        total_delay_minutes="burden_minutes",
    )


def month_hierarchy(flights: DataFrame) -> DataFrame:
    """Compute KPIs grouped by year, quarter and month."""
    period_keys = ("year", "quarter", "month", "month_name")
    return project(
        m.aggregate_by_non_null_keys(flights, *period_keys),
        *period_keys,
        total_flights="n_flights",
        eligible_arrivals="n_arrivals",
        delay_rate=m.KPI_DELAY_RATE,
        avg_arrival_delay=m.KPI_MEAN_DELAY,
        total_delay_minutes="burden_minutes",
    )


def roll_up_unweighted(monthly_metrics: DataFrame) -> DataFrame:
    """Roll up `month_hierarchy` rows to quarters and years, weighting months equally regardless of flight volume."""
    levels = ("year", "quarter")
    agg_exprs = {
        "total_flights": "sum(total_flights)",
        "eligible_arrivals": "sum(eligible_arrivals)",
        "delay_rate": "avg(delay_rate)",
        "avg_arrival_delay": "avg(avg_arrival_delay)",
    }
    periods = aggregate_by_each(
        monthly_metrics, _get_time_level_keys(levels), **agg_exprs
    )
    return _with_period_label(periods, levels).select(
        "time_level", "period_label", *agg_exprs
    )


def pivot_delay_rate(
    flights: DataFrame, rows: str, columns: str, values: Sequence | None = None
) -> DataFrame:
    """Pivot the reported delay rate by `rows` and `columns`, filling empty cells with 0.

    Months and weekdays become lower-case columns in calendar order. For other dimensions, pass `values`;
    otherwise Spark collects the distinct values first and fails if there are more than `spark.sql.pivotMaxValues`.
    """
    aggregated = m.aggregate_by_non_null_keys(flights, rows, columns).filter(
        "n_marks > 0"
    )
    calendar_values = _CALENDAR_ORDER.get(columns, ())
    pivoted = aggregated.groupBy(rows).pivot(
        columns, list(values or calendar_values) or None
    )
    matrix = pivoted.agg(F.expr(f"max({m.REPORTED_DELAY_RATE})"))
    return matrix.fillna(0.0).withColumnsRenamed(
        {name: name.lower() for name in calendar_values}
    )


def dice(flights: DataFrame, selection: Slice, *keys: str) -> DataFrame:
    """Filter by `selection`, then compute flight count, reported delay rate and mean reported delay by `keys`."""
    return project(
        m.aggregate_by_non_null_keys(selection.apply(flights), *keys),
        *keys,
        total_flights="n_flights",
        delay_rate=m.REPORTED_DELAY_RATE,
        avg_delay=m.REPORTED_MEAN_DELAY,
    )


def get_flight_records(flights: DataFrame, only_delayed: bool, limit: int) -> DataFrame:
    """Return each airline's first `limit` flights in load order, optionally considering only delayed flights."""
    filtered = flights.filter("arr_del15 = 1") if only_delayed else flights
    return lowest_n_per_key(filtered, ["reporting_airline"], "flight_key", limit)


def select_record_columns(flights: DataFrame) -> DataFrame:
    """Select the `RECORD_COLUMNS` that are present in `flights`."""
    return flights.select(
        *(column for column in RECORD_COLUMNS if column in flights.columns)
    )


def get_distinct_slicer_values(
    flights: DataFrame, slicers: Mapping[str, str]
) -> DataFrame:
    """Return the distinct non-null values for each of `slicers` (name to column), numbered in lexicographic order."""
    return project(
        m.aggregate_by_dimensions(flights, slicers),
        slicer="grouped_by",
        slicer_value="member",
        sort_position="row_number() OVER (PARTITION BY grouped_by ORDER BY member)",
    )


def flights_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights joined to all dimensions and register the result as the temp view `flights_flat`."""
    denormalized = flatten(Star.at(spark, data_dir))
    denormalized.createOrReplaceTempView("flights_flat")
    return denormalized


def time_rollup(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return flight counts and delay metrics by year, quarter, month and day."""
    return roll_up(selection.read(spark, data_dir, "date"))


def unweighted_rollup(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Average monthly delay metrics by quarter and year. See `time_rollup` for flight-weighted metrics."""
    return roll_up_unweighted(month_hierarchy(selection.read(spark, data_dir, "date")))


def airline_month_pivot(
    spark: SparkSession,
    data_dir: str,
    rows: str = "reporting_airline",
    columns: str = "month_name",
    selection: Slice = ALL_FLIGHTS,
) -> DataFrame:
    """Pivot the arrival delay rate by any two flight attributes, by default airline and calendar month."""
    return pivot_delay_rate(
        selection.read(spark, data_dir, *get_roles_for_columns(rows, columns)),
        rows,
        columns,
    )


def airline_weekday_slice(
    spark: SparkSession,
    data_dir: str,
    airlines: Sequence[str] = (),
    weekdays: Sequence[str] = ("Friday", "Sunday", "Monday"),
) -> DataFrame:
    """Return delay metrics for `airlines` on `weekdays` (peak travel days by default). An empty list matches all."""
    flights = read_flights(spark, data_dir, "airline", "date")
    return dice(
        flights,
        Slice(airlines=airlines, day_names=weekdays),
        "reporting_airline",
        "day_name",
    )


def drill_through(
    spark: SparkSession,
    data_dir: str,
    airline: str | None = None,
    route: str | None = None,
    only_delayed: bool = True,
    limit: int = 50,
    selection: Slice = ALL_FLIGHTS,
) -> DataFrame:
    """Return the flight records for an airline summary. Date and airport dimensions are joined after the limit."""
    star = Star.at(spark, data_dir)
    flights = (
        selection.of(star, "airline", "route")
        if route
        else selection.of(star, "airline")
    )
    drill_filter = Slice(
        airlines=[airline] if airline else (), routes=[route] if route else ()
    )
    records = get_flight_records(drill_filter.apply(flights), only_delayed, limit)
    return select_record_columns(star.describe(records, "date", "origin", "dest"))


def slicer_values(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return the airlines, years and routes that have flights, with sort positions, to populate dashboard filters."""
    flights = selection.read(spark, data_dir, "airline", "date", "route")
    return get_distinct_slicer_values(
        flights, {"airline": "reporting_airline", "year": "year", "route": "route_code"}
    )
