"""Additive measures (counts and sums) from which the dashboard's rates and averages are derived.

Additive measures support partial aggregation before a shuffle and can be rolled up to a coarser grain.
Spark prunes the measures that a query doesn't use and omits their source columns from the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.delays import (
    DELAY_CAUSES,
    ELIGIBLE_ARRIVAL,
    ELIGIBLE_DEPARTURE,
)
from skyledger.functions.ratios import mean, mean_or_zero, percent, percent_or_zero
from skyledger.operators.frames import aggregate, aggregate_by_each, known, project


def _minutes(column: str, condition: str = "true") -> str:
    return f"coalesce(sum(IF({condition}, {column}, NULL)), 0D)"


BASE_AGGREGATES = {
    "n_flights": "count(1)",
    "n_cancelled": "count_if(cancelled = 1)",
    "n_diverted": "count_if(diverted = 1)",
    # Eligible arrivals: not cancelled, with a non-null arrival delay.
    "n_arrivals": f"count_if({ELIGIBLE_ARRIVAL})",
    "n_late": f"count_if({ELIGIBLE_ARRIVAL} AND arr_del15 = 1)",
    "n_on_time": f"count_if({ELIGIBLE_ARRIVAL} AND arr_del15 = 0)",
    "n_behind_schedule": "count_if(cancelled = 0 AND arrival_delay_minutes > 0)",
    "arrival_minutes": _minutes("arrival_delay_minutes", "cancelled = 0"),
    "burden_minutes": _minutes(
        "arrival_delay_minutes", "cancelled = 0 AND arrival_delay_minutes > 0"
    ),
    # Flown flights: not cancelled, including those with a null delay.
    "n_flown": "count_if(cancelled = 0)",
    "n_flown_late": "count_if(cancelled = 0 AND arr_del15 = 1)",
    "n_flown_on_time": "count_if(cancelled = 0 AND arr_del15 = 0)",
    # Eligible departures: non-null departure delay, including cancelled flights.
    "n_departures": f"count_if({ELIGIBLE_DEPARTURE})",
    "n_late_departures": f"count_if({ELIGIBLE_DEPARTURE} AND dep_del15 = 1)",
    "departure_minutes": _minutes("departure_delay_minutes"),
    # Carrier-reported delay flags and minutes, regardless of flight outcome.
    "n_marked_late_departures": "count_if(dep_del15 = 1)",
    "n_marked_late": "count_if(arr_del15 = 1)",
    "n_marks": "count(arr_del15)",
    "mark_sum": _minutes("arr_del15"),
    "n_reported_delays": "count(arrival_delay_minutes)",
    "reported_minutes": _minutes("arrival_delay_minutes"),
    **{cause: _minutes(f"{cause}_minutes", "arr_del15 = 1") for cause in DELAY_CAUSES},
}
_ROLLUP_AGGREGATES = {name: f"coalesce(sum({name}), 0)" for name in BASE_AGGREGATES}

CANCEL_RATE = percent("n_cancelled", "n_flights")
DIVERT_RATE = percent("n_diverted", "n_flights")
MEAN_POSITIVE_DELAY = mean("burden_minutes", "n_behind_schedule")
DEPARTURE_DELAY_RATE = percent_or_zero("n_late_departures", "n_departures")
MEAN_DEPARTURE_DELAY = mean("departure_minutes", "n_departures")

# KPIs count every non-cancelled flight flagged as late, and are null when there are no eligible arrivals.
KPI_DELAY_RATE = percent("n_flown_late", "n_arrivals")
KPI_MEAN_DELAY = mean("arrival_minutes", "n_arrivals")
# Drill-down metrics use only eligible arrivals, and default to 0 when a group has none.
DELAY_RATE = percent_or_zero("n_late", "n_arrivals")
MEAN_DELAY = mean_or_zero("arrival_minutes", "n_arrivals")
# Simple averages of the reported delay flags and minutes, including cancelled flights.
REPORTED_DELAY_RATE = percent("mark_sum", "n_marks")
REPORTED_MEAN_DELAY = mean("reported_minutes", "n_reported_delays")


def _get_aggregate_exprs(df: DataFrame) -> Mapping[str, str]:
    return _ROLLUP_AGGREGATES if "n_flights" in df.columns else BASE_AGGREGATES


def aggregate_measures(flights: DataFrame, *keys: str) -> DataFrame:
    """Aggregate all measures by `keys`, keeping null keys. Accepts flight-level or pre-aggregated rows."""
    return aggregate(flights, *keys, **_get_aggregate_exprs(flights))


def aggregate_by_non_null_keys(flights: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of `keys`, then apply `aggregate_measures`."""
    return aggregate_measures(known(flights, *keys), *keys)


def aggregate_grouping_sets(
    flights: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate all measures for several grouping sets in one scan, identifying each set in `grouped_by`.

    Flights are pre-aggregated by all keys, so only the aggregated rows are replicated for each grouping set.
    """
    pre_aggregated = aggregate_measures(
        flights, *dict.fromkeys(key for keys in groupings.values() for key in keys)
    )
    return aggregate_by_each(pre_aggregated, groupings, **_ROLLUP_AGGREGATES)


def with_member_label(aggregated: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Add a `member` column from each grouping set's SQL label expression, and drop rows where it is null."""
    cases = " ".join(
        f"WHEN '{name}' THEN CAST({label} AS STRING)" for name, label in labels.items()
    )
    return known(
        project(aggregated, "*", member=f"CASE grouped_by {cases} END"), "member"
    )


def aggregate_by_dimensions(
    flights: DataFrame, dimensions: Mapping[str, str], common_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate measures by `common_keys` plus each single-column dimension, labelled by `grouped_by` and `member`."""
    groupings = {name: (*common_keys, column) for name, column in dimensions.items()}
    return with_member_label(
        aggregate_grouping_sets(known(flights, *common_keys), groupings), dimensions
    )
