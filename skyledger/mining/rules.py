"""Mine association rules with flight attributes as the antecedent and a delayed arrival as the consequent.

A flight has at most one item of each of six types, so its itemsets are the cells of a data cube. Counting those with
plain aggregations combines identical flights map-side before any shuffle, which FP-growth can't do.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clocks import part_of_day
from skyledger.operators.frames import aggregate, known, project
from skyledger.session import collect_totals
from skyledger.sources.star import read_flights
from skyledger.sources.storage import materialize

_AIRLINE_AIRPORT_ITEMS = {
    "airline": "reporting_airline",
    "origin": "origin_airport_code",
    "dest": "dest_airport_code",
}
_TIME_ITEMS = {
    "month": "month_name",
    "weekday": "day_name",
    "time": part_of_day("departure_hour"),
}
_ITEM_TYPES = (*_AIRLINE_AIRPORT_ITEMS, *_TIME_ITEMS)
_COUNT_AGGREGATES = {
    "flight_count": "sum(flight_count)",
    "delayed_count": "sum(delayed_count)",
}


def _expand_item_subsets(cells: DataFrame, item_columns: Sequence[str]) -> DataFrame:
    """Explode each cell into one row per subset of its non-null items in `item_columns`. Null marks an omitted item."""
    for column in item_columns:
        cells = cells.withColumn(
            column,
            F.expr(
                f"explode(IF({column} IS NULL, array({column}), array({column}, NULL)))"
            ),
        )
    return cells


def mine_delay_rules(
    flights: DataFrame, min_delayed: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the itemsets that meet `min_delayed` and `min_support` and have a lift above 1. All comparisons are exact.

    Uses Apriori pruning: an itemset can only be frequent if its airline and airport subset is. At most 8 / min_support
    such subsets exist, so only those are crossed with the time items, instead of building all 63 subsets per flight.
    """
    transactions = known(flights.filter("cancelled = 0"), "arrival_delay_flag")
    transactions = project(
        transactions, "arrival_delay_flag", **_AIRLINE_AIRPORT_ITEMS, **_TIME_ITEMS
    )
    cells = aggregate(
        transactions,
        *_ITEM_TYPES,
        flight_count="count(1)",
        delayed_count="count_if(arrival_delay_flag = 1)",
    )
    cells = materialize(cells, "transactions")
    n_flights, n_delayed = (
        total or 0
        for total in collect_totals(aggregate(cells, **_COUNT_AGGREGATES)).values()
    )
    is_frequent = f"delayed_count >= {max(min_delayed, ceil(min_support * n_flights))}"

    airline_airport_sets = _expand_item_subsets(
        aggregate(cells, *_AIRLINE_AIRPORT_ITEMS, **_COUNT_AGGREGATES),
        _AIRLINE_AIRPORT_ITEMS,
    )
    airline_airport_sets = aggregate(
        airline_airport_sets, *_AIRLINE_AIRPORT_ITEMS, **_COUNT_AGGREGATES
    ).filter(is_frequent)
    airline_airport_sets = project(
        airline_airport_sets,
        **{f"frequent_{column}": column for column in _AIRLINE_AIRPORT_ITEMS},
    )
    if min_support >= Fraction(1, 100_000):
        airline_airport_sets = F.broadcast(airline_airport_sets)
    join_condition = F.expr(
        " AND ".join(
            f"{column} <=> frequent_{column}" for column in _AIRLINE_AIRPORT_ITEMS
        )
    )
    candidates = _expand_item_subsets(cells, _AIRLINE_AIRPORT_ITEMS).join(
        airline_airport_sets, join_condition, "left_semi"
    )
    candidates = aggregate(candidates, *_ITEM_TYPES, **_COUNT_AGGREGATES)
    frequent_itemsets = aggregate(
        _expand_item_subsets(candidates, _TIME_ITEMS), *_ITEM_TYPES, **_COUNT_AGGREGATES
    ).filter(is_frequent)

    has_lift_above_one = f"CAST(delayed_count AS DECIMAL(19)) * {n_flights} > CAST(flight_count AS DECIMAL(19)) * {n_delayed}"
    item_exprs = ", ".join(
        f"concat('{column}=', {column})" for column in sorted(_ITEM_TYPES)
    )
    return project(
        frequent_itemsets.filter(has_lift_above_one),
        antecedent=f"concat_ws(',', {item_exprs})",
        flight_count="flight_count",
        delayed_count="delayed_count",
        support=f"try_divide(delayed_count, {n_flights})",
        confidence="delayed_count / flight_count",
        lift=f"try_divide(delayed_count / flight_count, try_divide({n_delayed}, {n_flights}))",
    )


def delay_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations of airline, airports and time with an above-average arrival delay rate."""
    return mine_delay_rules(
        read_flights(spark, data_dir, "date", "airline", "origin", "dest")
    )
