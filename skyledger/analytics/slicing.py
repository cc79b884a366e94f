"""Evaluate a table of saved filters in a single scan of the flights."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import measures as m
from skyledger.analytics.airlines import TIME_DIMENSIONS
from skyledger.analytics.explorer import RECORD_COLUMNS
from skyledger.analytics.selection import SLICERS, Slice
from skyledger.functions.periods import YEAR_MONTH
from skyledger.operators.frames import aggregate, known, project
from skyledger.operators.ranking import lowest_n_per_key, add_group_row_number
from skyledger.sources.star import DIMENSION_ROLES, read_flights
from skyledger.sources.tables import read_table

# Dimensions used to compare airlines within a selection.
COMPARISON_DIMENSIONS = {"route": "route_code", **TIME_DIMENSIONS}
# The request_id assigned to an ad hoc selection, as opposed to a saved filter.
DIRECT_REQUEST_ID = 0

_MASK_BITS = 64
_EXPLODE_MASK_SLOTS = f"""explode(transform(
    filter(sequence(0, {_MASK_BITS - 1}), place -> getbit(mask, place) = 1), place -> word * {_MASK_BITS} + place
))"""


def aggregate_by_request(
    flights: DataFrame, requests: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate measures by request_id and grouping over the flights matching each saved request.

    Each request is one bit in a 64-bit word. A small lookup table maps the hash of each slicer and filter value
    to a bitmask of matching requests. The masks for a flight's nine values are ANDed, flights are pre-aggregated
    by the resulting mask, and only those aggregates are exploded per request. The cost is one pass over the
    flights per 64 requests, regardless of how much the requests overlap.
    """
    slots = _assign_request_slots(requests)
    masked_flights = _with_request_masks(
        flights, slots, words=math.ceil(requests.count() / _MASK_BITS)
    )
    mask_totals = m.aggregate_grouping_sets(
        masked_flights,
        {name: ("word", "mask", *keys) for name, keys in groupings.items()},
    )
    exploded = project(mask_totals, "*", slot=_EXPLODE_MASK_SLOTS)
    keys = dict.fromkeys(key for keys in groupings.values() for key in keys)
    return m.aggregate_measures(
        exploded.join(slots.select("slot", "request_id"), "slot"),
        "request_id",
        "grouped_by",
        *keys,
    )


def join_flights_to_requests(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per flight and matching saved request, with its request_id."""
    slots = _assign_request_slots(requests)
    masked_flights = _with_request_masks(
        flights, slots, words=math.ceil(requests.count() / _MASK_BITS)
    )
    exploded = project(
        masked_flights.filter("mask != 0"), *flights.columns, slot=_EXPLODE_MASK_SLOTS
    )
    return exploded.join(slots.select("slot", "request_id"), "slot").drop("slot")


def _assign_request_slots(requests: DataFrame) -> DataFrame:
    """Assign each request a zero-based `slot`, a `word` and a `bit`, and resolve each slicer's values, if any."""
    filter_exprs = {}
    for name, (_, scalar_column) in SLICERS.items():
        fallback_expr = (
            f"IF({scalar_column} IS NULL, NULL, array({scalar_column}))"
            if scalar_column
            else "NULL"
        )
        filter_exprs[name] = f"IF(size({name}) > 0, {name}, {fallback_expr})"
    # There are few saved filters. Coalescing to one partition avoids shuffles when building lookups from them.
    slots = project(
        requests.coalesce(1),
        "request_id",
        **filter_exprs,
        slot="row_number() OVER (ORDER BY request_id) - 1",
    )
    return project(
        slots,
        "*",
        word=f"int(slot DIV {_MASK_BITS})",
        bit=f"shiftleft(1L, slot % {_MASK_BITS})",
    )


def _with_request_masks(flights: DataFrame, slots: DataFrame, words: int) -> DataFrame:
    """Return one row per flight and `word`, with the bitmask of matching requests in `mask`."""
    wildcard_masks = {
        f"any_{name}": f"bit_or(IF({name} IS NULL, bit, 0))" for name in SLICERS
    }
    masked_flights = project(
        flights, "*", word=f"explode(sequence(0, {max(words - 1, 0)}))"
    )
    masked_flights = masked_flights.join(
        aggregate(slots, "word", **wildcard_masks), "word"
    )
    key_exprs, dtypes = [], dict(flights.dtypes)
    for name, (attribute, _) in SLICERS.items():
        values = f"array_compact(CAST({name} AS ARRAY<{dtypes[attribute]}>))"
        key_exprs.append(
            f"transform({values}, value -> xxhash64(word, '{name}', value))"
        )
    filter_keys = project(
        slots,
        "bit",
        key=f"explode(flatten(array_compact(array({', '.join(key_exprs)}))))",
    )
    mask_lookup = aggregate(filter_keys, "key", bits="bit_or(bit)")
    for name, (attribute, _) in SLICERS.items():
        join_condition = F.expr(f"xxhash64(word, '{name}', {attribute}) = {name}_key")
        masked_flights = masked_flights.join(
            mask_lookup.toDF(f"{name}_key", f"listed_{name}"), join_condition, "left"
        )
    return project(
        masked_flights,
        "*",
        mask=" & ".join(
            f"(any_{name} | coalesce(listed_{name}, 0))" for name in SLICERS
        ),
    )


def compute_request_kpis(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute one row of KPIs per request, filling in zero totals for requests that match no flights."""
    totals = aggregate_by_request(flights, requests, {"all": ()})
    return project(
        requests.select("request_id").join(totals, "request_id", "left").fillna(0),
        "request_id",
        total_flights="n_flights",
        eligible_arrivals="n_arrivals",
        delayed_arrivals="n_late",
        arr_delay_rate=m.DELAY_RATE,
        cancelled_flights="n_cancelled",
        cancel_rate=f"coalesce({m.CANCEL_RATE}, 0D)",
        diverted_flights="n_diverted",
        divert_rate=f"coalesce({m.DIVERT_RATE}, 0D)",
        avg_arrival_delay_signed=m.MEAN_DELAY,
        avg_arrival_delay_positive=f"IF(n_arrivals = 0, 0D, {m.MEAN_POSITIVE_DELAY})",
        total_delay_burden_minutes="burden_minutes",
    )


def compute_request_breakdowns(
    flights: DataFrame,
    requests: DataFrame,
    min_flights: int = 20,
    max_origins: int = 15,
) -> DataFrame:
    """Compute each request's arrival delay rates by month and airline, and its top origins by departure delay rate."""
    sections = {
        "month": ("year", "month"),
        "airline": ("reporting_airline",),
        "origin": ("origin_airport_code",),
    }
    labels = {
        "month": YEAR_MONTH,
        "airline": "reporting_airline",
        "origin": "origin_airport_code",
    }
    totals = m.with_member_label(
        aggregate_by_request(flights, requests, sections), labels
    )
    rates = project(
        totals.filter(f"grouped_by != 'origin' OR n_departures >= {min_flights}"),
        "request_id",
        section="grouped_by",
        member="member",
        eligible_flights="IF(grouped_by = 'origin', n_departures, n_arrivals)",
        delayed_flights="IF(grouped_by = 'origin', n_late_departures, n_late)",
        delay_rate=f"""CASE grouped_by
            WHEN 'month' THEN coalesce(try_divide(100D * n_late, n_arrivals), 0D)
            WHEN 'airline' THEN {m.DELAY_RATE}
            ELSE {m.DEPARTURE_DELAY_RATE}
        END""",
    )
    rank = "row_number() OVER (PARTITION BY request_id, section ORDER BY delay_rate DESC, member)"
    return (
        project(rates, "*", place=rank)
        .filter(f"section != 'origin' OR place <= {max_origins}")
        .drop("place")
    )


def rank_airlines(totals: DataFrame) -> DataFrame:
    """Rank pre-aggregated airlines by descending delay rate within each request, grouping and member."""
    metrics = {
        "total_flights": "n_flights",
        "eligible_arrivals": "n_arrivals",
        "delay_rate": m.DELAY_RATE,
        "avg_arrival_delay": m.MEAN_DELAY,
        "cancel_rate": m.CANCEL_RATE,
    }
    keys = ("request_id", "grouped_by AS dimension", "member", "reporting_airline")
    order = f"{m.DELAY_RATE} DESC, reporting_airline"
    rank = f"row_number() OVER (PARTITION BY request_id, grouped_by, member ORDER BY {order})"
    return project(
        m.with_member_label(totals, COMPARISON_DIMENSIONS),
        *keys,
        rank_no=rank,
        **metrics,
    )


def number_records(matched_flights: DataFrame, first: int | None = None) -> DataFrame:
    """Number each request's flights from 1 in load order across all airlines, keeping at most `first` if set."""
    records = matched_flights.select("request_id", *RECORD_COLUMNS)
    if first is not None:
        records = lowest_n_per_key(records, ["request_id"], "flight_key", first)
    numbered = add_group_row_number(records, "record_no", ["request_id"], "flight_key")
    return numbered.select("request_id", "flight_key", "record_no", *RECORD_COLUMNS[1:])


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for the flights matching each saved filter."""
    return compute_request_kpis(
        read_flights(spark, data_dir, *DIMENSION_ROLES),
        read_table(spark, data_dir, "filter_requests"),
    )


def filtered_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend, airline delay rates and top 15 origin airports by delay rate for each saved filter."""
    return compute_request_breakdowns(
        read_flights(spark, data_dir, *DIMENSION_ROLES),
        read_table(spark, data_dir, "filter_requests"),
    )


def filtered_airline_comparison(
    spark: SparkSession, data_dir: str, selection: Slice | None = None
) -> DataFrame:
    """Compare airlines by route, month, weekday and hour for each saved filter, or for the given selection."""
    flights = known(
        read_flights(spark, data_dir, *DIMENSION_ROLES), "reporting_airline"
    )
    groupings = {
        name: ("reporting_airline", column)
        for name, column in COMPARISON_DIMENSIONS.items()
    }
    if selection is None:
        return rank_airlines(
            aggregate_by_request(
                flights, read_table(spark, data_dir, "filter_requests"), groupings
            )
        )
    return rank_airlines(
        project(
            m.aggregate_grouping_sets(selection.apply(flights), groupings),
            "*",
            request_id=f"{DIRECT_REQUEST_ID}L",
        )
    )


def filtered_flight_records(
    spark: SparkSession,
    data_dir: str,
    selection: Slice | None = None,
    only_delayed: bool = True,
    first: int | None = None,
) -> DataFrame:
    """Return the numbered flight records matching each saved filter, or the given selection."""
    flights = read_flights(spark, data_dir, *DIMENSION_ROLES).filter(
        "arr_del15 = 1" if only_delayed else "true"
    )
    if selection is None:
        return number_records(
            join_flights_to_requests(
                flights, read_table(spark, data_dir, "filter_requests")
            ),
            first,
        )
    return number_records(
        project(selection.apply(flights), "*", request_id=f"{DIRECT_REQUEST_ID}L"),
        first,
    )
