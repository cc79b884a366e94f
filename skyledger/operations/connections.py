"""Missed-connection rates per airport.

At a hub, the number of possible connections grows quadratically with traffic, so they are counted without
materializing the pairs. For each arrival, a range query counts the departures scheduled within its layover window,
and how many of those actually left late enough for its passengers to transfer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clocks import epoch_minute
from skyledger.operators.frames import aggregate, known, project
from skyledger.operators.range_counts import count_pairs_below
from skyledger.sources.star import Star

# In minutes: the bookable layover range (tight below NORMAL_LAYOVER) and the time a passenger needs to transfer.
MIN_LAYOVER = 30
NORMAL_LAYOVER = 50
MAX_LAYOVER = 120
TRANSFER_MINUTES = 25

# Each airline's traffic at an airport is partitioned by scheduled departure into blocks of this many minutes.
_BLOCK_MINUTES = 511
_GROUP_KEYS = ("block", "airport_id", "airline_key")
# Inclusive lower bounds, in whole minutes, of the tight, normal and too-long layover ranges.
_LAYOVER_BOUNDS = {
    "tight_from": f"ceil(scheduled + {MIN_LAYOVER})",
    "normal_from": f"ceil(scheduled + {NORMAL_LAYOVER})",
    "too_long_from": f"floor(scheduled + {MAX_LAYOVER + 1})",
}
_INFINITY = "double('inf')"


def _build_sweep_events(flights: DataFrame) -> DataFrame:
    """Build departure points and arrival probes for a sweep in descending order of `gate` time.

    Identical events are merged into one weighted event. The gate time is when a departure's gate closes or when an
    arrival's passengers reach it. Cancelled departures get -inf and cancelled or diverted arrivals get +inf, so
    their connections always count as missed.
    """
    departures = project(
        flights,
        "airline_key",
        airport_id="origin_airport_id",
        block=f"floor(departure / {_BLOCK_MINUTES})",
        is_probe="false",
        scheduled="double(departure)",
        gate=f"IF(cancelled = 1, -{_INFINITY}, departure + coalesce(departure_delay_minutes, 0))",
    )
    inbound = known(
        project(flights, "*", scheduled="departure + scheduled_elapsed_minutes"),
        "scheduled",
    )
    first_block, last_block = (
        f"floor((scheduled + {layover}) / {_BLOCK_MINUTES})"
        for layover in (MIN_LAYOVER, MAX_LAYOVER)
    )
    gate_time_expr = (
        f"scheduled + coalesce(arrival_delay_minutes, 0) + {TRANSFER_MINUTES}"
    )
    arrivals = project(
        project(inbound, "*", block=f"explode(sequence({first_block}, {last_block}))"),
        "airline_key",
        "block",
        "scheduled",
        airport_id="dest_airport_id",
        is_probe="true",
        gate=f"IF(cancelled = 1 OR diverted = 1, {_INFINITY}, {gate_time_expr})",
    )
    events = known(departures.unionByName(arrivals), "airport_id")

    def build_slot_expr(minute_expr: str) -> str:
        return f"least(greatest({minute_expr} - block * {_BLOCK_MINUTES}D, 0), {_BLOCK_MINUTES})"

    return project(
        aggregate(events, *events.columns, weight="count(1)"),
        *_GROUP_KEYS,
        "is_probe",
        "weight",
        earliness="-gate",
        slot=build_slot_expr("scheduled"),
        **{
            name: build_slot_expr(minute_expr)
            for name, minute_expr in _LAYOVER_BOUNDS.items()
        },
    )


def _self_connection_corrections(flights: DataFrame) -> DataFrame:
    """Return negative counts that cancel out flights matched to themselves because of a negative duration."""
    layover_expr = "-scheduled_elapsed_minutes"
    actual_layover_expr = f"{layover_expr} + coalesce(departure_delay_minutes, 0) - coalesce(arrival_delay_minutes, 0)"
    is_self_connection = f"""origin_airport_id = dest_airport_id
        AND scheduled_elapsed_minutes BETWEEN -{MAX_LAYOVER} AND -{MIN_LAYOVER}"""
    return project(
        flights.filter(is_self_connection),
        airport_id="origin_airport_id",
        layover=f"IF({layover_expr} < {NORMAL_LAYOVER}, 'tight', 'normal')",
        connections="-1L",
        made=f"IF(cancelled = 1 OR diverted = 1 OR {actual_layover_expr} < {TRANSFER_MINUTES}, 0L, -1L)",
    )


def count_connections(flights: DataFrame) -> DataFrame:
    """Count scheduled same-airline `connections` and those that were `missed`, per airport_id and layover type."""
    scheduled_flights = known(
        flights, "airline_key", "flight_date", "scheduled_departure_time"
    )
    scheduled_flights = project(
        scheduled_flights,
        "*",
        departure=epoch_minute("flight_date", "scheduled_departure_time"),
    )
    counts = count_pairs_below(
        _build_sweep_events(scheduled_flights),
        _GROUP_KEYS,
        "earliness",
        list(_LAYOVER_BOUNDS),
    ).selectExpr(
        "airport_id",
        """stack(
            2,
            'tight', all_normal_from - all_tight_from, earlier_normal_from - earlier_tight_from,
            'normal', all_too_long_from - all_normal_from, earlier_too_long_from - earlier_normal_from
        ) AS (layover, connections, made)""",
    )
    return aggregate(
        counts.unionByName(_self_connection_corrections(scheduled_flights)),
        "airport_id",
        "layover",
        connections="sum(connections)",
        missed="sum(connections - made)",
    ).filter("connections > 0")


def missed_connection_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often tight and normal same-airline connections would have been missed at each airport."""
    star = Star.at(spark, data_dir)
    return (
        count_connections(star.flights("date", "origin", "dest"))
        .join(star.airport_codes(), "airport_id")
        .selectExpr(
            "airport_id",
            "layover",
            "airport_code",
            "connections",
            "missed",
            "100D * (connections - missed) / connections AS safety_score",
        )
    )
