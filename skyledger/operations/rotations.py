"""Aircraft rotation analysis: turnarounds and delay propagation across consecutive legs.

A placeholder tail number can cause heavy data skew, so no step sorts all rows of a tail number in a single task.
Legs are first deduplicated by tail number and minute, and window partitions then span a day or a few weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clocks import epoch_minute
from skyledger.functions.delays import DELAY_THRESHOLD_MINUTES, clamped_bucket
from skyledger.operators.frames import aggregate, known, project
from skyledger.sources.star import Star
from skyledger.sources.storage import materialize

_MINUTES_PER_DAY = 1440
_LEG_COLUMNS = (
    "airline_key",
    "origin_airport_key",
    "destination_airport_key",
    "scheduled_elapsed_minutes",
    "departure_delay_minutes",
    "arrival_delay_minutes",
    "late_aircraft_delay_minutes",
)


def build_legs(flights: DataFrame) -> DataFrame:
    """Deduplicate operated flights by non-null tail number and scheduled `departure` minute, keeping the first loaded."""
    operated_flights = known(
        flights.filter("cancelled = 0"),
        "tail_number",
        "flight_date",
        "scheduled_departure_time",
    )
    return aggregate(
        project(
            operated_flights,
            "*",
            departure=epoch_minute("flight_date", "scheduled_departure_time"),
        ),
        "tail_number",
        "departure",
        flight_key="min(flight_key)",
        **{column: f"min_by({column}, flight_key)" for column in _LEG_COLUMNS},
    )


def build_turnarounds(legs: DataFrame) -> DataFrame:
    """Pair consecutive same-day legs that connect at an airport, returning scheduled ground time and both delays."""
    day_window = f"(PARTITION BY tail_number, floor(departure / {_MINUTES_PER_DAY}) ORDER BY departure)"
    turnarounds = project(
        legs,
        "airline_key",
        meets=f"lag(destination_airport_key) OVER {day_window} = origin_airport_key",
        ground_minutes=f"departure - lag(departure) OVER {day_window} - lag(scheduled_elapsed_minutes) OVER {day_window}",
        inbound_delay=f"lag(arrival_delay_minutes) OVER {day_window}",
        outbound_delay="departure_delay_minutes",
    )
    return known(
        turnarounds.filter("meets"), "ground_minutes", "inbound_delay", "outbound_delay"
    ).drop("meets")


def knock_on_by_ground_time(turnarounds: DataFrame, group_key: str) -> DataFrame:
    """Compute how often a late inbound aircraft also departed late, per `group_key` and 15-minute ground time bucket."""
    bucket_counts = aggregate(
        project(
            known(turnarounds, group_key),
            "*",
            ground_band=f"15 * {clamped_bucket('ground_minutes', 15, 0, 8)}",
        ),
        group_key,
        "ground_band",
        turns="count(1)",
        late_inbound=f"count_if(inbound_delay >= {DELAY_THRESHOLD_MINUTES})",
        knock_on=f"count_if(inbound_delay >= {DELAY_THRESHOLD_MINUTES} AND outbound_delay >= {DELAY_THRESHOLD_MINUTES})",
    )
    return project(
        bucket_counts, "*", knock_on_rate="try_divide(knock_on, late_inbound)"
    )


def find_delay_chains(legs: DataFrame, block_days: int = 32) -> DataFrame:
    """Return every leg that belongs to a delay chain, with the chain's root flight.

    A chain is two or more consecutive legs in which each leg after the first inherits a delay from the previous one.
    Chain segments are found within blocks of `block_days`. Only segments at a block boundary (at most two per block)
    are then sorted per tail number and merged, so chains can be of any length.
    """
    links = materialize(
        _links_within_blocks(legs, block_days * _MINUTES_PER_DAY), "chain-links"
    )
    segments = aggregate(
        links,
        "tail_number",
        "block",
        "piece",
        start="min(departure)",
        first_key="min_by(flight_key, departure)",
        at_edge="piece = 0 OR bool_or(ends_block)",
        size="count(1)",
        minutes="sum(inherited_minutes)",
    )
    partition_keys = "tail_number, IF(at_edge, NULL, start)"
    segments = project(
        segments,
        "*",
        chain=f"count_if(piece > 0) OVER (PARTITION BY {partition_keys} ORDER BY start)",
    )
    chain_window = f"PARTITION BY {partition_keys}, chain"
    chained_segments = project(
        segments,
        "tail_number",
        "block",
        "piece",
        root_flight_key=f"first(first_key) OVER ({chain_window} ORDER BY start)",
        legs_before=f"sum(size) OVER ({chain_window} ORDER BY start) - size",
        chain_legs=f"int(sum(size) OVER ({chain_window}))",
        chain_minutes=f"sum(minutes) OVER ({chain_window})",
    )
    chained_legs = links.join(
        chained_segments.filter("chain_legs >= 2"), ["tail_number", "block", "piece"]
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY tail_number, block, piece ORDER BY departure)"
    )
    return chained_legs.selectExpr(
        "flight_key",
        "root_flight_key",
        f"int(legs_before + {row_number_expr} - 1) AS depth",
        "chain_legs",
        "chain_minutes",
    )


def _links_within_blocks(legs: DataFrame, block_minutes: int) -> DataFrame:
    """Return the candidate legs for delay chains, with `piece` numbering the segments within each block.

    Segment 0 continues a chain from the previous block. Each block's last day is replicated into the next block so
    that the first leg there can look up its predecessor.
    """
    block_expr = f"floor(departure / {block_minutes})"
    replicated_legs = project(
        legs,
        "*",
        block=f"explode(sequence({block_expr}, floor((departure + {_MINUTES_PER_DAY}) / {block_minutes})))",
    )
    block_window = "(PARTITION BY tail_number, block ORDER BY departure)"
    inherits_delay = f"""late_aircraft_delay_minutes > 0
        AND lag(arrival_delay_minutes) OVER {block_window} > 0
        AND lag(destination_airport_key) OVER {block_window} = origin_airport_key
        AND departure - lag(departure) OVER {block_window} <= {_MINUTES_PER_DAY}"""
    block_legs = project(
        replicated_legs, "*", inherits=f"({inherits_delay}) IS TRUE"
    ).filter(f"block = {block_expr}")
    return project(
        block_legs,
        "tail_number",
        "block",
        "departure",
        "flight_key",
        inherited_minutes="IF(inherits, late_aircraft_delay_minutes, 0)",
        piece=f"count_if(NOT inherits) OVER {block_window}",
        ends_block=f"lead(inherits) OVER {block_window} IS NULL",
        may_chain=f"inherits OR lead(inherits) OVER {block_window} IS NOT FALSE",
    ).filter("may_chain")


def turnaround_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a late inbound aircraft also departs late, by airline and scheduled ground time."""
    star = Star.at(spark, data_dir)
    turnarounds = build_turnarounds(build_legs(star.flights("date")))
    return knock_on_by_ground_time(
        star.describe(turnarounds, "airline"), "reporting_airline"
    )


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late-aircraft delay back through the aircraft's legs to the flight that caused it."""
    return find_delay_chains(build_legs(Star.at(spark, data_dir).flights("date")))
