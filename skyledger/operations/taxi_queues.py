"""Ground congestion analysis: taxi-out time by the number of aircraft already taxiing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clocks import epoch_minute
from skyledger.operators.frames import aggregate, known, project
from skyledger.operators.running import running_total
from skyledger.sources.star import Star
from skyledger.sources.storage import materialize

_MINUTES_PER_WEEK = 7 * 1440


def taxi_time_by_queue(flights: DataFrame) -> DataFrame:
    """Aggregate departure counts and taxi-out times by airport_id and queue_length at pushback.

    Queue length is a running total of pushbacks minus takeoffs, which avoids a self-join. The sum is partitioned by
    airport and week, so task size stays bounded even for hubs or very long taxi times.
    """
    taxiing_flights = known(
        flights.filter("cancelled = 0 AND taxi_out_minutes > 0"),
        "origin_airport_id",
        "flight_date",
        "scheduled_departure_time",
        "departure_delay_minutes",
    )
    pushback_expr = f"{epoch_minute('flight_date', 'scheduled_departure_time')} + departure_delay_minutes"
    events = project(
        taxiing_flights,
        "taxi_out_minutes",
        airport_id="origin_airport_id",
        pushback=pushback_expr,
    )
    events = project(events, "*", joins="explode(array(true, false))")
    queue_deltas = aggregate(
        project(events, "*", moment="IF(joins, pushback, pushback + taxi_out_minutes)"),
        "airport_id",
        "moment",
        change="sum(IF(joins, 1, -1))",
        pushbacks="count_if(joins)",
        taxi_minutes="sum(IF(joins, taxi_out_minutes, 0))",
        longest="max(IF(joins, taxi_out_minutes, 0))",
    )
    queue_lengths = running_total(
        materialize(queue_deltas, "taxi-moments"),
        ["airport_id"],
        "moment",
        "change",
        _MINUTES_PER_WEEK,
    )
    return aggregate(
        project(
            queue_lengths.filter("pushbacks > 0"),
            "*",
            queue_length="running_total - pushbacks",
        ),
        "airport_id",
        "queue_length",
        departures="sum(pushbacks)",
        avg_taxi_out="sum(taxi_minutes) / sum(pushbacks)",
        max_taxi_out="max(longest)",
    )


def taxi_queue_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's taxi-out time by the number of aircraft already taxiing at pushback."""
    star = Star.at(spark, data_dir)
    queue_stats = taxi_time_by_queue(star.flights("date", "origin")).join(
        star.airport_codes(), "airport_id"
    )
    return queue_stats.select(
        "airport_id",
        "queue_length",
        "airport_code",
        "departures",
        "avg_taxi_out",
        "max_taxi_out",
    )
