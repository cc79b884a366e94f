"""Airport influence on network-wide delay propagation, both direct and through other hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import aggregate, project
from skyledger.operators.pagerank import pagerank
from skyledger.sources.star import Star
from skyledger.sources.storage import materialize


def compute_delay_influence(flights: DataFrame) -> DataFrame:
    """Compute exported and imported delay minutes per airport_id, and its PageRank on the reversed flight graph.

    Edges point from destination to origin, so delay is attributed to the upstream airports it came from.
    """
    delayed_flights = flights.filter(
        "cancelled = 0 AND arrival_delay_minutes > 0 AND origin_airport_id != dest_airport_id"
    )
    reversed_edges = project(
        delayed_flights,
        "arrival_delay_minutes",
        source="dest_airport_id",
        target="origin_airport_id",
    )
    edges = materialize(
        aggregate(
            reversed_edges, "source", "target", weight="sum(arrival_delay_minutes)"
        ),
        "delay-edges",
    )
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0D, source, 0D, weight) AS (airport_id, exported, imported)"
    )
    delay_totals = aggregate(
        endpoints,
        "airport_id",
        exported_minutes="sum(exported)",
        imported_minutes="sum(imported)",
    )
    return delay_totals.join(
        pagerank(edges).toDF("airport_id", "influence"), "airport_id"
    )


def airport_delay_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's exported and imported delay minutes and the share of all delay attributed to it."""
    star = Star.at(spark, data_dir)
    return star.airport_codes().join(
        compute_delay_influence(star.flights("origin", "dest")), "airport_id"
    )
