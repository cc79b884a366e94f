"""Delay cause analysis, based on the minutes that carriers attribute to five causes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import measures as m
from skyledger.analytics.selection import ALL_FLIGHTS, Slice
from skyledger.functions.delays import DELAY_CAUSES
from skyledger.functions.ratios import percent
from skyledger.operators.frames import project


def cause_shares(flights: DataFrame) -> DataFrame:
    """Return each cause's delay minutes and share of the total, ranked by minutes."""
    stack_args = ", ".join(
        f"{index}, '{label}', {cause}"
        for index, (cause, label) in enumerate(DELAY_CAUSES.items())
    )
    causes = m.aggregate_measures(flights).selectExpr(
        f"stack({len(DELAY_CAUSES)}, {stack_args}) AS (place, cause, delay_minutes)",
        f"{' + '.join(DELAY_CAUSES)} AS total",
    )
    return project(
        causes,
        "cause",
        rank_no="row_number() OVER (ORDER BY delay_minutes DESC, place)",
        delay_minutes="delay_minutes",
        share_pct=percent("delay_minutes", "IF(total = 0, 1, total)"),
    )


def sum_delay_minutes_by_cause(
    flights: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    """Sum minutes per cause for each dimension member with a delayed flight. `dimensions` maps names to columns."""
    cells = m.aggregate_by_dimensions(flights, dimensions).filter("n_marked_late > 0")
    return cells.selectExpr("grouped_by AS dimension", "member", *DELAY_CAUSES)


def delay_cause_shares(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return each cause's share of delay minutes across all delayed flights."""
    return cause_shares(selection.read(spark, data_dir).filter("arr_del15 = 1"))


def delay_cause_totals(
    spark: SparkSession, data_dir: str, selection: Slice = ALL_FLIGHTS
) -> DataFrame:
    """Return total delay minutes per cause, by calendar month and by airline."""
    delayed_flights = selection.read(spark, data_dir, "date", "airline").filter(
        "arr_del15 = 1"
    )
    return sum_delay_minutes_by_cause(
        delayed_flights, {"month": "month_name", "airline": "reporting_airline"}
    )
