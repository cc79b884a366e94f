"""Data quality metrics for bronze and the full silver refresh, and column profiling of the raw fields."""

from __future__ import annotations

import time
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.etl.snapshot_layers import deduplicate_by_content, parse_source_fields
from skyledger.functions.hashing import content_key
from skyledger.functions.ratios import mean
from skyledger.functions.spelling import non_empty, number, text
from skyledger.operators.frames import aggregate, project, union_all
from skyledger.schemas import RAW_COLUMNS, REQUIRED_FIELDS, missing_required_fields
from skyledger.session import collect_totals, run_concurrently, create_local_df
from skyledger.sources.tables import Warehouse, read_table

# Blanks in these fields exclude a flight from most reports.
CRITICAL_FIELDS = (
    "flightdate",
    "reporting_airline",
    "origin",
    "dest",
    "deptime",
    "arrtime",
)

# Whole-stage codegen only fuses a scan and an aggregate for a moderate number of columns.
_COLUMNS_PER_SCAN = 28

_BLANK_COUNT_COLUMNS = tuple(f"blank_{field}" for field in CRITICAL_FIELDS)
_BRONZE_METRICS_SCHEMA = f"""bronze_rows bigint, source_files bigint, distinct_years string, min_flight_date string,
    max_flight_date string, duplicate_rows bigint, {", ".join(f"{column} bigint" for column in _BLANK_COUNT_COLUMNS)}"""
_SILVER_METRICS_SCHEMA = """bronze_input_rows bigint, silver_rows bigint, duplicates_removed bigint, min_flight_date date,
    max_flight_date date, invalid_dates bigint, cancelled_flights bigint, diverted_flights bigint,
    delayed_flights bigint, avg_arrival_delay double, avg_departure_delay double, invalid_times bigint"""


def check_required_columns(columns: list[str]) -> dict[str, Any]:
    """Check that `columns` includes all required fields, and report any that are missing."""
    missing = missing_required_fields(columns)
    return {
        "is_valid": not missing,
        "columns": len(columns),
        "required": len(REQUIRED_FIELDS),
        "missing": missing,
    }


def compute_bronze_metrics(bronze: DataFrame) -> dict[str, Any]:
    """Compute row and file counts, years, the raw-text date range and critical-field blank counts in one scan."""
    blank_counts = {
        column: f"count_if({non_empty(field)} IS NULL)"
        for column, field in zip(_BLANK_COUNT_COLUMNS, CRITICAL_FIELDS)
    }
    daily_df = aggregate(
        bronze,
        "source_file",
        "source_year",
        "flightdate",
        day_rows="count(1)",
        **blank_counts,
    )
    return collect_totals(
        aggregate(
            daily_df,
            bronze_rows="coalesce(sum(day_rows), 0)",
            source_files="count(DISTINCT source_file)",
            file_names="array_sort(collect_set(source_file))",
            distinct_years="concat_ws(',', CAST(array_sort(collect_set(source_year)) AS ARRAY<STRING>))",
            min_flight_date=f"min({non_empty('flightdate')})",
            max_flight_date=f"max({non_empty('flightdate')})",
            **{
                column: f"coalesce(sum({column}), 0)" for column in _BLANK_COUNT_COLUMNS
            },
        )
    )


def compute_silver_metrics(silver: DataFrame) -> dict[str, Any]:
    """Compute the date range, outcome counts, mean delays and invalid value counts of refreshed silver in one scan."""
    return collect_totals(
        aggregate(
            silver,
            silver_rows="count(1)",
            min_flight_date="min(flight_date)",
            max_flight_date="max(flight_date)",
            invalid_dates="count_if(flight_date IS NULL)",
            cancelled_flights="count_if(cancelled = 1)",
            diverted_flights="count_if(diverted = 1)",
            delayed_flights="count_if(delay_flag = 1)",
            avg_arrival_delay=mean("sum(arrdelay)", "count(arrdelay)"),
            avg_departure_delay=mean("sum(depdelay)", "count(depdelay)"),
            invalid_times="count_if(crsdeptime IS NOT NULL AND crsdeptime_formatted IS NULL)",
        )
    )


def report_bronze_quality(warehouse: Warehouse, bronze: DataFrame) -> dict[str, Any]:
    """Compute bronze metrics, including the duplicate row count, and write the `bronze_quality` report."""
    content_keys_df = project(
        bronze,
        content=content_key(
            column for column in RAW_COLUMNS if column in bronze.columns
        ),
    )
    metrics, distinct_count = run_concurrently(
        warehouse.spark,
        [lambda: compute_bronze_metrics(bronze), content_keys_df.distinct().count],
    )
    metrics["duplicate_rows"] = metrics["bronze_rows"] - distinct_count
    warehouse.write_report(
        "bronze_quality", {"schema": check_required_columns(bronze.columns), **metrics}
    )
    return metrics


def report_layer_quality(
    warehouse: Warehouse,
    bronze: DataFrame,
    silver: DataFrame,
    started: float,
    run_id: str | None = None,
) -> dict[str, Any]:
    """Append a `layer_quality` report on bronze and the silver derived from it, and return the silver metrics."""
    bronze_metrics, silver_metrics = run_concurrently(
        warehouse.spark,
        [
            lambda: compute_bronze_metrics(bronze),
            lambda: compute_silver_metrics(silver),
        ],
    )
    duplicate_count = bronze_metrics["bronze_rows"] - silver_metrics["silver_rows"]
    silver_metrics = {
        "bronze_input_rows": bronze_metrics["bronze_rows"],
        "duplicates_removed": duplicate_count,
        **silver_metrics,
    }
    write_layer_report(
        warehouse,
        bronze={
            "status": "SUCCESS",
            "schema": check_required_columns(bronze.columns),
            "duplicate_rows": duplicate_count,
            **bronze_metrics,
        },
        silver={"status": "SUCCESS", "columns": len(silver.columns), **silver_metrics},
        started=started,
        run_id=run_id,
    )
    return silver_metrics


def write_layer_report(
    warehouse: Warehouse,
    bronze: Mapping[str, Any],
    silver: Mapping[str, Any],
    started: float,
    run_id: str | None,
) -> None:
    """Append a report timed from `started` (monotonic clock). Its status is SUCCESS only if both layers succeeded."""
    report = {
        "run_id": run_id,
        "overall_status": (
            "SUCCESS" if bronze["status"] == silver["status"] == "SUCCESS" else "FAILED"
        ),
        "duration_seconds": round(time.monotonic() - started, 3),
        "source": {
            "files": bronze.get("file_names"),
            "rows": bronze.get("bronze_rows"),
        },
        "bronze": bronze,
        "silver": silver,
    }
    warehouse.write_report("layer_quality", report, keep_earlier=True)


def profile_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Profile each string column: missing, filled and distinct counts, max length, mode and numeric range.

    Aggregating by (column, raw value) first means trimming and number parsing run once per distinct value.
    It also handles skew: even a value that makes up a third of a column is shuffled as one count per task.
    """

    def unpivot_columns(offset: int) -> DataFrame:
        column_list = ", ".join(columns[offset : offset + _COLUMNS_PER_SCAN])
        return df.selectExpr(f"posexplode(array({column_list}))").selectExpr(
            f"pos + {offset} AS position", "col AS raw"
        )

    unpivoted_df = union_all(
        map(unpivot_columns, range(0, len(columns), _COLUMNS_PER_SCAN))
    )
    raw_counts_df = aggregate(unpivoted_df, "position", "raw", frequency="count(1)")
    value_counts_df = aggregate(
        project(raw_counts_df, "*", value=text("raw")),
        "position",
        "value",
        frequency="sum(frequency)",
    )
    stats_df = aggregate(
        project(value_counts_df, "*", amount=number("value")),
        "position",
        missing_count="sum(IF(value IS NULL, frequency, 0))",
        filled_count="sum(IF(value IS NULL, 0, frequency))",
        distinct_count="count(value)",
        max_length="max(length(value))",
        top="min(IF(value IS NULL, NULL, struct(-frequency AS rarity, value)))",
        numeric_count="sum(IF(amount IS NULL, 0, frequency))",
        min_number="min(amount)",
        max_number="max(amount)",
    )
    positions = (
        {"position": position, "column_name": name}
        for position, name in enumerate(columns)
    )
    column_names_df = create_local_df(
        df.sparkSession, positions, "position int, column_name string"
    )
    profile_df = column_names_df.join(stats_df, "position", "left")
    return profile_df.selectExpr(
        "column_name",
        "missing_count",
        "filled_count",
        "distinct_count",
        "max_length",
        "top.value AS top_value",
        "-top.rarity AS top_count",
        "numeric_count",
        "min_number",
        "max_number",
    ).fillna(
        0,
        [
            "missing_count",
            "filled_count",
            "distinct_count",
            "top_count",
            "numeric_count",
        ],
    )


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row bronze summary: rows, files, years, date range, duplicates and critical-field blanks."""
    metrics = report_bronze_quality(
        Warehouse.scratch(spark), read_table(spark, data_dir, "bronze_flights")
    )
    return create_local_df(spark, [metrics], _BRONZE_METRICS_SCHEMA)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of quality metrics for a dry run of the full silver refresh."""
    started = time.monotonic()
    bronze = read_table(spark, data_dir, "bronze_flights")
    metrics = report_layer_quality(
        Warehouse.scratch(spark),
        bronze,
        parse_source_fields(deduplicate_by_content(bronze)),
        started,
    )
    return create_local_df(spark, [metrics], _SILVER_METRICS_SCHEMA)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of bronze's 109 source fields, before any cleaning."""
    return profile_columns(read_table(spark, data_dir, "bronze_flights"), RAW_COLUMNS)
