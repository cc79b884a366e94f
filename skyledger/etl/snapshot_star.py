"""Full-refresh star schema: a contiguous date dimension, dimensions with new surrogate keys, and the fact table.

Each dimension row is a distinct combination of attributes, so a renamed airport has two rows. Flights use a
null-safe join on all attributes, so each one matches exactly the row with the values it reported.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.etl.cleaning import SILVER_FIELDS
from skyledger.etl.dimensions import AIRPORT_ATTRIBUTES, get_airport_column_mapping
from skyledger.etl.facts import IS_RESOLVED
from skyledger.etl.snapshot_layers import CLOCK_FIELDS
from skyledger.functions.clocks import as_hhmm, from_hhmm
from skyledger.functions.delays import DELAY_CAUSES, delay_group, late_mark
from skyledger.functions.periods import (
    calendar_attributes,
    date_key,
    weekday_from_monday,
)
from skyledger.operators.frames import aggregate, known, project, union_all
from skyledger.operators.ranking import first_n_per_key, add_global_row_number
from skyledger.session import collect_totals, run_concurrently, create_local_df
from skyledger.sources.run_log import RunLog
from skyledger.sources.star import DIMENSION_TABLES, STAR_TABLES, Star
from skyledger.sources.tables import StagedWrite, Warehouse, read_table

# Fallback range for the date dimension when no flight has a date.
DEFAULT_DATE_RANGE = ("2024-01-01", "2025-12-31")


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition. `mentions` maps each foreign key to the silver columns for its attributes.

    The first attribute is the business key. If it is null, no dimension row is created and the foreign key is null.
    """

    table: str
    key: str
    attributes: tuple[str, ...]
    mentions: Mapping[str, tuple[str, ...]]

    def build(self, silver: DataFrame) -> DataFrame:
        """Return the distinct attribute combinations, with surrogate keys from 1 in attribute order, nulls first."""
        attributes_df = union_all(
            silver.select(*columns).toDF(*self.attributes)
            for columns in self.mentions.values()
        )
        return add_global_row_number(
            known(attributes_df, self.attributes[0]).distinct(),
            self.key,
            *self.attributes,
        )

    def rebuild(self, warehouse: Warehouse, silver: DataFrame) -> DataFrame:
        """Overwrite the dimension table and return the stored rows."""
        return warehouse.table(self.table).overwrite(self.build(silver))

    def resolve(self, flights: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Add this dimension's foreign keys to `flights` by joining to `dim_df`, the output of `build`."""
        for foreign_key, columns in self.mentions.items():
            dim_columns = [f"member_{column}" for column in columns]
            join_condition = F.expr(
                " AND ".join(
                    f"{left} <=> {right}" for left, right in zip(columns, dim_columns)
                )
            )
            flights = flights.join(
                dim_df.toDF(foreign_key, *dim_columns), join_condition, "left"
            ).drop(*dim_columns)
        return flights


_ROUTE_COLUMNS = (
    "route_code",
    "origin_airport_code",
    "destination_airport_code",
    "origin_airport_id",
    "destination_airport_id",
)

AIRLINES = Dimension(
    "snapshot_dim_airline",
    "airline_key",
    ("reporting_airline_code", "dot_airline_id", "iata_airline_code"),
    {
        "airline_key": (
            "reporting_airline",
            "dot_id_reporting_airline",
            "iata_code_reporting_airline",
        )
    },
)
AIRPORTS = Dimension(
    "snapshot_dim_airport",
    "airport_key",
    (
        "airport_id",
        "airport_seq_id",
        "city_market_id",
        "airport_code",
        "city_name",
        "state",
        "state_fips",
        "state_name",
        "wac",
    ),
    {
        f"{end}_airport_key": tuple(get_airport_column_mapping(end).values())
        for end in ("origin", "destination")
    },
)
ROUTES = Dimension(
    "snapshot_dim_route", "route_key", _ROUTE_COLUMNS, {"route_key": _ROUTE_COLUMNS}
)

# Fact column names mapped to the corresponding silver time and measure columns.
_TIME_COLUMNS = {
    "crs_dep_time": "scheduled_departure_time",
    "dep_time": "actual_departure_time",
    "crs_arr_time": "scheduled_arrival_time",
    "arr_time": "actual_arrival_time",
}
_MEASURES = {
    "dep_delay": "departure_delay_minutes",
    "arr_delay": "arrival_delay_minutes",
    "taxi_out": "taxi_out_minutes",
    "taxi_in": "taxi_in_minutes",
    "crs_elapsed_time": "scheduled_elapsed_minutes",
    "actual_elapsed_time": "actual_elapsed_minutes",
    "air_time": "air_time_minutes",
    "distance": "distance_miles",
    **{cause: f"{cause}_minutes" for cause in DELAY_CAUSES},
}
_COUNT_COLUMNS = (
    "fact_rows",
    *(f"{table}_rows" for table in DIMENSION_TABLES),
    "unresolved_rows",
)
STAR_METRICS_SCHEMA = ", ".join(
    [*(f"{column} bigint" for column in _COUNT_COLUMNS), "integrity_passed boolean"]
)


def build_calendar(silver: DataFrame) -> DataFrame:
    """Build the date dimension, one row per day from the first flight date to the last. day_of_week 1 is Sunday."""
    start, end = (
        f"coalesce({agg}(flight_date), DATE '{day}')"
        for agg, day in zip(("min", "max"), DEFAULT_DATE_RANGE)
    )
    dates_df = aggregate(silver, days=f"sequence({start}, {end})").selectExpr(
        "explode(days) AS each_day"
    )
    date_exprs = calendar_attributes("each_day") | {
        "day_of_week": "dayofweek(each_day)"
    }
    return project(dates_df, **date_exprs).withColumnRenamed("day_of_month", "day")


def rebuild_calendar(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    return warehouse.table("snapshot_dim_date").overwrite(build_calendar(silver))


def derive_flights_from_live_silver(silver: DataFrame) -> DataFrame:
    """Deduplicate flights by row hash and derive the delay measures that the live silver table doesn't store."""
    derived_exprs = {}
    for prefix, direction in (("dep", "departure"), ("arr", "arrival")):
        delay_column = f"{direction}_delay_minutes"
        derived_exprs[f"{prefix}_delay_minutes"] = (
            f"IF({delay_column} < 0, 0, {delay_column})"
        )
        derived_exprs[f"{prefix}_del15"] = late_mark(delay_column)
        derived_exprs[f"{direction}_delay_groups"] = delay_group(delay_column)
    flights = first_n_per_key(silver, ["source_row_hash"], "silver_id")
    null_exprs = dict.fromkeys(("wheels_off", "wheels_on", "dep_time_block"), "NULL")
    return project(
        flights,
        "*",
        **derived_exprs,
        **null_exprs,
        delay_flag="coalesce(arrival_delay_flag, 0)",
    )


def snapshot_silver_to_flights(silver: DataFrame) -> DataFrame:
    """Map the snapshot silver table to the live silver column names, keeping the measures as reported."""
    column_mapping = {name: field for name, (field, _) in SILVER_FIELDS.items()}
    column_mapping |= {
        name: f"{field}_formatted"
        for name, field in column_mapping.items()
        if field in CLOCK_FIELDS
    }
    column_mapping |= {
        "flight_date": "flight_date",
        "origin_state_fips": "string(originstatefips)",
        "destination_state_fips": "string(deststatefips)",
    }
    return project(
        silver,
        "source_file",
        "source_year",
        "source_row_hash",
        "departure_hour",
        "arrival_hour",
        "route_code",
        "delay_flag",
        **column_mapping,
        dep_delay_minutes="depdelayminutes",
        dep_del15="depdel15",
        departure_delay_groups="departuredelaygroups",
        dep_time_block="deptimeblk",
        arr_delay_minutes="arrdelayminutes",
        arr_del15="arrdel15",
        arrival_delay_groups="arrivaldelaygroups",
        wheels_off=as_hhmm("wheelsoff_formatted"),
        wheels_on=as_hhmm("wheelson_formatted"),
    )


def rebuild_star(
    warehouse: Warehouse, silver: DataFrame, flights: DataFrame, run_log: RunLog
) -> dict[str, Any]:
    """Overwrite the four dimensions from `silver` and the fact table from `flights`, and return quality metrics.

    Flights with an unresolved foreign key are kept with a null key. Surrogate keys are regenerated, so all five tables
    are committed atomically: wherever the job stops, readers see either the previous star schema or the new one. The
    quality report is retained for every run, including failed ones.
    """
    quality_results = {}
    try:
        with run_log.stage("gold") as record:
            record.input_rows, _ = run_concurrently(
                warehouse.spark,
                [
                    silver.count,
                    partial(_overwrite_star_tables, warehouse, silver, flights),
                ],
            )
            metrics = compute_star_metrics(warehouse)
            record.inserted_rows = record.stored_rows = metrics["fact_rows"]
            quality_results["row_counts"] = {
                column: metrics[column] for column in _COUNT_COLUMNS[:-1]
            }
            quality_results["integrity"] = {
                "unresolved_rows": metrics["unresolved_rows"],
                "passed": metrics["integrity_passed"],
            }
    finally:
        run_status = {
            "run_id": run_log.run_id,
            "overall_status": record.status,
            "error": record.error_message,
        }
        run_metrics = {
            "duration_seconds": record.duration_seconds,
            "silver_input_rows": record.input_rows,
        }
        warehouse.write_report(
            "star_quality",
            run_status | run_metrics | quality_results,
            keep_earlier=True,
        )
    return metrics


def _overwrite_star_tables(
    warehouse: Warehouse, silver: DataFrame, flights: DataFrame
) -> None:
    tables = {name: warehouse.table(f"snapshot_{name}") for name in STAR_TABLES}
    dimensions = {"dim_airline": AIRLINES, "dim_airport": AIRPORTS, "dim_route": ROUTES}
    builders = {"dim_date": build_calendar} | {
        name: dimension.build for name, dimension in dimensions.items()
    }

    def stage_dim(name: str) -> StagedWrite:
        return tables[name].stage(builders[name](silver))

    staged = dict(
        zip(
            builders,
            run_concurrently(
                warehouse.spark, [partial(stage_dim, name) for name in builders]
            ),
        )
    )
    for name, dimension in dimensions.items():
        flights = dimension.resolve(flights, staged[name].rows)
    time_exprs = {name: as_hhmm(column) for name, column in _TIME_COLUMNS.items()}
    key_exprs = {"flight_key": "source_row_hash", "date_key": date_key("flight_date")}
    staged["fact_flight"] = tables["fact_flight"].stage(
        project(flights, "*", **key_exprs, **time_exprs, **_MEASURES)
    )
    warehouse.commit(
        *(
            tables[name].overwriting(staged_write)
            for name, staged_write in staged.items()
        )
    )


def compute_star_metrics(warehouse: Warehouse) -> dict[str, Any]:
    """Count the rows in the five snapshot tables and the fact rows with an unresolved foreign key."""
    snapshot = warehouse.as_of_now()
    unresolved_df = aggregate(
        snapshot.read("snapshot_fact_flight"),
        unresolved_rows=f"count_if(NOT ({IS_RESOLVED}))",
    )
    row_counts = {
        key: snapshot.table(f"snapshot_{name}").row_count()
        for key, name in zip(_COUNT_COLUMNS, STAR_TABLES)
    }
    counts = row_counts | collect_totals(unresolved_df)
    return {**counts, "integrity_passed": counts["unresolved_rows"] == 0}


def snapshot_as_star(warehouse: Warehouse) -> Star:
    """Expose the snapshot with the live star schema's column names so reports, cubes and dashboards can read it."""
    column_mappings = {
        "fact_flight": {
            **{column: from_hhmm(name) for name, column in _TIME_COLUMNS.items()},
            **{column: name for name, column in _MEASURES.items()},
            "arrival_delay_flag": "delay_flag",
        },
        "dim_date": {
            "day_of_month": "day",
            "day_of_week": weekday_from_monday("full_date"),
        },
        "dim_airline": dict(zip(AIRLINES.mentions["airline_key"], AIRLINES.attributes)),
        "dim_airport": dict(zip(AIRPORT_ATTRIBUTES, AIRPORTS.attributes)),
        "dim_route": {},
    }
    snapshot = warehouse.as_of_now()

    def read_snapshot_table(name: str) -> DataFrame:
        df = snapshot.table(f"snapshot_{name}").read(with_partition=True)
        return project(
            df,
            *(col for col in df.columns if col not in column_mappings[name]),
            **column_mappings[name],
        )

    return Star(read_snapshot_table)


def _rebuild_from_live_silver(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, dict[str, Any]]:
    warehouse = Warehouse.scratch(spark)
    silver = read_table(spark, data_dir, "silver_flights")
    return warehouse, rebuild_star(
        warehouse, silver, derive_flights_from_live_silver(silver), RunLog(warehouse)
    )


def star_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from silver alone and return the keys and main measures of each fact row."""
    warehouse, _ = _rebuild_from_live_silver(spark, data_dir)
    return warehouse.read("snapshot_fact_flight").select(
        "flight_key",
        "date_key",
        "airline_key",
        "origin_airport_key",
        "destination_airport_key",
        "route_key",
        "crs_dep_time",
        "arr_time",
        "dep_delay",
        "arr_delay",
        "carrier_delay",
        "cancelled",
        "delay_flag",
    )


def star_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from silver alone and return its row counts and integrity metrics as a single row."""
    _, metrics = _rebuild_from_live_silver(spark, data_dir)
    return create_local_df(spark, [metrics], STAR_METRICS_SCHEMA)


def dim_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension with every day in the silver table's flight date range."""
    return rebuild_calendar(
        Warehouse.scratch(spark), read_table(spark, data_dir, "silver_flights")
    )


def dim_airline_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the airline dimension from silver, with sequential surrogate keys independent of row order."""
    return AIRLINES.rebuild(
        Warehouse.scratch(spark), read_table(spark, data_dir, "silver_flights")
    )


def dim_airport_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the airport dimension from silver origins and destinations, with sequential surrogate keys."""
    return AIRPORTS.rebuild(
        Warehouse.scratch(spark), read_table(spark, data_dir, "silver_flights")
    )


def dim_route_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the directional route dimension from silver, with sequential surrogate keys."""
    return ROUTES.rebuild(
        Warehouse.scratch(spark), read_table(spark, data_dir, "silver_flights")
    )
