"""Upsert the live dimension tables from silver. A member's surrogate key never changes.

Each `merge_` function reduces silver to one row per member before any shuffle, and returns the full updated
dimension. Merges are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.etl.increments import LAST_ID
from skyledger.functions.periods import calendar_attributes
from skyledger.operators.frames import aggregate, aggregate_by_each, project, union_all
from skyledger.operators.ranking import get_or_generate_surrogate_key
from skyledger.session import collect_totals, run_concurrently
from skyledger.sources.storage import materialize, temporary_folder
from skyledger.sources.tables import Warehouse

# Airport dimension column -> silver column name without its `origin_` or `destination_` prefix.
AIRPORT_ATTRIBUTES = {
    "airport_id": "airport_id",
    "airport_sequence_id": "airport_seq_id",
    "city_market_id": "city_market_id",
    "airport_code": "airport_code",
    "city_name": "city",
    "state_code": "state",
    "state_fips": "state_fips",
    "state_name": "state_name",
    "world_area_code": "wac",
}
_AIRPORT_MUTABLE_COLUMNS = ("airport_code", "city_name", "state_code")
_AIRPORT_IMMUTABLE_COLUMNS = (
    "airport_sequence_id",
    "city_market_id",
    "state_fips",
    "state_name",
    "world_area_code",
)
_AIRLINE_MUTABLE_COLUMNS = ("dot_id_reporting_airline", "iata_code_reporting_airline")


def get_airport_column_mapping(endpoint: str) -> dict[str, str]:
    """Map each airport attribute to its silver column for the given endpoint (`origin` or `destination`)."""
    return {
        attribute: f"{endpoint}_{column}"
        for attribute, column in AIRPORT_ATTRIBUTES.items()
    }


def build_key_lookup(
    dimension_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return one surrogate key per natural key, so duplicate dimension rows can't cause join fan-out."""
    return aggregate(
        dimension_df, natural_key, **{surrogate_key: f"min({surrogate_key})"}
    )


def get_max_surrogate_keys(warehouse: Warehouse) -> dict[str, int]:
    """Return each dimension's maximum key across all tables, so new members never reuse an orphaned foreign key.

    Loads only assign existing dimension keys to facts, so the fact table is scanned only until the upserts have
    recorded its high-water marks in table metadata.
    """
    recorded_max_keys = {
        name: warehouse.table(f"dim_{name}").note(LAST_ID)
        for name in ("airline", "airport", "route")
    }
    tables = [f"dim_{name}" for name in recorded_max_keys] + ["fact_flight"] * (
        None in recorded_max_keys.values()
    )
    scanned_max_keys = collect_totals(
        aggregate(
            union_all(map(warehouse.read, tables), fill_missing=True),
            airline="greatest(max(airline_key), 0)",
            airport="greatest(max(airport_key), max(origin_airport_key), max(destination_airport_key), 0)",
            route="greatest(max(route_key), 0)",
        )
    )
    return {
        name: max(scanned_max_keys[name], recorded_max_keys[name] or 0)
        for name in recorded_max_keys
    }


def build_new_date_rows(existing_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Build rows for the flight dates missing from the date dimension."""
    new_dates_df = (
        project(silver_df, full_date="flight_date")
        .distinct()
        .join(existing_df, "full_date", "left_anti")
    )
    return project(new_dates_df, **calendar_attributes("full_date"))


def merge_dates(existing_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    return existing_df.unionByName(build_new_date_rows(existing_df, silver_df))


def _get_first_and_last_attributes(
    source_df: DataFrame, natural_key: str, attributes: tuple[str, ...]
) -> DataFrame:
    """Return the `first` and `last` attribute values per natural key, ordered by (silver_id, side).

    A hash aggregate first reduces flights to distinct attribute combinations, which avoids sorting every row.
    """
    variants_df = aggregate(
        source_df,
        natural_key,
        *attributes,
        "side",
        earliest="min(silver_id)",
        latest="max(silver_id)",
    )
    attribute_struct = f"struct({', '.join(attributes)})"
    return aggregate(
        variants_df,
        natural_key,
        first=f"min_by({attribute_struct}, struct(earliest, side))",
        last=f"max_by({attribute_struct}, struct(latest, side))",
    )


def _merge_dimension(
    existing_df: DataFrame,
    source_df: DataFrame,
    surrogate_key: str,
    natural_key: str,
    max_key: int,
    updated: tuple[str, ...] = (),
    fixed: tuple[str, ...] = (),
) -> DataFrame:
    """Upsert members: `updated` columns come from the latest source row, `fixed` ones from the first on insert."""
    return project(
        existing_df.join(
            _get_first_and_last_attributes(source_df, natural_key, updated + fixed),
            natural_key,
            "full",
        ),
        natural_key,
        **{
            surrogate_key: get_or_generate_surrogate_key(
                surrogate_key, natural_key, max_key
            )
        },
        **{
            name: f"IF({surrogate_key} IS NULL, first.{name}, {name})" for name in fixed
        },
        **{name: f"IF(last IS NULL, {name}, last.{name})" for name in updated},
    )


def merge_airlines(
    existing_df: DataFrame, silver_df: DataFrame, max_key: int
) -> DataFrame:
    """Merge airlines, taking the DOT id and IATA code from the most recently loaded flight."""
    source_df = project(silver_df, "*", side="0")
    return _merge_dimension(
        existing_df,
        source_df,
        "airline_key",
        "reporting_airline",
        max_key,
        updated=_AIRLINE_MUTABLE_COLUMNS,
    )


def merge_airports(
    existing_df: DataFrame, silver_df: DataFrame, max_key: int
) -> DataFrame:
    """Merge airports, keeping the latest code, city and state. Within a flight, origin sorts before destination."""
    origins_df, destinations_df = (
        project(
            silver_df,
            "silver_id",
            side=str(side),
            **get_airport_column_mapping(endpoint),
        )
        for side, endpoint in enumerate(("origin", "destination"))
    )
    source_df = origins_df.union(destinations_df)
    return _merge_dimension(
        existing_df,
        source_df,
        "airport_key",
        "airport_id",
        max_key,
        _AIRPORT_MUTABLE_COLUMNS,
        _AIRPORT_IMMUTABLE_COLUMNS,
    )


def merge_routes(
    existing_df: DataFrame, silver_df: DataFrame, airports_df: DataFrame, max_key: int
) -> DataFrame:
    """Insert new routes with the airport keys of their first flight. Existing routes are never updated."""
    id_columns = ("origin_airport_id", "destination_airport_id")
    source_df = aggregate(
        silver_df, "route_code", *id_columns, silver_id="min(silver_id)"
    )
    airport_keys_df = build_key_lookup(airports_df, "airport_id", "airport_key")
    for endpoint in ("origin", "destination"):
        source_df = source_df.join(
            airport_keys_df.toDF(f"{endpoint}_airport_id", f"{endpoint}_airport_key"),
            f"{endpoint}_airport_id",
        )
    key_columns = ("origin_airport_key", "destination_airport_key")
    return _merge_dimension(
        existing_df,
        project(source_df, "*", side="0"),
        "route_key",
        "route_code",
        max_key,
        fixed=key_columns,
    )


def upsert_dates(warehouse: Warehouse, silver_df: DataFrame) -> DataFrame:
    date_table = warehouse.table("dim_date")
    return date_table.overwrite(
        merge_dates(date_table.read(), silver_df).hint("rebalance")
    )


def upsert_airlines(
    warehouse: Warehouse, silver_df: DataFrame, max_keys: dict[str, int]
) -> DataFrame:
    airline_table = warehouse.table("dim_airline")
    return airline_table.overwrite(
        merge_airlines(airline_table.read(), silver_df, max_keys["airline"]),
        {LAST_ID: max_keys["airline"]},
    )


def upsert_airports(
    warehouse: Warehouse, silver_df: DataFrame, max_keys: dict[str, int]
) -> DataFrame:
    airport_table = warehouse.table("dim_airport")
    return airport_table.overwrite(
        merge_airports(airport_table.read(), silver_df, max_keys["airport"]),
        {LAST_ID: max_keys["airport"]},
    )


def upsert_airports_and_routes(
    warehouse: Warehouse, silver_df: DataFrame, max_keys: dict[str, int]
) -> DataFrame:
    """Upsert airports before routes, so an interrupted run can't leave a route referencing a missing airport."""
    airports_df = upsert_airports(warehouse, silver_df, max_keys)
    route_table = warehouse.table("dim_route")
    return route_table.overwrite(
        merge_routes(route_table.read(), silver_df, airports_df, max_keys["route"]),
        {LAST_ID: max_keys["route"]},
    )


def _reduce_to_dimension_inputs(silver_df: DataFrame) -> DataFrame:
    """Reduce silver to its dates and the first and last flight per set of airline, route and airport attributes."""
    airport_columns = (
        column
        for endpoint in ("origin", "destination")
        for column in get_airport_column_mapping(endpoint).values()
    )
    service_columns = (
        "reporting_airline",
        *_AIRLINE_MUTABLE_COLUMNS,
        "route_code",
        *airport_columns,
    )
    boundary_ids = "array_distinct(array(min(silver_id), max(silver_id)))"
    grouped_df = aggregate_by_each(
        silver_df,
        {"date": ["flight_date"], "service": service_columns},
        ids=boundary_ids,
    )
    return project(grouped_df, "*", silver_id="explode(ids)").drop("ids")


def upsert_dimensions(warehouse: Warehouse, silver_df: DataFrame) -> None:
    """Upsert all four dimensions from a single scan of the given silver rows."""
    with temporary_folder(warehouse.spark, "dimensions") as scratch_dir:
        max_keys, inputs_df = run_concurrently(
            warehouse.spark,
            [
                lambda: get_max_surrogate_keys(warehouse),
                lambda: materialize(
                    _reduce_to_dimension_inputs(silver_df), "mentions", scratch_dir
                ),
            ],
        )
        services_df = inputs_df.filter("grouped_by = 'service'")
        run_concurrently(
            warehouse.spark,
            [
                lambda: upsert_airports_and_routes(warehouse, services_df, max_keys),
                lambda: upsert_airlines(warehouse, services_df, max_keys),
                lambda: upsert_dates(
                    warehouse, inputs_df.filter("grouped_by = 'date'")
                ),
            ],
        )


def _with_previous_key(
    after_df: DataFrame, before_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    previous_keys_df = project(
        before_df, natural_key, surrogate_key, previous_key=surrogate_key
    )
    attributes = [
        column
        for column in after_df.columns
        if column not in (natural_key, surrogate_key)
    ]
    return after_df.join(previous_keys_df, [natural_key, surrogate_key], "left").select(
        natural_key, surrogate_key, "previous_key", *attributes
    )


def dim_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver's dates into a copy of the date dimension and return it with inserted rows flagged `is_new`."""
    warehouse = Warehouse.copy_of(spark, data_dir, "silver_flights", "dim_date")
    before_df = project(
        warehouse.read("dim_date"), "full_date", "date_key", is_new="false"
    )
    after_df = upsert_dates(warehouse, warehouse.read("silver_flights"))
    return after_df.join(before_df, ["full_date", "date_key"], "left").fillna(
        {"is_new": True}
    )


def dim_airline_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver into a copy of the airline dimension and return it with each row's previous key."""
    warehouse = Warehouse.copy_of(spark, data_dir, "silver_flights", "dim_airline")
    before_df = warehouse.read("dim_airline")
    after_df = upsert_airlines(
        warehouse, warehouse.read("silver_flights"), get_max_surrogate_keys(warehouse)
    )
    return _with_previous_key(after_df, before_df, "reporting_airline", "airline_key")


def dim_airport_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver into a copy of the airport dimension and return it with each row's previous key."""
    warehouse = Warehouse.copy_of(spark, data_dir, "silver_flights", "dim_airport")
    before_df = warehouse.read("dim_airport")
    after_df = upsert_airports(
        warehouse, warehouse.read("silver_flights"), get_max_surrogate_keys(warehouse)
    )
    return _with_previous_key(after_df, before_df, "airport_id", "airport_key")


def dim_route_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new silver routes into a copy of the route dimension and return it with airport keys resolved to ids."""
    warehouse = Warehouse.copy_of(
        spark, data_dir, "silver_flights", "dim_airport", "dim_route"
    )
    before_df = warehouse.read("dim_route")
    after_df = upsert_airports_and_routes(
        warehouse, warehouse.read("silver_flights"), get_max_surrogate_keys(warehouse)
    )
    airport_ids_df = warehouse.read("dim_airport").select("airport_key", "airport_id")
    for endpoint in ("origin", "destination"):
        join_key = f"{endpoint}_airport_key"
        after_df = after_df.join(
            airport_ids_df.toDF(join_key, f"{endpoint}_airport_id"), join_key, "left"
        ).drop(join_key)
    return _with_previous_key(after_df, before_df, "route_code", "route_key")
