"""Read the star schema, joining the flight fact table to the dimensions that a query needs.

These joins use no broadcast hints. Spark broadcasts a dimension that fits within
`spark.sql.autoBroadcastJoinThreshold`, and otherwise uses a shuffle join with adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import aggregate, project
from skyledger.schemas import BY_DATE_BLOCK
from skyledger.sources.tables import Warehouse

DIMENSION_TABLES = ("dim_date", "dim_airline", "dim_airport", "dim_route")
STAR_TABLES = ("fact_flight", *DIMENSION_TABLES)

# Temp view names are shared by all threads of a session, which may be querying different star schemas.
_TEMP_VIEW_LOCK = RLock()


@dataclass(frozen=True)
class DimensionRole:
    """One of the five foreign key relationships between the flight fact table and its dimensions."""

    table: str
    primary_key: str
    foreign_key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> set[str]:
        return {attribute.split()[-1] for attribute in self.attributes}


def _airport_role(foreign_key: str, prefix: str) -> DimensionRole:
    attributes = ("airport_id", "airport_code", "city_name", "state_code")
    return DimensionRole(
        "dim_airport",
        "airport_key",
        foreign_key,
        tuple(f"{name} AS {prefix}_{name}" for name in attributes),
    )


_CALENDAR_COLUMNS = (
    "year",
    "quarter",
    "month",
    "month_name",
    "day_of_month",
    "day_of_week",
    "day_name",
    "is_weekend",
)

DIMENSION_ROLES = {
    "date": DimensionRole(
        "dim_date",
        "date_key",
        "date_key",
        ("full_date AS flight_date", *_CALENDAR_COLUMNS),
    ),
    "airline": DimensionRole(
        "dim_airline", "airline_key", "airline_key", ("reporting_airline",)
    ),
    "origin": _airport_role("origin_airport_key", "origin"),
    "dest": _airport_role("destination_airport_key", "dest"),
    "route": DimensionRole("dim_route", "route_key", "route_key", ("route_code",)),
}


class Star:
    """The fact table and its dimensions. `table` returns a table by name, loading each only once.

    If the fact table has its partition column, that column is added to the date dimension's join keys so that a filter
    on any date attribute enables partition pruning.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._stored = cache(read_table)
        self.table = cache(lambda name: self._stored(name).drop(BY_DATE_BLOCK.column))
        self._displaced_views: dict[str, Any] | None = None

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Star:
        """Load the star schema from a warehouse as of now, or from a folder of `<table>.parquet` exports."""
        return cls(
            partial(
                Warehouse(spark, data_dir).as_of_now().read_table_or_export,
                with_partition=True,
            )
        )

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_flight")

    def dimension(self, role_name: str) -> DataFrame:
        """Return a role's dimension attributes, with the primary key aliased to the fact table's foreign key."""
        role = DIMENSION_ROLES[role_name]
        return self.table(role.table).selectExpr(
            f"{role.primary_key} AS {role.foreign_key}", *role.attributes
        )

    def airport_codes(self) -> DataFrame:
        """Return one airport_code per airport_id, for labeling results computed by ID."""
        return aggregate(
            self.table("dim_airport"), "airport_id", airport_code="min(airport_code)"
        )

    def describe(self, df: DataFrame, *role_names: str) -> DataFrame:
        """Left join the roles' dimension attributes to `df`. Rows with unmatched keys get null attributes."""
        for name in role_names:
            df = df.join(
                self.dimension(name), DIMENSION_ROLES[name].foreign_key, "left"
            )
        return df

    def flights(self, *role_names: str) -> DataFrame:
        """Return one row per flight, enriched with the dimension attributes of the given roles."""
        fact_df = self._stored("fact_flight")
        partitioning = BY_DATE_BLOCK
        if "date" not in role_names or partitioning.column not in fact_df.columns:
            return self.describe(self.fact, *role_names)
        dates_df = project(
            self.dimension("date"),
            "*",
            **{partitioning.column: partitioning.expression},
        )
        joined_df = fact_df.join(
            dates_df, ["date_key", partitioning.column], "left"
        ).drop(partitioning.column)
        return self.describe(
            joined_df, *(name for name in role_names if name != "date")
        )

    @contextmanager
    def as_views(self, names: Sequence[str] = STAR_TABLES) -> Iterator[None]:
        """Register the tables as temp views until the outermost context exits, then restore any replaced views."""
        catalog = self.fact.sparkSession._jsparkSession.sessionState().catalog()
        with _TEMP_VIEW_LOCK:
            is_outermost = self._displaced_views is None
            previous_views = self._displaced_views = (
                {} if is_outermost else self._displaced_views
            )
            try:
                for name in (name for name in names if name not in previous_views):
                    df = self.table(name)
                    previous_views[name] = catalog.getRawTempView(name)
                    catalog.dropTempView(name)
                    df.createTempView(name)
                yield
            finally:
                if is_outermost:
                    self._displaced_views = None
                    for name, view in previous_views.items():
                        catalog.dropTempView(name)
                        if view.isDefined():
                            catalog.createTempView(name, view.get(), False)

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run a SQL query, registering the star schema tables it references as temp views."""
        with self.as_views([name for name in STAR_TABLES if name in query.lower()]):
            return self.fact.sparkSession.sql(query, parameters or None)


def get_roles_for_columns(*columns: str) -> list[str]:
    """Return the names of the dimension roles that provide any of the given columns."""
    return [
        name
        for name, role in DIMENSION_ROLES.items()
        if role.columns.intersection(columns)
    ]


def read_flights(spark: SparkSession, data_dir: str, *role_names: str) -> DataFrame:
    return Star.at(spark, data_dir).flights(*role_names)
