"""Airline, airport, route and time filters that can be applied to any dashboard query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.star import DIMENSION_ROLES, Star, get_roles_for_columns

# Maps each slicer to the flight attribute it filters and an optional scalar request field used as a fallback.
SLICERS = {
    "years": ("year", "year"),
    "quarters": ("quarter", "quarter"),
    "months": ("month", "month"),
    "weekdays": ("day_of_week", None),
    "departure_hours": ("departure_hour", None),
    "airlines": ("reporting_airline", "airline"),
    "origins": ("origin_airport_code", "origin"),
    "destinations": ("dest_airport_code", "destination"),
    "routes": ("route_code", None),
}
_ATTRIBUTES = {name: attribute for name, (attribute, _) in SLICERS.items()} | {
    "month_names": "month_name",
    "day_names": "day_name",
}


@dataclass(frozen=True)
class Slice:
    """Flight filter criteria. A flight must match one value in every non-empty list."""

    years: Sequence[int] = ()
    quarters: Sequence[int] = ()
    months: Sequence[int] = ()
    weekdays: Sequence[int] = ()
    departure_hours: Sequence[int] = ()
    airlines: Sequence[str] = ()
    origins: Sequence[str] = ()
    destinations: Sequence[str] = ()
    routes: Sequence[str] = ()
    month_names: Sequence[str] = ()
    day_names: Sequence[str] = ()

    @classmethod
    def from_request(cls, request: Mapping[str, Any]) -> Slice:
        """Build a slice from a dashboard request. A non-empty list takes precedence over its scalar field."""
        filters = {}
        for name, (_, scalar_field) in SLICERS.items():
            scalar_value = request.get(scalar_field)
            filters[name] = tuple(
                request.get(name) or (() if scalar_value is None else (scalar_value,))
            )
        return cls(**filters)

    @property
    def conditions(self) -> dict[str, list[Any]]:
        """The allowed values for each filtered flight attribute."""
        return {
            attribute: list(values)
            for name, attribute in _ATTRIBUTES.items()
            if (values := getattr(self, name))
        }

    def apply(self, flights: DataFrame) -> DataFrame:
        """Filter `flights` to rows that match all conditions. Null values never match a filter."""
        for attribute, values in self.conditions.items():
            flights = flights.filter(F.col(attribute).isin(values))
        return flights

    def of(self, star: Star, *role_names: str) -> DataFrame:
        """Return filtered flights joined to the given dimension roles. Other roles are joined only for filtering."""
        filter_only_roles = [
            name
            for name in get_roles_for_columns(*self.conditions)
            if name not in role_names
        ]
        return self.apply(star.flights(*role_names, *filter_only_roles)).drop(
            *(
                column
                for name in filter_only_roles
                for column in DIMENSION_ROLES[name].columns
            )
        )

    def read(self, spark: SparkSession, data_dir: str, *role_names: str) -> DataFrame:
        return self.of(Star.at(spark, data_dir), *role_names)


ALL_FLIGHTS = Slice()
