"""Serve dashboard pages from the stored cubes, falling back to the previous set when a refresh fails."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.cubes import build_cube_index, refresh_cubes, read_stored_cubes
from skyledger.etl.facts import load_facts
from skyledger.operators.frames import project, union_all
from skyledger.sources.star import STAR_TABLES, Star
from skyledger.sources.storage import new_work_path
from skyledger.sources.tables import Warehouse

log = logging.getLogger(__name__)

# The cubes that each page shows.
PAGES = {
    "overview": ("kpis", "monthly_trend"),
    "airlines": ("airline_performance", "pivot_data"),
    "airports": ("origin_airports", "dest_airports"),
    "routes": ("routes",),
    "causes": ("delay_causes",),
    "time": ("rollup_hierarchy", "weekday_patterns", "hourly_patterns"),
}


@dataclass(frozen=True)
class Dashboard:
    """A set of cubes. `is_fresh` is true if this request rebuilt them, and `error` describes a failed refresh."""

    cubes: dict[str, DataFrame]
    is_fresh: bool
    error: str | None = None

    def page(self, name: str) -> dict[str, DataFrame]:
        return {cube: self.cubes[cube] for cube in PAGES[name]}


def serve_dashboard(warehouse: Warehouse, star: Star, force: bool = False) -> Dashboard:
    """Serve the stored cubes without reading the star schema, refreshing only if they are missing or `force` is set.

    If the refresh fails, fall back to the stored cubes and report the error. If there are none, re-raise it.
    """
    stored_cubes = read_stored_cubes(warehouse)
    if stored_cubes and not force:
        return Dashboard(stored_cubes, is_fresh=False)
    try:
        return Dashboard(refresh_cubes(warehouse, star), is_fresh=True)
    except Exception as error:
        if not stored_cubes:
            raise
        log.warning("Serving the earlier cubes, since the refresh failed: %s", error)
        return Dashboard(
            stored_cubes, is_fresh=False, error=f"{type(error).__name__}: {error}"
        )


def dashboard_cube_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from silver, then return the cached, fallback (unreadable star schema) and refreshed responses."""
    warehouse = Warehouse.copy_of(spark, data_dir, "silver_flights", *STAR_TABLES)
    serve_dashboard(warehouse, Star.at(spark, warehouse.root))
    load_facts(warehouse)
    updated_star = Star.at(spark, warehouse.root)
    unreadable_star = Star.at(spark, new_work_path(spark, "unreachable"))
    responses = {
        "cached": serve_dashboard(warehouse, updated_star),
        "fallback": serve_dashboard(warehouse, unreadable_star, force=True),
        "refreshed": serve_dashboard(warehouse, updated_star, force=True),
    }
    if not responses["refreshed"].is_fresh:
        raise RuntimeError(
            f"The cubes could not be refreshed: {responses['refreshed'].error}"
        )
    cube_names = ("kpis", "monthly_trend", "airline_performance", "routes")
    return union_all(
        project(
            build_cube_index(response.cubes, cube_names, ("origin_code", "dest_code")),
            f"'{request}' AS request_name",
            "*",
        )
        for request, response in responses.items()
    )
