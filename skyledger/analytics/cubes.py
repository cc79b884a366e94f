"""Dashboard summary cubes: built from the star schema, persisted, and served from storage until refreshed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import measures as m
from skyledger.analytics.airlines import scorecard
from skyledger.analytics.causes import cause_shares
from skyledger.analytics.explorer import flatten, month_hierarchy
from skyledger.analytics.network import ARRIVAL_METRICS, DEPARTURE_METRICS
from skyledger.analytics.overview import headline_figures, trend_by_month
from skyledger.analytics.patterns import by_hour, by_weekday
from skyledger.functions.periods import YEAR_MONTH
from skyledger.operators.frames import aggregate_by_each, known, project, union_all
from skyledger.operators.ranking import top
from skyledger.session import run_concurrently
from skyledger.sources.star import DIMENSION_ROLES, Star
from skyledger.sources.storage import materialize, temporary_folder
from skyledger.sources.tables import StagedWrite, Table, Warehouse

# The airport and route cubes keep only the worst performers that meet a minimum flight count.
MIN_AIRPORT_FLIGHTS, AIRPORTS_KEPT = 1000, 25
MIN_ROUTE_FLIGHTS, ROUTES_KEPT = 2000, 30

FLAT_TABLE = "flights_flat"


def _airport_keys(end: str) -> tuple[str, ...]:
    return f"{end}_airport_code", f"{end}_city_name", f"{end}_state_code"


def _airport_label(end: str) -> str:
    return f"array_join(array({', '.join(_airport_keys(end))}), '|', '')"


def _build_airport_cube(
    end: str, figures: Mapping[str, str], cells: DataFrame
) -> DataFrame:
    keys = _airport_keys(end)
    count_column, _, rate_column, _ = figures
    airports = project(
        m.aggregate_measures(known(cells, keys[0]), *keys), *keys, **figures
    )
    busy_airports = airports.filter(f"{count_column} >= {MIN_AIRPORT_FLIGHTS}")
    return top(
        busy_airports, AIRPORTS_KEPT, F.desc(rate_column), F.expr(_airport_label(end))
    )


def _build_route_cube(cells: DataFrame) -> DataFrame:
    busy_routes = project(
        m.aggregate_by_non_null_keys(cells, "route_code").filter(
            f"n_flights >= {MIN_ROUTE_FLIGHTS}"
        ),
        "route_code",
        origin_code="IF(contains(route_code, '-'), substring_index(route_code, '-', 1), NULL)",
        dest_code="IF(contains(route_code, '-'), substr(route_code, instr(route_code, '-') + 1), NULL)",
        total_flights="n_flights",
        eligible_arrivals="n_arrivals",
        arr_delay_rate=m.KPI_DELAY_RATE,
        avg_arr_delay=m.KPI_MEAN_DELAY,
        total_delay_burden_minutes="burden_minutes",
    )
    return top(
        busy_routes, ROUTES_KEPT, F.desc("total_delay_burden_minutes"), "route_code"
    )


def _build_airline_month_cube(cells: DataFrame) -> DataFrame:
    keys = ("reporting_airline", "month", "month_name")
    return project(
        m.aggregate_by_non_null_keys(cells, *keys),
        *keys,
        total_flights="n_flights",
        delay_rate=m.KPI_DELAY_RATE,
    )


# The fact table is aggregated to these grains in one scan, before any join. Every cube rolls up one of them.
_GRAINS = {
    "airline_day": ("airline_key", "date_key"),
    "day_hour": ("date_key", "departure_hour"),
    "network": ("route_key", "origin_airport_key", "destination_airport_key"),
}
CUBES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "kpis": ("airline_day", headline_figures),
    "monthly_trend": ("airline_day", trend_by_month),
    "rollup_hierarchy": ("airline_day", month_hierarchy),
    "airline_performance": ("airline_day", scorecard),
    "pivot_data": ("airline_day", _build_airline_month_cube),
    "delay_causes": ("airline_day", cause_shares),
    "weekday_patterns": ("day_hour", by_weekday),
    "hourly_patterns": ("day_hour", by_hour),
    "routes": ("network", _build_route_cube),
    "origin_airports": (
        "network",
        partial(_build_airport_cube, "origin", DEPARTURE_METRICS),
    ),
    "dest_airports": ("network", partial(_build_airport_cube, "dest", ARRIVAL_METRICS)),
}

# Per-cube expressions for the index columns: member, flights and delay rate.
_CUBE_INDEX_COLUMNS = {
    "kpis": ("'all'", "total_flights", "arr_delay_rate"),
    "monthly_trend": (YEAR_MONTH, "total_flights", "delay_rate"),
    "airline_performance": ("reporting_airline", "total_flights", "delay_rate"),
    "weekday_patterns": ("day_name", "total_flights", "delay_rate"),
    "hourly_patterns": ("string(departure_hour)", "total_flights", "arr_delay_rate"),
    "pivot_data": (
        "concat(reporting_airline, '|', month_name)",
        "total_flights",
        "delay_rate",
    ),
    "routes": ("route_code", "total_flights", "arr_delay_rate"),
    "origin_airports": (
        _airport_label("origin"),
        "eligible_departures",
        "dep_delay_rate",
    ),
    "dest_airports": (_airport_label("dest"), "eligible_arrivals", "arr_delay_rate"),
}

# The dashboard's bar charts: source cube, measure to re-rank by, and row limit.
LEADERBOARDS = {
    "airline_burden": ("airline_performance", "total_delay_minutes_positive", 8),
    "origin_delay_rate": ("origin_airports", "dep_delay_rate", 10),
    "destination_delay_rate": ("dest_airports", "arr_delay_rate", 10),
    "route_delay_rate": ("routes", "arr_delay_rate", 10),
    "route_burden": ("routes", "total_delay_burden_minutes", 10),
}


def build_cubes(
    star: Star, scratch_dir: str | None = None
) -> Callable[[str], DataFrame]:
    """Scan the fact table once, and return a function that builds any cube from the materialized aggregates."""
    aggregates = aggregate_by_each(star.fact, _GRAINS, **m.BASE_AGGREGATES)
    cells = materialize(
        star.describe(aggregates, *DIMENSION_ROLES), "cube-cells", scratch_dir
    )

    def build_cube(name: str) -> DataFrame:
        grain, roll_up = CUBES[name]
        return roll_up(cells.filter(f"grouped_by = '{grain}'"))

    return build_cube


def read_stored_cubes(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the latest stored cubes and flat flight table by name, or an empty dict if any is missing."""
    snapshot = warehouse.as_of_now()
    tables = {name: snapshot.table(f"cube_{name}") for name in (FLAT_TABLE, *CUBES)}
    return (
        {name: table.read() for name, table in tables.items()}
        if all(map(Table.exists, tables.values()))
        else {}
    )


def refresh_cubes(warehouse: Warehouse, star: Star) -> dict[str, DataFrame]:
    """Rebuild the cubes and flat flight table and commit them atomically, so readers never see a partial refresh."""
    spark = warehouse.spark
    tables = {name: warehouse.table(f"cube_{name}") for name in (FLAT_TABLE, *CUBES)}

    def stage_cubes() -> list[StagedWrite]:
        with temporary_folder(spark, "cubes") as scratch_dir:
            build_cube = build_cubes(star, scratch_dir)
            return run_concurrently(
                spark,
                [
                    lambda name=name: tables[name].stage(build_cube(name))
                    for name in CUBES
                ],
            )

    flat_write, cube_writes = run_concurrently(
        spark, [lambda: tables[FLAT_TABLE].stage(flatten(star)), stage_cubes]
    )
    staged_writes = dict(zip(tables, [flat_write, *cube_writes]))
    warehouse.commit(
        *(tables[name].overwriting(write) for name, write in staged_writes.items())
    )
    return {name: write.rows for name, write in staged_writes.items()}


def load_cubes(
    warehouse: Warehouse, star: Star, force: bool = False
) -> dict[str, DataFrame]:
    """Return the stored cubes and flat flight table by name, rebuilding them if any is missing or `force` is set."""
    return ({} if force else read_stored_cubes(warehouse)) or refresh_cubes(
        warehouse, star
    )


def build_cube_index(
    cubes: Mapping[str, DataFrame],
    names: Sequence[str] = tuple(_CUBE_INDEX_COLUMNS),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Union the cubes that have a delay rate into one long-format table, including `extra_columns` where present."""
    projections = []
    for name in names:
        member, flights, rate = _CUBE_INDEX_COLUMNS[name]
        extras = {
            column: column for column in extra_columns if column in cubes[name].columns
        }
        projections.append(
            project(
                cubes[name],
                cube_name=f"'{name}'",
                member=member,
                flights=flights,
                delay_rate=rate,
                **extras,
            )
        )
    return union_all(projections, fill_missing=True)


def build_leaderboards(get_cube: Callable[[str], DataFrame]) -> DataFrame:
    """Build the top-N lists. Each ranks only its cube's rows, e.g. the worst rates among the highest-burden routes."""
    boards = []
    for board, (name, measure, limit) in LEADERBOARDS.items():
        scores = project(
            get_cube(name),
            board=f"'{board}'",
            member=_CUBE_INDEX_COLUMNS[name][0],
            score=measure,
        )
        boards.append(top(scores, limit, F.desc("score"), "member"))
    return union_all(boards).select("board", "rank_no", "member", "score")


def olap_cube_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store all cubes, and list their members as read back from storage."""
    return build_cube_index(
        load_cubes(Warehouse.scratch(spark), Star.at(spark, data_dir))
    )


def dashboard_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline, airport and route leaderboards for the bar charts, using stored cubes when available."""
    stored_cubes = read_stored_cubes(Warehouse(spark, data_dir))
    return build_leaderboards(
        stored_cubes.get if stored_cubes else build_cubes(Star.at(spark, data_dir))
    )
