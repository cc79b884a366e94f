"""Tests for selections and stored cubes, using a star schema small enough to verify every metric by hand."""

from datetime import date
from inspect import signature

import pytest

from skyledger.analytics.cubes import dashboard_leaderboards, read_stored_cubes
from skyledger.analytics.dashboard import PAGES, serve_dashboard
from skyledger.analytics.network import route_airline_comparison
from skyledger.analytics.overview import executive_kpis
from skyledger.analytics.selection import ALL_FLIGHTS, Slice
from skyledger.analytics.slicing import (
    filtered_airline_comparison,
    filtered_flight_records,
)
from skyledger.catalog import find_queries
from skyledger.cli import main
from skyledger.sources.star import STAR_TABLES, Star
from skyledger.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    date_rows,
    fact_row,
    create_table_df,
    seen_after_each_commit,
    small_dimensions,
    stop_before_commit,
    write_tables,
)

ZZ, YY, OUT, BACK, MARCH, APRIL = 1, 2, 1, 2, 0, 1
# Each tuple is (airline key, route key, date key, arrival delay). A delay of None marks a cancelled flight.
FLIGHTS = [
    (ZZ, OUT, MARCH, 30),
    (YY, OUT, MARCH, 20),
    (ZZ, OUT, MARCH, -10),
    (YY, BACK, MARCH, 60),
    (ZZ, BACK, APRIL, 15),
    (ZZ, BACK, APRIL, 0),
    (ZZ, BACK, APRIL, 5),
    (ZZ, BACK, APRIL, None),
]


def fact(key, airline, route, day, delay):
    is_delayed = delay is not None and delay >= 15
    causes = (
        {"carrier_delay_minutes": delay - 5.0, "weather_delay_minutes": 5.0}
        if is_delayed
        else {}
    )
    outcome = {
        "arrival_delay_minutes": delay,
        "arr_del15": float(is_delayed),
        "cancelled": int(delay is None),
    }
    return fact_row(
        key,
        airline_key=airline,
        route_key=route,
        date_key=day,
        departure_hour=8,
        **outcome,
        **causes,
    )


def write_star(output_dir, keys=range(len(FLIGHTS))):
    tables = small_dimensions() | {"dim_date": date_rows(date(2024, 3, 31), 2)}
    tables["dim_airline"].append({"airline_key": YY, "reporting_airline": "YY"})
    tables["dim_route"].append(
        tables["dim_route"][0] | {"route_key": BACK, "route_code": "BBB-AAA"}
    )
    return write_tables(
        output_dir, fact_flight=[fact(key, *FLIGHTS[key]) for key in keys], **tables
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_star(tmp_path_factory.mktemp("star"))


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_executive_kpis_filter_by_airline_and_month(spark, data_dir):
    kpis = executive_kpis(spark, data_dir, Slice(airlines=["ZZ"], months=[4])).first()
    assert (kpis.total_flights, kpis.arr_delay_rate, kpis.avg_arrival_delay_signed) == (
        4,
        33.33,
        6.67,
    )


def test_selection_matches_prefiltered_star_schema(spark, data_dir, tmp_path):
    filtered_dir = write_star(tmp_path, range(4, 8))
    selection = Slice(
        airlines=["ZZ"], routes=["BBB-AAA"], years=[2024], origins=["AAA"]
    )
    queries = find_queries().values()
    filterable_queries = [
        query
        for query in queries
        if getattr(signature(query).parameters.get("selection"), "default", None)
        is ALL_FLIGHTS
    ]
    assert len(filterable_queries) >= 25
    for query in filterable_queries:
        assert_same_rows(
            query(spark, data_dir, selection=selection), query(spark, filtered_dir)
        )


def test_airline_comparisons_filter_by_route(spark, data_dir):
    columns = (
        "reporting_airline",
        "total_flights",
        "delay_rate",
        "avg_arrival_delay",
        "cancel_rate",
    )
    expected = [("YY", 1, 100, 60, 0), ("ZZ", 4, 33.33, 6.67, 25)]
    selection = Slice(routes=["BBB-AAA"])
    assert (
        collect_sorted_rows(
            route_airline_comparison(spark, data_dir, selection), *columns
        )
        == expected
    )
    comparison_df = filtered_airline_comparison(spark, data_dir, selection)
    assert (
        collect_sorted_rows(comparison_df.filter("dimension = 'route'"), *columns)
        == expected
    )
    assert collect_sorted_rows(
        comparison_df.filter("dimension != 'route'"),
        "member",
        "rank_no",
        "reporting_airline",
    ) == [
        ("8", 1, "YY"),
        ("8", 2, "ZZ"),
        ("April", 1, "ZZ"),
        ("March", 1, "YY"),
        ("Monday", 1, "ZZ"),
        ("Sunday", 1, "YY"),
    ]


def test_record_numbering_and_limit_apply_across_airlines(spark, data_dir):
    march = Slice(months=[3])
    delayed_df = filtered_flight_records(spark, data_dir, march)
    assert collect_sorted_rows(delayed_df, "record_no", "flight_key") == [
        (1, 0),
        (2, 1),
        (3, 3),
    ]
    limited_df = filtered_flight_records(
        spark, data_dir, march, only_delayed=False, first=3
    )
    assert collect_sorted_rows(
        limited_df, "record_no", "flight_key", "reporting_airline"
    ) == [(1, 0, "ZZ"), (2, 1, "YY"), (3, 2, "ZZ")]


def test_cli_passes_selection_and_parameters_to_query(spark, data_dir, tmp_path):
    options = [
        "--routes",
        "BBB-AAA",
        "--months",
        "3",
        "4",
        "--set",
        "only_delayed=false",
        "--set",
        "first=3",
    ]
    assert (
        main(
            [
                "query",
                "filtered_flight_records",
                "--data",
                data_dir,
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "flight_key"
    ) == [(3,), (4,), (5,)]
    assert (
        main(
            [
                "query",
                "airline_scorecard",
                "--data",
                data_dir,
                "--set",
                "rank_by=cancel_rate",
            ]
        )
        == 0
    )
    assert (
        main(["query", "warehouse_validation", "--data", data_dir, "--years", "2024"])
        == 1
    )


def test_stored_cubes_serve_metrics_without_reading_fact_table(spark, data_dir, capsys):
    warehouse = Warehouse.copy_of(spark, data_dir, *STAR_TABLES)
    assert serve_dashboard(warehouse, Star.at(spark, data_dir)).is_fresh
    dashboard = serve_dashboard(
        warehouse, Star(lambda name: pytest.fail(f"{name} was read"))
    )
    assert not dashboard.is_fresh and all(dashboard.page(page) for page in PAGES)
    causes = dashboard.page("causes")["delay_causes"].filter("delay_minutes > 0")
    assert collect_sorted_rows(
        causes, "rank_no", "cause", "delay_minutes", "share_pct"
    ) == [(1, "Carrier Delay", 105, 84), (2, "Weather Delay", 20, 16)]
    assert collect_sorted_rows(dashboard.page("time")["rollup_hierarchy"], "*") == [
        (2024, 1, 3, "March", 4, 4, 75, 25, 110),
        (2024, 2, 4, "April", 4, 3, 33.33, 6.67, 20),
    ]
    leaderboards = dashboard_leaderboards(spark, warehouse.root)
    assert collect_sorted_rows(leaderboards, "*") == [
        ("airline_burden", 1, "YY", 80),
        ("airline_burden", 2, "ZZ", 50),
    ]
    assert all("/cube_" in file for file in leaderboards.inputFiles())
    assert main(["dashboard", "airlines", "--data", warehouse.root]) == 0
    assert "airline_performance (stored)" in capsys.readouterr().out


def test_refresh_is_atomic_and_falls_back_to_previous_cubes_on_failure(spark, data_dir):
    def get_flight_counts(cubes):
        totals = (
            cubes[name].groupBy().sum("total_flights").first()[0]
            for name in ("kpis", "monthly_trend", "hourly_patterns")
        )
        return {*totals, cubes["flights_flat"].count()}

    warehouse = Warehouse.copy_of(spark, data_dir, *STAR_TABLES)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        serve_dashboard(warehouse, Star.at(spark, f"{data_dir}/nowhere"))
    serve_dashboard(warehouse, Star(warehouse.read))
    warehouse.table("fact_flight").append(
        create_table_df(spark, "fact_flight", [fact(8, *FLIGHTS[0])])
    )
    with stop_before_commit("cube_hourly_patterns"):
        fallback = serve_dashboard(warehouse, Star(warehouse.read), force=True)
    assert not fallback.is_fresh and "stopped for the test" in fallback.error
    assert (
        get_flight_counts(fallback.cubes)
        == get_flight_counts(read_stored_cubes(warehouse))
        == {8}
    )
    with seen_after_each_commit(
        lambda: get_flight_counts(read_stored_cubes(warehouse))
    ) as counts_per_commit:
        assert serve_dashboard(warehouse, Star(warehouse.read), force=True).is_fresh
    assert counts_per_commit == [{9}]
