"""Tests that every query expressible in SQL matches DuckDB on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from skyledger.analytics import check_sql as analytics_sql
from skyledger.catalog import find_queries
from tests.support import query_duckdb, assert_same_rows

QUERIES = find_queries()


def get_reference_sql(query_name, suffix="SQL"):
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(
        import_module(f"{package}.check_sql"), f"{query_name.upper()}_{suffix}", None
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries by name. They run concurrently as wait time dominates on small data."""
    query_names = (
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(
        results[name].result(), query_duckdb(data_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "olap_cube_refresh",
        "dashboard_leaderboards",
        "dashboard_cube_serving",
        "airline_route_risk",
    ],
)
def test_query_with_volume_threshold_matches_reference_sql_on_large_data(
    spark, large_dir, name
):
    assert_same_rows(
        QUERIES[name](spark, large_dir),
        query_duckdb(large_dir, get_reference_sql(name)),
    )


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("dim_airline_upsert", "dim_airline", "airline_key"),
        ("dim_airport_upsert", "dim_airport", "airport_key"),
        ("dim_route_insert_new", "dim_route", "route_key"),
        ("held_flight_release", "fact_flight", "flight_key"),
    ],
)
def test_load_preserves_existing_keys_and_assigns_higher_keys_to_new_rows(
    results, data_dir, name, table, key
):
    result = results[name].result()
    assert_same_rows(
        result.drop_columns(key),
        query_duckdb(data_dir, get_reference_sql(name, "WITHOUT_KEYS")),
    )
    max_existing_key = max(
        query_duckdb(data_dir, f"SELECT {key} FROM {table}")[key].to_pylist(), default=0
    )
    rows = result.to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    for row in rows:
        assert (
            row[key] > max_existing_key
            if row.get("previous_key") is None
            else row[key] == row["previous_key"]
        )


def test_distinct_counts_are_exact_within_sketch_capacity(spark, data_dir):
    estimates = QUERIES["approx_distinct_counts"](spark, data_dir)
    assert_same_rows(
        estimates, query_duckdb(data_dir, analytics_sql.EXACT_DISTINCT_COUNTS)
    )
