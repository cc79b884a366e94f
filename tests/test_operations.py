"""Tests for the operational analyses on inputs that span block and batch boundaries."""

import pytest

from skyledger.operations import check_sql
from skyledger.operations.connections import missed_connection_risk
from skyledger.operations.influence import airport_delay_influence
from skyledger.operations.rotations import find_delay_chains, build_legs
from skyledger.session import session_settings
from skyledger.sources.star import read_flights
from tests.support import (
    query_duckdb,
    assert_same_rows,
    fact_row,
    small_dimensions,
    write_tables,
)
from tests.test_operators import solved_pagerank


def test_delay_chain_spans_multiple_blocks(spark, tmp_path):
    leg_fields = {
        "tail_number": "N1",
        "scheduled_departure_time": "23:59",
        "destination_airport_key": 1,
    }
    delay_fields = {"arrival_delay_minutes": 5.0, "late_aircraft_delay_minutes": 2.0}
    facts = [
        fact_row(500 - day, date_key=day, **leg_fields, **delay_fields)
        for day in range(100)
    ]
    flights = read_flights(
        spark,
        write_tables(tmp_path, fact_flight=facts, **small_dimensions(days=100)),
        "date",
    )
    assert sorted(map(tuple, find_delay_chains(build_legs(flights)).collect())) == [
        (500 - depth, 500, depth, 100, 198.0) for depth in reversed(range(100))
    ]


def test_delay_chains_are_independent_of_block_size(spark, awkward_dir):
    chains = find_delay_chains(
        build_legs(read_flights(spark, awkward_dir, "date")), block_days=1
    )
    assert_same_rows(
        chains, query_duckdb(awkward_dir, check_sql.DELAY_PROPAGATION_CHAINS_SQL)
    )


def test_connections_are_counted_across_arrow_batches(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        connection_risk = missed_connection_risk(spark, awkward_dir).toArrow()
    assert sum(connection_risk["connections"].to_pylist()) > 500
    assert_same_rows(
        connection_risk, query_duckdb(awkward_dir, check_sql.MISSED_CONNECTION_RISK_SQL)
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_influence_matches_pagerank_on_reversed_delay_graph(spark, request, data):
    data_dir = request.getfixturevalue(data)
    flows = query_duckdb(data_dir, check_sql.DELAY_MINUTES_BETWEEN_AIRPORTS).to_pylist()
    airports = airport_delay_influence(spark, data_dir).collect()
    expected = solved_pagerank(
        [(flow["dest_id"], flow["origin_id"], flow["minutes"]) for flow in flows], 0.85
    )
    assert {
        airport.airport_id: airport.influence for airport in airports
    } == pytest.approx(expected, abs=1e-10)
    for airport in airports:
        assert airport.exported_minutes == sum(
            f["minutes"] for f in flows if f["origin_id"] == airport.airport_id
        )
        assert airport.imported_minutes == sum(
            f["minutes"] for f in flows if f["dest_id"] == airport.airport_id
        )


def test_influence_is_empty_without_delays(spark, empty_dir):
    assert airport_delay_influence(spark, empty_dir).count() == 0
