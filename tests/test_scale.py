"""Tests for query plan properties that matter at scale but are not visible in small test results."""

import re
from contextlib import contextmanager
from datetime import date

import pytest

from skyledger.analytics import risk
from skyledger.catalog import find_queries
from skyledger.mining import features
from skyledger.operators import merging
from skyledger.session import session_settings
from skyledger.sources import landing
from tests.support import query_duckdb, assert_same_rows, column
from tests.test_queries_against_sql import get_reference_sql

QUERIES = find_queries()
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "4000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark):
    """Capture the initial physical plan of every query executed in the block."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    spark.range(1).collect()
    baseline_id = iter_executions().next().executionId()
    plans = []
    with session_settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "4000",
        },
    ):
        yield plans
    executions_desc = iter_executions()
    while (execution := executions_desc.next()).executionId() > baseline_id:
        plans.append(
            execution.physicalPlanDescription().rpartition("== Initial Plan ==")[2]
        )


def get_scanned_columns(plans, folder):
    """Return the columns read by each file scan of the named folder."""
    scans = (
        line
        for plan in plans
        for line in plan.splitlines()
        if re.search(rf" paths\)\S*/{folder}\b", line)
    )
    return [
        re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2]) for scan in scans
    ]


def test_analysis_plans_avoid_cartesian_joins_and_row_level_python_udfs(
    spark, awkward_dir
):
    for name, query in QUERIES.items():
        if query.__module__.split(".")[1] in ("analytics", "operations"):
            assert not re.search(
                "Cartesian|NestedLoop|BatchEvalPython",
                get_physical_plan(query(spark, awkward_dir)),
            ), name


@pytest.mark.parametrize(
    "name",
    [
        "airport_delay_performance",
        "airline_time_drilldown",
        "time_rollup",
        "filtered_breakdowns",
        "risk_calculator",
        "route_airline_comparison",
    ],
)
def test_multiple_groupings_share_one_fact_table_scan(
    spark, awkward_dir, monkeypatch, name
):
    # Disable materialization so the underlying scan stays visible in the risk query plans.
    monkeypatch.setattr(risk, "materialize", lambda df, label: df)
    assert (
        get_physical_plan(QUERIES[name](spark, awkward_dir)).count(
            "fact_flight.parquet"
        )
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["worst_origin_airports"](spark, awkward_dir))
    scan = next(line for line in plan.splitlines() if "fact_flight" in line)
    assert (
        "ReadSchema: struct<origin_airport_key:bigint,departure_delay_minutes:double,dep_del15:double>"
        in scan
    )
    assert "EqualTo(arr_del15,1.0)" in get_physical_plan(
        QUERIES["delay_cause_totals"](spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "flights_flat",
        "filtered_kpis",
        "delay_outliers",
        "silver_quarantine",
        "star_full_rebuild",
        "flight_features",
        "bronze_lineage_rows",
        "risk_calculator",
        "stream_fact_load",
        "stream_silver_clean",
        "filtered_flight_records",
    ],
)
def test_results_match_reference_without_broadcast_joins(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(features, "MAX_BROADCAST_ROUTE_DAYS", 0)
    monkeypatch.setattr(landing, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(merging, "MAX_BROADCAST_KEYS", 0)
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = QUERIES[name](spark, awkward_dir)
        assert "Broadcast" not in get_physical_plan(result_df)
        assert_same_rows(result_df, query_duckdb(awkward_dir, get_reference_sql(name)))


def test_validation_scans_fact_table_twice_and_each_report_runs_one_query(
    spark, awkward_dir
):
    with plans_run(spark) as plans:
        QUERIES["warehouse_validation"](spark, awkward_dir)
    assert (len(plans), len(get_scanned_columns(plans, "fact_flight"))) == (1, 2)
    with plans_run(spark) as plans:
        QUERIES["report_batch_run"](spark, awkward_dir)
    assert sum("FileScan" in plan for plan in plans) == 10
