"""Tests for batch report execution and ad-hoc SQL validation."""

from functools import partial
from pathlib import Path

import pytest

from skyledger.reports.adhoc import QueryRejectedError, answer, guarded_select
from skyledger.reports.batch import busiest_airline_routes, run_reports
from skyledger.session import run_concurrently
from skyledger.sources.star import Star
from tests.support import column


@pytest.fixture
def star(spark, awkward_dir):
    return Star.at(spark, awkward_dir)


def test_batch_records_failed_reports_and_continues(star, warehouse, landing):
    scripts = {
        "3_last.sql": "SELECT * FROM all_routes",
        "0_view.sql": "CREATE OR REPLACE TEMP VIEW all_routes AS SELECT * FROM dim_route",
        "1_first.sql": "SELECT 1 AS one",
        "2_broken.sql": "SELECT nonsense",
        "2_raising.sql": "SELECT raise_error(route_code) IS NULL AS never FROM dim_route",
    }
    for name, text in {**scripts, "notes.txt": "not a report"}.items():
        (landing / name).write_text(text)
    results = run_reports(star, warehouse, landing)
    assert [
        (result.report_name, result.status, result.row_count) for result in results
    ] == [
        ("view", "SUCCESS", 0),
        ("first", "SUCCESS", 1),
        ("broken", "FAILED", None),
        ("raising", "FAILED", None),
        ("last", "SUCCESS", 5),
    ]
    assert "nonsense" in warehouse.read_report("report_batch")["reports"][2]["error"]
    assert column(warehouse.read("report_first"), "one") == [1]


def test_unreadable_table_fails_only_dependent_reports(
    spark, star, warehouse, tmp_path
):
    incomplete_star = Star(
        lambda name: (
            Star.at(spark, str(tmp_path)) if name == "dim_route" else star
        ).table(name)
    )
    failed_reports = [
        result.report_name
        for result in run_reports(incomplete_star, warehouse)
        if result.status == "FAILED"
    ]
    assert failed_reports == ["top_routes_by_delay"]


def test_busiest_airline_routes_filters_by_year(spark, awkward_dir):
    assert set(
        column(busiest_airline_routes(spark, awkward_dir, years=[2025]), "year")
    ) == {2025}


def test_concurrent_queries_on_different_star_schemas_are_isolated(
    spark, star, awkward_dir, empty_dir
):
    stars = [star, Star.at(spark, empty_dir)] * 20
    query = "SELECT * FROM fact_flight JOIN dim_date USING (date_key)"
    results = run_concurrently(
        spark, [partial(star_schema.sql, query) for star_schema in stars]
    )
    input_dirs = [
        {Path(file).parent.name for file in df.inputFiles()} for df in results
    ]
    assert input_dirs == [{Path(awkward_dir).name}, {Path(empty_dir).name}] * 20


def test_query_result_has_columns_rows_and_row_count(star):
    result = answer(
        star,
        """/* comments, CTEs, subqueries and a final semicolon are fine */
        WITH flown AS (SELECT airline_key FROM FACT_FLIGHT)
        SELECT airline_key, airline_key, 'drop table' FROM dim_airline WHERE airline_key NOT IN (SELECT 1)
            AND NOT EXISTS (SELECT * FROM flown WHERE flown.airline_key = dim_airline.airline_key);""",
    )
    assert result.columns == ["airline_key", "airline_key", "drop table"]
    assert (result.row_count, tuple(result.rows.first())) == (1, (9, 9, "drop table"))


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT tail_number AS identifier FROM fact_flight",
        "SELECT 'java_method(' AS reflect FROM dim_date -- these reflect(the) calendar",
        "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 3) SELECT * FROM n, range(2)",
        "SELECT part FROM dim_route LATERAL VIEW explode(split(route_code, '-')) AS part",
    ],
)
def test_allows_safe_identifiers_comments_and_generators(star, statement):
    assert guarded_select(star, statement).first()


def test_guarded_select_leaves_caller_temp_views_unchanged(spark, star):
    spark.range(3).createOrReplaceTempView("dim_route")
    spark.catalog.dropTempView("dim_airline")
    assert guarded_select(star, "SELECT * FROM dim_route, dim_airline").count() == 25
    assert spark.table("dim_route").count() == 3 and not spark.catalog.tableExists(
        "dim_airline"
    )
    spark.catalog.dropTempView("dim_route")


# Synthetic malicious statements. All must be rejected before execution.
@pytest.mark.parametrize(
    "statement",
    [
        "",
        "DROP VIEW other_view",
        "SET spark.sql.shuffle.partitions = 1",
        "CACHE TABLE copied AS SELECT * FROM dim_date",
        "SELECT 1; DROP VIEW other_view",
        "WITH d AS (SELECT * FROM dim_date) INSERT OVERWRITE DIRECTORY '{folder}/out' USING parquet SELECT * FROM d",
        "FROM dim_date INSERT INTO dim_date SELECT *",
        "SELECT * FROM other_view",
        "SELECT (SELECT max(id) FROM other_view) FROM dim_date",
        "WITH dim_date AS (SELECT * FROM parquet.`{data}/silver_flights.parquet`) SELECT * FROM dim_date",
        "SELECT `Reflect`('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT IDENTIFIER('ref' || 'lect')('java.util.UUID', 'randomUUID')",
        "SELECT TRANSFORM(year) USING 'cat' FROM dim_date",
        "SELECT '${{env:HOME}}'",
        "SELECT nope FROM parquet.`{data}/silver_flights.parquet`",
        "SELECT * FROM parquet.`{folder}/no such file`",
        "WITH other_view AS (SELECT * FROM other_view) SELECT * FROM other_view",
        "SELECT * FROM (WITH other_view AS (SELECT 1) SELECT 2), other_view",
        "SELECT * FROM IDENTIFIER('other' || '_view')",
        "SELECT * FROM IDENTIFIER('other_view')",
        "SELECT rank() OVER w FROM dim_date WINDOW w AS (ORDER BY java_method('java.util.UUID', 'randomUUID'))",
    ],
)
def test_rejects_statements_other_than_star_schema_selects(
    spark, star, awkward_dir, landing, statement
):
    spark.range(1).createOrReplaceTempView("other_view")
    with pytest.raises(QueryRejectedError):
        guarded_select(star, statement.format(folder=landing, data=awkward_dir))
    assert spark.catalog.tableExists("other_view") and not any(landing.iterdir())
