"""End-to-end tests of pipeline runs through the CLI."""

from pathlib import Path

import pytest

from skyledger.cli import main
from skyledger.etl.snapshot_layers import refresh_snapshot_silver
from skyledger.etl.snapshot_star import (
    derive_flights_from_live_silver,
    rebuild_star,
    snapshot_as_star,
)
from skyledger.plans import incremental
from skyledger.plans.full_refresh import read_quality_history
from skyledger.sources.run_log import RunLog
from skyledger.sources.star import STAR_TABLES
from tests.support import (
    assert_same_rows,
    bronze_row,
    column,
    make_csv_text,
    fact_row,
    create_table_df,
    raw_flight,
    seen_after_each_commit,
    silver_row,
    stop_before_commit,
)

# On time, delayed with causes, cancelled, diverted, a duplicate of the first, and one missing its date and origin.
FLIGHTS = [
    raw_flight(),
    raw_flight(
        crsdeptime="1425",
        arrdelay="30.00",
        arrdel15="1.00",
        carrierdelay="20.00",
        nasdelay="10.00",
    ),
    raw_flight(
        cancelled="1.00",
        cancellationcode="A",
        deptime="",
        arrtime="",
        arrdelay="",
        arrdel15="",
    ),
    raw_flight(diverted="1.00", arrtime="", arrdelay="", arrdel15=""),
    raw_flight(),
    raw_flight(flightdate="", origin=""),
]


@pytest.fixture
def folders(landing, warehouse):
    (landing / "flights_2024.csv").write_text(make_csv_text(FLIGHTS))
    return ["--landing", str(landing), "--target", warehouse.root]


def get_logged_stages(warehouse):
    stages = warehouse.read("run_log").orderBy("started_at").collect()
    return [(row.stage, row.status, row.inserted_rows) for row in stages]


def test_load_resumes_after_failure_and_is_idempotent(folders, warehouse, capsys):
    with stop_before_commit("fact_flight"):
        assert main(["load", *folders]) == 1
    assert (
        "stopped for the test"
        in warehouse.read_report("run_summary")["stages"][-1]["error_message"]
    )
    assert main(["load", *folders]) == 0
    assert main(["load", *folders, "--skip-reports"]) == 0
    assert get_logged_stages(warehouse) == [
        ("bronze", "SUCCESS", 6),
        ("silver", "SUCCESS", 5),
        ("gold", "FAILED", 0),
        ("bronze", "SUCCESS", 0),
        ("silver", "SUCCESS", 0),
        ("gold", "SUCCESS", 5),
        ("validate", "SUCCESS", 0),
        ("reports", "SUCCESS", 12),
        ("bronze", "SUCCESS", 0),
        ("silver", "SUCCESS", 0),
        ("gold", "SUCCESS", 0),
        ("validate", "SUCCESS", 0),
    ]
    assert column(warehouse.read("fact_flight"), "arrival_delay_flag") == [
        None,
        None,
        0,
        0,
        1,
    ]
    assert (
        warehouse.read("report_monthly_delay_summary").first().delay_rate_pct == 33.33
    )
    assert warehouse.read_report("validation")["integrity"]["total_unresolved"] == 0

    capsys.readouterr()
    assert main(["query", "flight_outcomes", "--data", warehouse.root]) == 0
    assert main(["inspect", "--data", warehouse.root]) == 0
    output = capsys.readouterr().out
    assert "Diverted" in output and "dim_route" in output and "FAILED" in output
    assert main(["select", "DROP VIEW fact_flight", "--data", warehouse.root]) == 1


def test_load_with_config_file_row_limit_and_single_stage(
    folders, landing, warehouse, tmp_path
):
    config = tmp_path / "run.toml"
    config.write_text(f"""
        landing_dir = "{landing}"
        target_dir = "{warehouse.root}"
        max_rows_per_file = 4
        years = [2023]
    """)
    assert (
        main(["load", "--config", str(config), "--stage", "bronze", "--limit", "2"])
        == 0
    )
    assert get_logged_stages(warehouse) == [("bronze", "SUCCESS", 2)]
    assert warehouse.read_report("bronze_load")["missing_years"] == [2023]


def test_validation_failure_returns_exit_code_one(spark, folders, warehouse):
    warehouse.table("fact_flight").append(
        create_table_df(spark, "fact_flight", [fact_row(1)])
    )
    assert main(["load", *folders, "--stage", "validate"]) == 1
    assert warehouse.read_report("run_summary")["status"] == "VALIDATION_FAILED"


def test_refresh_can_stop_after_silver_and_is_idempotent(
    folders, warehouse, tmp_path, capsys
):
    assert (
        main(
            [
                "refresh",
                *folders,
                "--stage",
                "silver",
                "--reports",
                str(tmp_path / "quality"),
            ]
        )
        == 0
    )
    assert [
        file.parent.name for file in Path(tmp_path / "quality").rglob("*.json")
    ] == ["layer_quality"]
    assert not warehouse.table("snapshot_fact_flight").exists()
    assert column(warehouse.read("snapshot_silver"), "carrierdelay") == [
        None,
        None,
        None,
        None,
        20.0,
    ]

    assert main(["refresh", *folders]) == 0
    assert get_logged_stages(warehouse)[2:] == [
        ("bronze", "SUCCESS", 6),
        ("silver", "SUCCESS", 5),
        ("gold", "SUCCESS", 5),
    ]
    assert warehouse.read_report("star_quality")["integrity"] == {
        "unresolved_rows": 1,
        "passed": False,
    }
    initial_tables = {name: warehouse.read(f"snapshot_{name}") for name in STAR_TABLES}

    with stop_before_commit("snapshot_silver"):
        assert main(["refresh", *folders]) == 1
    report = warehouse.read_report("layer_quality")
    assert (report["overall_status"], report["bronze"]["status"]) == (
        "FAILED",
        "SUCCESS",
    )
    assert main(["refresh", *folders]) == 0
    for name, expected_df in initial_tables.items():
        assert_same_rows(warehouse.read(f"snapshot_{name}"), expected_df)
    runs = (
        read_quality_history(warehouse)
        .select("run_no", "source_rows", "silver_input_rows", "unresolved_rows")
        .collect()
    )
    assert list(map(tuple, runs)) == [(1, 6, 5, 1), (2, None, None, None), (3, 6, 5, 1)]
    for report in warehouse.report_history("layer_quality") + warehouse.report_history(
        "star_quality"
    ):
        assert (
            report["generated_at"]
            and report["duration_seconds"] > 0
            and report["overall_status"]
        )
    assert main(["history", "--data", warehouse.root]) == 0

    assert main(["reports", "--snapshot", "--data", warehouse.root]) == 0
    assert column(warehouse.read("report_flights_by_weekday_hour"), "dep_hour") == [
        "08",
        "14",
    ]
    assert main(["cubes", "--snapshot", "--data", warehouse.root]) == 0
    assert "ZZ|January" in capsys.readouterr().out


def test_rebuild_commits_fact_and_dimensions_atomically(spark, warehouse):
    def rebuild(*airlines):
        rows = [
            silver_row(index, line=code, reporting_airline=code, tail_number=code)
            for index, code in enumerate(airlines)
        ]
        silver_df = create_table_df(spark, "silver_flights", rows)
        rebuild_star(
            warehouse,
            silver_df,
            derive_flights_from_live_silver(silver_df),
            run_log := RunLog(warehouse),
        )
        return run_log.records[-1]

    def get_tail_airline_pairs(star):
        return sorted(
            map(
                tuple,
                star.flights("airline")
                .select("tail_number", "reporting_airline")
                .collect(),
            )
        )

    rebuild("ZZ")
    initial_star = snapshot_as_star(warehouse)
    with stop_before_commit("snapshot_fact_flight"), pytest.raises(OSError):
        rebuild("AA", "ZZ")
    assert get_tail_airline_pairs(snapshot_as_star(warehouse)) == [("ZZ", "ZZ")]
    assert warehouse.read_report("star_quality")["overall_status"] == "FAILED"
    with seen_after_each_commit(
        lambda: get_tail_airline_pairs(snapshot_as_star(warehouse))
    ) as pairs_per_commit:
        record = rebuild("AA", "ZZ", "ZZ")
    assert pairs_per_commit and all(
        pairs == [("AA", "AA"), ("ZZ", "ZZ")] for pairs in pairs_per_commit
    )
    assert get_tail_airline_pairs(initial_star) == [("ZZ", "ZZ")]
    assert (record.input_rows, record.inserted_rows) == (3, 2)


def test_run_audit_propagates_downstream_stage_failure(spark, empty_dir, monkeypatch):
    monkeypatch.setattr(incremental, "validate_star", lambda *args: 1 / 0)
    with pytest.raises(RuntimeError, match="validate: ZeroDivisionError"):
        incremental.warehouse_incremental_run(spark, empty_dir)


def test_refresh_casts_diversion_airport_ids_and_ground_times(spark, warehouse):
    field_types = {
        "airportid": "bigint",
        "airportseqid": "bigint",
        "totalgtime": "double",
        "longestgtime": "double",
    }
    expected = {
        f"div{stop}{field}": dtype
        for stop in range(1, 6)
        for field, dtype in field_types.items()
    }
    bronze_df = create_table_df(
        spark, "bronze_flights", [bronze_row(1, **dict.fromkeys(expected, "12.00"))]
    )
    refresh_snapshot_silver(warehouse, bronze_df, RunLog(warehouse))
    silver_df = warehouse.read("snapshot_silver").select(*expected)
    assert dict(silver_df.dtypes) == expected and set(silver_df.first()) == {12}


def test_missing_landing_folder_does_not_write_empty_snapshot(warehouse, tmp_path):
    assert (
        main(
            [
                "refresh",
                "--landing",
                str(tmp_path / "nowhere"),
                "--target",
                warehouse.root,
            ]
        )
        == 1
    )
    assert not warehouse.table("snapshot_bronze").exists()


def test_silver_refresh_accepts_table_name_and_tolerates_missing_columns(
    spark, warehouse
):
    narrow_df = create_table_df(
        spark, "bronze_flights", [bronze_row(1), bronze_row(2)]
    ).select("bronze_id", "flightdate", "arrdelay")
    narrow_df.createOrReplaceTempView("thin_bronze")
    [row] = refresh_snapshot_silver(
        warehouse, "thin_bronze", RunLog(warehouse)
    ).collect()
    assert (row.bronze_id, row.day_of_week, row.arrdelay, row.route_code) == (
        1,
        2,
        -11.0,
        None,
    )


def test_check_assemble_watch_and_compact_commands_end_to_end(
    landing, warehouse, tmp_path, capsys
):
    for month in ("2023_12", "2024_01", "2024_02", "2025_01"):
        (landing / f"flights_{month}.csv").write_text(make_csv_text(FLIGHTS))
    yearly_dir = str(tmp_path / "years")
    assert main(["check", "--landing", str(landing), "--target", warehouse.root]) == 0
    assert (
        main(
            [
                "assemble",
                yearly_dir,
                "--landing",
                str(landing),
                "--target",
                warehouse.root,
            ]
        )
        == 0
    )
    config = tmp_path / "run.toml"
    config.write_text('file_pattern = "flights_{year}.csv"\nyears = [2024, 2025]')
    for _ in range(2):
        assert (
            main(
                [
                    "watch",
                    "--config",
                    str(config),
                    "--landing",
                    yearly_dir,
                    "--target",
                    warehouse.root,
                ]
            )
            == 0
        )
    capsys.readouterr()
    assert main(["compact", "--data", warehouse.root]) == 0
    assert capsys.readouterr().out.count("/run_log/") == 3
    assert get_logged_stages(warehouse) == [
        ("bronze", "SUCCESS", 18),
        ("silver", "SUCCESS", 15),
        ("gold", "SUCCESS", 15),
    ]


def test_catalog_export_includes_column_comments_and_does_not_overwrite(
    spark, warehouse
):
    fact_df = warehouse.table("fact_flight").append(
        create_table_df(spark, "fact_flight", [fact_row(1)])
    )
    assert [
        main(["export", "published", "--data", warehouse.root]) for _ in range(2)
    ] == [0, 1]
    assert_same_rows(spark.table("published.fact_flight"), fact_df)
    assert (
        spark.catalog.listColumns("published.fact_flight")[0].description
        == "load order"
    )


def test_list_command_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "executive_kpis: One row of" in capsys.readouterr().out
