"""Tests for idempotency, forced reloads and failure recovery in the incremental loads."""

import json

import pytest

from skyledger.etl.bronze import ingest_folder
from skyledger.etl.dimensions import upsert_dimensions
from skyledger.etl.silver import load_silver, quarantine_rejects
from skyledger.sources.star import DIMENSION_TABLES, Star
from skyledger.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    bronze_row,
    column,
    make_csv_text,
    fact_row,
    create_table_df,
    raw_flight,
    silver_row,
    stop_before_commit,
)


def summarize_outcomes(outcomes):
    return [
        (outcome.status, outcome.rows_inserted, outcome.rejected_rows)
        for outcome in outcomes
    ]


def test_file_is_ingested_once_and_replaced_only_when_forced(
    warehouse, landing, caplog
):
    file = landing / "flights_2024.csv"
    file.write_text(make_csv_text([raw_flight(), raw_flight(), "cut,short"]))
    assert summarize_outcomes(
        ingest_folder(warehouse, str(landing), expected_years=[2024, 2025])
    ) == [("SUCCESS", 2, 1)]
    assert "No file for 2025" in caplog.text
    assert len(set(column(warehouse.read("bronze_flights"), "source_row_hash"))) == 2

    file.write_text(make_csv_text([raw_flight(dest="CCC")]))
    assert summarize_outcomes(ingest_folder(warehouse, str(landing))) == [
        ("SKIPPED", 0, 0)
    ]
    assert column(warehouse.read("bronze_flights"), "bronze_id") == [1, 2]

    (landing / "empty.csv").write_text("")
    assert summarize_outcomes(ingest_folder(warehouse, str(landing), force=True)) == [
        ("FAILED", 0, 0),
        ("SUCCESS", 1, 0),
    ]
    assert [
        (row.bronze_id, row.dest) for row in warehouse.read("bronze_flights").collect()
    ] == [(4, "CCC")]
    assert [
        (row.file_id, row.row_count)
        for row in warehouse.read("bronze_manifest").collect()
    ] == [(1, 1)]
    assert warehouse.read_report("bronze_load")["status"] == "PARTIAL_FAILURE"


@pytest.mark.parametrize("loaded_before", [False, True])
def test_row_limited_run_does_not_cause_data_loss(warehouse, landing, loaded_before):
    (landing / "long.csv").write_text(
        make_csv_text([raw_flight(flightdate=""), *[raw_flight()] * 9])
    )
    (landing / "short.csv").write_text(make_csv_text([raw_flight()] * 2))
    if loaded_before:
        ingest_folder(warehouse, str(landing))
    assert (
        summarize_outcomes(
            ingest_folder(warehouse, str(landing), force=True, max_rows=2)
        )
        == [("SUCCESS", 2, 0)] * 2
    )
    load_silver(warehouse)
    assert summarize_outcomes(ingest_folder(warehouse, str(landing))) == [
        ("SUCCESS", 10, 0),
        ("SKIPPED", 0, 0),
    ]
    load_silver(warehouse)
    for name, expected_count in {
        "bronze_flights": 12,
        "silver_flights": 11,
        "silver_quarantine": 1,
    }.items():
        assert (
            warehouse.read(name).count()
            == warehouse.table(name).row_count()
            == expected_count
        )


def test_ingest_preserves_file_names_and_reports_unreadable_files(
    warehouse, landing, caplog
):
    for name, row_count in {
        "a%20b.csv": 2,
        "a b.csv": 3,
        "_late.csv": 1,
        "at 10:30.csv": 1,
    }.items():
        (landing / name).write_text(make_csv_text([raw_flight()] * row_count))
    ingest_folder(warehouse, str(landing))
    assert (
        column(warehouse.read("bronze_flights"), "source_file")
        == ["a b.csv"] * 3 + ["a%20b.csv"] * 2
    )
    assert warehouse.read_report("bronze_load")["passed_over"] == [
        "_late.csv",
        "at 10:30.csv",
    ]
    assert "_late.csv" in caplog.text


def test_imported_rows_without_a_manifest_entry_are_replaced_by_a_later_load(
    spark, warehouse, landing
):
    warehouse.table("bronze_flights").append(
        create_table_df(spark, "bronze_flights", [bronze_row(1, source_file="b.csv")])
    )
    for name in ("a.csv", "b.csv"):
        (landing / name).write_text(make_csv_text([raw_flight(dest="CCC")]))
        ingest_folder(warehouse, str(landing))
    assert column(warehouse.read("bronze_flights"), "dest") == ["CCC", "CCC"]


def test_retry_after_failed_manifest_commit_does_not_duplicate_rows(warehouse, landing):
    (landing / "a.csv").write_text(
        make_csv_text([raw_flight(), raw_flight(dest="CCC")])
    )
    with stop_before_commit("bronze_manifest"), pytest.raises(OSError):
        ingest_folder(warehouse, str(landing))
    assert summarize_outcomes(ingest_folder(warehouse, str(landing))) == [
        ("SUCCESS", 2, 0)
    ]
    assert column(warehouse.read("bronze_flights"), "dest") == ["BBB", "CCC"]


def test_silver_and_quarantine_load_rows_exactly_once_across_failures_and_reruns(
    spark, warehouse
):
    bronze = warehouse.table("bronze_flights")
    bronze.append(
        create_table_df(
            spark,
            "bronze_flights",
            [bronze_row(1), bronze_row(2, flightdate=""), bronze_row(3, line=1)],
        )
    )
    with stop_before_commit("silver_flights"), pytest.raises(OSError):
        load_silver(warehouse)
    bronze.append(
        create_table_df(
            spark,
            "bronze_flights",
            [bronze_row(4, cancelled="1.00"), bronze_row(5, origin=None)],
        )
    )

    def get_loaded_bronze_ids():
        return [
            column(warehouse.read(table), "bronze_id")
            for table in ("silver_flights", "silver_quarantine")
        ]

    assert load_silver(warehouse).counts["null_outcome_count"] == 1
    assert get_loaded_bronze_ids() == [[1, 4], [2, 3, 5]]
    assert not any(load_silver(warehouse).counts.values())
    assert get_loaded_bronze_ids() == [[1, 4], [2, 3, 5]]

    previous_ids = column(warehouse.read("silver_flights"), "silver_id")
    assert load_silver(warehouse, force=True).counts["output_silver_rows"] == 2
    assert get_loaded_bronze_ids() == [[1, 4], [2, 3, 5]] and bronze.read().count() == 5
    assert min(column(warehouse.read("silver_flights"), "silver_id")) > max(
        previous_ids
    )
    assert warehouse.read_report("silver_load")["rejected_rows"] == 3

    quarantined_row = (
        warehouse.read("silver_quarantine").filter("bronze_id = 2").first()
    )
    assert (
        quarantined_row.rejection_reason == "Invalid or missing FlightDate: ''"
        and quarantined_row.rejected_at
    )
    assert sorted(json.loads(quarantined_row.raw_row)) == sorted(bronze.read().columns)


def test_rejects_can_be_quarantined_before_silver_load(spark, warehouse):
    warehouse.table("bronze_flights").append(
        create_table_df(
            spark, "bronze_flights", [bronze_row(1), bronze_row(2, dest=" ")]
        )
    )
    assert [quarantine_rejects(warehouse).count() for _ in range(2)] == [1, 0]
    assert load_silver(warehouse).counts["rejected_rows"] == 1
    assert quarantine_rejects(warehouse).count() == 0
    assert column(warehouse.read("silver_quarantine"), "bronze_id") == [2]


def test_new_dimension_row_does_not_reuse_orphaned_foreign_key(spark, warehouse):
    orphaned_facts = [fact_row(100 + key, airline_key=key) for key in range(1, 70)]
    warehouse.table("fact_flight").append(
        create_table_df(spark, "fact_flight", orphaned_facts)
    )
    upsert_dimensions(
        warehouse, create_table_df(spark, "silver_flights", [silver_row(1)])
    )
    assert set(
        column(Star(warehouse.read).flights("airline"), "reporting_airline")
    ) == {None}


def test_dimension_upsert_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse.copy_of(
        spark, awkward_dir, "silver_flights", *DIMENSION_TABLES
    )
    upsert_dimensions(warehouse, warehouse.read("silver_flights"))
    after_first_upsert = {name: warehouse.read(name) for name in DIMENSION_TABLES}
    upsert_dimensions(warehouse, warehouse.read("silver_flights"))
    for name, expected_df in after_first_upsert.items():
        assert_same_rows(warehouse.read(name), expected_df)
