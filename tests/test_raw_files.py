"""Tests for validating, cataloguing and concatenating raw source files."""

from hashlib import sha256

from skyledger.etl.raw_files import (
    assemble_yearly_files,
    validate_files,
    yearly_file_assembly,
)
from skyledger.schemas import REQUIRED_FIELDS
from tests.support import column, make_csv_text, raw_flight, write_tables


def test_validation_upserts_catalog_without_modifying_files(warehouse, landing):
    (landing / "empty.csv").write_text("")
    validate_files(warehouse, str(landing))
    assert warehouse.read_report("file_catalog")["overall_status"] == "FAILED"

    (landing / "whole.csv").write_text(
        make_csv_text([raw_flight()] * 3, REQUIRED_FIELDS)
    )
    (landing / "thin.csv").write_text("Year,Quarter,Month\n2024,1,1")
    original_contents = {file.name: file.read_bytes() for file in landing.iterdir()}
    profiles = validate_files(warehouse, str(landing)).collect()
    actual = {row.file_name: (row.validation_status, row.row_count) for row in profiles}
    assert actual == {
        "empty.csv": ("FAILED", None),
        "whole.csv": ("PASSED", 3),
        "thin.csv": ("WARNING", 1),
    }
    assert {
        file.name: file.read_bytes() for file in landing.iterdir()
    } == original_contents
    catalog = warehouse.read_report("file_catalog")
    assert (catalog["overall_status"], catalog["errors"]) == (
        "PARTIAL_FAILURE",
        ["empty.csv is empty"],
    )

    next_batch_dir = landing / "later"
    next_batch_dir.mkdir()
    (next_batch_dir / "empty.csv").write_text(make_csv_text([]))
    validate_files(warehouse, str(next_batch_dir))
    catalog = warehouse.read_report("file_catalog")
    assert catalog["overall_status"] == "SUCCESS"
    row_counts = {
        name: entry["row_count"] for name, entry in catalog["entries"].items()
    }
    assert row_counts == {"empty.csv": 0, "whole.csv": 3, "thin.csv": 1}


def test_assembly_overwrites_only_when_requested_and_reports_missing_years(
    warehouse, landing, tmp_path
):
    output_dir = tmp_path / "years"
    for name, content in {
        "2024_03": "h2\nc\n",
        "2024_01": "h1\na\n\nb\n",
        "2024_02": "",
        "2025_01": "h\nz\n",
    }.items():
        (landing / f"flights_{name}.csv").write_text(content)
    assemble_yearly_files(warehouse, str(landing), str(output_dir))
    assert (output_dir / "flights_2024.csv").read_text() == "h1\na\n\nb\nc\n"

    (landing / "flights_2024_04.csv").write_text("h\nd\n")
    assemble_yearly_files(warehouse, str(landing), str(output_dir), years=[2024])
    assert (output_dir / "flights_2024.csv").read_text() == "h1\na\n\nb\nc\n"

    assemble_yearly_files(
        warehouse, str(landing), str(output_dir), years=[2023, 2024], overwrite=True
    )
    assert (output_dir / "flights_2024.csv").read_text() == "h1\na\n\nb\nc\nd\n"
    assert sorted(file.name for file in output_dir.iterdir()) == [
        "flights_2024.csv",
        "flights_2025.csv",
    ]
    catalog = warehouse.read_report("year_catalog")
    assert (catalog["overall_status"], catalog["errors"]) == (
        "PARTIAL_FAILURE",
        ["No data for 2023"],
    )
    assert {year: entry["row_count"] for year, entry in catalog["entries"].items()} == {
        "2024": 5,
        "2025": 1,
    }


def test_yearly_file_preserves_source_bytes(warehouse, landing, tmp_path):
    # Synthetic files with a byte order mark, CRLF and CR line endings, a Latin-1 byte and missing trailing newlines.
    monthly_contents = [
        b"\xef\xbb\xbfh\r\nZo\xeb\r\n",
        b"\xef\xbb\xbfh\r\n\r\nb",
        b"only a header",
        b"h\rc\r",
        b"h\n\n\xff\n",
    ]
    for month, content in enumerate(monthly_contents, 1):
        (landing / f"flights_2024_0{month}.csv").write_bytes(content)
    assemble_yearly_files(warehouse, str(landing), str(tmp_path / "years"))
    expected = b"\xef\xbb\xbfh\r\nZo\xeb\r\n\r\nb\nc\r\n\n\xff\n"
    assert (tmp_path / "years" / "flights_2024.csv").read_bytes() == expected
    entry = warehouse.read_report("year_catalog")["entries"]["2024"]
    assert (entry["row_count"], entry["block_checksum"]) == (
        6,
        sha256(sha256(expected).hexdigest().encode()).hexdigest(),
    )


def test_assembly_preserves_byte_order_mark_in_archived_header(spark, tmp_path):
    lines = [
        {
            "file_name": "flights_2024_01.csv",
            "line_no": line_no,
            "line_text": f"\ufeff{line_no}",
        }
        for line_no in (0, 1)
    ]
    assert column(
        yearly_file_assembly(spark, write_tables(tmp_path, csv_lines=lines)),
        "line_text",
    ) == ["\ufeff0", "\ufeff1"]
