"""Pre-ingestion processing of landing files: validation, cataloging and concatenation into yearly files."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import project
from skyledger.schemas import missing_required_fields
from skyledger.session import run_concurrently, create_local_df
from skyledger.sources import storage
from skyledger.sources.file_bytes import (
    ByteRange,
    block_checksums,
    checksums,
    concatenate_ranges,
    get_line_boundaries,
)
from skyledger.sources.landing import (
    FileSummary,
    find_deliveries,
    list_files,
    read_lines,
    parse_year_from_name,
)
from skyledger.sources.storage import FileEntry
from skyledger.sources.tables import Warehouse
from skyledger.sources.text_files import landing_folder_of

MONTHLY_FILE_GLOB = "flights_[0-9][0-9][0-9][0-9]_[0-9][0-9]*.csv"
YEARLY_FILE_GLOB = "flights_[0-9][0-9][0-9][0-9].csv"

_PROFILE_SCHEMA = """file_name string, file_size_bytes bigint, sha256 string, row_count bigint, column_count int,
    missing_required string, validation_status string"""
# A landing file's checksum must match the sender's. Yearly files are too large for one task, so are hashed in blocks.
_CHECKSUM_FUNCTIONS: dict[
    str, Callable[[SparkSession, Sequence[FileEntry]], DataFrame]
] = {
    "sha256": checksums,
    "block_checksum": block_checksums,
}


def profile_files(
    spark: SparkSession, files: Sequence[FileEntry], checksum_type: str = "sha256"
) -> list[dict[str, Any]]:
    """Return one catalog entry per file: size, `sha256` or `block_checksum`, data row count, columns and status.

    The status is PASSED, WARNING if required fields are missing, or FAILED for an empty file.
    """
    lines, digests = run_concurrently(
        spark,
        [
            lambda: read_lines(spark, files),
            lambda: dict(_CHECKSUM_FUNCTIONS[checksum_type](spark, files).collect()),
        ],
    )
    return [
        _build_file_profile(
            file, lines.files.get(file.name), {checksum_type: digests[file.name]}
        )
        for file in files
    ]


def _build_file_profile(
    file: FileEntry, summary: FileSummary | None, checksum: dict[str, str]
) -> dict[str, Any]:
    metadata = {
        "file_name": file.name,
        "file_size_bytes": file.size,
        "file_size_mb": round(file.size / 2**20, 2),
    }
    if summary is None:
        return {**metadata, "validation_status": "FAILED"}
    columns = [
        field.strip().strip('"') for field in summary.header.split(",") if field.strip()
    ]
    missing = missing_required_fields(columns)
    return {
        **metadata,
        **checksum,
        "row_count": summary.row_count,
        "column_count": len(columns),
        "columns": columns,
        "missing_required": ",".join(missing),
        "validation_status": "WARNING" if missing else "PASSED",
    }


def _update_catalog(
    warehouse: Warehouse,
    name: str,
    entries: dict[str, dict[str, Any]],
    errors: list[str],
) -> None:
    """Upsert entries into a JSON catalog, preserving the others, and record this run's status and errors."""
    has_usable_entry = any(
        entry["validation_status"] != "FAILED" for entry in entries.values()
    )
    status = (
        "SUCCESS" if not errors else "PARTIAL_FAILURE" if has_usable_entry else "FAILED"
    )
    existing_entries = (warehouse.read_report(name) or {}).get("entries", {})
    warehouse.write_report(
        name,
        {
            "overall_status": status,
            "errors": errors,
            "entries": {**existing_entries, **entries},
        },
    )


def validate_files(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Profile every CSV file in `landing_dir`, and upsert the results into the `file_catalog` report."""
    listing = find_deliveries(warehouse.spark, landing_dir, "*.csv")
    profiles = profile_files(warehouse.spark, listing.files)
    errors = [
        f"{entry['file_name']} is empty"
        for entry in profiles
        if entry["validation_status"] == "FAILED"
    ]
    errors += [f"{name} can't be read under that name" for name in listing.passed_over]
    _update_catalog(
        warehouse,
        "file_catalog",
        {entry["file_name"]: entry for entry in profiles},
        errors,
    )
    return create_local_df(warehouse.spark, profiles, _PROFILE_SCHEMA)


def assemble_yearly_files(
    warehouse: Warehouse,
    landing_dir: str,
    target_dir: str,
    years: Sequence[int] | None = None,
    overwrite: bool = False,
) -> list[FileEntry]:
    """Concatenate each year's monthly files, in name order, into `flights_YYYY.csv`, keeping only the first header.

    Bytes are copied without decoding. A line feed is appended to a file's last line if it has none.
    `years` defaults to all years with a monthly file. An existing yearly file is kept unless `overwrite` is set.
    A year without data is recorded as an error in the `year_catalog` report and doesn't stop the others.
    """
    spark = warehouse.spark
    files_by_year = defaultdict(list)
    for file in find_deliveries(spark, landing_dir, MONTHLY_FILE_GLOB).files:
        files_by_year[parse_year_from_name(file.name)].append(file)
    years = sorted(files_by_year if years is None else set(years))
    skipped_years = (
        set()
        if overwrite
        else {
            parse_year_from_name(file.name)
            for file in list_files(spark, target_dir, YEARLY_FILE_GLOB)
        }
    )
    _write_yearly_files(
        spark,
        [
            file
            for year in years
            if year not in skipped_years
            for file in files_by_year[year]
        ],
        target_dir,
    )

    yearly_files = [
        file
        for file in list_files(spark, target_dir, YEARLY_FILE_GLOB)
        if parse_year_from_name(file.name) in years
    ]
    entries = {
        str(parse_year_from_name(entry["file_name"])): entry
        for entry in profile_files(spark, yearly_files, "block_checksum")
    }
    errors = [
        f"No data for {year}"
        for year in years
        if "row_count" not in entries.get(str(year), {})
    ]
    _update_catalog(warehouse, "year_catalog", entries, errors)
    return yearly_files


def _write_yearly_files(
    spark: SparkSession, monthly_files: Sequence[FileEntry], target_dir: str
) -> None:
    boundaries_by_path = {
        row.path: row for row in get_line_boundaries(spark, monthly_files).collect()
    }
    ranges_by_target: dict[str, list[ByteRange]] = defaultdict(list)
    for file in (file for file in monthly_files if file.size):
        byte_ranges, boundaries = (
            ranges_by_target[f"flights_{parse_year_from_name(file.name):04d}.csv"],
            boundaries_by_path[file.path],
        )
        start = boundaries.body_start if byte_ranges else 0
        byte_ranges.append(
            ByteRange(
                file.path,
                start,
                file.size,
                b"" if boundaries.is_ended or start == file.size else b"\n",
            )
        )
    with storage.temporary_folder(
        spark, "_unfinished", inside=target_dir
    ) as staging_dir:
        concatenate_ranges(
            spark,
            {
                f"{staging_dir}/{name}": byte_ranges
                for name, byte_ranges in ranges_by_target.items()
            },
        )
        for name in ranges_by_target:
            storage.publish_file(spark, f"{staging_dir}/{name}", f"{target_dir}/{name}")


def raw_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, checksum, row count and missing required fields of every landing CSV file."""
    with landing_folder_of(spark, data_dir) as landing_dir:
        return validate_files(Warehouse.scratch(spark), landing_dir)


def yearly_file_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the monthly files into yearly files, and return the resulting lines."""
    warehouse = Warehouse.scratch(spark)
    with landing_folder_of(spark, data_dir) as landing_dir:
        yearly_files = assemble_yearly_files(
            warehouse, landing_dir, f"{warehouse.root}/yearly_files"
        )
    # Spark's reader strips the byte order mark, so restore it to match the original line.
    bom_file_names = [
        f"'{file.name}'"
        for file in yearly_files
        if storage.read_first_bytes(spark, file.path, len(BOM_UTF8)) == BOM_UTF8
    ]
    return project(
        read_lines(spark, yearly_files).rows,
        source_year="CAST(substr(file_name, -8, 4) AS INT)",
        line_position="line_no",
        line_text=f"IF(line_no = 0 AND file_name IN ({', '.join(bom_file_names) or 'NULL'}), '\ufeff' || line_text, line_text)",
    )
