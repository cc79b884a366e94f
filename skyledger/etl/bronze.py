"""Incrementally ingest landing files into bronze, using a manifest to track the files already loaded."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.etl.increments import LAST_ID, last_id
from skyledger.functions.hashing import lineage_hash
from skyledger.operators.frames import aggregate, project
from skyledger.operators.merging import upsert
from skyledger.operators.ranking import first_n_per_key
from skyledger.schemas import RAW_COLUMNS
from skyledger.session import run_concurrently, create_local_df
from skyledger.sources.flight_csv import read_records
from skyledger.sources.landing import (
    NumberedLines,
    find_deliveries,
    list_files,
    create_lookup_df,
    read_lines,
    parse_year_from_name,
)
from skyledger.sources.storage import FileEntry
from skyledger.sources.tables import TableChange, Table, Warehouse
from skyledger.sources.text_files import landing_folder_of

log = logging.getLogger(__name__)

_UNLISTED_FILES = "unlisted_files"
_OUTCOME_SCHEMA = "file_name string, status string, rows_read bigint, rows_inserted bigint, rejected_rows bigint"


@dataclass(frozen=True)
class FileOutcome:
    """Ingestion result for one file: SUCCESS, SKIPPED (already loaded) or FAILED (empty).

    `unread_rows` counts the lines beyond the row limit of a trial run.
    """

    file_name: str
    status: str
    rows_read: int | None = 0
    rows_inserted: int = 0
    rejected_rows: int = 0
    unread_rows: int = 0


def bronze_rows(
    lines: NumberedLines, ids_above: int, max_rows: int | None = None
) -> DataFrame:
    """Parse lines into bronze rows with lineage, dropping truncated ones. `max_rows` limits the lines read per file."""
    records = read_records(lines).filter("NOT is_short")
    if max_rows is not None:
        records = records.filter(F.col("row_index") <= max_rows)
    return project(
        records,
        "source_file",
        "row_index",
        *RAW_COLUMNS,
        bronze_id=f"{ids_above}L + load_order",
        source_year=r"coalesce(name_year, IF(year RLIKE r'^[0-9]+\z', try_cast(year AS INT), NULL))",
        ingestion_timestamp="read_at",
        source_row_hash=lineage_hash(),
    )


def count_rows_per_file(bronze: DataFrame) -> DataFrame:
    return aggregate(
        project(bronze, file_name="source_file"), "file_name", bronze_rows="count(1)"
    )


def build_file_outcomes(
    lines: NumberedLines, inserted_df: DataFrame, max_rows: int | None = None
) -> list[FileOutcome]:
    """Reconcile lines read with rows inserted for each file. The difference is the rejected, truncated lines."""
    inserted_counts = dict(count_rows_per_file(inserted_df).collect())
    outcomes = []
    for name, file_info in lines.files.items():
        rows_read = (
            file_info.row_count
            if max_rows is None
            else min(file_info.row_count, max_rows)
        )
        rows_inserted = inserted_counts.get(name, 0)
        outcomes.append(
            FileOutcome(
                name,
                "SUCCESS",
                rows_read,
                rows_inserted,
                rows_read - rows_inserted,
                file_info.row_count - rows_read,
            )
        )
    return outcomes


def overall_status(outcomes: Sequence[FileOutcome]) -> str:
    return (
        "PARTIAL_FAILURE"
        if any(outcome.status == "FAILED" for outcome in outcomes)
        else "SUCCESS"
    )


def deduplicate_manifest(manifest: DataFrame) -> DataFrame:
    """Keep the latest successful entry for each file, or its latest entry if none succeeded."""
    return first_n_per_key(
        manifest,
        ["filename"],
        "status = 'SUCCESS' DESC, ingested_at DESC, file_id DESC",
    )


def build_manifest_upsert(
    manifest: Table, outcomes: Sequence[FileOutcome], ids_above: int
) -> TableChange:
    """Stage an upsert of one entry per loaded file. Existing files keep their ids; new ones get ids above `ids_above`.

    A partially read file is recorded as FAILED so that the next load retries it.
    """
    load_records = [
        {
            "filename": outcome.file_name,
            "new_id": new_id,
            "source_year": parse_year_from_name(outcome.file_name),
            "row_count": outcome.rows_inserted,
            "status": "FAILED" if outcome.unread_rows else "SUCCESS",
        }
        for new_id, outcome in enumerate(outcomes, ids_above + 1)
    ]
    ddl = "filename string, new_id bigint, source_year int, row_count bigint, status string"
    manifest_df = manifest.read()
    existing_entries = deduplicate_manifest(manifest_df).select(
        "filename", "file_id", "file_hash"
    )
    updates = project(
        create_local_df(manifest.spark, load_records, ddl).join(
            existing_entries, "filename", "left"
        ),
        "filename",
        "source_year",
        "file_hash",
        "row_count",
        "status",
        file_id="coalesce(file_id, new_id)",
        ingested_at="localtimestamp()",
    )
    merged = upsert(manifest_df, updates, ["filename"]).hint("rebalance")
    return manifest.overwriting(
        manifest.stage(merged), {LAST_ID: ids_above + len(load_records)}
    )


def ingest_files(
    warehouse: Warehouse,
    files: Sequence[FileEntry],
    force: bool = False,
    max_rows: int | None = None,
) -> list[FileOutcome]:
    """Ingest the files not marked as loaded in the manifest, or all files if `force` is set.

    A file's existing bronze rows are replaced in the same commit that updates the manifest, so an interruption cannot
    lose or duplicate rows. `max_rows` limits each file for a trial run; partially read files are reloaded later.
    """
    bronze = warehouse.table("bronze_flights")
    manifest = warehouse.table("bronze_manifest")
    outcomes = {} if force else _find_loaded_files(manifest, files)
    new_files = [file for file in files if file.size and file.name not in outcomes]
    if new_files:
        outcomes |= {
            outcome.file_name: outcome
            for outcome in _load_files(bronze, manifest, new_files, max_rows)
        }
    return [outcomes.get(file.name, FileOutcome(file.name, "FAILED")) for file in files]


def ingest_folder(
    warehouse: Warehouse,
    landing_dir: str,
    pattern: str = "*.csv",
    expected_years: Sequence[int] = (),
    force: bool = False,
    max_rows: int | None = None,
) -> list[FileOutcome]:
    """Ingest the landing files matching `pattern`, and report outcomes, unreadable file names and missing years."""
    listing = find_deliveries(warehouse.spark, landing_dir, pattern, expected_years)
    missing_years = sorted(
        set(expected_years)
        - {parse_year_from_name(file.name) for file in listing.files}
    )
    for year in missing_years:
        log.warning("No file for %d in %s", year, landing_dir)
    outcomes = ingest_files(warehouse, listing.files, force, max_rows)
    coverage_gaps = {"missing_years": missing_years, "passed_over": listing.passed_over}
    warehouse.write_report("bronze_load", build_load_report(outcomes) | coverage_gaps)
    return outcomes


def _filter_by_files(
    df: DataFrame, column: str, files: Sequence[FileEntry]
) -> DataFrame:
    file_names_df = create_lookup_df(
        df.sparkSession, [{column: file.name} for file in files], f"{column} string"
    )
    return df.join(file_names_df, column, "left_semi")


def _find_loaded_files(
    manifest: Table, files: Sequence[FileEntry]
) -> dict[str, FileOutcome]:
    loaded = deduplicate_manifest(
        _filter_by_files(
            manifest.read().filter("status = 'SUCCESS'"), "filename", files
        )
    )
    return {
        name: FileOutcome(name, "SKIPPED", row_count)
        for name, row_count in loaded.select("filename", "row_count").collect()
    }


def _find_stored_files(
    bronze: Table, manifest: Table, files: Sequence[FileEntry]
) -> tuple[set[str], list[str]]:
    """Find which of `files` may already have rows in bronze, and all bronze source files missing from the manifest.

    Loads commit rows and manifest entries together, so untracked files come from imports and only the first load checks.
    """
    tracked_df = project(manifest.read(), file_name="filename")
    untracked_files = bronze.note(_UNLISTED_FILES)
    if untracked_files is None:
        untracked_df = count_rows_per_file(bronze.read()).join(
            tracked_df, "file_name", "left_anti"
        )
        untracked_files = [row.file_name for row in untracked_df.collect()]
    return {
        *untracked_files,
        *(
            row.file_name
            for row in _filter_by_files(tracked_df, "file_name", files).collect()
        ),
    }, untracked_files


def _load_files(
    bronze: Table, manifest: Table, files: Sequence[FileEntry], max_rows: int | None
) -> list[FileOutcome]:
    lines, last_bronze_id, last_file_id, (stored_files, untracked_files), _ = (
        run_concurrently(
            bronze.spark,
            [
                lambda: read_lines(bronze.spark, files),
                lambda: last_id(bronze, "bronze_id"),
                lambda: last_id(manifest, "file_id"),
                lambda: _find_stored_files(bronze, manifest, files),
                bronze.row_count,
            ],
        )
    )
    staged = bronze.stage(bronze_rows(lines, last_bronze_id, max_rows))
    outcomes = build_file_outcomes(lines, staged.rows, max_rows)
    n_lines = sum(file_info.row_count for file_info in lines.files.values())
    metadata = {LAST_ID: last_bronze_id + n_lines, _UNLISTED_FILES: untracked_files}
    replaced_files = [name for name in lines.files if name in stored_files]
    quarantine = bronze.warehouse.table("silver_quarantine")
    changes = [
        bronze.appending(staged, metadata, replaced_files),
        build_manifest_upsert(manifest, outcomes, last_file_id),
    ]
    if replaced_files and quarantine.has_data():
        # Reloaded rows will be validated again, so remove the quarantined rows of the replaced files.
        changes.append(quarantine.withdrawing(replaced_files))
    bronze.warehouse.commit(*changes)
    return outcomes


def build_load_report(outcomes: Sequence[FileOutcome]) -> dict[str, Any]:
    """Build the JSON report for a load, with its overall status, totals and per-file outcomes."""
    files = [asdict(outcome) for outcome in outcomes]
    totals = {
        metric: sum(file[metric] for file in files)
        for metric in ("rows_inserted", "rejected_rows")
    }
    return {"status": overall_status(outcomes), **totals, "files": files}


def _ingest_into_copy(
    spark: SparkSession, data_dir: str, force: bool
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.copy_of(spark, data_dir, "bronze_flights", "bronze_manifest")
    with landing_folder_of(spark, data_dir) as landing_dir:
        outcomes = ingest_folder(warehouse, landing_dir, force=force)
    return warehouse, create_local_df(spark, map(asdict, outcomes), _OUTCOME_SCHEMA)


def bronze_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new source files into a copy of bronze and return each file's outcome and resulting bronze row count."""
    warehouse, outcomes = _ingest_into_copy(spark, data_dir, force=False)
    return outcomes.join(
        count_rows_per_file(warehouse.read("bronze_flights")), "file_name", "left"
    ).fillna(0, "bronze_rows")


def bronze_forced_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all source files into a copy of bronze and return each known file's manifest entry and bronze row count."""
    warehouse, outcomes = _ingest_into_copy(spark, data_dir, force=True)
    entries = deduplicate_manifest(warehouse.read("bronze_manifest")).withColumnRenamed(
        "filename", "file_name"
    )
    reloaded = project(outcomes, "file_name", reloaded="status = 'SUCCESS'")
    return (
        entries.join(
            count_rows_per_file(warehouse.read("bronze_flights")), "file_name", "full"
        )
        .join(reloaded, "file_name", "left")
        .select("file_name", "reloaded", "status", "row_count", "bronze_rows")
        .fillna({"reloaded": False, "bronze_rows": 0})
    )


def bronze_lineage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all source files into a bronze table that keeps line numbers, and trace each row to its source line."""
    warehouse = Warehouse.scratch(spark)
    with landing_folder_of(spark, data_dir) as landing_dir:
        lines = read_lines(spark, list_files(spark, landing_dir))
        inserted_df = warehouse.table("bronze_lines").overwrite(
            bronze_rows(lines, ids_above=0)
        )
    warehouse.write_report(
        "bronze_load", build_load_report(build_file_outcomes(lines, inserted_df))
    )
    return inserted_df.select(
        "source_file",
        "row_index",
        "source_year",
        "source_row_hash",
        "flightdate",
        "origincityname",
        "carrierdelay",
    )
