"""Incremental pipeline: load new files into bronze, silver and the star schema, then run validation and reports.

Each stage reads the previous stage's persisted output, so a run can be interrupted at any point and safely restarted.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.etl.bronze import (
    FileOutcome,
    ingest_files,
    ingest_folder,
    overall_status,
)
from skyledger.etl.facts import FactLoad, load_facts
from skyledger.etl.silver import SilverLoad, load_silver
from skyledger.etl.validation import validate_star
from skyledger.operators.frames import project, union_all
from skyledger.plans.settings import Settings
from skyledger.reports.batch import REPORT_YEARS, run_reports
from skyledger.sources.landing import find_deliveries
from skyledger.sources.run_log import RunLog, StageRecord
from skyledger.sources.star import STAR_TABLES, Star
from skyledger.sources.storage import list_folder, new_work_path
from skyledger.sources.tables import Warehouse
from skyledger.sources.text_files import land_next_delivery, landing_folder_of
from skyledger.streaming.batches import MicroBatch, start_batches
from skyledger.streaming.loads import load_arrived_files, watch_landing_folder

log = logging.getLogger(__name__)

_TABLES = (
    "bronze_manifest",
    "bronze_flights",
    "silver_flights",
    "silver_quarantine",
    *STAR_TABLES,
)
_LOADS = ("bronze", "silver", "gold")
_AUDITED = ("stage", "status", "input_rows", "inserted_rows", "rejected_rows")


@dataclass(frozen=True)
class RunResult:
    """Result of a pipeline run. `status` is SUCCESS, VALIDATION_FAILED, or FAILED if an error occurred."""

    status: str
    log: RunLog

    @property
    def exit_code(self) -> int:
        return int(self.status != "SUCCESS")

    def audit(self) -> DataFrame:
        """Return the three load stages' audit rows. Raise if any stage failed, as these rows may not show it."""
        if failures := [
            f"{record.stage}: {record.error_message}"
            for record in self.log.records
            if record.status == "FAILED"
        ]:
            raise RuntimeError(f"The run failed in {'; '.join(failures)}")
        return self.log.rows().filter(f"stage IN {_LOADS}")


def _record_files(
    warehouse: Warehouse, record: StageRecord, outcomes: Sequence[FileOutcome]
) -> None:
    """Record bronze ingestion metrics. Skipped files add their original row counts to `input_rows`."""
    record.status = overall_status(outcomes)
    record.source_files = [
        outcome.file_name for outcome in outcomes if outcome.status == "SUCCESS"
    ]
    record.input_rows = sum(outcome.rows_read or 0 for outcome in outcomes)
    record.inserted_rows = sum(outcome.rows_inserted for outcome in outcomes)
    record.rejected_rows = sum(outcome.rejected_rows for outcome in outcomes)
    record.stored_rows = warehouse.table("bronze_flights").row_count()


def _record_silver_metrics(
    warehouse: Warehouse, record: StageRecord, load_result: SilverLoad
) -> None:
    record.input_rows = load_result.counts["input_bronze_rows"]
    record.inserted_rows = load_result.counts["output_silver_rows"]
    record.rejected_rows = load_result.counts["rejected_rows"]
    record.stored_rows = warehouse.table("silver_flights").row_count()


def _record_fact_metrics(record: StageRecord, load_result: FactLoad) -> None:
    record.inserted_rows, record.stored_rows = (
        load_result.inserted_rows,
        load_result.total_rows,
    )


def _run_bronze_stage(
    warehouse: Warehouse, settings: Settings, force: bool, record: StageRecord
) -> None:
    pattern = settings.file_pattern or "*.csv"
    max_rows = settings.max_rows_per_file
    outcomes = ingest_folder(
        warehouse, settings.landing_dir, pattern, settings.years, force, max_rows
    )
    _record_files(warehouse, record, outcomes)


def _run_silver_stage(
    warehouse: Warehouse, settings: Settings, force: bool, record: StageRecord
) -> None:
    _record_silver_metrics(warehouse, record, load_silver(warehouse, force))


def _run_gold_stage(
    warehouse: Warehouse, settings: Settings, force: bool, record: StageRecord
) -> None:
    _record_fact_metrics(record, load_facts(warehouse, force))


def _run_validation_stage(
    warehouse: Warehouse, settings: Settings, force: bool, record: StageRecord
) -> None:
    validation = validate_star(Star(warehouse.read), warehouse)
    record.input_rows, record.duplicate_rows = (
        validation["fact_flight_rows"],
        validation["duplicate_grain"],
    )
    if validation["status"] != "PASSED":
        record.status = "VALIDATION_FAILED"


def _run_reports_stage(
    warehouse: Warehouse, settings: Settings, force: bool, record: StageRecord
) -> None:
    outcomes = run_reports(
        Star(warehouse.read), warehouse, years=settings.years or REPORT_YEARS
    )
    record.inserted_rows = sum(outcome.row_count or 0 for outcome in outcomes)
    if failed_reports := [
        outcome.report_name for outcome in outcomes if outcome.status == "FAILED"
    ]:
        record.status, record.error_message = (
            "FAILED",
            f"Reports failed: {', '.join(failed_reports)}",
        )


STAGES = {
    "bronze": _run_bronze_stage,
    "silver": _run_silver_stage,
    "gold": _run_gold_stage,
    "validate": _run_validation_stage,
    "reports": _run_reports_stage,
}


def run_incremental(
    spark: SparkSession,
    settings: Settings,
    stages: Sequence[str] = tuple(STAGES),
    force: bool = False,
) -> RunResult:
    """Run the stages in order, writing an audit row and JSON report for each, then write a run summary.

    `force` rebuilds each layer from its upstream layer. An error stops the run and is logged, not raised.
    """
    warehouse = settings.warehouse(spark)
    run_log = RunLog(warehouse)
    warehouse.create_absent(*_TABLES)
    try:
        for stage_name in stages:
            with run_log.stage(stage_name) as record:
                STAGES[stage_name](warehouse, settings, force, record)
    except Exception:
        log.exception("The run stopped in stage %s", run_log.records[-1].stage)
    statuses = {record.status for record in run_log.records}
    status = next(
        (
            candidate
            for candidate in ("FAILED", "VALIDATION_FAILED")
            if candidate in statuses
        ),
        "SUCCESS",
    )
    stage_records = [asdict(record) for record in run_log.records]
    warehouse.write_report(
        "run_summary",
        {"run_id": run_log.run_id, "status": status, "stages": stage_records},
    )
    return RunResult(status, run_log)


def run_correction(
    spark: SparkSession, settings: Settings, names: Sequence[str]
) -> RunLog:
    """Reload the redelivered files in `names`, replacing their existing rows in every layer.

    Updates, inserts and deletes all propagate to the fact table, and rows from other files are not rewritten. Each
    layer replaces its rows in a single commit. If the correction is interrupted, rerun it.
    """
    files = [
        file
        for file in list_folder(spark, settings.landing_dir)
        if file.name in names and not file.is_folder
    ]
    if missing := sorted({*names} - {file.name for file in files if file.size}):
        raise FileNotFoundError(
            f"Missing or empty in {settings.landing_dir}: {', '.join(missing)}"
        )
    warehouse = settings.warehouse(spark)
    run_log = RunLog(warehouse)
    with run_log.stage("bronze") as record:
        _record_files(warehouse, record, ingest_files(warehouse, files, force=True))
    with run_log.stage("silver") as record:
        _record_silver_metrics(
            warehouse, record, load_silver(warehouse, replacing=names)
        )
    with run_log.stage("gold") as record:
        _record_fact_metrics(record, load_facts(warehouse, replacing=names))
    return run_log


def run_continuously(
    spark: SparkSession, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Stream new files from the landing folder, loading each micro-batch into bronze, silver and the star schema."""
    warehouse = settings.warehouse(spark)

    def process_batch(batch: MicroBatch) -> None:
        run_log = RunLog(warehouse)
        with run_log.stage("bronze") as record:
            _record_files(warehouse, record, load_arrived_files(batch))
        for stage_name in ("silver", "gold"):
            with run_log.stage(stage_name) as record:
                STAGES[stage_name](warehouse, settings, False, record)

    # The file stream silently skips files with unreadable names, so run file discovery to log a warning for each.
    find_deliveries(
        spark, settings.landing_dir, settings.file_pattern or "*.csv", settings.years
    )
    year_glob = (
        f"{{{','.join(map(str, settings.years))}}}" if settings.years else "[0-9]" * 4
    )
    pattern = (settings.file_pattern or "*.csv").replace("{year}", year_glob)
    file_stream = watch_landing_folder(spark, settings.landing_dir, pattern=pattern)
    return start_batches(file_stream, warehouse, "all_layers", process_batch, every)


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse, run validation and reports, and return the three load stages' audit rows."""
    with landing_folder_of(spark, data_dir) as landing_dir:
        result = run_incremental(
            spark, Settings(landing_dir, new_work_path(spark, "warehouse"))
        )
    return result.audit().select(*_AUDITED)


def warehouse_second_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate a new warehouse, rerun after the next delivery lands, and return both runs' audit rows."""
    with landing_folder_of(spark, data_dir) as landing_dir:
        settings = Settings(landing_dir, new_work_path(spark, "warehouse"))
        stages = (*_LOADS, "validate")
        first_df = run_incremental(spark, settings, stages).audit()
        land_next_delivery(spark, data_dir, landing_dir)
        second_df = run_incremental(spark, settings, stages).audit()
    return union_all(
        project(df, f"{run_no} AS run_no", *_AUDITED, "stored_rows")
        for run_no, df in enumerate([first_df, second_df], 1)
    )
