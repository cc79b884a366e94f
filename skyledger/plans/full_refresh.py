"""Full refresh: load all source files through bronze and silver, then rebuild the star schema.

Every stage fully overwrites its tables, so the refresh is idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

import time
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.etl.quality import report_layer_quality, write_layer_report
from skyledger.etl.snapshot_layers import (
    FLIGHT_FILE_GLOB,
    load_snapshot_bronze,
    refresh_snapshot_silver,
)
from skyledger.etl.snapshot_star import (
    STAR_METRICS_SCHEMA,
    snapshot_silver_to_flights,
    rebuild_star,
)
from skyledger.plans.settings import Settings
from skyledger.session import create_local_df
from skyledger.sources.landing import find_deliveries
from skyledger.sources.run_log import RunLog
from skyledger.sources.storage import new_work_path
from skyledger.sources.tables import Warehouse
from skyledger.sources.text_files import land_next_delivery, landing_folder_of

LAST_STAGES = ("silver", "gold")

_HISTORY_SCHEMA = """run_no int, source_files string, source_rows bigint, silver_input_rows bigint, duplicates_removed bigint,
    fact_rows bigint, min_flight_date date, max_flight_date date, invalid_dates bigint, unresolved_rows bigint"""


def run_full_refresh(
    spark: SparkSession, settings: Settings, last_stage: str = "gold"
) -> dict[str, Any]:
    """Rebuild the snapshot through `last_stage`, write the run log and quality reports, and return row counts."""
    if last_stage not in LAST_STAGES:
        raise ValueError(f"The last stage must be one of {LAST_STAGES}")
    warehouse = settings.warehouse(spark)
    run_log = RunLog(warehouse)
    start_time = time.monotonic()
    files = find_deliveries(
        spark,
        settings.landing_dir,
        settings.file_pattern or FLIGHT_FILE_GLOB,
        settings.years,
    ).files
    try:
        bronze = load_snapshot_bronze(warehouse, files, run_log)
        silver_df = refresh_snapshot_silver(
            warehouse, bronze.rows, run_log, bronze.hash_is_exact
        )
    except Exception:
        layers = {
            record.stage: {"status": record.status, "error": record.error_message}
            for record in run_log.records
        }
        write_layer_report(
            warehouse,
            layers["bronze"],
            layers.get("silver", {"status": "SKIPPED"}),
            start_time,
            run_log.run_id,
        )
        raise
    quality_metrics = report_layer_quality(
        warehouse, bronze.rows, silver_df, start_time, run_log.run_id
    )
    counts = {
        "bronze_rows": quality_metrics["bronze_input_rows"],
        "silver_rows": quality_metrics["silver_rows"],
        "duplicates_removed": quality_metrics["duplicates_removed"],
    }
    if last_stage == "silver":
        return counts
    flights_df = snapshot_silver_to_flights(silver_df)
    return counts | rebuild_star(warehouse, flights_df, flights_df, run_log)


def read_quality_history(warehouse: Warehouse) -> DataFrame:
    """Return one row of stored quality metrics per refresh, numbered from 1. Metrics a run never reached are null."""
    star_reports = {
        report["run_id"]: report for report in warehouse.report_history("star_quality")
    }
    runs = []
    for run_no, report in enumerate(warehouse.report_history("layer_quality"), 1):
        source, silver, star = (
            report["source"],
            report["silver"],
            star_reports.get(report["run_id"], {}),
        )
        date_bounds = {
            key: silver.get(key) for key in ("min_flight_date", "max_flight_date")
        }
        runs.append(
            {
                **silver,
                **star,
                **star.get("row_counts", {}),
                **star.get("integrity", {}),
                **{
                    key: iso_date and date.fromisoformat(iso_date)
                    for key, iso_date in date_bounds.items()
                },
                "run_no": run_no,
                "source_files": (
                    None if source["files"] is None else ",".join(source["files"])
                ),
                "source_rows": source["rows"],
            }
        )
    return create_local_df(warehouse.spark, runs, _HISTORY_SCHEMA)


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh into a new warehouse and return one row of layer counts and star schema integrity metrics."""
    with landing_folder_of(spark, data_dir) as landing_dir:
        counts = run_full_refresh(
            spark, Settings(landing_dir, new_work_path(spark, "warehouse"))
        )
    schema = f"bronze_rows bigint, silver_rows bigint, duplicates_removed bigint, {STAR_METRICS_SCHEMA}"
    return create_local_df(spark, [counts], schema)


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse before and after the next delivery lands, and return the quality history of both runs."""
    with landing_folder_of(spark, data_dir) as landing_dir:
        settings = Settings(landing_dir, new_work_path(spark, "warehouse"))
        run_full_refresh(spark, settings)
        land_next_delivery(spark, data_dir, landing_dir)
        run_full_refresh(spark, settings)
    return read_quality_history(settings.warehouse(spark))
