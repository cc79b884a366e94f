"""Incremental load from bronze into silver and quarantine."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.etl.cleaning import CLEAN_COLUMNS, RowClassification
from skyledger.etl.increments import (
    LAST_ID,
    HIGH_WATERMARK,
    last_id,
    advance_watermark,
    build_table_reset,
    filter_above_watermark,
)
from skyledger.operators.frames import aggregate, observe_metrics, project
from skyledger.operators.merging import aggregate_matching_keys
from skyledger.session import collect_totals, run_concurrently, create_local_df
from skyledger.sources.hash_index import KEY, HashIndex
from skyledger.sources.storage import temporary_folder
from skyledger.sources.tables import TableChange, Table, Warehouse, read_table

# Data quality metrics for the accepted rows.
_QUALITY_AGGREGATES = {
    "cancellation_count": "count_if(cancelled = 1)",
    "diversion_count": "count_if(diverted = 1)",
    "null_outcome_count": "count_if(arrival_delay_flag IS NULL)",
    "invalid_time_count": "count_if(has_invalid_time)",
}
_COUNT_COLUMNS = (
    "input_bronze_rows",
    "output_silver_rows",
    "rejected_rows",
    *_QUALITY_AGGREGATES,
)


@dataclass(frozen=True)
class SilverLoad:
    """The result of one load: the new silver rows, the load counts, and the changes to silver and quarantine."""

    loaded: DataFrame
    counts: dict[str, int]
    changes: tuple[TableChange, ...] = ()


def _build_load_counts(
    triage: RowClassification, quality_metrics: Mapping[str, int]
) -> dict[str, int]:
    rejected = triage.counts["duplicate"] + triage.counts["invalid"]
    loaded = triage.counts["loaded"]
    return {
        "input_bronze_rows": rejected + loaded,
        "output_silver_rows": loaded,
        "rejected_rows": rejected,
        **quality_metrics,
    }


def _build_quarantine_change(
    triage: RowClassification, quarantine: Table
) -> TableChange:
    """Stage the rejected rows. Quarantine has its own watermark, so no load, stream or pre-check adds a row twice."""
    rejected_df = triage.narrowed(
        filter_above_watermark(triage.bronze.rows, "bronze_id", quarantine)
    ).rejected()
    return quarantine.appending(
        quarantine.stage(rejected_df),
        advance_watermark(quarantine, triage.bronze.last_id),
    )


def stage_load(
    triage: RowClassification,
    silver: Table,
    hashes: HashIndex,
    ids_above: int,
    replacing: Sequence[str] = (),
) -> SilverLoad:
    """Stage the classified rows for silver and quarantine concurrently, collecting metrics during the write."""
    increment = triage.bronze
    if not increment.count:
        changes = (silver.withdrawing(replacing),) if replacing else ()
        return SilverLoad(
            silver.read().limit(0), dict.fromkeys(_COUNT_COLUMNS, 0), changes
        )
    accepted_df, observation = observe_metrics(
        project(triage.accepted(), "*", silver_id=increment.new_id(ids_above)),
        **_QUALITY_AGGREGATES,
    )
    staged, quarantine_change = run_concurrently(
        silver.spark,
        [
            lambda: silver.stage(accepted_df),
            lambda: _build_quarantine_change(
                triage, silver.warehouse.table("silver_quarantine")
            ),
        ],
    )
    properties = (
        {LAST_ID: increment.last_new_id(ids_above)}
        | advance_watermark(silver, increment.last_id)
        | hashes.notes_with(staged)
    )
    changes = silver.appending(staged, properties, replacing), quarantine_change
    return SilverLoad(staged.rows, _build_load_counts(triage, observation.get), changes)


def load_silver(
    warehouse: Warehouse, force: bool = False, replacing: Sequence[str] = ()
) -> SilverLoad:
    """Clean and load new bronze rows into silver, and quarantine invalid and duplicate rows, in one commit.

    `force` first truncates silver and quarantine, so all of bronze is reprocessed. New bronze rows are scanned
    three times: a few columns for validation, then once per target table. `replacing` lists source files just
    reloaded into bronze: their new rows replace all existing silver rows from those files.
    """
    started = time.monotonic()
    silver = warehouse.table("silver_flights")
    if force:
        warehouse.commit(
            build_table_reset(silver, "silver_id"),
            warehouse.table("silver_quarantine").clearing({HIGH_WATERMARK: None}),
        )
    with temporary_folder(warehouse.spark, "silver-load") as scratch_dir:
        hashes = HashIndex(silver, "silver_id", scratch_dir, replacing)
        ids_above, triage = run_concurrently(
            warehouse.spark,
            [
                lambda: last_id(silver, "silver_id"),
                lambda: RowClassification.of(
                    _read_pending_bronze(silver), hashes.matches, scratch_dir
                ),
            ],
        )
        load = stage_load(triage, silver, hashes, ids_above, replacing)
    warehouse.commit(*load.changes)
    _write_report(warehouse, load.counts, started)
    return load


def _read_pending_bronze(silver: Table) -> DataFrame:
    return filter_above_watermark(
        silver.warehouse.read("bronze_flights"), "bronze_id", silver
    )


def quarantine_rejects(warehouse: Warehouse) -> DataFrame:
    """Quarantine the rows the next load would reject, without loading silver, so they can be inspected first.

    Returns the rows that were added. Neither a second call nor the load itself adds them again.
    """
    silver = warehouse.table("silver_flights")
    quarantine = warehouse.table("silver_quarantine")
    with temporary_folder(warehouse.spark, "silver-load") as scratch_dir:
        triage = RowClassification.of(
            _read_pending_bronze(silver),
            HashIndex(silver, "silver_id", scratch_dir).matches,
            scratch_dir,
        )
        if not triage.bronze.count:
            return quarantine.read().limit(0)
        warehouse.commit(change := _build_quarantine_change(triage, quarantine))
    return quarantine.read(change.folders)


def preview_silver_load(
    warehouse: Warehouse, bronze: DataFrame, silver: DataFrame
) -> dict[str, int]:
    """Dry-run the load of `bronze` into `silver` and report its counts, without modifying any table."""

    def find_existing_keys(incoming_df: DataFrame, incoming_count: int) -> DataFrame:
        return aggregate_matching_keys(
            silver, incoming_df, KEY, incoming_count, stored_id="min(silver_id)"
        )

    started = time.monotonic()
    with temporary_folder(warehouse.spark, "silver-load") as scratch_dir:
        triage = RowClassification.of(bronze, find_existing_keys, scratch_dir)
        counts = _build_load_counts(
            triage, collect_totals(aggregate(triage.accepted(), **_QUALITY_AGGREGATES))
        )
    _write_report(warehouse, counts, started)
    return counts


def _write_report(warehouse: Warehouse, counts: dict[str, int], started: float) -> None:
    duration = round(time.monotonic() - started, 3)
    warehouse.write_report(
        "silver_load", {"status": "SUCCESS", "duration_seconds": duration, **counts}
    )


def silver_incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze into a copy of silver, and return the rows that were added."""
    warehouse = Warehouse.copy_of(spark, data_dir, "bronze_flights", "silver_flights")
    return load_silver(warehouse).loaded.select(*CLEAN_COLUMNS)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows that can't be loaded into silver, and return each with its first rejection reason."""
    warehouse = Warehouse.copy_of(spark, data_dir, "bronze_flights", "silver_flights")
    return quarantine_rejects(warehouse).drop("raw_row", "rejected_at")


def silver_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of how many rows the next silver load would read, accept and reject."""
    bronze, silver = (
        read_table(spark, data_dir, name)
        for name in ("bronze_flights", "silver_flights")
    )
    counts = preview_silver_load(Warehouse.scratch(spark), bronze, silver)
    return create_local_df(
        spark, [counts], ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    )
