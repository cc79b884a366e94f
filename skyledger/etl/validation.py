"""Validation and inspection of a loaded star schema. Data quality failures are reported, never raised."""

from __future__ import annotations

import time
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import aggregate, project, union_all
from skyledger.operators.ranking import top
from skyledger.session import collect_totals, run_concurrently, create_local_df
from skyledger.sources.run_log import read_run_history
from skyledger.sources.star import DIMENSION_ROLES, STAR_TABLES, Star
from skyledger.sources.storage import materialize
from skyledger.sources.tables import Warehouse

_COUNTED_TABLES = ("bronze_flights", "silver_flights", *STAR_TABLES)
_OUTCOME_CONDITIONS = {
    "cancelled_flights": "cancelled = 1",
    "diverted_flights": "diverted = 1",
    "delayed_flights": "arrival_delay_flag = 1",
    "ontime_flights": "arrival_delay_flag = 0",
    "unknown_flights": "arrival_delay_flag IS NULL",
}
# Fact rows that match on all of these columns represent the same flight.
FLIGHT_NATURAL_KEY = (
    "date_key",
    "airline_key",
    "flight_number",
    "tail_number",
    "origin_airport_key",
    "destination_airport_key",
    "scheduled_departure_time",
    "actual_departure_time",
)


def _count_in_single_aggregation(
    dfs_by_name: Mapping[str, DataFrame], **agg_exprs: str
) -> dict[str, int]:
    """Count the rows of each DataFrame and evaluate `agg_exprs` over their union, all in a single aggregation."""
    union_df = union_all(
        (
            project(df, "*", counted_as=str(index))
            for index, df in enumerate(dfs_by_name.values())
        ),
        fill_missing=True,
    )
    count_exprs = {
        name: f"count_if(counted_as = {index})"
        for index, name in enumerate(dfs_by_name)
    }
    return collect_totals(aggregate(union_df, **count_exprs, **agg_exprs))


def _get_frames_to_count(star: Star, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    return {f"{name}_rows": star.table(name).select() for name in tables}


def validate_star(star: Star, output: Warehouse) -> dict[str, Any]:
    """Count table rows, orphans per foreign key, duplicate hashes and outcomes, and add a PASSED or FAILED status.

    The results are also written to `output` as a nested `validation` report. The fact table is scanned once for keys
    and outcomes and once for row hashes, of which only 128-bit fingerprints are shuffled.
    """
    start_time = time.monotonic()
    joined_df = star.fact
    for name, role in DIMENSION_ROLES.items():
        dim_keys_df = project(
            star.dimension(name), role.foreign_key, **{f"has_{name}": "true"}
        )
        joined_df = joined_df.join(dim_keys_df, role.foreign_key, "left")
    orphan_exprs = {
        f"unresolved_{role.foreign_key}": f"has_{name} IS NULL"
        for name, role in DIMENSION_ROLES.items()
    }
    hashes_df = star.fact.selectExpr(
        "xxhash64(source_row_hash)", "xxhash64(1, source_row_hash)"
    ).distinct()
    fact_dfs = {
        "fact_flight_rows": project(joined_df, **orphan_exprs, **_OUTCOME_CONDITIONS),
        "distinct_hashes": hashes_df.select(),
    }
    count_exprs = {
        name: f"count_if({name})" for name in (*orphan_exprs, *_OUTCOME_CONDITIONS)
    }
    counts = _count_in_single_aggregation(
        _get_frames_to_count(star, _COUNTED_TABLES) | fact_dfs, **count_exprs
    )
    row_counts = {f"{name}_rows": counts[f"{name}_rows"] for name in _COUNTED_TABLES}
    integrity = {name: counts[name] for name in orphan_exprs}
    integrity["total_unresolved"] = sum(integrity.values())
    integrity["duplicate_grain"] = (
        counts["fact_flight_rows"] - counts["distinct_hashes"]
    )
    outcomes = {name: counts[name] for name in _OUTCOME_CONDITIONS}
    status = "FAILED" if any(integrity.values()) else "PASSED"
    output.write_report(
        "validation",
        {
            "status": status,
            "duration_seconds": round(time.monotonic() - start_time, 3),
            "row_counts": row_counts,
            "integrity": integrity,
            "outcomes": outcomes,
        },
    )
    return {**row_counts, **integrity, **outcomes, "status": status}


def inspect_star(star: Star, output: Warehouse, num_rows: int = 10) -> DataFrame:
    """Write each table's first `num_rows` rows by key to `preview_<table>`; return their keys and table row counts."""

    def write_preview(name: str) -> DataFrame:
        # Fetching the keys first lets Parquet skip the other columns in nearly all row groups.
        df = star.table(name)
        key_column = star.table(name).columns[0]
        preview_keys = [
            row[0] for row in df.select(key_column).orderBy(key_column).take(num_rows)
        ]
        preview_df = top(
            df.filter(F.col(key_column).isin(preview_keys)),
            num_rows,
            key_column,
            rank="preview_no",
        )
        return output.table(f"preview_{name}").overwrite(preview_df)

    jobs = [
        lambda: _count_in_single_aggregation(_get_frames_to_count(star, STAR_TABLES)),
        *(partial(write_preview, name) for name in STAR_TABLES),
    ]
    row_counts, *preview_dfs = run_concurrently(output.spark, jobs)
    summary_dfs = []
    for name, preview_df in zip(STAR_TABLES, preview_dfs):
        row_count = row_counts[f"{name}_rows"]
        keys_df = (
            preview_df.select(*preview_df.columns[:2])
            if row_count
            else output.spark.sql("SELECT 0, CAST(NULL AS BIGINT)")
        )
        keys_df = keys_df.toDF("preview_no", "row_key")
        summary_dfs.append(
            keys_df.selectExpr(
                f"'{name}' AS table_name", "*", f"{row_count}L AS total_rows"
            )
        )
    return union_all(summary_dfs)


def find_duplicate_flights(fact_df: DataFrame) -> DataFrame:
    """Return one row for each flight that is duplicated in the fact table.

    Duplicates with different row hashes were resent by the source. `loaded_twice` is true when some share a hash,
    which indicates a load problem instead.

    The first pass shuffles only an 8-byte fingerprint per flight. Only flights with a duplicate fingerprint are then
    grouped by the full natural key, with their row hashes and file names.
    """
    hashed_df = project(
        fact_df, "*", fingerprint=f"xxhash64({', '.join(FLIGHT_NATURAL_KEY)})"
    )
    candidates_df = (
        aggregate(hashed_df, "fingerprint", copies="count(1)")
        .filter("copies > 1")
        .drop("copies")
    )
    agg_df = aggregate(
        hashed_df.join(
            materialize(candidates_df, "fingerprints"), "fingerprint", "left_semi"
        ),
        *FLIGHT_NATURAL_KEY,
        first_flight_key="min(flight_key)",
        last_flight_key="max(flight_key)",
        copies="count(1)",
        distinct_hashes="count(DISTINCT source_row_hash)",
        distinct_files="count(DISTINCT source_file)",
    )
    return project(
        agg_df.filter("copies > 1").drop(*FLIGHT_NATURAL_KEY),
        "*",
        loaded_twice="distinct_hashes < copies",
    )


def warehouse_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the star schema and return the results as a single row."""
    results = validate_star(Star.at(spark, data_dir), Warehouse.scratch(spark))
    counts_schema = ", ".join(f"{name} bigint" for name in results if name != "status")
    return create_local_df(spark, [results], f"{counts_schema}, status string")


def warehouse_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star table's row count and first ten keys. Save any run log with the previews, newest first."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark)
    if source.table("run_log").exists():
        output.table("preview_run_log").overwrite(read_run_history(source))
    return inspect_star(Star.at(spark, data_dir), output)


def duplicate_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate flights in the fact table and whether they were resent or loaded twice."""
    return find_duplicate_flights(Star.at(spark, data_dir).fact)
