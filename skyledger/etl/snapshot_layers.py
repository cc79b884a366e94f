"""Full refresh of bronze and silver: all data is loaded, exact duplicates are dropped, and no rows are rejected."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clocks import leading_clock, leading_hour
from skyledger.functions.delays import route_code, binary_delay_label
from skyledger.functions.hashing import (
    content_hashes,
    content_key,
    may_cause_hash_collision,
)
from skyledger.functions.spelling import (
    exact_date,
    identifier,
    integer,
    non_empty,
    number,
    parse_integer,
)
from skyledger.operators.frames import aggregate, project, ensure_parallelism
from skyledger.operators.reading import (
    make_cached_parser,
    read_columns,
    read_columns_in_batches,
    without_empty,
)
from skyledger.schemas import RAW_COLUMNS, missing_required_fields
from skyledger.session import (
    CODEGEN_LIMIT_CONF,
    get_scan_parallelism_conf,
    session_settings,
)
from skyledger.sources.flight_csv import header_names, read_records
from skyledger.sources.landing import list_files, read_lines
from skyledger.sources.run_log import RunLog
from skyledger.sources.storage import FileEntry, materialize, temporary_folder
from skyledger.sources.tables import Warehouse, read_table
from skyledger.sources.text_files import landing_folder_of

log = logging.getLogger(__name__)

FLIGHT_FILE_GLOB = "flights_*.csv"

# Source fields that hold ids, counts and minutes. The rest stay strings. `#` stands for the diversion stop number.
_FIELDS_BY_PARSER = {
    identifier: """dot_id_reporting_airline originairportid originairportseqid origincitymarketid
        destairportid destairportseqid destcitymarketid div#airportid div#airportseqid""",
    integer: """dayofmonth dayofweek flight_number_reporting_airline originstatefips originwac deststatefips destwac
        cancelled diverted flights distancegroup divairportlandings""",
    number: """depdelay depdelayminutes depdel15 departuredelaygroups taxiout taxiin
        arrdelay arrdelayminutes arrdel15 arrivaldelaygroups crselapsedtime actualelapsedtime airtime distance
        carrierdelay weatherdelay nasdelay securitydelay lateaircraftdelay
        totaladdgtime longestaddgtime divactualelapsedtime divarrdelay divdistance div#totalgtime div#longestgtime""",
}
_FIELD_PARSERS = {
    field.replace("#", stop): parser
    for parser, fields in _FIELDS_BY_PARSER.items()
    for field in fields.split()
    for stop in "12345"
}
CLOCK_FIELDS = (
    "crsdeptime",
    "deptime",
    "wheelsoff",
    "wheelson",
    "crsarrtime",
    "arrtime",
)
_CALENDAR_FIELDS = ("year", "quarter", "month")


@dataclass(frozen=True)
class LoadedBronze:
    """The stored bronze rows. If `hash_is_exact`, rows share a source_row_hash exactly when all source fields match."""

    rows: DataFrame
    hash_is_exact: bool


def _to_bronze_batch(records: pa.RecordBatch) -> pa.RecordBatch:
    records = records.filter(pc.invert(records["is_blank"]))
    return pa.record_batch(
        {
            "bronze_id": records["load_order"],
            "source_file": records["source_file"],
            "source_year": make_cached_parser(parse_integer, pa.int32())(
                records["year"]
            ),
            "ingestion_timestamp": records["read_at"],
            "source_row_hash": content_hashes(records),
            **{column: without_empty(records[column]) for column in RAW_COLUMNS},
        }
    )


def load_snapshot_bronze(
    warehouse: Warehouse, files: Sequence[FileEntry], run_log: RunLog
) -> LoadedBronze:
    """Overwrite bronze with every non-empty line of `files`, as raw text with a content hash."""
    with run_log.stage("bronze") as stage_record:
        lines = read_lines(warehouse.spark, files)
        for name, summary in lines.files.items():
            if missing := missing_required_fields(header_names(summary)):
                log.warning("%s lacks required fields: %s", name, ", ".join(missing))
        table = warehouse.table("snapshot_bronze")
        bronze = table.overwrite(read_records(lines, _to_bronze_batch, table.ddl))
        hash_is_exact = (
            lines.rows.filter(may_cause_hash_collision("line_text")).count() == 0
        )
        stage_record.source_files = list(lines.files)
        stage_record.input_rows = stage_record.inserted_rows = table.row_count()
    return LoadedBronze(bronze, hash_is_exact)


def deduplicate_by_content(bronze: DataFrame, hash_is_exact: bool = False) -> DataFrame:
    """Deduplicate on all source fields, keeping the first row loaded. Missing columns are added as null.

    Only content keys and ids are shuffled to find the duplicates, which are usually few enough to broadcast.
    If `hash_is_exact`, the stored hash is used as the key, which avoids reading the source fields to compute one.
    """
    key_expr = "unhex(source_row_hash)" if hash_is_exact else content_key(RAW_COLUMNS)
    existing_columns = {column.lower() for column in bronze.columns}
    aligned_df = project(
        ensure_parallelism(bronze),
        "*",
        **{
            column: "CAST(NULL AS STRING)"
            for column in RAW_COLUMNS
            if column not in existing_columns
        },
    )
    with temporary_folder(bronze.sparkSession, "contents") as scratch_dir:
        keys_df = materialize(
            project(aligned_df, "bronze_id", content=key_expr), "keys", scratch_dir
        )
        duplicate_keys_df = aggregate(
            keys_df, "content", first_id="min(bronze_id)", copies="count(1)"
        ).filter("copies > 1")
        duplicates_df = keys_df.join(
            materialize(duplicate_keys_df, "repeated", scratch_dir), "content"
        ).filter("bronze_id > first_id")
        return aligned_df.join(
            materialize(duplicates_df.select("bronze_id"), "later-copies"),
            "bronze_id",
            "left_anti",
        )


def parse_source_fields(bronze: DataFrame, in_batches: bool = False) -> DataFrame:
    """Parse the source fields, keeping their names, and add the date, formatted times, hours, route and delay flag.

    Strings aren't trimmed. Year, quarter and month are recomputed from the date, and day_of_week 1 is Sunday.
    `in_batches` gives the same result, but is faster when all columns are used and slower when only a few are.
    """
    lineage_columns = [
        column for column in bronze.columns if column.lower() not in RAW_COLUMNS
    ]
    field_specs = {
        field: (_FIELD_PARSERS.get(field, non_empty), field)
        for field in RAW_COLUMNS
        if field not in _CALENDAR_FIELDS
    }
    time_specs = {
        **{f"{field}_formatted": (leading_clock, field) for field in CLOCK_FIELDS},
        "departure_hour": (leading_hour, "crsdeptime"),
        "arrival_hour": (leading_hour, "crsarrtime"),
    }
    parsed_df = (read_columns_in_batches if in_batches else read_columns)(
        bronze, lineage_columns, field_specs | time_specs
    )
    date_expr = exact_date("flightdate")
    # Each projection copies these wide rows field by field, so derive all remaining columns in a single one.
    return project(
        parsed_df,
        *lineage_columns,
        *field_specs,
        flight_date=date_expr,
        **{part: f"{part}({date_expr})" for part in _CALENDAR_FIELDS},
        day_of_week=f"dayofweek({date_expr})",
        **{name: name for name in time_specs},
        route_code=route_code("origin", "dest"),
        delay_flag=binary_delay_label("arrdel15", "arrdelayminutes"),
    )


def refresh_snapshot_silver(
    warehouse: Warehouse,
    bronze: DataFrame | str,
    run_log: RunLog,
    hash_is_exact: bool = False,
) -> DataFrame:
    """Overwrite silver from bronze, given as a DataFrame or as the name of a warehouse or catalog table."""
    with run_log.stage("silver") as stage_record, session_settings(
        warehouse.spark, get_scan_parallelism_conf(warehouse.spark) | CODEGEN_LIMIT_CONF
    ):
        if isinstance(bronze, str):
            bronze = (
                warehouse.read(bronze)
                if warehouse.table(bronze).exists()
                else warehouse.spark.table(bronze)
            )
        parsed_df = parse_source_fields(
            deduplicate_by_content(bronze, hash_is_exact), in_batches=True
        )
        silver = warehouse.table("snapshot_silver").overwrite(parsed_df)
        stage_record.input_rows, stage_record.inserted_rows = (
            bronze.count(),
            warehouse.table("snapshot_silver").row_count(),
        )
        stage_record.duplicate_rows = (
            stage_record.input_rows - stage_record.inserted_rows
        )
    return silver


def bronze_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flight files into a new bronze table, and return its lineage columns and main fields."""
    warehouse = Warehouse.scratch(spark)
    with landing_folder_of(spark, data_dir) as landing_dir:
        bronze = load_snapshot_bronze(
            warehouse,
            list_files(spark, landing_dir, FLIGHT_FILE_GLOB),
            RunLog(warehouse),
        )
    return bronze.rows.select(
        "source_file",
        "source_year",
        "source_row_hash",
        "flightdate",
        "reporting_airline",
        "tail_number",
        "origin",
        "origincityname",
        "dest",
        "crsdeptime",
        "arrdelay",
        "cancelled",
        "lateaircraftdelay",
        "div1airport",
    )


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all of bronze, and return its main typed and derived columns."""
    warehouse = Warehouse.scratch(spark)
    return refresh_snapshot_silver(
        warehouse, read_table(spark, data_dir, "bronze_flights"), RunLog(warehouse)
    ).select(
        "bronze_id",
        "flight_date",
        "year",
        "quarter",
        "month",
        "day_of_week",
        "cancelled",
        "diverted",
        "depdelay",
        "arrdelay",
        "distance",
        "carrierdelay",
        "crsdeptime_formatted",
        "arrtime_formatted",
        "departure_hour",
        "arrival_hour",
        "route_code",
        "delay_flag",
    )
