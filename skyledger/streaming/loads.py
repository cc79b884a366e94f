"""Streaming versions of the bronze, silver and fact loads. They apply the same rules as the batch loads.

Duplicates must be detected however late they arrive, which rules out a watermark. Rows are therefore deduplicated
against the target table itself, instead of a state store that would keep a second copy of every hash indefinitely.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.etl.bronze import FileOutcome, ingest_files, build_load_report
from skyledger.etl.cleaning import DUPLICATE_REASON, RowClassification
from skyledger.etl.dimensions import merge_dates, upsert_dimensions
from skyledger.etl.facts import (
    IS_RESOLVED,
    as_facts,
    new_flights,
    read_back,
    release_held_flights,
    with_foreign_keys,
)
from skyledger.etl.increments import LAST_ID, Increment, last_id
from skyledger.etl.silver import stage_load
from skyledger.operators.frames import aggregate, project
from skyledger.operators.merging import aggregate_matching_keys
from skyledger.session import run_concurrently
from skyledger.sources.hash_index import KEY, HashIndex
from skyledger.sources.landing import to_delivery_entries, list_files
from skyledger.sources.star import STAR_TABLES, Star
from skyledger.sources.storage import materialize, temporary_folder
from skyledger.sources.tables import Warehouse, read_table
from skyledger.sources.text_files import landing_folder_of
from skyledger.streaming.batches import MicroBatch, start_batches
from skyledger.streaming.replay import replay

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STREAM_STARTS_AFTER = "stream_starts_after"
# Maps each hold reason to the foreign key that is missing in that case.
_HOLD_REASON_KEYS = {
    "airline": "airline_key",
    "origin": "origin_airport_key",
    "destination": "destination_airport_key",
    "route": "route_key",
}


def watch_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int = 100,
    pattern: str = "*.csv",
) -> DataFrame:
    """Return a stream of the CSV files arriving in the landing folder. Files must appear atomically, e.g. by rename.

    Only each file's path and length are selected. The loader reads the content, so that it can split large files.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # By default Spark ignores files over a week older than the newest one, which could drop late deliveries.
    reader = reader.options(
        pathGlobFilter=pattern, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.load(landing_dir).select("path", "length")


def start_bronze_load(
    files_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that loads new files into bronze and reports read, inserted and rejected lines per micro-batch.

    The manifest ensures each file is loaded once, even if a micro-batch is retried or a batch run already loaded it.
    """
    return start_batches(
        files_df, warehouse, "bronze_load", load_arrived_files, trigger_interval
    )


def load_arrived_files(batch: MicroBatch) -> list[FileOutcome]:
    """Ingest the files listed in a micro-batch from `watch_landing_folder`."""
    outcomes = ingest_files(
        batch.warehouse,
        to_delivery_entries(batch.warehouse.spark, dict(batch.rows.collect())),
    )
    if any(outcome.status != "SKIPPED" for outcome in outcomes):
        batch.warehouse.write_report(
            f"bronze_stream/batch_{batch.number}", build_load_report(outcomes)
        )
    return outcomes


def start_silver_load(
    bronze_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that routes each bronze row to silver or quarantine. Rows must arrive in load order.

    Rows whose hash was already in silver before the stream first started are only recorded in `silver_skipped`.
    """
    return start_batches(
        bronze_df, warehouse, "silver_load", _load_silver_batch, trigger_interval
    )


def _load_silver_batch(batch: MicroBatch) -> None:
    if batch.is_in("silver_flights"):
        return
    silver_table = batch.warehouse.table("silver_flights")
    skipped_table = batch.warehouse.table("silver_skipped")
    max_silver_id = last_id(silver_table, "silver_id")
    saved_starts_after = skipped_table.note(_STREAM_STARTS_AFTER)
    starts_after = max_silver_id if saved_starts_after is None else saved_starts_after
    with temporary_folder(silver_table.spark, "silver-batch") as scratch_dir:
        hash_index = HashIndex(silver_table, "silver_id", scratch_dir)
        classification = RowClassification.of(
            batch.rows, hash_index.matches, scratch_dir, starts_after
        )
        staged_load, staged_skipped = run_concurrently(
            silver_table.spark,
            [
                partial(
                    stage_load, classification, silver_table, hash_index, max_silver_id
                ),
                partial(
                    skipped_table.stage,
                    classification.outcomes.filter("outcome = 'known'"),
                ),
            ],
        )
    batch.commit(
        *staged_load.changes,
        skipped_table.appending(staged_skipped, {_STREAM_STARTS_AFTER: starts_after}),
    )


def start_fact_load(
    silver_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends new silver flights to the fact table, extending the date dimension as needed.

    Rows must arrive in load order. Flights whose airline, airports or route don't exist yet stay in `held_flights`
    until `etl.facts.release_held_flights` loads them. `fact_load_log` records the keys resolved for every new flight.
    """
    return start_batches(
        silver_df, warehouse, "fact_load", _load_fact_batch, trigger_interval
    )


def _load_fact_batch(batch: MicroBatch) -> None:
    if batch.is_in("fact_flight"):
        return
    warehouse = batch.warehouse
    fact_table, held_table, log_table = map(
        warehouse.table, ("fact_flight", "held_flights", "fact_load_log")
    )
    increment, max_key, _ = run_concurrently(
        warehouse.spark,
        [
            partial(Increment.of, batch.rows, "silver_id"),
            partial(last_id, fact_table, "flight_key"),
            partial(
                batch.overwrite,
                "dim_date",
                lambda dates_df: merge_dates(dates_df, batch.rows).hint("rebalance"),
            ),
        ],
    )
    with temporary_folder(warehouse.spark, "fact-batch") as scratch_dir:
        fact_index = HashIndex(fact_table, "flight_key", scratch_dir)
        new_flights_df = new_flights(
            increment,
            fact_index,
            held_index := HashIndex(held_table, "silver_id", scratch_dir),
        )
        keyed_df = materialize(
            with_foreign_keys(new_flights_df, Star(warehouse.read)),
            "keyed",
            scratch_dir,
        )
        staged_facts, staged_held, staged_log = run_concurrently(
            warehouse.spark,
            [
                partial(
                    fact_table.stage, as_facts(keyed_df, increment.new_id(max_key))
                ),
                partial(held_table.stage, keyed_df.filter(f"NOT ({IS_RESOLVED})")),
                partial(
                    log_table.stage,
                    project(
                        keyed_df, "*", outcome=f"IF({IS_RESOLVED}, 'loaded', 'held')"
                    ),
                ),
            ],
        )
    batch.commit(
        fact_table.appending(
            staged_facts,
            {LAST_ID: increment.last_new_id(max_key)}
            | fact_index.notes_with(staged_facts),
        ),
        held_table.appending(staged_held, held_index.notes_with(staged_held)),
        log_table.appending(staged_log),
    )


def read_silver_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of each bronze row, read from the three tables the silver stream writes."""
    starts_after = warehouse.table("silver_skipped").note(_STREAM_STARTS_AFTER)
    added_df = warehouse.read("silver_flights").filter(
        "false" if starts_after is None else f"silver_id > {starts_after}L"
    )
    id_cols = ("bronze_id", "source_row_hash")
    loaded_df = added_df.selectExpr(
        *id_cols,
        "'loaded' AS outcome",
        "flight_date",
        "route_code",
        "arrival_delay_minutes",
    )
    outcome_expr = (
        f"IF(rejection_reason = '{DUPLICATE_REASON}', 'duplicate', 'invalid')"
    )
    not_loaded_df = project(
        warehouse.read("silver_quarantine"), *id_cols, outcome=outcome_expr
    ).union(project(warehouse.read("silver_skipped"), *id_cols, outcome="'known'"))
    return loaded_df.unionByName(not_loaded_df, allowMissingColumns=True)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source files into a new bronze table and return row counts per file and airline."""
    warehouse = Warehouse.scratch(spark)
    with landing_folder_of(spark, data_dir) as landing_dir:
        files_per_batch = len(list_files(spark, landing_dir)) // 3 + 1
        start_bronze_load(
            watch_landing_folder(spark, landing_dir, files_per_batch), warehouse
        ).awaitTermination()
    return aggregate(
        warehouse.read("bronze_flights").fillna("", ["reporting_airline", "arrdelay"]),
        "source_file",
        "reporting_airline",
        bronze_rows="count(1)",
        blank_arrdelay_rows="count_if(arrdelay = '')",
    )


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a copy of silver and return the outcome of every bronze row."""
    warehouse = Warehouse.copy_of(spark, data_dir, "silver_flights")
    for bronze_df in replay(read_table(spark, data_dir, "bronze_flights"), "bronze_id"):
        start_silver_load(bronze_df, warehouse).awaitTermination()
    return read_silver_outcomes(warehouse)


def _stream_into_copy_of_star(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.copy_of(spark, data_dir, *STAR_TABLES)
    for silver_df in replay(read_table(spark, data_dir, "silver_flights"), "silver_id"):
        start_fact_load(silver_df, warehouse).awaitTermination()
    return warehouse


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into a copy of the star schema and return each new flight's keys and outcome (loaded or held)."""
    return _stream_into_copy_of_star(spark, data_dir).read("fact_load_log")


def held_flight_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into a copy of the star schema, upsert the dimensions, and return the released held flights."""
    warehouse = _stream_into_copy_of_star(spark, data_dir)
    upsert_dimensions(warehouse, read_table(spark, data_dir, "silver_flights"))
    released_df = release_held_flights(warehouse)
    reason_exprs = ", ".join(
        f"IF({key} IS NULL, '{reason}', NULL)"
        for reason, key in _HOLD_REASON_KEYS.items()
    )
    reasons_df = project(
        warehouse.read("fact_load_log").filter("outcome = 'held'"),
        KEY,
        "silver_id",
        held_for=f"concat_ws(',', {reason_exprs})",
    )
    counts_df = aggregate_matching_keys(
        warehouse.read("fact_flight"),
        released_df,
        KEY,
        released_df.count(),
        fact_copies="count(1)",
    )
    return (
        read_back(released_df, Star(warehouse.read))
        .join(reasons_df, KEY)
        .join(counts_df, KEY)
        .select(
            KEY,
            "silver_id",
            "held_for",
            "flight_key",
            "full_date",
            "reporting_airline",
            "origin_airport_id",
            "destination_airport_id",
            "route_code",
            "flight_number",
            "arrival_delay_minutes",
            "cancelled",
            "arrival_delay_flag",
            "fact_copies",
        )
    )
