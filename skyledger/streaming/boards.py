"""Streaming views of incoming facts: daily delay metrics per airport, and tarmac alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.delays import ELIGIBLE_DEPARTURE
from skyledger.operators.frames import aggregate, known, project
from skyledger.operators.merging import deduplicate_new_rows, upsert
from skyledger.operators.running import running_total
from skyledger.session import session_settings
from skyledger.sources.star import Star
from skyledger.sources.tables import Warehouse
from skyledger.streaming.batches import MicroBatch, start_batches
from skyledger.streaming.replay import replay

# Tarmac delay thresholds in minutes: warning, plan a return to the gate, and the legal limit.
YELLOW_MINUTES = 90
RETURN_MINUTES = 120
LIMIT_MINUTES = 180

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AIRPORT_DAY_KEYS = ("airport_id", "flight_date")
_FACT_KEY_COLUMNS = ("flight_key", "date_key", "origin_airport_key")
# Flight keys are unique, so this also bounds the number of alerts per block.
_KEYS_PER_BLOCK = 100_000


def _with_airport_and_date(facts_df: DataFrame, star: Star) -> DataFrame:
    enriched_df = star.describe(facts_df, "date", "origin").withColumnRenamed(
        "origin_airport_id", "airport_id"
    )
    return known(enriched_df, *_AIRPORT_DAY_KEYS)


def start_delay_board(
    facts_df: DataFrame, star: Star, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated airport-day aggregates into `airport_daily_delays`.

    There is no watermark, so late-arriving records always count toward their flight date. The state store and the
    table hold one row per airport and day, regardless of the number of flights.
    """
    daily_delays_df = aggregate(
        _with_airport_and_date(facts_df, star),
        *_AIRPORT_DAY_KEYS,
        total_flights="count(1)",
        cancelled_flights="count_if(cancelled = 1)",
        eligible_departures=f"count_if({ELIGIBLE_DEPARTURE})",
        delayed_departures=f"count_if({ELIGIBLE_DEPARTURE} AND dep_del15 = 1)",
        avg_dep_delay="avg(departure_delay_minutes)",
        max_dep_delay="max(departure_delay_minutes)",
    )

    def upsert_batch(batch: MicroBatch) -> None:
        # The upsert reads the batch twice, and Spark only commits state for a batch that is fully consumed.
        updates_df = batch.rows.persist()
        try:
            updates_df.count()
            enriched_df = updates_df.join(star.airport_codes(), "airport_id")
            batch.overwrite(
                "airport_daily_delays",
                lambda target_df: upsert(target_df, enriched_df, _AIRPORT_DAY_KEYS),
            )
        finally:
            updates_df.unpersist()

    # Each shuffle partition has a state store that writes files in every batch, so use at most one per core.
    num_partitions = min(
        int(warehouse.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        warehouse.spark.sparkContext.defaultParallelism,
    )
    with session_settings(
        warehouse.spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    ):
        return start_batches(
            daily_delays_df,
            warehouse,
            "delay_board",
            upsert_batch,
            every,
            output_mode="update",
        )


def start_tarmac_alerts(
    facts_df: DataFrame, star: Star, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append one alert to `tarmac_alerts` per flight with an excessive taxi-out time. Facts must arrive in key order."""
    tarmac_delays_df = _with_airport_and_date(
        facts_df.filter(f"taxi_out_minutes >= {YELLOW_MINUTES}"), star
    )

    def append_alerts(batch: MicroBatch) -> None:
        batch.append(
            {
                "tarmac_alerts": build_new_alerts(
                    batch.rows, warehouse.read("tarmac_alerts")
                )
            }
        )

    return start_batches(
        tarmac_delays_df, warehouse, "tarmac_alerts", append_alerts, every
    )


def build_new_alerts(tarmac_delays_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Build one alert per new source_row_hash, continuing the numbering in `existing_df` for each airport and day."""
    new_df = deduplicate_new_rows(
        tarmac_delays_df,
        existing_df,
        "source_row_hash",
        "flight_key",
        tarmac_delays_df.count(),
    )
    prior_counts_df = aggregate(
        existing_df, *_AIRPORT_DAY_KEYS, flight_key="min(flight_key)", alerts="count(1)"
    )
    combined_df = project(new_df, "*", alerts="1L").unionByName(
        prior_counts_df, allowMissingColumns=True
    )
    numbered_df = running_total(
        combined_df, _AIRPORT_DAY_KEYS, "flight_key", "alerts", _KEYS_PER_BLOCK
    )
    level_expr = f"""CASE
        WHEN taxi_out_minutes > {LIMIT_MINUTES} THEN 'violation'
        WHEN taxi_out_minutes >= {RETURN_MINUTES} THEN 'return'
        ELSE 'yellow'
    END"""
    return project(
        known(numbered_df, "source_row_hash"),
        "*",
        alert_level=level_expr,
        alert_no="running_total",
    )


def stream_airport_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table through the daily delay query and return the final `airport_daily_delays` table."""
    star = Star.at(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    departures_df = star.fact.select(
        *_FACT_KEY_COLUMNS, "cancelled", "departure_delay_minutes", "dep_del15"
    )
    for facts_df in replay(departures_df, "flight_key"):
        start_delay_board(facts_df, star, warehouse).awaitTermination()
    return warehouse.read("airport_daily_delays")


def stream_tarmac_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table through the tarmac alert query and return all generated alerts."""
    star = Star.at(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for facts_df in replay(
        star.fact.select(*_FACT_KEY_COLUMNS, "taxi_out_minutes", "source_row_hash"),
        "flight_key",
    ):
        start_tarmac_alerts(facts_df, star, warehouse).awaitTermination()
    return warehouse.read("tarmac_alerts").drop("source_row_hash")
