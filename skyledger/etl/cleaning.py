"""Bronze-to-silver cleaning, validation and deduplication rules, shared by batch and streaming loads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from skyledger.etl.increments import Increment
from skyledger.functions.clocks import clock, hour_of
from skyledger.functions.delays import route_code, nullable_delay_label
from skyledger.functions.periods import weekday_from_monday
from skyledger.functions.spelling import (
    date,
    identifier,
    integer,
    number,
    text,
    coalesce_nonzero,
)
from skyledger.operators.frames import (
    aggregate,
    observe_metrics,
    project,
    ensure_parallelism,
)
from skyledger.operators.merging import broadcast_if_small
from skyledger.sources.storage import materialize

DUPLICATE_REASON = "Duplicate source_row_hash in current ingestion"
OUTCOMES = ("known", "duplicate", "invalid", "loaded")


def _airport_fields(endpoint: str, raw_prefix: str) -> dict:
    return {
        f"{endpoint}_airport_id": (f"{raw_prefix}airportid", identifier),
        f"{endpoint}_airport_seq_id": (f"{raw_prefix}airportseqid", identifier),
        f"{endpoint}_city_market_id": (f"{raw_prefix}citymarketid", identifier),
        f"{endpoint}_airport_code": (raw_prefix, text),
        f"{endpoint}_city": (f"{raw_prefix}cityname", text),
        f"{endpoint}_state": (f"{raw_prefix}state", text),
        f"{endpoint}_state_fips": (f"{raw_prefix}statefips", text),
        f"{endpoint}_state_name": (f"{raw_prefix}statename", text),
        f"{endpoint}_wac": (f"{raw_prefix}wac", integer),
    }


# Silver column -> (source field, parser), for columns that map to a single source field.
SILVER_FIELDS = {
    "flight_date": ("flightdate", date),
    "year": ("year", integer),
    "quarter": ("quarter", integer),
    "month": ("month", integer),
    "day_of_month": ("dayofmonth", integer),
    "day_of_week": ("dayofweek", integer),
    "reporting_airline": ("reporting_airline", text),
    "dot_id_reporting_airline": ("dot_id_reporting_airline", identifier),
    "iata_code_reporting_airline": ("iata_code_reporting_airline", text),
    **_airport_fields("origin", "origin"),
    **_airport_fields("destination", "dest"),
    "flight_number": ("flight_number_reporting_airline", text),
    "tail_number": ("tail_number", text),
    "scheduled_departure_time": ("crsdeptime", clock),
    "actual_departure_time": ("deptime", clock),
    "scheduled_arrival_time": ("crsarrtime", clock),
    "actual_arrival_time": ("arrtime", clock),
    "departure_delay_minutes": ("depdelay", number),
    "arrival_delay_minutes": ("arrdelay", number),
    "taxi_out_minutes": ("taxiout", number),
    "taxi_in_minutes": ("taxiin", number),
    "scheduled_elapsed_minutes": ("crselapsedtime", number),
    "actual_elapsed_minutes": ("actualelapsedtime", number),
    "air_time_minutes": ("airtime", number),
    "flights": ("flights", number),
    "distance_miles": ("distance", number),
    "distance_group": ("distancegroup", integer),
    "cancelled": ("cancelled", integer),
    "cancellation_code": ("cancellationcode", text),
    "diverted": ("diverted", integer),
    "carrier_delay_minutes": ("carrierdelay", number),
    "weather_delay_minutes": ("weatherdelay", number),
    "nas_delay_minutes": ("nasdelay", number),
    "security_delay_minutes": ("securitydelay", number),
    "late_aircraft_delay_minutes": ("lateaircraftdelay", number),
}

_LINEAGE_COLUMNS = ("source_row_hash", "bronze_id", "source_file", "source_year")
_MONTH = coalesce_nonzero("month", "month(flight_date)")
_DEFAULTED_COLUMNS = {
    "year": coalesce_nonzero("year", "year(flight_date)"),
    "quarter": coalesce_nonzero("quarter", f"CAST(ceil({_MONTH} / 3) AS INT)"),
    "month": _MONTH,
    "day_of_month": coalesce_nonzero("day_of_month", "day(flight_date)"),
    "day_of_week": f"coalesce(day_of_week, {weekday_from_monday('flight_date')})",
    "flights": coalesce_nonzero("flights", "1D"),
    "cancelled": "coalesce(cancelled, 0)",
    "diverted": "coalesce(diverted, 0)",
}
_DERIVED_COLUMNS = {
    "departure_hour": hour_of("scheduled_departure_time"),
    "arrival_hour": hour_of("scheduled_arrival_time"),
    "route_code": route_code("origin_airport_code", "destination_airport_code"),
    "arrival_delay_flag": nullable_delay_label(
        "cancelled", "diverted", "arr_del15", "arrival_delay_minutes"
    ),
}
CLEAN_COLUMNS = (*_LINEAGE_COLUMNS, *SILVER_FIELDS, *_DERIVED_COLUMNS)


def _format_nullable(value: str) -> str:
    return f"coalesce(CAST({value} AS STRING), 'None')"


def _airport_check(endpoint: str, field: str) -> tuple[str, str]:
    code = text(field.lower())
    airport_id = identifier(f"{field.lower()}airportid")
    message = f"Missing {endpoint} airport identifiers ({field}=\\'%s\\', ID=\\'%s\\')"
    failure_condition = f"{code} IS NULL OR coalesce({airport_id}, 0) = 0"
    return (
        failure_condition,
        f"printf('{message}', {_format_nullable(code)}, {_format_nullable(airport_id)})",
    )


# (failure condition, rejection reason) pairs for the fields required by the star schema.
_VALIDATION_RULES = (
    (
        f"{date('flightdate')} IS NULL",
        f"printf('Invalid or missing FlightDate: \\'%s\\'', {_format_nullable('flightdate')})",
    ),
    _airport_check("origin", "Origin"),
    _airport_check("destination", "Dest"),
    (f"{text('reporting_airline')} IS NULL", "'Missing Reporting_Airline'"),
)
IS_INVALID = f"({' OR '.join(condition for condition, _ in _VALIDATION_RULES)})"
_REJECTION_REASON = f"CASE {' '.join(f'WHEN {condition} THEN {reason}' for condition, reason in _VALIDATION_RULES)} END"


def clean_bronze(bronze_df: DataFrame) -> DataFrame:
    """Parse bronze rows into silver columns, fill missing date parts, and derive hours, route and delay label.

    `has_invalid_time` flags a scheduled departure time that is present but cannot be parsed.
    """
    parsed_df = project(
        bronze_df,
        *_LINEAGE_COLUMNS,
        "crsdeptime",
        arr_del15=number("arrdel15"),
        **{name: parser(field) for name, (field, parser) in SILVER_FIELDS.items()},
    )
    return project(
        parsed_df,
        *_LINEAGE_COLUMNS,
        **{name: _DEFAULTED_COLUMNS.get(name, name) for name in SILVER_FIELDS},
        **_DERIVED_COLUMNS,
        has_invalid_time="crsdeptime != '' AND scheduled_departure_time IS NULL",
    )


@dataclass(frozen=True)
class RowClassification:
    """Bronze rows with their materialized `outcomes` (bronze_id, source_row_hash, outcome) and counts per outcome.

    Each row gets the first outcome that applies: `known` (its hash is already in silver), `duplicate` (an earlier
    valid row has the same hash), `invalid` (it fails validation) or `loaded` (it is accepted into silver).
    """

    bronze: Increment
    outcomes: DataFrame
    counts: dict[str, int]

    @classmethod
    def of(
        cls,
        bronze_df: DataFrame,
        lookup_existing_hashes: Callable[[DataFrame, int], DataFrame],
        scratch_dir: str,
        max_id_before_run: int | None = None,
    ) -> RowClassification:
        """Validate each row once, then detect known and duplicate hashes on a narrow projection in `scratch_dir`.

        `lookup_existing_hashes` takes the incoming hashes and their row count and returns silver's `stored_id` for
        each match, like `HashIndex.matches`. Silver rows with ids above `max_id_before_run` were loaded by earlier
        batches of the same run, so rows that match them count as duplicates.
        """
        validated_df = project(
            bronze_df, "bronze_id", "source_row_hash", is_valid=f"NOT {IS_INVALID}"
        )
        id_bounds = {
            "first_id": "coalesce(min(bronze_id), 0)",
            "last_id": "coalesce(max(bronze_id), 0)",
        }
        validated_df, input_metrics = observe_metrics(
            validated_df, count="count(1)", **id_bounds
        )
        validated_df = materialize(validated_df, "checks", scratch_dir)
        increment = Increment(bronze_df, "bronze_id", **input_metrics.get)
        hashes_df = aggregate(
            validated_df,
            "source_row_hash",
            first_valid_id="min(IF(is_valid, bronze_id, NULL))",
            copies="count(1)",
        )
        hashes_df = hashes_df.join(
            lookup_existing_hashes(validated_df, increment.count),
            "source_row_hash",
            "left",
        )
        is_known = (
            "stored_id IS NOT NULL"
            if max_id_before_run is None
            else f"stored_id <= {max_id_before_run}L"
        )
        outcome_expr = f"""CASE
            WHEN {is_known} THEN 'known'
            WHEN stored_id IS NOT NULL OR first_valid_id < bronze_id THEN 'duplicate'
            WHEN is_valid THEN 'loaded'
            ELSE 'invalid'
        END"""
        # Materialize this small set of hashes so Spark can either broadcast it or split skewed join partitions.
        repeated_hashes_df = materialize(
            hashes_df.filter("copies > 1 OR stored_id IS NOT NULL"),
            "hashes",
            scratch_dir,
        )
        outcomes_df = project(
            validated_df.join(repeated_hashes_df, "source_row_hash", "left"),
            "bronze_id",
            "source_row_hash",
            outcome=outcome_expr,
        )
        outcomes_df, counts = observe_metrics(
            outcomes_df, **{name: f"count_if(outcome = '{name}')" for name in OUTCOMES}
        )
        return cls(
            increment, materialize(outcomes_df, "outcomes", scratch_dir), counts.get
        )

    def narrowed(self, subset_df: DataFrame) -> RowClassification:
        """Return a copy restricted to a subset of the bronze rows, with the same outcomes and counts."""
        return replace(self, bronze=replace(self.bronze, rows=subset_df))

    def accepted(self) -> DataFrame:
        """Return the cleaned rows to load into silver, joining on the smaller of the accepted and excluded id sets."""
        mostly_accepted = 2 * self.counts["loaded"] > self.bronze.count
        ids_df = (
            self._with_outcome("known", "duplicate", "invalid")
            if mostly_accepted
            else self._with_outcome("loaded")
        )
        return clean_bronze(
            ensure_parallelism(self.bronze.rows).join(
                ids_df, "bronze_id", "left_anti" if mostly_accepted else "left_semi"
            )
        )

    def rejected(self) -> DataFrame:
        """Return the rows to quarantine, each with its first rejection reason and the full raw row as JSON."""
        return project(
            self.bronze.rows.join(
                self._with_outcome("duplicate", "invalid"), "bronze_id"
            ),
            "bronze_id",
            "source_file",
            "source_row_hash",
            rejection_reason=f"IF(outcome = 'duplicate', '{DUPLICATE_REASON}', {_REJECTION_REASON})",
            raw_row="to_json(struct(* EXCEPT (outcome)), map('ignoreNullFields', 'false'))",
            rejected_at="localtimestamp()",
        )

    def _with_outcome(self, *outcomes: str) -> DataFrame:
        ids_df = self.outcomes.filter(self.outcomes["outcome"].isin(*outcomes)).drop(
            "source_row_hash"
        )
        return broadcast_if_small(
            ids_df, sum(self.counts[outcome] for outcome in outcomes)
        )
