"""Reconciliation across layers, and consistency checks between the fields of each raw row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.etl.cleaning import IS_INVALID
from skyledger.functions.clocks import clock, hour_of, time_block
from skyledger.functions.delays import late_mark
from skyledger.functions.periods import weekday_from_monday
from skyledger.functions.spelling import date, integer, number, text
from skyledger.operators.frames import aggregate, project, union_all
from skyledger.sources.tables import Warehouse, read_table

_LAYERS = ("bronze", "silver", "fact")
# A fact row counts as altered if it differs from its silver row in any of these columns.
_OUTCOME_STRUCT = "struct(cancelled, diverted, departure_delay_minutes, arrival_delay_minutes, arrival_delay_flag)"

# Each row's flight date, scheduled hours and delays, where they can be parsed.
_BASE_COLUMNS = {
    "flown": date("flightdate"),
    "departure_hour": hour_of(clock("crsdeptime")),
    "arrival_hour": hour_of(clock("crsarrtime")),
    "departure_delay": number("depdelay"),
    "arrival_delay": number("arrdelay"),
}
# Source fields derivable from the base columns, mapped to (parser, expected value expression).
_DERIVED_FIELDS = {
    "year": (integer, "year(flown)"),
    "quarter": (integer, "quarter(flown)"),
    "month": (integer, "month(flown)"),
    "dayofmonth": (integer, "day(flown)"),
    "dayofweek": (integer, weekday_from_monday("flown")),
    "deptimeblk": (text, time_block("departure_hour")),
    "arrtimeblk": (text, time_block("arrival_hour")),
    "depdel15": (integer, f"int({late_mark('departure_delay')})"),
    "arrdel15": (integer, f"int({late_mark('arrival_delay')})"),
}


def reconcile_row_hashes(
    bronze: DataFrame, silver: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return source_file, load_state, per-layer row counts and `is_altered` for each source_row_hash in any layer.

    The layers are unioned and aggregated once, so no join is needed and duplicates are combined before the shuffle.
    """
    lineage_columns = ("source_row_hash", "source_file")
    all_layers_df = union_all(
        [
            project(
                bronze,
                *lineage_columns,
                layer="0",
                id="bronze_id",
                is_valid=f"NOT {IS_INVALID}",
            ),
            project(
                silver,
                *lineage_columns,
                layer="1",
                id="silver_id",
                outcome=_OUTCOME_STRUCT,
            ),
            project(
                fact,
                *lineage_columns,
                layer="2",
                id="flight_key",
                outcome=_OUTCOME_STRUCT,
            ),
        ],
        fill_missing=True,
    )
    hash_summary_df = aggregate(
        all_layers_df,
        "source_row_hash",
        source_file="coalesce(min_by(source_file, struct(layer, id)), '')",
        is_valid="any(is_valid)",
        **{
            f"{name}_rows": f"count_if(layer = {layer})"
            for layer, name in enumerate(_LAYERS)
        },
        in_silver="min_by(outcome, IF(layer = 1, id, NULL))",
        in_fact="min_by(outcome, IF(layer = 2, id, NULL))",
    )
    return project(
        hash_summary_df,
        *lineage_columns,
        *(f"{name}_rows" for name in _LAYERS),
        load_state="""CASE
            WHEN fact_rows > 0 THEN 'in_fact'
            WHEN silver_rows > 0 THEN 'awaiting_fact'
            WHEN is_valid THEN 'awaiting_silver'
            ELSE 'invalid'
        END""",
        is_altered="silver_rows > 0 AND fact_rows > 0 AND NOT in_silver <=> in_fact",
    )


def find_inconsistent_fields(bronze: DataFrame) -> DataFrame:
    """Return one row per bronze row and derived field that is `missing` or in `conflict`. One scan, no shuffle."""
    stack_args = ", ".join(
        f"'{field}', {field}, string({parser(field)}), string({expected})"
        for field, (parser, expected) in _DERIVED_FIELDS.items()
    )
    unpivot_expr = f"stack({len(_DERIVED_FIELDS)}, {stack_args}) AS (field_name, reported_value, reading, expected_value)"
    checks_df = project(bronze, "*", **_BASE_COLUMNS).selectExpr(
        "bronze_id", "source_file", unpivot_expr
    )
    return checks_df.filter(
        "expected_value IS NOT NULL AND NOT reading <=> expected_value"
    ).selectExpr(
        "bronze_id",
        "field_name",
        "source_file",
        "IF(reading IS NULL, 'missing', 'conflict') AS finding",
        "reported_value",
        "expected_value",
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each layer's rows and the distinct, duplicated and altered hashes, by source file and load state."""
    layers = map(
        Warehouse(spark, data_dir).as_of_now().read_table_or_export,
        ("bronze_flights", "silver_flights", "fact_flight"),
    )
    return aggregate(
        reconcile_row_hashes(*layers),
        "source_file",
        "load_state",
        hashes="count(1)",
        **{f"{name}_rows": f"sum({name}_rows)" for name in _LAYERS},
        repeated_hashes="count_if(greatest(bronze_rows, silver_rows, fact_rows) > 1)",
        altered_hashes="count_if(is_altered)",
    )


def raw_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze calendar fields, time blocks and delay flags that are inconsistent with the rest of their row."""
    return find_inconsistent_fields(read_table(spark, data_dir, "bronze_flights"))
