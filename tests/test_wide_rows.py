"""Tests for batched parsing of wide rows in the full refresh. All inputs are synthetic, many deliberately malformed."""

import itertools
import re

import pyarrow as pa
import pytest

from skyledger.etl.snapshot_layers import load_snapshot_bronze, parse_source_fields
from skyledger.functions.csv_line import csv_fields, split_lines
from skyledger.functions.hashing import content_hash
from skyledger.operators.reading import make_cached_parser
from skyledger.plans.full_refresh import run_full_refresh
from skyledger.plans.settings import Settings
from skyledger.schemas import RAW_COLUMNS
from skyledger.session import session_settings
from skyledger.sources.landing import list_files
from skyledger.sources.run_log import RunLog
from tests.support import bronze_row, column, make_csv_text, create_table_df, raw_flight
from tests.test_functions import PARSING_CASES, evaluate
from tests.test_scale import get_scanned_columns, plans_run


def all_texts(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_refresh_scans_all_bronze_columns_once_and_parses_numbers_without_rlike(
    spark, landing, warehouse
):
    (landing / "flights_2024.csv").write_text(
        make_csv_text([raw_flight(), raw_flight(arrdelay="3.00"), raw_flight()])
    )
    with session_settings(
        spark, {"spark.sql.debug.maxToStringFields": "1000"}
    ), plans_run(spark) as plans:
        counts = run_full_refresh(
            spark, Settings(str(landing), warehouse.root), last_stage="silver"
        )
    assert counts == {"bronze_rows": 3, "silver_rows": 2, "duplicates_removed": 1}
    assert (
        sum(
            "div5tailnum" in columns
            for columns in get_scanned_columns(plans, "snapshot_bronze")
        )
        == 1
    )
    assert set(re.findall(r"RLIKE\((\w+)", "".join(plans))) == {"flightdate"}


def test_deduplication_keeps_distinct_rows_on_hash_collision(spark, landing, warehouse):
    left = raw_flight(arrdel15="1|", arrdelay="2")
    right = raw_flight(arrdel15="1", arrdelay="|2")
    (landing / "flights_2024.csv").write_text(make_csv_text([left, right, left]))
    run_full_refresh(spark, Settings(str(landing), warehouse.root), last_stage="silver")
    assert len(set(column(warehouse.read("snapshot_bronze"), "source_row_hash"))) == 1
    assert column(warehouse.read("snapshot_silver"), "bronze_id") == [1, 2]


def test_bronze_row_hash_matches_content_hash_for_irregular_headers_and_lines(
    spark, landing, warehouse
):
    (landing / "a.csv").write_text(
        make_csv_text(
            [raw_flight(origincityname='Ålder "Old", XA'), "", '2024.0,"1"x,"un']
        )
    )
    (landing / "b.csv").write_text(
        make_csv_text([raw_flight(), "a,b,c,d,e"], fields=["DEST", "", "Year", "Dest"])
    )
    bronze_df = load_snapshot_bronze(
        warehouse, list_files(spark, str(landing)), RunLog(warehouse)
    ).rows
    actual_df = bronze_df.selectExpr(
        "bronze_id",
        "source_year",
        "quarter",
        "dest",
        f"source_row_hash = {content_hash()}",
    )
    assert sorted(actual_df.collect()) == [
        (1, 2024, "1", "BBB", True),
        (3, 2024, "1x", None, True),
        (4, 2024, None, "BBB", True),
        (5, None, None, "a", True),
    ]


def test_batched_parsing_matches_sql_parsing(spark):
    boundary_values = [
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0, 1)
    ]
    raw_values = [
        None,
        "0" * 5000 + "7",
        "9" * 5000,
        "1_000",
        "1.0e999",
        "1.e-999",
        "7\n",
        "\x0b7",
        "2401",
        "2459",
        "2360",
        *(
            f"{boundary}{suffix}"
            for boundary in boundary_values
            for suffix in ("", ".9", ".0e0")
        ),
        *itertools.chain(*PARSING_CASES.values()),
        *all_texts("07.e- ", 4),
    ]
    rows = [
        bronze_row(bronze_id, **dict.fromkeys(RAW_COLUMNS, value))
        for bronze_id, value in enumerate(raw_values)
    ]
    bronze_df = create_table_df(
        spark, "bronze_flights", [*rows, bronze_row(len(rows))]
    ).repartition(2)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        batch_result, sql_result = (
            parse_source_fields(bronze_df, batched).toArrow().sort_by("bronze_id")
            for batched in (True, False)
        )
    assert (batch_result.schema.names, batch_result.schema.types) == (
        sql_result.schema.names,
        sql_result.schema.types,
    )
    for actual, expected in zip(
        batch_result.to_pylist(), sql_result.to_pylist(), strict=True
    ):
        assert repr(actual) == repr(expected)


def test_cached_parser_parses_each_distinct_value_once_across_batches():
    parser_calls = []
    parse = make_cached_parser(
        lambda value: parser_calls.append(value) or len(value), pa.int32()
    )
    raw_values = pa.array([b"12", None, b"\xff", b"12"] * 500).view(pa.string())
    assert (
        parse(raw_values).to_pylist()
        == parse(raw_values).to_pylist()
        == [2, None, 1, 2] * 500
    )
    assert parser_calls == ["12", "�"]


@pytest.mark.parametrize(
    "lines",
    [
        all_texts('",é ', 6),
        [],
        [""],
        ['""'],
        ['"a"', '"b"'],
        ['"' + 'a"",' * 50_000 + suffix for suffix in ('",b', "")],
    ],
    ids=["short", "none", "blank", "empty field", "quotes at both ends", "huge"],
)
def test_batched_csv_splitting_matches_sql_splitting(spark, lines):
    assert split_lines(pa.array(lines, pa.string())).to_pylist() == evaluate(
        spark, csv_fields, lines
    )
