"""Tests for the scalar SQL expressions, using synthetic and deliberately malformed inputs."""

import csv
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.functions import clocks, delays, ratios, spelling
from skyledger.functions.csv_line import csv_fields
from skyledger.functions.hashing import content_hash, content_key, lineage_hash
from skyledger.schemas import (
    RAW_COLUMNS,
    REQUIRED_FIELDS,
    SOURCE_FIELDS,
    missing_required_fields,
)
from skyledger.session import session_settings, create_local_df
from tests.support import bronze_row, digest, create_table_df, raw_flight

PARSING_CASES = {
    spelling.text: {
        " a b\t\r\n": "a b",
        "": None,
        " NULL ": None,
        "nOnE": None,
        "n/a": "n/a",
        "\u00a0": "\u00a0",
    },
    spelling.number: {
        "-5.00": -5.0,
        " +7 ": 7.0,
        "2.": 2.0,
        ".5": 0.5,
        "1e3": 1000.0,
        "1e308": 1e308,
        "1e999": None,
        "NaN": None,
        "inf": None,
        "1d": None,
        "0x1p3": None,
        "1,204.00": None,
        ".": None,
        "١": None,
        "1\u2028": None,
    },
    spelling.integer: {
        "12": 12,
        "1.9": 1,
        "-1.9": -1,
        "1.5e2": 150,
        "1e3": None,
        "2147483647.9": 2147483647,
        "2147483648": None,
    },
    spelling.identifier: {
        "9007199254740993.00": 9007199254740993,
        "\t7 ": 7,
        "-.5": 0,
        "1e3": None,
        "9" * 19: None,
    },
    spelling.date: {
        **dict.fromkeys(
            ["2024-01-08", "2024/1/8", "1/8/2024", " 2024-1-08\t", "\t01/08/2024 "],
            date(2024, 1, 8),
        ),
        **dict.fromkeys(
            ["invalid", "2024-02-30", "2024-13-01", "99-01-01", "2041-01-01"]
        ),
        **dict.fromkeys(["2024-01/08", "2024-01-08 10:00"]),
    },
    spelling.exact_date: {
        "2062-01-08": date(2062, 1, 8),
        "2024-1-8": None,
        " 2024-01-08": None,
        "2023-02-29": None,
    },
    clocks.clock: {
        "0856": "08:56",
        "856": "08:56",
        "08:56": "08:56",
        "856.00": "08:56",
        "5": "00:05",
        "0": "00:00",
        "2359": "23:59",
        "2400": "00:00",
        **dict.fromkeys(["", "none", "2430", "1275", "9999", "11590", "00856"]),
    },
    clocks.leading_clock: {
        "0856": "08:56",
        "0005": "00:05",
        "2400": "00:00",
        "12345": "12:34",
        "8:56": "00:08",
        **dict.fromkeys(["invalid", " 0856", "1275", ""]),
    },
    clocks.leading_hour: {
        "0856": 8,
        "5": 0,
        "1275": 12,
        "2430": 0,
        "2500": None,
        "invalid": None,
    },
}


def evaluate(spark, build_expr, values, sql_type="string"):
    df = create_local_df(spark, ({"raw": value} for value in values), f"raw {sql_type}")
    return [row[0] for row in df.coalesce(1).selectExpr(build_expr("raw")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", PARSING_CASES, ids=lambda rule: rule.__name__)
def test_parsing_is_independent_of_ansi_mode(spark, rule, ansi):
    expected = PARSING_CASES[rule] | {None: None}
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(expected, evaluate(spark, rule, expected))) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(lines=st.lists(st.text('",,"a é\u2028', max_size=14), min_size=60, max_size=80))
def test_csv_fields_matches_python_csv_reader(spark, lines):
    assert evaluate(spark, csv_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_csv_fields_parses_large_field_with_escaped_quotes(spark):
    assert evaluate(spark, csv_fields, ['"' + 'a"",' * 50_000 + '",b']) == [
        ['a",' * 50_000, "b"]
    ]


@pytest.mark.parametrize(
    ("flight", "label"),
    [
        (("1", "0", "1", "99"), None),
        (("0", "1", "1", "NULL"), None),
        (("0", "1", "1", "14"), 0),
        (("0", "1", "0", "15"), 1),
        (("0", "0", "0", "15"), 1),
        (("0", "0", "1", "-3"), 1),
        (("0", "0", "0", "NULL"), 0),
        (("0", "0", "2", "NULL"), None),
    ],
)
def test_delay_label_is_null_for_flights_without_an_outcome(spark, flight, label):
    assert (
        spark.sql(f"SELECT {delays.nullable_delay_label(*flight)}").first()[0] == label
    )


def test_delay_groups_are_floored_and_clamped(spark):
    minutes = [-500.0, -15.0, -1.0, 0.0, 14.9, 179.0, 180.0, 1e300, None]
    assert evaluate(spark, delays.delay_group, minutes, "double") == [
        -2,
        -1,
        -1,
        0,
        0,
        11,
        12,
        12,
        None,
    ]


def test_ratios_round_half_away_from_zero(spark):
    exprs = (
        ratios.mean("201", "200"),
        ratios.mean("-1", "8"),
        ratios.percent("1", "32"),
        ratios.percent("1", "0"),
    )
    assert tuple(spark.sql(f"SELECT {', '.join(exprs)}").first()) == (
        1.01,
        -0.13,
        3.13,
        None,
    )


def test_content_hash_matches_documented_algorithm(spark):
    hash_input = "||".join(
        raw_flight().get(field.lower(), "") for field in sorted(SOURCE_FIELDS)
    )
    df = create_table_df(
        spark, "bronze_flights", [bronze_row(1), bronze_row(2, div1airport="")]
    )
    assert {row[0] for row in df.selectExpr(content_hash()).collect()} == {
        digest(hash_input)
    }


def test_content_key_avoids_collisions_across_field_boundaries(spark):
    pairs = [
        pair
        for text in ("||", "ÿ", "�", "c")
        for pair in ((f"a{text}", "b"), ("a", f"{text}b"))
    ]
    df = create_table_df(
        spark,
        "bronze_flights",
        [bronze_row(1, year=left, quarter=right) for left, right in pairs],
    )
    assert df.selectExpr(content_key(RAW_COLUMNS)).distinct().count() == len(pairs)


def test_lineage_hash_distinguishes_duplicate_lines(spark):
    df = create_table_df(spark, "bronze_flights", [bronze_row(1)]).selectExpr(
        "*", "explode(array(10, 50)) AS row_index"
    )
    assert df.selectExpr(lineage_hash()).distinct().count() == 2


def test_required_field_check_is_case_insensitive():
    assert (len(SOURCE_FIELDS), len(REQUIRED_FIELDS)) == (109, 52)
    assert missing_required_fields(RAW_COLUMNS) == []
    assert missing_required_fields(
        name.upper() for name in SOURCE_FIELDS if name != "Dest"
    ) == ["Dest"]
