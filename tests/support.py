"""Helpers for building small test tables and files and comparing results. All flights and codes are synthetic."""

import hashlib
import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import SOURCE_FIELDS, TABLE_SCHEMAS
from skyledger.session import parse_schema, create_local_df
from skyledger.sources.tables import Warehouse

INPUT_TABLES = (
    "csv_lines",
    "csv_next_delivery",
    "bronze_manifest",
    "bronze_flights",
    "silver_flights",
    "fact_flight",
    "dim_date",
    "dim_airline",
    "dim_airport",
    "dim_route",
    "filter_requests",
    "risk_requests",
)


def write_tables(folder, **tables):
    """Write all input tables as Parquet files, empty unless rows are given."""
    for name in INPUT_TABLES:
        schema = to_arrow_schema(parse_schema(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def create_table_df(spark, table_name, rows):
    return create_local_df(spark, rows, TABLE_SCHEMAS[table_name])


def query_duckdb(data_dir, query):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table):
    """Sort rows by non-float columns first so small floating-point differences don't affect the order."""
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sort_columns = [
        *non_float_columns,
        *(name for name in table.column_names if name not in non_float_columns),
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order. Accepts Spark DataFrames or Arrow tables."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {row}"


def column(df, name):
    """Return a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(name).orderBy(name).collect()]


@contextmanager
def stop_before_commit(table_name):
    """Simulate a job crash just before rows are committed to the given table."""
    original_commit = Warehouse.commit

    def failing_commit(warehouse, *changes):
        if any(
            change.table.name == table_name and change.folders for change in changes
        ):
            raise OSError("stopped for the test")
        original_commit(warehouse, *changes)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "commit", failing_commit)
        yield


@contextmanager
def seen_after_each_commit(look):
    """Record the result of `look` after each commit, capturing every state a crash could leave behind."""
    original_commit, snapshots = Warehouse.commit, []

    def commit_spy(warehouse, *changes):
        original_commit(warehouse, *changes)
        snapshots.append(look())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "commit", commit_spy)
        yield snapshots


def digest(value):
    return hashlib.sha256(str(value).encode()).hexdigest()


def raw_flight(**overrides):
    """Return the source record for an on-time flight, keyed by lowercase field name."""
    return {
        "year": "2024",
        "quarter": "1",
        "month": "1",
        "dayofmonth": "8",
        "dayofweek": "1",
        "flightdate": "2024-01-08",
        "reporting_airline": "ZZ",
        "dot_id_reporting_airline": "900",
        "iata_code_reporting_airline": "ZZ",
        "tail_number": "N1ZZ",
        "flight_number_reporting_airline": "12",
        "originairportid": "101",
        "origin": "AAA",
        "origincityname": "Alder, XA",
        "originstate": "XA",
        "destairportid": "102",
        "dest": "BBB",
        "destcityname": "Birch, XB",
        "deststate": "XB",
        "crsdeptime": "0856",
        "deptime": "0851",
        "depdelay": "-5.00",
        "crsarrtime": "1135",
        "arrtime": "1124",
        "arrdelay": "-11.00",
        "arrdel15": "0.00",
        "cancelled": "0.00",
        "diverted": "0.00",
        "distance": "1148.00",
        **overrides,
    }


def csv_line(values):
    return "".join('"{}",'.format((value or "").replace('"', '""')) for value in values)


def make_csv_text(flights, fields=SOURCE_FIELDS):
    """Build CSV text with a header row. Flights passed as strings are treated as preformatted lines."""
    names = [field.lower() for field in fields]
    lines = (
        flight if isinstance(flight, str) else csv_line(map(flight.get, names))
        for flight in flights
    )
    return "".join(f"{line}\n" for line in (csv_line(fields), *lines))


def bronze_row(bronze_id, line=None, **overrides):
    """Build a bronze row. Rows with the same `line` share a source row hash; by default, `bronze_id` is hashed."""
    lineage = {
        "source_file": "flights_2024_01.csv",
        "source_row_hash": digest(line or bronze_id),
    }
    return {
        "bronze_id": bronze_id,
        **lineage,
        "ingestion_timestamp": datetime(2024, 2, 1),
        **raw_flight(**overrides),
    }


def silver_row(silver_id, line=None, **overrides):
    return {
        "silver_id": silver_id,
        "source_row_hash": digest(line or silver_id),
        "flight_date": date(2024, 1, 8),
        "year": 2024,
        "quarter": 1,
        "month": 1,
        "day_of_month": 8,
        "day_of_week": 1,
        "reporting_airline": "ZZ",
        "origin_airport_id": 101,
        "origin_airport_code": "AAA",
        "destination_airport_id": 102,
        "destination_airport_code": "BBB",
        "route_code": "AAA-BBB",
        "cancelled": 0,
        "diverted": 0,
        **overrides,
    }


def fact_row(flight_key, **overrides):
    keys = {
        "date_key": 0,
        "airline_key": 1,
        "origin_airport_key": 1,
        "destination_airport_key": 2,
        "route_key": 1,
    }
    outcome = {"cancelled": 0, "diverted": 0}
    return {
        "flight_key": flight_key,
        **keys,
        **outcome,
        "source_row_hash": digest(flight_key),
        **overrides,
    }


def date_rows(start_date, days):
    """Build date dimension rows for consecutive days, with surrogate keys from 0 that do not encode the date."""
    return [
        {
            "date_key": key,
            "full_date": day,
            "day_of_month": day.day,
            "day_of_week": day.isoweekday(),
            "day_name": f"{day:%A}",
            "month": day.month,
            "month_name": f"{day:%B}",
            "quarter": (day.month + 2) // 3,
            "year": day.year,
            "week_of_year": day.isocalendar().week,
            "is_weekend": int(day.isoweekday() > 5),
        }
        for key in range(days)
        for day in [start_date + timedelta(key)]
    ]


def small_dimensions(days=10):
    """Build minimal dimension tables: one airline, two airports, one route and dates from 1 January 2024."""
    return {
        "dim_date": date_rows(date(2024, 1, 1), days),
        "dim_airline": [{"airline_key": 1, "reporting_airline": "ZZ"}],
        "dim_airport": [
            {"airport_key": 1, "airport_id": 101, "airport_code": "AAA"},
            {"airport_key": 2, "airport_id": 102, "airport_code": "BBB"},
        ],
        "dim_route": [
            {
                "route_key": 1,
                "origin_airport_key": 1,
                "destination_airport_key": 2,
                "route_code": "AAA-BBB",
            }
        ],
    }
