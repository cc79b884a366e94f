"""Tests that a corrected source file replaces only its own rows in every layer."""

import pytest
from skyledger.etl.silver import load_silver
from skyledger.operators import merging
from tests.support import bronze_row, column, make_csv_text, create_table_df


def test_replacing_a_file_invalidates_its_bucketed_hashes(
    spark, warehouse, monkeypatch
):
    def load_batch(*lines, replacing=()):
        bronze = warehouse.table("bronze_flights")
        rows = [
            bronze_row(*row, source_file=row[1][0])
            for row in enumerate(lines, bronze.row_count() + 1)
        ]
        bronze.append(create_table_df(spark, "bronze_flights", rows))
        return load_silver(warehouse, replacing=replacing).counts["output_silver_rows"]

    monkeypatch.setattr(merging, "MAX_BROADCAST_KEYS", 0)
    assert (
        load_batch("a1", "a2", "b1"),
        load_batch("a1", "b1", replacing=["a"]),
        load_batch("a1", "a2", "b1"),
    ) == (3, 1, 1)
    assert column(warehouse.read("silver_flights"), "source_file") == ["a", "a", "b"]
