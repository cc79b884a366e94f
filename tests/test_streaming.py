"""Tests that streams restarted after a mid-batch failure produce the same output as an uninterrupted run."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from skyledger.sources.tables import read_table
from skyledger.streaming.loads import (
    start_bronze_load,
    watch_landing_folder,
)
from tests.support import (
    column,
    make_csv_text,
    raw_flight,
    stop_before_commit,
)


def run_with_restart(start_query, table_name):
    """Fail the stream just before its next micro-batch commits to `table_name`, then restart it."""
    with stop_before_commit(table_name), pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_stream_ingests_each_file_exactly_once(spark, warehouse, landing):
    def start_query():
        return start_bronze_load(
            watch_landing_folder(spark, str(landing), files_per_batch=1), warehouse
        )

    for name in ("a.csv", "b.csv", "unfinished.tmp"):
        (landing / name).write_text(make_csv_text([raw_flight(), "cut,short"]))
    run_with_restart(start_query, "bronze_manifest")
    start_query().awaitTermination()
    assert column(warehouse.read("bronze_flights"), "source_file") == ["a.csv", "b.csv"]
    (landing / "unfinished.tmp").rename(landing / "c.csv")
    start_query().awaitTermination()
    assert column(warehouse.read("bronze_flights"), "source_file") == [
        "a.csv",
        "b.csv",
        "c.csv",
    ]
    assert [
        warehouse.read_report(f"bronze_stream/batch_{batch_id}")["rejected_rows"]
        for batch_id in range(3)
    ] == [1, 1, 1]
