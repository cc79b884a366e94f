"""Tests for warehouse tables, file I/O and the run log."""

import hashlib
import random
from functools import partial
from types import SimpleNamespace

import pytest

from skyledger.session import run_concurrently, session_settings, create_local_df
from skyledger.sources import storage
from skyledger.sources.file_bytes import (
    ByteRange,
    block_checksums,
    checksums,
    concatenate_ranges,
    whole,
)
from skyledger.sources.landing import (
    find_deliveries,
    list_files,
    read_lines,
    parse_year_from_name,
)
from skyledger.sources.run_log import RunLog, read_run_history
from skyledger.sources.tables import CommitConflictError, Warehouse, read_table
from skyledger.sources.text_files import restore_landing_folder
from tests.support import (
    assert_same_rows,
    bronze_row,
    column,
    digest,
    create_table_df,
    stop_before_commit,
    write_tables,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "50",
}


def airlines(spark, *keys):
    return create_table_df(
        spark,
        "dim_airline",
        [{"airline_key": key, "reporting_airline": f"A{key}"} for key in keys],
    )


def test_reader_snapshot_is_isolated_from_overwrite(spark, warehouse):
    table = warehouse.table("dim_airline")
    assert table.read().count() == 0
    table.append(airlines(spark, 1))
    table.append(airlines(spark, 2), {"note": 5})
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("airline_key = 2"))
    assert (
        column(snapshot_df, "airline_key"),
        column(table.read(), "airline_key"),
    ) == ([1, 2], [2])
    assert table.note("note") == 5
    assert len(table.unused_folders()) == 2


def test_concurrent_appends_from_separate_writers_all_commit(spark, warehouse):
    table_handles = [
        Warehouse(spark, warehouse.root).table("dim_airline") for _ in range(8)
    ]
    changes = [
        table.appending(table.stage(airlines(spark, key)))
        for key, table in enumerate(table_handles)
    ]
    run_concurrently(
        spark, [partial(change.table.warehouse.commit, change) for change in changes]
    )
    assert column(warehouse.read("dim_airline"), "airline_key") == list(range(8))
    assert warehouse.table("dim_airline").row_count() == 8


def test_stale_table_conflict_aborts_entire_commit(spark, warehouse):
    stale_table = warehouse.table("dim_airline")
    other_table = warehouse.table("other")
    assert stale_table.note("last_id") is None
    Warehouse(spark, warehouse.root).table("dim_airline").append(
        airlines(spark, 1), {"last_id": 1}
    )
    staged = stale_table.stage(airlines(spark, 2))
    for change in (
        stale_table.appending(staged, {"last_id": 1}),
        stale_table.overwriting(staged),
        stale_table.clearing(),
    ):
        with pytest.raises(CommitConflictError):
            warehouse.commit(
                other_table.overwriting(other_table.stage(spark.range(1))), change
            )
    assert column(warehouse.read("dim_airline"), "airline_key") == [
        1
    ] and warehouse.table_names() == ["dim_airline"]


def test_tables_support_non_local_file_systems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./lake", tmp_path.as_uri()
    )
    table = Warehouse(spark, "viewfs://test/lake/warehouse").table("dim_airline")
    for key in (1, 2):
        table.append(airlines(spark, key))
    assert column(table.read(), "airline_key") == [1, 2]


def test_not_null_violation_fails_write_and_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("dim_airline")
    table.overwrite(airlines(spark, 1))
    with pytest.raises(Exception, match="reporting_airline must not be null"):
        table.overwrite(airlines(spark, 2).replace("A2", None))
    assert column(table.read(), "airline_key") == [1]


def test_replacing_rows_in_warehouse_copy_leaves_source_unchanged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bronze_flights=[bronze_row(1, source_file="a"), bronze_row(2, source_file="b")],
    )
    warehouse_copy = Warehouse.copy_of(spark, data_dir, "bronze_flights")
    table = warehouse_copy.table("bronze_flights")
    for bronze_id in (3, 4):
        table.append(
            create_table_df(
                spark, "bronze_flights", [bronze_row(bronze_id, source_file="a")]
            ),
            replacing=["a"],
        )
    assert column(
        read_table(spark, warehouse_copy.root, "bronze_flights"), "bronze_id"
    ) == [2, 4]
    assert column(
        Warehouse.copy_of(spark, warehouse_copy.root, "bronze_flights").read(
            "bronze_flights"
        ),
        "bronze_id",
    ) == [2, 4]
    assert (table.compact(small_bytes=1), table.compact()) == (0, 3)
    warehouse_copy.register_views()
    assert column(spark.table("bronze_flights"), "bronze_id") == [2, 4]
    assert column(read_table(spark, data_dir, "bronze_flights"), "bronze_id") == [1, 2]


def test_replacing_source_file_rewrites_only_affected_folders(spark, warehouse):
    def make_df(*source_files):
        return create_local_df(
            spark,
            [{"source_file": name} for name in source_files],
            "source_file string",
        )

    def read_stored_source_files():
        stored_df = spark.read.parquet(*map(table.address, table.folders()))
        return sorted(str(row.source_file) for row in stored_df.collect())

    table = warehouse.table("lines")
    table.append(make_df("a", "a", "b", None))
    table.append(make_df("c"))
    (affected_folder, unaffected_folder), snapshot = (
        table.folders(),
        warehouse.as_of_now(),
    )
    table.append(make_df("a"), replacing=["a"])
    assert (read_stored_source_files(), table.row_count()) == (
        ["None", "a", "b", "c"],
        4,
    )
    assert (
        affected_folder not in table.folders() and unaffected_folder in table.folders()
    )
    warehouse.commit(table.withdrawing(["b", "c"]))
    assert (read_stored_source_files(), table.row_count()) == (["None", "a"], 2)
    assert snapshot.read("lines").count() == 5


def test_line_numbers_are_sequential_across_splits(spark, landing):
    files = {
        f"{name}.csv": [
            f"{name} {'x' * (line_no % 23)}{line_no}" for line_no in range(300)
        ]
        for name in "ab"
    }
    for name, lines in files.items():
        (landing / name).write_text("\n".join(lines))
    with session_settings(spark, SMALL_SPLITS_CONF):
        numbered_lines = read_lines(spark, list_files(spark, str(landing)))
        assert numbered_lines.rows.rdd.getNumPartitions() > 10
        actual = sorted(map(tuple, numbered_lines.rows.collect()))
    assert actual == [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    assert [
        (metadata.header, metadata.row_count)
        for metadata in numbered_lines.files.values()
    ] == [("a 0", 299), ("b 0", 299)]


def test_read_lines_pins_splits_without_modifying_session_conf(spark, landing):
    (landing / "a.csv").write_text("".join(f"{line_no}\n" for line_no in range(1000)))
    original_conf = spark.conf.getAll
    numbered_lines = read_lines(spark, list_files(spark, str(landing)))
    assert (
        spark.conf.getAll == original_conf
        and "spark.sql.files.minPartitionNum" not in original_conf
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert [
            (row.line_no, row.line_text) for row in numbered_lines.rows.collect()
        ] == [(n, str(n)) for n in range(1000)]


def test_read_lines_fails_when_file_changes_during_read(spark, landing):
    (landing / "a.csv").write_text("a line\n" * 1000)
    numbered_lines = read_lines(spark, list_files(spark, str(landing)))
    (landing / "a.csv").write_text("a\nline\n" * 1000)
    with pytest.raises(Exception, match="changed while read"):
        numbered_lines.rows.collect()


def test_read_lines_handles_bom_crlf_and_invalid_utf8(spark, landing):
    (landing / "a.csv").write_bytes(b"\xef\xbb\xbfYear,Dest\r\n2024,B\xffB\r\n")
    numbered_lines = read_lines(spark, list_files(spark, str(landing)))
    assert numbered_lines.files["a.csv"].header_fields == ["Year", "Dest"]
    assert column(numbered_lines.rows, "line_text") == ["2024,B\ufffdB", "Year,Dest"]


def test_parallel_file_write_preserves_line_order(spark, landing):
    lines = [
        {"file_name": "big.csv", "line_no": number, "line_text": f"línea {number}"}
        for number in range(5000)
    ]
    archive = [
        *random.Random(1).sample(lines, len(lines)),
        {"file_name": "empty.csv", "line_no": 0},
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        restore_landing_folder(
            create_table_df(spark, "csv_lines", archive), str(landing)
        )
    content = "".join(f"{line['line_text']}\n" for line in lines).encode()
    expected = {"big.csv": content, "empty.csv": b"", "_encoded_names": b""}
    assert {file.name: file.read_bytes() for file in landing.iterdir()} == expected
    digests = dict(checksums(spark, list_files(spark, str(landing))).collect())
    assert digests["big.csv"] == hashlib.sha256(content).hexdigest()


def test_file_names_with_special_characters_round_trip(spark, landing):
    names = [
        ".csv",
        "_a.csv",
        "a b.csv",
        "a%20b.csv",
        "a#?.csv",
        "*.csv",
        "{a,b}.csv",
        "a\\b.csv",
        "k=v:'\".csv",
    ]
    archive = [{"file_name": name, "line_no": 0, "line_text": name} for name in names]
    restore_landing_folder(create_table_df(spark, "csv_lines", archive), str(landing))
    files = list_files(spark, str(landing))
    assert_same_rows(
        read_lines(spark, files).rows, create_table_df(spark, "csv_lines", archive)
    )
    assert dict(checksums(spark, files).collect()) == {
        name: digest(f"{name}\n") for name in names
    }


@pytest.mark.parametrize("way", ["at offsets", "by the store", "front to back"])
def test_concatenate_ranges_is_consistent_across_write_strategies(
    spark, landing, tmp_path, monkeypatch, way
):
    for index in range(3):
        (landing / f"{index}.csv").write_text(f"part {index}\n")
    first, second, third = list_files(spark, str(landing))
    ranges = [
        whole(first),
        ByteRange(second.path, 2, 6, b"!"),
        ByteRange(third.path, 3, 3),
        whole(third),
    ]
    native_concat_calls = []
    original_join_files = storage.join_files
    monkeypatch.setattr(
        storage,
        "join_files",
        lambda *args: native_concat_calls.append(original_join_files(*args)),
    )
    if way == "front to back":
        monkeypatch.setattr(storage, "can_join_files", lambda *args: False)
    concatenate_ranges(
        spark,
        {f"file:{tmp_path}/whole": ranges},
        in_place=way == "at offsets",
        block_bytes=3,
    )
    assert (tmp_path / "whole").read_text() == "part 0\nrt 1!part 2\n"
    assert len(native_concat_calls) == (way == "by the store")


def test_block_checksums_are_independent_of_parallelism(spark, landing):
    content = "".join(map(str, range(700)))
    (landing / "a.csv").write_text(content)
    expected = digest(
        "".join(
            digest(content[start : start + 100])
            for start in range(0, len(content), 100)
        )
    )
    for parallelism in (1, 7):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", parallelism)
        actual = block_checksums(
            spark, list_files(spark, str(landing)), block_bytes=100
        ).collect()
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        assert dict(actual) == {"a.csv": expected}


@pytest.mark.parametrize(
    ("name", "year"),
    [
        ("flights_2024_01.csv", 2024),
        ("a_12345_1999.2000.csv", 1999),
        ("x2024.csv", None),
    ],
)
def test_parses_year_from_file_name(name, year):
    assert parse_year_from_name(name) == year


def test_find_deliveries_supports_year_placeholder(spark, landing):
    for name in ("all_2023.csv", "all_2024.csv", "all_2024.csv.part", "all_years.csv"):
        (landing / name).write_text("")
    [matched_file] = find_deliveries(
        spark, str(landing), "all_{year}.csv", [2024, 2025]
    ).files
    assert matched_file.name == "all_2024.csv"
    assert len(find_deliveries(spark, str(landing), "all_{year}.csv").files) == 2


def test_temporary_folder_cleanup_preserves_sibling_files(spark, landing):
    (landing / "keep.csv").write_text("x")
    with storage.temporary_folder(spark, "work", inside=str(landing)) as folder:
        storage.materialize(create_local_df(spark, [{"a": 1}], "a int"), "rows", folder)
    assert [path.name for path in landing.iterdir()] == ["keep.csv"]


def test_scratch_space_on_cluster_requires_and_uses_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert storage.new_work_path(cluster_session, "rows").startswith(
        "hdfs:///shared/rows-"
    )


def test_run_log_records_failures_and_lists_newest_first(warehouse):
    run_log = RunLog(warehouse)
    with run_log.stage("first") as record:
        record.inserted_rows = 3
    with pytest.raises(ValueError), run_log.stage("second"):
        raise ValueError("no luck")
    history = (
        read_run_history(warehouse)
        .select("stage", "status", "inserted_rows", "error_message")
        .collect()
    )
    assert list(map(tuple, history)) == [
        ("second", "FAILED", 0, "ValueError: no luck"),
        ("first", "SUCCESS", 3, None),
    ]


def test_run_log_write_failure_warns_without_raising(warehouse, caplog):
    with stop_before_commit("run_log"), RunLog(warehouse).stage("bronze"):
        pass
    assert "Could not write the run log" in caplog.text
