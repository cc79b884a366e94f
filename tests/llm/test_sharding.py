"""Test extendible hashing against a recursive pure-Python reference implementation."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.llm.sharding import (
    assign_shards,
    build_directory,
    document_shards,
    write_shards,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    index_by_id,
    document_rows,
    documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)


def split_recursively(rows, max_bytes, bucket=1):
    """Map each doc_id to a bucket, splitting oversized buckets. Each row is (doc_id, hash, size in bytes)."""
    if (
        sum(size for *_, size in rows) <= max_bytes
        or len({key_hash for _, key_hash, _ in rows}) == 1
    ):
        return {doc_id: bucket for doc_id, *_ in rows}
    halves = [
        [row for row in rows if row[1] >> 64 - bucket.bit_length() & 1 == bit]
        for bit in (0, 1)
    ]
    return split_recursively(halves[0], max_bytes, 2 * bucket) | split_recursively(
        halves[1], max_bytes, 2 * bucket + 1
    )


def test_splits_only_oversized_buckets_at_any_depth(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 130 if seed % 4 == 0 else seed % 9) for seed in range(600)),
        *["copy"] * 300,
    ]
    docs_df = documents(spark, texts)
    assert len(build_directory(docs_df, 1000)) > 1
    hashed_rows = docs_df.selectExpr(
        "doc_id", "xxhash64(doc_id)", "coalesce(octet_length(text), 0)"
    ).collect()
    expected = split_recursively(hashed_rows, 1000)
    actual = index_by_id(assign_shards(docs_df, 1000))
    assert {doc_id: row["shard_id"] for doc_id, row in actual.items()} == expected
    for row in actual.values():
        sizes = [
            size
            for doc_id, _, size in hashed_rows
            if expected[doc_id] == row["shard_id"]
        ]
        assert (row["shard_bytes"], row["shard_depth"]) == (
            sum(sizes),
            row["shard_id"].bit_length() - 1,
        )
        assert row["shard_oversized"] == (sum(sizes) > 1000) and (
            len(sizes) == 1 or sum(sizes) <= 1000
        )


def test_adding_documents_moves_rows_only_to_descendant_shards(spark):
    texts = [prose(seed, 10) for seed in range(330)]
    before, after = (
        index_by_id(assign_shards(documents(spark, texts[:size]), 2800))
        for size in (300, 330)
    )
    shard_pairs = {
        (row["shard_id"], after[doc_id]["shard_id"]) for doc_id, row in before.items()
    }
    assert all(bin(new).startswith(bin(old)) for old, new in shard_pairs)
    assert any(old == new for old, new in shard_pairs) and any(
        old != new for old, new in shard_pairs
    )


def test_colocates_duplicate_rows_within_size_limit_and_preserves_columns(spark):
    rows = [
        {"doc_id": doc_id, "text": "ten bytes."}
        for doc_id in [None] * 40 + [7] * 4 + [8] * 2
    ]
    rows += [{"doc_id": 9, "text": "x" * 30}] * 2
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, rows)).withColumn(
            "shard_id", F.lit("old")
        ),
        25,
    )
    actual = sharded_df.collect()
    assert Counter(row.doc_id for row in actual) == {None: 40, 7: 4, 8: 2, 9: 2}
    for row in actual:
        assert row.shard_bytes == sum(
            len(other.text) for other in actual if other.shard_id == row.shard_id
        )
        assert row.shard_oversized == (row.doc_id == 9) and row.shard_bytes <= max(
            25, len(row.text)
        )
    assert len({row.shard_id for row in actual if row.doc_id == 8}) == 1
    assert all(actual[0][name] == "theirs" for name in CONFLICTING_COLUMNS)
    assert not any(
        word in sharded_df._jdf.queryExecution().executedPlan().toString()
        for word in ("Python", "Arrow", "Pandas")
    )


def test_splits_only_skewed_key_across_shards(spark):
    rows = [
        {
            "doc_id": n,
            "text": f"text {n:05d}",
            "source": f"site {n % 100}" if n % 3 else None,
        }
        for n in range(900)
    ]
    actual = assign_shards(table(spark, rows), 200, key=["source"]).collect()
    assert len(actual) == 900 and max(row.shard_bytes for row in actual) <= 200
    assert len({(row.source, row.shard_id) for row in actual if row.source}) == 100


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    rows = document_rows([*EDGE_CASE_TEXTS, *(prose(seed, 20) for seed in range(100))])
    written_df = write_shards(
        table(spark, rows).repartition(5), str(tmp_path / "shards"), 4000
    )
    assert index_by_id(written_df.select(*rows[0])) == {
        row["doc_id"]: row for row in rows
    }
    shard_dirs = [Path(file).parent.name for file in written_df.inputFiles()]
    assert len(shard_dirs) == len(set(shard_dirs)) > 3


def test_empty_input_produces_no_shards_and_zero_limit_raises(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, ["a"]), 0)


def test_query_returns_all_sample_documents(spark, sample_dir):
    doc_sizes = {
        doc_id: row["n_bytes"]
        for doc_id, row in index_by_id(document_shards(spark, sample_dir)).items()
    }
    assert doc_sizes == {
        row["doc_id"]: len(row["text"].encode()) for row in read_rows(sample_dir)
    }
