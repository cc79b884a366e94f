"""Assign rows to size-bounded shards with extendible hashing, using only DataFrame functions.

A row's hash address is a leading 1 bit, then 40 bits of its key hash, then 22 bits of its text hash. A bucket is an
address prefix, so bucket 1 is the root and bucket `b` splits into `2b` and `2b + 1`. Only oversized buckets split, so
all other shards keep their ids and rows as the corpus grows. The text bits are used only when a single key is too
large for one shard. If the duplicates of a single row also exceed the limit, each gets a unique id that salts the
text hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_corpus_table, materialize
from skyledger.operators.frames import aggregate, project
from skyledger.sources import storage

SHARD_BYTES = 64 << 20

_KEY_BITS, _TEXT_BITS = 40, 22
_HASH_BITS = _KEY_BITS + _TEXT_BITS
# Extra prefix bits beyond the average shard depth, so that individual slots are rarely oversized.
_SPARE_BITS = 2
_MIN_STRIDE = 6
# Broadcast threshold (about 100 MB). Directory levels with more slots use a shuffle join.
_MAX_BROADCAST_SLOTS = 2_000_000


@dataclass(frozen=True)
class DirectoryLevel:
    """One level of the hash directory, mapping each non-empty `slot` (a `depth`-bit prefix) to its `shard`.

    The shard is null if the slot itself is oversized. The next level subdivides only those slots, so a skewed prefix
    never doubles the whole directory. `has_copies` is true if a shard is oversized because multiple rows share the
    same address.
    """

    depth: int
    slots: DataFrame
    size: int
    has_copies: bool


def _hash_address(key: Sequence[str], salt: Sequence[str] = ()) -> Column:
    key_hash = F.shiftrightunsigned(F.xxhash64(*key), 64 - _KEY_BITS)
    text_hash = F.shiftrightunsigned(F.xxhash64("text", *salt), 64 - _TEXT_BITS)
    return F.shiftleft(key_hash + (1 << _KEY_BITS), _TEXT_BITS) + text_hash


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def _split_buckets(
    row_sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix that needs no further splitting."""
    slots = aggregate(
        project(row_sizes, "*", slot=f"address >> {_HASH_BITS - depth}"),
        "slot",
        n_bytes="sum(n_bytes)",
        n_rows="count(1)",
        lowest="min(address)",
        highest="max(address)",
    )
    prefixes = project(
        slots,
        "*",
        bucket=f"explode(transform(sequence(0, {depth - min_depth}), up -> slot >> up))",
    )
    buckets = aggregate(
        prefixes,
        "bucket",
        shard_bytes="sum(n_bytes)",
        n_rows="sum(n_rows)",
        inseparable="min(lowest) = max(highest)",
    )
    candidate_sql = f"IF(shard_bytes <= {max_bytes} OR inseparable, struct(bucket, shard_bytes, n_rows), NULL)"
    return aggregate(
        prefixes.select("slot", "bucket").join(buckets, "bucket"),
        "slot",
        shard=f"min({candidate_sql})",
    )


def build_directory(
    documents: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
    salt: Sequence[str] = (),
) -> list[DirectoryLevel]:
    """Build the hash directory by splitting oversized buckets. Texts are scanned once; splits use per-prefix totals."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_sizes = documents.select(
        _hash_address(key, salt).alias("address"), _text_bytes().alias("n_bytes")
    )
    pending = materialize(row_sizes, "shard-sizes")
    total_bytes = pending.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
    stride = max(
        _MIN_STRIDE, math.ceil(total_bytes / max_bytes).bit_length() + _SPARE_BITS
    )
    levels, depth = [], 0
    while True:
        min_depth = depth
        depth = min(depth + stride, _HASH_BITS)
        slots = materialize(
            _split_buckets(pending, min_depth, depth, max_bytes), "shard-directory"
        )
        collisions_sql = (
            f"count_if(shard.shard_bytes > {max_bytes} AND shard.n_rows > 1)"
        )
        n_slots, n_assigned, n_collisions = slots.selectExpr(
            "count(1)", "count(shard)", collisions_sql
        ).first()
        levels.append(DirectoryLevel(depth, slots, n_slots, n_collisions > 0))
        if n_assigned == n_slots:
            return levels
        oversized_slots = slots.filter("shard IS NULL")
        pending = pending.join(
            oversized_slots,
            F.expr(f"address >> {_HASH_BITS - depth} = slot"),
            "left_semi",
        )


def _lookup_shards(
    documents: DataFrame,
    address: Column,
    directory: Sequence[DirectoryLevel],
    output_col: str,
) -> DataFrame:
    """Add `output_col` with each row's shard, taken from the first directory level that assigns one."""
    joined, shard_cols = documents, []
    for level in directory:
        slot_col = storage.unique_name("slot")
        shard_col = storage.unique_name("shard")
        slots = (
            F.broadcast(level.slots)
            if level.size <= _MAX_BROADCAST_SLOTS
            else level.slots
        ).toDF(slot_col, shard_col)
        joined = joined.join(
            slots,
            F.shiftright(address, _HASH_BITS - level.depth) == F.col(slot_col),
            "left",
        ).drop(slot_col)
        shard_cols.append(shard_col)
    return joined.withColumn(output_col, F.coalesce(*shard_cols)).drop(*shard_cols)


def assign_shards(
    documents: DataFrame, max_bytes: int = SHARD_BYTES, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add shard_id (the bucket), shard_depth (its prefix length in bits), shard_bytes and shard_oversized to each row.

    A row's size is the UTF-8 byte length of its text, or 0 for null or empty text. Rows with equal keys (including
    nulls) and duplicate rows are colocated as long as they fit. A single text larger than `max_bytes` gets its own
    shard, flagged as oversized, as do rows whose full addresses collide and exceed the limit. Large sources and groups
    of duplicates are distributed evenly. Existing columns with these four names are overwritten. Empty input yields
    no shards.
    """
    shard_col = storage.unique_name("shard")
    salt_col = storage.unique_name("copy")
    shard = F.col(shard_col)
    directory = build_directory(documents, max_bytes, key)
    assigned = _lookup_shards(documents, _hash_address(key), directory, shard_col)
    is_oversized = shard["shard_bytes"] > max_bytes
    if any(level.has_copies for level in directory):
        # Materialize the generated ids so they stay stable across task retries.
        salted = materialize(
            assigned.filter(is_oversized).withColumn(
                salt_col, F.monotonically_increasing_id()
            ),
            "shard-copies",
        )
        rows = (
            assigned.filter(~is_oversized)
            .unionByName(salted, allowMissingColumns=True)
            .drop(shard_col)
        )
        assigned = _lookup_shards(
            rows,
            _hash_address(key, [salt_col]),
            build_directory(rows, max_bytes, key, [salt_col]),
            shard_col,
        )
    return assigned.withColumns(
        {
            "shard_id": shard["bucket"],
            "shard_depth": F.length(F.bin(shard["bucket"])) - 1,
            "shard_bytes": shard["shard_bytes"],
            "shard_oversized": is_oversized,
        }
    ).drop(shard_col, salt_col)


def write_shards(
    documents: DataFrame,
    output_dir: str,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write one Parquet file per shard, sorted by key hash, and read the result back. `output_dir` must not exist."""
    assigned = assign_shards(documents, max_bytes, key)
    sorted_shards = assigned.repartition("shard_id").sortWithinPartitions(
        "shard_id", F.xxhash64(*key)
    )
    sorted_shards.write.partitionBy("shard_id").parquet(output_dir)
    return documents.sparkSession.read.schema(assigned.schema).parquet(
        storage.escape_glob(output_dir)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of at most 64 MiB of text, and read back each document's shard assignment."""
    stored = write_shards(
        read_corpus_table(spark, data_dir), storage.new_work_path(spark, "shards")
    )
    return stored.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "shard_id",
        "shard_depth",
        "shard_bytes",
        "shard_oversized",
    )
