"""Deduplication and upserts of incoming rows against an existing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import aggregate, known, project
from skyledger.operators.ranking import first_n_per_key

# A hash table with this many 8-byte key hashes takes about 200 MB.
MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Broadcast `keys` (`count` rows of one 8-byte key) if small enough, to avoid shuffling the wide side of a join."""
    return F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys


def aggregate_matching_keys(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    incoming_count: int,
    **measures: str,
) -> DataFrame:
    """Aggregate existing rows for each `key` found in `incoming_df`. A rare hash collision may include an extra key.

    For a small batch, the incoming key hashes are broadcast, so the existing table is filtered without a shuffle.
    Otherwise, both sides are reduced to one row per key before the join, so a hot key costs one row per task.
    """
    if incoming_count <= MAX_BROADCAST_KEYS:
        key_hashes = F.broadcast(project(incoming_df, fingerprint=f"xxhash64({key})"))
        return aggregate(
            existing_df.join(
                key_hashes, F.expr(f"xxhash64({key}) = fingerprint"), "semi"
            ),
            key,
            **measures,
        )
    return aggregate(existing_df, key, **measures).join(
        incoming_df.select(key).distinct(), key
    )


def deduplicate_excluding_keys(
    incoming_df: DataFrame, excluded_keys: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Return the first incoming row for each `key` not in `excluded_keys`, ordered by the non-null `order_col`.

    Excluded keys are passed to `first_n_per_key` as null-padded rows that sort first. An anti-join would instead
    shuffle all duplicates of a hot key to one task before dropping any.
    """
    candidates = incoming_df.unionByName(
        excluded_keys.select(key), allowMissingColumns=True
    )
    return known(
        first_n_per_key(candidates, [key], f"{order_col} NULLS FIRST"), order_col
    )


def deduplicate_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order_col: str,
    incoming_count: int,
) -> DataFrame:
    """Return the first incoming row for each `key` not in `existing_df`, ordered by the non-null `order_col`."""
    return deduplicate_excluding_keys(
        incoming_df,
        aggregate_matching_keys(
            existing_df, incoming_df, key, incoming_count, copies="count(1)"
        ),
        key,
        order_col,
    )


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `existing_df`, replacing rows that match on `keys`."""
    return existing_df.join(updates_df, list(keys), "left_anti").unionByName(updates_df)
