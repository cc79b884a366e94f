"""Top-N selection, row numbering and surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.frames import aggregate, known, project
from skyledger.sources.storage import materialize

_KEY_HASH_BUCKETS = 64
# The largest per-key limit that Spark also applies map-side, before the shuffle.
_MAP_SIDE_LIMIT = 1000


def top(
    df: DataFrame, n: int, *order_by: Column | str, rank: str = "rank_no"
) -> DataFrame:
    """Return the first `n` rows by `order_by`, ranked from 1. Each task emits at most `n` rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank), "*"
    )


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key by the SQL ordering `order_by`. For large `n`, use `lowest_n_per_key`.

    For `n` up to 1000, Spark applies the limit on both sides of the shuffle, so a hot key costs `n` rows per task.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        project(df, "*", _position=row_number_expr)
        .filter(f"_position <= {n}")
        .drop("_position")
    )


def lowest_n_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, n: int
) -> DataFrame:
    """Return the `n` rows with the lowest `order_col` per non-null key. Avoids a single-task sort for any `n`."""
    if n <= _MAP_SIDE_LIMIT:
        return first_n_per_key(known(df, *keys), keys, order_col, n)
    return (
        add_group_row_number(df, "_position", keys, order_col)
        .filter(f"_position <= {n}")
        .drop("_position")
    )


def add_global_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add consecutive row numbers from 1, ordered by `order_by`, without moving all rows to a single partition.

    Rows are range-partitioned and sorted. Each row's number is its position in its partition plus the row count of
    all preceding partitions. Range bounds come from sampling, so the sorted rows are materialized before both uses.
    """
    sorted_df = project(
        df.orderBy(*order_by),
        "*",
        _range="spark_partition_id()",
        _place="monotonically_increasing_id()",
    )
    sorted_df = materialize(sorted_df, "sorted")
    partition_stats = aggregate(
        sorted_df, "_range", _size="count(1)", _last_place="max(_place)"
    )
    partition_offsets = project(
        partition_stats,
        "_range",
        _shift="sum(_size) OVER (ORDER BY _range) - _last_place",
    )
    return sorted_df.join(partition_offsets, "_range").selectExpr(
        f"_place + _shift AS {output_col}", *df.columns
    )


def add_group_row_number(
    df: DataFrame, output_col: str, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Add row numbers from 1 within each non-null key, ordered by `order_by`. Large groups span multiple tasks."""
    numbered_df = add_global_row_number(df, output_col, *keys, *order_by)
    joined_df = numbered_df.join(
        aggregate(numbered_df, *keys, _first=f"min({output_col})"), list(keys)
    )
    return joined_df.selectExpr(
        f"{output_col} - _first + 1 AS {output_col}", *df.columns
    )


def get_or_generate_surrogate_key(
    surrogate_key: str, natural_key: str, above: int
) -> str:
    """Return a SQL expression that keeps a non-null `surrogate_key` or generates a unique one greater than `above`.

    New rows are numbered within hash buckets, and the buckets' sequences are interleaved. This leaves small gaps,
    but needs no global sort and is deterministic across task retries.
    """
    bucket_expr = f"pmod(xxhash64({natural_key}), {_KEY_HASH_BUCKETS})"
    row_number_expr = f"row_number() OVER (PARTITION BY {bucket_expr} ORDER BY {surrogate_key} NULLS FIRST, {natural_key})"
    return f"coalesce({surrogate_key}, {above}L + 1 + {bucket_expr} + ({row_number_expr} - 1L) * {_KEY_HASH_BUCKETS})"
