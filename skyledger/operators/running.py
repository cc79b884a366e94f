"""Distributed running totals and exact quantiles for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skyledger.operators.frames import aggregate, project
from skyledger.sources.storage import materialize

# Block width for partitioning histograms, in the units of the value (minutes for delays).
_HISTOGRAM_BLOCK = 16


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    block_width: float,
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `value_col` by `order_col`, and `group_total` per key.

    A plain window would sort each key in a single task. Instead, the numeric `order_col` is split into blocks of
    `block_width`: one window sums within each block, and a second over the block totals gives each block's offset.
    `keys` and `order_col` must not be null. `df` is read twice, so materialize it if it is expensive to compute.
    """
    partition_keys = ", ".join(keys)
    bucketed_df = project(df, "*", _block=f"floor({order_col} / {block_width})")
    block_offsets = project(
        aggregate(bucketed_df, *keys, "_block", _sum=f"sum({value_col})"),
        *keys,
        "_block",
        _before=f"sum(_sum) OVER (PARTITION BY {partition_keys} ORDER BY _block) - _sum",
        group_total=f"sum(_sum) OVER (PARTITION BY {partition_keys})",
    )
    within_block_totals = project(
        bucketed_df,
        "*",
        _inside=f"sum({value_col}) OVER (PARTITION BY {partition_keys}, _block ORDER BY {order_col})",
    )
    joined_df = within_block_totals.join(block_offsets, [*keys, "_block"])
    return project(
        joined_df, *df.columns, "group_total", running_total="_before + _inside"
    )


def values_at_positions(
    histogram: DataFrame, keys: Sequence[str], positions: Mapping[str, str]
) -> DataFrame:
    """Return each key's count `n` and its values at the given sorted positions, from a (keys, value, frequency) histogram.

    Positions are 1-based SQL expressions in terms of `n`.
    """
    cumulative_df = running_total(
        materialize(histogram, "histogram"),
        keys,
        "value",
        "frequency",
        _HISTOGRAM_BLOCK,
    )
    value_exprs = {
        name: f"min(IF(running_total >= {position}, value, NULL))"
        for name, position in positions.items()
    }
    return aggregate(
        cumulative_df.withColumnRenamed("group_total", "n"), *keys, "n", **value_exprs
    )


def interpolated_quantiles(
    histogram: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's count `n` and exact quantiles, linearly interpolated between adjacent values."""
    positions, quantile_exprs = {}, {}
    for name, probability in probabilities.items():
        index_expr = f"({probability}D * (n - 1))"
        positions |= {
            f"{name}_below": f"floor({index_expr}) + 1",
            f"{name}_above": f"ceil({index_expr}) + 1",
        }
        quantile_exprs[name] = (
            f"{name}_below + ({index_expr} - floor({index_expr})) * ({name}_above - {name}_below)"
        )
    return project(
        values_at_positions(histogram, keys, positions), *keys, "n", **quantile_exprs
    )
