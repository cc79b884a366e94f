"""DataFrame helpers for building projections and aggregations from named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def _to_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [F.expr(expression) for expression in _alias_expressions(expressions)]


def project(rows: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the `kept` columns, followed by one derived column per keyword argument."""
    return rows.selectExpr(*kept, *_alias_expressions(derived))


def aggregate(rows: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by `keys` and compute one aggregate per keyword argument."""
    return rows.groupBy(*keys).agg(*_to_columns(measures))


def aggregate_by_each(
    rows: DataFrame, groupings: Mapping[str, Sequence[str]], /, **measures: str
) -> DataFrame:
    """Aggregate several grouping sets in one scan and one shuffle. `grouped_by` names each row's grouping set."""
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )

    def compute_grouping_id(grouping: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )

    when_clauses = " ".join(
        f"WHEN {compute_grouping_id(grouping)} THEN '{name}'"
        for name, grouping in groupings.items()
    )
    grouped = rows.groupingSets(
        [list(grouping) for grouping in groupings.values()], *keys
    )
    return grouped.agg(
        *_to_columns(
            {"grouped_by": f"CASE grouping_id() {when_clauses} END", **measures}
        )
    )


def observe_metrics(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, Observation]:
    """Return the same rows and an Observation that collects `measures` as they are written, without an extra job."""
    observation = Observation()
    return rows.observe(observation, *_to_columns(measures)), observation


def known(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return (
        rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
        if columns
        else rows
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work. Skip the shuffle if there are enough partitions."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.select().rdd.getNumPartitions() <= num_cores
        else rows
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill_missing` is set, fill missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )
