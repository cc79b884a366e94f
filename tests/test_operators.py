"""Tests for the DataFrame operators against brute-force results, using skewed keys."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest

from skyledger.operators.frames import aggregate, project
from skyledger.operators.merging import MAX_BROADCAST_KEYS, deduplicate_new_rows
from skyledger.operators.pagerank import pagerank
from skyledger.operators.ranking import (
    get_or_generate_surrogate_key,
    lowest_n_per_key,
    add_global_row_number,
)
from skyledger.operators.running import interpolated_quantiles, running_total
from skyledger.session import session_settings, create_local_df
from tests.support import column


def test_global_row_numbers_are_consecutive_and_ordered_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 2000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_global_row_number(
            create_local_df(
                spark, ({"v": value} for value in [*values, None]), "v int"
            ),
            "n",
            "v",
        )
        assert sorted(map(tuple, numbered_df.collect())) == list(
            enumerate([None, *sorted(values)], 1)
        )


def test_new_surrogate_keys_are_unique_above_existing_keys_and_independent_of_partitioning(
    spark,
):
    def assign_keys(num_partitions):
        df = project(
            spark.range(0, 500, 1, num_partitions), "id", key="IF(id <= 90, id, NULL)"
        )
        return dict(
            project(
                df, "id", key=get_or_generate_surrogate_key("key", "id", above=90)
            ).collect()
        )

    assert assign_keys(1) == assign_keys(7)
    assert len(set(assign_keys(1).values())) == 500
    assert all(
        key == row_id if row_id <= 90 else key > 90
        for row_id, key in assign_keys(1).items()
    )


@pytest.mark.parametrize(
    "arriving_rows",
    [3000, MAX_BROADCAST_KEYS + 1],
    ids=["small arrival", "large arrival"],
)
def test_deduplicate_new_rows_preaggregates_both_sides_before_shuffle(
    spark, arriving_rows
):
    incoming_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 > 0, -1, id DIV 30) AS key"
    )
    existing_df = spark.range(3000).selectExpr("greatest(id % 100, 3) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = deduplicate_new_rows(
            incoming_df, existing_df, "key", "id", arriving_rows
        )
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
        assert column(deduplicated_df, "id") == [0, 1, 30, 60]
    shuffle_inputs = [
        child
        for node, child in pairwise(plan.splitlines())
        if "Exchange hashpartitioning" in node
    ]
    assert shuffle_inputs and all(
        "Partial" in node or "HashAggregate" in node for node in shuffle_inputs
    )
    assert ("Broadcast" in plan) == (arriving_rows <= MAX_BROADCAST_KEYS)


def test_running_totals_accumulate_across_blocks(spark):
    rng = random.Random(2)
    positions = rng.sample(range(-300, 300), 400)
    rows = [
        {"k": int(position % 9 == 0), "at": position / 3, "v": rng.randrange(-5, 9)}
        for position in positions
    ]
    deltas_df = create_local_df(spark, rows, "k int, at double, v int")
    totals = running_total(deltas_df, ["k"], "at", "v", block_width=7).collect()
    for key in (0, 1):
        group = sorted((row for row in totals if row.k == key), key=lambda row: row.at)
        assert [row.running_total for row in group] == list(
            accumulate(row.v for row in group)
        )
        assert {row.group_total for row in group} == {
            sum(row["v"] for row in rows if row["k"] == key)
        }


def test_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-200, 900) / 4 for _ in range(size)]
        for size in (1, 2, 5, 16, 1500)
    }
    rows = (
        {"k": k, "value": value} for k, values in groups.items() for value in values
    )
    histogram = aggregate(
        create_local_df(spark, rows, "k int, value double"),
        "k",
        "value",
        frequency="count(1)",
    )
    quantiles_df = interpolated_quantiles(histogram, ["k"], {"low": 0.25, "high": 0.9})
    for row in quantiles_df.collect():
        assert [row.n, row.low, row.high] == pytest.approx(
            [row.k, *np.quantile(groups[row.k], [0.25, 0.9])]
        )


def solved_pagerank(edges, damping):
    """Compute reference PageRank scores by solving the linear system instead of iterating."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


@pytest.mark.parametrize(
    "edges",
    [
        [
            (1, 2, 3.0),
            (1, 3, 1.0),
            (2, 1, 5.0),
            (2, 3, 4.0),
            (3, 1, 0.5),
            (3, 9, 2.0),
            (-4, 1, 1.0),
        ],
        [
            (0, 0, 1.0),
            (0, 1, 1.0),
            (0, 1, 2.0),
            *((0, leaf, 1.0) for leaf in range(2, 30)),
        ],
    ],
    ids=["cycles", "mostly dead ends"],
)
def test_pagerank_converges_to_exact_solution(spark, edges):
    graph = spark.createDataFrame(
        edges, "source bigint, target bigint, weight double"
    ).coalesce(1)
    assert dict(pagerank(graph).collect()) == pytest.approx(
        solved_pagerank(edges, 0.85), abs=1e-10
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_lowest_n_per_key_avoids_single_task_sort_of_skewed_key(spark, count):
    lowest_df = lowest_n_per_key(
        spark.range(4000).selectExpr(
            "id", "nullif(int(id % 5 = 0) + int(id % 50 = 0), 2) AS key"
        ),
        ["key"],
        "id",
        count,
    )
    groups = [
        [row_id for row_id in range(4000) if row_id % 5],
        [row_id for row_id in range(0, 4000, 5) if row_id % 50],
    ]
    assert column(lowest_df, "id") == sorted(
        row_id for group in groups for row_id in group[:count]
    )
    plan = lowest_df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "windowspecdefinition(key" not in plan
