"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.llm.corpus import materialize
from skyledger.operators.frames import aggregate, project


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(node AS id, true AS points), struct(component AS id, false AS points)))"
    )
    return (
        aggregate(endpoints_df, "id", unsettled="any(points) AND count(1) > 1")
        .filter("unsettled")
        .count()
        == 0
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = project(
        aggregate(edges_df, "node", lowest="min(component)"), "lowest", component="node"
    )
    return project(
        edges_df.join(min_neighbour_df, "component", "left"),
        "node",
        component="coalesce(lowest, component)",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(
        aggregate(edges_df, "node", lowest="min(component)"), "node"
    )
    return project(
        joined_df, node="IF(component = lowest, node, component)", component="lowest"
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to the minimum id in its `component`, omitting that minimum node.

    The number of iterations is logarithmic in the component size. A node's neighbours are only aggregated to their
    minimum or joined, never collected, and every iteration is materialized to shared storage.
    """
    edges_df = project(
        pairs_df.toDF("a", "b").filter("a <> b"),
        node="greatest(a, b)",
        component="least(a, b)",
    )
    while not _is_star_forest(
        edges_df := materialize(edges_df.distinct(), "components")
    ):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df
