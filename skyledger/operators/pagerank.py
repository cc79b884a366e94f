"""Weighted PageRank, iterated to convergence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators.frames import aggregate, observe_metrics, project
from skyledger.sources.storage import materialize, temporary_folder

# Checkpoint scores to shared storage at this interval to truncate the query plan and survive executor loss.
_ITERATIONS_PER_CHECKPOINT = 8


def _normalise_edge_weights(edges: DataFrame) -> DataFrame:
    """Divide each edge's weight by its source's total outgoing weight. Also add a zero-weight self-loop per node, which
    retains the node in every iteration and flags dangling nodes (no outgoing edges) as `is_stranded`.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, 0D) AS (source, outgoing)"
    )
    nodes = aggregate(endpoints, "source", outgoing="sum(outgoing)")
    transitions = project(
        edges.join(nodes, "source"),
        "source",
        "target",
        share="weight / outgoing",
        is_stranded="false",
    )
    return transitions.union(
        project(
            nodes, "source", target="source", share="0D", is_stranded="outgoing = 0"
        )
    )


def _run_power_iteration(
    transitions: DataFrame, scores: DataFrame, damping: float, base_score: float
) -> DataFrame:
    """Run one power iteration. Each node's last checkpointed score, `before`, is carried through its self-loop."""
    return aggregate(
        transitions.join(scores.drop("is_stranded"), "source"),
        "target",
        score=f"{base_score!r}D + {damping!r}D * sum(score * share)",
        before="max(IF(share = 0, before, NULL))",
        is_stranded="any(is_stranded)",
    ).withColumnRenamed("target", "source")


def _checkpoint_scores(
    scores: DataFrame, checkpoint_dir: str
) -> tuple[DataFrame, dict[str, float]]:
    """Checkpoint the scores and return them normalised to sum to 1, with the metrics needed for the next iterations."""
    scores, observation = observe_metrics(
        scores,
        nodes="count(1)",
        total="coalesce(sum(score), 1)",
        stranded_share="try_divide(sum(IF(is_stranded, score, 0)), sum(score))",
        moved="coalesce(sum(abs(score - before)), 0)",
    )
    checkpointed_scores = materialize(scores, "scores", checkpoint_dir)
    normalised_expr = f"score / {observation.get['total']!r}D"
    return (
        project(
            checkpointed_scores, "source", score=normalised_expr, before=normalised_expr
        ),
        observation.get,
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges (source, target, weight) with positive weights.

    Each node distributes a `damping` fraction of its score over its outgoing edges in proportion to their weights, or
    uniformly over all nodes if it has none. Scores sum to 1. Iteration stops when the total absolute change between
    checkpoints is at most `tolerance`. The uniform base score is recomputed only at checkpoints, which converges to the
    same fixed point. `edges` is read several times, so it should be materialized.
    """
    with temporary_folder(edges.sparkSession, "pagerank") as checkpoint_dir:
        transitions = materialize(
            _normalise_edge_weights(edges), "shares", checkpoint_dir
        )
        initial_scores = project(
            transitions.filter("share = 0"),
            "source",
            "is_stranded",
            score="1D",
            before="0D",
        )
        scores, metrics = _checkpoint_scores(initial_scores, checkpoint_dir)
        while metrics["moved"] > tolerance:
            base_score = (1 - damping + damping * metrics["stranded_share"]) / metrics[
                "nodes"
            ]
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                scores = _run_power_iteration(transitions, scores, damping, base_score)
            scores, metrics = _checkpoint_scores(scores, checkpoint_dir)
        return materialize(scores.selectExpr("source AS node", "score"), "scores")
