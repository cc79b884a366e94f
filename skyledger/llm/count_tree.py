"""Set similarity search within a single task, using an R-tree over count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of token counts per bucket. The overlap of two
sets is at most the sum of their element-wise minima. The upper corner of a node's bounding box bounds every vector
below it in the same way, so one sum can prune a whole subtree. Candidate pairs are then verified on the actual tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from skyledger.llm import ragged

_FANOUT = 8
_QUERY_BATCH_SIZE = 32
# The bound only prunes dissimilar sets when each hash bucket holds few of a set's tokens.
_TOKENS_PER_GROUP = 4
_FEWEST_GROUPS, _MOST_GROUPS = 32, 512


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least `threshold`, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


class _Level(NamedTuple):
    """One tree level: the upper corner of each node's bounding box and the minimum set size in its subtree."""

    corners: np.ndarray
    least_sizes: np.ndarray


def _tile(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Order `members` for spatial locality: sort by the widest dimension, split into full subtrees and recurse."""
    if len(members) <= _FANOUT:
        return members
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(members):
        subtree_size *= _FANOUT
    member_points = points[members]
    members = members[
        np.argsort(
            member_points[:, np.ptp(member_points, axis=0).argmax()], kind="stable"
        )
    ]
    return np.concatenate(
        [
            _tile(points, members[i : i + subtree_size])
            for i in range(0, len(members), subtree_size)
        ]
    )


class CountTree:
    """A bulk-loaded R-tree over the sets indexed by `members`. The children of node `n` start at `n * _FANOUT`."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        self._members = _tile(np.column_stack([sizes, points]), members)
        self._levels = [_Level(points[self._members], sizes[self._members])]
        while len((top := self._levels[0]).corners) > _FANOUT:
            child_starts = np.arange(0, len(top.corners), _FANOUT)
            corners = np.maximum.reduceat(top.corners, child_starts)
            self._levels.insert(
                0, _Level(corners, np.minimum.reduceat(top.least_sizes, child_starts))
            )

    def search(
        self, points: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> list[np.ndarray]:
        """Return the members not pruned by the bound for each query point. All queries traverse the tree together."""
        queries = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for level in self._levels:
            n_children = np.minimum(_FANOUT, len(level.corners) - nodes * _FANOUT)
            queries = np.repeat(queries, n_children)
            nodes = ragged.expand_spans(nodes * _FANOUT, n_children)
            max_overlap = np.minimum(points[queries], level.corners[nodes]).sum(
                1, dtype=np.int64
            )
            is_candidate = meets_jaccard_threshold(
                max_overlap,
                sizes[queries] + np.maximum(level.least_sizes[nodes], max_overlap),
                threshold,
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
        return np.split(
            self._members[nodes], np.searchsorted(queries, np.arange(1, len(points)))
        )


@dataclass(frozen=True)
class TokenSets:
    """Sets stored as rows of token ids. A set's size may also count tokens unique to it, which aren't stored."""

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    points: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> TokenSets:
        n_buckets = int(
            np.clip(sizes.max() // _TOKENS_PER_GROUP, _FEWEST_GROUPS, _MOST_GROUPS)
        )
        points = np.bincount(
            ragged.offsets_to_row_indices(offsets) * n_buckets + hashes % n_buckets,
            minlength=len(sizes) * n_buckets,
        )
        _, tokens = np.unique(hashes, return_inverse=True)
        return cls(
            tokens, offsets, sizes, points.reshape(-1, n_buckets).astype(np.int32)
        )

    def candidates(
        self, queries: np.ndarray, members: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query with the candidate members returned by the tree search."""
        tree = CountTree(self.points, self.sizes, members)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            yield from zip(
                batch.tolist(),
                tree.search(self.points[batch], self.sizes[batch], threshold),
            )

    def verify(
        self, query: int, candidates: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose exact similarity to `query` meets the threshold, and their intersection sizes."""
        lengths = self.offsets[candidates + 1] - self.offsets[candidates]
        query_tokens = self.tokens[self.offsets[query] : self.offsets[query + 1]]
        in_query = np.isin(
            self.tokens[ragged.expand_spans(self.offsets[candidates], lengths)],
            query_tokens,
            kind="table",
        )
        overlaps = ragged.row_totals(in_query, ragged.lengths_to_offsets(lengths))
        is_match = meets_jaccard_threshold(
            overlaps, self.sizes[query] + self.sizes[candidates], threshold
        )
        return candidates[is_match], overlaps[is_match]

    def links(
        self, n_members: int, queries: np.ndarray, threshold: Fraction, spanning: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query, member, intersection size) for each query's matches with earlier sets in the first `n_members`.

        If `spanning` is set, pairs that are already connected are skipped. Candidates are then verified in batches of
        increasing size, so a set with many duplicates is resolved by its first match.
        """
        component_ids = np.arange(len(self.sizes))
        for query, candidates in self.candidates(
            queries, np.arange(n_members), threshold
        ):
            candidates, batch_size = candidates[candidates < query], (
                1 if spanning else len(candidates)
            )
            while len(candidates):
                matches, overlaps = self.verify(
                    query, candidates[:batch_size], threshold
                )
                for member, overlap in zip(matches.tolist(), overlaps.tolist()):
                    if component_ids[member] != component_ids[query]:
                        yield query, member, overlap
                        if spanning:
                            component_ids[component_ids == component_ids[query]] = (
                                component_ids[member]
                            )
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                candidates = candidates[
                    component_ids[candidates] != component_ids[query]
                ]
