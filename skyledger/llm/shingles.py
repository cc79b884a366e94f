"""Compute the word shingles that each document shares with other documents, ordered by ascending document frequency.

Counting with one row per shingle would cost far more than the corpus itself. Instead, each block of documents sends
each bucket (a hash range) one packed array of its distinct shingles in that range, and receives one packed array of
their global counts. Even a shingle that occurs in a third of all documents takes only one entry per block. Shingles
are 64-bit hashes. Counting uses truncated hashes, so collisions can only overestimate a shingle's frequency.

There are as many buckets as blocks, so in a huge corpus a pack would hold a single shingle. Above `FAN_IN` blocks,
counting therefore becomes a tree aggregation: relays (intermediate aggregators) merge the packs of that many blocks,
subdivide their hash range, and act as blocks for the next tier. This keeps packs large and tasks small, and one tier
of relays scales to two petabytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from skyledger.llm import ragged
from skyledger.llm.corpus import DocumentBlocks, arrow_schema
from skyledger.llm.words import TokenizedTexts
from skyledger.operators.frames import project

FAN_IN = 16_384

_COUNT_TYPE = np.dtype("<u2")
_PACKS_SCHEMA = "block int, bucket int, keys binary, counts binary"
_PACK_COUNTS_SCHEMA = "block int, bucket int, counts binary"
_SETS_SCHEMA = "doc_id bigint, content bigint, n_shingles bigint, shared array<bigint>"


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
        """Build the shingle sets. A text with fewer than `width` words has one shingle, or none if it has no words."""
        words = TokenizedTexts.of(texts, fold_case=True)
        n_windows = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        hashes = words.window_hashes(width)[
            ragged.expand_spans(words.offsets[:-1], n_windows)
        ]
        offsets = ragged.lengths_to_offsets(n_windows)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(
            hashes[is_first[:-1]],
            ragged.lengths_to_offsets(ragged.row_totals(is_first[:-1], offsets)),
        )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to 16 bits, preserving order: exact up to 32,768, and log-scaled above that."""
    return np.minimum(
        counts, 32768 + 1000 * np.log2(np.maximum(counts / 32768, 1))
    ).astype(_COUNT_TYPE)


def _unpack_counts(packs: pa.Table) -> np.ndarray:
    return ragged.unpack(packs["counts"].combine_chunks(), _COUNT_TYPE)[0]


@dataclass(frozen=True)
class _AggregationTier:
    """One level of the tree aggregation. Its input is `n_ranges` hash ranges, each from `n_senders` blocks or relays."""

    n_senders: int
    fan_in: int
    n_ranges: int = 1

    @property
    def is_last(self) -> bool:
        return self.n_senders <= self.fan_in

    @property
    def n_buckets(self) -> int:
        return self.n_ranges * min(self.n_senders, self.fan_in)

    @property
    def key_type(self) -> np.dtype:
        """The key dtype. Relays need full hashes to subdivide a range; a last-tier bucket implies the upper bits."""
        return np.dtype("<u4" if self.is_last else "<u8")

    def pack(self, sender_id: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Range-partition sorted hashes and their counts into one pack per bucket."""
        buckets, sizes = np.unique(
            (hashes >> 32) * np.uint64(self.n_buckets) >> 32, return_counts=True
        )
        offsets = ragged.lengths_to_offsets(sizes)
        return pa.table(
            {
                "block": np.full(len(buckets), sender_id, np.int32),
                "bucket": buckets.astype(np.int32),
                "keys": ragged.pack(hashes.astype(self.key_type), offsets),
                "counts": ragged.pack(_quantize_counts(counts), offsets),
            }
        )

    def merge(self, packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys of a bucket's packs and their summed counts."""
        keys, _ = ragged.unpack(packs["keys"].combine_chunks(), self.key_type)
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        return distinct_keys, np.bincount(inverse, _unpack_counts(packs))

    def reply(self, packs: pa.Table, parent_totals: pa.Table | None = None) -> pa.Table:
        """Return the total counts of each pack's keys, from `parent_totals` if given, else summed in this bucket."""
        keys, offsets = ragged.unpack(packs["keys"].combine_chunks(), self.key_type)
        _, inverse = np.unique(keys, return_inverse=True)
        if parent_totals is None:
            totals = _quantize_counts(np.bincount(inverse, _unpack_counts(packs)))
        else:
            totals = _unpack_counts(parent_totals.sort_by("bucket"))
        return packs.select(["block", "bucket"]).append_column(
            "counts", ragged.pack(totals[inverse], offsets)
        )


def _compute_document_frequencies(
    packs: DataFrame, tier: _AggregationTier, blocks: DocumentBlocks
) -> DataFrame:
    """Return the corpus-wide document frequency of every shingle in each pack."""
    if tier.is_last:
        return blocks.grouped(packs, "bucket").applyInArrow(
            lambda group: tier.reply(group), _PACK_COUNTS_SCHEMA
        )
    parent_tier = _AggregationTier(
        math.ceil(tier.n_senders / tier.fan_in), tier.fan_in, tier.n_buckets
    )

    def merge_and_repack(group: pa.Table) -> pa.Table:
        return parent_tier.pack(
            group["block"][0].as_py() // tier.fan_in, *tier.merge(group)
        )

    def group_by_relay(
        df: DataFrame, sender_expr: str, bucket_expr: str
    ) -> GroupedData:
        return blocks.grouped(
            project(
                df, "*", relay=f"int({sender_expr} * {tier.n_buckets} + {bucket_expr})"
            ),
            "relay",
        )

    relay_packs = group_by_relay(packs, f"block DIV {tier.fan_in}", "bucket")
    parent_totals = _compute_document_frequencies(
        relay_packs.applyInArrow(merge_and_repack, _PACKS_SCHEMA), parent_tier, blocks
    )
    relay_totals = group_by_relay(
        parent_totals, "block", f"bucket DIV {parent_tier.n_buckets // tier.n_buckets}"
    )
    return relay_packs.cogroup(relay_totals).applyInArrow(
        lambda group, totals: tier.reply(group, totals), _PACK_COUNTS_SCHEMA
    )


def find_shared_shingles(
    blocks: DocumentBlocks, width: int, threshold: Fraction, fan_in: int = FAN_IN
) -> DataFrame:
    """Return each document's doc_id, `content` (text hash), n_shingles, and `shared` shingles, rarest first.

    All documents use the same global shingle order. `shared` is null for a document that can't reach the Jaccard
    `threshold` with any other, because it has no shingles or too many that are unique to it.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    tier = _AggregationTier(blocks.count, fan_in)
    schema = arrow_schema(_SETS_SCHEMA)

    def count_block_shingles(block: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            ShingleSets.of(block["text"], width).hashes, return_counts=True
        )
        return tier.pack(block["block"][0].as_py(), hashes, counts)

    def select_shared_shingles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingles = ShingleSets.of(block["text"], width)
        counts = _unpack_counts(frequencies.sort_by("bucket"))[
            np.unique(shingles.hashes, return_inverse=True)[1]
        ]
        sizes = np.diff(shingles.offsets)
        n_shared = ragged.row_totals(counts > 1, shingles.offsets)
        is_candidate = (sizes > 0) & (
            n_shared * threshold.denominator >= sizes * threshold.numerator
        )
        shared_mask = (counts > 1) & np.repeat(is_candidate, sizes)
        offsets = ragged.lengths_to_offsets(n_shared * is_candidate)
        frequency_order = np.lexsort(
            (counts[shared_mask], ragged.offsets_to_row_indices(offsets))
        )
        shared = pa.ListArray.from_arrays(
            offsets,
            shingles.hashes[shared_mask][frequency_order].view(np.int64),
            mask=pa.array(~is_candidate),
        )
        return pa.table(
            [block["doc_id"], block["content"], sizes, shared], schema=schema
        )

    documents = project(blocks.rows, "*", content="xxhash64(text)")
    frequencies = _compute_document_frequencies(
        blocks.grouped(documents).applyInArrow(count_block_shingles, _PACKS_SCHEMA),
        tier,
        blocks,
    )
    return (
        blocks.grouped(documents)
        .cogroup(blocks.grouped(frequencies))
        .applyInArrow(select_shared_shingles, _SETS_SCHEMA)
    )
