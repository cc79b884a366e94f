"""Pack tokenized documents into training sequences with hierarchical best-fit bin packing.

Pieces are partitioned into bounded-size groups, and each group is packed with best-fit decreasing. Nearly full bins
are finalized. The least filled of the rest are promoted to the next level, where each is repacked as a single item
with the residual bins of several groups, until one group remains. Only lengths are shuffled, never token ids.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import ragged
from skyledger.llm.corpus import (
    assign_balanced_partitions,
    map_batches,
    read_corpus_table,
    materialize,
    select_texts,
)
from skyledger.llm.tokenizing import ByteLevelEncoder, Encoder, tokenizer_file
from skyledger.operators.frames import aggregate, project

CAPACITY = 1024
END_ID = 2
ITEMS_PER_GROUP = 200_000
FAN_IN = 16

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "open_length")
# A sequence_id encodes level, group and bin index, from high to low bits. These are the widths of the low two fields.
_BIN_BITS, _GROUP_BITS = 32, 26


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset, placing items longest first into the tightest bin that fits."""
    order = np.argsort(-lengths, kind="stable")
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    placements, n_bins = [], 0
    for length in lengths[order].tolist():
        idx = bisect_left(free_spaces, length)
        if idx == len(free_spaces):
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        placements.append((bin_id, capacity - free_space))
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    bins, offsets = np.array(placements, np.int64).reshape(-1, 2)[np.argsort(order)].T
    return bins, offsets


def _pack_level(
    items: DataFrame, level: int, capacity: int, most_open: int, slack: int
) -> DataFrame:
    """Bin-pack each `group` of items. `open_length` is the filled length of the item's bin if promoted, otherwise 0."""
    sort_keys = [(name, "ascending") for name in items.columns]

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        # Input order is arbitrary, so sort to keep placement deterministic across task retries.
        group = group.sort_by(sort_keys)
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        open_lengths = np.bincount(bins, lengths).astype(np.int64)
        open_lengths[np.argsort(open_lengths, kind="stable")[most_open:]] = 0
        open_lengths[open_lengths >= capacity - slack] = 0
        base_id = (level << _GROUP_BITS | key[0].as_py()) << _BIN_BITS
        return pa.table(
            [*group.columns, base_id + bins, offsets.copy(), open_lengths[bins]],
            [*group.column_names, *_PLACEMENT_COLUMNS],
        )

    schema = items.withColumns(
        dict.fromkeys(_PLACEMENT_COLUMNS, F.lit(None).cast("bigint"))
    ).schema
    return materialize(
        items.groupBy("group").applyInArrow(pack_group, schema), "packed"
    )


def _pack_recursively(
    items: DataFrame,
    n_groups: int,
    level: int,
    capacity: int,
    group_items: int,
    fan_in: int,
) -> DataFrame:
    """Pack this level and all higher levels, and return the items with their final sequence_id and offset."""
    packed = _pack_level(
        items,
        level,
        capacity,
        most_open=max(1, group_items // fan_in),
        slack=capacity // 256,
    )
    if n_groups == 1:
        return packed
    open_bins = packed.filter("open_length > 0 AND offset = 0")
    residuals = project(
        open_bins, bin="sequence_id", length="open_length", group=f"group DIV {fan_in}"
    )
    merged = _pack_recursively(
        residuals,
        math.ceil(n_groups / fan_in),
        level + 1,
        capacity,
        group_items,
        fan_in,
    )
    bin_mapping = project(
        merged, sequence_id="bin", moved_to="sequence_id", moved_by="offset"
    )
    return project(
        packed.join(bin_mapping, "sequence_id", "left"),
        *items.columns,
        sequence_id="coalesce(moved_to, sequence_id)",
        offset="offset + coalesce(moved_by, 0)",
    )


def split_into_pieces(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents into pieces: doc_id, piece (0-based), start (token offset), length and binary-packed `ids`.

    `end_id` is appended to every document, so null or empty text yields a single one-token piece. Only documents
    longer than `capacity` are split: the first piece holds the remainder and all later pieces are full.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def split_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        ids, offsets = broadcast_encoder.value.encode(batch["text"])
        n_extra_pieces, remainders = np.divmod(np.diff(offsets), capacity)
        doc_indices = ragged.offsets_to_row_indices(
            ragged.lengths_to_offsets(n_extra_pieces + 1)
        )
        piece_indices = ragged.expand_spans(0, n_extra_pieces + 1)
        first_lengths = remainders[doc_indices] + 1
        lengths = np.where(piece_indices == 0, first_lengths, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": first_lengths + piece_indices * capacity - lengths,
            "length": lengths,
            "ids": ragged.pack(
                np.insert(ids, offsets[1:], end_id), ragged.lengths_to_offsets(lengths)
            ),
        }

    return map_batches(select_texts(documents), split_batch, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    group_items: int = ITEMS_PER_GROUP,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign pieces to sequences, returning doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Each piece is placed exactly once, without splitting or gaps. Duplicate rows and null ids get no special handling,
    ties are broken by doc_id, extra columns are ignored, and empty input yields empty output. Each task packs about
    `group_items` lengths.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    metadata = materialize(
        project(pieces, "doc_id", "piece", "start", "length", ids_crc32="crc32(ids)"),
        "pieces",
    )
    max_length = metadata.selectExpr("coalesce(max(length), 0)").first()[0]
    if max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} ids doesn't fit into sequences of {capacity}"
        )
    partitioned, n_groups = assign_balanced_partitions(
        metadata, "group", weight="1", part_weight=group_items
    )
    packed = _pack_recursively(partitioned, n_groups, 0, capacity, group_items, fan_in)
    return packed.select(*metadata.columns, "sequence_id", "offset")


def build_sequences(pieces: DataFrame, layout: DataFrame) -> DataFrame:
    """Assemble sequences from a `pack_pieces` layout, returning sequence_id, packed `ids` and piece `offsets`."""
    join_key_sql = "struct(doc_id, piece, {} AS checksum)"
    tokens = project(
        pieces, "ids", identity=join_key_sql.format("crc32(ids)")
    ).dropDuplicates(["identity"])
    joined = project(
        layout, "sequence_id", "offset", identity=join_key_sql.format("ids_crc32")
    ).join(tokens, "identity")
    grouped = aggregate(
        joined, "sequence_id", parts="sort_array(collect_list(struct(offset, ids)))"
    )
    concat_ids_sql = "aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part))"
    return project(grouped, "sequence_id", ids=concat_ids_sql, offsets="parts.offset")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with byte-level BPE and return their `pack_pieces` layout for 1024-token sequences."""
    encoder = ByteLevelEncoder.load(
        documents.sparkSession, tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    return pack_pieces(split_into_pieces(documents, encoder))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 1024-token sequences using best fit, and return each piece's placement."""
    return pack_documents(read_corpus_table(spark, data_dir), tokenizer_dir)
