"""Test best-fit packing against a linear scan of all bins, and packed sequences against the tokenizer's IDs."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm.packing import (
    best_fit_decreasing,
    build_sequences,
    split_into_pieces,
    pack_documents,
    pack_pieces,
    packed_sequences,
)
from skyledger.llm.tokenizing import ByteLevelEncoder, tokenizer_file
from skyledger.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def reference_packed_lengths(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def get_packed_lengths(layout, capacity):
    """Return sorted sequence lengths, asserting that each sequence's pieces are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in layout:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    packed_lengths = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
        packed_lengths.append(sum(lengths))
    return sorted(packed_lengths)


def make_pieces_df(spark, lengths):
    rows = (
        {"doc_id": doc_id, "piece": 0, "start": 0, "length": length, "ids": b""}
        for doc_id, length in enumerate(lengths)
    )
    return create_local_df(
        spark, rows, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_selects_tightest_bin(seed):
    lengths = np.random.default_rng(seed).integers(1, 41, 300)
    bins, _ = best_fit_decreasing(lengths, 40)
    assert sorted(np.bincount(bins, lengths)) == reference_packed_lengths(lengths, 40)


def test_underfilled_bins_merge_hierarchically_across_groups(spark):
    lengths = random.Random(1).choices([1, 2, 3, 5, 8], k=400)
    pieces_df = make_pieces_df(spark, lengths)
    layout_df = pack_pieces(pieces_df, capacity=300, group_items=10, fan_in=3)
    packed_lengths = get_packed_lengths(layout_df.collect(), 300)
    assert sorted(row.doc_id for row in layout_df.collect()) == list(
        range(400)
    ) and sum(packed_lengths) == sum(lengths)
    assert len(packed_lengths) <= math.ceil(sum(lengths) / 300) + 2
    assert_same_rows(
        pack_pieces(pieces_df.repartition(7), capacity=300, group_items=10, fan_in=3),
        layout_df,
    )


def test_query_splits_only_long_documents_and_matches_global_best_fit(
    spark, sample_dir, tmp_path, ids_of
):
    boundary_texts = [" a" * count for count in (1022, 1023, 1024, 2047, 2048)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        prose(1, 20_000),
        *(row["text"] for row in read_rows(sample_dir)),
    ]
    layout = packed_sequences(
        spark, write_corpus(tmp_path, documents=document_rows(texts))
    ).collect()
    expected = []
    for doc_id, ids in enumerate(map(ids_of, texts)):
        stops = range(len(ids), 0, -1024)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    crc32(np.array(ids[start:stop], "<u4").tobytes()),
                )
            )
    assert sorted(tuple(row)[:5] for row in layout) == expected
    assert get_packed_lengths(layout, 1024) == reference_packed_lengths(
        [row.length for row in layout], 1024
    )


def test_sequences_preserve_tokens_for_duplicate_rows_and_null_doc_ids(spark, ids_of):
    rows = [
        {"doc_id": doc_id, "text": text}
        for text in (None, "one", prose(1, 5), prose(2, 9))
        for doc_id in (None, 1, 1)
    ]
    encoder = ByteLevelEncoder.load(spark, tokenizer_file("byte_bpe_50k.json"))
    pieces_df = split_into_pieces(
        with_conflicting_columns(table(spark, rows).coalesce(2)), encoder, capacity=64
    )
    sequences = build_sequences(
        pieces_df, pack_pieces(pieces_df, capacity=64)
    ).collect()
    actual = [
        tuple(ids)
        for row in sequences
        for ids in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    assert Counter(actual) == Counter(tuple(ids_of(row["text"])) for row in rows)


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert pack_documents(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        pack_pieces(make_pieces_df(spark, [9]), capacity=8)
