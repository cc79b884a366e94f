"""Test the separator scan against a sequential scan of each file's token IDs."""

import random
from pathlib import Path

import numpy as np
import pytest

from skyledger.llm import token_counts
from skyledger.llm.token_counts import count_tokens, summarize_token_counts

# The separator's bytes also occur across the boundary of IDs 0x0100 and 0x0001. That unaligned match must be ignored.
END = 0x0101


def reference_segments(file_name, token_ids):
    start, doc_index = 0, 0
    for offset, token in enumerate(token_ids):
        if token == END:
            yield file_name, doc_index, start, offset - start, True
            start, doc_index = offset + 1, doc_index + 1
    if start < len(token_ids):
        yield file_name, doc_index, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    ("id_type", "block_tokens"),
    [("<u2", 7), (">u4", 64), ("<u2", token_counts.BLOCK_TOKENS)],
)
def test_merges_documents_across_blocks_and_block_groups(
    spark, tmp_path, monkeypatch, id_type, block_tokens
):
    monkeypatch.setattr(token_counts, "_SCAN_WIDTH", 4)
    rng = random.Random(1)
    lengths = [0, 0, 5, 6, 300, 0, *(rng.randrange(20) for _ in range(30))]
    token_stream = [
        token
        for length in lengths
        for token in [*rng.choices([0x0100, 0x0001, 9], k=length), END]
    ]
    files = {
        "a.bin": token_stream,
        "copy [1] 100%.bin": token_stream,
        "open.bin": [1, END] + [2] * 40,
        "none.bin": [3] * 14,
        "end.bin": [END],
        "nil": [],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x01" * (name == "open.bin")
        )
    counts_df = count_tokens(spark, str(tmp_path), END, id_type, block_tokens)
    actual = sorted((Path(row.file).name, *row[1:]) for row in counts_df.collect())
    assert actual == sorted(
        row for name, ids in files.items() for row in reference_segments(name, ids)
    )
    totals = {
        Path(row.file).name: tuple(row[1:])
        for row in summarize_token_counts(counts_df).collect()
    }
    assert (totals["a.bin"], totals["open.bin"]) == (
        (len(lengths), sum(lengths), 300, True),
        (2, 41, 40, False),
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), END).count() == 0
