"""Test both BPE encoders and the decoder against the `tokenizers` library as the reference."""

import json
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from skyledger.llm import ragged, tokenizing
from skyledger.llm.bpe import (
    BpeCodec,
    PrefixEncoder,
    bpe_digests,
    decode_documents,
    round_trip,
)
from skyledger.llm.tokenizing import ByteLevelEncoder, encode_documents, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    document_rows,
    documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
# Fragments whose boundaries exercise edge cases in normalization, pre-tokenization and merging.
FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u2003",
    "\u0085",
    "\x1c",
    "a",
    "aa",
    "the",
    "ing",
    "S",
    "'",
    "'s",
    "'ll",
    "7",
    "42",
    "²",
    ".",
    "!!",
    "-",
    "é",
    "e",
    "\u0301",
    "Σ",
    "İ",
    "漢",
    "😀",
    "\u1100",
    "\u1161",
    "\x00",
    "</w>",
    "<|endoftext|>",
    "<|",
    "|>",
]


def random_texts(seed, count):
    rng = random.Random(seed)
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x20000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        "".join(
            rng.choices(FRAGMENTS + rng.sample(unicode_chars, 4), k=rng.randrange(25))
        )
        for _ in range(count)
    ]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [row.tolist() for row in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_for_any_merge_order(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        if "".join(pair := tuple(rng.choices(tokens[:8], k=2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(rng.sample(tokens, len(tokens)))
    }
    reference = BPE(vocabulary, merges)
    encoder = PrefixEncoder(vocabulary, merges)
    for word in (
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ):
        assert encoder.encode(word) == [token.id for token in reference.tokenize(word)]


@pytest.mark.parametrize(
    ("kind", "name"), [(BpeCodec, WORDS), (BpeCodec, BYTES), (ByteLevelEncoder, BYTES)]
)
def test_token_ids_match_reference_under_cache_eviction(kind, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 100_000)
    reference = Tokenizer.from_file(tokenizer_file(name))
    encoder = kind(Path(tokenizer_file(name)).read_text())
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [""],
        ["ab" * 20_000],
        *(random_texts(seed, 1000) for seed in range(4)),
    ):
        assert encode_to_lists(encoder, texts) == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_encodes_a_million_consecutive_newlines():
    text = "a" + "\n" * 1_100_000 + "b"
    path = tokenizer_file(BYTES)
    assert encode_to_lists(ByteLevelEncoder(Path(path).read_text()), [text]) == [
        Tokenizer.from_file(path).encode(text).ids
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    reference = Tokenizer.from_file(tokenizer_file(BYTES))
    reference.encode_special_tokens = True
    encoder = ByteLevelEncoder(
        Path(tokenizer_file(BYTES)).read_text(), match_special=False
    )
    assert encode_to_lists(encoder, ["a <|endoftext|>"]) == [
        reference.encode("a <|endoftext|>").ids
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_decoding_arbitrary_ids_matches_reference(name):
    rng = random.Random(1)
    reference = Tokenizer.from_file(tokenizer_file(name))
    rows = [
        [
            rng.choice([rng.randrange(256), rng.randrange(51_000), 49407, 50256])
            for _ in range(n % 9)
        ]
        for n in range(500)
    ]
    codec = BpeCodec(Path(tokenizer_file(name)).read_text())
    decoded = codec.decode(
        np.array(sum(rows, []), np.uint32),
        ragged.lengths_to_offsets(list(map(len, rows))),
    )
    assert decoded.to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in rows
    ]


def test_byte_level_round_trip_is_lossless_with_duplicate_rows_and_null_ids(spark):
    codec = BpeCodec.load(spark, tokenizer_file(BYTES))
    rows = [
        {"doc_id": doc_id, "text": text}
        for text in EDGE_CASE_TEXTS
        for doc_id in (None, 1, 1)
    ]
    decoded_df = decode_documents(
        encode_documents(
            with_conflicting_columns(table(spark, rows).coalesce(2)), codec
        ),
        codec,
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        (row["doc_id"], row["text"] or "") for row in rows
    ]
    assert (
        decode_documents(
            spark.sql("SELECT 1 AS doc_id, CAST(NULL AS BINARY) AS ids"), codec
        )
        .first()
        .decoded
        == ""
    )
    assert round_trip(documents(spark, []), codec).count() == 0


def test_bpe_digests_match_reference_checksums(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 50_000),
        *(row["text"] for row in read_rows(sample_dir)),
    ]
    actual = index_by_id(
        bpe_digests(spark, write_corpus(tmp_path, documents=document_rows(texts)))
    )
    reference = Tokenizer.from_file(tokenizer_file(WORDS))
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            "decoded_sha256": sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }


def test_rejects_unsupported_or_missing_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_file(BYTES)).read_text())
    no_regex_config = config | {
        "pre_tokenizer": config["pre_tokenizer"] | {"use_regex": False}
    }
    for unsupported_config in (
        no_regex_config,
        config | {"model": config["model"] | {"dropout": 0.1}},
    ):
        with pytest.raises(ValueError):
            BpeCodec(json.dumps(unsupported_config))
    with pytest.raises(ValueError):
        ByteLevelEncoder.load(spark, tokenizer_file(WORDS))
    with pytest.raises(FileNotFoundError):
        BpeCodec.load(spark, str(tmp_path / "none.json"))
