"""Exact byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of a word if and only if each adjacent pair is the BPE encoding of that pair's
characters. Every prefix of a word therefore has one possible last token: among the tokens that end there, the one that
is compatible with the last token of the preceding prefix. A single pass finds them all, and backtracking from the end
yields the token ids. No merges are applied, and the running time is linear in the word length.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, lru_cache
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import ragged
from skyledger.llm.corpus import map_batches, read_corpus_table, select_texts
from skyledger.llm.tokenizing import BYTE_OF_LETTER, ID_TYPE, Encoder, tokenizer_file
from skyledger.operators.frames import project

# With an end-of-word suffix, each character has two tokens. The word-final one is shifted by this many code points.
_FINAL_SHIFT = 0x200
_PAIR_CACHE_SIZE = 1 << 18
_NO_TOKEN = -1


class PrefixEncoder:
    """BPE encoder for one vocabulary. `merges` must be in rank order and only use tokens produced by earlier merges."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        eow_suffix: str = "",
    ):
        self._has_word_ends = bool(eow_suffix)
        self._rank = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._n_merges = len(merges)
        id_to_text = {
            token_id: token for token, token_id in vocabulary.items() if len(token) == 1
        }
        if eow_suffix:
            id_to_text |= {
                token_id: self._as_word(token[0])
                for token, token_id in vocabulary.items()
                if token[1:] == eow_suffix
            }
        # Maps each token that BPE can produce to the rank of its merge and that merge's left and right tokens.
        self._origin = dict.fromkeys(id_to_text, (-1, _NO_TOKEN, _NO_TOKEN))
        token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        for rank, pair in enumerate(merges):
            if any(token_ranks.get(part, -1) > rank for part in pair):
                raise ValueError(
                    f"The merge {pair} comes before one that makes its parts"
                )
            left, right, merged = (
                vocabulary[pair[0]],
                vocabulary[pair[1]],
                vocabulary["".join(pair)],
            )
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right, rank)
            ):
                self._origin[merged] = rank, left, right
                id_to_text[merged] = id_to_text[left] + id_to_text[right]
        self._length = {token: len(text) for token, text in id_to_text.items()}
        self._suffixes = ahocorasick.Automaton()
        for token, text in id_to_text.items():
            self._suffixes.add_word(text, (token, len(text)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _as_word(self, text: str) -> str:
        return (
            text[:-1] + chr(ord(text[-1]) + _FINAL_SHIFT)
            if self._has_word_ends
            else text
        )

    def _stay_apart(self, left: int, right: int, rank_limit: int | None = None) -> bool:
        """Return whether the merges ranked below `rank_limit` build both tokens without merging across their boundary.

        Merges at the boundary are undone in reverse rank order. At each step, the two adjacent tokens must not have a
        merge that would have been applied first. Ties go to the leftmost merge.
        """
        rank_limit = self._n_merges if rank_limit is None else rank_limit
        while self._rank.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_end = self._origin[left]
            right_rank, right_start, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids of one pre-token, which must be non-empty and use the vocabulary's alphabet."""
        is_compatible = self._compatible
        # last_tokens[i] is the last token of word[:i + 1]. The automaton yields the tokens ending at i, longest first.
        last_tokens: list[int] = []
        prefix_end = -1
        for end, (token, length) in self._suffixes.iter(self._as_word(word)):
            if end > prefix_end and (
                length > end or is_compatible(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
                prefix_end = end
        if len(last_tokens) < len(word):
            raise ValueError(f"The vocabulary lacks a letter of {word[:80]!r}")
        ids = []
        while prefix_end >= 0:
            ids.append(token := last_tokens[prefix_end])
            prefix_end -= self._length[token]
        return ids[::-1]


class BpeCodec(Encoder):
    """BPE encoder and decoder matching the `tokenizers` library, which is used only to normalize and pre-tokenize.

    The pre-tokenizer must be byte-level, and must always split before a space unless that space follows other
    whitespace.
    """

    def _require_supported(self, config: dict[str, Any]) -> None:
        super()._require_supported(config)
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"The {config['decoder']['type']} decoder is not supported"
            )
        pre_tokenizer = self._front_end(config).pre_tokenizer
        if (
            '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
            or len(pre_tokenizer.pre_tokenize_str("a b 1 2 . .")) < 6
        ):
            raise ValueError(
                "The pre-tokenizer must cut texts at spaces and map bytes to letters"
            )

    @staticmethod
    def _front_end(config: dict[str, Any]) -> Tokenizer:
        """Build a tokenizer with the configured normalizer and pre-tokenizer and an empty vocabulary."""
        return Tokenizer.from_str(
            json.dumps(
                {
                    **config,
                    "added_tokens": [],
                    "model": {"type": "BPE", "vocab": {}, "merges": []},
                }
            )
        )

    @cached_property
    def _steps(self) -> tuple[Callable, Callable, Callable]:
        """The normalize, pre-tokenize and encode functions, built once per worker."""
        config = json.loads(self.definition)
        tokenizer = self._front_end(config)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        encoder = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        return normalize, tokenizer.pre_tokenizer.pre_tokenize_str, encoder.encode

    def encode_ordinary(self, chunk: str) -> Sequence[int]:
        normalize, pre_tokenize, encode = self._steps
        ids = []
        for pre_token, _ in pre_tokenize(normalize(chunk)):
            ids += encode(pre_token)
        return ids

    @cached_property
    def _spellings(self) -> tuple[pa.Array, bytes]:
        """The id-to-bytes lookup table (null for unused ids and one past the last id) and the token separator."""
        config = json.loads(self.definition)
        is_byte_level = bool(config["decoder"])

        def token_to_bytes(token: str) -> bytes:
            is_mapped = is_byte_level and {*token} <= BYTE_OF_LETTER.keys()
            return (
                bytes(map(BYTE_OF_LETTER.get, token)) if is_mapped else token.encode()
            )

        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in (config["model"]["vocab"] | self.added).items()
        }
        return pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        ), (b"" if is_byte_level else b" ")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row to text, keeping special tokens. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        id_to_bytes, separator = self._spellings
        tokens = id_to_bytes.take(np.minimum(ids, len(id_to_bytes) - 1))
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            offsets = ragged.lengths_to_offsets(is_known)[offsets]
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def decode_documents(encoded_df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode each row's packed `ids` and return doc_id and the `decoded` text. Null ids decode to an empty string."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {
            "doc_id": batch["doc_id"],
            "decoded": broadcast_codec.value.decode(
                *ragged.unpack(batch["ids"], ID_TYPE)
            ),
        }

    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_batches(ids_df, decode_batch, "doc_id bigint, decoded string", by="ids")


def round_trip(documents_df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Encode and decode each full text in one pass without a shuffle, returning doc_id, packed `ids` and `decoded`.

    A null or empty text has no token ids and decodes to an empty string. Duplicate rows and null doc_ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    broadcast_codec = documents_df.sparkSession.sparkContext.broadcast(codec)

    def round_trip_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids, offsets = broadcast_codec.value.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ragged.pack(ids, offsets),
            "decoded": broadcast_codec.value.decode(ids, offsets),
        }

    return map_batches(
        select_texts(documents_df),
        round_trip_batch,
        "doc_id bigint, ids binary, decoded string",
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the word-level vocabulary, and return checksums of both results."""
    codec = BpeCodec.load(spark, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return project(
        round_trip(read_corpus_table(spark, data_dir), codec),
        "doc_id",
        n_tokens=f"length(ids) DIV {ID_TYPE.itemsize}",
        ids_sha256="sha2(ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
