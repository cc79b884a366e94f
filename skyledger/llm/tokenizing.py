"""Load tokenizer files and encode texts, with a per-worker cache that avoids re-encoding repeated words.

Token ids are packed into one binary value per text as little-endian uint32, the format that training loaders read.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Sequence
from functools import cached_property
from typing import Any, Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from skyledger.llm import ragged
from skyledger.llm.corpus import map_batches, select_texts
from skyledger.sources import storage

ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points in order from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF_LETTER = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE}))
}
# The split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PIECES = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# When a worker's cache of words and ids exceeds this size, it evicts the newer half, which holds the rarer words.
_MEMORY_BYTES = 24 << 20
# tiktoken's regex engine overflows its stack on a run of a million whitespace characters.
_MOST_WHITE_SPACE = 500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{folder.rstrip('/')}/{name}"


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, and return the chunks with each text's offsets into them.

    A chunk starts at a space adjacent to a visible ASCII character. The supported pre-tokenizers never produce a piece
    that crosses such a boundary, so concatenating the chunks' token ids gives the ids of the whole text.
    """
    content, offsets = ragged.unpack(texts)
    is_visible = np.pad((content > 0x20) & (content < 0x7F), 1)
    is_start = np.append((content == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return ragged.pack(content, starts).view(pa.string()), np.searchsorted(
        starts, offsets
    )


class Encoder(ABC):
    """A BPE tokenizer defined in the `tokenizers` library's JSON format. Only the definition is sent to the executors.

    Special tokens that appear literally in a text are encoded as their own ids, unless `match_special` is False.
    """

    def __init__(self, definition: str, match_special: bool = True):
        self.definition = definition
        config = json.loads(definition)
        self._require_supported(config)
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        special_tokens = (
            sorted(self.added, key=len, reverse=True) if match_special else []
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    @classmethod
    def load(cls, spark: SparkSession, path: str, match_special: bool = True) -> Self:
        """Read the file once, on the driver. A path without a scheme is driver-local; executors don't need access."""
        definition = storage.read_text(
            spark, path if ":" in path else f"file:{os.path.abspath(path)}"
        )
        if definition is None:
            raise FileNotFoundError(f"No tokenizer at {path}")
        return cls(definition, match_special)

    def _require_supported(self, config: dict[str, Any]) -> None:
        model = config["model"]
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        for token in config["added_tokens"]:
            unsupported += [
                name
                for name in ("single_word", "lstrip", "rstrip", "normalized")
                if token[name]
            ]
            unsupported += ["an added token with a space"] * (" " in token["content"])
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Only plain BPE is supported, not {', '.join(unsupported) or model['type']}"
            )

    @abstractmethod
    def encode_ordinary(self, chunk: str) -> Sequence[int]:
        """Return the token ids of a chunk that contains no special tokens."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, and return the flattened token ids with each text's offsets into them."""
        chunks, chunk_offsets = _split_before_spaces(texts)
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        ids_by_chunk = pa.concat_arrays(
            [self._ids, self._encode_new(dict_encoded.dictionary[n_cached:])]
        )
        n_retained = (
            len(ids_by_chunk)
            if dict_encoded.dictionary.nbytes + ids_by_chunk.nbytes <= _MEMORY_BYTES
            else n_cached // 2
        )
        self._chunks, self._ids = (
            dict_encoded.dictionary[:n_retained],
            ids_by_chunk[:n_retained],
        )
        ids, id_offsets = ragged.unpack(
            ids_by_chunk.take(dict_encoded.indices[n_cached:]), ID_TYPE
        )
        return ids, id_offsets[chunk_offsets]

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        ids, offsets = array("I"), [0]
        has_special = self._special.search
        encode_ordinary = self.encode_ordinary
        for chunk in chunks.to_numpy(zero_copy_only=False):
            if has_special(chunk):
                for index, part in enumerate(self._special.split(chunk)):
                    ids.extend(
                        [self.added[part]] if index % 2 else encode_ordinary(part)
                    )
            else:
                ids.extend(encode_ordinary(chunk))
            offsets.append(len(ids))
        return ragged.pack(np.asarray(ids, ID_TYPE), np.array(offsets))


class ByteLevelEncoder(Encoder):
    """An encoder for jobs that only need token ids from a plain byte-level vocabulary. Delegates BPE to `tiktoken`."""

    def _require_supported(self, config: dict[str, Any]) -> None:
        super()._require_supported(config)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        alters_text = (
            pre_tokenizer.get("add_prefix_space")
            or config["normalizer"]
            or model.get("end_of_word_suffix")
        )
        if not is_byte_level or alters_text or merged_ids != sorted(merged_ids):
            raise ValueError(
                "Not a plain byte-level tokenizer with ids in the order of its merges; use BpeCodec"
            )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        ranks = {
            bytes(map(BYTE_OF_LETTER.get, token)): rank
            for token, rank in vocabulary.items()
            if token not in self.added
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_PIECES,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_ordinary(self, chunk: str) -> Sequence[int]:
        if (
            len(chunk) > _MOST_WHITE_SPACE
            and sum(map(str.isspace, chunk)) > _MOST_WHITE_SPACE
        ):
            return self._library.encode(chunk, add_special_tokens=False).ids
        return self._encoding.encode_ordinary(chunk)


def encode_documents(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each row's doc_id and the packed token `ids` of its full text, without a shuffle.

    A null or empty text has no tokens. Duplicate rows and null doc_ids pass through, and other columns are ignored.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {
            "doc_id": batch["doc_id"],
            "ids": ragged.pack(*broadcast_encoder.value.encode(batch["text"])),
        }

    return map_batches(
        select_texts(documents), encode_batch, "doc_id bigint, ids binary"
    )
