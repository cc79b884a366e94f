"""Vectorized word tokenization for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from skyledger.llm import ragged


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts.

    The words of text `i` are `spellings[codes[offsets[i]:offsets[i + 1]]]`. Equal words have equal codes.
    """

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False
    ) -> TokenizedTexts:
        """Split non-null texts into words. `fold_case` lowercases only A-Z."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        dict_encoded = tokens.flatten().dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = (pc.binary_length(dict_encoded.dictionary).to_numpy() > 0)[codes]
        counts = ragged.row_totals(is_word, tokens.offsets.to_numpy())
        words = cls(
            dict_encoded.dictionary, codes[is_word], ragged.lengths_to_offsets(counts)
        )
        del tokens, dict_encoded, codes
        pa.default_memory_pool().release_unused()
        return words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the `width`-word window starting at each word, truncated at the end of its text."""
        pad_indices = np.repeat(self.offsets[1:], width - 1)
        padded = np.insert(hash_strings(self.spellings)[self.codes], pad_indices, 0)
        hashes = np.zeros(len(padded), np.uint64)
        for shift in range(min(width, len(padded))):
            hashes[: len(padded) - shift] += padded[shift:] * np.uint64(
                xxh3_64_intdigest(str(shift)) | 1
            )
        return np.delete(hashes, pad_indices + np.arange(len(pad_indices)))
