"""Document fingerprints and span comparisons based on polynomial prefix hashes.

For a text `c`, the prefix array holds the cumulative sums of `(c[i] + 1) * base ** i`, modulo a prime. The difference
of two entries, divided by the power at the first, is a position-independent hash of that span. Spans of any length can
therefore be compared in constant time, and binary search finds the longest common extension of two texts. Two primes
give a 62-bit hash, which resists accidental collisions but not adversarial ones. Positions are 0-based, in code points.

The operators are column functions: they need no shuffle, treat null texts as empty, and leave other columns unchanged.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import ragged
from skyledger.llm.corpus import read_corpus_table, make_text_udf

# (prime, base) pairs. Changing these or CHECKPOINT_LENGTHS breaks compatibility with stored fingerprints.
POLYNOMIALS = ((2_147_483_579, 1_103_515_245), (2_147_483_123, 1_664_525_003))
# The lengths at which a fingerprint stores prefix and suffix hashes: 1 to 7, then four per doubling.
CHECKPOINT_LENGTHS = np.array(
    [*range(1, 8), *(step << shift for shift in range(1, 29) for step in range(4, 8))]
)

_BATCH_BYTES = 256 << 10
_TABLE_BITS = 18
_DIGITS = 8
_HEADER_DIGITS = 3 * _DIGITS


@cache
def _power_table(base: int, prime: int) -> np.ndarray:
    """Return the first `2 ** _TABLE_BITS` powers of `base`, modulo `prime`."""
    powers = np.ones(1, np.int64)
    for _ in range(_TABLE_BITS):
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers


def _powers(base: int, prime: int, exponents: np.ndarray) -> np.ndarray:
    high, low = np.divmod(exponents, 1 << _TABLE_BITS)
    return (
        _power_table(pow(base, 1 << _TABLE_BITS, prime), prime)[high]
        * _power_table(base, prime)[low]
        % prime
    )


def _prefix_sums(code_points: np.ndarray, base: int, prime: int) -> np.ndarray:
    """Return prefix sums of terms reduced modulo `prime`. The sums can't overflow, so they are only reduced on use."""
    powers = _power_table(base, prime)
    sums = np.zeros(len(code_points) + 1, np.int64)
    for start in range(0, len(code_points), len(powers)):
        terms = code_points[start : start + len(powers)] + np.int64(1)
        terms *= (powers * pow(base, start, prime) % prime if start else powers)[
            : len(terms)
        ]
        # In NumPy, floor division by a constant is several times faster than modulo.
        sums[start + 1 : start + 1 + len(terms)] = terms - terms // prime * prime
    return np.cumsum(sums, out=sums)


class PrefixHashes:
    """Prefix hash arrays for non-null texts. Methods take one array entry per query; `rows` holds its text's index."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._offsets = ragged.lengths_to_offsets(self.lengths)
        content, _ = ragged.unpack(texts)
        code_points = np.frombuffer(str(content, "utf-8").encode("utf-32-le"), "<u4")
        self._sums = [
            _prefix_sums(code_points, base, prime) for prime, base in POLYNOMIALS
        ]

    def of_spans(
        self, rows: np.ndarray, starts: np.ndarray | int, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the hash of each span. Spans must lie within their texts."""
        span_offsets = self._offsets[rows] + starts
        hashes = np.zeros(len(span_offsets), np.int64)
        for (prime, base), sums in zip(POLYNOMIALS, self._sums):
            shifted = (sums[span_offsets + lengths] - sums[span_offsets]) % prime
            hashes = (
                hashes << 32
                | shifted * _powers(pow(base, -1, prime), prime, span_offsets) % prime
            )
        return hashes

    def common_extensions(
        self, starts: np.ndarray, other: PrefixHashes, other_starts: np.ndarray
    ) -> np.ndarray:
        """Return each row's longest common extension with `other`, in code points, from the given start positions."""
        low = np.zeros(len(starts), np.int64)
        high = np.minimum(self.lengths - starts, other.lengths - other_starts)
        high[(starts < 0) | (other_starts < 0)] = 0
        while len(rows := np.flatnonzero(low < high)):
            mid = (low[rows] + high[rows] + 1) // 2
            is_match = self.of_spans(rows, starts[rows], mid) == other.of_spans(
                rows, other_starts[rows], mid
            )
            low[rows[is_match]] = mid[is_match]
            high[rows[~is_match]] = mid[~is_match] - 1
        return low


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    hashes = PrefixHashes(texts)
    n_checkpoints = np.searchsorted(CHECKPOINT_LENGTHS, hashes.lengths, "right")
    offsets = ragged.lengths_to_offsets(n_checkpoints)
    rows = ragged.offsets_to_row_indices(offsets)
    span_lengths = CHECKPOINT_LENGTHS[ragged.expand_spans(0, n_checkpoints)]
    checkpoint_hashes = np.column_stack(
        [
            hashes.of_spans(rows, start, span_lengths)
            for start in (0, hashes.lengths[rows] - span_lengths)
        ]
    )
    text_hashes = hashes.of_spans(np.arange(len(texts)), 0, hashes.lengths)
    headers = np.stack([hashes.lengths, text_hashes >> 32, text_hashes], axis=1)
    values = np.insert(
        checkpoint_hashes.ravel(), np.repeat(2 * offsets[:-1], 3), headers.ravel()
    ).astype(">u4")
    hex_digits = np.frombuffer(values.tobytes().hex().encode(), np.uint8)
    return ragged.pack(
        hex_digits,
        ragged.lengths_to_offsets(_HEADER_DIGITS + 2 * _DIGITS * n_checkpoints),
    ).cast(pa.string())


def fingerprint(text: Column | str) -> Column:
    """Return a hex string of the text's length, its hash, and its prefix and suffix hashes at `CHECKPOINT_LENGTHS`.

    Equal texts have equal fingerprints. The fingerprint size is logarithmic in the text length.
    """
    return make_text_udf(_compute_fingerprints, "string", _BATCH_BYTES)(text)


def _matching_length(left: Column, right: Column, from_end: bool) -> Column:
    """Binary search for the largest checkpoint length at which two fingerprints match."""
    n_checkpoints = (
        (F.least(F.length(left), F.length(right)) - _HEADER_DIGITS) / (2 * _DIGITS)
    ).cast("int")

    def advance_if_match(acc: Column, step: Column) -> Column:
        pos = _HEADER_DIGITS + 2 * _DIGITS * (acc + step - 1) + _DIGITS * from_end + 1
        is_match = (acc + step <= n_checkpoints) & (
            F.substring(left, pos, _DIGITS) == F.substring(right, pos, _DIGITS)
        )
        return F.when(is_match, acc + step).otherwise(acc)

    steps = [1 << bit for bit in reversed(range(len(CHECKPOINT_LENGTHS).bit_length()))]
    return F.lit([0, *CHECKPOINT_LENGTHS.tolist()])[
        F.aggregate(F.lit(steps), F.lit(0), advance_if_match)
    ].cast("bigint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by the common prefix and suffix.

    The result is 1 only for equal texts, including two empty ones. The prefix and suffix lengths are each rounded down
    to a checkpoint length, losing less than 20%. Returns null if either fingerprint is null.
    """
    left, right = (
        F.col(side) if isinstance(side, str) else side for side in (left, right)
    )
    lengths = [
        F.conv(F.substring(side, 1, _DIGITS), 16, 10).cast("bigint")
        for side in (left, right)
    ]
    match_length = _matching_length(left, right, from_end=False) + _matching_length(
        left, right, from_end=True
    )
    return F.when(left == right, 1.0).when(
        left != right, F.least(match_length, *lengths) / F.greatest(*lengths)
    )


def _position(position: Column | int) -> Column:
    return F.coalesce(F.lit(position).cast("bigint"), F.lit(-1))


def common_extension(
    left: Column | str,
    right: Column | str,
    left_start: Column | int = 0,
    right_start: Column | int = 0,
) -> Column:
    """Return the exact match length in code points from the given starts, or 0 if a start is null or out of bounds."""

    def compute_extensions(
        texts: pa.Array, other_texts: pa.Array, starts: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        hashes = PrefixHashes(texts)
        other_hashes = PrefixHashes(other_texts)
        return pa.array(
            hashes.common_extensions(
                starts.to_numpy(), other_hashes, other_starts.to_numpy()
            )
        )

    extension_udf = make_text_udf(compute_extensions, "bigint", _BATCH_BYTES, n_texts=2)
    return extension_udf(left, right, _position(left_start), _position(right_start))


def span_hashes(
    text: Column | str, starts: Column | str, lengths: Column | str
) -> Column:
    """Hash the spans of the text given by arrays of starts and lengths. Equal spans have equal hashes across texts.

    A span that is out of bounds, or has a null or missing start or length, hashes to null. Null arrays yield no hashes.
    """

    def hash_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        hashes = PrefixHashes(texts)
        offsets = ragged.lengths_to_offsets(
            pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        rows = ragged.offsets_to_row_indices(offsets)
        start, length = (
            field.fill_null(-1).to_numpy().astype(np.int64)
            for field in spans.flatten().flatten()
        )
        in_bounds = (
            (start >= 0) & (length >= 0) & (length <= hashes.lengths[rows] - start)
        )
        hash_values = hashes.of_spans(rows, start * in_bounds, length * in_bounds)
        return pa.ListArray.from_arrays(offsets, pa.array(hash_values, mask=~in_bounds))

    return make_text_udf(hash_spans, "array<bigint>", _BATCH_BYTES)(
        text, F.arrays_zip(starts, lengths)
    )


def compare_versions(df: DataFrame, **versions: str) -> DataFrame:
    """Add the `fingerprint` of `text`, plus `<name>_fingerprint` and a `near_<name>` similarity for each `name=column`.

    The row count is unchanged, and existing columns with these names are overwritten.
    """
    fingerprint_cols = {
        f"{name}_fingerprint": fingerprint(column) for name, column in versions.items()
    }
    fingerprinted_df = df.withColumns(
        {"fingerprint": fingerprint("text"), **fingerprint_cols}
    )
    return fingerprinted_df.withColumns(
        {
            f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
            for name in versions
        }
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document so that later versions can be compared with it without storing its text."""
    return read_corpus_table(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )
