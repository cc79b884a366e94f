"""Row hashes over the raw bronze columns."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc

from skyledger.functions.spelling import non_empty, trimmed
from skyledger.schemas import SOURCE_FIELDS

_HASHED_COLUMNS = tuple(field.lower() for field in sorted(SOURCE_FIELDS))


def _coalesce_to_empty(columns: Iterable[str]) -> str:
    return ", ".join(f"coalesce({column}, '')" for column in columns)


def content_hash() -> str:
    """Return the published content hash. Identical rows hash the same regardless of source file or column order."""
    return f"sha2(concat_ws('||', {_coalesce_to_empty(_HASHED_COLUMNS)}), 256)"


def content_hashes(batch: pa.RecordBatch) -> pa.Array:
    """Compute `content_hash` for each row of an Arrow batch."""
    joined = pc.binary_join_element_wise(
        *(batch[column] for column in _HASHED_COLUMNS), "||", null_handling="replace"
    )
    payloads = joined.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.array([sha256(payload).hexdigest() for payload in payloads], pa.string())


def may_cause_hash_collision(text: str) -> str:
    """Check whether the text contains the delimiter character. Rows without it share a hash only if they are equal."""
    return f"contains({text}, '|')"


def content_key(columns: Iterable[str]) -> str:
    """Hash `columns` into a 32-byte shuffle key. Nulls are treated as empty strings.

    The delimiter is a byte that never occurs in valid UTF-8, so unlike in `content_hash`, field contents can't be
    mistaken for a field boundary.
    """
    return f"unhex(sha2(concat_ws(CAST(X'FF' AS STRING), {_coalesce_to_empty(columns)}), 256))"


def lineage_hash() -> str:
    """Return a hash identifying a source line. It includes the file and line number, so duplicate lines differ."""
    key_exprs = (
        "flightdate",
        "reporting_airline",
        "flight_number_reporting_airline",
        "tail_number",
        f"coalesce({non_empty('origin')}, originairportid)",
        f"coalesce({non_empty('dest')}, destairportid)",
        "crsdeptime",
        "deptime",
    )
    normalised = (
        rf"regexp_replace({trimmed(expr)}, r'\.00\z', '')" for expr in key_exprs
    )
    return f"sha2(concat_ws('|', source_file, {_coalesce_to_empty(normalised)}, CAST(row_index AS STRING)), 256)"
