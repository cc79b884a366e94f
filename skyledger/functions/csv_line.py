"""Split CSV lines into arrays of fields.

The loaders can't use `from_csv`: it requires a fixed schema and doesn't distinguish empty fields from missing ones,
so it can't detect a truncated line.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches a comma and the next field. Simple "text" is unquoted here; any other quoted field is captured verbatim.
_FIELD_PATTERN = r',(?:"(?=[^"]*+"(?:,|\z)))?+((?<=")[^"]*+|(?:"[^"]*+"?)*+[^,]*+)'
# Splits a verbatim quoted field into its quoted content and any text after the closing quote.
_QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'
# Matches a "plain" line, where every quote either encloses a whole field or is escaped by doubling inside one.
_PLAIN_LINE_PATTERN = r'^(?:(?:"[^"]*")+|[^",]*)(?:,(?:(?:"[^"]*")+|[^",]*))*\z'
# This byte never occurs in valid UTF-8.
_FIELD_SEPARATOR = b"\xff"


def csv_fields(line: str) -> str:
    """Split a line into unquoted fields. `""` inside quotes is an escaped quote, an unclosed quote runs to the end
    of the line, and an empty line has no fields."""
    quoted, suffix = (
        f"regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', {group})"
        for group in (1, 2)
    )
    return f"""transform(
        regexp_extract_all(IF({line} = '', '', concat(',', {line})), r'{_FIELD_PATTERN}', 1),
        field -> IF(startswith(field, '"'), concat(replace({quoted}, '""', '"'), {suffix}), field)
    )"""


def split_lines(lines: pa.Array) -> pa.ListArray:
    """Vectorized equivalent of `csv_fields`. Only non-plain lines fall back to a regex match per field."""
    is_plain = pc.and_(
        pc.match_substring_regex(lines, _PLAIN_LINE_PATTERN), pc.not_equal(lines, "")
    )
    plain = _split_plain_lines(lines.filter(is_plain))
    fallback = pa.array(
        map(_split_line, lines.filter(pc.invert(is_plain)).to_pylist()), plain.type
    )
    source_indices = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
    return (
        pa.concat_arrays([plain, fallback]).take(np.argsort(source_indices))
        if len(fallback)
        else plain
    )


def _split_line(line: str) -> list[str]:
    def unquote(field: str) -> str:
        quoted, suffix = re.match(_QUOTED_FIELD_PATTERN, field).groups()
        return quoted.replace('""', '"') + suffix

    fields = re.findall(_FIELD_PATTERN.replace(r"\z", r"\Z"), line and f",{line}")
    return [unquote(field) if field.startswith('"') else field for field in fields]


def _split_plain_lines(lines: pa.Array) -> pa.ListArray:
    binary = lines.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(binary) + 1)
    data = np.frombuffer(data_buffer, np.uint8).copy()
    # Quotes are balanced in every plain line, so they can be paired across the whole batch.
    is_quote = data == ord('"')
    data[(data == ord(",")) & ~np.logical_xor.accumulate(is_quote)] = ord(
        _FIELD_SEPARATOR
    )
    # An opening quote directly after a closing quote on the same line is an escaped quote, so keep it.
    quote_indices = np.flatnonzero(is_quote)
    reopening_indices = quote_indices[2::2][
        quote_indices[2::2] == quote_indices[1:-1:2] + 1
    ]
    escaped_indices = np.setdiff1d(reopening_indices, offsets, assume_unique=True)
    is_quote[escaped_indices] = False
    offsets = (
        offsets
        - np.searchsorted(quote_indices, offsets)
        + np.searchsorted(escaped_indices, offsets)
    )
    delimited = pa.Array.from_buffers(
        binary.type,
        len(binary),
        [None, pa.py_buffer(offsets), pa.py_buffer(data[~is_quote])],
    )
    return (
        pc.split_pattern(delimited, _FIELD_SEPARATOR)
        .cast(pa.list_(pa.binary()))
        .view(pa.list_(pa.string()))
    )
