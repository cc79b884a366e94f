"""Parsers for raw fields. Values that don't match an accepted format become null.

Functions return SQL expressions, except the `parse_` variants, which apply the same rule to a single value in Python.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]+)?"
_NUMBER_PATTERN = rf"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+){_EXPONENT_PATTERN}"
_PLAIN_DECIMAL_PATTERN = r"[+-]?[0-9]++\.?[0-9]*"
_INTEGER_PATTERN = rf"[+-]?(?:(?:[0-9]++\.[0-9]*|\.[0-9]+){_EXPONENT_PATTERN}|[0-9]+)"
# Valid flight years are 1980 to 2040. Anything else is treated as a data entry error.
_YEAR_PATTERN = "(?:19[89][0-9]|20[0-3][0-9]|2040)"


def _matches_pattern_sql(raw: str, pattern: str) -> str:
    return rf"{raw} RLIKE r'^{_WHITESPACE_PATTERN}{pattern}{_WHITESPACE_PATTERN}\z'"


def _matches_pattern(value: str, pattern: str) -> bool:
    return (
        re.fullmatch(f"{_WHITESPACE_PATTERN}{pattern}{_WHITESPACE_PATTERN}", value)
        is not None
    )


def trimmed(raw: str) -> str:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return rf"btrim({raw}, ' \t\r\n')"


def non_empty(raw: str) -> str:
    """Convert empty strings to null, leaving other values unchanged."""
    return f"IF({raw} = '', NULL, {raw})"


def text(raw: str) -> str:
    """Trim text and convert empty strings, `none` and `null` (case-insensitive) to null."""
    return f"IF(lower({trimmed(raw)}) IN ('', 'none', 'null'), NULL, {trimmed(raw)})"


def number(raw: str) -> str:
    """Parse a finite double in decimal notation. A plain cast would also accept `NaN`, `1d` and hexadecimal."""
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return f"nanvl(CAST(IF({_matches_pattern_sql(raw, _NUMBER_PATTERN)}, {raw}, NULL) AS DOUBLE) % double('inf'), NULL)"


def parse_number(value: str) -> float | None:
    return (
        float(value)
        if _matches_pattern(value, _NUMBER_PATTERN) and math.isfinite(float(value))
        else None
    )


def integer(raw: str) -> str:
    """Parse a 32-bit integer, truncating toward zero. Exponents need a decimal point: `1e3` is treated as a code."""
    return f"try_cast(CAST(IF({_matches_pattern_sql(raw, _INTEGER_PATTERN)}, {raw}, NULL) AS DOUBLE) AS INT)"


def parse_integer(value: str) -> int | None:
    return (
        _truncate_to_int(float(value), bits=32)
        if _matches_pattern(value, _INTEGER_PATTERN)
        else None
    )


def _truncate_to_int(value: float | Decimal, bits: int) -> int | None:
    limit = 1 << (bits - 1)
    return int(value) if -limit - 1 < value < limit else None


def identifier(raw: str) -> str:
    """Parse like `integer`, but to 64 bits. Plain digits skip the cast to double, which loses precision on long IDs."""
    return f"""CASE
        WHEN {_matches_pattern_sql(raw, _PLAIN_DECIMAL_PATTERN)} THEN try_cast(substring_index({raw}, '.', 1) AS BIGINT)
        WHEN {_matches_pattern_sql(raw, _INTEGER_PATTERN)} THEN try_cast(try_cast({raw} AS DOUBLE) AS BIGINT)
    END"""


def parse_identifier(value: str) -> int | None:
    if _matches_pattern(value, _PLAIN_DECIMAL_PATTERN):
        return _truncate_to_int(Decimal(value), bits=64)
    if not _matches_pattern(value, _INTEGER_PATTERN):
        return None
    # As a double, the maximum BIGINT rounds up to 2**63, which Spark casts back to 2**63 - 1.
    return (
        2**63 - 1 if float(value) == 2**63 else _truncate_to_int(float(value), bits=64)
    )


def date(raw: str) -> str:
    """Parse a valid date in Y-M-D, Y/M/D or M/D/Y format, with a one- or two-digit month and day."""
    is_year_first = _matches_pattern_sql(
        raw, rf"{_YEAR_PATTERN}([-/])[0-9][0-9]?\1[0-9][0-9]?"
    )
    is_year_last = _matches_pattern_sql(raw, f"[0-9][0-9]?/[0-9][0-9]?/{_YEAR_PATTERN}")
    return f"""try_cast(CASE
        WHEN {is_year_first} THEN replace({raw}, '/', '-')
        WHEN {is_year_last} THEN regexp_replace({raw}, '([0-9]+)/([0-9]+)/([0-9]+)', '$3-$1-$2')
    END AS DATE)"""


def exact_date(raw: str) -> str:
    """Parse a valid date in strict yyyy-MM-dd format, with no surrounding whitespace."""
    return rf"try_cast(IF({raw} RLIKE r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z', {raw}, NULL) AS DATE)"


def coalesce_nonzero(value: str, fallback: str) -> str:
    """Return `value`, or `fallback` if it is null or 0. Source systems write 0 for missing fields."""
    return f"IF({value} != 0, {value}, {fallback})"
