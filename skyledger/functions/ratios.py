"""Rates and means for reports, rounded to two decimal places with ties away from zero.

Each uses a single division of exact sums, so accumulated floating-point error can't change how a tie is rounded.
"""

from __future__ import annotations


def mean(total: str, count: str) -> str:
    """Return the rounded mean, or null if `count` is zero."""
    return f"round(try_divide(CAST({total} AS DOUBLE), {count}), 2)"


def percent(numerator: str, denominator: str) -> str:
    """Return the rounded percentage, or null if `denominator` is zero."""
    return mean(f"100D * {numerator}", denominator)


def mean_or_zero(total: str, count: str) -> str:
    return f"coalesce({mean(total, count)}, 0D)"


def percent_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({percent(numerator, denominator)}, 0D)"
