"""Delay definitions and flight classification expressions."""

from __future__ import annotations

from collections.abc import Mapping

DELAY_THRESHOLD_MINUTES = 15

ELIGIBLE_ARRIVAL = "(cancelled = 0 AND arrival_delay_minutes IS NOT NULL)"
ELIGIBLE_DEPARTURE = "(departure_delay_minutes IS NOT NULL)"

# The five reported delay causes and their display names, in chart order.
DELAY_CAUSES = {
    "carrier_delay": "Carrier Delay",
    "late_aircraft_delay": "Late Aircraft Delay",
    "nas_delay": "National Airspace System (NAS)",
    "weather_delay": "Weather Delay",
    "security_delay": "Security Delay",
}


def late_mark(delay: str) -> str:
    """Return 1 for a delay of at least 15 minutes, 0 for less, or null if the delay is null."""
    return f"CAST({delay} >= {DELAY_THRESHOLD_MINUTES} AS INT)"


def nullable_delay_label(
    cancelled: str, diverted: str, reported_flag: str, delay: str
) -> str:
    """Return 1 if delayed, 0 if on time, or null if unknown. A flight that never arrived must not count as on time.

    The carrier-reported flag is not trusted for diverted flights. Otherwise a flight is delayed if either the flag or
    the delay minutes indicate it.
    """
    return f"""CASE
        WHEN {cancelled} = 1 THEN NULL
        WHEN {diverted} = 1 THEN {late_mark(delay)}
        ELSE greatest({_binary_or_null(reported_flag)}, {late_mark(delay)})
    END"""


def binary_delay_label(reported_flag: str, delay: str) -> str:
    """Return the carrier-reported flag if valid, otherwise derive it from the delay, defaulting to 0."""
    return f"coalesce({_binary_or_null(reported_flag)}, {late_mark(delay)}, 0)"


def _binary_or_null(flag: str) -> str:
    return f"CASE {flag} WHEN 1 THEN 1 WHEN 0 THEN 0 END"


def clamped_bucket(
    minutes: str, bucket_width: int, min_bucket: int, max_bucket: int
) -> str:
    """Return floor(minutes / bucket_width), clamped to the given range. Nulls are preserved."""
    bucket = f"least(greatest(floor(({minutes}) / {bucket_width}), {min_bucket}), {max_bucket})"
    return f"IF(({minutes}) IS NULL, NULL, CAST({bucket} AS INT))"


def delay_group(delay: str) -> str:
    """Return the 15-minute delay group, from -2 (over 15 minutes early) to 12 (at least 180 minutes late)."""
    return clamped_bucket(delay, 15, -2, 12)


def route_code(origin: str, destination: str) -> str:
    """Build a directional route code. Return null if the origin or destination is null."""
    return f"concat({origin}, '-', {destination})"


def bucket_label(value: str, labels: Mapping[int, str]) -> str:
    """Return the label of the highest threshold that `value` meets or exceeds."""
    cases = " ".join(
        f"WHEN {value} >= {bound} THEN {labels[bound]!r}"
        for bound in sorted(labels, reverse=True)
    )
    return f"CASE {cases} END"
