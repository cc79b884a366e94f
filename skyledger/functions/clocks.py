"""Time-of-day parsing and formatting. Source files use HHMM, with 2400 for midnight."""

from __future__ import annotations

import re

# Applied to up to four digits prefixed with three zeros. Matches a valid time, 2400, or (as a fallback) anything else.
_PADDED_TIME_PATTERN = "^0{0,3}(?:([01][0-9]|2[0-3])([0-5][0-9])|24(00))$|.+"


def _format_time_of_day(digits: str) -> str:
    """Format one to four digits as HH:MM. The input is evaluated once to keep generated code small for wide rows."""
    return f"nullif(regexp_replace(concat('000', {digits}), '{_PADDED_TIME_PATTERN}', '$1$3:$2$3'), ':')"


def _leading_digits(raw: str) -> str:
    return f"regexp_extract({raw}, '^[0-9]{{0,4}}', 0)"


def _leading_number(value: str) -> int | None:
    match = re.match("[0-9]{1,4}", value)
    return int(match.group()) if match else None


def clock(raw: str) -> str:
    """Parse the one to four digits before any decimal point as HH:MM. `856`, `08:56` and `856.00` are equivalent."""
    return _format_time_of_day(f"regexp_replace({raw}, '(?s)[.].*|[^0-9]', '')")


def leading_clock(raw: str) -> str:
    """Parse up to four leading digits as HH:MM, ignoring any trailing characters."""
    return _format_time_of_day(_leading_digits(raw))


def parse_leading_clock(value: str) -> str | None:
    """Python equivalent of `leading_clock` for a single value."""
    hhmm = _leading_number(value)
    return (
        None
        if hhmm is None or hhmm > 2400 or hhmm % 100 > 59
        else f"{hhmm // 100 % 24:02}:{hhmm % 100:02}"
    )


def leading_hour(raw: str) -> str:
    """Extract the hour from up to four leading digits without validating the minutes. Hour 24 maps to 0."""
    hour = f"int(CAST(nullif({_leading_digits(raw)}, '') AS INT) DIV 100)"
    return f"IF({hour} <= 24, {hour} % 24, NULL)"


def parse_leading_hour(value: str) -> int | None:
    """Python equivalent of `leading_hour` for a single value."""
    hhmm = _leading_number(value)
    return None if hhmm is None or hhmm // 100 > 24 else hhmm // 100 % 24


def hour_of(hh_mm: str) -> str:
    return f"CAST(left({hh_mm}, 2) AS INT)"


def minute_of_day(hh_mm: str) -> str:
    return f"({hour_of(hh_mm)} * 60 + CAST(substr({hh_mm}, 4) AS INT))"


def epoch_minute(date: str, hh_mm: str) -> str:
    """Return minutes since the Unix epoch, comparable across midnight and independent of the session time zone."""
    return f"(unix_date({date}) * 1440L + {minute_of_day(hh_mm)})"


def as_hhmm(hh_mm: str) -> str:
    """Convert an HH:MM string to an HHMM integer, e.g. `08:56` to 856."""
    return f"CAST(replace({hh_mm}, ':', '') AS INT)"


def from_hhmm(hhmm: str) -> str:
    """Convert an HHMM integer to an HH:MM string, e.g. 856 to `08:56`."""
    return _format_time_of_day(f"CAST({hhmm} AS STRING)")


def time_block(hour: str) -> str:
    """Return the reporting time block for a scheduled hour: a single block before 06:00, then hourly blocks."""
    padded_hour = f"lpad(CAST({hour} AS STRING), 2, '0')"
    return f"IF({hour} < 6, '0001-0559', concat({padded_hour}, '00-', {padded_hour}, '59'))"


def part_of_day(hour: str) -> str:
    """Label an hour as night, morning, afternoon or evening, using six-hour buckets from midnight."""
    return f"get(array('night', 'morning', 'afternoon', 'evening'), CAST({hour} DIV 6 AS INT))"
