"""Date dimension attributes and reporting period labels."""

from __future__ import annotations

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Period labels built from date dimension columns, e.g. 2024, 2024 Q1, 2024 Jan and 2024-01.
YEAR_LABEL = "CAST(year AS STRING)"
QUARTER_LABEL = "concat(year, ' Q', quarter)"
MONTH_LABEL = "concat(year, ' ', left(month_name, 3))"
YEAR_MONTH = "concat(year, IF(month < 10, '-0', '-'), month)"


def _name_at(position: str, names: tuple[str, ...]) -> str:
    return f"elt({position}, {', '.join(map(repr, names))})"


def date_key(date: str) -> str:
    """Convert a date to a numeric yyyyMMdd key."""
    return f"(year({date}) * 10000L + month({date}) * 100 + day({date}))"


def weekday_from_monday(date: str) -> str:
    return f"(weekday({date}) + 1)"


def calendar_attributes(date: str) -> dict[str, str]:
    """Return the date dimension's SQL expressions for `date`, keyed by column name."""
    return {
        "date_key": date_key(date),
        "full_date": date,
        "day_of_month": f"day({date})",
        "day_of_week": weekday_from_monday(date),
        "day_name": _name_at(weekday_from_monday(date), DAY_NAMES),
        "month": f"month({date})",
        "month_name": _name_at(f"month({date})", MONTH_NAMES),
        "quarter": f"quarter({date})",
        "year": f"year({date})",
        "week_of_year": f"weekofyear({date})",
        "is_weekend": f"CAST(weekday({date}) >= 5 AS INT)",
    }
