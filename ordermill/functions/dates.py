"""Order date parsing, formatting and monthly bucketing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    month,
    to_date,
    try_to_date,
    when,
    year,
)

_TIME_OF_DAY = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Each format's regex and the 1-based start positions of its year, month and day.
DATE_FORMATS = {
    "iso": (rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:{_TIME_OF_DAY})?\z", (1, 6, 9)),
    "dotted": (r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z", (7, 4, 1)),
    "slashed": (r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z", (7, 1, 4)),
}

# Full years that fit in a 64-bit nanosecond timestamp, so any consumer can represent the dates.
FIRST_YEAR, LAST_YEAR = 1678, 2261


def parse_date(text: Column, date_format: str) -> Column:
    """Parse trimmed ``text`` as a date, returning null if it is invalid or out of range.

    Args:
        date_format: A key of ``DATE_FORMATS``, or a Spark pattern such as ``MMM d, yyyy``.
    """
    if date_format not in DATE_FORMATS:
        parsed_date = try_to_date(text, date_format)
        return when(year(parsed_date).between(FIRST_YEAR, LAST_YEAR), parsed_date)
    # Validate the format first, because the cast also accepts "2025" or "2025-01-05 approx".
    pattern, (year_pos, month_pos, day_pos) = DATE_FORMATS[date_format]
    parts = (
        text.substr(year_pos, 4),
        text.substr(month_pos, 2),
        text.substr(day_pos, 2),
    )
    iso = text if date_format == "iso" else concat_ws("-", *parts)
    in_range = iso.between(str(FIRST_YEAR), str(LAST_YEAR + 1))
    return when(text.rlike(pattern) & in_range, iso.try_cast("date"))


def parse_any_date(text: Column, date_formats: Sequence[str]) -> Column:
    """Parse trimmed ``text`` with the first matching format in ``date_formats``, or return null."""
    return coalesce(*(parse_date(text, date_format) for date_format in date_formats))


def format_month(date_col: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.date_format(to_date(date_col), "yyyy-MM")


def format_day(date_col: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM-DD``."""
    return to_date(date_col).cast("string")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col) - 1
