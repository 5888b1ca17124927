"""Strict date parsing and calendar arithmetic on wall-clock time, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike, as_column

ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"

MONTHS_PER_UNIT = {"year": 12, "quarter": 3, "month": 1}
SECONDS_PER_UNIT = {
    "week": 604_800,
    "day": 86_400,
    "hour": 3_600,
    "minute": 60,
    "second": 1,
}
WHOLE_DAY_PARTS = (*MONTHS_PER_UNIT, "week", "day")


def normalize_date_part(name: str) -> str:
    """Validate a date part name and return it in lower case."""
    if name.lower() not in MONTHS_PER_UNIT | SECONDS_PER_UNIT:
        raise ValueError(
            f"unknown date part {name!r}; use one of {[*MONTHS_PER_UNIT, *SECONDS_PER_UNIT]}"
        )
    return name.lower()


def add_days(start_date: date, days: int) -> date:
    """Add days to a Python date, clamping the result between ``date.min`` and ``date.max``."""
    return date.fromordinal(
        min(max(start_date.toordinal() + days, 1), date.max.toordinal())
    )


def parse_day(text: ColumnLike) -> Column:
    """Parse ``text`` strictly as a yyyy-MM-dd date, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_leading_day(text: ColumnLike) -> Column:
    """Parse the first ten characters of ``text`` as a date, ignoring any trailing time or other fields."""
    return parse_day(F.substring(text, 1, 10))


def as_timestamp_ntz(value: ColumnLike | date) -> Column:
    """Cast a column or Python value to a timestamp without time zone. Dates are cast to midnight."""
    column = F.lit(value.isoformat()) if isinstance(value, date) else as_column(value)
    return column.cast("timestamp_ntz")


def seconds_since_year_one(timestamp: ColumnLike | date) -> Column:
    """Return the whole seconds elapsed since 0001-01-01, which was a Monday."""
    return (as_timestamp_ntz(timestamp) - as_timestamp_ntz(date.min)).cast("bigint")


def period_index(part: str, timestamp: ColumnLike | date) -> Column:
    """Return the sequential index of the calendar period containing ``timestamp``. Weeks start on Monday."""
    part = normalize_date_part(part)
    if part in MONTHS_PER_UNIT:
        date_col = as_timestamp_ntz(timestamp).cast("date")
        return F.floor(
            (F.year(date_col) * 12 + F.month(date_col) - 13) / MONTHS_PER_UNIT[part]
        )
    return F.floor(seconds_since_year_one(timestamp) / SECONDS_PER_UNIT[part])


def date_diff(part: str, start: ColumnLike | date, end: ColumnLike | date) -> Column:
    """Count the period boundaries between two timestamps: December 31 to January 1 is one year."""
    return period_index(part, end) - period_index(part, start)


def add_periods(
    part: str, amount: Column | int, timestamp: ColumnLike | date
) -> Column:
    """Add ``amount`` periods to ``timestamp``, clamping to month end if the target month is too short."""
    return F.timestamp_add(
        normalize_date_part(part), F.lit(amount), as_timestamp_ntz(timestamp)
    )


def period_start(part: str, timestamp: ColumnLike | date) -> Column:
    """Truncate ``timestamp`` to the start of its calendar period."""
    return add_periods(part, period_index(part, timestamp), date.min)
