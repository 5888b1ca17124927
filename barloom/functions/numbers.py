"""Numeric parsing and arithmetic that return null, or a documented default, where plain SQL would fail."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike, as_column, as_expression

# Stricter than a cast, which also accepts 'NaN', 'inf', '0x1p3' and '1d'.
DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def is_finite(value: ColumnLike) -> Column:
    """Check that the value is neither NaN nor infinite; null for null. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def parse_double(text: ColumnLike) -> Column:
    """Parse a decimal string as a finite double, or null. A sign, exponent and surrounding spaces are allowed."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_long(text: ColumnLike, *, truncate: bool = False) -> Column:
    """Parse a decimal string as a 64-bit integer, returning null on invalid input or overflow.

    Fractions are rounded half away from zero unless ``truncate`` is set. The value is cast through
    a decimal, not a double, so that values beyond 2**53 stay exact.
    """
    text = as_column(text)
    magnitude = F.abs(text.try_cast("double"))
    long_value = text.try_cast(
        "decimal(38,19)" if truncate else "decimal(38,0)"
    ).try_cast("bigint")
    # Check the magnitude first so extreme exponents never reach the decimal cast, which would expand them.
    return F.when(
        text.rlike(DECIMAL_PATTERN),
        F.when(magnitude < 0.1, 0).when(magnitude < 1e19, long_value),
    )


def _fill_nulls_with_zero(values: Sequence[ColumnLike]) -> list[Column]:
    if isinstance(values, (str, Column)) or not values:
        raise ValueError("expected a non-empty list of columns")
    return [F.coalesce(value, F.lit(0)) for value in values]


def safe_add(values: Sequence[ColumnLike]) -> Column:
    """Sum the values, treating null as 0."""
    return reduce(operator.add, _fill_nulls_with_zero(values))


def safe_subtract(values: Sequence[ColumnLike]) -> Column:
    """Subtract the remaining values from the first, treating null as 0."""
    return reduce(operator.sub, _fill_nulls_with_zero(values))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def width_bucket(
    value: ColumnLike,
    low: ColumnLike | float,
    high: ColumnLike | float,
    num_buckets: ColumnLike | int,
) -> Column:
    """Return the 1-based index of the value's equal-width bucket between ``low`` and ``high``.

    Values below ``low`` map to 0, those at or above ``high`` to ``num_buckets + 1``, and non-finite ones to null.
    """
    return F.width_bucket(
        finite_or_null(value), *map(as_expression, (low, high, num_buckets))
    ).cast("int")
