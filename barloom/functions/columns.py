"""Helpers for referencing columns and quoting identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_expression(value: ColumnLike | float) -> Column:
    """Parse a string as a SQL expression and wrap other values as literals. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else F.lit(value)


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return F.col(quote(name))
