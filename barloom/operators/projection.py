"""Projections derived from a DataFrame's schema. Exclusion lists are case-insensitive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barloom.functions.columns import named, quote


def column_names(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the column names that are not in ``exclude``. Unknown names are ignored."""
    excluded_names = {name.lower() for name in exclude}
    return [name for name in df.columns if name.lower() not in excluded_names]


def star(
    df: DataFrame,
    exclude: Iterable[str] = (),
    *,
    alias: str | None = None,
    prefix: str = "",
    suffix: str = "",
) -> list[Column]:
    """Return all columns not in ``exclude``, renamed with ``prefix`` and ``suffix``.

    ``alias`` is the table alias that qualifies the columns in a join.
    """
    qualifier = f"{quote(alias)}." if alias else ""
    return [
        F.col(qualifier + quote(name)).alias(prefix + name + suffix)
        for name in column_names(df, exclude)
    ]


def nullify_empty(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings with null in all string columns, or only in those listed in ``columns``."""
    selected_names = {
        name.lower() for name in (df.columns if columns is None else columns)
    }
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: F.nullif(named(name), F.lit(""))
            for name in string_columns
            if name.lower() in selected_names
        }
    )


def group_by_first(df: DataFrame, n: int) -> GroupedData:
    """Group by the first ``n`` columns, like ``GROUP BY 1, ..., n``."""
    if not 1 <= n <= len(df.columns):
        raise ValueError(f"can't group by {n} of {len(df.columns)} columns")
    return df.groupBy(*map(named, df.columns[:n]))
