"""Deduplication and top-N per key. Rows are reduced map-side first, so hot keys shuffle little data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike, named


def top_n_per_key(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key with all columns. Null is treated as a regular key value."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def deduplicate(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep the first row per key. For a deterministic result, ``order_by`` must break all ties."""
    return top_n_per_key(df, keys, order_by, 1)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Null sorts lowest and NaN highest."""
    if len(order_by) == 1 and set(df.columns) == {*keys, *order_by}:
        # With no other columns to preserve, a hash aggregate avoids the sort.
        max_value = F.max(named(order_by[0])).alias(order_by[0])
        return (
            df.groupBy(*map(named, keys)).agg(max_value).select(*map(named, df.columns))
        )
    return deduplicate(
        df, [named(key) for key in keys], [named(name).desc() for name in order_by]
    )
