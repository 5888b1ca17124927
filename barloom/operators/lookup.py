"""Small lookups used to build other queries, such as the values to pivot on.

Results collected to the driver are never truncated. Callers can set a maximum size and get an error if it is
exceeded. Every result is also available as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike, as_column, named


def collect_bounded(df: DataFrame, max_rows: int | None) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if ``max_rows`` is set and exceeded."""
    if max_rows is None:
        return df.collect()
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"the result has more than {max_rows} rows; keep it as a DataFrame"
        )
    return rows


def ranked_values(
    df: DataFrame,
    column: ColumnLike,
    *,
    where: ColumnLike | None = None,
    score: Column | None = None,
    ascending: bool = False,
) -> DataFrame:
    """Return a column's distinct values, including null, as ``value`` and ``score``, ordered by score.

    The score can be any aggregate and defaults to the row count. Ties are broken by value, nulls last.
    """
    scored_df = (
        (df if where is None else df.filter(where))
        .groupBy(as_column(column).alias("value"))
        .agg((F.count("*") if score is None else score).alias("score"))
    )
    return scored_df.orderBy(*_score_ordering(ascending))


def _score_ordering(ascending: bool) -> list[Column]:
    return [F.asc("score") if ascending else F.desc("score"), F.asc_nulls_last("value")]


def top_values(
    df: DataFrame,
    column: ColumnLike,
    n: int,
    *,
    ascending: bool = False,
    **options: Any,
) -> DataFrame:
    """Return the first ``n`` rows of :func:`ranked_values`, with a one-based ``position`` as the first column."""
    top_df = ranked_values(df, column, ascending=ascending, **options).limit(n)
    return top_df.select(
        F.row_number()
        .over(Window.orderBy(*_score_ordering(ascending)))
        .alias("position"),
        "*",
    )


def column_values(
    df: DataFrame,
    column: ColumnLike,
    *,
    top: int | None = None,
    max_values: int | None = None,
    **options: Any,
) -> list:
    """Collect the values of :func:`ranked_values` into a list, optionally limited to the first ``top``."""
    ranked_df = ranked_values(df, column, **options)
    return [
        row.value
        for row in collect_bounded(
            ranked_df if top is None else ranked_df.limit(top), max_values
        )
    ]


def table_values(
    spark: SparkSession,
    table: str,
    column: ColumnLike,
    *,
    default: list | None = None,
    **options: Any,
) -> list:
    """Return :func:`column_values` for a catalog table or view that may not exist yet.

    Return ``default`` if it is missing or has no values. Without a default, a missing table raises ``LookupError``.
    """
    if spark.catalog.tableExists(table):
        return column_values(spark.table(table), column, **options) or list(
            default or ()
        )
    if default is None:
        raise LookupError(f"the table {table} doesn't exist and no default was given")
    return list(default)


def single_value(df: DataFrame, default: Any = None) -> Column:
    """Return the first column of the first row as a scalar subquery, or ``default`` if it is missing or null."""
    return F.coalesce(df.select(named(df.columns[0])).limit(1).scalar(), F.lit(default))


def results_by_column(df: DataFrame, max_rows: int | None = None) -> dict[str, tuple]:
    """Collect a small DataFrame into a mapping from column name to that column's values, in row order."""
    rows = collect_bounded(df, max_rows)
    return {
        name: tuple(row[index] for row in rows) for index, name in enumerate(df.columns)
    }


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct (``column_name``, ``value``) pairs as strings, including nulls, in a single scan."""
    string_columns = [named(name).cast("string").alias(name) for name in columns]
    return df.unpivot([], string_columns, "column_name", "value").distinct()


def value_sets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's sorted distinct non-null values, their count, and whether it contains a null.

    Each set is a single array, so this suits low-cardinality columns. Otherwise use :func:`distinct_values`.
    """
    value = F.col("value")
    distinct_df = distinct_values(df, columns).withColumn("is_null", value.isNull())
    # Add a placeholder row per column so that every column appears in the result even if the input is empty.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        F.lit(False).alias("is_null"),
    )
    return (
        distinct_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sort_array(F.collect_list(value)).alias("value_set"),
            F.count(value).alias("n_values"),
            F.bool_or("is_null").alias("has_null"),
        )
    )
