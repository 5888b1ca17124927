"""Pivot and unpivot DataFrames between long and wide formats."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike, as_column, as_expression, named, quote
from barloom.functions.text import slugify_name
from barloom.operators.generate import literal_table
from barloom.operators.lookup import column_values
from barloom.operators.projection import column_names
from barloom.operators.skew import lookup_join


def unique_slugs(labels: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Return a unique slug for each label, resolving collisions with the suffixes _2, _3 and so on."""
    used_names = {name.lower() for name in taken}
    names = []
    for label in labels:
        name = slug = slugify_name(label) or "_"
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{slug}_{suffix}"
        used_names.add(name)
        names.append(name)
    return names


def pivot_columns(
    column: ColumnLike,
    values: Sequence[Any],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Any], Column] = operator.eq,
    then: ColumnLike | float = 1,
    otherwise: ColumnLike | float | None = 0,
    prefix: str = "",
    suffix: str = "",
    slugify: bool = True,
) -> list[Column]:
    """Build one conditional aggregate per value, for use in ``groupBy(...).agg``.

    Each aggregates ``then`` where ``compare(column, value)`` is true and ``otherwise`` elsewhere, so
    the defaults count rows. Unlike ``GroupedData.pivot``, this accepts any comparison, such as
    ``Column.ilike``, and returns 0 for empty cells. For distinct counts, pass ``F.count_distinct``
    together with ``otherwise=None``.
    """
    labels = [f"{prefix}{value}{suffix}" for value in values]
    pivot_expr = as_column(column)
    then_expr = as_expression(then)
    otherwise_expr = as_expression(otherwise)
    return [
        aggregate(
            F.when(compare(pivot_expr, value), then_expr).otherwise(otherwise_expr)
        ).alias(name)
        for value, name in zip(values, unique_slugs(labels) if slugify else labels)
    ]


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    labels: Sequence[Any] | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per label, containing the maximum value or null.

    ``labels`` defaults to all distinct non-null labels, sorted. Rows are shuffled in long format and widened once,
    so the cost scales with the number of populated cells until the final projection.
    """
    if labels is None:
        labels = sorted(
            column_values(df, label_col, where=named(label_col).isNotNull())
        )
    if not labels:
        return df.select(*keys).distinct()
    key_columns = [named(key) for key in keys]
    label_type = df.schema[label_col].dataType.simpleString()
    indexed_labels = ({"_label": label, "_at": i} for i, label in enumerate(labels))
    labels_df = literal_table(
        df.sparkSession, indexed_labels, f"_label {label_type}, _at int"
    )
    long_df = df.select(
        *key_columns, named(label_col).alias("_label"), named(value_col).alias("_value")
    )
    cells_df = (
        lookup_join(long_df, labels_df, ["_label"])
        .groupBy(*key_columns, "_at")
        .agg(F.max("_value").alias("_value"))
    )
    sparse_cells = F.expr(
        "sort_array(collect_list(if(_at IS NULL, NULL, (_at, _value)))) AS _filled"
    )

    # Densify by padding the gap before each cell with nulls. The explode prevents re-evaluation per output column.
    gap_sql = "cell._at - coalesce(get(_filled, n - 1)._at, -1) - 1"
    dense_sql = f"flatten(transform(_filled, (cell, n) -> concat(array_repeat(NULL, {gap_sql}), array(cell._value))))"
    wide_df = (
        cells_df.groupBy(*key_columns)
        .agg(sparse_cells)
        .withColumn("_cells", F.expr(f"explode_outer(array({dense_sql}))"))
    )
    names = unique_slugs(map(str, labels), taken=keys)
    return wide_df.selectExpr(
        *map(quote, keys),
        *(f"get(_cells, {i}) AS {quote(name)}" for i, name in enumerate(names)),
    )


def unpivot(
    df: DataFrame,
    *,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not in ``keep`` or ``remove`` into name-value rows in a single scan.

    Both lists are case-insensitive. Rows with null values are retained.
    """
    original_names = {name.lower(): name for name in df.columns}
    id_columns = [named(original_names.get(name.lower(), name)) for name in keep]
    value_columns = [
        named(name).cast(cast_to).alias(name)
        for name in column_names(df, [*keep, *remove])
    ]
    if not value_columns:
        raise ValueError("no column is left to unpivot")
    return df.unpivot(id_columns, value_columns, field_name, value_name)
