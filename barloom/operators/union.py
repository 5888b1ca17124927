"""Union and comparison of tables, including tables with different schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from barloom.functions.columns import ColumnLike, named


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables with the same columns. A balanced tree keeps plan analysis fast for hundreds of tables."""
    if not tables:
        raise ValueError("there is no table to stack")
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    return union_all(tables[:middle]).unionByName(union_all(tables[middle:]))


def union_relations(
    relations: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: ColumnLike | None = None,
) -> DataFrame:
    """Union named tables by column name, filling missing columns with null.

    Each column takes its position and type from its first occurrence. Column names are case-insensitive.

    Args:
        include: Keep only these columns. Can't be combined with ``exclude``.
        exclude: Drop these columns.
        types: Column types that override the inferred ones.
        source_column: Name of the leading column that identifies each row's source table; None omits it.
        where: A filter applied to each table before its columns are cast.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    listed_names = {name.lower() for name in include or exclude}
    overrides = {name.lower(): data_type for name, data_type in (types or {}).items()}

    all_fields: dict[str, StructField] = {}
    for table in relations.values():
        for field in table.schema:
            all_fields.setdefault(field.name.lower(), field)
    selected_fields = {
        key: field
        for key, field in all_fields.items()
        if (key in listed_names) == bool(include)
    }
    if not selected_fields:
        raise ValueError(f"no column is left to stack in {list(relations)}")

    def align_schema(source: str, table: DataFrame) -> DataFrame:
        table_columns = {name.lower(): named(name) for name in table.columns}
        source_label = [F.lit(source).alias(source_column)] if source_column else []
        columns = [
            table_columns.get(key, F.lit(None))
            .cast(overrides.get(key, field.dataType))
            .alias(field.name)
            for key, field in selected_fields.items()
        ]
        return (table if where is None else table.filter(where)).select(
            *source_label, *columns
        )

    return union_all(
        [align_schema(source, table) for source, table in relations.items()]
    )


def compare_row_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in both tables, as ``count_a`` and ``count_b``.

    Columns match by position. Null equals null and NaN equals NaN. Uses one aggregation and no join.
    """
    tagged = a.withColumn("_in_a", F.lit(True)).union(
        b.withColumn("_in_a", F.lit(False))
    )
    return tagged.groupBy(*map(named, a.columns)).agg(
        F.count_if("_in_a").alias("count_a"),
        F.count_if(~F.col("_in_a")).alias("count_b"),
    )


def symmetric_difference(
    a: DataFrame, b: DataFrame, *, count_repeats: bool = False
) -> DataFrame:
    """Return the distinct rows found in only one of the two tables.

    The leading ``which_diff`` column is 'a_minus_b' or 'b_minus_a'. With ``count_repeats``, rows whose
    occurrence counts differ are also returned.
    """
    count_a = F.col("count_a")
    count_b = F.col("count_b")
    differs = count_a != count_b if count_repeats else F.least(count_a, count_b) == 0
    side = F.when(count_a > count_b, "a_minus_b").otherwise("b_minus_a")
    return (
        compare_row_counts(a, b)
        .filter(differs)
        .select(side.alias("which_diff"), *map(named, a.columns))
    )
