"""Exact column profiling in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import named


def value_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, null count, minimum and maximum of each given numeric column."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(named(name).isNull()).alias("n_null"),
            F.min(named(name)).cast("double").alias("min_value"),
            F.max(named(name)).cast("double").alias("max_value"),
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency and non-null proportion.

    One grouping set per column counts values in their native type, so all columns share a single shuffle.
    """
    aliases = [f"_{index}" for index in range(len(df.columns))]
    grouping_flags = [F.grouping(alias) == 0 for alias in aliases]
    any_not_null = F.expr(" OR ".join(f"{alias} IS NOT NULL" for alias in aliases))
    value_counts_df = (
        df.toDF(*aliases)
        .groupingSets([[alias] for alias in aliases], *aliases)
        .agg(
            F.coalesce(
                *(F.when(flag, name) for flag, name in zip(grouping_flags, df.columns))
            ).alias("column_name"),
            F.count("*").alias("n"),
        )
        .select("column_name", "n", any_not_null.alias("filled"))
    )
    # Add a placeholder row per column so that every column is reported even if the input is empty.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)), F.lit(0), F.lit(False)
    )
    is_not_null, n = F.col("filled"), F.col("n")
    return (
        value_counts_df.union(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(~is_not_null, n)).alias("n_null"),
            F.count_if(is_not_null).alias("n_distinct"),
            F.max(F.when(is_not_null, n).otherwise(0)).alias("top_count"),
        )
        .withColumn("not_null_proportion", 1 - F.try_divide("n_null", "n_rows"))
    )
