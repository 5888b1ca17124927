"""Approximate aggregates using mergeable sketches. Each scans once and shuffles sketches instead of values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import named, quote

# 2**15 registers give a standard error of 0.6%.
HLL_PRECISION = 15
# Per-partition sketches are first merged in this many groups, to avoid merging them all in one task.
MERGE_GROUPS = 256
# The error of a frequent-items sketch with k counters is below COUNTER_ERROR * N / k.
COUNTER_ERROR = 4


def approx_distinct_counts(
    df: DataFrame, group_col: str, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``n_rows`` and an approximate distinct count of each column set, per group.

    The result includes a grand total row with a null group, computed by merging the per-group sketches.
    """
    sketches_df = df.groupBy(named(group_col)).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(F.xxhash64(*map(named, columns)), HLL_PRECISION).alias(
                name
            )
            for name, columns in column_sets.items()
        ),
    )
    total_df = sketches_df.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in column_sets),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in column_sets}
    return sketches_df.unionByName(total_df, allowMissingColumns=True).withColumns(
        estimates
    )


def approx_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the non-null values with a relative frequency of at least ``min_share``, with ``approx_rows``.

    There are no false negatives, and no value below half of ``min_share`` is returned. The error of each estimate
    is below ``min_share * total_rows / 4``, where ``total_rows`` is the exact count of non-null values.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    n_counters = math.ceil(4 * COUNTER_ERROR / min_share)
    n_candidates = math.ceil(2 / min_share)
    partial_df = (
        df.filter(named(column).isNotNull())
        .select(named(column), (F.spark_partition_id() % MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(
            F.expr(f"approx_top_k_accumulate({quote(column)}, {n_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    # Grouping by a constant yields no row for an empty input, where there is no sketch to combine.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {n_candidates})"
        ).alias("top"),
        F.sum("n").alias("total_rows"),
    )
    return (
        merged_df.select(F.inline("top"), "total_rows")
        .toDF(column, "approx_rows", "total_rows")
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return ``n_values`` and approximate quantiles per group, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        named(column), list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.count(named(column)).alias("n_values"), estimates.alias("_estimates"))
        .withColumns(
            {
                name: F.col("_estimates")[index]
                for index, name in enumerate(probabilities)
            }
        )
        .drop("_estimates")
    )
