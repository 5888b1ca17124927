"""Ranking and Spearman rank correlation within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.columns import named, quote
from barloom.operators.sizing import repartition_for_sort
from barloom.operators.skew import HotKeys, lookup_join
from barloom.session import checkpointed, run_concurrently
from barloom.shipping import ship_package

# Large groups are ranked in log-scale value buckets: this many per doubling of magnitude above LEAST_SIZE.
SLICES_PER_DOUBLING, LEAST_SIZE = 64, 1e-9
# Groups with up to this many rows are ranked in memory by a single task.
MAX_GROUP_ROWS = 1_000_000


def with_mean_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_col: str,
    split: bool = False,
) -> DataFrame:
    """Add the 1-based rank of each finite value within its group. Ties get their mean rank.

    With ``split``, no task sorts a whole group: distinct values are counted, ranked within buckets, and
    offset by the row count of all lower buckets. Keys and values must not be null.
    """
    if not split:
        window = Window.partitionBy(*keys).orderBy(named(value_col))
        return df.withColumn(
            rank_col, (F.rank().over(window) + F.count("*").over(window)) / 2
        )

    signed_log = F.signum(named(value_col)) * (
        F.log2(F.abs(named(value_col)) + LEAST_SIZE) - F.log2(F.lit(LEAST_SIZE))
    )
    counts_df = df.groupBy(*keys, named(value_col)).agg(F.count("*").alias("_n"))
    counts_df = counts_df.withColumn(
        "_slice", F.floor(signed_log * SLICES_PER_DOUBLING)
    )
    n = F.col("_n")
    buckets_df = counts_df.groupBy(*keys, "_slice").agg(F.sum(n).alias("_n"))
    offset = F.sum(n).over(Window.partitionBy(*keys).orderBy("_slice")) - n
    running_count = F.sum(n).over(
        Window.partitionBy(*keys, "_slice").orderBy(named(value_col))
    )
    ranks_df = counts_df.join(
        buckets_df.select(*keys, "_slice", offset.alias("_below")), [*keys, "_slice"]
    )
    ranks_df = ranks_df.select(
        *keys,
        named(value_col),
        (F.col("_below") + running_count - (n - 1) / 2).alias(rank_col),
    )
    return lookup_join(df, ranks_df, [*keys, value_col], "inner")


def rank_correlations(
    df: DataFrame, keys: Sequence[str], x: str, y: str, split: bool = False
) -> DataFrame:
    """Return the Spearman ``correlation`` and ``n_rows`` for each group in which neither column is constant."""
    ranked_df = with_mean_rank(
        with_mean_rank(df, keys, x, "_x", split), keys, y, "_y", split
    )
    correlation = F.try_divide(
        F.covar_pop("_x", "_y"), F.stddev_pop("_x") * F.stddev_pop("_y")
    )
    result_df = ranked_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), correlation.alias("correlation")
    )
    return result_df.filter(F.isnotnull("correlation"))


def column_rank_correlations(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    y: str,
    name_col: str,
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`rank_correlations` between ``y`` and each given double column, skipping that column's nulls.

    Rows are shuffled once for all columns, and each group is ranked in one task. Only groups that are too
    large for one task are unpivoted and ranked in buckets. Keys and ``y`` must not be null.

    Args:
        name_col: Output column that holds the name of each correlated column.
        sizing_df: Optional DataFrame that is cheaper to count than ``df`` and has at least as many rows per key.
    """

    def correlate_group(group: pa.Table) -> pa.Table:
        pairs = [group.select([column, y]).drop_null() for column in columns]
        correlations = pa.array(
            [_spearman(*pair.columns) for pair in pairs], pa.float64()
        )
        group_keys = {key: group[key].take([0] * len(columns)) for key in keys}
        return pa.table(
            {
                **group_keys,
                name_col: list(columns),
                "n_rows": list(map(len, pairs)),
                "correlation": correlations,
            }
        )

    ship_package(df.sparkSession)
    df = df.select(*keys, *map(named, (*columns, y)))
    sizing_df = df if sizing_df is None else sizing_df
    hot_keys, n_rows = run_concurrently(
        df.sparkSession,
        lambda: HotKeys(sizing_df, keys, MAX_GROUP_ROWS),
        sizing_df.count,
    )
    regular_df, hot_df = hot_keys.split(checkpointed(df) if hot_keys else df)
    schema = f"{df.select(*keys).schema.toDDL()}, {quote(name_col)} string, n_rows bigint, correlation double"
    result_df = (
        repartition_for_sort(regular_df, keys, n_rows)
        .groupBy(*keys)
        .applyInArrow(correlate_group, schema)
    )
    if hot_keys:
        long_df = hot_df.unpivot([*keys, y], list(columns), name_col, "_value").filter(
            F.isnotnull("_value")
        )
        result_df = result_df.unionByName(
            rank_correlations(long_df, [*keys, name_col], "_value", y, split=True)
        )
    return result_df.filter(F.isnotnull("correlation"))


def _spearman(x: pa.ChunkedArray, y: pa.ChunkedArray) -> float | None:
    """Return the correlation of two columns' mean ranks, or None if either column is constant."""
    x_ranks = _centred_ranks(x.to_numpy())
    y_ranks = _centred_ranks(y.to_numpy())
    denominator = np.sqrt((x_ranks * x_ranks).sum() * (y_ranks * y_ranks).sum())
    return (x_ranks * y_ranks).sum() / denominator if denominator else None


def _centred_ranks(values: np.ndarray) -> np.ndarray:
    _, inverse_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    return (np.cumsum(counts) - (counts + len(values)) / 2)[inverse_indices]
