"""Feature screening before training, based on daily cross-sectional rank correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.ranks import column_rank_correlations
from barloom.plans.marts import ticker_window

# Round to this many decimals before ranking, so that noise in floating-point sums can't break ties.
DECIMALS = 6


def yearly_rank_correlations(
    df: DataFrame, feature_cols: Sequence[str], sizing_df: DataFrame | None = None
) -> DataFrame:
    """Compute the mean and stddev of the daily rank correlation with the next return, per ``feature`` and ``year``.

    The label is the ``return_1d`` of a ticker's next feature row. A day is included if both feature and label
    vary across the rows where both are present. ``n_days`` and ``n_examples`` report the sample size.

    Args:
        sizing_df: An optional table that is cheaper to count and has at least as many rows per ``date``.
    """
    labelled_df = df.withColumn(
        "label", F.lead("return_1d").over(ticker_window())
    ).filter(F.isnotnull("label"))
    rounded_cols = [
        F.round(name, DECIMALS).alias(name) for name in (*feature_cols, "label")
    ]
    examples_df = labelled_df.select("date", *rounded_cols)
    daily_corr_df = column_rank_correlations(
        examples_df, ["date"], feature_cols, "label", "feature", sizing_df
    )
    return daily_corr_df.groupBy("feature", F.year("date").alias("year")).agg(
        F.count("*").alias("n_days"),
        F.sum("n_rows").alias("n_examples"),
        F.avg("correlation").alias("mean_correlation"),
        F.stddev_samp("correlation").alias("std_correlation"),
    )
