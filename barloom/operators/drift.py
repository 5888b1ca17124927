"""Measure distribution drift from a baseline with the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.columns import named
from barloom.functions.numbers import finite_or_null

# Added to every bin count so that an empty bin doesn't make the PSI infinite.
SMOOTHING_PSEUDOCOUNT = 0.5


def quantile_edges(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> dict[str, list[float]]:
    """Return the distinct edges that split each column's finite values into roughly equal-frequency bins."""
    quantiles = [index / bins for index in range(1, bins)]
    estimates = df.agg(
        *(
            F.percentile_approx(finite_or_null(named(name)), quantiles)
            for name in columns
        )
    ).first()
    return {name: sorted(set(edges or ())) for name, edges in zip(columns, estimates)}


def population_stability_index(
    df: DataFrame, period: str, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute ``n_rows`` and ``psi`` per ``column_name`` and period. Rows with a null period are the baseline.

    Bins include their upper edge, and missing values get a separate bin. By convention, a PSI under 0.1
    is stable and one over 0.25 indicates drift. All histograms are computed in a single scan.
    """

    def build_histogram(name: str) -> Column:
        value = finite_or_null(named(name))
        bin_index = sum(
            ((value > edge).cast("int") for edge in edges[name]),
            F.when(value.isNotNull(), 0),
        )
        counts = [
            F.count_if(bin_index.eqNullSafe(index))
            for index in (None, *range(len(edges[name]) + 1))
        ]
        return F.array(*counts).alias(name)

    total = F.col("n_rows") + SMOOTHING_PSEUDOCOUNT * F.size("counts")
    proportions = F.transform(
        "counts", lambda count: (count + SMOOTHING_PSEUDOCOUNT) / total
    )
    baseline = F.max(F.when(named(period).isNull(), proportions)).over(
        Window.partitionBy("column_name")
    )
    terms = F.zip_with(
        proportions,
        "baseline",
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    return (
        df.groupBy(named(period))
        .agg(F.count("*").alias("n_rows"), *map(build_histogram, edges))
        .unpivot([named(period), "n_rows"], None, "column_name", "counts")
        .withColumn("baseline", baseline)
        .filter(named(period).isNotNull())
        .withColumn("psi", F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        .select("column_name", named(period), "n_rows", "psi")
    )
