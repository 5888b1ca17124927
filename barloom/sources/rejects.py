"""Helpers for reporting rejected downloads in a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_empty_body() -> Column:
    """Check whether a download's body is null or an empty string."""
    return F.col("body").isNull() | (F.col("body") == "")


def get_rejected_downloads(
    downloads_df: DataFrame, source: str, id_column: str, requested_column: str
) -> DataFrame:
    """Return the downloads that have a rejection ``reason``, with the identifiers needed to retry them."""
    return downloads_df.filter(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"),
        F.col(id_column).alias("landing_id"),
        F.col(requested_column).alias("requested"),
        "reason",
    )
