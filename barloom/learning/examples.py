"""Training examples and a time-based train/test split that prevents data leakage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.plans.indicators import compute_ticker_indicators
from barloom.plans.marts import BAR_KEY, ticker_window

FEATURE_COLUMNS = ("return_1d", "price_vs_ma_20", "price_vs_52w_high")


def _with_features_and_labels(prices_df: DataFrame) -> DataFrame:
    """Return every bar except a ticker's first, with features as of its close and labels from the next bar, if any."""
    close = F.col("close")
    next_close = F.lead("close").over(ticker_window())
    label_columns = {
        "next_date": F.lead("date").over(ticker_window()),
        "next_return": F.ln(next_close / close),
        "next_is_up": next_close > close,
    }
    return (
        compute_ticker_indicators(prices_df)
        .withColumns({"price_vs_ma_20": close / F.col("ma_20"), **label_columns})
        .select(*BAR_KEY, *FEATURE_COLUMNS, *label_columns)
    )


def next_bar_examples(prices_df: DataFrame) -> DataFrame:
    """Return features and next-bar labels for every bar except each ticker's first and last."""
    return _with_features_and_labels(prices_df).filter(F.col("next_date").isNotNull())


def get_latest_features(prices_df: DataFrame) -> DataFrame:
    """Return the features of each ticker's latest, still unlabelled bar for inference."""
    return (
        _with_features_and_labels(prices_df)
        .filter(F.col("next_date").isNull())
        .select(*BAR_KEY, *FEATURE_COLUMNS)
    )


def is_labelled_before(cutoff: date) -> Column:
    """Check whether an example's label was known before ``cutoff``, making it safe to train on."""
    return F.col("next_date") < cutoff.isoformat()


def is_held_out(cutoff: date) -> Column:
    """Check whether an example is in the test set. Examples that span the cutoff are in neither train nor test."""
    return F.col("date") >= cutoff.isoformat()
