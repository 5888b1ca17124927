"""Staging layer: row-level casting and cleaning. Duplicates are retained so quality checks can report them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import parse_day
from barloom.functions.numbers import (
    finite_or_null,
    is_finite,
    parse_double,
    parse_long,
)
from barloom.functions.text import normalize_ticker, title_case
from barloom.sources.schemas import PRICE_COLUMNS


def has_usable_close() -> Column:
    """Return whether the close is finite and positive, or null if the close is null."""
    return (F.col("close") > 0) & (F.col("close") < math.inf)


def has_usable_volume() -> Column:
    """Return whether the volume is non-negative, or null if the volume is null."""
    return F.col("volume") >= 0


def has_usable_values() -> Column:
    """Return whether a raw price row has a non-null ticker and a valid close and volume."""
    return F.col("ticker").isNotNull() & has_usable_close() & has_usable_volume()


def with_finite_prices(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return df.withColumns({name: finite_or_null(name) for name in PRICE_COLUMNS})


def stg_prices(raw_prices: DataFrame) -> DataFrame:
    """Filter prices to rows with usable values and a valid date, normalise tickers and cast columns."""
    return raw_prices.filter(
        has_usable_values() & parse_day("date").isNotNull()
    ).select(
        normalize_ticker("ticker").alias("ticker"),
        F.col("date").try_cast("date").alias("date"),
        *(
            finite_or_null(F.col(name).cast("double")).alias(name)
            for name in ("open", "high", "low")
        ),
        F.col("close").cast("double"),
        F.col("volume").cast("bigint"),
    )


def stg_companies(raw_companies: DataFrame) -> DataFrame:
    """Drop companies with a null ticker, normalise tickers, title-case labels and parse numeric strings."""
    return raw_companies.filter(F.col("ticker").isNotNull()).select(
        normalize_ticker("ticker").alias("ticker"),
        title_case("sector").alias("sector"),
        title_case("industry").alias("industry"),
        parse_long("market_cap").alias("market_cap"),
        parse_double("pe_ratio").alias("pe_ratio"),
        "description",
    )


def stg_macro(raw_indicators: DataFrame) -> DataFrame:
    """Keep macro observations with a date and a finite value; uppercase series IDs and lowercase indicators."""
    return raw_indicators.filter(F.col("date").isNotNull() & is_finite("value")).select(
        F.upper("series_id").alias("series_id"),
        F.lower("indicator").alias("indicator"),
        F.col("date").cast("date"),
        F.col("value").cast("double"),
    )
