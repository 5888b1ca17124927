"""The feature table: technical, sector and macro features per ticker and trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import parse_day
from barloom.operators.sizing import repartition_for_sort, compute_table_size
from barloom.operators.skew import lookup_join
from barloom.plans.indicators import compute_ticker_indicators
from barloom.plans.marts import BAR_KEY, daily_bars, pivot_macro_by_date, ticker_sectors
from barloom.plans.staging import stg_macro, stg_prices
from barloom.session import run_concurrently
from barloom.sources.schemas import SECTOR_INPUT_COLUMNS

FEATURES = (
    "return_1d",
    "ma_5",
    "ma_20",
    "ma_50",
    "rsi_14",
    "volatility_20d",
    "volume_ratio",
    "bb_upper",
    "bb_lower",
    "macd",
    "macd_signal",
    "price_vs_52w_high",
    "sector_return_1w",
    "vix_close",
)

# The bar measures required to compute the features.
FEATURE_MEASURES = ("close", "volume")

# Upper bound on the size of one sector-day row, excluding the sector name.
SECTOR_DAY_BYTES = 96


def with_vix(df: DataFrame, macro: DataFrame) -> DataFrame:
    """Add ``vix_close`` by exact date match, or null if there is no match."""
    return df.join(
        pivot_macro_by_date(macro).select("date", "vix_close"), "date", "left"
    )


def compute_ticker_features(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the features that depend on a single ticker, plus the internal sector input columns.

    The sector is joined after the windows, when the rows are already partitioned and sorted by ticker.
    """
    # Volume is never null. Referencing it makes the sector means read the same bar columns as the other
    # features, so Spark reuses one shuffle for both instead of shuffling the bars twice.
    weekly_return = F.when(F.col("volume").isNotNull(), F.col("return_5d"))
    features = compute_ticker_indicators(
        bars.select(*BAR_KEY, *FEATURE_MEASURES)
    ).withColumn("_return_5d", weekly_return)
    return _with_sector(features, companies)


def _with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    return df.join(
        ticker_sectors(companies).withColumnRenamed("sector", "_sector"),
        "ticker",
        "left",
    )


def join_sector_daily_values(
    df: DataFrame, sector_days: DataFrame, at_most_bytes: int | None = None
) -> DataFrame:
    """Join the daily sector values on sector and date. Tickers without a sector form one group.

    The lookup table is broadcast if it is small. Otherwise skewed sector-day keys are salted.
    """
    # Null keys never match, so encode the sector as a non-null join key.
    join_key = F.coalesce(F.concat(F.lit("+"), "_sector"), F.lit(""))
    lookup = sector_days.withColumn("_group", join_key).drop("_sector")
    joined = lookup_join(
        df.withColumn("_group", join_key),
        lookup,
        ["_group", "date"],
        lookup_bytes=at_most_bytes,
    )
    return joined.drop("_group")


def with_market_features(
    features: DataFrame,
    macro: DataFrame,
    returns: DataFrame | None = None,
    at_most_bytes: int | None = None,
) -> DataFrame:
    """Add the sector's mean weekly return and the daily VIX to the output of :func:`compute_ticker_features`.

    A window over sector and date would reshuffle every feature row and concentrate large sectors in a few
    tasks. Instead, the means are aggregated from only the required columns and joined back.

    Args:
        returns: An optional, cheaper source of ``date``, ``_sector`` and ``_return_5d`` for the same rows.
        at_most_bytes: A guaranteed upper bound on the size of the means. If omitted, they are computed and
            measured first.
    """
    sector_days = (features if returns is None else returns).groupBy("_sector", "date")
    means = with_vix(
        sector_days.agg(F.avg("_return_5d").alias("sector_return_1w")), macro
    )
    return join_sector_daily_values(features, means, at_most_bytes).select(
        *BAR_KEY, *FEATURES, *SECTOR_INPUT_COLUMNS
    )


def price_features(
    bars: DataFrame, returns: DataFrame, companies: DataFrame, macro: DataFrame
) -> DataFrame:
    """Return the 14 features, then the sector input columns, for every stored bar except each ticker's first.

    The sector means come from the stored returns, so the bars are sorted and windowed once.
    """
    weekly_returns = _with_sector(
        returns.selectExpr(*BAR_KEY, "return_5d AS _return_5d"), companies
    )
    bars = repartition_for_sort(bars, ["ticker"], bars.count())
    return with_market_features(
        compute_ticker_features(bars, companies), macro, weekly_returns
    )


def build_features_from_raw(
    raw_prices: DataFrame, raw_companies: DataFrame, raw_indicators: DataFrame
) -> DataFrame:
    """Compute :func:`price_features` from the raw tables in one plan, for when the marts aren't materialised."""
    sectors_size, n_days, n_prices = run_concurrently(
        raw_prices.sparkSession,
        lambda: compute_table_size(
            raw_companies.select(F.upper("sector").alias("sector")).distinct()
        ),
        lambda: raw_prices.select("date")
        .distinct()
        .agg(F.count(parse_day("date")))
        .first()[0],
        raw_prices.count,
    )
    means_bytes = n_days * (
        sectors_size.bytes + (sectors_size.rows + 1) * SECTOR_DAY_BYTES
    )
    bars = repartition_for_sort(
        daily_bars(stg_prices(raw_prices), FEATURE_MEASURES), ["ticker"], n_prices
    )
    features = compute_ticker_features(bars, raw_companies)
    return with_market_features(
        features, stg_macro(raw_indicators), at_most_bytes=means_bytes
    )
