"""The mart layer: one bar per ticker and day, with sectors, returns and daily macro indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.text import normalize_ticker, title_case
from barloom.operators.dedupe import max_row_per_key
from barloom.sources.schemas import TABLE_SCHEMAS, MEASURE_COLUMNS

BAR_KEY = ("ticker", "date")

# Deduplication order: for each ticker and day, keep the row that ranks highest on these columns.
BAR_RANKING = ("close", "volume", "open", "high", "low")

# Daily, weekly and monthly return periods, in bars.
RETURN_STEPS = (1, 5, 21)

# Output column name for each macro indicator.
MACRO_COLUMNS = {
    "vix": "vix_close",
    "treasury_10y": "treasury_10y",
    "fed_rate": "fed_rate",
}


def ticker_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. One bar per day bounds the partition size, even for hot tickers."""
    return Window.partitionBy("ticker").orderBy("date")


def daily_bars(
    prices: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Deduplicate staged prices to one bar per ticker and day, keeping only the requested measures.

    Other measures are pruned from the scan and the shuffle, unless they are needed as tie-breakers.
    """
    ranking = BAR_RANKING[: max(map(BAR_RANKING.index, measures)) + 1]
    return max_row_per_key(prices.select(*BAR_KEY, *ranking), BAR_KEY, ranking).select(
        *BAR_KEY, *measures
    )


def daily_closes(prices: DataFrame) -> DataFrame:
    """Deduplicate staged prices to one close per ticker and day."""
    return daily_bars(prices, ["close"])


def ticker_sectors(companies: DataFrame) -> DataFrame:
    """Return one uppercase sector per ticker, taking the alphabetically first if company rows conflict."""
    return (
        companies.filter(F.col("ticker").isNotNull() & F.col("sector").isNotNull())
        .groupBy(normalize_ticker("ticker").alias("ticker"))
        .agg(F.min(F.upper("sector")).alias("sector"))
    )


def dim_companies(companies: DataFrame) -> DataFrame:
    """Build the company dimension by selecting the declared schema's columns from the staged companies."""
    return companies.select(*TABLE_SCHEMAS["company_info"])


def fct_daily_prices(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return every bar with its ticker's sector, which is null if no company matches."""
    sectors = ticker_sectors(companies).withColumn("sector", title_case("sector"))
    return daily_bars(prices).join(sectors, "ticker", "left")


def log_return(periods: int) -> Column:
    """Compute the log return of the close over ``periods`` bars; null if there is not enough history."""
    return F.ln(F.col("close") / F.lag("close", periods).over(ticker_window()))


def fct_returns(bars: DataFrame) -> DataFrame:
    """Compute daily, weekly and monthly log returns for every bar except each ticker's first."""
    returns = [
        log_return(periods).alias(f"return_{periods}d") for periods in RETURN_STEPS
    ]
    return bars.select(*BAR_KEY, "close", *returns).filter(
        F.col("return_1d").isNotNull()
    )


def pivot_macro_by_date(macro: DataFrame) -> DataFrame:
    """Pivot staged macro data to one row per date, taking each indicator's maximum. Missing values stay null."""
    return macro.groupBy("date").agg(
        *(
            F.max(F.when(F.col("indicator") == indicator, F.col("value"))).alias(column)
            for indicator, column in MACRO_COLUMNS.items()
        )
    )
