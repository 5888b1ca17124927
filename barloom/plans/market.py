"""Market reports and resampled price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.lookup import single_value
from barloom.operators.sketches import approx_quantiles
from barloom.plans.indicators import compute_ticker_indicators
from barloom.plans.marts import MACRO_COLUMNS, ticker_window, ticker_sectors

OVERSOLD_RSI, OVERBOUGHT_RSI = 30, 70

# Comparison tolerances, so that floating-point summation error isn't mistaken for a price change.
RSI_DECIMALS = 6
BAND_MARGIN = 1e-6

RETURN_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def sector_returns(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the mean daily and weekly return per sector and day. Tickers without a sector form one group."""
    return (
        returns.join(ticker_sectors(companies), "ticker", "left")
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("n_tickers"),
            F.avg("return_1d").alias("sector_return_1d"),
            F.avg("return_5d").alias("sector_return_1w"),
        )
    )


def indicator_signals(closes: DataFrame) -> DataFrame:
    """Count the tickers per day that are oversold, overbought, outside their Bollinger bands or at a 52-week high."""
    close = F.col("close")
    rsi = F.round("rsi_14", RSI_DECIMALS)
    signals = {
        "n_oversold": rsi <= OVERSOLD_RSI,
        "n_overbought": rsi >= OVERBOUGHT_RSI,
        "n_above_band": close - F.col("bb_upper") > BAND_MARGIN,
        "n_below_band": F.col("bb_lower") - close > BAND_MARGIN,
        "n_at_high": close == F.col("high_52w"),
    }
    counts = [F.count_if(signal).alias(name) for name, signal in signals.items()]
    return (
        compute_ticker_indicators(closes)
        .groupBy("date")
        .agg(F.count("*").alias("n_bars"), *counts)
    )


def backtest_rsi(
    closes: DataFrame, buy_at: float = OVERSOLD_RSI, sell_at: float = OVERBOUGHT_RSI
) -> DataFrame:
    """Backtest buying each ticker at the close on low RSI and selling on high RSI, ignoring transaction costs.

    A position is open if and only if the last signal was a buy, so the backtest needs no loop and reuses the
    indicators' shuffle and sort. ``max_drawdown`` is the largest drop in cumulative log return from its
    running peak, including the initial 0.
    """
    running_window = ticker_window().rowsBetween(Window.unboundedPreceding, 0)
    rsi = F.round("rsi_14", RSI_DECIMALS)
    signal = F.when(rsi <= buy_at, True).when(rsi >= sell_at, False)
    position_return = F.when(F.col("was_held"), F.col("return_1d")).otherwise(0.0)
    cumulative_return = F.col("total")
    return (
        compute_ticker_indicators(closes)
        .withColumn(
            "is_held",
            F.last(signal, ignorenulls=True).over(running_window).eqNullSafe(True),
        )
        .withColumn("was_held", F.lag("is_held", 1, False).over(ticker_window()))
        .withColumn("total", F.sum(position_return).over(running_window))
        .withColumn(
            "drawdown",
            F.greatest(F.max(cumulative_return).over(running_window), F.lit(0.0))
            - cumulative_return,
        )
        .groupBy("ticker")
        .agg(
            F.count_if(F.col("is_held") & ~F.col("was_held")).alias("n_buys"),
            F.count_if("was_held").alias("n_bars_held"),
            F.sum(position_return).alias("strategy_return"),
            F.sum("return_1d").alias("hold_return"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample daily bars to one OHLCV bar per ticker and month."""
    return bars.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_bars"),
    )


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill closes for every calendar day between a ticker's first and last bar.

    Each bar is exploded into the days until the next bar, which avoids a calendar join.
    """
    days_covered = F.coalesce(
        F.datediff(F.lead("date").over(ticker_window()), "date"), F.lit(1)
    )
    return (
        closes.withColumn("days_held", days_covered)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_held") - 1)))
        .select(
            "ticker",
            F.date_add("date", "age").alias("date_day"),
            F.col("date").alias("bar_date"),
            "close",
            (F.col("age") > 0).alias("is_filled"),
        )
    )


def get_latest_day_snapshot(
    prices: DataFrame, macro: DataFrame, default: float
) -> DataFrame:
    """Return the closes for the latest date in the staged prices, with that day's VIX and policy rate.

    The lookups are scalar subqueries. Only that day's rows are deduplicated into bars.
    """
    as_of = single_value(prices.agg(F.max("date")))

    def query_indicator(indicator: str) -> DataFrame:
        return macro.filter(
            (F.col("indicator") == indicator) & (F.col("date") == as_of)
        ).agg(F.max("value"))

    macro_values = [
        single_value(query_indicator(name), default).alias(MACRO_COLUMNS[name])
        for name in ("vix", "fed_rate")
    ]
    return (
        prices.filter(F.col("date") == as_of)
        .groupBy("ticker", "date")
        .agg(F.max("close").alias("close"))
        .select("ticker", "close", F.col("date").alias("as_of"), *macro_values)
    )


def yearly_return_quantiles(returns: DataFrame, rank_error: float = 1e-4) -> DataFrame:
    """Compute the count and approximate 1st, 50th and 99th percentiles of daily returns per year."""
    yearly = returns.withColumn("year", F.year("date"))
    estimates = approx_quantiles(
        yearly, ["year"], "return_1d", RETURN_QUANTILES, rank_error
    )
    return estimates.withColumnRenamed("n_values", "n_returns")
