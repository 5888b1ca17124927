"""Market reports, additional indicators and price history audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.numbers import is_finite
from barloom.operators.peers import most_correlated
from barloom.operators.profile import profile_columns
from barloom.operators.sketches import approx_distinct_counts, approx_frequent_values
from barloom.plans import audits, deliveries, indicators, market, marts, revisions
from barloom.queries.inputs import (
    read_daily_closes,
    read_staged_macro,
    read_staged_prices,
)
from barloom.sources.company_payloads import parse_company_payloads
from barloom.sources.macro_payloads import explode_observations, parse_macro_payloads
from barloom.sources.schemas import read_with_inferred_schema, read_input


def macro_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the VIX, 10-year Treasury yield and federal funds rate into one row per date."""
    return marts.pivot_macro_by_date(read_staged_macro(spark, data_dir))


def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily and weekly returns per sector and trading day."""
    returns = marts.fct_returns(read_daily_closes(spark, data_dir))
    return market.sector_returns(returns, read_input(spark, data_dir, "company_info"))


def indicator_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market breadth: daily counts of tickers oversold, overbought, outside Bollinger Bands or at a high."""
    return market.indicator_signals(read_daily_closes(spark, data_dir))


def backtest_rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an RSI strategy (buy when oversold, sell when overbought) against buy-and-hold for each ticker."""
    return market.backtest_rsi(read_daily_closes(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's top five peers by daily return correlation, requiring at least 60 overlapping days."""
    returns = marts.fct_returns(read_daily_closes(spark, data_dir))
    peers = most_correlated(
        returns, "ticker", "date", "return_1d", top=5, min_shared=60, min_deviation=1e-6
    )
    return peers.withColumnRenamed("n_shared", "n_days")


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into one bar per ticker and month."""
    return market.monthly_bars(marts.daily_bars(read_staged_prices(spark, data_dir)))


def daily_closes_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker's closes across weekends, holidays and gaps to cover every calendar day."""
    return market.forward_fill_closes(read_daily_closes(spark, data_dir))


def single_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's closes with that day's macro values, which default to -1 when missing."""
    return market.get_latest_day_snapshot(
        read_staged_prices(spark, data_dir),
        read_staged_macro(spark, data_dir),
        default=-1.0,
    )


def macd_exponential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD with exponential moving averages instead of the feature table's simple moving averages."""
    return indicators.exponential_macd(read_daily_closes(spark, data_dir))


def rsi_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI with Wilder's smoothing instead of the feature table's simple moving averages."""
    return indicators.smoothed_rsi(read_daily_closes(spark, data_dir))


def long_series_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling indicators over the event log, which has a few very long series, one per event type."""
    events = read_with_inferred_schema(spark, data_dir, "events").select(
        "event_type", "ts", "event_id", "value"
    )
    valid_events = events.filter(
        F.col("event_type").isNotNull() & F.col("ts").isNotNull() & is_finite("value")
    )
    return indicators.long_series_indicators(
        valid_events, ["event_type"], ["ts", "event_id", "value"], "value"
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days on which a listed ticker has no valid bar."""
    return audits.missing_trading_days(read_staged_prices(spark, data_dir))


def price_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the staged price merge, reporting each ticker's inserts, restatements and first changed date."""
    staged_prices = read_input(spark, data_dir, "stock_prices_stage")
    return audits.audit_restatements(
        staged_prices, read_input(spark, data_dir, "stock_prices")
    )


def price_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect split and dividend adjustments in the price staging table and count the bars left unadjusted."""
    staged_closes = deliveries.delivered_closes(
        read_input(spark, data_dir, "stock_prices_stage")
    )
    return revisions.price_adjustments(
        read_daily_closes(spark, data_dir),
        deliveries.CLOSE_MERGE.winners(staged_closes),
    )


def macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find macro observations revised by later API responses, including revisions that were reverted."""
    payloads = read_input(spark, data_dir, "macro_payloads")
    return revisions.macro_revisions(
        explode_observations(parse_macro_payloads(payloads))
    )


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each company's reported sector and industry."""
    payloads = read_input(spark, data_dir, "company_payloads")
    return revisions.classification_history(parse_company_payloads(payloads))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the price staging table: null count, distinct count and top value frequency."""
    return profile_columns(read_input(spark, data_dir, "stock_prices_stage"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per year, to set range checks and detect drift."""
    return market.yearly_return_quantiles(
        marts.fct_returns(read_daily_closes(spark, data_dir))
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct staged tickers and bars per load date, with the overall counts under a null date."""
    staged_prices = read_input(spark, data_dir, "stock_prices_stage")
    keyed_prices = staged_prices.filter(
        F.col("ticker").isNotNull() & F.col("date").isNotNull()
    )
    columns_by_metric = {"approx_tickers": ["ticker"], "approx_keys": marts.BAR_KEY}
    return approx_distinct_counts(
        keyed_prices.withColumn("load_date", F.col("ingested_at").cast("date")),
        "load_date",
        columns_by_metric,
    )


def approx_frequent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row counts for tickers that make up roughly 1% or more of the price staging table."""
    return approx_frequent_values(
        read_input(spark, data_dir, "stock_prices_stage"), "ticker", min_share=0.01
    )
