"""Technical indicators. Windows are measured in bars, not calendar days, and are partial at the start of a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.numbers import safe_divide
from barloom.operators.long_series import over_chunks
from barloom.operators.recurrence import (
    Recurrence,
    exponential_average,
    with_recurrences,
)
from barloom.operators.rolling import RollingAggregate, with_rolling_aggregates
from barloom.plans.marts import BAR_KEY, log_return, ticker_window

# Indicator window sizes in bars, and the Bollinger bands' distance from the mean in standard deviations.
MA_WINDOWS = (5, 20, 50)
BAND_SPAN, BAND_WIDTH = 20, 2
VOLUME_WINDOW = 20
RSI_WINDOW = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
YEAR_WINDOW = 252

# Maximum lookback of any rolling indicator, in bars.
LOOKBACK_BARS = YEAR_WINDOW - 1


def _gain_and_loss() -> dict[str, Column]:
    change = F.col("close") - F.lag("close").over(ticker_window())
    return {
        "_gain": F.greatest(change, F.lit(0.0)),
        "_loss": F.greatest(-change, F.lit(0.0)),
    }


def _compute_rsi(gains: Column, losses: Column) -> Column:
    return F.when(losses == 0, 100.0).otherwise(100 * (gains / (gains + losses)))


def _sliding_mean(column: str, span: int) -> Column:
    """Compute a moving average with a plain sliding frame, which is cheapest for small windows."""
    return F.avg(column).over(ticker_window().rowsBetween(1 - span, Window.currentRow))


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add all indicators to every bar, including each ticker's first. ``volume_ratio`` requires a volume column.

    All windows share one shuffle and one sort, and Spark prunes unused ones. Unlike the standard
    definitions, RSI and MACD use simple moving averages instead of exponential smoothing (see
    :func:`smoothed_rsi` and :func:`exponential_macd`). Volatility is the standard deviation of the price.
    """
    aggregates = {
        **{
            f"ma_{span}": RollingAggregate("mean", "close", span)
            for span in (*MA_WINDOWS, MACD_FAST, MACD_SLOW)
        },
        "volatility_20d": RollingAggregate("stddev", "close", BAND_SPAN),
        "high_52w": RollingAggregate("max", "close", YEAR_WINDOW),
        "_gains": RollingAggregate("sum", "_gain", RSI_WINDOW),
        "_losses": RollingAggregate("sum", "_loss", RSI_WINDOW),
    }
    middle_band = F.col(f"ma_{BAND_SPAN}")
    band_offset = BAND_WIDTH * F.col("volatility_20d")
    derived = {
        "rsi_14": _compute_rsi(F.col("_gains"), F.col("_losses")),
        "bb_upper": middle_band + band_offset,
        "bb_lower": middle_band - band_offset,
        "macd": F.col(f"ma_{MACD_FAST}") - F.col(f"ma_{MACD_SLOW}"),
        "price_vs_52w_high": F.col("close") / F.col("high_52w"),
    }
    if "volume" in bars.columns:
        aggregates["_usual_volume"] = RollingAggregate("mean", "volume", VOLUME_WINDOW)
        derived["volume_ratio"] = safe_divide("volume", "_usual_volume")

    price_changes = bars.withColumns(
        {"return_1d": log_return(1), "return_5d": log_return(5), **_gain_and_loss()}
    )
    return (
        with_rolling_aggregates(price_changes, ticker_window(), aggregates)
        .withColumns(derived)
        .withColumn("macd_signal", _sliding_mean("macd", MACD_SIGNAL))
        .drop("_gain", "_loss", "_gains", "_losses", "_usual_volume")
    )


def compute_ticker_indicators(bars: DataFrame) -> DataFrame:
    """Apply :func:`with_indicators` and drop each ticker's first bar, which has no return to train on."""
    return with_indicators(bars).filter(F.col("return_1d").isNotNull())


def _with_bar_number(bars: DataFrame) -> DataFrame:
    return bars.withColumn("_step", F.row_number().over(ticker_window()) - 1)


def exponential_macd(closes: DataFrame) -> DataFrame:
    """Compute MACD and its signal line from exponential moving averages over each ticker's full history."""

    def build_ema(column: str, span: int) -> Recurrence:
        return exponential_average(F.col(column), F.col("_step"), 2 / (span + 1))

    averages = {
        "ema_12": build_ema("close", MACD_FAST),
        "ema_26": build_ema("close", MACD_SLOW),
    }
    macd_df = with_recurrences(
        _with_bar_number(closes), ["ticker"], "_step", averages, "date"
    )
    macd_df = macd_df.withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    macd_df = with_recurrences(
        macd_df,
        ["ticker"],
        "_step",
        {"macd_signal": build_ema("macd", MACD_SIGNAL)},
        "date",
    )
    return macd_df.select(*BAR_KEY, *averages, "macd", "macd_signal")


def smoothed_rsi(closes: DataFrame) -> DataFrame:
    """Compute RSI with Wilder's smoothing, starting at each ticker's 15th bar.

    The averages are seeded with the simple means of the first 14 gains and losses, then updated with a
    smoothing factor of 1/14.
    """
    price_changes = _with_bar_number(closes).withColumns(_gain_and_loss())
    seeds = {
        f"{column}_seed": _sliding_mean(column, RSI_WINDOW)
        for column in ("_gain", "_loss")
    }
    seeded = price_changes.withColumns(
        {**seeds, "_step": F.col("_step") - RSI_WINDOW}
    ).filter(F.col("_step") >= 0)

    def build_wilder_average(column: str) -> Recurrence:
        step = F.col("_step")
        value = F.when(step == 0, F.col(f"{column}_seed")).otherwise(F.col(column))
        return exponential_average(value, step, 1 / RSI_WINDOW)

    averages = {
        "avg_gain": build_wilder_average("_gain"),
        "avg_loss": build_wilder_average("_loss"),
    }
    rsi = _compute_rsi(F.col("avg_gain"), F.col("avg_loss")).alias("rsi_14")
    return with_recurrences(seeded, ["ticker"], "_step", averages, "date").select(
        *BAR_KEY, *averages, rsi
    )


def long_series_indicators(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Add rolling means, volatility and high of ``value_column`` for series of any length, such as tick data."""
    aggregates = {
        **{
            f"ma_{span}": RollingAggregate("mean", value_column, span)
            for span in (20, 50)
        },
        "volatility_20": RollingAggregate("stddev", value_column, BAND_SPAN),
        "high_252": RollingAggregate("max", value_column, YEAR_WINDOW),
    }

    def add_indicators(chunks: DataFrame, window: WindowSpec) -> DataFrame:
        return with_rolling_aggregates(chunks, window, aggregates)

    return over_chunks(
        df,
        keys,
        order_by,
        add_indicators,
        preceding=LOOKBACK_BARS,
        chunk_rows=chunk_rows,
    )
