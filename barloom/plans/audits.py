"""Data quality and completeness reports for the price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.dates import as_timestamp_ntz
from barloom.functions.numbers import safe_divide
from barloom.operators.sizing import broadcast_if_small
from barloom.plans.deliveries import PRICE_MERGE, staged_price_changes
from barloom.plans.marts import BAR_KEY, ticker_window
from barloom.plans.staging import with_finite_prices
from barloom.sources.schemas import MEASURE_COLUMNS

MAX_CLOSE_RATIO = 10


def close_jumps(
    bars: DataFrame, column: str = "close", max_ratio: float = MAX_CLOSE_RATIO
) -> DataFrame:
    """Find bars that close above ``max_ratio`` times the previous close (unadjusted splits or feed errors)."""
    return (
        bars.select(
            *BAR_KEY, column, F.lag(column).over(ticker_window()).alias("prev_close")
        )
        .withColumn("ratio", safe_divide(column, "prev_close"))
        .filter(F.col("ratio") > max_ratio)
    )


def build_trading_calendar(prices: DataFrame) -> DataFrame:
    """Return the dates on which any ticker has a bar, indexed by ``day_no``. At most one row per calendar day."""
    days = (
        prices.select("date")
        .distinct()
        .agg(F.sort_array(F.collect_list("date")).alias("days"))
    )
    return days.select(F.posexplode("days").alias("day_no", "date"))


def missing_trading_days(prices: DataFrame) -> DataFrame:
    """Find the ranges of missing trading days between each ticker's first and last bar."""
    calendar = broadcast_if_small(build_trading_calendar(prices))
    day_no = F.col("day_no")
    prev_day_no = F.col("previous")
    gaps = (
        prices.select(*BAR_KEY)
        .distinct()
        .join(calendar, "date")
        .withColumn(
            "previous", F.lag(day_no).over(Window.partitionBy("ticker").orderBy(day_no))
        )
        .filter(day_no - prev_day_no > 1)
        .select(
            "ticker", (prev_day_no + 1).alias("first_no"), (day_no - 1).alias("last_no")
        )
    )
    n_days = (F.col("last_no") - F.col("first_no") + 1).cast("bigint")
    return (
        gaps.join(calendar.toDF("first_no", "gap_start"), "first_no")
        .join(calendar.toDF("last_no", "gap_end"), "last_no")
        .select("ticker", "gap_start", "gap_end", n_days.alias("n_days"))
    )


def audit_restatements(stage: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Count each ticker's new, restated and unchanged staged bars, with the first date a merge would change."""
    measures = F.struct(*MEASURE_COLUMNS)
    # All stored rows for a key equal the incoming row if and only if both their min and max do.
    stored = (
        with_finite_prices(raw_prices)
        .groupBy(*BAR_KEY)
        .agg(F.min(measures).alias("least"), F.max(measures).alias("greatest"))
    )
    is_new = F.col("least").isNull()
    is_unchanged = measures.eqNullSafe(F.col("least")) & measures.eqNullSafe(
        F.col("greatest")
    )
    return (
        PRICE_MERGE.winners(staged_price_changes(stage))
        .join(stored, list(BAR_KEY), "left")
        .groupBy("ticker")
        .agg(
            F.count_if(is_new).alias("n_new"),
            F.count_if(~is_new & ~is_unchanged).alias("n_restated"),
            F.count_if(is_unchanged).alias("n_unchanged"),
            F.min(F.when(~is_unchanged, F.col("date").cast("date"))).alias(
                "first_changed_date"
            ),
        )
    )


def audit_feature_coverage(
    requests: DataFrame, prices: DataFrame, ttl_days: int
) -> DataFrame:
    """Count feature requests by month and lookup outcome.

    The outcomes are 'no_key', 'unknown_ticker', 'too_early', 'stale' and 'hit'. Features are timestamped
    at midnight, so all requests for a ticker and day share an outcome, except those exactly at midnight.
    Requests are therefore pre-aggregated by day, which reduces a hot ticker to one row per calendar day.
    """
    event_ts = F.col("event_timestamp")
    day = F.col("event_timestamp").cast("date")
    lookups = requests.select(
        "ticker",
        day.alias("date"),
        event_ts.eqNullSafe(as_timestamp_ntz(day)).alias("midnight"),
    )
    daily_counts = (
        lookups.unionByName(prices.select(*BAR_KEY), allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(
            F.bool_or(F.col("midnight").isNull()).alias("has_bar"),
            F.array(F.count_if("midnight"), F.count_if(~F.col("midnight"))).alias(
                "requests"
            ),
        )
    )
    running_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bar_date = F.when(F.col("has_bar"), F.col("date"))
    bar_stats = {
        "bars_ever": F.count(bar_date).over(full_window),
        "bars_so_far": F.count(bar_date).over(running_window),
        "last_bar": F.max(bar_date).over(running_window),
    }
    return (
        daily_counts.withColumns(bar_stats)
        .select(
            *BAR_KEY, *bar_stats, F.posexplode("requests").alias("past_midnight", "n")
        )
        .filter(F.col("n") > 0)
        .groupBy(
            F.trunc("date", "month").alias("month"),
            _classify_request(ttl_days).alias("outcome"),
        )
        .agg(F.sum("n").alias("n_rows"), F.count_distinct("ticker").alias("n_tickers"))
    )


def _classify_request(ttl_days: int) -> Column:
    """Return a request's outcome. Features start at a ticker's second bar, and age is rounded up to whole days."""
    return (
        F.when(F.col("ticker").isNull() | F.col("date").isNull(), "no_key")
        .when(F.col("bars_ever") < 2, "unknown_ticker")
        .when(F.col("bars_so_far") < 2, "too_early")
        .when(
            F.datediff("date", "last_bar") + F.col("past_midnight") > ttl_days, "stale"
        )
        .otherwise("hit")
    )
