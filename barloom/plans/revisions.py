"""Change history reports for values that loads overwrite, since the raw tables keep only the latest delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.operators.dedupe import max_row_per_key
from barloom.operators.long_series import over_groups
from barloom.plans.marts import BAR_KEY
from barloom.session import checkpointed

CLASSIFICATION = ("sector", "industry")


def price_adjustments(
    stored: DataFrame,
    delivered: DataFrame,
    *,
    min_move: float = 0.0,
    tolerance: float = 0.25,
    min_agreement: float = 0.5,
    min_bars: int = 10,
    split_factor: float = 0.8,
) -> DataFrame:
    """Detect tickers whose delivered closes equal the stored closes times a common adjustment ``factor``.

    Both inputs have one close per ticker and day. A bar's ``move`` is the log ratio of its delivered to its
    stored close. The factor is derived from the median move, so it is robust to a few bad closes. ``kind`` is
    'split' or 'dividend' for a decrease, and 'reverse_split' or 'rise' for an increase (dividends never raise
    past prices). ``n_left_behind`` counts the stored bars up to ``rescaled_through`` that weren't redelivered.
    They remain unadjusted after a merge and distort every indicator that spans them until they are refetched.

    Args:
        min_move: Moves up to this magnitude are ignored.
        tolerance: A bar counts as rescaled if its move is within this relative tolerance of the median.
        min_agreement: More than this fraction of the bars delivered up to ``rescaled_through`` must be rescaled.
        min_bars: Minimum number of rescaled bars, to distinguish an adjustment from individual corrections.
            A shorter history needs more than ``min_agreement`` of its bars rescaled, and at least two.
        split_factor: A factor below this threshold, or above its reciprocal, is a split.
    """
    by_ticker = Window.partitionBy("ticker")
    move = F.col("move")
    median = F.col("median_move")
    is_rescaled = F.abs(move - median) <= tolerance * F.abs(median)
    in_rescaled_range = F.col("date") <= F.col("rescaled_through")
    n_rescaled = F.col("n_rescaled")
    factor = F.exp(median)
    is_short_history = (F.col("n_stored") < min_bars) & (
        n_rescaled > min_agreement * F.col("n_stored")
    )
    kind = (
        F.when(factor < split_factor, "split")
        .when(factor < 1, "dividend")
        .when(factor <= 1 / split_factor, "rise")
    )
    return (
        stored.join(
            delivered.select(*BAR_KEY, F.col("close").alias("delivered")),
            list(BAR_KEY),
            "left",
        )
        .withColumn("move", F.ln(F.col("delivered") / F.col("close")))
        .withColumn(
            "median_move",
            F.median(F.when(F.abs(move) > min_move, move)).over(by_ticker),
        )
        .withColumn(
            "rescaled_through",
            F.max(F.when(is_rescaled, F.col("date"))).over(by_ticker),
        )
        .groupBy("ticker", "median_move", "rescaled_through")
        .agg(
            F.count_if(is_rescaled).alias("n_rescaled"),
            F.count_if(in_rescaled_range & move.isNull()).alias("n_left_behind"),
            F.count_if(in_rescaled_range).alias("n_stored"),
        )
        .filter(
            n_rescaled > min_agreement * (F.col("n_stored") - F.col("n_left_behind"))
        )
        .filter((n_rescaled >= min_bars) | (is_short_history & (n_rescaled >= 2)))
        .withColumns({"kind": kind.otherwise("reverse_split"), "factor": factor})
        .select(
            "ticker",
            "kind",
            "factor",
            "rescaled_through",
            "n_rescaled",
            "n_left_behind",
        )
    )


def macro_revisions(observations: DataFrame) -> DataFrame:
    """Find observations whose value changed across payloads, even if it later reverted.

    Reports the first and latest values with their fetch times, the minimum and maximum, and the payload count.
    If a payload lists a date twice, the later entry is used. Revisions cause look-ahead bias: a backtest on the
    raw table sees the latest value on days when a different one was known.
    """
    by_payload = observations.groupBy("series_id", "date", "fetched_at", "payload_id")
    versioned_value = F.struct("fetched_at", "payload_id", "value")
    return (
        by_payload.agg(F.max_by("value", "position").alias("value"))
        .groupBy("series_id", "date")
        .agg(
            F.min(versioned_value)["value"].alias("first_value"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max(versioned_value)["value"].alias("latest_value"),
            F.max("fetched_at").alias("latest_fetched_at"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
            F.count("*").alias("n_answers"),
        )
        .filter("least_value < greatest_value")
    )


def classification_history(parsed_payloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's sector and industry from the valid payloads.

    A period runs from the payload that first reported the values (inclusive) to the one that changed them (exclusive).
    """

    def mark_changes(payloads: DataFrame, window: WindowSpec) -> DataFrame:
        labels = F.struct(*CLASSIFICATION)
        return payloads.withColumn(
            "is_change", ~labels.eqNullSafe(F.lag(labels).over(window))
        )

    def close_periods(changes: DataFrame, window: WindowSpec) -> DataFrame:
        return changes.withColumn("valid_to", F.lead("valid_from").over(window))

    valid_payloads = parsed_payloads.filter(F.col("reason").isNull()).select(
        "ticker", *CLASSIFICATION, F.col("fetched_at").alias("valid_from"), "payload_id"
    )
    deduplicated = checkpointed(
        max_row_per_key(valid_payloads, ["ticker", "valid_from"], ["payload_id"])
    )
    changes = over_groups(
        deduplicated, ["ticker"], ["valid_from"], mark_changes, preceding=1
    ).filter("is_change")
    periods = over_groups(
        changes, ["ticker"], ["valid_from"], close_periods, following=1
    )
    return periods.select("ticker", *CLASSIFICATION, "valid_from", "valid_to")
