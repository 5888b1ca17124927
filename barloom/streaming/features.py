"""Streaming feature jobs: live indicators from incoming bars, and point-in-time feature lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.dedupe import top_n_per_key
from barloom.operators.sizing import broadcast_if_small
from barloom.plans.deliveries import CLOSE_MERGE, delivered_closes
from barloom.plans.indicators import BAND_SPAN, RSI_WINDOW, compute_ticker_indicators
from barloom.plans.marts import BAR_KEY, ticker_window
from barloom.sources.tables import Table
from barloom.sources.warehouse import Warehouse
from barloom.store.feature_store import FeatureStore
from barloom.streaming.runner import MicroBatch

RECENT_CLOSES = "state.recent_closes"
LIVE_INDICATORS = "online.live_indicators"
ANSWERED_REQUESTS = "online.answered_requests"

LIVE_FEATURES = ("return_1d", "ma_5", "ma_20", "volatility_20d", "rsi_14")
# Number of bars needed to compute the live features, including the current bar.
MAX_RETAINED_BARS = max(BAND_SPAN, RSI_WINDOW + 1)

DEFAULT_FEATURE_REFS = ("price_features:return_1d", "price_features:ma_5")


def _get_latest_bars(closes: DataFrame) -> DataFrame:
    return top_n_per_key(
        CLOSE_MERGE.winners(closes), ["ticker"], [F.desc("date")], MAX_RETAINED_BARS
    )


def _compute_latest_indicators(closes: DataFrame) -> DataFrame:
    indicators = compute_ticker_indicators(closes).withColumn(
        "next_date", F.lead("date").over(ticker_window())
    )
    return indicators.filter(F.col("next_date").isNull()).select(
        *BAR_KEY, "close", *LIVE_FEATURES
    )


def update_live_indicators(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Recompute the indicators for the latest bar of each ticker in the batch.

    Deliveries insert and update bars but never delete them. A bar that leaves the lookback window is never
    needed again, so the latest ``MAX_RETAINED_BARS`` bars per ticker are enough state for exact results.
    Only the buckets containing the batch's tickers are read and written. Both writes are idempotent.
    """
    incoming_closes = delivered_closes(batch.rows)
    state = warehouse.table(RECENT_CLOSES)
    indicators = warehouse.table(LIVE_INDICATORS)
    if not indicators.exists():
        indicators.replace(
            _compute_latest_indicators(
                warehouse.store(RECENT_CLOSES, _get_latest_bars(incoming_closes))
            )
        )
        return

    batch_tickers = broadcast_if_small(incoming_closes.select("ticker").distinct())

    def overwrite_batch_tickers(table: Table, buckets: set[int], df: DataFrame) -> None:
        table.rewrite_parts(
            buckets,
            lambda existing: existing.join(
                batch_tickers, "ticker", "left_anti"
            ).unionByName(df),
        )

    def read_retained_bars() -> DataFrame:
        return state.read_parts(buckets).join(batch_tickers, "ticker", "left_semi")

    buckets = state.parts_of(batch_tickers)
    overwrite_batch_tickers(
        state,
        buckets,
        _get_latest_bars(incoming_closes.unionByName(read_retained_bars())),
    )
    overwrite_batch_tickers(
        indicators,
        indicators.parts_of(batch_tickers),
        _compute_latest_indicators(read_retained_bars()),
    )


def answer_requests(
    warehouse: Warehouse,
    batch: MicroBatch,
    features: Sequence[str] = DEFAULT_FEATURE_REFS,
) -> None:
    """Join each request to its point-in-time feature values and their date, and append the result."""
    responses = FeatureStore(warehouse).historical(
        batch.rows, features, full_names=False, with_times=True
    )
    batch.append_to(warehouse.table(ANSWERED_REQUESTS), responses)
