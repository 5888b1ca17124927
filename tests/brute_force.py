"""Pure-Python reference implementation of the feature table, used to verify the Spark results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import pairwise
from statistics import fmean, stdev


def histories(prices: Iterable[tuple]) -> dict[str, list[tuple[date, float, int]]]:
    """Return each ticker's (date, close, volume) tuples sorted by date. Input keys must be valid and unique."""
    bars = defaultdict(list)
    for ticker, date_str, *_, close, volume in prices:
        if close:
            bars[ticker].append((date.fromisoformat(date_str), close, volume))
    return {ticker: sorted(ticker_bars) for ticker, ticker_bars in bars.items()}


def _macd(closes: list[float]) -> float:
    return fmean(closes[-12:]) - fmean(closes[-26:])


def _compute_technical_indicators(closes: list[float], volumes: list[int]) -> tuple:
    changes = [current - previous for previous, current in pairwise(closes[-15:])]
    gains = sum(max(change, 0) for change in changes)
    losses = sum(max(-change, 0) for change in changes)
    ma_20 = fmean(closes[-20:])
    std_20 = stdev(closes[-20:])
    avg_volume = fmean(volumes[-20:])
    return (
        math.log(closes[-1] / closes[-2]),
        fmean(closes[-5:]),
        ma_20,
        fmean(closes[-50:]),
        100 * gains / (gains + losses) if losses else 100.0,
        std_20,
        volumes[-1] / avg_volume if avg_volume else None,
        ma_20 + 2 * std_20,
        ma_20 - 2 * std_20,
        _macd(closes),
        fmean(_macd(closes[:n]) for n in range(1, len(closes) + 1)[-9:]),
        closes[-1] / max(closes[-252:]),
    )


def compute_expected_features(
    prices: Iterable[tuple], sectors: Mapping[str, str], vix: Mapping[date, float]
) -> list[tuple]:
    """Compute the expected rows of the feature table."""
    rows, weekly_returns = [], defaultdict(list)
    for ticker, history in histories(prices).items():
        dates, closes, volumes = map(list, zip(*history))
        for index in range(1, len(dates)):
            rows.append(
                (
                    ticker,
                    dates[index],
                    *_compute_technical_indicators(
                        closes[: index + 1], volumes[: index + 1]
                    ),
                )
            )
            if index >= 5:
                weekly_returns[sectors.get(ticker), dates[index]].append(
                    math.log(closes[index] / closes[index - 5])
                )
    sector_means = {key: fmean(returns) for key, returns in weekly_returns.items()}
    return [
        (*row, sector_means.get((sectors.get(row[0]), row[1])), vix.get(row[1]))
        for row in rows
    ]
