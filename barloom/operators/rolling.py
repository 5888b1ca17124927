"""Rolling aggregates over trailing windows, which include the current row and are partial at the start of a series.

Spark rescans a sliding frame for every row and aggregate, so a 252-row maximum costs 252 steps per
row. This module recursively decomposes each window into a few smaller blocks, down to single rows.
Each block is aggregated once and reused through ``lag`` wherever a window needs it::

    sum_7  = x + lag(x, 1) + ... + lag(x, 6)
    sum_20 = sum_7 + lag(sum_7, 7) + lag(sum_6, 14)

Unlike a difference of running totals, each result depends only on the rows in its window. Outliers do not
reduce the precision of later rows, and recomputing part of the history gives bit-identical results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.columns import quote

# Maximum sub-blocks per block. With this fan-in, three levels cover a year of trading days.
FAN_IN = 7


class RollingAggregate(NamedTuple):
    """The 'sum', 'mean', 'max' or sample 'stddev' of the last ``rows`` values of a non-null column."""

    statistic: str
    column: str
    rows: int


def with_rolling_aggregates(
    df: DataFrame, window: WindowSpec, aggregates: Mapping[str, RollingAggregate]
) -> DataFrame:
    """Add one double column per rolling aggregate. All share one shuffle, one sort and any common blocks."""
    blocks = _BlockAggregates()
    output_exprs = [
        f"{blocks.statistic(aggregate)} AS {quote(name)}"
        for name, aggregate in aggregates.items()
    ]
    result_df = df
    for level in sorted(blocks.fetches):
        window_exprs = [
            F.expr(sql).over(window).alias(name)
            for sql, name in blocks.fetches[level].items()
        ]
        block_exprs = [
            f"{sql} AS {name}" for sql, name in blocks.summaries[level].items()
        ]
        result_df = result_df.select("*", *window_exprs).selectExpr("*", *block_exprs)
    return result_df.selectExpr(*map(quote, df.columns), *output_exprs)


def _decompose_window(n: int) -> tuple[int, list[tuple[int, int]]]:
    """Return the level of an ``n``-row block and the (lag offset, size) of each of its sub-blocks."""
    level, width = 0, 1
    while width * FAN_IN < n:
        level, width = level + 1, width * FAN_IN
    return level, [(offset, min(width, n - offset)) for offset in range(0, n, width)]


class _BlockAggregates:
    """Intermediate columns for rolling aggregates, by level. Each method returns SQL that references them."""

    def __init__(self) -> None:
        self.fetches: dict[int, dict[str, str]] = defaultdict(
            dict, {0: {"row_number()": "_row"}}
        )
        self.summaries: dict[int, dict[str, str]] = defaultdict(dict)

    def statistic(self, aggregate: RollingAggregate) -> str:
        value = f"double({quote(aggregate.column)})"
        n = aggregate.rows
        if n < 1:
            raise ValueError("a span has at least one row")
        count = f"least(_row, {n})"
        match aggregate.statistic:
            case "sum":
                return self._sum(value, n)
            case "mean":
                return f"{self._sum(value, n)} / {count}"
            case "max":
                return self._max(value, n)
            case "stddev":
                sum_dev, sum_sq = self._deviations(value, n)
                return f"sqrt(try_divide({sum_sq} - {sum_dev} * {sum_dev} / {count}, {count} - 1))"
        raise ValueError(f"unknown statistic {aggregate.statistic!r}")

    def _sum(self, value: str, n: int) -> str:
        if n == 1:
            return value
        level, sub_blocks = _decompose_window(n)
        partials = [
            self._earlier(level, self._sum(value, size), offset)
            for offset, size in sub_blocks
        ]
        return self._total(level, partials)

    def _max(self, value: str, n: int) -> str:
        if n == 1:
            return value
        level, sub_blocks = _decompose_window(n)
        partials = [
            self._earlier(level, self._max(value, size), offset)
            for offset, size in sub_blocks
        ]
        return self._summary(level, f"greatest({', '.join(partials)})")

    def _deviations(self, value: str, n: int) -> tuple[str, str]:
        """Return SQL for the sum and the sum of squares of a block's deviations from its latest value.

        Shifting by a value inside the block keeps both sums small, and exactly 0 for a constant series.
        """
        if n == 1:
            return "0D", "0D"
        level, sub_blocks = _decompose_window(n)
        dev_terms, sq_terms = [], []
        for offset, size in sub_blocks:
            delta = f"({self._earlier(level, value, offset)} - {value})"
            if size == 1:
                dev_terms.append(delta)
                sq_terms.append(f"pow({delta}, 2)")
            else:
                count = f"least(_row - {offset}, {size})"
                sum_dev, sum_sq = (
                    self._earlier(level, sql, offset)
                    for sql in self._deviations(value, size)
                )
                dev_terms.append(f"{sum_dev} + {count} * {delta}")
                sq_terms.append(
                    f"{sum_sq} + {delta} * (2 * {sum_dev} + {count} * {delta})"
                )
        return self._total(level, dev_terms), self._total(level, sq_terms)

    def _earlier(self, level: int, sql: str, offset: int) -> str:
        aliases = self.fetches[level]
        return (
            aliases.setdefault(f"lag({sql}, {offset})", f"_lag_{level}_{len(aliases)}")
            if offset
            else sql
        )

    def _total(self, level: int, partials: list[str]) -> str:
        """Sum the partial aggregates. Sub-blocks before the start of the series are null and count as 0."""
        return self._summary(
            level, " + ".join(f"coalesce({partial}, 0D)" for partial in partials)
        )

    def _summary(self, level: int, sql: str) -> str:
        aliases = self.summaries[level]
        return aliases.setdefault(sql, f"_block_{level}_{len(aliases)}")
