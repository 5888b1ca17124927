"""Exponential smoothing using only window functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Factor by which the number of summed terms grows at each level.
FAN_IN = 5
# Exclusive upper bound on lag offsets. No window partition has this many rows.
MAX_LAG = 2**31


class Recurrence(NamedTuple):
    """The linear recurrence y(0) = term(0), y(t) = decay * y(t - 1) + term(t). ``term`` must not be null."""

    decay: float
    term: Column


def exponential_average(value: Column, step: Column, alpha: float) -> Recurrence:
    """Build an exponential moving average with smoothing factor ``alpha``, seeded with the first value."""
    return Recurrence(1 - alpha, F.when(step == 0, value).otherwise(value * alpha))


def with_recurrences(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    recurrences: Mapping[str, Recurrence],
    order_by: str | None = None,
) -> DataFrame:
    """Add one column per recurrence. ``step_col`` must number each key's rows consecutively from 0.

    Unrolled, y(t) is the sum of decay**k * term(t - k). The first level sums each row's last few terms. Each later
    level uses ``lag`` to add the decayed sums of the preceding blocks, until the decay over one block underflows a
    double. The result therefore covers the full history, and all levels and recurrences share one sort.

    Args:
        order_by: Column with the same ordering as ``step_col``. An existing sort on this column is reused.
    """
    if not all(0 < recurrence.decay < 1 for recurrence in recurrences.values()):
        raise ValueError("a decay must lie strictly between 0 and 1")
    window = Window.partitionBy(*keys).orderBy(order_by or step_col)

    def add_lagged_sums(name: str, decay: float, stride: int) -> Column:
        offsets = [
            offset
            for offset in range(stride, min(FAN_IN * stride, MAX_LAG), stride)
            if decay**offset
        ]
        return sum(
            (
                F.lag(name, offset, 0.0).over(window) * decay**offset
                for offset in offsets
            ),
            F.col(name),
        )

    df = df.withColumns(
        {
            name: recurrence.term.cast("double")
            for name, recurrence in recurrences.items()
        }
    )
    stride = 1
    while decays := {
        name: recurrence.decay
        for name, recurrence in recurrences.items()
        if recurrence.decay**stride
    }:
        df = df.withColumns(
            {
                name: add_lagged_sums(name, decay, stride)
                for name, decay in decays.items()
            }
        )
        stride *= FAN_IN
    return df
