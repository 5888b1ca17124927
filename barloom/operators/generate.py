"""Generate integer series, date spines and small literal tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.dates import (
    WHOLE_DAY_PARTS,
    date_diff,
    normalize_date_part,
    add_periods,
)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return the integers from 1 to ``upper_bound`` inclusive as ``generated_number``."""
    if upper_bound < 1:
        raise ValueError(f"the upper bound must be at least 1, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def intervals_between(
    spark: SparkSession, part: str, start: Column | date, end: Column | date
) -> int:
    """Count the period boundaries between two constant dates or timestamps."""
    return (
        spark.range(1, numPartitions=1).select(date_diff(part, start, end)).first()[0]
    )


def date_spine(
    spark: SparkSession, part: str, start: Column | date, end: Column | date
) -> DataFrame:
    """Return one ``date_<part>`` row per period from ``start`` up to, but excluding, the period of ``end``.

    The values are dates if ``start`` is a Python date and the step is whole days, otherwise timestamps.
    """
    part = normalize_date_part(part)
    n_periods = intervals_between(spark, part, start, end)
    if n_periods is None or n_periods < 1:
        raise ValueError(f"no {part} boundary lies between {start} and {end}")
    date_column = add_periods(part, F.col("id"), start)
    if (
        part in WHOLE_DAY_PARTS
        and isinstance(start, date)
        and not isinstance(start, datetime)
    ):
        date_column = date_column.cast("date")
    return spark.range(n_periods).select(date_column.alias(f"date_{part}"))


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from a few records. Unlike ``createDataFrame``, reading it starts no Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(list(records), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
