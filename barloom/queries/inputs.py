"""Readers for the cleaned inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.plans.marts import daily_closes
from barloom.plans.staging import stg_macro, stg_prices
from barloom.sources.schemas import read_input


def read_staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid price rows from ``data_dir`` without deduplicating them."""
    return stg_prices(read_input(spark, data_dir, "stock_prices"))


def read_staged_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid macro observations from ``data_dir``."""
    return stg_macro(read_input(spark, data_dir, "economic_indicators"))


def read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read closing prices, deduplicated by ticker and trading day."""
    return daily_closes(read_staged_prices(spark, data_dir))
