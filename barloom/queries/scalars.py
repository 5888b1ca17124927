"""Queries using scalar functions: dates, surrogate keys, arithmetic, distances, URLs and slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.dates import date_diff, parse_day, period_start, add_periods
from barloom.functions.numbers import (
    finite_or_null,
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from barloom.functions.text import slugify, surrogate_key
from barloom.functions.urls import url_host, url_parameter, url_path
from barloom.plans.sites import head_office_distances
from barloom.plans.staging import with_finite_prices
from barloom.sources.schemas import PRICE_COLUMNS, read_with_inferred_schema, read_input


def intervals_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing period's duration in calendar boundaries crossed, start month and review date."""
    duration_columns = [
        date_diff(part, "valid_from", "valid_to").alias(f"n_{part}s")
        for part in ("day", "month", "year")
    ]
    return read_with_inferred_schema(spark, data_dir, "listing_periods").select(
        "ticker",
        "valid_from",
        "valid_to",
        *duration_columns,
        period_start("month", "valid_from").cast("date").alias("start_month"),
        add_periods("month", 3, "valid_from").cast("date").alias("review_date"),
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic surrogate key per raw price row, plus a legacy key that treats null as ''."""
    keys = ["ticker", "date", "volume"]
    return read_input(spark, data_dir, "stock_prices").select(
        *keys,
        surrogate_key(keys).alias("surrogate_key"),
        surrogate_key(keys, null_text="").alias("legacy_key"),
    )


def safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums, ranges and ratios of the raw prices, handling nulls and division by zero."""
    high = F.col("high")
    low = F.col("low")
    close = F.col("close")
    return with_finite_prices(read_input(spark, data_dir, "stock_prices")).select(
        "ticker",
        "date",
        safe_add(PRICE_COLUMNS).alias("price_sum"),
        safe_subtract([high, low]).alias("day_range"),
        safe_divide(close - low, high - low).alias("range_position"),
        safe_divide(close, "volume").alias("close_per_share"),
    )


def width_bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly close price histogram: 20 buckets from 10 to 510, plus underflow, overflow and null."""
    closes = read_input(spark, data_dir, "stock_prices").select(
        F.year(parse_day("date")).alias("year"), finite_or_null("close").alias("close")
    )
    return (
        closes.filter(F.col("year").isNotNull())
        .groupBy("year", width_bucket("close", 10, 510, 20).alias("bucket"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
    )


def haversine_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's great-circle distance to its company's head office, in miles and kilometres."""
    return head_office_distances(
        read_with_inferred_schema(spark, data_dir, "company_sites")
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site's URL into host, path and UTM parameters."""
    return read_with_inferred_schema(spark, data_dir, "company_sites").select(
        "site_id",
        url_host("url").alias("url_host"),
        url_path("url").alias("url_path"),
        *(
            url_parameter("url", name).alias(name)
            for name in ("utm_source", "utm_medium")
        ),
    )


def slugify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry with its row count and a slug that is safe to use as a column name."""
    return (
        read_input(spark, data_dir, "company_info")
        .filter(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(slugify("industry").alias("slug"), F.count("*").alias("n_rows"))
    )
