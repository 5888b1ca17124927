"""Queries that deduplicate, pivot, union and generate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.dates import add_days, period_start
from barloom.operators import generate
from barloom.operators.dedupe import max_row_per_key
from barloom.operators.lookup import column_values, top_values, value_sets
from barloom.operators.projection import group_by_first, nullify_empty, star
from barloom.operators.reshape import pivot_columns, unpivot, pivot_max
from barloom.operators.skew import left_join
from barloom.operators.union import union_relations
from barloom.plans.marts import BAR_KEY, BAR_RANKING
from barloom.sources.macro_payloads import (
    OBSERVATION_ORDER_COLUMNS,
    explode_observations,
    parse_macro_payloads,
)
from barloom.sources.schemas import has_input, read_with_inferred_schema, read_input


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged bars, keeping the most recently ingested full row per key."""
    staged_prices = read_input(spark, data_dir, "stock_prices_stage")
    return max_row_per_key(staged_prices, BAR_KEY, ["ingested_at", *BAR_RANKING])


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per market segment, pivoted on the regions found in the data."""
    customers, nations, regions = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("customer", "nation", "region")
    )
    region_names = sorted(
        column_values(regions, "r_name", where=F.col("r_name").isNotNull())
    )
    return (
        customers.groupBy("c_mktsegment", "c_nationkey")
        .agg(F.count("*").alias("n_customers"))
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left")
        .groupBy("c_mktsegment")
        .agg(*pivot_columns("r_name", region_names, then="n_customers"))
    )


def pivot_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tickers per sector whose industry matches each of three ILIKE patterns."""
    count_columns = pivot_columns(
        "industry",
        ["%services%", "children's toys", "3d%"],
        compare=lambda industry, pattern: industry.ilike(pattern),
        aggregate=F.count_distinct,
        then="ticker",
        otherwise=None,
        prefix="n_",
        suffix="_tickers",
    )
    return (
        read_input(spark, data_dir, "company_info")
        .groupBy(F.upper("sector").alias("sector"))
        .agg(*count_columns)
    )


def pivot_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the downloaded macro series to one row per date and one column per lowercase series ID.

    Includes all observations from all payloads. Each cell holds the most recently fetched value, or null.
    """
    payloads = read_input(spark, data_dir, "macro_payloads")
    observations = explode_observations(parse_macro_payloads(payloads))
    latest_observations = max_row_per_key(
        observations, ["series_id", "date"], OBSERVATION_ORDER_COLUMNS
    )
    return pivot_max(
        latest_observations,
        ["date"],
        "series_id",
        "value",
        sorted(column_values(payloads, "series_id")),
    )


def unpivot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw prices to long format: one row each for a bar's high, low, close and volume."""
    prices = read_input(spark, data_dir, "stock_prices")
    return unpivot(prices, keep=["ticker", "date"], remove=["open"], cast_to="double")


def unpivot_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sites to one row per site and column, casting values to strings."""
    sites = read_with_inferred_schema(spark, data_dir, "company_sites")
    return unpivot(
        sites,
        keep=["site_id"],
        remove=["lat", "lon"],
        field_name="prop",
        value_name="val",
    )


def stacked_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw prices, staged prices and indicators with non-null dates, tagging each row with its source."""
    table_names = ("stock_prices", "stock_prices_stage", "economic_indicators")
    return union_relations(
        {name: read_input(spark, data_dir, name) for name in table_names},
        exclude=["open", "high", "low"],
        types={"volume": "double"},
        where=F.col("date").isNotNull(),
    )


def star_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sites to the raw company columns, deriving both column lists from the schemas."""
    sites, companies = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("company_sites", "company_info")
    )
    site_columns = star(sites, ["url", "lat", "lon"])
    company_columns = star(
        companies, ["ticker", "description"], prefix="company_", suffix="_raw"
    )
    return left_join(
        sites.select(*site_columns),
        companies.select("ticker", *company_columns),
        ["ticker"],
    )


def staff_by_site_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites and sum staff per company and site type, deriving the grouping columns from the schema."""
    sites = read_with_inferred_schema(spark, data_dir, "company_sites")
    group_columns = star(sites, ["site_id", "url", "lat", "lon", "staff"])
    grouped = group_by_first(sites.select(*group_columns, "staff"), len(group_columns))
    return grouped.agg(F.count("*").alias("n_sites"), F.sum("staff").alias("staff"))


def nullcheck_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites with empty strings replaced by null."""
    return nullify_empty(read_with_inferred_schema(spark, data_dir, "company_sites"))


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the integers from 1 to the staging table's row count."""
    return generate.generate_series(
        spark, read_input(spark, data_dir, "stock_prices_stage").count()
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature requests per hour over full days from the first request to the last, filling gaps with 0."""
    event_time = F.col("event_timestamp")
    requests = read_input(spark, data_dir, "entity_rows").filter(event_time.isNotNull())
    counts = requests.groupBy(period_start("hour", event_time).alias("date_hour")).agg(
        F.count("*").alias("n_requests")
    )
    min_date, max_date = requests.agg(
        F.min(event_time).cast("date"), F.max(event_time).cast("date")
    ).first()
    if min_date is None:
        return counts
    hourly_spine = generate.date_spine(spark, "hour", min_date, add_days(max_date, 1))
    return hourly_spine.join(counts, "date_hour", "left").fillna({"n_requests": 0})


def top_column_values(
    spark: SparkSession, data_dir: str, default: Sequence[str] | None = None
) -> DataFrame:
    """Return the 20 tickers with the most feature requests.

    If the requests table is missing, fall back to the ``default`` tickers, or raise if ``default`` is None.
    """
    if default is not None and not has_input(spark, data_dir, "entity_rows"):
        records = [
            {"position": n, "ticker": ticker, "n_rows": 0}
            for n, ticker in enumerate(default, 1)
        ]
        return generate.literal_table(
            spark, records, "position int, ticker string, n_rows bigint"
        )
    requests = read_input(spark, data_dir, "entity_rows")
    top_tickers = top_values(
        requests, "ticker", 20, where=F.col("event_timestamp").isNotNull()
    )
    return top_tickers.toDF("position", "ticker", "n_rows")


def column_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sectors and industries as arrays for use in pivots and accepted-value checks."""
    return value_sets(
        read_input(spark, data_dir, "company_info"), ["sector", "industry"]
    )
