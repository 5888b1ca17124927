"""Data quality checks on the raw and landing tables. Unless noted otherwise, an empty result is a pass."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.union import union_relations
from barloom.plans.audits import close_jumps
from barloom.plans.staging import has_usable_values, stg_companies, with_finite_prices
from barloom.quality import checks, rules
from barloom.quality.suite import FAILURES_LAYER, Check, load_bundled_suite, run_checks
from barloom.queries.inputs import read_daily_closes, read_staged_prices
from barloom.queries.models import YEAR_END_EVENING
from barloom.sources.company_payloads import parse_company_payloads
from barloom.sources.schemas import (
    MEASURE_COLUMNS,
    read_with_inferred_schema,
    read_input,
)
from barloom.sources.warehouse import Warehouse

VENUES = ("NORTHBOARD", "HARBOUR", "MERIDIAN", "OPENFLOOR", "GREY")
PLACEHOLDERS = ("None", "-", "N/A")
MAX_VOLUME = 2_000_000_000

# Schema contract: the columns that downstream consumers expect in each raw table.
PUBLISHED_COLUMNS = {
    "stock_prices": (
        "ticker",
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "adj_close",
    ),
    "company_info": ("ticker", "sector", "industry", "market_cap", "pe_ratio"),
    "economic_indicators": ("series_id", "indicator", "date", "value"),
}


def _run_comparison(
    kind: str, df: DataFrame, other_df: DataFrame, **kwargs: object
) -> DataFrame:
    """Run a check that compares two tables, log its failure count and return its persisted output."""
    warehouse = Warehouse.scratch(df.sparkSession)
    check = Check("a", kind, {"other": "b", **kwargs}, name=kind)
    (result,) = run_checks(
        {"a": df, "b": other_df}, [check], keep_failures_in=warehouse
    ).results
    if result.error:
        raise result.error
    return warehouse.read(f"{FAILURES_LAYER}.{check.name}")


def check_close_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes more than ten times the previous close, which suggest unadjusted splits or feed errors."""
    return close_jumps(read_daily_closes(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw price rows with a null ticker, date or close, returning one row per null column."""
    required_cols = ("ticker", "date", "close")
    prices_df = read_input(spark, data_dir, "stock_prices")
    violations_df = rules.find_violations(
        prices_df, {name: rules.is_null(name) for name in required_cols}, "column_name"
    )
    return violations_df.select("column_name", *required_cols)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate company tickers after normalisation."""
    return checks.unique(
        stg_companies(read_input(spark, data_dir, "company_info")), "ticker"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing venues that are not in ``VENUES``."""
    return checks.accepted_values(
        read_with_inferred_schema(spark, data_dir, "listing_periods"), "venue", VENUES
    )


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders such as 'None' used instead of null in the company data."""
    columns = ["sector", "industry", "market_cap", "pe_ratio"]
    return checks.not_accepted_values(
        read_input(spark, data_dir, "company_info"), columns, PLACEHOLDERS
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingested bars with a non-positive close, an open outside the daily range or an out-of-range volume."""
    ranges = {
        "close_positive": {"column": "close", "min_value": 0, "inclusive": False},
        "open_within_day": {"column": "open", "min_value": "low", "max_value": "high"},
        "volume_range": {"column": "volume", "min_value": 0, "max_value": MAX_VOLUME},
    }
    stage_df = with_finite_prices(read_input(spark, data_dir, "stock_prices_stage"))
    violations_df = rules.find_violations(
        stage_df,
        {name: rules.out_of_range(**bounds) for name, bounds in ranges.items()},
    )
    values = [
        F.when(F.col("rule") == name, F.col(bounds["column"]))
        for name, bounds in ranges.items()
    ]
    return violations_df.select(
        "rule", "ticker", "date", "ingested_at", F.coalesce(*values).alias("value")
    )


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company text fields that are empty after trimming, and flag those that are also empty untrimmed."""
    text_cols = ("sector", "industry", "description")
    companies_df = read_input(spark, data_dir, "company_info")
    violations_df = rules.find_violations(
        companies_df,
        {name: rules.is_empty_string(name) for name in text_cols},
        "column_name",
    )
    untrimmed_flags = [
        F.when(F.col("column_name") == name, rules.is_empty_string(name, trim=False))
        for name in text_cols
    ]
    return violations_df.select(
        "ticker", "column_name", F.coalesce(*untrimmed_flags).alias("fails_untrimmed")
    )


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers where fewer than 99% of ingested bars have a non-null open."""
    stage_df = read_input(spark, data_dir, "stock_prices_stage")
    return checks.not_null_proportion(
        stage_df, "open", at_least=0.99, group_by=["ticker"]
    )


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers for which an OHLCV column is entirely null."""
    return checks.at_least_one(
        read_input(spark, data_dir, "stock_prices"),
        MEASURE_COLUMNS,
        group_by=["ticker"],
    )


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with a constant close, which suggests a stale feed."""
    return checks.not_constant(
        read_input(spark, data_dir, "stock_prices"), "close", group_by=["ticker"]
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (ticker, date) keys in the raw prices."""
    return checks.unique_combination(
        read_input(spark, data_dir, "stock_prices"), ["ticker", "date"]
    )


def check_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with positive volume whose close is outside the daily range."""
    traded_df = with_finite_prices(
        read_input(spark, data_dir, "stock_prices").filter("volume > 0")
    )
    failing_df = traded_df.filter(rules.is_false("low <= close AND close <= high"))
    return failing_df.select("ticker", "date", "low", "close", "high")


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing periods that are invalid or conflict with the ticker's next period, for each ``gaps`` setting."""
    bounds = ("valid_from", "valid_to")
    periods_df = checks.with_next_range(
        read_with_inferred_schema(spark, data_dir, "listing_periods"),
        *bounds,
        ["ticker"],
    )
    gap_rules = {
        gaps: checks.violates_range_order(*bounds, gaps, zero_length=gaps == "required")
        for gaps in checks.GAP_RULES
    }
    violations_df = rules.find_violations(periods_df, gap_rules, "gaps")
    return violations_df.select(
        "gaps", "ticker", *bounds, F.col("next_lower").alias("next_from")
    )


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in each ticker's listing period numbers."""
    periods_df = read_with_inferred_schema(spark, data_dir, "listing_periods")
    return checks.sequential_values(periods_df, "period_no", group_by=["ticker"])


def check_sequential_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a ticker's prices resume after a gap of at least one full calendar month."""
    months_df = read_staged_prices(spark, data_dir).select(
        "ticker", F.trunc("date", "month").alias("month")
    )
    return checks.sequential_values(
        months_df.distinct(), "month", part="month", group_by=["ticker"]
    )


def check_recency(
    spark: SparkSession, data_dir: str, now: datetime = YEAR_END_EVENING
) -> DataFrame:
    """Find tickers with no data ingested in the last 24 hours, and flag those also stale at date granularity."""
    stage_df = read_input(spark, data_dir, "stock_prices_stage")
    stale_df = checks.recency(
        stage_df, "ingested_at", "day", 1, group_by=["ticker"], now=now
    )
    return stale_df.withColumn(
        "fails_by_date",
        F.col("most_recent").cast("date") < F.col("threshold").cast("date"),
    )


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamped feature requests whose ticker matches no company with a non-null sector."""
    return checks.relationships(
        read_input(spark, data_dir, "entity_rows"),
        "ticker",
        read_input(spark, data_dir, "company_info"),
        "ticker",
        from_condition="event_timestamp IS NOT NULL",
        to_condition="sector IS NOT NULL",
    )


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose raw and clean row counts differ, with the count for each side that contains them."""
    raw_df = read_input(spark, data_dir, "stock_prices")
    clean_df = read_staged_prices(spark, data_dir)
    return checks.cardinality_equality(
        raw_df, "ticker", clean_df, "ticker", sides=("raw", "clean")
    )


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close and volume records present only in the raw prices (a) or only in the stage table (b)."""
    raw_df, stage_df = (
        read_input(spark, data_dir, name)
        for name in ("stock_prices", "stock_prices_stage")
    )
    return _run_comparison(
        "equality", raw_df, stage_df, columns=["ticker", "date", "close", "volume"]
    )


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price row count (a), the usable row count (b) and their difference for every date."""
    raw_df = read_input(spark, data_dir, "stock_prices")
    return _run_comparison(
        "equal_rowcount", raw_df, raw_df.filter(has_usable_values()), group_by=["date"]
    )


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stage table has fewer rows than the raw prices. Return every ticker; a delta of 0 is a pass."""
    raw_df, stage_df = (
        read_input(spark, data_dir, name)
        for name in ("stock_prices", "stock_prices_stage")
    )
    return _run_comparison("fewer_rows_than", stage_df, raw_df, group_by=["ticker"])


def check_columns_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company API responses whose ticker differs from the requested ticker."""
    responses_df = parse_company_payloads(
        read_input(spark, data_dir, "company_payloads")
    )
    mismatched_df = responses_df.filter(rules.differs("ticker", "requested"))
    return mismatched_df.selectExpr(
        "payload_id", "requested AS expected", "ticker AS actual"
    )


def check_column_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unexpected columns in each raw table."""
    mismatches_by_table = {
        name: checks.column_set(
            read_with_inferred_schema(spark, data_dir, name), columns
        )
        for name, columns in PUBLISHED_COLUMNS.items()
    }
    return union_relations(mismatches_by_table, source_column="table_name")


def check_suite_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw data suite, write failing rows to tables and return each check's failure count and status."""
    suite = load_bundled_suite("raw")
    relations = {
        name: read_with_inferred_schema(spark, data_dir, name)
        for name in {check.relation for check in suite}
    }
    report = run_checks(relations, suite, keep_failures_in=Warehouse.scratch(spark))
    return report.to_frame(spark).selectExpr(
        "name AS check_name", "n_failures", "status"
    )
