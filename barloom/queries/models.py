"""Queries that build the models individually, in a full build, or as part of the daily pipeline."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.jobs import build, loads
from barloom.jobs.build import build_models, check_models, count_model_rows
from barloom.jobs.daily import run_evening, run_evening_from_downloads
from barloom.operators.union import union_all
from barloom.plans import features, marts, staging
from barloom.quality.suite import Check, load_bundled_suite, run_checks
from barloom.queries.inputs import (
    read_daily_closes,
    read_staged_macro,
    read_staged_prices,
)
from barloom.session import run_concurrently
from barloom.sources.schemas import RAW_TABLES, read_input
from barloom.sources.warehouse import Warehouse, publish_view
from barloom.store.feature_store import FeatureStore
from barloom.store.views import PRICE_FEATURES

YEAR_END_EVENING = datetime(2024, 12, 31, 21)
DECEMBER_EVENINGS = (datetime(2024, 12, 20, 21), YEAR_END_EVENING)
VIEW_SIZES = "monitoring.view_sizes"


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of typed, valid price rows."""
    return publish_view("staging.stg_prices", read_staged_prices(spark, data_dir))


def stg_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of companies with normalized labels and parsed numeric fields."""
    return publish_view(
        "staging.stg_companies",
        staging.stg_companies(read_input(spark, data_dir, "company_info")),
    )


def stg_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of macro observations with a non-null date and value."""
    return publish_view("staging.stg_macro", read_staged_macro(spark, data_dir))


def dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension. Duplicate tickers are retained and reported as a warning."""
    warehouse = Warehouse.scratch(spark)
    companies = warehouse.store(
        "mart.dim_companies", marts.dim_companies(stg_companies(spark, data_dir))
    )
    uniqueness_check = Check(
        "dim_companies", "unique", {"column": "ticker"}, severity="warn"
    )
    run_checks(
        {"dim_companies": companies}, [uniqueness_check], keep_failures_in=warehouse
    )
    return companies


def fct_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of one bar per ticker and trading day, enriched with the sector."""
    df = marts.fct_daily_prices(
        read_staged_prices(spark, data_dir), read_input(spark, data_dir, "company_info")
    )
    return Warehouse.scratch(spark).store("mart.fct_daily_prices", df)


def fct_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of log returns over 1, 5 and 21 bars."""
    return Warehouse.scratch(spark).store(
        "mart.fct_returns", marts.fct_returns(read_daily_closes(spark, data_dir))
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table of 14 technical, sector and macro features per ticker and trading day."""
    df = features.build_features_from_raw(
        *(read_input(spark, data_dir, name) for name in RAW_TABLES)
    )
    return Warehouse.scratch(spark).store(PRICE_FEATURES.table, df)


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven models and report each model's layer, materialization and row count."""
    return count_model_rows(build_models(Warehouse.scratch(spark).import_raw(data_dir)))


def run_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging and mart models and report failure counts for their 17 data quality checks."""
    checked_relations = {check.relation for check in load_bundled_suite("models")}
    models = build_models(
        Warehouse.scratch(spark).import_raw(data_dir), checked_relations
    )
    return (
        check_models(models)
        .to_frame(spark)
        .select(
            F.col("relation").alias("model"),
            F.col("kind").alias("check_name"),
            F.col("column").alias("column_name"),
            "n_failures",
            F.when(F.col("status") == "pass", "pass").otherwise("fail").alias("status"),
        )
    )


def daily_run(
    spark: SparkSession, data_dir: str, end: datetime = YEAR_END_EVENING
) -> DataFrame:
    """Run the full daily pipeline and return each ticker's latest features as of ``end``."""
    warehouse = Warehouse.scratch(spark).import_raw(data_dir)
    landing_tables = ("stock_prices_stage", "macro_payloads", "company_payloads")
    run_evening(
        warehouse, *(read_input(spark, data_dir, name) for name in landing_tables), end
    )
    return (
        FeatureStore(warehouse)
        .latest_table(PRICE_FEATURES.name)
        .read()
        .drop("materialized_at")
    )


def daily_run_from_files(
    spark: SparkSession,
    data_dir: str,
    end_times: Sequence[datetime] = DECEMBER_EVENINGS,
) -> DataFrame:
    """Run the daily pipeline on the files and API responses fetched by each end time and return the latest features."""
    warehouse = Warehouse.scratch(spark).import_raw(data_dir)
    landing_dfs = [
        read_input(spark, data_dir, name)
        for name in ("price_files", "macro_payloads", "company_payloads")
    ]
    for end in end_times:
        run_evening_from_downloads(warehouse, *landing_dfs, end)
    return FeatureStore(warehouse).latest_table(PRICE_FEATURES.name).read()


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and profile them from another session before and after loading, without a rebuild."""
    warehouse = Warehouse.scratch(spark).import_raw(data_dir)
    reader_session = spark.newSession()
    views = build.publish_staging_views(
        warehouse, schema_prefix=f"scratch_{uuid.uuid4().hex}_"
    )
    stats_table = Warehouse(reader_session, warehouse.root).table(VIEW_SIZES)
    stats_table.append(_compute_view_stats(reader_session, views, "before"))
    run_concurrently(
        spark,
        lambda: loads.load_price_files(
            warehouse, read_input(spark, data_dir, "price_files")
        ),
        lambda: loads.load_macro(
            warehouse, read_input(spark, data_dir, "macro_payloads")
        ),
        lambda: loads.load_companies(
            warehouse, read_input(spark, data_dir, "company_payloads")
        ),
    )
    stats_table.append(_compute_view_stats(reader_session, views, "after"))
    return warehouse.read(VIEW_SIZES)


def _compute_view_stats(
    reader_session: SparkSession, views: Mapping[str, str], phase: str
) -> DataFrame:
    def summarize_view(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("view_name"),
            F.lit(phase).alias("moment"),
            F.count("*").alias("n_rows"),
            F.count_distinct("ticker" if "ticker" in df.columns else "series_id").alias(
                "n_keys"
            ),
            F.max("date" if "date" in df.columns else F.lit(None).cast("date")).alias(
                "newest_date"
            ),
        )

    return union_all(
        [
            summarize_view(name, reader_session.table(view))
            for name, view in views.items()
        ]
    )
