"""Queries that apply a load to a raw table from the data directory and return the merged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import loads
from barloom.sources.schemas import read_input
from barloom.sources.warehouse import Warehouse


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded price files and return the raw prices table."""
    warehouse = Warehouse.scratch(spark).import_raw(data_dir, ["stock_prices"])
    loads.load_price_files(warehouse, read_input(spark, data_dir, "price_files"))
    return warehouse.read(loads.RAW_PRICES)


def merge_staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged record for each bar and return the raw prices table."""
    warehouse = Warehouse.scratch(spark).import_raw(data_dir, ["stock_prices"])
    loads.merge_price_stage(
        warehouse, read_input(spark, data_dir, "stock_prices_stage")
    )
    return warehouse.read(loads.RAW_PRICES)


def ingest_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each macro payload's latest observations and return the raw indicators table."""
    warehouse = Warehouse.scratch(spark).import_raw(data_dir, ["economic_indicators"])
    loads.load_macro(warehouse, read_input(spark, data_dir, "macro_payloads"))
    return warehouse.read(loads.RAW_MACRO)


def ingest_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid API response for each company and return the raw companies table."""
    warehouse = Warehouse.scratch(spark).import_raw(data_dir, ["company_info"])
    loads.load_companies(warehouse, read_input(spark, data_dir, "company_payloads"))
    return warehouse.read(loads.RAW_COMPANIES)


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected downloads with their rejection reasons so that they can be refetched."""
    landing_dfs = (
        read_input(spark, data_dir, name)
        for name in ("price_files", "macro_payloads", "company_payloads")
    )
    return loads.list_landing_rejects(Warehouse.scratch(spark), *landing_dfs)
