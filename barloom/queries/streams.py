"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.plans.indicators import compute_ticker_indicators
from barloom.queries.inputs import read_daily_closes
from barloom.sources.schemas import get_input_path
from barloom.sources.warehouse import Warehouse
from barloom.store.feature_store import FeatureStore
from barloom.streaming import jobs
from barloom.streaming.features import DEFAULT_FEATURE_REFS


def _run_stream_to_completion(
    job: jobs.StreamJob, warehouse: Warehouse, data_dir: str
) -> DataFrame:
    job.start(warehouse, get_input_path(data_dir, job.reads)).awaitTermination()
    return warehouse.read(job.writes)


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming price files into staged bars, processing each file exactly once."""
    return _run_stream_to_completion(
        jobs.PRICE_FILES, Warehouse.scratch(spark), data_dir
    )


def stream_ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming price files and upsert them into the raw prices. Older files never overwrite newer data."""
    return _run_stream_to_completion(
        jobs.PRICE_LOAD,
        Warehouse.scratch(spark).import_raw(data_dir, ["stock_prices"]),
        data_dir,
    )


def stream_merge_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming staged bars into the raw prices. Late-arriving records never overwrite newer ones."""
    return _run_stream_to_completion(
        jobs.PRICES,
        Warehouse.scratch(spark).import_raw(data_dir, ["stock_prices"]),
        data_dir,
    )


def stream_merge_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming macro payloads into the raw indicators."""
    return _run_stream_to_completion(
        jobs.MACRO,
        Warehouse.scratch(spark).import_raw(data_dir, ["economic_indicators"]),
        data_dir,
    )


def stream_merge_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid incoming company payloads into the raw company table."""
    return _run_stream_to_completion(
        jobs.COMPANIES,
        Warehouse.scratch(spark).import_raw(data_dir, ["company_info"]),
        data_dir,
    )


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain indicators for each ticker's latest bar, accounting for late-arriving bars and corrections."""
    return _run_stream_to_completion(
        jobs.LIVE_INDICATORS, Warehouse.scratch(spark), data_dir
    )


def stream_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time feature lookup for each incoming request."""
    warehouse = Warehouse.scratch(spark)
    (view,) = FeatureStore(warehouse).resolve(DEFAULT_FEATURE_REFS)
    warehouse.table(view.table).replace(
        view.project(compute_ticker_indicators(read_daily_closes(spark, data_dir)))
    )
    responses = _run_stream_to_completion(jobs.REQUESTS, warehouse, data_dir)
    return responses.withColumnRenamed("price_features__date", "feature_date")


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid ingested bars per day, quarantining the invalid ones."""
    return _run_stream_to_completion(
        jobs.LOAD_QUALITY, Warehouse.scratch(spark), data_dir
    )


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenfold price jumps in the ingested bars that no correction has resolved."""
    return _run_stream_to_completion(
        jobs.JUMP_ALERTS, Warehouse.scratch(spark), data_dir
    )
