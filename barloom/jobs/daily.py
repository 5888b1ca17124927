"""The daily pipeline: load raw data, build the models, then run checks and update the online store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import as_timestamp_ntz
from barloom.jobs.build import build_models, check_models
from barloom.jobs.loads import (
    LoadReport,
    load_companies,
    load_macro,
    load_new_price_files,
    merge_price_stage,
)
from barloom.quality.suite import SuiteReport
from barloom.session import run_concurrently
from barloom.sources.warehouse import Warehouse
from barloom.store.feature_store import FeatureStore
from barloom.store.views import PRICE_FEATURES


@dataclass(frozen=True)
class DailyReport:
    """A daily run's load reports, check results and number of rows written to the online store."""

    loads: Sequence[LoadReport]
    checks: SuiteReport
    materialized: int


def run_evening(
    warehouse: Warehouse,
    stage: DataFrame,
    macro_payloads: DataFrame,
    company_payloads: DataFrame,
    end: datetime,
) -> DailyReport:
    """Merge the day's source data, rebuild and check the models, and materialise the features up to ``end``.

    An exception aborts the remaining steps; failed checks are only reported. Every step commits atomically
    and is idempotent, so an interrupted run can be resumed by rerunning it.
    """
    return _run_pipeline(
        warehouse,
        lambda: merge_price_stage(warehouse, stage),
        macro_payloads,
        company_payloads,
        end,
    )


def run_evening_from_downloads(
    warehouse: Warehouse,
    price_files: DataFrame,
    macro_payloads: DataFrame,
    company_payloads: DataFrame,
    end: datetime,
) -> DailyReport:
    """Like :func:`run_evening`, but load price files directly. Data fetched after ``end`` is left for a later run."""
    in_window = F.col("fetched_at") <= as_timestamp_ntz(end)
    load_prices = partial(
        load_new_price_files, warehouse, price_files.filter(in_window)
    )
    return _run_pipeline(
        warehouse,
        load_prices,
        macro_payloads.filter(in_window),
        company_payloads.filter(in_window),
        end,
    )


def _run_pipeline(
    warehouse: Warehouse,
    load_prices: Callable[[], LoadReport],
    macro_payloads: DataFrame,
    company_payloads: DataFrame,
    end: datetime,
) -> DailyReport:
    load_reports = run_concurrently(
        warehouse.spark,
        load_prices,
        lambda: load_macro(warehouse, macro_payloads),
        lambda: load_companies(warehouse, company_payloads),
    )
    models = build_models(warehouse)
    check_report, n_materialized = run_concurrently(
        warehouse.spark,
        lambda: check_models(models),
        lambda: FeatureStore(warehouse).materialize(PRICE_FEATURES.name, end),
    )
    return DailyReport(load_reports, check_report, n_materialized)
