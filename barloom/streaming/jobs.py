"""Registry of streaming jobs, each with its source, micro-batch handler and target table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql.streaming import StreamingQuery

from barloom.jobs.loads import FILE_STAGE, RAW_COMPANIES, RAW_MACRO, RAW_PRICES
from barloom.sources.warehouse import Warehouse
from barloom.streaming import features, loads, monitors
from barloom.streaming.runner import MicroBatch, read_landing_stream, start_stream


@dataclass(frozen=True)
class StreamJob:
    """A job that streams the declared input table ``reads`` and updates the warehouse table ``writes``."""

    name: str
    reads: str
    apply: Callable[[Warehouse, MicroBatch], object]
    writes: str

    def start(
        self,
        warehouse: Warehouse,
        landing: str,
        every: str | None = None,
        **read_options: Any,
    ) -> StreamingQuery:
        """Start a query over the unprocessed files at ``landing``, read with ``read_landing_stream``."""
        stream = read_landing_stream(
            warehouse.spark, landing, self.reads, **read_options
        )
        return start_stream(warehouse, self.name, stream, self.apply, every)


PRICE_FILES = StreamJob(
    "price_files", "price_files", loads.stage_price_files, FILE_STAGE
)
PRICE_LOAD = StreamJob("price_load", "price_files", loads.load_price_files, RAW_PRICES)
PRICES = StreamJob("prices", "stock_prices_stage", loads.merge_prices, RAW_PRICES)
MACRO = StreamJob("macro", "macro_payloads", loads.merge_macro, RAW_MACRO)
COMPANIES = StreamJob(
    "companies", "company_payloads", loads.merge_companies, RAW_COMPANIES
)
LIVE_INDICATORS = StreamJob(
    "live_indicators",
    "stock_prices_stage",
    features.update_live_indicators,
    features.LIVE_INDICATORS,
)
REQUESTS = StreamJob(
    "requests", "entity_rows", features.answer_requests, features.ANSWERED_REQUESTS
)
LOAD_QUALITY = StreamJob(
    "load_quality",
    "stock_prices_stage",
    monitors.count_load_quality,
    monitors.LOAD_QUALITY,
)
JUMP_ALERTS = StreamJob(
    "jump_alerts",
    "stock_prices_stage",
    monitors.update_jump_alerts,
    monitors.JUMP_ALERTS,
)

_LOAD_JOBS = (PRICE_FILES, PRICE_LOAD, PRICES, MACRO, COMPANIES)
STREAM_JOBS = {
    job.name: job
    for job in (*_LOAD_JOBS, LIVE_INDICATORS, REQUESTS, LOAD_QUALITY, JUMP_ALERTS)
}
