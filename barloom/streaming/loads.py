"""Micro-batch handlers for the load jobs."""

from __future__ import annotations

from barloom.jobs import loads
from barloom.plans.deliveries import has_valid_key
from barloom.session import run_concurrently
from barloom.sources.price_files import parse_price_files, get_rejected_price_files
from barloom.sources.warehouse import Warehouse
from barloom.streaming.runner import MicroBatch

REJECTED_PRICES = "rejects.streamed_prices"


def stage_price_files(warehouse: Warehouse, batch: MicroBatch) -> loads.LoadReport:
    """Append the bars from new price files to the staging table, and record the rejected files."""
    skipped, rows_written = run_concurrently(
        warehouse.spark,
        lambda: loads.record_rejects(
            warehouse, "price_files", get_rejected_price_files(batch.rows)
        ),
        lambda: batch.append_to(
            warehouse.table(loads.FILE_STAGE), parse_price_files(batch.rows)
        ),
    )
    return loads.report_load(loads.FILE_STAGE, rows_written, skipped)


def load_price_files(warehouse: Warehouse, batch: MicroBatch) -> loads.LoadReport:
    """Stage new price files, then merge all pending staged rows into the raw prices table."""
    staging_report = stage_price_files(warehouse, batch)
    return loads.report_load(
        loads.RAW_PRICES, loads.merge_file_stage(warehouse), staging_report.skipped
    )


def merge_prices(warehouse: Warehouse, batch: MicroBatch) -> loads.LoadReport:
    """Merge incoming bars into the raw prices table, and write rows with invalid keys to the rejects table."""
    rows_rejected, rows_written = run_concurrently(
        warehouse.spark,
        lambda: batch.append_to(
            warehouse.table(REJECTED_PRICES), batch.rows.filter(~has_valid_key())
        ),
        lambda: loads.merge_deliveries(warehouse, batch.rows),
    )
    return loads.report_load(loads.RAW_PRICES, rows_written, {"bad_key": rows_rejected})


def merge_macro(warehouse: Warehouse, batch: MicroBatch) -> loads.LoadReport:
    """Merge macro payloads into the raw indicators table."""
    return loads.load_macro(warehouse, batch.rows)


def merge_companies(warehouse: Warehouse, batch: MicroBatch) -> loads.LoadReport:
    """Merge company payloads into the raw companies table."""
    return loads.load_companies(warehouse, batch.rows)
