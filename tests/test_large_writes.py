"""Tests that large tables are written without an extra shuffle and contain the same rows as small-table writes."""

from pathlib import Path

import pytest

from barloom.jobs.build import build_models
from barloom.operators.sizing import TASK_ROWS_SETTING
from barloom.operators.upsert import MergeRule
from barloom.sources.tables import CODEC_SETTING
from tests.compare import assert_rows
from tests.samples import generate_random_walk, generate_weekdays

PRICES = [
    row
    for i in range(12)
    for row in generate_random_walk(f"T{i}", generate_weekdays("2024-01-01", 20))
]


@pytest.fixture
def large(spark, warehouse, frame):
    """Yield a warehouse with one month of prices and a task row limit low enough to need more tasks than cores."""
    for name, rows in {
        "stock_prices": PRICES,
        "company_info": [],
        "economic_indicators": [],
    }.items():
        warehouse.store(f"raw.{name}", frame(name, rows))
    spark.conf.set(
        TASK_ROWS_SETTING,
        max(1, len(PRICES) // (spark.sparkContext.defaultParallelism + 1)),
    )
    yield warehouse
    spark.conf.unset(TASK_ROWS_SETTING)


def assert_multiple_files_in_one_dir(df):
    files = [Path(file) for file in df.inputFiles()]
    assert len(files) > len({file.parent for file in files}) == 1


def test_merge_does_not_shuffle_merged_rows(large, frame):
    table = large.table("raw.stock_prices")
    new_rows = list(generate_random_walk("NEW", generate_weekdays("2024-01-01", 3)))
    table.merge(frame("stock_prices", new_rows), MergeRule(["ticker", "date"]))
    assert_multiple_files_in_one_dir(table.read())
    assert_rows(table.read(), PRICES + new_rows)


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, warehouse):
    def write_and_get_codecs():
        return {
            file.split(".")[-2]
            for file in warehouse.store("numbers", spark.range(3)).inputFiles()
        }

    assert write_and_get_codecs() == {"zstd"}
    spark.conf.set(CODEC_SETTING, "snappy")
    try:
        assert write_and_get_codecs() == {"snappy"}
    finally:
        spark.conf.unset(CODEC_SETTING)
