"""Tests for the model build, daily run and feature table maintenance, checked against reference features."""

import pytest

from barloom.jobs import build
from barloom.jobs.daily import run_evening
from barloom.queries import models
from tests import awkward
from tests.compare import assert_rows
from tests.samples import (
    parse_timestamp,
    make_company,
    generate_random_walk,
    generate_weekdays,
)

DAYS = generate_weekdays("2022-06-01", 660)
STORED_DAYS, NEW_DAYS = DAYS[:-10], DAYS[-10:]
EVENING = parse_timestamp("2024-12-31 21:00")


def month_range(first, last):
    return {period for period in range(first, last + 1) if 1 <= period % 100 <= 12}


def test_built_and_published_models_match_queries_with_unicode_sectors(
    spark, warehouse, tmp_path
):
    companies = [
        make_company(ticker, sector)
        for ticker, sector in (("U1", "BİLİŞİM"), ("U2", "ßeta"), ("U3", "BİLİŞİM"))
    ]
    prices = [
        row
        for ticker, *_ in companies
        for row in generate_random_walk(ticker, DAYS[:9])
    ]
    extra_rows = {"company_info": companies, "stock_prices": prices}
    tables = {
        name: [*rows, *extra_rows.get(name, ())]
        for name, rows in awkward.TABLES.items()
    }
    data_dir = str(awkward.write_tables(tmp_path / "data", tables))
    built_models = build.build_models(warehouse.import_raw(data_dir))
    for name, df in built_models.items():
        assert_rows(df, getattr(models, name)(spark, data_dir))

    views = build.publish_staging_views(warehouse, "unicode_")
    assert build.publish_staging_views(warehouse, "unicode_") == views
    for name, view in views.items():
        published_df = spark.newSession().table(view)
        assert published_df.dtypes == built_models[name].dtypes
        assert_rows(published_df, built_models[name])
    with pytest.raises(ValueError, match="already published"):
        build.publish_staging_views(warehouse, "other_")
