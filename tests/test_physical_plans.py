"""Tests for physical plan properties that affect scalability."""

import re
from datetime import timedelta

import pytest

from barloom.operators.asof import asof_join
from barloom.operators.upsert import MergeRule, upsert
from barloom.plans.deliveries import PRICE_MERGE, staged_price_changes
from barloom.plans.features import build_features_from_raw
from barloom.plans.indicators import (
    exponential_macd,
    smoothed_rsi,
    compute_ticker_indicators,
)
from barloom.queries import checks, shapes
from barloom.queries.inputs import read_daily_closes, read_staged_macro
from barloom.sources.schemas import RAW_TABLES, read_input
from tests.compare import get_physical_plan


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


def get_shuffle_keys(plan):
    """Return the partitioning keys of each hash shuffle in the plan."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def test_bars_use_filter_pushdown_and_partial_aggregation_before_ticker_shuffle(
    spark, folder
):
    plan = get_physical_plan(checks.check_close_jumps(spark, folder))
    assert (
        "ReadSchema: struct<ticker:string,date:string,close:double,volume:bigint>"
        in plan
    )
    assert "GreaterThan(close,0.0)" in plan
    assert "partial_max(close" in plan
    assert get_shuffle_keys(plan) == ["ticker", "ticker, date"]


def test_indicators_share_one_sort_and_unused_windows_are_pruned(spark, folder):
    indicators_df = compute_ticker_indicators(read_daily_closes(spark, folder))
    assert get_physical_plan(indicators_df).count("Sort [") == 1
    assert get_physical_plan(indicators_df.select("return_1d")).count("Window [") == 1


@pytest.mark.usefixtures("at_any_size")
def test_feature_plan_avoids_single_partition_cross_joins_and_python_udfs(
    spark, folder
):
    plan = get_physical_plan(
        build_features_from_raw(
            *(read_input(spark, folder, name) for name in RAW_TABLES)
        )
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


def test_sector_means_and_ticker_features_reuse_bars_exchange(spark, folder):
    features_df = build_features_from_raw(
        *(read_input(spark, folder, name) for name in RAW_TABLES)
    )
    features_df.collect()
    assert re.search(
        r"ReusedExchange \[.*close.*Exchange hashpartitioning\(ticker#\d+, 8",
        get_physical_plan(features_df),
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(spark, folder):
    plan = get_physical_plan(shapes.deduplicate_latest(spark, folder))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_small_upsert_avoids_sort_merge_join(spark, folder):
    target_df = read_input(spark, folder, "stock_prices")
    assert "SortMergeJoin" not in get_physical_plan(
        upsert(target_df, target_df.limit(1), MergeRule(["ticker", "date"]))
    )


def test_large_upsert_without_hot_keys_shuffles_each_side_once(spark, folder):
    target_df, staged_df = (
        read_input(spark, folder, name)
        for name in ("stock_prices", "stock_prices_stage")
    )
    merged_df = upsert(
        target_df, staged_price_changes(staged_df), PRICE_MERGE, changes_bytes=1 << 40
    )
    assert get_shuffle_keys(get_physical_plan(merged_df)) == ["ticker, date"] * 2


def test_asof_join_shuffles_requests_at_most_once(spark, folder):
    requests_df = read_input(spark, folder, "entity_rows")
    macro_df = read_staged_macro(spark, folder)

    def get_asof_shuffle_keys(history_df, keys):
        return get_shuffle_keys(
            get_physical_plan(
                asof_join(
                    requests_df,
                    history_df,
                    keys,
                    "event_timestamp",
                    "date",
                    timedelta(30),
                )
            )
        )

    assert (
        len(
            get_asof_shuffle_keys(
                macro_df.withColumnRenamed("series_id", "ticker"), ["ticker"]
            )
        )
        == 1
    )
    assert get_asof_shuffle_keys(macro_df, []) == ["_slot"]


@pytest.mark.parametrize(
    "query",
    [shapes.unpivot_bars, checks.check_accepted_range, checks.check_at_least_one],
)
def test_multiple_columns_or_rules_share_one_scan(spark, folder, query):
    assert get_physical_plan(query(spark, folder)).count("FileScan") == 1


def test_json_payload_is_parsed_once(spark, folder):
    assert (
        get_physical_plan(checks.check_columns_equal(spark, folder)).count("from_json(")
        == 1
    )


@pytest.mark.parametrize("smoothed", [exponential_macd, smoothed_rsi])
def test_smoothed_indicators_sort_bars_once(spark, folder, smoothed):
    assert (
        get_physical_plan(smoothed(read_daily_closes(spark, folder))).count("Sort [")
        == 1
    )
