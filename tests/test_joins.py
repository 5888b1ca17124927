"""Tests for salted joins, upserts and as-of joins, covering the small-table and large-table code paths."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barloom.operators.asof import asof_join
from barloom.operators.sizing import (
    TableSize,
    broadcast_if_small,
    compute_table_size,
    ensure_parallelism,
    settle,
)
from barloom.operators.skew import left_join, lookup_join, outer_join
from barloom.operators.upsert import MergeRule, upsert
from tests.compare import assert_rows, get_max_partition_rows, get_physical_plan
from tests.samples import parse_timestamp, day

MICROSECOND = timedelta(microseconds=1)
TIME_OFFSETS = (-MICROSECOND, timedelta(0), MICROSECOND)


def test_table_size_counts_bytes_of_strings_and_nested_values(frame):
    assert compute_table_size(
        frame("a string, b int", [("é" * 100, 1), (None, None)])
    ) == TableSize(2, 264)
    assert (
        compute_table_size(frame("a array<bigint>", [([1] * 100,), (None,)])).bytes
        > 800
    )
    assert settle(frame("a string"))[1] == 0


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, partitioned_df = (
        spark.range(1000 * cores, numPartitions=n) for n in (1, cores)
    )
    assert get_max_partition_rows(ensure_parallelism(single_partition_df, "id")) < 1200
    assert ensure_parallelism(partitioned_df, "id") is partitioned_df


def test_broadcasts_only_tables_measured_as_small(spark, request):
    def get_join_plan():
        return get_physical_plan(
            spark.range(10).join(broadcast_if_small(spark.range(5)), "id", "left")
        )

    assert "Broadcast" in get_join_plan()
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in get_join_plan()


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(frame, how):
    df = frame(
        "key int, n int",
        [(key, n) for n in range(20) for key in (1, 2, None)] + [(3, 0)],
    )
    lookup_df = frame(
        "key bigint, label string",
        [(1, "a"), (1, "b"), (3, "c"), (4, "d"), (None, "e")],
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("at_any_size")
def test_outer_join_keeps_unmatched_rows_once_in_hot_buckets(spark):
    df = spark.range(900, numPartitions=4).selectExpr(
        "nullif(id % 30, 0) AS key", "id AS n"
    )
    lookup_df = spark.range(40_000).selectExpr("nullif(id, 1) AS key", "-id AS label")
    assert_rows(outer_join(df, lookup_df, ["key"]), df.join(lookup_df, "key", "full"))


@pytest.mark.usefixtures("at_any_size")
def test_left_join_handles_hot_keys_on_either_side(spark):
    left_df = spark.range(40_000, numPartitions=4).selectExpr(
        "if(id < 20, id % 2, nullif(id, 20)) AS key", "id AS n"
    )
    right_df = spark.range(900, numPartitions=4).selectExpr(
        "nullif(id % 30, 0) AS key", "-id AS label"
    )
    assert_rows(
        left_join(left_df, right_df, ["key"]), left_df.join(right_df, "key", "left")
    )


def test_lookup_join_rejects_full_outer_join(frame):
    with pytest.raises(ValueError, match="full"):
        lookup_join(frame("key int"), frame("key int"), ["key"], "full")


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_distributed_across_partitions(spark, frame):
    skewed_df = spark.range(6400, numPartitions=32).selectExpr(
        "id * 0 AS key", "timestamp_ntz '2024-01-02' AS time"
    )
    single_row_df = frame("key bigint, since date, x int", [(0, day("2024-01-01"), 1)])
    assert (
        get_max_partition_rows(lookup_join(skewed_df, single_row_df, ["key"])) <= 2000
    )
    assert get_max_partition_rows(left_join(single_row_df, skewed_df, ["key"])) <= 2000
    assert (
        get_max_partition_rows(upsert(skewed_df, single_row_df, MergeRule(["key"])))
        <= 2000
    )
    assert (
        get_max_partition_rows(
            asof_join(
                skewed_df, single_row_df, ["key"], "time", "since", timedelta(days=1)
            )
        )
        <= 2000
    )


@pytest.mark.usefixtures("at_any_size")
def test_upsert_updates_all_matching_rows_and_inserts_new_keys(frame):
    target_df = frame(
        "key string, x int", [("a", 1), ("a", 2), ("a", 2), ("b", 3), (None, 4)]
    )
    changes_df = frame("key string, x int", [("a", None), ("c", 5)])
    expected = [("a", None)] * 3 + [("b", 3), (None, 4), ("c", 5)]
    merged_df = upsert(target_df, changes_df, MergeRule(["key"]))
    assert_rows(merged_df, expected)
    assert_rows(upsert(merged_df, changes_df, MergeRule(["key"])), expected)


def test_upsert_updates_selected_columns_only_from_newer_rows(frame):
    schema = "key string, label string, x int, version int"
    target_df = frame(
        schema, [("a", "old", 1, 5), ("b", "old", 1, 5), ("c", "old", 1, None)]
    )
    changes_df = frame(
        schema,
        [
            ("a", "new", 2, 6),
            ("b", "new", 2, 4),
            ("c", "new", 2, 0),
            ("d", "new", 2, 0),
        ],
    )
    merged_df = upsert(
        target_df,
        changes_df,
        MergeRule(["key"], update=["x", "version"], newer_by=["version"]),
    )
    assert_rows(
        merged_df,
        [
            ("a", "old", 2, 6),
            ("b", "old", 1, 5),
            ("c", "old", 2, 0),
            ("d", "new", 2, 0),
        ],
    )


def test_upsert_preserves_columns_from_both_schemas(frame):
    target_df = frame("KEY int, own string", [(1, "x")])
    changes_df = frame("key int, new int", [(1, 7), (2, 8)])
    assert_rows(
        upsert(target_df, changes_df, MergeRule(["key"])), [(1, "x", 7), (2, None, 8)]
    )


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "keyless"])
@pytest.mark.parametrize(
    "max_age", [timedelta(0), timedelta(days=1), timedelta(days=30)], ids=str
)
def test_asof_join_matches_brute_force(frame, keys, max_age):
    rng = random.Random(3)
    times = [
        parse_timestamp("2024-01-01") + timedelta(hours=12 * rng.randrange(1200))
        for _ in range(120)
    ]
    history = [
        (rng.choice(["a", "b", None]), time, rng.randrange(9))
        for time in times + times[:20]
    ]
    history += [("a", None, 1)]
    request_times = [
        time + age + offset
        for time in times
        for age in (timedelta(0), max_age)
        for offset in TIME_OFFSETS
    ]
    requests = [
        (rng.choice(["a", "b", "c", None]), request_ts)
        for request_ts in [*request_times, None, None]
    ]

    def find_latest_match(key, request_ts):
        candidates = [
            (since, x)
            for history_key, since, x in history
            if (not keys or (key and history_key == key))
            and since
            and request_ts
            and request_ts - max_age <= since <= request_ts
        ]
        return key, request_ts, *max(candidates, default=(None, None))

    history_df = frame("key string, since timestamp_ntz, x int", history).select(
        *keys, "since", "x"
    )
    joined_df = asof_join(
        frame("key string, time timestamp_ntz", requests),
        history_df,
        keys,
        "time",
        "since",
        max_age,
    )
    assert_rows(joined_df, [find_latest_match(*request) for request in requests])


def test_asof_join_does_not_forward_fill_nulls(frame):
    history_df = frame(
        "key int, since date, x int",
        [(1, day("2024-01-01"), 5), (1, day("2024-01-02"), None)],
    )
    requests_df = frame("key int, time date", [(1, day("2024-01-03"))]).withColumn(
        "tags", F.expr("map(1, 2)")
    )
    joined_df = asof_join(
        requests_df, history_df, ["key"], "time", "since", timedelta(days=9)
    )
    assert joined_df.collect() == [
        (1, day("2024-01-03"), {1: 2}, day("2024-01-02"), None)
    ]


def test_asof_join_rejects_ambiguous_columns_and_negative_max_age(frame):
    requests_df = frame("key int, time date, X int")
    history_df = frame("key int, since date, x int")
    with pytest.raises(ValueError, match="both sides"):
        asof_join(requests_df, history_df, ["key"], "time", "since", timedelta(days=1))
    with pytest.raises(ValueError, match="negative"):
        asof_join(requests_df, history_df, ["key"], "time", "since", -MICROSECOND)
