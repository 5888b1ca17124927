"""Tests for rolling statistics, recurrences and chunked windows against reference implementations."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barloom.operators.long_series import (
    over_chunks,
    over_groups,
    with_global_row_index,
)
from barloom.operators.recurrence import (
    Recurrence,
    exponential_average,
    with_recurrences,
)
from barloom.operators.rolling import RollingAggregate, with_rolling_aggregates
from tests.compare import assert_rows, get_max_partition_rows, values

SERIES_SCHEMA = "key string, step int, x double"
STATISTICS = {
    "sum": sum,
    "mean": statistics.fmean,
    "max": max,
    "stddev": lambda xs: statistics.stdev(xs) if len(xs) > 1 else None,
}


def generate_random_series(**lengths):
    rng = random.Random(7)
    return {key: [rng.uniform(-50, 50) for _ in range(n)] for key, n in lengths.items()}


def series_to_rows(series):
    return [(key, step, x) for key, xs in series.items() for step, x in enumerate(xs)]


def make_step_window():
    return Window.partitionBy("key").orderBy("step")


@pytest.mark.parametrize("statistic", STATISTICS)
def test_rolling_statistics_match_python_reference(frame, statistic):
    series = generate_random_series(long=400, short=9, single=1)
    window_sizes = (1, 2, 7, 8, 20, 49, 50, 252, 344)
    aggregates = {
        f"last {n}": RollingAggregate(statistic, "x", n) for n in window_sizes
    }
    expected = [
        (
            key,
            step,
            x,
            *(
                STATISTICS[statistic](series[key][max(0, step - n + 1) : step + 1])
                for n in window_sizes
            ),
        )
        for key, step, x in series_to_rows(series)
    ]
    assert_rows(
        with_rolling_aggregates(
            frame(SERIES_SCHEMA, series_to_rows(series)), make_step_window(), aggregates
        ),
        expected,
    )


def test_constant_window_has_accurate_mean_and_zero_stddev_after_outlier(frame):
    df = frame(SERIES_SCHEMA, series_to_rows({"a": [1e150] + [1e9 + 0.1] * 60}))
    rolling_df = with_rolling_aggregates(
        df,
        make_step_window(),
        {
            "mean": RollingAggregate("mean", "x", 20),
            "spread": RollingAggregate("stddev", "x", 20),
        },
    )
    (stats_after_outlier,) = (
        rolling_df.filter("step >= 20").select("mean", "spread").distinct().collect()
    )
    assert stats_after_outlier == (pytest.approx(1e9 + 0.1, rel=1e-15), 0.0)


def test_sums_of_large_integers_do_not_overflow(frame):
    df = frame(
        "key string, step int, x bigint", [("a", step, 2**63 - 1) for step in range(3)]
    )
    assert (
        max(
            values(
                with_rolling_aggregates(
                    df, make_step_window(), {"sum": RollingAggregate("sum", "x", 3)}
                ),
                "sum",
            )
        )
        == 3 * 2.0**63
    )


@pytest.mark.parametrize(
    "span", [RollingAggregate("median", "x", 3), RollingAggregate("sum", "x", 0)]
)
def test_rejects_invalid_rolling_aggregates(frame, span):
    with pytest.raises(ValueError, match="unknown statistic|at least one row"):
        with_rolling_aggregates(frame(SERIES_SCHEMA), make_step_window(), {"y": span})


@pytest.mark.parametrize("weight", [0.9, 2 / 13, 0.001])
def test_exponential_averages_match_python_reference_over_full_history(frame, weight):
    series = generate_random_series(long=5000, single=1)
    expected = []
    for key, step, x in series_to_rows(series):
        previous_ema = expected[-1][-1] if step else x
        expected.append((key, step, x, previous_ema + (x - previous_ema) * weight))
    recurrences = {"y": exponential_average(F.col("x"), F.col("step"), weight)}
    assert_rows(
        with_recurrences(
            frame(SERIES_SCHEMA, series_to_rows(series)), ["key"], "step", recurrences
        ),
        expected,
    )


def test_rejects_non_decaying_recurrence(frame):
    with pytest.raises(ValueError, match="decay"):
        with_recurrences(
            frame(SERIES_SCHEMA), ["key"], "step", {"y": Recurrence(1.0, F.col("x"))}
        )


def add_neighbours(rows, window):
    return rows.withColumns(
        {
            "sum": F.sum("x").over(window.rowsBetween(-9, 0)),
            "next": F.lead("x").over(window),
        }
    )


@pytest.mark.parametrize("chunk_rows", [3, 50])
def test_chunked_windows_match_native_windows(frame, chunk_rows):
    df = frame(
        SERIES_SCHEMA,
        series_to_rows({**generate_random_series(a=200, b=1, c=12), None: [1.0, 2.0]}),
    )
    chunked_df = over_chunks(
        df,
        ["key"],
        ["step"],
        add_neighbours,
        preceding=9,
        following=1,
        chunk_rows=chunk_rows,
    )
    assert_rows(chunked_df, add_neighbours(df, make_step_window()))


@pytest.mark.usefixtures("at_any_size")
def test_over_groups_matches_native_windows_with_and_without_chunking(frame):
    df = frame(SERIES_SCHEMA, series_to_rows(generate_random_series(a=30, b=2)))
    grouped_df = over_groups(
        df, ["key"], ["step"], add_neighbours, preceding=9, following=1
    )
    assert_rows(grouped_df, add_neighbours(df, make_step_window()))


@pytest.mark.usefixtures("as_if_large")
def test_long_series_is_distributed_across_partitions(spark):
    df = spark.range(8000).selectExpr("'a' AS key", "id AS step", "1D AS x")
    chunked_df = over_chunks(
        df, ["key"], ["step"], add_neighbours, preceding=9, following=1, chunk_rows=100
    )
    assert get_max_partition_rows(chunked_df) < 2500


@pytest.mark.usefixtures("as_if_large")
def test_global_row_index_handles_duplicates_without_partition_skew(spark):
    indexed_df = with_global_row_index(
        spark.range(800, numPartitions=8).selectExpr("id * 0 AS x"), ["x"], "position"
    )
    assert sorted(values(indexed_df, "position")) == list(range(800))
    assert get_max_partition_rows(indexed_df) <= 200
