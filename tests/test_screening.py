"""Tests for multi-column rank correlations against a pure Python reference implementation."""

import random
from statistics import correlation

import pytest

from barloom.learning.screening import yearly_rank_correlations
from barloom.operators.ranks import column_rank_correlations
from tests.compare import assert_rows, get_physical_plan


@pytest.mark.parametrize("max_group_rows", [1000, 20])
def test_rank_correlations_drop_nulls_per_column_for_any_group_size(
    frame, monkeypatch, max_group_rows
):
    monkeypatch.setattr("barloom.operators.ranks.MAX_GROUP_ROWS", max_group_rows)
    rng = random.Random(0)
    choices = [None, -0.0, 0.0, 1.5, 7.0]
    rows = [
        (g, rng.choice(choices), rng.random(), 3.0, None, rng.choice(choices[1:]))
        for g, n_rows in enumerate([1, 15, 60])
        for _ in range(n_rows)
    ]
    expected = []
    for g in (1, 2):
        for index, name in enumerate("ab", 1):
            xs, ys = zip(
                *(
                    (row[index], row[-1])
                    for row in rows
                    if row[0] == g and row[index] is not None
                )
            )
            expected.append((g, name, len(xs), correlation(xs, ys, method="ranked")))
    df = frame("g int, a double, b double, flat double, absent double, y double", rows)
    assert_rows(
        column_rank_correlations(
            df, ["g"], ["a", "b", "flat", "absent"], "y", "column"
        ),
        expected,
    )


def test_ranks_date_with_many_tickers_without_unpivoting(spark):
    df = spark.range(60_000).selectExpr(
        "id div 2 AS ticker",
        "date'2024-01-02' + int(id % 2) AS date",
        "double(id) AS return_1d",
        "double(-id) AS x",
    )
    correlations_df = yearly_rank_correlations(df, ["return_1d", "x"])
    assert "Expand" not in get_physical_plan(correlations_df)
    assert_rows(
        correlations_df,
        [("return_1d", 2024, 1, 30_000, 1.0, None), ("x", 2024, 1, 30_000, -1.0, None)],
    )
