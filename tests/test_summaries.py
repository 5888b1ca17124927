"""Tests for exact column profiles, and for approximate statistics against exact results and error bounds."""

import math
import random
import re
from bisect import bisect_left
from collections import Counter
from statistics import correlation, stdev

import pytest

from barloom.operators import drift, peers, profile, ranks, sketches
from barloom.queries import market
from barloom.queries.models_sql import FCT_RETURNS, PRICE_FEATURES
from tests.compare import assert_rows, connect
from tests.samples import NAN


def run_reference_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_profile_counts_nans_and_signed_zeros_as_one_distinct_value_each(frame):
    df = frame(
        "x double, `no.thing` string",
        [(x, None) for x in (NAN, NAN, 0.0, -0.0, 0.0, None)],
    )
    assert_rows(
        profile.profile_columns(df),
        [("x", 6, 1, 2, 3, 5 / 6), ("no.thing", 6, 6, 0, 0, 0.0)],
    )


def test_value_ranges_skip_nulls(frame):
    df = frame("a int, b double", [(3, None), (-1, None), (None, None)])
    assert_rows(
        profile.value_ranges(df, ["a", "b"]),
        [("a", 3, 1, -1.0, 3.0), ("b", 3, 3, None, None)],
    )


def test_approx_return_quantiles_are_within_rank_error(spark, data_dir):
    returns_by_year = dict(
        run_reference_sql(
            data_dir,
            f"SELECT year(date), list_sort(list(return_1d)) FROM ({FCT_RETURNS}) GROUP BY 1",
        )
    )
    estimates = market.approx_return_quantiles(spark, data_dir).collect()
    assert {row.year: row.n_returns for row in estimates} == {
        year: len(xs) for year, xs in returns_by_year.items()
    }
    for year, n, *quantiles in estimates:
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.001) * n), 1)
            max_rank = min(math.ceil((probability + 0.001) * n) + 1, n)
            assert (
                returns_by_year[year][min_rank - 1] - 1e-12
                <= estimate
                <= returns_by_year[year][max_rank - 1] + 1e-12
            )


def test_approx_distinct_key_counts_are_within_five_percent(spark, data_dir):
    counts_sql = """
        SELECT ingested_at::DATE, count(*), count(DISTINCT ticker), count(DISTINCT (ticker, date))
        FROM stock_prices_stage WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ROLLUP (1)"""
    expected = {
        load_date: (
            n,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for load_date, n, *distinct_counts in run_reference_sql(data_dir, counts_sql)
    }
    assert {
        row[0]: row[1:]
        for row in market.approx_distinct_keys(spark, data_dir).collect()
    } == expected


def test_approx_frequent_tickers_has_no_false_negatives_and_bounded_error(
    spark, data_dir
):
    counts = dict(
        run_reference_sql(
            data_dir, "SELECT ticker, count(ticker) FROM stock_prices_stage GROUP BY 1"
        )
    )
    total = sum(counts.values())
    estimates = market.approx_frequent_tickers(spark, data_dir).collect()
    assert {ticker for ticker, n in counts.items() if n >= 0.01 * total} <= {
        row.ticker for row in estimates
    }
    for ticker, estimate, total_rows in estimates:
        assert counts[ticker] >= 0.005 * total >= abs(estimate - counts[ticker])
        assert total_rows == total


def test_finds_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 250 = 1 THEN 'out' ELSE string(id) END AS x"
    (actual,) = sketches.approx_frequent_values(
        spark.range(200_000).selectExpr(value_expr), "x", 0.01
    ).collect()
    assert actual == ("in", pytest.approx(2000, abs=500), 200_000)


def compute_psi(values, baseline, edges):
    def compute_bin_proportions(xs):
        counts = Counter(
            None if x is None or math.isnan(x) else bisect_left(edges, x) for x in xs
        )
        bins = [None, *range(len(edges) + 1)]
        return [(counts[bin_id] + 0.5) / (len(xs) + 0.5 * len(bins)) for bin_id in bins]

    return sum(
        (actual - expected) * math.log(actual / expected)
        for actual, expected in zip(
            compute_bin_proportions(values), compute_bin_proportions(baseline)
        )
    )


def test_population_stability_index_matches_python_reference(frame):
    rng, edges = random.Random(5), [-1.0, 0.0, 1.0]
    samples = {
        period: [rng.gauss(mean, 1) for _ in range(300)]
        for period, mean in ((None, 0), (1, 0), (2, 2))
    }
    samples[2] += [None, NAN, 0.0]

    def compute_expected_psi(xs):
        return compute_psi(xs, samples[None], edges)

    df = frame(
        "period int, x double",
        [(period, x) for period, xs in samples.items() for x in xs],
    )
    expected = [
        ("x", period, len(samples[period]), compute_expected_psi(samples[period]))
        for period in (1, 2)
    ]
    assert_rows(drift.population_stability_index(df, "period", {"x": edges}), expected)
    assert (
        compute_expected_psi(samples[1]) < 0.1 < 0.25 < compute_expected_psi(samples[2])
    )


def test_quantile_edges_are_distinct_and_ignore_missing_values(frame):
    df = frame("a double, b double, c double", [(n, 7.0, NAN) for n in range(1, 101)])
    assert drift.quantile_edges(df, ["a", "b", "c"], bins=4) == {
        "a": [25, 50, 75],
        "b": [7],
        "c": [],
    }


@pytest.mark.parametrize("split", [False, True])
def test_ties_get_mean_rank_with_and_without_group_splitting(frame, split):
    xs = [-1e300, -2.0, -0.0, 0.0, 1e-12, 5.0, 5.0, 5.0, 5.001]
    df = frame("g int, x double", [(g, x) for g in (1, 2) for x in xs])
    expected = [
        (g, x, rank)
        for g in (1, 2)
        for x, rank in zip(xs, [1.0, 2.0, 3.5, 3.5, 5.0, 7.0, 7.0, 7.0, 9.0])
    ]
    assert_rows(ranks.with_mean_rank(df, ["g"], "x", "rank", split), expected)


@pytest.mark.parametrize("tile_series", [1000, 3])
def test_most_correlated_peers_match_brute_force_reference(frame, tile_series):
    rng = random.Random(3)
    times_by_key = {
        f"S{n}": [t for t in range(n, 30) if rng.random() < 0.8] for n in range(20)
    }
    series = {
        key: {t: rng.gauss(0, 1) + t % 3 for t in times}
        for key, times in times_by_key.items()
    }
    series |= {
        "TWIN": series["S1"],
        "É": series["S1"],
        "FLAT": dict.fromkeys(range(30), 0.1),
    }
    expected = []
    for key, points in series.items():
        pairs = {
            peer: [(points[t], peer_points[t]) for t in points if t in peer_points]
            for peer, peer_points in series.items()
            if peer != key
        }
        candidates = {
            peer: list(zip(*overlap))
            for peer, overlap in pairs.items()
            if len(overlap) >= 10
        }
        correlations = [
            (peer, len(x), correlation(x, y))
            for peer, (x, y) in candidates.items()
            if min(stdev(x), stdev(y)) > 1e-6
        ]
        correlations.sort(key=lambda row: (-round(row[2], 9), row[0]))
        expected += [(key, rank, *row) for rank, row in enumerate(correlations[:3], 1)]
    df = frame(
        "k string, t int, x double",
        [(key, t, x) for key, points in series.items() for t, x in points.items()],
    )
    options = {
        "top": 3,
        "min_shared": 10,
        "min_deviation": 1e-6,
        "tile_series": tile_series,
    }
    assert_rows(peers.most_correlated(df, "k", "t", "x", **options), expected)


def test_series_shuffle_replication_is_bounded_with_many_tiles(spark, capsys):
    df = spark.range(640).selectExpr(
        "id % 64 AS k", "id div 64 AS t", "sin(id * id) AS x"
    )
    peers_df = peers.most_correlated(df, "k", "t", "x", top=2, tile_series=1)
    peers_df.explain(extended=True)
    (max_replica_index,) = set(
        re.findall(r"sequence\(0, (\d+)", capsys.readouterr().out)
    )
    assert int(max_replica_index) < max(
        8, math.sqrt(2 * spark.sparkContext.defaultParallelism)
    )
    assert_rows(peers_df, peers.most_correlated(df, "k", "t", "x", top=2))
