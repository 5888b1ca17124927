"""Tests for the forecasting models, checked against full-data NumPy fits and baselines."""

import math
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from barloom.learning import direction, returns
from barloom.learning.examples import is_held_out, next_bar_examples
from barloom.learning.registry import load_model
from barloom.plans.marts import daily_closes
from barloom.plans.staging import stg_prices
from barloom.queries import forecasts
from barloom.queries.forecasts_sql import NEXT_BAR_EXAMPLES
from tests.compare import assert_rows, connect, values
from tests.samples import make_bar, generate_random_walk, generate_weekdays

CUTOFF = forecasts.HOLDOUT_START
DAYS = generate_weekdays("2021-01-01", 1000)


@pytest.fixture(scope="module")
def examples(data_dir):
    with connect(data_dir) as connection:
        result = connection.sql(NEXT_BAR_EXAMPLES)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.fixture
def examples_of(frame):
    return lambda prices: next_bar_examples(
        daily_closes(stg_prices(frame("stock_prices", prices)))
    )


def predict_least_squares(train, test):
    def build_design_matrix(rows):
        return np.array(
            [
                [1, row["return_1d"], row["price_vs_ma_20"], row["price_vs_52w_high"]]
                for row in rows
            ]
        )

    if not (train and test):
        return [None] * len(test)
    return (
        build_design_matrix(test)
        @ np.linalg.lstsq(
            build_design_matrix(train), [row["next_return"] for row in train]
        )[0]
    ).tolist()


def split(examples, cutoff):
    return [row for row in examples if row["next_date"] < cutoff], [
        row for row in examples if row["date"] >= cutoff
    ]


def log_loss(outcomes):
    return (
        fmean(-math.log(p if label else 1 - p) for label, p in outcomes)
        if outcomes
        else 0
    )


def test_return_model_matches_least_squares_fit(spark, data_dir, examples):
    train, test = split(examples, CUTOFF)
    predictions = zip(test, predict_least_squares(train, test))
    expected = [
        (row["ticker"], row["date"], row["next_return"], y) for row, y in predictions
    ]
    assert_rows(forecasts.fit_return_model(spark, data_dir), expected)


def test_walk_forward_validation_matches_quarterly_refits(spark, data_dir, examples):
    def get_quarter_start(row):
        return date(row["date"].year, (row["date"].month - 1) // 3 * 3 + 1, 1)

    expected = []
    for quarter in set(map(get_quarter_start, examples)):
        train, test = split(examples, quarter)[0], [
            row for row in examples if get_quarter_start(row) == quarter
        ]
        if len(train) >= 100:
            labels = np.array([row["next_return"] for row in test])
            rmses = [
                math.sqrt(np.mean((labels - y) ** 2))
                for y in (predict_least_squares(train, test), 0)
            ]
            expected.append((quarter, len(train), len(test), *rmses))
    assert_rows(forecasts.walk_forward_returns(spark, data_dir), expected)


def test_classifier_is_no_worse_than_markov_baseline(spark, data_dir, examples):
    train, test = split(examples, CUTOFF)
    labels_by_direction = {
        is_up: [row["next_is_up"] for row in train if (row["return_1d"] > 0) == is_up]
        for is_up in (0, 1)
    }
    baseline = {
        is_up: (sum(labels) + 1) / (len(labels) + 2)
        for is_up, labels in labels_by_direction.items()
    }
    predictions = forecasts.predict_direction(spark, data_dir).collect()

    assert_rows(
        [row[:3] for row in predictions],
        [(row["ticker"], row["date"], int(row["next_is_up"])) for row in test],
    )
    assert all(0 < row.p_up < 1 for row in predictions)
    max_log_loss = (
        log_loss([(row["next_is_up"], baseline[row["return_1d"] > 0]) for row in test])
        + 0.001
    )
    assert log_loss([row[2:] for row in predictions]) <= max_log_loss


def test_models_learn_synthetic_momentum_and_are_saved_with_metrics(
    warehouse, examples_of
):
    prices = [
        row
        for ticker in "ABCDEFGHIJKL"
        for row in generate_random_walk(ticker, DAYS, momentum=0.6)
    ]
    examples_df = warehouse.store("features.examples", examples_of(prices))

    regressor = returns.train_return_model(warehouse, examples_df, CUTOFF)
    metrics = load_model(warehouse, returns.MODEL_NAME)["metrics"]
    assert regressor.weights["return_1d"] == pytest.approx(0.6, abs=0.05)
    assert metrics["rmse"] < 0.85 * metrics["baseline_rmse"]
    assert returns.load_return_model(warehouse) == regressor

    classifier = direction.train_direction_model(warehouse, examples_df, CUTOFF)
    metrics = load_model(warehouse, direction.MODEL_NAME)["metrics"]
    predictions = direction.predict_direction(
        examples_df.filter(is_held_out(CUTOFF)), classifier
    ).collect()
    assert metrics["log_loss"] == pytest.approx(
        log_loss([row[2:] for row in predictions])
    )
    assert metrics["log_loss"] < metrics["baseline_log_loss"] - 0.01
    assert direction.load_direction_model(warehouse) == classifier


def test_holdout_prices_do_not_leak_into_training(warehouse, examples_of):
    train_prices = generate_random_walk("A", [dt for dt in DAYS if dt < CUTOFF])
    holdout_dates = [dt for dt in DAYS if dt >= CUTOFF]
    normal_df, outlier_df = (
        examples_of(
            [*train_prices, *(make_bar("A", dt, close) for dt in holdout_dates)]
        )
        for close in (100.0, 1e6)
    )
    for train in (returns.train_return_model, direction.train_direction_model):
        assert train(warehouse, normal_df, CUTOFF) == train(
            warehouse, outlier_df, CUTOFF
        )


def test_predicts_zero_for_flat_prices_and_null_without_training_data(
    warehouse, examples_of
):
    examples_df = examples_of(
        [make_bar("A", dt, 0.1) for dt in generate_weekdays("2023-11-01", 60)]
    )
    model = returns.train_return_model(warehouse, examples_df, CUTOFF)
    assert set(values(returns.predict_returns(examples_df, model), "prediction")) == {
        0.0
    }
    model = returns.train_return_model(warehouse, examples_df, date(2000, 1, 1))
    assert set(values(returns.predict_returns(examples_df, model), "prediction")) == {
        None
    }
