"""Queries that train forecasting models on historical data and score them on a later holdout period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.learning import direction, returns
from barloom.learning.examples import is_held_out, next_bar_examples
from barloom.queries.inputs import read_daily_closes
from barloom.sources.warehouse import Warehouse

HOLDOUT_START = date(2024, 1, 1)


def _materialize_examples(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Materialize the examples so that training and scoring do not each recompute the window functions."""
    return warehouse.store(
        "features.next_bar_examples",
        next_bar_examples(read_daily_closes(warehouse.spark, data_dir)),
    )


def fit_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Train a linear model on pre-cutoff data and return actual and predicted next-bar returns for the holdout set."""
    warehouse = Warehouse.scratch(spark)
    examples = _materialize_examples(warehouse, data_dir)
    model = returns.train_return_model(warehouse, examples, cutoff)
    return returns.predict_returns(examples.filter(is_held_out(cutoff)), model)


def predict_direction(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Train a classifier and return each holdout bar's label and predicted probability of a higher next close."""
    warehouse = Warehouse.scratch(spark)
    examples = _materialize_examples(warehouse, data_dir)
    model = direction.train_direction_model(warehouse, examples, cutoff)
    return direction.predict_direction(examples.filter(is_held_out(cutoff)), model)


def walk_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return model's error per quarter, retraining only on data from before that quarter."""
    return returns.walk_forward_backtest(
        next_bar_examples(read_daily_closes(spark, data_dir))
    )
