"""Training, prediction and backtesting for the linear model of the next bar's return."""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.learning.examples import FEATURE_COLUMNS, is_held_out, is_labelled_before
from barloom.learning.least_squares import LinearModel, Moments
from barloom.learning.registry import load_model, save_model
from barloom.operators.generate import literal_table
from barloom.plans.marts import BAR_KEY
from barloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "next_return"
BASELINE_MODEL = LinearModel(0.0, dict.fromkeys(FEATURE_COLUMNS, 0.0))
MIN_TRAINING_EXAMPLES = 100
BACKTEST_SCHEMA = (
    "quarter date, n_train bigint, n_test bigint, rmse double, baseline_rmse double"
)


def train_return_model(
    warehouse: Warehouse, examples_df: DataFrame, cutoff: date
) -> LinearModel | None:
    """Train on examples labelled before ``cutoff`` and save the model with its holdout metrics.

    Return None if there are no training examples.
    """
    split = F.when(is_labelled_before(cutoff), "train").when(
        is_held_out(cutoff), "test"
    )
    moments_df = examples_df.groupBy(split).agg(
        Moments.aggregate([*FEATURE_COLUMNS, "next_return"])
    )
    moments = {name: Moments.from_row(row) for name, row in moments_df.collect()}
    if "train" not in moments:
        log.warning("%s: no example was settled before %s", MODEL_NAME, cutoff)
        return None

    model = LinearModel.fit(moments["train"], FEATURE_COLUMNS)
    metrics = {"cutoff": cutoff.isoformat(), "n_train": moments["train"].n}
    if test := moments.get("test"):
        metrics |= {
            "n_test": test.n,
            "rmse": model.rmse(test),
            "baseline_rmse": BASELINE_MODEL.rmse(test),
        }
    save_model(warehouse, MODEL_NAME, asdict(model), metrics)
    log.info("%s: %s", MODEL_NAME, metrics)
    return model


def load_return_model(warehouse: Warehouse) -> LinearModel:
    """Load the latest version of the return model."""
    return LinearModel(**load_model(warehouse, MODEL_NAME)["model"])


def predict_returns(examples_df: DataFrame, model: LinearModel | None) -> DataFrame:
    """Return each example's ``label`` and ``prediction``. Predictions are null if ``model`` is None."""
    prediction = model.prediction() if model else F.lit(None).cast("double")
    return examples_df.select(
        *BAR_KEY, F.col("next_return").alias("label"), prediction.alias("prediction")
    )


def walk_forward_backtest(
    examples_df: DataFrame, min_train_size: int = MIN_TRAINING_EXAMPLES
) -> DataFrame:
    """Compute each quarter's RMSE for a model trained on all examples labelled before it, and for a zero baseline.

    A single pass aggregates quarterly moments both by example date and by the date the label becomes known.
    Each training set is then a cumulative sum of the latter.
    """
    quarters_df = examples_df.withColumns(
        {
            "dated": F.trunc("date", "quarter"),
            "settled": F.trunc("next_date", "quarter"),
        }
    )
    grouped = quarters_df.groupingSets([["dated"], ["settled"]], "dated", "settled")
    rows = grouped.agg(
        Moments.aggregate([*FEATURE_COLUMNS, "next_return"]).alias("moments")
    ).collect()
    by_example_quarter = {
        row.dated: Moments.from_row(row.moments) for row in rows if row.dated
    }
    by_label_quarter = {
        row.settled: Moments.from_row(row.moments) for row in rows if row.settled
    }

    records, train = [], None
    for quarter in sorted(by_example_quarter | by_label_quarter):
        if (
            train
            and train.n >= min_train_size
            and (test := by_example_quarter.get(quarter))
        ):
            metrics = {
                "rmse": LinearModel.fit(train, FEATURE_COLUMNS).rmse(test),
                "baseline_rmse": BASELINE_MODEL.rmse(test),
            }
            records.append(
                {"quarter": quarter, "n_train": train.n, "n_test": test.n, **metrics}
            )
        if quarter in by_label_quarter:
            train = (
                train + by_label_quarter[quarter]
                if train
                else by_label_quarter[quarter]
            )
    return literal_table(examples_df.sparkSession, records, BACKTEST_SCHEMA)
