"""Binary classifier that predicts whether a ticker's next close is higher.

The model is a logistic regression on finely binned features. Spark counts the examples and positive labels
in each of a few thousand bins, and these counts are sufficient for both training and evaluation.

Price direction is mostly noise, and a more complex model can easily underperform a baseline that uses only
the last bar's direction. That baseline is therefore the default. The full model is selected only if it is
significantly better on a validation set of the last year before the cutoff, after training on earlier years.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barloom.functions.dates import add_days
from barloom.learning.examples import is_held_out, is_labelled_before
from barloom.learning.registry import load_model, save_model
from barloom.plans.marts import BAR_KEY
from barloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "next_direction"
SIMPLE_TERMS = ("constant", "rose")
FULL_TERMS = (*SIMPLE_TERMS, "move", "stretch")

VALIDATION_WINDOW_DAYS = 365
# Standard errors by which the full model must beat the baseline. Set high because tickers are correlated.
MIN_GAIN_Z_SCORE = 4
MAX_NEWTON_ITERATIONS = 50


def _term_columns() -> dict[str, Column]:
    """Return the feature columns, each within [-1, 1]. Clipping keeps feed errors from dominating the fit."""

    def clip_and_bin(value: Column, limit: float, bins_per_side: int) -> Column:
        return (
            F.round(
                F.greatest(F.lit(-1.0), F.least(value / limit, F.lit(1.0)))
                * bins_per_side
            )
            / bins_per_side
        )

    return {
        "constant": F.lit(1.0),
        "rose": (F.col("return_1d") > 0).cast("double"),
        "move": clip_and_bin(F.col("return_1d"), limit=0.05, bins_per_side=25),
        "stretch": clip_and_bin(
            F.col("price_vs_ma_20") - 1, limit=0.2, bins_per_side=10
        ),
    }


def _build_design_matrix(
    bins: Sequence[Row], terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the design matrix and each bin's counts of positive (up) and negative (flat or down) labels."""
    matrix = np.array(
        [[row[name] for name in (*terms, "ups", "n")] for row in bins]
    ).reshape(-1, len(terms) + 2)
    return matrix[:, :-2], matrix[:, -2], matrix[:, -1] - matrix[:, -2]


@dataclass(frozen=True)
class DirectionModel:
    """A logistic regression, stored as each term's weight in the log odds of a higher next close."""

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, bins: Sequence[Row], terms: Sequence[str]) -> DirectionModel:
        """Maximise the likelihood by Newton's method.

        One positive and one negative pseudo-observation per term keep the weights finite on any data.
        """
        features, n_pos, n_neg = _build_design_matrix(bins, terms)
        pseudo_features = np.eye(len(terms))
        ones = np.ones(len(terms))
        pseudo_features[:, 0] = 1
        features = np.vstack([features, pseudo_features])
        n_pos = np.append(n_pos, ones)
        n_neg = np.append(n_neg, ones)
        weights = np.zeros(len(terms))
        for _ in range(MAX_NEWTON_ITERATIONS):
            p = 1 / (1 + np.exp(-features @ weights))
            hessian = (features.T * ((n_pos + n_neg) * p * (1 - p))) @ features
            step = np.linalg.solve(hessian, features.T @ (n_pos * (1 - p) - n_neg * p))
            weights += step / max(1, np.abs(step).max())
        return cls(dict(zip(terms, weights.tolist())))

    def losses(self, bins: Sequence[Row]) -> tuple[np.ndarray, np.ndarray]:
        """Return the log loss and example count for each label in each bin."""
        features, n_pos, n_neg = _build_design_matrix(bins, list(self.weights))
        log_odds = features @ np.array(list(self.weights.values()))
        return np.logaddexp(0, np.append(-log_odds, log_odds)), np.append(n_pos, n_neg)

    def log_loss(self, bins: Sequence[Row]) -> float | None:
        """Return the mean log loss, or None if there are no examples."""
        losses, counts = self.losses(bins)
        return float(np.average(losses, weights=counts)) if bins else None

    def probability(self) -> Column:
        """Return each example's predicted probability of a higher next close, strictly between 0 and 1."""
        terms = _term_columns()
        log_odds = sum(terms[name] * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-F.least(log_odds, F.lit(30.0))))


def _select_terms(train: Sequence[Row], validation: Sequence[Row]) -> Sequence[str]:
    baseline_losses, counts = DirectionModel.fit(train, SIMPLE_TERMS).losses(validation)
    full_losses, _ = DirectionModel.fit(train, FULL_TERMS).losses(validation)
    gain = counts @ (baseline_losses - full_losses)
    std_error = np.sqrt(counts @ (baseline_losses - full_losses) ** 2)
    return FULL_TERMS if gain > MIN_GAIN_Z_SCORE * std_error else SIMPLE_TERMS


def train_direction_model(
    warehouse: Warehouse, examples_df: DataFrame, cutoff: date
) -> DirectionModel:
    """Train the model on examples labelled before ``cutoff`` and save it with its test set log loss."""
    split = (
        F.when(is_labelled_before(add_days(cutoff, -VALIDATION_WINDOW_DAYS)), "earlier")
        .when(is_labelled_before(cutoff), "validation")
        .when(is_held_out(cutoff), "test")
    )
    bins = (
        examples_df.withColumns({"part": split, **_term_columns()})
        .groupBy("part", *FULL_TERMS)
        .agg(F.count_if("next_is_up").alias("ups"), F.count("*").alias("n"))
        .collect()
    )
    train, validation, test = (
        sorted(row for row in bins if row.part == name)
        for name in ("earlier", "validation", "test")
    )
    model = DirectionModel.fit(train + validation, _select_terms(train, validation))
    metrics = {
        "cutoff": cutoff.isoformat(),
        "n_train": sum(row.n for row in train + validation),
        "n_test": sum(row.n for row in test),
        "log_loss": model.log_loss(test),
        "baseline_log_loss": DirectionModel.fit(
            train + validation, SIMPLE_TERMS
        ).log_loss(test),
    }
    save_model(warehouse, MODEL_NAME, asdict(model), metrics)
    log.info("%s: %s", MODEL_NAME, metrics)
    return model


def load_direction_model(warehouse: Warehouse) -> DirectionModel:
    """Load the most recently saved direction model."""
    return DirectionModel(**load_model(warehouse, MODEL_NAME)["model"])


def predict_direction(examples_df: DataFrame, model: DirectionModel) -> DataFrame:
    """Return each example's ``label`` (1 if the next close is higher) and predicted probability ``p_up``."""
    label = F.col("next_is_up").cast("int")
    return examples_df.select(
        *BAR_KEY, label.alias("label"), model.probability().alias("p_up")
    )
