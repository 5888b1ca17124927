"""Ordinary least squares (OLS) regression from means and covariances.

These moments are sufficient statistics: they take one aggregation, can be merged, and determine both the fit
and its error on any other dataset. Any number of fits on unions of groups therefore need only one pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

# Variation below this fraction of a feature's mean, or of the largest singular value, is floating-point noise.
NUMERICAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix (centred cross products) of a set of columns, with the label last."""

    n: int
    means: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def aggregate(columns: Sequence[str]) -> Column:
        """Build the aggregate expression whose result :meth:`from_row` parses."""
        covariances = [
            F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)
        ]
        return F.struct(
            F.count("*"), F.array(*map(F.avg, columns)), F.array(*covariances)
        )

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Parse the aggregated moments of a non-empty group."""
        n, means, covariances = row
        upper = np.zeros((len(means), len(means)))
        upper[np.triu_indices(len(means))] = covariances
        return cls(n, np.array(means), n * (upper + np.triu(upper, 1).T))

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.means - self.means
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.means + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, moments: Moments, feature_cols: Sequence[str]) -> LinearModel:
        """Fit by OLS. If the solution is not unique, use the minimum-norm standardised weights."""
        centred_norms = np.sqrt(np.diag(moments.scatter)[:-1])
        has_variance = centred_norms > NUMERICAL_TOLERANCE * math.sqrt(
            moments.n
        ) * np.abs(moments.means[:-1])
        scale = np.divide(
            1, centred_norms, out=np.zeros_like(centred_norms), where=has_variance
        )
        correlations = moments.scatter[:-1, :-1] * np.outer(scale, scale)
        weights = (
            scale
            * np.linalg.lstsq(
                correlations,
                scale * moments.scatter[:-1, -1],
                rcond=NUMERICAL_TOLERANCE,
            )[0]
        )
        intercept = moments.means[-1] - weights @ moments.means[:-1]
        return cls(float(intercept), dict(zip(feature_cols, weights.tolist())))

    def prediction(self) -> Column:
        """Return a column expression for the model's prediction."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def rmse(self, moments: Moments) -> float:
        """Compute the root mean squared error on the examples summarised by ``moments``."""
        residual_weights = np.append(-np.array(list(self.weights.values())), 1.0)
        bias = residual_weights @ moments.means - self.intercept
        return math.sqrt(
            max(residual_weights @ moments.scatter @ residual_weights / moments.n, 0.0)
            + bias**2
        )
