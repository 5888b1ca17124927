"""Feature view definitions: the source table, entity keys, features and TTL of each view."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from barloom.functions.columns import named
from barloom.functions.dates import as_timestamp_ntz
from barloom.operators.upsert import MergeRule
from barloom.plans.features import FEATURES


class UnknownFeatureError(LookupError):
    """Raised when a request references an undeclared view or feature."""


@dataclass(frozen=True)
class FeatureView:
    """A group of features that are stored together.

    Attributes:
        table: The warehouse table that stores the historical feature values.
        keys: The entity key columns. A view without keys applies to all entities.
        time_column: The timestamp at which a row became available. Dates are treated as midnight.
        ttl: How long after its timestamp a row may be served, inclusive of both bounds.
        features: A mapping of feature name to data type.
    """

    name: str
    table: str
    keys: Sequence[str]
    time_column: str
    ttl: timedelta
    features: Mapping[str, str]

    def only(self, features: Iterable[str]) -> FeatureView:
        """Return a copy of the view with only the given features, in the given order."""
        features = list(features)
        if unknown := [name for name in features if name not in self.features]:
            raise UnknownFeatureError(f"the view {self.name} has no features {unknown}")
        return replace(self, features={name: self.features[name] for name in features})

    def references(self) -> list[str]:
        """Return a ``view:feature`` reference for every feature in the view."""
        return [f"{self.name}:{name}" for name in self.features]

    def output_names(self, full_names: bool) -> dict[str, str]:
        """Map the time column and each feature to its output column name."""
        names = {
            name: f"{self.name}__{name}" if full_names else name
            for name in self.features
        }
        return {self.time_column: f"{self.name}__{self.time_column}", **names}

    def known_at(self) -> Column:
        """Return the time at which each row became available, as a ``timestamp_ntz`` column."""
        return as_timestamp_ntz(named(self.time_column))

    def newest_wins(self) -> MergeRule:
        """Return the merge rule that keeps the latest row per entity.

        Ties are broken by the greatest feature values, as they are in training sets.
        """
        return MergeRule(self.keys, newer_by=[self.time_column, *self.features])

    def project(self, df: DataFrame) -> DataFrame:
        """Select the key, time and feature columns of ``df``, casting features to their declared types."""
        feature_cols = [
            named(name).cast(data_type).alias(name)
            for name, data_type in self.features.items()
        ]
        return df.select(*map(named, self.keys), named(self.time_column), *feature_cols)


PRICE_FEATURES = FeatureView(
    name="price_features",
    table="features.price_features",
    keys=("ticker",),
    time_column="date",
    ttl=timedelta(days=1),
    features=dict.fromkeys(FEATURES, "double"),
)
