"""Feature retrieval: point-in-time values for training and latest values for online serving."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barloom.functions.columns import named
from barloom.functions.dates import add_days, as_timestamp_ntz
from barloom.operators.asof import asof_join
from barloom.operators.sizing import fits_broadcast, compute_table_size, total_bytes
from barloom.operators.skew import lookup_join
from barloom.session import checkpointed
from barloom.sources.tables import Table
from barloom.sources.warehouse import Warehouse
from barloom.store.views import PRICE_FEATURES, FeatureView, UnknownFeatureError

log = logging.getLogger(__name__)

LATEST_LAYER = "online"
WATERMARK = "watermark"
EPOCH = date(1970, 1, 1)

# Floating-point summation order can vary between builds. Differences this small don't count as a restatement.
ROUNDING_TOLERANCE = 1e-9


class FeatureStore:
    """Retrieves and materialises the feature views of a warehouse.

    Features are referenced as 'view:feature' and returned as ``view__feature``, or unprefixed if
    ``full_names`` is false. ``with_times`` also returns each view's time column, as ``view__column``.
    """

    def __init__(
        self, warehouse: Warehouse, views: Sequence[FeatureView] = (PRICE_FEATURES,)
    ) -> None:
        self.warehouse = warehouse
        self.views = {view.name: view for view in views}

    def view(self, name: str) -> FeatureView:
        """Return the feature view with the given name."""
        if name not in self.views:
            raise UnknownFeatureError(
                f"there is no feature view {name!r}; declared are {list(self.views)}"
            )
        return self.views[name]

    def resolve(self, feature_refs: Sequence[str]) -> list[FeatureView]:
        """Resolve feature references to their views, each restricted to the requested features."""
        features_by_view: dict[str, list[str]] = {}
        for feature_ref in feature_refs:
            view_name, _, feature_name = feature_ref.partition(":")
            features_by_view.setdefault(view_name, []).append(feature_name)
        return [
            self.view(view_name).only(feature_names)
            for view_name, feature_names in features_by_view.items()
        ]

    def historical(
        self,
        entity_df: DataFrame,
        feature_refs: Sequence[str],
        *,
        time_column: str = "event_timestamp",
        full_names: bool = True,
        with_times: bool = False,
    ) -> DataFrame:
        """Join each entity row to the features that were available and within their TTL at its timestamp.

        The join is point-in-time correct, so future values cannot leak in.
        """
        result_df = entity_df
        for view in self.resolve(feature_refs):
            output_names = view.output_names(full_names)
            history_df = self._history_for(
                view, entity_df, time_column
            ).withColumnsRenamed(output_names)
            result_df = asof_join(
                result_df,
                history_df,
                view.keys,
                time_column,
                output_names[view.time_column],
                view.ttl,
            )
            result_df = (
                result_df
                if with_times
                else result_df.drop(output_names[view.time_column])
            )
        return result_df

    def latest_table(self, view_name: str) -> Table:
        """Return a view's online table, which holds the latest materialised row for each entity."""
        if not self.view(view_name).keys:
            raise ValueError(
                f"the view {view_name} has no entity to keep latest values for"
            )
        return self.warehouse.table(f"{LATEST_LAYER}.{view_name}")

    def watermark(self, view_name: str) -> datetime | None:
        """Return the timestamp up to which a view has been materialised."""
        return _get_watermark(self.latest_table(view_name))

    def materialize(self, view_name: str, end: datetime, *, full: bool = False) -> int:
        """Upsert each entity's latest row after the watermark and up to ``end`` into the online table.

        The watermark is committed atomically with the data, so a failed run doesn't advance it. A ``full``
        refresh ignores it and overwrites the table, which fixes the mismatches reported by
        :meth:`serving_skew`. Returns the number of rows written.
        """
        view = self.view(view_name)
        table = self.latest_table(view_name).pinned()
        watermark = None if full else _get_watermark(table)
        if watermark and end <= watermark:
            return 0

        features_df = self._timed(view, watermark, end).withColumn(
            "materialized_at", as_timestamp_ntz(end)
        )
        rule = view.newest_wins()
        properties = {WATERMARK: end.isoformat()}
        if watermark is None:
            rows_written = table.replace(rule.winners(features_df), properties)
        elif not (rows_written := table.merge(features_df, rule, properties)):
            table.set_properties(properties)
        log.info(
            "%s: materialised up to %s, wrote %d rows", view.name, end, rows_written
        )
        return rows_written

    def online(
        self,
        entity_df: DataFrame,
        feature_refs: Sequence[str],
        now: datetime | None = None,
        *,
        full_names: bool = True,
        with_times: bool = False,
    ) -> DataFrame:
        """Join each entity to its latest materialised features. Values that have expired by ``now`` are null."""
        request_time = as_timestamp_ntz(now or F.localtimestamp())
        for view in self.resolve(feature_refs):
            output_names = view.output_names(full_names)
            is_fresh = view.known_at() >= request_time - F.lit(view.ttl)
            latest_df = (
                view.project(self.latest_table(view.name).read())
                .filter(view.known_at() <= request_time)
                .withColumns(
                    {name: F.when(is_fresh, named(name)) for name in view.features}
                )
                .withColumnsRenamed(output_names)
            )
            entity_df = lookup_join(
                entity_df,
                latest_df,
                view.keys,
                lookup_bytes=compute_table_size(latest_df).bytes,
            )
            entity_df = (
                entity_df
                if with_times
                else entity_df.drop(output_names[view.time_column])
            )
        return entity_df

    def serving_skew(self, view_name: str) -> DataFrame:
        """Detect training-serving skew: entities whose online and offline values differ as of the watermark.

        Incremental runs only read rows after the watermark, so they miss late-arriving and corrected rows.
        ``problem`` is 'missing' (offline only), 'orphaned' (online only), 'outdated' (timestamps differ)
        or 'restated' (values differ). ``n_differing`` is the number of mismatched features.
        """
        view = self.view(view_name)
        table = self.latest_table(view_name).pinned()
        online_df = view.project(table.read())
        offline_df = view.newest_wins().winners(
            self._timed(view, None, _get_watermark(table))
        )
        online_time, offline_time = (
            df[view.time_column] for df in (online_df, offline_df)
        )

        def flag_mismatch(name: str) -> Column:
            is_equal = online_df[name].eqNullSafe(offline_df[name])
            if view.features[name] == "double":
                is_equal |= (
                    F.abs(online_df[name] - offline_df[name]) <= ROUNDING_TOLERANCE
                ).eqNullSafe(True)
            return (~is_equal).cast("int")

        n_differing = sum(map(flag_mismatch, view.features))
        problem = (
            F.when(online_time.isNull(), "missing")
            .when(offline_time.isNull(), "orphaned")
            .when(online_time != offline_time, "outdated")
            .when(n_differing > 0, "restated")
        )
        comparison_df = online_df.join(offline_df, list(view.keys), "full").select(
            *view.keys,
            problem.alias("problem"),
            online_time.alias(f"served_{view.time_column}"),
            offline_time.alias(f"stored_{view.time_column}"),
            n_differing.alias("n_differing"),
        )
        return comparison_df.filter(F.col("problem").isNotNull())

    def _history(
        self, view: FeatureView, start_date: date, end_date: date
    ) -> DataFrame:
        """Read the view's rows from ``start_date`` to ``end_date``. Rows outside that range may be included."""
        table = self.warehouse.table(view.table)
        is_date_partitioned = table.dated_by == view.time_column
        return view.project(
            table.read_days(start_date, end_date)
            if is_date_partitioned
            else table.read()
        )

    def _history_for(
        self, view: FeatureView, entity_df: DataFrame, time_column: str
    ) -> DataFrame:
        """Read the date range that ``entity_df`` needs, filtered to its keys if they are small enough to broadcast."""
        epoch_day = F.unix_date(as_timestamp_ntz(named(time_column)).cast("date"))
        observation = Observation()
        date_ranges_df = entity_df.groupBy(*map(named, view.keys)).agg(
            F.min(epoch_day).alias("_first"), F.max(epoch_day).alias("_last")
        )
        metrics = (
            F.min("_first").alias("first"),
            F.max("_last").alias("last"),
            total_bytes(date_ranges_df).alias("bytes"),
        )
        entity_keys_df = checkpointed(date_ranges_df.observe(observation, *metrics))
        start_date, end_date = (
            add_days(EPOCH, observation.get[bound] or 0) for bound in ("first", "last")
        )
        history_df = self._history(
            view, add_days(start_date, -view.ttl.days - 1), end_date
        )
        if view.keys and fits_broadcast(self.warehouse.spark, observation.get["bytes"]):
            return history_df.join(
                F.broadcast(entity_keys_df), list(view.keys), "left_semi"
            )
        return history_df

    def _timed(
        self, view: FeatureView, start: datetime | None, end: datetime
    ) -> DataFrame:
        """Read the rows with non-null entity keys between ``start`` (exclusive) and ``end`` (inclusive)."""
        df = self._history(view, start.date() if start else date.min, end.date())
        df = df.dropna(subset=list(view.keys)).filter(
            view.known_at() <= as_timestamp_ntz(end)
        )
        return df.filter(view.known_at() > as_timestamp_ntz(start)) if start else df


def _get_watermark(table: Table) -> datetime | None:
    iso_timestamp = table.properties.get(WATERMARK)
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None
