"""Build the staging views, mart tables and feature table from the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.union import union_all
from barloom.plans import features, marts, staging, staging_views
from barloom.quality.suite import SuiteReport, load_bundled_suite, run_checks
from barloom.session import run_concurrently
from barloom.sources.schemas import RAW_TABLES, require_declared_columns
from barloom.sources.tables import Properties, Table
from barloom.sources.warehouse import Warehouse, publish_view

log = logging.getLogger(__name__)

# Lineage properties: the raw table versions a table was built from, and the first date, if any,
# of rows that were appended from later versions.
BUILT_FROM = "built_from"
APPENDED_FROM = "appended_from"


@dataclass(frozen=True)
class Model:
    """A view or table, and the transformation that builds it from raw tables and other models."""

    layer: str
    name: str
    kind: str
    plan: Callable[..., DataFrame]
    inputs: Sequence[str]

    @property
    def path(self) -> str:
        """The model's qualified name in the warehouse."""
        return f"{self.layer}.{self.name}"


# Models in the same step are built concurrently, since they depend only on models from earlier steps.
BUILD_STEPS = (
    (
        Model("staging", "stg_prices", "view", staging.stg_prices, ["stock_prices"]),
        Model(
            "staging", "stg_companies", "view", staging.stg_companies, ["company_info"]
        ),
        Model(
            "staging", "stg_macro", "view", staging.stg_macro, ["economic_indicators"]
        ),
    ),
    (
        Model("mart", "dim_companies", "table", marts.dim_companies, ["stg_companies"]),
        # Use the raw sectors: case conversion of an already title-cased value can yield different characters.
        Model(
            "mart",
            "fct_daily_prices",
            "table",
            marts.fct_daily_prices,
            ["stg_prices", "company_info"],
        ),
    ),
    (Model("mart", "fct_returns", "table", marts.fct_returns, ["fct_daily_prices"]),),
    (
        Model(
            "features",
            "price_features",
            "table",
            features.price_features,
            ["fct_daily_prices", "fct_returns", "company_info", "stg_macro"],
        ),
    ),
)
MODELS = {model.name: model for step in BUILD_STEPS for model in step}


class BuildError(RuntimeError):
    """Raised when models fail to build. They and their skipped downstream models keep their previous data."""

    def __init__(self, failed: Mapping[str, Exception], skipped: Sequence[str]) -> None:
        super().__init__(f"failed to build {list(failed)}; skipped {list(skipped)}")
        self.failed, self.skipped = failed, skipped


def snapshot_raw_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the raw tables pinned to their current versions, isolated from loads that commit later."""
    return {name: warehouse.table(f"raw.{name}").pinned() for name in RAW_TABLES}


def lineage_properties(raw_tables: Mapping[str, Table]) -> Properties:
    """Return the lineage properties for a table that is fully up to date with these raw tables."""
    return {
        BUILT_FROM: {
            name: table.version_number() for name, table in raw_tables.items()
        },
        APPENDED_FROM: None,
    }


def _with_upstream(names: Iterable[str]) -> set[str]:
    """Return the given model names plus their transitive upstream models and raw tables."""
    names = set(names)
    upstream = {
        dependency
        for name in names
        if name not in RAW_TABLES
        for dependency in MODELS[name].inputs
    }
    return names | _with_upstream(upstream) if upstream else names


def build_models(
    warehouse: Warehouse, select: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Build the models, register them as views in the session and return them by name.

    Args:
        select: Build only these models and their upstream dependencies.

    Raises:
        SchemaError: A raw table is missing a declared column. Nothing has been built.
        BuildError: A model failed. All models that don't depend on it have been built.
    """
    required = _with_upstream(select or MODELS)
    raw_tables = {
        name: table
        for name, table in snapshot_raw_tables(warehouse).items()
        if name in required
    }
    relations = {
        name: require_declared_columns(table.read(), name)
        for name, table in raw_tables.items()
    }
    failed: dict[str, Exception] = {}
    skipped: list[str] = []

    def build_model(model: Model) -> None:
        if not all(name in relations for name in model.inputs):
            skipped.append(model.name)
            return
        try:
            df = model.plan(*(relations[name] for name in model.inputs))
            if model.kind == "table":
                table = warehouse.table(model.path)
                n_prices = (
                    relations["stock_prices"].count()
                    if "stock_prices" in _with_upstream([model.name])
                    else 0
                )
                log.info(
                    "%s: wrote %d rows",
                    model.path,
                    table.replace(df, lineage_properties(raw_tables), n_prices),
                )
                df = table.read()
            relations[model.name] = publish_view(model.path, df)
        except Exception as error:
            log.error("%s failed: %s", model.path, error)
            failed[model.name] = error

    for step in BUILD_STEPS:
        run_concurrently(
            warehouse.spark,
            *(partial(build_model, model) for model in step if model.name in required),
        )
    if failed or skipped:
        raise BuildError(failed, sorted(skipped)) from next(iter(failed.values()), None)
    return {name: df for name, df in relations.items() if name not in raw_tables}


def open_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Register a model as a view in this session. Tables read their last build; views read the current raw data."""
    model = MODELS[name]
    if model.kind == "table":
        return publish_view(model.path, warehouse.read(model.path))
    return publish_view(
        model.path,
        model.plan(*(warehouse.read(f"raw.{table}") for table in model.inputs)),
    )


def open_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Call :func:`open_model` for every model, skipping those whose data doesn't exist yet."""
    models = {}
    for name in MODELS:
        with suppress(FileNotFoundError):
            models[name] = open_model(warehouse, name)
    return models


def publish_staging_views(
    warehouse: Warehouse, schema_prefix: str = ""
) -> dict[str, str]:
    """Register the staging views in the Spark catalog and return their qualified names.

    The views store no data. Any session that shares the catalog and storage can query the current raw data
    through them, and they persist for the lifetime of the catalog. Publishing is idempotent.

    Args:
        schema_prefix: Prefix for each layer's schema name, so that several warehouses can share a catalog.
    """
    raw_table_names = {
        name: warehouse.publish_table(f"raw.{name}", schema_prefix)
        for name in RAW_TABLES
    }
    return {
        name: warehouse.define_view(MODELS[name].path, query, schema_prefix)
        for name, query in staging_views.build_view_definitions(
            **raw_table_names
        ).items()
    }


def count_model_rows(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's layer, kind and row count."""
    return union_all(
        [
            models[model.name].agg(
                F.lit(model.name).alias("model"),
                F.lit(model.layer).alias("layer"),
                F.lit(model.kind).alias("kind"),
                F.count("*").alias("n_rows"),
            )
            for model in MODELS.values()
            if model.name in models
        ]
    )


def check_models(models: Mapping[str, DataFrame]) -> SuiteReport:
    """Run the data quality checks declared for the staging and mart models."""
    return run_checks(models, load_bundled_suite("models"))
