"""A warehouse with one directory of tables per layer, such as raw, mart and features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import quote
from barloom.session import run_concurrently, new_scratch_path
from barloom.sources.files import HadoopDirectory
from barloom.sources.schemas import (
    DELIVERY,
    INSERTED_COLUMN,
    RAW_TABLES,
    REPRICED_IN_COLUMN,
    SECTOR_INPUT_COLUMNS,
    get_input_path,
)
from barloom.sources.tables import Table

DEFAULT_LAYER = "main"

# Date-partitioned tables and their period length in months. A write replaces whole partitions, so large
# tables that are updated in place use short periods. The Spark setting overrides all of these values.
PERIOD_SETTING = "spark.barloom.monthsPerPeriod"
DATE_PARTITIONED_TABLES = {
    "raw.stock_prices": 1,
    "raw.economic_indicators": 12,
    "features.price_features": 1,
    "state.delivered_closes": 1,
    "monitoring.jump_alerts": 1,
    "state.monthly_bar_counts": 12,
    "mart.fct_daily_prices": 12,
    "mart.fct_returns": 12,
}

# Tables hash-partitioned by ticker, so that a streaming micro-batch touches only the buckets of its tickers.
BUCKETS_SETTING = "spark.barloom.tickerBuckets"
DEFAULT_BUCKETS = 32
BUCKETED_TABLES = frozenset(
    {"state.recent_closes", "state.delivered_months", "online.live_indicators"}
)

# Internal metadata columns used by the jobs. All other columns are visible to readers.
METADATA_COLUMNS = {
    "raw.stock_prices": (*DELIVERY, REPRICED_IN_COLUMN),
    "raw.economic_indicators": (*DELIVERY, INSERTED_COLUMN),
    "raw.company_info": DELIVERY,
    "features.price_features": SECTOR_INPUT_COLUMNS,
}

# File in a published table's directory that records the name of its catalog view.
CATALOG_VIEW_FILE = "catalog_view.json"


def split_table_name(name: str) -> tuple[str, str]:
    """Split 'layer.table' into its layer and table. The layer is trimmed and defaults to 'main'."""
    layer, _, table = name.rpartition(".")
    layer = layer.strip() or DEFAULT_LAYER
    if not (layer.isidentifier() and table.isidentifier()):
        raise ValueError(f"{name!r} is no name of the form layer.table")
    return layer, table


def _catalog_name(name: str, schema_prefix: str) -> str:
    layer, table = split_table_name(name)
    return f"{quote(schema_prefix + layer)}.{quote(table)}"


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, months_per_period: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._months_per_period = months_per_period or int(
            spark.conf.get(PERIOD_SETTING, "0")
        )
        self._n_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))

    @classmethod
    def scratch(
        cls, spark: SparkSession, months_per_period: int | None = None
    ) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark), months_per_period)

    def table(self, name: str) -> Table:
        """Return a handle to the table 'layer.table', whether or not it exists yet."""
        layer, table = split_table_name(name)
        name = f"{layer}.{table}"
        return Table(
            self.spark,
            f"{self.root}/{layer}/{table}",
            "date" if name in DATE_PARTITIONED_TABLES else None,
            self._months_per_period or DATE_PARTITIONED_TABLES.get(name, 1),
            bucketed_by="ticker" if name in BUCKETED_TABLES else None,
            n_buckets=self._n_buckets,
            bookkeeping=METADATA_COLUMNS.get(name, ()),
            on_write=lambda _: self._update_catalog_view(name),
        )

    def publish_table(self, name: str, schema_prefix: str = "") -> str:
        """Publish a table as a Spark catalog view that is updated after every write, and return the view name.

        A table cannot be republished under a different name.
        """
        table = self.table(name)
        view_name = _catalog_name(name, schema_prefix)
        table_dir = HadoopDirectory(self.spark, table.path)
        query = table.as_sql()
        if not table_dir.has(CATALOG_VIEW_FILE):
            table_dir.create_json(CATALOG_VIEW_FILE, view_name)
        elif (published_name := table_dir.read_json(CATALOG_VIEW_FILE)) != view_name:
            raise ValueError(f"{name} is already published as {published_name}")
        return self.define_view(name, query, schema_prefix)

    def define_view(self, name: str, query: str, schema_prefix: str = "") -> str:
        """Create or replace the persistent catalog view 'layer.name', and return its quoted name."""
        (layer, _), view_name = split_table_name(name), _catalog_name(
            name, schema_prefix
        )
        location = HadoopDirectory(self.spark, f"{self.root}/catalog/{layer}").uri
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote(schema_prefix + layer)} LOCATION {location!r}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
        return view_name

    def _update_catalog_view(self, name: str) -> None:
        table = self.table(name)
        table_dir = HadoopDirectory(self.spark, table.path)
        if table_dir.has(CATALOG_VIEW_FILE) and self.spark.catalog.tableExists(
            view_name := table_dir.read_json(CATALOG_VIEW_FILE)
        ):
            self.spark.sql(f"ALTER VIEW {view_name} AS {table.as_sql()}")

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def table_names(self) -> list[str]:
        """List the names of all existing tables."""
        return [
            f"{layer}.{table}"
            for layer in filter(
                str.isidentifier, HadoopDirectory(self.spark, self.root).names()
            )
            for table in filter(
                str.isidentifier,
                HadoopDirectory(self.spark, f"{self.root}/{layer}").names(),
            )
            if self.table(f"{layer}.{table}").exists()
        ]

    def import_raw(self, data_dir: str, names: Sequence[str] = RAW_TABLES) -> Warehouse:
        """Initialise each missing raw table from its Parquet data in ``data_dir``, which is never modified."""

        def import_table(name: str) -> None:
            table = self.table(f"raw.{name}")
            if not table.exists():
                table.adopt(get_input_path(data_dir, name))

        run_concurrently(self.spark, *(partial(import_table, name) for name in names))
        return self


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view, mapping the name 'layer.table' to ``layer_table``."""
    df.createOrReplaceTempView("_".join(split_table_name(name)))
    return df
