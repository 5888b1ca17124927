"""Versioned Parquet tables with atomic commits.

Plain Parquet has no MERGE, and an interrupted overwrite loses data. Every write therefore goes to a
new directory, and a small JSON manifest, written last, lists the directories that make up the table::

    <table>/data/<random id>/_period=202401/part-*.parquet
    <table>/versions/0000000007.json

A table is partitioned by periods of a date column or by hash buckets of a key. Partitions that a write doesn't
change keep their directories, and an interrupted write leaves only an unreferenced directory behind.
Nothing is ever deleted; :meth:`Table.unused_folders` lists the candidates for cleanup.
"""

from __future__ import annotations

import copy
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.columns import named, quote
from barloom.operators.sizing import estimate_sort_partitions, total_bytes
from barloom.operators.upsert import MergeRule, find_changed_keys, upsert
from barloom.session import setting
from barloom.sources.files import DocumentLog, HadoopDirectory

PERIOD, BUCKET = "_period", "_bucket"
UNDATED_PARTITION = 0

# Spark launches a job to list more than 32 directories, which costs more than listing a few hundred on the driver.
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"
FOLDERS_LISTED_DIRECTLY = "256"
# Compression codec for the data files, unless the session configures one.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"

Properties = Mapping[str, Any]


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Version 0 represents a table that doesn't exist yet.

    ``folders`` maps each directory to its partition value: a bucket, a period (yyyymm of its first month),
    or None for unpartitioned data.
    """

    number: int
    months_per_period: int
    schema: StructType = field(default_factory=StructType)
    folders: Mapping[str, int | None] = field(default_factory=dict)
    properties: Properties = field(default_factory=dict)
    n_buckets: int = 1

    def period_of(self, day: date) -> int:
        """Return the period that contains ``day``."""
        return day.year * 100 + day.month - (day.month - 1) % self.months_per_period

    def period_column(self, date_column: Column) -> Column:
        """Compute :meth:`period_of` for a column of dates or date strings."""
        day = date_column.try_cast("date")
        period = (
            F.year(day) * 100
            + F.month(day)
            - (F.month(day) - 1) % self.months_per_period
        )
        return F.coalesce(period, F.lit(UNDATED_PARTITION))

    def months_of(self, period: int) -> list[date]:
        """Return the first day of each month in a period."""
        year, first_month = divmod(period, 100)
        return [
            date(year, first_month + offset, 1)
            for offset in range(self.months_per_period)
            if 1 <= year <= date.max.year
        ]

    def folders_holding(self, predicate: Callable[[int], bool]) -> list[str]:
        """Return the directories that may contain rows of the partitions matching ``predicate``."""
        return [
            folder
            for folder, partition in self.folders.items()
            if partition is None or predicate(partition)
        ]


class Table:
    """A versioned table that supports one writer at a time and any number of readers.

    Properties, such as a watermark, are committed atomically with the data and carry over to later
    versions. Every write returns the number of rows written.

    Args:
        dated_by: The date column used to partition the table into periods, if any.
        months_per_period: The period length, a divisor of 12. Ignored for an existing table.
        bucketed_by: The column used to hash-partition the table instead.
        n_buckets: The number of hash buckets. Ignored for an existing table.
        bookkeeping: Metadata columns that are hidden from readers unless requested.
        on_write: Callback invoked with the table after every write, including no-op writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dated_by: str | None = None,
        months_per_period: int = 1,
        *,
        bucketed_by: str | None = None,
        n_buckets: int = 1,
        bookkeeping: Collection[str] = (),
        on_write: Callable[[Table], None] = lambda table: None,
    ) -> None:
        if months_per_period < 1 or 12 % months_per_period:
            raise ValueError("months_per_period must divide 12")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.dated_by = dated_by
        self.bucketed_by = bucketed_by
        self._bookkeeping = bookkeeping
        self._on_write = on_write
        self._absent = TableVersion(0, months_per_period, n_buckets=n_buckets)
        self._log = DocumentLog(spark, f"{self.path}/versions")
        self._pinned: int | None = None

    def pinned(self, version_number: int | None = None) -> Table:
        """Return a handle to this table pinned to its current version or an earlier one.

        Writing through it fails if a newer version has been committed, which makes read-modify-write safe.
        """
        pinned_table = copy.copy(self)
        pinned_table._pinned = (
            self.version_number() if version_number is None else version_number
        )
        return pinned_table

    def version_number(self) -> int:
        """Return the pinned version number, or the number of commits if the table isn't pinned."""
        return self._log.last_number() if self._pinned is None else self._pinned

    def version(self) -> TableVersion:
        """Return the snapshot of the current or pinned version."""
        version_number = self.version_number()
        if version_number == 0:
            return self._absent
        manifest = self._log.read(version_number)
        return TableVersion(
            version_number,
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])},
        )

    def exists(self) -> bool:
        """Check whether any write has been committed."""
        return self.version_number() > 0

    @property
    def properties(self) -> Properties:
        """The current version's properties."""
        return self.version().properties

    def read(self, *, bookkeeping: bool = False) -> DataFrame:
        """Read a snapshot of the table. Later writes don't affect the returned DataFrame."""
        snapshot = self._existing()
        return self._scan(snapshot, list(snapshot.folders), bookkeeping)

    def read_days(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read the rows from ``start_date`` to ``end_date`` inclusive, pruning partitions outside that range."""
        snapshot = self._existing()
        periods = range(
            snapshot.period_of(start_date), snapshot.period_of(end_date) + 1
        )
        df = self._scan(
            snapshot, snapshot.folders_holding(periods.__contains__), bookkeeping=False
        )
        return df.filter(
            named(self.dated_by)
            .try_cast("date")
            .between(start_date.isoformat(), end_date.isoformat())
        )

    def periods_of(self, days: Iterable[date]) -> set[int]:
        """Return the partitions of a date-partitioned table that contain the given days."""
        return set(map(self.version().period_of, days))

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` belong to. Only the partitioning column is required."""
        return set(df.agg(F.collect_set(self._part(self.version()))).first()[0])

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions, plus any unpartitioned data."""
        snapshot = self._existing()
        return self._scan(
            snapshot,
            snapshot.folders_holding(partitions.__contains__),
            bookkeeping=False,
        )

    def read_written_since(self, version_number: int) -> DataFrame:
        """Read the directories added since the given version, including metadata columns."""
        snapshot = self._existing()
        previous_folders = self.pinned(version_number).version().folders
        return self._scan(
            snapshot,
            [folder for folder in snapshot.folders if folder not in previous_folders],
            bookkeeping=True,
        )

    def parts_changed_since(self, version_number: int) -> set[int | None]:
        """Return the partitions whose directories have changed since the given version."""
        current_folders = self.version().folders
        previous_folders = self.pinned(version_number).version().folders
        return {
            partition
            for _, partition in current_folders.items() ^ previous_folders.items()
        }

    def as_sql(self) -> str:
        """Return SQL for the rows that :meth:`read` currently returns. Any session can run it without this class."""
        snapshot = self._existing()
        root = HadoopDirectory(self.spark, self.path).uri
        schema = self._visible(snapshot, bookkeeping=False)
        if not snapshot.folders:
            null_columns = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {quote(column.name)}"
                for column in schema
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        managed_folders = [
            folder for folder in snapshot.folders if folder.startswith("data/")
        ]
        paths = [
            folder for folder in snapshot.folders if folder not in managed_folders
        ] + [f"{root}/{{{','.join(managed_folders)}}}"] * bool(managed_folders)
        select_list = ", ".join(map(quote, schema.names))
        return " UNION ALL ".join(
            f"SELECT {select_list} FROM parquet.{quote(path)}" for path in paths
        )

    def last_day(self) -> date | None:
        """Return the latest date in the table, pruning all but the latest period."""
        snapshot = self._existing()
        latest_period = max(
            (period for period in snapshot.folders.values() if period),
            default=UNDATED_PARTITION,
        )
        df = self._scan(
            snapshot, snapshot.folders_holding(latest_period.__eq__), bookkeeping=False
        )
        return df.agg(F.max(named(self.dated_by).try_cast("date"))).first()[0]

    def unused_folders(self, keep_from: int | None = None) -> list[str]:
        """List the data directories not referenced by version ``keep_from`` (default: current) or any later one.

        The result includes the directory of any write that is still in progress.
        """
        latest_version = self._log.last_number()
        retained_snapshots = [
            self.pinned(number).version()
            for number in range(
                min(keep_from or latest_version, latest_version), latest_version + 1
            )
        ]
        referenced_folders = {
            folder for snapshot in retained_snapshots for folder in snapshot.folders
        }
        write_folders = [
            f"data/{name}"
            for name in HadoopDirectory(self.spark, f"{self.path}/data").names()
        ]
        all_folders = [
            folder
            for write_folder in write_folders
            for folder in self._parts_in(write_folder) or [write_folder]
        ]
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def adopt(self, path: str) -> None:
        """Create the table from existing Parquet data without copying it. That data must not change."""
        schema = self.spark.read.parquet(path).schema
        self._commit(
            self._absent, schema, {HadoopDirectory(self.spark, path).uri: None}, None
        )

    def replace(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        expected_rows: int = 0,
    ) -> int:
        """Overwrite the table with ``df``.

        Args:
            expected_rows: The approximate row count, if known. Large writes skip the shuffle that
                consolidates each partition into a few files.
        """
        snapshot = self.version()
        return self._write(
            snapshot, df, list(snapshot.folders), properties, expected_rows
        )

    def append(self, df: DataFrame, properties: Properties | None = None) -> int:
        """Append ``df`` without modifying existing rows."""
        snapshot = self.version()
        if (
            snapshot.number
            and df.schema.simpleString() != snapshot.schema.simpleString()
        ):
            raise ValueError(
                f"can't append {df.schema.simpleString()} to {snapshot.schema.simpleString()}"
            )
        return self._write(snapshot, df, [], properties)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Append only the rows whose key isn't in the table yet, so that reruns are idempotent."""
        if self.exists():
            new_df = df.join(
                self.read().select(*keys).distinct(), list(keys), "left_anti"
            )
            df = new_df.select(*map(named, df.columns))
        return self.append(df)

    def rewrite_parts(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        properties: Properties | None = None,
    ) -> int:
        """Rewrite the given partitions by applying ``transform``. Other partitions are neither read nor written."""
        snapshot = self._existing()
        folders = snapshot.folders_holding(partitions.__contains__)
        return self._write(
            snapshot,
            transform(self._scan(snapshot, folders, bookkeeping=True)),
            folders,
            properties,
        )

    def merge(
        self,
        changes_df: DataFrame,
        rule: MergeRule,
        properties: Properties | None = None,
    ) -> int:
        """Upsert ``changes_df``, rewriting only the partitions with changed rows. Create the table if needed.

        Nothing is committed if no row changes. ``changes_df`` is evaluated more than once, so cache it if
        it is expensive to compute.
        """
        snapshot = self.version()
        if not snapshot.number:
            return self._write(snapshot, rule.winners(changes_df), [], properties)
        partition_expr = (
            self._part(snapshot)
            if (self.dated_by or self.bucketed_by) in rule.keys
            else F.lit(None).cast("int")
        )
        partition_bytes = dict(
            changes_df.groupBy(partition_expr).agg(total_bytes(changes_df)).collect()
        )

        def get_folders(partitions: Collection[int | None]) -> list[str]:
            return snapshot.folders_holding(
                lambda partition: partition in partitions or None in partitions
            )

        # Change detection saves nothing here: unpartitioned data is fully rewritten, and new columns change every match.
        is_first_load = None in snapshot.folders.values() and not set(
            changes_df.columns
        ) <= set(snapshot.schema.names)
        if get_folders(partition_bytes) and partition_bytes and not is_first_load:
            target_df = self._scan(
                snapshot, get_folders(partition_bytes), bookkeeping=True
            )
            changed_partitions = (
                find_changed_keys(
                    target_df, changes_df, rule, sum(partition_bytes.values())
                )
                .select(partition_expr)
                .distinct()
                .collect()
            )
            partition_bytes = {
                partition: partition_bytes[partition]
                for (partition,) in changed_partitions
            }
            changes_df = (
                changes_df
                if None in partition_bytes
                else changes_df.filter(partition_expr.isin(list(partition_bytes)))
            )
        if not partition_bytes:
            self._on_write(self)
            return 0
        target_df = self._scan(snapshot, get_folders(partition_bytes), bookkeeping=True)
        merged_df = upsert(target_df, changes_df, rule, sum(partition_bytes.values()))
        target_count = target_df.count() if self._has_many_parts(snapshot) else 0
        return self._write(
            snapshot, merged_df, get_folders(partition_bytes), properties, target_count
        )

    def compact(self) -> int:
        """Compact each partition that appends have spread over multiple directories into a single directory."""
        snapshot = self._existing()
        folder_counts = Counter(snapshot.folders.values())
        folders = [
            folder
            for folder, partition in snapshot.folders.items()
            if folder_counts[partition] > 1
        ]
        return (
            self._write(
                snapshot, self._scan(snapshot, folders, bookkeeping=True), folders, None
            )
            if folders
            else 0
        )

    def set_properties(self, properties: Properties) -> None:
        """Commit new properties without changing the data."""
        snapshot = self._existing()
        self._commit(snapshot, snapshot.schema, snapshot.folders, properties)

    def _existing(self) -> TableVersion:
        snapshot = self.version()
        if not snapshot.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return snapshot

    def _part(self, snapshot: TableVersion) -> Column:
        if self.dated_by:
            return snapshot.period_column(named(self.dated_by))
        return F.pmod(F.xxhash64(named(self.bucketed_by)), F.lit(snapshot.n_buckets))

    def _has_many_parts(self, snapshot: TableVersion) -> bool:
        return bool(
            self.bucketed_by or (self.dated_by and snapshot.months_per_period < 12)
        )

    def _visible(self, snapshot: TableVersion, bookkeeping: bool) -> StructType:
        return StructType(
            [
                column
                for column in snapshot.schema
                if bookkeeping or column.name not in self._bookkeeping
            ]
        )

    def _scan(
        self, snapshot: TableVersion, folders: Sequence[str], bookkeeping: bool
    ) -> DataFrame:
        paths = [
            f"{self.path}/{folder}" if folder.startswith("data/") else folder
            for folder in folders
        ]
        schema = self._visible(snapshot, bookkeeping)
        if not paths:
            return self.spark.range(0).select(
                *(F.lit(None).cast(c.dataType).alias(c.name) for c in schema)
            )
        with setting(self.spark, LISTING_SETTING, FOLDERS_LISTED_DIRECTLY):
            return self.spark.read.schema(schema).parquet(*paths)

    def _parts_in(self, folder: str) -> dict[str, int]:
        names = HadoopDirectory(self.spark, f"{self.path}/{folder}").names()
        return {
            f"{folder}/{name}": int(name.split("=")[1])
            for name in names
            if name.startswith((PERIOD, BUCKET))
        }

    def _write(
        self,
        snapshot: TableVersion,
        df: DataFrame,
        replaced_folders: Sequence[str],
        properties: Properties | None,
        expected_rows: int = 0,
    ) -> int:
        folder = f"data/{uuid.uuid4().hex}"
        schema = df.schema
        observation = Observation()
        partition_column = (
            PERIOD if self.dated_by else BUCKET if self.bucketed_by else None
        )
        if partition_column:
            df = df.withColumn(partition_column, self._part(snapshot))
            if (
                self._has_many_parts(snapshot)
                and estimate_sort_partitions(self.spark, expected_rows) <= 1
            ):
                # Rebalance to avoid every task writing a small file to each of the many partitions.
                df = df.hint("rebalance", partition_column)
        writer = df.observe(observation, F.count("*").alias("rows")).write
        codec = self.spark.conf.get(CODEC_SETTING, DEFAULT_CODEC)
        writer.parquet(
            f"{self.path}/{folder}", partitionBy=partition_column, compression=codec
        )

        rows_written = observation.get["rows"]
        folders = {
            name: partition
            for name, partition in snapshot.folders.items()
            if name not in replaced_folders
        }
        if rows_written:
            folders |= self._parts_in(folder) if partition_column else {folder: None}
        if (
            folders != snapshot.folders
            or schema.simpleString() != snapshot.schema.simpleString()
            or properties
        ):
            self._commit(snapshot, schema, folders, properties)
        self._on_write(self)
        return rows_written

    def _commit(
        self,
        snapshot: TableVersion,
        schema: StructType,
        folders: Mapping[str, int | None],
        properties: Properties | None,
    ) -> None:
        manifest = {
            "months_per_period": snapshot.months_per_period,
            "n_buckets": snapshot.n_buckets,
            "folders": folders,
            "properties": {**snapshot.properties, **(properties or {})},
            "schema": schema.jsonValue(),
        }
        self._log.write(snapshot.number + 1, manifest)
