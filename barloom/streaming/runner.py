"""Read a landing directory as a stream and process its micro-batches with exactly-once semantics."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.sources.downloads import read_downloads
from barloom.sources.files import HadoopDirectory
from barloom.sources.schemas import get_schema_ddl
from barloom.sources.tables import Properties, Table
from barloom.sources.warehouse import Warehouse


def read_landing_stream(
    spark: SparkSession,
    path: str,
    name: str,
    *,
    files_per_batch: int | None = None,
    plain: bool = False,
) -> DataFrame:
    """Stream the files arriving at ``path`` using the schema of the declared table ``name``.

    Files are read as Parquet by default, or as raw downloads if ``plain`` is set.
    """
    # By default Spark skips files that are a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if plain:
        return read_downloads(reader, path, name)
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.schema(get_schema_ddl(name)).parquet(
        re.sub(r"\.parquet$", ".{parquet}", str(path))
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent write helpers, since Spark may replay the last batch after a restart.

    Merges are already idempotent. Other writes go through :meth:`append_to` or :meth:`fold_into`,
    which commit the batch ID atomically with the rows and skip batches already committed to the table.
    """

    rows: DataFrame
    stream_id: str
    number: int

    def append_to(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` unless this batch is already committed. Return the number of rows written."""
        table = table.pinned()
        return 0 if self._is_in(table) else table.append(df, self._mark)

    def fold_into(
        self, table: Table, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Overwrite the table with ``combine`` applied to the union of its rows and ``df``.

        Skip the write if this batch is already committed. Return the number of rows written.
        """
        table = table.pinned()
        if self._is_in(table):
            return 0
        return table.replace(
            combine(df.unionByName(table.read()) if table.exists() else df), self._mark
        )

    @property
    def _mark(self) -> Properties:
        return {f"stream.{self.stream_id}": self.number}

    def _is_in(self, table: Table) -> bool:
        return table.properties.get(f"stream.{self.stream_id}", -1) >= self.number


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[Warehouse, MicroBatch], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch, resuming from the checkpoint for ``name``.

    The query stops after processing all available data, unless a ``trigger_interval`` such as '1 minute' is given.
    """
    checkpoint = f"{warehouse.root}/checkpoints/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = HadoopDirectory(warehouse.spark, checkpoint).read_json("metadata")[
            "id"
        ]
        batch_handler(warehouse, MicroBatch(batch_df, stream_id, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
