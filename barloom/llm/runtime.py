"""Shared helpers for the corpus operators: materialization, deduplication by id and Arrow batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.columns import named
from barloom.operators.dedupe import deduplicate
from barloom.operators.skew import lookup_join
from barloom.session import setting
from barloom.shipping import ship_package
from barloom.sources.files import HadoopDirectory

Batches = Iterator[pa.RecordBatch]

# Bytes of text that a task processes at a time. Its working arrays use about twenty times as much memory.
SLICE_BYTES = 4 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory, so the result survives executor loss.

    Upstream shuffle files are cleaned up immediately, and the table is deleted when the program exits.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{HadoopDirectory.temporary(spark).uri}/rows"
    with setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so AQE doesn't coalesce it."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def deduplicate_by_id(
    rows: DataFrame, id_column: str, content_column: str
) -> DataFrame:
    """Keep the row with the greatest ``content_column`` value for each id. All rows with a null id are kept.

    Only the id column is scanned to find duplicates, and only the duplicated rows are shuffled.
    """
    id_counts = rows.select(id_column).dropna().groupBy(id_column).count()
    duplicate_ids = id_counts.filter("count > 1").select(id_column)
    if duplicate_ids.isEmpty():
        return rows
    row_structs = rows.select(
        id_column, F.struct(*map(named, rows.columns)).alias("whole")
    )
    order_by = [F.col("whole")[content_column].desc(), F.to_json("whole").desc()]
    deduplicated = deduplicate(
        lookup_join(row_structs, duplicate_ids, [id_column], "left_semi"),
        [id_column],
        order_by,
    )
    return (
        lookup_join(row_structs, duplicate_ids, [id_column], "left_anti")
        .union(deduplicated)
        .select("whole.*")
    )


def text_of(column: str = "text") -> Column:
    """Sanitize a text column for Python tasks: convert nulls to empty strings and replace invalid UTF-8."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``.

    Sets the session's Arrow batch size limit to ``SLICE_BYTES`` unless one is already configured. Larger batches
    only use more memory, both in the Python worker and off-heap in the executor.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))
    return rows.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``max_bytes`` of text in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        n_slices = max(1, round(sizes.sum() / max_bytes))
        slice_ids = (np.cumsum(sizes) - sizes) * n_slices // (sizes.sum() + 1)
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)
        pa.default_memory_pool().release_unused()
