"""Broadcast and parallelism decisions based on measured DataFrame sizes instead of planner estimates."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from barloom.functions.columns import quote
from barloom.session import checkpointed

BROADCAST_SETTING = "spark.barloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
MIN_TASK_BYTES = 4 << 20
# Rows that one task can sort without spilling, assuming a few dozen numeric columns.
TASK_ROWS_SETTING = "spark.barloom.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000
BYTES_PER_FIELD = 16
# Size of a numeric array element, including its null bit.
BYTES_PER_NUMBER = 9

_BROADCAST_LIMIT = ContextVar("broadcast_limit", default=math.inf)


class TableSize(NamedTuple):
    """A table's row count and an upper bound on its in-memory size in bytes."""

    rows: int
    bytes: int


def total_bytes(df: DataFrame) -> Column:
    """Build the aggregate expression that computes :attr:`TableSize.bytes`."""
    size_exprs = (
        _byte_size_sql(quote(field.name), field.dataType) for field in df.schema
    )
    return F.expr(f"coalesce(sum({' + '.join(['0L', *size_exprs])}), 0)")


def _byte_size_sql(value: str, data_type: DataType) -> str:
    """Return SQL for the size of one value in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        size_sql = f"octet_length({value})"
    elif isinstance(data_type, StructType):
        size_sql = " + ".join(
            [
                "0",
                *(
                    _byte_size_sql(f"{value}.{quote(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, IntegralType | FloatType | DoubleType
    ):
        size_sql = f"{BYTES_PER_FIELD} + {BYTES_PER_NUMBER}L * array_size({value})"
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({value}, 0L, (size, item) -> size + {_byte_size_sql('item', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        size_sql = f"{_byte_size_sql(f'map_keys({value})', keys_type)} + {_byte_size_sql(f'map_values({value})', values_type)}"
    else:
        return str(BYTES_PER_FIELD)
    return f"{BYTES_PER_FIELD}L + coalesce({size_sql}, 0)"


def compute_table_size(df: DataFrame) -> TableSize:
    """Compute a DataFrame's row count and size in bytes."""
    return TableSize(*df.agg(F.count("*"), total_bytes(df)).first())


def settle(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpointed
) -> tuple[DataFrame, int]:
    """Materialize ``df`` to shared storage and measure its size in bytes in the same pass.

    The result is coalesced to a partition count that suits the measured size.

    Args:
        materialize: Function that writes the DataFrame and reads it back.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, total_bytes(df).alias("bytes"))
    )
    n_bytes = observation.get["bytes"]
    return materialized_df.coalesce(n_bytes // MIN_TASK_BYTES + 1), n_bytes


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the broadcast threshold."""
    return n_bytes <= min(
        _BROADCAST_LIMIT.get(),
        int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))),
    )


@contextmanager
def broadcast_limit(n_bytes: int) -> Iterator[None]:
    """Lower the broadcast threshold for joins that the current thread builds inside the ``with`` block."""
    token = _BROADCAST_LIMIT.set(min(n_bytes, _BROADCAST_LIMIT.get()))
    try:
        yield
    finally:
        _BROADCAST_LIMIT.reset(token)


def broadcast_if_fits(df: DataFrame, max_bytes: int) -> DataFrame:
    """Add a broadcast hint if the known size bound ``max_bytes`` is within the threshold; otherwise the join shuffles."""
    return F.broadcast(df) if fits_broadcast(df.sparkSession, max_bytes) else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` and add a broadcast hint if it is small enough.

    Intended for the small result of a large computation. Adaptive query execution (AQE) would also detect
    this, but only after shuffling the other side of the join.
    """
    return broadcast_if_fits(*settle(df))


def estimate_sort_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of partitions needed to sort ``n_rows`` rows in memory."""
    return math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Repartition by ``keys`` before a sort if one partition per core would exceed the per-task row limit.

    AQE sizes partitions by compressed shuffle bytes, regardless of how much the rows widen afterwards.
    """
    n_partitions = estimate_sort_partitions(df.sparkSession, max_rows)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before expensive processing if there are fewer non-empty partitions than cores.

    Spark splits a scan by compressed bytes and never within a row group. Larger inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    (n_nonempty_partitions,) = (
        df.select(F.spark_partition_id().alias("task"))
        .agg(F.size(F.collect_set("task")))
        .first()
    )
    return df if n_nonempty_partitions >= n_cores else df.repartition(n_cores, key)
