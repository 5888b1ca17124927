"""Window functions over series too long for one task.

A regular window sends an entire series to one task. These operators split it into chunks that
overlap enough to cover the window frames, which gives the same result in parallel.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike
from barloom.operators.skew import HotKeys
from barloom.session import checkpointed

AddColumns = Callable[[DataFrame, WindowSpec], DataFrame]

# Spark buffers a window partition in an in-memory array up to this many rows.
WINDOW_BUFFER_ROWS = 4096
# monotonically_increasing_id() stores the row number in these low bits and the partition id in the upper bits.
ROW_BITS = 33


def with_global_row_index(
    rows: DataFrame, order_by: Sequence[ColumnLike], index_column: str
) -> DataFrame:
    """Add a zero-based global row index in the given order, without moving all rows to one partition.

    Ties are distributed by input partition, so large runs of duplicates are split too.
    The sorted rows are checkpointed, because recomputing them could produce different range boundaries.
    """
    sorted_df = checkpointed(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn(index_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_column, ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset_array = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")
    return sorted_df.withColumn(
        index_column, offset_array[partition_id] + F.col(index_column) % (1 << ROW_BITS)
    )


def over_chunks(
    rows: DataFrame,
    keys: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    add_columns: AddColumns,
    *,
    preceding: int = 0,
    following: int = 0,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Apply ``add_columns(rows, window)`` to every series in overlapping chunks.

    The added columns may look at most ``preceding`` rows back and ``following`` rows ahead in total.
    """
    overlap = preceding + following
    chunk_size = chunk_rows or max(WINDOW_BUFFER_ROWS - overlap, 8 * overlap)
    position = F.col("_position")
    chunk_ids = F.sequence(
        F.floor((position - following) / chunk_size),
        F.floor((position + preceding) / chunk_size),
    )
    chunked_df = with_global_row_index(
        rows, [*keys, *order_by], "_position"
    ).withColumn("_chunk", F.explode(chunk_ids))
    return (
        add_columns(chunked_df, Window.partitionBy("_chunk", *keys).orderBy(position))
        .filter(F.col("_chunk") == F.floor(position / chunk_size))
        .drop("_chunk", "_position")
    )


def over_groups(
    rows: DataFrame,
    keys: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    add_columns: AddColumns,
    *,
    preceding: int = 0,
    following: int = 0,
) -> DataFrame:
    """Apply :func:`over_chunks` to hot keys and a regular window to the rest. Use when most groups are small."""
    apply_chunked = partial(over_chunks, preceding=preceding, following=following)
    if not keys:
        return apply_chunked(rows, keys, order_by, add_columns)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return add_columns(rows, window)
    regular_df, hot_df = hot_keys.split(rows)
    return add_columns(regular_df, window).unionByName(
        apply_chunked(hot_df, keys, order_by, add_columns)
    )
