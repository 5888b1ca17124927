"""Pack document chunks into training sequences using hierarchical best-fit bin packing.

Chunks are partitioned into groups of bounded size, and each group is packed with best-fit decreasing.
Nearly full bins are final. Underfull bins from all groups become the items of the next level, where they
are packed again, until only one group remains or no more bins can be merged.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import named
from barloom.llm.runtime import stored
from barloom.operators.skew import EXACT_TYPES
from barloom.shipping import ship_package


def pack_sequences(
    chunks: DataFrame,
    max_tokens: int,
    min_fill_ratio: float = 0.995,
    group_items: int = 20_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, aiming for as few sequences as possible.

    Each sequence holds up to ``max_tokens`` tokens, contiguous from offset 0. Every row is packed, including
    duplicates. Rows of equal length are ordered by a hash of their values, so reruns are deterministic. Rows
    whose length is null, negative or above ``max_tokens`` get nulls. Existing ``sequence_id`` and ``offset``
    columns are replaced.

    Args:
        min_fill_ratio: Fraction of capacity at which a bin is considered full and is not repacked.
        group_items: Average number of items a task packs at a time.
    """
    chunks = chunks.drop("sequence_id", "offset")
    hash_columns = [
        named(column.name)
        for column in chunks.schema
        if isinstance(column.dataType, EXACT_TYPES)
    ]
    rows = stored(
        chunks.select(
            F.monotonically_increasing_id().alias("item"),
            F.xxhash64("length", *hash_columns).alias("lot"),
            F.col("length").cast("bigint").alias("size"),
            F.struct(*map(named, chunks.columns)).alias("whole"),
        )
    )
    items = rows.select("item", "lot", "size").filter(
        F.col("size").between(0, max_tokens)
    )
    placements = _pack_recursively(
        items,
        items.count(),
        max_tokens,
        min_fill_ratio * max_tokens,
        group_items,
        first_bin=0,
    )
    return rows.join(placements, "item", "left").select(
        "whole.*", F.col("bin").alias("sequence_id"), "offset"
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Returns each item's bin and offset within it."""
    bins, offsets, n_bins = [], [], 0
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        insort(open_bins, (free_space - size, bin_id))
    return bins, offsets


def _pack_recursively(
    items: DataFrame,
    n_items: int,
    capacity: int,
    min_fill: float,
    group_items: int,
    first_bin: int,
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each ``item``, recursively repacking underfull bins."""
    n_groups = max(1, -(-n_items // group_items))

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("size", "descending"), ("lot", "ascending"), ("item", "ascending")]
        )
        sizes = group["size"].to_numpy()
        bins, offsets = map(np.array, pack_best_fit(sizes.tolist(), capacity))
        bin_ids = first_bin + bins * n_groups + key[0].as_py()
        fills = np.bincount(bins, sizes).astype(np.int64)
        return pa.table(
            {
                "item": group["item"],
                "bin": bin_ids,
                "offset": offsets,
                "fill": fills[bins],
            }
        )

    ship_package(items.sparkSession)
    groups = _assign_groups(items, n_groups, group_items).groupBy("group")
    packed = stored(
        groups.applyInArrow(
            pack_group, "item bigint, bin bigint, offset bigint, fill bigint"
        )
    )
    if n_groups == 1:
        return packed.drop("fill")
    bins = packed.select("bin", "fill").distinct()
    n_bins, n_underfull, last_bin = bins.agg(
        F.count("*"), F.count_if(F.col("fill") < min_fill), F.max("bin")
    ).first()
    if n_bins == n_items or n_underfull < 2:
        return packed.drop("fill")

    underfull = bins.filter(F.col("fill") < min_fill).selectExpr(
        "bin AS item", "xxhash64(bin) AS lot", "fill AS size"
    )
    repacked = _pack_recursively(
        underfull, n_underfull, capacity, min_fill, group_items, last_bin + 1
    )
    bin_mapping = repacked.selectExpr(
        "item AS bin", "bin AS moved_to", "offset AS moved_by"
    )
    return packed.join(bin_mapping, "bin", "left").selectExpr(
        "item",
        "coalesce(moved_to, bin) AS bin",
        "offset + coalesce(moved_by, 0) AS offset",
    )


def _assign_groups(items: DataFrame, n_groups: int, group_items: int) -> DataFrame:
    """Assign a ``group`` by row hash (``lot``). Heavily duplicated rows are distributed by item id to avoid skew."""
    if n_groups == 1:
        return items.withColumn("group", F.lit(0))
    hot_keys = items.groupBy("lot").count().filter(F.col("count") > group_items / 4)
    group_key = F.when(F.isnull("count"), F.col("lot")).otherwise(F.xxhash64("item"))
    return (
        items.join(stored(hot_keys), "lot", "left")
        .withColumn("group", F.pmod(group_key, F.lit(n_groups)))
        .drop("count")
    )
