"""Exact top-k correlated peers for each series, without materializing a row per pair.

Series are hash-partitioned into tiles of bounded size, each stored as one row with a series-by-time matrix, and tiles
are assigned to groups. Each task processes two groups, computes the pairwise moments of two tiles over shared
timestamps with a few matrix products, and returns only each series' top peers. A tile is shuffled once per group
that it is paired with.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.columns import named
from barloom.session import checkpointed
from barloom.shipping import ship_package

# Correlations are rounded to this many decimals for ranking. Ties are broken by peer key.
DECIMALS = 9
# Maximum tiles per group. Groups are smaller if cores would otherwise be idle.
TILES_PER_GROUP = 8


def most_correlated(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    *,
    top: int,
    min_shared: int = 2,
    min_deviation: float = 0.0,
    tile_series: int = 1024,
) -> DataFrame:
    """Return each key's ``top`` peers by Pearson correlation.

    The input must have one finite value per key and timestamp. Each pair of series is compared on its shared
    timestamps. The output columns are the key, ``position``, ``peer``, ``n_shared`` and ``correlation``.

    Args:
        min_shared: Minimum number of shared timestamps per pair.
        min_deviation: Sample standard deviation that both series must exceed over the shared timestamps.
        tile_series: Average number of series per tile.
    """
    series_df = df.groupBy(named(key).alias("key")).agg(
        F.collect_list(named(time)).alias("times"),
        F.collect_list(named(value).cast("double")).alias("values"),
    )
    series_df = checkpointed(series_df.filter(F.size("times") >= min_shared))
    n_tiles = max(1, math.ceil(series_df.count() / tile_series))

    def correlate_groups(group_ids: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tiles = list(table.to_struct_array())
        low, high = (
            [tile for tile in tiles if tile["shelf"] == group_id]
            for group_id in group_ids
        )
        batches = []
        for left, right in (
            combinations_with_replacement(low, 2)
            if group_ids[0] == group_ids[1]
            else product(low, high)
        ):
            n_shared, correlation = _correlate_tiles(
                left, right, max(min_shared, 2), min_deviation
            )
            tile_keys = left["keys"].values, right["keys"].values
            batches.append(_select_top_peers(*tile_keys, n_shared, correlation, top))
            if left["tile"] != right["tile"]:
                batches.append(
                    _select_top_peers(
                        *reversed(tile_keys), n_shared.T, correlation.T, top
                    )
                )
        return pa.Table.from_batches(batches)

    ship_package(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_groups = max(
        min(n_tiles, math.ceil(math.sqrt(2 * n_cores))),
        math.ceil(n_tiles / TILES_PER_GROUP),
    )
    key_type = series_df.schema["key"].dataType.simpleString()
    rank_window = Window.partitionBy("key").orderBy(
        F.round("correlation", DECIMALS).desc(), "peer"
    )
    return (
        _build_tiles(series_df, n_tiles)
        .withColumn("shelf", F.col("tile") % n_groups)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
        .withColumns(
            {"low": F.least("shelf", "other"), "high": F.greatest("shelf", "other")}
        )
        .repartition(n_groups**2, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            correlate_groups,
            f"key {key_type}, peer {key_type}, n_shared bigint, correlation double",
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select(F.col("key").alias(key), "position", "peer", "n_shared", "correlation")
    )


def _build_tiles(series_df: DataFrame, n_tiles: int) -> DataFrame:
    """Build one row per ``tile`` with sorted ``keys``, ``times`` and a ``matrix`` of centred values (NaN if missing)."""

    def pack_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        keys, times, values = (
            table[name].combine_chunks() for name in ("key", "times", "values")
        )
        encoded_times = times.flatten().dictionary_encode()
        matrix = np.full((len(table), len(encoded_times.dictionary)), np.nan)
        row_indices = np.repeat(np.arange(len(table)), times.value_lengths().to_numpy())
        matrix[row_indices, encoded_times.indices.to_numpy()] = (
            values.flatten().to_numpy()
        )
        # Centre each series to avoid precision loss in the sums of squares. The median is robust to outliers.
        matrix -= np.nanmedian(matrix, axis=1, keepdims=True)
        list_arrays = [
            pa.ListArray.from_arrays([0, len(array)], array)
            for array in (keys, encoded_times.dictionary)
        ]
        return pa.table(
            [table["tile"][:1], *list_arrays, [matrix.tobytes()]],
            ["tile", "keys", "times", "matrix"],
        )

    dtypes = dict(series_df.dtypes)
    schema = f"tile bigint, keys array<{dtypes['key']}>, times {dtypes['times']}, matrix binary"
    tiled_df = series_df.withColumn("tile", F.pmod(F.xxhash64("key"), F.lit(n_tiles)))
    return tiled_df.groupBy("tile").applyInArrow(pack_tile, schema)


def _correlate_tiles(
    left: pa.StructScalar, right: pa.StructScalar, min_shared: int, min_deviation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise shared timestamp counts and correlations for two tiles. Ineligible pairs get NaN correlation."""
    indices = (
        pc.index_in(left["times"].values, right["times"].values)
        .fill_null(-1)
        .to_numpy()
    )
    (x, mask_x), (y, mask_y) = _values_and_mask(
        left, np.flatnonzero(indices >= 0)
    ), _values_and_mask(right, indices[indices >= 0])
    n = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    with np.errstate(all="ignore"):
        sum_sq_x = x**2 @ mask_y.T - sum_x**2 / n
        sum_sq_y = mask_x @ y.T**2 - sum_y**2 / n
        correlation = (x @ y.T - sum_x * sum_y / n) / np.sqrt(sum_sq_x * sum_sq_y)
    exceeds_min_deviation = np.minimum(sum_sq_x, sum_sq_y) > min_deviation**2 * (n - 1)
    correlation = np.where(
        (n >= min_shared) & exceeds_min_deviation, correlation.clip(-1, 1), np.nan
    )
    if left["tile"] == right["tile"]:
        correlation = (correlation + correlation.T) / 2
        np.fill_diagonal(correlation, np.nan)
    return n.astype(np.int64), correlation


def _values_and_mask(
    tile: pa.StructScalar, col_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected matrix columns with missing values set to 0, and a mask that is 1 where a value exists."""
    matrix = (
        np.frombuffer(tile["matrix"].as_buffer())
        .reshape(len(tile["keys"]), -1)
        .take(col_indices, axis=1)
    )
    mask = np.isfinite(matrix)
    return np.where(mask, matrix, 0.0), mask.astype(float)


def _select_top_peers(
    keys: pa.Array,
    peers: pa.Array,
    n_shared: np.ndarray,
    correlation: np.ndarray,
    top: int,
) -> pa.RecordBatch:
    """Select the ``top`` correlations in each matrix row. Columns are sorted by peer key, which breaks ties."""
    rounded = np.fmax(correlation.round(DECIMALS), -np.inf, order="C")
    kth = max(len(peers) - max(top, 1), 0)
    row, column = np.nonzero(
        rounded >= np.partition(rounded, kth, axis=1)[:, [kth]].clip(-1)
    )
    order = np.lexsort((column, -rounded[row, column], row))
    top_indices = order[np.arange(len(row)) - np.searchsorted(row, row) < top]
    row = row[top_indices]
    column = column[top_indices]
    pairs = {"key": keys.take(row), "peer": peers.take(column)}
    return pa.record_batch(
        {
            **pairs,
            "n_shared": n_shared[row, column],
            "correlation": correlation[row, column],
        }
    )
