"""Near-duplicate detection for embeddings, using an exact tiled similarity join with PCA-based pruning.

Unit vectors are rotated onto their principal axes, so the leading coordinates have the most variance. A pair's
cosine similarity is at most the dot product of its leading coordinates plus the product of the residual norms.
This upper bound is tightened in stages, and a pair is pruned as soon as it can't reach the threshold.

Tiles are range partitions on the first coordinate. Similar vectors are close in every coordinate, so a tile is
only compared with the tiles within that distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    assign_components,
    with_duplicate_counts,
)
from barloom.llm.runtime import Batches, map_batches, repartition_for_compute, stored
from barloom.llm.vectors import to_matrix, prepare_vectors
from barloom.operators.skew import lookup_join

# Slack added to the pruning bounds, far larger than their rounding errors.
COSINE_TOLERANCE = 1e-9
CELLS_PER_TILE = 16
# A task compares blocks of this many rows and columns at a time.
BLOCK_ROWS = 512
# While more than this fraction of a block's pairs remains, matrix products are faster than per-pair dot products.
DENSITY_THRESHOLD = 0.02


def find_cosine_duplicates(
    embeddings_df: DataFrame, threshold: float = 0.95, tile_bytes: int = 4 << 20
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``; return one row per vector.

    ``n_links`` counts the other directly linked vectors, including exact duplicates. ``component_id`` is the
    minimum ``vec_id`` in the connected component, and ``kept`` marks the vector with that id. Vectors that are
    null, empty or zero, or contain a null or non-finite value, are never linked. Rows with a null id are not
    linked either; they are kept, with a null ``component_id``. For duplicate ids, only the greatest vector is
    used. Shorter vectors are zero-padded.

    Args:
        tile_bytes: The size of a tile as doubles. A task holds two tiles; larger tiles reduce shuffle volume.
    """
    members_df = with_duplicate_counts(stored(prepare_vectors(embeddings_df)), "vec_id")
    distinct_df = members_df.filter("vec_id = item").select(
        "item", "copies", "embedding"
    )
    n_vectors, dimension = distinct_df.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    axes_bc = embeddings_df.sparkSession.sparkContext.broadcast(
        compute_principal_axes(distinct_df, dimension)
    )

    def project_onto_first_axis(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "lead",
                pa.array(_unit(batch["embedding"], dimension) @ axes_bc.value[:, 0]),
            )

    def compare_tile_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _compare_tiles(
            table.sort_by("tile"), key[0] == key[1], axes_bc.value, threshold
        )

    projected_df = map_batches(
        distinct_df,
        project_onto_first_axis,
        distinct_df.withColumn("lead", F.lit(0.0)).schema,
    )
    tiled_df = _assign_tiles(
        stored(projected_df), n_vectors, tile_rows=max(1, tile_bytes // (8 * dimension))
    )
    replicated_df = (
        lookup_join(
            tiled_df,
            _candidate_tile_ranges(
                tiled_df, math.sqrt(max(2 - 2 * threshold, 0) + COSINE_TOLERANCE)
            ),
            ["tile"],
            "inner",
        )
        .withColumn("partner", F.explode(F.sequence("first_partner", "last_partner")))
        .selectExpr(
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
            "tile",
            *distinct_df.columns,
        )
    )
    link_counts_df = (
        repartition_for_compute(replicated_df, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(compare_tile_pair, LINK_COUNTS_SCHEMA)
    )
    return assign_components(
        members_df.select("vec_id", "item", "copies"), link_counts_df
    ).selectExpr(
        "vec_id",
        "n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def compute_principal_axes(vectors_df: DataFrame, dimension: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' covariance matrix, as columns in descending eigenvalue order."""

    def compute_partial_moments(batches: Batches) -> Batches:
        gram = np.zeros((dimension + 1, dimension + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_unit(batch["embedding"], dimension), np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partials_df = map_batches(
        vectors_df.select("embedding"),
        compute_partial_moments,
        "cell bigint, value double",
    )
    totals = partials_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((dimension + 1, dimension + 1))
    gram.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    products = gram[:-1, :-1]
    sums = gram[-1, :-1]
    count = max(gram[-1, -1], 1)
    return np.ascontiguousarray(
        np.linalg.eigh(products - np.outer(sums, sums) / count).eigenvectors[:, ::-1]
    )


def _assign_tiles(projected_df: DataFrame, n_vectors: int, tile_rows: int) -> DataFrame:
    """Add a ``tile`` column by building a fine-grained histogram of ``lead`` and grouping consecutive bins.

    A bin that overflows a tile is hash-partitioned across as many tiles as it needs.
    """
    n_bins = CELLS_PER_TILE * math.ceil(max(n_vectors, 1) / tile_rows)
    binned_df = projected_df.withColumn("cell", F.floor(F.col("lead") * n_bins))
    row_offset = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy("cell")
    ) - F.col("count")
    histogram_df = binned_df.groupBy("cell").count().withColumn("before", row_offset)
    return lookup_join(binned_df, histogram_df, ["cell"], "inner").selectExpr(
        *projected_df.drop("lead").columns,
        f"(before + pmod(xxhash64(item), count)) div {tile_rows} AS tile",
        f"cell / {n_bins} AS low",
        f"(cell + 1) / {n_bins} AS high",
    )


def _candidate_tile_ranges(tiled_df: DataFrame, max_distance: float) -> DataFrame:
    """For each ``tile``, find the first and last tile within ``max_distance`` along the first coordinate."""
    extents_df = tiled_df.groupBy("tile").agg(
        F.min("low").alias("low"), (F.max("high") + max_distance).alias("high")
    )
    events_df = extents_df.selectExpr(
        "tile",
        "inline(array((low AS at, true AS opens), (high AS at, false AS opens)))",
    )
    sweep_window = Window.partitionBy(F.lit(0))
    last_opened = F.max(F.when(F.col("opens"), F.col("tile"))).over(
        sweep_window.orderBy("at")
    )
    first_unclosed = F.min(F.when(~F.col("opens"), F.col("tile"))).over(
        sweep_window.orderBy(F.desc("at"))
    )
    overlaps = events_df.select(
        "tile", first_unclosed.alias("first"), last_opened.alias("last")
    ).groupBy("tile")
    return overlaps.agg(
        F.min("first").alias("first_partner"), F.max("last").alias("last_partner")
    )


def _unit(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = to_matrix(vectors, dimension)
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tiles(
    table: pa.Table, is_self_join: bool, axes: np.ndarray, threshold: float
) -> pa.Table:
    """Find the links between two tiles, or within a single tile. ``table`` must be sorted by tile."""
    pair_finder = _SimilarPairFinder(
        _unit(table["embedding"], len(axes)), axes, threshold
    )
    link_counter = LinkCounter(table["item"].to_numpy(), table["copies"].to_numpy())
    tile_ids = table["tile"].to_numpy()
    n_left = np.searchsorted(tile_ids, tile_ids[0], side="right")
    for row_start in range(0, n_left, BLOCK_ROWS):
        for col_start in range(
            row_start if is_self_join else n_left, len(table), BLOCK_ROWS
        ):
            left, right = pair_finder.links(
                slice(row_start, min(row_start + BLOCK_ROWS, n_left)),
                slice(col_start, col_start + BLOCK_ROWS),
            )
            link_counter.add(left[left < right], right[left < right])
    return link_counter.table()


class _SimilarPairFinder:
    """Finds the pairs of a task's unit vectors that meet the similarity threshold, block by block."""

    def __init__(
        self, unit_vectors: np.ndarray, axes: np.ndarray, threshold: float
    ) -> None:
        self._unit = unit_vectors
        self._threshold = threshold
        rotated = unit_vectors @ axes
        dimension = len(axes)
        split_points = sorted({dimension // 4, dimension // 2} - {0})
        # Each stage stores its coordinates followed by the residual norm, so one dot product gives the bound.
        self._steps = [
            np.column_stack(
                [rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1)]
            )
            for start, end in zip([0, *split_points], split_points)
        ]

    def links(self, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the similar pairs between two slices of vectors."""
        cutoff = self._threshold - COSINE_TOLERANCE
        bound = 1.0
        residual_norms = None
        for stage_idx, stage in enumerate(self._steps):
            product = stage[rows] @ stage[columns].T
            bound = (
                product
                if residual_norms is None
                else bound
                - np.outer(residual_norms[rows], residual_norms[columns])
                + product
            )
            residual_norms = stage[:, -1]
            candidates = np.flatnonzero(bound >= cutoff)
            if len(candidates) <= DENSITY_THRESHOLD * bound.size:
                left, right = np.divmod(candidates, bound.shape[1])
                return self._singly(
                    left + rows.start,
                    right + columns.start,
                    bound.flat[candidates],
                    stage_idx,
                )
        left, right = np.nonzero(
            self._unit[rows] @ self._unit[columns].T >= self._threshold
        )
        return left + rows.start, right + columns.start

    def _singly(
        self, left: np.ndarray, right: np.ndarray, bound: np.ndarray, stage_idx: int
    ) -> tuple[np.ndarray, ...]:
        for prev_stage, stage in zip(
            self._steps[stage_idx:], self._steps[stage_idx + 1 :]
        ):
            bound = (
                bound
                - prev_stage[left, -1] * prev_stage[right, -1]
                + np.vecdot(stage[left], stage[right])
            )
            is_candidate = bound >= self._threshold - COSINE_TOLERANCE
            left = left[is_candidate]
            right = right[is_candidate]
            bound = bound[is_candidate]
        is_link = np.vecdot(self._unit[left], self._unit[right]) >= self._threshold
        return left[is_link], right[is_link]
