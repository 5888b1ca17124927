"""An approximate k-nearest-neighbour graph by inner product, built with NN-descent.

A neighbour of a neighbour is likely to be a neighbour. Neighbour lists are initialised from random samples. Each
iteration joins every node's forward and reverse neighbours with their vectors, scores them pairwise, and adds a
candidate to a node's list if it outscores that node's worst neighbour. Pairs compared in an earlier iteration
are skipped. Every iteration is materialised, so losing an executor recomputes at most part of one iteration.

A neighbourhood has at most twice the degree, so each iteration produces a bounded number of rows per node at any
scale. Random initialisation needs more iterations on larger tables, so these are also seeded with the best
candidates among vectors with a similar direction.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from barloom.llm.links import with_duplicate_counts
from barloom.llm.runtime import Batches, map_batches, repartition_for_compute, stored
from barloom.llm.vectors import to_matrix, prepare_vectors
from barloom.operators.dedupe import top_n_per_key

# Per-owner node lists, sorted by descending score. ``fresh`` flags new entries that have not been expanded yet.
CANDIDATE_SCHEMA = "owner bigint, nodes array<bigint>, scores array<double>"
NEIGHBOUR_LIST_SCHEMA = f"{CANDIDATE_SCHEMA}, fresh array<boolean>"
# Constants of the MINSTD generator, whose step serves as a hash that both Spark and NumPy can compute.
HASH_MODULUS, HASH_FACTOR = 2**31 - 1, 48271
# A random initialisation block holds this fraction of all nodes, clamped to these row counts.
START_SHARE = 0.05
MIN_START_ROWS = 256
MAX_START_ROWS = 1024
# A cell holds about CELL_ROWS nodes near a sampled centroid, and is split if it exceeds twice that size.
CELL_ROWS, CELLS_PER_NODE = 2048, 12
MAX_CENTROID_BYTES = 8 << 20
PAIRS_PER_STEP = 1 << 17
# Target size of the vectors that one task receives for its local joins.
JOIN_BYTES_PER_TASK = 8 << 20


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index. Identical vectors are deduplicated into one node, identified by their minimum id.

    Attributes:
        nodes: ``node``, ``digest``, ``embedding`` and the node's forward and reverse ``neighbours``.
        members: ``vec_id`` and ``node`` of every indexed row.
        n_nodes, dimension: The number of nodes, and the maximum vector dimension.
        n_blocks: The number of blocks that the nodes are partitioned into for processing.
    """

    nodes: DataFrame
    members: DataFrame
    n_nodes: int
    dimension: int
    n_blocks: int


def build_graph(
    embeddings_df: DataFrame,
    degree: int = 32,
    max_iterations: int = 12,
    min_update_rate: float = 0.25,
    block_bytes: int = 2 << 20,
) -> NeighbourGraph:
    """Build a nearest-neighbour graph over all valid vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are excluded, as are rows
    with a null id. For duplicate ids, only the greatest vector is used. Shorter vectors are
    zero-padded.

    Args:
        degree: The number of neighbours per node. Up to as many reverse neighbours are added, nearest first.
        min_update_rate: Stop early when an iteration replaces at most this fraction of all neighbours.
        block_bytes: The size, as doubles, of the vectors in a block. A search visits the nodes block by block.
    """
    members_df = with_duplicate_counts(
        stored(prepare_vectors(embeddings_df).dropna(subset=["vec_id", "digest"])),
        "vec_id",
    )
    nodes_df = stored(
        members_df.filter("vec_id = item").selectExpr(
            "item AS node", "digest", "embedding"
        )
    )
    n_nodes, dimension = nodes_df.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    n_blocks = max(1, math.ceil(n_nodes * dimension * 8 / block_bytes))
    n_join_blocks = max(
        1, math.ceil(n_nodes * 2 * degree * dimension * 4 / JOIN_BYTES_PER_TASK)
    )

    vectors_df = stored(_pack_vectors(nodes_df, dimension))
    candidates_df = _find_block_neighbours(
        _assign_random_blocks(vectors_df, n_nodes), degree
    )
    if START_SHARE * n_nodes > MAX_START_ROWS:
        candidates_df = candidates_df.union(
            _find_block_neighbours(
                _assign_nearest_cells(vectors_df, n_nodes, dimension), degree
            )
        )
    neighbours_df = stored(merge_candidates(None, candidates_df, degree, n_join_blocks))
    for _ in range(max_iterations):
        candidates_df = _neighbours_of_neighbours(
            neighbours_df, vectors_df, degree, n_join_blocks
        )
        neighbours_df = stored(
            merge_candidates(neighbours_df, candidates_df, degree, n_join_blocks)
        )
        (n_updates,) = neighbours_df.agg(
            F.expr("coalesce(sum(size(array_remove(fresh, false))), 0)")
        ).first()
        if n_updates <= min_update_rate * degree * n_nodes:
            break
    adjacency_df = (
        _build_neighbourhoods(neighbours_df, degree)
        .groupBy("owner")
        .agg(F.collect_set("node"))
    )
    graph_df = stored(
        nodes_df.join(adjacency_df.toDF("node", "neighbours"), "node", "left")
    )
    return NeighbourGraph(
        graph_df,
        members_df.selectExpr("vec_id", "item AS node"),
        n_nodes,
        dimension,
        n_blocks,
    )


def get_block_ids(ids: np.ndarray, n_blocks: int) -> np.ndarray:
    """Hash each id to one of ``n_blocks`` blocks."""
    return (
        ids
        % HASH_MODULUS
        * HASH_FACTOR
        % HASH_MODULUS
        * HASH_FACTOR
        % HASH_MODULUS
        % n_blocks
    )


def block_column(id_col: str, n_blocks: int) -> Column:
    """Return the Spark expression equivalent to :func:`get_block_ids` for an id column."""
    hash_step = f"* {HASH_FACTOR} % {HASH_MODULUS}"
    return F.expr(
        f"pmod({id_col}, {HASH_MODULUS}L) {hash_step} {hash_step} % {n_blocks} AS block"
    )


def group_by_block(
    df: DataFrame, id_col: str | None = None, n_blocks: int = 1
) -> GroupedData:
    """Group rows by the block that ``id_col`` hashes to, or by the existing ``block`` column if it is omitted."""
    df = df.select("*", block_column(id_col, n_blocks)) if id_col else df
    # toDF assigns new attribute ids, so both sides of a cogroup can come from the same table.
    return repartition_for_compute(df, "block").toDF(*df.columns).groupBy("block")


def top_n_indices(
    owner: np.ndarray, node: np.ndarray, score: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of each owner's top ``n`` distinct nodes, grouped by owner, by descending score, then node.

    For duplicate (owner, node) pairs, only the first entry is used.
    """
    owner_code = _factorize(owner)
    distinct = run_offsets(
        np.maximum.accumulate(_factorize(owner_code << 32 | _factorize(node)))
    )[:-1]
    by_score = distinct[np.argsort(-score[distinct])]
    ranked = by_score[
        np.sort(owner_code[by_score] << 32 | np.arange(len(by_score))) & 0xFFFFFFFF
    ]
    tie_offsets = run_offsets(owner[ranked], score[ranked])
    if len(tie_offsets) <= len(ranked):
        ranked = ranked[np.lexsort((node[ranked], offsets_to_segment_ids(tie_offsets)))]
    offsets = run_offsets(owner[ranked])
    return ranked[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), n))]


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as integer codes, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def select_top_candidates(
    owner: np.ndarray,
    node: np.ndarray,
    score: np.ndarray,
    n: int,
    n_old: int | None = None,
) -> pa.Table:
    """Collect the :func:`top_n_indices` entries into one row per owner. With ``n_old``, flag later entries ``fresh``."""
    indices = top_n_indices(owner, node, score, n)
    offsets = run_offsets(owner[indices])
    flat_cols = {"nodes": node[indices], "scores": score[indices]} | (
        {} if n_old is None else {"fresh": indices >= n_old}
    )
    list_cols = {
        name: to_list_array(values, offsets) for name, values in flat_cols.items()
    }
    return pa.table({"owner": owner[indices[offsets[:-1]]], **list_cols})


def flatten_neighbour_lists(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten neighbour lists into parallel owner, node and score arrays."""
    nodes, offsets = from_list_array(table["nodes"])
    return (
        table["owner"].to_numpy()[offsets_to_segment_ids(offsets)],
        nodes,
        from_list_array(table["scores"])[0],
    )


def merge_candidates(
    neighbours_df: DataFrame | None, candidates_df: DataFrame, n: int, n_blocks: int
) -> DataFrame:
    """Merge candidates into each owner's neighbour list, keeping the top ``n``. New entries are flagged ``fresh``."""

    def merge_block(old: pa.Table, new: pa.Table) -> pa.Table:
        existing = flatten_neighbour_lists(old)
        candidates = flatten_neighbour_lists(new)
        return select_top_candidates(
            *map(np.concatenate, zip(existing, candidates)), n, n_old=len(existing[0])
        )

    grouped_candidates = group_by_block(candidates_df, "owner", n_blocks)
    if neighbours_df is None:
        return grouped_candidates.applyInArrow(
            lambda new: merge_block(new.slice(0, 0), new), NEIGHBOUR_LIST_SCHEMA
        )
    return (
        group_by_block(neighbours_df.drop("fresh"), "owner", n_blocks)
        .cogroup(grouped_candidates)
        .applyInArrow(merge_block, NEIGHBOUR_LIST_SCHEMA)
    )


def _pack_vectors(nodes_df: DataFrame, dimension: int) -> DataFrame:
    """Serialise each ``vector`` as float32 bytes, which are cheap to shuffle and precise enough to pick neighbours."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            float32_max = np.finfo(np.float32).max
            matrix = (
                to_matrix(batch["embedding"], dimension)
                .clip(-float32_max, float32_max)
                .astype(np.float32)
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "vector": pa.array(map(bytes, matrix), pa.binary()),
                }
            )

    return map_batches(
        nodes_df.select("node", "embedding"), pack, "node bigint, vector binary"
    )


def _unpack_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        b"".join(batch["vector"].to_numpy(zero_copy_only=False)), np.float32
    ).reshape(len(batch), -1)


def nth_largest(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each row's ``n``-th largest score (its minimum if it has fewer than ``n``) as a column vector."""
    kth = max(scores.shape[1] - n, 0)
    return np.partition(scores, kth, axis=1)[:, [kth]]


def _assign_random_blocks(vectors_df: DataFrame, n_nodes: int) -> DataFrame:
    """Assign each node to two random blocks, with one row per ``block``. The overlap keeps the graph connected."""
    n_blocks = max(
        1,
        math.ceil(
            n_nodes / min(max(START_SHARE * n_nodes, MIN_START_ROWS), MAX_START_ROWS)
        ),
    )
    replicated_df = vectors_df.withColumn("deal", F.explode(F.lit([0, 1])))
    return replicated_df.withColumn(
        "block", F.expr(f"deal * {n_blocks} + pmod(xxhash64(deal, node), {n_blocks})")
    )


def _assign_nearest_cells(
    vectors_df: DataFrame, n_nodes: int, dimension: int
) -> DataFrame:
    """Assign each node to the cells of its nearest centroids, which are a bounded sample of normalised vectors."""
    sample_size = min(
        math.ceil(n_nodes * CELLS_PER_NODE / CELL_ROWS),
        math.ceil(MAX_CENTROID_BYTES / (8 * dimension)),
    )
    sample = _unpack_vectors(
        vectors_df.orderBy(F.xxhash64("node"), "node").limit(sample_size).toArrow()
    ).astype(np.float64)
    norms = np.linalg.norm(sample, axis=1).clip(np.finfo(np.float64).tiny)
    centroids_bc = vectors_df.sparkSession.sparkContext.broadcast(sample.T / norms)
    n_cells = len(sample)
    cells_per_node = min(CELLS_PER_NODE, n_cells)
    chunk_size = math.ceil(PAIRS_PER_STEP / n_cells)

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                cells = np.argpartition(
                    _unpack_vectors(chunk) @ centroids_bc.value, -cells_per_node, axis=1
                )[:, -cells_per_node:]
                yield chunk.append_column(
                    "cells",
                    to_list_array(
                        cells.ravel(), np.arange(len(chunk) + 1) * cells_per_node
                    ),
                )

    assigned_df = stored(
        map_batches(
            repartition_for_compute(vectors_df, "node"),
            assign_cells,
            "node bigint, vector binary, cells array<bigint>",
        )
    )
    assigned_df = assigned_df.select("node", "vector", F.explode("cells").alias("cell"))
    salt_counts_df = assigned_df.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("n_pieces")
    )
    block_expr = f"cell + {n_cells} * pmod(xxhash64(cell, node), n_pieces) AS block"
    return assigned_df.join(F.broadcast(salt_counts_df), "cell").selectExpr(
        "node", "vector", block_expr
    )


def _find_block_neighbours(assigned_df: DataFrame, degree: int) -> DataFrame:
    """Generate candidates from each node's nearest neighbours within every ``block`` it is assigned to."""

    def find_nearest(group: pa.Table) -> pa.Table:
        ids = group["node"].to_numpy()
        matrix = _unpack_vectors(group).astype(np.float64)
        transposed, candidates = matrix.T.copy(), []
        for rows in np.array_split(
            np.arange(len(ids)), math.ceil(len(ids) ** 2 / PAIRS_PER_STEP)
        ):
            scores = matrix[rows] @ transposed
            scores[np.arange(len(rows)), rows] = -np.inf
            row, node = np.divmod(
                np.flatnonzero(scores >= nth_largest(scores, degree)), len(ids)
            )
            candidates.append((ids[rows[row]], ids[node], scores[row, node]))
        owner, node, score = map(np.concatenate, zip(*candidates))
        is_not_self = owner != node
        return select_top_candidates(
            owner[is_not_self], node[is_not_self], score[is_not_self], degree
        )

    return group_by_block(assigned_df).applyInArrow(find_nearest, CANDIDATE_SCHEMA)


def _build_neighbourhoods(neighbours_df: DataFrame, degree: int) -> DataFrame:
    """Return ``owner``, ``node`` and ``fresh`` for each owner's neighbours and top ``degree`` reverse neighbours."""
    edges_df = neighbours_df.select(
        "owner", F.inline(F.arrays_zip("nodes", "scores", "fresh"))
    )
    edges_df = edges_df.toDF("owner", "node", "score", "fresh")
    reverse_edges_df = edges_df.selectExpr(
        "node AS owner", "owner AS node", "score", "fresh"
    )
    return edges_df.union(
        top_n_per_key(reverse_edges_df, ["owner"], [F.desc("score"), "node"], degree)
    ).drop("score")


def _neighbours_of_neighbours(
    neighbours_df: DataFrame, vectors_df: DataFrame, degree: int, n_blocks: int
) -> DataFrame:
    """Generate candidates from nodes that share a neighbourhood. ``bar`` is a node's worst neighbour score."""
    thresholds_df = neighbours_df.select(
        F.col("owner").alias("node"), F.get("scores", degree - 1).alias("bar")
    )
    # Materialise so that both join sides come straight from a shuffle and AQE can split a hub's skewed partition.
    members_df = _build_neighbourhoods(neighbours_df, degree).join(
        stored(vectors_df.join(thresholds_df, "node")), "node"
    )
    return group_by_block(members_df, "owner", n_blocks).applyInArrow(
        _local_joins, CANDIDATE_SCHEMA
    )


def _local_joins(members: pa.Table) -> pa.Table:
    """Score each neighbourhood's pairs with at least one ``fresh`` member; return one row of candidates per member."""
    members = members.sort_by(
        [("owner", "ascending"), ("node", "ascending"), ("fresh", "ascending")]
    )
    owner, ids, is_fresh = (
        members[name].to_numpy() for name in ("owner", "node", "fresh")
    )
    matrix = _unpack_vectors(members)
    thresholds = members["bar"].fill_null(-np.inf).to_numpy()
    distinct = run_offsets(owner, ids)[:-1]
    sizes = np.diff(run_offsets(owner[distinct]))
    width = sizes.max()
    padded_idx = np.full((len(sizes), width), -1)
    padded_idx[np.arange(width) < sizes[:, None]] = distinct

    candidates = []
    for idx in np.array_split(
        padded_idx, math.ceil(padded_idx.size * width / PAIRS_PER_STEP)
    ):
        vectors = matrix[idx].astype(np.float64)
        fresh_mask = is_fresh[idx]
        scores = vectors @ vectors.transpose(0, 2, 1).copy()
        above_threshold = (
            scores > np.where(idx >= 0, thresholds[idx], np.inf)[:, :, None]
        ) & (idx >= 0)[:, None]
        pairs = np.flatnonzero(
            above_threshold
            & (fresh_mask[:, :, None] | fresh_mask[:, None])
            & ~np.eye(width, dtype=bool)
        )
        candidate_idx = idx.ravel()[pairs // width**2 * width + pairs % width]
        candidates.append(
            (idx.ravel()[pairs // width], ids[candidate_idx], scores.ravel()[pairs])
        )
    member_idx, nodes, scores = map(np.concatenate, zip(*candidates))
    offsets = run_offsets(member_idx)
    list_cols = {
        "nodes": to_list_array(nodes, offsets),
        "scores": to_list_array(scores, offsets),
    }
    return pa.table({"owner": ids[member_idx[offsets[:-1]]], **list_cols})
