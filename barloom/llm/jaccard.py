"""Jaccard similarity self-join of documents on their word shingles, using a MinHash LSH forest.

In each tree of the forest, a text has a label of eight MinHash digits. Sorting the texts by label
gives that tree's prefix trie. Two texts with similarity ``s`` share a prefix of ``d`` digits in at least one tree
with probability ``1 - (1 - s**d) ** n_trees``.

1. Deduplicate texts with identical shingle sets into one item, so exact duplicates add no further work.
2. Bucket items by the longest prefix that meets the target recall for a single pair. Items that share
   a bucket, directly or transitively, form a cluster, and large clusters are partitioned into tiles.
3. Each task sorts the tries of one tile, or of two tiles that share a bucket. Each item starts at its leaves and
   shortens its prefixes until the probability of missing any match is within the target, which takes more
   steps when there are many items. Every candidate pair is then verified on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from barloom.functions.columns import named
from barloom.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, to_list_array
from barloom.llm.components import connected_components
from barloom.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    assign_components,
    with_duplicate_counts,
)
from barloom.llm.minhash import LABEL_DEPTH, minhash_labels, shingle_sets
from barloom.llm.runtime import (
    Batches,
    map_batches,
    deduplicate_by_id,
    slice_batches,
    repartition_for_compute,
    stored,
    text_of,
)
from barloom.operators.skew import lookup_join

# Minimum weight of an item when sizing tiles, which bounds the number of items per tile.
MIN_SHINGLES_PER_ITEM = 500
BITMAP_BYTES_PER_STEP = 8 << 20
# Grouping key for one comparison: a pair of tiles within a cluster.
TASK_KEY = ("cluster", "low", "high")


@dataclass(frozen=True)
class LSHForestConfig:
    """Configuration for the Jaccard similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity for two documents to be linked.
        shingle_words: Number of words per shingle. Text is lowercased and split on ASCII whitespace.
        recall: Minimum probability of finding a link whose similarity equals the threshold.
        n_trees: Number of trees. More trees meet the recall with longer prefixes, giving fewer false positives.
        tile_shingles: Average tile size in shingles. Each task holds two tiles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    n_trees: int = 32
    tile_shingles: int = 400_000

    def miss_probability(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of length ``depth`` in any tree."""
        return (1 - self.threshold**depth) ** self.n_trees

    def cut_depth(self) -> int:
        """Return the longest prefix length that meets the target recall for a single pair."""
        depths = [
            depth
            for depth in range(1, LABEL_DEPTH + 1)
            if self.miss_probability(depth) <= 1 - self.recall
        ]
        if not depths:
            raise ValueError(
                f"{self.n_trees} trees can't reach a recall of {self.recall} at {self.threshold}"
            )
        return max(depths)


def jaccard_join(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Link documents by the similarity of their full text and return one row per document.

    ``n_links`` counts the other directly linked documents, including exact duplicates. ``class_id`` is the
    minimum ``doc_id`` in the connected component, and ``kept`` is true for the document with that id. The
    threshold is inclusive. A text shorter than a shingle is treated as one shingle. Null or blank texts are
    never linked. Rows with a null id are never linked either, and are kept with a null ``class_id``. Rows
    that share an id are deduplicated, keeping the one whose text sorts last.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    return _assign_duplicate_classes(texts, config)


def drop_near_duplicates(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return the unmodified rows that :func:`jaccard_join` keeps: one document per duplicate class."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        _assign_duplicate_classes(docs, config).filter("NOT kept").select("doc_id")
    )
    records = docs.select("doc_id", F.struct(*map(named, docs.columns)).alias("whole"))
    return lookup_join(records, duplicate_ids, ["doc_id"], "left_anti").select(
        "whole.*"
    )


def _assign_duplicate_classes(docs: DataFrame, config: LSHForestConfig) -> DataFrame:
    def compute_sketches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = shingle_sets(batch["text"], config.shingle_words)
            digests = pa.array(
                [
                    xxh3_128_digest(shingles.data) if len(shingles) else None
                    for shingles in sets
                ],
                pa.binary(),
            )
            labels = to_list_array(
                minhash_labels(sets, config.n_trees).ravel(),
                np.arange(len(sets) + 1) * config.n_trees,
            )
            sizes = np.fromiter(map(len, sets), np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": digests,
                    "size": sizes,
                    "labels": labels,
                }
            )

    def compare_tile_pair(key: tuple[pa.Scalar, ...], items: pa.Table) -> pa.Table:
        return _compare_tiles(items, key[1].as_py(), key[2].as_py(), config)

    depth = config.cut_depth()
    texts = docs.select(F.col("doc_id").cast("bigint"), text_of())
    sketches = stored(
        map_batches(
            texts,
            compute_sketches,
            "doc_id bigint, digest binary, size bigint, labels array<bigint>",
        )
    )
    members = with_duplicate_counts(sketches, "doc_id")
    tiles = _assign_tiles(members.filter("doc_id = item"), depth, config.tile_shingles)
    task_inputs = (
        lookup_join(texts, tiles, ["doc_id"], "inner")
        .withColumn("partner", F.explode("partners"))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .drop("partners", "partner")
    )
    link_counts = (
        repartition_for_compute(task_inputs, *TASK_KEY)
        .groupBy(*TASK_KEY)
        .applyInArrow(compare_tile_pair, LINK_COUNTS_SCHEMA)
    )
    return assign_components(
        members.select("doc_id", "item", "copies"), link_counts
    ).selectExpr(
        "doc_id",
        "coalesce(component, doc_id) AS class_id",
        "n_links",
        "coalesce(component = doc_id, true) AS kept",
    )


def _assign_tiles(items: DataFrame, depth: int, tile_shingles: int) -> DataFrame:
    """Assign each item that shares an LSH bucket a ``cluster``, a ``tile`` and the tiles to compare with (``partners``)."""
    # Labels are uniformly distributed, so mixing in a multiple of the tree index is enough to separate the trees' buckets.
    bucket_expr = f"(label >>> {8 * (LABEL_DEPTH - depth)}) ^ shiftleft(bigint(tree), 56) AS subtrie"
    leaves = items.select(
        "doc_id", F.posexplode("labels").alias("tree", "label")
    ).selectExpr("doc_id", bucket_expr)
    shared_buckets = (
        leaves.groupBy("subtrie")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    leaves = stored(lookup_join(leaves, shared_buckets.drop("n"), ["subtrie"], "inner"))

    clusters = connected_components(leaves.select("doc_id", "first")).toDF(
        "doc_id", "cluster"
    )
    clustered = stored(
        lookup_join(
            items.select("doc_id", "copies", "size"), clusters, ["doc_id"], "inner"
        )
    )
    weight = F.sum(F.greatest("size", F.lit(MIN_SHINGLES_PER_ITEM)))
    large_clusters = (
        clustered.groupBy("cluster")
        .agg(F.ceil(weight / tile_shingles).alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    tile = F.pmod(F.xxhash64("doc_id"), F.coalesce("n_tiles", F.lit(1)))
    tiled = lookup_join(clustered, large_clusters, ["cluster"]).withColumn("tile", tile)

    # Replicate an item only for the tiles it shares a bucket with, so sparsely connected clusters stay cheap.
    tiled_leaves = lookup_join(
        leaves,
        tiled.filter("n_tiles > 1").select("doc_id", "tile"),
        ["doc_id"],
        "inner",
    )
    bucket_tiles = (
        tiled_leaves.groupBy("subtrie")
        .agg(F.collect_set("tile").alias("reached"))
        .filter("size(reached) > 1")
    )
    partner_tiles = lookup_join(
        tiled_leaves, bucket_tiles, ["subtrie"], "inner"
    ).groupBy("doc_id")
    partner_tiles = partner_tiles.agg(
        F.array_distinct(F.flatten(F.collect_list("reached"))).alias("partners")
    )
    partners = F.coalesce("partners", F.array("tile")).alias("partners")
    return tiled.join(partner_tiles, "doc_id", "left").select(
        "doc_id", "copies", "cluster", "tile", partners
    )


def _compare_tiles(
    items: pa.Table, low_tile: int, high_tile: int, config: LSHForestConfig
) -> pa.Table:
    """Count the links between two tiles, or within one tile if both ids are equal."""
    tile_ids = items["tile"].to_numpy()
    rows = np.flatnonzero(tile_ids == low_tile)
    columns = np.flatnonzero(tile_ids == high_tile)
    sets = shingle_sets(items["text"].combine_chunks(), config.shingle_words)
    matched = _match_by_prefix(
        minhash_labels(sets, config.n_trees).view(np.uint64), rows, columns, config
    )
    left, right = np.nonzero(np.triu(matched, 1) if low_tile == high_tile else matched)
    left, right = rows[left], columns[right]

    counter = LinkCounter(items["doc_id"].to_numpy(), items["copies"].to_numpy())
    is_link = _jaccard_similarities(sets, left, right) >= config.threshold
    counter.add(left[is_link], right[is_link])
    return counter.table()


def _match_by_prefix(
    labels: np.ndarray, rows: np.ndarray, columns: np.ndarray, config: LSHForestConfig
) -> np.ndarray:
    """Return a ``rows`` by ``columns`` mask of candidate pairs, shortening each item's prefixes as the recall requires."""
    order = np.argsort(labels, axis=0)
    tries = np.take_along_axis(labels, order, axis=0)
    adjacent_xor = tries ^ np.roll(tries, 1, axis=0)
    matched = rows[:, None] == columns
    active = ~matched
    node_ids = np.empty(labels.shape, np.int32)
    for depth in range(LABEL_DEPTH, 0, -1):
        np.put_along_axis(
            node_ids,
            order,
            np.cumsum(adjacent_xor >> 8 * (LABEL_DEPTH - depth) > 0, axis=0),
            axis=0,
        )
        matched |= active & (
            node_ids.T[:, rows, None] == node_ids.T[:, None, columns]
        ).any(axis=0)
        # Union bound: any unmatched item could be a true match, so scale the miss probability by their count.
        unmatched = ~matched
        miss_ratio = config.miss_probability(depth) / (1 - config.recall)
        active = unmatched & (
            (unmatched.sum(axis=1, keepdims=True) * miss_ratio > 1)
            | (unmatched.sum(axis=0) * miss_ratio > 1)
        )
        if not active.any():
            break
    return matched


def _jaccard_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the given pairs, using bitmaps of the shingles that occur more than once."""
    sizes = np.fromiter(map(len, sets), np.int64)
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    set_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))[is_shared]
    bit_indices = np.cumsum(counts > 1)[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_ids, bit_indices // 64),
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    intersection_sizes = np.empty(len(left), np.int64)
    chunk_size = BITMAP_BYTES_PER_STEP // bitmaps[0].nbytes + 1
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        intersection_sizes[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
