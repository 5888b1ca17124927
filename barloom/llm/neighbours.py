"""Approximate nearest neighbours using greedy beam search over a distributed neighbour graph.

Each query keeps a beam of the best nodes found so far. In each hop, newly added nodes are joined with their
neighbours, the query is routed to the blocks containing them, and candidates that outscore the beam's worst
node are merged in. A query converges when a hop leaves its results unchanged. Recall is then measured against
an exact scan for a sample of the queries, and the beam is widened until recall is high enough. If the widest
beam still falls short, or widening would cost more than an exact scan, an exact scan adds the missed nodes.
"""

from __future__ import annotations

import logging
import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    run_offsets,
    to_list_array,
)
from barloom.llm.graph import (
    CANDIDATE_SCHEMA,
    NeighbourGraph,
    select_top_candidates,
    block_column,
    get_block_ids,
    group_by_block,
    merge_candidates,
    nth_largest,
)
from barloom.llm.runtime import Batches, map_batches, stored
from barloom.llm.vectors import to_matrix, prepare_vectors
from barloom.operators.dedupe import top_n_per_key
from barloom.operators.sizing import settle
from barloom.operators.skew import lookup_join

log = logging.getLogger(__name__)

N_ENTRY_NODES = 16
# Approximate number of beam entries routed per task, each with all its neighbours.
BEAM_ENTRIES_PER_TASK = 16_384
VISITS_PER_TASK = 10_000
SCAN_ROWS = 4096
# Approximate number of queries and blocks compared per exact scan task. Queries are scored in small batches.
QUERIES_PER_SCAN = 8192
BLOCKS_PER_SCAN = 4
SCORES_PER_STEP = 1 << 20
# Shuffling one beam entry costs about as much as scoring this many nodes in an exact scan.
EXACT_CHECKS_PER_BEAM_ENTRY = 16_384
# A search with at most this many beam entries across all queries counts as cheap, regardless of exact scan cost.
CHEAP_BEAM_ENTRIES = 1 << 21


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    min_recall: float = 0.93,
    recall_queries: int = 200,
    max_beam: int = 16_384,
) -> DataFrame:
    """Find the approximate top ``k`` indexed rows by inner product for each query, or all rows if there are fewer.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the double-precision inner product). Ties
    are broken by ascending ``vec_id``, and the row with the query's own id is excluded. Queries have the same
    schema as the indexed rows, and those that :func:`barloom.llm.graph.build_graph` would drop get no results.

    Args:
        beam: Initial number of nodes kept per query. Doubled while recall is too low.
        min_recall: Minimum fraction of the true neighbours that must be found.
        recall_queries: Number of queries, sampled by hash, that are also searched exactly to measure recall.
        max_beam: Maximum beam width. If recall is still too low, all results are refined with an exact scan.
    """
    valid_queries = prepare_vectors(queries).dropna(subset=["vec_id", "digest"])
    valid_queries = stored(
        valid_queries.selectExpr(
            "vec_id AS owner",
            "digest",
            f"slice(embedding, 1, {graph.dimension}) AS query",
        )
    )
    n_queries = valid_queries.count()
    width = max(beam, k + 1)
    sample = valid_queries.orderBy(F.xxhash64("owner"), "owner").limit(recall_queries)
    ground_truth = stored(brute_force_neighbours(graph, sample, k + 1))

    seeds = _select_entry_nodes(graph, valid_queries)
    while True:
        beams = _beam_search(
            graph, valid_queries.drop("digest"), seeds, k + 1, width, n_queries
        )
        recall = _compute_recall(beams, ground_truth)
        log.log(
            logging.INFO if recall >= min_recall else logging.WARNING,
            "recall %.3f at beam %d",
            recall,
            width,
        )
        if recall >= min_recall:
            break
        if width >= min(graph.n_nodes, max_beam) or not _should_use_beam_search(
            2 * width, n_queries, graph.n_nodes
        ):
            beams = _refine_with_exact_scan(
                graph, valid_queries, beams, k + 1, n_queries
            )
            break
        # Add entry nodes to reach graph components that are disconnected from the initial ones.
        seeds = beams.select("owner", "nodes").union(
            _select_entry_nodes(graph, valid_queries, 2 * width)
        )
        width = 2 * width
    top_candidates = F.slice(F.arrays_zip("nodes", "scores"), 1, k + 1)
    return _expand_to_ranked_rows(
        beams.select("owner", F.inline(top_candidates)), graph.members, k
    )


def brute_force_neighbours(
    graph: NeighbourGraph, queries: DataFrame, top_n: int
) -> DataFrame:
    """Find the exact top nodes by scanning all nodes. The queries are broadcast, so their number must be bounded."""
    table = queries.select("owner", "query").toArrow()
    dimension = graph.dimension
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        (table["owner"].to_numpy(), to_matrix(table["query"], dimension))
    )

    def scan_batches(batches: Batches) -> Batches:
        ids, matrix = broadcast_queries.value
        for batch in batches:
            for start in range(0, len(batch), SCAN_ROWS):
                chunk = batch.slice(start, SCAN_ROWS)
                scores = matrix @ to_matrix(chunk["embedding"], dimension).T
                query_idx, node_idx = np.nonzero(scores >= nth_largest(scores, top_n))
                top_candidates = select_top_candidates(
                    ids[query_idx],
                    chunk["node"].to_numpy()[node_idx],
                    scores[query_idx, node_idx],
                    top_n,
                )
                yield from top_candidates.to_batches()

    candidates = map_batches(
        graph.nodes.select("node", "embedding"), scan_batches, CANDIDATE_SCHEMA
    )
    matches = candidates.select(
        "owner", F.inline(F.arrays_zip("nodes", "scores"))
    ).toDF("owner", "node", "score")
    return top_n_per_key(matches, ["owner"], [F.desc("score"), "node"], top_n)


def _should_use_beam_search(width: int, n_queries: int, n_nodes: int) -> bool:
    """Return whether a beam search of this width is cheap, or at least cheaper than an exact scan."""
    return (
        width * n_queries <= CHEAP_BEAM_ENTRIES
        or width * EXACT_CHECKS_PER_BEAM_ENTRY <= n_nodes
    )


def _refine_with_exact_scan(
    graph: NeighbourGraph,
    queries: DataFrame,
    beams: DataFrame,
    top_n: int,
    n_queries: int,
) -> DataFrame:
    """Return each beam's ``top_n`` nodes after merging in every node that scores at least as high as the last one.

    Compares all queries with all nodes in bounded-size tiles. Each tile emits only the top candidates, whether
    the beam search found or missed them.
    """
    dimension = graph.dimension

    def scan_tile(tile_queries: pa.Table, block: pa.Table) -> pa.Table:
        query_matrix = to_matrix(tile_queries["query"], dimension)
        node_matrix = to_matrix(block["embedding"], dimension).T.copy()
        thresholds = tile_queries["bar"].fill_null(-np.inf).to_numpy()[:, None]
        matches = []
        for rows in np.array_split(
            np.arange(len(tile_queries)),
            len(tile_queries) * len(block) // SCORES_PER_STEP + 1,
        ):
            scores = query_matrix[rows] @ node_matrix
            flat_idx = np.flatnonzero(scores >= thresholds[rows])
            if len(flat_idx) > top_n * len(rows):
                flat_idx = np.flatnonzero(
                    scores >= np.maximum(thresholds[rows], nth_largest(scores, top_n))
                )
            row_idx, node_idx = np.divmod(flat_idx, len(block))
            matches.append((rows[row_idx], node_idx, scores[row_idx, node_idx]))
        query_idx, node_idx, match_scores = map(np.concatenate, zip(*matches))
        return select_top_candidates(
            tile_queries["owner"].to_numpy()[query_idx],
            block["node"].to_numpy()[node_idx],
            match_scores,
            top_n,
        )

    n_query_buckets = math.ceil(n_queries / QUERIES_PER_SCAN)
    n_node_buckets = math.ceil(graph.n_blocks / BLOCKS_PER_SCAN)

    def group_by_tile(
        df: DataFrame, query_bucket_expr: str, node_bucket_expr: str
    ) -> GroupedData:
        bucketed = df.selectExpr(
            "*", f"{query_bucket_expr} AS lane", f"{node_bucket_expr} AS share"
        )
        return group_by_block(
            bucketed.selectExpr(
                *df.columns, f"bigint(lane) * {n_node_buckets} + share AS block"
            )
        )

    slice_exprs = (
        f"slice({name}, 1, {top_n}) AS {name}" for name in ("nodes", "scores")
    )
    results = beams.selectExpr("owner", *slice_exprs)
    with_thresholds = queries.join(results, "owner", "left").select(
        "owner", "query", F.get("scores", top_n - 1).alias("bar")
    )
    nodes = graph.nodes.select("node", "embedding")
    tiles = group_by_tile(
        with_thresholds,
        f"pmod(xxhash64(owner), {n_query_buckets})",
        f"explode(sequence(0, {n_node_buckets - 1}))",
    ).cogroup(
        group_by_tile(
            nodes,
            f"explode(sequence(0, {n_query_buckets - 1}))",
            f"pmod(xxhash64(node), {n_node_buckets})",
        )
    )
    n_groups = math.ceil(n_queries * top_n / BEAM_ENTRIES_PER_TASK)
    return stored(
        merge_candidates(
            results, tiles.applyInArrow(scan_tile, CANDIDATE_SCHEMA), top_n, n_groups
        )
    )


def _select_entry_nodes(
    graph: NeighbourGraph, queries: DataFrame, n: int = N_ENTRY_NODES
) -> DataFrame:
    """Select each query's entry nodes: ``n`` shared nodes, plus its own vector's node and neighbours, if indexed."""
    shared_nodes = [
        row.node
        for row in graph.nodes.select("node")
        .orderBy(F.xxhash64("node"), "node")
        .limit(n)
        .collect()
    ]
    own_nodes = F.array_append(F.coalesce("neighbours", F.array()), F.col("node"))
    nodes = F.array_compact(
        F.concat(F.from_json(F.lit(str(shared_nodes)), "array<bigint>"), own_nodes)
    )
    return queries.join(graph.nodes, "digest", "left").select(
        "owner", nodes.alias("nodes")
    )


def _beam_search(
    graph: NeighbourGraph,
    queries: DataFrame,
    seeds: DataFrame,
    top_n: int,
    width: int,
    n_queries: int,
) -> DataFrame:
    """Expand each query's beam until none of its ``top_n`` nodes is newly added, and return the final beams."""
    n_groups = max(1, math.ceil(n_queries * width / BEAM_ENTRIES_PER_TASK))
    requests = seeds.withColumn("bar", F.lit(None).cast("double"))
    active = None
    converged = []
    is_active = F.array_contains(F.slice("fresh", 1, top_n), True)
    while True:
        candidates = _score_candidates(
            graph, _route_queries(graph, queries, requests, n_groups), width, n_queries
        )
        beams = stored(merge_candidates(active, candidates, width, n_groups))
        converged.append(beams.filter(~is_active))
        active = beams.filter(is_active)
        if active.isEmpty():
            return stored(reduce(DataFrame.union, converged))
        new_node = F.explode(F.expr("filter(nodes, (node, at) -> fresh[at])")).alias(
            "node"
        )
        frontier = active.select(
            "owner", F.get("scores", width - 1).alias("bar"), new_node
        )
        requests = frontier.join(graph.nodes, "node").select(
            "owner", "bar", F.col("neighbours").alias("nodes")
        )


def _route_queries(
    graph: NeighbourGraph, queries: DataFrame, requests: DataFrame, n_groups: int
) -> DataFrame:
    """Route each query and its vector to the blocks containing its requested ``nodes``, one row per block visited."""
    n_blocks = graph.n_blocks

    def route_group(query_table: pa.Table, request_table: pa.Table) -> pa.Table:
        nodes, offsets = from_list_array(request_table["nodes"])
        query_idx = pc.index_in(
            request_table["owner"], query_table["owner"].combine_chunks()
        ).to_numpy()[offsets_to_segment_ids(offsets)]
        thresholds = request_table["bar"].take(
            pc.index_in(query_table["owner"], request_table["owner"].combine_chunks())
        )
        encoded = pa.array(nodes).dictionary_encode()
        distinct_nodes = encoded.dictionary.to_numpy()
        order = np.argsort(get_block_ids(distinct_nodes, n_blocks))
        keys = np.sort(
            query_idx.astype(np.int64) << 32
            | np.argsort(order)[encoded.indices.to_numpy()]
        )
        keys = keys[run_offsets(keys)[:-1]]
        query_idx = keys >> 32
        nodes = distinct_nodes[order][keys & 0xFFFFFFFF]
        blocks = get_block_ids(distinct_nodes[order], n_blocks)[keys & 0xFFFFFFFF]
        offsets = run_offsets(query_idx, blocks)
        visits = (
            query_table.drop_columns("block")
            .append_column("bar", thresholds)
            .take(query_idx[offsets[:-1]])
        )
        return visits.append_column("block", [blocks[offsets[:-1]]]).append_column(
            "nodes", to_list_array(nodes, offsets)
        )

    schema = f"{queries.schema.toDDL()}, bar double, block bigint, nodes array<bigint>"
    return (
        group_by_block(queries, "owner", n_groups)
        .cogroup(group_by_block(requests, "owner", n_groups))
        .applyInArrow(route_group, schema)
    )


def _score_candidates(
    graph: NeighbourGraph, visits: DataFrame, width: int, n_queries: int
) -> DataFrame:
    """Return visited nodes that meet each query's score threshold (``bar``). Hot blocks are salted across tasks."""
    dimension = graph.dimension

    def score_block(block_visits: pa.Table, block: pa.Table) -> pa.Table:
        nodes, offsets = from_list_array(block_visits["nodes"])
        node_idx = pc.index_in(nodes, block["node"].combine_chunks()).to_numpy()
        matrix = to_matrix(block["embedding"], dimension)
        scores = np.empty(len(nodes))
        for query, start, end in zip(
            to_matrix(block_visits["query"], dimension), offsets, offsets[1:]
        ):
            scores[start:end] = np.vecdot(matrix[node_idx[start:end]], query)
        visit_idx = offsets_to_segment_ids(offsets)
        is_candidate = (
            scores >= block_visits["bar"].fill_null(-np.inf).to_numpy()[visit_idx]
        )
        return select_top_candidates(
            block_visits["owner"].to_numpy()[visit_idx[is_candidate]],
            nodes[is_candidate],
            scores[is_candidate],
            width,
        )

    blocks = graph.nodes.select(
        "node", "embedding", block_column("node", graph.n_blocks)
    )
    if n_queries > VISITS_PER_TASK:
        visits = stored(visits)
        salt_counts, n_bytes = settle(
            visits.groupBy("block").agg(
                F.ceil(F.count("*") / VISITS_PER_TASK).alias("n_lanes")
            )
        )

        def salt_blocks(df: DataFrame, salt_expr: str) -> DataFrame:
            df = lookup_join(df, salt_counts, ["block"], "inner", n_bytes).withColumn(
                "lane", F.expr(salt_expr)
            )
            return df.withColumn(
                "block", F.col("block") + F.col("lane") * graph.n_blocks
            )

        visits = salt_blocks(visits, "pmod(xxhash64(owner), n_lanes)")
        blocks = salt_blocks(blocks, "explode(sequence(0, n_lanes - 1))")
    return (
        group_by_block(visits)
        .cogroup(group_by_block(blocks))
        .applyInArrow(score_block, CANDIDATE_SCHEMA)
    )


def _compute_recall(beams: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in the beams, or 1 if there are no true neighbours."""
    recall = F.avg(F.array_contains("nodes", F.col("node")).cast("double"))
    return (
        beams.join(F.broadcast(ground_truth), "owner")
        .agg(F.coalesce(recall, F.lit(1.0)))
        .first()[0]
    )


def _expand_to_ranked_rows(
    top_nodes: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Expand the top nodes into ranked rows. Only the first ``k + 1`` duplicates of a node can make the top ``k``."""
    matches = top_nodes.toDF("query_id", "node", "score")
    rows = lookup_join(
        matches, top_n_per_key(members, ["node"], ["vec_id"], k + 1), ["node"], "inner"
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        rows.filter("vec_id != query_id")
        .select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
    )
