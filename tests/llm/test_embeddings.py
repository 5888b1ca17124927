"""Tests for embedding deduplication and nearest neighbour search against brute-force results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm.cosine import find_cosine_duplicates, compute_principal_axes
from barloom.llm.graph import block_column, get_block_ids, build_graph
from barloom.llm.neighbours import nearest_neighbours
from tests.compare import assert_rows, values
from tests.llm.corpus import VECTOR_SCHEMA, components, with_conflicting_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, np.nan],
    [np.inf, 1.0],
    [1.0, -np.inf],
]
INVALID_VECTOR_ROWS = list(enumerate(INVALID_VECTORS, 10_000))


def find_exact_neighbours(ids, matrix, query_ids, k):
    """Yield (query_id, rank, vec_id, score) for each query's exact top-k neighbours by dot product."""
    for query_id in query_ids:
        scores = np.vecdot(
            matrix.astype(float), matrix[ids.index(query_id)].astype(float)
        )
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids, scores.tolist())
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def recall(actual, expected):
    """Return the fraction of expected (query, neighbour) pairs present in the actual rows."""
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("tile_bytes", [4 << 20, 20_000])
def test_cosine_duplicates_match_brute_force(frame, tile_bytes):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(700, 16)) * np.geomspace(3, 0.3, 16)
    cluster = (
        scattered[0] + rng.normal(size=(500, 16)) * np.linalg.norm(scattered[0]) * 0.055
    )
    matrix = np.vstack(
        [scattered, cluster, scattered[:30] * 1e30, scattered[[5] * 40]]
    ).astype(np.float32)
    ids = rng.permutation(len(matrix)) - 100
    normalized = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    expected = [
        (i, n, roots[i], roots[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]

    df = with_conflicting_columns(
        frame(
            VECTOR_SCHEMA, [*zip(ids.tolist(), matrix.tolist()), *INVALID_VECTOR_ROWS]
        )
    )
    actual = find_cosine_duplicates(df, 0.95, tile_bytes)
    assert_rows(
        actual,
        expected + [(vec_id, 0, vec_id, True) for vec_id, _ in INVALID_VECTOR_ROWS],
    )


def test_cosine_duplicates_handle_repeated_ids_null_ids_and_mixed_dimensions(
    frame, as_if_large
):
    rows = [(1, [1.0]), (1, [1.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (None, [1.0])]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    assert_rows(find_cosine_duplicates(frame(VECTOR_SCHEMA, rows)), expected)


def test_principal_axes_are_ordered_by_descending_variance(frame):
    matrix = np.random.default_rng(1).normal(size=(300, 3)) * [1, 0.1, 10]
    axes = compute_principal_axes(frame(VECTOR_SCHEMA, enumerate(matrix.tolist())), 3)
    assert np.abs(axes).argmax(axis=0).tolist() == [2, 0, 1]


def test_spark_and_numpy_block_ids_match(frame):
    ids = [0, 1, -1, 20, 2**63 - 1, -(2**63)]
    actual = values(
        frame("node bigint", [(node_id,) for node_id in ids]), block_column("node", 13)
    )
    assert actual == get_block_ids(np.array(ids), 13).tolist()


def test_nn_descent_and_graph_search_meet_recall_targets(frame, monkeypatch):
    monkeypatch.setattr("barloom.llm.neighbours.VISITS_PER_TASK", 25)
    monkeypatch.setattr("barloom.llm.graph.JOIN_BYTES_PER_TASK", 400_000)
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(2400, 12)) * rng.uniform(0.8, 1.2, (2400, 1))).astype(
        np.float32
    )
    matrix[2000:2200], matrix[2200:] = (
        matrix[40],
        matrix[80] + rng.normal(size=(200, 12)) * 0.02,
    )
    ids = list(range(len(matrix)))
    df = with_conflicting_columns(
        frame(VECTOR_SCHEMA, [*zip(ids, matrix.tolist()), *INVALID_VECTOR_ROWS])
    )
    graph = build_graph(df, degree=12, block_bytes=40_000)
    assert (
        graph.n_nodes == 2200 and graph.n_blocks > 3 and graph.members.count() == 2400
    )

    # Baseline recall is about 0.2, from the two random groups that initialise each node's neighbours.
    distinct_ids = ids[:2000] + ids[2200:]
    edges = [
        (row.node, 0, neighbour)
        for row in graph.nodes.collect()
        for neighbour in row.neighbours
    ]
    assert (
        recall(
            edges,
            list(
                find_exact_neighbours(distinct_ids, matrix[distinct_ids], ids[:200], 12)
            ),
        )
        > 0.6
    )

    actual = sorted(
        nearest_neighbours(
            graph, df.filter("vec_id % 40 = 0"), 10, beam=12, min_recall=0.97
        ).collect()
    )
    expected = list(find_exact_neighbours(ids, matrix, ids[::40], 10))
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    dot_products = [
        matrix[row.query_id].astype(float) @ matrix[row.vec_id] for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(dot_products, rel=1e-12)


def test_falls_back_to_exact_search_when_max_beam_misses_recall_target(
    frame, monkeypatch
):
    monkeypatch.setattr("barloom.llm.neighbours.QUERIES_PER_SCAN", 8)
    ids = list(range(200))
    matrix = np.random.default_rng(3).normal(size=(200, 8)).astype(np.float32)
    df = frame(VECTOR_SCHEMA, zip(ids, matrix.tolist()))
    graph = build_graph(df)
    # Without edges between nodes, the search can only reach its entry nodes.
    disconnected_graph = replace(
        graph, nodes=graph.nodes.withColumn("neighbours", F.array("node"))
    )
    actual = nearest_neighbours(
        disconnected_graph, df.filter("vec_id % 10 = 0"), 5, beam=6, max_beam=6
    )
    assert_rows(
        actual.drop("score"),
        [row[:3] for row in find_exact_neighbours(ids, matrix, ids[::10], 5)],
    )


def test_expensive_search_checks_recall_without_widening_beam(
    frame, monkeypatch, caplog
):
    monkeypatch.setattr("barloom.llm.neighbours.CHEAP_BEAM_ENTRIES", 200)
    monkeypatch.setattr("barloom.llm.neighbours.QUERIES_PER_SCAN", 2)
    ids = list(range(200))
    matrix = np.random.default_rng(4).normal(size=(200, 8)).astype(np.float32)
    df = frame(VECTOR_SCHEMA, zip(ids, matrix.tolist()))
    # Node blocks and query lanes are small enough that some tiles have no nodes or no queries.
    graph = build_graph(df, degree=2, max_iterations=0, block_bytes=32)
    with caplog.at_level("INFO", "barloom.llm.neighbours"):
        actual = nearest_neighbours(
            graph, df.filter("vec_id % 10 = 0"), 5, beam=6, min_recall=1.0
        )
    assert [
        record.levelname
        for record in caplog.records
        if "at beam" in record.getMessage()
    ] == ["WARNING"]
    assert_rows(actual, find_exact_neighbours(ids, matrix, ids[::10], 5))


def test_large_input_seeds_nn_descent_with_nearby_nodes(frame, monkeypatch):
    monkeypatch.setattr("barloom.llm.graph.MAX_START_ROWS", 30)
    monkeypatch.setattr("barloom.llm.graph.CELL_ROWS", 60)
    ids = list(range(1500))
    matrix = np.random.default_rng(5).normal(size=(1500, 12))
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    graph = build_graph(
        frame(VECTOR_SCHEMA, zip(ids, matrix.tolist())), degree=8, max_iterations=0
    )
    edges = [
        (row.node, 0, neighbour)
        for row in graph.nodes.collect()
        for neighbour in row.neighbours
    ]
    assert recall(edges, list(find_exact_neighbours(ids, matrix, ids[:100], 8))) > 0.8


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(frame):
    rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [1.0, 7.0]),
        (9, [-2.0]),
        (None, [1.0, 1.0]),
    ]
    graph = build_graph(frame(VECTOR_SCHEMA, rows + INVALID_VECTOR_ROWS))
    actual = nearest_neighbours(
        graph,
        frame(VECTOR_SCHEMA, [rows[0], (77, [0.0, 1.0, 5.0]), *INVALID_VECTOR_ROWS]),
        20,
    )
    indexed_query_rows = [(5, 1, 3, 1.0), (5, 2, 4, 1.0), (5, 3, 9, -2.0)]
    assert_rows(
        actual,
        [
            *indexed_query_rows,
            (77, 1, 4, 7.0),
            (77, 2, 3, 0.0),
            (77, 3, 5, 0.0),
            (77, 4, 9, 0.0),
        ],
    )
