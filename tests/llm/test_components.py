"""Tests for connected components and other shared helpers."""

import random

import numpy as np
import pyarrow as pa

from barloom.llm.components import connected_components
from barloom.llm.links import LinkCounter
from barloom.llm.runtime import deduplicate_by_id, slice_batches
from barloom.llm.words import TokenizedTexts
from tests.compare import assert_rows
from tests.llm.corpus import TEXT_SCHEMA, components


def test_connected_components_on_chain_star_and_random_graphs(frame):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(999, n) for n in range(900, 980)]
        + [(-7, 2**62)]
    )
    edges += [(rng.randrange(100, 200), rng.randrange(200, 300)) for _ in range(120)]
    expected = components({node for edge in edges for node in edge}, edges)
    assert_rows(
        connected_components(frame("a bigint, b bigint", [*edges, (5000, 5000)])),
        expected.items(),
    )


def test_plan_size_estimate_stays_bounded_across_iterations(frame):
    result = connected_components(
        frame("a bigint, b bigint", [(n, n + 1) for n in range(30)])
    )
    assert (
        result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()
        < 1000
    )


def test_link_counter_counts_duplicates_and_merges_components():
    counter = LinkCounter(
        items=np.array([40, 10, 30, 20, 50]), copies=np.array([1, 5, 1, 2, 1])
    )
    counter.add(np.array([0, 2]), np.array([2, 3]))
    counter.add(np.array([1]), np.array([0]))
    assert counter.table().to_pydict() == {
        "item": [40, 10, 30, 20],
        "n_links": [6, 1, 3, 1],
        "root": [10] * 4,
    }


def test_deduplicate_by_id_keeps_max_row_per_id(frame):
    df = frame(
        TEXT_SCHEMA,
        [
            (1, "a"),
            (1, "b"),
            (1, None),
            (2, "c"),
            (2, "c"),
            (3, None),
            (None, "d"),
            (None, "d"),
        ],
    )
    assert_rows(
        deduplicate_by_id(df, "doc_id", "text"),
        [(1, "b"), (2, "c"), (3, None), (None, "d"), (None, "d")],
    )


def test_tokenizer_splits_on_ascii_whitespace_only():
    tokenized = TokenizedTexts(
        pa.array([" a\tb\x0b\x0ca\r\n", "", "  ", "c d\x1ce É-1"])
    )
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == [
        "a",
        "b",
        "a",
        "c d\x1ce",
        "É-1",
    ]
    assert tokenized.offsets.tolist() == [0, 3, 3, 3, 5]
    assert tokenized.letters().to_pylist() == ["a", "b", "cde", "é"]


def test_slice_batches_preserves_all_rows():
    texts = ["x" * 30, None, "y", "z" * 8, ""]
    batches = list(
        slice_batches([pa.record_batch({"text": texts})], "text", max_bytes=8)
    )
    assert (
        len(batches) > 1
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )
