"""Tests for the Jaccard similarity join against brute-force results."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from barloom.llm import jaccard
from barloom.llm.jaccard import LSHForestConfig, drop_near_duplicates, jaccard_join
from tests.compare import assert_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    components,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    generate_words,
)


def brute_force_jaccard_join(rows):
    """Compute the expected join output from the Jaccard similarity of every document pair."""
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (common := len(shingles[a] & shingles[b]))
        and 5 * common >= 4 * (len(shingles[a]) + len(shingles[b]) - common)
    ]
    n_links = Counter(doc_id for link in links for doc_id in link)
    return [
        (doc_id, root, n_links[doc_id], root == doc_id)
        for doc_id, root in components(shingles, links).items()
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    base = generate_text(rng, 200)
    words = generate_words(rng, 400)
    long = generate_text(rng, 30_000)
    boundary = generate_words(rng, 14)
    texts = [replace_random_words(rng, base, rng.randrange(5)) for _ in range(120)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        long,
        replace_random_words(rng, long, 300),
        long[:60_000] + generate_text(rng, 20_000),
        " ".join(boundary),
        " ".join(boundary[:12]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "two words",
        "Two\tWORDS ",
        "words two",
        *(generate_text(rng, 50) for _ in range(30)),
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def test_jaccard_join_matches_brute_force(frame, rows):
    assert_rows(
        jaccard_join(with_conflicting_columns(frame(TEXT_SCHEMA, rows))),
        brute_force_jaccard_join(rows),
    )


def test_tiling_large_buckets_preserves_all_links(frame, rows, as_if_large):
    assert_rows(
        jaccard_join(frame(TEXT_SCHEMA, rows), LSHForestConfig(tile_shingles=8000)),
        brute_force_jaccard_join(rows),
    )


def test_keeps_one_row_per_class_with_duplicate_and_null_ids(frame):
    rows = [(2, "a b"), (1, "a b"), (3, "c"), (3, "c"), (None, "a b"), (4, None)]
    docs = with_conflicting_columns(frame(TEXT_SCHEMA, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "a b"), (3, "c"), (None, "a b"), (4, None)],
    )


def test_prefix_length_decreases_with_higher_recall_and_larger_buckets():
    assert [
        LSHForestConfig(recall=recall).cut_depth()
        for recall in (0.99, 0.9999, 0.9999999)
    ] == [8, 6, 4]
    with pytest.raises(ValueError, match="can't reach"):
        LSHForestConfig(n_trees=2).cut_depth()

    labels = np.random.default_rng(0).integers(0, 2**64, (200, 32), np.uint64)
    labels[1, 7] = labels[0, 7] ^ np.uint64(0xFFFFFFFF)
    small, large = np.arange(2), np.arange(200)
    assert not jaccard._match_by_prefix(labels[small], small, small, LSHForestConfig())[
        0, 1
    ]
    assert np.argwhere(
        np.triu(jaccard._match_by_prefix(labels, large, large, LSHForestConfig()), 1)
    ).tolist() == [[0, 1]]
