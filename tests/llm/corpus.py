"""Helpers for building small test corpora. All words, insults, sites and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"
SYLLABLES = "ba ko li mu ne pa qui ro su ta ve wo xi yu zo fen gar hol".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """anchor block bucket cluster copies count digest group item kept lot n_links name node offset page
rank removed score site size start tile toxic whole _salt _pieces a.b""".split()


def generate_words(rng: random.Random, n: int) -> list[str]:
    """Generate ``n`` random words, most of them distinct."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def generate_text(rng: random.Random, n: int) -> str:
    """Generate a random text of ``n`` words."""
    return " ".join(generate_words(rng, n))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with random words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
