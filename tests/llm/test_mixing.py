"""Tests for mixing data sources according to target weights."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barloom.llm import mixing
from barloom.llm.mixing import DataMixture, MixtureConfig, split_quotas
from tests.compare import assert_rows
from tests.llm.corpus import TEXT_SCHEMA, generate_text, with_conflicting_columns

TEXT_WITH_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source string"
RECIPE = MixtureConfig(
    (5, 2, 1),
    total_share=1.5,
    max_passes=2,
    block_words=100,
    shard_blocks=40,
    bucket_docs=20,
)


def compute_expected_targets(sizes):
    """Compute per-source targets for weights 5, 2, 1, redistributing the excess until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}, {}
    while True:
        uncapped = [name for name in names if name not in capped]
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        allocations = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2.0 * sizes[name]
            for name in uncapped
            if allocations[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_meets_targets(report, tolerance):
    """Assert that reported totals and targets are correct and each source meets its target within a relative tolerance."""
    sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=tolerance)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    counts = {"B": 30, "a": 200, "b": 60, "": 40, "￿": 50, "😀": 40, None: 45}
    records = [
        (generate_text(rng, rng.randint(1, 80)), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    records += [(None, "a"), (" \t", "hollow"), ("x\x0by z", "a")]
    return [(doc_id, *row) for doc_id, row in enumerate(records)]


def test_mixture_meets_targets_and_is_deterministic(frame, rows, at_any_size):
    report = (
        DataMixture(
            with_conflicting_columns(frame(TEXT_WITH_SOURCE_SCHEMA, rows)), RECIPE
        )
        .report()
        .collect()
    )
    assert_rows(
        [row[:2] for row in report],
        [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows],
    )
    assert_meets_targets(report, tolerance=0.005)
    assert_rows(
        DataMixture(
            frame(TEXT_WITH_SOURCE_SCHEMA, rows[::-1]).repartition(4), RECIPE
        ).report(),
        report,
    )


def test_mixed_documents_match_samples_in_shuffled_order(frame, rows):
    docs = with_conflicting_columns(
        frame(TEXT_WITH_SOURCE_SCHEMA, [*rows, rows[0], (None, "no id", "a")])
    )
    mixture = DataMixture(docs, RECIPE)
    shards = defaultdict(list)
    for draw in mixture.draws.orderBy("position").collect():
        assert draw.position == len(shards[draw.shard])
        shards[draw.shard].append(draw.doc_id)
    mixed_docs = mixture.documents()
    output_ids = [row.doc_id for row in mixed_docs.collect()]
    assert (
        mixed_docs.columns == docs.columns
        and len(shards) > 4
        and max(Counter(output_ids).values()) == 2
    )
    assert len(output_ids) == sum(map(len, shards.values()))
    assert all(
        ids != sorted(ids) and str(ids)[1:-1] in str(output_ids)
        for ids in shards.values()
    )


def test_long_documents_are_sampled_whole_with_repeat_count_closest_to_target(frame):
    docs = frame(
        TEXT_WITH_SOURCE_SCHEMA,
        [(1, "word " * 90_000, "a"), (2, "word " * 90_000, "b")],
    )
    report = DataMixture(
        docs, MixtureConfig((17, 13), total_share=1.5, max_passes=2)
    ).report()
    assert_rows(
        report.select("doc_id", "target", "taken"),
        [(1, 153_000.0, 180_000), (2, 117_000.0, 90_000)],
    )


def test_named_weights_exclude_unlisted_sources(frame):
    docs = frame(
        TEXT_WITH_SOURCE_SCHEMA,
        [(doc_id, "one two", ["a", "b", None][doc_id % 3]) for doc_id in range(60)],
    )
    report = DataMixture(
        docs, MixtureConfig({"a": 3, None: 1}, total_share=0.2)
    ).report()
    assert_rows(report.groupBy("source").sum("taken"), [("a", 18), ("b", 0), (None, 6)])


def test_split_quotas_assigns_each_slot_once_to_balanced_shards(frame):
    quotas = {0: 3000, 1: 1, 2: 1999, 3: 5003}
    leaves = split_quotas(
        frame("rank int, quota bigint", quotas.items()), 50, seed=0
    ).collect()
    for rank, quota in quotas.items():
        slots = [
            slot
            for leaf in leaves
            if leaf.rank == rank
            for slot in range(leaf.first, leaf.first + leaf.n)
        ]
        assert sorted(slots) == list(range(quota))
    shard_sizes = Counter(leaf.shard for leaf in leaves for _ in range(leaf.n))
    assert sorted(shard_sizes) == list(range(201)) and set(shard_sizes.values()) == {
        49,
        50,
    }
    variance = (
        sum(
            (leaf.n - shard_sizes[leaf.shard] / 2) ** 2
            for leaf in leaves
            if leaf.rank == 3
        )
        / 201
    )
    assert variance == pytest.approx(50 / 4, rel=0.3)


@pytest.mark.parametrize(
    ("population", "marked", "draws"),
    [(20, 7, 12), (9, 9, 4), (9, 8, 5), (5000, 1500, 2500)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    params = (F.lit(value).cast("bigint") for value in (population, marked, draws))
    samples = spark.range(1000).select(
        mixing._hypergeometric(*params, (F.col("id") + 0.5) / 1000)
    )
    for k, n in Counter(value for (value,) in samples.collect()).items():
        probability = (
            math.comb(marked, k)
            * math.comb(population - marked, draws - k)
            / math.comb(population, draws)
        )
        assert abs(n - 1000 * probability) <= 1
