"""Mix data sources according to target weights, using only DataFrame functions.

1. Each source gets a target word count based on its weight, capped at a maximum number of passes.
2. A source's documents are reshuffled for each pass and sampled whole until the target is reached. The
   resulting stream is split into equal-length blocks, and the block count is the source's quota.
3. A binary tree splits the quotas across the output shards. At each node, the left child samples its blocks
   from the parent without replacement, so the per-source counts are multivariate hypergeometric: every shard
   has the same size and the source distribution of a uniform shuffle, and the totals stay exact.
4. Each shard's counts map to disjoint ranges of each source's permuted blocks. The documents in those blocks
   are shuffled within the shard.

All randomness comes from hashing ids with a seed, so reruns and task retries are deterministic. Texts are
read only to count words, then joined to the final sampling plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.columns import named
from barloom.llm.runtime import deduplicate_by_id, stored
from barloom.llm.words import WORD_PATTERN
from barloom.operators.sizing import settle
from barloom.operators.skew import lookup_join
from barloom.session import checkpointed

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
PERMUTATION_STRIDE = 2**61 - 1
# Truncate hypergeometric sampling to this many standard deviations around the mean; the tail mass is below 1e-20.
TAIL_DEVIATIONS = 10
# Number of tree levels to expand before repartitioning the nodes.
LEVELS_PER_STEP = 6


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and output layout for a data mixture.

    Attributes:
        weights: A mapping of source to weight, where unlisted sources get 0; or a list of weights cycled over
            the sources in code point order, nulls last.
        total_share: Word count of the mixture as a multiple of the total input word count.
        max_passes: Maximum times a document can be sampled. A source's shortfall is redistributed by weight.
        block_words: Block length in words. A document belongs to the block in which it starts.
        shard_blocks: Maximum number of blocks per output shard.
        bucket_docs: Average number of documents a task sorts at a time.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_passes: int = 1
    block_words: int = 4096
    shard_blocks: int = 256
    bucket_docs: int = 2000
    seed: int = 0


class DataMixture:
    """A weighted mixture of documents with ``doc_id``, ``text`` and ``source`` columns.

    Documents are never split, so a source can miss its target by up to half of one of its documents.
    Null is treated as a separate source. Null or blank texts have size 0 and are never sampled. Rows with a
    null id are excluded, and duplicate ids are resolved by keeping the row with the greatest text. Ties are
    broken by ``doc_id``. Sources are assumed to have low cardinality, since one task holds a value for each.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig) -> None:
        self._docs = deduplicate_by_id(docs, "doc_id", "text")
        self._recipe = config
        source = F.col("source").cast("string")
        # Null-safe join key that also sorts the null source last.
        source_key = F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("name")
        size = (
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("bigint")
            .alias("size")
        )
        sizes = stored(self._docs.select("doc_id", source, source_key, size))
        self._sources, self._sources_bytes = settle(
            _compute_source_targets(sizes.filter(F.isnotnull("doc_id")), config)
        )
        self._sized = lookup_join(
            sizes,
            self._sources.drop("source"),
            ["name"],
            lookup_bytes=self._sources_bytes,
        )

    def report(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, source ``target``, words ``taken`` and first placement."""
        placements = self.draws.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(F.struct("shard", "position")))
        )
        return lookup_join(
            self._sized, placements.toDF("doc_id", "places"), ["doc_id"]
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(array_size(places), 0) AS taken",
            "source",
            "places[0].shard AS first_shard",
            "places[0].position AS first_position",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows unchanged, once per draw, partitioned by shard and in shuffled order within each."""
        rows = self._docs.select(
            "doc_id", F.struct(*map(named, self._docs.columns)).alias("whole")
        )
        placements = self.draws.groupBy("doc_id").agg(
            F.collect_list(F.struct("shard", "position")).alias("places")
        )
        sampled = lookup_join(rows, placements, ["doc_id"], "inner").select(
            "whole", F.inline("places")
        )
        return (
            sampled.repartition("shard")
            .sortWithinPartitions("shard", "position")
            .select("whole.*")
        )

    @cached_property
    def draws(self) -> DataFrame:
        """One row per sampled copy, with its ``doc_id``, ``pass``, ``shard`` and ``position`` in the shard."""
        config, stream = self._recipe, self._stream()
        quotas, n_bytes = settle(
            stream.groupBy("rank").agg((F.max("block") + 1).alias("quota"))
        )
        ranges = lookup_join(
            split_quotas(quotas, config.shard_blocks, config.seed),
            quotas,
            ["rank"],
            "inner",
            n_bytes,
        )
        slots = ranges.selectExpr(
            "shard", "rank", "quota", "explode(sequence(first, first + n - 1)) AS slot"
        )
        block_expr = f"bigint(pmod(cast(slot AS decimal(19)) * {PERMUTATION_STRIDE} + xxhash64({config.seed}, rank), quota)) AS block"
        blocks = slots.selectExpr("shard", "rank", block_expr)
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64("lot"), "doc_id", "pass"
        )
        position = (F.row_number().over(shard_window) - 1).alias("position")
        return stream.join(blocks, ["rank", "block"]).select(
            "doc_id", "pass", "shard", position
        )

    def _stream(self) -> DataFrame:
        """Return the copies sampled from each source, with the ``block`` of the source's stream where each starts.

        Running totals are computed within buckets of the permutation and then across buckets, so no task
        sorts an entire source. Copies are selected while they fit the target. Among the documents left in the
        last pass, the best fit for the remaining gap is added if it brings the total closer to the target.
        """
        config = self._recipe
        copies = (
            self._sized.filter("doc_id IS NOT NULL AND size > 0 AND target > 0")
            .withColumn(
                "pass",
                F.expr("explode(sequence(0, int(ceil(target / source_size)) - 1))"),
            )
            .withColumn("lot", F.expr(f"xxhash64({config.seed}, pass, doc_id) >>> 11"))
            .withColumn(
                "bucket",
                F.expr(f"floor(lot / {2**53} * ceil(n_docs / {config.bucket_docs}))"),
            )
            .select(
                "doc_id",
                "size",
                "rank",
                "source_size",
                "target",
                "pass",
                "lot",
                "bucket",
            )
        )
        keys = ["rank", "pass", "bucket"]
        bucket_sizes = copies.groupBy(keys).agg(F.sum("size").alias("words"))
        bucket_start = F.sum("words").over(
            Window.partitionBy("rank").orderBy("pass", "bucket")
        ) - F.col("words")
        offset_in_bucket = F.sum("size").over(
            Window.partitionBy(keys).orderBy("lot", "doc_id")
        ) - F.col("size")
        with_offsets = lookup_join(
            copies,
            bucket_sizes.select(*keys, bucket_start.alias("before")),
            keys,
            "inner",
        )
        with_offsets = stored(
            with_offsets.withColumn("start", F.col("before") + offset_in_bucket).drop(
                "before", "bucket"
            )
        )

        cutoffs = with_offsets.filter(
            "start <= target AND target < start + size"
        ).selectExpr("rank", "pass", "start AS end")
        remaining = lookup_join(
            with_offsets, cutoffs, ["rank", "pass"], "inner", self._sources_bytes
        ).filter("start >= end")
        best_fit = F.min(
            F.struct(F.expr("abs(end + size - target) AS miss"), "doc_id", "lot")
        ).alias("best")
        gap_fillers = (
            remaining.filter("size < 2 * (target - end)")
            .groupBy("rank", "pass", "end")
            .agg(best_fit)
        )
        within_target = with_offsets.filter("start + size <= target").select(
            "rank", "pass", "doc_id", "lot", "start"
        )
        sampled = within_target.union(
            gap_fillers.select("rank", "pass", "best.doc_id", "best.lot", "end")
        )
        return stored(
            sampled.withColumn("block", F.expr(f"start div {config.block_words}")).drop(
                "start"
            )
        )


def split_quotas(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Distribute the ``quota`` of each source ``rank`` across equal-sized shards using a binary splitting tree.

    Returns ``shard``, ``rank``, and the start (``first``) and count (``n``) of the source's slots in that shard.
    """
    (total_blocks,) = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()
    n_shards = max(1, -(-total_blocks // shard_blocks))
    base_size, remainder = divmod(total_blocks, n_shards)

    def get_block_offset(shard: Column) -> Column:
        return shard * base_size + F.least(shard, F.lit(remainder))

    low = F.col("low")
    middle = F.expr("(low + high) div 2")
    high = F.col("high")
    n_draws, population = (
        get_block_offset(end) - get_block_offset(low) for end in (middle, high)
    )
    left_counts = _multivariate_hypergeometric(
        F.col("parts"), n_draws, population, F.xxhash64(F.lit(seed), low, high)
    )
    left = (
        "zip_with(parts, drawn, (p, k) -> (p.rank AS rank, p.first AS first, k AS n))"
    )
    right = "zip_with(parts, drawn, (p, k) -> (p.rank AS rank, p.first + k AS first, p.n - k AS n))"
    children = F.expr(
        f"array((low, middle AS high, {left} AS parts), (middle AS low, high, {right} AS parts))"
    )

    parts = F.sort_array(
        F.collect_list(F.expr("(rank, 0L AS first, quota AS n)"))
    ).alias("parts")
    nodes = quotas.agg(parts).selectExpr("0L AS low", f"{n_shards}L AS high", "parts")
    for level in range((n_shards - 1).bit_length()):
        if level and level % LEVELS_PER_STEP == 0:
            nodes = checkpointed(
                nodes.repartition(
                    quotas.sparkSession.sparkContext.defaultParallelism, "low"
                )
            )
        nodes = nodes.select(
            "*", middle.alias("middle"), left_counts.alias("drawn")
        ).select(F.inline(children))
        nodes = nodes.filter("low < high").withColumn(
            "parts", F.expr("filter(parts, p -> p.n > 0)")
        )
    return checkpointed(nodes).select(F.col("low").alias("shard"), F.inline("parts"))


def _compute_source_targets(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``rank`` by name, ``n_docs``, ``source_size`` and ``target``.

    Uses water-filling: redistributing the shortfall of capped sources converges to a single level of words per
    unit weight. With sources sorted by the level at which they reach their cap, this is the highest level
    obtained by capping any prefix of them.
    """
    sources = sizes.groupBy("name", "source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    sources = sources.withColumn(
        "rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("name")) - 1
    )
    if isinstance(config.weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in config.weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight = F.get(
            F.lit([float(value) for value in config.weights]),
            F.col("rank") % len(config.weights),
        )
    sources = sources.withColumns(
        {"weight": weight, "cap": F.col("source_size") * config.max_passes}
    )

    global_window = Window.partitionBy(F.lit(0))
    cap_window = global_window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "rank"
    )
    preceding_caps = F.sum("cap").over(
        cap_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("cap")
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    total_target = config.total_share * F.sum("source_size").over(global_window)
    sources = sources.withColumn(
        "level", F.try_divide(total_target - preceding_caps, remaining_weight)
    )
    allocation = F.coalesce(
        F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
    )
    return sources.select(
        "name",
        "source",
        "rank",
        "n_docs",
        "source_size",
        F.least(allocation, "cap").alias("target"),
    )


def _multivariate_hypergeometric(
    parts: Column, n_draws: Column, population: Column, seed: Column
) -> Column:
    """Sample how many of each part's ``n`` items are among ``n_draws``, using one conditional draw per part."""

    def sample_part(acc: Column, part: Column) -> Column:
        quantile = F.shiftrightunsigned(F.xxhash64(seed, part["rank"]), 11) / float(
            2**53
        )
        return _bind_once(
            _hypergeometric(acc["held"], part["n"], acc["wanted"], quantile),
            lambda k: _sampling_state(
                acc["wanted"] - k,
                acc["held"] - part["n"],
                F.array_append(acc["drawn"], k),
            ),
        )

    initial_state = _sampling_state(
        n_draws, population, F.lit([]).cast("array<bigint>")
    )
    return F.aggregate(parts, initial_state, sample_part, lambda acc: acc["drawn"])


def _sampling_state(n_draws: Column, population: Column, counts: Column) -> Column:
    return F.struct(
        n_draws.alias("wanted"), population.alias("held"), counts.alias("drawn")
    )


def _hypergeometric(
    population: Column, n_successes: Column, n_draws: Column, quantile: Column
) -> Column:
    """Sample the number of successes in ``n_draws`` by evaluating the inverse CDF at ``quantile``."""
    mean = n_draws * (n_successes / population)
    half_width = TAIL_DEVIATIONS * (F.sqrt(mean * (1 - n_successes / population)) + 2)
    lower_bound = F.greatest(
        F.lit(0), n_draws + n_successes - population, F.floor(mean - half_width)
    )
    upper_bound = F.least(n_draws, n_successes, F.ceil(mean + half_width))

    def accumulate_cdf(outcomes: Column, limit: Column) -> Column:
        """Sum the unnormalised probabilities and count the outcomes whose cumulative sum is at most ``limit``."""

        def add_outcome(acc: Column, k: Column) -> Column:
            total = acc["total"] + acc["weight"]
            pmf_ratio = (
                (n_successes - k)
                / (k + 1)
                * (n_draws - k)
                / (population - n_successes - n_draws + k + 1)
            )
            return _cdf_state(
                acc["weight"] * pmf_ratio,
                total,
                acc["below"] + (total <= limit).cast("int"),
            )

        return F.aggregate(
            outcomes, _cdf_state(F.lit(1.0), F.lit(0.0), F.lit(0)), add_outcome
        )

    def invert_cdf(outcomes: Column) -> Column:
        index = _bind_once(
            quantile * accumulate_cdf(outcomes, F.lit(0.0))["total"],
            lambda limit: accumulate_cdf(outcomes, limit)["below"],
        )
        return F.coalesce(F.get(outcomes, index), F.array_max(outcomes))

    return _bind_once(F.sequence(lower_bound, upper_bound), invert_cdf)


def _cdf_state(weight: Column, total: Column, n_below: Column) -> Column:
    return F.struct(
        weight.alias("weight"), total.alias("total"), n_below.alias("below")
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
