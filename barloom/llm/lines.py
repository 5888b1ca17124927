"""Remove duplicate and near-duplicate lines from a corpus using only DataFrame functions.

Each line is normalised to lowercase alphanumeric words. Two lines are linked if their word-level edit similarity
meets the threshold. Only the first occurrence in each connected group of lines is kept.

Candidates come from a prefix filter, which has no false negatives. Each line is split into word n-grams, padded at
both ends so that short lines have enough of them. An edit changes only the n-grams that overlap it. So if all lines
order their n-grams the same way and take a prefix one longer than the number their edits can change, similar lines
share an n-gram in their prefixes. The order is rarest first, so that common phrases don't pair unrelated lines.

Lines with the same prefix n-gram form a bucket, which is not expanded into all pairs up front. Each line is first
compared with the bucket's pivot, its most frequent line. After that, only lines outside the bucket's largest group
are compared with the rest, which finds every link that could still merge two groups.

Lines that share a passage or repeat words can produce crowded buckets without being similar. An edit changes only
one unigram, so a unigram prefix is much shorter and usually separates such lines. It has no false negatives
either, and lines in crowded buckets are paired by whichever of the two filters yields fewer candidates.

A positional filter prunes further. Two lines only need to be paired in the first bucket they share. The later an
n-gram appears in a line's order, the fewer n-grams remain to overlap, and the shorter a line must be to match
there for the first time. This maximum length is the line's ``reach`` in the bucket. Two lines are paired only if
neither is longer than the other's ``reach``, which loses no links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.columns import named
from barloom.llm.components import connected_components
from barloom.llm.runtime import deduplicate_by_id, repartition_for_compute, stored
from barloom.operators.sizing import (
    broadcast_if_small,
    broadcast_limit,
    compute_table_size,
    ensure_parallelism,
    settle,
)
from barloom.operators.skew import DEFAULT_HOT_ROWS, PIECES, HotKeys, lookup_join
from barloom.session import setting

# A word is a sequence of letters, marks and digits.
WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Word separators other than a space. ASCII letters are listed only as a fast path around the slower Unicode checks.
SEPARATOR_PATTERN = f"[[^ {ascii_lowercase}]&&[^{WORD_CHARS}]]"
CODE_BYTES = 3

# Longer n-grams are more selective. A low threshold needs shorter ones, or the allowed edits could change them all.
MAX_NGRAM_WORDS = 4
# Maximum number of passes for counting n-grams, so that only a fraction of them is in shuffle files at a time.
N_PASSES = 2
# Minimum number of words that justifies an additional pass.
WORDS_PER_PASS = 10_000_000
# Approximate number of n-grams sorted as one array.
GRAMS_PER_SHARD = 50_000
# collect_list buffers can't spill, so limit the input bytes and the number of lists per task.
TASK_BYTES, MAX_LISTS = 8 << 20, 200_000
# Hashes rarely repeat, so Parquet dictionary encoding would be wasted work.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# A bucket is marked ``is_crowded`` if more than this many of its lines are outside its largest group.
MAX_OUTSIDERS = 8
# Largest count that fits in the high bits of a bucket id.
MAX_NGRAM_FREQUENCY = 2**15 - 1
# Sample one in this many lines to detect hot n-grams. Which ones count as hot affects performance, never the links.
HOT_NGRAM_STRIDE = 16
# The search runs dozens of joins, and the driver holds many of their broadcasts at once. Larger tables are shuffled.
MAX_BROADCAST_BYTES = 4 << 20


def drop_repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_lines`, keeping all columns and dropping rows that lose all their words."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    records = docs.select("doc_id", F.struct(*map(named, docs.columns)).alias("whole"))
    joined = lookup_join(
        records, find_first_occurrences(docs, min_similarity), ["doc_id"]
    )
    cleaned = joined.withColumn(
        "rest", F.array_join(_filter_lines(F.col("whole.text"), F.col("firsts")), "\n")
    )
    retained = cleaned.filter(
        F.isnotnull("firsts") | F.isnull("doc_id") | ~_has_words(F.col("whole.text"))
    )
    return retained.select(
        F.col("whole").withField("text", F.col("rest")).alias("whole")
    ).select("whole.*")


def deduplicate_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Remove duplicate lines and return ``doc_id``, ``n_lines``, ``n_removed`` and the remaining ``text``.

    Text is split on line feeds, and retained lines are unchanged. The first occurrence is determined by
    ``doc_id``, then by line number. Lines without letters or digits are always kept. A null text stays
    null and has no lines. Rows with a null id are left unchanged. Rows that share an id are deduplicated,
    keeping the one whose text sorts last.

    Args:
        min_similarity: Minimum value of 1 - word edits / words in the longer line for a link. Must be in (0, 1].
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    joined = lookup_join(docs, find_first_occurrences(docs, min_similarity), ["doc_id"])
    n_lines = F.coalesce(F.array_size(_split_lines(F.col("text"))), F.lit(0)).cast(
        "bigint"
    )
    cleaned = joined.withColumns(
        {"n_lines": n_lines, "kept": _filter_lines(F.col("text"), F.col("firsts"))}
    )
    n_removed = F.expr("n_lines - coalesce(array_size(kept), 0) AS n_removed")
    return cleaned.select(
        "doc_id", "n_lines", n_removed, F.array_join("kept", "\n").alias("text")
    )


def find_first_occurrences(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Find the first occurrence of each group of similar lines and collect the line numbers per document as ``firsts``."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    lines = _distinct_lines(docs.select("doc_id", "text"))
    with broadcast_limit(MAX_BROADCAST_BYTES):
        groups = _group_similar_lines(lines.drop("first"), min_similarity)
    groups = broadcast_if_small(groups)
    positions = lines.select("line", "first")
    first_per_group = (
        positions.join(groups, "line")
        .groupBy("group")
        .agg(F.min("first").alias("first"))
    )
    first_occurrences = (
        positions.join(groups, "line", "left_anti")
        .union(first_per_group)
        .select("first.*")
    )
    return stored(
        first_occurrences.groupBy("doc_id").agg(
            F.collect_list("number").alias("firsts")
        )
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct line's compact id (``line``), ``n_words``, ``codes``, count ``n`` and ``first`` occurrence.

    Each word is hashed to one of the million code points outside the Basic Multilingual Plane and packed as bytes.
    """
    docs = ensure_parallelism(docs, "doc_id").dropna()
    lines = docs.select(
        "doc_id", F.posexplode(_split_lines(F.col("text"))).alias("number", "text")
    )
    tokenized = lines.select(
        F.struct("doc_id", "number").alias("place"),
        _split_words(F.col("text")).alias("words"),
    )
    hex_codes = f"transform(words, word -> lpad(hex(65536 + pmod(xxhash64(word), 1048576)), {2 * CODE_BYTES}, '0'))"
    encoded = tokenized.selectExpr(
        "place",
        "xxhash64(words) AS line",
        f"unhex(concat_ws('', {hex_codes})) AS codes",
    )
    aggregations = (
        F.first("codes").alias("codes"),
        F.count("*").alias("n"),
        F.min("place").alias("first"),
    )
    distinct = (
        encoded.groupBy("line")
        .agg(*aggregations)
        .withColumn("n_words", F.expr(f"int(length(codes) / {CODE_BYTES})"))
    )
    with_ids = _store_in_small_row_groups(
        distinct.filter("n_words > 0").withColumn(
            "line", F.monotonically_increasing_id()
        )
    )
    # These ids hold the partition id above a 33-bit row number. Interleave the partitions to make them compact.
    n_partitions = (with_ids.agg(F.max(F.shiftright("line", 33))).first()[0] or 0) + 1
    return with_ids.withColumn(
        "line", F.expr(f"(line & {2**33 - 1}) * {n_partitions} + shiftright(line, 33)")
    )


def _explode_ngrams(lines: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``line`` and ``gram`` for each word n-gram, padding both ends of a line with ``ngram_size // 2`` blanks."""
    padding = F.lit(bytes(ngram_size // 2 * CODE_BYTES))
    ngram_bytes = ngram_size * CODE_BYTES
    padded = lines.select("line", F.concat(padding, "codes", padding).alias("padded"))
    starts = padded.withColumn(
        "start",
        F.expr(
            f"explode(sequence(1, length(padded) - {ngram_bytes - 1}, {CODE_BYTES}))"
        ),
    )
    return starts.selectExpr(
        "line", f"xxhash64(substring(padded, start, {ngram_bytes})) AS gram"
    )


def _find_shared_ngrams(lines: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``line`` and ``bucket`` for the n-grams that may occur more than once.

    ``lines`` must have been stored by :func:`_store_in_small_row_groups`.

    A bucket id is an n-gram's hash with its frequency in the high bits, so buckets sort rarest first. Hot n-grams
    get the maximum frequency instead of being counted. They go through the same pass as the rest, salted by line.

    Shuffling and sorting one row per n-gram would cost more than all other steps. Instead, each occurrence is packed
    into one long, the n-gram hash with the line id in the low bits, and a task sends one array of these to each shard.
    N-grams whose truncated hashes collide are treated as equal, which can add candidates but never loses any.
    """
    sampled_ngrams = _explode_ngrams(
        lines.filter(F.pmod(F.xxhash64("line"), F.lit(HOT_NGRAM_STRIDE)) == 0),
        ngram_size,
    )
    n_words, max_line_id = (
        value or 0 for value in lines.agg(F.sum("n_words"), F.max("line")).first()
    )
    n_passes = min(N_PASSES, n_words // WORDS_PER_PASS + 1)
    line_bits = max_line_id.bit_length()
    n_shards = n_words // n_passes // GRAMS_PER_SHARD + 1
    line_mask = f"{2**line_bits - 1}L"

    def run_counting_pass(pass_index: int, hot_keys: HotKeys) -> DataFrame:
        ngrams = hot_keys.mark(
            _explode_ngrams(lines, ngram_size).filter(
                F.pmod("gram", F.lit(n_passes)) == pass_index
            )
        )
        # Hot n-grams get negative shard ids.
        shard = f"if({PIECES} IS NULL, pmod(gram, {n_passes * n_shards}), ~pmod(xxhash64(line), {n_shards}))"
        packed = ngrams.selectExpr(
            f"{shard} AS shard", f"(gram & ~{line_mask}) | line AS use"
        )
        frequency = f"if(shard < 0, {MAX_NGRAM_FREQUENCY}L, least(size(uses), {MAX_NGRAM_FREQUENCY}L))"
        ngram_hash = f"shiftrightunsigned(xxhash64(greatest(shard, -1), uses[0] & ~{line_mask}), 16)"
        buckets = _find_repeated_ngrams(packed, line_bits).selectExpr(
            "uses", f"shiftleft({frequency}, 48) + {ngram_hash} AS bucket"
        )
        entries = buckets.selectExpr("explode(uses) AS use", "bucket")
        return stored(
            entries.selectExpr(f"use & {line_mask} AS line", "bucket"),
            **NO_DICTIONARY_OPTIONS,
        )

    with _collect_list_settings(lines.sparkSession, n_words // n_passes):
        hot_keys = HotKeys(
            sampled_ngrams, ["gram"], DEFAULT_HOT_ROWS // HOT_NGRAM_STRIDE
        )
        return reduce(
            DataFrame.union,
            (run_counting_pass(pass_index, hot_keys) for pass_index in range(n_passes)),
        )


def _find_repeated_ngrams(packed: DataFrame, line_bits: int) -> DataFrame:
    """Return ``shard`` and the packed occurrences (``uses``) per repeated n-gram. Hot n-grams get one row per occurrence."""
    sorted_shards = packed.groupBy("shard").agg(
        F.sort_array(F.collect_list("use")).alias("uses")
    )
    matches_next = f"shiftright(uses[at] ^ get(uses, at + 1), {line_bits}) = 0"
    with_matches = sorted_shards.withColumn(
        "tied", F.expr(f"filter(sequence(0, size(uses) - 1), at -> {matches_next})")
    )
    run_starts = "filter(tied, (at, n) -> NOT get(tied, n - 1) <=> at - 1)"
    run_ends = "filter(tied, (at, n) -> NOT get(tied, n + 1) <=> at + 1)"
    runs = f"zip_with({run_starts}, {run_ends}, (first, last) -> slice(uses, first + 1, last - first + 2))"
    return with_matches.selectExpr(
        "shard",
        f"explode(if(shard < 0, transform(uses, use -> array(use)), {runs})) AS uses",
    )


def _store_in_small_row_groups(lines: DataFrame) -> DataFrame:
    """Store lines uncompressed in small row groups, so that a task's input size bounds its word count."""
    return stored(
        lines,
        compression="none",
        **{"parquet.block.size": str(TASK_BYTES // 2)},
        **NO_DICTIONARY_OPTIONS,
    )


@contextmanager
def _collect_list_settings(spark: SparkSession, n_values: int) -> Iterator[None]:
    """Configure Spark to ``collect_list`` ``n_values`` longs without the sort-based fallback, in tasks that fit in memory."""
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * n_values // TASK_BYTES
    )
    with (
        setting(
            spark,
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
            str(MAX_LISTS),
        ),
        setting(spark, "spark.sql.files.maxPartitionBytes", str(TASK_BYTES)),
        setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TASK_BYTES)
        ),
        setting(spark, "spark.sql.shuffle.partitions", str(n_partitions)),
    ):
        yield


def _assign_buckets(
    lines: DataFrame, min_similarity: float, ngram_size: int
) -> DataFrame:
    """Return ``bucket``, ``line``, ``n_words``, ``n`` and ``reach`` such that any two similar lines share a bucket.

    In the first bucket they share, neither line has more words than the other's ``reach``.
    """
    # A task holds about one n-gram per line, so map-side aggregation would gain nothing.
    shared_ngrams = _find_shared_ngrams(lines, ngram_size)
    ngrams_by_line = (
        shared_ngrams.repartition("line")
        .groupBy("line")
        .agg(F.collect_list("bucket").alias("grams"))
    )

    # Minimum number of unchanged n-grams. This also holds against a longer line, whose extra words outweigh its extra edits.
    min_overlap = f"n_words + {1 - ngram_size % 2} - int({ngram_size} * {_max_edits_sql('n_words', min_similarity)})"
    # N-grams unique to a line are omitted but would sort first, so measure the prefix from the frequent end.
    prefix = (
        f"slice(sort_array(grams), 1, greatest(size(grams) - ({min_overlap}) + 1, 0))"
    )
    eligible_lines = ngrams_by_line.join(lines.drop("codes"), "line").filter(
        f"size(grams) >= {min_overlap}"
    )
    line_columns = "line", "n_words", "n"
    prefixes = eligible_lines.selectExpr(
        f"array_distinct({prefix}) AS buckets", "size(grams) AS n_shared", *line_columns
    )
    with _collect_list_settings(lines.sparkSession, shared_ngrams.count()):
        prefixes = stored(prefixes, **NO_DICTIONARY_OPTIONS)

    # Maximum line length for which the n-grams from this position onward can still meet the minimum overlap.
    min_overlap_ratio = max(1 - ngram_size * (1 - min_similarity), 1e-9)
    max_match_length = f"floor((n_shared - place - {1 - ngram_size % 2} + 1e-6) / {min_overlap_ratio}D) AS reach"
    entries = prefixes.selectExpr(
        "posexplode(buckets) AS (place, bucket)", "n_shared", *line_columns
    )
    return entries.selectExpr("bucket", *line_columns, max_match_length)


class _PivotComparison(NamedTuple):
    """Result of comparing each bucket's lines with its pivot.

    Attributes:
        groups: The ``line`` to ``group`` mapping found so far, and its size in bytes.
        others: Non-pivot bucket members, with their ``group`` and their bucket's ``largest`` group.
        work: Statistics per ``bucket``: ``is_crowded`` and ``n_pairs``, the estimated number of pairs
            involving a line outside the largest group.
    """

    groups: tuple[DataFrame, int]
    others: DataFrame
    work: DataFrame


def _group_similar_lines(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``line`` and its connected component (``group``) for each distinct line with at least one link."""
    ngram_size = max(
        (n for n in range(2, MAX_NGRAM_WORDS + 1) if n * (1 - min_similarity) < 0.9),
        default=1,
    )
    members = _candidate_bucket_members(lines, min_similarity, ngram_size)
    lines = stored(
        _with_encoded_words(_filter_to_members(lines, members)), **NO_DICTIONARY_OPTIONS
    )
    encoded_lines = lines.select("line", "spelling")
    encoded_bytes = compute_table_size(encoded_lines).bytes

    def verify(candidates: DataFrame) -> DataFrame:
        return _verified(candidates, encoded_lines, encoded_bytes, min_similarity)

    groups, non_pivots, bucket_stats = _compare_with_pivots(members, verify)
    if ngram_size > 1 and (
        n_pairs := _total(bucket_stats.filter("is_crowded"), "n_pairs")
    ):
        crowded_lines = _store_in_small_row_groups(
            repartition_for_compute(
                _filter_to_members(
                    lines.drop("spelling"), non_pivots.filter("is_crowded")
                ),
                "line",
            )
        )
        unigram_result = _compare_with_pivots(
            _candidate_bucket_members(crowded_lines, min_similarity, 1), verify, groups
        )
        groups = unigram_result.groups
        if _total(unigram_result.work, "n_pairs") < n_pairs:
            non_pivots = non_pivots.filter("NOT is_crowded").union(
                unigram_result.others
            )

    return _merge_groups(groups, verify(_cross_group_pairs(non_pivots)))


def _cross_group_pairs(non_pivots: DataFrame) -> DataFrame:
    """Return each bucket's unordered pairs of lines that are in different groups and within each other's ``reach``."""
    aliased_columns = (
        f"{name} AS other_{name}" for name in ("n_words", "reach", "group")
    )
    minority_lines = non_pivots.filter("group != largest").selectExpr(
        "bucket", "line AS other", *aliased_columns
    )
    pairs = lookup_join(
        repartition_for_compute(non_pivots, "line"), minority_lines, ["bucket"], "inner"
    )
    cross_group = pairs.filter(
        "group != other_group AND (group = largest OR line < other)"
    )
    return cross_group.filter("n_words <= other_reach AND other_n_words <= reach")


def _filter_to_members(lines: DataFrame, members: DataFrame) -> DataFrame:
    return lines.join(
        broadcast_if_small(members.select("line").distinct()), "line", "left_semi"
    )


def _total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _candidate_bucket_members(
    lines: DataFrame, min_similarity: float, ngram_size: int
) -> DataFrame:
    """Return the rows of :func:`_assign_buckets`, excluding single-line and duplicate buckets."""
    entries = _assign_buckets(lines, min_similarity, ngram_size)
    # Similar lines share many n-grams. Among buckets with the same lines, keep the first: it has the largest ``reach``.
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("line")).alias("content")
    )
    buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "content")
        .agg(F.min("bucket").alias("bucket"))
    )
    return stored(
        lookup_join(entries, buckets.select("bucket"), ["bucket"], "left_semi")
    )


def _compare_with_pivots(
    members: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    known_groups: tuple[DataFrame, int] | None = None,
) -> _PivotComparison:
    """Compare each line with the pivots of its buckets, and find the buckets that may contain more links."""
    # The most frequent line is most likely the original, and closer to its variants than they are to each other.
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("n", "line", "n_words")).alias("top")
    )
    pivots = pivots.selectExpr(
        "bucket", "top.line AS other", "top.n_words AS other_n_words"
    )
    pivot_pairs = lookup_join(members, pivots, ["bucket"], "inner")
    groups, groups_bytes = settle(_merge_groups(known_groups, verify(pivot_pairs)))
    members = pivot_pairs.selectExpr(
        "bucket", "line", "n_words", "reach", "line = other AS is_pivot"
    )
    grouped = lookup_join(members, groups, ["line"], lookup_bytes=groups_bytes)
    grouped = stored(grouped.withColumn("group", F.coalesce("group", "line")))

    group_sizes = grouped.groupBy("bucket", "group").agg(
        F.count("*").alias("count"), F.expr("count_if(NOT is_pivot) AS n")
    )
    totals = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "group", "n")).alias("top"), F.sum("n").alias("n")
    )
    is_crowded = f"n - top.n > {MAX_OUTSIDERS} AS is_crowded"
    bucket_stats = totals.selectExpr(
        "bucket", "top.group AS largest", is_crowded, "n * (n - top.n) AS n_pairs"
    )
    bucket_stats, n_bytes = settle(bucket_stats.filter("n_pairs > 1"))
    non_pivots = lookup_join(
        grouped.filter("NOT is_pivot"),
        bucket_stats.drop("n_pairs"),
        ["bucket"],
        "inner",
        n_bytes,
    )
    return _PivotComparison((groups, groups_bytes), settle(non_pivots)[0], bucket_stats)


def _merge_groups(
    known_groups: tuple[DataFrame, int] | None, links: DataFrame
) -> DataFrame:
    """Return ``line`` and ``group`` after adding ``links``, contracting each known group to a single node."""
    if known_groups is None:
        return connected_components(links).toDF("line", "group")
    groups, n_bytes = known_groups
    links, _ = settle(links, stored)
    for endpoint in "ab":
        links = lookup_join(
            links, groups.toDF(endpoint, "group"), [endpoint], lookup_bytes=n_bytes
        )
        links = links.withColumn(endpoint, F.coalesce("group", endpoint)).drop("group")
    merges, n_bytes = settle(connected_components(links), stored)
    remapped = lookup_join(
        groups, merges.toDF("group", "merged"), ["group"], lookup_bytes=n_bytes
    )
    # A group's id is the id of one of its lines, so both tables assign that line to the same group.
    return (
        remapped.selectExpr("line", "coalesce(merged, group) AS group")
        .union(merges)
        .distinct()
    )


def _with_encoded_words(lines: DataFrame) -> DataFrame:
    """Add a ``spelling`` column with one character per word, so that ``levenshtein`` counts word-level edits."""
    hex_codes = f"transform(sequence(1, length(codes), {CODE_BYTES}), at -> hex(substring(codes, at, {CODE_BYTES})))"
    return lines.withColumn(
        "spelling", F.expr(f"decode(unhex(concat_ws('00', '', {hex_codes})), 'UTF-32')")
    )


def _verified(
    candidates: DataFrame,
    encoded_lines: DataFrame,
    encoded_bytes: int,
    min_similarity: float,
) -> DataFrame:
    """Return the distinct pairs of ``line`` and ``other`` within the allowed word edit distance, as ``a`` and ``b``."""
    max_edits = F.expr(
        f"int({_max_edits_sql('greatest(n_words, other_n_words)', min_similarity)})"
    )
    length_filtered = candidates.withColumn("allowed", max_edits).filter(
        "line != other AND abs(n_words - other_n_words) <= allowed"
    )
    pairs = length_filtered.selectExpr(
        "least(line, other) AS a", "greatest(line, other) AS b", "allowed"
    )
    pairs = repartition_for_compute(stored(pairs.distinct()), "a", "b")
    for endpoint in "ab":
        pairs = lookup_join(
            pairs,
            encoded_lines.toDF(endpoint, f"{endpoint}_words"),
            [endpoint],
            "inner",
            encoded_bytes,
        )
    return pairs.filter("levenshtein(a_words, b_words, allowed) >= 0").select("a", "b")


def _max_edits_sql(n_words: str, min_similarity: float) -> str:
    """Return a SQL expression for the maximum edit distance allowed for ``n_words`` words, before rounding down."""
    return f"({n_words} * {1 - min_similarity}D + 1e-9)"


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _split_words(line: Column) -> Column:
    return F.array_remove(
        F.split(F.regexp_replace(F.lower(line), SEPARATOR_PATTERN, " "), " "), ""
    )


def _has_words(text: Column) -> Column:
    return text.isNotNull() & F.lower(text).rlike(f"[{WORD_CHARS}]")


def _filter_lines(text: Column, keep_indices: Column) -> Column:
    """Return the lines at ``keep_indices`` and those without words, or all lines if ``doc_id`` is null."""

    def remove_duplicates(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)
        other_indices = F.array_except(indices, F.coalesce(keep_indices, F.array()))
        drop_indices = F.filter(
            other_indices, lambda i: F.isnotnull("doc_id") & _has_words(F.get(lines, i))
        )
        return F.transform(
            F.array_except(indices, drop_indices), lambda i: F.get(lines, i)
        )

    return F.transform(F.array(_split_lines(text)), remove_duplicates)[0]
