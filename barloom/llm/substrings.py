"""Exact substring deduplication: remove long word spans that repeat in a corpus, using suffix automata.

Documents are matched against a reference built from the corpus itself, in shards of bounded size:

1. Every window of ``min_words`` has an anchor (minimizer), the minimum hash of its short n-grams. Consecutive
   windows with the same anchor form a passage. Identical windows have the same anchor, so a passage with a unique
   anchor has no duplicates, and a shard with all passages of an anchor can find all their duplicates.
2. Skewed anchors, with too many distinct passages for one shard, are replaced by the hash of each full window.
3. A suffix automaton is built for each shard. Streaming text through it yields matching statistics, from
   which the maximal repeated spans are derived.

If the measured size of the reference is small, its automata are broadcast and whole documents are matched without
a shuffle. This doesn't scale, since every executor needs every automaton and every document passes through all of
them, so for larger references each passage is matched only against its own shard. Both give the same result.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    HASH_MULTIPLIER,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_list_array,
)
from barloom.llm.automaton import SuffixAutomaton
from barloom.llm.runtime import (
    Batches,
    map_batches,
    deduplicate_by_id,
    slice_batches,
    stored,
    text_of,
)
from barloom.llm.words import TokenizedTexts
from barloom.operators.sizing import settle
from barloom.operators.skew import lookup_join

ANCHOR_WORDS = 8
# Passages are identified by their anchor together with a digest of their words.
PASSAGE_KEY = ["anchor", "digest"]
PASSAGE_SCHEMA = "doc_id bigint, start int, n_words int, anchor bigint, digest bigint"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = 40_000,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Words are split on ASCII whitespace
    and compared without normalization. Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word
    offsets, ``start`` inclusive and ``end`` exclusive) and the remaining ``text`` with its original whitespace.
    Null text is treated as empty. Rows with a null id are passed through, and rows that share an id are
    deduplicated to the one with the greatest text.

    Args:
        shard_words: Maximum number of words per anchor in a shard. An automaton uses about 500 bytes per word.
        broadcast_words: Maximum reference size, in words, for which the automata are broadcast.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_of())
    passages, distinct_passages = _build_reference_passages(
        texts, min_words, shard_words
    )
    by_anchor = (
        _with_passage_text(texts, distinct_passages)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )

    def build_automata(batches: Batches) -> Batches:
        for _, automaton in _build_shard_automata(batches, 2 * shard_words):
            yield pa.record_batch({"automaton": [pickle.dumps(automaton)]})

    def match_passages(batches: Batches) -> Batches:
        # Use small shards so that each automaton fits in the CPU cache.
        for rows, automaton in _build_shard_automata(batches, shard_words // 20):
            anchors, digests, _, word_lists = zip(*rows)
            spans = pa.array(
                [automaton.repeated_spans(words, min_words) for words in word_lists],
                pa.list_(pa.int32()),
            )
            yield pa.record_batch(
                {"anchor": anchors, "digest": digests, "bounds": spans}
            )

    if (distinct_passages.agg(F.sum("n_words")).first()[0] or 0) <= broadcast_words:
        automaton_rows = map_batches(
            by_anchor.coalesce(1), build_automata, "automaton binary"
        ).collect()
        automata = docs.sparkSession.sparkContext.broadcast(
            [pickle.loads(row.automaton) for row in automaton_rows]
        )

        def match_document(text: bytes) -> list[int]:
            words = text.split()
            return [
                bound
                for automaton in automata.value
                for bound in automaton.repeated_spans(words, min_words)
            ]

        text_bytes = F.when(F.isnotnull("doc_id"), F.encode("text", "UTF-8"))
        return _remove_spans(texts.withColumn("clue", text_bytes), match_document)

    matches = stored(
        map_batches(
            by_anchor, match_passages, "anchor bigint, digest bigint, bounds array<int>"
        )
    )
    matched_passages = lookup_join(
        passages, matches.filter("size(bounds) > 0"), PASSAGE_KEY, "inner"
    )
    bounds = F.flatten(
        F.collect_list(F.expr("transform(bounds, bound -> start + bound)"))
    ).alias("clue")
    return _remove_spans(
        _join_doc_lists(
            texts, stored(matched_passages.groupBy("doc_id").agg(bounds)), "left"
        ),
        np.asarray,
    )


def _join_doc_lists(texts: DataFrame, doc_lists: DataFrame, how: str) -> DataFrame:
    """Join per-document lists with a shuffle hash join, avoiding a sort. They grow too large to broadcast."""
    return texts.join(doc_lists.hint("shuffle_hash"), "doc_id", how)


def _build_reference_passages(
    texts: DataFrame, min_words: int, shard_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return all candidate passages, and the first occurrence of each distinct one with its ``copies`` count."""
    full_texts = texts.dropna().withColumn("start", F.lit(0))
    passages, distinct_passages = _find_shared_passages(
        full_texts, min_words, min(ANCHOR_WORDS, min_words)
    )
    skewed_anchors = (
        distinct_passages.groupBy("anchor")
        .agg(F.sum("n_words").alias("n"))
        .filter(F.col("n") > shard_words)
    )
    skewed_anchors, skewed_bytes = settle(skewed_anchors.select("anchor"))
    if not skewed_bytes:
        return passages, distinct_passages
    skewed_passages = stored(
        lookup_join(passages, skewed_anchors, ["anchor"], "left_semi", skewed_bytes)
    )
    affected_texts = lookup_join(
        texts, skewed_passages.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    windows, distinct_windows = _find_shared_passages(
        _with_passage_text(affected_texts, skewed_passages), min_words, min_words
    )
    return (
        lookup_join(
            passages, skewed_anchors, ["anchor"], "left_anti", skewed_bytes
        ).union(windows),
        lookup_join(
            distinct_passages, skewed_anchors, ["anchor"], "left_anti", skewed_bytes
        ).union(distinct_windows),
    )


def _find_shared_passages(
    texts: DataFrame, min_words: int, anchor_words: int
) -> tuple[DataFrame, DataFrame]:
    """Run one pass of :func:`_build_reference_passages`; ``start`` is each text's word offset in its document."""

    def split_into_passages(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            yield _extract_passages(batch, min_words, anchor_words)

    passages = stored(
        map_batches(
            texts.select("doc_id", "start", "text"), split_into_passages, PASSAGE_SCHEMA
        )
    )
    shared_anchors = (
        passages.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    passages = stored(lookup_join(passages, shared_anchors, ["anchor"], "left_semi"))
    first_occurrence = F.min(F.struct("doc_id", "start", "n_words")).alias("first")
    distinct_passages = passages.groupBy(PASSAGE_KEY).agg(
        first_occurrence, F.count("*").alias("copies")
    )
    return passages, stored(distinct_passages.select("first.*", *PASSAGE_KEY, "copies"))


def _extract_passages(
    batch: pa.RecordBatch, min_words: int, anchor_words: int
) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, anchor_words)

    # Pack the position into the low bits, so a window's minimum key identifies its leftmost minimum-hash n-gram.
    min_keys = (ngram_hashes >> 32 << 32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered, width = 1, min_words - anchor_words + 1
    while covered < width:
        step = min(covered, width - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - min_words + 1, 0)
    )
    anchor_positions = min_keys[window_starts] & 0xFFFFFFFF
    runs = run_offsets(anchor_positions)
    starts = window_starts[runs[:-1]]
    lengths = np.diff(runs) + min_words - 1
    row_indices = np.searchsorted(words.offsets, starts, side="right") - 1

    # Compute each passage's polynomial hash from prefix sums, rescaled to start at the same power.
    powers = np.cumprod(np.full(len(word_hashes), HASH_MULTIPLIER))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    digests = (prefix_sums[starts + lengths] - prefix_sums[starts]) * _modular_inverses(
        powers[starts]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": (
                batch["start"].to_numpy()[row_indices]
                + starts
                - words.offsets[row_indices]
            ).astype(np.int32),
            "n_words": lengths.astype(np.int32),
            "anchor": ngram_hashes[anchor_positions[runs[:-1]]].view(np.int64),
            "digest": digests.view(np.int64),
        }
    )


def _modular_inverses(odd_values: np.ndarray) -> np.ndarray:
    """Invert odd values modulo 2**64. Each is its own inverse to 3 bits, and every Newton step doubles that."""
    inverses = odd_values
    for _ in range(5):
        inverses = inverses * (2 - odd_values * inverses)
    return inverses


def _word_byte_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the joined bytes, the byte positions of word starts and text ends, and each text's offset into those."""
    text_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    # Append a sentinel word to mark the end of each text.
    joined = b" " + b" . ".join(text_bytes) + b" ."
    codes = np.frombuffer(joined, np.uint8)
    is_space = (codes == 0x20) | (codes - 0x09 <= 0x0D - 0x09)
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1
    sentinel_indices = np.searchsorted(
        starts, np.cumsum([len(text) + 3 for text in text_bytes]) - 1
    )
    starts[sentinel_indices] -= 1
    return joined, starts, np.concatenate([[0], sentinel_indices + 1])


def _with_passage_text(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Add the ``text`` of each passage. Each document is shuffled once, regardless of its number of passages."""
    fields = [name for name in passages.columns if name != "doc_id"]

    def extract_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", 1 << 20):
            joined, starts, offsets = _word_byte_offsets(batch["text"])
            exploded = pa.RecordBatch.from_struct_array(batch["passages"].flatten())
            row_indices = offsets_to_segment_ids(
                lengths_to_offsets(batch["passages"].value_lengths().to_numpy())
            )
            first_words = offsets[row_indices] + exploded["start"].to_numpy()
            byte_ranges = zip(
                starts[first_words].tolist(),
                starts[first_words + exploded["n_words"].to_numpy()].tolist(),
            )
            substrings = pa.array(
                [joined[begin:end] for begin, end in byte_ranges], pa.string()
            )
            yield exploded.add_column(
                0, "doc_id", batch["doc_id"].take(row_indices)
            ).append_column("text", substrings)

    passages_by_doc = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("passages")
    )
    schema = passages.select("doc_id", *fields, F.lit("").alias("text")).schema
    return map_batches(
        _join_doc_lists(texts, passages_by_doc, "inner"), extract_texts, schema
    )


def _build_shard_automata(
    batches: Batches, min_shard_words: int
) -> Iterator[tuple[list[tuple], SuffixAutomaton]]:
    """Group anchor-sorted passages into shards without splitting an anchor, and yield each with its automaton."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = map(
            bytes.split, batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        return zip(
            *(batch[name].to_numpy().tolist() for name in (*PASSAGE_KEY, "copies")),
            words,
        )

    def iter_shards() -> Iterator[list[tuple]]:
        shard, n_words = [], 0
        for _, passages in groupby(
            chain.from_iterable(map(iter_rows, batches)), itemgetter(0)
        ):
            for passage in passages:
                shard.append(passage)
                n_words += len(passage[-1])
            if n_words >= min_shard_words:
                yield shard
                shard, n_words = [], 0
        if shard:
            yield shard

    for rows in iter_shards():
        yield rows, SuffixAutomaton((words, copies > 1) for _, _, copies, words in rows)


def _remove_spans(
    texts: DataFrame, get_bounds: Callable[[object], Sequence[int]]
) -> DataFrame:
    """Remove the possibly overlapping spans ``get_bounds(clue)`` from each ``text``, unless ``clue`` is null."""

    def remove_from_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            joined, starts, offsets = _word_byte_offsets(batch["text"])
            cleaned_texts = (
                batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False).copy()
            )
            removed_spans = []
            for row, bounds_input in enumerate(
                batch["clue"].to_numpy(zero_copy_only=False)
            ):
                removed_spans.append(
                    spans := _merge_spans(
                        () if bounds_input is None else get_bounds(bounds_input)
                    )
                )
                if len(spans):
                    doc_word_starts = starts[offsets[row] : offsets[row + 1]]
                    retained_ranges = doc_word_starts[
                        np.concatenate([[0], spans.ravel(), [-1]])
                    ].reshape(-1, 2)
                    cleaned_texts[row] = b"".join(
                        joined[begin:end] for begin, end in retained_ranges.tolist()
                    ).rstrip()
            begins, ends = np.concatenate(removed_spans).T
            span_offsets = lengths_to_offsets(
                np.fromiter(map(len, removed_spans), np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets) - 1,
                    "n_removed": segment_sums(ends - begins, span_offsets),
                    "spans": to_list_array(
                        pa.StructArray.from_arrays([begins, ends], ["start", "end"]),
                        span_offsets,
                    ),
                    "text": pa.array(cleaned_texts, pa.string()),
                }
            )

    spans_ddl = "spans array<struct<start: bigint, end: bigint>>"
    return map_batches(
        texts,
        remove_from_batches,
        f"doc_id bigint, n_words bigint, n_removed bigint, {spans_ddl}, text string",
    )


def _merge_spans(bounds: Sequence[int]) -> np.ndarray:
    """Merge overlapping or adjacent spans and return one ``(start, end)`` row per merged span."""
    spans = np.asarray(bounds, np.int64).reshape(-1, 2)
    if len(spans) < 2:
        return spans
    begins, ends = np.sort(spans, axis=0).T
    is_gap = begins[1:] > ends[:-1]
    return np.column_stack(
        [begins[np.append(True, is_gap)], ends[np.append(is_gap, True)]]
    )
