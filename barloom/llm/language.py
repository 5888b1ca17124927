"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same slots,
and a slot holds one bit per language, so the AND of an n-gram's slots is the mask of all languages that
contain it. A text is assigned the language with the highest hit rate, after correcting for the
false positive rate implied by each filter's fill ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from barloom.llm.runtime import Batches, map_batches, slice_batches, stored, text_of
from barloom.llm.words import TokenizedTexts, code_points

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
N_BLOOM_HASHES = 3
MAX_LANGUAGES = 4096
# A task flushes its buffered n-gram counts once it holds more than this many.
MAX_PENDING_COUNTS = 2_000_000


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Attributes:
        languages: Language names, in descending order of training text size.
        masks: One row per slot, where bit ``i`` (little-endian) belongs to language ``i``.
        false_positive_rates: Estimated false positive rate of each filter.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def languages_containing(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return the language bitmask for each hashed n-gram."""
        start = ngram_hashes & 0xFFFFFFFF
        stride = (ngram_hashes >> 32) | 1
        slots = (
            (start + probe * stride) & (len(self.masks) - 1)
            for probe in range(N_BLOOM_HASHES)
        )
        return np.bitwise_and.reduce(
            [self.masks.take(slot.view(np.int64), axis=0) for slot in slots]
        )

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        words = TokenizedTexts(texts)
        letters = words.letters()
        dictionary_indices = letters.indices.to_numpy()
        lookups = [
            (self.languages_containing(ngram_hashes), offsets)
            for ngram_hashes, offsets in _iter_ngram_hashes(letters.dictionary)
        ]
        ngram_counts = words.totals(
            sum(np.diff(offsets) for _, offsets in lookups)[dictionary_indices]
        )

        predictions = np.full(len(texts), UNDETERMINED, object)
        best_scores = np.full(len(texts), -np.inf)
        for bit, (language, false_positive_rate) in enumerate(
            zip(self.languages, self.false_positive_rates)
        ):
            popcounts = sum(
                segment_sums((masks[:, bit // 8] >> bit % 8) & 1, offsets)
                for masks, offsets in lookups
            )
            hit_rate = words.totals(popcounts[dictionary_indices]) / np.maximum(
                ngram_counts, 1
            )
            scores = (hit_rate - false_positive_rate) / (1 - false_positive_rate)
            is_better = (ngram_counts > 0) & (scores > best_scores)
            predictions[is_better], best_scores[is_better] = language, scores[is_better]
        return predictions, best_scores.clip(0, 1)


def fit_language_filters(
    examples: DataFrame,
    min_frequency: float = 1e-6,
    min_share: float = 0.25,
    filter_bytes: int = 8 << 20,
) -> LanguageFilters:
    """Count the n-grams in ``text`` per ``lang`` and add the characteristic ones to each language's filter.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Only the
    filter bits are collected to the driver, not the n-grams.

    Args:
        min_frequency: Minimum relative frequency of an n-gram within a language. This prevents
            the filters from saturating as the corpus grows.
        min_share: Minimum ratio of an n-gram's frequency to its highest frequency in any language.
            This prevents quotations and mislabelled texts from adding every n-gram to every filter.
        filter_bytes: Maximum combined size of all filters.
    """
    labelled = examples.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_of()
    )
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts = stored(partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(F.desc("total"), "lang")
    )
    language_table = totals.limit(MAX_LANGUAGES + 1).toArrow()
    if len(language_table) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    language_table = language_table.append_column(
        "bit", pa.array(range(len(language_table)), pa.int32())
    )
    mask_bytes = len(language_table) // 8 + 1
    n_slots = max(64, 1 << (filter_bytes // mask_bytes).bit_length() - 1)

    slot_exprs = [
        f"((gram & {0xFFFFFFFF}) + {probe} * ((gram >>> 32) | 1)) & {n_slots - 1}"
        for probe in range(N_BLOOM_HASHES)
    ]
    filter_words = (
        counts.join(
            F.broadcast(examples.sparkSession.createDataFrame(language_table)), "lang"
        )
        .selectExpr("bit", "gram", "n / total AS frequency")
        .filter(F.col("frequency") >= min_frequency)
        .withColumn("highest", F.max("frequency").over(Window.partitionBy("gram")))
        .filter(F.col("frequency") >= min_share * F.col("highest"))
        .select("bit", F.explode(F.array(*map(F.expr, slot_exprs))).alias("slot"))
        .groupBy("bit", F.expr("slot div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
        .toArrow()
    )
    language_ids, word_indices, word_values = (
        column.to_numpy() for column in filter_words.columns
    )
    masks = np.zeros((n_slots, mask_bytes), np.uint8)
    fill_ratios = np.zeros(len(language_table))
    for language_id in range(len(language_table)):
        packed = np.zeros(n_slots // 64, "<i8")
        packed[word_indices[language_ids == language_id]] = word_values[
            language_ids == language_id
        ]
        is_set = np.unpackbits(packed.view(np.uint8), bitorder="little")
        masks[:, language_id // 8] |= is_set << language_id % 8
        fill_ratios[language_id] = np.count_nonzero(is_set) / (n_slots + 1)
    return LanguageFilters(
        tuple(language_table["lang"].to_pylist()), masks, fill_ratios**N_BLOOM_HASHES
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language from its full ``text`` and return ``doc_id``, ``lang_pred`` and ``score``.

    The score is the fraction of the text's n-grams found in the language's filter, corrected for false positives.
    Ties go to the language with more training text, then to the first by name. Texts that are null or
    have no letters get 'und' with score 0, as does every text if the filters contain no languages.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            languages, scores = broadcast_filters.value.identify(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_of())
    return map_batches(
        texts, predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def _iter_ngram_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and per-word offsets for each length. Except in unigrams, word boundaries count as characters."""
    chars, offsets = code_points(words, spaces_before=1)
    n_letters = np.diff(offsets) - 2
    for length in NGRAM_LENGTHS:
        if length == 1:
            starts, counts = offsets[:-1] + 1, n_letters
        else:
            starts = offsets[:-1]
            counts = np.where(n_letters > 0, np.maximum(n_letters + 3 - length, 0), 0)
        yield hash_ngrams(chars, length)[
            concat_ranges(starts, counts)
        ], lengths_to_offsets(counts)


def _count_ngrams(batches: Batches) -> Batches:
    pending: dict[str, pa.Table] = {}

    def flush() -> Batches:
        while pending:
            language, counts = pending.popitem()
            yield from counts.add_column(
                0, "lang", pa.repeat(language, len(counts))
            ).to_batches()

    for batch in slice_batches(batches, "text"):
        for language in pc.unique(batch["lang"]).to_pylist():
            words = TokenizedTexts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            letters = words.letters()
            word_counts = np.bincount(
                letters.indices.to_numpy()[words.codes],
                minlength=len(letters.dictionary),
            )
            partial_counts = [pending[language]] if language in pending else []
            for ngram_hashes, offsets in _iter_ngram_hashes(letters.dictionary):
                partial_counts.append(
                    pa.table(
                        {
                            "gram": ngram_hashes.view(np.int64),
                            "n": np.repeat(word_counts, np.diff(offsets)),
                        }
                    )
                )
            aggregated = (
                pa.concat_tables(partial_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("n", "sum")])
            )
            pending[language] = pa.table(
                {"gram": aggregated["gram"], "n": aggregated["n_sum"]}
            )
        if sum(map(len, pending.values())) > MAX_PENDING_COUNTS:
            yield from flush()
    yield from flush()
