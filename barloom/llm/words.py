"""Tokenize and dictionary-encode batches of text, so that expensive work runs once per distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from barloom.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace.

    Attributes:
        vocabulary: The distinct words in the batch.
        codes: The words of all texts in order, as indices into the vocabulary.
        offsets: The start offset of each text in ``codes``, followed by the end offset of the last text.
    """

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(
            tokens.value_lengths().fill_null(0).to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in ``codes``. Hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's shingles of ``length`` words, and the per-text offsets.

        A shorter text yields a single shingle of all its words. A text with no words yields none.
        """
        n_words = np.diff(self.offsets)
        padded_lengths = np.where(n_words > 0, np.maximum(n_words, length), 0)
        starts = lengths_to_offsets(padded_lengths)[:-1]
        n_shingles = np.maximum(padded_lengths - length + 1, 0)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(starts, n_words)] = self.hashes()
        return hash_ngrams(padded, length)[
            concat_ranges(starts, n_shingles)
        ], lengths_to_offsets(n_shingles)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over the words of each text."""
        return segment_sums(word_values[self.codes], self.offsets)

    def letters(self) -> pa.DictionaryArray:
        """Return the vocabulary in lowercase, keeping only letters and their combining marks."""
        lowercased = pc.utf8_lower(self.vocabulary)
        has_non_letters = pc.invert(pc.utf8_is_alpha(lowercased))
        cleaned = pc.replace_substring_regex(
            lowercased.filter(has_non_letters), r"^\PL+|[^\pL\pM]\PL*", ""
        )
        return pc.replace_with_mask(
            lowercased, has_non_letters, cleaned
        ).dictionary_encode()


def code_points(words: pa.Array, spaces_before: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with leading spaces and one trailing space, and return the code points and word offsets."""
    prefix = " " * spaces_before
    padded = "".join(
        [f"{prefix}{word} " for word in words.to_numpy(zero_copy_only=False)]
    )
    lengths = pc.utf8_length(words).to_numpy() + spaces_before + 1
    return np.frombuffer(padded.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)
