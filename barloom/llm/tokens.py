"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_list_array,
)
from barloom.llm.runtime import Batches, map_batches, slice_batches, text_of
from barloom.llm.words import TokenizedTexts

# Size limit of each worker's cache of words and their token ids. When exceeded, the newer half is evicted.
MAX_KNOWN_BYTES = 16 << 20
# Use smaller slices than other tasks, because the tokenizer and the word cache stay in worker memory.
TEXT_BYTES_PER_CALL = 1 << 20
WORDS_PER_CALL = 512
# A tokenizer is assumed to ignore whitespace if encoding this text whole and word by word gives the same ids.
WHITESPACE_PROBE_TEXT = " One word,  two\nwords\t3. "


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``end_id``, and split documents longer than ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (binary, little-endian unsigned 32-bit). Null or empty text yields only ``end_id``. Duplicate rows are
    each encoded, as required by data mixtures that upsample documents.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only the driver needs to be able to read it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize(batches: Batches) -> Batches:
        encoder = _load_encoder(tokenizer_json.value)
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_CALL):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets) + 1
            n_pieces = -(-token_counts // max_tokens)
            row_indices = offsets_to_segment_ids(lengths_to_offsets(n_pieces))
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * max_tokens, max_tokens
            )
            buffers = [
                None,
                pa.py_buffer(
                    (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
                ),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_of())
    return map_batches(
        texts,
        tokenize,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class _Encoder:
    """Text encoder that caches the token ids of each distinct word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        probe_ids, _ = self._encode_whole([WHITESPACE_PROBE_TEXT])
        self._by_word = np.array_equal(
            probe_ids, self._encode_words(WHITESPACE_PROBE_TEXT.split()).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if not self._by_word:
            return self._encode_whole(texts.to_pylist())
        words = TokenizedTexts(texts)
        ids = self._ids_of(words.vocabulary.cast(pa.string()))
        return ids.take(words.codes).flatten().to_numpy(), lengths_to_offsets(
            words.totals(ids.value_lengths().to_numpy())
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        while (
            len(self._known)
            and self._known.nbytes + self._known_ids.nbytes > MAX_KNOWN_BYTES
        ):
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        vocab_indices = pc.index_in(self._known, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        misses = vocabulary.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(misses))
        new_words = misses.to_numpy(zero_copy_only=False).tolist()
        id_chunks = [
            self._encode_words(new_words[i : i + WORDS_PER_CALL])
            for i in range(0, len(misses), WORDS_PER_CALL)
        ]
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *id_chunks])
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return to_list_array(
            np.array(encoded.ids, np.uint32),
            np.searchsorted(encoded.word_ids, range(len(words) + 1)),
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_json: str) -> _Encoder:
    # Spark allocates one core per task, so disable the tokenizer's own multithreading.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(Tokenizer.from_str(tokenizer_json))
