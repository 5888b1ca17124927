"""Tests for tokenization and best-fit sequence packing."""

import math
import os
import random
import struct
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barloom.llm.packing import pack_best_fit, pack_sequences
from barloom.llm.tokens import _Encoder, tokenize_pieces
from tests.compare import assert_rows
from tests.llm.corpus import TEXT_SCHEMA, generate_text, with_conflicting_columns

PIECE_SCHEMA = "doc_id bigint, length bigint"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "It's  3.5% of\r\nΟΔΟΣ é ́x 語言😀 a<|endoftext|>b İ\x1c\x00",
    "x" * 3000,
]


def assert_contiguous_sequences(rows, capacity):
    """Assert that sequences start at 0, fit the capacity and have no gaps or overlaps. Return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def compute_expected_pieces(tokenizer_path, rows, max_tokens):
    """Yield the expected pieces by encoding each full text in one call and splitting its token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(frame, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(rng, 20_000), "a " * 63, "a " * 64]
        ),
        (None, "twice"),
        (None, "twice"),
    ]
    pieces = tokenize_pieces(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows)), tokenizer_path, 64, 1
    )
    assert_rows(pieces, compute_expected_pieces(tokenizer_path, rows, 64))
    assert (
        pack_sequences(
            tokenize_pieces(frame(TEXT_SCHEMA), tokenizer_path, 64, 1), 64
        ).count()
        == 0
    )


def test_best_fit_selects_fullest_bin_that_fits():
    assert pack_best_fit([6, 7, 3, 4, 1], 10) == ([0, 1, 1, 0, 2], [0, 0, 7, 6, 0])


def test_merges_underfilled_sequences_across_groups_with_little_padding(frame):
    rng = random.Random(1)
    rows = [
        (doc_id, min(1000, int(rng.lognormvariate(4.5, 0.9)) + 1))
        for doc_id in range(2000)
    ]
    packed = pack_sequences(frame(PIECE_SCHEMA, rows), 1000, group_items=40).collect()
    assert_rows([row[:2] for row in packed], rows)
    min_sequences = math.ceil(sum(length for _, length in rows) / 1000)
    # Without hierarchical merging, each of the 50 groups would waste half a sequence.
    assert (
        min_sequences <= assert_contiguous_sequences(packed, 1000) <= min_sequences + 12
    )
    assert_rows(
        pack_sequences(
            frame(PIECE_SCHEMA, rows[::-1]).repartition(5), 1000, group_items=40
        ),
        packed,
    )


def test_handles_duplicate_rows_over_half_capacity_and_invalid_lengths(frame):
    rows = [(7, 6)] * 90 + [(None, 4), (1, 0), (2, None), (3, -1), (4, 11)]
    packed = pack_sequences(
        with_conflicting_columns(frame(PIECE_SCHEMA, rows)), 10, group_items=20
    ).collect()
    assert sorted(row.doc_id for row in packed if row.sequence_id is None) == [2, 3, 4]
    assert (
        assert_contiguous_sequences(
            [row for row in packed if row.sequence_id is not None], 10
        )
        == 90
    )
    assert len(packed) == len(rows) and {row["a.b"] for row in packed} == {"extra"}


def test_word_cache_memory_is_bounded(monkeypatch):
    monkeypatch.setattr("barloom.llm.tokens.MAX_KNOWN_BYTES", 50_000)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encoder = _Encoder(tokenizer)
    rng = random.Random(0)
    baseline_bytes = pa.total_allocated_bytes()
    for _ in range(50):
        text = " ".join(rng.randbytes(250).hex() for _ in range(10))
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert pa.total_allocated_bytes() - baseline_bytes < 100_000
