"""Tests for repeated word span removal, checked against brute-force n-gram counts."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.automaton import SuffixAutomaton
from barloom.llm.substrings import remove_repeated_spans
from tests.compare import assert_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

SMALL_VOCAB_WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def _find_duplicate_positions(texts, length):
    """Return, for each word list, the positions covered by an n-gram that occurs more than once in the corpus."""
    ngrams = [
        [tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)]
        for words in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    duplicate_starts = [
        [pos for pos, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        for doc_ngrams in ngrams
    ]
    return [
        {pos + offset for pos in starts for offset in range(length)}
        for starts in duplicate_starts
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.tuples(SMALL_VOCAB_WORD_LISTS, st.booleans())), st.integers(1, 5))
def test_automaton_spans_match_brute_force(passages, length):
    automaton = SuffixAutomaton(passages)
    texts = [words for words, _ in passages] + [
        words for words, has_duplicates in passages if has_duplicates
    ]
    for words, expected in zip(texts, _find_duplicate_positions(texts, length)):
        bounds = automaton.repeated_spans(words, length)
        assert bounds == sorted(set(bounds))
        assert {
            pos
            for start, end in zip(bounds[::2], bounds[1::2])
            for pos in range(start, end)
        } == expected


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    common, at_threshold, below_threshold, base, intra_doc = (
        generate_text(rng, n) for n in (30, 12, 11, 120, 15)
    )
    return [
        *(
            f"{generate_text(rng, rng.randrange(20))} {common} {generate_text(rng, rng.randrange(20))}"
            for _ in range(60)
        ),
        *(replace_random_words(rng, base, rng.randrange(6)) for _ in range(20)),
        *(
            f"{generate_text(rng, 20_000)} {at_threshold}",
            at_threshold.replace(" ", "\r\n\x0b "),
            at_threshold.upper(),
        ),
        *(
            f"{below_threshold} x",
            f"y {below_threshold}",
            f" {intra_doc} é é\n{intra_doc}\tend ",
            "z " * 12,
            "w " * 13,
            "p q " * 200,
        ),
        *(None, "", " \n", "short", "short"),
    ]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"broadcast_words": 0},
        {"broadcast_words": 0, "shard_words": 100},
        {"shard_words": 300},
    ],
    ids=[
        "broadcast",
        "routed",
        "routed with crowded anchors",
        "broadcast of many shards",
    ],
)
def test_removes_only_words_in_repeated_ngrams(frame, texts, limits):
    result_df = remove_repeated_spans(
        with_conflicting_columns(frame(TEXT_SCHEMA, enumerate(texts))), 12, **limits
    )
    tokenized = [(text or "").encode().split() for text in texts]
    for row, words, duplicate_positions in zip(
        sorted(result_df.collect()),
        tokenized,
        _find_duplicate_positions(tokenized, 12),
        strict=True,
    ):
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert [pos for start, end in row.spans for pos in range(start, end)] == sorted(
            duplicate_positions
        )
        assert row.text.encode().split() == [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        assert duplicate_positions or row.text == (texts[row.doc_id] or "")


@pytest.mark.parametrize("broadcast_words", [-1, 100])
def test_duplicate_and_null_ids_do_not_count_as_repeats(
    frame, broadcast_words, as_if_large
):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (None, "d e"),
        (2, "x\nd e  y"),
        (3, "d e"),
    ]
    result_df = remove_repeated_spans(
        frame(TEXT_SCHEMA, rows), 2, broadcast_words=broadcast_words
    ).select("doc_id", "text")
    assert_rows(
        result_df, [(1, "a b c"), (None, "a b c"), (None, "d e"), (2, "x\ny"), (3, "")]
    )
