"""Tests for language identification."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.language import fit_language_filters, identify_languages
from tests.compare import assert_rows
from tests.llm.corpus import TEXT_SCHEMA, with_conflicting_columns

EXAMPLE_SCHEMA = f"{TEXT_SCHEMA}, lang string"
# Eleven synthetic languages, so each bitmask needs two bytes. Adjacent languages share half of their letters.
ALPHABETS = {
    f"l{i:02}": "abcdefghijklmnopqrstuvwxyzäöüßéèñαβγ語言"[3 * i :][:6]
    for i in range(11)
}


def _text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def examples(frame):
    rng = random.Random(0)
    rows = [
        (1, _text(rng, language, 300), language)
        for language in ALPHABETS
        for _ in range(4)
    ]
    return with_conflicting_columns(
        frame(
            EXAMPLE_SCHEMA,
            [*rows, (2, None, "none"), (3, "123", "digits"), (None, "abc", None)],
        )
    )


@pytest.mark.parametrize("filter_bytes", [1 << 20, 8 << 10])
def test_identifies_unseen_texts_even_with_small_bloom_filters(examples, filter_bytes):
    filters = fit_language_filters(examples, filter_bytes=filter_bytes)
    rng = random.Random(1)
    assert (
        sorted(filters.languages) == list(ALPHABETS)
        and filters.masks.nbytes <= filter_bytes
    )
    languages, scores = filters.identify(
        pa.array([_text(rng, language, 40) for language in ALPHABETS])
    )
    assert languages.tolist() == list(ALPHABETS) and scores.min() > 0.8

    # Reported false positive rates match the observed rates and are subtracted, so an unknown language scores low.
    masks = filters.languages_containing(
        np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    )
    observed_rates = np.unpackbits(masks, axis=1, bitorder="little")[
        :, : len(ALPHABETS)
    ].mean(axis=0)
    assert observed_rates == pytest.approx(filters.false_positive_rates, abs=0.02)
    unknown_language_text = " ".join(
        "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(5)) for _ in range(500)
    )
    assert filters.identify(pa.array([unknown_language_text]))[1][0] < 0.05


def test_handles_edge_case_rows_and_scores_full_text(frame, examples):
    rng = random.Random(2)
    mixed_text = f"{_text(rng, 'l00', 20_000)} {_text(rng, 'l09', 60_000).upper()}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ́!"),
        (4, mixed_text),
        (5, "abc"),
        (5, "abc"),
        (None, "αβγ"),
    ]
    actual = identify_languages(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows)),
        fit_language_filters(examples),
    ).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "l09"),
        (5, "l00"),
        (5, "l00"),
        (None, "l10"),
    ]
    assert_rows([row[:2] for row in actual], expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in actual
    )


def test_breaks_ties_alphabetically_and_handles_empty_inputs(frame):
    tied_filters = fit_language_filters(
        frame(EXAMPLE_SCHEMA, [(1, "same words", "b"), (2, "same words", "a")])
    )
    assert tied_filters.identify(pa.array(["same"]))[0].tolist() == ["a"]
    assert identify_languages(frame(TEXT_SCHEMA), tied_filters).count() == 0
    empty_filters = fit_language_filters(frame(EXAMPLE_SCHEMA))
    assert_rows(
        identify_languages(frame(TEXT_SCHEMA, [(1, "abc")]), empty_filters),
        [(1, "und", 0.0)],
    )
