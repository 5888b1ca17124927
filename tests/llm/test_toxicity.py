"""Tests for the toxicity model."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from barloom.llm import toxicity
from barloom.llm.toxicity import (
    KNESER_NEY_DISCOUNT,
    NGRAM_ORDER,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    generate_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults with a common stem.
INSULTS = ["grrak", "grraken", "grraklet", "snivvel"]


def _text(rng, is_toxic, n_words=80):
    words = generate_words(rng, n_words) + rng.sample(INSULTS, 2 * is_toxic)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [
        (doc_id, _text(rng, doc_id % 5 == 0), int(doc_id % 5 == 0))
        for doc_id in range(200)
    ]


def _fit(frame, examples, extra_labels=()):
    docs_df = with_conflicting_columns(
        frame(TEXT_SCHEMA, [row[:2] for row in examples])
    )
    return fit_toxicity_model(
        docs_df, frame(LABEL_SCHEMA, [*(row[::2] for row in examples), *extra_labels])
    )


@pytest.fixture(scope="module")
def model(frame, examples):
    return _fit(frame, examples, [(None, 1), (1, None), (2, 7), (5, 0), (9999, 1)])


def _extract_ngrams(word):
    padded = " " * (NGRAM_ORDER - 1) + word + " "
    return [padded[start : start + NGRAM_ORDER] for start in range(len(word) + 1)]


def _fit_reference_models(examples):
    """Return a reference implementation of per-class P(last character | n-gram prefix), and the alphabet."""
    class_counts = [Counter(), Counter()]
    for _, text, label in examples:
        class_counts[label].update(
            ngram for word in set(text.split()) for ngram in _extract_ngrams(word)
        )
    pooled_counts = {NGRAM_ORDER: class_counts[0] + class_counts[1]}
    for order in range(NGRAM_ORDER - 1, 0, -1):
        pooled_counts[order] = Counter(ngram[1:] for ngram in pooled_counts[order + 1])

    def get_context_ngrams(ngram):
        return [
            ngram[:-1] + char
            for char in pooled_counts[1]
            if ngram[:-1] + char in pooled_counts[len(ngram)]
        ]

    def kneser_ney(ngram):
        counts = pooled_counts[len(ngram)]
        observed = get_context_ngrams(ngram)
        if len(ngram) == 1:
            return counts[ngram] / counts.total()
        if not observed:
            return kneser_ney(ngram[1:])
        backoff = KNESER_NEY_DISCOUNT * len(observed) * kneser_ney(ngram[1:])
        return (max(counts[ngram] - KNESER_NEY_DISCOUNT, 0) + backoff) / sum(
            map(counts.get, observed)
        )

    def probability(label, ngram):
        observed = get_context_ngrams(ngram)
        totals = [sum(counts[gram] for gram in observed) for counts in class_counts]

        def g_statistic(gram):
            rate = pooled_counts[NGRAM_ORDER][gram] / sum(totals)
            return sum(
                2 * n[gram] * math.log(n[gram] / total / rate)
                for n, total in zip(class_counts, totals)
                if n[gram]
            )

        def discounted_prob(class_label, gram):
            backoff_mass = KNESER_NEY_DISCOUNT * len(observed)
            return (
                max(class_counts[class_label][gram] - KNESER_NEY_DISCOUNT, 0)
                + backoff_mass * kneser_ney(gram)
            ) / (totals[class_label] + backoff_mass)

        selected = [
            gram
            for gram in observed
            if g_statistic(gram) >= 10
            and discounted_prob(1, gram) >= 2 * discounted_prob(0, gram)
        ]
        selected_probs = {gram: discounted_prob(label, gram) for gram in selected}
        return selected_probs.get(ngram) or (1 - sum(selected_probs.values())) / (
            1 - sum(map(kneser_ney, selected_probs))
        ) * kneser_ney(ngram)

    return probability, list(pooled_counts[1])


def test_evidence_matches_reference_kneser_ney_models(model, examples):
    probability, alphabet = _fit_reference_models(examples)
    for label, context in [
        (0, "    g"),
        (1, "    g"),
        (0, " grra"),
        (1, "grrak"),
        (1, "zzzzz"),
    ]:
        assert sum(
            probability(label, context + char) for char in alphabet
        ) == pytest.approx(1)

    rng = random.Random(1)
    texts = [_text(rng, True), _text(rng, False), "grrakish garba snuv"]
    for text, evidence in zip(texts, model.ratios.evidence(pa.array(texts))):
        ngrams = [
            ngram for word in set(text.split()) for ngram in _extract_ngrams(word)
        ]
        log_ratio = sum(
            math.log(probability(1, ngram) / probability(0, ngram)) for ngram in ngrams
        )
        assert evidence == pytest.approx(
            log_ratio / math.sqrt(len(set(text.split())) + toxicity.EXTRA_WORDS)
        )


def test_scores_and_filters_unseen_texts_and_edge_cases(frame, model):
    rng = random.Random(2)
    toxic_suffix_text = " ".join([generate_text(rng, 60)] * 2000) + " GRRAK! Snivvel."
    toxic = [
        (1, _text(rng, True)),
        (2, f"{generate_text(rng, 40)} grrakish snivveling"),
        (3, toxic_suffix_text),
        (None, "grrak grraken"),
    ]
    clean = [
        (4, None),
        (5, ""),
        (6, "?! 42"),
        (7, "bako"),
        (7, "bako"),
        (8, generate_text(rng, 30_000)),
    ]
    docs_df = with_conflicting_columns(frame(TEXT_SCHEMA, toxic + clean))
    is_clean = [
        (doc_id, 0 <= score < 0.3)
        for doc_id, score in score_toxicity(docs_df, model).collect()
    ]
    assert_rows(is_clean, [(row[0], row in clean) for row in toxic + clean])
    filtered_df = drop_toxic(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean)


def test_toxic_near_duplicates_do_not_inflate_benign_text_score(frame, examples):
    rng = random.Random(3)
    benign_text = generate_text(rng, 150)
    near_duplicates = [
        (
            1000 + n,
            f"{replace_random_words(rng, benign_text, 1)} grrak snivvel grraken",
            1,
        )
        for n in range(100)
    ]
    assert (
        _fit(frame, examples + near_duplicates).probabilities(pa.array([benign_text]))[
            0
        ]
        < 0.3
    )


def test_downsampling_preserves_class_prior(frame):
    # Texts without letters provide no evidence, so their score must equal the toxic class prior over all labels.
    docs_df = frame(TEXT_SCHEMA, [(doc_id, str(doc_id)) for doc_id in range(1000)])
    labels_df = frame(
        LABEL_SCHEMA, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(1000)]
    )
    sampled_model = fit_toxicity_model(docs_df, labels_df, max_examples=100)
    assert sampled_model.probabilities(pa.array(["42"]))[0] == pytest.approx(
        0.1, abs=0.02
    )


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.0), ([(1, "grrak", 1), (2, None, 1)], 1.0)]
)
def test_empty_or_single_class_training_set_gives_constant_score(frame, rows, score):
    constant_model = _fit(frame, rows)
    assert_rows(
        score_toxicity(frame(TEXT_SCHEMA, [(1, "grrak"), (2, None)]), constant_model),
        [(1, score), (2, score)],
    )
    assert score_toxicity(frame(TEXT_SCHEMA), constant_model).count() == 0
