"""Toxicity classification with two class-conditional, character-level Kneser-Ney language models.

One model is trained on toxic texts and one on non-toxic ("ordinary") texts. Each keeps class-specific
discounted counts for the n-grams that are significantly more frequent in toxic texts. For all other n-grams,
including all rare ones, both back off to one interpolated Kneser-Ney model of their pooled counts. A text's
evidence is its length-normalised log-likelihood ratio between the toxic and ordinary models. Platt scaling,
fitted on cross-validated evidence, converts this into a probability.

The models use character n-grams rather than words so that inflected and misspelled insults are detected too.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from barloom.llm.minhash import minhash_labels, shingle_sets
from barloom.llm.runtime import (
    Batches,
    map_batches,
    deduplicate_by_id,
    slice_batches,
    stored,
    text_of,
)
from barloom.llm.words import TokenizedTexts, code_points
from barloom.operators.sizing import settle
from barloom.operators.skew import lookup_join

NGRAM_ORDER = 6
KNESER_NEY_DISCOUNT = 0.75
N_FOLDS = 3
# Index of the model trained on all folds. Models 0 to N_FOLDS - 1 each hold out the corresponding fold.
FINAL_MODEL_INDEX = N_FOLDS
# Log-likelihoods are divided by (words + EXTRA_WORDS) ** LENGTH_EXPONENT. Noise grows with the square root
# of the length, so this makes short and long texts comparable.
EXTRA_WORDS, LENGTH_EXPONENT = 10, 0.5
# MinHash labels per text and words per shingle. Training texts that share any label are treated as duplicates.
COPY_LABELS, COPY_SHINGLE_WORDS = 8, 5
CLASSES = ("toxic", "ordinary")
# An n-gram's length and count, plus the total count and number of distinct n-grams with the same history.
KNESER_NEY_TERM_SCHEMA = "struct<length: int, n: bigint, total: bigint, types: bigint>"


@dataclass(frozen=True)
class LikelihoodRatios:
    """Lookup tables of log P(letter | history, toxic) - log P(letter | history, ordinary), sorted by hash.

    N-grams with class-specific counts have their ratios in ``gram_ratios``. For any other n-gram the pooled
    model cancels out, leaving the log ratio of its history's two backoff weights, or 0 for an unknown history.
    """

    grams: np.ndarray
    gram_ratios: np.ndarray
    histories: np.ndarray
    backoff_ratios: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> LikelihoodRatios:
        """Build the lookup tables from the ``gram``, ``ratio`` and ``backoff_ratio`` columns."""
        points = np.frombuffer(
            "".join(table["gram"].to_pylist()).encode("utf-32-le"), "<u4"
        )
        grams, gram_indices = np.unique(
            hash_ngrams(points, NGRAM_ORDER)[::NGRAM_ORDER], return_index=True
        )
        histories, history_indices = np.unique(
            hash_ngrams(points, NGRAM_ORDER - 1)[::NGRAM_ORDER], return_index=True
        )
        ratios = table["ratio"].to_numpy()
        backoff_ratios = table["backoff_ratio"].to_numpy()
        return cls(
            grams, ratios[gram_indices], histories, backoff_ratios[history_indices]
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's length-normalised log-likelihood ratio, counting each distinct word once."""
        vocabulary, word_ids, offsets = _distinct_words(texts)
        points, starts, gram_offsets = _ngram_positions(vocabulary)
        backoff = _lookup_or_default(
            self.histories,
            self.backoff_ratios,
            hash_ngrams(points, NGRAM_ORDER - 1)[starts],
            0.0,
        )
        ratios = _lookup_or_default(
            self.grams,
            self.gram_ratios,
            hash_ngrams(points, NGRAM_ORDER)[starts],
            backoff,
        )
        return (
            segment_sums(segment_sums(ratios, gram_offsets)[word_ids], offsets)
            / (np.diff(offsets) + EXTRA_WORDS) ** LENGTH_EXPONENT
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The language models' log-likelihood ratios and the Platt scaling parameters that calibrate them."""

    ratios: LikelihoodRatios
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.slope * self.ratios.evidence(texts) + self.intercept)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    min_g_statistic: float = 10.0,
    min_ratio: float = 2.0,
    max_ngrams: int = 200_000,
) -> ToxicityModel:
    """Fit the models to the ``text`` of the documents whose ``toxic`` in ``labels`` is 0 or 1.

    Other labels and null ids are ignored, and conflicting labels resolve to 1. Exact and near duplicates are
    removed so that their words aren't overrepresented in a class. With no toxic examples every text
    scores 0; with only toxic examples every text scores 1.

    Args:
        max_examples: Maximum training sample size per class. Sampling is based on a hash of the texts.
            Calibration reweights each class to its share of all labelled texts.
        min_g_statistic: Minimum G-test statistic between the classes for an n-gram to keep class-specific counts.
        min_ratio: Minimum toxic-to-ordinary probability ratio for those n-grams. Smaller differences come from
            the languages and topics that happen to be labelled toxic.
        max_ngrams: Maximum number of class-specific n-grams, ranked by G statistic. This bounds the model's size.
    """
    examples, class_sizes = _sample_training_data(docs, labels, max_examples)
    counts = map_batches(
        examples, _count_ngrams, "fold int, gram string, toxic bigint, ordinary bigint"
    )
    table = _compute_likelihood_ratios(
        _counts_per_model(counts), min_g_statistic, min_ratio, max_ngrams
    ).toArrow()
    models = [
        LikelihoodRatios.of(table.filter(pc.field("model") == index))
        for index in range(FINAL_MODEL_INDEX + 1)
    ]
    broadcast_fold_models = docs.sparkSession.sparkContext.broadcast(
        models[:FINAL_MODEL_INDEX]
    )

    def cross_validate(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            for fold, ratios in enumerate(broadcast_fold_models.value):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                yield pa.record_batch(
                    {
                        "evidence": ratios.evidence(held_out["text"]),
                        "toxic": held_out["toxic"],
                    }
                )

    cv_scores = (
        map_batches(examples, cross_validate, "evidence double, toxic boolean")
        .toArrow()
        .sort_by("evidence")
    )
    platt_params = _fit_platt_scaling(
        cv_scores["evidence"].to_numpy(), cv_scores["toxic"].to_numpy(), class_sizes
    )
    return ToxicityModel(models[FINAL_MODEL_INDEX], *platt_params)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for every row, based on its full ``text``.

    A text that is null, empty or has no letters gets the score for a log-likelihood ratio of zero.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": broadcast_model.value.probabilities(batch["text"]),
                }
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), text_of()),
        score_batches,
        "doc_id bigint, score double",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below ``threshold``, without a shuffle."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def filter_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            yield batch.filter(
                broadcast_model.value.probabilities(batch["text"].fill_null(""))
                < threshold
            )

    # Rename the columns temporarily, because Python tasks don't support every column name.
    renamed_df = docs.toDF(
        *(
            "text" if name.lower() == "text" else f"column_{index}"
            for index, name in enumerate(docs.columns)
        )
    )
    renamed_df = renamed_df.withColumn("text", F.make_valid_utf8("text"))
    return map_batches(renamed_df, filter_batches, renamed_df.schema).toDF(
        *docs.columns
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, dict[bool, int]]:
    """Deduplicate the labelled texts and sample up to ``max_examples`` per class.

    Return the sample (``text``, ``toxic``, ``fold``) and the class sizes before sampling, keyed by ``toxic``.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("bigint"), text_of())
    labelled = lookup_join(texts, doc_labels, ["doc_id"], "inner")
    minhashes = map_batches(
        labelled, _minhash_batches, "doc_id bigint, toxic boolean, label bigint"
    )
    first_occurrences = (
        minhashes.groupBy("toxic", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("toxic", "doc_id")
    )
    unique_docs = first_occurrences.agg(
        F.count("*").alias("n_labels"), F.xxhash64(F.min("label")).alias("lot")
    )
    unique_docs, _ = settle(unique_docs.filter(F.col("n_labels") >= COPY_LABELS))
    sampled_docs = _limit_per_value(
        unique_docs, "toxic", (True, False), ["lot", "doc_id"], max_examples
    )
    doc_folds = sampled_docs.select(
        "doc_id", "toxic", F.pmod(F.hash("lot"), F.lit(N_FOLDS)).alias("fold")
    )
    examples = stored(
        deduplicate_by_id(
            lookup_join(texts, doc_folds, ["doc_id"], "inner"), "doc_id", "text"
        ).drop("doc_id")
    )
    return examples, dict(unique_docs.groupBy("toxic").count().collect())


def _limit_per_value(
    df: DataFrame, key: str, values: Iterable, order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each of a few key values, avoiding a window's single task per value."""
    return reduce(
        DataFrame.union,
        (df.filter(F.col(key) == value).orderBy(order_by).limit(n) for value in values),
    )


def _minhash_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        labels = minhash_labels(
            shingle_sets(batch["text"], COPY_SHINGLE_WORDS), COPY_LABELS
        ) ^ np.arange(COPY_LABELS)
        repeated_rows = batch.select(["doc_id", "toxic"]).take(
            np.arange(len(batch)).repeat(COPY_LABELS)
        )
        yield repeated_rows.append_column("label", pa.array(labels.ravel()))


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's letters-only vocabulary, each text's distinct word ids, and the per-text offsets."""
    tokenized = TokenizedTexts(texts)
    normalized = tokenized.letters()
    word_ids = normalized.indices.to_numpy()[tokenized.codes]
    has_letters = (pc.binary_length(normalized.dictionary).to_numpy() > 0)[word_ids]
    packed_ids = np.sort(
        ((offsets_to_segment_ids(tokenized.offsets) << 32) | word_ids)[has_letters]
    )
    packed_ids = packed_ids[run_offsets(packed_ids)[:-1]]
    return (
        normalized.dictionary,
        packed_ids & 0xFFFFFFFF,
        np.searchsorted(packed_ids >> 32, np.arange(len(texts) + 1)),
    )


def _ngram_positions(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded code points, n-gram start indices (one per letter and word end), and per-word offsets."""
    points, offsets = code_points(vocabulary, spaces_before=NGRAM_ORDER - 1)
    ngrams_per_word = np.diff(offsets) - (NGRAM_ORDER - 1)
    return (
        points,
        concat_ranges(offsets[:-1], ngrams_per_word),
        lengths_to_offsets(ngrams_per_word),
    )


def _count_ngrams(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        vocabulary, word_ids, offsets = _distinct_words(batch["text"])
        points, starts, gram_offsets = _ngram_positions(vocabulary)
        _, first_indices, gram_ids = np.unique(
            hash_ngrams(points, NGRAM_ORDER)[starts],
            return_index=True,
            return_inverse=True,
        )
        gram_points = points[starts[first_indices, None] + np.arange(NGRAM_ORDER)]
        grams = pa.array(gram_points.view(f"<U{NGRAM_ORDER}").ravel(), pa.string())
        text_ids = offsets_to_segment_ids(offsets)
        gram_word_ids = offsets_to_segment_ids(gram_offsets)
        folds = batch["fold"].to_numpy()[text_ids]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        for fold in range(N_FOLDS):
            counts = {}
            for name, in_class in zip(CLASSES, (is_toxic, ~is_toxic)):
                doc_frequencies = np.bincount(
                    word_ids[in_class & (folds == fold)], minlength=len(vocabulary)
                )
                counts[name] = np.bincount(
                    gram_ids, doc_frequencies[gram_word_ids], len(grams)
                ).astype(np.int64)
            counts_batch = pa.record_batch(
                {"fold": np.full(len(grams), fold, np.int32), "gram": grams, **counts}
            )
            yield counts_batch.filter(sum(counts.values()) > 0)


def _counts_per_model(counts: DataFrame) -> DataFrame:
    """Aggregate each model's class counts per ``gram`` and per ``history`` (the n-gram without its last letter)."""
    totals = [
        F.struct(
            F.lit(model).alias("model"),
            *(
                F.sum(F.when(F.col("fold") != model, F.col(name)).otherwise(0)).alias(
                    name
                )
                for name in CLASSES
            ),
        )
        for model in range(FINAL_MODEL_INDEX + 1)
    ]
    history_window = Window.partitionBy("model", "history")
    return stored(
        counts.groupBy("gram")
        .agg(F.array(*totals).alias("models"))
        .select(
            "gram",
            F.left("gram", F.lit(NGRAM_ORDER - 1)).alias("history"),
            F.inline("models"),
        )
        .filter("toxic + ordinary > 0")
        .withColumns(
            {f"{name}_total": F.sum(name).over(history_window) for name in CLASSES}
        )
        .withColumn("types", F.count("*").over(history_window))
    )


def _compute_likelihood_ratios(
    counts: DataFrame, min_g_statistic: float, min_ratio: float, max_ngrams: int
) -> DataFrame:
    """Return ``model``, ``gram``, ``ratio`` and ``backoff_ratio`` for the n-grams with class-specific counts."""
    pooled_rate = "((toxic + ordinary) / (toxic_total + ordinary_total))"
    g_statistic = " + ".join(
        f"if({name} > 0, 2 * {name} * ln({name} / {name}_total / {pooled_rate}), 0)"
        for name in CLASSES
    )
    significant_ngrams = counts.withColumn("g", F.expr(g_statistic)).filter(
        F.col("g") >= min_g_statistic
    )
    significant_ngrams = significant_ngrams.filter(
        "double(toxic) * ordinary_total > double(ordinary) * toxic_total"
    )
    top_ngrams = _limit_per_value(
        significant_ngrams,
        "model",
        range(FINAL_MODEL_INDEX + 1),
        [F.desc("g"), "gram"],
        max_ngrams,
    )
    df = _with_pooled_probability(top_ngrams, counts)
    for name in CLASSES:
        discounted_count = f"greatest({name} - {KNESER_NEY_DISCOUNT}D, 0)"
        backoff_mass = f"{KNESER_NEY_DISCOUNT}D * types"
        df = df.withColumn(
            f"p_{name}",
            F.expr(
                f"({discounted_count} + {backoff_mass} * shared) / ({name}_total + {backoff_mass})"
            ),
        )

    # Each class's remaining probability mass goes to the other n-grams, in proportion to the pooled model.
    history_window = Window.partitionBy("model", "history")
    toxic_remainder, ordinary_remainder = (
        1 - F.sum(f"p_{name}").over(history_window) for name in CLASSES
    )
    ratio = F.col("p_toxic") / F.col("p_ordinary")
    return df.filter(ratio >= min_ratio).select(
        "model",
        "gram",
        F.ln(ratio).alias("ratio"),
        F.ln(toxic_remainder / ordinary_remainder).alias("backoff_ratio"),
    )


def _with_pooled_probability(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``shared``: each n-gram's interpolated Kneser-Ney probability under the pooled class counts."""
    suffix_df = counts.select("model", F.col("gram").alias("suffix"))
    continuation_counts = []
    for length in range(NGRAM_ORDER - 1, 0, -1):
        # Lower-order n-grams use continuation counts: the number of distinct letters that precede them.
        suffix_df = suffix_df.groupBy(
            "model", F.right("suffix", F.lit(length)).alias("suffix")
        ).agg(F.count("*").alias("n"))
        continuation_counts.append(suffix_df)
    history_window = Window.partitionBy(
        "model", F.left("suffix", F.length("suffix") - 1)
    )
    terms = F.struct(
        F.length("suffix"),
        "n",
        F.sum("n").over(history_window),
        F.count("*").over(history_window),
    )
    lower_order_df = reduce(DataFrame.union, continuation_counts).select(
        "model", "suffix", terms.cast(KNESER_NEY_TERM_SCHEMA).alias("term")
    )

    suffixes = F.array(
        *(F.right("gram", F.lit(length)) for length in range(1, NGRAM_ORDER))
    )
    highest_order_term = F.expr(
        f"({NGRAM_ORDER}, toxic + ordinary, toxic_total + ordinary_total, types)"
    ).cast(KNESER_NEY_TERM_SCHEMA)
    interpolated = F.aggregate(
        F.array_append(F.slice("terms", 2, NGRAM_ORDER), highest_order_term),
        F.col("terms")[0]["n"] / F.col("terms")[0]["total"],
        lambda acc, term: (
            term["n"] - KNESER_NEY_DISCOUNT + KNESER_NEY_DISCOUNT * term["types"] * acc
        )
        / term["total"],
    )
    return (
        ngrams.withColumn("suffix", F.explode(suffixes))
        .join(lower_order_df, ["model", "suffix"])
        .groupBy(*ngrams.columns)
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .withColumn("shared", interpolated)
    )


def _lookup_or_default(
    keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    indices = pc.index_in(query_keys, pa.array(keys)).fill_null(-1).to_numpy()
    return np.where(indices < 0, default, np.append(values, 0.0)[indices])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray, class_sizes: dict[bool, int]
) -> tuple[float, float]:
    """Fit the Platt slope and intercept by logistic regression on smoothed labels, using damped Newton steps.

    Examples are weighted by the inverse of their class's sampling rate, so sampling doesn't bias the odds.
    """
    n_toxic = np.count_nonzero(is_toxic)
    n_ordinary = np.count_nonzero(~is_toxic)
    if not n_toxic or not n_ordinary:
        return 0.0, np.inf if n_toxic else -np.inf
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    sample_weights = np.where(
        is_toxic, class_sizes[True] / n_toxic, class_sizes[False] / n_ordinary
    )
    features = np.column_stack([evidence, np.ones(len(evidence))])

    def loss(candidate: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    prior = coefficients = np.array(
        [0.0, np.log(class_sizes[True] / class_sizes[False])]
    )
    for _ in range(50):
        fitted = _sigmoid(features @ coefficients)
        hessian = (
            features.T * sample_weights * fitted * (1 - fitted)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, (features.T * sample_weights) @ (targets - fitted)
        )
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(8)), key=loss
        )
    # A small sample can produce a negative slope. Fall back to the class prior rather than invert the scores.
    return tuple(map(float, coefficients if coefficients[0] >= 0 else prior))
