"""Predefined corpus queries. Each applies one operator to a full table with production parameters.

Every query takes a Spark session and a directory containing the Parquet tables ``documents``, ``labels``,
``embeddings`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.cosine import find_cosine_duplicates
from barloom.llm.graph import build_graph
from barloom.llm.jaccard import jaccard_join
from barloom.llm.language import fit_language_filters, identify_languages
from barloom.llm.lines import deduplicate_lines
from barloom.llm.mixing import DataMixture, MixtureConfig
from barloom.llm.neighbours import nearest_neighbours
from barloom.llm.packing import pack_sequences
from barloom.llm.style_tree import extract_main_text
from barloom.llm.substrings import remove_repeated_spans
from barloom.llm.tokens import tokenize_pieces
from barloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from barloom.operators.sizing import ensure_parallelism
from barloom.sources.schemas import read_with_inferred_schema

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
MIXTURE_CONFIG = MixtureConfig(weights=(5, 2, 1), total_share=1.5, max_passes=2)
MIN_REPEAT_WORDS = 35
QUERY_EVERY, N_NEIGHBOURS = 20, 20
MIN_COSINE = 0.95


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and flagging the rest ``held_out``."""
    docs = _read_documents(spark, data_dir)
    is_holdout = _fold_id(3) == 1
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences; see :func:`build_packing_plan`."""
    return build_packing_plan(_read_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on three quarters of the labels and flagging the rest ``held_out``."""
    docs = _read_documents(spark, data_dir)
    scores = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mixture of 150% of the corpus, cycling source weights 5, 2, 1."""
    return DataMixture(_read_documents(spark, data_dir), MIXTURE_CONFIG).report()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 35+ words and return each document's word counts and a hash of the remaining text."""
    cleaned = remove_repeated_spans(_read_documents(spark, data_dir), MIN_REPEAT_WORDS)
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(read_with_inferred_schema(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every vector whose id is divisible by 20."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(build_graph(embeddings), query_vectors, N_NEIGHBOURS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = ensure_parallelism(
        read_with_inferred_schema(spark, data_dir, "pages"), "page_id"
    )
    return extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.95."""
    return find_cosine_duplicates(
        read_with_inferred_schema(spark, data_dir, "embeddings"), MIN_COSINE
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table in ``data_dir``, excluding the holdout set."""
    labels = read_with_inferred_schema(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and the CRC-32 of its token ids.

    Args:
        tokenizer_dir: Directory of the tokenizer file. Defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_with_inferred_schema(spark, data_dir, "documents"), "doc_id"
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(4) == 2
