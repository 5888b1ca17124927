"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, including any extra ones. Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.jaccard import drop_near_duplicates
from barloom.llm.lines import drop_repeated_lines
from barloom.llm.mixing import DataMixture
from barloom.llm.queries import (
    MIXTURE_CONFIG,
    TOXICITY_THRESHOLD,
    build_packing_plan,
    train_toxicity_model,
)
from barloom.llm.runtime import stored
from barloom.llm.toxicity import drop_toxic
from barloom.operators.sizing import ensure_parallelism
from barloom.sources.schemas import read_with_inferred_schema


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``.

    Each row is scored independently on its text, regardless of its ID. Null text is scored as an empty string.
    """
    docs = ensure_parallelism(docs, "doc_id")
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping one per group, and drop documents that lose all their words.

    ``n_chars`` is recomputed from the remaining text. Rows with null or blank text, or a null ID, pass
    through unchanged. Rows are also deduplicated by ID.
    """
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Rows with null or blank text, or a null ID, are kept. Rows are also deduplicated by ID.
    """
    return drop_near_duplicates(ensure_parallelism(docs, "doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents into shuffled shards to match the target source weights. Upsampled documents are repeated.

    A null source is treated as a separate source. Rows with no words or a null ID are never sampled.
    """
    return DataMixture(docs, MIXTURE_CONFIG).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences. Null text yields only the EOS token."""
    return build_packing_plan(ensure_parallelism(docs, "doc_id"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
