"""Prepare embeddings in Spark and convert them to NumPy matrices within tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import from_list_array
from barloom.llm.runtime import deduplicate_by_id


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and return ``vec_id``, ``embedding`` and a hash of the vector as ``digest``.

    The digest is null for a vector that is null, empty or zero, or has a null or non-finite component.
    """
    deduplicated_df = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("bigint"), "embedding"),
        "vec_id",
        "embedding",
    )
    # array_contains returns null if nothing matches and the array has a null. NaN is greater than infinity.
    is_valid = F.expr(
        "NOT array_contains(embedding, float('-inf')) AND array_max(embedding) < double('inf')"
        " AND (array_max(embedding) > 0 OR array_min(embedding) < 0)"
    )
    return deduplicated_df.withColumn(
        "digest", F.when(is_valid, _digest(F.col("embedding")))
    )


def _digest(vector: Column) -> Column:
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), vector)) for seed in range(2))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding any shorter than ``dimension``."""
    values, offsets = from_list_array(vectors)
    if len(values) == len(vectors) * dimension:
        return values.reshape(len(vectors), dimension).astype(np.float64)
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return matrix
