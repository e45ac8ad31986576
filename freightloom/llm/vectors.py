"""Shared helpers for embedding operators."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from freightloom.llm.frames import deduplicate_by_id


def select_vectors_by_id(embeddings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``extra_columns``, keeping one row per non-null id."""
    rows = embeddings.select(col("vec_id").cast("long"), "embedding", *extra_columns)
    return deduplicate_by_id(rows, "vec_id", "embedding")


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (is_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows exactly by a power of two, as doubles, so they can be squared safely."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows and cast to float32, which is precise enough to guide a search."""
    vectors = rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
