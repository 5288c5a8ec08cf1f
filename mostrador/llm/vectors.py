"""Embedding vectors stored as packed bytes, which are cheap to shuffle and convert to a matrix without copying."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from mostrador.llm.arrays import to_byte_buffer


@dataclass(frozen=True)
class VectorFormat:
    dimension: int
    dtype: str

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack the vectors into a float64 matrix with one row per vector."""
        return (
            to_byte_buffer(vectors)[0]
            .view(self.dtype)
            .reshape(-1, self.dimension)
            .astype(np.float64)
        )

    def directions(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return normalize_rows(self.matrix(vectors))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length, avoiding overflow and underflow on extreme components."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    non_null_df = embeddings.select(F.col("vec_id").cast("long"), "embedding").dropna()
    return non_null_df.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )


def dimensions(embeddings: DataFrame, at_least: int = 1) -> list[int]:
    """Return the sorted dimensions that occur in ``at_least`` valid rows or more, or ``[1]`` if there are none."""
    sizes = (
        _filter_valid_embeddings(embeddings)
        .groupBy(F.size("embedding"))
        .count()
        .filter(F.col("count") >= at_least)
    )
    return sorted(size for size, _ in sizes.collect()) or [1]


def prepare_vectors(
    embeddings: DataFrame, dimension: int
) -> tuple[DataFrame, VectorFormat]:
    """Return ``vec_id`` and the packed ``vector`` of valid rows with ``dimension`` components, preserving precision.

    A row is invalid if it has no id, or its vector is null, empty, all zeros or has a null or non-finite component.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    dtype = (
        "<f4"
        if valid_df.schema["embedding"].dataType.elementType == FloatType()
        else "<f8"
    )

    @F.arrow_udf("binary")
    def pack(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy().astype(dtype)
        packed = pa.Array.from_buffers(
            pa.binary(dimension * values.itemsize),
            len(batch),
            [None, pa.py_buffer(values)],
        )
        return packed.cast(pa.binary())

    vectors = valid_df.filter(F.size("embedding") == dimension).select(
        "vec_id", pack("embedding").alias("vector")
    )
    return vectors, VectorFormat(dimension, dtype)


def sample_rows(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    """Collect a deterministic sample of at most ``size`` rows, selected by a hash of their ids."""
    return vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(size).toArrow()
