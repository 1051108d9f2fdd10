"""Means, second moments and principal components of a ``features`` column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrays import to_matrix
from nextshelf.functions.vectors import constant_vector, difference, dot, vector_mean


def gram_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    """Compute the Gram matrix, the sum of each vector's outer product with itself."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in filter(len, batches):
            matrix = to_matrix(batch["features"])
            total += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partials = vectors.select("features").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    gram = np.zeros((size, size))
    for flat_index, value in partials.groupBy("cell").sum("value").collect():
        gram.flat[flat_index] = value
    return gram


def with_principal_coordinates(vectors: DataFrame, size: int) -> DataFrame:
    """Add ``x`` and ``y``, the centred vector's projections onto the first two principal axes.

    Each axis is oriented so that its largest-magnitude component is positive, to avoid sign flips.
    """
    mean = [
        value or 0.0 for value in vectors.agg(vector_mean("features", size)).first()[0]
    ]
    centred = vectors.withColumn("_mean", constant_vector(mean)).withColumn(
        "_centred", difference("features", "_mean", size)
    )
    scatter = gram_matrix(centred.select(F.col("_centred").alias("features")), size)
    axes = np.linalg.eigh(scatter).eigenvectors.T[::-1]
    for name, axis in zip("xy", axes):
        oriented = axis * np.sign(axis[np.abs(axis).round(12).argmax()])
        centred = centred.withColumn("_axis", constant_vector(oriented))
        centred = centred.withColumn(name, dot("_centred", "_axis", size))
    return centred.select(*vectors.columns, "x", "y")
