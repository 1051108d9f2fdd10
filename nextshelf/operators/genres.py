"""Genre centroids and genre classification from book vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrays import to_lists, to_matrix
from nextshelf.functions.vectors import constant_matrix, vector_mean
from nextshelf.operators.moments import gram_matrix
from nextshelf.operators.top_k import top_k
from nextshelf.session import run_concurrently
from nextshelf.sources.storage import materialize

# Fraction of the mean variance added to the diagonal to keep the covariance matrix invertible.
SHRINKAGE = 1e-3
# Maximum number of genres to inline as literals in the query plan.
MAX_LITERAL_GENRES = 200


def compute_genre_centres(labelled: DataFrame, size: int) -> DataFrame:
    """Aggregate ``genre, features`` rows into centroids: ``genre, features, book_count, spread``.

    ``spread`` is the root mean squared distance of a genre's books from its centroid.
    """
    variance_sql = " + ".join(f"var_pop(features[{i}])" for i in range(size))
    return labelled.groupBy("genre").agg(
        vector_mean("features", size).alias("features"),
        F.count("*").alias("book_count"),
        F.expr(f"sqrt({variance_sql})").alias("spread"),
    )


def predict_genres(labelled: DataFrame, books: DataFrame, size: int) -> DataFrame:
    """Fit linear discriminant analysis on ``labelled`` and predict ``book_id, genre`` for ``books``.

    The closed-form solution takes two passes over the data rather than one per optimiser step.
    Each book's highest-scoring genre is selected with a column expression, or with ``top_k`` when
    there are more than ``MAX_LITERAL_GENRES`` genres.
    """
    centroids = materialize(compute_genre_centres(labelled, size))
    weighted = centroids.selectExpr(
        "transform(features, x -> x * sqrt(book_count)) AS features"
    )
    total_gram, centroid_gram, count = run_concurrently(
        labelled.sparkSession,
        [
            lambda: gram_matrix(labelled, size),
            lambda: gram_matrix(weighted, size),
            labelled.count,
        ],
    )
    within_cov = (total_gram - centroid_gram) / max(count, 1)
    ridge = (
        max(
            SHRINKAGE * within_cov.trace() / size,
            1e-9 * total_gram.trace() / max(count, 1),
        )
        or 1.0
    )
    precision = np.linalg.inv(within_cov + ridge * np.eye(size))

    def compute_discriminants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            means = to_matrix(batch["features"])
            coefs = means @ precision
            intercepts = (
                np.log(batch["book_count"].to_numpy()) - (coefs * means).sum(axis=1) / 2
            )
            yield pa.record_batch(
                {
                    "genre": batch["genre"],
                    "features": to_lists(np.c_[coefs, intercepts]),
                }
            )

    discriminants = centroids.mapInArrow(
        compute_discriminants, "genre string, features array<double>"
    )
    augmented_books = books.selectExpr(
        "book_id", "array_append(features, 1F) AS features"
    )
    collected = (
        discriminants.orderBy("genre")
        .limit(MAX_LITERAL_GENRES + 1)
        .toArrow()
        .to_pydict()
    )
    if len(collected["genre"]) > MAX_LITERAL_GENRES:
        return top_k(augmented_books, discriminants, 1).select("book_id", "genre")

    def build_candidate(weights: Column, genre: Column) -> Column:
        terms = F.zip_with("features", weights, lambda value, weight: value * weight)
        negative_score = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc - term)
        return F.struct(negative_score, genre.alias("genre"))

    genres = F.lit(collected["genre"]).cast("array<string>")
    best = F.array_min(
        F.zip_with(constant_matrix(collected["features"]), genres, build_candidate)
    )
    return augmented_books.select("book_id", best["genre"].alias("genre"))
