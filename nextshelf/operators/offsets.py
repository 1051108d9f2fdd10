"""Baseline rating model: a global mean plus user and book biases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.operators.factor_model import SIDES, union_sides
from nextshelf.operators.skew import HotKeys, lookup
from nextshelf.sources.storage import materialize

# Iterations between checkpoints. Query planning time grows quickly with the length of the lineage.
CHECKPOINT_INTERVAL = 3


def fit_biases(
    ratings: DataFrame,
    global_mean: float | None,
    iterations: int = 15,
    damping: float = 10,
) -> DataFrame:
    """Alternately fit book and user biases around ``global_mean`` as ``side, entity_id, offset``.

    ``damping`` acts as that many extra ratings at the mean, shrinking the biases of ids with few
    ratings towards zero.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    hot_keys = {side: HotKeys(ratings, f"{side}_id") for side in SIDES}
    residual_sum = F.sum(F.col("rating") - F.lit(global_mean or 0.0) - F.col("offset"))
    bias = (residual_sum / (F.count("*") + damping)).alias("offset")

    book_biases = materialize(
        ratings.withColumn("offset", F.lit(0.0)).groupBy("book_id").agg(bias)
    )
    user_biases = materialize(
        lookup(ratings, book_biases, hot_keys["book"]).groupBy("user_id").agg(bias)
    )
    join_user_biases = partial(
        lookup, ratings, key=hot_keys["user"], sized_like=user_biases
    )
    join_book_biases = partial(
        lookup, ratings, key=hot_keys["book"], sized_like=book_biases
    )
    for iteration in range(2, iterations + 1):
        book_biases = join_user_biases(user_biases).groupBy("book_id").agg(bias)
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            book_biases = materialize(book_biases)
        user_biases = join_book_biases(book_biases).groupBy("user_id").agg(bias)
    return union_sides(user_biases, book_biases)


def predict_with_biases(
    pairs: DataFrame, global_mean: float | None, biases: DataFrame
) -> DataFrame:
    """Add ``prediction``, the global mean plus biases. Unknown users and books have zero bias."""
    predictions = pairs.withColumn("prediction", F.lit(global_mean).cast("double"))
    for side in SIDES:
        side_biases = biases.filter(F.col("side") == side).selectExpr(
            f"entity_id AS {side}_id", "offset"
        )
        joined = lookup(predictions, side_biases, HotKeys(pairs, f"{side}_id"), "left")
        predictions = joined.selectExpr(
            *pairs.columns, "prediction + nvl(offset, 0) AS prediction"
        )
    return predictions
