"""Online updates to the factor model from streaming ratings between full retraining runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.rules import has_user_and_book
from nextshelf.functions.vectors import vector_mean
from nextshelf.operators import metrics
from nextshelf.operators.factor_model import ENTITY_KEYS, FactorModel, explode_entities
from nextshelf.operators.least_squares import Penalty, solve_vectors
from nextshelf.operators.skew import HotKeys
from nextshelf.session import run_concurrently
from nextshelf.sources.storage import materialize, run_folder
from nextshelf.sources.tables import PAIR_KEYS
from nextshelf.sources.versioned import KeyedTable
from nextshelf.streaming.feed import Feed, replay_events
from nextshelf.streaming.monitoring import new_ratings


def stream_online_factor_updates(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: Feed | None = None,
    inertia: float = 10.0,
) -> DataFrame:
    """Update user and book factors incrementally, writing one model version per micro-batch.

    Users are updated first, then books. Each update is a ridge regression on the batch's residuals
    with L2 penalty ``inertia``. Unlike a gradient step, it cannot overshoot, regardless of how many
    ratings an id receives in one batch. New ids are initialized to the mean user or book vector.

    ``factors`` is initialized from the stored model. ``errors`` records each batch's RMSE before
    the update, which can be used to monitor model drift.
    """
    if inertia <= 0:
        raise ValueError(f"inertia must be positive, got {inertia}")
    run_dir = run_folder(spark, out, "online-model", [], inertia=inertia)
    feed = feed or replay_events(data_dir, run_dir)
    base_model = FactorModel.stored(spark, data_dir)
    factors = feed.table(
        run_dir / "factors",
        "side string, entity_id bigint, features array<float>, rating_count bigint, version int",
        ["entity_id", "side"],
    )
    errors = KeyedTable(
        run_dir / "errors", "version int, ratings bigint, rmse double", ["version"]
    )
    base_factors = base_model.factors().selectExpr(
        "*", "0L AS rating_count", "0 AS version"
    )
    initial_snapshot = factors.replace(base_factors, 0)
    mean_vectors = (run_dir / "mean_vectors").read_or_write(
        lambda: initial_snapshot.groupBy("side").agg(
            vector_mean("features", base_model.size).alias("mean")
        )
    )
    initial_features = F.coalesce(
        "features", "mean", F.array_repeat(F.lit(0.1), base_model.size)
    )

    def process_batch(ratings: DataFrame, version: int) -> None:
        entity_counts = explode_entities(ratings).groupBy(ENTITY_KEYS).count()
        existing = factors.read(version - 1, matching=entity_counts.select(ENTITY_KEYS))
        current_factors = materialize(
            entity_counts.join(existing, ENTITY_KEYS, "left")
            .join(F.broadcast(mean_vectors), "side", "left")
            .select(
                *ENTITY_KEYS,
                initial_features.cast("array<float>").alias("features"),
                F.expr("nvl(rating_count, 0) + count AS rating_count"),
                F.lit(version).alias("version"),
            )
        )

        def update_model() -> None:
            user_factors = materialize(
                _update_factors(
                    current_factors, ratings, "user", base_model.size, inertia
                )
            )
            intermediate_factors = user_factors.unionByName(
                current_factors.filter("side = 'book'")
            )
            book_factors = _update_factors(
                intermediate_factors, ratings, "book", base_model.size, inertia
            )
            factors.upsert(user_factors.unionByName(book_factors), version)

        predictions = FactorModel.from_factors(
            current_factors, base_model.size
        ).predict(ratings)
        batch_metrics = predictions.agg(
            F.lit(version).alias("version"),
            F.count("*").alias("ratings"),
            metrics.rmse().alias("rmse"),
        )
        run_concurrently(
            spark, [update_model, lambda: errors.upsert(batch_metrics, version)]
        )

    ratings = new_ratings(feed.events(spark).filter(has_user_and_book()))
    feed.for_each_change(ratings.select(*PAIR_KEYS, "rating"), run_dir, process_batch)
    return factors.read()


def _update_factors(
    factors: DataFrame, ratings: DataFrame, side: str, size: int, inertia: float
) -> DataFrame:
    """Return the factors for ``side`` updated to fit ``ratings``, holding the other side fixed."""
    key = f"{side}_id"
    fixed_side = "book" if side == "user" else "user"
    residuals = (
        FactorModel.from_factors(factors, size)
        .with_vectors(ratings)
        .select(
            key,
            F.col(f"{fixed_side}_vector").alias("features"),
            (-metrics.error()).alias("missed"),
        )
    )
    steps = solve_vectors(
        residuals, HotKeys(ratings, key), "missed", Penalty(constant=inertia)
    )
    updated_features = F.zip_with(
        "features", "step", lambda value, step: (value + step).cast("float")
    )
    return (
        factors.filter(F.col("side") == side)
        .join(steps.selectExpr(f"{key} AS entity_id", "features AS step"), "entity_id")
        .withColumn("features", updated_features)
        .select(factors.columns)
    )
