"""Model promotion: replace the stored model only if a candidate beats it on held-out ratings."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.rules import (
    has_book,
    has_user_and_book,
    is_removal,
    is_qualifying_interaction,
)
from nextshelf.operators import metrics
from nextshelf.operators.als import FACTORS, AlsSettings, fit_als
from nextshelf.operators.changes import apply_events, get_latest_events
from nextshelf.operators.factor_model import PROMOTED_FOLDER, FactorModel
from nextshelf.operators.skew import lookup_pairs
from nextshelf.operators.splitting import filter_active_users, qualifying_ratings
from nextshelf.sources.reports import report_rows, write_report
from nextshelf.sources.storage import Location, materialize, run_folder
from nextshelf.sources.tables import PAIR_KEYS, read_table, create_small_df, table_path
from nextshelf.sources.versioned import VersionedTable


def refit_and_promote(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: str = "2024-03-25",
    reg: float = 0.1,
    publish_to: str | None = None,
) -> DataFrame:
    """Refit the rating model on the updated snapshot, and publish it if it beats the stored one.

    Events received before the UTC date ``cutoff`` are applied to the snapshot. Both models are
    then evaluated on later ratings of user-book pairs absent from the training data. The candidate
    is always written to ``factors``. If its RMSE is lower, it also becomes the next version of
    ``promoted`` in ``publish_to``, which defaults to ``out``. Set ``publish_to`` to the data folder
    to make it the stored model for all other jobs.
    """
    stored_model = FactorModel.stored(spark, data_dir)
    settings = AlsSettings(reg=reg)
    inputs = [table_path(data_dir, name) for name in ("interactions", "shelf_events")]
    parameters = {**asdict(settings), "cutoff": cutoff}
    folder = run_folder(
        spark, out, "refit", [*inputs, *stored_model.paths], **parameters
    )
    events = read_table(spark, data_dir, "shelf_events").filter(has_user_and_book())
    is_before_cutoff = F.expr(
        f"received_at < TIMESTAMP '{date.fromisoformat(cutoff)} 00:00:00Z'"
    )

    def build_train_ratings() -> DataFrame:
        latest_events = materialize(get_latest_events(events.filter(is_before_cutoff)))
        updated_snapshot = apply_events(
            read_table(spark, data_dir, "interactions"), latest_events
        )
        active_ratings = filter_active_users(
            materialize(qualifying_ratings(updated_snapshot))
        )
        return active_ratings.filter(has_book()).drop("user_rows")

    train_ratings = (folder / "ratings").read_or_write(build_train_ratings)
    factors = (folder / "factors").read_or_write(
        lambda: fit_als(train_ratings, settings)
    )
    train_count, mean_rating = train_ratings.agg(F.count("*"), F.avg("rating")).first()

    later_events = events.filter(
        ~is_before_cutoff & is_qualifying_interaction() & ~is_removal()
    )
    later_events = later_events.select("event_id", *PAIR_KEYS, "rating").distinct()
    test_events = materialize(
        lookup_pairs(
            later_events, train_ratings.select(PAIR_KEYS).distinct(), "left_anti"
        )
    )
    baseline_predictions = stored_model.predict(test_events).withColumnRenamed(
        "prediction", "before"
    )
    eval_metrics = (
        FactorModel.from_factors(factors, settings.rank)
        .predict(baseline_predictions)
        .agg(
            F.lit(train_count).cast("bigint").alias("train_rows"),
            F.count("*").alias("test_events"),
            metrics.rmse(F.col("before")).alias("stored_rmse"),
            metrics.rmse().alias("refit_rmse"),
            metrics.rmse(F.lit(mean_rating)).alias("mean_only_rmse"),
        )
    )
    outcome = eval_metrics.withColumn(
        "is_promoted", F.expr("(refit_rmse < stored_rmse) IS TRUE")
    )
    (result,) = report_rows(outcome)
    if result["is_promoted"]:
        _publish(factors, folder, Location(spark, publish_to or folder.path))
    write_report(folder, [result], parameters=parameters)
    return create_small_df(spark, [result], outcome.schema.toDDL())


def _publish(factors: DataFrame, run_dir: Location, destination: Location) -> None:
    """Publish a new model version, recording its number first so that retries are idempotent."""
    models = VersionedTable(destination / PROMOTED_FOLDER, FACTORS)
    version_file = run_dir / "version.json"
    if not version_file.exists():
        version_file.write_json((models.latest_version() or 0) + 1)
    models.replace(factors, version_file.read_json())
