"""Baseline predictors to benchmark factor models against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.rules import has_book
from nextshelf.operators import metrics
from nextshelf.operators.offsets import fit_biases, predict_with_biases
from nextshelf.operators.popularity import book_popularity, place_by_popularity
from nextshelf.sources.reports import report_rows, write_report
from nextshelf.sources.storage import materialize, run_folder
from nextshelf.sources.tables import (
    HELD_OUT_SPLITS,
    read_splits,
    read_table,
    split_paths,
)


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that recommends the most-rated training books to every user."""
    train = read_table(spark, data_dir, "train_ratings").filter(has_book())
    held_out = read_splits(spark, data_dir, HELD_OUT_SPLITS)
    relevant = metrics.get_relevant_books(held_out, train.select("user_id").distinct())
    ranked = place_by_popularity(materialize(book_popularity(train)), relevant, 500)
    pairwise = metrics.compute_mean_auc(
        metrics.compute_user_auc(ranked, [10, 500]), HELD_OUT_SPLITS
    )
    listwise = metrics.compute_ranking_metrics(ranked, HELD_OUT_SPLITS, [500]).select(
        "split", "mean_avg_precision"
    )
    return pairwise.join(listwise, "split").selectExpr(
        "* EXCEPT (mean_auc)", "mean_auc"
    )


def bias_baseline(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    iterations: int = 15,
    damping: float = 10.0,
) -> DataFrame:
    """Predict held-out ratings as the global mean rating plus user and book biases.

    Writes ``offsets`` (the biases) and ``predictions``. The report contains the global mean and
    each split's RMSE, alongside the RMSE of predicting the mean alone.
    """
    parameters = {"iterations": iterations, "damping": damping}
    folder = run_folder(
        spark, out, "bias-baseline", split_paths(data_dir), **parameters
    )
    train = read_table(spark, data_dir, "train_ratings").filter(has_book())
    mean = train.agg(F.avg("rating")).first()[0]
    biases = (folder / "offsets").read_or_write(
        lambda: fit_biases(train, mean, **parameters)
    )
    held_out = read_splits(spark, data_dir, HELD_OUT_SPLITS).filter(has_book())
    predictions = (folder / "predictions").write(
        predict_with_biases(held_out, mean, biases)
    )
    rmse_by_split = metrics.group_by_split(predictions, HELD_OUT_SPLITS).agg(
        metrics.rmse().alias("rmse"), metrics.rmse(F.lit(mean)).alias("mean_only_rmse")
    )
    write_report(
        folder, report_rows(rmse_by_split), mean_rating=mean, parameters=parameters
    )
    return predictions
