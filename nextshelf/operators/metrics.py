"""Rating and ranking metrics that avoid collecting all of a user's relevant books into one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from nextshelf.operators.skew import lookup
from nextshelf.sources.tables import PAIR_KEYS, create_small_df

USER_KEYS = ["split", "user_id"]


def group_by_split(df: DataFrame, splits: Sequence[str]) -> GroupedData:
    """Group by ``split``, including empty splits.

    Each split is padded with a placeholder row of nulls, so count a column rather than ``*``.
    """
    placeholders = create_small_df(
        df.sparkSession, [{"split": split} for split in splits], "split string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True).groupBy("split")


def error(prediction: Column | None = None) -> Column:
    """Return prediction minus rating, using the ``prediction`` column by default."""
    return (F.col("prediction") if prediction is None else prediction) - F.col("rating")


def rmse(prediction: Column | None = None) -> Column:
    """Return an aggregate expression for root mean squared error, ignoring null predictions."""
    return F.sqrt(F.avg(error(prediction) ** 2))


def compute_rating_errors(predictions: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Return ``split, scored_rows, cold_rows, rmse``. Cold-start rows have a null prediction."""
    return group_by_split(predictions, splits).agg(
        F.count("prediction").alias("scored_rows"),
        (F.count("rating") - F.count("prediction")).alias("cold_rows"),
        rmse().alias("rmse"),
    )


def get_relevant_books(df: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct ``split, user_id, book_id`` rows for ``users``, which must be unique."""
    pairs = df.filter(F.col("book_id").isNotNull()).select("split", *PAIR_KEYS)
    return lookup(pairs, users.select("user_id"), "user_id", "left_semi").distinct()


def compute_ranking_metrics(
    relevant: DataFrame, splits: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Compute mean average precision, precision, recall and NDCG per ``split`` and cutoff ``k``.

    ``relevant`` has one row per relevant book. ``place`` is its rank in the user's recommendations,
    or null if it was not recommended.
    """
    user_ranks = relevant.groupBy(USER_KEYS).agg(
        F.count("*").alias("relevant"),
        F.sort_array(F.collect_list("place")).alias("places"),
    )
    cutoff_metrics = F.array(*[_ranking_metrics_at_k(k) for k in cutoffs])
    split_metrics = group_by_split(user_ranks, splits).agg(
        cutoff_metrics.alias("metrics")
    )
    return split_metrics.select("split", F.inline("metrics"))


def _ranking_metrics_at_k(k: int) -> Column:
    hits = f"filter(places, place -> place <= {k})"
    precisions = f"transform({hits}, (place, earlier) -> (earlier + 1) / place)"
    dcg = "aggregate({}, 0D, (gain, place) -> gain + 1 / log2(place + 1))".format
    ideal_ranks = f"sequence(1, least(relevant, {k}))"
    return F.expr(f"""struct(
            {k} AS k,
            count(user_id) AS user_count,
            avg(aggregate({precisions}, 0D, (a, b) -> a + b) / relevant) AS mean_avg_precision,
            avg(array_size({hits}) / {k}) AS precision_at_k,
            avg(array_size({hits}) / relevant) AS recall_at_k,
            avg({dcg(hits)} / {dcg(ideal_ranks)}) AS ndcg_at_k
        )""")


def compute_user_auc(ranked: DataFrame, cutoffs: Sequence[int] = ()) -> DataFrame:
    """Return ``split, user_id, positive_count, auc`` and ``precision_at_<k>`` for each cutoff.

    ``ranked`` holds sums from the placement operators, or one row per positive with its ``place``.
    Comparisons among P positives contribute P^2/2 to ``wins``, which is subtracted to leave only
    wins against negatives. ``auc`` is null for a user without negatives.
    """
    if "positives" not in ranked.columns:
        per_row_stats = {
            "positives": F.expr("int(wins IS NOT NULL)"),
            "places": F.array("place"),
        }
        ranked = ranked.withColumns(per_row_stats)
    num_positives = F.sum("positives")
    num_pairs = num_positives.cast("double") * (F.max("book_count") - num_positives)
    precision_sql = "sum(array_size(filter(places, place -> place <= {0}))) / {0} AS precision_at_{0}"
    return ranked.groupBy(USER_KEYS).agg(
        num_positives.alias("positive_count"),
        F.try_divide(F.sum("wins") - num_positives**2 / 2, num_pairs).alias("auc"),
        *[F.expr(precision_sql.format(k)) for k in cutoffs],
    )


def compute_mean_auc(user_metrics: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Aggregate ``compute_user_auc`` output to ``split, user_count, mean_auc`` and mean precisions."""
    precision_cols = [
        name for name in user_metrics.columns if name.startswith("precision_at_")
    ]
    return group_by_split(user_metrics, splits).agg(
        F.count("user_id").alias("user_count"),
        F.avg("auc").alias("mean_auc"),
        *[F.avg(name).alias(name) for name in precision_cols],
    )
