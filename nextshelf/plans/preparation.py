"""Jobs that build training and evaluation datasets from interactions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.rules import (
    ACTIVITY_THRESHOLD,
    has_book,
    has_user,
    is_qualifying_interaction,
)
from nextshelf.operators.graph import find_k_core
from nextshelf.operators.splitting import (
    holdout_split_label,
    in_user_sample,
    filter_active_users,
    qualifying_ratings,
    smallest_user_sample,
    with_user_percent_rank,
    with_split,
)
from nextshelf.sources.archive import read_csv_archive
from nextshelf.sources.interaction_csv import read_interaction_csv
from nextshelf.sources.storage import Location, materialize, output_folder, run_folder
from nextshelf.sources.tables import (
    INTERACTIONS_SCHEMA,
    PAIR_KEYS,
    RATINGS_SCHEMA,
    SPLITS,
    read_validated,
    read_splits,
    read_table,
    create_small_df,
    split_paths,
    table_path,
)


def make_splits(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    sample_size: float = 0.1,
    seed: int = 1,
    input_format: str = "csv",
    threshold: int = ACTIVITY_THRESHOLD,
) -> DataFrame:
    """Split the interactions at ``path`` and write the training, validation and test sets.

    Keeps the read, reviewed and rated rows of users who have more than ``threshold`` of them,
    samples a ``sample_size`` fraction of these users, and assigns each to a group. Writes three
    Parquet folders to ``out``, which can then be used as the data folder for the model jobs.
    Completed output is never overwritten. An interrupted run can be resumed: sampling and
    assignment depend only on the user and the seed, so a rerun writes just the missing folders.

    ``input_format`` is ``csv``, ``parquet``, or ``archive`` for a table of archived CSV lines.
    """
    readers: dict[str, Callable[[], DataFrame]] = {
        "csv": lambda: read_interaction_csv(spark, path),
        "parquet": lambda: read_validated(spark, path, INTERACTIONS_SCHEMA),
        "archive": lambda: read_csv_archive(spark, path),
    }
    if input_format not in readers:
        raise ValueError(
            f"input_format must be one of {list(readers)}, got {input_format!r}"
        )
    is_sampled = in_user_sample(sample_size, seed)
    folder = output_folder(spark, out, "splits")
    targets = zip(
        SPLITS, (Location(spark, target) for target in split_paths(folder.path))
    )
    missing_splits = {split: target for split, target in targets if not target.exists()}
    if not missing_splits:
        raise FileExistsError(f"refusing to overwrite the finished splits in {folder}")
    parameters = {"sample_size": sample_size, "seed": seed, "threshold": threshold}
    folder = run_folder(spark, folder.path, "splits", [path], **parameters)

    # Sample first to reduce the shuffle size; sampling is independent of user activity.
    ratings = qualifying_ratings(readers[input_format]()).filter(is_sampled)
    if input_format != "parquet":
        ratings = materialize(ratings)
    split_ratings = with_split(ratings, seed, threshold).filter(
        F.col("split").isin(*missing_splits)
    )
    with folder.draft() as staging_dir:
        split_ratings.write.parquet(staging_dir.path, partitionBy="split")
        for split, target in missing_splits.items():
            if (partition_dir := staging_dir / f"split={split}").exists():
                target.adopt(partition_dir)
            else:
                target.write(create_small_df(spark, [], RATINGS_SCHEMA))
    return read_splits(spark, folder.path).select(split_ratings.columns)


def prepare_splits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the three splits from a 10% sample of active users in the archived CSV export."""
    path = table_path(data_dir, "interaction_lines")
    return make_splits(spark, path, out, sample_size=0.1, input_format="archive")


def prepare_splits_all_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the three splits from all active users in the interaction snapshot."""
    path = table_path(data_dir, "interactions")
    return make_splits(spark, path, out, sample_size=1, input_format="parquet")


def active_user_interactions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    threshold: int = ACTIVITY_THRESHOLD,
) -> DataFrame:
    """Write the read, reviewed and rated rows of users who have more than ``threshold`` of them."""
    interactions = read_table(spark, data_dir, "interactions").filter(
        is_qualifying_interaction() & has_user()
    )
    inputs = [table_path(data_dir, "interactions")]
    folder = run_folder(spark, out, "active-users", inputs, threshold=threshold)
    return (folder / "interactions").write(filter_active_users(interactions, threshold))


def half_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the upper half of each user's books by percent rank, to evaluate on all users."""
    ratings = qualifying_ratings(read_table(spark, data_dir, "interactions"))
    return (
        with_user_percent_rank(ratings)
        .drop("user_rows")
        .withColumn("split", holdout_split_label("holdout"))
    )


def nested_user_samples(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    percents: Sequence[int] = (1, 5, 10, 25, 100),
    seed: int = 1,
) -> DataFrame:
    """Build nested samples of active users, where each sample contains all smaller ones.

    Their ratings are written to ``ratings``, partitioned by the smallest sample containing them,
    so partition pruning on ``sample_percent <= p`` reads only the files of sample ``p``.
    """
    inputs = [table_path(data_dir, "interactions")]
    folder = run_folder(
        spark, out, "user-samples", inputs, percents=percents, seed=seed
    )
    ratings = filter_active_users(
        qualifying_ratings(read_table(spark, data_dir, "interactions"))
    )
    sampled = ratings.withColumn("sample_percent", smallest_user_sample(percents, seed))
    stored = (folder / "ratings").write(
        sampled.dropna(subset="sample_percent"), partition_by=["sample_percent"]
    )
    return stored.select("user_id", "user_rows", "sample_percent").distinct()


def dense_core_ratings(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    min_books: int = ACTIVITY_THRESHOLD + 1,
    min_users: int = 3,
) -> DataFrame:
    """Apply k-core filtering: drop inactive users and rarely rated books until convergence.

    Duplicate user-book pairs keep their highest rating.
    """
    ratings = qualifying_ratings(read_table(spark, data_dir, "interactions")).filter(
        has_book()
    )
    pairs = ratings.groupBy(PAIR_KEYS).agg(F.max("rating").alias("rating"))
    inputs = [table_path(data_dir, "interactions")]
    folder = run_folder(
        spark, out, "dense-core", inputs, min_books=min_books, min_users=min_users
    )
    return (folder / "ratings").read_or_write(
        lambda: find_k_core(pairs, min_books, min_users).select(pairs.columns)
    )
