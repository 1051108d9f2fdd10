"""Split raw interactions into training, validation and test sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.draws import uniform, weighted_choice
from nextshelf.functions.rules import (
    ACTIVITY_THRESHOLD,
    has_user,
    is_qualifying_interaction,
)
from nextshelf.operators.ranks import with_rank
from nextshelf.operators.skew import with_group_count

# Probability of assigning a user to each group.
GROUP_WEIGHTS = MappingProxyType({"train": 0.6, "val": 0.2, "test": 0.2})
# Fraction of each validation or test user's books, ordered by id, kept in the training set.
TRAINING_SHARE = 0.5


def qualifying_ratings(interactions: DataFrame) -> DataFrame:
    """Select ``user_id, book_id, rating`` from read, reviewed and rated rows with a user id."""
    return interactions.filter(is_qualifying_interaction() & has_user()).select(
        "user_id", "book_id", "rating"
    )


def filter_active_users(
    df: DataFrame, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Keep users with more than ``threshold`` rows, adding their row count as ``user_rows``."""
    return with_group_count(df, "user_id", "user_rows").filter(
        F.col("user_rows") > threshold
    )


def in_user_sample(fraction: float, seed: int) -> Column:
    """Return a predicate for a random user sample. Smaller samples are subsets of larger ones."""
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the sample size must be above 0 and at most 1, got {fraction}"
        )
    return (
        F.lit(True) if fraction == 1 else uniform("user_id", "sample", seed) < fraction
    )


def smallest_user_sample(percentages: Sequence[int], seed: int) -> Column:
    """Return the smallest percentage whose sample includes the user, or null if none does."""
    return F.coalesce(
        *[F.when(in_user_sample(p / 100, seed), p) for p in sorted(percentages)]
    )


def user_group(seed: int, weights: Mapping[str, float] = GROUP_WEIGHTS) -> Column:
    """Assign each user to a weighted random group, independently of user sampling."""
    return weighted_choice(uniform("user_id", "group", seed), weights)


def with_user_percent_rank(ratings: DataFrame) -> DataFrame:
    """Add ``user_rows`` (row count) and ``percent_50`` (percent rank by book id) per user."""
    percent_rank = F.col("rows_before") / F.greatest(F.col("group_rows") - 1, F.lit(1))
    return with_rank(ratings, "book_id", by="user_id").select(
        *ratings.columns,
        F.col("group_rows").alias("user_rows"),
        percent_rank.alias("percent_50"),
    )


def holdout_split_label(label: str | Column) -> Column:
    """Return ``train`` for the first half of a user's books by id, and ``label`` for the rest."""
    return F.when(F.col("percent_50") < TRAINING_SHARE, "train").otherwise(label)


def with_split(
    ratings: DataFrame, seed: int, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Add a ``split`` column: ``train``, ``val``, ``test``, or null for inactive users.

    Validation and test users keep the first half of their books in the training set to avoid a
    cold start. The activity check, group assignment and holdout share a single shuffle.
    """
    split_label = F.when(
        F.col("user_rows") > threshold, holdout_split_label(user_group(seed))
    )
    return with_user_percent_rank(ratings).select(
        *ratings.columns, split_label.alias("split")
    )
