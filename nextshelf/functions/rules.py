"""Predicates that determine whether an interaction is eligible for training."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A user is active if their qualifying row count is strictly greater than this threshold.
ACTIVITY_THRESHOLD = 10


def is_qualifying_interaction() -> Column:
    """Check that the book was read, reviewed and rated. May be null if any input is null."""
    return F.expr("is_read = 1 AND is_reviewed = 1 AND rating > 0")


def has_user() -> Column:
    """Check that ``user_id`` is not null."""
    return F.col("user_id").isNotNull()


def has_book() -> Column:
    """Check that ``book_id`` is not null."""
    return F.col("book_id").isNotNull()


def has_user_and_book() -> Column:
    """Check that neither ``user_id`` nor ``book_id`` is null."""
    return has_user() & has_book()


def is_removal() -> Column:
    """Check whether the event removes the book from the shelf. Never returns null."""
    return F.col("is_removed").eqNullSafe(1)
