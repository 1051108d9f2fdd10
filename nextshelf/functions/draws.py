"""Deterministic hash-based sampling and bucketing by id.

``sample`` and ``randomSplit`` depend on partitioning and row order, so a recomputed task can assign
a user to two groups. A hash is stable across tasks, runs and batches, and needs no join.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(id_col: str, salt: str, seed: int) -> Column:
    """Hash each id to a uniform value in [0, 1), independently for each salt and seed."""
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(id_col).cast("bigint"))
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def weighted_choice(random_value: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform ``random_value`` to a label, with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must not be negative or all zero, got {dict(weights)}"
        )
    bounds = zip(weights, accumulate(weights.values()))
    return F.coalesce(
        *[F.when(random_value < bound / total, label) for label, bound in bounds]
    )


def bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash ``columns`` to a uniformly distributed bucket id from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")
