"""Encode users, books and rating values as dense integer codes and build sparse matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.operators.ranks import with_rank
from nextshelf.operators.skew import HotKeys, fits_broadcast, lookup
from nextshelf.sources.storage import materialize

CODES_SCHEMA = "kind string, original_value bigint, code bigint, train_rows bigint"
# Maps each kind of code to its source column in the ratings table.
CODED_COLUMNS = {"user": "user_id", "book": "book_id", "rating": "rating"}


def fit_codes(train: DataFrame) -> DataFrame:
    """Assign codes 0, 1, 2, ... for each kind, in ascending numeric order of training values."""
    return _assign_codes(_values(train), dict.fromkeys(CODED_COLUMNS, 0))


def extend_codes(codes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Extend ``codes`` with new codes for the unseen values in ``ratings``."""
    unseen = _values(ratings).join(codes, ["kind", "original_value"], "left_anti")
    new_values = unseen.withColumn("train_rows", F.lit(0).cast("bigint"))
    return codes.unionByName(_assign_codes(new_values, code_counts(codes)))


def code_counts(codes: DataFrame) -> dict[str, int]:
    """Return the number of codes of each kind."""
    return dict.fromkeys(CODED_COLUMNS, 0) | dict(
        codes.groupBy("kind").count().collect()
    )


def encode(ratings: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``user_idx``, ``book_idx`` and ``rating_idx``; null where a value has no code."""
    encoded = ratings
    for kind, column in CODED_COLUMNS.items():
        mapping = codes.filter(F.col("kind") == kind).select(
            F.col("original_value").alias(column), F.col("code").alias(f"{kind}_idx")
        )
        if kind == "rating" and not fits_broadcast(mapping):
            # Materialise the few rating codes so their size estimate allows a broadcast join.
            mapping = materialize(mapping.repartition("rating"))
        encoded = lookup(encoded, mapping, HotKeys(ratings, column), "left")
    return encoded.select(*ratings.columns, *(f"{kind}_idx" for kind in CODED_COLUMNS))


def decode(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``book_id`` by decoding ``user_idx`` and ``book_idx``."""
    decoded = entries
    for kind in ("user", "book"):
        mapping = codes.filter(F.col("kind") == kind).select(
            F.col("code").alias(f"{kind}_idx"),
            F.col("original_value").alias(f"{kind}_id"),
        )
        decoded = lookup(decoded, mapping, HotKeys(entries, f"{kind}_idx"))
    return decoded


def build_matrix_entries(
    encoded: DataFrame, value_col: str = "rating_idx"
) -> DataFrame:
    """Return the sparse matrix entries for each split, summing ``value_col`` per cell."""
    complete_rows = encoded.dropna(subset=[f"{kind}_idx" for kind in CODED_COLUMNS])
    grouped = complete_rows.groupBy("split", "user_idx", "book_idx")
    return grouped.agg(F.sum(value_col).alias("cell_value"))


def _values(ratings: DataFrame) -> DataFrame:
    values = F.array(
        *[F.col(column).cast("bigint") for column in CODED_COLUMNS.values()]
    )
    return (
        ratings.select(F.posexplode(values).alias("kind_no", "original_value"))
        .groupBy("kind_no", "original_value")
        .agg(F.count("*").alias("train_rows"))
        .withColumn("kind", F.lit(list(CODED_COLUMNS))[F.col("kind_no")])
    )


def _assign_codes(values: DataFrame, start_codes: dict[str, int]) -> DataFrame:
    offsets = F.array(
        *[F.lit(start_codes[kind]).cast("bigint") for kind in CODED_COLUMNS]
    )
    code = offsets[F.col("kind_no")] + F.col("rows_before")
    ranked = with_rank(materialize(values), "original_value", by="kind_no")
    return ranked.select("kind", "original_value", code.alias("code"), "train_rows")
