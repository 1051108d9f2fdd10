"""Data quality checks on the training, validation and test splits, run before model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextshelf.functions.rules import has_book
from nextshelf.operators.factor_model import SIDES
from nextshelf.operators.graph import find_user_components
from nextshelf.operators.ranks import with_rank
from nextshelf.operators.skew import HotKeys, lookup
from nextshelf.sources.storage import materialize
from nextshelf.sources.tables import (
    HELD_OUT_SPLITS,
    PAIR_KEYS,
    SPLITS,
    read_splits,
    read_table,
)

# Check name -> SQL aggregate that counts a user's violating rows across all of their books.
AUDIT_CHECKS = {
    "pair_in_train": "sum(val + test) FILTER (WHERE book_id IS NOT NULL AND train > 0)",
    "user_in_both": "if(sum(val) > 0 AND sum(test) > 0, sum(val + test), 0)",
    "user_not_in_train": "if(sum(train) = 0, sum(val + test), 0)",
    "out_of_order": "sum(early)",
    "too_few_rows": "if(sum(train + val + test) <= 10, sum(train + val + test), 0)",
    "null_book": "sum(train + val + test) FILTER (WHERE book_id IS NULL)",
}


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users whose rows leak between splits or violate the split rules."""
    train = read_splits(spark, data_dir, ["train"])
    max_book_ids = train.groupBy("user_id").agg(F.max("book_id").alias("last_trained"))
    held_out = lookup(
        read_splits(spark, data_dir, HELD_OUT_SPLITS), max_book_ids, "user_id", "left"
    )
    return (
        held_out.unionByName(train, allowMissingColumns=True)
        .groupBy(PAIR_KEYS)
        .agg(
            *[F.count_if(F.col("split") == split).alias(split) for split in SPLITS],
            F.count_if(F.col("book_id") < F.col("last_trained")).alias("early"),
        )
        .groupBy("user_id")
        .agg(
            *[F.expr(check_sql).alias(name) for name, check_sql in AUDIT_CHECKS.items()]
        )
        .unpivot("user_id", list(AUDIT_CHECKS), "check_name", "row_count")
        .filter("row_count > 0")
        .select("check_name", "user_id", "row_count")
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each held-out split with users or books not seen in training."""
    train = read_table(spark, data_dir, "train_ratings").filter(has_book())
    flagged = held_out = read_splits(spark, data_dir, HELD_OUT_SPLITS)
    for side in SIDES:
        train_ids = (
            train.select(f"{side}_id")
            .distinct()
            .withColumn(f"known_{side}", F.lit(True))
        )
        flagged = lookup(flagged, train_ids, HotKeys(held_out, f"{side}_id"), "left")
    status = (
        F.when(~has_book(), "null_book")
        .when(F.col("known_user") & F.col("known_book"), "known")
        .when(F.col("known_book"), "new_user")
        .when(F.col("known_user"), "new_book")
        .otherwise("new_both")
    )
    summary = flagged.groupBy("split", status.alias("status")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("book_id").alias("book_count"),
        F.avg("rating").alias("mean_rating"),
    )
    split_row_count = F.sum("row_count").over(Window.partitionBy("split"))
    return summary.withColumn("row_share", F.col("row_count") / split_row_count)


def heldout_book_lists(
    spark: SparkSession, data_dir: str, part_books: int = 0
) -> DataFrame:
    """Collect each evaluation user's distinct held-out books, in ascending order.

    This is an export for tools that expect lists; the metrics in this library operate on rows.
    Each list must fit in a single task. To support lists of any size, set ``part_books`` to split
    them into consecutive chunks of that length, numbered from 1 in ``part_no``.
    """
    books = (
        read_splits(spark, data_dir, HELD_OUT_SPLITS)
        .filter(has_book())
        .groupBy("split", *PAIR_KEYS)
        .count()
    )
    group_keys = ["split", "user_id"]
    if part_books > 0:
        materialized = materialize(books)
        split_dfs = (
            materialized.filter(F.col("split") == split) for split in HELD_OUT_SPLITS
        )
        val, test = (with_rank(df, "book_id", by="user_id") for df in split_dfs)
        books = val.unionByName(test)
        group_keys.append(F.expr(f"rows_before div {part_books} + 1 AS part_no"))
    return books.groupBy(group_keys).agg(
        F.sort_array(F.collect_list("book_id")).alias("book_ids"),
        F.count("*").alias("book_count"),
        F.sum("count").alias("row_count"),
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of training users, where shared books link users.

    A factor model cannot relate disconnected components, so scores across them are meaningless.
    """
    ratings = read_table(spark, data_dir, "train_ratings").filter(has_book())
    return find_user_components(ratings.select(PAIR_KEYS))
