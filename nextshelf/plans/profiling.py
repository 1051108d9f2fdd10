"""Data profiling for the interaction snapshot and the effect of the preparation filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.rules import (
    ACTIVITY_THRESHOLD,
    has_book,
    has_user_and_book,
    is_qualifying_interaction,
)
from nextshelf.operators.factor_model import explode_entities
from nextshelf.operators.funnel import summarise_funnel
from nextshelf.operators.popularity import count_standings
from nextshelf.operators.skew import lookup, with_group_count
from nextshelf.operators.splitting import qualifying_ratings
from nextshelf.sources.storage import materialize
from nextshelf.sources.tables import PAIR_KEYS, read_memberships, read_table

ROW_CHECKS = {
    "all_rows": "true",
    "null_user": "user_id IS NULL",
    "null_book": "book_id IS NULL",
    "null_rating": "rating IS NULL",
    "null_flag": "is_read IS NULL OR is_reviewed IS NULL",
    "bad_flag": "is_read NOT IN (0, 1) OR is_reviewed NOT IN (0, 1)",
    "bad_rating": "rating NOT BETWEEN 0 AND 5",
    "rated_unread": "rating > 0 AND is_read = 0",
    "reviewed_unread": "is_reviewed = 1 AND is_read = 0",
}
FUNNEL_STAGES = ["raw", "read", "reviewed", "rated", "active"]
# Each theta sketch retains 2^14 hashes: exact up to that cardinality, within about 1% above it.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def interaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid values, inconsistencies and duplicates in the snapshot."""
    interactions = read_table(spark, data_dir, "interactions")
    pair_stats = (
        interactions.groupBy(interactions.columns)
        .count()
        .groupBy(PAIR_KEYS)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .withColumn("conflicts", has_user_and_book() & (F.col("versions") > 1))
    )
    row_checks = {
        name: f"count_if({condition})" for name, condition in ROW_CHECKS.items()
    }
    pair_checks = {
        "extra_copies": "sum(copies - versions)",
        "conflicting_pair": "sum(copies) FILTER (WHERE conflicts)",
    }
    return _aggregate_checks(interactions, row_checks, "count(*)").union(
        _aggregate_checks(pair_stats, pair_checks, "sum(copies)")
    )


def _aggregate_checks(
    rows: DataFrame, counts: Mapping[str, str], total_expr: str
) -> DataFrame:
    columns = [f"nvl({count_expr}, 0) AS {name}" for name, count_expr in counts.items()]
    return (
        rows.selectExpr(f"{total_expr} AS total", *columns)
        .unpivot("total", list(counts), "check_name", "row_count")
        .selectExpr(
            "check_name", "row_count", "try_divide(row_count, total) AS row_share"
        )
    )


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, user and book counts and matrix density after each preparation filter."""
    interactions = read_table(spark, data_dir, "interactions")
    activity = qualifying_ratings(interactions).groupBy("user_id").count()
    is_read = F.col("is_read") == 1
    is_reviewed = F.col("is_reviewed") == 1
    stages_passed = (
        F.when(is_qualifying_interaction() & (F.col("count") > ACTIVITY_THRESHOLD), 5)
        .when(is_qualifying_interaction(), 4)
        .when(is_read & is_reviewed, 3)
        .when(is_read, 2)
        .otherwise(1)
    )
    funnel_rows = lookup(interactions, activity, "user_id", "left").withColumn(
        "depth", stages_passed
    )
    return summarise_funnel(funnel_rows, len(FUNNEL_STAGES), count_pairs=True).select(
        "stage_no",
        F.element_at(F.lit(FUNNEL_STAGES), F.col("stage_no")).alias("stage_name"),
        "row_count",
        "user_count",
        "book_count",
        "pair_count",
        F.expr("try_divide(pair_count, double(user_count) * book_count)").alias(
            "density"
        ),
    )


def activity_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (0, 5, 10, 20, 50, 100),
) -> DataFrame:
    """Count the users, books and ratings retained at each activity threshold."""
    ratings = qualifying_ratings(read_table(spark, data_dir, "interactions"))
    thresholds = sorted(thresholds)
    thresholds_passed = sum(
        (F.col("user_rows") > threshold).cast("int") for threshold in thresholds
    )
    funnel_rows = with_group_count(ratings, "user_id", "user_rows").withColumn(
        "depth", thresholds_passed
    )
    return summarise_funnel(funnel_rows, len(thresholds)).select(
        F.element_at(F.lit(thresholds), F.col("stage_no")).alias("threshold"),
        "user_count",
        "book_count",
        "row_count",
        "row_share",
        "mean_rating",
    )


def book_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every book's audience and ratings, and rank the catalogue by reader count.

    ``head_share`` is the cumulative share of reads for books with at least this many readers.
    """
    rating = F.when(is_qualifying_interaction(), F.col("rating"))
    book_stats = materialize(
        read_table(spark, data_dir, "interactions")
        .filter(has_book())
        .groupBy(PAIR_KEYS)
        .agg(
            F.bool_or(F.col("is_read") == 1).alias("has_read"),
            F.count(rating).alias("ratings"),
            F.sum(rating).alias("stars"),
        )
        .groupBy("book_id")
        .agg(
            F.count("user_id").alias("shelf_users"),
            F.expr("count(user_id) FILTER (WHERE has_read)").alias("reader_count"),
            F.sum("ratings").alias("rating_count"),
            F.expr("try_divide(sum(stars), sum(ratings))").alias("mean_rating"),
        )
    )
    popularity_ranks = count_standings(book_stats, "reader_count").selectExpr(
        "reader_count",
        "books_above + 1 AS popularity_rank",
        "try_divide(total_down_to_here, total) AS head_share",
    )
    ranked = lookup(book_stats, popularity_ranks, "reader_count")
    return ranked.select(*book_stats.columns, "popularity_rank", "head_share")


def genre_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion funnel from shelving to reading, rating and reviewing per genre."""
    stage_conditions = {
        "shelved_rows": F.lit(True),
        "read_rows": F.expr("is_read = 1"),
        "rated_rows": F.expr("is_read = 1 AND rating > 0"),
        "kept_rows": is_qualifying_interaction(),
    }
    book_stats = (
        read_table(spark, data_dir, "interactions")
        .groupBy("book_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in stage_conditions.items()
            ],
            F.sum(F.when(is_qualifying_interaction(), F.col("rating"))).alias("stars"),
        )
    )
    return (
        book_stats.join(read_memberships(spark, data_dir), "book_id")
        .groupBy("genre")
        .agg(*[F.sum(name).alias(name) for name in (*stage_conditions, "stars")])
        .selectExpr(
            "* EXCEPT (stars)",
            "kept_rows / shelved_rows AS kept_share",
            "try_divide(stars, kept_rows) AS mean_rating",
        )
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct readers and books read per genre using fixed-size theta sketches."""
    reads = read_table(spark, data_dir, "interactions").filter(
        (F.col("is_read") == 1) & has_user_and_book()
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_BITS)).alias(name)
        for name, column in (("approx_readers", "user_id"), ("approx_books", "book_id"))
    ]
    genre_reads = lookup(
        reads.select(PAIR_KEYS), read_memberships(spark, data_dir), "book_id"
    )
    return genre_reads.groupBy("genre").agg(F.count("*").alias("read_rows"), *estimates)


def approx_activity_quantiles(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[int] = (10, 25, 50, 75, 90, 99, 100),
) -> DataFrame:
    """Estimate rating count percentiles per user and per book; level 100 is the exact maximum."""
    ratings = read_table(spark, data_dir, "interactions").filter(
        is_qualifying_interaction()
    )
    activity = explode_entities(ratings).dropna().groupBy("side", "entity_id").count()
    fractions = [level / 100 for level in levels]
    activity_stats = activity.groupBy("side").agg(
        F.count("*").alias("id_count"),
        F.max("count").alias("most"),
        F.percentile_approx("count", fractions, QUANTILE_ACCURACY).alias("quantiles"),
    )
    return activity_stats.select(
        "*", F.posexplode(F.lit(list(levels))).alias("i", "level")
    ).selectExpr(
        "side",
        "level AS percent_level",
        "id_count",
        "if(level = 100, most, quantiles[i]) AS activity",
    )
