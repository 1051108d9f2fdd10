"""Skew handling spreads a hot key's rows across tasks without changing the result."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nextshelf.operators.ranks import with_rank
from nextshelf.operators.skew import HotKeys, lookup, lookup_pairs
from nextshelf.sources.storage import materialize
from tests.helpers import assert_same_rows, settings, shuffled_bytes

ROWS, HOT_USER = 9_000, -7
HOT_ROWS = ROWS // 3


@pytest.fixture(autouse=True)
def no_broadcasts_or_merged_tasks(spark):
    conf = {
        "spark.nextshelf.hot_key_rows": 200,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(spark, conf):
        yield


def create_skewed_df(spark, book="nullif(pmod(xxhash64(id), 2000), 0)"):
    user_expr = f"if(id % 3 = 0, {HOT_USER}, id % 500)"
    range_df = spark.range(ROWS, numPartitions=12)
    return range_df.selectExpr(f"{user_expr} AS user_id", f"{book} AS book_id")


def max_hot_rows_per_task(df):
    tasks_pdf = df.withColumn("task", F.spark_partition_id()).toPandas()
    return tasks_pdf[tasks_pdf.user_id == HOT_USER].task.value_counts().max()


def test_detects_hot_keys_including_null(spark):
    df = create_skewed_df(spark).selectExpr(
        "if(user_id > 250, NULL, user_id) AS user_id"
    )
    assert set(HotKeys(df, "user_id").counts) == {HOT_USER, None}


def test_hot_key_estimates_are_deterministic(spark):
    with settings(spark, {"spark.nextshelf.hot_key_rows": 1_000}):
        estimates = {
            HotKeys(create_skewed_df(spark), "user_id").counts[HOT_USER]
            for _ in range(3)
        }
    assert list(estimates) == [pytest.approx(HOT_ROWS, rel=0.2)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how):
    df = create_skewed_df(spark).selectExpr(
        "if(user_id > 400, NULL, user_id) AS user_id", "book_id"
    )
    lookup_df = spark.range(-20, 400).selectExpr(
        "nullif(id div 2, 5) AS user_id", "id AS value"
    )
    assert_same_rows(
        lookup(df, lookup_df, "user_id", how), df.join(lookup_df, "user_id", how)
    )


def test_lookup_spreads_hot_key_across_partitions(spark):
    lookup_df = spark.range(-10, 500).toDF("user_id")
    assert (
        max_hot_rows_per_task(lookup(create_skewed_df(spark), lookup_df, "user_id"))
        < HOT_ROWS / 3
    )


def test_lookup_spreads_over_1000_hot_keys_across_partitions(spark):
    df = spark.range(120_000).selectExpr(
        "nullif(id % 1200, 0) AS user_id", "id AS book_id"
    )
    with settings(spark, {"spark.nextshelf.hot_key_rows": 10}):
        result_df = lookup(df, spark.range(1_200).toDF("user_id"), "user_id", "left")
    tasks_pdf = (
        result_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    tasks_per_key = tasks_pdf.groupby("user_id", dropna=False).task.nunique()
    assert (len(tasks_pdf), len(tasks_per_key)) == (
        120_000,
        1_200,
    ) and tasks_per_key.min() > 1


def test_lookup_pairs_spreads_duplicate_pairs_across_partitions(spark):
    df = create_skewed_df(spark, book="id % 3")
    result_df = lookup_pairs(df, df.distinct(), "left_semi")
    assert result_df.count() == ROWS
    assert max_hot_rows_per_task(result_df) < HOT_ROWS / 2


def test_lookup_pairs_shuffles_no_more_than_plain_join(spark):
    df = materialize(create_skewed_df(spark, book="id"))
    lookup_df = materialize(df.where("book_id % 2 = 0"))
    baseline_df = df.join(lookup_df, ["user_id", "book_id"], "left_anti")
    result_df = lookup_pairs(df, lookup_df, "left_anti")
    assert (
        0
        < shuffled_bytes(spark, result_df.collect)
        < 1.1 * shuffled_bytes(spark, baseline_df.collect)
    )


@pytest.mark.parametrize(
    "book",
    [
        "nullif(pmod(xxhash64(id), 2000), 0)",
        "if(id % 10 = 0, id, 77)",
        "if(id % 10 = 0, id, NULL)",
    ],
    ids=["varied", "mostly equal", "mostly null"],
)
def test_with_rank_matches_window_rank_and_spreads_hot_key(spark, book):
    df = create_skewed_df(spark, book)
    window = Window.partitionBy("user_id")
    ranked_df = with_rank(df, "book_id", by="user_id")
    expected_df = df.select(
        "*", F.rank().over(window.orderBy("book_id")) - 1, F.count("*").over(window)
    )
    assert_same_rows(ranked_df, expected_df)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}):
        assert max_hot_rows_per_task(ranked_df) < HOT_ROWS / 2


def test_global_rank_orders_by_struct_key(spark):
    df = spark.range(1_000).selectExpr(
        "id", "struct(id div 7 AS file, id % 7 AS entry) AS key"
    )
    ranked_df = with_rank(df, "key").drop("key")
    assert_same_rows(ranked_df, [(i, i, 1_000) for i in range(1_000)])


def test_global_rank_shuffles_rows_once(spark):
    df = spark.range(20_000).select(
        "id", F.array(*map(F.rand, range(20))).alias("noise")
    )
    with settings(spark, {"spark.nextshelf.hot_key_rows": 2_000}):
        shuffle_size = shuffled_bytes(
            spark, lambda: materialize(with_rank(materialize(df), "id"))
        )
    assert 0 < shuffle_size < 1.5 * 20_000 * 160
