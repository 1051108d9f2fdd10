"""Tests for exact top-k and AUC, using vectors that stress the float32 candidate filter."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextshelf.functions.arrays import to_lists
from nextshelf.functions.screening import CandidateFilter
from nextshelf.operators import metrics
from nextshelf.operators import top_k as top_k_module
from nextshelf.operators.factor_model import FactorModel
from nextshelf.operators.shells import ShellIndex
from nextshelf.operators.tiles import TileGrid
from nextshelf.operators.top_k import (
    COSINE,
    DOT,
    NEGATIVE_DISTANCE,
    _TopKAccumulator,
    top_k,
)
from nextshelf.sources.storage import materialize
from tests.brute_force import Model, books_by_user
from tests.helpers import assert_same_rows
from tests.helpers import settings as session_settings

VECTOR_SIZE = 6


def coarse(rng, count):
    """Generate vectors with few distinct values and exact products, so that many scores tie."""
    return rng.integers(-1, 3, (count, VECTOR_SIZE)) / 2


def mostly_copies(rng, count):
    vectors = rng.normal(size=(count, VECTOR_SIZE))
    vectors[::3], vectors[1::9] = 3 * vectors[0], 0
    return vectors


VECTOR_GENERATORS = {
    "plain": lambda rng, count: rng.normal(size=(count, VECTOR_SIZE)),
    "coarse": coarse,
    "mostly copies": mostly_copies,
    "nearly equal": lambda rng, count: 1
    + rng.integers(0, 50, (count, VECTOR_SIZE)) * 2.0**-20,
    "uneven": lambda rng, count: rng.normal(size=(count, VECTOR_SIZE))
    * rng.lognormal(0, 4, (count, 1)),
}


def to_factor_model(spark, model):
    def create_factors_df(side, vectors):
        features = pa.array(list(vectors.values()), pa.list_(pa.float32()))
        return spark.createDataFrame(
            pa.table({f"{side}_id": list(vectors), "features": features})
        )

    return FactorModel(
        create_factors_df("user", model.users),
        create_factors_df("book", model.books),
        VECTOR_SIZE,
    )


def make_model_and_shelves(kind, users, books):
    """Build a model and exclusions: all books for user 0, nearly all for user 1, few for others."""
    rng = np.random.default_rng(3)
    ids = (rng.permutation(books) * 2**33 - 5).tolist()
    user_vectors, book_vectors = (
        np.float32(VECTOR_GENERATORS[kind](rng, n)) for n in (users, books)
    )
    user_vectors[-1] = 0
    pairs = [(0, book) for book in ids] + [(1, book) for book in ids[3:]]
    model = Model(dict(enumerate(user_vectors)), dict(zip(ids, book_vectors)))
    for user in range(2, users):
        pairs += [(user, book) for book in rng.choice(ids, 20).tolist()]
        pairs += [(user, book) for book, _ in model.best(user, 12)[::3]]
    return model, pairs


def create_pairs_df(spark, pairs):
    return spark.createDataFrame(pa.table(list(zip(*pairs)), ["user_id", "book_id"]))


@pytest.fixture(autouse=True)
def two_shards(spark):
    with session_settings(spark, {"spark.nextshelf.shard_vectors": 6_000}):
        yield


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(list(VECTOR_GENERATORS)),
    st.integers(1, 400),
    st.integers(1, 30),
    st.integers(0, 999),
)
def test_candidate_filter_retains_exact_top_k(kind, books, k, seed):
    rng = np.random.default_rng(seed)
    queries = VECTOR_GENERATORS[kind](rng, 9)
    items = VECTOR_GENERATORS[kind](rng, books)
    scores = (queries[:, None] * items).sum(axis=2)
    excluded = rng.random(scores.shape) < rng.choice(
        [0, 0.1, 0.99, 1], (len(queries), 1)
    )

    def select_top_k(rows, columns):
        order = np.lexsort((columns, -scores[rows, columns]))
        return np.concatenate(
            [order[rows[order] == row][:k] for row in range(len(queries))]
        )

    candidates = CandidateFilter(items).contenders(
        queries, k, excluded.nonzero(), select_top_k
    )
    allowed = (~excluded).nonzero()
    expected = {(allowed[0][i], allowed[1][i]) for i in select_top_k(*allowed)}
    assert expected <= set(zip(*candidates)) <= set(zip(*allowed))
    assert len(candidates[0]) <= 2 * k * len(queries)


@pytest.mark.parametrize("kind", VECTOR_GENERATORS)
def test_recommendations_are_exact_for_any_number_of_exclusions(spark, kind):
    model, pairs = make_model_and_shelves(kind, users=40, books=10_000)
    recommendations = to_factor_model(spark, model).recommend(
        10, create_pairs_df(spark, pairs)
    )
    assert_same_rows(recommendations, model.lists(10, pairs))


def test_prunes_shards_that_cannot_reach_top_k(spark, monkeypatch):
    inner_tiles = ShellIndex.inner_tiles
    planned_tiles = []

    def spy(*args):
        planned_tiles.append(inner_tiles(*args))
        return planned_tiles[-1]

    monkeypatch.setattr(ShellIndex, "inner_tiles", spy)
    model, _ = make_model_and_shelves("plain", users=100, books=10_000)
    del model.users[99]
    with session_settings(spark, {"spark.nextshelf.shard_vectors": 500}):
        assert_same_rows(to_factor_model(spark, model).recommend(10), model.lists(10))
    (tiles,) = planned_tiles
    assert 0 < tiles.queries.count() < 100 * 19 / 4
    assert tiles.items.select("book_id").distinct().count() < 10_000 / 3


def test_large_k_across_shards_needs_no_shuffle_after_scoring(spark, capsys):
    model, _ = make_model_and_shelves("coarse", users=30, books=3_000)
    with session_settings(spark, {"spark.nextshelf.shard_vectors": 700}):
        recommendations = to_factor_model(spark, model).recommend(500)
    recommendations.explain()
    plan_after_scoring = capsys.readouterr().out.split("InArrow")[0]
    assert "Exchange" not in plan_after_scoring
    assert_same_rows(recommendations, model.lists(500))


def test_small_k_limits_catalogue_replication(spark, monkeypatch):
    to_every_block = TileGrid.to_every_block
    replica_counts = []

    def spy(grid, *args):
        replica_counts.append(grid.blocks)
        return to_every_block(grid, *args)

    monkeypatch.setattr(TileGrid, "to_every_block", spy)
    vectors = dict(
        enumerate(np.float32(np.random.default_rng(1).normal(size=(512, VECTOR_SIZE))))
    )
    model = to_factor_model(spark, Model(vectors, vectors))
    with session_settings(spark, {"spark.nextshelf.block_vectors": 2}):
        actual = top_k(model.users, model.books, 1, COSINE).drop("score")
    assert_same_rows(actual, [(book, 1, book) for book in vectors])
    assert replica_counts == [8]


def test_accumulator_peak_memory_is_bounded_for_queries():
    ids = np.arange(100_000)
    features = np.random.default_rng(2).random((100_000, 20), np.float32)
    vectors = pa.table({"query": ids, "item": ids, "features": to_lists(features)})
    tracemalloc.start()
    try:
        _TopKAccumulator(vectors, 11, COSINE)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * features.nbytes


def test_accumulator_peak_memory_is_bounded_for_large_k():
    ids = np.arange(8_192)
    features = np.random.default_rng(2).normal(size=(8_192, VECTOR_SIZE))
    vectors = pa.table({"query": ids, "item": ids, "features": to_lists(features)})
    tracemalloc.start()
    try:
        accumulator = _TopKAccumulator(vectors, 100, DOT)
        accumulator.offer(vectors[:150], vectors[:0])
        batch_sizes = [len(batch) for batch in accumulator.batches()]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(batch_sizes) == 819_200 and max(batch_sizes) == 25_600
    assert peak < 30 * sum(batch_sizes)


def test_accumulator_peak_memory_is_bounded_for_shard():
    ids = np.arange(100_000)
    features = np.random.default_rng(2).random((100_000, 20), np.float32)
    vectors = pa.table({"query": ids, "item": ids, "features": to_lists(features)})
    accumulator = _TopKAccumulator(vectors[:8], 10, DOT)
    tracemalloc.start()
    try:
        accumulator.offer(vectors, vectors[:0])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = np.argsort(-np.float64(features[:8]) @ features.T)[:, :10]
    assert next(accumulator.batches())["item"].to_pylist() == expected.ravel().tolist()
    assert peak < 5 * features.nbytes


@pytest.mark.parametrize("shard", [100, 1_000])
def test_handles_dirty_exclusions_with_limited_catalogue_replication(
    spark, monkeypatch, shard
):
    to_every_block = TileGrid.to_every_block
    replica_counts = []

    def spy(grid, *args):
        replica_counts.append(grid.blocks)
        return to_every_block(grid, *args)

    monkeypatch.setattr(TileGrid, "to_every_block", spy)
    model, pairs = make_model_and_shelves("coarse", users=60, books=300)
    book = pairs[0][1]
    dirty_df = create_pairs_df(
        spark, [*pairs, *pairs[::2], (None, book), (99, book), (3, None), (3, 1)]
    )
    limits = {
        "spark.nextshelf.shard_vectors": shard,
        "spark.nextshelf.block_vectors": 1,
    }
    with session_settings(spark, limits):
        assert_same_rows(
            to_factor_model(spark, model).recommend(10, dirty_df),
            model.lists(10, pairs),
        )
    assert replica_counts == [8]


@pytest.mark.parametrize("kind", ["plain", "coarse"])
def test_large_exclusion_sets_are_partitioned_only_once(spark, monkeypatch, kind):
    monkeypatch.setattr(
        ShellIndex, "inner_tiles", lambda *_: pytest.fail("shelves were dealt anew")
    )
    model, pairs = make_model_and_shelves(kind, users=60, books=150)
    dirty_df = create_pairs_df(
        spark, [*pairs, *pairs[::2], (None, pairs[0][1]), (99, pairs[0][1]), (3, 1)]
    )
    with session_settings(spark, {"spark.nextshelf.shard_vectors": 40}):
        assert_same_rows(
            to_factor_model(spark, model).recommend(10, dirty_df),
            model.lists(10, pairs),
        )


@pytest.mark.parametrize("kind", ["plain", "coarse"])
def test_tasks_receive_exclusions_only_for_users_with_exhausted_candidates(
    spark, monkeypatch, kind
):
    best_of_shells = top_k_module._best_of_shells
    users_with_exclusions = set()

    def spy(queries, items, exclude, **kwargs):
        if exclude is not None:
            users_with_exclusions.update(row.user_id for row in exclude.collect())
        return best_of_shells(queries, items, exclude, **kwargs)

    monkeypatch.setattr(top_k_module, "_best_of_shells", spy)
    model, pairs = make_model_and_shelves(kind, users=40, books=600)
    pairs = [pair for pair in pairs if pair[0] not in (10, 11)]
    pairs += [(user, book) for user in (10, 11) for book, _ in model.best(user, user)]
    dirty_df = create_pairs_df(
        spark, [*pairs, *pairs[::2], (None, pairs[0][1]), (99, 1), (3, None)]
    )
    limits = {"spark.nextshelf.shard_vectors": 200, "spark.nextshelf.task_rows": 1_000}
    with session_settings(spark, limits):
        assert_same_rows(
            to_factor_model(spark, model).recommend(10, dirty_df),
            model.lists(10, pairs),
        )
    assert users_with_exclusions == {0, 1, 11}


def test_finds_nearest_neighbours_across_shards(spark):
    model, _ = make_model_and_shelves("coarse", users=20, books=1_000)
    factor_model = to_factor_model(spark, model)
    with session_settings(spark, {"spark.nextshelf.shard_vectors": 100}):
        actual = top_k(
            factor_model.users, factor_model.books, 5, NEGATIVE_DISTANCE
        ).drop("score")
    expected = []
    for user, query in model.users.items():
        sq_dists = sorted(
            (np.square(query - item).sum(), id_) for id_, item in model.books.items()
        )
        expected += [
            (user, rank, book) for rank, (_, book) in enumerate(sq_dists[:5], 1)
        ]
    assert_same_rows(actual, expected)


def test_duplicate_vectors_break_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(0).normal(size=(7, 20))
    books = {book: vectors[book % 7] for book in range(63)}
    model = to_factor_model(spark, Model(dict(enumerate(vectors)), books))
    actual = top_k(model.users, model.books, 2, COSINE).drop("score")
    assert_same_rows(actual, [(book % 7, book // 7 + 1, book) for book in range(14)])


def test_cosine_scores_equal_to_six_decimals_are_tied(spark):
    books = {9: [1, 0.0001], 5: [1, 0.0005], 7: [2, 0], 1: [1, 0.01]}
    model = to_factor_model(spark, Model({0: [1, 0]}, books))
    actual = top_k(model.users, model.books, 4, COSINE).orderBy("place")
    assert [row.book_id for row in actual.collect()] == [5, 7, 9, 1]


def random_model(spark, users, books):
    def generate_factors(id_col, count, seed):
        vector = F.array(*[F.randn(seed + 100 * dim) for dim in range(VECTOR_SIZE)])
        return materialize(
            spark.range(count).toDF(id_col).withColumn("features", vector)
        )

    return FactorModel(
        generate_factors("user_id", users, 0),
        generate_factors("book_id", books, 50),
        VECTOR_SIZE,
    )


def test_pair_ranks_match_full_recommendations(spark, any_limits):
    model = random_model(spark, users=40, books=100)
    join_keys = ["user_id", "book_id"]
    rows = [
        (user, (7 * step + user) % 110) for user in range(1, 42) for step in range(user)
    ]
    rows += [(3, None), (None, 3), (0, None), *rows[:20]]
    pairs = spark.createDataFrame(rows, "user_id bigint, book_id bigint")
    assert_same_rows(
        top_k_module.with_top_k_rank(pairs, model.users, model.books, 25),
        pairs.join(model.recommend(25).drop("score"), join_keys, "left"),
    )


def test_predict_uses_hash_join_to_avoid_sorting_vectors(spark, tight_limits, capsys):
    pairs = spark.range(500).selectExpr("id % 40 AS user_id", "id % 100 AS book_id")
    random_model(spark, users=40, books=100).predict(
        pairs, keep_unscored=True
    ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [book_id" in plan and "Sort [book_id" not in plan


def test_ranking_metrics_match_hand_computed_values(spark):
    relevant = spark.createDataFrame(
        [("val", 1, 2), ("val", 1, None), ("val", 2, 1), ("val", 3, 3)],
        "split string, user_id int, place int",
    )
    gain = 1 / np.log2(3)
    assert_same_rows(
        metrics.compute_ranking_metrics(relevant, ["val", "test"], [2]),
        [
            ("val", 2, 3, 1.25 / 3, 1 / 3, 0.5, float(gain / (1 + gain) + 1) / 3),
            ("test", 2, 0, None, None, None, None),
        ],
    )
