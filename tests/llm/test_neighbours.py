import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from nextshelf.llm import jobs, neighbours
from nextshelf.llm.neighbours import IndexSettings, PartitionIndex
from nextshelf.llm.partition_router import build_balanced_partitions
from nextshelf.sources.tables import create_small_df
from tests.helpers import settings
from tests.llm.samples import with_conflicting_columns


def create_embeddings_df(spark, rows):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def collect_neighbours(result_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def brute_force_neighbours(rows, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    neighbours_by_query = {}
    for query_index in np.flatnonzero(ids % 20 == 0):
        scores = np.cumsum(matrix * matrix[query_index], axis=1)[:, -1]
        top_k = [i for i in np.lexsort([ids, -scores]) if i != query_index][:k]
        neighbours_by_query[ids[query_index]] = list(zip(ids[top_k], scores[top_k]))
    return neighbours_by_query


def recall(actual, expected):
    return np.mean(
        [
            hit in actual[query_id]
            for query_id, top_k in expected.items()
            for hit in top_k
        ]
    )


def test_partitions_are_balanced_with_low_edge_cut():
    rng = np.random.default_rng(1)
    points = (
        np.repeat(rng.normal(size=(8, 16)), 50, axis=0) + rng.normal(size=(400, 16)) / 3
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    knn_graph = np.argsort(-points @ points.T, axis=1)[:, :8]
    partition_ids = build_balanced_partitions(points, knn_graph, 8)
    assert np.bincount(partition_ids).max() <= 53
    assert (partition_ids[knn_graph] != partition_ids[:, None]).mean() < 0.15


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 24))[rng.integers(60, size=4_000)]
    rows = list(enumerate((points + rng.normal(size=points.shape) / 3).tolist()))
    vectors_df = create_embeddings_df(spark, rows)
    index = PartitionIndex.build(
        vectors_df, IndexSettings(sample_rows=1_500, trial_queries=60)
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.sizes.sum() == len(rows)
    assert index.recall_curve(queries_df, 10)[len(index.sizes) // 5] > 0.9
    assert (
        recall(
            collect_neighbours(index.search(queries_df, 10)),
            brute_force_neighbours(rows, 10),
        )
        >= 0.9
    )


def test_probing_all_partitions_is_exact_with_hot_vector_and_small_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MERGE_WAYS", 4)
    points = (
        np.random.default_rng(3).normal(size=(450, 7))
        * np.geomspace(0.1, 10, 450)[:, None]
    )
    points[::3] = points[300]
    rows = list(enumerate(points.tolist(), -200))
    vectors_df = create_embeddings_df(spark, rows)
    with settings(spark, {"spark.nextshelf.shard_vectors": 15}):
        queries_df = vectors_df.filter("vec_id % 20 = 0")
        result_df = PartitionIndex.build(vectors_df).search(queries_df, 5, probes=99)
        assert collect_neighbours(result_df) == brute_force_neighbours(rows, 5)


def test_drops_excess_duplicate_vectors_before_shuffle(spark):
    rows = [(i, [1.0, 0.0] if i < 500 else [1.0, float(i)]) for i in range(510)]
    candidates_df = neighbours._limit_duplicate_vectors(
        PartitionIndex.build(create_embeddings_df(spark, rows)).vectors, 3
    )
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
    assert sorted(row.vec_id for row in candidates_df.collect()) == [
        0,
        1,
        2,
        *range(500, 510),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 2.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 2.0]),
        (40, [3.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid_rows, *valid_rows[:2], (3, [5.0, 5.0]), (None, [9.0, 9.0])]
    rows += [(60 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    vectors_df = with_conflicting_columns(create_embeddings_df(spark, rows))
    index = PartitionIndex.build(vectors_df)
    result_df = index.search(vectors_df.filter("vec_id % 20 = 0"), 20)
    assert collect_neighbours(result_df) == brute_force_neighbours(valid_rows, 20)
    assert index.search(vectors_df.filter("false"), 20).collect() == []


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    vectors_df = create_embeddings_df(spark, rows)
    result_df = PartitionIndex.build(vectors_df).search(vectors_df, 3)
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_job_meets_recall_target_with_k_neighbours_per_query(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet")
    expected = brute_force_neighbours(
        list(zip(*table.select([0, 1]).to_pydict().values())), 20
    )
    actual = collect_neighbours(jobs.nearest_vectors(spark, large_dir))
    assert actual.keys() == expected.keys() and set(map(len, actual.values())) == {20}
    assert recall(actual, expected) >= 0.9
