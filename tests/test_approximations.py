"""Verify that approximate jobs stay within their documented error bounds."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from nextshelf.functions.vectors import is_nonzero
from nextshelf.operators import shortlists
from nextshelf.operators.top_k import COSINE, NEGATIVE_DISTANCE
from nextshelf.plans import profiling
from tests.brute_force import Model
from tests.helpers import (
    sorted_rows,
    settings,
    shuffled_bytes,
    sql,
    stored,
    write_tables,
)


def load_stored_model(data_dir):
    factors = (
        stored(f"{data_dir}/{side}_factors.parquet") for side in ("user", "book")
    )
    return Model(*map(dict, factors))


def recall(model, result, decimals=None):
    """Validate the length, order and scores of each top-10 list and return recall@10."""
    recs_by_user = defaultdict(dict)
    for user, rank, book, score in sorted_rows(result):
        recs_by_user[user][rank] = (book, score)
    assert set(recs_by_user) == set(model.users)
    hits = 0
    for user, recs in recs_by_user.items():
        books, actual = zip(*(recs[rank] for rank in range(1, 11)))
        assert len(set(books)) == len(recs)
        scores = model.matrix @ model.users[user]
        assert np.allclose(
            actual, scores[model.book_ids.searchsorted(books)], rtol=0, atol=1e-12
        )
        keys = list(
            zip(-np.round(actual, decimals) if decimals else -np.array(actual), books)
        )
        assert keys == sorted(keys)
        if decimals:
            assert user not in books
            scores = scores[model.book_ids != user]
        hits += np.sum(actual >= np.partition(scores, -10)[-10] - 1e-9)
    return hits / (10 * len(recs_by_user))


@pytest.fixture(params=["typical", "formless", "odd"])
def vectors_dir(request, spark, large_dir, odd_dir, tmp_path, monkeypatch):
    if request.param == "typical":
        yield large_dir
    elif request.param == "odd":
        monkeypatch.setattr(shortlists, "CALIBRATION_QUERIES", 20)
        monkeypatch.setattr(shortlists, "MAX_WAYS", 4)
        monkeypatch.setattr(shortlists, "QUERIES_PER_CELL", 10)
        yield odd_dir
    else:
        noise = list(
            enumerate(np.random.default_rng(1).normal(size=(3_000, 20)).tolist())
        )
        small_tiles = {
            "spark.nextshelf.shard_vectors": 700,
            "spark.nextshelf.block_vectors": 300,
        }
        with settings(spark, small_tiles):
            yield write_tables(tmp_path, user_factors=noise, book_factors=noise)


def test_scored_fraction_decreases_with_catalogue_size(spark, large_dir):
    books = spark.read.parquet(f"{large_dir}/book_factors.parquet").filter(
        is_nonzero("features")
    )

    def get_scored_fraction(books):
        candidates = books.toDF("other_id", "features")
        queries, items, _, _ = shortlists.shortlists(
            books, candidates, 10, COSINE, 0.96, 1
        )
        query_counts = (
            queries.groupBy("cell", "lists").count().toDF("cell", "own", "asking")
        )
        scored = items.join(query_counts, "cell").filter("(lists & own) != 0")
        return scored.agg({"asking": "sum"}).first()[0] / books.count() ** 2

    assert (
        get_scored_fraction(books)
        < get_scored_fraction(books.filter("xxhash64(book_id) % 6 = 0")) / 2
    )


def test_bundling_reduces_item_replication_for_same_shortlists(
    spark, large_dir, monkeypatch
):
    monkeypatch.setattr(shortlists, "QUERIES_PER_CELL", 100)
    books = spark.read.parquet(f"{large_dir}/book_factors.parquet").filter(
        is_nonzero("features")
    )
    candidates = books.toDF("other_id", "features")

    def count_rows_and_entries():
        items = shortlists.shortlists(books, candidates, 10, COSINE, 0.96, 1)[1]
        return items.selectExpr("count(*)", "sum(bit_count(lists))").first()

    row_count, entry_count = count_rows_and_entries()
    monkeypatch.setattr(shortlists, "MAX_BUNDLE_CELLS", 1)
    assert count_rows_and_entries() == (entry_count, entry_count)
    assert row_count < entry_count / 2


def test_shared_item_replicas_reduce_shuffle_with_same_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shortlists, "QUERIES_PER_CELL", 5)
    noise = enumerate(np.random.default_rng(1).normal(size=(3_000, 20)).tolist())
    books = spark.read.parquet(
        f"{write_tables(tmp_path, book_factors=noise)}/book_factors.parquet"
    )
    search_args = books, books.toDF("other_id", "features"), 5, NEGATIVE_DISTANCE
    *cells, bundles = shortlists.shortlists(*search_args, 0.96, 1)
    results = []

    def measure_shuffle_bytes(bundles):
        monkeypatch.setattr(shortlists, "shortlists", lambda *_: (*cells, bundles))
        top_k_df = shortlists.approximate_top_k(*search_args)
        return shuffled_bytes(spark, lambda: results.append(top_k_df.collect()))

    assert (
        0
        < measure_shuffle_bytes(bundles)
        < measure_shuffle_bytes(replace(bundles, copies=0)) / 2
    )
    assert sorted(results[0]) == sorted(results[1]) and len(results[0]) == 15_000


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_genre_audience(spark, data_dir):
    exact = sql(
        data_dir,
        """SELECT genre, count(*), count(DISTINCT user_id), count(DISTINCT book_id)
        FROM interactions JOIN (SELECT DISTINCT * FROM book_genres) USING (book_id)
        WHERE is_read = 1 AND user_id IS NOT NULL AND genre IS NOT NULL GROUP BY genre""",
    )
    actual = sorted_rows(profiling.approx_genre_audience(spark, data_dir))
    for row, expected in zip(actual, sorted_rows(exact), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05)


def test_activity_quantiles(spark, data_dir):
    rows = sql(
        data_dir,
        "FROM interactions WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0",
    )
    actual = profiling.approx_activity_quantiles(spark, data_dir).collect()
    assert len(actual) == 14
    for side in ("user", "book"):
        counts = np.array(
            list(Counter(rows[f"{side}_id"].drop_null().to_pylist()).values())
        )
        for _, percentile, id_count, activity in (
            row for row in actual if row.side == side
        ):
            assert id_count == len(counts)
            assert activity in counts
            assert (counts < activity).sum() <= (
                percentile / 100 + 0.001
            ) * id_count + 1
            assert (counts <= activity).sum() >= (
                percentile / 100 - 0.001
            ) * id_count - 1
            assert percentile < 100 or activity == counts.max()
