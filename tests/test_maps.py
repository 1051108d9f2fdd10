import json
from collections import Counter, defaultdict
from contextlib import closing

import numpy as np
import pytest
from pytest import approx

from nextshelf.operators import layout
from nextshelf.operators.patches import PatchGraph, PatchPartitioning
from nextshelf.plans import maps
from nextshelf.sources.storage import materialize
from nextshelf.statements import sql_statements
from tests.brute_force import shared_neighbour_count
from tests.helpers import (
    assert_same_rows,
    read_report,
    sorted_rows,
    settings,
    shuffled_bytes,
    sql,
    stored,
    within_binomial_tolerance,
    write_tables,
)


def run_job_sql(data_dir, job):
    return sorted_rows(sql(data_dir, sql_statements()[job]))


def genres_by_book(data_dir):
    genres = defaultdict(set)
    for book, genre in stored(f"{data_dir}/book_genres.parquet"):
        genres[book] |= {genre} - {None}
    return genres


def test_sampled_map_preserves_neighbours_and_is_deterministic(spark, medium_dir):
    points = sorted_rows(maps.book_map(spark, medium_dir))
    entries = {row[:3]: row[3] for row in run_job_sql(medium_dir, "load_factor_files")}
    assert sorted(row[0] for row in points) == list(range(1, 1_001))
    first_draws = {row[1:4]: row[4:] for row in sorted(points, reverse=True)}
    count = len(entries)
    assert abs(len(first_draws) - count * (1 - (1 - 1 / count) ** 1_000)) <= 50
    vectors = [entries[entry] for entry in first_draws]
    assert shared_neighbour_count(vectors, list(first_draws.values())) >= 3
    with settings(
        spark, {"spark.nextshelf.hot_key_rows": 50, "spark.sql.shuffle.partitions": 3}
    ):
        assert_same_rows(maps.book_map(spark, medium_dir), points)


@pytest.mark.parametrize("draws", [1, 50, 2_001])
def test_map_handles_file_with_two_low_dimensional_vectors(spark, tmp_path, draws):
    path = tmp_path / "features.json"
    path.write_text(json.dumps([[7, [0.5, 1.25]], [9, [2.0, -1.0]]]))
    points = maps.draw_book_map(spark, path, draws, size=2).collect()
    assert len(points) == draws
    assert np.isfinite([(point.x, point.y) for point in points]).all()


def test_genre_map_matches_pca_projection(spark, odd_dir):
    entries = run_job_sql(odd_dir, "load_factor_files")
    genres = run_job_sql(odd_dir, "load_genre_files")
    vectors = np.array([entry[3] for entry in entries])
    centred = vectors - vectors.mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs)) for axis in np.linalg.svd(centred).Vh[:2]
    ]
    expected = [
        (file_id, entry_no, genre, book, *coords)
        for (file_id, entry_no, book, _), coords in zip(
            entries, np.inner(centred, axes).tolist()
        )
        for genre, tagged_book, _, _ in genres
        if tagged_book == book
    ]
    assert_same_rows(maps.book_map_by_genre(spark, odd_dir), expected)


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_whole_catalogue_map_preserves_neighbours(spark, request, size):
    data_dir = request.getfixturevalue(size)
    books = dict(stored(f"{data_dir}/book_factors.parquet"))
    points = sorted_rows(maps.book_map_whole_catalogue(spark, data_dir))
    assert sorted(row[0] for row in points) == sorted(books)
    assert (
        shared_neighbour_count(
            [books[row[0]] for row in points], [row[1:] for row in points]
        )
        >= 3
    )


def test_multi_patch_tsne_respects_perplexity_and_is_deterministic(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(layout, "PATCH_POINTS", 40)
    books = spark.read.parquet(f"{small_dir}/book_factors.parquet")

    def compute_layout(perplexity):
        return sorted_rows(layout.tsne_layout(books, perplexity, boosts=[4, 1]))

    low_perplexity_layout = compute_layout(3)
    assert compute_layout(20) != low_perplexity_layout
    with settings(
        spark, {"spark.nextshelf.hot_key_rows": 50, "spark.sql.shuffle.partitions": 3}
    ):
        assert compute_layout(3) == low_perplexity_layout


def test_tsne_stage_has_bounded_shuffle_bytes_per_edge(spark, monkeypatch):
    monkeypatch.setattr(layout, "PATCH_POINTS", 200)
    vectors = np.random.default_rng(0).normal(size=(4_000, 1, 6)).tolist()
    points = materialize(spark.createDataFrame(vectors, "features array<float>"))

    def measure_shuffle_bytes(stages):
        return shuffled_bytes(
            spark, lambda: layout.tsne_layout(points, 8, boosts=[1] * stages)
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            0
            < measure_shuffle_bytes(2) - measure_shuffle_bytes(1)
            < 16 * (2 * 24 * len(vectors))
        )


def test_each_patch_receives_its_edges_with_endpoint_coordinates(spark):
    rng = np.random.default_rng(1)
    slots = dict(zip(range(-25, 25), rng.permutation(50).tolist()))
    pairs = [(src, dst) for src in slots for dst in (7, int(rng.integers(-25, 25)))]
    edges = [
        (*edge, n / 4) for n, pair in enumerate(pairs) for edge in (pair, pair[::-1])
    ]
    positions = [(point, point / 3, point / 7, slot) for point, slot in slots.items()]

    def tag_edges_with_patch(patch_points, edges):
        patch = np.full(len(edges), patch_points["seat"].to_numpy().min())
        return {"patch": patch, **{name: edges[name] for name in edges.column_names}}

    edges_df = spark.createDataFrame(edges, "point bigint, other bigint, weight double")
    points_df = spark.createDataFrame(
        positions, "point bigint, x double, y double, seat bigint"
    )
    schema = (
        "patch bigint, point bigint, other bigint, weight double, x double, y double"
    )
    with closing(
        PatchGraph(edges_df, PatchPartitioning(50, patches=7, regions=3))
    ) as graph:
        assert_same_rows(
            graph.map_patches(points_df, tag_edges_with_patch, schema),
            [
                (slots[src] // 8 * 8, src, slots[dst], w, dst / 3, dst / 7)
                for src, dst, w in edges
            ],
        )


def test_labelled_map_includes_every_entry_with_its_genres(spark, medium_dir, out):
    result = maps.genre_map_from_files(spark, medium_dir, out)
    points = {row[:3]: row[3:] for row in sorted_rows(result)}
    entries = {row[:3]: row[3] for row in run_job_sql(medium_dir, "load_factor_files")}
    genres = defaultdict(tuple)
    for genre, book, _, _ in sorted(run_job_sql(medium_dir, "load_genre_files")):
        genres[book] += (genre,)
    assert {key: row[0] for key, row in points.items()} == {
        key: genres[key[2]] for key in entries
    }
    assert (
        shared_neighbour_count(
            list(entries.values()), [points[key][1:] for key in entries]
        )
        >= 3
    )
    expected = [
        (*key, x, y, genre) for key, (names, x, y) in points.items() for genre in names
    ]
    assert_same_rows(stored(out / "points"), expected)


def test_genre_maps_accept_plain_json_files(spark, tmp_path):
    paths = tmp_path / "features.json", tmp_path / "genres.json"
    paths[0].write_text(json.dumps([[7, [0.0, 1.0]], [9, [4.0, 1.0]]]))
    paths[1].write_text(json.dumps({"poetry": [7], "crime": [7, 8]}))
    projected = maps.project_genre_map(spark, *paths, size=2).select(
        "genre", "book_id", "x", "y"
    )
    assert_same_rows(projected, [("crime", 7, -2.0, 0.0), ("poetry", 7, -2.0, 0.0)])
    embedded = maps.draw_genre_map(spark, *paths, size=2).filter("NOT isnan(x + y)")
    assert_same_rows(
        embedded.select("book_id", "genres"), [(7, ("crime", "poetry")), (9, ())]
    )


def test_density_grid_counts_map_points_per_cell(spark, odd_dir):
    points = sorted_rows(maps.book_map_whole_catalogue(spark, odd_dir))
    genres = genres_by_book(odd_dir)
    coords = np.array([point[1:] for point in points])
    cells = np.minimum(
        (coords - coords.min(axis=0)) / np.ptp(coords, axis=0) * 9, 8
    ).astype(int)
    books_by_cell = defaultdict(list)
    for point, cell in zip(points, cells.tolist()):
        books_by_cell[tuple(cell)].append(point[0])
    expected = []
    for cell, books in books_by_cell.items():
        genre_counts = Counter(
            sorted(genre for book in books for genre in genres[book])
        )
        expected.append(
            (*cell, len(books), *(genre_counts.most_common(1) or [(None, 0)])[0])
        )
    assert_same_rows(maps.book_map_density(spark, odd_dir, squares=9), expected)


def run_and_validate_clusters(spark, data_dir, out):
    """Return cluster rows after checking labels, distances and sizes against saved centroids."""
    rows = sorted_rows(maps.cluster_books(spark, data_dir, out))
    books = dict(stored(f"{data_dir}/book_factors.parquet"))
    cluster_ids, sizes, centroids = zip(*sorted(stored(out / "centres")))
    distances = {
        book: np.linalg.norm(np.array(centroids) - books[book], axis=1)
        for book in books
    }
    assert_same_rows(
        rows, [(b, int(d.argmin()), float(d.min())) for b, d in distances.items()]
    )
    assert Counter(row[1] for row in rows) == dict(zip(cluster_ids, sizes))
    return rows


def test_clustering_explains_variance_and_is_deterministic(spark, medium_dir, out):
    rows = run_and_validate_clusters(spark, medium_dir, out)
    vectors = np.array(stored(f"{medium_dir}/book_factors.parquet", "features"))
    assert {row[1] for row in rows} == set(range(10))
    assert (
        sum(row[2] ** 2 for row in rows)
        <= 0.6 * np.square(vectors - vectors.mean(0)).sum()
    )
    assert_same_rows(maps.cluster_books(spark, medium_dir), rows)


@pytest.mark.parametrize("distinct", [1, 4, 10])
def test_duplicate_vectors_produce_no_empty_clusters(spark, tmp_path, out, distinct):
    books = [(book, [0.1 * min(book, distinct - 1)] * 20) for book in range(300)]
    rows = run_and_validate_clusters(
        spark, write_tables(tmp_path, book_factors=books), out
    )
    assert {row[1] for row in rows} == set(range(distinct))


def test_genre_prediction_beats_majority_class_baseline(spark, medium_dir, out):
    rows = maps.predict_book_genre(spark, medium_dir, out).collect()
    genres = genres_by_book(medium_dir)
    for row in rows:
        labels = genres[row.book_id]
        assert row.label_count == len(labels)
        assert row.is_correct == (row.predicted_genre in labels if labels else None)
    held_out = [row for row in rows if row.is_holdout]
    assert within_binomial_tolerance(
        len(held_out), sum(row.label_count > 0 for row in rows), 0.2
    )
    train_counts = Counter(
        genre for row in rows if not row.is_holdout for genre in genres[row.book_id]
    )
    ((top_genre, _),) = train_counts.most_common(1)
    (report,) = read_report(out)["metrics"]
    assert report["accuracy"] == approx(np.mean([row.is_correct for row in held_out]))
    assert report["baseline"] == approx(
        np.mean([top_genre in genres[r.book_id] for r in held_out])
    )
    assert report["accuracy"] >= report["baseline"] + 0.2


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    before = maps.predict_book_genre(spark, odd_dir)
    held_out = {row.book_id for row in before.filter("is_holdout").collect()}
    labels = stored(f"{odd_dir}/book_genres.parquet")
    relabelled_dir = write_tables(
        tmp_path,
        book_factors=stored(f"{odd_dir}/book_factors.parquet"),
        book_genres=[
            (book, "unseen" if book in held_out else genre) for book, genre in labels
        ],
    )
    after = maps.predict_book_genre(spark, relabelled_dir)
    assert held_out
    assert_same_rows(
        *(df.select("book_id", "predicted_genre") for df in (before, after))
    )
