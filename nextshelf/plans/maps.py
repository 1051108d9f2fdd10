"""Exploratory analysis of book vectors: 2D embeddings, clustering and genre separability."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextshelf.functions.draws import uniform
from nextshelf.operators.centres import k_means
from nextshelf.operators.factor_model import StoredVectors
from nextshelf.operators.genres import compute_genre_centres, predict_genres
from nextshelf.operators.layout import (
    EXAGGERATION_SCHEDULE,
    sample_with_replacement,
    tsne_layout,
    with_grid_square,
)
from nextshelf.operators.moments import with_principal_coordinates
from nextshelf.operators.shortlists import approximate_top_k
from nextshelf.operators.skew import HotKeys, lookup
from nextshelf.operators.top_k import NEGATIVE_DISTANCE, top_k
from nextshelf.plans.ingest import import_factors, import_genres
from nextshelf.session import run_concurrently
from nextshelf.sources.reports import report_rows, write_report
from nextshelf.sources.storage import Location, materialize, run_folder
from nextshelf.sources.tables import (
    VECTOR_SIZE,
    read_memberships,
    create_small_df,
    table_path,
)

MAP_LEARNING_RATE = 50


def draw_book_map(
    spark: SparkSession,
    path: str,
    draws: int = 1000,
    out: str | None = None,
    seed: int = 42,
    size: int = VECTOR_SIZE,
    archived: bool = False,
) -> DataFrame:
    """Sample book vectors with replacement from JSON files and embed them with t-SNE.

    The perplexity is the square root of ``draws``. Writes ``points`` for plotting, and invalid
    files and entries to ``factors/quarantine``. Set ``archived`` if ``path`` is an archive table.
    """
    folder = run_folder(spark, out, "book-map", [path], draws=draws, seed=seed)
    factors = import_factors(spark, path, (folder / "factors").path, size, archived)
    sampled = sample_with_replacement(factors, ["file_id", "entry_no"], draws, seed)
    points = tsne_layout(materialize(sampled), math.isqrt(draws), MAP_LEARNING_RATE)
    return (folder / "points").write(points.drop("features"))


def book_map(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Embed a sample of 1,000 book vectors from the archived JSON files with t-SNE."""
    return draw_book_map(
        spark, table_path(data_dir, "factor_files"), out=out, archived=True
    )


def project_genre_map(
    spark: SparkSession,
    factor_path: str,
    genre_path: str,
    out: str | None = None,
    size: int = VECTOR_SIZE,
    archived: bool = False,
) -> DataFrame:
    """Project book vectors from JSON files with PCA, returning one row per entry and genre.

    Set ``archived`` if the paths are archive tables.
    """
    folder = run_folder(spark, out, "genre-map", [factor_path, genre_path], size=size)
    factors, genres = _import_factors_and_genres(
        folder, factor_path, genre_path, size, archived
    )
    points = with_principal_coordinates(factors, size).drop("features")
    labelled = lookup(points, genres, HotKeys(factors, "book_id"))
    columns = ["file_id", "entry_no", "genre", "book_id", "x", "y"]
    return (folder / "points").write(labelled.select(columns))


def book_map_by_genre(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Project each archived book vector onto two principal components, with one row per genre."""
    return project_genre_map(spark, *_archive_paths(data_dir), out, archived=True)


def draw_genre_map(
    spark: SparkSession,
    factor_path: str,
    genre_path: str,
    out: str | None = None,
    size: int = VECTOR_SIZE,
    archived: bool = False,
) -> DataFrame:
    """Embed all book vectors from JSON files with t-SNE and attach each book's list of genres.

    Writes ``points`` with one row per entry and genre for plotting, and invalid input to
    ``factors/quarantine`` and ``genres/quarantine``. Set ``archived`` if the paths are archive
    tables.
    """
    folder = run_folder(
        spark, out, "labelled-map", [factor_path, genre_path], size=size
    )
    factors, genres = _import_factors_and_genres(
        folder, factor_path, genre_path, size, archived
    )
    genre_lists = genres.groupBy("book_id").agg(
        F.sort_array(F.collect_list("genre")).alias("genres")
    )

    def compute_layout() -> DataFrame:
        labelled = lookup(
            _catalogue_layout(factors), genre_lists, HotKeys(factors, "book_id"), "left"
        )
        genres_expr = "nvl(genres, array()) AS genres"
        return labelled.selectExpr(
            "file_id", "entry_no", "book_id", genres_expr, "x", "y"
        )

    layout = (folder / "entries").read_or_write(compute_layout)
    (folder / "points").write(
        layout.withColumn("genre", F.explode("genres")).drop("genres")
    )
    return layout


def genre_map_from_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Embed every archived book vector with t-SNE and attach the book's list of genres."""
    return draw_genre_map(spark, *_archive_paths(data_dir), out, archived=True)


def _archive_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in ("factor_files", "genre_files")]


def _import_factors_and_genres(
    folder: Location, factor_path: str, genre_path: str, size: int, archived: bool
) -> list[DataFrame]:
    spark = folder.spark
    return run_concurrently(
        spark,
        [
            lambda: import_factors(
                spark, factor_path, (folder / "factors").path, size, archived
            ),
            lambda: import_genres(
                spark, genre_path, (folder / "genres").path, archived
            ),
        ],
    )


def _catalogue_layout(books: DataFrame) -> DataFrame:
    """Run t-SNE with few neighbours and extra iterations to preserve local structure at scale."""
    exaggeration_schedule = [*EXAGGERATION_SCHEDULE, *[1] * len(EXAGGERATION_SCHEDULE)]
    return tsne_layout(
        books, 10, neighbours=12, boosts=exaggeration_schedule, search=approximate_top_k
    )


def book_map_whole_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D t-SNE coordinates for every book in the stored model."""
    return _catalogue_layout(StoredVectors.of(spark, data_dir, "book").vectors).drop(
        "features"
    )


def book_map_density(
    spark: SparkSession, data_dir: str, squares: int = 64
) -> DataFrame:
    """Bin the full catalogue embedding into a grid that can be plotted at any catalogue size.

    Returns one row per non-empty cell of a ``squares`` by ``squares`` grid, with its book count
    and most frequent genre.
    """
    points = materialize(book_map_whole_catalogue(spark, data_dir))
    books = with_grid_square(points, squares)
    cell_keys = ["square_x", "square_y"]
    by_cell_and_genre = books.join(
        read_memberships(spark, data_dir), "book_id"
    ).groupBy(*cell_keys, "genre")
    rank_window = Window.partitionBy(cell_keys).orderBy(F.desc("count"), "genre")
    top_genres = (
        by_cell_and_genre.count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .selectExpr(*cell_keys, "genre AS top_genre", "count AS top_genre_books")
    )
    book_counts = books.groupBy(cell_keys).agg(F.count("*").alias("book_count"))
    return book_counts.join(top_genres, cell_keys, "left").fillna(
        {"top_genre_books": 0}
    )


def cluster_books(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    clusters: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster all book vectors with k-means and write the centroids and sizes to ``centres``."""
    stored = StoredVectors.of(spark, data_dir, "book")
    folder = run_folder(
        spark, out, "clusters", [stored.path], clusters=clusters, seed=seed
    )
    centroids, assignments = k_means(stored.vectors, clusters, seed)
    summary = (
        {
            "cluster_id": cluster_id,
            "book_count": count,
            "centre": centroids[cluster_id].tolist(),
        }
        for cluster_id, count in assignments.groupBy("cluster_id").count().collect()
    )
    (folder / "centres").write(
        create_small_df(
            spark, summary, "cluster_id int, book_count bigint, centre array<double>"
        )
    )
    return assignments.drop("features")


def genre_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's spread and the distance from its centroid to the nearest other one."""
    books = StoredVectors.of(spark, data_dir, "book")
    labelled = read_memberships(spark, data_dir).join(books.vectors, "book_id")
    centroids = materialize(compute_genre_centres(labelled, books.size))
    nearest = top_k(
        centroids.select("genre", "features"),
        centroids.selectExpr("genre AS nearest_genre", "features"),
        1,
        NEGATIVE_DISTANCE,
        exclude=centroids.selectExpr("genre", "genre AS nearest_genre"),
    )
    return centroids.join(nearest, "genre", "left").selectExpr(
        "genre",
        "book_count",
        "spread",
        "nearest_genre",
        "abs(score) AS nearest_distance",
    )


def predict_book_genre(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    holdout_share: float = 0.2,
    seed: int = 1,
) -> DataFrame:
    """Train a classifier on book vectors and predict a genre for every book, labelled or not.

    The report compares holdout accuracy with a majority-class baseline.
    """
    books = StoredVectors.of(spark, data_dir, "book")
    inputs = [books.path, table_path(data_dir, "book_genres")]
    folder = run_folder(
        spark, out, "genre-model", inputs, holdout_share=holdout_share, seed=seed
    )
    labelled = materialize(
        read_memberships(spark, data_dir).join(books.vectors, "book_id")
    )
    is_holdout = uniform("book_id", "holdout", seed) < holdout_share
    predictions = predict_genres(
        labelled.filter(~is_holdout), books.vectors, books.size
    )
    result = (folder / "predictions").write(
        books.vectors.select("book_id")
        .join(
            predictions.withColumnRenamed("genre", "predicted_genre"), "book_id", "left"
        )
        .join(labelled, "book_id", "left")
        .groupBy("book_id", "predicted_genre")
        .agg(
            F.count("genre").cast("int").alias("label_count"),
            F.bool_or(F.col("genre") == F.col("predicted_genre")).alias("is_correct"),
        )
        .withColumn("is_holdout", is_holdout & (F.col("label_count") > 0))
        .select("book_id", "label_count", "is_holdout", "predicted_genre", "is_correct")
    )

    class_counts = labelled.groupBy("genre").agg(
        F.count_if(~is_holdout).alias("learned"),
        F.count_if(is_holdout).alias("held_out"),
    )
    majority_class = (
        class_counts.filter("learned > 0").orderBy(F.desc("learned"), "genre").first()
    )
    accuracy = result.filter("is_holdout").agg(
        F.count("*").alias("held_out_books"),
        F.avg(F.col("is_correct").cast("int")).alias("accuracy"),
        F.try_divide(
            F.lit(majority_class and majority_class.held_out), F.count("*")
        ).alias("baseline"),
    )
    write_report(
        folder,
        report_rows(accuracy),
        commonest_genre=majority_class and majority_class.genre,
    )
    return result
