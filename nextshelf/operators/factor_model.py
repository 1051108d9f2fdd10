"""Latent factor model backed by user and book factor DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.vectors import dot
from nextshelf.operators.skew import HotKeys, lookup, lookup_unsorted
from nextshelf.operators.top_k import top_k
from nextshelf.sources.storage import Location, materialize
from nextshelf.sources.tables import VECTOR_SIZE, union_with_label, table_path

SIDES = ("user", "book")
ENTITY_KEYS = ["side", "entity_id"]
MODEL_FOLDER = "model"
PROMOTED_FOLDER = "promoted"


@dataclass(frozen=True)
class FactorModel:
    """Model that scores a user-book pair as the dot product of their ``features``.

    Attributes:
        users: ``user_id, features``, one row per user.
        books: ``book_id, features``, one row per book.
        size: the dimension of the factor vectors.
        paths: the source paths, if the model was loaded from storage.
    """

    users: DataFrame
    books: DataFrame
    size: int
    paths: tuple[str, ...] = ()

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> FactorModel:
        """Load the model stored in ``data_dir``."""
        users, books = (StoredVectors.of(spark, data_dir, side) for side in SIDES)
        return cls(users.vectors, books.vectors, books.size, (users.path, books.path))

    @classmethod
    def from_factors(cls, factors: DataFrame, size: int) -> FactorModel:
        """Build a model from ``side, entity_id, features`` and an optional book ``bias`` column.

        The bias is appended to each book vector, with a matching 1 appended to each user vector.
        """
        if "bias" in factors.columns:
            bias_term = F.when(F.col("side") == "book", F.col("bias")).otherwise(1.0)
            factors = factors.withColumn(
                "features", F.concat("features", F.array(bias_term))
            )
            size += 1
        return cls(
            select_side_vectors(factors, "user"),
            select_side_vectors(factors, "book"),
            size,
        )

    def factors(self) -> DataFrame:
        """Return the union of user and book factors as ``side, entity_id, features``."""
        return union_sides(self.users, self.books)

    def predict(self, pairs: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Add ``prediction``. Rows missing a vector are dropped, or get null if ``keep_unscored``."""
        return self.with_vectors(pairs, keep_unscored).select(
            *pairs.columns, "prediction"
        )

    def with_vectors(self, pairs: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Like ``predict``, but also keeps ``user_vector`` and ``book_vector``."""
        how = "left" if keep_unscored else "inner"
        joined = pairs
        for side, vectors, join in zip(
            SIDES, (self.users, self.books), (lookup, lookup_unsorted)
        ):
            side_vectors = vectors.withColumnRenamed("features", f"{side}_vector")
            joined = join(joined, side_vectors, HotKeys(pairs, f"{side}_id"), how)
        return joined.withColumn(
            "prediction", dot("user_vector", "book_vector", self.size)
        )

    def known(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to rows whose user and book both have a vector."""
        matched = lookup(pairs, self.users.select("user_id"), "user_id", "left_semi")
        return lookup(
            matched,
            self.books.select("book_id"),
            HotKeys(pairs, "book_id"),
            "left_semi",
        )

    def for_users(self, df: DataFrame) -> FactorModel:
        """Return the model restricted to the users in ``df``."""
        users = self.users.join(df.select("user_id").distinct(), "user_id", "left_semi")
        return FactorModel(materialize(users), self.books, self.size)

    def recommend(self, k: int, excluded_pairs: DataFrame | None = None) -> DataFrame:
        """Return each user's top ``k`` books as ``user_id, place, book_id, score``.

        User-book pairs in ``excluded_pairs`` are never recommended.
        """
        return top_k(self.users, self.books, k, exclude=excluded_pairs)


@dataclass(frozen=True)
class StoredVectors:
    """Stored user or book vectors (``<side>_id, features``) with their dimension and path."""

    vectors: DataFrame
    size: int
    path: str

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, side: str) -> StoredVectors:
        """Load the vectors for ``side`` from the first available source in ``data_dir``.

        Prefers the latest ``promoted`` model, then the fitted model in ``model``, then the factor
        tables. Any of them may use single or double precision.
        """
        root = Location(spark, data_dir)
        if versions := (root / PROMOTED_FOLDER).names():
            table = root / PROMOTED_FOLDER / versions[-1]
        elif (root / MODEL_FOLDER).exists():
            table = root / MODEL_FOLDER / "factors"
        else:
            path = table_path(data_dir, f"{side}_factors")
            key = F.col(f"{side}_id").cast("bigint")
            return cls(
                spark.read.parquet(path).select(key, "features"), VECTOR_SIZE, path
            )
        factors = table.read()
        row = factors.first()
        model = FactorModel.from_factors(
            factors, len(row.features) if row else VECTOR_SIZE
        )
        return cls(
            model.users if side == "user" else model.books, model.size, table.path
        )


def select_side_vectors(factors: DataFrame, side: str) -> DataFrame:
    """Select one side of ``side, entity_id, features`` as ``<side>_id, features``."""
    side_factors = factors.filter(F.col("side") == side)
    return side_factors.select(F.col("entity_id").alias(f"{side}_id"), "features")


def union_sides(users: DataFrame, books: DataFrame) -> DataFrame:
    """Union ``users`` and ``books``, replacing their id columns with ``side, entity_id``."""
    sides = zip(SIDES, (users, books))
    return union_with_label(
        "side",
        {side: df.withColumnRenamed(f"{side}_id", "entity_id") for side, df in sides},
    )


def explode_entities(pairs: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each pair into a user row and a book row (``side, entity_id``) in a single scan."""
    entity_keys = F.expr(
        "stack(2, 'user', user_id, 'book', book_id) AS (side, entity_id)"
    )
    return pairs.select(entity_keys, *columns)


def explode_components(vectors: DataFrame, *keys: str) -> DataFrame:
    """Explode vectors into ``keys, dim, factor_value, row_count`` rows, with a 1-based ``dim``."""
    components = vectors.select(
        "*", F.posexplode("features").alias("position", "factor_value")
    )
    return components.selectExpr(
        *keys, "position + 1 AS dim", "factor_value", "row_count"
    )
