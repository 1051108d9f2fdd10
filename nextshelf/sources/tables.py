"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

# Length of the vectors in the stored model and in the JSON exports.
VECTOR_SIZE = 20

PAIR_KEYS = ["user_id", "book_id"]
SPLITS = ("train", "val", "test")
HELD_OUT_SPLITS = ("val", "test")

INTERACTIONS_SCHEMA = (
    "user_id bigint, book_id bigint, is_read int, rating int, is_reviewed int"
)
RATINGS_SCHEMA = "user_id bigint, book_id bigint, rating int"
SHELF_EVENTS_SCHEMA = f"event_id bigint, event_time timestamp, received_at timestamp, {INTERACTIONS_SCHEMA}, is_removed int"
ARCHIVED_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
ARCHIVED_FILES_SCHEMA = "file_id bigint, body string"
SCHEMAS = {
    "interactions": INTERACTIONS_SCHEMA,
    "interaction_lines": ARCHIVED_LINES_SCHEMA,
    "train_ratings": RATINGS_SCHEMA,
    "val_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "user_factors": "user_id bigint, features array<float>",
    "book_factors": "book_id bigint, features array<float>",
    "factor_files": ARCHIVED_FILES_SCHEMA,
    "genre_files": ARCHIVED_FILES_SCHEMA,
    "book_genres": "book_id bigint, genre string",
    "shelf_events": SHELF_EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_validated(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the integer columns in ``schema`` from Parquet by name, cast to their declared types.

    Accepts any integer width. Raises ``ValueError`` if a column is missing or not an integer type.
    """
    df = spark.read.parquet(str(path))
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_schema = StructType.fromDDL(schema)
    if invalid_cols := [
        name
        for name in expected_schema.names
        if not isinstance(actual_types.get(name), IntegralType)
    ]:
        raise ValueError(
            f"{path} lacks the integer columns {invalid_cols}; it has {df.dtypes}"
        )
    return df.select(
        [F.col(field.name).cast(field.dataType) for field in expected_schema]
    )


def split_paths(data_dir: str, splits: Iterable[str] = SPLITS) -> list[str]:
    """Return the paths of the rating splits (train, validation and test by default)."""
    return [table_path(data_dir, f"{split}_ratings") for split in splits]


def read_splits(
    spark: SparkSession, data_dir: str, splits: Iterable[str] = SPLITS
) -> DataFrame:
    """Read and union the rating splits into ``split, user_id, book_id, rating``."""
    return union_with_label(
        "split", {s: read_table(spark, data_dir, f"{s}_ratings") for s in splits}
    )


def read_validated_splits(
    spark: SparkSession, train_path: str, val_path: str, test_path: str
) -> DataFrame:
    """Read, validate and union three rating splits into ``split, user_id, book_id, rating``."""
    paths = zip(SPLITS, (train_path, val_path, test_path))
    return union_with_label(
        "split",
        {split: read_validated(spark, path, RATINGS_SCHEMA) for split, path in paths},
    )


def read_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct non-null ``book_id, genre`` pairs. Genre names are not normalized."""
    book_genres = read_table(spark, data_dir, "book_genres")
    return book_genres.where("book_id IS NOT NULL AND genre IS NOT NULL").distinct()


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``tables``, prepending a ``label_col`` column with each row's source table name."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from dicts. Missing fields become null and extra keys are ignored."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
