"""Whole-file JSON exports: ``[[book id, [numbers]], ...]`` and ``{"genre": [book id, ...]}``.

JSON syntax is validated per file, then each entry is parsed individually. Rejected records stay in
the output with a ``reason``; valid records have a null ``reason``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from nextshelf.functions.draws import bucket
from nextshelf.functions.parsing import (
    array_parts,
    parse_json_array,
    parse_json_integer,
    parse_json_number_array,
    object_parts,
    parse_strict_integer,
    parse_json_structure,
)
from nextshelf.limits import count_chunks
from nextshelf.session import session_conf
from nextshelf.sources.storage import Location
from nextshelf.sources.tables import VECTOR_SIZE

# Each file is parsed as one document, so exports are split into files of about this many books.
ENTRIES_PER_FILE = 2_000


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, as ``file_id, file_name, body``.

    ``file_id`` comes from a ``file_id=<number>`` path segment, falling back to a hash of the path.
    """
    # By default, Spark launches a separate listing task for every subdirectory.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with session_conf(spark, {parallelism_key: spark.sparkContext.defaultParallelism}):
        files = spark.read.text(str(path), wholetext=True, recursiveFileLookup=True)
    file_id = F.regexp_extract("_metadata.file_path", r"/file_id=(-?\d+)", 1).try_cast(
        "bigint"
    )
    return files.select(
        F.coalesce(file_id, F.xxhash64("_metadata.file_path")).alias("file_id"),
        "_metadata.file_name",
        F.col("value").alias("body"),
    )


def parse_factor_files(files: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Parse factor exports into ``file_id, file_name, entry_no, book_id, features, reason``.

    Returns one row per entry, plus one row with a null ``entry_no`` for each malformed file.
    """
    entries = _parse_documents(files, array_parts, "not_an_array").select(
        "file_id",
        "file_name",
        "reason",
        F.posexplode_outer("content").alias("position", "entry"),
    )
    entries = entries.filter("position IS NOT NULL OR reason IS NOT NULL")
    parts = F.col("entry")
    parsed = entries.withColumn(
        "entry", parse_json_array(F.try_parse_json("entry"))
    ).select(
        "*",
        F.array_size(parts).alias("parts"),
        parse_json_integer(F.get(parts, 0)).alias("book_id"),
        parse_json_number_array(F.get(parts, 1)).alias("features"),
    )
    entry_error = (
        F.when(~F.col("parts").eqNullSafe(2), "not_a_pair")
        .when(F.col("book_id").isNull(), "bad_book_id")
        .when(~F.array_size("features").eqNullSafe(size), "bad_vector")
    )
    return parsed.select(
        "file_id",
        "file_name",
        (F.col("position") + 1).alias("entry_no"),
        "book_id",
        "features",
        F.coalesce("reason", entry_error).alias("reason"),
    )


def parse_genre_files(files: DataFrame) -> DataFrame:
    """Parse genre exports into ``file_id, file_name, genre, book_id, reason``.

    Returns one row per list element, plus one row for each rejected file or genre.
    """
    genre_lists = _parse_documents(files, object_parts, "not_an_object").select(
        "file_id",
        "file_name",
        "reason",
        F.explode_outer("content").alias("genre", "value"),
    )
    elements = array_parts(F.col("value"))
    list_error = F.when(F.col("genre").isNotNull() & elements.isNull(), "not_a_list")
    entries = genre_lists.select(
        "file_id",
        "file_name",
        "genre",
        F.coalesce("reason", list_error).alias("reason"),
        elements.alias("elements"),
    ).select("*", F.posexplode_outer("elements").alias("position", "element"))
    book_id = parse_strict_integer(F.col("element"), LongType())
    return entries.filter("position IS NOT NULL OR reason IS NOT NULL").select(
        "file_id",
        "file_name",
        "genre",
        book_id.alias("book_id"),
        F.coalesce("reason", F.when(book_id.isNull(), "bad_book_id")).alias("reason"),
    )


def is_usable() -> Column:
    """Return a predicate matching parsed rows that have no rejection reason."""
    return F.col("reason").isNull()


def _parse_documents(
    files: DataFrame, split: Callable[[Column], Column], wrong_type_reason: str
) -> DataFrame:
    documents = files.withColumn("document", parse_json_structure(F.col("body")))
    parsed = documents.withColumn("content", split(F.col("document")))
    reason = (
        F.when(F.col("body").rlike(r"\A\s*\z"), "empty_file")
        .when(F.col("document").isNull(), "invalid_json")
        .when(F.col("content").isNull(), wrong_type_reason)
    )
    return parsed.select("file_id", "file_name", "content", reason.alias("reason"))


def write_factor_files(books: DataFrame, output_dir: Location) -> None:
    """Write ``book_id, features`` as files that each contain a standalone JSON document."""
    # Cast to double first so that single-precision values are serialized exactly.
    entry = F.expr(
        "concat('[', book_id, ',', to_json(cast(features AS array<double>)), ']')"
    )
    body = F.expr("concat('[', array_join(sort_array(collect_list(entry)), ','), ']')")
    num_books = books.count()
    num_files = count_chunks(num_books, ENTRIES_PER_FILE)
    spark = books.sparkSession
    num_partitions = min(
        num_files,
        max(spark.sparkContext.defaultParallelism, count_chunks(num_files, 100)),
    )
    documents = (
        books.withColumn("file_no", bucket(num_files, "book_id"))
        .repartitionById(num_partitions, "file_no")
        .withColumn("entry", entry)
        .groupBy(["file_no"] if num_books else [])
        .agg(body.alias("body"))
    )
    with output_dir.publishing() as staging:
        documents.select("body").write.option("maxRecordsPerFile", 1).text(staging.path)
