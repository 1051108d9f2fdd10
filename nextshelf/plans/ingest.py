"""Ingestion and export jobs for CSV files, JSON files and the change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.rules import has_user_and_book
from nextshelf.operators.changes import apply_events, get_latest_events
from nextshelf.operators.factor_model import StoredVectors
from nextshelf.session import run_concurrently
from nextshelf.sources.archive import read_csv_archive, read_json_archive
from nextshelf.sources.interaction_csv import (
    FIELDS,
    validate_lines,
    read_interaction_csv,
)
from nextshelf.sources.json_exports import (
    is_usable,
    parse_factor_files,
    parse_genre_files,
    read_json_files,
    write_factor_files,
)
from nextshelf.sources.storage import materialize, output_folder, run_folder
from nextshelf.sources.tables import (
    INTERACTIONS_SCHEMA,
    VECTOR_SIZE,
    read_table,
    table_path,
)
from nextshelf.sources.versioned import VersionedTable


def import_interactions(
    spark: SparkSession, path: str, out: str | None = None, archived: bool = False
) -> DataFrame:
    """Load CSV files into the typed table ``interactions``; malformed fields become nulls.

    Set ``archived`` if ``path`` is an archive table with one row per line.
    """
    read = partial(read_csv_archive if archived else read_interaction_csv, spark, path)
    return (
        run_folder(spark, out, "interactions", [path]) / "interactions"
    ).read_or_write(read)


def load_interaction_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the archived CSV export into a typed interaction table."""
    return import_interactions(
        spark, table_path(data_dir, "interaction_lines"), out, archived=True
    )


def quarantine_interaction_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Strictly validate the CSV export; return each invalid line with its location and first error.

    Writes valid lines to the typed table ``accepted``, invalid lines to ``quarantine``, and the
    number of invalid lines per file and reason to ``counts``.
    """
    folder = run_folder(
        spark, out, "checked-lines", [table_path(data_dir, "interaction_lines")]
    )
    lines = read_table(spark, data_dir, "interaction_lines").filter("line_no != 1")
    text_if_invalid = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    validated = materialize(
        validate_lines(lines).withColumn("line_text", text_if_invalid)
    )
    invalid = validated.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line_text"
    )
    outputs = folder.write_all(
        accepted=validated.filter("reason IS NULL").select(*FIELDS),
        quarantine=invalid,
        counts=invalid.groupBy("file_id", "reason").agg(
            F.count("*").alias("line_count")
        ),
    )
    return outputs["quarantine"]


def import_factors(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    size: int = VECTOR_SIZE,
    archived: bool = False,
) -> DataFrame:
    """Load book vectors of dimension ``size`` from JSON files into ``entries``.

    Malformed files and invalid entries are written to ``quarantine`` with a rejection reason. Set
    ``archived`` if ``path`` is an archive table of files.
    """
    folder = run_folder(spark, out, "factor-entries", [path], size=size)
    files = (read_json_archive if archived else read_json_files)(spark, path)
    parsed = materialize(parse_factor_files(files, size))
    outputs = folder.write_all(
        entries=parsed.filter(is_usable()).select(
            "file_id", "entry_no", "book_id", "features"
        ),
        quarantine=parsed.filter(~is_usable()).drop("features"),
    )
    return outputs["entries"]


def load_factor_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load archived JSON book vectors, quarantining malformed files and invalid entries."""
    return import_factors(
        spark, table_path(data_dir, "factor_files"), out, archived=True
    )


def import_genres(
    spark: SparkSession, path: str, out: str | None = None, archived: bool = False
) -> DataFrame:
    """Load JSON genre maps into ``memberships``, writing invalid records to ``quarantine``.

    Set ``archived`` if ``path`` is an archive table of files.
    """
    folder = run_folder(spark, out, "genres", [path])
    files = (read_json_archive if archived else read_json_files)(spark, path)
    parsed = materialize(parse_genre_files(files))
    memberships = (
        parsed.filter(is_usable())
        .groupBy("genre", "book_id")
        .agg(
            F.count("*").alias("mention_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )
    outputs = folder.write_all(
        memberships=memberships, quarantine=parsed.filter(~is_usable()).drop("book_id")
    )
    return outputs["memberships"]


def load_genre_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the archived JSON genre maps into one table of distinct memberships."""
    return import_genres(spark, table_path(data_dir, "genre_files"), out, archived=True)


def export_book_factors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the stored book vectors as JSON files, then read back and return the entries.

    A rerun on the same folder reuses the completed export.
    """
    books = StoredVectors.of(spark, data_dir, "book")
    folder = run_folder(spark, out, "book-export", [books.path])
    export = folder / "book_factors_json"
    if not export.exists():
        write_factor_files(books.vectors, export)
    entries = parse_factor_files(read_json_files(spark, export.path), books.size)
    features = F.col("features").cast("array<float>")
    return entries.select("book_id", features, "file_name", "entry_no")


def merge_shelf_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the change feed into the interaction snapshot.

    Each run writes a new version of the ``interactions`` table, based on the latest version in
    ``out`` if one exists. ``decisions`` stores the latest event for each user-book pair, including
    deletes, so that a late-arriving event cannot overwrite a newer one from an earlier run. Events
    missing a user or book id are written to ``quarantine``.
    """
    folder = output_folder(spark, out, "merged-interactions")
    events = read_table(spark, data_dir, "shelf_events")
    target = VersionedTable(
        folder / "interactions", f"{INTERACTIONS_SCHEMA}, origin string"
    )
    quarantine = VersionedTable(folder / "quarantine", events.schema.toDDL())
    if target.latest_version() is None:
        snapshot = read_table(spark, data_dir, "interactions")
    else:
        snapshot = target.read().drop("origin")
    event_state = VersionedTable(
        folder / "decisions", events.drop("received_at").schema.toDDL()
    )
    latest_events = get_latest_events(
        event_state.read().unionByName(events.drop("received_at"))
    )
    result, _ = run_concurrently(
        spark,
        [
            lambda: target.replace(
                apply_events(snapshot, event_state.replace(latest_events))
            ),
            lambda: quarantine.replace(events.filter(~has_user_and_book()).distinct()),
        ],
    )
    return result
