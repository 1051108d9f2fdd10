"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextshelf.functions.rules import is_qualifying_interaction
from nextshelf.limits import count_chunks
from nextshelf.sources.archive import restore_csv_files
from nextshelf.sources.interaction_csv import stream_interaction_csv
from nextshelf.sources.storage import Location, run_folder
from nextshelf.sources.tables import RATINGS_SCHEMA, table_path
from nextshelf.streaming.feed import REPLAY_BATCHES, Feed


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, feed: Feed | None = None
) -> DataFrame:
    """Append read, reviewed and rated interactions from incoming CSV files to ``ratings``.

    The Parquet sink's commit log ensures that each file is ingested exactly once.
    """
    run_dir = run_folder(spark, out, "csv-ingest", [])
    feed = feed or _replay_archive(table_path(data_dir, "interaction_lines"), run_dir)
    interactions = stream_interaction_csv(spark, feed.folder, feed.files_per_batch)
    ratings = interactions.filter(is_qualifying_interaction()).select(
        "user_id", "book_id", "rating"
    )
    ratings_dir = run_dir / "ratings"
    feed.run(
        ratings.writeStream.format("parquet").option("path", ratings_dir.path), run_dir
    )
    return spark.read.schema(RATINGS_SCHEMA).parquet(ratings_dir.path)


def _replay_archive(archive_path: str, out: Location) -> Feed:
    replay_dir = out / "replay"
    if not replay_dir.exists():
        restore_csv_files(out.spark, archive_path, replay_dir)
    return Feed(replay_dir.path, count_chunks(replay_dir.file_count(), REPLAY_BATCHES))
