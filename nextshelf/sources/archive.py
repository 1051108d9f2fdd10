"""Restore raw input files from archive tables.

The jobs read files, so restoring an archive lets them reprocess historical input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.limits import Limits, count_chunks
from nextshelf.session import run_concurrently
from nextshelf.sources.interaction_csv import HEADER, read_interaction_csv
from nextshelf.sources.json_exports import read_json_files
from nextshelf.sources.storage import Location, materialize, scratch_folder
from nextshelf.sources.tables import ARCHIVED_FILES_SCHEMA, ARCHIVED_LINES_SCHEMA

FILES_PER_TASK = 2_000
# monotonically_increasing_id puts the row index in the lower 33 bits and the partition id above.
ROWS_PER_TASK_ID = 2**33
# Spark part file names contain the partition id and the file's index within that partition.
PART_NAME = r"^part-(\d+)-.*[-.]c(\d+)\.txt"


def read_csv_archive(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_interaction_csv``, for a table of ``file_id, line_no, line_text``.

    Each task restores its lines to a scratch file with the standard header; nothing is shuffled.
    """
    is_first_in_partition = F.monotonically_increasing_id() % ROWS_PER_TASK_ID == 0
    header = F.when(is_first_in_partition, HEADER + "\n").otherwise("")
    folder = scratch_folder(spark) / "csv"
    lines = _read_data_lines(spark, path).select(F.concat(header, "line_text"))
    lines.write.option("maxRecordsPerFile", 0).text(folder.path)
    return read_interaction_csv(spark, folder.path)


def restore_csv_files(spark: SparkSession, path: str, folder: Location) -> None:
    """Restore archived CSV lines by source file, to replay the original file arrivals.

    Large files are split into parts, each with the standard header, so that no single task has to
    write the whole file.
    """
    part_index = F.expr(f"line_no div {Limits.of(spark).task_rows}")
    lines = _read_data_lines(spark, path).withColumn("part", part_index)
    headers = (
        lines.select("file_id", "part")
        .distinct()
        .withColumn("line_text", F.lit(HEADER))
    )
    sorted_lines = (
        lines.unionByName(headers, allowMissingColumns=True)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
    )
    with folder.publishing() as staging_dir:
        sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy(
            "file_id", "part"
        ).text(staging_dir.path)


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = (
        spark.read.schema(ARCHIVED_LINES_SCHEMA)
        .parquet(str(path))
        .filter("line_no != 1")
    )
    # Quote lines of only tabs or other control characters, or the CSV reader skips them as blank.
    needs_quoting = F.col("line_text").rlike(r"\A *[\x00-\x1f][\x00-\x20]*\z")
    text = F.when(needs_quoting, F.format_string('"%s"', "line_text")).otherwise(
        F.col("line_text")
    )
    return lines.withColumn("line_text", text)


def read_json_archive(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_json_files``, for a table of ``file_id, body`` with one file per row.

    The files are restored to one scratch folder and read as regular input. Spark numbers each
    task's output files in row order, which provides a join key to recover the ``file_id``.
    Each file is reported under the name ``<file_id>.json``.
    """
    files = spark.read.schema(ARCHIVED_FILES_SCHEMA).parquet(str(path))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        count_chunks(files.count(), FILES_PER_TASK),
    )
    sorted_files = files.repartition(num_partitions, "file_id").sortWithinPartitions(
        "file_id"
    )
    folder = scratch_folder(spark) / "json"
    write_files = partial(
        sorted_files.select("body").write.option("maxRecordsPerFile", 1).text,
        folder.path,
    )
    file_id_lookup = sorted_files.select(
        F.monotonically_increasing_id().alias("number"), "file_id"
    )
    _, file_id_lookup = run_concurrently(
        spark, [write_files, partial(materialize, file_id_lookup)]
    )

    partition_id, row_index = (
        F.regexp_extract("file_name", PART_NAME, i).try_cast("bigint") for i in (1, 2)
    )
    restored = read_json_files(spark, folder.path)
    restored = restored.select(
        (partition_id * ROWS_PER_TASK_ID + row_index).alias("number"), "body"
    )
    file_name = F.format_string("%d.json", "file_id").alias("file_name")
    return restored.join(file_id_lookup, "number", "left").select(
        "file_id", file_name, "body"
    )
