"""Read and validate the interactions CSV export: a header line, then five integers per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from nextshelf.functions.parsing import parse_strict_integer, strip_quotes

FIELDS = {
    "user_id": LongType(),
    "book_id": LongType(),
    "is_read": IntegerType(),
    "rating": IntegerType(),
    "is_reviewed": IntegerType(),
}
HEADER = ",".join(FIELDS)

# Read fields as strings and cast later: the CSV reader's integer parser accepts non-ASCII digits.
_TEXT_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
_OPTIONS = {
    "header": True,
    "escape": '"',
    "recursiveFileLookup": True,
    "maxColumns": 1_000_000,
}


def read_interaction_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as typed rows, setting only the malformed fields to null."""
    return _cast_fields(
        spark.read.schema(_TEXT_SCHEMA).options(**_OPTIONS).csv(str(path))
    )


def stream_interaction_csv(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Like ``read_interaction_csv``, but stream the files as they arrive in ``folder``."""
    reader = spark.readStream.schema(_TEXT_SCHEMA).options(**_OPTIONS)
    return _cast_fields(
        reader.option("maxFilesPerTrigger", files_per_batch).csv(str(folder))
    )


def _cast_fields(df: DataFrame) -> DataFrame:
    return df.select(
        [
            parse_strict_integer(F.col(name), dtype).alias(name)
            for name, dtype in FIELDS.items()
        ]
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed fields and add ``reason``: the first failed check, or null."""
    raw_fields = [F.col(f"_{name}") for name in FIELDS]
    parsed = (
        # Limit the split: one extra token is enough to detect too many fields.
        lines.withColumn("_pieces", F.split("line_text", ",", len(FIELDS) + 1))
        .withColumns(
            {
                f"_{name}": strip_quotes(F.get("_pieces", i))
                for i, name in enumerate(FIELDS)
            }
        )
        .withColumns(
            {
                name: parse_strict_integer(F.col(f"_{name}"), dtype)
                for name, dtype in FIELDS.items()
            }
        )
    )
    in_range = "is_read IN (0, 1) AND is_reviewed IN (0, 1) AND rating BETWEEN 0 AND 5"
    reason = (
        F.when(F.trim("line_text") == "", "blank")
        .when(F.size("_pieces") != len(FIELDS), "field_count")
        .when(F.concat_ws(",", *raw_fields) == HEADER, "repeated_header")
        .when(F.lit("").isin(*raw_fields), "missing_value")
        .when(F.expr(" OR ".join(f"{name} IS NULL" for name in FIELDS)), "not_integer")
        .when(~F.expr(in_range), "out_of_range")
    )
    return parsed.select(*lines.columns, *FIELDS, reason.alias("reason"))
