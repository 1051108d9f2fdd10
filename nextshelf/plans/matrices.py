"""Index encoding and sparse matrices for tools that need row and column indices instead of ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.rules import has_book
from nextshelf.operators.encoding import (
    CODES_SCHEMA,
    code_counts,
    decode,
    encode,
    extend_codes,
    fit_codes,
    build_matrix_entries,
)
from nextshelf.session import run_concurrently
from nextshelf.sources.reports import report_rows, write_report
from nextshelf.sources.storage import Location, output_folder, run_folder
from nextshelf.sources.tables import (
    HELD_OUT_SPLITS,
    read_validated_splits,
    read_splits,
    split_paths,
)
from nextshelf.sources.versioned import VersionedTable


def id_code_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign integer codes to training users, books and ratings, then append held-out values.

    The ``codes`` table is fitted once. Later runs only append to it, so existing codes are stable.
    """
    codes = VersionedTable(output_folder(spark, out, "codes") / "codes", CODES_SCHEMA)
    if codes.latest_version() is None:
        codes.replace(
            fit_codes(read_splits(spark, data_dir, ["train"]).filter(has_book()))
        )
    held_out = read_splits(spark, data_dir, HELD_OUT_SPLITS).filter(has_book())
    return codes.replace(extend_codes(codes.read(), held_out))


def build_rating_matrices(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    raw_ratings: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Encode the three splits as sparse matrices of equal shape, fitting codes on the training set.

    Writes ``codes``, ``matrices`` partitioned by split, and the shape to ``report.json``. Values
    are rating codes, or the original ratings if ``raw_ratings`` is set. Held-out rows with an
    unseen book are dropped. Those with an unseen user or rating are quarantined in ``set_aside``
    and raise ``ValueError`` if ``strict`` is set.
    """
    folder = run_folder(
        spark, out, "matrices", split_paths(data_dir), raw_ratings=raw_ratings
    )
    ratings = read_validated_splits(spark, *split_paths(data_dir)).filter(has_book())
    codes = (folder / "codes").read_or_write(
        lambda: fit_codes(ratings.filter("split = 'train'"))
    )

    def quarantine_unseen() -> list[dict]:
        reason = F.when(F.col("user_idx").isNull(), "unseen_user").otherwise(
            "unseen_rating"
        )
        unseen = (
            encode(ratings.filter("split != 'train'"), codes)
            .filter("book_idx IS NOT NULL AND (user_idx IS NULL OR rating_idx IS NULL)")
            .select(*ratings.columns, reason.alias("reason"))
        )
        quarantined = (folder / "set_aside").write(unseen)
        return report_rows(quarantined.groupBy("split", "reason").count())

    def write_matrices() -> DataFrame:
        entries = build_matrix_entries(
            encode(ratings, codes), "rating" if raw_ratings else "rating_idx"
        )
        return (folder / "matrices").write(entries, partition_by=["split"])

    if strict and (unseen_counts := quarantine_unseen()):
        raise ValueError(
            f"held-out rows have values that training lacks: {unseen_counts}"
        )
    entries, unseen_counts, cardinalities = run_concurrently(
        spark, [write_matrices, quarantine_unseen, partial(code_counts, codes)]
    )
    shape = {"n_users": cardinalities["user"], "n_books": cardinalities["book"]}
    write_report(folder, unseen_counts, shape=shape)
    return entries.withColumns(
        {name: F.lit(size).cast("bigint") for name, size in shape.items()}
    )


def decode_cells(spark: SparkSession, path: str, matrix_dir: str) -> DataFrame:
    """Add the original ids to a Parquet table with ``user_idx, book_idx``, such as external scores.

    ``matrix_dir`` is the output folder of ``build_rating_matrices``.
    """
    return decode(
        spark.read.parquet(str(path)), (Location(spark, matrix_dir) / "codes").read()
    )
