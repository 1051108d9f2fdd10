"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema; extra columns are dropped regardless of name. Nulls in
``doc_id``, ``lang``, ``source`` and ``n_chars`` pass through, texts are never truncated, and empty
input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.llm.jobs import SENTENCEPIECE_MODEL_FILE, fit_tempered_mixture
from nextshelf.llm.near_duplicates import drop_near_duplicates
from nextshelf.llm.piece_codec import SentencePieceCodec
from nextshelf.llm.quality import apply_quality_rules
from nextshelf.llm.repeated_lines import remove_repeated_lines
from nextshelf.llm.segments import resolve_tokenizer_path
from nextshelf.sources.storage import run_folder
from nextshelf.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or blank text."""
    return apply_quality_rules(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that contain only duplicate lines.

    ``n_chars`` is recomputed from the cleaned text. Rows with the same id and text are treated
    identically; the next stage deduplicates them.
    """
    cleaned_df = remove_repeated_lines(docs.select(COLUMNS))
    retained_df = cleaned_df.filter("n_removed_lines = 0 OR n_removed_lines < n_lines")
    return retained_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        COLUMNS
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs.select(COLUMNS), words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, rebalancing the mix of sources, languages and topics."""
    docs = docs.select(COLUMNS)
    return fit_tempered_mixture(docs).draw(docs).filter("sampled").select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag lossless round trips. Null text yields no token ids."""
    encoded_df = SentencePieceCodec(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).round_trip(docs.select(COLUMNS))
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage to ``out`` for the next to read.

    Rerunning with the same ``out`` resumes after the last completed stage.
    """
    source_path = table_path(sf_dir, "documents")
    run_dir = run_folder(spark, out, "corpus_pipeline", [source_path])
    docs = spark.read.parquet(source_path)
    for name, stage in STAGES:
        docs = (run_dir / name).read_or_write(partial(stage, spark, docs, sf_dir))
    return docs
