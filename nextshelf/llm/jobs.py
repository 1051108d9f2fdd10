"""Jobs that run the text operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding). Each job returns one row per input row or query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.llm.frames import to_valid_utf8
from nextshelf.llm.language import fit_language_identifier
from nextshelf.llm.mixing import (
    MarginTarget,
    Mixture,
    fit_mixture,
    classify_topic_by_keywords,
    word_count,
)
from nextshelf.llm.near_duplicates import jaccard_join
from nextshelf.llm.neighbours import PartitionIndex
from nextshelf.llm.piece_codec import SentencePieceCodec
from nextshelf.llm.quality import BASE_RULES, apply_quality_rules
from nextshelf.llm.repeated_lines import LineDedupSettings, remove_repeated_lines
from nextshelf.llm.repeated_passages import remove_repeated_passages
from nextshelf.llm.segments import resolve_tokenizer_path
from nextshelf.llm.site_templates import extract_main_text
from nextshelf.llm.token_counts import TokenCounter
from nextshelf.sources.tables import table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_VOCABULARY_FILE = "word_bpe_49k.json"
TOKEN_SHARE = 0.8


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using models trained on an 80% split.

    The other 20% is flagged ``held_out`` so that accuracy can be measured on unseen texts. Rows
    with a null id belong to neither split.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs_df = _read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    identifier = fit_language_identifier(docs_df.filter("NOT held_out"))
    return identifier.identify(docs_df).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document and report which rules it fails."""
    base_rule_names = F.lit([rule.name for rule in BASE_RULES])
    return apply_quality_rules(_read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find the top ``k`` neighbours of each query vector by inner product.

    The queries are the vectors whose id is a multiple of ``query_every``.
    """
    vectors_df = _read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % query_every == 0)
    return PartitionIndex.build(vectors_df).search(queries_df, k, recall)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(_read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def dedup_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove passages that appear in an earlier document and return per-document statistics."""
    deduped_df = remove_repeated_passages(
        _read_table(spark, data_dir, "documents"), min_bytes
    )
    n_bytes = F.octet_length(to_valid_utf8()).cast("bigint")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Assign every document to a near-duplicate cluster and count its direct matches."""
    clusters_df = jaccard_join(
        _read_table(spark, data_dir, "documents"), words, threshold
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def round_trip_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece and return digests of both results."""
    codec = SentencePieceCodec(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return codec.round_trip(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2_048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length ``limit``."""
    counter = TokenCounter(resolve_tokenizer_path(BPE_VOCABULARY_FILE, tokenizer_dir))
    return counter.count(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(to_valid_utf8()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def dedup_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    docs_df = _read_table(spark, data_dir, "documents")
    deduped_df = remove_repeated_lines(docs_df, LineDedupSettings(threshold=threshold))
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed_lines")


def mix_sources(
    spark: SparkSession, data_dir: str, token_share: float = TOKEN_SHARE, seed: int = 1
) -> DataFrame:
    """Return each document's sampling probability and ``sampled`` flag for a rebalanced mixture."""
    docs_df = _read_table(spark, data_dir, "documents")
    return (
        fit_tempered_mixture(docs_df, token_share)
        .draw(docs_df, seed)
        .withColumns({"topic": classify_topic_by_keywords(), "n_tokens": word_count()})
        .select(
            "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
        )
    )


def fit_tempered_mixture(
    docs_df: DataFrame, token_share: float = TOKEN_SHARE
) -> Mixture:
    """Fit the production mixture.

    Large sources are downsampled the most, followed by large languages and topics.
    """
    margins = [
        MarginTarget("source", exponent=0.5),
        MarginTarget("lang", exponent=0.9),
        MarginTarget("topic", classify_topic_by_keywords(), exponent=0.95),
    ]
    return fit_mixture(docs_df, margins, token_share)


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))
