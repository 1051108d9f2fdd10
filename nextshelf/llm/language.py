"""Language identification with an interpolated Kneser-Ney character model per language.

Spark counts the n-grams of all labelled texts and derives the smoothed probabilities. Scoring tasks
receive only a size-bounded model, stored as one sorted array of hashes per language. Each text is
assigned the language with the lowest per-character cross-entropy.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.llm.frames import (
    make_batched_udf,
    iter_text_chunks,
    to_valid_utf8,
    with_struct_fields,
)
from nextshelf.llm.ragged import (
    to_code_points,
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    hash_rows,
    segment_sums,
    sliding_windows,
)
from nextshelf.session import run_concurrently
from nextshelf.sources.storage import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# The shortest context backs off to a uniform distribution over all Unicode code points.
ALPHABET_SIZE = 0x110000
SPACE = ord(" ")
# Number of distinct n-grams a task pre-aggregates before flushing them to the shuffle.
NGRAMS_PER_TASK = 300_000
# Calibration scores each held-out text in full and as excerpts of these lengths.
EXCERPT_CHARS = (8, 32, 128)
MIN_CALIBRATION_TEXTS = 20
# Beyond roughly this length, cross-entropy varies more with topic than with sampling noise.
NOVELTY_SATURATION_CHARS = 256


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings for the language identifier.

    Attributes:
        order: maximum n-gram length, in characters.
        max_ngrams: maximum number of n-grams across all models. Above it, the rarest are pruned and
            their probability mass backs off to the next shorter context. All texts are still counted.
        calibration_rows: maximum number of held-out texts used to calibrate scores and rejection.
        false_rejection: fraction of held-out texts that may be rejected as out of distribution.
        min_score: texts whose top language has a lower probability than this are also rejected.
    """

    order: int = 4
    max_ngrams: int = 2_000_000
    calibration_rows: int = 2_000
    false_rejection: float = 0.005
    min_score: float = 0.5


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated character n-gram model.

    ``P(c | context) = share(context + c) + backoff(context) * P(c | shorter context)``.

    ``keys`` holds the sorted hashes of character sequences. Each value array has one extra entry
    at the end, which is the default for missing sequences.
    """

    keys: np.ndarray
    share: np.ndarray
    backoff: np.ndarray

    @classmethod
    def of(cls, ngrams: pa.Array, discounted_probs: np.ndarray) -> CharacterModel:
        """Build a model from discounted probabilities, using the remaining mass for backoff."""
        code_points, offsets = to_code_points(ngrams)
        lengths = np.diff(offsets)
        hashes = np.empty((2, len(ngrams)), np.uint64)
        for length in np.unique(lengths):
            windows = sliding_windows(code_points, length)[
                offsets[:-1][lengths == length]
            ]
            hashes[:, lengths == length] = hash_rows(windows), hash_rows(
                windows[:, :-1]
            )
        keys, (ngram_indices, context_indices) = np.unique(hashes, return_inverse=True)
        backoff = 1 - np.bincount(context_indices, discounted_probs, len(keys) + 1)
        return cls(
            keys,
            np.bincount(ngram_indices, discounted_probs, len(keys) + 1),
            backoff.clip(min=1e-15),
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    Attributes:
        sharpness: inverse temperature that scales cross-entropy differences into log-odds.
        typical: each language's median cross-entropy on held-out texts.
        max_novelty: maximum length-normalised excess over that median before a text is rejected.
    """

    models: dict[str, CharacterModel]
    settings: LanguageSettings
    sharpness: float = 1.0
    typical: dict[str, float] | None = None
    max_novelty: float = np.inf

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, ``cross_entropy`` and ``rejected``.

        Reads only ``text``, without truncation. ``lang_pred`` is the best-scoring trained language,
        even if the text is ``rejected`` as ambiguous or out of distribution. Ties are broken
        alphabetically. Null texts, texts without letters, and all texts when no language was
        trained are rejected and labelled ``und``, with score 0 and null cross-entropy. Rows are
        scored independently, so duplicate rows get the same result and empty input gives empty
        output. Existing columns with the same names as the output columns are overwritten.
        """
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return with_struct_fields(
            docs_df,
            make_batched_udf(self._judge, schema)(
                _blank_if_no_letters(to_valid_utf8())
            ),
        )

    def surprisals(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """For each language, yield the surprisal in bits of every n-gram's last character."""
        suffixes = [ngrams[:, start:] for start in reversed(range(self.settings.order))]
        hashes = np.array(
            [(hash_rows(suffix), hash_rows(suffix[:, :-1])) for suffix in suffixes]
        )
        key_indices, keys = pd.factorize(hashes.ravel(), sort=True)
        for model in self.models.values():
            probability = 1 / ALPHABET_SIZE
            for ngram_indices, context_indices in lookup_sorted(model.keys, keys)[
                key_indices
            ].reshape(hashes.shape):
                probability = (
                    model.share[ngram_indices]
                    + model.backoff[context_indices] * probability
                )
            yield -np.log2(probability)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by text and language, and each text's scored character count."""
        ngrams, ngram_indices, offsets = _extract_ngrams(texts, self.settings.order)
        lengths = np.diff(offsets)
        is_nonempty = lengths > 0
        bits = np.zeros((len(texts), len(self.models)))
        for column, surprisal in enumerate(self.surprisals(ngrams)):
            bits[is_nonempty, column] = np.add.reduceat(
                surprisal[ngram_indices], offsets[:-1][is_nonempty]
            )
        return bits / lengths.clip(min=1)[:, None], lengths

    def _judge(self, texts: pa.Array) -> tuple:
        if not self.models:
            return tuple(
                [value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)
            )
        entropies, lengths = self.cross_entropies(texts)
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        is_blank = lengths == 0
        score = np.exp(_log_posteriors(entropies, lengths, self.sharpness).max(axis=1))
        median_entropies = np.array(
            [(self.typical or {}).get(lang, np.inf) for lang in self.models]
        )
        is_outlier = (
            _novelty_scores(min_entropies - median_entropies[best_indices], lengths)
            > self.max_novelty
        )
        return (
            np.array([*self.models, UNDETERMINED], object)[
                np.where(is_blank, -1, best_indices)
            ],
            np.where(is_blank, 0, score),
            pa.array(min_entropies, mask=is_blank),
            is_blank | is_outlier | (score < self.settings.min_score),
        )


def fit_language_identifier(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Duplicate texts count once per occurrence. Calibration uses a bounded holdout sample and models
    trained without it; the returned models are trained on all rows. If there are too few rows for
    a holdout set, rejection is based on the score alone.
    """
    train_df = labelled_df.where(F.col("lang").isNotNull())
    holdout_fraction = min(0.1, settings.calibration_rows / max(train_df.count(), 1))
    train_df = train_df.select(
        F.col("lang").cast("string"),
        _blank_if_no_letters(to_valid_utf8()).alias("text"),
    )
    train_df = train_df.withColumn(
        "held_back", F.pmod(F.xxhash64("text"), F.lit(2**53)) < holdout_fraction * 2**53
    )

    spark = labelled_df.sparkSession
    with scratch_scope(spark):
        partial_counts_df = train_df.mapInArrow(
            partial(_count_ngrams, settings.order),
            "lang string, ngram string, in_all bigint, in_rest bigint",
        )
        sum_exprs = [F.sum(column).alias(column) for column in ("in_all", "in_rest")]
        counts_df = materialize(
            partial_counts_df.groupBy("lang", "ngram").agg(*sum_exprs)
        )
        full_models, calibration_models = run_concurrently(
            spark,
            [
                partial(_estimate_models, counts_df, name, settings)
                for name in ("in_all", "in_rest")
            ],
        )
    holdout_df = (
        train_df.where("held_back").distinct().orderBy(F.xxhash64("text"), "lang")
    )
    identifier = LanguageIdentifier(calibration_models, settings)
    return replace(
        _calibrate(identifier, holdout_df.limit(settings.calibration_rows)),
        models=full_models,
    )


def _blank_if_no_letters(text: Column) -> Column:
    return F.when(text.rlike(r"\p{L}"), text).otherwise("")


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the one ending at each character, and text offsets.

    The offsets delimit each text in the index array. Letters are lowercased, combining marks are
    kept, and each run of other characters is collapsed to a single space.
    """
    padding = [pa.scalar(" " * width, texts.type) for width in (order - 1, 1, 0)]
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(padding[0], texts, *padding[1:])
    )
    translation_table = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
        translation_table[code_point] = (
            ord(chr(code_point).lower()[0]) if is_word_char else SPACE
        )
    code_points = translation_table[code_points]
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    keep_mask[offsets[:-1, None] + np.arange(order - 1)] = True

    sizes = segment_sums(keep_mask, offsets)
    starts = concat_ranges(lengths_to_offsets(sizes)[:-1], sizes - order + 1)
    windows = sliding_windows(code_points[keep_mask], order)
    ngram_indices, unique_hashes = pd.factorize(hash_rows(windows)[starts])
    representative_starts = np.empty(len(unique_hashes), np.int64)
    representative_starts[ngram_indices] = starts
    return (
        windows[representative_starts],
        ngram_indices,
        lengths_to_offsets(sizes - order + 1),
    )


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_counts = []
    for batch in batches:
        labels_pdf = batch.drop_columns("text").to_pandas()
        for group_key, group_pdf in labels_pdf.groupby(["lang", "held_back"]):
            texts = batch["text"].take(group_pdf.index.to_numpy())
            for chunk in iter_text_chunks(texts):
                buffered_counts.append(
                    _count_chunk_ngrams(texts[chunk], *group_key, order)
                )
                if sum(map(len, buffered_counts)) > 2 * NGRAMS_PER_TASK:
                    buffered_counts = [_merge_counts(buffered_counts)]
                    if len(buffered_counts[0]) > NGRAMS_PER_TASK:
                        yield from buffered_counts.pop().to_batches()
    if buffered_counts:
        yield from _merge_counts(buffered_counts).to_batches()


def _count_chunk_ngrams(
    texts: pa.Array, lang: str, is_held_out: bool, order: int
) -> pa.Table:
    ngrams, ngram_indices, _ = _extract_ngrams(texts, order)
    counts = np.bincount(ngram_indices)
    columns = {
        "lang": pa.repeat(lang, len(ngrams)),
        "ngram": pa.array(ngrams.view(f"<U{order}").ravel(), pa.string()),
        "in_all": counts,
        "in_rest": counts * (not is_held_out),
    }
    return pa.table(columns)


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(counts).group_by(["lang", "ngram"], use_threads=False)
    totals = groups.aggregate([("in_all", "sum"), ("in_rest", "sum")])
    return totals.rename_columns(counts[0].column_names)


def _estimate_models(
    counts: DataFrame, column: str, settings: LanguageSettings
) -> dict[str, CharacterModel]:
    """Estimate models from the counts in ``column``, collecting at most ``max_ngrams`` rows."""
    highest_order_df = counts.select("lang", "ngram", F.col(column).alias("n")).where(
        "n > 0"
    )
    languages = highest_order_df.select("lang").distinct().count()
    if languages > MAX_LANGUAGES:
        raise ValueError(f"lang has {languages} values, more than {MAX_LANGUAGES}")

    # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    suffixes = F.array(
        [F.right("ngram", F.lit(n)) for n in range(1, settings.order + 1)]
    )
    suffixes_df = highest_order_df.select(
        "lang", F.explode(suffixes).alias("longer")
    ).distinct()
    lower_order_groups = suffixes_df.where("length(longer) > 1").groupBy(
        "lang", F.substr("longer", F.lit(2)).alias("ngram")
    )
    ngrams_df = highest_order_df.unionByName(
        lower_order_groups.agg(F.count("*").alias("n"))
    ).withColumns({"length": F.length("ngram"), "magnitude": F.floor(F.log2("n"))})

    length_window = Window.partitionBy("lang", "length")
    n_singletons, n_doubletons = (
        F.sum(F.count_if(F.col("n") == n)).over(length_window) for n in (1, 2)
    )
    histogram_df = ngrams_df.groupBy("lang", "length", "magnitude").agg(
        ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).alias("discount"),
        F.sum(F.count("*"))
        .over(length_window.orderBy(F.desc("magnitude")))
        .alias("as_frequent"),
    )
    context_window = Window.partitionBy("lang", F.left("ngram", F.col("length") - 1))
    max_ngrams_per_order = settings.max_ngrams // max(languages * settings.order, 1)
    table = (
        ngrams_df.withColumn("total", F.sum("n").over(context_window))
        .join(F.broadcast(histogram_df), ["lang", "length", "magnitude"])
        .where(F.col("as_frequent") <= max_ngrams_per_order)
        .selectExpr("lang", "ngram", "(n - discount) / total AS share")
        .toArrow()
        .sort_by("ngram")
    )
    models = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        models[lang] = CharacterModel.of(
            lang_table["ngram"].combine_chunks(), lang_table["share"].to_numpy()
        )
    return models


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame
) -> LanguageIdentifier:
    """Calibrate the identifier on held-out texts.

    Fits ``sharpness`` by maximum likelihood and sets the rejection threshold to a quantile of the
    novelty scores.
    """
    if not identifier.models:
        return identifier

    def score_texts(texts: pa.Array) -> tuple:
        entropies, lengths = identifier.cross_entropies(texts)
        return entropies.tolist(), lengths

    midpoint = (F.length("text") / 2).cast("int")
    excerpts = F.array(
        "text", *[F.substr("text", midpoint, F.lit(n)) for n in EXCERPT_CHARS]
    )
    excerpts_df = holdout_df.where(F.col("lang").isin(*identifier.models)).select(
        "lang", F.explode(excerpts)
    )
    scored_df = with_struct_fields(
        excerpts_df,
        make_batched_udf(score_texts, "entropies array<double>, chars bigint")("col"),
    )
    scored_pdf = scored_df.drop("col").where("chars > 0").toArrow().to_pandas()
    if len(scored_pdf) < MIN_CALIBRATION_TEXTS:
        return identifier

    entropies = np.stack(scored_pdf["entropies"])
    lengths = scored_pdf["chars"].to_numpy()
    label_indices = np.arange(len(scored_pdf)), np.searchsorted(
        list(identifier.models), scored_pdf["lang"]
    )
    sharpness = max(
        np.geomspace(0.01, 10, 61),
        key=lambda value: _log_posteriors(entropies, lengths, value)[
            label_indices
        ].sum(),
    )
    min_entropies = pd.Series(
        entropies.min(axis=1), np.array(list(identifier.models))[entropies.argmin(1)]
    )
    median_entropies = min_entropies.groupby(level=0).median()
    novelty = _novelty_scores(
        min_entropies.to_numpy() - median_entropies[min_entropies.index].to_numpy(),
        lengths,
    )
    max_novelty = np.quantile(
        novelty, 1 - identifier.settings.false_rejection, method="higher"
    )
    return replace(
        identifier,
        sharpness=sharpness,
        typical=median_entropies.to_dict(),
        max_novelty=max_novelty,
    )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return the log posterior probability of each language for each text.

    Characters are not independent, so the logits scale with the square root of the text length.
    """
    logits = -sharpness * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _novelty_scores(excess_entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return excess_entropies / np.sqrt(
        1 / lengths.clip(min=1) + 1 / NOVELTY_SATURATION_CHARS
    )
