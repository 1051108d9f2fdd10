import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nextshelf.llm import jobs
from nextshelf.llm.language import (
    ALPHABET_SIZE,
    LanguageSettings,
    fit_language_identifier,
)
from tests.llm.samples import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Syllables and stop words for the synthetic test languages.
LANGUAGES = {
    "aa": ("ba ko ri mu ten sal dor vi".split(), ["ka", "mo"]),
    "bb": ("sch ung ri ein ko ber ü st".split(), ["der", "und"]),
}
UNKNOWN = ("wy xq zho jje fp ha yt cz".split(), ["qo", "wz"])


def make_labelled_rows(seeds, n_words=40):
    return [
        (seed, generate_text(seed, n_words, *vocabulary), lang)
        for seed in seeds
        for lang, vocabulary in LANGUAGES.items()
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        *make_labelled_rows(range(300)),
        (1, None, "aa"),
        (2, "123", "cc"),
        (3, "no language", None),
    ]
    return fit_language_identifier(
        with_conflicting_columns(create_documents_df(spark, rows))
    )


def kneser_ney_bits(train_texts, text, order):
    """Compute cross-entropy in bits using the standard interpolated Kneser-Ney recursion."""

    def extract_ngrams(text):
        padded = (
            " " * (order - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
        )
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {
        order: Counter(
            ngram for train_text in train_texts for ngram in extract_ngrams(train_text)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        same_context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not same_context_counts:
            return probability(ngram[1:])
        backoff_mass = discount * len(same_context_counts) * probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            same_context_counts
        )

    return -np.mean([math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropy_matches_interpolated_kneser_ney(identifier):
    texts = ["Bakori, DER üst... ka?", "xyz 東京", "b"]
    entropies, _ = identifier.cross_entropies(pa.array(texts))
    assert list(identifier.models) == ["aa", "bb"]
    for lang_index, lang in enumerate(identifier.models):
        train_texts = [
            text for _, text, label in make_labelled_rows(range(300)) if label == lang
        ]
        expected = [kneser_ney_bits(train_texts, text, 4) for text in texts]
        assert entropies[:, lang_index] == pytest.approx(expected)


def test_pruned_model_respects_max_ngrams_and_stays_normalized(spark):
    pruned = fit_language_identifier(
        create_documents_df(spark, make_labelled_rows(range(40))),
        LanguageSettings(max_ngrams=400),
    )
    assert sum(np.count_nonzero(model.share) for model in pruned.models.values()) <= 400
    ngrams = np.tile(np.array([*map(ord, " ko"), 0], np.uint32), (ALPHABET_SIZE, 1))
    ngrams[:, -1] = np.arange(ALPHABET_SIZE)
    assert [
        np.exp2(-bits).sum() for bits in pruned.surprisals(ngrams)
    ] == pytest.approx([1, 1])


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    unknown_rows = [
        (seed, generate_text(seed, 40, *UNKNOWN), "zz") for seed in range(20)
    ]
    result = identifier.identify(
        create_documents_df(spark, make_labelled_rows(range(1000, 1100)) + unknown_rows)
    ).collect()
    known_rows = [row for row in result if row.lang != "zz"]
    assert all(row.lang_pred == row.lang and row.score > 0.99 for row in known_rows)
    assert sum(row.rejected for row in known_rows) <= 4
    assert all(
        row.rejected and row.lang_pred in LANGUAGES
        for row in result
        if row.lang == "zz"
    )


def test_handles_edge_case_rows(spark, identifier):
    result = identifier.identify(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    ).collect()
    assert len(result) == len(edge_case_rows())
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert (
            0.5 <= row.score <= 1
            if has_letter
            else (row.score, row.rejected) == (0, True)
        )
    assert_extra_columns_preserved(result, ["score"])


def test_breaks_ties_by_language_code(spark):
    docs_df = create_documents_df(
        spark, [(1, "same text", "yy"), (2, "same text", "xx")]
    )
    result = fit_language_identifier(docs_df).identify(docs_df).collect()
    assert [(row.lang_pred, row.score) for row in result] == [
        ("xx", pytest.approx(0.5))
    ] * 2


def test_distinguishes_languages_by_vowel_signs(spark):
    docs_df = create_documents_df(spark, [(1, "कि किकि", "xx"), (2, "कु कुकु", "yy")])
    assert all(
        row.lang_pred == row.lang
        for row in fit_language_identifier(docs_df).identify(docs_df).collect()
    )


def test_empty_tables(spark, identifier):
    assert identifier.identify(create_documents_df(spark, [])).collect() == []
    (row,) = (
        fit_language_identifier(create_documents_df(spark, []))
        .identify(create_documents_df(spark, [(1, "a")]))
        .collect()
    )
    assert (row.lang_pred, row.score) == ("und", 0)


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    result = (
        jobs.identify_languages(spark, medium_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    assert np.mean([row.lang_pred == row.lang for row in result if row.held_out]) > 0.97
