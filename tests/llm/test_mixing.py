import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextshelf.llm import jobs
from nextshelf.llm.mixing import (
    MarginTarget,
    fit_mixture,
    classify_topic_by_keywords,
    rake,
)
from tests.helpers import settings
from tests.llm.samples import (
    assert_extra_columns_preserved,
    row_multiset,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)

TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "forum": 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"general": 0.7, "legal": 0.3},
}


def token_shares(rows, group_column, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += len(row.text.split()) * row[weight_column]
    return {
        value: tokens / totals.total() for value, tokens in totals.items() if tokens
    }


def test_raking_preserves_odds_ratio_and_matches_margins():
    cells = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    token_counts = np.array([400.0, 100, 100, 100])
    fitted_counts = token_counts * rake(
        cells, token_counts, [np.array([30.0, 30]), np.array([30.0, 30])]
    )
    assert fitted_counts == pytest.approx([20, 10, 10, 20])


def test_raking_redistributes_shortfall_of_saturated_cell():
    cells = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    token_counts = np.array([900.0, 90, 90, 9])
    fitted_counts = token_counts * rake(
        cells, token_counts, [np.array([150.0, 80]), np.array([150.0, 80])]
    )
    assert fitted_counts == pytest.approx([79, 71, 71, 9])


def test_category_target_is_capped_at_available_tokens(spark):
    sizes = {"a": 5, "b": 99, "c": 99, "d": 99}
    docs_df = create_documents_df(
        spark, [(1, "word " * size, "en", name) for name, size in sizes.items()]
    )
    margin = MarginTarget("source", weights={"a": 1, "b": 1, "c": 2, "d": 0})
    report = sorted(fit_mixture(docs_df, [margin], 80 / 302).report.collect())
    assert [row.available for row in report] == list(sizes.values())
    assert [row.target for row in report] == pytest.approx([5, 25, 50, 0])
    assert [row.expected for row in report] == pytest.approx([5, 25, 50, 0])


def test_rare_sources_get_individual_targets(spark):
    sizes = [10_000] + [1, 4] * 1_500
    docs_df = create_documents_df(
        spark, [(i, "word " * size, "en", f"s{i}") for i, size in enumerate(sizes)]
    )
    # The square roots of the sizes sum to 4,600, so each source's target is sqrt(size) / 2 tokens.
    mixture = fit_mixture(
        docs_df, [MarginTarget("source", exponent=0.5)], 2_300 / sum(sizes)
    )
    result = sorted(mixture.draw(docs_df).select("doc_id", "probability").collect())
    assert [row.probability for row in result] == pytest.approx(
        [0.005] + [0.5, 0.25] * 1_500
    )


def test_distributed_raking_matches_single_task_result(spark):
    rng = random.Random(2)
    sources = [None, "hot", "hot", "hot", *(f"s{i}" for i in range(6))]
    rows = [
        (
            doc_id,
            "word " * rng.randint(0, 9),
            rng.choice(["en", "de", "fr", None]),
            source,
        )
        for doc_id, source in enumerate([*sources * 20, "tiny", "tiny", "tiny"])
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    margins = [
        MarginTarget("source", exponent=0.5),
        MarginTarget("lang", weights={"en": 2, "de": 0, None: 3}),
    ]

    def compute_probabilities():
        result = (
            fit_mixture(docs_df, margins, 0.5, max_sweeps=3).draw(docs_df).collect()
        )
        assert_extra_columns_preserved(result, ["probability"])
        return [row.probability for row in sorted(result)]

    single_task_probabilities = compute_probabilities()
    low_limits = {"spark.nextshelf.task_rows": 10, "spark.nextshelf.hot_key_rows": 4}
    with settings(spark, {**low_limits, "spark.sql.autoBroadcastJoinThreshold": -1}):
        assert compute_probabilities() == pytest.approx(
            single_task_probabilities, rel=1e-12
        )
    assert {0, 1} < set(single_task_probabilities)


def test_distributed_raking_stops_on_convergence(spark):
    docs_df = create_documents_df(
        spark, [(1, "a", "en", "small"), (2, "a b c d", "de", "large")]
    )
    margins = [
        MarginTarget("source", exponent=0),
        MarginTarget("lang", weights={None: 1}),
    ]
    with settings(spark, {"spark.nextshelf.task_rows": 1}):
        result = fit_mixture(docs_df, margins, 0.2).draw(docs_df).collect()
    assert [row.probability for row in sorted(result)] == pytest.approx([0.5, 0.125])


def test_unseen_combination_has_zero_probability(spark):
    docs_df = create_documents_df(spark, [(1, "a", None, "x"), (2, "b", "x", None)])
    mixture = fit_mixture(
        docs_df.where("doc_id = 1"), [MarginTarget("source"), MarginTarget("lang")], 1
    )
    assert [row.probability for row in sorted(mixture.draw(docs_df).collect())] == [
        1,
        0,
    ]


def test_sample_matches_target_proportions(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(12_000):
        source = rng.choices(["web", "books", "forum", "spam"], [6, 2, 1, 1])[0]
        lang = "de" if rng.random() < (0.5 if source == "books" else 0.2) else "en"
        topic_prefix = "Copyright " * (rng.random() < 0.2)
        words = "word " * rng.randint(1, 9 if lang == "en" else 15)
        rows.append((doc_id, topic_prefix + words, lang, source))
    docs_df = create_documents_df(spark, rows).withColumn(
        "topic", classify_topic_by_keywords()
    )
    mixture = fit_mixture(
        docs_df, [MarginTarget(name, weights=TARGETS[name]) for name in TARGETS], 0.3
    )
    result = mixture.draw(docs_df).collect()
    for column, targets in TARGETS.items():
        assert token_shares(result, column, "probability") == pytest.approx(targets)
        assert token_shares(result, column, "sampled") == pytest.approx(
            targets, abs=0.03
        )
    token_counts = [len(row.text.split()) for row in result]
    assert np.average(
        [row.probability for row in result], weights=token_counts
    ) == pytest.approx(0.3)
    assert all(
        row.expected == pytest.approx(row.target) for row in mixture.report.collect()
    )

    baseline_sample = row_multiset(result, "doc_id", "sampled")
    assert (
        row_multiset(
            mixture.draw(docs_df.repartition(7)).collect(), "doc_id", "sampled"
        )
        == baseline_sample
    )
    assert (
        row_multiset(mixture.draw(docs_df, seed=2).collect(), "doc_id", "sampled")
        != baseline_sample
    )


def test_first_margin_takes_precedence_on_conflict(spark):
    docs_df = create_documents_df(
        spark, [(1, "a", "en", "web"), (2, "b", "de", "books")]
    )
    margins = [
        MarginTarget("source", weights={"web": 3, None: 1}),
        MarginTarget("lang", exponent=0),
    ]
    result = (
        fit_mixture(docs_df, margins, 0.5, tokens=F.lit(100)).draw(docs_df).collect()
    )
    probabilities = {row.source: row.probability for row in result}
    assert probabilities == pytest.approx({"web": 0.75, "books": 0.25})


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    result = jobs.fit_tempered_mixture(docs_df).draw(docs_df).collect()
    assert row_multiset(result, "doc_id", "text") == Counter(edge_case_rows())
    assert [row.probability for row in result] == pytest.approx([0.8] * len(result))
    assert len(row_multiset(result, "doc_id", "text", "sampled")) == len(
        set(edge_case_rows())
    )
    assert_extra_columns_preserved(result, ["probability"])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_when_corpus_has_no_tokens(spark, rows):
    docs_df = create_documents_df(spark, rows)
    result = jobs.fit_tempered_mixture(docs_df).draw(docs_df).collect()
    assert [row.sampled for row in result] == [False] * len(rows)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(
            create_documents_df(spark, [(1, "a")]),
            [MarginTarget("lang", weights={"en": -1})],
            0.5,
        )


def test_job_samples_target_token_fraction(spark, large_dir):
    result = jobs.mix_sources(spark, large_dir).toArrow().to_pandas()
    assert np.average(result.probability, weights=result.n_tokens) == pytest.approx(0.8)
    assert np.average(result.sampled, weights=result.n_tokens) == pytest.approx(
        0.8, abs=0.03
    )
    mean_probability_by_lang = result.groupby("lang").probability.mean()
    assert mean_probability_by_lang.idxmin() == result.lang.mode()[0]
