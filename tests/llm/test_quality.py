import re
from collections import Counter

import duckdb
import pytest

from nextshelf.llm import jobs
from nextshelf.llm.quality import QualityRule, apply_quality_rules
from nextshelf.llm.statements import BASE_QUALITY_COUNTS
from tests.llm.samples import (
    assert_extra_columns_preserved,
    row_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (20, "a a a"),
        (21, "a a a a"),
        (22, "a b c x a b c\n#\n \n \n#\n#\r"),
    ]
    result = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert row_multiset(result, "doc_id", *COUNT_COLUMNS) == Counter(
        (i, *reference_quality_counts(t)) for i, t in rows
    )
    assert all(row.failed_rules == ["too_short"] for row in result if not row.n_words)
    assert_extra_columns_preserved(result, ["kept", "n_words"])


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = generate_text(1, 120).split()
    lines = [" ".join(words[i : i + 20]) for i in range(0, 120, 20)]
    # Synthetic low-quality texts, keyed by the rule each one should fail.
    failing_texts = {
        "too_short": " ".join(words[:49]),
        "repeated_words": " ".join(words[:30] * 2),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in words),
        "symbols": " ".join(f"{word}#" if len(word) > 3 else word for word in words),
        "few_letters": " ".join(f"{word} {10**6 + i}" for i, word in enumerate(words)),
        "capitals": " ".join(words).upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": "\n".join(line + "\nhome" * 2 for line in lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    rows = [(0, text, None, rule_name) for rule_name, text in failing_texts.items()]
    rows += [(0, "\n".join(lines)), (0, " ".join(words[:50]))]
    for row in apply_quality_rules(create_documents_df(spark, rows)).collect():
        assert row.failed_rules == ([row.source] if row.source else [])
        assert row.kept == (row.source is None)


def test_ratio_thresholds_are_inclusive(spark):
    rules = [QualityRule("half", "n_stop_words", "n_words", low=0.5, high=0.5)]
    docs_df = create_documents_df(
        spark, [(1, "Ja nee"), (2, "ja ja nee"), (3, "ja nee nee"), (4, "")]
    )
    result = (
        apply_quality_rules(docs_df, rules, stop_words=["ja"]).filter("kept").collect()
    )
    assert {row.doc_id for row in result} == {1, 4}


def test_empty_table(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []


def test_filter_plan_has_no_shuffle_python_udf_or_recomputation(spark, small_dir):
    filtered_df = apply_quality_rules(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python", plan)
    assert plan.count("split(") == 1


def test_job_matches_sql_and_quality_labels(spark, medium_dir):
    result = jobs.judge_quality(spark, medium_dir).collect()
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    expected = Counter(connection.sql(BASE_QUALITY_COUNTS).fetchall())
    assert row_multiset(result, "doc_id", *COUNT_COLUMNS, "base_failed") == expected

    labels = connection.sql(
        f"SELECT doc_id, quality FROM '{medium_dir}/labels.parquet'"
    ).fetchall()
    predictions = {row.doc_id: row.kept for row in result if not row.base_failed}
    matches = [
        predictions[doc_id] == bool(label)
        for doc_id, label in labels
        if doc_id in predictions
    ]
    assert sum(matches) / len(matches) == pytest.approx(1, abs=0.05)
