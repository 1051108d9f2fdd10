import random
from collections import Counter
from hashlib import sha256
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest

from nextshelf.llm import blocking, jobs, repeated_lines
from nextshelf.llm.repeated_lines import (
    LineDedupSettings,
    remove_repeated_lines,
    compute_minhash_signatures,
)
from tests.helpers import settings
from tests.llm.samples import (
    assert_extra_columns_preserved,
    row_multiset,
    brute_force_components,
    create_documents_df,
    make_near_duplicate,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SMALL_BLOCKS_CONF = {
    "spark.nextshelf.task_rows": 5_000,
    "spark.nextshelf.hot_key_rows": 40,
}


def shingles(line):
    return {line[i : i + 5] for i in range(max(len(line) - 4, 1))}


def brute_force_deduplicate(rows):
    """Map each ``doc_id`` to its deduplicated text by comparing all line pairs. Ids must be unique."""
    rows = sorted(rows)
    lines = {
        (doc_id, i): line
        for doc_id, text in rows
        for i, line in enumerate(text.split("\n"))
    }
    line_keys = [key for key, line in lines.items() if line.strip()]
    shingle_sets = [shingles(lines[key].strip()) for key in line_keys]

    def is_similar(a, b):
        small, large = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        return 5 * small >= 4 * large and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * (small + large)

    for index, first_index in enumerate(
        brute_force_components(len(line_keys), is_similar)
    ):
        if index != first_index:
            del lines[line_keys[index]]
    return {
        doc_id: "\n".join(lines[key] for key in lines if key[0] == doc_id)
        for doc_id, _ in rows
    }


def collect_texts(result):
    return {row.doc_id: row.text for row in result.collect()}


@pytest.mark.parametrize("length", [13, 22, 49, 400])
def test_pairs_at_the_threshold_nearly_always_share_a_band(length):
    rng = random.Random(length)
    shift = (length - 4) // 9
    texts = [
        "".join(rng.choices(ascii_letters + "é", k=length + shift)) for _ in range(1000)
    ]
    left = compute_minhash_signatures(
        LineDedupSettings(), pa.array([text[:length] for text in texts])
    )
    right = compute_minhash_signatures(
        LineDedupSettings(), pa.array([text[shift:] for text in texts])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert (left == right).reshape(1000, 20, 6).all(axis=2).any(axis=1).mean() >= 0.99
    assert (
        not (left == np.roll(right, 1, axis=0)).reshape(1000, 20, 6).all(axis=2).any()
    )


def test_keeps_first_occurrence_of_exact_and_near_duplicates(spark):
    line = generate_text(1, 40)
    other_line = generate_text(2, 40)
    rows = [
        (2, f"{line}\n\n{other_line}\nok\n  {other_line}\r\n \nok"),
        (1, f"{make_near_duplicate(line, 1)}\nOK"),
        (3, line),
        (None, f"{other_line}\nlast"),
        (4, "twice\ntwice"),
        (4, "twice\ntwice"),
    ]
    result = remove_repeated_lines(create_documents_df(spark, rows)).collect()
    assert row_multiset(result, "doc_id", "text", "n_lines", "n_removed_lines") == {
        (1, rows[1][1], 2, 0): 1,
        (2, f"\n{other_line}\nok\n ", 5, 3): 1,
        (3, "", 1, 1): 1,
        (None, "last", 2, 1): 1,
        (4, "twice", 2, 1): 2,
    }


def test_handles_edge_case_rows(spark):
    result = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    ).collect()
    assert row_multiset(result, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in edge_case_rows()
    )
    unchanged_rows = [
        row for row in edge_case_rows() if row[0] not in (None, 6, 2**63 - 1)
    ]
    assert set(unchanged_rows) <= set(row_multiset(result, "doc_id", "text"))
    assert {
        row.doc_id for row in result if generate_text("shared", 60) in (row.text or "")
    } == {6}
    assert_extra_columns_preserved(result, [])


@pytest.mark.parametrize("crowded", [20, 1_000])
def test_deduplicates_groups_larger_than_a_block(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_lines, "CROWDED_BUCKET", crowded)
    base_line = generate_text("base", 30)
    chain_words = generate_text("chain", 300).split()
    lines = [
        make_near_duplicate(base_line, seed, 1 + seed % 2) for seed in range(150)
    ] + [base_line] * 40
    lines += [make_near_duplicate(base_line, seed, 9) for seed in range(30)]
    lines += [" ".join(chain_words[start : start + 40]) for start in range(0, 200, 2)]
    random.Random(1).shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]
    with settings(spark, SMALL_BLOCKS_CONF):
        assert collect_texts(
            remove_repeated_lines(create_documents_df(spark, rows))
        ) == brute_force_deduplicate(rows)


@pytest.fixture
def small_crowds(monkeypatch):
    monkeypatch.setattr(repeated_lines, "CROWDED_BUCKET", 10)


def test_large_near_duplicate_group_has_bounded_shuffle_volume(
    spark, small_crowds, travelled
):
    rows = [(i, f"{generate_text('base', 60)} {i}") for i in range(600)]
    with settings(spark, SMALL_BLOCKS_CONF):
        result = collect_texts(remove_repeated_lines(create_documents_df(spark, rows)))
    assert [doc_id for doc_id, text in result.items() if text] == [0]
    assert sum(travelled) < 5 * len(rows)


def test_lines_sharing_a_template_are_not_compared_pairwise(
    spark, small_crowds, travelled
):
    rows = [
        (i, f"{generate_text('template', 20)} {sha256(bytes(i)).hexdigest()}")
        for i in range(600)
    ]
    with settings(spark, SMALL_BLOCKS_CONF):
        result = remove_repeated_lines(
            create_documents_df(spark, [*rows, (600, rows[7][1] + "!")])
        )
        assert collect_texts(result) == {**dict(rows), 600: ""}
    assert sum(travelled) < len(rows)


def test_hot_buckets_are_pruned_in_batches(spark, small_crowds, monkeypatch):
    against_sample = repeated_lines.against_sample
    batch_sizes = []

    def record_batch_size(rows, *args):
        batch_sizes.append(rows.count())
        return against_sample(rows, *args)

    monkeypatch.setattr(repeated_lines, "against_sample", record_batch_size)
    rows = [(i, f"{generate_text(i % 5, 60)} {i}") for i in range(300)]
    with settings(spark, SMALL_BLOCKS_CONF):
        result = collect_texts(remove_repeated_lines(create_documents_df(spark, rows)))
    assert result == {doc_id: text if doc_id < 5 else "" for doc_id, text in rows}
    assert max(batch_sizes) < sum(batch_sizes) / 2


def test_false_positive_candidates_are_shuffled_in_batches(
    spark, travelled, monkeypatch
):
    monkeypatch.setattr(blocking, "MIN_PASS_BLOCKS", 16)
    lines = [generate_text(seed, 30) for seed in range(200)]
    rows = list(enumerate([*lines, lines[7] + "!"]))
    with settings(spark, SMALL_BLOCKS_CONF):
        result = remove_repeated_lines(
            create_documents_df(spark, rows), LineDedupSettings(bands=40, rows=1)
        )
        assert collect_texts(result) == brute_force_deduplicate(rows)
    assert sum(travelled) > 4 * len(rows)
    assert max(travelled) < sum(travelled) / 2


def test_empty_table(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = brute_force_deduplicate(list(collect_texts(docs).items()))
    assert collect_texts(jobs.dedup_lines(spark, small_dir)) == expected
