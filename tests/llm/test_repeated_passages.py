import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextshelf.llm import jobs, string_runs
from nextshelf.llm.ragged import lengths_to_offsets
from nextshelf.llm.repeated_passages import (
    SortSettings,
    _find_hot_anchors,
    remove_repeated_passages,
)
from nextshelf.llm.suffixes import SuffixSampler
from tests.llm.samples import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_near_duplicate,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5).map(bytes)


def brute_force_remove_passages(rows, min_length=50):
    """Yield ``(doc_id, removed ranges, kept bytes)`` per row by indexing every byte window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for i in range(len(data) - min_length + 1):
            first_doc_by_window.setdefault(data[i : i + min_length], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[i : i + min_length]] < doc_id
            ):
                removal_mask[i : i + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def count_removal_results(result):
    return Counter(
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept_bytes)) for r in result
    )


def merge_and_decode_runs(runs):
    runs = [
        np.array([list(s) for s in sorted(run)], np.uint8).reshape(-1, 5)
        for run in runs
    ]
    prefix_lengths = np.concatenate(
        [string_runs.common_prefix_lengths(run) for run in runs]
    )
    strings = string_runs.front_decode(
        string_runs.front_encode(np.concatenate(runs), prefix_lengths),
        prefix_lengths,
        5,
    )
    order, prefix_lengths = string_runs.merge_runs(
        strings, prefix_lengths, lengths_to_offsets(list(map(len, runs)))
    )
    return [bytes(row) for row in strings[order]], prefix_lengths.tolist()


@settings(deadline=None)
@given(st.lists(st.lists(STRINGS, max_size=80), min_size=1, max_size=9))
def test_merging_front_coded_runs_returns_sorted_strings_and_prefix_lengths(runs):
    expected = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert merge_and_decode_runs(runs) == (expected, prefix_lengths)


def test_loser_trees_skip_known_common_prefixes(monkeypatch):
    original_compare = string_runs.LoserTrees._compare
    matched_lengths = []

    def spy_compare(trees, left, right, known_lengths):
        is_smaller, shared_lengths = original_compare(trees, left, right, known_lengths)
        matched_lengths.append((shared_lengths - known_lengths).sum())
        return is_smaller, shared_lengths

    monkeypatch.setattr(string_runs.LoserTrees, "_compare", spy_compare)
    monkeypatch.setattr(string_runs, "LANE_STRINGS", 10_000)
    rng = random.Random(1)
    runs = [[bytes(rng.choices(b"abcd", k=5)) for _ in range(300)] for _ in range(7)]
    known_prefix_total = sum(sum(merge_and_decode_runs([run])[1]) for run in runs)
    _, prefix_lengths = merge_and_decode_runs(runs)
    assert 0 < sum(matched_lengths) <= sum(prefix_lengths) - known_prefix_total


@pytest.mark.parametrize("length", [10, 11, 50])
def test_identical_windows_select_same_anchor_offset(length):
    data = np.random.default_rng(1).choice(
        np.frombuffer(b"aaaaaaaaaaab", np.uint8), 20_000
    )
    sampler = SuffixSampler(length)
    offset_by_window = {}
    for start, anchor in enumerate(sampler.anchors(data)):
        assert start <= anchor <= start + length - sampler.anchor
        assert (
            offset_by_window.setdefault(bytes(data[start:][:length]), anchor - start)
            == anchor - start
        )


def test_handles_edge_case_rows(spark):
    result = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    ).collect()
    assert count_removal_results(result) == Counter(
        brute_force_remove_passages(edge_case_rows())
    )
    assert_extra_columns_preserved(result, ["removed"])


def test_min_passage_length_is_an_exact_byte_count(spark):
    passage = generate_text(1, 20).replace("é", "e")
    rows = [
        (1, f"<{passage[:50]}>"),
        (2, f"({passage[:49]})"),
        (3, f"[{passage[:50]}]"),
    ]
    rows += [(4, passage[60:109] + "é"), (5, passage[60:109] + "è")]
    rows += [(6, passage[:25]), (7, passage[25:50])]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(create_documents_df(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in result.items() if row.removed} == {3, 5}
    assert (result[3].kept_text, result[5].kept_bytes, result[5].kept_text) == (
        "[]",
        b"\xa8",
        "�",
    )


@pytest.mark.parametrize("length", [31, 50])
def test_multilevel_sort_with_hot_anchors_matches_brute_force(
    spark, tight_limits, length
):
    rng = random.Random(2)
    passage = generate_text("hot", 9)
    base = generate_text("base", 80)
    rows = [
        (i, generate_text(i, 6) + passage[i % 12 :] + generate_text(i + 0.5, 6))
        for i in range(300)
    ]
    rows += [(300 + i, make_near_duplicate(base, i, 4)) for i in range(40)]
    rows += [
        (400 + i, "".join(rng.choices("aaaaaaaaaaaaab", k=300))) for i in range(40)
    ]
    docs_df = create_documents_df(spark, rows, partitions=5)
    assert len(
        _find_hot_anchors(
            docs_df.selectExpr("doc_id", "0L AS variant", "text"), SuffixSampler(length)
        )
    )
    result_df = remove_repeated_passages(
        docs_df, length, SortSettings(run_strings=400, max_ways=3)
    )
    assert count_removal_results(result_df.collect()) == Counter(
        brute_force_remove_passages(rows, length)
    )


def test_handles_long_single_character_runs(spark):
    docs_df = create_documents_df(spark, [(1, "a" * 300_000), (2, "b" + "a" * 400_000)])
    result = remove_repeated_passages(docs_df).collect()
    assert count_removal_results(result) == Counter(
        [(1, (), b"a" * 300_000), (2, ((1, 400_001),), b"b")]
    )


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = set()
    for doc_id, spans, kept_bytes in brute_force_remove_passages(rows):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.add(
            (doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), digest)
        )
    assert set(jobs.dedup_passages(spark, small_dir).collect()) == expected
