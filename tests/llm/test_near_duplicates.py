import random
import re
from collections import Counter

import duckdb
import numpy as np

from nextshelf.llm import incidence, jobs
from nextshelf.llm.near_duplicates import drop_near_duplicates, jaccard_join
from nextshelf.llm.ragged import lengths_to_offsets
from nextshelf.llm.statements import NEAR_DUPLICATE_GROUPS
from nextshelf.llm.union_find import merge_forests
from nextshelf.sources.storage import materialize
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

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
SMALL_BLOCKS_CONF = {
    "spark.nextshelf.task_rows": 10_000,
    "spark.nextshelf.hot_key_rows": 40,
}


def brute_force_near_duplicates(rows):
    shingles = []
    for _, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )

    def is_linked(a, b):
        return a != b and 0 < 4 * len(shingles[a] | shingles[b]) <= 5 * len(
            shingles[a] & shingles[b]
        )

    labels = brute_force_components(len(rows), is_linked)
    for a, (doc_id, _) in enumerate(rows):
        member_ids = [
            other_id for (other_id, _), label in zip(rows, labels) if label == labels[a]
        ]
        component_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        yield doc_id, len(shingles[a]), component_id, sum(
            is_linked(a, b) for b in range(len(rows))
        )


def make_skewed_rows():
    """Build a large near-duplicate group, a chain of overlapping texts, and texts sharing a passage."""
    base = generate_text("base", 100)
    passage = generate_text("passage", 40)
    chain = generate_text("chain", 400).split()
    texts = [make_near_duplicate(base, seed, 1 + seed % 3) for seed in range(120)] + [
        base
    ] * 30
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 300, 5)]
    texts += [f"{passage} {generate_text(seed, seed % 12)}" for seed in range(80)]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def test_sparse_product_matches_dense_product(monkeypatch):
    monkeypatch.setattr(incidence, "STRIP_CELLS", 2_000)
    dense = np.random.default_rng(1).random((90, 300)) < np.geomspace(0.005, 0.9, 300)
    matrix = incidence.IncidenceMatrix.of(
        np.nonzero(dense)[1], lengths_to_offsets(dense.sum(axis=1))
    )
    left = np.arange(0, 90, 2)
    right = np.arange(10, 90)
    strips = [counts for _, counts in matrix.overlaps(left, right)]
    assert len(strips) > 1
    assert (np.vstack(strips) == dense[left].astype(int) @ dense[right].T).all()


def test_handles_edge_case_rows(spark):
    result = jaccard_join(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    ).collect()
    assert row_multiset(result, *RESULT_COLUMNS) == Counter(
        brute_force_near_duplicates(edge_case_rows())
    )
    assert_extra_columns_preserved(result, ["component_id"])


def test_jaccard_threshold_is_inclusive(spark):
    a = generate_text("a", 104).split()
    b = generate_text("b", 104).split()
    rows = list(enumerate(map(" ".join, [a, a[:84], b, b[:83]])))
    result = jaccard_join(create_documents_df(spark, rows)).collect()
    expected = [(0, 100, 0, 1), (1, 80, 0, 1), (2, 100, 2, 0), (3, 79, 3, 0)]
    assert row_multiset(result, *RESULT_COLUMNS) == Counter(expected)


def test_finds_all_links_in_groups_larger_than_a_block(spark):
    expected = list(brute_force_near_duplicates(make_skewed_rows()))
    docs_df = create_documents_df(spark, make_skewed_rows())
    with settings(spark, SMALL_BLOCKS_CONF):
        assert row_multiset(
            jaccard_join(docs_df).collect(), *RESULT_COLUMNS
        ) == Counter(expected)
        retained_ids = [row.doc_id for row in drop_near_duplicates(docs_df).collect()]
    assert sorted(retained_ids) == sorted(
        {component_id for _, _, component_id, _ in expected}
    )


def test_counts_links_between_close_duplicates_with_bounded_shuffle(spark, travelled):
    rows = [(i, make_near_duplicate(generate_text("base", 150), i)) for i in range(600)]
    with settings(spark, SMALL_BLOCKS_CONF):
        result = jaccard_join(create_documents_df(spark, rows * 2)).collect()
    assert row_multiset(result, "component_id", "n_links") == {(0, 1_199): 1_200}
    assert sum(travelled) < 3 * len(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, make_near_duplicate(text, 1)),
        (3, text),
        (3, text),
        (None, text),
        (3, generate_text(2, 9)),
    ]
    rows += [
        (None, generate_text(3, 9)),
        (None, generate_text(3, 9)),
        (8, None),
        (8, None),
        (9, None),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert row_multiset(result, "doc_id") == {(3,): 2, (None,): 1, (8,): 1, (9,): 1}
    assert_extra_columns_preserved(result, [])


def test_merge_forests_assigns_one_root_per_long_chain(spark):
    nodes = random.Random(1).sample(range(1_000), 400)
    edges = [(a, b) for i, (a, b) in enumerate(zip(nodes, nodes[1:])) if i != 149]
    rows = [row for a, b in edges for row in ((a, a), (b, a))]
    with settings(spark, {"spark.nextshelf.task_rows": 100}):
        forests_df = materialize(
            spark.createDataFrame(rows, "member bigint, root bigint")
        )
        roots = dict(merge_forests(forests_df).collect())
    assert sorted(Counter(roots.values()).values()) == [150, 250]
    assert len({roots[member] for member in nodes[:150]}) == 1


def test_empty_table(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_job_matches_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    expected = Counter(connection.sql(NEAR_DUPLICATE_GROUPS).fetchall())
    assert (
        row_multiset(
            jobs.group_near_duplicates(spark, medium_dir).collect(), *RESULT_COLUMNS
        )
        == expected
    )
