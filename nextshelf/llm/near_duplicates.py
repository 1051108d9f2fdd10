"""Exact Jaccard self-join of documents on word n-grams, as a blocked sparse matrix product.

If ``A`` is the document-by-n-gram incidence matrix, ``A`` times its transpose gives every pairwise
intersection size. Prefix filtering prunes almost all blocks of that product: two matching sets must
share one of the rarest ``size - ceil(threshold * size) + 1`` n-grams of each. The remaining blocks
are multiplied in full, in tasks that emit a union-find forest instead of pairs. Identical texts are
deduplicated first. N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.llm.blocking import (
    against_sample,
    link_similar_members,
    build_prefix_keys,
    with_set_sizes,
)
from nextshelf.llm.frames import run_with_scratch_cleanup, to_valid_utf8, join_lookup
from nextshelf.llm.incidence import (
    IncidenceMatrix,
    as_fraction,
    meets_jaccard_threshold,
)
from nextshelf.llm.ragged import (
    GOLDEN_GAMMA,
    uint64_windows,
    lookup_sorted,
    to_flat_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    hash_rows,
    mix_bits,
    sorted_unique_per_sequence,
    segment_sums,
    sliding_windows,
)
from nextshelf.llm.union_find import union_sets
from nextshelf.operators.skew import lookup, unique_column_name
from nextshelf.sources.storage import materialize

# Number of members sampled from a large cluster to estimate its template (majority n-grams).
TEMPLATE_SAMPLE_SIZE = 15


def jaccard_join(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links``.

    A document's shingles are its distinct n-grams of ``words`` words after ASCII lowercasing, or
    its whole word sequence if that is shorter. Two rows are linked if their Jaccard similarity is
    at least ``threshold`` (inclusive). ``component_id`` is the smallest ``doc_id`` in the row's
    connected component, including its own, or null if all are null. Null and blank texts have no
    shingles and no links. Every row counts, so duplicate rows link to each other. Empty input gives
    empty output, and existing columns with the output names are overwritten.

    Finding components takes time linear in the size of a near-duplicate group. Counting links also
    compares each member that is not close to the group's template against all other members.
    """
    docs, group_col = _with_duplicate_groups(docs, words, threshold, count_links)
    group = F.col(group_col)
    is_blank = group["size"] == 0
    output_cols = {
        "n_shingles": group["size"],
        "component_id": F.when(is_blank, F.col("doc_id")).otherwise(group["first_id"]),
    }
    if count_links:
        output_cols["n_links"] = F.when(is_blank, 0).otherwise(group["links"])
    return docs.withColumns(output_cols).drop(group_col)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unmodified row per connected component of ``jaccard_join``.

    The row with the smallest ``doc_id`` is kept, nulls last, with ties broken by row hash. Rows
    with null or blank text have no links and are kept, except for exact duplicate rows.
    """
    docs, group_col = _with_duplicate_groups(docs, words, threshold, count_links=False)
    group = F.col(group_col)
    rank_col = unique_column_name(docs, "place")
    is_blank = group["size"] == 0
    row_hash = F.unhex(F.md5(F.to_json(F.struct("*").dropFields(group_col))))
    dedup_key = F.struct(group["root"], F.when(is_blank, row_hash))
    candidates = docs.filter(is_blank | F.col("doc_id").eqNullSafe(group["first_id"]))
    ranked = candidates.withColumn(
        rank_col, F.struct(dedup_key.alias("rivals"), row_hash.alias("content"))
    )
    window = Window.partitionBy(F.col(rank_col)["rivals"]).orderBy(
        F.col(rank_col)["content"]
    )
    ranked = ranked.drop(group_col).withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def shingles(words: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text, and their offsets."""
    hashes, offsets = _hash_words(texts)
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + words - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes
    counts = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    ngrams = hash_rows(sliding_windows(padded, words))[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    return sorted_unique_per_sequence(ngrams, lengths_to_offsets(counts))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word by summing the hashes of its 8-byte chunks."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = to_flat_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), space, empty)
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    chunk_offsets = lengths_to_offsets((ends - starts + 7) // 8)
    word_idx = parent_indices(chunk_offsets)
    byte_pos = starts[word_idx] + 8 * (
        np.arange(len(word_idx)) - chunk_offsets[word_idx]
    )
    bytes_left = (ends[word_idx] - byte_pos).astype(np.uint64)
    shift = 8 * (8 - np.minimum(bytes_left, 8))
    hashes = mix_bits(
        mix_bits(uint64_windows(data)[byte_pos] << shift) + bytes_left * GOLDEN_GAMMA
    )
    return np.add.reduceat(hashes, chunk_offsets[:-1]), np.searchsorted(starts, offsets)


def _with_duplicate_groups(
    docs: DataFrame, words: int, threshold: float, count_links: bool
) -> tuple[DataFrame, str]:
    if words < 1:
        raise ValueError(f"an n-gram needs at least one word, got {words}")
    rows = docs.select(F.col("doc_id").cast("bigint"), to_valid_utf8().alias("text"))
    find_groups = partial(
        _find_duplicate_groups, rows, words, as_fraction(threshold), count_links
    )
    return join_lookup(
        docs,
        run_with_scratch_cleanup(docs.sparkSession, find_groups),
        _fingerprint(to_valid_utf8()),
    )


def _fingerprint(text: Column) -> dict[str, Column]:
    return {"text_hash": F.xxhash64(text), "digest": F.unhex(F.sha2(text, 256))}


def _find_duplicate_groups(
    rows: DataFrame, words: int, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return the fingerprint and ``size, root, first_id, links`` for each distinct text."""
    by_text = rows.groupBy("text")
    distinct = by_text.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    texts = materialize(
        with_set_sizes(distinct, partial(shingles, words)).withColumns(
            {"member": F.monotonically_increasing_id(), **_fingerprint(F.col("text"))}
        )
    )
    linked = link_similar_members(
        texts.select("member", "text", "copies"),
        build_prefix_keys(texts, partial(shingles, words), threshold, passes=2),
        partial(_compare_tile, words, threshold),
        partial(_find_cliques, words, threshold) if count_links else None,
    )
    members = materialize(
        texts.drop("text")
        .join(linked, "member", "left")
        .withColumns(
            {
                "root": F.coalesce("root", "member"),
                "links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
            }
        )
    )
    # Spark can split a skewed join partition only if both sides are plain tables.
    min_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("first_id"))
    )
    return lookup(members, min_ids, "root").drop("member", "doc_id", "copies")


def _find_cliques(words: int, threshold: Fraction, crowd: DataFrame) -> DataFrame:
    """Return ``member, root, links`` for members that form a clique in each large cluster."""
    is_sampled = F.pmod(F.xxhash64("text"), "size") < TEMPLATE_SAMPLE_SIZE * F.col(
        "weight"
    )
    schema = "member bigint, cluster bigint, copies bigint"
    cliques = against_sample(
        crowd,
        "cluster",
        is_sampled,
        partial(_select_near_template, words, threshold),
        schema,
    )
    totals = cliques.groupBy("cluster").agg(
        F.min("member").alias("root"), F.sum("copies").alias("n")
    )
    return lookup(cliques, totals, "cluster").selectExpr(
        "member", "root", "n - copies AS links"
    )


def _select_near_template(
    words: int, threshold: Fraction, members: pa.Table, sample: pa.Array
) -> pa.Table:
    """Return the members close to the template: the n-grams found in most of the sampled texts.

    The intersection of two sets includes every template n-gram that neither is missing, and their
    union exceeds the template only by their extra n-grams. A member is close if its missing and
    extra n-grams use at most half of the slack that the threshold allows.
    """
    sample_ngrams, counts = np.unique(shingles(words, sample)[0], return_counts=True)
    template = sample_ngrams[2 * counts > len(sample)]
    ngrams, offsets = shingles(words, members["text"].combine_chunks())
    overlap = segment_sums(lookup_sorted(template, ngrams) >= 0, offsets)
    missing = len(template) - overlap
    extra = np.diff(offsets) - overlap
    min_intersection = len(template) - 2 * missing
    max_union = len(template) + 2 * extra
    is_close = meets_jaccard_threshold(
        threshold, min_intersection, min_intersection + max_union
    )
    return members.select(["member", "cluster", "copies"]).filter(is_close)


def _compare_tile(
    words: int, threshold: Fraction, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    matrix = IncidenceMatrix.of(*shingles(words, tile["text"]))
    sizes = matrix.sizes
    copies = tile["copies"].to_numpy()
    right = np.flatnonzero(tile["host"])
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    known_cluster = np.where(tile["connected"], tile["cluster"], ~roots)
    for left, overlaps in matrix.overlaps(np.flatnonzero(tile["caller"]), right):
        is_link = meets_jaccard_threshold(
            threshold, overlaps, sizes[left, None] + sizes[right]
        )
        is_link &= (left[:, None] > right) & (
            known_cluster[left, None] != known_cluster[right]
        )
        link_counts[left] += np.einsum("ij,j->i", is_link, copies[right])
        link_counts[right] += np.einsum("ij,i->j", is_link, copies[left])
        # Union one link per row first. That connects most of a group, so few other links matter.
        has_link = is_link.any(axis=1)
        union_sets(roots, left[has_link], right[is_link.argmax(axis=1)[has_link]])
        i, j = np.nonzero(is_link & (roots[left, None] != roots[right]))
        union_sets(roots, left[i], right[j])
    return roots, link_counts
