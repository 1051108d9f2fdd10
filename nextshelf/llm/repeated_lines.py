"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are dropped first. Each distinct line gets a MinHash signature of its character
shingles, lines that share an LSH band are verified by their exact Jaccard similarity, and union-find
groups the verified pairs into connected components. One line per component is retained.

Signatures use one-permutation hashing: each shingle is hashed once into a bin, and each empty bin
copies a filled one found through its own probe sequence (Shrivastava, "Optimal Densification for
Fast and Accurate Minwise Hashing", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrays import find_run_starts
from nextshelf.functions.draws import bucket
from nextshelf.llm.blocking import (
    against_sample,
    link_similar_members,
    count_passes,
    find_shared_keys,
)
from nextshelf.llm.frames import (
    run_with_scratch_cleanup,
    iter_text_chunks,
    to_valid_utf8,
    with_struct_fields,
    join_lookup,
)
from nextshelf.llm.incidence import (
    IncidenceMatrix,
    SortedSets,
    as_fraction,
    meets_jaccard_threshold,
)
from nextshelf.llm.ragged import (
    to_code_points,
    lookup_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    hash_rows,
    mix_bits,
    sorted_unique_per_sequence,
    sliding_windows,
)
from nextshelf.llm.union_find import union_sets
from nextshelf.operators.skew import HotKeys, lookup
from nextshelf.sources.storage import materialize

# ASCII whitespace that is ignored at the start and end of a line.
TRIM_CHARS = " \t\v\f\r"
EMPTY_BIN = np.iinfo(np.uint64).max
# Templated lines can fill an LSH bucket without being similar enough to match. Above this bucket
# size, all-pairs verification is too expensive.
CROWDED_BUCKET = 1_000
# The sample size per hot bucket, and the fraction of sampled lines above which a shingle counts as
# part of the template.
TEMPLATE_SAMPLE_SIZE = 100
TEMPLATE_SHARE = 0.2
# Splitting a bucket uses up to this many bytes of disk per byte of line text.
CUT_BYTES = 8


@dataclass(frozen=True)
class LineDedupSettings:
    """Similarity and LSH candidate generation settings for line deduplication.

    A pair with similarity ``s`` is a candidate with probability about ``1 - (1 - s^rows)^bands``:
    by default 99.8 percent at 0.8, and 1.4 percent at 0.3.

    Attributes:
        shingle_chars: characters per shingle. Shorter lines only match exact duplicates.
        threshold: the minimum Jaccard similarity for two lines to match.
        bands: bands per signature.
        rows: bins per band.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    bands: int = 20
    rows: int = 6


def remove_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Each component retains the line with the smallest ``doc_id`` (nulls last) and then the smallest
    line number. Lines are compared in full, ignoring leading and trailing whitespace. Blank lines
    are retained but not counted, and a null text stays null. Rows with the same id and text are one
    document and get the same result; other id ties are broken by a hash of the text. Empty input
    gives empty output, and existing columns with an output name are overwritten.
    """
    as_fraction(settings.threshold)
    max_id = F.lit(np.iinfo(np.int64).max)
    join_keys = {
        "id": F.coalesce(F.col("doc_id").cast("bigint"), max_id),
        "hash": F.xxhash64(to_valid_utf8()),
    }
    lines = F.split(to_valid_utf8(), "\n")
    keyed = docs.select(
        *[key.alias(name) for name, key in join_keys.items()], lines.alias("lines")
    )
    retained_lines = run_with_scratch_cleanup(
        docs.sparkSession, partial(_find_retained_lines, keyed, settings)
    )
    docs, retained_col = join_lookup(docs, retained_lines, join_keys)

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.coalesce(F.col(retained_col)["numbers"], F.array())
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_trim_line(line) == "", i))
        )
        output_lines = F.transform(
            F.sort_array(F.concat(retained_indices, blank_indices)), lambda i: lines[i]
        )
        n_lines = (F.size(lines) - F.size(blank_indices)).cast("bigint")
        return F.struct(
            F.when(F.col("text").isNotNull(), F.concat_ws("\n", output_lines)).alias(
                "text"
            ),
            n_lines.alias("n_lines"),
            (n_lines - F.size(retained_indices)).alias("n_removed_lines"),
        )

    return with_struct_fields(docs, F.transform(F.array(lines), rebuild_text)[0]).drop(
        retained_col
    )


def compute_minhash_signatures(
    settings: LineDedupSettings, lines: pa.Array
) -> np.ndarray:
    """Return one row of MinHash values per line. Each line must contain at least one shingle."""
    hashes, offsets = _hash_shingles(settings, lines)
    n_bins = settings.bands * settings.rows
    bin_indices = hashes.view(np.int64) & 0xFFFFFFFF
    bin_indices *= n_bins
    bin_indices >>= 32
    bin_indices += np.repeat(
        np.arange(len(lines), dtype=np.int32) * n_bins, np.diff(offsets)
    )
    min_hashes = np.full(len(lines) * n_bins, EMPTY_BIN, np.uint64)
    np.minimum.at(min_hashes, bin_indices, hashes)

    signatures = min_hashes.copy()
    empty_indices = np.flatnonzero(min_hashes == EMPTY_BIN)
    local_bins = empty_indices % n_bins
    probe_order = (
        mix_bits(np.arange(n_bins * n_bins, dtype=np.uint64))
        .reshape(n_bins, n_bins)
        .argsort(axis=0)
    )
    for probe_offsets in probe_order - np.arange(n_bins):
        if not len(empty_indices):
            break
        signatures[empty_indices] = probed = min_hashes.take(
            empty_indices + probe_offsets.take(local_bins)
        )
        still_empty = np.flatnonzero(probed == EMPTY_BIN)
        empty_indices = empty_indices.take(still_empty)
        local_bins = local_bins.take(still_empty)
    return signatures.reshape(len(lines), n_bins)


def _trim_line(line: Column) -> Column:
    """Trim a line only if it starts or ends with whitespace, since trimming scans the whole line."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in TRIM_CHARS)
    )
    return F.when(needs_trim, F.btrim(line, F.lit(TRIM_CHARS))).otherwise(line)


def _find_retained_lines(keyed: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return ``id, hash, numbers``: the numbers of the non-blank lines retained in each document."""
    lines = materialize(
        keyed.select("id", "hash", F.posexplode("lines").alias("number", "line"))
        .select(
            _trim_line(F.col("line")).alias("text"),
            F.struct("id", "hash", "number").alias("place"),
        )
        .filter("text != ''")
        .groupBy("text")
        .agg(F.min("place").alias("place"))
        .withColumn("member", F.monotonically_increasing_id())
    )
    has_shingle = F.substr("text", F.lit(settings.shingle_chars), F.lit(1)) != ""
    members = lines.filter(has_shingle).select("member", "text")
    bands = find_shared_keys(
        members, partial(_compute_band_keys, settings), lines.count() * settings.bands
    )
    blocking_keys = _split_hot_buckets(members, bands, settings)
    components = link_similar_members(
        members, blocking_keys, partial(_verify_candidate_pairs, settings)
    )
    return (
        lines.join(components, "member", "left")
        .groupBy(F.coalesce("root", "member"))
        .agg(F.min("place").alias("place"))
        .select("place.*")
        .repartition("id", "hash")
        .groupBy("id", "hash")
        .agg(F.collect_list("number").alias("numbers"))
    )


def _split_hot_buckets(
    members: DataFrame, bands: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Split each hot bucket in ``bands`` into sub-buckets without losing any matching pairs.

    A line may be in a hot bucket of every band, and gets many sub-bucket keys in each, few of which
    are shared. To limit disk usage, its text is stored once and each pass splits a subset of buckets.
    """
    hot_buckets = materialize(
        bands.groupBy("key").count().filter(F.col("count") > CROWDED_BUCKET)
    )
    if hot_buckets.isEmpty():
        return bands
    hot_keys = HotKeys(bands, "key")
    buckets = F.collect_list(F.struct("key", "count")).alias("buckets")
    hot_members = lookup(bands, hot_buckets, hot_keys).groupBy("member").agg(buckets)
    hot_members = materialize(hot_members.join(members, "member"))
    total_bytes = hot_members.agg(
        F.sum(F.size("buckets").cast("bigint") * F.octet_length("text"))
    ).first()[0]
    n_passes = min(count_passes(members, CUT_BYTES * total_bytes), hot_buckets.count())
    entries = hot_members.select("member", "text", F.inline("buckets"))
    shards = (
        entries.filter(bucket(n_passes, "key") == pass_index)
        for pass_index in range(n_passes)
    )
    sub_buckets = [
        run_with_scratch_cleanup(
            bands.sparkSession, partial(_build_sub_buckets, shard, settings)
        )
        for shard in shards
    ]
    return materialize(
        reduce(
            DataFrame.unionByName,
            sub_buckets,
            lookup(bands, hot_buckets, hot_keys, "left_anti"),
        )
    )


def _build_sub_buckets(crowd: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return ``key, member`` for the sub-buckets in which the lines of ``crowd`` must be compared."""
    sub_buckets = against_sample(
        crowd.withColumn("parts", F.ceil(F.col("count") / CROWDED_BUCKET)),
        "key",
        F.pmod(F.xxhash64("text"), "count") < TEMPLATE_SAMPLE_SIZE,
        partial(_compute_sub_bucket_keys, settings),
        "key bigint, member bigint, stays boolean",
    )
    # A sub-bucket is redundant if all its lines stay in the parent bucket and are compared there.
    key_flags = sub_buckets.groupBy("key").agg(
        F.expr("count(*) > 1 AND NOT bool_and(stays) AS is_needed")
    )
    return lookup(
        sub_buckets.drop("stays"), key_flags.filter("is_needed"), "key", "left_semi"
    )


def _compute_sub_bucket_keys(
    settings: LineDedupSettings, lines: pa.Table, sample: pa.Array
) -> pa.Table:
    """Compute sub-bucket keys by prefix filtering.

    Under any fixed shingle order, matching lines share a shingle in their prefixes. A prefix is one
    longer than the number of unmatched shingles the threshold allows for that line.

    Shingles are ordered rarest first in a sample of the bucket, and each prefix shingle defines a
    sub-bucket. Frequent shingles form the template: a line with any of them in its prefix also
    stays in the parent bucket.
    """
    sample_hashes, _ = sorted_unique_per_sequence(*_hash_shingles(settings, sample))
    unique_hashes, counts = np.unique(sample_hashes, return_counts=True)
    numerator, denominator = as_fraction(settings.threshold).as_integer_ratio()
    texts = lines["text"].combine_chunks()
    key_tables = [
        lines.select(["key", "member"])[:0].append_column(
            "stays", pa.array([], pa.bool_())
        )
    ]
    for chunk in iter_text_chunks(texts):
        hashes, offsets = sorted_unique_per_sequence(
            *_hash_shingles(settings, texts[chunk])
        )
        frequencies = np.append(counts, 0)[lookup_sorted(unique_hashes, hashes)]
        rows = parent_indices(offsets)
        prefix_lengths = np.diff(offsets) * (denominator - numerator) // denominator + 1
        prefix_indices = np.lexsort([frequencies, rows])[
            concat_ranges(offsets[:-1], prefix_lengths)
        ]
        is_template = frequencies[prefix_indices] > TEMPLATE_SHARE * len(sample)
        sub_keys = np.where(is_template, 0, hashes[prefix_indices].view(np.int64))
        stays_in_parent = (
            np.repeat(is_template[np.cumsum(prefix_lengths) - 1], prefix_lengths)
            & ~is_template
        )
        members = lines["member"][chunk].take(rows[prefix_indices])
        keys = pa.table(
            {
                "key": sub_keys ^ lines["key"][0].as_py(),
                "member": members,
                "stays": stays_in_parent,
            }
        )
        key_tables.append(keys.take(find_run_starts(sub_keys, rows[prefix_indices])))
    return pa.concat_tables(key_tables)


def _hash_shingles(
    settings: LineDedupSettings, lines: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = to_code_points(lines)
    tail_length = settings.shingle_chars - 1
    is_valid_start = np.ones(len(code_points), bool)
    is_valid_start[
        concat_ranges(offsets[1:] - tail_length, np.full(len(lines), tail_length))
    ] = False
    hashes = hash_rows(sliding_windows(code_points, settings.shingle_chars))
    return hashes[is_valid_start[: len(hashes)]], lengths_to_offsets(
        np.diff(offsets) - tail_length
    )


def _compute_band_keys(
    settings: LineDedupSettings, lines: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    keys = hash_rows(
        compute_minhash_signatures(settings, lines).reshape(-1, settings.rows)
    )
    keys += np.tile(np.arange(settings.bands, dtype=np.uint64), len(lines))
    return keys, np.arange(len(lines) + 1) * settings.bands


def _verify_candidate_pairs(
    settings: LineDedupSettings, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Verify the pairs that share a key: first one pair per line, then those not yet connected."""
    incidence = IncidenceMatrix.of(
        tile["keys"].flatten().to_numpy(), tile["keys"].offsets.to_numpy()
    )
    pairs = incidence.meetings(
        np.flatnonzero(tile["caller"]), np.flatnonzero(tile["host"])
    )
    shingles = SortedSets(*_hash_shingles(settings, tile["text"]))
    roots = np.arange(len(tile))
    threshold = as_fraction(settings.threshold)
    sizes = shingles.sizes[pairs]
    pairs = pairs[
        :, meets_jaccard_threshold(threshold, sizes.min(axis=0), sizes.sum(axis=0))
    ]
    first_indices = find_run_starts(pairs[0])
    for pair_batch in (
        pairs[:, first_indices],
        np.delete(pairs, first_indices, axis=1),
    ):
        a, b = pair_batch[:, roots[pair_batch[0]] != roots[pair_batch[1]]]
        is_match = meets_jaccard_threshold(
            threshold, shingles.overlaps(a, b), shingles.sizes[a] + shingles.sizes[b]
        )
        union_sets(roots, a[is_match], b[is_match])
    return roots, np.zeros(len(tile), np.int64)
