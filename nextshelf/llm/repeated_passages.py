"""Removal of passages that occur in an earlier document, using a distributed merge sort.

Each task sorts the sampled suffixes of its texts (see ``suffixes``) into runs, and partitions them
into buckets with front coding. A bucket's runs are merged with loser trees that reuse the longest
common prefix (LCP) lengths from that encoding. The fan-out per run is bounded so that runs stay long
enough to compress, which means a large corpus takes several levels of merging and repartitioning.
The result is exact: hashes are only used for partitioning, and equality is checked on the bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrays import find_run_starts
from nextshelf.functions.draws import bucket
from nextshelf.limits import Limits, count_chunks
from nextshelf.llm.frames import (
    make_batched_udf,
    run_with_scratch_cleanup,
    to_valid_utf8,
    with_struct_fields,
    join_lookup,
)
from nextshelf.llm.ragged import (
    lookup_sorted,
    to_flat_bytes,
    batch_by_size,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_binary,
    to_list,
)
from nextshelf.llm.suffixes import (
    Run,
    SuffixSampler,
    merge_serialized_runs,
    hash_prefixes,
    sort_run,
)
from nextshelf.operators.skew import SAMPLES_PER_HOT_KEY
from nextshelf.operators.tiles import group_by_tile
from nextshelf.sources.storage import materialize

# Number of windows sampled at a time, regardless of document boundaries.
SLAB_BYTES = 1 << 17
# Hot anchors are stored by their hash modulo this value, which bounds the lookup table's size.
HOT_SLOTS = 1 << 24
RUNS_SCHEMA = "bucket bigint, source bigint, payload binary"
REPEATS_SCHEMA = "doc_id bigint, variant bigint, start bigint, end bigint"


@dataclass(frozen=True)
class SortSettings:
    """Tuning settings for the distributed sort. They do not affect the result.

    Attributes:
        run_strings: the number of strings that a task sorts or merges at a time.
        max_ways: the maximum fan-out of a run, and so roughly the fan-in of a merge.
        passes: sequential passes per merge level, each sorting one shard of the anchors. Each pass
            costs a scan, and only one shard's runs are on disk at a time.
    """

    run_strings: int = 200_000
    max_ways: int = 1_024
    passes: int = 2

    def __post_init__(self) -> None:
        if self.run_strings < 1 or self.max_ways < 2 or self.passes < 1:
            raise ValueError(f"need at least one string, two ways and one pass: {self}")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, settings: SortSettings = SortSettings()
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Adds ``removed`` (the sorted, maximal byte ranges ``start, end``), the remaining ``kept_bytes``,
    and ``kept_text``, in which a partially removed character becomes U+FFFD. Substrings are matched
    on the full UTF-8 input texts and never span documents. A null text is treated as empty. Rows
    with the same ``doc_id`` are not deduplicated against each other, so duplicate rows get the same
    result. Rows with a null id are excluded from matching. Empty input gives empty output, and
    existing columns with an output name are overwritten.
    """
    if not 10 <= min_bytes <= 250:
        raise ValueError(f"min_bytes must be from 10 to 250, got {min_bytes}")
    doc_id = F.col("doc_id").cast("bigint")
    duplicate_ids = (
        docs.groupBy(doc_id.alias("id")).count().filter("count > 1 AND id IS NOT NULL")
    )
    docs, duplicate_col = join_lookup(docs, materialize(duplicate_ids), {"id": doc_id})
    variant = F.when(
        F.col(duplicate_col).isNotNull(), F.xxhash64(to_valid_utf8())
    ).otherwise(0)
    texts = docs.select(doc_id, variant.alias("variant"), to_valid_utf8().alias("text"))

    find_repeats = partial(
        _find_repeats, texts.dropna(subset="doc_id"), SuffixSampler(min_bytes), settings
    )
    join_keys = {"doc_id": doc_id, "variant": variant}
    docs, repeats_col = join_lookup(
        docs, run_with_scratch_cleanup(docs.sparkSession, find_repeats), join_keys
    )
    remove_udf = make_batched_udf(
        _remove_byte_ranges,
        "removed array<struct<start: bigint, end: bigint>>, kept_bytes binary",
    )
    docs = with_struct_fields(
        docs, remove_udf(to_valid_utf8(), F.col(repeats_col)["ranges"])
    ).drop(duplicate_col, repeats_col)
    return docs.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_repeats(
    texts: DataFrame, sampler: SuffixSampler, settings: SortSettings
) -> DataFrame:
    """Return ``doc_id, variant, ranges``. Ranges pack start and length into a bigint and may overlap."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = count_chunks(
        3 * total_bytes // (2 * sampler.reach), settings.run_strings * settings.passes
    )
    n_levels = next(n for n in count(1) if n * settings.max_ways**n >= n_buckets)
    fan_out = math.ceil(count_chunks(n_buckets, n_levels) ** (1 / n_levels))
    settings = replace(settings, passes=settings.passes * n_levels)
    sort_pass = _SortPass(sampler, settings, _find_hot_anchors(texts, sampler), fan_out)

    # A retried task must emit the same runs regardless of its input row order.
    texts = texts.sortWithinPartitions("doc_id", "variant")
    pass_results = []
    for pass_index in range(settings.passes):
        sort_pass = replace(sort_pass, share=pass_index)
        runs = texts.mapInArrow(sort_pass.first_runs, RUNS_SCHEMA)
        for level in range(1, n_levels):
            tiles_per_bucket = fan_out ** (n_levels - level)
            runs = runs.withColumn(
                "tile",
                F.col("bucket") * tiles_per_bucket + bucket(tiles_per_bucket, "source"),
            )
            runs = group_by_tile(runs, fan_out**n_levels).applyInArrow(
                sort_pass.merger(level), RUNS_SCHEMA
            )
        grouped_runs = group_by_tile(
            runs.withColumnRenamed("bucket", "tile"), fan_out**n_levels
        )
        pass_results.append(
            materialize(grouped_runs.applyInArrow(sort_pass.resolver(), REPEATS_SCHEMA))
        )
    repeats = reduce(DataFrame.unionByName, pass_results).repartition(
        "doc_id", "variant"
    )
    packed_range = F.shiftleft("start", 32) + (F.col("end") - F.col("start"))
    return repeats.groupBy("doc_id", "variant").agg(
        F.collect_set(packed_range).alias("ranges")
    )


def _find_hot_anchors(texts: DataFrame, sampler: SuffixSampler) -> np.ndarray:
    """Return the hash slots of anchors that occur in too many distinct contexts for one bucket.

    An estimate from a sample is sufficient, since they only affect partitioning.
    """
    threshold = Limits.of(texts.sparkSession).hot_key_rows
    stride = count_chunks(threshold, SAMPLES_PER_HOT_KEY)
    sort_pass = _SortPass(sampler, SortSettings(passes=1), np.empty(0, np.int32), 1)

    def hash_sampled_strings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in sort_pass.sample(batches):
            hash_columns = [
                hash_prefixes(run.strings, n) >> 1
                for n in (sampler.anchor, sampler.width)
            ]
            yield pa.record_batch(
                [column.view(np.int64) for column in hash_columns], ["anchor", "string"]
            )

    sample = texts.filter(bucket(stride, "doc_id", "variant") == 0)
    by_anchor = (
        sample.mapInArrow(hash_sampled_strings, "anchor bigint, string bigint")
        .distinct()
        .groupBy("anchor")
    )
    hot_anchors = by_anchor.count().filter(F.col("count") * stride > threshold)
    slots = hot_anchors.select((F.col("anchor") % HOT_SLOTS).cast("int")).distinct()
    return np.sort(slots.toArrow().column(0).to_numpy())


@dataclass(frozen=True)
class _SortPass:
    """Executor-side logic for one pass of the sort.

    A string's routing key is the hash of its anchor. For a hot anchor, each window instead becomes
    a separate string, routed by the hash of all its bytes. The key modulo ``passes`` selects the
    pass, and the base-``ways`` digits of the quotient select the partition at each level.
    """

    sampler: SuffixSampler
    settings: SortSettings
    hot_slots: np.ndarray
    ways: int
    share: int = 0

    def sample(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Run]:
        """Yield the unsorted strings of this pass, one slab at a time."""
        for batch in batches:
            data, offsets = to_flat_bytes(batch["text"])
            doc_keys = np.column_stack(
                [batch["doc_id"].to_numpy(), batch["variant"].to_numpy()]
            )
            for start in range(0, len(data) - self.sampler.length + 1, SLAB_BYTES):
                slab = data[start : start + SLAB_BYTES + self.sampler.length - 1]
                yield self._sample_slab(slab, offsets - start, doc_keys)

    def first_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the strings of an input partition into runs and split each run into buckets."""
        target_size = self.settings.run_strings
        run_batches = batch_by_size(
            self.sample(batches), lambda run: len(run.strings), target_size
        )
        for source, runs in enumerate(
            run_batches, TaskContext.get().partitionId() << 32
        ):
            run = sort_run(self.sampler, Run.concatenate(runs))
            runs.clear()
            yield from self._deal(run, 0, 0, source).to_batches()

    def merger(self, level: int):
        """Return a function that merges a subset of a bucket's runs and repartitions the result."""

        def merge(runs: pa.Table) -> pa.Table:
            run, _ = merge_serialized_runs(
                self.sampler, runs.sort_by("source")["payload"].to_pylist()
            )
            return self._deal(
                run, level, runs["bucket"][0].as_py(), runs["tile"][0].as_py()
            )

        return merge

    def resolver(self):
        """Return a function that merges all runs of a final bucket and emits the repeated ranges."""

        def resolve(runs: pa.Table) -> pa.Table:
            run, lcp_lengths = merge_serialized_runs(
                self.sampler, runs["payload"].to_pylist()
            )
            repeats = run.resolve(self.sampler, lcp_lengths)
            return pa.table(list(repeats.T), ["doc_id", "variant", "start", "end"])

        return resolve

    def _sample_slab(
        self, data: np.ndarray, offsets: np.ndarray, doc_keys: np.ndarray
    ) -> Run:
        anchors = self.sampler.anchors(data)
        is_start = np.r_[True, anchors[1:] != anchors[:-1]]
        is_start[offsets[(offsets > 0) & (offsets < len(anchors))]] = True
        first = np.flatnonzero(is_start)
        rows = np.searchsorted(offsets, first, "right") - 1
        last_in_text = offsets[rows + 1] - self.sampler.length
        last = np.minimum(np.r_[first[1:], len(anchors)] - 1, last_in_text)
        rows, first, last = (values[first <= last] for values in (rows, first, last))
        strings = self.sampler.strings(data, anchors[first], first, last)

        routing_keys, is_hot = self._routes(strings)
        if is_hot.any():
            copies = np.where(is_hot, last - first + 1, 1)
            rows, extra_windows = np.repeat(rows, copies), np.repeat(
                last - first + 1 - copies, copies
            )
            first = concat_ranges(first, copies)
            strings = self.sampler.strings(
                data, anchors[first], first, first + extra_windows
            )
            routing_keys, _ = self._routes(strings)

        selected = np.flatnonzero(routing_keys % self.settings.passes == self.share)
        anchor_offsets = anchors[first[selected]] - offsets[rows[selected]]
        occurrences = np.column_stack(
            [np.arange(len(selected)), doc_keys[rows[selected]], anchor_offsets]
        )
        return Run(
            strings.take(selected, axis=0), occurrences, np.empty((0, 4), np.int64)
        )

    def _routes(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        routing_keys = (hash_prefixes(strings, self.sampler.anchor) >> 1).view(np.int64)
        is_hot = (
            lookup_sorted(self.hot_slots, (routing_keys % HOT_SLOTS).astype(np.int32))
            >= 0
        )
        routing_keys[is_hot] = hash_prefixes(strings[is_hot], self.sampler.width) >> 1
        return routing_keys, is_hot

    def _deal(self, run: Run, level: int, parent_bucket: int, source: int) -> pa.Table:
        routing_keys, _ = self._routes(run.strings)
        partition_ids = (
            routing_keys // (self.settings.passes * self.ways**level) % self.ways
        )
        partitions, payloads = zip(*run.deal(partition_ids, self.ways))
        buckets = parent_bucket * self.ways + np.array(partitions)
        return pa.table(
            {
                "bucket": buckets,
                "source": [source] * len(partitions),
                "payload": payloads,
            }
        )


def _remove_byte_ranges(
    texts: pa.Array, found: pa.ListArray
) -> tuple[pa.Array, pa.Array]:
    data, offsets = to_flat_bytes(texts)
    packed_ranges = found.flatten().to_numpy()
    rows = np.repeat(
        np.arange(len(texts)), found.value_lengths().fill_null(0).to_numpy()
    )
    starts = offsets[rows] + (packed_ranges >> 32)
    starts, ends = np.sort(starts), np.sort(starts + (packed_ranges & 0xFFFFFFFF))

    first_indices = find_run_starts(rows, np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[first_indices]
    ends = ends[np.roll(first_indices, -1) - 1]
    rows = rows[first_indices]
    relative_bounds = [starts - offsets[rows], ends - offsets[rows]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    boundaries = np.r_[0, np.column_stack([starts, ends]).ravel(), len(data)]
    is_retained = np.repeat(
        np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
    )
    retained_offsets = offsets - lengths_to_offsets(
        segment_sums(ends - starts, span_offsets)
    )
    return to_list(spans, span_offsets), to_binary(data[is_retained], retained_offsets)
