"""Blocking: co-locate texts that share a key in bounded tiles, without materializing pairs.

Texts, called *members*, are clustered by blocking key, and clusters are packed into *blocks*. A
member is compared within its own block, and is replicated to another block only if it shares a key
with a member there. A group of duplicates is therefore shuffled once, rather than once per pair or
key. Oversized clusters are split across blocks, and blocks with too many probe rows are replicated.

Chance key collisions become more frequent as the corpus grows. Routing is therefore planned without
the text column, and blocks are compared in passes, each freeing its shuffle files before the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions.arrays import find_run_starts
from nextshelf.functions.draws import bucket
from nextshelf.limits import Limits, count_chunks
from nextshelf.llm.frames import (
    make_batched_udf,
    run_with_scratch_cleanup,
    iter_text_chunks,
    with_struct_fields,
)
from nextshelf.llm.ragged import to_flat_bytes, batch_by_size, mix_bits, to_binary
from nextshelf.llm.union_find import merge_forests
from nextshelf.operators.skew import HotKeys, lookup
from nextshelf.sources.storage import materialize

# Returns the distinct keys of each text as a flat array and its offsets.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Takes a tile and links each probe row (``caller``) to matching earlier build rows (``host``).
# Returns, for every row, the first row of its connected component and its link count.
CompareFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

# Multiplied by the ``task_rows`` limit to get the block size in bytes.
BYTES_PER_TASK_ROW = 4
# Per-member overhead added to the text size, which bounds the row count of a block.
MEMBER_BYTES = 1_000
# Minimum shuffle budget per pass, in blocks, regardless of corpus size.
MIN_PASS_BLOCKS = 256


def count_passes(members_df: DataFrame, shuffle_bytes: int) -> int:
    """Return the number of passes needed to shuffle ``shuffle_bytes``.

    Each pass is capped at the total ``text`` size or the minimum pass budget, whichever is larger.
    """
    min_pass_bytes = (
        MIN_PASS_BLOCKS
        * BYTES_PER_TASK_ROW
        * Limits.of(members_df.sparkSession).task_rows
    )
    if shuffle_bytes <= min_pass_bytes:
        return 1
    return count_chunks(
        shuffle_bytes,
        max(min_pass_bytes, members_df.agg(F.sum(F.octet_length("text"))).first()[0]),
    )


def find_shared_keys(
    members_df: DataFrame, key_fn: KeyFunction, total_keys: int, passes: int = 1
) -> DataFrame:
    """Return ``key, member`` postings for keys shared by multiple members.

    Expects materialized ``member, text`` rows with non-negative member ids. Most keys occur once
    and are filtered out in packed arrays, which are far cheaper than rows. The key space is split
    into ``passes`` partitions, processed one at a time.
    """
    spark = members_df.sparkSession
    batch_size = 2 * Limits.of(spark).task_rows
    num_buckets = max(
        count_chunks(total_keys, batch_size * passes),
        spark.sparkContext.defaultParallelism,
    )

    def iter_postings(
        pass_index: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                keys, offsets = key_fn(batch["text"][chunk])
                member_ids = np.repeat(
                    batch["member"][chunk].to_numpy(), np.diff(offsets)
                )
                in_pass = (keys >> 40) % passes == pass_index
                yield np.array([keys[in_pass].view(np.int64), member_ids[in_pass]])

    def pack_postings(
        pass_index: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunks in batch_by_size(
            iter_postings(pass_index, batches), lambda chunk: chunk.shape[1], batch_size
        ):
            yield _deal(*np.hstack(chunks), num_buckets)

    texts_df = members_df.select("member", "text")
    pass_dfs = (
        texts_df.mapInArrow(
            partial(pack_postings, pass_index), "bucket bigint, postings binary"
        )
        .groupBy("bucket")
        .applyInArrow(_drop_singleton_keys, "key bigint, member bigint")
        for pass_index in range(passes)
    )
    return reduce(DataFrame.unionByName, map(materialize, pass_dfs))


def with_set_sizes(members_df: DataFrame, set_fn: KeyFunction) -> DataFrame:
    """Add a ``size`` column with the cardinality of each text's set."""
    size_udf = make_batched_udf(
        lambda texts: [np.diff(set_fn(texts)[1])], "size bigint"
    )
    return with_struct_fields(members_df, size_udf("text"))


def build_prefix_keys(
    members_df: DataFrame, set_fn: KeyFunction, threshold: Fraction, passes: int = 1
) -> DataFrame:
    """Build materialized ``key, member`` postings for prefix filtering.

    Any two sets with Jaccard similarity of at least ``threshold`` share a key. ``members_df`` must
    be materialized with a ``size`` column. A set's prefix is its ``size - min_overlap + 1`` rarest
    elements. Elements unique to the set count towards the prefix but cannot match, so most sets
    produce no keys.
    """
    shared_df = find_shared_keys(
        members_df, set_fn, members_df.agg(F.sum("size")).first()[0] or 0, passes
    )
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = F.expr(f"({numerator} * size + {denominator - 1}) DIV {denominator}")
    counts_df = shared_df.groupBy("member").count().join(members_df, "member")
    prefix_lengths_df = counts_df.select(
        "member", (F.col("count") - min_overlap + 1).alias("room")
    ).where("room > 0")
    frequencies_df = shared_df.groupBy("key").agg(F.count("*").alias("frequency"))
    rank = F.row_number().over(Window.partitionBy("member").orderBy("frequency", "key"))
    ranked_df = (
        lookup(shared_df, frequencies_df, "key")
        .join(prefix_lengths_df, "member")
        .withColumn("place", rank)
    )
    return materialize(ranked_df.where("place <= room").select("key", "member"))


def _deal(keys: np.ndarray, member_ids: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition postings into packed buckets.

    Two postings are enough to detect a shared key, so any others are flagged as shared and salted
    across buckets to avoid skew.
    """
    sorted_keys = np.sort(keys)
    is_salted = pd.Index(keys).isin(
        sorted_keys[2:][sorted_keys[2:] == sorted_keys[:-2]]
    )
    for _ in range(2):
        is_salted[is_salted] = pd.Series(keys[is_salted]).duplicated()
    bucket_ids = keys.astype(np.uint64)
    bucket_ids[is_salted] += mix_bits(member_ids[is_salted].astype(np.uint64))
    bucket_ids = (bucket_ids % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    pairs = np.column_stack(
        [keys[order], np.where(is_salted, ~member_ids, member_ids)[order]]
    )
    starts = find_run_starts(bucket_ids[order])
    packed = to_binary(pairs, np.r_[starts, len(pairs)] * pairs[0].nbytes)
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), "postings": packed}
    )


def _drop_singleton_keys(packs: pa.Table) -> pa.Table:
    data, _ = to_flat_bytes(packs["postings"].combine_chunks())
    keys, member_ids = data.view(np.int64).reshape(-1, 2).T
    is_shared = (member_ids < 0) | pd.Series(keys).duplicated(keep=False).to_numpy()
    keys = keys[is_shared]
    member_ids = member_ids[is_shared]
    return pa.table({"key": keys, "member": np.maximum(member_ids, ~member_ids)})


def link_similar_members(
    members_df: DataFrame,
    postings: DataFrame,
    compare: CompareFunction,
    prelink_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find connected components, returning ``member, root, links`` for every linked member.

    ``members_df`` and ``postings`` must be materialized. Members need a unique ``member`` id, a
    ``text`` and any other columns that ``compare`` reads; it also receives their ``keys``. Any two
    members that share a key are compared exactly once, unless they are already ``connected`` in the
    same ``cluster``. This avoids quadratic work on large groups of near duplicates.

    ``prelink_fn`` receives the members of clusters with multiple ``parts`` and returns those known
    components in the output schema. By default they are found by running ``compare`` within random
    partitions, in which case ``links`` is not meaningful.
    """
    spark = members_df.sparkSession
    block_bytes = BYTES_PER_TASK_ROW * Limits.of(spark).task_rows
    hot_keys = HotKeys(postings, "key")
    min_members_df = postings.groupBy("key").agg(F.min("member").alias("first"))
    weights_df = members_df.select(
        "member", (F.octet_length("text") + MEMBER_BYTES).alias("weight")
    )
    clustered_df = materialize(
        lookup(postings, min_members_df, hot_keys)
        .repartition("member")
        .groupBy("member")
        .agg(F.min("first").alias("cluster"), F.collect_list("key").alias("keys"))
        .join(weights_df, "member")
        .withColumn("connected", F.lit(False))
    )
    assignments_df, total_bytes, max_cluster_bytes = _assign_cluster_units(
        clustered_df, block_bytes
    )

    forests = []
    if max_cluster_bytes > block_bytes:
        prelink_fn, oversized_df = prelink_fn or partial(
            _prelink_large_clusters, compare
        ), assignments_df.where("parts > 1")
        prelinked_df = run_with_scratch_cleanup(
            spark,
            lambda: prelink_fn(materialize(oversized_df.join(members_df, "member"))),
        )
        forests.append(prelinked_df)
        reclustered_df = clustered_df.join(prelinked_df, "member", "left").withColumns(
            {
                "cluster": F.coalesce("root", "cluster"),
                "connected": F.col("root").isNotNull(),
            }
        )
        assignments_df, _, _ = _assign_cluster_units(
            materialize(reclustered_df.drop("root", "links")), block_bytes
        )

    block_id = F.pmod(F.col("unit"), F.lit(count_chunks(total_bytes, block_bytes)))
    member_blocks_df = materialize(_route_to_blocks(assignments_df, hot_keys, block_id))
    routes_df = materialize(
        assignments_df.join(_routes(member_blocks_df, 2 * block_bytes), "member")
    )
    tiles_df = _build_comparison_tiles(
        materialize(routes_df.join(members_df, "member")), block_id
    )
    passes = count_passes(
        members_df, member_blocks_df.agg(F.sum("weight")).first()[0] or 0
    )
    for pass_index in range(passes):
        forests.append(
            _compare_tiles(
                tiles_df.where(F.col("block") % passes == pass_index), compare
            )
        )
    forests = reduce(DataFrame.unionByName, forests)
    link_counts_df = forests.groupBy("member").agg(F.sum("links").alias("links"))
    return merge_forests(forests).join(link_counts_df, "member", "left")


def against_sample(
    rows: DataFrame,
    group: str,
    is_sampled: Column,
    judge: Callable[[pa.Table, pa.Array], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``judge`` to each of a group's ``parts`` partitions and materialize the result.

    Each call also receives the sampled texts of the whole group.
    """
    part_ids = F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1))
    sample_df = (
        rows.where(is_sampled)
        .select(group, part_ids, "text")
        .toDF(group, "part", "text")
    )
    grouped = rows.withColumn("part", bucket(F.col("parts"), "member")).groupBy(
        group, "part"
    )
    return materialize(
        grouped.cogroup(sample_df.groupBy(group, "part")).applyInArrow(
            lambda partition, sample: judge(partition, sample["text"].combine_chunks()),
            schema,
        )
    )


def _assign_cluster_units(
    clustered_df: DataFrame, block_bytes: int
) -> tuple[DataFrame, int, int]:
    """Assign each member a ``unit``, which is a partition of its cluster.

    Also return the total size and the largest cluster size in bytes. Larger clusters get lower unit
    ids. Members are routed to lower units, so small clusters are replicated to large ones.
    """
    clusters = clustered_df.groupBy("cluster", "connected")
    sizes_df = materialize(clusters.agg(F.sum("weight").alias("size")))
    total_bytes, max_cluster_bytes = sizes_df.agg(F.sum("size"), F.max("size")).first()
    assignments_df = lookup(clustered_df, sizes_df, "cluster", more_keys=["connected"])
    assignments_df = assignments_df.withColumn(
        "parts", F.ceil(F.col("size") / block_bytes)
    )
    unit_hash = F.xxhash64("cluster", "connected", bucket(F.col("parts"), "member"))
    unit_id = F.shiftleft(64 - F.ceil(F.log2("size")), 56) + F.shiftrightunsigned(
        unit_hash, 8
    )
    return (
        assignments_df.withColumn("unit", unit_id),
        total_bytes or 0,
        max_cluster_bytes or 0,
    )


def _route_to_blocks(
    assignments_df: DataFrame, hot_keys: HotKeys, block_id: Column
) -> DataFrame:
    """Return ``member, weight, block`` for every block a member must be sent to.

    These are its own block and any block with a lower unit that it must be compared against.
    """
    postings_df = assignments_df.select(
        "member",
        "weight",
        F.col("unit").alias("own_unit"),
        F.when(F.col("connected"), F.col("cluster")).alias("own_component"),
        F.explode("keys").alias("key"),
    )
    units_df = postings_df.selectExpr(
        "key", "own_unit AS unit", "own_component AS component"
    ).distinct()
    is_unconnected = F.expr("(component = own_component) IS NOT TRUE")
    needs_comparison = F.expr("unit = own_unit") | (
        F.expr("unit < own_unit") & is_unconnected
    )
    candidates_df = lookup(postings_df, units_df, hot_keys).where(needs_comparison)
    return candidates_df.select("member", "weight", block_id.alias("block")).distinct()


def _routes(member_blocks_df: DataFrame, probe_bytes: int) -> DataFrame:
    """Return ``member, route``, listing each target ``block`` and its replica count, ``tiles``."""
    replicas_df = member_blocks_df.groupBy("block").agg(
        F.ceil(F.sum("weight") / probe_bytes).alias("tiles")
    )
    targets_df = lookup(
        member_blocks_df.drop("weight"), materialize(replicas_df), "block"
    ).repartition("member")
    return targets_df.groupBy("member").agg(
        F.collect_list(F.struct("block", "tiles")).alias("route")
    )


def _build_comparison_tiles(routed_df: DataFrame, block_id: Column) -> DataFrame:
    """Replicate a block's members to all its tiles as build rows, and partition its probe rows."""
    exploded_df = routed_df.select("*", F.inline("route")).drop("route")
    probe_replica = bucket(F.col("tiles"), "block", "member").cast("bigint")
    is_build_row = F.col("block") == block_id
    replicas = F.when(is_build_row, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(
        F.array(probe_replica)
    )
    tile_columns = {
        "host": is_build_row,
        "caller": F.col("place") == probe_replica,
        "tile": F.array("block", "place"),
    }
    return exploded_df.withColumn("place", F.explode(replicas)).withColumns(
        tile_columns
    )


def _prelink_large_clusters(compare: CompareFunction, crowd: DataFrame) -> DataFrame:
    """Connect most of each cluster by comparing within two independent hash partitionings."""
    replicated_df = crowd.withColumn("deal", F.explode(F.array(F.lit(0), F.lit(1))))
    tile_id = F.array("cluster", "deal", bucket(F.col("parts"), "deal", "member"))
    tile_columns = {"host": F.lit(True), "caller": F.lit(True), "tile": tile_id}
    components_df = merge_forests(
        _compare_tiles(replicated_df.withColumns(tile_columns), compare)
    )
    return components_df.withColumn("links", F.lit(0).cast("bigint"))


def _compare_tiles(rows: DataFrame, compare: CompareFunction) -> DataFrame:
    def build_forest(table: pa.Table) -> pa.Table:
        sort_keys = [("unit", "ascending"), ("member", "ascending")]
        (tile,) = table.sort_by(sort_keys).combine_chunks().to_batches()
        roots, link_counts = compare(tile)
        member_ids = tile["member"].to_numpy()
        columns = {
            "member": member_ids,
            "root": member_ids[roots],
            "links": link_counts,
        }
        return pa.table(columns).filter(np.bincount(roots)[roots] > 1)

    schema = "member bigint, root bigint, links bigint"
    return materialize(rows.groupBy("tile").applyInArrow(build_forest, schema))
