"""Approximate maximum inner product search over learned partitions.

A router fitted on a bounded sample (see ``partition_router``) assigns each vector to one partition
and routes each query to its most probable partitions, where all vectors are scored exactly. The
number of probes is tuned against brute-force search. Large partitions are split into shards and
their queries into blocks, which bounds the work per task regardless of skew. Duplicate vectors are
capped at the number a top-k list can hold before they are sent to those tasks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions.arrays import (
    run_positions,
    find_run_starts,
    to_lists,
    to_matrix,
    unit_rows,
)
from nextshelf.functions.draws import bucket, uniform
from nextshelf.limits import Limits, count_chunks
from nextshelf.llm.frames import make_batched_udf, with_struct_fields
from nextshelf.llm.partition_router import Router, build_balanced_partitions
from nextshelf.llm.ragged import to_list
from nextshelf.sources.storage import materialize

log = logging.getLogger(__name__)

# Maximum vector elements per shard, and maximum scores a task holds in memory at once.
MAX_SHARD_ELEMENTS = 2_000_000
MAX_SCORE_ELEMENTS = 1_000_000
# Merge fan-in: the number of a query's hit lists that are merged in one group.
MERGE_WAYS = 256
MIN_SAMPLE_PER_PARTITION = 16
HIT_LISTS_SCHEMA = (
    "query_id bigint, tile bigint, hits array<struct<cost: double, vec_id: bigint>>"
)
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index training and tuning settings. They do not affect which vectors are indexed.

    Attributes:
        sample_rows: maximum number of vectors used to learn the partitions and the router.
        graph_neighbours: number of edges per sampled vector in the neighbour graph.
        max_partitions: cap on the partition count, which is about sqrt(number of vectors).
        trial_queries: maximum number of queries used to measure recall against brute force.
    """

    sample_rows: int = 20_000
    graph_neighbours: int = 10
    max_partitions: int = 1_024
    trial_queries: int = 256
    seed: int = 1


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid ``vec_id, embedding`` rows, deduplicated by id.

    Drops null ids and vectors that are null, empty, all zero, or contain a null or non-finite
    value. If an id has several vectors, the lexicographically smallest is kept.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min(vector).alias("embedding"))


@dataclass(frozen=True)
class PartitionIndex:
    """Materialized ``vec_id, embedding, partition`` rows with their router and partition sizes."""

    vectors: DataFrame
    router: Router | None
    sizes: np.ndarray
    dimension: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> PartitionIndex:
        """Index the valid vectors of the most common dimension, choosing the smallest on a tie."""
        vectors = materialize(filter_valid_vectors(vectors))
        dimension_counts = vectors.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        dimension, total = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (0, 0)
        if not total:
            return cls(vectors, None, np.zeros(0, np.int64), 0, settings)
        vectors = vectors.filter(F.size("embedding") == dimension)

        sample = _sample_vectors(
            vectors, total, settings.sample_rows, "partitions", settings.seed
        )
        points = _to_unit_vectors(sample["embedding"])
        max_partitions = min(
            settings.max_partitions, len(points) // MIN_SAMPLE_PER_PARTITION
        )
        num_partitions = max(1, min(math.isqrt(total), max_partitions))
        graph = _build_neighbour_graph(vectors, points, settings.graph_neighbours)
        labels = build_balanced_partitions(points, graph, num_partitions)
        router = Router.fit(points, labels[graph], num_partitions, settings.seed)

        partition_udf = make_batched_udf(
            lambda rows: [_rank_partitions(router, rows)[:, 0]],
            "partition int",
            1 << 18,
        )
        vectors = materialize(with_struct_fields(vectors, partition_udf("embedding")))
        return cls(
            vectors,
            router,
            _partition_sizes(vectors, num_partitions),
            dimension,
            settings,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        probes: int | None = None,
    ) -> DataFrame:
        """Return the top ``k`` hits found for each query as ``query_id, rank, vec_id, score``.

        Queries are ``vec_id, embedding`` rows, validated like the indexed vectors, and never match
        their own id. Scores are exact in double precision, and ties go to the smaller id. Each
        query probes enough partitions to reach ``recall``, or ``probes`` if given, plus more if
        those hold too few vectors, so it gets fewer than ``k`` hits only if the index is too small.
        Other columns are ignored. The result is empty if there are no vectors or no queries.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                f"need k >= 1 and a recall in (0, 1], got {k} and {recall}"
            )
        if self.router is None:
            return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
        queries = self._clean(queries)
        if probes is None:
            curve = self._recall_curve(queries, k)
            probes = int(np.searchsorted(curve, recall)) + 1
            log.info(
                "recall %.3f with %d of %d partitions",
                curve[probes - 1],
                probes,
                len(curve),
            )

        select_partitions = partial(_routes, self.router, self.sizes, probes, k)
        route_udf = make_batched_udf(
            select_partitions, "partitions array<int>", 1 << 18
        )
        routed = materialize(with_struct_fields(queries, route_udf("embedding")))
        routed = routed.select(
            "vec_id", "embedding", F.explode("partitions").alias("partition")
        )

        limits = Limits.of(queries.sparkSession)
        shard_rows = min(
            limits.shard_vectors, count_chunks(MAX_SHARD_ELEMENTS, self.dimension)
        )
        candidates = materialize(_limit_duplicate_vectors(self.vectors, k + 1))
        shard_counts = -(-_partition_sizes(candidates, len(self.sizes)) // shard_rows)
        block_counts = -(-_partition_sizes(routed, len(shard_counts)) // shard_rows)
        tile_keys = ["partition", "shard", "block"]
        left = _salt_and_replicate(
            routed, "block", block_counts, "shard", shard_counts
        ).groupBy(tile_keys)
        right = _salt_and_replicate(
            candidates, "shard", shard_counts, "block", block_counts
        ).groupBy(tile_keys)
        hit_lists = left.cogroup(right).applyInArrow(
            lambda query_block, rows: _find_top_k(k, query_block, rows),
            HIT_LISTS_SCHEMA,
        )
        return _merge_top_k(hit_lists, k, int(shard_counts.sum()))

    def recall_curve(self, queries: DataFrame, k: int) -> np.ndarray:
        """Return recall@k for 1, 2, ... probes, measured on sampled queries against all vectors."""
        return self._recall_curve(self._clean(queries), k)

    def _clean(self, queries: DataFrame) -> DataFrame:
        return materialize(
            filter_valid_vectors(queries).filter(F.size("embedding") == self.dimension)
        )

    def _recall_curve(self, queries: DataFrame, k: int) -> np.ndarray:
        settings = self.settings
        num_partitions = len(self.sizes)
        sample = _sample_vectors(
            queries, queries.count(), settings.trial_queries, "recall", settings.seed
        )

        def search_brute_force(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k(k, sample, batch).to_batches()

        hit_lists = self.vectors.mapInArrow(search_brute_force, HIT_LISTS_SCHEMA)
        ground_truth = F.broadcast(
            _merge_top_k(hit_lists, k, count_chunks(int(self.sizes.sum()), 1_000))
        )
        hits = (
            self.vectors.join(ground_truth, "vec_id")
            .select("query_id", "partition")
            .toArrow()
        )
        if not len(hits):
            return np.ones(num_partitions)
        partition_ranks = np.argsort(
            _rank_partitions(self.router, sample["embedding"]), axis=1
        )
        query_indices = np.searchsorted(sample["vec_id"], hits["query_id"])
        probe_ranks = partition_ranks[query_indices, hits["partition"].to_numpy()]
        return np.cumsum(np.bincount(probe_ranks, minlength=num_partitions)) / len(
            probe_ranks
        )


def _sample_vectors(
    vectors: DataFrame, total: int, max_rows: int, purpose: str, seed: int
) -> pa.Table:
    """Sample at most ``max_rows`` rows deterministically by id and return them sorted by id."""
    sample_key = uniform("vec_id", purpose, seed)
    candidates = vectors.filter(sample_key * total < 2 * max_rows + 100)
    return (
        candidates.orderBy(sample_key, "vec_id")
        .limit(max_rows)
        .toArrow()
        .sort_by("vec_id")
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    return unit_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True)).astype(
        np.float32
    )


def _build_neighbour_graph(
    vectors: DataFrame, points: np.ndarray, degree: int
) -> np.ndarray:
    """Find each sampled point's nearest neighbours, including itself, across Spark tasks."""
    degree = min(degree + 1, len(points))

    def find_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_chunks = min(
                len(batch), count_chunks(len(batch) * len(points), MAX_SCORE_ELEMENTS)
            )
            for rows in np.array_split(batch["id"].to_numpy(), num_chunks):
                neighbours = np.argpartition(points[rows] @ points.T, -degree, axis=1)[
                    :, -degree:
                ]
                yield pa.record_batch({"id": rows, "neighbours": to_lists(neighbours)})

    point_ids = vectors.sparkSession.range(len(points))
    graph = point_ids.mapInArrow(
        find_neighbours, "id bigint, neighbours array<bigint>"
    ).toArrow()
    return to_matrix(graph.sort_by("id")["neighbours"], np.int64)


def _rank_partitions(router: Router, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.argsort(-router.logits(_to_unit_vectors(vectors)), axis=1).astype(
        np.int32
    )


def _routes(
    router: Router, sizes: np.ndarray, probes: int, k: int, queries: pa.Array
) -> list[pa.Array]:
    order = _rank_partitions(router, queries)
    preceding_counts = np.cumsum(sizes[order], axis=1) - sizes[order]
    is_probed = (np.arange(len(sizes)) < probes) | (preceding_counts <= k)
    return [to_list(order[is_probed], np.r_[0, np.cumsum(is_probed.sum(axis=1))])]


def _limit_duplicate_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """Keep the ``copies`` smallest ids per distinct vector, since the rest lose every tie-break.

    Spark applies this limit in each task before the shuffle, so no task receives a whole large group.
    """
    row_number = F.row_number().over(
        Window.partitionBy("partition", "embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= copies)
        .drop("place")
    )


def _partition_sizes(rows: DataFrame, num_partitions: int) -> np.ndarray:
    sizes = dict(rows.groupBy("partition").count().collect())
    return np.array([sizes.get(partition, 0) for partition in range(num_partitions)])


def _salt_and_replicate(
    rows: DataFrame,
    salt_col: str,
    salt_counts: np.ndarray,
    other: str,
    other_counts: np.ndarray,
) -> DataFrame:
    """Salt each row within its partition and replicate it for every value of the ``other`` salt."""

    def lookup_count(counts: np.ndarray) -> Column:
        return F.expr(f"array({', '.join(map(str, counts))})[partition]")

    rows = rows.filter(lookup_count(other_counts) > 0)
    rows = rows.withColumn(
        salt_col, bucket(F.greatest(lookup_count(salt_counts), F.lit(1)), "vec_id")
    )
    return rows.withColumn(
        other, F.explode(F.sequence(F.lit(0), lookup_count(other_counts) - 1))
    )


def _find_top_k(
    k: int, queries: pa.Table, vectors: pa.Table | pa.RecordBatch
) -> pa.Table:
    """Return each query's top ``k`` vectors as hits that sort by descending score, then by id."""
    query_ids = queries["vec_id"].to_numpy()
    ids = vectors["vec_id"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    if len(query_ids) and len(ids):
        left = to_matrix(queries["embedding"])
        right, ids = _limit_duplicate_matrix_rows(
            to_matrix(vectors["embedding"]), ids, k + 1
        )
        num_chunks = min(
            len(left), count_chunks(len(left) * len(right), MAX_SCORE_ELEMENTS)
        )
        for rows in np.array_split(np.arange(len(left)), num_chunks):
            results.append(_rerank(k, left[rows], query_ids[rows], right, ids))
    hit_query_ids, costs, hit_ids = map(np.concatenate, zip(*results))
    starts = find_run_starts(hit_query_ids)
    hits = pa.StructArray.from_arrays([costs, hit_ids], ["cost", "vec_id"])
    hit_lists = to_list(hits, np.r_[starts, len(hits)])
    return pa.table(
        {"query_id": hit_query_ids[starts], "tile": hit_ids[starts], "hits": hit_lists}
    )


def _limit_duplicate_matrix_rows(
    matrix: np.ndarray, ids: np.ndarray, copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``copies`` smallest ids per distinct row, since the rest cannot reach the top k."""
    _, groups = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort([ids, groups])
    order = order[run_positions(groups[order]) < copies]
    return matrix[order], ids[order]


def _rerank(
    k: int,
    queries: np.ndarray,
    asking: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortlist candidates with a matrix product, then rescore them and keep each query's top ``k``.

    Rounding in a matrix product depends on position, so it is used only for shortlisting, with a
    tolerance for that error. ``asking`` holds the query ids.
    """
    approx_scores = queries @ vectors.T
    cutoff = np.sort(approx_scores, axis=1)[:, -min(k + 1, len(ids))]
    tolerance = (
        np.abs(queries).sum(axis=1)
        * np.abs(vectors).max()
        * vectors.shape[1]
        * 2.0**-50
    )
    rows, columns = np.nonzero(
        ~(approx_scores < (cutoff - tolerance)[:, None]) & (asking[:, None] != ids)
    )
    costs = np.zeros(len(rows))
    for query_values, vector_values in zip(queries.T, vectors.T):
        costs -= query_values[rows] * vector_values[columns]
    order = np.lexsort([ids[columns], costs, rows])
    order = order[run_positions(rows[order]) < k]
    return asking[rows[order]], costs[order], ids[columns[order]]


def _merge_top_k(lists: DataFrame, k: int, lists_per_query: int) -> DataFrame:
    """Merge each query's hit lists, using tree aggregation if there are too many for one step."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
    while (lists_per_query := count_chunks(lists_per_query, MERGE_WAYS)) > 1:
        lists = lists.groupBy(
            "query_id", bucket(lists_per_query, "tile").alias("tile")
        ).agg(top_k)
    hits = lists.groupBy("query_id").agg(top_k).select("query_id", F.posexplode("hits"))
    return hits.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.cost AS score"
    )
