"""Exact top-k vector search: the ``k`` highest-scoring item vectors for each query vector."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions.arrays import run_positions, find_run_starts, unit_rows
from nextshelf.functions.screening import CandidateFilter, order_by_direction
from nextshelf.limits import Limits, count_chunks
from nextshelf.operators.shells import ShellIndex, Transform
from nextshelf.operators.skew import fits_broadcast, lookup
from nextshelf.operators.tiles import (
    TileGrid,
    score_tiles,
    stream_tiles,
    union_vectors_and_pairs,
)
from nextshelf.sources.storage import materialize

# Batch sizes for queries and candidate pairs, chosen so that a batch fits in the CPU cache.
SCREENED_QUERIES = 256
SCORED_PAIRS = 2_048
# Items are replicated to every query block, so blocks are as large as memory allows. A task holds
# at most these multiples of ``block_vectors`` in queries and top-k entries, respectively.
BLOCK_QUERIES = 80
BLOCK_ENTRIES = 2_000
# Excluded pairs per task, as a multiple of the ``task_rows`` limit.
PAIR_ROWS_FACTOR = 4
# Extra candidates to fetch per query when excluded pairs are filtered out after the search.
EXTRA_CANDIDATES = 10


@dataclass(frozen=True)
class Metric:
    """A similarity metric where higher scores are better.

    Attributes:
        exact: computes row-wise scores for two matrices in double precision.
        query_form, item_form: transform vectors so that their dot product ranks a query's items
            in the same order as ``exact``.
        decimals: decimal places to round scores to before comparing; None disables rounding.
        product: converts one score per query to the minimum dot product that the transformed
            vectors need to reach that score.
    """

    exact: Callable[[np.ndarray, np.ndarray], np.ndarray]
    query_form: Transform
    item_form: Transform
    decimals: int | None = None
    product: Callable[[np.ndarray, np.ndarray], np.ndarray] = (
        lambda queries, scores: scores
    )

    @property
    def tolerance(self) -> float:
        """The maximum difference between two tied scores."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    def sort_key(self, scores: np.ndarray) -> np.ndarray:
        """Return the scores for comparison, rounded to ``decimals`` if set."""
        return scores if self.decimals is None else scores.round(self.decimals)


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


DOT = Metric(_dot, np.asarray, np.asarray)
COSINE = Metric(
    lambda a, b: _dot(a, b) / np.sqrt(_dot(a, a) * _dot(b, b)),
    unit_rows,
    unit_rows,
    decimals=6,
)
NEGATIVE_DISTANCE = Metric(
    lambda a, b: -np.linalg.norm(a - b, axis=1),
    lambda a: np.c_[a, np.ones(len(a))],
    lambda b: np.c_[2 * b, -_dot(b, b)],
    decimals=9,
    product=lambda a, scores: _dot(a, a) * (1 - 1e-12) - scores**2 * (1 + 1e-12),
)


@dataclass(frozen=True)
class ItemIndex:
    """A reusable index for searching items by ``metric``. Large ones are split into ``shells``."""

    items: DataFrame
    count: int
    metric: Metric
    shells: ShellIndex | None

    @classmethod
    def of(cls, items: DataFrame, metric: Metric = DOT) -> ItemIndex:
        """Build an index from rows with a unique id and ``features``."""
        count, shells = items.count(), None
        if count > Limits.of(items.sparkSession).shard_vectors:
            shells = ShellIndex.of(items, count, metric.item_form)
        return cls(items, count, metric, shells)


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric = DOT,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` items per query as ``<query id>, place, <item id>, score``.

    Items are ranked by descending score, with ties broken by the smaller item id. ``queries`` and
    ``items`` each have a unique id column, named differently, followed by ``features``.
    ``exclude`` holds id pairs to omit and may contain duplicates, unknown ids or nulls. Each pair
    is sent only to its own tile and masked before selection, so results are complete no matter how
    many items a query excludes.

    Each task accumulates results for a block of queries while streaming the items, so results are
    not shuffled. A catalogue too large to process at once is partitioned by ``ShellIndex``. A block
    scans the outermost shell, plus any shell that could beat the ``k``-th item found there for one
    of its queries. This requires repartitioning the queries and their excluded pairs. If the pairs
    outnumber the item replicas that pruning could save, every block scans all shells in a single
    pass instead. If they exceed ``task_rows``, they are filtered out after the search: see
    ``top_k_excluding``.
    """
    _validate_k(k)
    index = ItemIndex.of(items, metric)
    max_pairs = Limits.of(items.sparkSession).task_rows
    if exclude is None or not index.shells or exclude.count() <= max_pairs:
        return _search(queries, index, k, exclude)
    pairs = exclude.select(queries.columns[0], items.columns[0])

    def get_exclusions(keys: DataFrame, item_ids: DataFrame | None = None) -> DataFrame:
        subset = (
            pairs
            if item_ids is None
            else lookup(pairs, item_ids, pairs.columns[1], "left_semi")
        )
        return lookup(subset, keys, pairs.columns[0], "left_semi", keys.columns[1:])

    return top_k_excluding(queries, index, k, get_exclusions)


def with_top_k_rank(
    pairs: DataFrame, queries: DataFrame, items: DataFrame, k: int
) -> DataFrame:
    """Add ``place`` to id ``pairs``: the item's rank for the query, or null outside the top ``k``.

    For a query with at most ``k`` pairs, the task emits only the entries matching those pairs. For
    other queries it emits the full top ``k``, so no more entries than pairs are ever shuffled.
    """
    _validate_k(k)
    query_col = queries.columns[0]
    item_col = items.columns[0]
    hot_queries = materialize(
        pairs.groupBy(query_col).count().filter(F.col("count") > k).select(query_col)
    )
    pushdown_pairs = lookup(
        pairs.select(query_col, item_col), hot_queries, query_col, "left_anti"
    )
    wanted = pushdown_pairs.groupBy(query_col).agg(
        F.collect_list(item_col).alias("wanted")
    )
    entries = _search(queries, ItemIndex.of(items), k, wanted=wanted)
    return pairs.join(entries.drop("score"), [query_col, item_col], "left")


def top_k_excluding(
    queries: DataFrame,
    index: ItemIndex,
    k: int,
    get_exclusions: Callable[..., DataFrame],
) -> DataFrame:
    """Compute ``top_k`` when many pairs are excluded but few of them would rank in the top ``k``.

    Over-fetches candidates and then filters out the excluded pairs. Only queries left with too few
    results are searched again, with all their exclusions applied.

    ``get_exclusions`` takes a DataFrame of distinct pairs, or of query ids alone, and returns the
    matching excluded pairs. If the candidate item ids are small enough to broadcast, it also
    receives them as a second argument, to avoid shuffling the pairs of other items.
    """
    _validate_k(k)
    query_col = queries.columns[0]
    item_col = index.items.columns[0]
    if not index.shells:
        return _search(queries, index, k, get_exclusions(queries.select(query_col)))
    candidates = materialize(_search(queries, index, k + EXTRA_CANDIDATES))
    item_ids = materialize(candidates.select(item_col).distinct())
    excluded = get_exclusions(
        candidates.select(query_col, item_col),
        item_ids if fits_broadcast(item_ids) else None,
    )
    excluded_by_query = materialize(
        excluded.groupBy(query_col).agg(F.collect_set(item_col).alias("struck"))
    )
    needs_retry = F.array_size("struck") > EXTRA_CANDIDATES
    should_drop = F.coalesce(
        needs_retry | F.array_contains("struck", F.col(item_col)), F.lit(False)
    )
    results = (
        candidates.join(excluded_by_query, query_col, "left")
        .filter(~should_drop)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(query_col).orderBy("place"))
        )
        .filter(F.col("place") <= k)
        .select(candidates.columns)
    )
    retry_queries = materialize(
        queries.join(excluded_by_query.filter(needs_retry), query_col, "left_semi")
    )
    if retry_queries.isEmpty():
        return results
    return results.unionByName(
        _search(
            retry_queries, index, k, get_exclusions(retry_queries.select(query_col))
        )
    )


def _search(
    queries: DataFrame,
    index: ItemIndex,
    k: int,
    exclude: DataFrame | None = None,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Run the top-k search, masking all excluded pairs inside the tasks.

    If a query has an array of items in ``wanted``, only the entries for those items are returned.
    """
    spark = queries.sparkSession
    items = index.items
    metric = index.metric
    query_col = queries.columns[0]
    item_col = items.columns[0]
    query_count = queries.count()
    item_count = index.count
    limits = Limits.of(spark)
    shells = index.shells if query_count else None
    items = shells.items if shells else items.withColumn("shell", F.lit(0))

    factor, pair_count = block_factor(k), 0
    if exclude is not None:
        exclude = exclude.select(query_col, item_col).filter(
            F.col(query_col).isNotNull()
        )
        exclude = materialize(
            lookup(exclude, items.select(item_col, "shell"), item_col).distinct()
        )
        sizes = exclude.groupBy("shell").count().agg(F.max("count"), F.sum("count"))
        max_shell_pairs, pair_count = (size or 0 for size in sizes.first())
        blocks = count_chunks(max_shell_pairs, PAIR_ROWS_FACTOR * limits.task_rows)
        factor = min(factor, count_chunks(query_count, blocks * limits.block_vectors))
    grid = TileGrid.plan(
        spark, query_count, min(item_count, limits.shard_vectors), factor
    )
    search_tiles = partial(_best_of_shells, k=k, metric=metric, tasks=grid.tiles)
    tiled_queries = queries.withColumn("tile", grid.block(query_col))
    pairs = (
        None if exclude is None else exclude.withColumn("tile", grid.block(query_col))
    )
    if shells and pair_count > grid.blocks * (item_count - limits.shard_vectors):
        full_grid = replace(grid, items=item_count)
        return search_tiles(
            tiled_queries,
            full_grid.to_every_block(items, F.lit(0)),
            pairs,
            wanted=wanted,
        )

    outer_items = items.filter((F.col("shell") == 0) & F.lit(query_count > 0))
    tiled_items = grid.to_every_block(outer_items, F.lit(0))
    if exclude is not None:
        pairs = lookup(
            pairs.filter("shell = 0"), queries.select(query_col), query_col, "left_semi"
        )
    if not shells:
        return search_tiles(tiled_queries, tiled_items, pairs, wanted=wanted)

    kth_items = materialize(
        search_tiles(tiled_queries, tiled_items, pairs, first_place=k).select(
            query_col, item_col
        )
    )
    kth_vectors = lookup(kth_items, outer_items, item_col).selectExpr(
        query_col, "features AS rival"
    )
    kth_vectors = queries.join(kth_vectors, query_col, "left")
    tiles = shells.inner_tiles(
        kth_vectors, metric.query_form, metric.tolerance, grid.tiles
    )
    if exclude is not None:
        pairs = lookup(exclude, tiles.queries.select(query_col, "tile"), query_col)
    tiled_items = tiled_items.unionByName(tiles.items.select(tiled_items.columns))
    return search_tiles(tiles.queries, tiled_items, pairs, wanted=wanted)


def block_factor(k: int) -> int:
    """Return a task's query capacity for the given ``k``, as a multiple of ``block_vectors``."""
    _validate_k(k)
    return min(BLOCK_QUERIES, count_chunks(BLOCK_ENTRIES, k))


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def _best_of_shells(
    queries: DataFrame,
    items: DataFrame,
    exclude: DataFrame | None,
    k: int,
    metric: Metric,
    tasks: int,
    first_place: int = 1,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return ranks ``first_place`` to ``k`` per ``tile``. Items and pairs need a ``shell`` column."""
    (query_col, query_type), (item_col, item_type) = queries.dtypes[0], items.dtypes[0]
    query_id = F.col(query_col).cast(query_type).alias("query")
    item_id = F.col(item_col).cast(item_type).alias("item")
    step = F.col("shell").alias("step")
    rows = queries.select("tile", F.lit(-1).alias("step"), "features", query_id)
    if wanted is not None:
        rows = rows.join(wanted.select(query_id, "wanted"), "query", "left")
    rows = rows.unionByName(
        items.select("tile", step, "features", item_id), allowMissingColumns=True
    )
    if exclude is not None:
        rows = union_vectors_and_pairs(
            rows, exclude.select("tile", step, query_id, item_id)
        )
    if wanted is not None:
        rows = rows.withColumn("wanted", F.coalesce("wanted", F.array()))

    def search_tile(steps: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        first_step = next(steps)
        if first_step["step"][0].as_py() >= 0:
            return
        acc = _TopKAccumulator(first_step, k, metric)
        requested = (
            first_step.select(["query", "wanted"])
            if "wanted" in first_step.column_names
            else None
        )
        del first_step
        for shell in steps:
            is_item = pc.is_null(shell["query"])
            acc.offer(shell.filter(is_item), shell.filter(pc.invert(is_item)))
        for batch in acc.batches(first_place):
            yield (
                batch
                if requested is None
                else _filter_requested_items(batch, requested)
            ).drop_columns("sort_key")

    schema = f"query {query_type}, place int, item {item_type}, score double"
    return stream_tiles(rows, tasks, search_tile, schema).toDF(
        query_col, "place", item_col, "score"
    )


def _filter_requested_items(
    entries: pa.RecordBatch, requested: pa.Table
) -> pa.RecordBatch:
    """Keep entries whose item is in the query's ``wanted`` array. An empty array keeps them all."""
    requested = requested.filter(
        pc.is_in(requested["query"], entries["query"].unique())
    )
    items = pc.list_flatten(requested["wanted"])
    sizes = pc.list_value_length(requested["wanted"])

    def encode_pairs(rows: np.ndarray, ids: pa.Array) -> np.ndarray:
        return (
            rows * (len(items) + 1)
            + pc.index_in(ids, items).fill_null(len(items)).to_numpy()
        )

    rows = pc.index_in(entries["query"], requested["query"]).to_numpy().astype(np.int64)
    requested_keys = encode_pairs(np.arange(len(requested)).repeat(sizes), items)
    is_requested = np.isin(encode_pairs(rows, entries["item"]), requested_keys)
    return entries.filter(pa.array(is_requested | (sizes.to_numpy() == 0)[rows]))


def top_k_with_thresholds(
    queries: DataFrame,
    items: DataFrame,
    thresholds: DataFrame,
    k: int,
    metric: Metric,
    tasks: int,
) -> DataFrame:
    """Compute ``top_k`` per ``tile`` over items that meet the thresholds of a query's ``group``.

    The ``gates`` column of ``thresholds`` is a flat array of vectors, each followed by the minimum
    dot product that a transformed item vector must have with it. Items are streamed one ``shard``
    at a time, in a single pass for all groups.
    """
    (query_col, query_type), (item_col, item_type) = queries.dtypes[0], items.dtypes[0]
    query_rows = queries.selectExpr(
        "tile", "-1 AS step", "features", f"`{query_col}` AS query", "group"
    )
    item_rows = items.selectExpr(
        "tile", "shard AS step", "features", f"`{item_col}` AS item"
    )
    vectors = query_rows.unionByName(item_rows, allowMissingColumns=True)
    rows = union_vectors_and_pairs(
        vectors.withColumn("gates", F.array().cast("array<double>")),
        thresholds.selectExpr("tile", "-2 AS step", "group", "gates"),
    )

    def search_tile(steps: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        thresholds_by_group, groups = {}, []
        for step in steps:
            if (step_id := step["step"][0].as_py()) == -2:
                thresholds_by_group = dict(
                    zip(step["group"].to_pylist(), step["gates"].to_pylist())
                )
            elif step_id == -1:
                groups = [
                    (thresholds_by_group[g], _TopKAccumulator(members, k, metric))
                    for g, members in _iter_query_groups(step)
                ]
            elif groups:
                step = step.select(["query", "item", "features"]).combine_chunks()
                _add_candidates_with_thresholds(
                    groups, step, metric.item_form(_feature_matrix(step).astype(float))
                )
        for _, acc in groups:
            yield from (batch.drop_columns("sort_key") for batch in acc.batches())

    schema = f"query {query_type}, place int, item {item_type}, score double"
    return stream_tiles(rows, tasks, search_tile, schema).toDF(
        query_col, "place", item_col, "score"
    )


def _iter_query_groups(queries: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    queries = queries.sort_by("group")
    bounds = [*find_run_starts(queries["group"].to_numpy()), len(queries)]
    for start, stop in zip(bounds, bounds[1:]):
        yield queries["group"][start].as_py(), queries[start:stop]


def _add_candidates_with_thresholds(
    groups: list[tuple[list[float], _TopKAccumulator]],
    items: pa.Table,
    transformed: np.ndarray,
) -> None:
    """Add the items that meet each group's thresholds to its accumulator.

    Adjacent groups with the same first threshold share a single evaluation of it.
    """
    width = transformed.shape[1] + 1
    for threshold, matching_groups in groupby(groups, lambda group: group[0][:width]):
        indices = np.flatnonzero(transformed @ threshold[:-1] >= threshold[-1])
        remaining = [(thresholds[width:], acc) for thresholds, acc in matching_groups]
        candidates = items.take(indices)
        if remaining[0][0]:
            _add_candidates_with_thresholds(remaining, candidates, transformed[indices])
        else:
            for _, acc in remaining:
                acc.offer(candidates, candidates[:0])


def merge_top_k(tile_results: DataFrame, k: int) -> DataFrame:
    """Merge the results of ``top_k_per_tile`` into the overall top ``k`` for each query."""
    window = Window.partitionBy(tile_results.columns[0]).orderBy(
        F.desc("sort_key"), tile_results.columns[2]
    )
    merged = tile_results.withColumn("place", F.row_number().over(window))
    return merged.filter(F.col("place") <= k).drop("sort_key")


def top_k_per_tile(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric,
    tasks: int,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Compute ``top_k`` within each ``tile``, including the ``sort_key`` used by ``merge_top_k``.

    If both sides have a ``lists`` bitmask, a query is scored only against items whose mask
    overlaps its own.
    """
    _validate_k(k)
    (query_col, query_type), (item_col, item_type) = queries.dtypes[0], items.dtypes[0]
    has_shortlists = "lists" in queries.columns
    shared_cols = (
        ["tile", "features", "lists"] if has_shortlists else ["tile", "features"]
    )
    null_item = F.lit(None).cast(item_type).alias("item")
    query_side = queries.select(
        *shared_cols, F.col(query_col).alias("query"), null_item
    )
    if exclude is not None:
        pairs = exclude.select(
            "tile", F.col(query_col).alias("query"), F.col(item_col).alias("item")
        )
        query_side = union_vectors_and_pairs(query_side, pairs)
    results = score_tiles(
        query_side,
        items.select(*shared_cols, F.col(item_col).alias("item")),
        tasks,
        partial(
            _top_k_by_shortlist if has_shortlists else _top_k_in_tile,
            k=k,
            metric=metric,
        ),
        f"query {query_type}, place int, item {item_type}, score double, sort_key double",
    )
    return results.toDF(query_col, "place", item_col, "score", "sort_key")


def _top_k_by_shortlist(
    query_side: pa.Table, items: pa.Table, k: int, metric: Metric
) -> dict | None:
    query_masks = query_side["lists"]
    item_masks = items["lists"].to_numpy()
    items, tables = items.combine_chunks(), []
    for mask in query_masks.drop_null().unique().to_pylist():
        # Excluded pairs have a null bitmask and apply to every shortlist.
        query_rows = query_side.filter(pc.equal(query_masks, mask).fill_null(True))
        if result := _top_k_in_tile(
            query_rows, items.take(np.flatnonzero(item_masks & mask)), k, metric
        ):
            tables.append(pa.table(result))
    if not tables:
        return None
    return dict(zip(tables[0].column_names, pa.concat_tables(tables).columns))


def _top_k_in_tile(
    query_side: pa.Table, items: pa.Table, k: int, metric: Metric
) -> dict | None:
    is_query = pc.is_null(query_side["item"])
    queries = query_side.filter(is_query)
    excluded = query_side.filter(pc.invert(is_query))
    if not len(queries) or not len(items):
        return None
    acc = _TopKAccumulator(queries, k, metric)
    acc.offer(items, excluded)
    results = pa.Table.from_batches(acc.batches())
    return dict(zip(results.column_names, results.columns))


class _TopKAccumulator:
    """Tracks the running top ``k`` items for each query in a block."""

    def __init__(self, queries: pa.Table, k: int, metric: Metric) -> None:
        self.k, self.metric = k, metric
        vectors = _feature_matrix(queries)
        chunks = np.array_split(vectors, count_chunks(len(vectors), SCORED_PAIRS))
        directions = (
            unit_rows(metric.query_form(chunk.astype(np.float64))) for chunk in chunks
        )
        directions_f32 = np.vstack([chunk.astype(np.float32) for chunk in directions])
        order = order_by_direction(directions_f32, SCREENED_QUERIES)
        del directions_f32
        self.ids = queries["query"].take(order).combine_chunks()
        self.vectors = vectors[order]
        self.item_type = queries["item"].type
        # Query batch offset -> (row indices within the batch, item ids, scores), in rank order.
        self.entries: dict[int, tuple[np.ndarray, ...]] = {}

    def offer(self, items: pa.Table, excluded: pa.Table) -> None:
        """Add items: prefilter in float32 with a safety margin, then score candidates exactly."""
        if not len(items):
            return
        k, metric = self.k, self.metric
        max_excluded = (
            pc.max(pc.value_counts(excluded["query"]).field("counts")).as_py() or 0
        )
        ids, item_vectors = _drop_excess_duplicates(items, k + max_excluded)
        excluded_rows, excluded_columns = _pair_matrix_indices(excluded, self.ids, ids)
        prefilter = CandidateFilter(
            metric.item_form(np.asarray(item_vectors, np.float64)), metric.tolerance
        )
        item_ids = ids.to_numpy()

        for offset in range(0, len(self.ids), SCREENED_QUERIES):
            batch = self.vectors[offset : offset + SCREENED_QUERIES].astype(np.float64)
            pair_slice = slice(
                *excluded_rows.searchsorted([offset, offset + len(batch)])
            )
            batch_exclusions = (
                excluded_rows[pair_slice] - offset,
                excluded_columns[pair_slice],
            )
            rank, thresholds = partial(
                _rank, batch, item_vectors, k, metric
            ), self._bars(offset, batch)
            rows, columns = prefilter.contenders(
                metric.query_form(batch),
                k,
                batch_exclusions,
                lambda *pairs, rank=rank: rank(*pairs)[0],
                thresholds,
            )
            top_indices, scores = rank(rows, columns)
            self._merge(
                offset,
                (
                    rows[top_indices].astype(np.int16),
                    item_ids[columns[top_indices]],
                    scores,
                ),
            )

    def batches(self, first_place: int = 1) -> Iterator[pa.RecordBatch]:
        """Yield ``query, place, item, score, sort_key`` for one batch of queries at a time."""
        for offset, (rows, items, scores) in self.entries.items():
            ranks = run_positions(rows).astype(np.int32) + 1
            columns = {
                "query": self.ids[offset:].take(rows),
                "place": ranks,
                "item": pa.array(items, self.item_type),
                "score": scores,
                "sort_key": self.metric.sort_key(scores),
            }
            yield pa.record_batch(columns).filter(pa.array(ranks >= first_place))

    def _bars(self, offset: int, queries: np.ndarray) -> np.ndarray:
        """Return the minimum dot product needed to enter the top ``k`` of each query in a batch."""
        kth_scores = np.full(len(queries), -np.inf)
        if offset in self.entries:
            rows, _, scores = self.entries[offset]
            sizes = np.bincount(rows, minlength=len(queries))
            kth_scores[sizes == self.k] = scores[sizes.cumsum()[sizes == self.k] - 1]
        return self.metric.product(queries, kth_scores)

    def _merge(self, offset: int, entries: tuple[np.ndarray, ...]) -> None:
        if offset not in self.entries:
            self.entries[offset] = entries
        elif len(entries[0]):
            rows, items, scores = map(
                np.concatenate, zip(self.entries[offset], entries)
            )
            order = np.lexsort((items, -self.metric.sort_key(scores), rows))
            top_indices = order[run_positions(rows[order]) < self.k]
            self.entries[offset] = (
                rows[top_indices],
                items[top_indices],
                scores[top_indices],
            )


def _rank(
    queries: np.ndarray,
    items: np.ndarray,
    k: int,
    metric: Metric,
    rows: np.ndarray,
    columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the top ``k`` pairs in each row, in rank order."""
    scores = np.empty(len(rows))
    for start in range(0, len(rows), SCORED_PAIRS):
        chunk = slice(start, start + SCORED_PAIRS)
        item_vectors = np.asarray(items.take(columns[chunk], 0), np.float64)
        scores[chunk] = metric.exact(queries.take(rows[chunk], 0), item_vectors)
    _, dense_ranks = np.unique(-metric.sort_key(scores), return_inverse=True)
    order = np.argsort((rows * len(scores) + dense_ranks) * len(items) + columns)
    top_indices = order[run_positions(rows[order]) < k]
    return top_indices, scores[top_indices]


def _feature_matrix(rows: pa.Table) -> np.ndarray:
    """Return the ``features`` column as a matrix, preserving its dtype."""
    return pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), -1)


def _drop_excess_duplicates(
    items: pa.Table, max_copies: int
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Drop duplicates that cannot rank; return the sorted ids and their vectors, preserving dtype.

    Identical vectors tie for every query, so only the first ``max_copies`` by id are needed.
    """
    vectors = _feature_matrix(items)
    bits = vectors.view(f"u{vectors.itemsize}")
    id_order = pc.sort_indices(items["item"]).to_numpy()
    starts = range(0, len(items), SCORED_PAIRS)
    # Hash with integers, since a floating-point product may round identical rows differently.
    multipliers = np.random.default_rng(0).integers(
        2**64, size=bits.shape[1], dtype=np.uint64
    )
    hashes = np.concatenate(
        [bits[start : start + SCORED_PAIRS] @ multipliers for start in starts]
    )
    order = np.argsort(hashes[id_order], kind="stable")
    chunks = (
        bits[id_order[order[start : start + SCORED_PAIRS + 1]]] for start in starts
    )
    is_run_start = np.concatenate(
        [[True], *(np.diff(chunk, axis=0).any(axis=1) for chunk in chunks)]
    )
    keep_indices = id_order[
        np.sort(order[run_positions(np.cumsum(is_run_start)) < max_copies])
    ]
    return items["item"].take(keep_indices), vectors[keep_indices]


def _pair_matrix_indices(
    pairs: pa.Table, query_ids: pa.Array, item_ids: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Map id pairs to score matrix rows and columns, sorted by row. Unknown ids are skipped."""
    rows = pc.index_in(pairs["query"], query_ids)
    columns = pc.index_in(pairs["item"], item_ids)
    indices = pa.table({"row": rows, "column": columns}).drop_null().sort_by("row")
    return indices["row"].to_numpy(), indices["column"].to_numpy()
