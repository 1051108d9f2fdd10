"""Approximate top-``k`` search that avoids scoring every query-item pair.

Queries with similar directions have similar top items, so they are clustered into cells by
direction. Each cell is scored exactly, but only against a shortlist: the items that score highest
against its centroid. Cells are split level by level, each using its own sample, until they are
small. A cell's shortlist is a fraction of its parent's, so the fraction of pairs scored decreases
as the input grows. The fraction is calibrated against exact results for a sample of queries, so
unstructured data produces longer shortlists rather than lower recall.

Shuffling an item to a small cell costs more than scoring it there. Neighbouring leaf cells are
therefore bundled, and each item is sent once per bundle with a bitmask of its shortlists. If items
would still be replicated to more bundles than the number of tasks needed to hold all queries, they
are replicated once per task instead, and each task computes shortlist membership locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrays import find_run_starts, to_lists, to_matrix, unit_rows
from nextshelf.functions.draws import bucket, uniform
from nextshelf.functions.screening import order_by_direction
from nextshelf.limits import Limits, count_chunks
from nextshelf.operators.centres import nearest_centre, fit_coarse_centres
from nextshelf.operators.tiles import TileGrid, iter_query_chunks, score_tiles
from nextshelf.operators.top_k import (
    DOT,
    Metric,
    block_factor,
    merge_top_k,
    top_k_with_thresholds,
    top_k_per_tile,
)
from nextshelf.session import run_concurrently
from nextshelf.sources.storage import materialize

CALIBRATION_QUERIES = 1_000
QUERIES_PER_CELL = 500
MAX_BUNDLE_CELLS = 12
# Maximum children per cell, and the sample sizes (queries per child, items) used to fit a split.
MAX_WAYS = 256
SAMPLES_PER_CHILD = 32
ITEM_SAMPLES = 8_192
# Possible shortlist sizes, as fractions of the parent cell's items.
SHARES = 2 ** -np.arange(0, 10, 1 / 8)
# Columns on every row: cell or bundle id, shortlist bitmask, and estimated query and item counts.
CELL_COLUMNS = ["cell", "lists", "queries", "items"]
CHILD_CELLS_SCHEMA = (
    "parent bigint, parts bigint, cell bigint, lists int, queries double, items double, "
    "centre array<double>, floors array<double>, shares array<double>"
)


@dataclass(frozen=True)
class CandidateBundles:
    """Bundle ``count``, maximum items per bundle (``longest``) and total item ``copies``.

    ``gates`` holds the centroid and score threshold at every level, keyed by ``cell, lists``.
    """

    count: int
    longest: float
    copies: float
    gates: DataFrame


def approximate_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric = DOT,
    recall: float = 0.96,
    seed: int = 1,
) -> DataFrame:
    """Approximate ``top_k`` at roughly the target ``recall``. The returned scores are exact."""
    spark = queries.sparkSession
    limits = Limits.of(queries.sparkSession)
    queries, candidates, grid, bundles = shortlists(
        queries, items, k, metric, recall, seed
    )
    num_blocks = F.floor(F.col("queries") / limits.block_vectors) + 1
    if grid.blocks * grid.items < bundles.copies:
        group = F.shiftleft("cell", MAX_BUNDLE_CELLS) + F.col("lists")
        tile = bucket(grid.blocks, group, bucket(num_blocks, queries.columns[0]))
        shard = bucket(count_chunks(grid.items, limits.shard_vectors), items.columns[0])
        return top_k_with_thresholds(
            queries.withColumns({"group": group, "tile": tile}),
            grid.to_every_block(items, F.lit(0)).withColumn("shard", shard),
            grid.to_every_block(bundles.gates, F.lit(0)).withColumn("group", group),
            k,
            metric,
            grid.blocks,
        )
    num_bundles = bundles.count
    num_shards = F.floor(F.col("items") / limits.shard_vectors) + 1

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> DataFrame:
        df = df.withColumn(bucket_col, bucket(num_buckets, df.columns[0]))
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        return df.withColumn(
            "tile", (df.block * num_shards + df.shard) * num_bundles + df.cell
        )

    tile_top_k = top_k_per_tile(
        assign_tiles(queries, "block", num_blocks, "shard", num_shards),
        assign_tiles(candidates, "shard", num_shards, "block", num_blocks),
        k,
        metric,
        tasks=max(spark.sparkContext.defaultParallelism, num_bundles),
    )
    is_sharded = bundles.longest >= limits.shard_vectors
    return merge_top_k(tile_top_k, k) if is_sharded else tile_top_k.drop("sort_key")


def shortlists(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric,
    recall: float,
    seed: int,
) -> tuple[DataFrame, DataFrame, TileGrid, CandidateBundles]:
    """Return queries and candidate items with ``CELL_COLUMNS``, the tile grid and the bundles."""
    spark, (query_col, item_col) = queries.sparkSession, (
        queries.columns[0],
        items.columns[0],
    )
    counts = run_concurrently(spark, [queries.count, items.count])
    target_cells = count_chunks(counts[0], QUERIES_PER_CELL)
    num_levels = max(1, math.ceil(math.log(target_cells, MAX_WAYS)))
    fanout = math.ceil(target_cells ** (1 / num_levels))
    root_columns = dict(
        zip(
            CELL_COLUMNS,
            [F.lit(0).cast("bigint"), F.lit(1), *(F.lit(float(n)) for n in counts)],
        )
    )
    bundle_size = min(
        MAX_BUNDLE_CELLS,
        count_chunks(target_cells, spark.sparkContext.defaultParallelism),
    )

    calibration_queries = queries.filter(
        uniform(query_col, "trial", seed) * counts[0] < CALIBRATION_QUERIES
    )
    ground_truth = F.broadcast(
        _compute_exact_top_k(calibration_queries, items, counts[1], k, metric).select(
            query_col, item_col
        )
    )
    calibration_pairs = (
        items.toDF(item_col, "wanted")
        .join(ground_truth, item_col)
        .join(F.broadcast(calibration_queries), query_col)
    )
    queries, items, calibration_pairs = (
        df.withColumns(root_columns) for df in (queries, items, calibration_pairs)
    )

    block_vectors = Limits.of(spark).block_vectors
    num_tasks = count_chunks(max(counts), block_vectors)
    thresholds = spark.range(1).select(
        F.col("id").alias("cell"), F.array().alias("gates")
    )
    for level in range(num_levels):
        if 0 < level < num_levels - 1:
            queries, items = _materialize_all(queries, items)
        elif level:
            # Leave the replicated items lazy, since only a sample of them may be needed.
            queries = materialize(queries)
        query_sample = _sample_rows(
            queries, "queries", SAMPLES_PER_CHILD * fanout, seed + level
        )
        if level:
            # A cell may be far smaller than estimated. Include its first query to guarantee a child.
            first_queries = queries.groupBy("cell").agg(
                F.min(F.struct("*")).alias("row")
            )
            query_sample = query_sample.union(first_queries.select("row.*"))
        item_sample = _sample_rows(items, "items", ITEM_SAMPLES, seed + level)
        samples = (df.withColumn("tile", df.cell) for df in (query_sample, item_sample))
        width = bundle_size if level == num_levels - 1 else 1
        split_cell = partial(_split_cell, metric, k, fanout, width, block_vectors)
        children, calibration_pairs = _materialize_all(
            score_tiles(*samples, fanout**level, split_cell, CHILD_CELLS_SCHEMA),
            calibration_pairs,
        )
        route_to_children = partial(
            _route_to_children, children, fanout**level, num_tasks
        )

        calibration_pairs = route_to_children(
            calibration_pairs.withColumn("step", F.lit(0)),
            partial(_route_trial, metric),
        )
        calibration_pairs = materialize(calibration_pairs)
        step_percentile = F.percentile("step", 1 - recall ** (1 / num_levels))
        step = int(calibration_pairs.agg(step_percentile).first()[0] or 0)
        calibration_pairs = calibration_pairs.filter(F.col("step") >= step)
        queries = route_to_children(queries, partial(_route_queries, metric, step))
        items = route_to_children(items, partial(_route_items, metric, step))
        thresholds = children.join(
            thresholds.selectExpr("cell AS parent", "gates"), "parent"
        ).selectExpr(
            "cell", "lists", f"concat(gates, centre, array(floors[{step}])) AS gates"
        )
    bundle_stats = children.groupBy("cell").agg(
        F.expr(f"max(items * shares[{step}]) AS longest"),
        F.expr(f"max(items) * least(1, sum(shares[{step}])) AS listed"),
        F.expr(f"floor(sum(queries) / {block_vectors}) + 1 AS blocks"),
    )
    totals = bundle_stats.selectExpr("max(longest)", "sum(listed * blocks)").first()
    max_shortlist_size, num_replicas = (total or 0 for total in totals)
    num_bundles = fanout ** (num_levels - 1) * count_chunks(fanout, bundle_size)
    grid = TileGrid(
        *counts, TileGrid.plan(spark, counts[0], 1, block_factor(k)).blocks, 1
    )
    return (
        queries,
        items,
        grid,
        CandidateBundles(
            num_bundles, bundle_size * max_shortlist_size + 1, num_replicas, thresholds
        ),
    )


def _compute_exact_top_k(
    calibration_queries: DataFrame, items: DataFrame, size: int, k: int, metric: Metric
) -> DataFrame:
    """Compute the exact top ``k`` of the ``size`` items for each calibration query.

    The query sample is small, so it is replicated to every shard and each item is shuffled once.
    """
    spark = items.sparkSession
    num_shards = max(
        count_chunks(size, Limits.of(spark).shard_vectors),
        min(spark.sparkContext.defaultParallelism, count_chunks(size, ITEM_SAMPLES)),
    )
    grid = TileGrid(CALIBRATION_QUERIES, size, 1, num_shards)
    tiled_items = items.withColumn("tile", grid.shard(items.columns[0]))
    tiled_queries = grid.to_every_shard(calibration_queries, F.lit(0))
    return merge_top_k(
        top_k_per_tile(tiled_queries, tiled_items, k, metric, num_shards), k
    )


def _materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def _sample_rows(rows: DataFrame, size: str, sample_size: int, seed: int) -> DataFrame:
    return rows.filter(
        uniform(rows.columns[0], "split", seed) * F.col(size) < sample_size
    )


def _split_cell(
    metric: Metric,
    k: int,
    ways: int,
    width: int,
    part_rows: int,
    queries: pa.Table,
    items: pa.Table,
) -> dict:
    """Split a cell into bundles of ``width`` children, with score thresholds for all ``SHARES``."""
    parent, _, query_count, item_count = (
        queries[name][0].as_py() for name in CELL_COLUMNS
    )
    query_vectors = to_matrix(queries.sort_by(queries.column_names[0])["features"])
    directions = np.random.default_rng(0).permutation(
        unit_rows(metric.query_form(query_vectors))
    )
    centroids = fit_coarse_centres(directions, ways)
    centroids = centroids[order_by_direction(unit_rows(centroids), MAX_BUNDLE_CELLS)]
    bundle_indices, bit_positions = np.divmod(np.arange(len(centroids)), width)
    cluster_sizes = np.bincount(
        nearest_centre(directions, centroids), minlength=len(centroids)
    )

    thresholds = np.full((len(centroids), len(SHARES)), -np.inf)
    fractions = np.ones(thresholds.shape)
    shortlist_sizes = np.maximum(k, np.ceil(SHARES * len(items))).astype(int)
    if (is_truncated := shortlist_sizes < len(items)).any():
        item_vectors = metric.item_form(to_matrix(items["features"]))
        tolerance = 1e-12 * np.abs(item_vectors).max()
        for child, neg_scores in enumerate(np.sort(-centroids @ item_vectors.T)):
            thresholds[child, is_truncated] = (
                -neg_scores[shortlist_sizes[is_truncated] - 1] - tolerance
            )
            fractions[child] = neg_scores.searchsorted(
                -thresholds[child], "right"
            ) / len(items)
    return {
        "parent": np.full(len(centroids), parent),
        "parts": np.full(
            len(centroids), count_chunks(int(max(query_count, item_count)), part_rows)
        ),
        "cell": parent * count_chunks(ways, width) + bundle_indices,
        "lists": 1 << bit_positions,
        "queries": cluster_sizes / len(directions) * query_count,
        "items": np.full(len(centroids), item_count),
        "centre": to_lists(centroids),
        "floors": to_lists(thresholds),
        "shares": to_lists(fractions),
    }


def _route_to_children(
    children: DataFrame,
    cells: int,
    tasks: int,
    rows: DataFrame,
    route: Callable[..., dict],
) -> DataFrame:
    """Assign ``rows`` to child cells using ``route``. Large cells span multiple partitions."""
    block_vectors = Limits.of(rows.sparkSession).block_vectors
    columns = rows.columns
    num_partitions = F.greatest(
        F.ceil(F.floor(F.greatest("queries", "items")) / block_vectors), F.lit(1)
    )
    partition_id = (
        F.lit(0) if "step" in rows.columns else bucket(num_partitions, rows.columns[0])
    )
    parent_tiles = F.explode(
        F.expr(f"sequence(parent, parent + (parts - 1) * {cells}, {cells})")
    )
    sort_keys = [("cell", "ascending"), ("lists", "ascending")]
    return score_tiles(
        rows.withColumn("tile", partition_id.cast("bigint") * cells + F.col("cell")),
        children.withColumn("tile", parent_tiles),
        tasks,
        lambda tile_rows, tile_children: route(
            tile_rows.select(columns), tile_children.sort_by(sort_keys)
        ),
        ", ".join(" ".join(column) for column in rows.dtypes),
    )


def _route_queries(
    metric: Metric, step: int, queries: pa.Table, children: pa.Table
) -> dict:
    return _assign_child_cells(
        queries, children, _nearest_child(metric, queries, children), step
    )


def _route_items(
    metric: Metric, step: int, items: pa.Table, children: pa.Table
) -> dict | None:
    if not len(children):
        return None
    item_vectors = metric.item_form(to_matrix(items["features"]))
    centroids = to_matrix(children["centre"])
    thresholds = to_matrix(children["floors"])[:, step]
    bundle_starts = find_run_starts(children["cell"].to_numpy())
    child_bits = children["lists"].to_numpy()
    candidate_masks = (
        item_vectors[chunk] @ centroids.T >= thresholds
        for chunk in iter_query_chunks(len(item_vectors), len(centroids))
    )
    bitmasks = np.vstack(
        [
            np.bitwise_or.reduceat(mask * child_bits, bundle_starts, axis=1)
            for mask in candidate_masks
        ]
    )
    item_indices, bundle_indices = np.nonzero(bitmasks)
    return _assign_child_cells(
        items.take(item_indices), children, bundle_starts[bundle_indices], step
    ) | {"lists": bitmasks[item_indices, bundle_indices]}


def _route_trial(metric: Metric, trial: pa.Table, children: pa.Table) -> dict:
    """Assign each calibration pair to the child cell nearest its query.

    Sets ``step`` to the last index into ``SHARES`` at which the ``wanted`` item is shortlisted.
    """
    child_indices = _nearest_child(metric, trial, children)
    target_vectors = metric.item_form(to_matrix(trial["wanted"]))
    scores = (target_vectors * to_matrix(children["centre"])[child_indices]).sum(
        axis=1, keepdims=True
    )
    # All items tie for an all-zero query, so it always counts as a hit.
    scores[~metric.query_form(to_matrix(trial["features"])).any(axis=1)] = np.inf
    steps = (scores >= to_matrix(children["floors"])[child_indices]).sum(axis=1) - 1
    return _assign_child_cells(trial, children, child_indices, 0) | {"step": steps}


def _nearest_child(metric: Metric, queries: pa.Table, children: pa.Table) -> np.ndarray:
    directions = unit_rows(metric.query_form(to_matrix(queries["features"])))
    return nearest_centre(directions, to_matrix(children["centre"]))


def _assign_child_cells(
    rows: pa.Table, children: pa.Table, child_indices: np.ndarray, step: int
) -> dict:
    cell_columns = {
        name: children[name].to_numpy()[child_indices] for name in CELL_COLUMNS
    }
    _, bundle_indices = np.unique(children["cell"].to_numpy(), return_inverse=True)
    fractions = np.bincount(
        bundle_indices, to_matrix(children["shares"])[:, step]
    ).clip(max=1)
    cell_columns["items"] *= fractions[bundle_indices[child_indices]]
    cell_columns["queries"] = np.bincount(
        bundle_indices, children["queries"].to_numpy()
    )[bundle_indices[child_indices]]
    return dict(zip(rows.column_names, rows.columns)) | cell_columns
