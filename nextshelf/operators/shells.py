"""Partition a large catalogue into shards that a query can prune without scoring them.

Items are sorted by Mahalanobis distance from the catalogue mean and partitioned into *shells*,
outermost first. By the Cauchy-Schwarz inequality, an item's score exceeds the mean by at most its
distance times the standard deviation of the query's scores. As the catalogue grows, a query's top
items lie further from the mean, so a larger fraction of the shells can be pruned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrays import to_lists, to_matrix
from nextshelf.limits import Limits, count_chunks
from nextshelf.operators.moments import gram_matrix
from nextshelf.operators.ranks import with_rank
from nextshelf.operators.skew import lookup
from nextshelf.operators.tiles import explode_tiles
from nextshelf.sources.storage import materialize

# Lower bound on the variance along each axis, as a fraction of the total second moment.
MIN_VARIANCE = 1e-9
# Relative tolerance for pruning bounds, well above the rounding error of scores and distances.
ROUNDING_TOLERANCE = 1e-9

Transform = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class InnerTiles:
    """All ``queries``, each assigned to one ``tile``, and the inner-shell ``items`` per tile."""

    queries: DataFrame
    items: DataFrame


@dataclass(frozen=True)
class ShellIndex:
    """Materialized ``items`` with a ``shell`` column, and the maximum distance in each shell.

    Distances are computed on vectors transformed by ``form``, centred, projected onto ``axes``
    and divided by ``deviations``.
    """

    items: DataFrame
    radii: np.ndarray
    form: Transform
    mean: np.ndarray
    axes: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, items: DataFrame, num_items: int, transform: Transform) -> ShellIndex:
        """Build an index from ``num_items`` rows (at least one) of a unique id and ``features``."""

        @F.arrow_udf("array<double>")
        def transform_with_intercept(features: pa.Array) -> pa.Array:
            return to_lists(
                np.c_[transform(to_matrix(features)), np.ones(len(features))]
            )

        dim = transform(np.array([items.first().features], float)).shape[1]
        moments = (
            gram_matrix(
                items.withColumn("features", transform_with_intercept("features")),
                dim + 1,
            )
            / num_items
        )
        mean = moments[-1, :-1]
        second_moment = moments[:-1, :-1]
        variances, axes = np.linalg.eigh(second_moment - np.outer(mean, mean))
        deviations = np.sqrt(
            variances.clip(min=MIN_VARIANCE * second_moment.trace() or 1)
        )

        @F.arrow_udf("double")
        def mahalanobis_distance(features: pa.Array) -> pa.Array:
            whitened = (transform(to_matrix(features)) - mean) @ axes / deviations
            return pa.array(np.linalg.norm(whitened, axis=1))

        sort_key = F.struct(
            (-mahalanobis_distance("features")).alias("nearness"), items.columns[0]
        )
        ranked = with_rank(materialize(items.withColumn("inward", sort_key)), "inward")
        shell_expr = f"int(rows_before div {Limits.of(items.sparkSession).shard_vectors}) AS shell"
        indexed_items = materialize(
            ranked.selectExpr(*items.columns, "-inward.nearness AS radius", shell_expr)
        )
        radii = (
            indexed_items.groupBy("shell")
            .max("radius")
            .toArrow()
            .sort_by("shell")[1]
            .to_numpy()
        )
        return cls(
            indexed_items.drop("radius"), radii, transform, mean, axes, deviations
        )

    def inner_tiles(
        self,
        queries: DataFrame,
        query_transform: Transform,
        tolerance: float,
        num_tiles: int,
    ) -> InnerTiles:
        """Build ``num_tiles`` tiles of the inner shells that could reach a query's ``rival`` score.

        The outermost shell is excluded, and nothing is pruned for a query with a null ``rival``.
        ``queries`` must be non-empty. They are split evenly across tiles, in descending order of
        the number of shells to scan.
        """
        spark = queries.sparkSession
        query_col = queries.columns[0]
        radii = self.radii
        item_transform = self.form
        mean = self.mean
        scaled_axes = self.axes * self.deviations
        scale = np.linalg.norm(self.deviations) * radii[0]

        @F.arrow_udf("bigint")
        def count_candidate_shells(
            features: pa.Array, threshold_vectors: pa.Array
        ) -> pa.Array:
            vectors = query_transform(to_matrix(features))
            threshold_vectors = item_transform(to_matrix(threshold_vectors))
            score_bound = (1 + np.linalg.norm(vectors, axis=1)) * (
                1 + np.linalg.norm(mean) + scale
            )
            thresholds = (
                np.einsum("ij,ij->i", vectors, threshold_vectors - mean)
                - (ROUNDING_TOLERANCE + 2 * tolerance) * score_bound
            )
            score_stddevs = np.linalg.norm(vectors @ scaled_axes, axis=1).clip(
                min=1e-100
            )
            return pa.array(
                np.searchsorted(-radii, -thresholds / score_stddevs, "right")
            )

        num_shells = count_candidate_shells("features", F.coalesce("rival", "features"))
        depth = (
            F.when(F.col("rival").isNull(), len(radii))
            .otherwise(num_shells)
            .cast("int")
        )
        queries_with_depth = materialize(
            queries.withColumn("depth", depth).drop("rival")
        )
        counts_by_depth = dict(queries_with_depth.groupBy("depth").count().collect())
        depths = np.arange(len(radii) + 1, dtype=np.int32)
        counts = np.array([counts_by_depth.get(depth, 0) for depth in depths])
        offsets = counts.sum() - counts.cumsum()
        queries_per_tile = count_chunks(int(counts.sum()), num_tiles)
        columns = {"depth": depths, "equal": counts, "deeper": offsets}
        depth_stats = spark.createDataFrame(pa.table(columns))

        position = F.col("deeper") + F.pmod(F.xxhash64(query_col), "equal")
        tile = F.floor(position / queries_per_tile).cast("int").alias("tile")
        last_tile_expr = f"int((deeper - 1) div {queries_per_tile}) AS last_tile"
        candidate_shells = depth_stats.filter("depth > 0 AND deeper > 0").selectExpr(
            "depth AS shell", last_tile_expr
        )
        candidate_items = lookup(self.items, candidate_shells, "shell").select(
            *self.items.columns, "last_tile"
        )
        num_replicas = (
            int(offsets[1:].sum()) // queries_per_tile * Limits.of(spark).shard_vectors
        )
        return InnerTiles(
            lookup(queries_with_depth, depth_stats, "depth").select(
                query_col, "features", tile
            ),
            explode_tiles(
                candidate_items, F.expr("sequence(0, last_tile)"), num_replicas
            ),
        )
