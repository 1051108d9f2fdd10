"""K-means clustering and nearest-centre assignment for vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.vectors import constant_matrix
from nextshelf.limits import Limits, count_chunks
from nextshelf.operators.tiles import iter_query_chunks
from nextshelf.sources.storage import materialize

MIN_PARTITIONS = 8
COARSE_ITERATIONS = 5


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre."""
    half_sq_norms = np.square(centres).sum(axis=1) / 2
    chunks = iter_query_chunks(len(vectors), len(centres))
    return np.concatenate(
        [
            (vectors[chunk] @ centres.T - half_sq_norms).argmax(axis=1)
            for chunk in chunks
        ]
    )


def fit_coarse_centres(sample: np.ndarray, max_centres: int) -> np.ndarray:
    """Fit up to ``max_centres`` approximate centres on a shuffled sample, for routing vectors."""
    centres = sample[:max_centres]
    for _ in range(COARSE_ITERATIONS):
        _, labels = np.unique(nearest_centre(sample, centres), return_inverse=True)
        sums = np.column_stack(
            [np.bincount(labels, component) for component in sample.T]
        )
        centres = sums / np.bincount(labels)[:, None]
    return centres


def k_means(vectors: DataFrame, k: int, seed: int) -> tuple[np.ndarray, DataFrame]:
    """Cluster all ``vectors``, returning the centres and rows with ``cluster_id, centre_distance``.

    Empty clusters are reseeded unless every vector already coincides with its centre.
    """
    id_col = vectors.columns[0]
    n_rows = vectors.count()
    if not n_rows:
        return np.empty((0, 0)), _assign_clusters(vectors, np.empty((0, 0)))
    # Partition and sort by id so that the seeded initialisation is reproducible.
    n_partitions = max(
        MIN_PARTITIONS, count_chunks(n_rows, Limits.of(vectors.sparkSession).task_rows)
    )
    ordered = vectors.repartition(n_partitions, id_col).sortWithinPartitions(id_col)
    model = KMeans(k=k, seed=seed, tol=0.01).fit(
        ordered.select(array_to_vector("features").alias("features"))
    )
    centres = np.unique(np.float32(model.clusterCenters()), axis=0).astype(np.float64)
    while True:
        assigned = materialize(_assign_clusters(vectors, centres))
        farthest_expr = F.max(F.struct("centre_distance", id_col, "features"))
        farthest_by_cluster = dict(
            assigned.groupBy("cluster_id").agg(farthest_expr).collect()
        )
        farthest = max(farthest_by_cluster.values())
        if len(farthest_by_cluster) == k or farthest.centre_distance == 0:
            return centres, assigned
        centres = np.r_[centres[sorted(farthest_by_cluster)], [farthest.features]]


def _assign_clusters(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    def build_candidate(centre: Column, cluster_id: Column) -> Column:
        diffs = F.zip_with("features", centre, lambda x, y: x - y)
        distance = F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x * x))
        return F.struct(
            distance.alias("centre_distance"), cluster_id.alias("cluster_id")
        )

    nearest = F.array_min(F.transform(constant_matrix(centres), build_candidate))
    assigned = vectors.select("*", F.inline(F.array(nearest)))
    return assigned.select(*vectors.columns, "cluster_id", "centre_distance")
