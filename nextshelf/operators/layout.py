"""Two-dimensional layouts that place similar vectors close together.

Runs t-SNE on a nearest-neighbour graph using block-coordinate descent. Each stage repartitions the
layout into patches of nearby points along new boundaries. A task optimises one patch, computing
exact forces within it. Neighbours outside the patch are held fixed, and repulsion from the rest of
the layout is approximated by grid cell aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrays import find_run_starts, to_lists, to_matrix
from nextshelf.functions.draws import uniform
from nextshelf.functions.tsne import TsnePatch, neighbour_weights
from nextshelf.limits import count_chunks, count_training_blocks
from nextshelf.operators.links import BLOCK_LINKS_FACTOR
from nextshelf.operators.moments import with_principal_coordinates
from nextshelf.operators.patches import PatchGraph, PatchKernel, PatchPartitioning
from nextshelf.operators.ranks import with_rank
from nextshelf.operators.skew import lookup
from nextshelf.operators.tiles import score_tiles
from nextshelf.operators.top_k import NEGATIVE_DISTANCE, top_k
from nextshelf.session import run_concurrently
from nextshelf.sources.storage import IterationState, materialize

# Points per patch. The cost of computing forces within a patch is quadratic in this value.
PATCH_POINTS = 1_000
GRID_SIDE = 24
# Attraction multiplier for each stage. Early exaggeration helps clusters form.
EXAGGERATION_SCHEDULE = (4, 4, 1, 1, 1, 1, 1, 1)
STEPS_PER_STAGE = 40
NEIGHBOURS_PER_PERPLEXITY = 3
# Initial standard deviation divided by sqrt(number of points); well below the final layout's.
INITIAL_SPREAD = 0.05
# Rotating by this angle between stages ensures patch boundaries never repeat an orientation.
GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))


def sample_with_replacement(
    rows: DataFrame, keys: list[str], draws: int, seed: int
) -> DataFrame:
    """Sample exactly ``draws`` rows uniformly with replacement, numbered by ``draw_no``.

    ``keys`` must uniquely identify each input row.
    """
    if draws < 1:
        raise ValueError(f"the number of draws must be at least 1, got {draws}")
    row_index = F.floor(uniform("id", "draw", seed) * rows.count()).alias("rows_before")
    sampled_indices = rows.sparkSession.range(1, draws + 1).select(
        F.expr("int(id) AS draw_no"), row_index
    )
    ranked_keys = with_rank(rows.select(F.struct(*keys).alias("key")), "key")
    # Materialize so the planner sees the sample is small and avoids shuffling the full input.
    sampled_keys = materialize(
        ranked_keys.join(sampled_indices, "rows_before").select("draw_no", "key.*")
    )
    return sampled_keys.join(rows, keys).select("draw_no", *rows.columns)


def tsne_layout(
    points: DataFrame,
    perplexity: float,
    learning_rate: float | None = None,
    neighbours: int | None = None,
    boosts: Sequence[float] = EXAGGERATION_SCHEDULE,
    search: Callable[..., DataFrame] = top_k,
) -> DataFrame:
    """Add t-SNE coordinates ``x`` and ``y`` to a materialized DataFrame with ``features``.

    Rows with identical vectors share one point. Each point is attracted to its nearest
    ``neighbours`` (by default three times the perplexity), found with ``search``. The learning rate
    defaults to the number of points divided by 12. PCA initialisation makes the result deterministic.
    """
    keyed = points.withColumn("point", F.xxhash64("features"))
    vectors = materialize(
        keyed.groupBy("point").agg(F.min("features").alias("features"))
    )
    count, size = vectors.agg(F.count("*"), F.max(F.size("features"))).first()
    if count < 2:
        return points.withColumns({"x": F.lit(0.0), "y": F.lit(0.0)})

    def init_positions() -> DataFrame:
        pca = with_principal_coordinates(vectors, size)
        scale = (
            INITIAL_SPREAD
            * math.sqrt(count)
            / (pca.agg(F.stddev_pop("x")).first()[0] or 1)
        )
        return pca.select(
            "point", *[F.round(pca[axis] * scale, 4).alias(axis) for axis in "xy"]
        )

    degree = min(
        neighbours or math.ceil(NEIGHBOURS_PER_PERPLEXITY * perplexity), count - 1
    )
    build_edges = partial(
        _build_affinity_edges, vectors, count, degree, perplexity, search
    )
    edges, positions = run_concurrently(
        points.sparkSession, [build_edges, init_positions]
    )
    optimise = partial(_optimise_patch, learning_rate or count / 12)
    num_patches = count_chunks(count, PATCH_POINTS)
    state = IterationState()
    schema = "point bigint, x double, y double"
    if num_patches == 1:
        # A single patch needs no data exchange between stages, so run them all in one task.
        tiled_inputs = (df.withColumn("tile", F.lit(0)) for df in (positions, edges))
        optimise_all = partial(_optimise_full_layout, partial(optimise, boosts, None))
        positions = state.advance(score_tiles(*tiled_inputs, 1, optimise_all, schema))
    else:
        num_blocks = count_training_blocks(
            points.sparkSession, 2 * degree * count, BLOCK_LINKS_FACTOR
        )
        partitioning = PatchPartitioning(
            count, num_patches, min(num_blocks, num_patches)
        )
        with closing(PatchGraph(edges, partitioning)) as graph:
            for stage, exaggeration in enumerate(boosts):
                indexed, grid = _partition_layout(
                    positions, num_patches, stage * GOLDEN_ANGLE, state
                )
                updated = graph.map_patches(
                    indexed, partial(optimise, [exaggeration], grid), schema
                )
                positions = state.advance(updated)
    return lookup(keyed, positions, "point").select(*points.columns, "x", "y")


def with_grid_square(points: DataFrame, squares: int) -> DataFrame:
    """Add grid indices ``square_x`` and ``square_y`` (0 to ``squares - 1``) spanning the layout."""
    if squares < 1:
        raise ValueError(f"the number of squares must be at least 1, got {squares}")
    extents = points.agg(*[F.array(F.min(axis), F.max(axis)) for axis in "xy"]).first()
    for axis, (low, high) in zip("xy", extents):
        normalised = (F.col(axis) - low) / (high - low) if low != high else F.lit(0)
        grid_index = F.least(F.floor(normalised * squares), F.lit(squares - 1))
        points = points.withColumn(f"square_{axis}", grid_index.cast("int"))
    return points


def _build_affinity_edges(
    vectors: DataFrame,
    count: int,
    degree: int,
    perplexity: float,
    search: Callable[..., DataFrame],
) -> DataFrame:
    """Build symmetric ``point, other, weight`` edges. A pair's weights sum to its probability."""

    @F.arrow_udf("array<double>")
    def compute_weights(distances: pa.Array) -> pa.Array:
        return to_lists(
            neighbour_weights(to_matrix(distances) ** 2, perplexity) / (2 * count)
        )

    candidates = search(
        vectors, vectors.toDF("other", "features"), degree + 1, NEGATIVE_DISTANCE
    )
    nearest = F.sort_array(F.collect_list(F.expr("struct(-score AS distance, other)")))
    knn = candidates.filter("point != other").groupBy("point")
    knn = knn.agg(F.slice(nearest, 1, degree).alias("nearest"))
    knn = knn.select(
        "point", "nearest.other", compute_weights("nearest.distance").alias("weight")
    )
    edges = materialize(knn).select("point", F.inline(F.arrays_zip("other", "weight")))
    return edges.selectExpr(
        "stack(2, point, other, other, point) AS (point, other)", "weight"
    )


def _partition_layout(
    places: DataFrame, patches: int, angle: float, state: IterationState
) -> tuple[DataFrame, np.ndarray]:
    """Return the points with ``seat`` and grid ``cell``, and per-cell sums of 1, x, y, x^2 + y^2.

    ``seat`` is a point's index in a serpentine traversal of the layout, in strips one patch wide.
    """
    spread = (
        round(places.agg(F.sqrt(F.var_pop("x") + F.var_pop("y"))).first()[0], 3) or 1
    )
    x = F.col("x")
    y = F.col("y")
    cos = math.cos(angle)
    sin = math.sin(angle)
    strip = F.floor((x * cos + y * sin) * math.sqrt(patches) / (2.5 * spread))
    strip_offset = (y * cos - x * sin) * (1 - 2 * F.pmod(strip, F.lit(2)))
    ranked = with_rank(
        places.withColumn("path", F.struct(strip, strip_offset, "point")), "path"
    )
    column, row = (
        f"width_bucket({axis} / {spread}D, -2, 2, {GRID_SIDE - 2})" for axis in "xy"
    )
    cell_sql = f"{row} * {GRID_SIDE} + {column} AS cell"
    indexed = state.advance(
        ranked.selectExpr("point", "x", "y", "rows_before AS seat", cell_sql)
    )
    grid = np.zeros((GRID_SIDE**2, 4))
    cell_sums = indexed.groupBy("cell").agg(
        F.count("*"), F.sum(x), F.sum(y), F.sum(x * x + y * y)
    )
    for cell, *totals in cell_sums.collect():
        grid[cell] = totals
    return indexed, grid


def _optimise_full_layout(move: PatchKernel, own: pa.Table, edges: pa.Table) -> dict:
    """Optimise all points as a single patch, using point ids as the ``seat`` index.

    Inputs are sorted first so that task retries are deterministic.
    """
    own = own.sort_by("point")
    edges = edges.sort_by(
        [(column, "ascending") for column in ("point", "other", "weight")]
    )
    return move(own.append_column("seat", own["point"]), edges)


def _optimise_patch(
    rate: float,
    boosts: Sequence[float],
    grid: np.ndarray | None,
    own: pa.Table,
    edges: pa.Table,
) -> dict:
    """Return a patch's updated positions, running gradient descent relative to its centroid."""
    positions = _to_complex_positions(own)
    centroid = positions.mean()
    targets = (
        pc.index_in(edges["other"], own["seat"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.intp)
    )
    external_edges = np.flatnonzero(targets < 0)
    targets[external_edges] = len(own) + np.arange(len(external_edges))
    patch = TsnePatch(
        find_run_starts(edges["point"].to_numpy()),
        targets,
        edges["weight"].to_numpy().astype(np.float32),
        (
            np.empty(0)
            if grid is None
            else _to_complex_positions(edges)[external_edges] - centroid
        ),
        (
            np.empty((0, 4))
            if grid is None
            else _compute_background_grid(
                grid, own["cell"].to_numpy(), positions, centroid
            )
        ),
    )
    for exaggeration in boosts:
        positions = centroid + patch.descend(
            positions - centroid, exaggeration, rate, STEPS_PER_STAGE
        )
    return {"point": own["point"], "x": positions.real, "y": positions.imag}


def _to_complex_positions(rows: pa.Table) -> np.ndarray:
    return rows["x"].to_numpy() + 1j * rows["y"].to_numpy()


def _compute_background_grid(
    grid: np.ndarray, cells: np.ndarray, places: np.ndarray, origin: complex
) -> np.ndarray:
    """Return the centroid, variance and count of each non-empty cell, excluding the patch's points.

    Centroids are relative to ``origin``. Rounding masks differences caused by summation order.
    """
    background = grid.copy()
    patch_moments = np.c_[
        np.ones(len(places)), places.real, places.imag, np.abs(places) ** 2
    ]
    np.subtract.at(background, cells, patch_moments)
    counts, sum_x, sum_y, sum_squares = background[background[:, 0] > 0].T
    centroids = (sum_x + 1j * sum_y) / counts
    variances = (sum_squares / counts - np.abs(centroids) ** 2).clip(min=0)
    return np.c_[
        (centroids - origin).real, (centroids - origin).imag, variances, counts
    ].round(3)
