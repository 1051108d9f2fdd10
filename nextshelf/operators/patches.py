"""Route edges to the patches of a layout, under any partitioning, without joining the edge table.

Edges are stored in the block that owns their source point. For each partitioning, blocks exchange
their points' layout indices (``seat``). Each block then sends a point's edges to the region (group
of patches) containing it, and its position once to every other region in which it has a neighbour.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.limits import count_chunks
from nextshelf.operators.links import (
    LinkBlocks,
    Routes,
    arrival_positions,
    home,
    opened,
)
from nextshelf.operators.tiles import score_tiles

PatchKernel = Callable[[pa.Table, pa.Table], dict]


@dataclass(frozen=True)
class PatchPartitioning:
    """Range partitioning of points by their 0-based ``seat`` index.

    A patch is a contiguous range of indices, and a region is a contiguous range of patches.
    """

    points: int
    patches: int
    regions: int

    @property
    def patch_seats(self) -> int:
        return count_chunks(self.points, self.patches)

    @property
    def region_seats(self) -> int:
        return self.patch_seats * count_chunks(self.patches, self.regions)


class PatchGraph:
    """Block-partitioned graph of symmetric ``point, other, weight`` edges.

    Every point in the layout must have at least one edge.
    """

    def __init__(self, edges: DataFrame, partitioning: PatchPartitioning) -> None:
        links = edges.selectExpr("point AS id", "other", "float(weight) AS weight")
        self.seating = partitioning
        self._blocks = LinkBlocks(
            links, partitioning.regions, partial(_EdgeBlock.of, partitioning)
        )

    def map_patches(
        self, points: DataFrame, kernel: PatchKernel, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each patch of ``point, x, y, seat`` rows.

        The kernel receives the patch's rows, sorted by point, and their edges, sorted by both
        endpoint ids and weight. In the edges, ``other`` is the neighbour's ``seat`` index, and
        ``x`` and ``y`` are its position. The kernel returns a dict of columns keyed by name.
        """
        partitioning, blocks = self.seating, self._blocks
        block_points = points.selectExpr("point AS id", "x", "y", "seat")
        block_points = block_points.withColumn("tile", home(blocks.count, "id"))
        messages = blocks.visit(
            blocks.visit(block_points, _EdgeBlock.tell_seats), _EdgeBlock.send_edges
        )
        region_points = points.withColumn(
            "tile", F.expr(f"int(seat div {partitioning.region_seats})")
        )
        apply_kernel = partial(
            _apply_kernel_to_region, partitioning.patch_seats, kernel
        )
        return score_tiles(
            region_points, messages, partitioning.regions, apply_kernel, schema
        )

    def close(self) -> None:
        """Release the edge blocks. Call only after all results have been materialized."""
        self._blocks.close()


@dataclass(frozen=True)
class _EdgeBlock:
    """One block's edges grouped by point, with ``weights`` and neighbour indices (``sources``)."""

    seating: PatchPartitioning
    routes: Routes
    degrees: np.ndarray
    sources: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, partitioning: PatchPartitioning, edges: pa.Table) -> _EdgeBlock:
        edges = edges.sort_by(
            [(name, "ascending") for name in ("id", "other", "weight")]
        )
        routes, edge_owners = Routes.of(edges, partitioning.regions)
        weights = edges["weight"].to_numpy()
        return cls(
            partitioning,
            routes,
            np.bincount(edge_owners),
            arrival_positions(edges),
            weights,
        )

    def tell_seats(self, points: pa.Table) -> dict:
        """Build messages with the ``seat`` indices that each block needs.

        The block's message to itself also carries the indices and positions of all its points.
        """
        points = self.routes.own_rows(points)
        columns = [points[name].to_numpy() for name in ("seat", "x", "y")]
        empty_columns = [column[:0] for column in columns]
        return self.routes.parcels(
            [
                columns[0][requested],
                *(columns if block_id == self.routes.number else empty_columns),
            ]
            for block_id, requested in enumerate(self.routes.wanted)
        )

    def send_edges(self, parcels: pa.Table) -> dict:
        """Build messages with each region's edges and the positions of its external neighbours."""
        neighbour_indices, indices, x, y = map(np.concatenate, zip(*opened(parcels)))
        region_size = self.seating.region_seats
        num_regions = self.seating.regions
        offsets = _edge_offsets(self.degrees)
        edge_owners = np.arange(len(indices)).repeat(self.degrees)
        regions = indices // region_size
        neighbour_regions = (neighbour_indices // region_size)[self.sources]
        is_cross_region = neighbour_regions != regions[edge_owners]

        def build_payload(
            internal: np.ndarray, external: np.ndarray
        ) -> list[np.ndarray]:
            edges = _edge_indices(offsets[internal], self.degrees[internal])
            # Delta-encode: neighbours usually have nearby indices, so the deltas compress well.
            deltas = np.diff(neighbour_indices[self.sources[edges]], prepend=0)
            adjacency = [
                indices[internal],
                self.degrees[internal],
                abs(deltas),
                deltas < 0,
            ]
            return [
                *adjacency,
                self.weights[edges],
                indices[external],
                x[external],
                y[external],
            ]

        internal = _group_by_region(regions, np.arange(len(indices)), num_regions)
        external = _group_by_region(
            neighbour_regions[is_cross_region],
            edge_owners[is_cross_region],
            num_regions,
        )
        return self.routes.parcels(map(build_payload, internal, external))


def _apply_kernel_to_region(
    patch_seats: int, kernel: PatchKernel, own: pa.Table, parcels: pa.Table
) -> dict:
    decoded = [
        (indices, degrees, np.cumsum(np.where(is_negative, -deltas, deltas)), *rest)
        for indices, degrees, deltas, is_negative, *rest in opened(parcels)
    ]
    indices, degrees, neighbours, weights, *external = map(
        np.concatenate, zip(*decoded)
    )
    del decoded
    own = own.sort_by("seat")
    all_indices, x, y = (
        np.r_[own[name].to_numpy(), column]
        for name, column in zip(("seat", "x", "y"), external)
    )
    point_order = np.argsort(all_indices)
    adjacency_order = np.argsort(indices)
    offsets = _edge_offsets(degrees)
    all_indices = all_indices[point_order]
    x = x[point_order]
    y = y[point_order]
    results = []
    for start in range(0, len(own), patch_seats):
        rows = start + np.argsort(own["point"][start : start + patch_seats].to_numpy())
        patch = own.take(rows)
        patch_degrees = degrees[adjacency_order[rows]]
        edges = _edge_indices(offsets[adjacency_order[rows]], patch_degrees)
        neighbour_rows = all_indices.searchsorted(neighbours[edges])
        columns = {
            "point": patch["point"].to_numpy().repeat(patch_degrees),
            "other": neighbours[edges],
        }
        columns |= {
            "weight": weights[edges],
            "x": x[neighbour_rows],
            "y": y[neighbour_rows],
        }
        results.append(pa.table(kernel(patch, pa.table(columns))))
    combined = pa.concat_tables(results)
    return dict(zip(combined.column_names, combined.columns))


def _edge_offsets(degrees: np.ndarray) -> np.ndarray:
    return np.cumsum(degrees) - degrees


def _edge_indices(offsets: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Return the concatenated edge indices of the points with the given offsets and degrees."""
    return np.repeat(offsets - _edge_offsets(degrees), degrees) + np.arange(
        degrees.sum()
    )


def _group_by_region(
    regions: np.ndarray, indices: np.ndarray, num_regions: int
) -> list[np.ndarray]:
    """Group ``indices`` by region, returning one sorted, deduplicated array per region."""
    stride = indices.max(initial=0) + 1
    keys = np.sort(regions * stride + indices)
    regions, indices = np.divmod(keys[np.diff(keys, prepend=-1) > 0], stride)
    return np.split(indices, regions.searchsorted(np.arange(1, num_regions)))
