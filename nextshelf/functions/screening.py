"""Rough single-precision scores, which tell a task the few pairs that it has to score exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from nextshelf.functions.arrays import unit_rows

# Scores that are computed together. They fit a core's cache, which makes them several times faster.
SCORES_PER_BATCH = 131_072
# Items are centred this many at a time, which spares double-precision copies of the whole tile.
CENTRING_SAMPLE_SIZE = 2_048


class CandidateFilter:
    """A tile's item vectors, centred and scaled so that a unit query scores them within [-1, 1].

    That changes no query's order of the items. Two rough scores that differ by more than
    ``margin`` are in the order of the exact ones, which then differ by more than ``tolerance``.
    """

    def __init__(self, items: np.ndarray, tolerance: float = 0.0) -> None:
        count, size = items.shape
        self.centre = items.mean(axis=0)
        parts = [
            slice(start, start + CENTRING_SAMPLE_SIZE)
            for start in range(0, count, CENTRING_SAMPLE_SIZE)
        ]
        lengths = np.hstack(
            [np.linalg.norm(items[part] - self.centre, axis=1) for part in parts]
        )
        self.scale = lengths.max() or 1.0
        self.lengths = (lengths / self.scale).astype(np.float32)
        longest = np.linalg.norm(self.centre) + self.scale
        exact_slack = size * 2.0**-50 * longest + 2 * tolerance * (1 + longest)
        self.margin = (size + 4) * 2.0**-22 + exact_slack / self.scale
        self.vectors = np.empty((count, size + 1), np.float32)
        for part in parts:
            self.vectors[part, :-1] = (items[part] - self.centre) / self.scale
        # All items tie for an all-zero query. A last component makes it prefer the first ones.
        self.vectors[:, -1] = -np.arange(count) / count

    def contenders(
        self,
        queries: np.ndarray,
        k: int,
        banned: tuple[np.ndarray, np.ndarray],
        best_of: Callable[[np.ndarray, np.ndarray], np.ndarray],
        bars: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Query and item numbers of few pairs that include each query's best ``k`` not ``banned``.

        The most promising items come first, and the search ends when no other can reach a list.
        When ties pile up, ``best_of`` is asked which of some pairs to keep, so memory is bounded.
        Items that cannot tie with the dot product in a query's ``bars`` may be left out too.
        """
        count = len(queries)
        directions = unit_rows(queries)
        left = np.c_[directions, ~queries.any(axis=1)].astype(np.float32).T.copy()
        ceilings = self._ceilings(directions)
        order = np.argsort(-ceilings)
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order))
        # A cell is a pair as one number: the item's position in that order, then the query.
        banned_cells = np.sort(positions[banned[1]] * count + banned[0])
        lowest = self._rough(queries, bars) - self.margin
        floors = lowest.astype(np.float32)
        found, held, start, finished = [], 0, 0, False
        while not finished:
            stop = start + min(max(start, 2 * k), SCORES_PER_BATCH // count)
            stripe = self.vectors.take(order[start:stop], 0) @ left
            first, last = banned_cells.searchsorted([start * count, stop * count])
            stripe.put(banned_cells[first:last] - start * count, np.nan)
            hits = np.flatnonzero(stripe >= floors)
            found.append((hits + start * count, stripe.take(hits)))
            held, start = held + len(hits), stop
            finished = start >= len(order) or ceilings[order[start]] < floors.min()
            if finished or held >= 2 * k * count:
                cells, scores = map(np.concatenate, zip(*found))
                rows = cells % count
                floors[:] = np.maximum(
                    kth_highest_score(rows, scores, k, count) - self.margin, lowest
                )
                kept = np.flatnonzero(scores >= floors[rows])
                if len(kept) >= 2 * k * count:
                    kept = kept[best_of(rows[kept], order[cells[kept] // count])]
                found = [(cells[kept], scores[kept])]
                held = len(kept)
        return rows[kept], order[cells[kept] // count]

    def _rough(self, queries: np.ndarray, products: np.ndarray | float) -> np.ndarray:
        """One dot product per query as a rough score. Below all others for an all-zero query."""
        units = self.scale * np.linalg.norm(queries, axis=1)
        rough = np.full(len(queries), -np.inf)
        np.divide(products - queries @ self.centre, units, out=rough, where=units > 0)
        return rough.clip(-2, 2)

    def _ceilings(self, directions: np.ndarray) -> np.ndarray:
        """Per item, a score that none of the directions exceeds, by Cauchy and Schwarz."""
        middle = directions.mean(axis=0)
        radius = np.float32(np.linalg.norm(directions - middle, axis=1).max())
        typical = self.vectors @ np.r_[middle, 0].astype(np.float32)
        return np.minimum(typical + radius * self.lengths, self.lengths)


def order_by_direction(directions: np.ndarray, size: int) -> np.ndarray:
    """An order of unit vectors in which each run of ``size`` points much the same way."""

    def ordered(rows: np.ndarray) -> np.ndarray:
        if len(rows) <= size:
            return rows
        centred = directions[rows]
        centred -= centred.mean(axis=0)
        rows = rows[
            np.argsort(
                centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
            )
        ]
        del centred
        halves = np.split(rows, [size * max(1, len(rows) // (2 * size))])
        return np.concatenate([ordered(half) for half in halves])

    return ordered(np.arange(len(directions)))


def kth_highest_score(
    rows: np.ndarray, scores: np.ndarray, k: int, count: int
) -> np.ndarray:
    """Per row, the k-th highest of its rough scores, or minus infinity if it has fewer."""
    # Scores span less than 4, so one sort orders them by row and within each row.
    ordered = np.sort(np.r_[4.0 * rows - scores, np.inf])
    sizes = np.bincount(rows, minlength=count)
    kth = 4.0 * np.arange(count) - ordered.take(
        np.cumsum(sizes) - sizes + k - 1, mode="clip"
    )
    return np.where(sizes >= k, kth, -np.inf)
