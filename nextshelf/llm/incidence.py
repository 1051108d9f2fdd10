"""Sparse 0/1 matrices of sets by their elements, and their products, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

from nextshelf.functions.arrays import find_run_starts
from nextshelf.llm.ragged import (
    iter_chunk_slices,
    lookup_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_unique_per_sequence,
    segment_sums,
)

# A column that is set in more than one of this many rows is cheaper to multiply as a dense one.
DENSE_RATIO = 16
# Products and counters that are held at a time.
STRIP_CELLS = 1 << 20
# If the mean set is in more pairs than this, one product is cheaper than a search per pair.
PAIRWISE_RATIO = 8


@dataclass(frozen=True)
class IncidenceMatrix:
    """Row ``i`` has ones in ``columns[offsets[i]:offsets[i + 1]]``, of ``width`` columns."""

    columns: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def of(cls, elements: np.ndarray, offsets: np.ndarray) -> IncidenceMatrix:
        """The matrix of sequences in which an element may occur several times."""
        columns, distinct = pd.factorize(elements)
        cells = np.sort(parent_indices(offsets) << 32 | columns)
        cells = cells[find_run_starts(cells)]
        offsets = np.searchsorted(cells, np.arange(len(offsets)) << 32)
        return cls(cells & 0xFFFFFFFF, offsets, len(distinct))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The ones in each row."""
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> IncidenceMatrix:
        """The matrix of some rows."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        columns = self.columns[concat_ranges(self.offsets[rows], sizes)]
        return IncidenceMatrix(columns, lengths_to_offsets(sizes), self.width)

    def dense(self, chosen: np.ndarray) -> np.ndarray:
        """The ``chosen`` columns as floats that are wide enough to count them exactly."""
        place = np.full(self.width, len(chosen))
        place[chosen] = np.arange(len(chosen))
        matrix = np.zeros(
            (len(self), len(chosen) + 1), "f4" if len(chosen) < 2**24 else "f8"
        )
        matrix[parent_indices(self.offsets), place[self.columns]] = 1
        return matrix[:, :-1]

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The product of the rows ``left`` with the transposed rows ``right``, strip by strip.

        Yields some of ``left``, and how many columns each shares with each of ``right``.
        """
        others = self.take(right)
        heights = np.bincount(others.columns, minlength=self.width)
        firsts = lengths_to_offsets(heights)
        by_column = parent_indices(others.offsets)[np.argsort(others.columns)]
        crowded = np.flatnonzero(heights * DENSE_RATIO > max(len(right), DENSE_RATIO))
        heights[crowded] = 0
        dense_others = others.dense(crowded)

        work = (
            segment_sums(heights[self.columns], self.offsets)[left]
            + len(right)
            + len(crowded)
        )
        for strip in iter_chunk_slices(work, STRIP_CELLS):
            part = self.take(left[strip])
            products = heights[part.columns]
            cells = np.repeat(parent_indices(part.offsets) * len(right), products)
            cells += by_column[concat_ranges(firsts[part.columns], products)]
            counts = np.bincount(cells, minlength=len(part) * len(right))
            counts += (part.dense(crowded) @ dense_others.T).astype(np.int64).ravel()
            yield left[strip], counts.reshape(len(part), len(right))

    def meetings(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pairs of a row of ``left`` and an earlier one of ``right`` that share a column.

        They come as two rows, in ascending order of the first.
        """
        some, others = self.take(left), self.take(right)
        heights = np.bincount(others.columns, minlength=self.width)
        if (products := heights[some.columns]).sum() <= STRIP_CELLS:
            by_column = right[
                parent_indices(others.offsets)[np.argsort(others.columns)]
            ]
            a = np.repeat(left[parent_indices(some.offsets)], products)
            b = by_column[
                concat_ranges(lengths_to_offsets(heights)[some.columns], products)
            ]
            cells = np.sort((a * len(self) + b)[a > b])
            return np.array(np.divmod(cells[find_run_starts(cells)], len(self)))
        found = []
        for rows, counts in self.overlaps(left, right):
            a, b = np.nonzero((counts > 0) & (rows[:, None] > right))
            found.append(np.array([rows[a], right[b]], np.int32))
        return np.hstack(found)


class SortedSets:
    """Sets of 64-bit hashes as one sorted array, for measuring chosen pairs of them.

    The set's number takes the place of a hash's lowest bits, at the front.
    """

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray) -> None:
        number_bits = len(offsets).bit_length()
        self._numbers = np.arange(len(offsets), dtype=np.uint64) << 64 - number_bits
        self._cells, self._offsets = sorted_unique_per_sequence(
            hashes >> number_bits, offsets
        )
        self.sizes = np.diff(self._offsets)
        self._cells |= np.repeat(self._numbers[:-1], self.sizes)

    def overlaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many elements the sets of each pair share. ``a`` is in ascending order."""
        if self.sizes[a].sum() > PAIRWISE_RATIO * len(self._cells):
            return self._by_product(a, b)
        counts = np.empty(len(a), np.int64)
        for some in iter_chunk_slices(self.sizes[a], STRIP_CELLS // 16):
            sizes = self.sizes[a[some]]
            wanted = self._cells[concat_ranges(self._offsets[a[some]], sizes)]
            wanted ^= np.repeat(self._numbers[a[some]] ^ self._numbers[b[some]], sizes)
            counts[some] = segment_sums(
                lookup_sorted(self._cells, wanted) >= 0, lengths_to_offsets(sizes)
            )
        return counts

    def _by_product(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        matrix = IncidenceMatrix.of(self._cells % self._numbers[1], self._offsets)
        right, columns = np.unique(b, return_inverse=True)
        counts = np.empty(len(a), np.int64)
        for left, strip in matrix.overlaps(np.unique(a), right):
            some = slice(*np.searchsorted(a, [left[0], left[-1] + 1]))
            counts[some] = strip[np.searchsorted(left, a[some]), columns[some]]
        return counts


def as_fraction(threshold: float) -> Fraction:
    """A similarity threshold as the fraction that was meant, so that ties are judged exactly."""
    if not 0 < threshold <= 1:
        raise ValueError(f"the similarity threshold must be in (0, 1], got {threshold}")
    return Fraction(threshold).limit_denominator(10_000)


def meets_jaccard_threshold(
    threshold: Fraction, shared: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Whether two sets whose sizes add up to ``sizes`` have at least this Jaccard similarity."""
    return (
        shared * (threshold.numerator + threshold.denominator)
        >= sizes * threshold.numerator
    )
