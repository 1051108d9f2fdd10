"""Ragged array helpers for use inside tasks: sequences stored as one flat array plus offsets.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

T = TypeVar("T")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Rows hashed per block, sized so that repeated passes over a block stay in the CPU cache.
CACHED_ROWS = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. An empty sequence sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def sorted_unique_per_sequence(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's sorted distinct values and their offsets. Reorders ``values`` in place."""
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1], is_first[offsets] = values[1:] != values[:-1], True
    first_indices = np.flatnonzero(is_first[:-1])
    return values[first_indices], np.searchsorted(first_indices, offsets)


def iter_chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size(
    items: Iterable[T], get_size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += get_size(item)
        if total >= target_size:
            yield batch
            batch, total = [], 0
    if total:
        yield batch


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of non-null strings, and their offsets."""
    utf32_bytes = str(to_flat_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a view with one row per sliding window of ``width`` values."""
    if len(values) < width:
        return np.empty((0, width), values.dtype)
    return sliding_window_view(values, width)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers, in place."""
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of unsigned integers."""
    hashes = np.full(len(rows), GOLDEN_GAMMA)
    for start in range(0, len(rows), CACHED_ROWS):
        block_hashes = hashes[start : start + CACHED_ROWS]
        for column in rows[start : start + CACHED_ROWS].T:
            block_hashes += column
            block_hashes *= GOLDEN_GAMMA
        mix_bits(block_hashes)
    return hashes


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted table, or -1 if it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    indices = np.searchsorted(table, keys).clip(max=len(table) - 1)
    return np.where(table[indices] == keys, indices, -1)
