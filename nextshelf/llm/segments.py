"""Split texts into segments that no token crosses, so each segment is tokenized once per task."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from nextshelf.llm.ragged import to_flat_bytes, to_binary

# A task's segment cache is cleared when it exceeds this many bytes.
MEMO_BYTES = 32 << 20
CHUNK_BYTES = 2 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


def split_into_segments(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts as a flat array, and each text's offsets into it.

    ``find_boundaries`` takes the concatenated bytes of all texts and returns the positions to split at.
    """
    data, offsets = to_flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_boundaries(data)] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class SegmentCache:
    """Per-task cache of computed values, keyed by segment."""

    def __init__(self, value_type: pa.DataType) -> None:
        self._segments = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def values(
        self, segments: pa.Array, compute: Callable[[list[str]], object]
    ) -> pa.Array:
        """Return the value of every segment, calling ``compute`` on the distinct cache misses."""
        n_cached = len(self._segments)
        if self._segments.nbytes + self._values.nbytes > MEMO_BYTES:
            n_cached = 0
        encoded = pa.concat_arrays(
            [self._segments[:n_cached], segments]
        ).dictionary_encode()
        new_values = pa.array(
            compute(encoded.dictionary[n_cached:].to_pylist()), self._values.type
        )
        self._segments = encoded.dictionary
        self._values = pa.concat_arrays([self._values[:n_cached], new_values])
        return self._values.take(encoded.indices[n_cached:])
