"""Find repeated substrings using sampled suffixes that cover every window of a text.

A window is ``length`` consecutive bytes. Its *anchor* is a substring slightly over half that long,
selected from the window's content alone (the mod-minimizer of Groot Koerkamp and Pibiri, 2024).
Equal windows therefore have equal anchors, and adjacent windows usually share one. A sampled
suffix runs from an anchor to the end of its last window, and also stores the preceding bytes that
its windows cover. Sorting these suffixes groups all equal windows together, using roughly one
string per 15 bytes of input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from nextshelf.llm import string_runs
from nextshelf.llm.ragged import (
    GOLDEN_GAMMA,
    uint64_windows,
    lengths_to_offsets,
    hash_rows,
    sliding_windows,
)

# Pads strings to a fixed width. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF
POSITION_BITS = 24
# Column indices of ``Run.places``.
STRING, DOC, VARIANT, AT = range(4)


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes for windows of ``length`` bytes.

    Each string is the suffix, padded to ``length``, followed by the ``reach - 1`` bytes before it.
    """

    length: int

    @property
    def reach(self) -> int:
        """Number of leading positions in a window at which its anchor can start."""
        return (self.length - 6) // 2

    @property
    def anchor(self) -> int:
        """Anchor length in bytes."""
        return self.length - self.reach + 1

    @property
    def width(self) -> int:
        """String width in bytes."""
        return self.length + self.reach - 1

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor offset. The anchor starts or ends with the minimizer."""
        seed_length = self.anchor - self.reach
        hashes = (
            uint64_windows(data)[: len(data) - seed_length + 1] << 8 * (8 - seed_length)
        ) >> 8 * (8 - seed_length)
        hashes *= GOLDEN_GAMMA
        hashes >>= POSITION_BITS
        hashes <<= POSITION_BITS
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < 2 * self.reach:
            step = min(span, 2 * self.reach - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        positions = (hashes & (1 << POSITION_BITS) - 1).astype(np.int32)
        return positions - (
            positions - np.arange(len(positions), dtype=np.int32) >= self.reach
        ) * np.int32(self.reach)

    def strings(
        self, data: np.ndarray, anchors: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Build one string per anchor, covering the windows starting from ``first`` to ``last``."""
        context_length = self.reach - 1
        padded = np.pad(data, (context_length, self.length))
        suffixes = sliding_windows(padded, self.length)[anchors + context_length]
        strings = np.hstack(
            [suffixes, sliding_windows(padded, context_length)[anchors]]
        )
        positions = np.r_[np.arange(self.length), np.arange(-context_length, 0)]
        max_offset, min_offset = np.divmod(
            np.arange(self.reach**2)[:, None], self.reach
        )
        pad_masks = (positions < -max_offset) | (positions >= self.length - min_offset)
        strings |= (pad_masks * np.uint8(PAD_BYTE)).take(
            (anchors - first) * self.reach + anchors - last, axis=0
        )
        return strings

    def extents(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each string's unpadded start and end offsets, relative to its anchor."""
        is_data = strings != PAD_BYTE
        return -is_data[:, self.length :].sum(axis=1), is_data[:, : self.length].sum(
            axis=1
        )


def hash_prefixes(strings: np.ndarray, length: int) -> np.ndarray:
    """Hash the first ``length`` bytes of each row."""
    prefixes = np.zeros((len(strings), -(-length // 4) * 4), np.uint8)
    prefixes[:, :length] = strings[:, :length]
    return hash_rows(prefixes.view("<u4"))


@dataclass(frozen=True)
class Run:
    """Sampled strings, their occurrences, and the repeated ranges found so far.

    Attributes:
        strings: one row per string.
        places: occurrences, as rows of string index, document id, variant and anchor byte offset.
        repeats: repeated ranges, as rows of document id, variant, start and end.
    """

    strings: np.ndarray
    places: np.ndarray
    repeats: np.ndarray

    @classmethod
    def concatenate(cls, runs: Sequence[Run]) -> Run:
        """Concatenate the runs in order, adjusting their string indices."""
        occurrences = np.concatenate([run.places for run in runs])
        run_offsets = lengths_to_offsets([len(run.strings) for run in runs])[:-1]
        occurrences[:, STRING] += np.repeat(
            run_offsets, [len(run.places) for run in runs]
        )
        strings, repeats = zip(*((run.strings, run.repeats) for run in runs))
        return cls(np.concatenate(strings), occurrences, np.concatenate(repeats))

    def collapse(
        self, sampler: SuffixSampler, order: np.ndarray, lcp: np.ndarray
    ) -> Run:
        """Apply ``order`` and deduplicate, keeping each string only in its first document.

        Occurrences in later documents are recorded as repeats, so even a very frequent passage is
        emitted only once per run.
        """
        is_new = lcp < sampler.width
        strings = self.strings.take(order[is_new], axis=0)
        new_ids = np.empty(len(order), np.int64)
        new_ids[order] = np.cumsum(is_new) - 1
        occurrences = self.places.copy()
        occurrences[:, STRING] = new_ids[occurrences[:, STRING]]

        is_duplicate = _is_in_later_doc(occurrences[:, STRING], occurrences[:, DOC])
        duplicates = occurrences[is_duplicate]
        occurrences = occurrences[~is_duplicate]
        repeats = _build_repeat_ranges(
            duplicates, *sampler.extents(strings[duplicates[:, STRING]])
        )
        if occurrences[:, VARIANT].any():
            occurrences = occurrences[
                ~pd.DataFrame(occurrences).duplicated().to_numpy()
            ]
        return Run(strings, occurrences, np.concatenate([self.repeats, repeats]))

    def resolve(self, sampler: SuffixSampler, lcp: np.ndarray) -> np.ndarray:
        """Return all repeated ranges of a deduplicated run.

        The run must include every string that contains any of its windows.
        """
        shares_anchor = lcp >= sampler.anchor
        rows = np.flatnonzero(
            shares_anchor | np.append(shares_anchor[1:], False)[: len(lcp)]
        )
        strings = self.strings[rows]
        starts, ends = sampler.extents(strings)
        doc_ids = np.empty(len(self.strings), np.int64)
        doc_ids[self.places[:, STRING]] = self.places[:, DOC]
        doc_ids, lcp = doc_ids[rows], lcp[rows]

        reversed_contexts = strings[:, : sampler.length - 1 : -1]
        context_order = string_runs.sort_order(reversed_contexts)
        context_lcp = string_runs.common_prefix_lengths(
            reversed_contexts[context_order]
        )
        context_ranks = np.argsort(context_order)

        # Windows with the same anchor offset are equal if they match on both sides of that offset.
        min_offset, max_offset = np.full((2, len(self.strings)), -1)
        for offset in range(sampler.reach):
            candidates = np.flatnonzero(
                (starts <= -offset) & (ends >= sampler.length - offset)
            )
            suffix_groups = np.cumsum(lcp < sampler.length - offset)[candidates]
            context_groups = np.cumsum(context_lcp < offset)[context_ranks[candidates]]
            group_ids, _ = pd.factorize(
                suffix_groups * (len(rows) + 1) + context_groups
            )
            repeated = rows[
                candidates[_is_in_later_doc(group_ids, doc_ids[candidates])]
            ]
            max_offset[repeated] = offset
            min_offset[repeated[min_offset[repeated] < 0]] = offset

        # All windows of a string overlap in its anchor, so the repeated ones form one range.
        occurrences = self.places[max_offset[self.places[:, STRING]] >= 0]
        string_ids = occurrences[:, STRING]
        repeats = _build_repeat_ranges(
            occurrences,
            -max_offset[string_ids],
            sampler.length - min_offset[string_ids],
        )
        return np.concatenate([self.repeats, repeats])

    def deal(
        self, partition_ids: np.ndarray, n_partitions: int
    ) -> list[tuple[int, bytes]]:
        """Split a sorted run into one serialised, front-coded run per non-empty partition."""
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(n_partitions)), kind="stable"
        )
        strings = self.strings.take(order, axis=0)
        offsets = lengths_to_offsets(np.bincount(partition_ids, minlength=n_partitions))
        lcp = string_runs.common_prefix_lengths(strings)
        lcp[offsets[offsets < len(strings)]] = 0
        new_ids = np.empty(len(order), np.int64)
        new_ids[order] = np.arange(len(order))
        string_ids = new_ids[self.places[:, STRING]]
        occurrences = self.places.take(np.argsort(string_ids), axis=0)[:, DOC:]
        headers = np.column_stack([lcp, np.bincount(string_ids, minlength=len(order))])
        occurrence_offsets = lengths_to_offsets(headers[:, 1])[offsets]

        payloads = []
        for partition_id, repeats in enumerate(
            np.array_split(self.repeats, n_partitions)
        ):
            rows = slice(*offsets[partition_id : partition_id + 2])
            if rows.stop > rows.start or len(repeats):
                encoded = string_runs.front_encode(strings[rows], lcp[rows])
                tables = (
                    headers[rows],
                    occurrences[
                        slice(*occurrence_offsets[partition_id : partition_id + 2])
                    ],
                    repeats,
                )
                payloads.append(
                    (partition_id, _pack([encoded, *map(_to_byte_planes, tables)]))
                )
        return payloads


def sort_run(sampler: SuffixSampler, run: Run) -> Run:
    """Sort and deduplicate a run of newly sampled strings."""
    order = string_runs.sort_order(run.strings)
    lcp = string_runs.common_prefix_lengths(run.strings.take(order, axis=0))
    return run.collapse(sampler, order, lcp)


def merge_serialized_runs(
    sampler: SuffixSampler, payloads: Sequence[bytes]
) -> tuple[Run, np.ndarray]:
    """Merge and deduplicate runs from ``Run.deal``, returning the merged run and its LCP array."""
    encoded, *planes = zip(*(_unpack(payload, 4) for payload in payloads))
    headers, occurrences, repeats = (
        [_from_byte_planes(plane, n_columns) for plane in section]
        for section, n_columns in zip(planes, (2, 3, 4))
    )
    lcp, occurrence_counts = np.concatenate(headers).T.copy()
    strings = string_runs.front_decode(np.concatenate(encoded), lcp, sampler.width)
    string_ids = np.repeat(np.arange(len(strings)), occurrence_counts)
    run = Run(
        strings,
        np.column_stack([string_ids, np.concatenate(occurrences)]),
        np.concatenate(repeats),
    )
    offsets = lengths_to_offsets([len(header) for header in headers])
    del encoded, planes, headers, occurrences
    order, lcp = string_runs.merge_runs(strings, lcp, offsets)
    return run.collapse(sampler, order, lcp), lcp[lcp < sampler.width]


def _is_in_later_doc(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _build_repeat_ranges(
    occurrences: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [occurrences[:, DOC:AT], occurrences[:, AT] + start, occurrences[:, AT] + end]
    )


def _to_byte_planes(table: np.ndarray) -> np.ndarray:
    """Transpose the rows into one plane per byte position, which compresses much better."""
    return np.ascontiguousarray(table, "<i8").view(np.uint8).T.ravel()


def _from_byte_planes(planes: np.ndarray, n_columns: int) -> np.ndarray:
    return (
        planes.reshape(8 * n_columns, -1).T.ravel().view("<i8").reshape(-1, n_columns)
    )


def _pack(sections: Sequence[np.ndarray]) -> bytes:
    sizes = np.array([len(section) for section in sections], "<i8")
    return sizes.tobytes() + pa.compress(np.concatenate(sections), "zstd", asbytes=True)


def _unpack(payload: bytes, n_sections: int) -> list[np.ndarray]:
    sizes = np.frombuffer(payload, "<i8", n_sections)
    data = pa.decompress(payload[sizes.nbytes :], sizes.sum(), "zstd", asbytes=True)
    return np.split(np.frombuffer(data, np.uint8), np.cumsum(sizes)[:-1])
