"""Encoding and decoding with a SentencePiece BPE vocabulary.

Each text is split into characters. A priority queue holds the adjacent pairs that form a piece,
ordered by that piece's score and then from left to right, and the best pair is merged until none
is left. The sentencepiece library loads the model, normalises text, and spot-checks every batch.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nextshelf.llm import segments
from nextshelf.llm.frames import make_batched_udf, to_valid_utf8, with_struct_fields
from nextshelf.llm.ragged import (
    to_flat_bytes,
    lengths_to_offsets,
    segment_sums,
    to_binary,
    to_list,
)

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# This codec must match the library on this text before a model is used.
VALIDATION_TEXT = (
    "  The unbelievably thorough re-examination took 1,024 days.\nÇa déçoit: 東京 🙂  "
)


class SentencePieceCodec:
    """Encoder and decoder for a SentencePiece model, which is serialized with the tasks.

    In every batch, one text in ``check_every`` is validated against the library, and any mismatch
    raises an error. Unigram models and models without byte fallback are rejected.
    """

    def __init__(self, model_file: str | Path, check_every: int = 32) -> None:
        self._library = processor = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        self._check_every = check_every
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = token_id
        if len(self._byte_ids) < 256:
            raise ValueError(f"{model_file} has no byte fallback")
        self._surfaces = pa.array(surfaces, pa.binary())
        self._costs = {
            piece: -processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        self._is_piece = np.isin(np.arange(len(processor)), list(self._ids.values()))
        self._is_byte = np.isin(
            np.arange(len(processor)), list(self._byte_ids.values())
        )
        self._adds_space = processor.normalize("a").startswith(SPACE_MARKER)

        # Two characters can never merge if the byte pair at their boundary occurs in no piece.
        self._is_border = np.ones((256, 256), bool)
        self._is_border[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }
        self._is_border[tuple(zip(*byte_pairs))] = False
        self._memo = segments.SegmentCache(pa.list_(pa.int32()))
        self.round_trip_batch(pa.array([VALIDATION_TEXT]))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize the full ``text``, adding ``token_ids`` (without BOS or EOS) and ``n_tokens``.

        A null or empty text yields no ids. Score ties are broken by merging the leftmost pair first.
        Rows are encoded independently, so duplicate rows get the same result and empty input gives
        empty output. Existing columns with an output name are overwritten.
        """
        encode_udf = make_batched_udf(
            lambda texts: [self.encode_batch(texts)],
            "token_ids array<int>",
            segments.CHUNK_BYTES,
        )
        return _with_token_count(with_struct_fields(docs, encode_udf(to_valid_utf8())))

    def decode(self, docs: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column, overwriting it if present.

        A null list is treated as empty, null ids are skipped, and an out-of-vocabulary id raises an
        error. Every byte that is not part of a valid character becomes U+FFFD.
        """
        ids = F.array_compact(
            F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
        )
        decode_udf = make_batched_udf(
            lambda id_lists: [self.decode_batch(id_lists)], "decoded string"
        )
        return with_struct_fields(docs, decode_udf(ids))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply ``encode`` and then ``decode`` in a single pass."""
        schema = "token_ids array<int>, decoded string"
        round_trip_udf = make_batched_udf(
            self.round_trip_batch, schema, segments.CHUNK_BYTES
        )
        return _with_token_count(
            with_struct_fields(docs, round_trip_udf(to_valid_utf8()))
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts into lists of token ids."""
        raw_texts = texts.to_pylist()
        normalized = [
            self._library.normalize(text).replace(SPACE_MARKER, " ")
            for text in raw_texts
        ]
        parts, offsets = segments.split_into_segments(
            pa.array(normalized, pa.string()), self._borders
        )
        encoded = self._memo.values(
            parts, lambda uncached: [self._merge(part) for part in uncached]
        )
        ids = to_list(encoded.flatten(), encoded.offsets.to_numpy()[offsets])
        expected = self._library.encode(raw_texts[:: self._check_every], num_threads=1)
        self._check("encoding", ids, expected)
        return ids

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode non-null lists of token ids into texts."""
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(id_lists))
        data, byte_offsets = to_flat_bytes(self._surfaces.take(ids))
        row_surfaces = to_binary(data, byte_offsets[offsets]).to_pylist()
        special_counts = segment_sums(~(self._is_piece | self._is_byte)[ids], offsets)
        texts = [
            self._text(
                ids[offsets[row] : offsets[row + 1]], surface, special_counts[row]
            )
            for row, surface in enumerate(row_surfaces)
        ]
        texts = pa.array(texts, pa.string())
        sample = id_lists[:: self._check_every].to_pylist()
        self._check(
            "decoding", texts, [self._library.decode(token_ids) for token_ids in sample]
        )
        return texts

    def round_trip_batch(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Encode non-null texts and return both the token ids and their decoded texts."""
        ids = self.encode_batch(texts)
        return ids, self.decode_batch(ids)

    def _borders(self, data: np.ndarray) -> np.ndarray:
        return (
            np.flatnonzero(
                self._is_border.take(data[:-1].astype(np.uint16) << 8 | data[1:])
            )
            + 1
        )

    def _merge(self, segment: str) -> list[int]:
        """BPE-encode a segment. ``ends`` and ``starts`` form a doubly linked list of symbol boundaries."""
        get_cost, size = self._costs.get, len(segment)
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        heap = [
            (cost, left, left + 1, left + 2)
            for left in range(size - 1)
            if (cost := get_cost(segment[left : left + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, mid, right = heappop(heap)
            if ends[left] != mid or ends[mid] != right:
                continue
            ends[left], ends[mid], starts[right] = right, 0, left
            if (
                left > 0
                and (cost := get_cost(segment[starts[left] : right])) is not None
            ):
                heappush(heap, (cost, starts[left], left, right))
            if (
                right < size
                and (cost := get_cost(segment[left : ends[right]])) is not None
            ):
                heappush(heap, (cost, left, right, ends[right]))

        ids, left = [], 0
        while left < size:
            symbol, left = segment[left : ends[left]], ends[left]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids

    def _text(self, ids: np.ndarray, surface: bytes, has_special: bool) -> str:
        if has_special:
            # Bytes on either side of a token cannot form one character, even if it decodes to nothing.
            surfaces = zip(self._is_byte[ids], self._surfaces.take(ids).to_pylist())
            runs = groupby(surfaces, key=lambda token: token[0])
            text = "".join(
                _decode_utf8(b"".join(part for _, part in run)) for _, run in runs
            )
            ids = [
                token_id
                for token_id in ids.tolist()
                if not self._library.is_control(token_id)
            ]
        else:
            text = _decode_utf8(surface)
        starts_with_piece = len(ids) > 0 and self._is_piece[ids[0]]
        return (
            text.removeprefix(" ") if self._adds_space and starts_with_piece else text
        )

    def _check(self, step: str, actual: pa.Array, expected: list) -> None:
        if actual[:: self._check_every].to_pylist() != expected:
            raise ValueError(
                f"{step} differs from the library's; is the model of the merge type?"
            )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))
