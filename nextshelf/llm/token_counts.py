"""Count byte-level BPE tokens with merges vectorised across all pre-tokens in a batch.

The pre-tokens are stored as one ragged array of symbols. Each iteration merges every occurrence of
each pre-token's lowest-ranked pair. Pre-tokens with no merges left are counted and removed from
the array. The tokenizers library loads the file and provides the normaliser and pre-tokenizer.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from nextshelf.functions.arrays import run_positions
from nextshelf.llm import segments
from nextshelf.llm.frames import make_batched_udf, to_valid_utf8, with_struct_fields
from nextshelf.llm.ragged import (
    to_code_points,
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

NO_MERGE = np.iinfo(np.int32).max
# Byte-level vocabularies map the 256 byte values to characters below this code point.
BYTE_SYMBOLS = 0x144
# Lead bytes of UTF-8 whitespace characters, plus the ASCII control characters.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Our token count for this text must match the library's before a vocabulary is used.
VALIDATION_TEXT = "  It's an unbelievably  thorough re-examination of the 1,024 days.\n Ça déçoit: 東京 🙂 "


class TokenCounter:
    """Counts tokens using a ``tokenizers`` JSON file, whose contents are serialised with the tasks.

    The file must define a byte-level BPE tokenizer whose pre-tokens end before a space.
    """

    def __init__(self, tokenizer_file: str | Path) -> None:
        tokenizer = Tokenizer.from_file(str(tokenizer_file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spec = json.loads(tokenizer.to_str())
        model = spec["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_byte_level = "ByteLevel" in json.dumps(spec["pre_tokenizer"])
        if (
            model["type"] != "BPE"
            or not is_byte_level
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError(f"{tokenizer_file} is not plain byte-level BPE")

        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._merges = BpeMergeTable(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self._memo = segments.SegmentCache(pa.int64())

        sample_text = VALIDATION_TEXT + " ".join(added_tokens)
        if self.count_batch(pa.array([sample_text]))[0] != len(
            tokenizer.encode(sample_text, None, False, False)
        ):
            raise ValueError(f"counts with {tokenizer_file} differ from the library's")

    def count(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``n_tokens``, the token count of the full ``text``.

        Null or empty text has zero tokens. No special tokens are added, and any in the text count
        as one token each. Overlapping occurrences of a pair merge leftmost first. Rows are counted
        independently, so duplicate rows get the same count and empty input yields empty output.
        """
        count_udf = make_batched_udf(
            lambda texts: [self.count_batch(texts)],
            "n_tokens bigint",
            segments.CHUNK_BYTES,
        )
        return with_struct_fields(docs, count_udf(to_valid_utf8()))

    def count_batch(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        words, offsets = segments.split_into_segments(texts, _find_word_starts)
        return segment_sums(
            self._memo.values(words, self._count_words).to_numpy(), offsets
        )

    def _count_words(self, words: list[str]) -> np.ndarray:
        normalize = self._normalizer.normalize_str if self._normalizer else str
        pre_tokenize = self._splitter.pre_tokenize_str
        pre_tokens, offsets, special_counts = [], [0], []
        for word in words:
            parts = self._special.split(word)
            pre_tokens += [
                token for part in parts for token, _ in pre_tokenize(normalize(part))
            ]
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        encoded = pa.array(pre_tokens, pa.string()).dictionary_encode()
        counts = self._merges.surviving_symbols(encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        return segment_sums(counts, np.array(offsets)) + np.array(
            special_counts, np.int64
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return word start offsets: spaces followed by a byte that cannot begin whitespace."""
    is_non_whitespace = ~np.isin(np.arange(256), WHITESPACE_LEAD_BYTES)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[is_non_whitespace[data[spaces + 1]]]


class BpeMergeTable:
    """Ranked BPE merge pairs, stored as a sorted array for vectorised lookup."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        pairs: list[list[str]],
        end_of_word_suffix: str,
    ) -> None:
        ids = np.array(
            [[vocabulary[part] for part in (a, b, a + b)] for a, b in pairs], np.int64
        )
        left, right, self._merged = ids.T
        creation_rank = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_rank, self._merged, np.arange(len(pairs)))
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(pairs))
        ).any():
            raise ValueError(
                "a pair is ranked before the pair that makes one of its symbols"
            )
        order = np.argsort(left << 32 | right)
        self._pairs = (left << 32 | right)[order]
        self._ranks = np.r_[order, NO_MERGE].astype(np.int32)
        self._inner, self._last = (
            np.array(
                [vocabulary.get(chr(code) + suffix, -1) for code in range(BYTE_SYMBOLS)]
            )
            for suffix in ("", end_of_word_suffix)
        )

    def surviving_symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the symbols in each non-empty pre-token after applying all merges."""
        code_points, offsets = to_code_points(pre_tokens)
        counts, last = np.diff(offsets), offsets[1:] - 1
        symbols = self._inner[code_points]
        symbols[last] = self._last[code_points[last]]
        # End each sequence with a sentinel to prevent merges across pre-token boundaries.
        symbols = np.insert(symbols, last + 1, -1)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        active = np.arange(len(counts))

        while len(active):
            lengths = counts[active] + 1
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            done = min_ranks == NO_MERGE
            merge_idx = np.flatnonzero(
                ranks == np.repeat(np.where(done, -1, min_ranks), lengths)
            )
            merge_idx = merge_idx[
                run_positions(merge_idx - np.arange(len(merge_idx))) % 2 == 0
            ]
            symbols[merge_idx] = symbols[merge_idx + 1] = self._merged[ranks[merge_idx]]
            ranks[merge_idx - 1] = self._rank(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            ranks[merge_idx] = self._rank(symbols[merge_idx], symbols[merge_idx + 2])

            keep_mask = np.ones(len(symbols), bool)
            keep_mask[merge_idx + 1] = keep_mask[
                concat_ranges(starts[done], lengths[done])
            ] = False
            counts[active] -= np.diff(
                np.searchsorted(merge_idx, starts), append=len(merge_idx)
            )
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[~done]
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[lookup_sorted(self._pairs, left << 32 | right)]
