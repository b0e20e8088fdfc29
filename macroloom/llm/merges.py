"""Vectorised byte-level BPE merges, applied to all uncached words in a chunk at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from macroloom.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    positions_in,
    concat_ranges,
)

# Byte-level models map printable bytes to themselves and all others to code points from 256 up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
_BYTE_TO_CHAR = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]


class BpeMerges:
    """Merge table built from the ``model`` section of a ``tokenizers`` file; requires ``is_plain``."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner = np.array([vocab[char] for char in _BYTE_TO_CHAR])
        self._final = np.array([vocab[char + suffix] for char in _BYTE_TO_CHAR])
        self._merged = np.array(
            [vocab[left + right] for left, right in model["merges"]], np.int64
        )
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(model["merges"])
        }
        self._pairs = np.array(sorted(ranks), np.int64)
        # The last entry is a sentinel rank, after all merges, for pairs with no merge rule.
        self._ranks = np.array(
            [*map(ranks.get, sorted(ranks)), len(self._merged)], np.int32
        )

    @staticmethod
    def is_plain(model: dict) -> bool:
        """Return whether the model has a token for every byte and only applies rank-based merges."""
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            return False
        suffixes = ("", model["end_of_word_suffix"] or "")
        return all(
            char + suffix in model["vocab"]
            for char in _BYTE_TO_CHAR
            for suffix in suffixes
        )

    def apply(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode short, non-empty ``words`` and return the flattened token ids and word offsets."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        last_indices = offsets[1:] - 1
        lengths = np.diff(offsets)
        ids = self._inner[data]
        ids[last_indices] = self._final[data[last_indices]]
        ranks = self._rank(ids, np.roll(ids, -1))
        # Batch words by length. Merging a word's lowest-rank pair moves it to the next batch.
        for length in range(lengths.max(initial=0), 1, -1):
            rows = np.flatnonzero(lengths == length)
            merge_pos = starts[rows] + ranks[
                starts[rows, None] + np.arange(length - 1)
            ].argmin(axis=1)
            can_merge = ranks[merge_pos] < len(self._merged)
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            ids[merge_pos] = self._merged[ranks[merge_pos]]
            tail_pos = concat_ranges(
                merge_pos + 1, starts[rows] + length - merge_pos - 2
            )
            ids[tail_pos], ranks[tail_pos] = ids[tail_pos + 1], ranks[tail_pos + 1]
            for left in (merge_pos - 1, merge_pos):
                ranks[left] = self._rank(ids[left], ids[left + 1])
            lengths[rows] -= 1
        return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[positions_in(self._pairs, left << 32 | right)]
