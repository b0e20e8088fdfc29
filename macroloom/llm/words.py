"""Word tokenisation for a chunk of texts. Expensive operations run once per distinct word."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from macroloom.llm.arrays import (
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    lengths_to_offsets,
)

# The encoding cache is cleared when it exceeds this size (about 1.5 million words).
MEMO_BYTES = 40 * 2**20

# Slots in the cache's hash index. Each takes an additional four bytes.
MEMO_SLOTS = 2**22


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: token ``i`` is ``vocabulary[codes[i]]``, in text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        return hashes(self.vocabulary)

    def per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.owners, np.arange(self.n_texts + 1)))

    def per_word(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.vocabulary))


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split on ASCII whitespace (space, tab to carriage return), optionally lower-casing A-Z."""
    strings = texts.view(pa.string())
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(strings) if lower else strings)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(tokens).to_numpy()
    )
    non_empty = (byte_lengths(encoded.dictionary) > 0)[codes]
    return TokenizedTexts(
        encoded.dictionary, codes[non_empty], text_indices[non_empty], len(texts)
    )


def translate_bytes(strings: pa.Array, table: bytes) -> pa.Array:
    """Map every byte through a 256-entry lookup table."""
    data, offsets = flatten_bytes(strings)
    return to_binary_array(data.tobytes().translate(table), offsets)


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def hashes(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def affix_bytes(strings: pa.Array, n: int) -> np.ndarray:
    """Pack up to ``n`` leading bytes of each string into an integer (trailing if ``n < 0``)."""
    data, offsets = flatten_bytes(strings)
    lengths = np.minimum(np.diff(offsets), abs(n))
    starts = offsets[:-1] if n > 0 else offsets[1:] - lengths
    return sliding_uint64(data)[starts] >> (64 - 8 * lengths).astype(np.uint64)


def count_pairs(
    groups: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group, 32-bit item) pairs and their counts."""
    pairs, counts = np.unique(groups << 32 | items.astype(np.int64), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class EncodingCache:
    """Size-bounded, direct-mapped cache of word encodings with constant-time lookups.

    Each word hashes to a single slot. A word evicted by a collision is encoded again.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[bytes] | pa.Array]):
        self._encode = encode
        self._slots = np.empty(MEMO_SLOTS, np.int32)
        self._forget()

    def encodings(
        self, vocabulary: pa.Array, keys: np.ndarray | None = None
    ) -> pa.Array:
        """Encode a ``vocabulary`` of distinct words. ``keys`` may supply their ``hashes``."""
        if self._words.nbytes + self._encodings.nbytes > MEMO_BYTES:
            self._forget()
        slots = (hashes(vocabulary) if keys is None else keys) % len(self._slots)
        rows = self._slots[slots]
        occupied = np.flatnonzero(rows >= 0)
        is_hit = pc.equal(
            self._words.take(rows[occupied]),
            vocabulary.take(occupied).view(pa.binary()),
        )
        misses = np.delete(
            np.arange(len(vocabulary)), occupied[is_hit.to_numpy(zero_copy_only=False)]
        )
        if len(misses):
            new_words = vocabulary.take(misses)
            encoded = self._encode(new_words.to_numpy(zero_copy_only=False).tolist())
            rows[misses] = self._slots[slots[misses]] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words.extend(new_words)
            self._encodings.extend(pa.array(encoded, pa.binary()))
        return self._encodings.take(rows)

    def _forget(self) -> None:
        self._slots.fill(-1)
        self._words, self._encodings = _StringBuffer(), _StringBuffer()


class _StringBuffer:
    """Contiguous buffer of byte strings that supports appending without a full copy."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self)

    def extend(self, strings: pa.Array) -> None:
        data, offsets = flatten_bytes(strings)
        self._offsets.frombytes(
            (len(self._data) + offsets[1:]).astype(np.int32).tobytes()
        )
        self._data += data.tobytes()

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(rows)


def concat_encodings(words: TokenizedTexts, cache: EncodingCache) -> pa.Array:
    """Concatenate the word encodings of each text."""
    encodings = cache.encodings(words.vocabulary, words.vocabulary_hashes)
    data, offsets = flatten_bytes(encodings.take(words.codes))
    return to_binary_array(data, offsets[lengths_to_offsets(words.per_text())])
