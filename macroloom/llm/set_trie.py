"""Trie-based Jaccard similarity join over a bounded number of sets within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from macroloom.llm.arrays import lengths_to_offsets, is_run_start


class SetTrie:
    """A path-compressed trie that stores each set as a path of ascending tokens.

    Paths are sorted lexicographically. A node is a range of paths, and its edge holds the tokens
    they share after the parent's prefix, so a non-branching chain is traversed in one step.
    """

    def __init__(self, paths: dict[int, np.ndarray], sizes: np.ndarray):
        self.members = sorted(
            paths, key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )
        self.paths = [paths[set_id] for set_id in self.members]
        self.lengths = np.array([len(path) for path in self.paths])
        self.sizes = sizes[self.members]
        self._common = np.array(
            list(map(_common_prefix_length, self.paths, self.paths[1:])), int
        )

    def depth(self, start: int, end: int) -> int:
        """Return the length of the longest common prefix of ``paths[start:end]``."""
        return (
            self._common[start : end - 1].min()
            if end - start > 1
            else self.lengths[start]
        )

    def children(self, start: int, end: int, depth: int) -> Iterator[tuple[int, int]]:
        splits = (
            start + 1 + np.flatnonzero(self._common[start : end - 1] == depth)
        ).tolist()
        return zip([start, *splits], [*splits, end])


class Probes:
    """The probe side of the join: sets matched against a trie as a batch of token bitmaps."""

    def __init__(self, members: list[int], paths: dict[int, np.ndarray], n_tokens: int):
        self.members = np.array(members)
        lengths = [len(paths[set_id]) for set_id in members]
        tokens = np.concatenate([paths[set_id] for set_id in members])
        probe_idx = np.repeat(np.arange(len(members)), lengths)
        self._bits = np.zeros((n_tokens // 64 + 1, len(members)), np.uint64)
        np.add.at(
            self._bits.ravel(),
            (tokens >> 6) * len(members) + probe_idx,
            _token_bitmask(tokens),
        )
        self._ordered = probe_idx << 32 | tokens
        self._ends = np.cumsum(lengths)

    def holding(self, active: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the sorted ``tokens`` each active probe contains."""
        word_starts = np.flatnonzero(is_run_start(tokens >> 6))
        masks = np.add.reduceat(_token_bitmask(tokens), word_starts)
        matched_bits = (
            self._bits[(tokens[word_starts] >> 6)[:, None], active] & masks[:, None]
        )
        return np.bitwise_count(matched_bits).sum(axis=0, dtype=np.int64)

    def beyond(self, active: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens greater than ``token`` in each active probe."""
        return self._ends[active] - np.searchsorted(
            self._ordered, active << 32 | token, "right"
        )


def find_similar_sets(
    sets: Sequence[np.ndarray], threshold: Fraction, is_probe: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set id, matching ids, overlaps) for pairs with Jaccard similarity >= ``threshold``.

    Each set must be sorted, and each pair is reported once. If the ``is_probe`` mask is given,
    only pairs of a probe and a non-probe set are considered. The overlap with a node's tokens is
    computed once for its whole subtree, and a probe is pruned from a subtree as soon as too few
    tokens remain on either side to reach the threshold.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.array([len(tokens) for tokens in sets])
    paths, n_tokens = _encode_shared_tokens(sets, sizes, threshold)
    build_paths = {
        i: path for i, path in paths.items() if is_probe is None or not is_probe[i]
    }
    if len(paths) < 2 or not build_paths:
        return
    trie = SetTrie(build_paths, sizes)
    probe_ids = trie.members if is_probe is None else [i for i in paths if is_probe[i]]
    if not probe_ids:
        return
    probes = Probes(probe_ids, paths, n_tokens)
    probe_sizes = sizes[probe_ids]

    stack = [
        (
            0,
            len(build_paths),
            0,
            np.arange(len(probe_ids)),
            np.zeros(len(probe_ids), np.int64),
        )
    ]
    while stack:
        start, end, parent_depth, active, overlap = stack.pop()
        if is_probe is None:
            cutoff = np.searchsorted(active, end - 1)
            active, overlap = active[:cutoff], overlap[:cutoff]
        depth = trie.depth(start, end)
        if depth > parent_depth and len(active):
            edge = trie.paths[start][parent_depth:depth]
            overlap = overlap + probes.holding(active, edge)
        remaining = trie.lengths[start:end].max() - depth
        if remaining and depth:
            remaining = np.minimum(
                remaining, probes.beyond(active, trie.paths[start][depth - 1])
            )
        min_size_sum = probe_sizes[active] + trie.sizes[start:end].min()
        can_match = (overlap + remaining) * (
            numerator + denominator
        ) >= numerator * min_size_sum
        active, overlap = active[can_match], overlap[can_match]
        if not len(active):
            continue
        if end - start == 1:
            yield trie.members[start], probes.members[active], overlap
        else:
            stack += [
                (*node, depth, active, overlap)
                for node in trie.children(start, end, depth)
            ]


def _encode_shared_tokens(
    sets: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
) -> tuple[dict[int, np.ndarray], int]:
    """Encode tokens shared by multiple sets as dense ranks, and drop sets with too few of them."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    ranks = (np.cumsum(is_shared) - 1)[codes]
    keep_mask = is_shared[codes]
    offsets = lengths_to_offsets(sizes).tolist()
    paths = (
        ranks[start:end][keep_mask[start:end]]
        for start, end in zip(offsets, offsets[1:])
    )
    numerator, denominator = threshold.as_integer_ratio()
    candidates = {
        i: path
        for i, path in enumerate(paths)
        if denominator * len(path) >= numerator * sizes[i]
    }
    return candidates, int(is_shared.sum())


def _token_bitmask(tokens: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (tokens & 63).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    n = min(len(left), len(right))
    differs = left[:n] != right[:n]
    return int(differs.argmax()) if differs.any() else n
