"""Exchange clustering of a full vocabulary, using word bigram counts kept in a DataFrame.

Word ids start at 1. Id 0 is the end marker, which stays in class 0. In each sweep, tasks count each
word's neighbours by class and find its best class using the class bigram table. That table and the
class assignments (one byte per word) are broadcast to the tasks.

With many classes, one will always fit a word's few contexts by chance. The likelihood is therefore
regularised with a prior: each word outside its initial class incurs a penalty of log(n_classes).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from macroloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    sum_by_group,
)
from macroloom.llm.batches import map_chunks
from macroloom.llm.scratch import ScratchSpace

# Approximate maximum tokens and words per block. These determine the number of blocks.
BLOCK_TOKENS, BLOCK_WORDS = 2**19, 2**15

# Approximate number of blocks that each task processes, one at a time.
BLOCKS_PER_TASK = 24

# Up to this many blocks are collected and processed on the driver: faster than a job per pass.
FEW_BLOCKS = 3

# Words or moves per batch when computing gains, sized to fit CPU caches.
WORD_BATCH_SIZE = 512

# Words with at most this many tokens go through a cheap pre-filter, which does not affect results.
RARE_WORD_THRESHOLD = 64

# Fraction of moves tried per sweep. Deferring the rest stops neighbouring words from oscillating.
MOVE_FRACTION = 0.75

# Smaller gains are treated as ties, which keep the current class.
ROUNDING_TOLERANCE = 1e-6

_MOVE_DTYPE = np.dtype([("word", np.int64), ("to", np.uint16), ("gain", np.float32)])


@dataclass(frozen=True)
class WordBigrams:
    """One row per block, holding the successors and predecessors of its words, with their counts.

    Word w is in block ``w % n_blocks``. ``n_words`` and ``n_tokens`` include the end marker.
    """

    rows: DataFrame | list[dict]
    n_blocks: int
    n_words: int
    n_tokens: int


def packed(values: np.ndarray) -> bytes:
    """Compress an array of non-negative integers."""
    downcast = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return bytes([downcast.itemsize]) + zstandard.compress(downcast.tobytes(), 1)


def decompress_ints(blob: bytes) -> np.ndarray:
    return _decompress_unsigned(blob).astype(np.int64)


def _decompress_unsigned(blob: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(memoryview(blob)[1:]), f"u{blob[0]}")


def count_bigrams(
    chunks: DataFrame,
    to_word_ids: Callable[..., np.ndarray],
    n_words: int,
    n_tokens: int,
    scratch: ScratchSpace,
) -> WordBigrams:
    """Count bigrams in the id sequences that ``to_word_ids`` returns for the rows of ``chunks``."""
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(ceil(n_tokens / BLOCK_TOKENS), ceil(n_words / BLOCK_WORDS))
    n_tasks = min(n_blocks, cores * ceil(n_blocks / BLOCKS_PER_TASK / cores))

    def count_by_block(*columns: pa.Array) -> tuple:
        partials = []
        for ids in map(to_word_ids, *columns):
            words = np.append(ids[:-1], ids[1:])
            neighbours = np.append(ids[1:], ids[:-1])
            positions, blocks = np.divmod(words, n_blocks)
            keys = (
                2 * positions + np.repeat([0, 1], len(ids) - 1)
            ) * n_words + neighbours
            order = np.argsort(
                blocks.astype(np.min_scalar_type(n_blocks)), kind="stable"
            )
            for block, block_keys in enumerate(
                np.split(keys[order], np.cumsum(np.bincount(blocks)))
            ):
                if len(block_keys):
                    unique_keys, counts = np.unique(block_keys, return_counts=True)
                    partials.append(
                        (block, packed(np.diff(unique_keys, prepend=0)), packed(counts))
                    )
        return tuple(zip(*partials))

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, partials in groupby(_iter_rows(batches), lambda row: row["block"]):
            keys, counts = _sum_by_key(partials)
            slots, neighbours = np.divmod(keys, n_words)
            arrays = {
                "degrees": np.bincount(slots),
                "others": neighbours,
                "counts": counts,
            }
            yield pa.record_batch(
                {"block": [block]} | {k: [packed(v)] for k, v in arrays.items()}
            )

    partials = map_chunks(
        chunks, count_by_block, "block int, steps binary, counts binary"
    )
    partitioned = partials.repartitionById(
        n_tasks, partials.block % n_tasks
    ).sortWithinPartitions("block")
    rows = partitioned.mapInArrow(
        merge_counts, "block long, degrees binary, others binary, counts binary"
    )
    materialized = (
        rows.toArrow().to_pylist() if n_blocks <= FEW_BLOCKS else scratch.result(rows)
    )
    return WordBigrams(materialized, n_blocks, n_words, n_tokens)


def exchange_words(
    bigrams: WordBigrams, start: np.ndarray, n_classes: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise the class assignments from ``start``; return them and the class bigram table.

    A sweep applies its moves simultaneously, so they can conflict. If so, the set of moves is
    halved at random (with a fixed seed) until the objective improves. Iteration stops after the
    first sweep that gains less than ``tolerance`` per token.
    """
    width = n_classes + 1
    cost = log(n_classes)
    rng = np.random.default_rng(0)

    def evaluate(
        table: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> tuple[np.ndarray, float]:
        deltas = _map_blocks(bigrams, _compute_count_deltas, old, new, width)
        table = sum(
            (np.frombuffer(delta).reshape(width, width) for delta in deltas), table
        )
        likelihood = _n_log_n(table).sum() - 2 * _n_log_n(table.sum(axis=1)).sum()
        return table, likelihood - cost * np.count_nonzero(new != start)

    single_class_table = np.zeros((width, width))
    single_class_table[0, 0] = bigrams.n_tokens
    table, objective = evaluate(single_class_table, np.zeros_like(start), start)
    classes, prev_objective = start, -np.inf
    while objective - prev_objective > tolerance * bigrams.n_tokens:
        proposals = _map_blocks(bigrams, _propose_moves, classes, start, table, cost)
        moves = np.frombuffer(b"".join(proposals), _MOVE_DTYPE)
        sampled = rng.permutation(np.argsort(moves["word"]))[
            : ceil(MOVE_FRACTION * len(moves))
        ]
        moves, prev_objective = moves[sampled], objective
        while len(moves):
            new_classes = classes.copy()
            new_classes[moves["word"]] = moves["to"]
            new_table, new_objective = evaluate(table, classes, new_classes)
            if new_objective > objective:
                classes, table, objective = new_classes, new_table, new_objective
                break
            moves = moves[: len(moves) // 2]
    return classes, table


def best_moves(
    table: np.ndarray,
    around: np.ndarray,
    doubled: np.ndarray,
    own: np.ndarray,
    prior: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best class for each word in a batch, and its gain over the current class ``own``.

    ``around[w]`` holds per-class counts of w's successors, then its predecessors, excluding w.
    ``doubled`` counts how often w follows itself, and ``prior[w]`` is added to its log-likelihood
    in each class.
    """
    width, words = len(table), np.arange(len(own))
    sizes = table.sum(axis=1)
    n = around[:, :width].sum(axis=1) + doubled

    # Column c holds the table cells that a word's counts contribute to when assigned to class c.
    cells = np.vstack([table.T, table, table.diagonal()])
    counts = np.column_stack([around, doubled])
    own_counts = counts.copy()
    own_counts[:, -1] += counts[words, own] + counts[words, width + own]
    own_counts[words, own] = own_counts[words, width + own] = 0
    word, cell = np.divmod(np.flatnonzero(own_counts > 0), len(cells))
    added = own_counts[word, cell]
    current_scores = sum_by_group(
        word, _n_log_n_delta(cells[cell, own[word]] - added, added), len(own)
    )
    current_scores += prior[words, own] - 2 * _n_log_n_delta(sizes[own] - n, n)

    # The curvature of n log n decreases, giving an upper bound on scores that prunes most classes.
    slope = _n_log_n_delta(cells, 1)
    curvature = _n_log_n_delta(cells + 1, 1) - slope
    successors = around[:, :width]
    predecessors = around[:, width:]
    upper_bounds = (
        counts @ (slope - curvature / 2) + np.square(counts) @ (curvature / 2) + prior
    )
    upper_bounds += (
        successors * predecessors + doubled[:, None] * (successors + predecessors)
    ) * curvature[-1]
    upper_bounds -= np.outer(n, 2 * _n_log_n_delta(sizes, 1))
    is_candidate = upper_bounds > current_scores[:, None]
    is_candidate[:, 0] = is_candidate[own == 0] = is_candidate[words, own] = False

    scores = np.full(is_candidate.shape, -np.inf)
    scores[words, own] = current_scores

    def score_moves(pairs: np.ndarray) -> None:
        for offset in range(0, len(pairs), WORD_BATCH_SIZE):
            word, target = pairs[offset : offset + WORD_BATCH_SIZE].T
            pair = np.arange(len(word))
            added, base = counts[word], cells.T[target]
            added[:, -1] += added[pair, target] + added[pair, width + target]
            base[pair, own[word]] -= added[pair, width + target]
            base[pair, width + own[word]] -= added[pair, target]
            added[pair, target] = added[pair, width + target] = 0
            size_penalty = 2 * _n_log_n_delta(sizes[target], n[word])
            scores[word, target] = (
                _n_log_n_delta(base, added).sum(axis=1)
                - size_penalty
                + prior[word, target]
            )

    # Score each word's most promising class first, which prunes most of the remaining candidates.
    movable = np.flatnonzero(is_candidate.any(axis=1))
    top_classes = np.where(is_candidate, upper_bounds, -np.inf)[movable].argmax(axis=1)
    score_moves(np.column_stack([movable, top_classes]))
    is_candidate[movable, top_classes] = False
    rounding_error = 8 * np.spacing(_n_log_n(sizes.max())) * np.square(n + 1)
    score_moves(
        np.argwhere(
            is_candidate
            & (upper_bounds >= (scores.max(axis=1) - rounding_error)[:, None])
        )
    )
    best = scores.argmax(axis=1)
    return best, scores[words, best] - current_scores


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(base: np.ndarray, added: np.ndarray | int) -> np.ndarray:
    return _n_log_n(base + added) - _n_log_n(base)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _sum_by_key(partials: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key incrementally, so memory scales with the number of distinct keys."""

    def merge(buffer: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer))
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)

    buffer, n_unmerged = [], 0
    for row in partials:
        buffer.append(
            (np.cumsum(decompress_ints(row["steps"])), decompress_ints(row["counts"]))
        )
        n_unmerged += len(buffer[-1][0])
        if n_unmerged > max(2 * BLOCK_TOKENS, len(buffer[0][0]) // 2):
            buffer, n_unmerged = [merge(buffer)], 0
    return merge(buffer)


def _map_blocks(
    bigrams: WordBigrams, func: Callable[..., bytes], *arguments: object
) -> list:
    """Apply ``func`` to each task's blocks and the broadcast ``arguments``; collect the results.

    Each block is a tuple of (words, offsets, neighbours, counts), where the offsets index the last
    two. Slot 2i holds the successors of the block's i-th word, and slot 2i + 1 its predecessors.
    """
    n_words = bigrams.n_words
    n_blocks = bigrams.n_blocks

    def decode_block(row: dict) -> tuple:
        words = np.arange(row["block"], n_words, n_blocks)
        degrees = decompress_ints(row["degrees"])
        return (
            words,
            lengths_to_offsets(degrees),
            _decompress_unsigned(row["others"]),
            _decompress_unsigned(row["counts"]),
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "part": [
                    func(map(decode_block, _iter_rows(batches)), *broadcast_args.value)
                ]
            }
        )

    if isinstance(bigrams.rows, list):
        return [func(map(decode_block, bigrams.rows), *arguments)]
    broadcast_args = bigrams.rows.sparkSession.sparkContext.broadcast(arguments)
    try:
        return [
            row.part
            for row in bigrams.rows.mapInArrow(
                process_partition, "part binary"
            ).collect()
        ]
    finally:
        broadcast_args.destroy()


def _compute_count_deltas(
    blocks: Iterable[tuple], old: np.ndarray, new: np.ndarray, width: int
) -> bytes:
    """Return the changes to the class bigram counts caused by reassigned words.

    If both words of a bigram moved, it is counted once, under the first word.
    """
    deltas, moved = np.zeros(width**2), old != new
    for words, offsets, neighbours, counts in blocks:
        positions = np.flatnonzero(moved[words])
        for side in (0, 1):
            starts = offsets[2 * positions + side]
            ends = offsets[2 * positions + side + 1]
            entries = concat_ranges(starts, ends - starts)
            word = np.repeat(words[positions], ends - starts)
            neighbour = neighbours[entries]
            first, second = (neighbour, word) if side else (word, neighbour)
            n = counts[entries] * ~moved[neighbour] if side else counts[entries]
            for classes, sign in ((new, 1), (old, -1)):
                cells = classes[first].astype(np.int64) * width + classes[second]
                deltas += sign * sum_by_group(cells, n, len(deltas))
    return deltas.tobytes()


def _propose_moves(
    blocks: Iterable[tuple],
    classes: np.ndarray,
    start: np.ndarray,
    table: np.ndarray,
    cost: float,
) -> bytes:
    width, proposals = len(table), []
    priors = cost * np.eye(width)
    slopes = _slope_bounds(table)
    for block in blocks:
        candidates = []
        for words, around, doubled in _count_neighbour_classes(block, classes, width):
            keep_mask = _may_gain(
                slopes, around, doubled, classes[words], priors[start[words]]
            )
            candidates.append((words[keep_mask], around[keep_mask], doubled[keep_mask]))
        columns = [np.concatenate(parts) for parts in zip(*candidates)]
        for offset in range(0, len(columns[0]), WORD_BATCH_SIZE):
            words, around, doubled = (
                column[offset : offset + WORD_BATCH_SIZE] for column in columns
            )
            best, gains = best_moves(
                table, around, doubled, classes[words], priors[start[words]]
            )
            moves = np.rec.fromarrays([words, best, gains], dtype=_MOVE_DTYPE)
            proposals.append(moves[gains > ROUNDING_TOLERANCE].tobytes())
    return b"".join(proposals)


def _count_neighbour_classes(
    block: tuple, classes: np.ndarray, width: int
) -> Iterator[tuple]:
    """Yield a block's words in batches, with ``around`` and ``doubled`` for ``best_moves``."""
    all_words, all_offsets, all_neighbours, all_counts = block
    for batch_start in range(0, len(all_words), WORD_BATCH_SIZE):
        words = all_words[batch_start : batch_start + WORD_BATCH_SIZE]
        offsets = all_offsets[2 * batch_start : 2 * (batch_start + WORD_BATCH_SIZE) + 1]
        span = slice(offsets[0], offsets[-1])
        degrees = np.diff(offsets)
        neighbours = all_neighbours[span].astype(np.int64)
        counts = all_counts[span].astype(float)
        cells = np.repeat(np.arange(len(degrees)) * width, degrees)
        cells += classes.take(neighbours)
        self_loops = np.flatnonzero(
            neighbours == np.repeat(words, np.diff(offsets[::2]))
        )
        doubled = sum_by_group(
            cells[self_loops] // width, counts[self_loops], len(degrees)
        )[::2]
        counts[self_loops] = 0
        yield words, sum_by_group(cells, counts, 2 * width * len(words)).reshape(
            len(words), -1
        ), doubled


def _slope_bounds(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return per-class lower and upper bounds on a rare word's score per count in ``around``."""
    cells = np.hstack([table, table.T])
    size_penalty = np.outer(
        _n_log_n_delta(table.sum(axis=1), 1), np.repeat([2, 0], len(table))
    )
    lower = np.maximum(cells - 2 * RARE_WORD_THRESHOLD, 0)
    upper = cells + 2 * RARE_WORD_THRESHOLD
    return (
        _n_log_n_delta(lower, 1) - size_penalty,
        _n_log_n_delta(upper, 1) - size_penalty,
    )


def _may_gain(
    slopes: tuple,
    around: np.ndarray,
    doubled: np.ndarray,
    own: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Return False for rare words guaranteed to score highest in their current class ``own``."""
    (min_slopes, max_slopes), words = slopes, np.arange(len(own))
    min_current_scores = (
        np.einsum("wc,wc->w", around, min_slopes[own]) + prior[words, own]
    )
    max_move_scores = max_slopes @ around.T + prior.T
    max_move_scores[0] = max_move_scores[own, words] = -np.inf
    is_rare = around @ np.ones(around.shape[1]) <= 2 * RARE_WORD_THRESHOLD
    return (
        ~is_rare | (doubled > 0) | (max_move_scores.max(axis=0) >= min_current_scores)
    )
