"""Exact substring deduplication using suffix arrays.

A byte is removed if it lies in a substring of ``min_bytes`` that also occurs at another position.
These substrings are the prefixes of suffixes that still share a bucket after a suffix array is
sorted to that depth. Sorting uses bucket-pointer refinement (Schürmann and Stoye, 2007).

A single suffix array would shuffle many times the corpus size, so the work is partitioned:

1. Each suffix has an *anchor*, a content-defined substring of its first ``min_bytes``. Suffixes
   that share that prefix have the same anchor, so each anchor can be sorted independently.
   Consecutive suffixes usually share an anchor and are grouped into a *segment*.
2. A segment whose anchor occurs nowhere else is unique, so its bytes are never shuffled.
3. Identical segments are deduplicated into one *piece*, which is sorted once.
4. A skewed anchor, too frequent for one task, is sorted in blocks. Only the suffixes a block
   cannot resolve, plus one representative of each duplicate, are repartitioned by longer anchors.

Texts and segments are treated as equal when both of their 64-bit keys match.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from macroloom.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    flatten_bytes,
    is_run_start,
)
from macroloom.llm.batches import (
    map_chunks,
    map_groups,
    text_bytes,
    temp_column_name,
    with_batch_columns,
)
from macroloom.llm.scratch import ScratchSpace
from macroloom.operators.joins import prepare_for_skew_join

# Prefix length, in bytes, used to assign suffixes to their initial buckets.
Q = 5

# Bits per field when two bucket pointers and a position are packed into one sort key.
POSITION_BITS = 21

# Anchors with more segments are sorted in blocks of about this size, then repartitioned.
MAX_SEGMENTS = 256

# Target size in bytes when batching anchors into one suffix array, chosen to suit CPU caches.
SORT_BYTES = 2**15

# In text that repeats with a short period, a new segment starts at least this often.
PERIODIC_STRIDE = 1024

# Supported range of min_bytes, within which suffix array positions fit in POSITION_BITS.
SHORTEST, LONGEST = 8, 1024

_MARKED_RUN = re.compile(b"\1+")
_SEGMENTS_SCHEMA = (
    "k1 long, k2 long, start int, n int, anchor long, content long, periodic boolean"
)
_SORTED_SCHEMA = (
    "anchor long, content long, runs array<struct<first: int, beyond: int>>, "
    "settled int, unsettled binary"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``removed`` (maximal repeated byte spans) and ``kept`` (the remaining bytes) columns.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    never cross documents. Spans are end-exclusive UTF-8 byte offsets and may split a character.

    All rows are returned. Null texts are treated as empty, and texts shorter than ``min_bytes``
    are kept whole. Ids may be null or duplicated: each row counts as an occurrence, so duplicate
    rows all have their text removed. Long texts are searched in full. Other columns pass through,
    unless they share a name with an output column.
    """
    schema = "removed array<struct<start: int, end: int>>, kept binary"
    return _apply_repeated_spans(
        docs, min_bytes, id_col, text_col, _remove_byte_spans, schema
    )


def deduplicate_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from each text, keeping the same columns.

    Partially removed characters are dropped entirely. A row is dropped if removal leaves only
    whitespace. Null texts, empty texts and texts without repeats are unchanged.
    """
    deduped_col = temp_column_name("rest")
    deduped = _apply_repeated_spans(
        docs,
        min_bytes,
        id_col,
        text_col,
        _remove_character_spans,
        f"{deduped_col} string",
    )
    text = when(col(text_col).isNotNull(), col(deduped_col))
    return (
        deduped.filter(col(deduped_col).isNotNull())
        .withColumn(text_col, text)
        .drop(deduped_col)
    )


def _apply_repeated_spans(
    docs: DataFrame,
    min_bytes: int,
    id_col: str,
    text_col: str,
    remove_spans: Callable,
    schema: str,
) -> DataFrame:
    """Add the output of ``remove_spans`` for each text and its repeated spans, sorted by start."""
    if not SHORTEST <= min_bytes <= LONGEST:
        raise ValueError(f"min_bytes must lie between {SHORTEST} and {LONGEST}")
    data = text_bytes(text_col)
    k1 = xxhash64(docs[id_col])
    k2 = xxhash64(docs[text_col])
    texts = docs.select(data.alias("data"), k1.alias("k1"), k2.alias("k2"))
    anchor_lengths = sorted(
        {max(SHORTEST, min_bytes // 4), min_bytes - min_bytes // 20, min_bytes}
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        runs = _find_repeated_runs(
            texts.filter(length("data") >= min_bytes), anchor_lengths, scratch
        )
        span = array("start", col("start") + col("n") + (min_bytes - 1))
        doc_spans = scratch.result(
            runs.groupBy("k1", "k2").agg(sort_array(collect_set(span)).alias("spans"))
        )
    joined = docs.join(doc_spans, (k1 == doc_spans.k1) & (k2 == doc_spans.k2), "left")
    results = with_batch_columns(joined, [data, doc_spans.spans], remove_spans, schema)
    return results.drop(doc_spans.k1, doc_spans.k2, doc_spans.spans)


def _find_repeated_runs(
    texts: DataFrame, anchor_lengths: Sequence[int], scratch: ScratchSpace
) -> DataFrame:
    """Find the runs (``start``, ``n``) of repeated suffixes in texts keyed by ``k1`` and ``k2``.

    ``anchor_lengths`` has one entry per remaining pass. The last is the sort depth; an anchor of
    that length has a bounded number of distinct segments.
    """
    depth = anchor_lengths[-1]
    split = partial(_split_into_segments, anchor_bytes=anchor_lengths[0], depth=depth)
    segments = scratch.table(map_chunks(texts, split, _SEGMENTS_SCHEMA))
    anchor_stats = segments.groupBy("anchor").agg(
        count("*").alias("n_segments"),
        expr("min(content) != max(content) OR bool_or(periodic)").alias("varied"),
    )
    anchor_stats = prepare_for_skew_join(
        anchor_stats.filter("n_segments > 1 OR varied"), "anchor"
    )
    candidates = scratch.table(segments.join(anchor_stats, "anchor"))
    exact_duplicates = candidates.filter("NOT varied")
    to_sort = candidates.filter("varied")
    pieces = scratch.table(_fetch_distinct_pieces(texts, to_sort, depth))

    is_skewed = (col("n_segments") > MAX_SEGMENTS) & lit(len(anchor_lengths) > 1)
    block = when(is_skewed, pmod("content", ceil(col("n_segments") / MAX_SEGMENTS)))
    blocks = pieces.select("anchor", block.alias("block"), "content", "copied", "data")
    sort = partial(_sort_piece_suffixes, depth=depth)
    piece_runs = scratch.table(
        map_groups(blocks, ["anchor", "block"], sort, _SORTED_SCHEMA)
    )
    unresolved = piece_runs.filter("unsettled IS NOT NULL")
    if not unresolved.isEmpty():
        next_texts = unresolved.selectExpr(
            "unsettled AS data", "anchor AS k1", "content AS k2"
        )
        extra_runs = scratch.table(
            _find_repeated_runs(next_texts, anchor_lengths[1:], scratch)
        )
        piece_runs = scratch.table(_merge_runs(piece_runs, extra_runs))

    run_lookup = prepare_for_skew_join(
        piece_runs.select("anchor", "content", "runs"), "anchor"
    )
    exploded = to_sort.join(run_lookup, ["anchor", "content"]).select(
        "*", inline("runs")
    )
    runs = exploded.selectExpr(
        "k1", "k2", "start + first AS start", "beyond - first AS n"
    )
    return runs.union(exact_duplicates.select("k1", "k2", "start", "n"))


def _merge_runs(piece_runs: DataFrame, extra_runs: DataFrame) -> DataFrame:
    """Add runs from unresolved ranges to their pieces, merging overlapping or adjacent runs."""
    grouped = extra_runs.groupBy("k1", "k2").agg(collect_list(struct("start", "n")))
    joined = piece_runs.join(
        grouped.toDF("anchor", "content", "more"), ["anchor", "content"], "left"
    )
    shifted_sql = """transform(coalesce(more, array()), run -> struct(
        settled + run.start AS first, settled + run.start + run.n AS beyond))"""
    merged_sql = f"""aggregate(sort_array(runs || {shifted_sql}), slice(runs, 1, 0), (done, run) -> if(
        run.first <= get(done, 0).beyond,
        array(struct(done[0].first, greatest(done[0].beyond, run.beyond) AS beyond))
            || slice(done, 2, size(done)),
        array(run) || done))"""
    return joined.select("anchor", "content", expr(merged_sql).alias("runs"))


def _fetch_distinct_pieces(
    texts: DataFrame, segments: DataFrame, depth: int
) -> DataFrame:
    """Fetch each distinct segment's bytes from the lowest-keyed text that contains it."""
    first_occurrence = F.min(struct("k1", "k2", "start", "n", "n_segments"))
    distinct_segments = (
        segments.groupBy("anchor", "content")
        .agg((count("*") > 1).alias("copied"), first_occurrence.alias("place"))
        .select("*", "place.*")
    )
    piece = struct("start", "n", "anchor", "content", "n_segments", "copied")
    pieces_by_doc = distinct_segments.groupBy("k1", "k2").agg(
        collect_list(piece).alias("pieces")
    )
    source_texts = texts.join(pieces_by_doc, ["k1", "k2"]).dropDuplicates(["k1", "k2"])

    def extract_pieces(chunk: pa.Array, pieces: pa.Array) -> tuple:
        data, offsets = flatten_bytes(chunk)
        starts, n, *rest = pieces.flatten().flatten()
        starts = starts.to_numpy() + np.repeat(
            offsets[:-1], pieces.value_lengths().to_numpy()
        )
        return list(_slices(data.tobytes(), starts, n.to_numpy() + depth - 1)), n, *rest

    schema = (
        "data binary, n int, anchor long, content long, n_segments long, copied boolean"
    )
    return map_chunks(source_texts.select("data", "pieces"), extract_pieces, schema)


def _split_into_segments(
    texts: pa.Array, k1: pa.Array, k2: pa.Array, anchor_bytes: int, depth: int
) -> tuple:
    """Split texts of at least ``depth`` bytes into runs of suffixes with the same anchor."""
    data, offsets = flatten_bytes(texts)
    anchor_starts = _anchor_positions(
        data, depth - anchor_bytes + 1, len(data) - depth + 1
    )
    is_start = is_run_start(anchor_starts)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    limits = offsets[1:] - depth + 1
    in_bounds = starts < limits[doc_idx]
    starts = starts[in_bounds]
    doc_idx = doc_idx[in_bounds]
    raw = data.tobytes()
    anchors = _slice_hashes(raw, anchor_starts[starts], anchor_bytes)

    # Periodic text produces consecutive runs with the same anchor. Merge them into one segment,
    # the only kind that can contain an internal repeat.
    strides = (starts - offsets[doc_idx]) // PERIODIC_STRIDE
    first_runs = np.flatnonzero(
        is_run_start(anchors) | is_run_start(doc_idx) | is_run_start(strides)
    )
    is_periodic = np.diff(first_runs, append=len(starts)) > 1
    starts = starts[first_runs]
    doc_idx = doc_idx[first_runs]
    anchors = anchors[first_runs]
    n = np.minimum(np.append(starts[1:], len(data)), limits[doc_idx]) - starts
    content_hashes = _slice_hashes(raw, starts, n + depth - 1)
    local_starts = starts - offsets[doc_idx]
    return (
        k1.take(doc_idx),
        k2.take(doc_idx),
        local_starts,
        n,
        anchors,
        content_hashes,
        is_periodic,
    )


def _anchor_positions(data: np.ndarray, width: int, n_suffixes: int) -> np.ndarray:
    """Return each suffix's minimizer: the leftmost of its first ``width`` positions with min hash."""
    minimizers = np.empty(n_suffixes, np.uint32)
    for start in range(0, n_suffixes, SORT_BYTES):
        end = min(start + SORT_BYTES, n_suffixes)
        positions = np.arange(start, end + width - 1, dtype=np.uint64)
        ngrams = sliding_uint64(data[start : end + width + 6])[: len(positions)]
        minima = (ngrams * GOLDEN_GAMMA) >> 32 << 32 | positions
        window = 1
        while window < width:
            step = min(window, width - window)
            minima = np.minimum(minima[:-step], minima[step:])
            window = window + step
        minimizers[start:end] = minima.astype(np.uint32)
    return minimizers


def _slices(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> Iterator[bytes]:
    return (
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )


def _slice_hashes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, _slices(data, starts, lengths))
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def refine_buckets(
    pieces: Sequence[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``pieces`` with at least ``depth`` bytes by their first ``depth`` bytes.

    Positions are offsets into the concatenated pieces. Returns each suffix's bucket pointer (the
    start index of its bucket in the suffix array) and the suffixes in non-singleton buckets.

    Suffixes in a bucket share their first ``prefix_len`` bytes. Sorting them by the pointer of the
    suffix up to ``prefix_len`` bytes later splits the bucket, and the updated pointers become the
    sort keys for the next round. Singleton buckets are never sorted again.
    """
    lengths = np.array([len(piece) for piece in pieces])
    positions = np.arange(lengths.sum())
    if len(positions) >> POSITION_BITS:
        raise ValueError(f"One suffix array holds fewer than {2**POSITION_BITS} bytes")
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - positions
    ngrams = sliding_uint64(np.frombuffer(b"".join(pieces), np.uint8)) >> (64 - 8 * Q)
    pointers = np.zeros(len(positions), np.int64)
    suffixes = np.flatnonzero(suffix_lengths >= Q)
    prefix_len = Q
    keys = ngrams[suffixes].view(np.int64)
    while True:
        sorted_keys = np.sort(keys << POSITION_BITS | suffixes)
        suffixes = sorted_keys & (2**POSITION_BITS - 1)
        bucket_starts = np.flatnonzero(is_run_start(sorted_keys >> POSITION_BITS))
        sizes = np.diff(bucket_starts, append=len(suffixes))
        parents = pointers[suffixes[bucket_starts]]
        child_offsets = bucket_starts - np.maximum.accumulate(
            bucket_starts * is_run_start(parents)
        )
        pointers[suffixes] = np.repeat(parents + child_offsets, sizes)
        suffixes = suffixes[np.repeat(sizes > 1, sizes)]
        if prefix_len == depth or not len(suffixes):
            return pointers, suffixes
        offset = min(prefix_len, depth - prefix_len)
        prefix_len += offset
        suffixes = suffixes[suffix_lengths[suffixes] >= prefix_len]
        keys = pointers[suffixes] << POSITION_BITS | pointers[suffixes + offset]


def _sort_piece_suffixes(groups: Iterator[list[dict]], depth: int) -> Iterator[tuple]:
    """Sort groups of pieces in batches and yield each piece's runs of repeated suffixes.

    If a group is one block of a skewed anchor, its pieces also get an ``unsettled`` byte range for
    the next pass. It starts at offset ``settled`` and covers the piece's suffixes that are first
    in their bucket.
    """
    for pieces in _batch_groups(groups):
        pointers, duplicates = refine_buckets(
            [piece["data"] for piece in pieces], depth
        )
        is_repeated = np.zeros(len(pointers), bool)
        is_first = np.ones(len(pointers), bool)
        is_repeated[duplicates], is_first[duplicates] = True, is_run_start(
            pointers[duplicates]
        )
        is_repeated = is_repeated.tobytes()
        is_first = is_first.tobytes()
        rows = []
        start = 0
        for piece in pieces:
            data = piece["data"]
            n = len(piece["data"]) - depth + 1
            repeat_mask = (
                b"\1" * n if piece["copied"] else is_repeated[start : start + n]
            )
            runs = [run.span() for run in _MARKED_RUN.finditer(repeat_mask)]
            first_mask = (
                is_first[start : start + n] if piece["block"] is not None else b""
            )
            offset = first_mask.find(1)
            unresolved = (
                data[offset : first_mask.rfind(1) + depth] if offset >= 0 else None
            )
            if runs or unresolved:
                rows.append(
                    (piece["anchor"], piece["content"], runs, offset, unresolved)
                )
            start += len(data)
        if rows:
            yield tuple(zip(*rows))


def _batch_groups(groups: Iterator[list[dict]]) -> Iterator[list[dict]]:
    pieces, size = [], 0
    for group in groups:
        pieces += group
        size += sum(len(piece["data"]) for piece in group)
        if size >= SORT_BYTES:
            yield pieces
            pieces, size = [], 0
    if pieces:
        yield pieces


def _merged(spans: list[list[int]] | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans, which must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, end in spans or ():
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _slices_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    removed = [_merged(doc_spans) for doc_spans in spans.to_pylist()]
    return removed, [
        b"".join(_slices_outside_spans(*pair))
        for pair in zip(texts.to_pylist(), removed)
    ]


def _remove_character_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    """Return each text with its spans removed, or null if removal leaves only whitespace."""
    results = []
    for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        remaining = "".join(
            part.decode(errors="ignore")
            for part in _slices_outside_spans(text, _merged(doc_spans))
        )
        results.append(None if doc_spans and not remaining.strip() else remaining)
    return (results,)
