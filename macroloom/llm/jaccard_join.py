"""Exact Jaccard similarity join of documents on their word n-grams, using prefix trees.

Each document becomes the set of its ``n_words``-word shingles, with A-Z lower-cased. A shorter text
is a single shingle. A null text, or one without words, has an empty set and matches nothing.

1. Shingles are ordered globally, rarest first, and identical sets are deduplicated.
2. Similar sets share tokens in a short prefix of that order (prefix filtering). Among sets of
   similar size that contain such a token, the smallest id is the *leader*, and a set joins the
   candidate group of each of its leaders. It is therefore shuffled once per group rather than once
   per token, and most sets are never shuffled.
3. Each group is joined in a trie (see ``set_trie``); large groups are split into two-block tiles.

Shingles are compared by length and a 54-bit hash, and whole sets by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from macroloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from macroloom.llm.batches import (
    SLICE_CELLS,
    count_cells,
    map_chunks,
    map_groups,
    text_bytes,
)
from macroloom.llm.scratch import ScratchSpace
from macroloom.llm.set_trie import find_similar_sets
from macroloom.llm.words import byte_lengths, hashes, split_words
from macroloom.operators.components import component_roots
from macroloom.operators.joins import possibly_listed, prepare_for_skew_join

# Number of hashed counters used to estimate shingle frequencies. They only affect token order.
SKETCH_CELLS = 2**20

# Token layout, high to low: 4 bits of frequency tier, 6 of inverted length and 54 of hash.
HASH_BITS = 54

# Prefixes are extended so that similar sets share at least WITNESSES prefix tokens, plus one per
# TOKENS_PER_WITNESS tokens. A set sharing fewer, such as a text that only quotes a passage, has
# no match.
WITNESSES, TOKENS_PER_WITNESS = 4, 40

BANDS_PER_DOUBLING = 2

# Per-set overhead in tokens when sizing blocks, which also bounds the number of sets per block.
SET_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when the Jaccard similarity of their shingle sets is at least ``threshold``.

    ``block_tokens`` bounds per-task memory and has no effect on results.
    """

    n_words: int = 5
    threshold: float = 0.8
    block_tokens: int = 2**19

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "n_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, including its own. The
    threshold is inclusive. Rows that share an id are one graph node. A row with a null id matches
    nothing and has a null component. Texts are not truncated, and other columns are ignored.

    Large groups avoid an all-pairs comparison: each block is first joined with itself and a shared
    pivot, and only sets outside the group's largest component are then compared with other blocks.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, rule, id_col, text_col, scratch)
        duplicate_edges = join.membership().selectExpr(
            "id AS node", "representative AS peer"
        )
        duplicate_edges = scratch.table(duplicate_edges.filter("node != peer"))
        edges = join.run(
            _within_block_tiles(join.blocks), _spanning_edges, "node long, peer long"
        )
        roots = component_roots(scratch.table(edges).union(duplicate_edges))

        multi_block_members = join.blocks.filter("n_open > 1").select(
            "leader", "id", "size"
        )
        if not multi_block_members.isEmpty():
            remaining = scratch.table(
                _assign_blocks(
                    _flag_largest_component(multi_block_members, roots, scratch), rule
                )
            )
            if not remaining.isEmpty():
                edges = join.run(
                    _unresolved_block_tiles(remaining),
                    _spanning_edges,
                    "node long, peer long",
                )
                roots = component_roots(scratch.table(edges).union(roots))

        with_roots = join.signatures.join(roots, col("id") == col("node"), "left")
        component = coalesce("root", "id").alias("component_id")
        size = col("size").alias("n_shingles")
        return scratch.result(
            with_roots.select(col("id").alias(id_col), size, component)
        )


def similar_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a mapping from documents to sets.

    Pairs are (``left_id``, ``right_id``, ``n_shared``, ``similarity``), smaller id first. Each set
    is identified by its ``representative``, the smallest id with that set, and the second DataFrame
    maps each document to it. Both exclude rows with a null id or no words; self-pairs are dropped.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, rule, id_col, text_col, scratch)
        schema = "left_id long, right_id long, n_shared long, similarity double"
        pairs = join.run(_unresolved_block_tiles(join.blocks), _all_edges, schema)
        return (
            scratch.result(
                pairs.filter("left_id != right_id AND similarity < 1").distinct()
            ),
            scratch.result(join.membership().withColumnRenamed("id", id_col)),
        )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    duplicates = near_duplicate_groups(texts, rule, "id", "text").filter(
        "id != component_id"
    )
    docs_with_id = docs.filter(docs[id_col].isNotNull())
    canonical_docs = docs_with_id.join(
        duplicates.select(col("id").alias(id_col)), id_col, "left_anti"
    )
    return docs.filter(docs[id_col].isNull()).unionByName(
        canonical_docs.dropDuplicates([id_col, text_col])
    )


class _JaccardJoin:
    """Intermediate tables for one similarity join: row signatures and candidate blocks."""

    def __init__(
        self,
        docs: DataFrame,
        rule: SimilarityConfig,
        id_col: str,
        text_col: str,
        scratch: ScratchSpace,
    ):
        self._rule = rule
        texts = docs.select(
            text_bytes(text_col).alias("data"), docs[id_col].cast("long")
        )
        texts = texts.toDF("data", "id")
        tokenize = partial(
            _build_token_sets,
            n_words=rule.n_words,
            tiers=_compute_frequency_tiers(texts, rule.n_words),
        )

        signature_fn = partial(
            _compute_signatures, tokens_of=tokenize, threshold=rule.ratio
        )
        schema = "id long, size long, high long, low long, prefix array<long>"
        self.signatures = scratch.table(map_chunks(texts, signature_fn, schema))
        self._linkable = self.signatures.filter("id IS NOT NULL AND size > 0")
        postings = scratch.table(_find_shared_postings(self._linkable))
        members = scratch.table(_build_candidate_groups(postings, rule.ratio, scratch))
        self.blocks = scratch.table(
            _assign_blocks(members.withColumn("settled", lit(False)), rule)
        )
        self._texts, self._tokens_of = texts, tokenize

    def membership(self) -> DataFrame:
        """Map each non-null ``id`` with a non-empty set to that set's ``representative``."""
        representatives = self._linkable.groupBy("high", "low").agg(
            F.min("id").alias("representative")
        )
        joined = self._linkable.join(
            prepare_for_skew_join(representatives, "high"), ["high", "low"]
        )
        return joined.select("id", "representative")

    def run(self, tiles: DataFrame, emit_rows: Callable, schema: str) -> DataFrame:
        """Join the sets in each tile and convert the matches to rows with ``emit_rows``.

        Texts are shuffled to the tiles instead of token sets, as they are about half the size.
        """
        threshold = self._rule.ratio
        tokenize = self._tokens_of

        def join_tiles(groups: Iterator[list[dict]]) -> Iterator[tuple]:
            for rows in groups:
                tokens, offsets = tokenize(
                    pa.array([row["data"] for row in rows], pa.binary())
                )
                rows = [row for row, size in zip(rows, np.diff(offsets)) if size]
                sets = [
                    token_set
                    for token_set in np.split(tokens, offsets[1:-1])
                    if len(token_set)
                ]
                is_cross_block = rows[0]["stored_block"] != rows[0]["probing_block"]
                probe_mask = (
                    np.array([row["probing"] for row in rows])
                    if is_cross_block
                    else None
                )
                ids = np.array([row["id"] for row in rows])
                yield from emit_rows(
                    ids, sets, find_similar_sets(sets, threshold, probe_mask)
                )

        tile_keys = ["leader", "stored_block", "probing_block"]
        candidate_texts = (
            possibly_listed(self._texts, tiles, "id").repartition("id").distinct()
        )
        return map_groups(
            tiles.join(candidate_texts, "id"), tile_keys, join_tiles, schema
        )


def _hash_shingles(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and byte length of every shingle, and the shingle count of each text."""
    words = split_words(texts, lower=True)
    counts = words.per_text()
    n_shingles = np.maximum(counts - n_words + 1, np.minimum(counts, 1))

    # Zero-pad after each text so that a short text still forms one full shingle.
    positions = np.arange(len(words.codes)) + words.owners * (n_words - 1)
    offsets = lengths_to_offsets(counts + n_words - 1)
    n_positions = offsets[-1]
    word_hashes = np.zeros(n_positions + n_words, np.uint64)
    word_lengths = np.zeros(n_positions + n_words, np.int32)
    word_hashes[positions] = hashes(words.vocabulary)[words.codes]
    word_lengths[positions] = byte_lengths(words.vocabulary)[words.codes]

    shingle_hashes = np.zeros(n_positions, np.uint64)
    lengths = np.zeros(n_positions, np.int32)
    for shift in range(n_words):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += word_hashes[shift : shift + n_positions]
        lengths += word_lengths[shift : shift + n_positions]
    starts = concat_ranges(offsets[:-1], n_shingles)
    return (
        mix64(shingle_hashes[starts]) >> (64 - HASH_BITS),
        lengths[starts],
        n_shingles,
    )


def _compute_frequency_tiers(texts: DataFrame, n_words: int) -> np.ndarray:
    """Assign each sketch counter a tier from 0 to 15 by how far it exceeds collision noise."""
    counts = count_cells(
        texts.select("data"),
        lambda chunk: _sketch_indices(_hash_shingles(chunk, n_words)[0]),
        SKETCH_CELLS,
    )
    median_count = np.median(counts)

    def to_tiers(count_slice: np.ndarray) -> np.ndarray:
        excess = np.maximum(count_slice - median_count, 0) / (
            4 * np.sqrt(median_count) + 4
        )
        return np.minimum(np.log2(1 + excess), 15).astype(np.uint8)

    # Work in slices, because the process would retain the memory of full-size intermediate arrays.
    return np.concatenate(
        [to_tiers(count_slice) for count_slice in counts.reshape(-1, SLICE_CELLS)]
    )


def _sketch_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (SKETCH_CELLS - 1)


def _build_token_sets(
    texts: pa.Array, n_words: int, tiers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct tokens in one flat array, and the per-text offsets.

    Within a tier, longer shingles sort first, since long words tend to be rarer.
    """
    shingles, lengths, n_shingles = _hash_shingles(texts, n_words)
    rank = tiers[_sketch_indices(shingles)].astype(np.int32) << 6 | np.maximum(
        63 - lengths, 0
    )
    tokens = rank.astype(np.uint64) << HASH_BITS | shingles
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    distinct_mask = is_run_start(tokens)
    distinct_mask[offsets[:-1][n_shingles > 0]] = True
    return tokens[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _compute_signatures(
    texts: pa.Array, ids: pa.Array, tokens_of: Callable, threshold: Fraction
) -> tuple:
    tokens, offsets = tokens_of(texts)
    sizes = np.diff(offsets)
    digests = b"".join(
        xxhash.xxh3_128_digest(token_set)
        for token_set in np.split(tokens, offsets[1:-1])
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.minimum(
        sizes, sizes - min_overlap + WITNESSES + sizes // TOKENS_PER_WITNESS
    )
    prefixes = tokens[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64)
    return (
        ids,
        sizes,
        high,
        low,
        pa.LargeListArray.from_arrays(lengths_to_offsets(prefix_lengths), prefixes),
    )


def _find_shared_postings(signatures: DataFrame) -> DataFrame:
    """Return (``id``, ``size``, ``token``) for prefix tokens shared by distinct sets."""
    distinct_sets = signatures.groupBy("high", "low").agg(
        F.min("id").alias("id"),
        first("size").alias("size"),
        first("prefix").alias("prefix"),
    )
    postings = distinct_sets.select("id", "size", explode("prefix").alias("token"))
    by_token = signatures.select("high", explode("prefix").alias("token")).groupBy(
        "token"
    )
    shared_tokens = by_token.agg(
        (F.min("high") != F.max("high")).alias("shared")
    ).filter("shared")
    return postings.join(
        prepare_for_skew_join(shared_tokens, "token"), "token", "left_semi"
    )


def _build_candidate_groups(
    postings: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return (``leader``, ``id``, ``size``) such that any two similar sets share a leader.

    A pair can be found through any shared prefix token (witness) in the smaller set's size band.
    Each set can therefore skip the groups where it has the fewest tokens, as long as the skipped
    tokens total less than half its required witnesses.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")
    min_witnesses = F.min(
        least(min_overlap, WITNESSES + floor(min_overlap / TOKENS_PER_WITNESS))
    )
    eligible_ids = (
        postings.groupBy("id")
        .agg((count("*") >= min_witnesses).alias("ok"))
        .filter("ok")
    )

    def size_band(size: Column) -> Column:
        return floor(BANDS_PER_DOUBLING * log2(size))

    bands = explode(sequence(size_band(min_overlap), size_band(col("size"))))
    banded_postings = scratch.table(
        postings.join(eligible_ids, "id", "left_semi")
    ).withColumn("band", bands)
    leader_candidate = when(col("band") == size_band(col("size")), col("id"))
    buckets = banded_postings.groupBy("token", "band").agg(
        F.min(leader_candidate).alias("leader"), count("*").alias("n_sets")
    )
    buckets = buckets.filter("n_sets > 1 AND leader IS NOT NULL")
    with_leaders = banded_postings.join(
        prepare_for_skew_join(buckets, "token"), ["token", "band"]
    )
    memberships = with_leaders.groupBy("leader", "id").agg(
        F.max("size").alias("size"),
        count("*").alias("n_tokens"),
        min_witnesses.alias("witnesses"),
    )
    id_window = Window.partitionBy("id")
    cumulative_tokens = F.sum("n_tokens").over(id_window.orderBy("n_tokens", "leader"))
    flagged = memberships.withColumn(
        "joins", 2 * cumulative_tokens >= F.min("witnesses").over(id_window)
    )
    return flagged.filter("joins").select("leader", "id", "size")


def _assign_blocks(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Hash-partition each group into ``n_open`` unresolved blocks, then ``n_settled`` resolved ones."""

    def count_blocks(condition: Column) -> Column:
        weight = when(condition, col("size") + SET_WEIGHT).otherwise(0)
        return ceil(F.sum(weight) / rule.block_tokens)

    groups = members.groupBy("leader").agg(
        count_blocks(~col("settled")).alias("n_open"),
        count_blocks(col("settled")).alias("n_settled"),
        F.min("id").alias("pivot"),
        count("*").alias("n_members"),
    )
    member_hash = xxhash64("leader", "id")
    block = when(col("settled"), col("n_open") + pmod(member_hash, "n_settled"))
    groups = groups.filter("n_members > 1 AND n_open > 0")
    joined = members.join(prepare_for_skew_join(groups, "leader"), "leader")
    return joined.withColumn("block", block.otherwise(pmod(member_hash, "n_open")))


def _flag_largest_component(
    members: DataFrame, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Flag each group's largest component as ``settled``; further edges within it are redundant."""
    with_roots = members.join(roots, col("id") == col("node"), "left")
    with_roots = scratch.table(
        with_roots.selectExpr("leader", "id", "size", "coalesce(root, id) AS root")
    )
    component_sizes = with_roots.groupBy("leader", "root").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(struct("count", "root")).root.alias("main")
    )
    joined = with_roots.join(prepare_for_skew_join(largest, "leader"), "leader")
    return scratch.table(
        joined.selectExpr("leader", "id", "size", "root = main AS settled")
    )


def _within_block_tiles(blocks: DataFrame) -> DataFrame:
    """Build one self-join tile per block, replicating the group's pivot into each."""
    target_block = expr(
        "explode(if(id = pivot, sequence(0, n_open - 1), array(block)))"
    ).alias("own")
    return blocks.select("leader", "id", target_block).selectExpr(
        "leader",
        "id",
        "own AS stored_block",
        "own AS probing_block",
        "false AS probing",
    )


def _unresolved_block_tiles(blocks: DataFrame) -> DataFrame:
    """Build tiles pairing each unresolved block with itself and every other block in its group."""
    other_block = expr(
        "explode(sequence(0, n_open - 1 + if(settled, 0, n_settled)))"
    ).alias("other")
    return blocks.select("leader", "id", "block", other_block).selectExpr(
        "leader",
        "id",
        "least(block, other) AS stored_block",
        "greatest(block, other) AS probing_block",
        "block > other AS probing",
    )


def _spanning_edges(
    ids: np.ndarray, sets: list, matches: Iterator[tuple]
) -> Iterator[tuple]:
    """Reduce a tile's matches to at most one edge per set, to the smallest id in its component."""
    labels = ids.copy()
    for index, neighbours, _ in matches:
        matched_labels = labels[np.append(neighbours, index)]
        if matched_labels.min() != matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    if (relabelled := labels != ids).any():
        yield ids[relabelled], labels[relabelled]


def _all_edges(
    ids: np.ndarray, sets: list, matches: Iterator[tuple]
) -> Iterator[tuple]:
    sizes = np.array([len(tokens) for tokens in sets])
    for index, neighbours, n_shared in matches:
        set_id = ids[index]
        neighbour_ids = ids[neighbours]
        union_sizes = sizes[index] + sizes[neighbours] - n_shared
        yield np.minimum(set_id, neighbour_ids), np.maximum(
            set_id, neighbour_ids
        ), n_shared, n_shared / union_sizes
