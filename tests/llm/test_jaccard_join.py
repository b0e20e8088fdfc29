"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import jobs
from macroloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from macroloom.llm.set_trie import find_similar_sets
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    sort_rows,
    prose,
    read_stored_rows,
    with_edge_case_rows,
)


def get_shingles(text, n):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + n]) for start in starts)


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_clusters(rows, rule):
    shingle_sets = [(doc_id, get_shingles(text, rule.n_words)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        if None not in (a, b) and meets_jaccard_threshold(left, right, rule.ratio):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate unrelated texts, variants near the threshold, and a chain of cumulative edits."""
    rng = random.Random(seed)
    base_text = prose(rng, 150)
    chain = [prose(rng, 80)]
    long_text = prose(rng, 20_000)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(20)] + chain
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 7)) for _ in range(70)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        "Ba De",
        "ba\tde ",
        "ba de fi",
        "go " * 9,
        "go " * 30,
    ]
    rng.shuffle(texts)
    return texts


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.frozensets(st.integers(0, 9), min_size=1), st.booleans()),
        min_size=1,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
    st.booleans(),
)
def test_trie_finds_each_similar_pair_once(sets_with_sides, threshold, two_sided):
    sets, sides = zip(*sets_with_sides)
    arrays = [np.array(sorted(elements), np.uint64) for elements in sets]
    matches = find_similar_sets(
        arrays, threshold, np.array(sides) if two_sided else None
    )
    actual = [
        (*sorted((a, b)), n)
        for a, neighbours, overlaps in matches
        for b, n in zip(neighbours, overlaps)
    ]
    assert sorted(actual) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
        and not (two_sided and sides[a] == sides[b])
    ]


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(),
        SimilarityConfig(4, 0.85, block_tokens=3000),
        SimilarityConfig(2, 0.5, 700),
    ],
)
def test_clusters_match_brute_force_regardless_of_block_size(spark, rule):
    rows = with_edge_case_rows(generate_near_duplicates(rule.n_words))
    docs_df = create_documents_df(spark, rows, "id size data component_id")
    actual = near_duplicate_groups(docs_df, rule).collect()
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows, rule))


def test_similar_pairs_returns_all_edges_between_distinct_sets(spark):
    rows = list(enumerate(generate_near_duplicates(7)))
    rule = SimilarityConfig(block_tokens=9000)
    sets = {doc_id: get_shingles(text, 5) for doc_id, text in rows}
    min_id_by_set = {shingles: doc_id for doc_id, shingles in reversed(sets.items())}
    edges_df, members_df = similar_pairs(create_documents_df(spark, rows), rule)
    assert dict(members_df.collect()) == {
        doc_id: min_id_by_set[shingles] for doc_id, shingles in sets.items()
    }
    assert sorted(map(tuple, edges_df.collect())) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(min_id_by_set.values()), 2)
        if meets_jaccard_threshold(sets[a], sets[b], rule.ratio)
    ]


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d e"),
        (4, "a b c d"),
        (5, "p q r s"),
        (6, "p q r"),
        (6, "p q r"),
    ]
    rows += [(7, None), (8, None), (None, "a b c d e")]
    docs_df = create_documents_df(spark, rows, "id component_id")
    deduplicated_df = drop_near_duplicates(
        docs_df, SimilarityConfig(n_words=1, threshold=0.8)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in sort_rows(deduplicated_df.collect())] == [
        3,
        5,
        6,
        7,
        8,
        None,
    ]


def test_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_near_duplicate_components_job_on_sample_documents(spark, folders):
    rows = read_stored_rows(folders["small"], "documents", "doc_id", "text")
    actual = jobs.near_duplicate_components(spark, folders["small"]).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_clusters(rows, SimilarityConfig(4, 0.85))
    )
