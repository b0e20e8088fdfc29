"""Tests for repeated passage removal, validated against brute-force n-gram counts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import jobs, suffix_dedup
from macroloom.llm.suffix_dedup import (
    refine_buckets,
    remove_repeats,
    deduplicate_passages,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    prose,
    read_stored_rows,
    with_edge_case_rows,
)


def brute_force_dedup(rows, n):
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        text[i : i + n] for text in texts for i in range(len(text) - n + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - n + 1):
            if ngram_counts[text[i : i + n]] > 1:
                duplicate_mask[i : i + n] = b"x" * n
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduped


def assert_matches_brute_force(spark, rows, n):
    result = remove_repeats(create_documents_df(spark, rows), n).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, n))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", min_size=20, max_size=90), min_size=1), st.integers(5, 20)
)
def test_refine_buckets_sorts_suffixes_and_finds_duplicate_ngrams(texts, depth):
    segments = [text.encode() for text in texts]
    pointers, duplicate_offsets = refine_buckets(segments, depth)
    starts = [sum(map(len, segments[:i])) for i in range(len(segments))]
    ngrams = {
        start + offset: segment[offset : offset + depth]
        for start, segment in zip(starts, segments)
        for offset in range(len(segment) - depth + 1)
    }
    counts = Counter(ngrams.values())
    assert sorted(duplicate_offsets) == [
        offset for offset, ngram in ngrams.items() if counts[ngram] > 1
    ]
    assert sorted(ngrams, key=lambda offset: pointers[offset]) == sorted(
        ngrams, key=ngrams.get
    )


@pytest.mark.parametrize("n", [8, 50, 400])
def test_matches_brute_force_on_duplicate_passages_and_periodic_text(spark, n):
    rng = random.Random(n)
    passage = prose(rng, 120)
    long_text = prose(rng, 30_000)
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(20)]
    texts += [
        prose(rng, 9) + passage[rng.randint(0, 300) :] + prose(rng, 9) for _ in range(9)
    ]
    texts += [
        "ab" * 2000,
        "q" * n,
        "z" * (n + 1),
        "w" * (n - 1),
        long_text,
        long_text[999:2999],
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), n)


def test_repartitions_skewed_passages(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_SEGMENTS", 3)
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", 300)
    rng = random.Random(1)
    passage = prose(rng, 40)
    affixes = [prose(rng, 12) for _ in range(90)]
    texts = [
        rng.choice(affixes) + passage[: rng.randint(60, 280)] + rng.choice(affixes)
        for _ in affixes
    ]
    texts += ["y" * n for n in range(98, 110)]
    assert_matches_brute_force(spark, list(enumerate(texts)), 100)


def test_matches_respect_min_length_and_document_boundaries(spark):
    rows = [
        (1, "A0123456789B"),
        (2, "C0123456789D"),
        (3, "EabcdefghiF"),
        (4, "GabcdefghiH"),
        (5, "......qrstu"),
        (6, "vwxyz,,,,,,"),
        (7, "qrstuvwxyz"),
    ]
    actual = {
        row.doc_id: row.kept
        for row in remove_repeats(create_documents_df(spark, rows), 10).collect()
    }
    assert actual == {1: b"AB", 2: b"CD"} | {
        doc_id: text.encode() for doc_id, text in rows[2:]
    }


def test_preserves_valid_utf8_and_passthrough_columns(spark):
    extra_columns = "k1 k2 spans data kept removed rest"
    rows = [
        (1, "x0123456789é"),
        (2, "y0123456789è"),
        (3, " 0123456789"),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, rows, extra_columns)
    result_df = deduplicate_passages(docs_df, 10)
    assert result_df.columns == docs_df.columns
    expected = [(1, "x"), (2, "y"), (4, None), (5, "")]
    assert sort_rows(result_df.collect()) == [(*row, *["mine"] * 7) for row in expected]
    first_row = remove_repeats(docs_df, 10).filter("doc_id = 1").first()
    assert (first_row.spans, first_row.kept) == ("mine", b"x\xa9")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_documents(spark, folders):
    rows = read_stored_rows(folders["small"], "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(deduped) + (n := sum(end - start for start, end in spans)),
            n,
            len(spans),
            digest.hexdigest(),
        )
        for doc_id, spans, deduped in brute_force_dedup(rows, 400)
        for digest in [hashlib.sha256(deduped)]
    ]
    actual = jobs.repeated_passages(spark, folders["small"]).collect()
    assert sort_rows(actual) == sort_rows(expected)
