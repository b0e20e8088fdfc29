"""Tests for the shared batch-processing helpers that run inside Spark tasks."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import batches, words
from macroloom.llm.batches import count_cells, text_bytes, with_batch_columns
from macroloom.llm.words import EncodingCache, byte_lengths, split_words
from tests.llm.corpus import create_documents_df


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB \t\n\x0b\x0c\r\x1c\x85É"), min_size=2))
def test_splits_words_on_ascii_whitespace_only(texts):
    chunk = pa.array([text.encode() for text in texts])[1:]
    actual = split_words(chunk, lower=True)
    expected = [text.encode().lower().split() for text in texts[1:]]
    assert actual.per_text().tolist() == list(map(len, expected))
    assert actual.vocabulary.take(actual.codes).cast(pa.binary()).to_pylist() == sum(
        expected, []
    )


def test_cache_encodes_each_word_once_until_full(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 25)
    cache_misses = []
    cache = EncodingCache(
        lambda missing: cache_misses.extend(missing)
        or [word.upper() for word in missing]
    )
    for vocabulary in ("ab", "", "cba", "a"):
        encoded = cache.encodings(pa.array(list(vocabulary), pa.string()))
        assert b"".join(encoded.to_pylist()) == vocabulary.upper().encode()
    assert cache_misses == list("abca")


def test_cache_returns_correct_encodings_on_slot_collision(monkeypatch):
    monkeypatch.setattr(words, "MEMO_SLOTS", 2)
    cache = EncodingCache(lambda missing: [word.upper() for word in missing])
    for vocabulary in ("abcde", "edcba", "fa"):
        encoded = cache.encodings(pa.array(list(vocabulary), pa.string()))
        assert b"".join(encoded.to_pylist()) == vocabulary.upper().encode()


def test_results_are_independent_of_chunk_and_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 7)
    monkeypatch.setattr(batches, "SLICE_CELLS", 4)
    lengths = [n * n % 11 for n in range(60)]
    docs = create_documents_df(spark, [(n, "x" * n) for n in lengths])
    docs_with_lengths = with_batch_columns(
        docs, [text_bytes("text")], lambda chunk: [byte_lengths(chunk)], "n long"
    )
    assert all(row.doc_id == row.n for row in docs_with_lengths.collect())
    counts = count_cells(docs.select(text_bytes("text")), byte_lengths, 11)
    assert counts.tolist() == [Counter(lengths)[n] for n in range(11)]


def test_worker_batch_size_is_bounded(spark):
    texts = (
        spark.newSession()
        .range(400, numPartitions=1)
        .selectExpr("repeat(id, 50000) AS text")
    )
    with_batch_columns(
        texts, [text_bytes("text")], lambda chunk: [byte_lengths(chunk)], "n long"
    )
    batch_sizes = texts.mapInArrow(
        lambda record_batches: (
            pa.record_batch({"n": [batch.nbytes]}) for batch in record_batches
        ),
        "n long",
    )
    assert max(row.n for row in batch_sizes.collect()) < 1.1 * batches.BATCH_BYTES
