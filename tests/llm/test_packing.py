"""Tests for Hilbert-ordered sequence packing, using full-text tokenization as the reference."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from macroloom.llm import jobs
from macroloom.llm.packing import (
    _Encoder,
    assemble_sequences,
    hilbert_keys,
    pack_documents,
)
from macroloom.llm.words import split_words
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    sort_rows,
    prose,
    read_stored_rows,
    get_tokenizer_path,
    with_edge_case_rows,
)


def collect_sorted_segments(segments_df):
    return sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )


def assert_packs_exactly(segments, rows, tokenizer_path, sequence_length):
    unpacked, position = [], 0
    for segment in segments:
        assert divmod(position, sequence_length) == (
            segment.sequence_id,
            segment.offset,
        )
        assert (
            0
            < segment.length
            == len(segment.ids) // 4
            <= sequence_length - segment.offset
        )
        position += segment.length
        if not segment.start:
            unpacked.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            unpacked[-1][0],
            len(unpacked[-1][2]),
        )
        unpacked[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, len(ids) + 1, [*ids, 1]) for doc_id, ids in expected
    )


@pytest.mark.parametrize(("n_dimensions", "bits"), [(2, 4), (3, 3), (4, 2), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_token_is_in_exactly_one_segment(spark, name):
    rng = random.Random(0)
    path = get_tokenizer_path(name)
    texts = [prose(rng, n) for n in (*range(1, 60), 30_000)]
    texts += ["It's <|endoftext|>ΟΔΟΣ é ́x İ 'll 12", *["same text"] * 40]
    rows = with_edge_case_rows(texts)
    docs_df = create_documents_df(
        spark, rows, "ids start length offset range place salt"
    )
    segments_df = pack_documents(docs_df, path, 1, 64, by_word=name.startswith("word"))
    assert_packs_exactly(collect_sorted_segments(segments_df), rows, path, 64)


def test_groups_documents_by_topic_regardless_of_input_partitioning(spark):
    rng = random.Random(1)
    path = get_tokenizer_path(jobs.PACKING_TOKENIZER)
    topics = [rng.sample(WORDS, 15) for _ in range(8)]
    docs_df = create_documents_df(
        spark, [(n, " ".join(rng.choices(topics[n % 8], k=99))) for n in range(200)]
    )
    single_partition, multi_partition = (
        collect_sorted_segments(pack_documents(docs_df.repartition(n), path, 1))
        for n in (1, 5)
    )
    topic_order = [
        segment.doc_id % 8 for segment in single_partition if not segment.start
    ]
    assert (
        single_partition == multi_partition
        and np.mean([a == b for a, b in pairwise(topic_order)]) > 0.8
    )


@pytest.mark.parametrize(
    ("n_words", "lengths"), [(20, [16, 16]), (19, [16, 4]), (15, [16])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, n_words, lengths):
    path = get_tokenizer_path(jobs.PACKING_TOKENIZER)
    segments_df = pack_documents(
        create_documents_df(spark, [(1, "a " * n_words)]), path, 1, 16
    )
    sequences = assemble_sequences(segments_df, 7, 16).orderBy("sequence_id").collect()
    ids = [np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences]
    assert list(map(len, ids)) == lengths
    assert sum(ids, [])[n_words:] == [1] + [7] * (sum(lengths) - n_words - 1)


def test_empty_input(spark):
    assert jobs.build_training_pieces(create_documents_df(spark, [])).count() == 0


def test_packing_job_on_sample_documents(spark, folders):
    rows = read_stored_rows(folders["small"], "documents", "doc_id", "text")
    segments = collect_sorted_segments(
        jobs.build_training_pieces(jobs.read_documents(spark, folders["small"]))
    )
    assert_packs_exactly(
        segments, rows, get_tokenizer_path(jobs.PACKING_TOKENIZER), 2048
    )
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)
    assert collect_sorted_segments(jobs.packing_layout(spark, folders["small"])) == [
        row[:-1] for row in segments
    ]


def test_fast_path_matches_tokenizer_for_simple_words_across_alphabets(monkeypatch):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.PACKING_TOKENIZER))
    rng = random.Random(3)
    simple_words = [
        "".join(rng.choices(letters, k=rng.randint(1, 30)))
        + rng.choice(["", ".", "?!"])
        for letters in ("a", "ha", "etaoinSHR", "enäÖßé", "аеНОст", "ασςΣΟ")
        for _ in range(500)
    ]
    fallback_words = [
        "it's",
        "İz",
        "e\N{COMBINING ACUTE ACCENT}",
        "x" * 65,
        "...",
        "a1",
        "<|endoftext|>",
    ]
    encoder = _Encoder(tokenizer.to_str(), "H", 1, by_word=True)
    fallback_inputs = set()
    fallback_encode = encoder._packed_ids
    monkeypatch.setattr(
        encoder,
        "_packed_ids",
        lambda texts: fallback_inputs.update(texts) or fallback_encode(texts),
    )
    for words in (
        simple_words[::2],
        fallback_words[::2],
        simple_words + fallback_words,
    ):
        texts = pa.array(words, pa.binary())
        packed, _ = encoder.encode(texts, split_words(texts))
        actual = [np.frombuffer(ids, "H").tolist() for ids in packed.to_pylist()]
        assert actual == [[*tokenizer.encode(word).ids, 1] for word in words]
    assert fallback_inputs == {*fallback_words, "", ".", "?!"}


def test_tokenizer_is_built_only_on_executors(spark, monkeypatch):
    path = get_tokenizer_path("word_bpe_49k.json")
    rows = [(1, "ba de fi"), (2, None)]
    monkeypatch.delattr("tokenizers.Tokenizer")
    segments_df = pack_documents(create_documents_df(spark, rows), path, 1, 4)
    assert_packs_exactly(collect_sorted_segments(segments_df), rows, path, 4)
