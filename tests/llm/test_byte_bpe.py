"""Tests for SentencePiece-based byte-level BPE, using tiktoken as the reference."""

from __future__ import annotations

import hashlib
import random
import sys

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import jobs
from macroloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_ids,
    encode_texts,
    read_ranks,
    serialize_model,
)
from tests.llm.corpus import (
    create_documents_df,
    prose,
    read_stored_rows,
    get_tokenizer_path,
    with_edge_case_rows,
)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: packed(encoding.encode_ordinary(text or ""))


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request):
    tokens = read_ranks(get_tokenizer_path(request.param))
    model = serialize_model(tokens)
    return model, Encoder(model, SPLIT_PATTERN), make_reference_encoder(tokens)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text() | st.text(" \n\t\x1c\x85 'sdl1a.▁"))
def test_token_ids_match_tiktoken_for_arbitrary_text(vocabulary, text):
    _, encoder, reference_encode = vocabulary
    assert encoder.encode([text]) == [reference_encode(text)]


def test_character_classes_match_tiktoken():
    tokens = [bytes([byte]) for byte in range(256)]
    # With these merges, the IDs show whether a character is grouped with a preceding letter,
    # digit or punctuation mark.
    tokens += [prefix + byte for prefix in (b"a", b"1", b".") for byte in tokens]
    encoder = Encoder(serialize_model(tokens), SPLIT_PATTERN)
    reference_encode = make_reference_encoder(tokens)
    code_points = [cp for cp in range(sys.maxunicode // 4) if not 0xD800 <= cp < 0xE000]
    blocks = [
        map(chr, code_points[i : i + 256]) for i in range(0, len(code_points), 256)
    ]
    texts = ["".join(f"a{c}\n1{c}\n.{c}\n" for c in block) for block in blocks]
    mismatches = [
        text
        for text, ids in zip(texts, encoder.encode(texts))
        if ids != reference_encode(text)
    ]
    assert [hex(ord(text[1])) for text in mismatches] == []


def test_merges_by_rank_then_left_to_right_and_preserves_whole_tokens():
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"aa", b"xyz"]
    encoder = Encoder(serialize_model(tokens), r"\S+")
    expected = [[97, 256], [258, 97], [259], [120, 121, 122, 122]]
    assert encoder.encode(["abc", "aaa", "xyz", "xyzz"]) == list(map(packed, expected))
    with pytest.raises(ValueError, match="256 bytes"):
        serialize_model(tokens[1:])


def test_round_trips_edge_case_rows(spark, vocabulary):
    model, _, reference_encode = vocabulary
    rows = with_edge_case_rows(
        ["<|endoftext|> <unk>", prose(random.Random(0), 400_000), "ab" * 9000]
    )
    docs_df = create_documents_df(spark, rows, "ids n_tokens decoded other")
    result = decode_ids(encode_texts(docs_df, model), model).collect()
    assert [row.other for row in result] == ["mine"] * len(rows)
    for row in result:
        assert (
            row.ids == reference_encode(row.text) and row.n_tokens == len(row.ids) // 4
        )
        assert row.decoded == (row.text or "").encode()
    assert (
        decode_ids(encode_texts(create_documents_df(spark, []), model), model).count()
        == 0
    )


def test_decodes_null_and_unknown_ids(spark):
    model = serialize_model([bytes([byte]) for byte in range(256)])
    ids_df = spark.createDataFrame([(None,), (packed([97, 2**32 - 1]),)], "ids binary")
    assert [row.decoded for row in decode_ids(ids_df, model).collect()] == [
        b"",
        b"a\xef\xbf\xbd",
    ]


def test_token_round_trip_job_on_sample_documents(spark, folders):
    reference_encode = make_reference_encoder(
        read_ranks(get_tokenizer_path(jobs.RANK_FILE))
    )
    actual = {
        row[0]: row[1:]
        for row in jobs.token_round_trip(spark, folders["small"]).collect()
    }
    for doc_id, text in read_stored_rows(
        folders["small"], "documents", "doc_id", "text"
    ):
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (reference_encode(text), text.encode())
        ]
        assert actual.pop(doc_id) == (len(reference_encode(text)) // 4, *digests)
    assert not actual
