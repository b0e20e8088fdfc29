"""Byte-level BPE using a SentencePiece model built directly from a rank file.

Each byte is mapped to one character, so a token becomes a piece whose score is its negated rank.
SentencePiece merges the highest-scoring pair first, which is the pair with the lowest rank.
Normalisation is disabled, so the characters are unchanged. No training is needed.

Token ids are stored in the format that trainers read: little-endian unsigned 32-bit integers in a
binary column, which can be loaded with ``numpy.frombuffer(value, "<u4")``.
"""

from __future__ import annotations

import base64
import re
import struct
import unicodedata
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from macroloom.llm.arrays import to_binary_array, flatten_bytes
from macroloom.llm.batches import per_worker, text_bytes, with_batch_columns
from macroloom.llm.words import EncodingCache, TokenizedTexts, concat_encodings

# Pre-tokens: contractions; letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the letter U+0100 + b, which is neither whitespace nor a control character.
BYTE_TO_LETTER = {byte: 0x100 + byte for byte in range(256)}
LETTER_TO_BYTE = {letter: byte for byte, letter in BYTE_TO_LETTER.items()}

# Protobuf field numbers and enum values of the SentencePiece model format.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT = 1
PIECE_SCORE = 2
PIECE_TYPE = 3
UNKNOWN_TYPE = 2
TRAINER_MODEL_TYPE, BPE_TYPE = 3, 2
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5

_VERSION_DEPENDENT_CHARS = re.compile(r"[^\x00-\u04ff]+")


def read_ranks(path: str) -> list[bytes]:
    """Read a file with one base64 token and rank per line, and return the tokens in rank order."""
    with open(path, "rb") as rank_file:
        pairs = [line.split() for line in rank_file if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(pairs))):
        raise ValueError(f"The ranks in {path} must count from 0 without gaps")
    return [tokens[rank] for rank in range(len(tokens))]


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a SentencePiece model in which each token's id is its index in ``tokens``."""
    if not set(tokens) >= {bytes([byte]) for byte in range(256)}:
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    pieces = [
        _encode_proto_field(PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_proto_field(PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_proto_field(PIECE_TEXT, b"<unk>")
        + _encode_proto_field(PIECE_TYPE, UNKNOWN_TYPE)
    )
    disabled_flags = [
        _encode_proto_field(n, 0)
        for n in (ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES)
    ]
    return (
        b"".join(_encode_proto_field(MODEL_PIECE, piece) for piece in pieces)
        + _encode_proto_field(
            MODEL_TRAINER, _encode_proto_field(TRAINER_MODEL_TYPE, BPE_TYPE)
        )
        + _encode_proto_field(
            MODEL_NORMALIZER,
            _encode_proto_field(NORMALIZER_NAME, b"identity")
            + b"".join(disabled_flags),
        )
    )


def encode_texts(
    docs: DataFrame, model: bytes, pattern: str = SPLIT_PATTERN, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` by encoding each match of ``pattern`` separately, in order.

    No special tokens are added, and ties between pairs merge leftmost first. Each row is encoded
    independently and without truncation; null and empty texts produce no ids. Existing ``ids`` and
    ``n_tokens`` columns are replaced, and all other columns pass through.
    """
    get_encoder = per_worker(docs.sparkSession, Encoder, model, pattern)

    def encode(texts: pa.Array) -> tuple:
        ids = get_encoder().encode(texts.view(pa.string()).to_pylist())
        return ids, [len(row_ids) // 4 for row_ids in ids]

    return with_batch_columns(
        docs, [text_bytes(text_col)], encode, "ids binary, n_tokens long"
    )


def decode_ids(df: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, replacing any column with that name.

    Null and empty ids decode to empty bytes. Out-of-vocabulary ids decode to U+FFFD.
    """
    get_decode_table = per_worker(df.sparkSession, _build_decode_table, model)

    def decode(rows: pa.Array) -> tuple:
        id_bytes, offsets = flatten_bytes(rows)
        if (offsets % 4).any():
            raise ValueError(f"{ids_col} must hold whole 32-bit ids")
        ids = np.minimum(id_bytes.view("<u4"), len(get_decode_table()) - 1)
        data, token_offsets = flatten_bytes(get_decode_table().take(ids))
        return (to_binary_array(data, token_offsets[offsets // 4]),)

    return with_batch_columns(
        df, [coalesce(ids_col, lit(b""))], decode, "decoded binary"
    )


class Encoder:
    """BPE encoder that splits texts into pre-tokens and runs SentencePiece on cache misses."""

    def __init__(self, model: bytes, pattern: str):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._ids = {
            piece: [token_id]
            for token_id, piece in enumerate(_list_pieces(self._processor))
        }
        self._split = regex.compile(pattern)
        if self._split.groups:
            raise ValueError("The split pattern must have no capturing groups")
        self._library_split = Split(Regex(pattern), "removed", invert=True)
        self._memo = EncodingCache(self._merge)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        split_texts = list(map(self._pre_tokens, texts))
        dict_array = pa.array(
            list(chain.from_iterable(split_texts)), pa.string()
        ).dictionary_encode()
        text_indices = np.repeat(np.arange(len(texts)), list(map(len, split_texts)))
        pre_tokens = TokenizedTexts(
            dict_array.dictionary,
            dict_array.indices.to_numpy(),
            text_indices,
            len(texts),
        )
        return concat_encodings(pre_tokens, self._memo).to_pylist()

    def _pre_tokens(self, text: str) -> list[str]:
        # Regex engines disagree on which recently added Unicode characters are letters. For those,
        # fall back to the slower ``tokenizers`` engine so that ids match the tokenizer libraries.
        version_dependent_chars = set("".join(_VERSION_DEPENDENT_CHARS.findall(text)))
        if any(unicodedata.category(char) == "Cn" for char in version_dependent_chars):
            return [
                pre_token for pre_token, _ in self._library_split.pre_tokenize_str(text)
            ]
        return self._split.findall(text, concurrent=False)

    def _merge(self, pre_tokens: list[str]) -> list[bytes]:
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        merged_ids = self._processor.encode(pieces, num_threads=1)
        # A pre-token in the vocabulary maps to a single id, even if no merge sequence produces it.
        token_ids = map(self._ids.get, pieces, merged_ids)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in token_ids]


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_LETTER)


def _list_pieces(processor: sentencepiece.SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.unk_id())))


def _build_decode_table(model: bytes) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
    pieces = _list_pieces(sentencepiece.SentencePieceProcessor(model_proto=model))
    tokens = [piece.translate(LETTER_TO_BYTE).encode("latin-1") for piece in pieces]
    return pa.array([*tokens, "\N{REPLACEMENT CHARACTER}".encode()], pa.binary())


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
