"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed word vector is projected to a few dimensions, and its Hilbert curve index
in that space is used as the sort key. The documents' tokens are concatenated in that order and
split every ``sequence_length`` tokens, so only the last sequence needs padding.

The cumulative token count is never computed in a single task. The curve is range-partitioned by
quantile, each range is sorted and summed independently, and only range totals reach the driver.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from functools import partial
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    collect_list,
    concat,
    expr,
    lit,
    repeat,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from macroloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sum_by_group,
)
from macroloom.llm.batches import map_chunks, per_worker, text_bytes
from macroloom.llm.merges import BpeMerges
from macroloom.llm.words import (
    EncodingCache,
    TokenizedTexts,
    byte_lengths,
    concat_encodings,
    split_words,
    count_pairs,
)
from macroloom.session import checkpointed, get_shuffle_partitions

# The Hilbert curve covers a grid of N_DIMENSIONS axes, with 2**GRID_BITS cells per axis.
N_DIMENSIONS, GRID_BITS = 4, 9

# Hash bits used to salt the sort key within a cell, so that duplicates can span several ranges.
SALT_BITS = 16

RANGES_PER_PARTITION = 8

# Plain (fast path) words are short: Latin, Greek or Cyrillic letters, then optional punctuation.
_PLAIN_BYTES = 64
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PUNCTUATION = ".,;:!?)*%$#&"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    sequence_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    by_word: bool = False,
) -> DataFrame:
    """Pack documents and return one row per piece, the part of a document within one sequence.

    Each document is encoded with the ``tokenizers`` file and terminated with ``separator_id``,
    giving ``doc_tokens`` tokens in total. A piece stores ``length`` tokens from index ``start`` as
    little-endian 32-bit ``ids``, and is located at ``offset`` in sequence ``sequence_id``.
    ``curve_key`` is the document's Hilbert index. ``by_word`` encodes each distinct word once,
    which is several times faster and is correct for tokenizers that discard whitespace.

    A null or empty text yields only the separator, and a long text spans multiple sequences. Rows
    with null or duplicate ids are also packed. Ties on the curve are broken by a hash of id and
    text, so the layout does not depend on partitioning. Other columns are ignored, and empty input
    produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    vocab_size = _get_vocab_size(docs.sparkSession, tokenizer_json)
    # Store token ids in 16 bits, if they fit, until documents are split into pieces.
    id_type = "H" if max(vocab_size, separator_id + 1) <= 2**16 else "I"
    get_encoder = per_worker(
        docs.sparkSession, _Encoder, tokenizer_json, id_type, separator_id, by_word
    )

    def encode_chunk(texts: pa.Array, keys: pa.Array, salts: pa.Array) -> tuple:
        words = split_words(texts)
        return (
            keys,
            salts,
            hilbert_keys(_project_to_grid(words)),
            *get_encoder().encode(texts, words),
        )

    texts_df = docs.select(
        text_bytes(text_col), docs[id_col], xxhash64(id_col, text_col)
    )
    texts_df = texts_df.toDF("data", "id", "salt")
    id_field = f"id {texts_df.schema['id'].dataType.simpleString()}"
    schema = f"{id_field}, salt long, curve_key long, ids binary, doc_tokens long"
    positioned_df = _add_token_offsets(
        checkpointed(map_chunks(texts_df, encode_chunk, schema))
    )

    split_chunk = partial(
        _split_at_sequence_boundaries, id_type=id_type, sequence_length=sequence_length
    )
    schema = (
        f"{id_field}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, curve_key long"
    )
    pieces = map_chunks(
        positioned_df.select("ids", "id", "position", "curve_key"), split_chunk, schema
    )
    return pieces.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids`` and ``boundaries`` (piece offsets).

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - sequences.n_tokens
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = aggregate(sequences.parts.ids, lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "n_tokens",
        sequences.parts.offset.alias("boundaries"),
    )


def hilbert_keys(cells: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Return the Hilbert curve index for each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level & 1).astype(bool)
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
    # Interleaved level by level, the bits now form the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _get_vocab_size(spark: SparkSession, tokenizer_json: str) -> int:
    """Compute the vocabulary size in a task, as a process that loads a tokenizer retains its memory."""

    def compute_vocab_size(_: pa.Array) -> tuple:
        return (
            [
                max(tokenizers.Tokenizer.from_str(tokenizer_json).get_vocab().values())
                + 1
            ],
        )

    single_row_df = spark.range(1, numPartitions=1).select(lit(b""))
    return (
        map_chunks(single_row_df, compute_vocab_size, "n_ids long").collect()[0].n_ids
    )


def _project_to_grid(words: TokenizedTexts) -> np.ndarray:
    """Project each text's unit vector of square-root word counts to a grid cell, using hashed signs."""
    text_indices, codes, counts = count_pairs(words.owners, words.codes)
    weights = np.sqrt(counts)
    word_hashes = words.vocabulary_hashes
    signs = [
        1 - 2.0 * (word_hashes >> dimension & 1) for dimension in range(N_DIMENSIONS)
    ]
    sums = np.column_stack(
        [sum_by_group(text_indices, s[codes] * weights, words.n_texts) for s in signs]
    )
    projected = sums / np.sqrt(np.maximum(words.per_text(), 1))[:, None]
    # The coordinates are roughly standard normal, so an approximate CDF spreads them uniformly.
    uniform = (1 + np.tanh(0.85 * projected)) / 2
    return np.minimum(uniform * 2**GRID_BITS, 2**GRID_BITS - 1).astype(np.int64)


def _add_token_offsets(docs: DataFrame) -> DataFrame:
    """Add ``position``, the total token count of all preceding documents in curve order."""
    spark = docs.sparkSession
    sort_key = shiftleft("curve_key", SALT_BITS) + shiftrightunsigned(
        "salt", 64 - SALT_BITS
    )
    docs = docs.withColumn("place", sort_key.cast("double"))
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(spark)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    bounds = sorted({0.0, *docs.approxQuantile("place", probabilities, 0.1 / n_ranges)})
    splits = [-np.inf, *bounds, np.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="place", outputCol="range"
    ).transform(docs)

    totals = (
        bucketed_df.groupBy("range")
        .agg(F.sum("doc_tokens").alias("n"))
        .toArrow()
        .sort_by("range")
    )
    range_offsets = pa.table(
        {"range": totals["range"], "earlier": lengths_to_offsets(totals["n"])[:-1]}
    )
    range_window = Window.partitionBy("range").orderBy("place", "salt", "id")
    running_total = F.sum("doc_tokens").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumn("running", running_total)
        .join(broadcast(spark.createDataFrame(range_offsets)), "range")
        .withColumn("position", expr("earlier + running - doc_tokens"))
    )


def _split_at_sequence_boundaries(
    ids: pa.Array,
    keys: pa.Array,
    positions: pa.Array,
    curve_keys: pa.Array,
    id_type: str,
    sequence_length: int,
) -> tuple:
    packed, offsets = flatten_bytes(ids)
    tokens = packed.view(id_type)
    doc_starts = positions.to_numpy()
    doc_lengths = np.diff(offsets) // tokens.itemsize
    first_sequence_ids = doc_starts // sequence_length
    n_pieces = (
        (doc_starts + doc_lengths - 1) // sequence_length - first_sequence_ids + 1
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    sequence_ids = concat_ranges(first_sequence_ids, n_pieces)
    starts = np.maximum(sequence_ids * sequence_length, doc_starts[doc_indices])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_length,
            (doc_starts + doc_lengths)[doc_indices],
        )
        - starts
    )
    return (
        keys.take(doc_indices),
        starts - doc_starts[doc_indices],
        lengths,
        to_binary_array(tokens.astype("<u4"), 4 * lengths_to_offsets(lengths)),
        doc_lengths[doc_indices],
        sequence_ids,
        starts % sequence_length,
        curve_keys.take(doc_indices),
    )


class _Encoder:
    """Encodes texts as packed token ids terminated by the separator."""

    def __init__(
        self, tokenizer_json: str, id_type: str, separator_id: int, by_word: bool
    ):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._separator = array(id_type, [separator_id]).tobytes()
        self._memo = None
        if by_word:
            self._memo = EncodingCache(
                self._packed_words if self._find_shortcut() else self._packed_ids
            )

    def encode(
        self, texts: pa.Array, words: TokenizedTexts
    ) -> tuple[pa.Array, pa.Array]:
        """Return the packed token ids and token count of each text."""
        if self._memo:
            ids = concat_encodings(words, self._memo)
        else:
            ids = pa.array(
                self._packed_ids(texts.view(pa.string()).to_pylist()), pa.binary()
            )
        ids = pc.binary_join_element_wise(ids, self._separator, b"")
        return ids, pc.divide(pc.binary_length(ids), len(self._separator))

    def _find_shortcut(self) -> bool:
        """Set up the ``_packed_words`` fast path and return whether it matches the tokenizer.

        The fast path supports tokenizers that lowercase and split punctuation from letters.
        Individual letters that the tokenizer handles differently fall back to the tokenizer.
        """
        model = json.loads(self._tokenizer.to_str())["model"]
        if not BpeMerges.is_plain(model):
            return False

        def matches_tokenizer(samples: list[str]) -> list[bool]:
            expected = pa.array(self._packed_ids(samples), pa.binary())
            return pc.equal(self._packed_words(samples), expected).to_pylist()

        self._merges, self._letters = BpeMerges(model), "".join(_LETTERS)
        is_supported = matches_tokenizer(
            [f"{letter}a{letter}{letter}" for letter in _LETTERS]
        )
        self._letters = "".join(compress(_LETTERS, is_supported))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        samples = [
            *added_tokens,
            *(
                string.ascii_letters + suffix
                for suffix in (*_PUNCTUATION, _PUNCTUATION, "")
            ),
        ]
        return set(string.ascii_letters) <= set(self._letters) and all(
            matches_tokenizer(samples)
        )

    def _packed_words(self, words: list[str]) -> pa.Array:
        """Encode words, batch-merging plain ones to skip the tokenizer's expensive preprocessing."""
        strings = pa.array(words, pa.string())
        stems = pc.ascii_rtrim(strings, _PUNCTUATION)
        is_letters = pc.match_substring_regex(stems, f"^[{self._letters}]+$")
        is_plain = is_letters.to_numpy(zero_copy_only=False) & (
            byte_lengths(stems) <= _PLAIN_BYTES
        )
        plain_rows = np.flatnonzero(is_plain)
        fallback_rows = np.flatnonzero(~is_plain)

        ids, id_offsets = self._merges.apply(pc.utf8_lower(stems.take(plain_rows)))
        stem_ids = to_binary_array(
            ids.astype(self._id_type), len(self._separator) * id_offsets
        )
        data, offsets = flatten_bytes(strings)
        n_punct = (np.diff(offsets) - byte_lengths(stems))[plain_rows]
        punct = to_binary_array(
            data[concat_ranges(offsets[plain_rows + 1] - n_punct, n_punct)],
            lengths_to_offsets(n_punct),
        )
        punct = punct.view(pa.string()).dictionary_encode()
        punct_ids = pa.array(
            self._packed_ids(punct.dictionary.to_pylist()), pa.binary()
        )
        parts = [
            pc.binary_join_element_wise(stem_ids, punct_ids.take(punct.indices), b""),
            pa.array(self._packed_ids([words[i] for i in fallback_rows]), pa.binary()),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([plain_rows, fallback_rows]))
        )

    def _packed_ids(self, texts: list[str]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            array(self._id_type, encoding.ids).tobytes()
            for start in range(0, len(texts), 128)
            for encoding in encode(texts[start : start + 128])
        ]
