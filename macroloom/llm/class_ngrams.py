"""A class-based bigram language model (Brown et al., 1992) for scoring text by perplexity.

P(word | previous word) = P(class | previous class) * P(word | class). Classes come from exchange
clustering (Kneser and Ney, 1993), which moves each word to the class that maximizes the corpus
likelihood. Each training word is reassigned individually by its contexts; see ``word_exchange``.

Classes are initialized by clustering a small table of *units*. Each frequent word is its own unit,
and the rest are bucketed into units by their two-byte suffix, which also gives unseen words a class.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end marker appended per text.
Words are identified by a 64-bit hash. The full word counts stay in a DataFrame: tasks receive a
bounded table of common words, and the rest are looked up with a join, which then has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
)

from macroloom.llm.arrays import mix64, positions_in, sum_by_group
from macroloom.llm.batches import count_cells, map_chunks, text_bytes
from macroloom.llm.scratch import ScratchSpace
from macroloom.llm.word_exchange import (
    count_bigrams,
    exchange_words,
    packed,
    decompress_ints,
)
from macroloom.llm.words import TokenizedTexts, affix_bytes, hashes, split_words
from macroloom.session import checkpointed

# Unit 0 and class 0 are the end marker, which also precedes each text. Suffix units come next.
END, N_ENDINGS = 0, 511

# At most this many words, with their counts and units, are sent to every task.
MAX_COMMON_WORDS = 2**19

# Additive smoothing applied to every class transition count and word count.
SMOOTHING = 0.5

# Clustering stops once a pass improves the log-likelihood per token by less than this.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class CommonWords:
    """Lookup table of words seen at least ``min_count`` times, sorted by hash."""

    min_count: int
    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    numbers: np.ndarray

    def units_of(self, words: TokenizedTexts) -> np.ndarray:
        """Return the unit of each distinct word, falling back to the suffix unit for rare words."""
        indices = positions_in(self.hashes, hashes(words.vocabulary).view(np.int64))
        units = _suffix_units(words)
        units[indices >= 0] = self.units[indices[indices >= 0]]
        return units


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted class bigram model. ``n_tokens`` and ``n_distinct`` include the end marker.

    ``steps[a, b]`` is log10(P(class b | class a) / smoothed token count of b). Adding the log10 of
    a word's smoothed count gives its log probability. ``word_classes`` is indexed by the ``number``
    column of ``word_counts``; ``unit_classes`` is used only for unseen words.
    """

    word_counts: DataFrame
    common: CommonWords
    word_classes: np.ndarray
    unit_classes: np.ndarray
    steps: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_class_bigrams(
    docs: DataFrame,
    text_col: str = "text",
    *,
    n_classes: int = 48,
    n_word_units: int = 1024,
    max_common_words: int = MAX_COMMON_WORDS,
) -> ClassBigramModel:
    """Fit on the full texts of ``docs``, using ``n_classes`` classes plus one for the end marker.

    Null texts are treated as empty, and duplicate rows are all counted. Frequency ties go to the
    smaller hash, and class ties to the current class. Empty input gives uniform class probabilities.
    ``max_common_words`` bounds memory; word counts are exact regardless of its value.
    The top ``n_word_units`` words get their own units in the initial clustering.
    """
    texts = docs.select(text_bytes(text_col).alias("data"))
    partial_counts = map_chunks(texts, _count_words, "word long, ending int, n long")
    with ScratchSpace(docs.sparkSession) as scratch:
        totals = partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
        word_counts = _assign_word_ids(totals, scratch)
        common, n_words = _collect_common_words(
            word_counts, n_word_units, max_common_words
        )
        n_units = 1 + N_ENDINGS + n_word_units

        def encode_unit_bigrams(chunk: pa.Array) -> np.ndarray:
            words = split_words(chunk, lower=True)
            units = _add_end_markers(words, common.units_of(words))
            return units[:-1] * n_units + units[1:]

        def lookup_word_ids(
            sequence: pa.Scalar, suffixes: pa.Scalar, matches: pa.Scalar
        ) -> np.ndarray:
            return _lookup_token_fields(
                sequence, suffixes, matches, number=np.append(END, common.numbers)
            )[0]

        unit_bigrams = count_cells(texts, encode_unit_bigrams, n_units**2).reshape(
            n_units, n_units
        )
        n_texts = int(unit_bigrams[:, END].sum())
        n_tokens = int(unit_bigrams.sum())
        unit_classes = exchange_clustering(unit_bigrams.astype(float), n_classes)
        unit_classes = unit_classes.astype(np.min_scalar_type(n_classes))
        initial_classes = _initial_word_classes(
            word_counts, common, unit_classes, n_words
        )
        sequences = _build_token_sequences(texts, word_counts, common)
        bigrams = count_bigrams(
            sequences, lookup_word_ids, 1 + n_words, n_tokens, scratch
        )
        classes, transitions = exchange_words(
            bigrams, initial_classes, n_classes, TOLERANCE
        )

    class_sizes = np.bincount(classes[1:], minlength=n_classes + 1)
    in_use = (class_sizes > 0) | np.isin(np.arange(n_classes + 1), unit_classes)
    smoothed = transitions + SMOOTHING * in_use
    # Each class reserves one pseudocount for all its unseen words or, in class 0, the end marker.
    emission_totals = transitions.sum(axis=0) + SMOOTHING * (class_sizes + 1)
    probs = smoothed / smoothed.sum(axis=1, keepdims=True) / emission_totals
    log_probs = np.log10(probs, out=np.full_like(probs, -np.inf), where=probs > 0)
    corpus_stats = n_texts, n_tokens, n_words + (n_texts > 0)
    return ClassBigramModel(
        word_counts, common, classes, unit_classes, log_probs, *corpus_stats
    )


def score_texts(
    docs: DataFrame,
    model: ClassBigramModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, two scores and ``perplexity``.

    ``score`` is the log10 probability of the full text, and ``unigram_score`` is the same under an
    add-one smoothed unigram baseline. Known tokens are those seen in training. A null or empty
    text is scored as just its end marker. Ids may be null or duplicated; other columns are ignored.
    """
    score_chunk = partial(
        _score_token_sequences,
        numbers=np.append(END, model.common.numbers),
        counts=np.append(model.n_texts, model.common.counts),
        word_classes=model.word_classes,
        unit_classes=model.unit_classes,
        steps=model.steps,
    )
    texts = docs.select(text_bytes(text_col), docs[id_col]).toDF("data", "id")
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, "
        "unigram double, score double"
    )
    scores = map_chunks(
        _build_token_sequences(texts, model.word_counts, model.common),
        score_chunk,
        schema,
    )
    log_normalizer = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return scores.select(
        scores.id.alias(id_col),
        "n_tokens",
        "n_known",
        (scores.unigram - scores.n_tokens * log_normalizer).alias("unigram_score"),
        "score",
        F.pow(10, -scores.score / scores.n_tokens).alias("perplexity"),
    )


def exchange_clustering(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign each unit of a bigram matrix a class from 1 to ``n_classes``; unit 0 keeps class 0."""
    frequencies = bigrams.sum(axis=1)
    order = 1 + np.argsort(-frequencies[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[order] = 1 + np.arange(len(order)) % n_classes
    one_hot = np.eye(n_classes + 1)[classes]
    transitions = one_hot.T @ bigrams @ one_hot

    total_gain = np.inf
    while total_gain > TOLERANCE * frequencies.sum():
        total_gain = 0.0
        for unit in order[frequencies[order] > 0]:
            current_class = classes[unit]
            self_count = bigrams[unit, unit]
            after = sum_by_group(classes, bigrams[unit], len(transitions))
            before = sum_by_group(classes, bigrams[:, unit], len(transitions))
            after[current_class] -= self_count
            before[current_class] -= self_count
            _add_unit(transitions, current_class, -after, -before, -self_count)
            gains = _compute_assignment_gains(transitions, after, before, self_count)
            best_class = 1 + gains[1:].argmax()
            if gains[best_class] > gains[current_class]:
                total_gain += gains[best_class] - gains[current_class]
                classes[unit] = best_class
            _add_unit(transitions, classes[unit], after, before, self_count)
    return classes


def _add_unit(
    transitions: np.ndarray,
    class_id: int,
    after: np.ndarray,
    before: np.ndarray,
    self_count: float,
) -> None:
    transitions[class_id] += after
    transitions[:, class_id] += before
    transitions[class_id, class_id] += self_count


def _compute_assignment_gains(
    transitions: np.ndarray, after: np.ndarray, before: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned unit to each class.

    ``after`` and ``before`` count its neighbours by class; ``self_count`` counts self-transitions.
    """

    def n_log_n(counts: np.ndarray) -> np.ndarray:
        return counts * np.log(np.maximum(counts, 1))

    baseline = n_log_n(transitions)
    deltas = (
        n_log_n(transitions + after)
        + n_log_n(transitions.T + before)
        - baseline
        - baseline.T
    )
    diagonal_deltas = (
        n_log_n(transitions.diagonal() + after + before + self_count)
        - baseline.diagonal()
    )
    np.fill_diagonal(deltas, diagonal_deltas)
    totals = transitions.sum(axis=1) + before
    return deltas.sum(axis=1) - 2 * (
        n_log_n(totals + after.sum() + self_count) - n_log_n(totals)
    )


def _suffix_units(words: TokenizedTexts) -> np.ndarray:
    return 1 + (mix64(affix_bytes(words.vocabulary, -2)) % N_ENDINGS).astype(np.int64)


def _count_words(texts: pa.Array) -> tuple:
    words = split_words(texts, lower=True)
    counts = words.per_word()
    seen = counts > 0
    return (
        hashes(words.vocabulary).view(np.int64)[seen],
        _suffix_units(words)[seen],
        counts[seen],
    )


def _assign_word_ids(word_counts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Materialize the word counts and add ``number``, a consecutive 1-based id in hash order."""
    sorted_df = word_counts.orderBy("word").withColumn(
        "serial", monotonically_increasing_id()
    )
    materialized = scratch.result(sorted_df)
    # monotonically_increasing_id stores the partition id above the lowest 33 bits.
    partition_id = shiftright("serial", 33).cast("int")
    row_index = col("serial") % 2**33
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = np.cumsum([1, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))])
    return materialized.withColumn(
        "number", lit(offsets)[partition_id] + row_index
    ).drop("serial")


def _collect_common_words(
    word_counts: DataFrame, n_word_units: int, limit: int
) -> tuple[CommonWords, int]:
    """Collect at most ``limit`` of the most frequent words; also return the vocabulary size."""
    histogram = word_counts.groupBy(length(F.bin("n"))).count().toArrow()
    bit_lengths, n_words = (column.to_numpy() for column in histogram.columns)
    tail_counts = n_words.sum() - np.cumsum(sum_by_group(bit_lengths, n_words, 64))
    min_count = 2 ** int(np.argmax(tail_counts <= limit))

    table = word_counts.filter(col("n") >= min_count).toArrow().sort_by("word")
    word_hashes, units, counts, word_ids = (
        column.to_numpy().astype(np.int64) for column in table.columns
    )
    top_indices = np.argsort(-counts, kind="stable")[:n_word_units]
    units[top_indices] = 1 + N_ENDINGS + np.arange(len(top_indices))
    return CommonWords(min_count, word_hashes, counts, units, word_ids), int(
        n_words.sum()
    )


def _initial_word_classes(
    word_counts: DataFrame, common: CommonWords, unit_classes: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the class of each word's unit, indexed by word id."""

    def classify_by_suffix(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_ids, suffixes = (
                column.to_numpy() for column in batch.sort_by("number").columns
            )
            id_deltas = np.diff(word_ids, prepend=0)
            batch_classes = unit_classes[suffixes]
            yield pa.record_batch(
                {"steps": [packed(id_deltas)], "classes": [packed(batch_classes)]}
            )

    classes = np.zeros(1 + n_words, unit_classes.dtype)
    suffixes = word_counts.select("number", "ending")
    for id_deltas, batch_classes in suffixes.mapInArrow(
        classify_by_suffix, "steps binary, classes binary"
    ).collect():
        classes[np.cumsum(decompress_ints(id_deltas))] = decompress_ints(batch_classes)
    classes[common.numbers] = unit_classes[common.units]
    return classes


def _add_end_markers(words: TokenizedTexts, values: np.ndarray) -> np.ndarray:
    """Map each token to its value, adding an end marker at the start and after every text."""
    sequence = np.full(1 + len(words.codes) + words.n_texts, END)
    sequence[1 + np.arange(len(words.codes)) + words.owners] = values[words.codes]
    return sequence


def _build_token_sequences(
    texts: DataFrame, word_counts: DataFrame, common: CommonWords
) -> DataFrame:
    """Encode each chunk of ``texts`` as one row, collecting the other columns into arrays.

    ``path`` holds each token's index into a vocabulary of the end marker, the common words and the
    chunk's rare words. ``endings`` holds the suffix units of the rare words, and ``found`` holds
    the ids and counts of those seen in training.
    """
    common_hashes = common.hashes
    extra_fields = texts.schema.fields[1:]

    def encode(chunk: pa.Array, *columns: pa.Array) -> tuple:
        words = split_words(chunk, lower=True)
        word_hashes = hashes(words.vocabulary).view(np.int64)
        indices = positions_in(common_hashes, word_hashes)
        is_rare = indices < 0
        indices[is_rare] = len(common_hashes) + np.arange(is_rare.sum())
        sequence = _add_end_markers(words, 1 + indices)
        suffixes = _suffix_units(words)[is_rare]
        lists = (
            pa.ListArray.from_arrays([0, len(x)], x)
            for x in (pa.array(word_hashes[is_rare]), *columns)
        )
        return [packed(sequence)], [packed(suffixes)], *lists

    schema = "path binary, endings binary, rare array<long>"
    schema += "".join(
        f", {field.name} array<{field.dataType.simpleString()}>"
        for field in extra_fields
    )
    chunks = map_chunks(texts, encode, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    chunks = checkpointed(chunks)
    rare_words = chunks.select("row", posexplode("rare").alias("place", "word"))
    known_words = rare_words.join(
        word_counts.filter(col("n") < common.min_count), "word"
    )
    matches = known_words.groupBy("row").agg(
        collect_list(struct("place", "number", "n")).alias("found")
    )
    joined = chunks.join(matches, "row", "left")
    return joined.select(
        "path", "endings", "found", *(field.name for field in extra_fields)
    )


def _lookup_token_fields(
    sequence: pa.Scalar,
    suffixes: pa.Scalar,
    matches: pa.Scalar,
    **common_fields: np.ndarray,
) -> list[np.ndarray]:
    """Return each field's per-token values (0 for unseen words), then the units of rare tokens.

    ``common_fields`` maps each field name to its values for the end marker and the common words.
    """
    indices = decompress_ints(sequence.as_py())
    units = decompress_ints(suffixes.as_py())
    results = []
    for name, values in common_fields.items():
        rare_values = np.zeros(len(units), np.int64)
        if matches.is_valid:
            rare_values[matches.values.field("place").to_numpy()] = (
                matches.values.field(name).to_numpy()
            )
        results.append(np.append(values, rare_values)[indices])
    return [*results, np.append(np.zeros_like(values), units)[indices]]


def _score_token_sequences(
    *columns: pa.Array,
    numbers: np.ndarray,
    counts: np.ndarray,
    word_classes: np.ndarray,
    unit_classes: np.ndarray,
    steps: np.ndarray,
) -> tuple:
    *sequence_columns, ids = columns
    chunk_totals = []
    for row in zip(*sequence_columns):
        word_ids, freqs, units = _lookup_token_fields(*row, number=numbers, n=counts)
        classes = np.where(freqs > 0, word_classes[word_ids], unit_classes[units])
        text_starts, freqs = np.flatnonzero(classes[:-1] == END), freqs[1:]
        log_probs = steps[classes[:-1], classes[1:]] + np.log10(freqs + SMOOTHING)
        token_metrics = (
            np.ones_like(freqs),
            np.sign(freqs),
            np.log10(freqs + 1),
            log_probs,
        )
        chunk_totals.append(
            [np.add.reduceat(metric, text_starts) for metric in token_metrics]
        )
    return ids.flatten(), *map(np.concatenate, zip(*chunk_totals))
