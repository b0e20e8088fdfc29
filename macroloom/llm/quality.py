"""Document quality scoring with cumulative-link ordinal regression on ratings (McCullagh, 1980).

A linear model over hashed text features gives each document a latent score, and ordered thresholds
map that score to grades: P(grade >= g) = sigmoid(score - threshold of g). This yields an expected
grade for ranking, and the probability of reaching a given grade for filtering.

The features are a text's words, word shapes, n-gram repetition ratios and length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from macroloom.llm.arrays import GOLDEN_GAMMA, mix64, is_run_start, sum_by_group
from macroloom.llm.batches import map_chunks, text_bytes, with_batch_columns
from macroloom.llm.training import (
    SampleBound,
    minimise_adam,
    sample_labelled_texts,
    sigmoid,
)
from macroloom.llm.words import (
    TokenizedTexts,
    affix_bytes,
    hashes,
    split_words,
    count_pairs,
    translate_bytes,
)

N_FEATURES = 2**18

# Word shapes map ASCII uppercase to A, digits to 0 and other letters to a. Punctuation is kept.
SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

# Word n-gram sizes used to measure repetition, and the number of bins for the repetition ratio.
PHRASE_WORDS, REPETITION_STEPS = (1, 3), 10

# L2 regularisation strength, relative to the log-likelihood.
SHRINKAGE = 0.2


@dataclass(frozen=True)
class QualityModel:
    """Ascending ``grades``, the ``thresholds`` between them, and a weight for each feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "grade",
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    bound: SampleBound = SampleBound(max_rows=10_000, max_bytes=24 * 2**20),
) -> QualityModel:
    """Fit a model on a sample, capped by ``bound``, of documents with a numeric grade in ``ratings``.

    Null grades and ids are ignored, and a document with multiple ratings uses its highest grade.
    If there is only one distinct grade, the model always predicts it. If there are none, as with
    empty tables, all predictions are null.
    """
    sample_df = sample_labelled_texts(docs, ratings, grade_col, bound, id_col, text_col)
    schema = "grade double, features array<int>, values array<float>"
    rows = map_chunks(sample_df, _feature_rows, schema).toArrow()
    grades, levels = np.unique(rows["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(N_FEATURES, np.float32))
    thresholds, weights = _maximise_likelihood(rows, levels, len(grades) - 1)
    return QualityModel(grades, thresholds, weights.astype(np.float32))


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, text_col: str = "text"
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    Each row is scored independently on its full text, so duplicate rows get identical scores. A
    null text is treated as empty and scored on length alone. Other columns pass through, unless
    their names collide with the two output columns.
    """
    score_batch = partial(_score, model=model, min_grade=min_grade)
    schema = "expected_grade double, tail_probability double"
    return with_batch_columns(docs, [text_bytes(text_col)], score_batch, schema)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in COO format: text indices, feature indices and values."""
    words = split_words(texts)
    n_words = words.per_text()
    word_hashes = hashes(words.vocabulary)
    word_shapes = translate_bytes(words.vocabulary, SHAPES)
    shape_keys = affix_bytes(word_shapes, 2) << 16 | affix_bytes(word_shapes, -2)

    feature_groups = []
    for group_id, keys in enumerate([word_hashes, shape_keys]):
        text_indices, features, counts = count_pairs(
            words.owners, _hash_features(group_id, keys)[words.codes]
        )
        feature_groups.append(
            (text_indices, features, np.sqrt(counts / n_words[text_indices]))
        )
    for ngram_size in PHRASE_WORDS:
        repeat_ratio = _count_repeated_ngrams(
            words, word_hashes, ngram_size
        ) / np.maximum(n_words, 1)
        text_indices, bins = np.nonzero(
            repeat_ratio[:, None] * REPETITION_STEPS > np.arange(REPETITION_STEPS)
        )
        feature_groups.append(
            (
                text_indices,
                _hash_features(len(feature_groups), bins),
                np.full(len(text_indices), 0.5),
            )
        )
    length_features = _hash_features(len(feature_groups), np.log2(1 + n_words))
    feature_groups.append((np.arange(len(texts)), length_features, np.ones(len(texts))))
    return tuple(map(np.concatenate, zip(*feature_groups)))


def _hash_features(group_id: int, keys: np.ndarray) -> np.ndarray:
    return (mix64(keys.astype(np.uint64) << 3 | group_id) % N_FEATURES).astype(np.int64)


def _count_repeated_ngrams(
    words: TokenizedTexts, word_hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    n_ngrams = max(len(words.codes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = (
            ngram_hashes + word_hashes[words.codes[offset : offset + n_ngrams]]
        ) * GOLDEN_GAMMA
    text_indices = words.owners[:n_ngrams]
    in_same_text = text_indices == words.owners[ngram_size - 1 :]
    sorted_keys = np.sort(
        (text_indices << 32 | (ngram_hashes >> 32).view(np.int64))[in_same_text]
    )
    return np.bincount(
        sorted_keys[~is_run_start(sorted_keys)] >> 32, minlength=words.n_texts
    )


def _feature_rows(texts: pa.Array, grades: pa.Array) -> tuple:
    text_indices, features, values = _extract_features(texts)
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(texts) + 1))
    columns = (features[order], values[order].astype(np.float32))
    return grades, *(
        pa.LargeListArray.from_arrays(offsets, column) for column in columns
    )


def _maximise_likelihood(
    rows: pa.Table, levels: np.ndarray, n_thresholds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the thresholds (parameterised as the first threshold and log gaps) and the weights."""
    lengths = pc.list_value_length(rows["features"]).to_numpy()
    row_starts = np.cumsum(lengths) - lengths
    features = pc.list_flatten(rows["features"]).to_numpy().astype(np.int64)
    values = pc.list_flatten(rows["values"]).to_numpy()

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        increments = np.append(parameters[0], np.exp(parameters[1:n_thresholds]))
        return np.cumsum(increments), parameters[n_thresholds:]

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        thresholds, weights = unpack_parameters(parameters)
        latent_scores = np.add.reduceat(weights[features] * values, row_starts)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_at_least, p_above = (
            sigmoid(latent_scores - cutpoints[levels + offset]) for offset in (0, 1)
        )
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        cutpoint_grad = sum_by_group(
            levels, p_at_least * (1 - p_at_least) / likelihood, len(cutpoints)
        )
        cutpoint_grad -= sum_by_group(
            levels + 1, p_above * (1 - p_above) / likelihood, len(cutpoints)
        )
        increment_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        weight_grad_terms = np.repeat(p_at_least + p_above - 1, lengths) * values
        return np.append(
            increment_grad,
            sum_by_group(features, weight_grad_terms, N_FEATURES) + SHRINKAGE * weights,
        )

    return unpack_parameters(
        minimise_adam(
            compute_gradient, np.zeros(n_thresholds + N_FEATURES), steps=200, rate=0.2
        )
    )


def _score(texts: pa.Array, model: QualityModel, min_grade: float) -> tuple:
    if not len(model.grades):
        return [None] * len(texts), [None] * len(texts)
    text_indices, features, values = _extract_features(texts)
    latent_scores = sum_by_group(
        text_indices, model.weights[features] * values, len(texts)
    )
    p_at_least = sigmoid(
        latent_scores[:, None] - np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    )
    expected_grades = (p_at_least[:, :-1] * np.diff(model.grades, prepend=0)).sum(
        axis=1
    )
    return expected_grades, p_at_least[:, np.searchsorted(model.grades, min_grade)]
