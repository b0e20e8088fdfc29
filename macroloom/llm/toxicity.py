"""Sentence-level toxicity scoring, trained on document labels by multiple-instance learning.

A sentence's toxicity is a logistic function of its term weights, and a document is toxic if any
of its sentences is (noisy-OR). Terms are words and word stems. Weights are sparse and
non-negative, so benign words cannot offset toxic ones. A sentence with no weighted terms scores
exactly zero, so length alone cannot make a text toxic. Longer texts do contain more ambiguous
words by chance, so the model learns a length correction that lowers their per-sentence prior.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, log, when

from macroloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    positions_in,
    sum_by_group,
)
from macroloom.llm.batches import (
    map_chunks,
    text_bytes,
    temp_column_name,
    with_batch_columns,
)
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
from macroloom.session import cached

# Prefix lengths, in bytes, used as word stems.
STEM_BYTES = (4, 5, 6, 8)

# Words are split on ASCII punctuation, and these Unicode marks are trimmed from both ends.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"

# Documents containing a term must have at least this multiple of the baseline odds of being toxic.
MIN_ODDS_RATIO = 2

# Likelihood-ratio (G-test) thresholds for a term's association with toxic labels. The first makes
# it a candidate; the second is significant even when testing a million terms.
MIN_EVIDENCE, SURE_EVIDENCE = 8.0, 28.0

# A term reaching SURE_EVIDENCE is high-confidence if at least this share of its documents is toxic.
HIGH_CONFIDENCE_SHARE = 0.9

# Prior log-odds that a sentence is toxic, and the assumed fraction of incorrect labels.
PRIOR, LABEL_NOISE = -6.0, 0.005

# L1 penalty for feature selection, and the log-likelihood gain required to keep a term that is not
# high-confidence. A single incorrect label cannot produce this much gain.
SPARSITY, MIN_GAIN = 0.7, 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected terms, and their weights.

    A sentence's prior odds are divided by the document's sentence count raised to ``dilution``.
    """

    terms: np.ndarray
    weights: np.ndarray
    dilution: float = 0.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    bound: SampleBound = SampleBound(),
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a model on a sample, capped by ``bound``, of documents labelled 1 (toxic) or 0 (clean).

    Null labels and ids are ignored, and documents with conflicting labels count as toxic. If either
    class is missing, as with empty input, the model scores every text as non-toxic.
    """
    with cached(
        sample_labelled_texts(docs, labels, label_col, bound, id_col, text_col)
    ) as sample:
        terms, is_confident = _select_candidate_terms(sample, max_terms)
        if not len(terms):
            return ToxicityModel(terms, np.zeros(0))
        schema = (
            "toxic boolean, n_sentences long, sentences array<int>, terms array<int>"
        )
        bags = map_chunks(sample, partial(_build_bags, terms=terms), schema).toArrow()
    weights, dilution = _fit_weights(_Bags(bags), is_confident)
    return ToxicityModel(terms[weights > 0], weights[weights > 0], dilution)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and an ``offending`` array of scored sentences.

    For texts with toxicity of at least 0.5, ``offending`` lists every sentence scoring at least
    half the text's maximum, with its byte offset. Each row is scored independently and in full, so
    duplicate rows get the same result. Null and empty texts score 0. Other columns pass through,
    unless they share a name with an output column.
    """
    schema = "toxicity double, offending array<struct<start: int, sentence: string, score: double>>"
    return with_batch_columns(
        docs, [text_bytes(text_col)], partial(_score, model=model), schema
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with toxicity below ``threshold``, leaving all columns unchanged."""
    score_col = temp_column_name("toxicity")
    scored = with_batch_columns(
        docs,
        [text_bytes(text_col)],
        lambda texts: _score(texts, model)[:1],
        f"{score_col} double",
    )
    return scored.filter(col(score_col) < threshold).drop(score_col)


def _sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into sentences after newlines and after ". ", "! " and "? ".

    Returns the sentences, their document indices and their byte offsets within each document.
    """
    data, offsets = flatten_bytes(texts)
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_end = data == ord("\n")
    is_end[1:] |= is_terminator[:-1] & (data[1:] == ord(" "))
    is_end[offsets[:-1][np.diff(offsets) > 0]] = False
    bounds = np.union1d(offsets, np.flatnonzero(is_end) + 1)
    doc_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    return to_binary_array(data, bounds), doc_idx, bounds[:-1] - offsets[doc_idx]


def _terms(texts: pa.Array) -> tuple[TokenizedTexts, list[np.ndarray]]:
    """Tokenize the texts and hash each distinct word, both whole and at each stem length."""
    words = split_words(translate_bytes(texts, WORD_BYTES), lower=True)
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, UNICODE_PUNCTUATION))
    return words, [
        hashes(normalized),
        *(mix64(affix_bytes(normalized, n) << 8 | n) for n in STEM_BYTES),
    ]


def _match_terms(
    sentences: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, term index) matches, ordered by sentence."""
    words, term_hashes = _terms(sentences)
    term_lookup = np.column_stack(
        [positions_in(terms, hashed) for hashed in term_hashes]
    )
    matched_words = np.flatnonzero((term_lookup >= 0).any(axis=1)[words.codes])
    term_idx = term_lookup[words.codes[matched_words]].ravel()
    sentence_idx = np.repeat(words.owners[matched_words], len(term_hashes))
    return count_pairs(sentence_idx[term_idx >= 0], term_idx[term_idx >= 0])[:2]


def _count_terms(texts: pa.Array, labels: pa.Array) -> tuple:
    words, term_hashes = _terms(texts)
    terms, codes = np.unique(np.column_stack(term_hashes), return_inverse=True)
    doc_idx, word_idx, _ = count_pairs(words.owners, words.codes)
    doc_idx, term_idx, _ = count_pairs(
        np.repeat(doc_idx, len(term_hashes)), codes[word_idx].ravel()
    )
    is_toxic = labels.to_numpy()[doc_idx] > 0
    counts = [
        sum_by_group(term_idx, mask, len(terms)) for mask in (is_toxic, ~is_toxic)
    ]
    return terms.view(np.int64), *counts


def _select_candidate_terms(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms most associated with toxic labels, and a high-confidence mask."""
    (toxic_rate,) = sample.agg(avg((col("label") > 0).cast("double"))).first()
    if not toxic_rate or toxic_rate == 1:
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = map_chunks(sample, _count_terms, "term long, toxic double, clean double")
    counts = counts.groupBy("term").sum("toxic", "clean").toDF("term", "toxic", "clean")
    total = counts.toxic + counts.clean

    def g_component(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (total * expected_rate))
        ).otherwise(0)

    g_statistic = g_component(counts.toxic, toxic_rate) + g_component(
        counts.clean, 1 - toxic_rate
    )
    meets_odds_ratio = (
        counts.toxic * (1 - toxic_rate) >= MIN_ODDS_RATIO * counts.clean * toxic_rate
    )
    candidates = counts.filter(meets_odds_ratio & (g_statistic >= MIN_EVIDENCE))
    top_terms = candidates.orderBy(g_statistic.desc(), "term").limit(max_terms)
    is_confident = (g_statistic >= SURE_EVIDENCE) & (
        counts.toxic >= HIGH_CONFIDENCE_SHARE * total
    )
    terms, confident_mask = (
        column.to_numpy() for column in top_terms.select("term", is_confident).toArrow()
    )
    order = np.argsort(terms.view(np.uint64))
    return terms.view(np.uint64)[order], confident_mask[order]


def _build_bags(texts: pa.Array, labels: pa.Array, terms: np.ndarray) -> tuple:
    sentences, doc_idx, starts = _sentences(texts)
    sentence_idx, term_idx = _match_terms(sentences, terms)
    offsets = np.searchsorted(doc_idx[sentence_idx], np.arange(len(texts) + 1))
    lists = [
        pa.LargeListArray.from_arrays(offsets, values)
        for values in (starts[sentence_idx], term_idx)
    ]
    return labels.to_numpy() > 0, np.bincount(doc_idx, minlength=len(texts)), *lists


def _hazards(priors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each sentence's negative log-probability of being clean, additive under noisy-OR."""
    return np.logaddexp(0, priors + weights) - np.logaddexp(0, priors)


class _Bags:
    """Labelled documents, reduced to the sentences that contain candidate terms.

    The likelihood's parameter vector holds one weight per term, followed by the dilution exponent.
    """

    def __init__(self, bags: pa.Table):
        self._toxic = bags["toxic"].to_numpy()
        self._terms = pc.list_flatten(bags["terms"]).to_numpy()
        doc_idx = np.repeat(
            np.arange(len(bags)), pc.list_value_length(bags["terms"]).to_numpy()
        )
        sentence_keys = doc_idx << 32 | pc.list_flatten(bags["sentences"]).to_numpy()
        sentence_keys, self._sentences = np.unique(sentence_keys, return_inverse=True)
        self._owners = sentence_keys >> 32
        self._log_sizes = np.log(bags["n_sentences"].to_numpy()[self._owners])

    def log_likelihood(self, parameters: np.ndarray) -> float:
        p_clean = self._forward(parameters)[2]
        return np.log(np.where(self._toxic, 1 - p_clean, p_clean)).sum()

    def fit(self, trainable: np.ndarray, cost: float) -> np.ndarray:
        """Maximise the log-likelihood over ``trainable`` parameters, with L1 penalty ``cost``."""

        def gradient(parameters: np.ndarray) -> np.ndarray:
            priors, weights, p_clean = self._forward(parameters)
            hazard_grad = (
                (p_clean - LABEL_NOISE) / np.where(self._toxic, p_clean - 1, p_clean)
            )[self._owners]
            sentence_grad = hazard_grad * sigmoid(priors + weights)
            grad = sum_by_group(
                self._terms, sentence_grad[self._sentences], len(trainable)
            )
            grad[-1] = (hazard_grad * sigmoid(priors) - sentence_grad) @ self._log_sizes
            return trainable * grad + cost

        return minimise_adam(
            gradient, np.zeros(len(trainable)), steps=250, rate=0.4, lowest=0
        )

    def _forward(
        self, parameters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sentence priors and weights, and each document's probability of a clean label."""
        priors = PRIOR - parameters[-1] * self._log_sizes
        weights = sum_by_group(self._sentences, parameters[self._terms], len(priors))
        p_nontoxic = np.exp(
            -sum_by_group(self._owners, _hazards(priors, weights), len(self._toxic))
        )
        return priors, weights, LABEL_NOISE + (1 - 2 * LABEL_NOISE) * p_nontoxic


def _fit_weights(bags: _Bags, is_confident: np.ndarray) -> tuple[np.ndarray, float]:
    """Select terms with an L1 fit, add the high-confidence terms, and refit without the penalty."""
    sparse = bags.fit(np.append(np.ones_like(is_confident), False), SPARSITY)
    for term in sorted(np.flatnonzero(sparse), key=sparse.__getitem__):
        ablated = np.where(np.arange(len(sparse)) == term, 0, sparse)
        if bags.log_likelihood(sparse) - bags.log_likelihood(ablated) < MIN_GAIN:
            sparse = ablated
    parameters = bags.fit((sparse > 0) | np.append(is_confident, True), cost=0)
    return parameters[:-1], float(parameters[-1])


def _score(texts: pa.Array, model: ToxicityModel) -> tuple:
    sentences, doc_idx, starts = _sentences(texts)
    sentence_idx, term_idx = _match_terms(sentences, model.terms)
    priors = PRIOR - model.dilution * np.log(np.bincount(doc_idx)[doc_idx])
    hazards = _hazards(
        priors, sum_by_group(sentence_idx, model.weights[term_idx], len(sentences))
    )
    scores = -np.expm1(-hazards)
    toxicity = 0 - np.expm1(-sum_by_group(doc_idx, hazards, len(texts)))

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_idx, scores)
    flagged = np.flatnonzero(
        (toxicity[doc_idx] >= 0.5) & (2 * scores >= max_scores[doc_idx])
    )
    fields = [
        starts[flagged],
        sentences.take(flagged).view(pa.string()),
        scores[flagged],
    ]
    offending = pa.StructArray.from_arrays(fields, ["start", "sentence", "score"])
    offsets = np.searchsorted(doc_idx[flagged], np.arange(len(texts) + 1))
    return toxicity, pa.LargeListArray.from_arrays(offsets, offending)
