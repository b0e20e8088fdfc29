"""Tests for the class-based bigram model, using direct counts as the reference."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from macroloom.llm import class_ngrams, jobs, word_exchange
from macroloom.llm.class_ngrams import (
    exchange_clustering,
    fit_class_bigrams,
    score_texts,
)
from macroloom.llm.words import hashes
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    prose,
    read_stored_rows,
    with_edge_case_rows,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def assert_unigrams_match(scored_df, rows, train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    expected_rows = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(math.log10((n + 1) / total) for n in token_counts)
        expected_rows.append(
            (doc_id, len(token_counts), sum(n > 0 for n in token_counts), score)
        )
    for actual, expected in zip(
        sort_rows(scored_df.collect()), sort_rows(expected_rows), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=1e-9
        )


def test_counts_and_scores_are_independent_of_broadcast_vocabulary_size(spark):
    rng = random.Random(0)
    rows = with_edge_case_rows([prose(rng, n) for n in (30, 5, 700, 9, 4000, 400_000)])
    train_rows = [row for row in rows if row[0] != 5]
    scores = []
    for limit in (10**6, 40, 0):
        fit_options = {"n_word_units": 0, "max_common_words": limit}
        model = fit_class_bigrams(create_documents_df(spark, train_rows), **fit_options)
        assert len(model.common.hashes) <= limit
        scored_df = score_texts(
            create_documents_df(spark, rows, "row score word id"), model
        )
        unigram_df = scored_df.select("doc_id", "n_tokens", "n_known", "unigram_score")
        assert_unigrams_match(unigram_df, rows, [text for _, text in train_rows])
        scores.append(sorted(row.score for row in scored_df.collect()))
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(
        scores[0]
    )


def test_score_matches_hand_computed_probability(spark):
    model = fit_class_bigrams(
        create_documents_df(spark, list(enumerate(["a x", "b y", "A y"]))), n_classes=2
    )
    (row,) = score_texts(create_documents_df(spark, [(1, "b x")]), model).collect()
    # The classes are {a, b} and {x, y}. Before smoothing, each class transition has
    # probability 3/3 and each scored word has emission probability 1/3.
    p_transition = 3.5 / (3 + 3 * 0.5)
    p_emission = 1.5 / (3 + 3 * 0.5)
    assert row.score == pytest.approx(math.log10(p_transition**3 * p_emission**2))
    assert row.perplexity == pytest.approx(
        (p_transition**3 * p_emission**2) ** (-1 / 3)
    )


def test_exchange_clustering_converges_to_local_optimum(monkeypatch):
    monkeypatch.setattr(class_ngrams, "TOLERANCE", 1e-12)
    tokens = np.random.default_rng(1).zipf(1.3, 3000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (tokens, np.roll(tokens, 1)), 1)

    def log_likelihood(classes):
        one_hot = np.eye(5)[classes]
        class_bigrams = one_hot.T @ bigrams @ one_hot
        totals = class_bigrams.sum(axis=1)
        return (
            class_bigrams
            * np.log(np.maximum(class_bigrams, 1) / np.outer(totals, totals).clip(1))
        ).sum()

    classes = exchange_clustering(bigrams, 4)
    candidates = (
        np.where(np.arange(25) == unit, target, classes)
        for unit in range(1, 25)
        for target in range(1, 5)
    )
    assert max(map(log_likelihood, candidates)) <= log_likelihood(classes) + 1e-6


def test_model_generalises_to_unseen_sentences_and_is_sensitive_to_word_order(spark):
    rng = random.Random(2)
    word_groups = [
        [f"{prefix}{n}" for n in range(30)] for prefix in ("who", "does", "what")
    ]
    lines = [[rng.choice(group) for group in word_groups * 4] for _ in range(203)]
    train_rows = list(enumerate(map(" ".join, lines[:200])))
    model = fit_class_bigrams(create_documents_df(spark, train_rows), n_classes=3)
    rows = [(1, " ".join(lines[-1])), (2, " ".join(reversed(lines[-1])))]
    forward, backward = (
        score_texts(create_documents_df(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (
        backward.score < forward.unigram_score < forward.score
        and forward.perplexity < 33
    )


def test_less_frequent_words_are_clustered_by_context(spark, monkeypatch):
    # All 3000 words share a suffix, so only context distinguishes the two groups.
    lines = [f"{n}zz likes {n + 1}zz" for n in range(0, 3000, 2)]
    train_df = create_documents_df(spark, list(enumerate(lines * 8)))
    word_hashes = hashes(pa.array([f"{n}zz" for n in range(3000)])).view(np.int64)
    single_block_model = fit_class_bigrams(train_df, n_classes=12)
    monkeypatch.setattr(word_exchange, "BLOCK_TOKENS", 2000)
    model = fit_class_bigrams(train_df, n_classes=12)
    index_by_hash = dict(model.word_counts.select("word", "number").collect())
    classes = [
        model.word_classes[index_by_hash[word_hash]] for word_hash in word_hashes
    ]
    assert set(classes[::2]).isdisjoint(classes[1::2])
    assert np.array_equal(model.word_classes, single_block_model.word_classes)
    scored = score_texts(
        create_documents_df(spark, list(enumerate(lines))), model
    ).collect()
    assert np.mean([row.score for row in scored]) == pytest.approx(
        -2 * math.log10(1500), abs=0.05
    )


@pytest.mark.parametrize("n_tokens", [60, 20_000])
def test_best_moves_match_brute_force(n_tokens):
    rng = np.random.default_rng(3)
    tokens = rng.zipf(1.6, n_tokens) % 200
    bigrams = np.zeros((200, 200))
    np.add.at(bigrams, (tokens, np.roll(tokens, 1)), 1)
    classes = np.append(0, rng.integers(1, 4, 199))
    prior = rng.random((200, 5))

    def score_move(word, target):
        one_hot = np.eye(5)[np.where(np.arange(200) == word, target, classes)]
        class_bigrams = one_hot.T @ bigrams @ one_hot
        expected = np.outer(class_bigrams.sum(axis=1), class_bigrams.sum(axis=1)).clip(
            1
        )
        return (class_bigrams * np.log(class_bigrams.clip(1) / expected)).sum() + prior[
            word, target
        ]

    one_hot = np.eye(5)[classes]
    self_counts = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_counts)
    class_bigrams = one_hot.T @ bigrams @ one_hot
    contexts = np.hstack([off_diagonal @ one_hot, off_diagonal.T @ one_hot])
    best_classes, gains = word_exchange.best_moves(
        class_bigrams, contexts, self_counts, classes, prior
    )
    assert (best_classes[0], gains[0]) == (0, 0)
    for word in range(1, 200):
        scores = [score_move(word, target) for target in range(1, 5)]
        assert best_classes[word] == 1 + np.argmax(scores)
        assert gains[word] == pytest.approx(
            max(scores) - scores[classes[word] - 1], abs=1e-6
        )


@pytest.mark.parametrize(("n_tokens", "share"), [(300, 1), (200_000, 0.25)])
def test_prunes_stable_rare_words_without_missing_moves(monkeypatch, n_tokens, share):
    rng = np.random.default_rng(4)
    penalty = math.log(4)
    tokens = rng.zipf(1.5, n_tokens) % 1500
    bigrams = np.zeros((1500, 1500))
    np.add.at(bigrams, (tokens, np.roll(tokens, 1)), 1)
    initial_classes = np.append(0, rng.integers(1, 5, 1499))
    classes = np.where(np.arange(1500) % 20 == 1, 1, initial_classes)
    one_hot = np.eye(5)[classes]
    self_counts = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_counts)
    class_bigrams = one_hot.T @ bigrams @ one_hot
    contexts = np.hstack([off_diagonal @ one_hot, off_diagonal.T @ one_hot])
    best_moves = word_exchange.best_moves
    evaluated_counts = []
    best_classes, gains = best_moves(
        class_bigrams,
        contexts,
        self_counts,
        classes,
        penalty * np.eye(5)[initial_classes],
    )
    words_to_move = np.flatnonzero(gains > word_exchange.ROUNDING_TOLERANCE)

    def spy_best_moves(class_bigrams, contexts, *args):
        evaluated_counts.append(len(contexts))
        return best_moves(class_bigrams, contexts, *args)

    monkeypatch.setattr(word_exchange, "best_moves", spy_best_moves)
    counts_by_slot = np.hstack([bigrams, bigrams.T]).reshape(3000, 1500)
    slots, neighbours = counts_by_slot.nonzero()
    block = (
        np.arange(1500),
        np.searchsorted(slots, np.arange(3001)),
        neighbours,
        counts_by_slot[slots, neighbours],
    )
    packed_moves = word_exchange._propose_moves(
        [block], classes, initial_classes, class_bigrams, penalty
    )
    moves = np.frombuffer(packed_moves, word_exchange._MOVE_DTYPE)
    assert moves[["word", "to"]].tolist() == list(
        zip(words_to_move, best_classes[words_to_move])
    )
    assert 0 < len(words_to_move) <= sum(evaluated_counts) <= share * 1500


def test_empty_input(spark):
    model = fit_class_bigrams(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, []), model).count() == 0
    (row,) = score_texts(create_documents_df(spark, [(1, "a")]), model).collect()
    assert row[1:] == pytest.approx((2, 0, 0, 2 * math.log10(1 / 49), 49))


def test_language_model_scores_job_on_sample_documents(spark, folders):
    rows = read_stored_rows(folders["small"], "documents", "doc_id", "text")
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scored_df = jobs.language_model_scores(spark, folders["small"])
    unigram_df = scored_df.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_unigrams_match(unigram_df, rows, train_texts)
    held_out_pdf = scored_df.where("held_out").toPandas()
    assert len(held_out_pdf) == len(rows) - len(train_texts)
    assert set(held_out_pdf.train_tokens) == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()
