"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from macroloom.llm import jobs
from macroloom.llm.quality import fit_quality, score_quality
from macroloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from macroloom.llm.training import SampleBound, sample_labelled_texts
from tests.llm.corpus import (
    create_documents_df,
    prose,
    generate_sentences,
    read_stored_rows,
    with_edge_case_rows,
)

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["zorquat", "zorquish", "Wrexnit", "yaxjolt"]


def create_labels_df(spark, rows, label_col):
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


@pytest.fixture(scope="module")
def insults(spark):
    """Return rows, the toxic sentence of every fifth row, and a model fit on the first 400."""
    rng = random.Random(0)
    rows = []
    toxic_sentences = {}
    for doc_id in range(600):
        sentences = generate_sentences(rng, rng.randint(1, 30))
        if doc_id % 5 == 0:
            toxic_sentences[doc_id] = (
                f"{prose(rng, 3)} {rng.choice(TOXIC_WORDS)}, {prose(rng, 2)}!"
            )
            sentences.insert(rng.randint(0, len(sentences)), toxic_sentences[doc_id])
        rows.append((doc_id, " ".join(sentences)))
    # A few labels are wrong or missing.
    labels = [
        (doc_id, int((doc_id in toxic_sentences) != (doc_id % 97 == 5)))
        for doc_id in range(400)
    ]
    labels = create_labels_df(
        spark, [*labels, (401, None), (None, 1), (9999, 1)], "toxic"
    )
    return (
        rows,
        toxic_sentences,
        fit_toxicity(create_documents_df(spark, rows, "label toxic data id"), labels),
    )


def test_learns_toxic_sentences_from_document_labels(spark, insults):
    rows, toxic_sentences, model = insults
    for row in score_toxicity(create_documents_df(spark, rows[400:]), model).collect():
        assert (row.toxicity >= 0.5) == (row.doc_id in toxic_sentences)
        flagged = [span.sentence.strip() for span in row.offending]
        assert flagged == (
            [toxic_sentences[row.doc_id]] if row.doc_id in toxic_sentences else []
        )
        for span in row.offending:
            assert row.text.encode().startswith(span.sentence.encode(), span.start)


def test_sentence_scores_combine_by_noisy_or(spark, insults):
    rows = [(1, "Ba yaxjolt."), (2, "«WREXNIT»"), (3, "Ba yaxjolt. De fi.\n«WREXNIT»")]
    scored = (
        score_toxicity(create_documents_df(spark, rows), insults[2])
        .orderBy("doc_id")
        .collect()
    )
    first, second, combined = (row.toxicity for row in scored)
    assert min(first, second) > 0.5 and combined == pytest.approx(
        1 - (1 - first) * (1 - second)
    )


def test_document_length_causes_no_false_negatives_or_false_positives(spark, insults):
    long_text = " ".join(generate_sentences(random.Random(1), 50_000))
    rows = with_edge_case_rows([long_text, f"{long_text} zorquat", "ba de"])
    docs_df = create_documents_df(spark, rows, "toxicity offending")
    filtered_df = drop_toxic(docs_df, insults[2])
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.where("toxicity = 'mine'").count() == len(rows) - 1
    )
    assert filtered_df.where("text LIKE '%zorquat'").isEmpty()
    blank_df = score_toxicity(docs_df.where("coalesce(text, '') = ''"), insults[2])
    assert [(row.toxicity, row.offending) for row in blank_df.collect()] == [
        (0, [])
    ] * 3


def test_ambiguous_word_is_toxic_only_at_high_density(spark):
    rng = random.Random(4)

    def make_text(n_sentences, n_occurrences):
        return " ".join(
            generate_sentences(rng, n_sentences) + ["Ba yaxjolt de."] * n_occurrences
        )

    sizes = [rng.choice([5, 20, 80, 320]) for _ in range(400)]
    occurrences = [
        n // 4 if doc_id % 8 == 0 else (doc_id % 8 == 1) * n // 80
        for doc_id, n in enumerate(sizes)
    ]
    docs_df = create_documents_df(
        spark, list(enumerate(map(make_text, sizes, occurrences)))
    )
    model = fit_toxicity(
        docs_df,
        create_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(400)], "toxic"),
    )
    filtered_df = drop_toxic(
        create_documents_df(spark, [(1, make_text(8, 3)), (2, make_text(300, 3))]),
        model,
    )
    assert model.dilution > 0 and [row.doc_id for row in filtered_df.collect()] == [2]


def test_empty_training_set_gives_zero_toxicity_and_null_grade(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "zorquat")])
    model = fit_toxicity(empty_df, create_labels_df(spark, [], "toxic"))
    assert score_toxicity(single_doc_df, model).first().toxicity == 0
    assert score_toxicity(empty_df, model).count() == 0
    model = fit_quality(empty_df, create_labels_df(spark, [], "grade"))
    assert score_quality(single_doc_df, model, 1).first()[-2:] == (None, None)
    assert score_quality(empty_df, model, 1).count() == 0
    model = fit_quality(single_doc_df, create_labels_df(spark, [(1, 3)], "grade"))
    assert score_quality(single_doc_df, model, 1).first()[-2:] == (3, 1)


def test_training_sample_respects_bounds_and_deduplicates_texts(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, f"{doc_id % 40:10}") for doc_id in range(50)]
    )
    labels_df = create_labels_df(
        spark, [(i % 50, i // 50) for i in range(100)], "grade"
    )
    for bound, expected_count in [
        (SampleBound(2, 10**6), 2),
        (SampleBound(50, 75), 7),
        (SampleBound(), 40),
    ]:
        sample = sample_labelled_texts(
            docs_df, labels_df, "grade", bound, "doc_id", "text"
        ).collect()
        assert [row.label for row in sample] == [1] * expected_count


def test_sample_keeps_pages_with_shared_boilerplate_and_excludes_duplicates_from_limit(
    spark,
):
    rng = random.Random(5)
    header, footer = prose(rng, 60), prose(rng, 60)
    pages = [f"{header} {prose(rng, 20)} {footer}" for _ in range(30)]
    docs_df = create_documents_df(spark, list(enumerate(pages + pages[:1] * 300)))
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(330)], "grade")
    sample_df = sample_labelled_texts(
        docs_df, labels_df, "grade", SampleBound(max_rows=30), "doc_id", "text"
    )
    assert sorted(row.data.decode() for row in sample_df.collect()) == sorted(pages)


@pytest.fixture(scope="module")
def graded(spark):
    """Return rows (noisier at lower grades), their grades, and a model fit on the first 600."""
    rng, rows, grades = random.Random(2), [], {}
    for doc_id in range(900):
        grades[doc_id] = rng.choice([1, 2, 3, 5])
        noise_rate = {1: 0.9, 2: 0.45, 3: 0.15, 5: 0}[grades[doc_id]]
        words = prose(rng, rng.randint(80, 200)).split()
        rows.append(
            (
                doc_id,
                " ".join(f"{w}$$" if rng.random() < noise_rate else w for w in words),
            )
        )
    labels_df = create_labels_df(
        spark, [*list(grades.items())[:600], (700, None), (None, 9)], "grade"
    )
    return (
        rows,
        grades,
        fit_quality(create_documents_df(spark, rows, "grade label"), labels_df),
    )


def test_predicts_ordinal_grades_for_held_out_documents(spark, graded):
    rows, grades, model = graded
    assert list(model.grades) == [1, 2, 3, 5] and all(np.diff(model.thresholds) > 0)
    scored_pdf = score_quality(
        create_documents_df(spark, rows[600:]), model, min_grade=3
    ).toPandas()
    true_grades = scored_pdf.doc_id.map(grades)
    assert (scored_pdf.expected_grade - true_grades).abs().mean() < 0.3
    assert ((scored_pdf.tail_probability >= 0.5) == (true_grades >= 3)).mean() > 0.95


def test_expected_grade_equals_sum_of_tail_probabilities_including_edge_cases(
    spark, graded
):
    rows = with_edge_case_rows(["ba de$$", prose(random.Random(3), 400_000), "fi"])
    docs_df = create_documents_df(spark, rows, "expected_grade other")
    scored_pdfs = [
        score_quality(docs_df, graded[2], min_grade).toPandas()
        for min_grade in range(1, 7)
    ]
    tail_probs = np.array([pdf.tail_probability for pdf in scored_pdfs])
    first_pdf = scored_pdfs[0]
    assert (
        (tail_probs[0] == 1).all()
        and (tail_probs[-1] == 0).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
    )
    assert list(first_pdf.expected_grade) == pytest.approx(tail_probs.sum(axis=0))
    assert list(first_pdf.other) == ["mine"] * len(rows)
    assert first_pdf[first_pdf.doc_id.isin([3, 4])].expected_grade.nunique() == 1


def test_classifier_jobs_on_sample_documents(spark, folders):
    labels = read_stored_rows(folders["medium"], "labels", "doc_id", "quality", "toxic")
    quality = {
        row.doc_id: row
        for row in jobs.quality_grades(spark, folders["medium"]).collect()
    }
    toxicity = {
        row.doc_id: row
        for row in jobs.toxicity_scores(spark, folders["medium"]).collect()
    }
    held_out = [row for row in labels if toxicity[row[0]].held_out]
    assert (
        np.mean([quality[doc_id].keep == label for doc_id, label, _ in held_out])
        >= 0.95
    )
    assert (
        np.mean([toxicity[doc_id].predicted == label for doc_id, _, label in held_out])
        >= 0.95
    )
