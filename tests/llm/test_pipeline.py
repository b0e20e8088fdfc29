"""End-to-end tests for the five-stage pipeline on a corpus with injected data quality issues.

The toxic word and the secret token are made up.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import create_documents_df, prose, generate_sentences


def write_corpus(spark, corpus_dir, rows, toxic_ids):
    docs_df = create_documents_df(spark, rows, "lang source spans id")
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in toxic_ids))
        for doc_id, _ in rows
        if doc_id is not None and doc_id < 200
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return docs_df.dtypes


def test_each_stage_cleans_its_input_and_failed_run_resumes(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    texts = {doc_id: " ".join(generate_sentences(rng, 20)) for doc_id in range(230)}
    toxic_ids = {*range(0, 200, 8), 200}
    passage = prose(rng, 55)
    overrides = {doc_id: f"{texts[doc_id]} Ba zorquat de." for doc_id in toxic_ids}
    overrides |= {202: texts[201], 203: texts[201] + " Fi.", 210: None, 211: ""}
    overrides |= {204: f"{texts[204]}<{passage}>", 205: f"{texts[205]}[{passage}]"}
    overrides |= {
        206: f"{texts[206]} token: {rng.getrandbits(160):040x}",
        None: "No id.",
    }
    overrides |= {212: prose(rng, 100_000)}
    input_texts = texts | overrides
    input_dtypes = write_corpus(
        spark, tmp_path, [*input_texts.items(), (207, texts[207])], toxic_ids
    )

    def fail(*args):
        raise ConnectionError

    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail)])
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, fail) for n, _ in stages[:2]] + stages[2:]
    )
    segments_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    expected = [
        {
            doc_id: text
            for doc_id, text in input_texts.items()
            if doc_id not in toxic_ids
        }
    ]
    expected += [
        {
            doc_id: text
            for doc_id, text in expected[-1].items()
            if doc_id not in (202, 203)
        }
    ]
    expected += [expected[-1] | {204: f"{texts[204]}<>", 205: f"{texts[205]}[]"}]
    expected += [expected[-1] | {206: f"{texts[206]} token: [SECRET]"}]
    for stage_number, ((stage_name, _), expected_texts) in enumerate(
        zip(stages, expected), 1
    ):
        stage_df = spark.read.parquet(
            f"{output_dir}/{stage_number}-{stage_name}/attempt-1"
        )
        assert (
            stage_df.dtypes == input_dtypes
            and stage_df.filter("n_chars != length(text)").isEmpty()
        )
        assert dict(stage_df.select("doc_id", "text").collect()) == expected_texts
    packed_doc_ids = [
        segment.doc_id for segment in segments_df.filter("start = 0").collect()
    ]
    assert sorted(packed_doc_ids, key=repr) == sorted(expected[-1], key=repr)


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], set())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
