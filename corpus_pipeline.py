"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the input columns. Null and empty texts pass every filter and are
packed as a single separator token; empty input produces empty output. See each operator's
docstring for how null and duplicate ids are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from macroloom.llm import jobs
from macroloom.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from macroloom.llm.secret_scan import (
    NoveltyRule,
    build_identifier_dictionary,
    redact_secrets,
)
from macroloom.llm.suffix_dedup import deduplicate_passages
from macroloom.llm.toxicity import drop_toxic
from macroloom.session import build_session, resolve_output_dir
from macroloom.sources.files import HadoopFileSystem

# Roughly fifty short words, which is longer than common phrases and licence lines.
PASSAGE_BYTES = 200


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels`` in ``sf_dir``."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(n_words=5, threshold=0.8))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop any documents left empty as a result."""
    return _refresh_char_counts(deduplicate_passages(docs, PASSAGE_BYTES))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _refresh_char_counts(
        redact_secrets(docs, NoveltyRule(build_identifier_dictionary(docs)))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences, with their token ids."""
    return jobs.build_training_pieces(docs)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the modified text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("jaccard_join", without_near_duplicates),
    ("suffix_dedup", without_repeated_passages),
    ("secret_scan", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is checkpointed as Parquet under ``output_dir`` and read back for the next stage.
    Pass the ``output_dir`` of an interrupted run to resume after its last completed stage.
    """
    output_root = resolve_output_dir(spark, output_dir)
    fs = HadoopFileSystem(spark, output_root)
    docs = jobs.read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{output_root}/{stage_number}-{name}"
        attempt_dir = f"{stage_dir}/attempt-{len(fs.names(stage_dir))}"
        if not fs.exists(f"{attempt_dir}/_SUCCESS"):
            attempt_dir = f"{stage_dir}/attempt-{len(fs.names(stage_dir)) + 1}"
            stage(spark, docs, sf_dir).write.parquet(attempt_dir)
        docs = spark.read.parquet(attempt_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("--data-dir", required=True, help="holds documents and labels")
    parser.add_argument("--output-dir", required=True, help="gets one folder per stage")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    args = parser.parse_args()
    packed_df = run(build_session(args.local_cores), args.data_dir, args.output_dir)
    packed_df.selectExpr(
        "max(sequence_id) + 1 AS sequences", "sum(length) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
