"""Jobs that run the operators on a data directory with ``documents``, ``labels`` and ``embeddings``.

Training jobs hold out a fixed fraction of the documents for evaluation, selected by a checksum of
the id. Documents with a null id are never used for training, and their ``held_out`` is null.
Jobs with large outputs report digests instead, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from macroloom.llm.byte_bpe import decode_ids, encode_texts, read_ranks, serialize_model
from macroloom.llm.class_ngrams import fit_class_bigrams, score_texts
from macroloom.llm.cover_tree import top_inner_products
from macroloom.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from macroloom.llm.packing import pack_documents
from macroloom.llm.prefix_forest import nearest_neighbours
from macroloom.llm.quality import fit_quality, score_quality
from macroloom.llm.secret_scan import (
    PATTERNS,
    NoveltyRule,
    build_identifier_dictionary,
    scan_secrets,
)
from macroloom.llm.suffix_dedup import remove_repeats
from macroloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from macroloom.session import repartition_small_input
from macroloom.sources.inputs import InputReader

RANK_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1

# Quality grades derived from a document's quality and toxicity labels.
JUNK, READABLE_BUT_TOXIC, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(InputReader(spark, data_dir).path(name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours for every 50th embedding, quantised to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, excluding the 20% holdout."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and summarise its offending sentences."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        size("offending").alias("n_offending"),
        get("offending", 0).sentence.alias("first_offending"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the class bigram and unigram models."""
    docs = read_documents(spark, data_dir)
    model = fit_class_bigrams(docs.filter(~_in_fold(2, 7)))
    return score_texts(docs, model).select(
        "doc_id",
        _in_fold(2, 7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pattern matches per document and list the spans of matches and incompressible strings."""
    docs = read_documents(spark, data_dir)
    scanned_df = scan_secrets(docs, NoveltyRule(build_identifier_dictionary(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(scanned_df.secrets).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash both outputs."""
    model = serialize_model(
        read_ranks(_resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    )
    encoded_df = encode_texts(read_documents(spark, data_dir), model)
    return decode_ids(encoded_df, model).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document from junk (0) to clean (2), setting ``keep`` if unlikely to be junk."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    readable_grade = when(labels.toxic == 1, READABLE_BUT_TOXIC).otherwise(CLEAN)
    grade = when(labels.quality == 0, JUNK).when(labels.quality == 1, readable_grade)
    model = fit_quality(docs, labels.withColumn("grade", grade))
    return score_quality(docs, model, min_grade=READABLE_BUT_TOXIC).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "expected_grade",
        "tail_probability",
        (col("tail_probability") >= 0.5).alias("keep"),
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return the pieces with token ids and checksums."""
    tokenizer_path = _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(docs, tokenizer_path, SEPARATOR_ID, 2048, by_word=True)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_training_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated passages of at least 400 bytes and report removal statistics per document."""
    deduplicated_df = remove_repeats(read_documents(spark, data_dir), min_bytes=400)
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
    return deduplicated_df.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 0.85 Jaccard similarity of 4-word shingles."""
    config = SimilarityConfig(n_words=4, threshold=0.85)
    return near_duplicate_groups(read_documents(spark, data_dir), config)


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(tokenizer_dir, name)
