"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, length, min_by, struct, xxhash64

from macroloom.llm.batches import text_bytes


@dataclass(frozen=True)
class SampleBound:
    """Limits on the row count and total text bytes of a classifier's training sample."""

    max_rows: int = 20_000
    max_bytes: int = 48 * 2**20


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    bound: SampleBound,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return (``data``, ``label``) for untruncated texts, sampled by id hash within ``bound``.

    Null ids and labels are dropped, and an id with several labels takes the maximum. Ids with the
    same label and identical texts are deduplicated before sampling, as thousands of copies of one
    page would otherwise count as thousands of independent examples.
    """
    texts = docs.select(text_bytes(text_col), docs[id_col]).toDF("data", "id")
    id_labels = labels.select(labels[id_col], labels[label_col].cast("double")).toDF(
        "id", "label"
    )
    max_labels = id_labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    text_stats = texts.groupBy("id").agg(
        count("*").alias("n"),
        F.sum(length("data")).alias("size"),
        F.sum(xxhash64("data").cast("decimal(20, 0)")).alias("content"),
    )
    first_id = min_by("id", struct(xxhash64("id"), "id")).alias("id")
    deduped = (
        max_labels.join(text_stats, "id")
        .groupBy("label", "content", "n", "size")
        .agg(first_id)
    )
    candidates_df = (
        deduped.drop("content").orderBy(xxhash64("id"), "id").limit(bound.max_rows)
    )
    candidates = candidates_df.toArrow()

    selected = np.zeros(len(candidates), bool)
    n_rows = 0
    n_bytes = 0
    for i, row in enumerate(candidates.to_pylist()):
        if (
            n_rows + row["n"] <= bound.max_rows
            and n_bytes + row["size"] <= bound.max_bytes
        ):
            selected[i] = True
            n_rows = n_rows + row["n"]
            n_bytes = n_bytes + row["size"]
    sample = docs.sparkSession.createDataFrame(
        candidates.filter(selected), candidates_df.schema
    )
    return texts.join(broadcast(sample), "id").select("data", "label")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lowest: float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015) and linear rate decay, clipping below ``lowest``."""
    params = initial_params.astype(float)
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            params - rate * (1 - (step - 1) / steps) * direction, lowest
        )
    return params
