"""Helpers for building small test corpora from a synthetic vocabulary."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka lé mi no pu ra sö ti vu".split()
WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï çode 字 🙂\x00\x1c\x85 END",
    "a\x0bB\x0cc  ",
]


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def generate_sentences(rng: random.Random, n_sentences: int) -> list[str]:
    return [
        prose(rng, rng.randint(3, 12)).capitalize() + "." for _ in range(n_sentences)
    ]


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the given and edge-case texts; add a duplicate row, a reused ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text of the same id"),
        (None, texts[2]),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and constant-valued ``extra_columns``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("mine") for name in extra_columns.split()}
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
