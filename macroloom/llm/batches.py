"""Run NumPy functions inside Spark tasks on chunks of bounded byte size.

Spark's default Arrow batches hold 10,000 documents, and each Python worker would keep several
copies in memory. These helpers therefore lower the session's batch size limit at planning time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom.session import get_shuffle_partitions

# Target bytes of text per chunk. A text that exceeds this gets its own chunk.
CHUNK_BYTES = 2 * 2**20

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000

# Count arrays are shuffled in slices of this many buckets.
SLICE_CELLS = 2**15

Built = TypeVar("Built")


def text_bytes(text_col: str) -> Column:
    """Return text as UTF-8 bytes, treating null as empty and replacing invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text_col), lit("")).cast("binary")


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def with_batch_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``func`` receives a chunk of each of ``input_cols``, the first of which must be binary, and
    returns one array per output column. The other columns never leave the JVM.
    """
    _limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        parts = [
            _to_record_batch(func(*chunk), arrow_schema).to_struct_array()
            for chunk in _iter_chunks(columns)
        ]
        return pa.concat_arrays(parts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    batch_udf = arrow_udf(process_batch, return_type).asNondeterministic()
    result_col = temp_column_name("results")
    return (
        df.withColumn(result_col, batch_udf(*input_cols))
        .withColumns({name: col(result_col)[name] for name in return_type.names})
        .drop(result_col)
    )


def map_chunks(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Map each chunk of rows to zero or more output rows. The first input column must be binary."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch.columns):
                yield _to_record_batch(func(*chunk), arrow_schema)

    return df.mapInArrow(process_chunks, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[list[dict]]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Pass each partition's groups, as lists of rows, to ``func``, which yields column arrays.

    Unlike ``applyInArrow``, this has negligible per-group overhead. Callers must bound group size.
    """
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        groups = (
            list(group)
            for _, group in groupby(rows, lambda row: [row[k] for k in keys])
        )
        for columns in func(groups):
            yield _to_record_batch(columns, arrow_schema)

    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(process_groups, schema)


def count_cells(
    texts: DataFrame, get_buckets: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Build a histogram of the bucket indices that ``get_buckets`` returns for a column of texts.

    Each task pre-aggregates its own counts, so hot buckets cause no skew and only ``n_buckets``
    values are collected to the driver.
    """
    _limit_arrow_batch_size(texts.sparkSession)
    schema = "first_cell long, counts binary"

    def compress_slices(
        slices: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for start, counts in slices:
            if counts.any():
                blob = zstandard.compress(counts.tobytes(), 1)
                yield pa.record_batch({"first_cell": [start], "counts": [blob]})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for (chunk,) in _iter_chunks(batch.columns):
                np.add.at(counts, get_buckets(chunk), 1)
        return compress_slices(
            (i, counts[i : i + SLICE_CELLS]) for i in range(0, n_buckets, SLICE_CELLS)
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, blob in zip(*batch.to_pydict().values()):
                sums[start] = sums.get(start, 0) + _decompress_counts(blob)
        return compress_slices(sums.items())

    slices_df = (
        texts.mapInArrow(count_partition, schema)
        .repartition("first_cell")
        .mapInArrow(merge_counts, schema)
    )
    totals = np.zeros(n_buckets, np.int64)
    for start, blob in slices_df.collect():
        totals[start : start + SLICE_CELLS] = _decompress_counts(blob)
    return totals


def per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments: object
) -> Callable[[], Built]:
    """Broadcast picklable ``arguments``; return a getter that calls ``build`` once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_build


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _decompress_counts(blob: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), np.int64)


def _iter_chunks(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    end_offsets = np.cumsum(pc.binary_length(columns[0]).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        end = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + CHUNK_BYTES, "right")),
        )
        texts, *other_columns = (column[start:end] for column in columns)
        yield [texts.cast(pa.binary()), *other_columns]
        start = end


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
