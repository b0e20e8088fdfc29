"""Read raw observations from a Parquet directory written by ingestion or an external tool.

Names starting with an underscore are ignored, and an empty directory yields no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, struct
from pyspark.sql.pandas.types import to_arrow_schema

from macroloom.schemas import (
    RAW_OBSERVATIONS,
    STRING,
    TIMESTAMP,
    conform_to_schema,
    struct_of,
)
from macroloom.session import limit_split_size
from macroloom.sources.responses import (
    has_invalid_date_sql,
    cast_fields_sql,
    cast_observation_sql,
)
from macroloom.sources.tables import LOAD_NUMBER_COLUMN, VersionedTable

# Every file must have these columns. Other missing columns are filled with null.
REQUIRED_COLUMNS = ("series_id", "date", "value")

_RAW_STRING_SCHEMA = struct_of(
    **dict.fromkeys(RAW_OBSERVATIONS.names, STRING) | {"fetched_at": TIMESTAMP},
    file=STRING,
    error=STRING,
)
_READ_ERRORS = (pa.ArrowException, OSError, ValueError)


def get_raw_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the raw ingestion table, where each load replaces only the series it contains."""
    return VersionedTable(spark, path, RAW_OBSERVATIONS, ["series_id"])


def cast_to_raw_schema(df: DataFrame) -> DataFrame:
    """Cast ``df`` to the raw schema using the ingestion rules, so invalid strings become null."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    casts = {
        name: expr(sql)
        for name, sql in cast_fields_sql().items()
        if name in string_columns
    }
    return conform_to_schema(
        df.withColumns(casts), RAW_OBSERVATIONS, "raw observations"
    )


def read_raw_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read files with the declared schema. A corrupt or incompatible file fails the job."""
    limit_split_size(spark)
    table = get_raw_table(spark, path)
    if table.exists():
        return table.read()
    return spark.read.schema(RAW_OBSERVATIONS).parquet(path, pathGlobFilter="*.parquet")


def read_permissive(spark: SparkSession, path: str) -> DataFrame:
    """Read files with any column types, tolerating corruption. Tasks load whole files into memory.

    Returns the raw columns plus ``is_bad``, which flags rows that have a date but whose date or
    vintage is invalid. An unreadable file adds rows with ``file`` and ``error`` set: one per
    series if its series IDs are recoverable, otherwise one with a null ``series_id``.
    """
    table = get_raw_table(spark, path)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
    binary_df = reader.load(table.folder if table.exists() else path).select(
        "path", "content"
    )
    string_df = binary_df.mapInArrow(_read_string_batches, _RAW_STRING_SCHEMA)
    if table.exists():
        load_number = regexp_extract("file", rf"/{LOAD_NUMBER_COLUMN}=(\d+)/", 1).cast(
            "int"
        )
        valid_df = table.current(
            string_df.where("error IS NULL").withColumn(LOAD_NUMBER_COLUMN, load_number)
        )
        string_df = valid_df.unionByName(string_df.where("error IS NOT NULL"))
    return (
        string_df.withColumn("text", struct(*cast_fields_sql()))
        .withColumn("typed", expr(cast_observation_sql("text")))
        .withColumn(
            "text", col("text").withField("realtime_end", lit(None).cast("string"))
        )
        .selectExpr(
            *(name for name in RAW_OBSERVATIONS.names if name not in cast_fields_sql()),
            "typed.*",
            f"date IS NOT NULL AND {has_invalid_date_sql('text', 'typed')} AS is_bad",
            "if(error IS NULL, NULL, file) AS file",
            "error",
        )
    )


def _read_string_batches(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                file = _open_parquet(content)
                if missing := set(REQUIRED_COLUMNS).difference(file.schema_arrow.names):
                    raise ValueError(f"Missing columns: {', '.join(sorted(missing))}")
                columns = sorted(
                    set(RAW_OBSERVATIONS.names).intersection(file.schema_arrow.names)
                )
                for record_batch in file.iter_batches(
                    columns=columns, use_threads=False
                ):
                    yield _coerce_batch(record_batch, file=path)
            except _READ_ERRORS as error:
                series_batch = pa.record_batch({"series_id": _read_series_ids(content)})
                yield _coerce_batch(
                    series_batch, file=path, error=str(error) or "unreadable"
                )


def _open_parquet(content: pa.Scalar) -> pq.ParquetFile:
    return pq.ParquetFile(
        pa.BufferReader(content.as_buffer()), coerce_int96_timestamp_unit="us"
    )


def _read_series_ids(content: pa.Scalar) -> list[str | None]:
    try:
        ids = _open_parquet(content).read(["series_id"])["series_id"]
        return ids.cast(pa.string()).unique().drop_null().to_pylist() or [None]
    except (*_READ_ERRORS, KeyError):
        return [None]


def _coerce_batch(batch: pa.RecordBatch, **defaults: str) -> pa.RecordBatch:
    def coerce_column(field: pa.Field) -> pa.Array:
        if field.name not in batch.schema.names:
            return pa.repeat(
                pa.scalar(defaults.get(field.name), field.type), len(batch)
            )
        values = batch[field.name]
        if pa.types.is_timestamp(values.type) and not pa.types.is_timestamp(field.type):
            values = values.cast(pa.date32())
        return values.cast(field.type, safe=False)

    schema = to_arrow_schema(_RAW_STRING_SCHEMA)
    return pa.record_batch(list(map(coerce_column, schema)), schema=schema)
