"""Explicit schemas for every input and stored layer. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(base: Iterable[StructField] = (), /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the named columns."""
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


RAW_OBSERVATIONS = struct_of(
    series_id=STRING,
    date=DATE,
    value=DOUBLE,
    realtime_start=DATE,
    realtime_end=DATE,
    category=STRING,
    frequency=STRING,
    fetched_at=TIMESTAMP,
)

CLEANED_OBSERVATIONS = struct_of(
    RAW_OBSERVATIONS,
    is_anomaly=BOOLEAN,
    anomaly_zscore=DOUBLE,
    is_gap=BOOLEAN,
    value_mom_change=DOUBLE,
    value_yoy_change=DOUBLE,
    value_rolling_12m=DOUBLE,
)

API_RESPONSES = struct_of(
    response_id=LONG,
    series_id=STRING,
    run_date=DATE,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
    metadata_body=STRING,
)

SERIES_REGISTRY = struct_of(
    series_id=STRING,
    description=STRING,
    frequency=STRING,
    category=STRING,
    units=STRING,
    economy_id=LONG,
    indicator=STRING,
    release_id=LONG,
    access_level=STRING,
)

ECONOMIES = struct_of(
    economy_id=LONG, economy_name=STRING, district_id=LONG, population=LONG
)

RECESSION_PERIODS = struct_of(
    economy_id=LONG, recession_start=DATE, recession_end=DATE, recession_name=STRING
)

RELEASE_CALENDAR = struct_of(
    release_id=LONG, period_start=DATE, scheduled_date=DATE, announced_at=TIMESTAMP
)

YIELD_QUOTES = struct_of(
    event_id=LONG,
    series_id=STRING,
    event_time=TIMESTAMP,
    received_at=TIMESTAMP,
    value=DOUBLE,
)

LOANS = struct_of(
    loan_id=LONG,
    economy_id=LONG,
    originated_on=DATE,
    principal=DOUBLE,
    debt_to_income=DOUBLE,
    defaulted=INT,
)

AGENCY_FILES = struct_of(
    file_id=LONG, file_name=STRING, dropped_at=TIMESTAMP, content=STRING
)


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> None:
    """Raise a ``ValueError`` listing any columns in ``names`` that are missing from ``df``."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"Missing columns in {source_name}: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, source_name: str = "the input"
) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``."""
    require_columns(df, schema.names, source_name)
    return df.selectExpr(*(_cast_sql(field.name, field) for field in schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(*(_cast_sql("NULL", field) for field in schema))
        .limit(0)
    )


def _cast_sql(expression: str, field: StructField) -> str:
    return f"CAST({expression} AS {field.dataType.simpleString()}) AS {field.name}"
