"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

import inspect
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from macroloom.sources.inputs import TABLE_SCHEMAS

NOON = datetime(2025, 1, 6, 12, tzinfo=UTC)


def month(index: int, first_year: int = 2020) -> date:
    """Return the first day of the month ``index`` months after January of ``first_year``."""
    return date(first_year + index // 12, index % 12 + 1, 1)


def make_series(
    values: Iterable, dates: Sequence[date] | None = None, **columns
) -> list[dict]:
    """Build one series of raw observations, by default monthly from 2020 with no release lag."""
    values = list(values)
    dates = dates or [month(index) for index in range(len(values))]
    defaults = {
        "series_id": "JOBLESS",
        "category": "labor",
        "frequency": "m",
        "fetched_at": NOON,
    }
    return [
        {"date": day, "value": value, "realtime_start": day} | defaults | columns
        for day, value in zip(dates, values, strict=True)
    ]


def make_registry_row(series_id: str = "JOBLESS", **columns) -> dict:
    """Build a series registry row."""
    return {
        "series_id": series_id,
        "description": series_id.title(),
        "frequency": "m",
        "category": "labor",
        "units": "lin",
        "economy_id": 1,
        "indicator": "unemployment_rate",
    } | columns


def make_api_observation(
    day: str | None = "2024-01-01", value: str | None = "3.7", **fields
) -> dict:
    """Build an observation in the provider's API format."""
    vintage = {"realtime_start": "2024-06-01", "realtime_end": "9999-12-31"}
    return {"date": day, "value": value} | vintage | fields


def make_response_body(*observations: object) -> str:
    return json.dumps({"count": len(observations), "observations": observations})


def make_response(response_id: int, text: str | None, **columns) -> dict:
    """Build a raw API response row; ``fetched_at`` increases with ``response_id``."""
    return {
        "response_id": response_id,
        "series_id": "JOBLESS",
        "run_date": NOON.date(),
        "fetched_at": NOON + timedelta(seconds=40 * response_id),
        "http_status": 200,
        "body": text,
    } | columns


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` to a table as one file, atomically so that streams never see partial data."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    staging_path = folder / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(table, staging_path)
    staging_path.rename(table_dir / staging_path.name)


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    return _ordered(df, order_by).to_pylist()


def collect_columns(df: DataFrame, *order_by: str) -> dict[str, list]:
    return _ordered(df, order_by).to_pydict()


@contextmanager
def rows_written(folder: Path) -> Iterator[Counter]:
    """Count rows per table in the Parquet files added by the block. Counts are filled on exit."""
    files_before = set(folder.rglob("*.parquet"))
    counts = Counter()
    yield counts
    files_after = set(folder.rglob("*.parquet"))
    assert files_before <= files_after, "stored files are gone"
    for path in files_after - files_before:
        table_name = next(
            parent.name for parent in path.parents if "=" not in parent.name
        )
        counts[table_name] += pq.read_metadata(path).num_rows


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` for each selected test using the fixture, and yield a result getter.

    On tiny inputs, query planning dominates job time, so jobs benefit from running concurrently.
    The arguments to ``run_case`` are looked up by name in each test's parameters.
    """
    param_names = list(inspect.signature(run_case).parameters)
    test_items = (
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    cases = dict.fromkeys(
        tuple(item.callspec.params[name] for name in param_names) for item in test_items
    )
    pool = ThreadPoolExecutor(6)
    futures: dict[tuple, Future] = {
        case: pool.submit(run_case, *case) for case in cases
    }
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)


def _ordered(df: DataFrame, order_by: Sequence[str]) -> pa.Table:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    )
