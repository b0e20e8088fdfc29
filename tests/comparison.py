"""Compare results as multisets of rows, with a tolerance for floating-point values only."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from macroloom.definitions import build_definition_sql

TOLERANCE = 1e-9


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def run_sql_definition(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_sql(build_definition_sql(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        matches = _compare_arrays(
            actual[name].combine_chunks(), expected[name].combine_chunks(), tolerance
        )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} of {len(matches)} rows, such as\n"
            f"{actual.take(mismatch_indices[:1]).to_pylist()} instead of\n"
            f"{expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = (
        field for field in table.schema if not pa.types.is_nested(field.type)
    )
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _compare_arrays(left: pa.Array, right: pa.Array, tolerance: float) -> np.ndarray:
    left_null = _to_numpy(left.is_null())
    right_null = _to_numpy(right.is_null())
    if pa.types.is_struct(left.type):
        assert left.type.names == right.type.names
        field_pairs = zip(left.flatten(), right.flatten(), strict=True)
        matches = np.all(
            [_compare_arrays(a, b, tolerance) for a, b in field_pairs], axis=0
        )
    elif pa.types.is_list(left.type):
        matches = _to_numpy(
            pc.equal(left.value_lengths(), right.value_lengths()).fill_null(True)
        )
        if matches.all() and (left_null == right_null).all():
            element_matches = _compare_arrays(
                left.flatten(), right.flatten(), tolerance
            )
            matches[_to_numpy(left.value_parent_indices())[~element_matches]] = False
    elif pa.types.is_timestamp(left.type):
        matches = _to_numpy(
            pc.equal(left.cast("int64"), right.cast("int64")).fill_null(True)
        )
    else:
        assert left.type == right.type, f"{left.type} instead of {right.type}"
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                _to_numpy(left), _to_numpy(right), tolerance, tolerance, equal_nan=True
            )
        else:
            matches = _to_numpy(pc.equal(left, right).fill_null(True))
    return matches & (left_null == right_null)


def _to_numpy(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)
