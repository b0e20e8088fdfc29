"""Apply a monthly recurrence, which Spark cannot express natively, to many series at once.

Spark collects each series into one array, whose length is bounded by the calendar. NumPy then
iterates over the months, vectorised across an Arrow batch of series, which avoids per-series and
per-value Python calls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, posexplode, size
from pyspark.sql.types import ArrayType

from macroloom.functions.calendar import month_start
from macroloom.operators.monthly import collect_monthly_history
from macroloom.schemas import DOUBLE, struct_of

Recursion = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]


def transform_histories(
    monthly_df: DataFrame,
    key: str,
    input_cols: Sequence[str],
    output_cols: Sequence[str],
    transform_fn: Recursion,
    min_months: int,
) -> DataFrame:
    """Return ``key``, ``month`` and ``output_cols`` for every month in each key's date range.

    ``transform_fn`` receives ``input_cols`` as a (months, series, columns) array, with NaN for
    missing values, and a (months, series) mask that is false on each series' trailing padding.
    It returns one (months, series) array per output column; NaN becomes null. Keys with fewer
    than ``min_months`` rows are dropped.
    """

    @arrow_udf(ArrayType(struct_of(**dict.fromkeys(output_cols, DOUBLE))))
    def transform_batch(histories: pa.Array) -> pa.Array:
        values, offsets = _densify_histories(histories)
        results = _apply_in_padded_batches(
            values, offsets, transform_fn, len(output_cols)
        )
        columns = [pa.array(column, from_pandas=True) for column in results]
        structs = pa.StructArray.from_arrays(columns, list(output_cols))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)

    return (
        monthly_df.groupBy(key)
        .agg(
            collect_monthly_history(*input_cols).alias("history"),
            F.min("month_number").alias("first"),
        )
        .where(size("history") >= min_months)
        .select(
            key, "first", posexplode(transform_batch("history")).alias("step", "result")
        )
        .select(key, month_start("first + step").alias("month"), "result.*")
    )


def _densify_histories(histories: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all series as one dense array with a row per month, plus the series offsets."""
    months, *columns = (
        field.to_numpy(zero_copy_only=False) for field in histories.flatten().flatten()
    )
    counts = histories.value_lengths().to_numpy()
    ends = np.cumsum(counts)
    first_months = months[ends - counts]
    last_months = months[ends - 1]
    offsets = np.concatenate([[0], np.cumsum(last_months - first_months + 1)])
    values = np.full((offsets[-1], len(columns)), np.nan)
    values[months + np.repeat(offsets[:-1] - first_months, counts)] = np.column_stack(
        columns
    )
    return values, offsets


def _apply_in_padded_batches(
    values: np.ndarray, offsets: np.ndarray, transform_fn: Recursion, n_outputs: int
) -> np.ndarray:
    """Apply ``transform_fn`` to series bucketed by length, so padding at most doubles memory."""
    results = np.empty((n_outputs, len(values)))
    lengths = np.diff(offsets)
    length_buckets = np.ceil(np.log2(lengths))
    for bucket in np.unique(length_buckets):
        series_indices = np.flatnonzero(length_buckets == bucket)
        steps = np.arange(lengths[series_indices].max())[:, None]
        valid_mask = steps < lengths[series_indices]
        row_indices = (offsets[series_indices] + steps)[valid_mask]
        padded = np.full((*valid_mask.shape, values.shape[1]), np.nan)
        padded[valid_mask] = values[row_indices]
        results[:, row_indices] = [
            output[valid_mask] for output in transform_fn(padded, valid_mask)
        ]
    return results
