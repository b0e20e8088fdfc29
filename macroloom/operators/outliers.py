"""Z-score outlier detection for tables with one row per series and date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    expr,
    lit,
    nanvl,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from macroloom.functions.windows import SERIES_KEYS, full_series_window
from macroloom.schemas import DOUBLE, INT, struct_of

# Outlier threshold in sample standard deviations, and the minimum sample size for the test.
THRESHOLD = 4.0
MIN_VALUES = 10

# Short baselines of round numbers often give a z-score of exactly 4. Rounding stops
# floating-point error from pushing it over the threshold.
SCORE_DECIMALS = 8


def zscore(column: str, window: WindowSpec, min_values: int = MIN_VALUES) -> Column:
    """Return the signed z-score of ``column``, using the mean and sample stddev over ``window``.

    The result is null if the window has too few values or is constant. Spark computes the
    standard deviation incrementally, so it is exactly zero for constant values.
    """
    deviation = col(column) - avg(column).over(window)
    score = nanvl(try_divide(deviation, stddev_samp(column).over(window)), lit(None))
    return when(F.count(column).over(window) >= min_values, score)


def anomaly_zscore(
    keys: Sequence[str] = SERIES_KEYS, min_values: int = MIN_VALUES
) -> Column:
    """Return the absolute ``zscore`` of ``value`` over its entire series."""
    return F.abs(zscore("value", full_series_window(keys), min_values))


def is_anomaly(threshold: float = THRESHOLD) -> Column:
    """Return whether the ``anomaly_zscore`` column exceeds ``threshold``; false if it is null."""
    return expr(f"(anomaly_zscore > double('{threshold}')) IS TRUE")


def flag_anomalies(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    threshold: float = THRESHOLD,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Add ``anomaly_zscore`` and ``is_anomaly``.

    Outliers are flagged, not removed: a real shock is indistinguishable from a data entry error.
    """
    scored_df = df.withColumn("anomaly_zscore", anomaly_zscore(keys, min_values))
    return scored_df.withColumn("is_anomaly", is_anomaly(threshold))


def trailing_outliers(
    df: DataFrame,
    window_size: int,
    keys: Sequence[str] = SERIES_KEYS,
    threshold: float = THRESHOLD,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Return the non-null values that are outliers against the preceding ``window_size`` values.

    Adds ``n_baseline``, ``baseline_mean``, ``baseline_stddev`` and the signed ``zscore``. Running
    sums of squares would permanently lose precision after a huge value, and a sliding window frame
    in Spark is several times slower, so each baseline is recomputed in NumPy.
    """

    def find_outliers(series: np.ndarray) -> list[tuple]:
        padded = np.concatenate([np.full(window_size, np.nan), series[:-1]])
        baselines = sliding_window_view(padded, window_size)[min_values:]
        positions = np.arange(min_values, len(series))
        counts = np.minimum(positions, window_size)
        # Subtract each baseline's last value, so a constant baseline has a stddev of exactly 0.
        deltas = baselines - baselines[:, -1:]
        mean_deltas = np.nansum(deltas, axis=1) / counts
        stddevs = np.sqrt(
            np.nansum((deltas - mean_deltas[:, None]) ** 2, axis=1) / (counts - 1)
        )
        means = baselines[:, -1] + mean_deltas
        scores = (series[positions] - means) / np.where(stddevs > 0, stddevs, np.nan)
        is_outlier = np.abs(scores).round(SCORE_DECIMALS) > threshold
        return _columns_to_rows(
            *(
                column[is_outlier]
                for column in (positions, counts, means, stddevs, scores)
            )
        )

    if not 2 <= min_values <= window_size:
        raise ValueError(
            f"A baseline of {window_size} values cannot test with {min_values} of them"
        )
    details_schema = struct_of(
        n_baseline=INT, baseline_mean=DOUBLE, baseline_stddev=DOUBLE, zscore=DOUBLE
    )
    return _search_series(df, keys, find_outliers, details_schema)


def iterative_sigma_clip(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    threshold: float = THRESHOLD,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Apply sigma clipping to non-null values until an iteration removes no more outliers.

    Returns the removed values with their iteration (``removed_in``) and ``zscore`` at that point.
    The number of iterations varies by series, so the loop runs on the executors.
    """

    def find_outliers(series: np.ndarray) -> list[tuple]:
        removed, positions = [], np.arange(len(series))
        for iteration in count(1):
            if len(series) < min_values or series.min() == series.max():
                break
            scores = np.abs(series - series.mean()) / series.std(ddof=1)
            is_outlier = scores > threshold
            if not is_outlier.any():
                break
            removed += _columns_to_rows(
                positions[is_outlier],
                np.full(is_outlier.sum(), iteration),
                scores[is_outlier],
            )
            series = series[~is_outlier]
            positions = positions[~is_outlier]
        return removed

    return _search_series(
        df, keys, find_outliers, struct_of(removed_in=INT, zscore=DOUBLE)
    )


def _search_series(
    df: DataFrame,
    keys: Sequence[str],
    detect_fn: Callable[[np.ndarray], list[tuple]],
    details_schema: StructType,
) -> DataFrame:
    """Apply ``detect_fn`` to each series and return the rows it flags, with their details.

    ``detect_fn`` receives a series' values in date order, as an array whose length is bounded by
    the calendar. It returns tuples of a position followed by the ``details_schema`` fields.
    """
    return_type = ArrayType(struct_of([*struct_of(position=INT), *details_schema]))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def search_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [detect_fn(series.values.to_numpy()) for series in batch], arrow_type
        )

    matches_expr = (
        "transform(found, one -> struct(points[one.position] AS point, one AS details))"
    )
    return (
        df.groupBy(*keys)
        .agg(sort_array(collect_list(struct("date", "value"))).alias("points"))
        .withColumn("found", search_batch("points.value"))
        .selectExpr(*keys, f"inline({matches_expr})")
        .select(*keys, "point.*", "details.*")
        .drop("position")
    )


def _columns_to_rows(*columns: np.ndarray) -> list[tuple]:
    return list(zip(*(column.tolist() for column in columns), strict=True))
