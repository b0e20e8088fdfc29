"""Smooth monthly series with the Hodrick-Prescott filter and Holt's linear method."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    inline,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
)

from macroloom.operators.histories import transform_histories

# Standard Hodrick-Prescott penalty for monthly data: the quarterly value of 1600 scaled by 3**4.
MONTHLY_HP_LAMBDA = 129_600.0

# Fractions of the prediction error used to update the level and slope in exponential smoothing.
LEVEL_GAIN = 0.5
SLOPE_GAIN = 0.05

MIN_MONTHS = 24


def with_hp_trend(
    monthly_df: DataFrame,
    hp_lambda: float = MONTHLY_HP_LAMBDA,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Return each series' ``value`` and Hodrick-Prescott ``trend`` for every month in its range.

    The trend minimises the sum of squared residuals plus ``hp_lambda`` times the sum of its
    squared second differences. Missing months have zero weight but still get a trend value.
    """

    def apply_hp_filter(
        batch: np.ndarray, in_range_mask: np.ndarray
    ) -> list[np.ndarray]:
        values = batch[..., 0]
        mean = np.nanmean(values, axis=0)
        return [values, mean + _solve_hp_trend(values - mean, in_range_mask, hp_lambda)]

    return transform_histories(
        monthly_df,
        "series_id",
        ["value"],
        ["value", "trend"],
        apply_hp_filter,
        min_months,
    )


def with_holt_state(
    histories_df: DataFrame,
    level_gain: float = LEVEL_GAIN,
    slope_gain: float = SLOPE_GAIN,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Apply Holt's linear smoothing to each row's ``history``, extrapolating over missing months.

    Adds the final ``month_number``, ``level`` and ``slope``, and the ``rmse`` of the in-sample
    predictions.
    """

    def build_state(
        month: Column, level: Column, slope: Column, sum_squared_errors: Column
    ) -> Column:
        return struct(
            month.alias("month_number"),
            level.alias("level"),
            slope.alias("slope"),
            sum_squared_errors.alias("squares"),
        )

    def update_state(state: Column, observation: Column) -> Column:
        predicted = (
            state.level + (observation.month_number - state.month_number) * state.slope
        )
        error = observation.value - predicted
        return build_state(
            observation.month_number,
            predicted + level_gain * error,
            state.slope + slope_gain * error,
            state.squares + error * error,
        )

    first_observation = get("history", 0)
    n_errors = size("history") - 1
    initial_state = build_state(
        first_observation.month_number, first_observation.value, lit(0.0), lit(0.0)
    )
    final_state = aggregate(
        F.slice("history", 2, n_errors), initial_state, update_state
    )
    return (
        histories_df.filter(size("history") >= min_months)
        .select("*", n_errors.alias("n_errors"), inline(array(final_state)))
        .withColumn("rmse", sqrt(try_divide("squares", "n_errors")))
        .drop("squares", "n_errors")
    )


def _solve_hp_trend(
    values: np.ndarray, in_range_mask: np.ndarray, hp_lambda: float
) -> np.ndarray:
    """Solve the HP filter's pentadiagonal system by Gaussian elimination in O(n_months) time.

    Uses extended precision because the system is ill-conditioned and loses about six digits.
    """
    n_months, n_series = values.shape
    diag, off_diag1, off_diag2, rhs, trend = np.zeros(
        (5, n_months + 2, n_series), np.longdouble
    )
    diag[:n_months] = ~np.isnan(values) | ~in_range_mask
    rhs[:n_months] = np.nan_to_num(values)
    off_diag2[: n_months - 2] = hp_lambda * in_range_mask[2:]
    diag += (
        off_diag2 + 4 * np.roll(off_diag2, 1, axis=0) + np.roll(off_diag2, 2, axis=0)
    )
    off_diag1 -= 2 * (off_diag2 + np.roll(off_diag2, 1, axis=0))
    for t in range(n_months):
        multiplier1 = off_diag1[t] / diag[t]
        multiplier2 = off_diag2[t] / diag[t]
        diag[t + 1] -= multiplier1 * off_diag1[t]
        off_diag1[t + 1] -= multiplier1 * off_diag2[t]
        diag[t + 2] -= multiplier2 * off_diag2[t]
        rhs[t + 1] -= multiplier1 * rhs[t]
        rhs[t + 2] -= multiplier2 * rhs[t]
    for t in reversed(range(n_months)):
        trend[t] = (
            rhs[t] - off_diag1[t] * trend[t + 1] - off_diag2[t] * trend[t + 2]
        ) / diag[t]
    return trend[:n_months].astype(float)
