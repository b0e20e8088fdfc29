"""A two-state Markov switching model per economy, fitted by expectation maximisation (EM).

Each month an economy is in one of two persistent regimes, expansion or contraction. Its
signals are normally distributed around a mean that depends on that hidden state. See Hamilton
(1989) for the model and its filter, and Kim (1994) for the smoother.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, percentile, try_divide

from macroloom.functions.numbers import clamp
from macroloom.operators.histories import transform_histories

MIN_MONTHS = 60

# An economy's fit converges once an iteration changes all its probabilities by less than this.
TOLERANCE = 1e-5

# Signals are clamped to this many robust standard deviations, so one month cannot define a regime.
MAX_DEVIATIONS = 4.0

# Initial parameters, which also act as a weak prior worth PRIOR_MONTHS months of data: a one-year
# contraction every eight years, with signals two standard deviations below normal.
PRIOR_MONTHS = 6.0
PRIOR_ENTRY = 1 / 96
PRIOR_STAY = 11 / 12
PRIOR_CONTRACTION_MEAN = -2.0


def estimate_contraction_probabilities(
    monthly_df: DataFrame,
    key: str,
    signals: Sequence[str],
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Estimate the probability of the low-growth regime for each key and month.

    ``signals`` must be procyclical, and may be null. ``probability`` is smoothed over the full
    history; ``filtered_probability`` uses no later signals, but shares the full-sample parameters.
    """
    key_window = Window.partitionBy(key)
    centred_df = monthly_df.dropna(how="all", subset=list(signals)).withColumns(
        {name: col(name) - median(name).over(key_window) for name in signals}
    )
    # For normal data, 80 percent of the absolute deviations lie within 1.28 standard deviations.
    scales = {
        name: percentile(F.abs(name), 0.8).over(key_window) / 1.28 for name in signals
    }
    scaled_df = centred_df.withColumns(
        {name: try_divide(name, scales[name]) for name in signals}
    )
    clamped_df = scaled_df.withColumns(
        {name: clamp(name, -MAX_DEVIATIONS, MAX_DEVIATIONS) for name in signals}
    )
    output_cols = ["probability", "filtered_probability"]
    return transform_histories(
        clamped_df, key, signals, output_cols, _fit_regime_model, min_months
    )


def _fit_regime_model(signals: np.ndarray, inside: np.ndarray) -> list[np.ndarray]:
    observed = ~np.isnan(signals)
    values = np.nan_to_num(signals)
    high_mean = 0.0
    low_mean = PRIOR_CONTRACTION_MEAN
    variance = 1.0
    p_entry = PRIOR_ENTRY
    p_stay = PRIOR_STAY
    results = np.full((2, *inside.shape), np.inf)
    unconverged = np.ones(inside.shape[1], bool)
    while unconverged.any():
        log_ratios = (
            observed
            * ((values - high_mean) ** 2 - (values - low_mean) ** 2)
            / (2 * variance)
        ).sum(2)
        smoothed, filtered, joint_stay = _forward_backward(
            np.exp(log_ratios.clip(-30, 30)), p_entry, p_stay
        )
        changed = (inside & (np.abs(smoothed - results[0]) >= TOLERANCE)).any(0)
        results[:, :, unconverged] = smoothed[:, unconverged], filtered[:, unconverged]
        unconverged &= changed
        low_weights = observed * smoothed[..., None]
        high_weights = observed * (1 - smoothed[..., None])
        high_mean = _shrunk_mean(high_weights * values, high_weights, 0.0)
        low_mean = _shrunk_mean(
            low_weights * values, low_weights, PRIOR_CONTRACTION_MEAN
        )
        squared_errors = (
            high_weights * (values - high_mean) ** 2
            + low_weights * (values - low_mean) ** 2
        )
        variance = _shrunk_mean(squared_errors, observed, 1.0)
        transition_mask = inside[1:]
        p_stay = _shrunk_mean(
            transition_mask * joint_stay, transition_mask * smoothed[:-1], PRIOR_STAY
        )
        joint_entry = smoothed[1:] - joint_stay
        p_entry = _shrunk_mean(
            transition_mask * joint_entry,
            transition_mask * (1 - smoothed[:-1]),
            PRIOR_ENTRY,
        )
    return list(results.clip(0, 1))


def _shrunk_mean(terms: np.ndarray, weights: np.ndarray, prior: float) -> np.ndarray:
    return (terms.sum(0) + PRIOR_MONTHS * prior) / (weights.sum(0) + PRIOR_MONTHS)


def _forward_backward(
    likelihood_ratios: np.ndarray,
    p_entry: np.ndarray | float,
    p_stay: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on monthly contraction-to-expansion likelihood ratios.

    Returns the smoothed and filtered contraction probabilities, and the joint probability that a
    month and the next are both in contraction.
    """
    predicted = np.empty_like(likelihood_ratios)
    filtered = np.empty_like(likelihood_ratios)
    p_contraction = p_entry / (p_entry + 1 - p_stay)
    for t, ratio in enumerate(likelihood_ratios):
        predicted[t] = p_entry + p_contraction * (p_stay - p_entry)
        filtered[t] = p_contraction = (
            predicted[t] * ratio / (1 + predicted[t] * (ratio - 1))
        )
    stay_weights = filtered[:-1] * p_stay / predicted[1:]
    exit_weights = filtered[:-1] * (1 - p_stay) / (1 - predicted[1:])
    smoothed = filtered.copy()
    for t in reversed(range(len(likelihood_ratios) - 1)):
        smoothed[t] = (
            exit_weights[t] + (stay_weights[t] - exit_weights[t]) * smoothed[t + 1]
        )
    return smoothed, filtered, stay_weights * smoothed[1:]
