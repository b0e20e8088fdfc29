"""Tests for impulse responses, panel regressions and structural breaks, validated against NumPy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from macroloom.plans.models import dynamics
from tests.helpers import (
    month,
    make_registry_row,
    collect_rows,
    make_series,
    write_table,
)


def write_economies(data_dir, economies):
    """Write monthly series keyed by economy and indicator. NaN represents a missing value."""
    raw_rows, registry_rows = [], []
    for economy, indicators in economies.items():
        for indicator, values in indicators.items():
            series_id = f"{indicator} {economy}"
            registry_rows.append(
                make_registry_row(series_id, economy_id=economy, indicator=indicator)
            )
            raw_rows += make_series(map(float, values), series_id=series_id)
    write_table(data_dir, "raw_observations", raw_rows)
    write_table(data_dir, "series_registry", registry_rows)
    return str(data_dir)


def test_impulse_responses_match_companion_matrix_powers(spark, tmp_path):
    rng = np.random.default_rng(0)
    valid_series = dict(
        zip(["unemployment_rate", "cpi", "fed_funds_rate"], rng.random((3, 100)) + 4)
    )
    valid_series["unemployment_rate"][50] = np.nan
    fixed_rate_series = valid_series | {"fed_funds_rate": np.full(100, 0.1)}
    short_series = {name: values[:78] for name, values in valid_series.items()}
    data_dir = write_economies(
        tmp_path, {1: valid_series, 2: fixed_rate_series, 3: short_series}
    )
    actual = (
        dynamics.policy_shock_responses(spark, data_dir)
        .toPandas()
        .sort_values("horizon")
    )

    indicators_df = pd.DataFrame(valid_series).assign(
        cpi=lambda df: 100 * (df.cpi / df.cpi.shift(12) - 1)
    )
    lagged = (
        pd.concat([indicators_df.shift(lag) for lag in range(4)], axis=1)
        .dropna()
        .to_numpy()
    )
    slopes = np.linalg.lstsq(
        np.insert(lagged[:, 3:], 9, 1, axis=1), lagged[:, :3], rcond=None
    )[0][:9]
    companion = np.vstack([slopes.T, np.eye(6, 9)])
    assert list(zip(actual.economy_id, actual.n_months)) == [(1, 81)] * 37
    expected = [
        np.linalg.matrix_power(companion, horizon)[:3, 2] for horizon in range(37)
    ]
    np.testing.assert_allclose(actual.iloc[:, 3:], expected, atol=1e-9)


def test_panel_estimates_match_dummy_variable_regression(spark, tmp_path):
    rng = np.random.default_rng(1)
    economies = {}
    quarterly_dfs = []
    for economy in range(7):
        monthly_df = pd.DataFrame(
            rng.random((75, 2)), columns=["real_gdp", "unemployment_rate"]
        )
        monthly_df = monthly_df.mask(rng.random(monthly_df.shape) < 0.5)[
            : 75 - 11 * economy
        ]
        economies[economy] = monthly_df.to_dict("list")
        quarterly_dfs.append(
            monthly_df.groupby(monthly_df.index // 3).mean().rename_axis("quarter")
        )
    result_df = dynamics.growth_unemployment_panel(
        spark, write_economies(tmp_path, economies)
    )

    assert result_df.count() == 9
    for horizon, *actual in result_df.collect():
        economy_dfs = [
            pd.DataFrame(
                {
                    "x": 100 * np.log(gdp).diff(),
                    "y": rate.diff(horizon + 1).shift(-horizon),
                }
            )
            for gdp, rate in (
                (df.real_gdp, df.unemployment_rate) for df in quarterly_dfs
            )
        ]
        panel = (
            pd.concat(economy_dfs, keys=range(7), names=["economy"])
            .dropna()
            .reset_index()
        )
        dummies = pd.get_dummies(panel[["economy", "quarter"]].astype(str)).to_numpy(
            float
        )
        x_resid, y_resid = (
            panel[col] - dummies @ np.linalg.lstsq(dummies, panel[col], rcond=None)[0]
            for col in "xy"
        )
        slope = x_resid @ y_resid / (x_resid @ x_resid)
        std_error = np.linalg.norm(
            (x_resid * (y_resid - slope * x_resid)).groupby(panel.economy).sum()
        ) / (x_resid @ x_resid)
        assert actual == pytest.approx(
            [len(panel), panel.economy.nunique(), slope, std_error]
        )


def test_single_economy_panel_returns_no_estimates(spark, tmp_path):
    indicators = {
        "real_gdp": np.arange(1, 60) ** 2,
        "unemployment_rate": np.arange(59) % 7,
    }
    data_dir = write_economies(tmp_path, {1: indicators})
    assert dynamics.growth_unemployment_panel(spark, data_dir).isEmpty()


def test_structural_breaks_minimize_segmentation_cost(spark, tmp_path):
    growth_rates = np.repeat([2, 9, 4], [30, 20, 40]) + np.random.default_rng(2).normal(
        size=90
    )
    levels = np.exp(np.cumsum([0, *growth_rates]) / 1200)
    indicators = {
        "cpi": levels,
        "pce": levels[:48],
        "core_cpi": np.ones(90),
        "gdp": levels,
    }
    data_dir = write_economies(tmp_path, {1: indicators})
    regimes = collect_rows(dynamics.structural_breaks(spark, data_dir), "first_month")

    def compute_cost(segments):
        penalty = 3 * np.log(90) * growth_rates.var(ddof=1)
        total = sum(len(segment) * segment.var() + penalty for segment in segments)
        return total if min(map(len, segments)) >= 24 else np.inf

    candidates = (
        breakpoints for n in range(3) for breakpoints in combinations(range(24, 67), n)
    )
    optimal = min(
        (np.split(growth_rates, breakpoints) for breakpoints in candidates),
        key=compute_cost,
    )
    assert [regime["n_months"] for regime in regimes] == [
        len(segment) for segment in optimal
    ] and len(optimal) == 3
    assert [regime["mean_growth"] for regime in regimes] == pytest.approx(
        [segment.mean() for segment in optimal]
    )
    assert (regimes[0]["first_month"], regimes[-1]["last_month"]) == (
        month(1),
        month(90),
    )
