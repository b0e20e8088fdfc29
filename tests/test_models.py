"""Test jobs with no SQL equivalent against brute-force NumPy results on the same monthly values."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pytest

from macroloom.jobs import JOBS
from tests.comparison import run_sql_definition, run_sql
from tests.helpers import run_cases_concurrently
from tests.k_means import compute_best_inertia, compute_inertia

pytestmark = pytest.mark.parametrize("tables", ["awkward", "medium"])


def parametrize_job(name):
    return pytest.mark.parametrize("job", [name])


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_job(job, tables):
        return (
            JOBS[job](spark, folders[tables]).toArrow().to_pandas(date_as_object=False)
        )

    yield from run_cases_concurrently(request, run_job)


@pytest.fixture
def result(results, job, tables):
    return results(job, tables)


@pytest.fixture
def data_dir(folders, tables):
    return folders[tables]


@cache
def table(name, data_dir):
    return run_sql_definition(name, data_dir).to_pandas(date_as_object=False)


def load_monthly_series(data_dir, condition="value == value"):
    """Return each series' values on a continuous monthly index, keyed by series ID."""
    groups = table("monthly_values", data_dir).query(condition).groupby("series_id")
    return {
        series_id: rows.set_index("month").value.sort_index().asfreq("MS")
        for series_id, rows in groups
    }


def per_economy(data_dir, func):
    """Apply ``func`` to each economy's month-by-indicator panel and concatenate the results."""
    monthly = table("monthly_values", data_dir).dropna(subset="economy_id")
    panels = {
        int(economy_id): rows.pivot(index="month", columns="indicator", values="value")
        .reindex(columns=monthly.indicator.unique())
        .asfreq("MS")
        for economy_id, rows in monthly.groupby("economy_id")
    }
    return pd.concat(
        {economy_id: func(panel) for economy_id, panel in panels.items()},
        names=["economy_id"],
    )


def ratio(values, steps):
    return values.where(values > 0) / values.where(values > 0).shift(steps)


def build_design_matrix(features):
    return np.column_stack([np.ones(len(features)), features])


def fit_least_squares(features, target):
    return np.linalg.lstsq(build_design_matrix(features), target)[0]


def fit_logistic_regression(features, labels):
    """Fit using Newton's method and return a function that maps features to probabilities."""
    matrix, weights = build_design_matrix(features), np.zeros(features.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-matrix @ weights))
        weights += np.linalg.solve(
            matrix.T * (p * (1 - p)) @ matrix, matrix.T @ (labels - p)
        )
    return lambda rows: 1 / (1 + np.exp(-build_design_matrix(rows) @ weights))


def fit_exponential_smoothing(values):
    level, slope, errors = values.iloc[0], 0.0, []
    for value in values.iloc[1:]:
        level += slope
        if not np.isnan(value):
            errors.append(value - level)
            level = level + 0.5 * errors[-1]
            slope = slope + 0.05 * errors[-1]
    return level, slope, np.sqrt(np.mean(np.square(errors)))


def assert_close(result, expected, keys, tolerance=1e-7):
    if not isinstance(expected, pd.DataFrame):
        expected = pd.DataFrame(expected, columns=result.columns).set_index(keys)
    result = result.set_index(keys).sort_index()
    assert len(result) > 0
    pd.testing.assert_frame_equal(
        result,
        expected.sort_index()[result.columns],
        check_dtype=False,
        check_index_type=False,
        check_names=False,
        rtol=tolerance,
        atol=tolerance,
    )


@parametrize_job("trend_cycle_filter")
def test_trend_matches_penalised_least_squares_solution(result, data_dir):
    expected = {}
    for series_id, values in load_monthly_series(data_dir).items():
        if values.count() >= 24:
            identity = np.eye(len(values))
            observed = values.dropna()
            system = np.vstack(
                [identity[values.notna()], 360 * np.diff(identity, 2, axis=0)]
            )
            q, r = np.linalg.qr(system)
            centered_trend = np.linalg.solve(
                r, q[: len(observed)].T @ (observed - observed.mean())
            )
            trend = observed.mean() + centered_trend
            expected[series_id] = values.to_frame().assign(
                trend=trend, cycle=values - trend
            )
    assert_close(result, pd.concat(expected), ["series_id", "month"], 1e-6)


@parametrize_job("smoothing_forecast")
def test_smoothing_forecast_matches_reference(result, data_dir):
    expected = []
    for series_id, values in load_monthly_series(data_dir, "frequency == 'm'").items():
        if values.count() >= 24:
            level, slope, rmse = fit_exponential_smoothing(values)
            forecast_months = pd.date_range(values.index[-1], periods=13, freq="MS")
            expected += [
                (series_id, n, forecast_months[n], level + n * slope, rmse)
                for n in range(1, 13)
            ]
    assert_close(result, expected, ["series_id", "horizon"])


@parametrize_job("forecast_backtest")
def test_backtest_holds_out_last_year(result, data_dir):
    expected = []
    for series_id, values in load_monthly_series(data_dir, "frequency == 'm'").items():
        training = values.iloc[:-12]
        holdout = values.iloc[-12:]
        if training.count() >= 24:
            level, slope, _ = fit_exponential_smoothing(training)
            mae = (holdout - level - slope * np.arange(1, 13)).abs().mean()
            naive_mae = (holdout - training.dropna().iloc[-1]).abs().mean()
            expected.append(
                (
                    series_id,
                    holdout.count(),
                    mae,
                    naive_mae,
                    1 - mae / (naive_mae or np.nan),
                )
            )
    assert_close(result, expected, ["series_id"])


@parametrize_job("repeated_outlier_clipping")
def test_iterative_sigma_clipping_matches_reference(result, data_dir):
    remaining = table("present_values", data_dir)
    removed = []
    while not removed or len(removed[-1]):
        values = remaining.groupby("series_id").value
        is_eligible = (values.transform("size") >= 10) & (
            values.transform("nunique") > 1
        )
        zscore = (remaining.value - values.transform("mean")).abs() / values.transform(
            "std"
        )
        is_outlier = is_eligible & (zscore > 4)
        removed.append(
            remaining.assign(removed_in=len(removed) + 1, zscore=zscore)[is_outlier]
        )
        remaining = remaining[~is_outlier]
    assert len(removed) > 2
    keys = ["series_id", "date"]
    assert_close(result, pd.concat(removed).set_index(keys), keys)


@parametrize_job("common_cycle_factor")
def test_factor_is_first_principal_component(result, data_dir):
    def compute_first_component(panel):
        payroll_ratio = ratio(panel.nonfarm_payrolls, 12)
        openings_ratio = ratio(panel.job_openings, 12)
        signals = pd.concat(
            [payroll_ratio, openings_ratio, -panel.unemployment_rate.diff(12)], axis=1
        ).dropna()
        if len(signals) < 36 or (signals.std() < 1e-12).any():
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(signals.corr())
        weights = eigenvectors[:, -1] * np.sign(eigenvectors[0, -1])
        factor = (signals - signals.mean()) / signals.std() @ weights
        return pd.DataFrame({"factor": factor, "explained_share": eigenvalues[-1] / 3})

    assert_close(
        result, per_economy(data_dir, compute_first_component), ["economy_id", "month"]
    )


@parametrize_job("autoregressive_forecast")
def test_autoregressive_forecast_matches_reference(result, data_dir):
    indicator_filter = "indicator in ('unemployment_rate', 'nonfarm_payrolls', 'cpi')"
    expected = []
    for series_id, values in load_monthly_series(data_dir, indicator_filter).items():
        changes = pd.DataFrame(
            {lag: values.diff().shift(lag) for lag in range(4)}
        ).dropna()
        lagged = changes[[1, 2, 3]]
        if (
            len(changes) >= 36
            and np.linalg.matrix_rank(build_design_matrix(lagged)) == 4
        ):
            weights = fit_least_squares(lagged, changes[0])
            origin = changes.index[-1]
            rmse = np.sqrt(
                np.mean((changes[0] - build_design_matrix(lagged) @ weights) ** 2)
            )
            change_history = list(changes.iloc[-1])
            for _ in range(12):
                change_history.insert(0, weights @ [1, *change_history[:3]])
            forecast = values[origin] + sum(change_history[:12])
            expected.append((series_id, len(changes), *weights, rmse, origin, forecast))
    assert_close(result, expected, ["series_id"])


@parametrize_job("policy_rule_fit")
def test_policy_rule_fit_matches_reference(result, data_dir):
    def build_regression_inputs(panel):
        inflation = 100 * (ratio(panel.cpi, 12) - 1)
        return pd.concat(
            [panel.fed_funds_rate, inflation, panel.unemployment_rate], axis=1
        )

    expected = []
    for economy_id, rows in (
        per_economy(data_dir, build_regression_inputs).dropna().groupby("economy_id")
    ):
        rate, features = rows.iloc[:, 0], rows.iloc[:, 1:]
        if (
            len(rows) >= 36
            and rate.nunique() > 1
            and np.linalg.matrix_rank(build_design_matrix(features)) == 3
        ):
            weights = fit_least_squares(features, rate)
            residuals = rate - build_design_matrix(features) @ weights
            fit_stats = (
                1 - residuals.var() / rate.var(),
                rows.index[-1][1],
                residuals.iloc[-1],
            )
            expected.append((economy_id, len(rows), *weights, *fit_stats))
    assert_close(result, expected, ["economy_id"])


@parametrize_job("gdp_nowcast")
def test_nowcast_is_trained_on_earlier_quarters_only(result, data_dir):
    def build_quarterly_examples(panel):
        means = panel.resample("QS").mean()
        counts = panel.resample("QS").count()
        complete_quarters = means.where(counts == 3)
        return pd.DataFrame(
            {
                "jobs": 100 * np.log(ratio(complete_quarters.nonfarm_payrolls, 1)),
                "jobless": complete_quarters.unemployment_rate.diff(),
                "actual_growth": 100 * np.log(ratio(means.real_gdp, 1)),
            }
        )

    features = ["jobs", "jobless"]
    examples = per_economy(data_dir, build_quarterly_examples).dropna(subset=features)
    training = examples.query("month < '2019'").dropna()
    holdout = examples.query("month >= '2019'")
    predicted = build_design_matrix(holdout[features]) @ fit_least_squares(
        training[features], training.actual_growth
    )
    assert_close(
        result,
        holdout.assign(predicted_growth=predicted),
        ["economy_id", "quarter_start"],
    )


@parametrize_job("house_price_forecast")
def test_house_price_forecast_is_trained_on_earlier_years_only(result, data_dir):
    def build_monthly_examples(panel):
        growth = 100 * np.log(ratio(panel.house_price_index, 12))
        unemployment_change = panel.unemployment_rate.diff(12)
        return panel.assign(
            growth=growth, jobless=unemployment_change, actual_growth=growth.shift(-12)
        )

    features = ["growth", "fed_funds_rate", "jobless"]
    examples = per_economy(data_dir, build_monthly_examples).dropna(subset=features)
    training = examples.query("month < '2018'").dropna(subset="actual_growth")
    holdout = examples.query("month >= '2019'")
    predicted = build_design_matrix(holdout[features]) @ fit_least_squares(
        training[features], training.actual_growth
    )
    assert_close(
        result, holdout.assign(predicted_growth=predicted), ["economy_id", "month"]
    )


@parametrize_job("recession_probability")
def test_recession_probability_matches_reference(result, data_dir):
    features = ["yield_spread_10y2y", "fed_funds_rate", "jobless"]
    monthly = per_economy(
        data_dir, lambda panel: panel.assign(jobless=panel.unemployment_rate.diff(12))
    )
    valid_recessions_query = (
        "SELECT * FROM recession_periods WHERE recession_start <= recession_end"
    )
    pre_recession_keys = {
        (
            row["economy_id"],
            pd.Timestamp(row["recession_start"]) - pd.DateOffset(months=n, day=1),
        )
        for row in run_sql(valid_recessions_query, data_dir).to_pylist()
        for n in range(1, 13)
    }
    examples = monthly.assign(label=monthly.index.isin(pre_recession_keys) * 1).dropna(
        subset=features
    )
    training = examples.query("month < '2018'")
    holdout = examples.query("'2019' <= month < '2024'")
    probability = fit_logistic_regression(training[features], training.label)(
        holdout[features]
    )
    assert_close(
        result, holdout.assign(probability=probability), ["economy_id", "month"], 2e-3
    )


@parametrize_job("loan_default_model")
def test_loan_default_model_matches_reference(result, data_dir):
    upper_bounds = {"debt_to_income": 1, "unemployment_rate": 20, "fed_funds_rate": 20}
    raw_loans = run_sql(
        "SELECT loan_id, debt_to_income, defaulted FROM loans", data_dir
    ).to_pandas()
    loans = table("loan_macro_features", data_dir).merge(raw_loans).set_index("loan_id")
    features = (
        loans[list(upper_bounds)]
        .where(np.isfinite)
        .clip(0, list(upper_bounds.values()))
    )
    is_training = (loans.originated_on < "2020") & loans.defaulted.isin([0, 1])
    features = features.fillna(features[is_training].mean())
    loans["probability"] = fit_logistic_regression(
        features[is_training], loans.defaulted[is_training]
    )(features)
    assert_close(result, loans[loans.originated_on >= "2020"], ["loan_id"], 2e-3)


@parametrize_job("similar_economies")
def test_similar_economies_are_ranked_by_cosine_similarity(result, data_dir):
    months = pd.date_range("2015-01-01", periods=120, freq="MS")
    changes = per_economy(
        data_dir, lambda panel: panel.unemployment_rate.diff(12).reindex(months)
    )
    vectors = changes.unstack().dropna(thresh=96).fillna(0)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0).dropna()
    expected = [
        (economy_id, rank, *neighbor)
        for economy_id, similarities in (unit_vectors @ unit_vectors.T).iterrows()
        for rank, neighbor in enumerate(
            similarities.drop(economy_id).nlargest(5).items(), 1
        )
    ]
    assert_close(result, expected, ["economy_id", "position"])


@parametrize_job("economy_clusters")
def test_economy_cluster_inertia_is_close_to_reference(result, data_dir):
    def build_features(panel):
        return pd.DataFrame(
            {
                "mean_unemployment": panel.unemployment_rate,
                "mean_inflation": ratio(panel.cpi, 12) - 1,
                "mean_job_growth": ratio(panel.nonfarm_payrolls, 12) - 1,
            }
        )

    by_economy = per_economy(data_dir, build_features).groupby("economy_id")
    means = by_economy.mean()[by_economy.count().min(axis=1) >= 36]
    assert_close(result.drop(columns="cluster_id"), means, ["economy_id"])
    points = ((means - means.mean()) / means.std()).to_numpy()
    labels = result.sort_values("economy_id").cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    assert (
        compute_inertia(points, labels)
        <= 1.02 * compute_best_inertia(points, 4) + 1e-12
    )


@parametrize_job("regime_switching_model")
def test_regime_model_returns_valid_probabilities_for_consecutive_months(result):
    assert result[["probability", "filtered_probability"]].stack().between(0, 1).all()
    assert result.notna().all(axis=None)
    assert ((result.regime == "contraction") == (result.probability > 0.5)).all()
    for _, months in result.sort_values("month").groupby("economy_id").month:
        assert list(months) == list(
            pd.date_range(months.min(), months.max(), freq="MS")
        )


@parametrize_job("approx_value_quantiles")
def test_approx_quantile_rank_error_is_within_half_a_percent(result, data_dir):
    query = """SELECT indicator, year(fetched_at) AS fetch_year, list(value) AS figures
               FROM raw_observations JOIN series_registry USING (series_id)
               WHERE isfinite(value) GROUP BY ALL"""
    for row in result.merge(run_sql(query, data_dir).to_pandas(), "outer").itertuples():
        values = row.figures
        assert row.n_values == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for percentile in (1, 25, 50, 75, 99):
            estimate = getattr(row, f"p{percentile:02}")
            assert estimate in values
            assert np.mean(values < estimate) - 0.005 <= percentile / 100
            assert np.mean(values <= estimate) + 0.005 >= percentile / 100


@parametrize_job("approx_load_coverage")
def test_approx_coverage_is_within_five_percent_of_exact_counts(result, data_dir):
    query = """SELECT category, period, count(*) AS n_rows, count(DISTINCT series_id) AS n_series,
                      count(DISTINCT (series_id, date)) AS n_observations
               FROM (SELECT *, strftime(fetched_at, '%Y-%m') AS month,
                            unnest([month, month[:4], 'all']) AS period FROM raw_observations)
               GROUP BY ALL"""
    keys = ["category", "period"]
    exact = run_sql(query, data_dir).to_pandas().set_index(keys).sort_index()
    estimated = result.set_index(keys).sort_index()
    assert estimated.n_rows.equals(exact.n_rows)
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)
