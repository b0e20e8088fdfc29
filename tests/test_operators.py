"""Tests for generic operators, with inputs large enough to exercise their distributed code paths."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from macroloom.functions.calendar import (
    calendar_date,
    calendar_position,
    is_on_calendar,
)
from macroloom.operators.clustering import with_clusters
from macroloom.operators.comovement import correlated_clusters
from macroloom.operators.components import component_roots
from macroloom.operators.learning import linear_prediction, logistic_probability
from macroloom.operators.neighbors import SearchSettings, nearest_neighbors
from macroloom.operators.outliers import trailing_outliers
from macroloom.operators.periods import tag_recessions
from macroloom.operators.regimes import estimate_contraction_probabilities
from macroloom.operators.regression import fit_least_squares
from macroloom.operators.runs import with_previous_value
from macroloom.operators.trends import with_hp_trend
from macroloom.plans.cycles.dating import regime_switching_model
from macroloom.plans.quality.anomalies import classify_anomalies
from macroloom.schemas import RAW_OBSERVATIONS
from macroloom.sources.inputs import InputReader
from tests.helpers import collect_columns, create_df, collect_rows, make_series
from tests.k_means import compute_best_inertia, compute_inertia


@pytest.mark.parametrize(
    ("code", "rule"), [("d", "B"), ("m", "MS"), ("q", "QS"), ("a", "YS")]
)
def test_calendars_match_pandas_before_and_after_unix_epoch(spark, code, rule):
    days = pd.date_range(date(1968, 1, 1), date(1972, 12, 31))
    expected = pd.date_range(days[0], days[-1], freq=rule)
    calendar_df = (
        create_df(spark, "day date, code string", [(day, code) for day in days.date])
        .withColumn("position", calendar_position("day", "code"))
        .withColumn("last_expected", calendar_date("position", "code"))
        .withColumn("is_expected", is_on_calendar("day", "code"))
    )
    actual = collect_columns(calendar_df, "day")
    expected_positions = expected.searchsorted(days, "right") - 1
    assert actual["last_expected"] == list(expected.date[expected_positions])
    assert actual["is_expected"] == list(days.isin(expected))
    assert len(set(actual["position"] - expected_positions)) == 1


@pytest.mark.parametrize("sizes", [[], [2], [4, 2]])
def test_previous_value_is_forward_filled_across_blocks(spark, sizes):
    values = [None, 1, None, None, None, None, None, 2, 3, None]
    rows = [(key, n, value) for key in "ab" for n, value in enumerate(values)]
    events_df = create_df(spark, "key string, n int, value int", rows)
    blocks = [expr(f"n DIV {size}") for size in sizes]
    result_df = with_previous_value(
        events_df, ["key"], ["n"], blocks, col("value"), "before"
    )
    assert (
        collect_columns(result_df, "key", "n")["before"]
        == [None, None, 1, 1, 1, 1, 1, 1, 2, 3] * 2
    )


def test_connected_components_resolve_long_chains(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [*zip(chain, chain[1:]), (51, 50), (50, 51), (60, 60)]
    roots = collect_rows(
        component_roots(create_df(spark, "node long, peer long", edges))
    )
    assert {row["node"]: row["root"] for row in roots} == dict.fromkeys(
        range(1, 40), 0
    ) | {51: 50}


def test_blockwise_correlation_matches_all_pairs_reference(spark):
    rng = np.random.default_rng(1)
    changes = rng.normal(size=(4, 40))[np.arange(30) % 4] + rng.normal(
        0, 0.55, (30, 40)
    )
    changes[7] = 0.3
    changes[rng.random(changes.shape) < 0.1] = np.nan
    adjacency = (
        pd.DataFrame(changes.T).corr(min_periods=30) >= 0.8
    ).to_numpy() & ~np.eye(30, dtype=bool)
    reachable = np.linalg.matrix_power(adjacency + np.eye(30), 30) > 0
    rows = [
        (
            n,
            1,
            [
                {"month": t, "move": change}
                for t, change in enumerate(row)
                if not np.isnan(change)
            ],
        )
        for n, row in enumerate(changes)
    ]
    schema = "id long, group int, history array<struct<month int, move double>>"
    members_df = create_df(spark, schema, rows)
    clusters = collect_columns(
        correlated_clusters(members_df, 30, 0.8, block_size=7), "id"
    )
    assert clusters["n_links"] == adjacency.sum(1).tolist()
    assert clusters["root"] == reachable.argmax(1).tolist()


@pytest.mark.parametrize(("n_probes", "min_recall"), [(32, 1.0), (10, 0.93)])
def test_nearest_neighbors_recall_with_duplicate_vectors(spark, n_probes, min_recall):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 12))
    vectors[:500] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    rows_with_zero_vector = enumerate([*vectors.tolist(), [0.0] * 12])
    df = create_df(spark, "id long, vector array<double>", rows_with_zero_vector)
    neighbors = nearest_neighbors(
        df, 5, SearchSettings(n_probes, block_size=400)
    ).toPandas()
    assert (
        len(neighbors.drop_duplicates(["id", "neighbor_id"]))
        == len(neighbors)
        == 5 * len(vectors)
    )
    np.testing.assert_allclose(
        neighbors.similarity,
        similarities[neighbors.id, neighbors.neighbor_id],
        atol=1e-12,
    )
    assert (
        np.mean(neighbors.similarity >= np.sort(similarities)[neighbors.id, -5] - 1e-12)
        >= min_recall
    )


def test_cluster_inertia_is_close_to_best_of_many_restarts(spark):
    points = np.random.default_rng(3).standard_t(2, (3000, 3))
    df = create_df(spark, "x double, y double, z double", points.tolist())
    clustered = with_clusters(df, df.columns, 4).toPandas()
    scaled = (
        clustered[df.columns]
        .pipe(lambda rows: (rows - rows.mean()) / rows.std())
        .to_numpy()
    )
    assert compute_inertia(
        scaled, clustered.cluster_id.to_numpy()
    ) <= 1.02 * compute_best_inertia(scaled, 4)


def test_fewer_than_k_distinct_points_get_one_cluster_each(spark):
    df = create_df(spark, "x double, y double", [(1, 5), (1, 5), (2, 5)])
    assert collect_columns(with_clusters(df, ["x", "y"], 4), "x")["cluster_id"] == [
        0,
        0,
        1,
    ]


def test_least_squares_skips_groups_with_collinear_features(spark):
    exact = [("exact", n, n % 3, 1 + 2 * n - 3 * (n % 3)) for n in range(9)]
    collinear = [("collinear", n / 10, 7 - n * 0.3, n % 2) for n in range(9)]
    df = create_df(spark, "key string, a double, b double, y double", exact + collinear)
    (fit,) = collect_rows(fit_least_squares(df, ["key"], "y", ["a", "b"]))
    assert [fit["intercept"], fit["a_coef"], fit["b_coef"]] == pytest.approx([1, 2, -3])


@pytest.mark.parametrize(
    "rows", [[(1, 2, 3)], [(1, 2, 0), (2, 2, 0)], [(1, 2, 1), (2, 4, 5)]]
)
def test_pooled_regression_handles_insufficient_training_data(spark, rows):
    df = create_df(spark, "a double, b double, y double", rows)
    fitted = collect_columns(
        df.withColumn("fit", linear_prediction(df, "y", ["a", "b"]))
    )
    assert fitted["fit"] == pytest.approx(fitted["y"], abs=1e-4)


def test_logistic_probability_requires_both_classes_and_is_never_zero_or_one(spark):
    df = create_df(spark, "a double, y int", [(-9, 0), (-1, 0), (1, 1), (9, 1)])
    assert logistic_probability(df.where("y = 1"), "y", ["a"]) is None
    scored_df = df.withColumn("probability", logistic_probability(df, "y", ["a"]))
    assert all(0 < value < 1 for value in collect_columns(scored_df)["probability"])


def test_extreme_value_outside_trailing_window_does_not_affect_baseline(spark):
    values = [1e18, *[0.1, 0.3] * 6, 5.0, *[0.7] * 12, 9.0]
    df = create_df(
        spark,
        RAW_OBSERVATIONS,
        make_series(values) + make_series([1], series_id="SHORT"),
    )
    (outlier,) = collect_rows(trailing_outliers(df, 12))
    assert (outlier["value"], outlier["n_baseline"]) == (5.0, 12)
    assert outlier["baseline_stddev"] == pytest.approx(
        np.std([0.1, 0.3] * 6, ddof=1), abs=1e-15
    )


def test_hp_trend_recovers_linear_series_with_gaps(spark):
    rows = [("LINE", n, 1e8 + 1e5 * n) for n in range(300) if n % 7 != 3]
    monthly_df = create_df(
        spark, "series_id string, month_number int, value double", rows
    )
    trend = collect_columns(with_hp_trend(monthly_df), "month")["trend"]
    np.testing.assert_allclose(trend, 1e8 + 1e5 * np.arange(300), rtol=0, atol=1e-6)


def test_synthetic_regimes_are_recovered(spark):
    is_contraction = np.arange(300) % 75 >= 62
    signal = np.random.default_rng(4).normal(np.where(is_contraction, -2.0, 0.5))
    rows = [(1, n, None if n % 31 == 5 else value) for n, value in enumerate(signal)]
    monthly_df = create_df(
        spark, "key int, month_number int, signal double", [*rows, (2, 0, 1.0)]
    )
    fitted = collect_columns(
        estimate_contraction_probabilities(monthly_df, "key", ["signal"]), "month"
    )
    assert np.mean((np.array(fitted["probability"]) > 0.5) == is_contraction) > 0.96


def test_unsupervised_regimes_match_recession_periods(spark, folders):
    regimes_df = regime_switching_model(spark, folders["medium"])
    recessions_df = InputReader(spark, folders["medium"]).recessions
    tagged_months = tag_recessions(regimes_df, recessions_df, "month").toPandas()
    mean_probability = tagged_months.groupby("in_recession").probability.mean()
    assert mean_probability[True] > 0.7
    assert mean_probability[False] < 0.1


def test_classifies_anomalies_by_kind(spark):
    baseline = [5.0, 5.1] * 40
    cases = {"slip": [51.0], "spike": [20.0], "shock": [14.0, 13.0]}
    rows = [
        row
        for name, outliers in cases.items()
        for row in make_series(baseline + outliers + baseline, series_id=name)
    ]
    anomalies = collect_columns(
        classify_anomalies(create_df(spark, RAW_OBSERVATIONS, rows)), "series_id"
    )
    assert anomalies["kind"] == ["shock", "shock", "decimal_slip", "spike"]
    assert anomalies["suggested_value"] == [None, None, 5.1, None]
