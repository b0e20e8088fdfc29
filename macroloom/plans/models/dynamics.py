"""Models of economic dynamics: impulse responses, local projections and structural breaks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    concat,
    count,
    inline,
    log,
    posexplode,
)

from macroloom.functions.calendar import month_number, month_start
from macroloom.functions.numbers import positive
from macroloom.operators.monthly import (
    indicator_panel,
    collect_monthly_history,
    monthly_values,
    lag_months,
    yearly_ratio,
)
from macroloom.operators.panels import two_way_slopes
from macroloom.operators.registry import filter_by_indicators
from macroloom.sources.inputs import InputReader

# Maps each vector autoregression (VAR) variable to its response column. The policy rate is last.
RESPONSE_COLUMNS = {
    "unemployment_rate": "unemployment_response",
    "inflation": "inflation_response",
    "fed_funds_rate": "rate_response",
}
N_LAGS = 3
MIN_FIT_MONTHS = 60
RESPONSE_MONTHS = 36

# A fit is rank-deficient if a singular value of the scaled, centered lag matrix is at most this.
MIN_SPREAD = 1e-9

EFFECT_QUARTERS = 8

GROWING_INDICATORS = ("cpi", "core_cpi", "pce", "nonfarm_payrolls", "m2_money_supply")
MIN_SEGMENT_MONTHS = 24

# The penalty per segment is this factor * variance of the growth rates * log(sample size).
SEGMENT_PENALTY = 3


def estimate_rate_shock_responses(panel: DataFrame) -> DataFrame:
    """Fit a VAR per economy and compute its impulse responses to a unit policy rate shock."""
    current = array(*RESPONSE_COLUMNS)
    with_lags = concat(
        current, *(lag_months(current, lag) for lag in range(1, N_LAGS + 1))
    )
    monthly = panel.select("economy_id", with_lags.alias("row"))
    complete_rows = monthly.filter("forall(row, x -> x IS NOT NULL)")
    per_economy = complete_rows.groupBy("economy_id").agg(
        count("*").alias("n_months"), collect_list("row").alias("rows")
    )
    impulse_responses = arrow_udf(_compute_impulse_responses, "array<array<double>>")(
        "rows"
    )
    steps = per_economy.filter(col("n_months") >= MIN_FIT_MONTHS).select(
        "economy_id", "n_months", posexplode(impulse_responses).alias("horizon", "step")
    )
    responses = (
        steps.step[i].alias(name) for i, name in enumerate(RESPONSE_COLUMNS.values())
    )
    return steps.select("economy_id", "horizon", "n_months", *responses)


def pair_growth_with_future_unemployment(panel: DataFrame) -> DataFrame:
    """Pair quarterly GDP growth ``x`` with the cumulative unemployment change ``y`` per horizon."""
    quarter = month_number("trunc(month, 'quarter')").alias("month_number")
    quarterly = panel.groupBy("economy_id", quarter).agg(
        avg("real_gdp").alias("output"), avg("unemployment_rate").alias("rate")
    )
    horizons = range(EFFECT_QUARTERS + 1)
    changes = (lag_months("rate", -3 * h) - lag_months("rate", 3) for h in horizons)
    growth = 100 * log(positive("output") / positive(lag_months("output", 3)))
    return (
        quarterly.withColumns({"x": growth, "changes": array(*changes)})
        .select(
            "economy_id",
            "month_number",
            "x",
            posexplode("changes").alias("horizon", "y"),
        )
        .dropna()
    )


def find_growth_segments(monthly: DataFrame) -> DataFrame:
    """Segment each series' annualized monthly growth by minimizing the penalized squared error."""
    ratio = positive("value") / positive(lag_months("value", 1, "series_id"))
    growth_rates = monthly.withColumn("growth", 1200 * log(ratio)).filter(
        "growth IS NOT NULL"
    )
    can_segment = (count("*") >= 2 * MIN_SEGMENT_MONTHS) & (
        F.min("growth") < F.max("growth")
    )
    histories = growth_rates.groupBy("series_id").agg(
        collect_monthly_history("growth").alias("history"),
        can_segment.alias("divisible"),
    )
    segment_udf = arrow_udf(
        _find_optimal_segments,
        "array<struct<start: int, n_months: long, mean: double>>",
    )
    segments = histories.filter("divisible").select(
        "*", inline(segment_udf("history.growth"))
    )
    return segments.select(
        "series_id",
        month_start("history[start].month_number").alias("first_month"),
        month_start("history[start + n_months - 1].month_number").alias("last_month"),
        "n_months",
        col("mean").alias("mean_growth"),
    )


def policy_shock_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each economy's three-year impulse response to a one-point policy rate increase."""
    inputs = InputReader(spark, data_dir)
    indicators = ("unemployment_rate", "cpi", "fed_funds_rate")
    panel = indicator_panel(inputs.raw, inputs.registry, *indicators)
    return estimate_rate_shock_responses(
        panel.withColumn("inflation", 100 * (yearly_ratio("cpi") - 1))
    )


def growth_unemployment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unemployment's two-year response to one point of GDP growth across economies."""
    inputs = InputReader(spark, data_dir)
    panel = indicator_panel(
        inputs.raw, inputs.registry, "real_gdp", "unemployment_rate"
    )
    examples = pair_growth_with_future_unemployment(panel)
    slopes = two_way_slopes(examples, "horizon", "economy_id", "month_number")
    return slopes.withColumnRenamed("n_units", "n_economies")


def structural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structural breaks in the mean growth of prices, payrolls and money supply."""
    inputs = InputReader(spark, data_dir)
    series = filter_by_indicators(inputs.registry, *GROWING_INDICATORS)
    return find_growth_segments(monthly_values(inputs.raw, series))


def _compute_impulse_responses(economies: pa.Array) -> pa.Array:
    n_vars = len(RESPONSE_COLUMNS)

    def compute_response(rows: np.ndarray) -> list | None:
        current = rows[:, :n_vars]
        lagged = rows[:, n_vars:]
        scale = np.maximum(np.linalg.norm(lagged, axis=0), np.finfo(float).tiny)
        design = (lagged - lagged.mean(0)) / scale
        coefs, _, _, singular_vals = np.linalg.lstsq(
            design, current - current.mean(0), rcond=None
        )
        if singular_vals.min() <= MIN_SPREAD:
            return None
        responses = [*np.zeros((N_LAGS - 1, n_vars)), np.eye(n_vars)[-1]]
        for _ in range(RESPONSE_MONTHS):
            responses.append(
                np.concatenate(responses[: -N_LAGS - 1 : -1]) / scale @ coefs
            )
        return responses[N_LAGS - 1 :]

    matrices = (
        rows.values.flatten().to_numpy().reshape(len(rows), -1) for rows in economies
    )
    return pa.array(
        list(map(compute_response, matrices)), pa.list_(pa.list_(pa.float64()))
    )


def _find_optimal_segments(histories: pa.Array) -> pa.Array:
    """Segment each history at its change points by optimal partitioning (dynamic programming)."""

    def segment_series(growth_rates: np.ndarray) -> list[tuple]:
        n = len(growth_rates)
        sums = np.cumsum(np.append(0, growth_rates - growth_rates.mean()))
        penalty = SEGMENT_PENALTY * np.log(n) * growth_rates.var(ddof=1)
        # Costs omit the total sum of squares, which is the same for every segmentation.
        costs = np.append(0, np.full(n, np.inf))
        starts = np.zeros(n + 1, int)
        for end in range(MIN_SEGMENT_MONTHS, n + 1):
            splits = np.arange(end - MIN_SEGMENT_MONTHS + 1)
            totals = (
                costs[splits]
                + penalty
                - (sums[end] - sums[splits]) ** 2 / (end - splits)
            )
            costs[end], starts[end] = totals.min(), totals.argmin()
        segments = []
        while n:
            segments.append(
                (starts[n], n - starts[n], growth_rates[starts[n] : n].mean())
            )
            n = starts[n]
        return segments

    segment_type = pa.struct(
        {"start": pa.int32(), "n_months": pa.int64(), "mean": pa.float64()}
    )
    return pa.array(
        [segment_series(history.values.to_numpy()) for history in histories],
        pa.list_(segment_type),
    )
