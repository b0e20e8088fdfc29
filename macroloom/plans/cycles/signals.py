"""Compute early warning signals for recessions and evaluate their historical performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    row_number,
    struct,
    when,
)

from macroloom.functions.calendar import month_number
from macroloom.functions.numbers import (
    correlation,
    round_float_noise,
    difference,
    has_variance,
)
from macroloom.operators.monthly import (
    month_window,
    indicator_panel,
    lag_months,
    yearly_ratio,
)
from macroloom.operators.periods import with_next_recession
from macroloom.operators.runs import assign_run_ids
from macroloom.sources.inputs import InputReader

SPREAD = "yield_spread_10y2y"

MAX_LEAD_MONTHS = 24
MIN_PAIRS = 36

# Rise in smoothed unemployment, in percentage points, that signals recession onset (Sahm, 2019).
RISE_ALERT_THRESHOLD = 0.5


def score_inversions(
    raw: DataFrame, registry: DataFrame, recessions: DataFrame
) -> DataFrame:
    """Match each run of consecutive months with a negative spread to the next recession.

    The recession must start after the run's first month and within ``MAX_LEAD_MONTHS`` of it.
    """
    inverted_months_df = indicator_panel(raw, registry, SPREAD).filter(
        round_float_noise(SPREAD) < 0
    )
    is_consecutive = lag("month_number").over(month_window()) == col("month_number") - 1
    inversions_df = (
        assign_run_ids(inverted_months_df, month_window(), is_consecutive)
        .groupBy("economy_id", "run")
        .agg(
            F.min("month").alias("first_month"),
            count("*").cast("int").alias("n_months"),
        )
        .drop("run")
    )
    recession_start = col("recession_start")
    is_within_horizon = recession_start <= add_months("first_month", MAX_LEAD_MONTHS)
    return (
        with_next_recession(inversions_df, recessions, col("first_month"))
        .withColumn("recession_start", when(is_within_horizon, recession_start))
        .withColumn(
            "lead_months", month_number("recession_start") - month_number("first_month")
        )
        .withColumn("followed", recession_start.isNotNull())
    )


def compute_unemployment_alerts(
    panel_df: DataFrame, alert_rise: float = RISE_ALERT_THRESHOLD
) -> DataFrame:
    """Compare the three-month moving average of ``unemployment_rate`` with its prior 12-month low.

    The average requires all three months. ``is_onset`` marks the first month of an alert.
    """
    window_3m = month_window().rangeBetween(-2, 0)
    rate_col = "unemployment_rate"
    moving_avg = when(
        count(rate_col).over(window_3m) == 3, avg(rate_col).over(window_3m)
    )
    return (
        panel_df.withColumn("rate_3m", moving_avg)
        .withColumn(
            "prior_low", F.min("rate_3m").over(month_window().rangeBetween(-12, -1))
        )
        .withColumn("rise", difference("rate_3m", "prior_low"))
        .filter("rise IS NOT NULL")
        .withColumn("alert", col("rise") >= alert_rise)
        .withColumn("is_onset", col("alert") & ~lag_months("alert", 1).eqNullSafe(True))
        .select(
            "economy_id", "month", "rate_3m", "prior_low", "rise", "alert", "is_onset"
        )
    )


def compute_lead_correlations(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Correlate each economy's spread with its year-over-year job growth 0 to 24 months later.

    Future growth values are collected over a forward-looking window to avoid a self-join.
    ``is_best`` marks the highest correlation, with ties broken by shortest lead.
    """
    growth_struct = when(
        col("job_growth").isNotNull(),
        struct(col("month_number").alias("later_month"), "job_growth"),
    )
    future_growth = collect_list(growth_struct).over(
        month_window().rangeBetween(0, MAX_LEAD_MONTHS)
    )
    pairs_df = (
        indicator_panel(raw, registry, SPREAD, "nonfarm_payrolls")
        .withColumn("job_growth", yearly_ratio("nonfarm_payrolls") - 1)
        .withColumn("ahead", future_growth)
        .filter(col(SPREAD).isNotNull())
        .select("economy_id", "month_number", SPREAD, inline("ahead"))
    )
    rank_window = Window.partitionBy("economy_id").orderBy(
        F.round("correlation", 9).desc(), "lead_months"
    )
    return (
        pairs_df.groupBy(
            "economy_id", expr("later_month - month_number AS lead_months")
        )
        .agg(
            count("*").alias("n_pairs"),
            correlation(SPREAD, "job_growth").alias("correlation"),
            (has_variance(SPREAD) & has_variance("job_growth")).alias("both_vary"),
        )
        .filter(col("both_vary") & (col("n_pairs") >= MIN_PAIRS))
        .withColumn("is_best", row_number().over(rank_window) == 1)
        .drop("both_vary")
    )


def inversion_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a recession followed each yield curve inversion, and the lead time."""
    inputs = InputReader(spark, data_dir)
    return score_inversions(inputs.raw, inputs.registry, inputs.recessions)


def unemployment_rise_alerts(
    spark: SparkSession, data_dir: str, alert_rise: float = RISE_ALERT_THRESHOLD
) -> DataFrame:
    """Flag months where rising unemployment signals a recession under the Sahm rule."""
    inputs = InputReader(spark, data_dir)
    panel_df = indicator_panel(inputs.raw, inputs.registry, "unemployment_rate")
    return compute_unemployment_alerts(panel_df, alert_rise)


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure by how many months the yield spread leads job growth in each economy."""
    inputs = InputReader(spark, data_dir)
    return compute_lead_correlations(inputs.raw, inputs.registry)
