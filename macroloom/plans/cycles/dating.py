"""Date business cycles from the data and measure the impact of recessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    get,
    inline,
    lag,
    log,
    min_by,
    size,
    stddev_samp,
    struct,
    when,
)

from macroloom.functions.calendar import month_number, month_start
from macroloom.functions.evaluation import with_pushdown_barrier
from macroloom.functions.numbers import correlation, growth_rate, positive, has_variance
from macroloom.operators.monthly import (
    month_window,
    indicator_panel,
    monthly_values,
    lag_months,
    yearly_change,
    yearly_ratio,
)
from macroloom.operators.periods import clean_recessions
from macroloom.operators.regimes import estimate_contraction_probabilities
from macroloom.operators.registry import filter_by_indicators
from macroloom.operators.runs import assign_run_ids_by_value
from macroloom.sources.inputs import InputReader

CYCLICAL_INDICATORS = ("nonfarm_payrolls", "real_gdp", "house_price_index")

# A turning point must be a strict maximum or minimum within this many months on either side.
TURNING_POINT_WINDOW_MONTHS = 6

# Payrolls keep falling after a recession, so the trough search extends this far past its end.
POST_RECESSION_MONTHS = 12

MIN_FACTOR_MONTHS = 36


def measure_job_losses(
    raw: DataFrame, registry: DataFrame, recessions: DataFrame
) -> DataFrame:
    """Compute each recession's payroll trough and recovery relative to the month before it."""
    payrolls_df = (
        indicator_panel(raw, registry, "nonfarm_payrolls")
        .groupBy("economy_id")
        .agg(collect_list(struct("nonfarm_payrolls", "month_number")).alias("months"))
    )
    first_month = col("first")
    last_month = col("last")
    baseline_months = F.filter(
        "months", lambda row: row.month_number == first_month - 1
    )
    downturn_months = F.filter(
        "months", lambda row: row.month_number.between(first_month, last_month)
    )
    recovered_months = F.filter(
        "months",
        lambda row: (row.month_number > col("low.month_number"))
        & (row.nonfarm_payrolls >= col("baseline")),
    )
    return (
        clean_recessions(recessions)
        .withColumn("first", month_number("recession_start"))
        .withColumn("last", month_number("recession_end") + POST_RECESSION_MONTHS)
        .join(payrolls_df, "economy_id", "left")
        .withColumn(
            "baseline", with_pushdown_barrier(get(baseline_months, 0).nonfarm_payrolls)
        )
        .withColumn("low", with_pushdown_barrier(array_min(downturn_months)))
        .withColumn("recovery", array_min(recovered_months.month_number))
        .select(
            "economy_id",
            "recession_start",
            "recession_end",
            "baseline",
            col("low.nonfarm_payrolls").alias("trough"),
            month_start("low.month_number").alias("trough_month"),
            growth_rate("low.nonfarm_payrolls", positive("baseline")).alias(
                "job_change"
            ),
            month_start("recovery").alias("recovery_month"),
        )
    )


def find_turning_points(
    monthly_df: DataFrame, window_months: int = TURNING_POINT_WINDOW_MONTHS
) -> DataFrame:
    """Find the alternating peaks and troughs of ``monthly_values``.

    A candidate is strictly above or below all other values within ``window_months``, has values on
    both sides and is at least that far from both ends of its series. For consecutive peaks or
    troughs, the most extreme is kept, with ties broken by earliest month.
    """
    window = month_window("series_id")
    month = col("month_number")
    value = col("value")
    preceding_window = window.rangeBetween(-window_months, -1)
    following_window = window.rangeBetween(1, window_months)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_peak = (value > F.max(value).over(preceding_window)) & (
        value > F.max(value).over(following_window)
    )
    is_trough = (value < F.min(value).over(preceding_window)) & (
        value < F.min(value).over(following_window)
    )
    is_interior = month.between(
        F.min(month).over(full_window) + window_months,
        F.max(month).over(full_window) - window_months,
    )
    kind = when(is_interior, when(is_peak, "peak").when(is_trough, "trough"))
    candidates_df = monthly_df.withColumn("kind", kind).filter("kind IS NOT NULL")
    sort_key = struct(when(col("kind") == "peak", -value).otherwise(value), month)
    return (
        assign_run_ids_by_value(candidates_df, ["series_id"], "month_number", "kind")
        .groupBy("series_id", "run", "kind")
        .agg(min_by(struct("month", "month_number", "value"), sort_key).alias("turn"))
        .select("series_id", "kind", "turn.*")
        .withColumn("months_since_previous", month - lag(month).over(window))
        .select("series_id", "month", "kind", "value", "months_since_previous")
    )


def compute_labor_factor(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the first principal component of three year-over-year labor signals per economy.

    The signals are payroll growth, job openings growth and the decline in unemployment. The factor
    increases with payrolls; ``explained_share`` is its explained variance ratio.
    """
    signals = {
        "jobs": yearly_ratio("nonfarm_payrolls"),
        "openings": yearly_ratio("job_openings"),
        "relief": -yearly_change("unemployment_rate"),
    }
    economy_stats_df = (
        indicator_panel(
            raw, registry, "nonfarm_payrolls", "job_openings", "unemployment_rate"
        )
        .withColumns(signals)
        .dropna(subset=list(signals))
        .groupBy("economy_id")
        .agg(
            collect_list(struct("month", *signals)).alias("months"),
            (
                has_variance("jobs") & has_variance("openings") & has_variance("relief")
            ).alias("all_vary"),
            correlation("jobs", "openings").alias("r12"),
            correlation("jobs", "relief").alias("r13"),
            correlation("openings", "relief").alias("r23"),
            *(avg(name).alias(f"mean_{name}") for name in signals),
            *(stddev_samp(name).alias(f"deviation_{name}") for name in signals),
        )
        .filter(col("all_vary") & (size("months") >= MIN_FACTOR_MONTHS))
    )
    factor_expr = " + ".join(
        f"weights[{index}] * ({name} - mean_{name}) / deviation_{name}"
        for index, name in enumerate(signals)
    )
    return (
        _with_first_principal_component(economy_stats_df)
        .select("*", inline("months"))
        .selectExpr(
            "economy_id",
            "month",
            f"{factor_expr} AS factor",
            "eigenvalue / 3 explained_share",
        )
    )


def estimate_labor_regimes(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Infer expansion and contraction regimes from monthly changes in payrolls and unemployment."""

    def monthly_change(column: Column) -> Column:
        return column - lag_months(column, 1)

    signals = {
        "hiring": monthly_change(log(positive("nonfarm_payrolls"))),
        "relief": -monthly_change(col("unemployment_rate")),
    }
    panel_df = indicator_panel(raw, registry, "nonfarm_payrolls", "unemployment_rate")
    probabilities_df = estimate_contraction_probabilities(
        panel_df.withColumns(signals), "economy_id", list(signals)
    )
    regime = when(col("probability") > 0.5, "contraction").otherwise("expansion")
    return probabilities_df.withColumn("regime", regime)


def recession_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of jobs lost and the recovery month for each dated recession."""
    inputs = InputReader(spark, data_dir)
    return measure_job_losses(inputs.raw, inputs.registry, inputs.recessions)


def cycle_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks and troughs of payrolls, real GDP and house prices."""
    inputs = InputReader(spark, data_dir)
    cyclical_series_df = filter_by_indicators(inputs.registry, *CYCLICAL_INDICATORS)
    return find_turning_points(monthly_values(inputs.raw, cyclical_series_df))


def common_cycle_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each economy's three labor indicators into a monthly business cycle index."""
    inputs = InputReader(spark, data_dir)
    return compute_labor_factor(inputs.raw, inputs.registry)


def regime_switching_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each economy's monthly contraction probability without using recession labels."""
    inputs = InputReader(spark, data_dir)
    return estimate_labor_regimes(inputs.raw, inputs.registry)


def _with_first_principal_component(correlations_df: DataFrame) -> DataFrame:
    """Add a 3x3 correlation matrix's largest ``eigenvalue`` and its unit eigenvector, ``weights``.

    The eigenvalue is one plus the largest root of the characteristic cubic. The eigenvector is the
    first column of the adjugate, whose first entry is never negative.
    """
    return (
        correlations_df.selectExpr(
            "*", "sqrt((r12 * r12 + r13 * r13 + r23 * r23) / 3) AS rms"
        )
        .selectExpr(
            "*",
            "greatest(-1, least(1, try_divide(r12 * r13 * r23, pow(rms, 3)))) AS skew",
        )
        .selectExpr("*", "2 * rms * cos(acos(skew) / 3) AS root")
        .selectExpr(
            "*",
            "root * root - r23 * r23 AS v1",
            "r12 * root + r13 * r23 AS v2",
            "r13 * root + r12 * r23 AS v3",
        )
        .selectExpr(
            *correlations_df.columns,
            "1 + root AS eigenvalue",
            "transform(array(v1, v2, v3), v -> try_divide(v, hypot(v1, hypot(v2, v3)))) AS weights",
        )
    )
