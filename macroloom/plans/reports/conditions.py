"""Per-economy reports on the business cycle, monetary policy, labor market and economic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    lead,
    max_by,
    min_by,
    size,
    try_divide,
    when,
    year,
    zeroifnull,
)

from macroloom.functions.numbers import clamp, difference, finite_or_null
from macroloom.operators.monthly import month_window, indicator_panel
from macroloom.operators.outliers import zscore
from macroloom.operators.runs import assign_run_ids_by_value
from macroloom.plans.layers.dashboard import (
    INFLATION_TARGET,
    MART_KEY,
    get_current_mart,
)
from macroloom.plans.layers.indicators import build_indicators_from_archive
from macroloom.sources.inputs import InputReader

# The health score is 50 plus 10 points per standard deviation, with z-scores clamped to [-3, 3].
NEUTRAL_SCORE = 50
POINTS_PER_DEVIATION = 10
MAX_DEVIATIONS = 3.0


def phase_spells(mart: DataFrame) -> DataFrame:
    """Group consecutive mart rows in the same phase into spells, ignoring missing months."""
    date_with_rate = when(col("unemployment_rate").isNotNull(), col("observation_date"))
    change = difference(
        max_by("unemployment_rate", date_with_rate),
        min_by("unemployment_rate", date_with_rate),
    )
    spells = (
        assign_run_ids_by_value(
            mart, ["economy_id"], "observation_date", "business_cycle_phase"
        )
        .groupBy("economy_id", "run", col("business_cycle_phase").alias("phase"))
        .agg(
            F.min("observation_date").alias("spell_start"),
            F.max("observation_date").alias("spell_end"),
            count("*").alias("n_rows"),
            change.alias("unemployment_change"),
        )
    )
    next_phase = lead("phase").over(Window.partitionBy("economy_id").orderBy("run"))
    return spells.select(
        "economy_id",
        "spell_start",
        "spell_end",
        "phase",
        "n_rows",
        next_phase.alias("next_phase"),
        "unemployment_change",
    )


def classify_yearly_stance(indicators: DataFrame) -> DataFrame:
    """Classify each year's stance: restrictive if most months had a positive real policy rate."""
    inflation = col("cpi_yoy") * 100
    real_rate = col("real_fed_funds_rate")
    stance = (
        when(2 * col("months_restrictive") > col("n_months"), "restrictive")
        .when(2 * col("months_restrictive") < col("n_months"), "accommodative")
        .otherwise("mixed")
    )
    return (
        indicators.filter(finite_or_null(real_rate).isNotNull())
        .groupBy("economy_id", year("observation_date").alias("year"))
        .agg(
            count("*").alias("n_months"),
            avg("fed_funds_rate").alias("mean_policy_rate"),
            avg(inflation).alias("mean_inflation"),
            avg(real_rate).alias("mean_real_rate"),
            count_if(F.round(real_rate, 8) > 0).alias("months_restrictive"),
            count_if(F.round(inflation, 8) > 100 * INFLATION_TARGET).alias(
                "months_above_target"
            ),
            count_if(col("fed_funds_rate") <= 0).alias("months_at_zero"),
        )
        .withColumn("stance", stance)
    )


def compute_health_scores(indicators: DataFrame) -> DataFrame:
    """Score each month from 20 to 80 against the economy's own history.

    The components are low unemployment, inflation near its target and an upward-sloping yield
    curve. Months with fewer than two non-null components are dropped.
    """
    components = {
        "jobs": -col("unemployment_rate"),
        "prices": -F.abs(col("cpi_yoy") - INFLATION_TARGET),
        "curve": col("yield_spread_10y2y_avg"),
    }
    economy_window = Window.partitionBy("economy_id")
    clamped_zscores = [
        clamp(name, -MAX_DEVIATIONS, MAX_DEVIATIONS) for name in components
    ]
    mean_zscore = sum(zeroifnull(score) for score in clamped_zscores) / col(
        "n_components"
    )
    return (
        indicators.withColumns(
            {name: finite_or_null(expr) for name, expr in components.items()}
        )
        .withColumns({name: zscore(name, economy_window) for name in components})
        .withColumn(
            "n_components",
            sum(col(name).isNotNull().cast("int") for name in components),
        )
        .filter("n_components >= 2")
        .withColumn("health_score", NEUTRAL_SCORE + POINTS_PER_DEVIATION * mean_zscore)
        .select(*MART_KEY, "n_components", "health_score")
    )


def compute_openings_per_unemployed(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Divide job openings by the number unemployed, derived from payrolls and unemployment rate.

    ``history_share`` is the share of the economy's months to date with equal or lower tightness.
    """
    rate = col("unemployment_rate")
    monthly_tightness = (
        indicator_panel(
            raw, registry, "nonfarm_payrolls", "job_openings", "unemployment_rate"
        )
        .filter("nonfarm_payrolls > 0 AND job_openings >= 0")
        .filter((rate > 0) & (rate < 100))
        .withColumn("unemployed", col("nonfarm_payrolls") * rate / (100 - rate))
        .withColumn("tightness", try_divide("job_openings", "unemployed"))
        .withColumn("level", F.round("tightness", 9))
        .withColumn("so_far", collect_list("level").over(month_window()))
    )
    levels_at_or_below = F.filter("so_far", lambda level: level <= col("level"))
    share = size(levels_at_or_below) / size("so_far")
    return monthly_tightness.select(
        "economy_id", "month", "unemployed", "tightness", share.alias("history_share")
    )


def business_cycle_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each economy's business cycle spells with their duration and the next phase."""
    return phase_spells(get_current_mart(spark, data_dir, output_dir))


def policy_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the monetary policy stance per economy and year from the real interest rate."""
    inputs = InputReader(spark, data_dir)
    required_indicators = ("fed_funds_rate", "cpi")
    return classify_yearly_stance(
        build_indicators_from_archive(inputs.raw, inputs.registry, *required_indicators)
    )


def economic_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine unemployment, inflation and the yield curve into one score per economy and month."""
    inputs = InputReader(spark, data_dir)
    required_indicators = ("unemployment_rate", "cpi", "yield_spread_10y2y")
    return compute_health_scores(
        build_indicators_from_archive(inputs.raw, inputs.registry, *required_indicators)
    )


def labor_market_tightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly job openings per unemployed person, ranked against the economy's history."""
    inputs = InputReader(spark, data_dir)
    return compute_openings_per_unemployed(inputs.raw, inputs.registry)
