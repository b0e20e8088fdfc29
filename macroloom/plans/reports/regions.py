"""Cross-economy reports: district rollups, rankings and diffusion indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    min_by,
    row_number,
    struct,
    when,
)

from macroloom.functions.numbers import difference, positive
from macroloom.operators.monthly import indicator_panel, monthly_values, lag_months
from macroloom.session import checkpointed
from macroloom.sources.inputs import InputReader

DEFAULT_TOP_N = 10
DIFFUSION_MONTHS = 3


def roll_up_districts(
    raw: DataFrame, registry: DataFrame, economies: DataFrame
) -> DataFrame:
    """Aggregate unemployment and payrolls by district and month.

    The district's unemployment rate is weighted by population; economies without a positive
    population still count toward the minimum and maximum rates.
    """
    rate = col("unemployment_rate")
    weight = when(rate.isNotNull(), positive("population").cast("double"))
    rate_desc_key = when(rate.isNotNull(), struct(-rate, "economy_id"))
    return (
        indicator_panel(raw, registry, "unemployment_rate", "nonfarm_payrolls")
        .join(economies.filter("district_id IS NOT NULL"), "economy_id")
        .groupBy("district_id", "month")
        .agg(
            count(rate).alias("n_economies"),
            (F.sum(rate * weight) / F.sum(weight)).alias("unemployment_rate"),
            F.min(rate).alias("lowest_rate"),
            F.max(rate).alias("highest_rate"),
            min_by("economy_id", rate_desc_key).alias("highest_economy_id"),
            F.sum("nonfarm_payrolls").alias("total_payrolls"),
        )
        .filter("n_economies > 0")
    )


def rank_unemployment_increases(
    raw: DataFrame, registry: DataFrame, economies: DataFrame, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top`` economies per month by year-over-year increase in unemployment.

    Filtering on the rank alone and counting separately lets Spark apply the top-N limit in each
    task before the shuffle, so no partition has to hold all economies for a month.
    """
    yoy_change = difference("unemployment_rate", "year_ago")
    changes = checkpointed(
        indicator_panel(raw, registry, "unemployment_rate")
        .withColumn("year_ago", lag_months("unemployment_rate", 12))
        .select("month", "economy_id", "unemployment_rate", yoy_change.alias("rise"))
        .filter("rise IS NOT NULL")
    )
    rank_window = Window.partitionBy("month").orderBy(desc("rise"), "economy_id")
    top_economies = changes.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top)
    return (
        top_economies.join(
            changes.groupBy("month").agg(count("*").alias("n_ranked")), "month"
        )
        .join(economies, "economy_id", "left")
        .select(
            "month",
            "position",
            "economy_id",
            "economy_name",
            "unemployment_rate",
            "rise",
            "n_ranked",
        )
    )


def measure_diffusion(
    raw: DataFrame, registry: DataFrame, months: int = DIFFUSION_MONTHS
) -> DataFrame:
    """Compute each indicator's percentage of series rising over ``months``; flat counts as half."""
    change = col("change")
    return (
        monthly_values(raw, registry, "indicator")
        .withColumn("earlier", lag_months("value", months, "series_id"))
        .filter("earlier IS NOT NULL")
        .withColumn("change", difference("value", "earlier"))
        .groupBy("indicator", "month")
        .agg(
            count_if(change > 0).alias("n_rising"),
            count_if(change < 0).alias("n_falling"),
            count_if(change == 0).alias("n_flat"),
        )
        .withColumn(
            "diffusion",
            expr("100 * (n_rising + n_flat / 2) / (n_rising + n_falling + n_flat)"),
        )
    )


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each district's monthly unemployment, payrolls and range of member economy rates."""
    inputs = InputReader(spark, data_dir)
    return roll_up_districts(inputs.raw, inputs.registry, inputs.economies)


def economy_rankings(
    spark: SparkSession, data_dir: str, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """List the economies with the largest year-over-year unemployment increase in each month."""
    inputs = InputReader(spark, data_dir)
    return rank_unemployment_increases(
        inputs.raw, inputs.registry, inputs.economies, top
    )


def diffusion_index(
    spark: SparkSession, data_dir: str, months: int = DIFFUSION_MONTHS
) -> DataFrame:
    """Compute the diffusion index across economies for each indicator and month."""
    inputs = InputReader(spark, data_dir)
    return measure_diffusion(inputs.raw, inputs.registry, months)
