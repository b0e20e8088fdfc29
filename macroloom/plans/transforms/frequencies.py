"""Resample series between daily, monthly, quarterly and annual frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lead,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
)

from macroloom.functions.calendar import (
    MONTHS_PER_PERIOD,
    lookup,
    month_number,
    month_start,
)
from macroloom.functions.numbers import round_float_noise, positive
from macroloom.operators.monthly import indicator_panel
from macroloom.operators.vintages import present_values
from macroloom.session import repartition_by_input_size
from macroloom.sources.inputs import InputReader
from macroloom.sources.warehouse import Warehouse

PANEL_TABLE = "marts.monthly_panel"

GRAINS = ("month", "quarter", "year")


def resample_to_monthly(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Resample each registered series to one row per month, from its first period to its last.

    Higher-frequency series are averaged per month. Quarterly and annual values are repeated for
    each month of their period. Months in a period without observations have a null value.
    """
    month = month_number("date")
    periods = (
        repartition_by_input_size(present_values(raw), "series_id")
        .join(registry, "series_id")
        .withColumn("length", lookup("frequency", MONTHS_PER_PERIOD, 1))
        .withColumn("first", month - pmod(month, col("length")))
        .groupBy("series_id", "economy_id", "indicator", "first", "length")
        .agg(
            round_float_noise(avg("value")).alias("value"), count("*").alias("n_values")
        )
    )
    period_end = col("first") + col("length")
    next_period_start = lead("first").over(
        Window.partitionBy("series_id").orderBy("first")
    )
    is_in_period = col("number") < period_end
    return (
        periods.withColumn("last", coalesce(next_period_start, period_end) - 1)
        .withColumn("number", explode(sequence("first", "last")))
        .select(
            "series_id",
            month_start("number").alias("month"),
            "economy_id",
            "indicator",
            when(is_in_period, col("value")).alias("value"),
            when(is_in_period, col("n_values")).otherwise(0).alias("n_values"),
        )
    )


def roll_up_periods(values: DataFrame) -> DataFrame:
    """Aggregate non-null values by each of the ``GRAINS``.

    Quarters and years are rolled up from monthly sums and counts, so the input is scanned once
    and each mean is taken over the underlying values rather than the monthly means.
    """
    monthly_stats = (
        repartition_by_input_size(values, "series_id")
        .groupBy("series_id", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("n_values"),
            F.sum("value").alias("total"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            max_by("value", "date").alias("end_value"),
            F.max("date").alias("end_date"),
        )
    )
    periods = (
        struct(lit(grain).alias("grain"), trunc("month", grain).alias("period_start"))
        for grain in GRAINS
    )
    return (
        monthly_stats.select("*", inline(array(*periods)))
        .groupBy("series_id", "grain", "period_start")
        .agg(
            F.sum("n_values").alias("n_values"),
            round_float_noise(F.sum("total") / F.sum("n_values")).alias("mean_value"),
            round_float_noise(F.sum("total")).alias("sum_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            max_by("end_value", "end_date").alias("end_value"),
            F.max("end_date").alias("end_date"),
        )
    )


def disaggregate_quarterly_output(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Disaggregate real GDP into months weighted by payrolls, preserving the quarterly mean.

    A quarter uses equal weights if any of its months lacks a positive payroll value.
    """
    month_offset = (F.month("month") - 1) % 3
    payrolls = (
        F.max(when(month_offset == index, positive("nonfarm_payrolls")))
        for index in range(3)
    )
    return (
        indicator_panel(raw, registry, "real_gdp", "nonfarm_payrolls")
        .groupBy("economy_id", trunc("month", "quarter").alias("quarter"))
        .agg(avg("real_gdp").alias("quarter_value"), array(*payrolls).alias("jobs"))
        .filter("quarter_value IS NOT NULL")
        .select("*", posexplode("jobs").alias("place", "month_jobs"))
        .withColumn("weight", expr("month_jobs / ((jobs[0] + jobs[1] + jobs[2]) / 3)"))
        .selectExpr(
            "economy_id",
            "add_months(quarter, place) AS month",
            "quarter_value",
            "quarter_value * coalesce(weight, 1) AS monthly_output",
            "if(weight IS NULL, 'flat', 'payrolls') AS method",
        )
    )


def monthly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample all registered series to monthly frequency and overwrite the panel table."""
    inputs = InputReader(spark, data_dir)
    panel = resample_to_monthly(inputs.raw, inputs.registry)
    return Warehouse.in_output(spark, output_dir).replace_table(PANEL_TABLE, panel)


def frequency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean, sum, min, max and closing value per month, quarter and year."""
    return roll_up_periods(present_values(InputReader(spark, data_dir).raw))


def monthly_output_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly real GDP from quarterly real GDP and monthly payrolls."""
    inputs = InputReader(spark, data_dir)
    return disaggregate_quarterly_output(inputs.raw, inputs.registry)
