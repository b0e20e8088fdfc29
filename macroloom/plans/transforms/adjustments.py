"""Gap filling, inflation adjustment, seasonal adjustment and detrending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    lag,
    last,
    lead,
    month,
    quarter,
    struct,
    try_divide,
    when,
    year,
)

from macroloom.functions.calendar import lookup
from macroloom.functions.numbers import round_float_noise, positive
from macroloom.functions.windows import date_window, expanding_window
from macroloom.operators.monthly import month_window, monthly_values
from macroloom.operators.registry import (
    get_indicator_values,
    when_indicator,
    filter_by_frequencies,
)
from macroloom.operators.trends import MONTHLY_HP_LAMBDA, with_hp_trend
from macroloom.operators.vintages import OBSERVATION_KEY
from macroloom.plans.layers.cleaning import clean
from macroloom.sources.inputs import InputReader

# The indicators that are measured in current prices.
NOMINAL_INDICATORS = (
    "m2_money_supply",
    "retail_sales",
    "gdp",
    "house_price_index",
    "median_income",
)
BASE_YEAR = 2017


def interpolate(cleaned: DataFrame) -> DataFrame:
    """Impute gaps, nulls and anomalies from the nearest valid values in the same series.

    ``method`` records how each value was derived: ``observed``, ``interpolated`` by calendar
    days, ``carried`` (forward-filled) after the last valid value, or ``none`` before the first.
    """
    valid_observation = when(
        expr("value IS NOT NULL AND NOT is_anomaly"), struct("date", "value")
    )
    with_neighbours = cleaned.withColumn("sound", valid_observation).withColumns(
        {
            "before": last("sound", ignorenulls=True).over(expanding_window()),
            "after": expr("lead(sound) IGNORE NULLS").over(date_window()),
        }
    )
    method = (
        when(col("sound").isNotNull(), "observed")
        .when(col("before").isNull(), "none")
        .when(col("after").isNull(), "carried")
        .otherwise("interpolated")
    )
    start_value = col("before.value")
    weight = datediff("date", "before.date") / datediff("after.date", "before.date")
    interpolated = round_float_noise(
        start_value + (col("after.value") - start_value) * weight
    )
    return with_neighbours.withColumn("method", method).select(
        *OBSERVATION_KEY,
        when(col("method") == "interpolated", interpolated)
        .otherwise(start_value)
        .alias("filled_value"),
        "method",
        col("before.date").alias("last_good_date"),
    )


def deflate(
    raw: DataFrame, registry: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Convert the ``NOMINAL_INDICATORS`` to constant ``base_year`` prices.

    Each value is deflated by its economy's mean CPI over its month, quarter or year. CPI and
    nominal values are sorted together once, which avoids a join per period length.
    """
    price = when_indicator("cpi", positive("value"))
    partition_cols = ["economy_id", "year", "quarter", "month"]
    with_price_levels = (
        get_indicator_values(raw, registry, "cpi", *NOMINAL_INDICATORS)
        .repartition("economy_id")
        .withColumns(
            {"year": year("date"), "quarter": quarter("date"), "month": month("date")}
        )
        .withColumn("month_level", avg(price).over(Window.partitionBy(*partition_cols)))
        .withColumn(
            "quarter_level", avg(price).over(Window.partitionBy(*partition_cols[:3]))
        )
        .withColumn(
            "year_level", avg(price).over(Window.partitionBy(*partition_cols[:2]))
        )
    )
    base_price = when(col("year") == base_year, price)
    base_level = avg(base_price).over(Window.partitionBy("economy_id"))
    price_level = lookup(
        "frequency", {"q": "quarter_level", "a": "year_level"}, "month_level"
    )
    return (
        with_price_levels.withColumn("base_level", base_level)
        .filter("indicator != 'cpi'")
        .select(
            *OBSERVATION_KEY,
            "economy_id",
            "indicator",
            col("value").alias("nominal_value"),
            price_level.alias("price_level"),
            (col("value") * col("base_level") / price_level).alias("real_value"),
        )
    )


def seasonally_adjust(monthly: DataFrame) -> DataFrame:
    """Seasonally adjust ``monthly_values`` using classical multiplicative decomposition.

    The trend is a centred 12-month moving average. Each calendar month's factor is its mean
    ratio to the trend, normalised so that the 12 factors average 1. Series with a non-positive
    value, or too little complete history to estimate all 12 factors, are dropped.
    """
    window = month_window("series_id")
    series_window = Window.partitionBy("series_id")
    season_window = Window.partitionBy("series_id", "season")
    # If the rows at offsets -6 and +6 are 12 months apart, no month is missing.
    is_complete = (
        lead("month_number", 6).over(window) - lag("month_number", 6).over(window) == 12
    )
    endpoint_sum = lag("value", 6).over(window) + lead("value", 6).over(window)
    inner_sum = F.sum("value").over(window.rowsBetween(-5, 5))
    deduplicated_ratio = when(col("month") == col("first_of_season"), col("ratio"))
    factor = col("ratio") / col("mean_ratio")
    return (
        monthly.withColumn(
            "trend", when(is_complete, (inner_sum + endpoint_sum / 2) / 12)
        )
        .withColumn("season", month("month"))
        .withColumns(
            {
                "ratio": avg(try_divide("value", "trend")).over(season_window),
                "first_of_season": F.min("month").over(season_window),
            }
        )
        .withColumns(
            {
                "lowest": F.min("value").over(series_window),
                "n_seasons": count(deduplicated_ratio).over(series_window),
                "mean_ratio": avg(deduplicated_ratio).over(series_window),
            }
        )
        .filter("lowest > 0 AND n_seasons = 12")
        .select(
            "series_id",
            "month",
            "value",
            "trend",
            factor.alias("seasonal_factor"),
            try_divide("value", factor).alias("adjusted_value"),
        )
    )


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values and outliers in every series, recording the fill method."""
    return interpolate(clean(InputReader(spark, data_dir).raw))


def inflation_adjusted_series(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Convert money supply, sales, GDP, house prices and incomes to ``base_year`` prices."""
    inputs = InputReader(spark, data_dir)
    return deflate(inputs.raw, inputs.registry, base_year)


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove annual seasonality from each strictly positive monthly series."""
    inputs = InputReader(spark, data_dir)
    return seasonally_adjust(
        monthly_values(inputs.raw, filter_by_frequencies(inputs.registry, "m"))
    )


def trend_cycle_filter(
    spark: SparkSession, data_dir: str, smoothness: float = MONTHLY_HP_LAMBDA
) -> DataFrame:
    """Decompose each series into trend and cycle with the Hodrick-Prescott filter."""
    with_trend = with_hp_trend(
        monthly_values(InputReader(spark, data_dir).raw), smoothness
    )
    return with_trend.withColumn("cycle", col("value") - col("trend"))
