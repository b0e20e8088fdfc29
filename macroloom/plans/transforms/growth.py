"""Calendar-based changes and growth rates. The cleaned table uses row offsets instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    lag,
    last,
    log,
    struct,
    unix_date,
    when,
)

from macroloom.functions.calendar import (
    MONTHS_PER_PERIOD,
    lookup,
    month_number,
    is_on_calendar,
)
from macroloom.functions.numbers import finite_or_null, growth_rate, positive
from macroloom.operators.monthly import month_window, lag_months
from macroloom.operators.registry import (
    aggregate_selected_series,
    filter_by_frequencies,
)
from macroloom.operators.vintages import OBSERVATION_KEY, present_values
from macroloom.sources.inputs import InputReader

# Maximum lookback from the year-ago date, to allow for weekends and holidays.
MAX_LOOKBACK_DAYS = 7


def periodic_changes(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare monthly, quarterly and annual values with the previous period and year.

    Growth is in percent. Dates that are not the start of a period are dropped, and a comparison
    with a missing period is null.
    """
    periodic_series = filter_by_frequencies(registry, *MONTHS_PER_PERIOD)
    window = month_window("series_id")
    period_months = lookup("frequency", MONTHS_PER_PERIOD)
    is_consecutive = (
        lag("month_number").over(window) == col("month_number") - period_months
    )
    values = (
        aggregate_selected_series(
            present_values, raw.filter("day(date) = 1"), periodic_series, "frequency"
        )
        .filter(is_on_calendar("date", "frequency"))
        .withColumn("month_number", month_number("date"))
        .withColumns(
            {
                "previous": when(is_consecutive, lag("value").over(window)),
                "year_ago": lag_months("value", 12, "series_id"),
            }
        )
    )
    ratio = positive("value") / positive("previous")
    changes = {
        "change": col("value") - col("previous"),
        "change_year": col("value") - col("year_ago"),
        "pct_change": 100 * growth_rate("value", "previous"),
        "pct_change_year": 100 * growth_rate("value", "year_ago"),
        "pct_change_annualized": 100 * (F.pow(ratio, 12 / period_months) - 1),
        "log_change": 100 * log(ratio),
    }
    return values.select(
        *OBSERVATION_KEY,
        "value",
        *(finite_or_null(change).alias(name) for name, change in changes.items()),
    )


def compute_daily_yoy_changes(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare daily and weekly values with the last value on or shortly before a year earlier."""
    day_window = Window.partitionBy("series_id").orderBy("day_number")

    def get_last_observation(lag_days: int) -> Column:
        lookback_window = day_window.rangeBetween(Window.unboundedPreceding, -lag_days)
        return last(struct("date", "value")).over(lookback_window)

    # Window frame bounds must be constant, so handle 365- and 366-day years separately.
    year_ago_date = add_months("date", -12)
    nearest = when(
        datediff("date", year_ago_date) == 365, get_last_observation(365)
    ).otherwise(get_last_observation(366))
    is_within_lookback = datediff(year_ago_date, "nearest.date") <= MAX_LOOKBACK_DAYS
    return (
        aggregate_selected_series(
            present_values, raw, filter_by_frequencies(registry, "d", "w")
        )
        .withColumn("day_number", unix_date("date"))
        .withColumn("nearest", nearest)
        .withColumn("base", when(is_within_lookback, col("nearest")))
        .select(
            *OBSERVATION_KEY,
            "value",
            col("base.date").alias("base_date"),
            col("base.value").alias("base_value"),
            (col("value") - col("base.value")).alias("change"),
            growth_rate("value", "base.value").alias("growth"),
        )
    )


def unit_transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert periodic series to differences, growth rates, annualised rates and log changes."""
    inputs = InputReader(spark, data_dir)
    return periodic_changes(inputs.raw, inputs.registry)


def daily_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-based year-over-year changes for daily and weekly series."""
    inputs = InputReader(spark, data_dir)
    return compute_daily_yoy_changes(inputs.raw, inputs.registry)
