"""Data quality checks to run on the dashboard mart before it is exposed to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from macroloom.functions.calendar import month_number
from macroloom.plans.layers.dashboard import (
    MART_KEY,
    YEAR_ROWS,
    get_current_mart,
    lagged_value,
)
from macroloom.plans.quality.checks import aggregate_check_results

# Monthly means of three series with different missing days can differ by this many points.
MEAN_SPREAD_TOLERANCE = 0.1

# Maps each check name to the SQL predicate that matches failing mart rows.
ROW_VIOLATIONS = {
    "repeated_key": "observation_date = previous_date",
    "off_month_start": "day(observation_date) != 1",
    "no_unemployment": "unemployment_rate IS NULL",
    "unemployment_out_of_range": "unemployment_rate < 0 OR unemployment_rate > 100",
    "non_positive_level": "least(nonfarm_payrolls, m2_money_supply, cpi, core_cpi, pce) <= 0",
    "non_finite_rate": "greatest(abs(real_fed_funds_rate), abs(inflation_3m_avg)) >= double('inf')",
    "spread_disagrees": (
        "round(abs(treasury_10y_avg - treasury_2y_avg - yield_spread_10y2y), 6)"
        f" > {MEAN_SPREAD_TOLERANCE}"
    ),
    "inversion_not_visible": "yield_curve_inverted AND yield_spread_10y2y = 0",
}


def count_mart_violations(mart: DataFrame) -> DataFrame:
    """Count ``ROW_VIOLATIONS`` and the months missing within each economy's date range."""
    n_missing = month_number("observation_date") - month_number("previous_date") - 1
    counts = {
        name: expr(f"count_if({condition})")
        for name, condition in ROW_VIOLATIONS.items()
    }
    lagged = mart.withColumn("previous_date", lagged_value("observation_date", 1))
    return aggregate_check_results(
        lagged, counts | {"missing_month": F.sum(greatest(n_missing, lit(0)))}
    )


def find_misaligned_rows(mart: DataFrame) -> DataFrame:
    """Find rows whose year-ago values come from a ``compared_date`` that is not a year earlier.

    Each row-based year-ago rate is returned alongside its calendar-based equivalent.
    """
    rates = ("unemployment_rate", "fed_funds_rate")
    pairs = (
        (
            f"{rate}_1y_ago",
            lagged_value(rate, YEAR_ROWS, by_calendar=True).alias(
                f"{rate}_by_calendar"
            ),
        )
        for rate in rates
    )
    lag_date = lagged_value("observation_date", YEAR_ROWS).alias("compared_date")
    return mart.select(
        *MART_KEY, lag_date, *(column for pair in pairs for column in pair)
    ).filter("compared_date != add_months(observation_date, -12)")


def mart_data_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the mart's duplicate, missing, implausible and inconsistent rows for each check."""
    return count_mart_violations(get_current_mart(spark, data_dir, output_dir))


def year_ago_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find mart rows whose row-based year-over-year changes do not span exactly one year."""
    return find_misaligned_rows(get_current_mart(spark, data_dir, output_dir))
