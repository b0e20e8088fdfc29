"""Monthly aggregates of the archive, used as input to the economic analyses.

A *monthly value* is the mean of a series' current values in a calendar month, excluding nulls and
anomalies. Offsets in this module count calendar months, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, sort_array, struct, trunc

from macroloom.functions.calendar import month_number
from macroloom.functions.numbers import positive
from macroloom.operators.outliers import flag_anomalies
from macroloom.operators.registry import (
    aggregate_selected_series,
    get_indicator_values,
    when_indicator,
)
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    VINTAGE_ORDER,
    present_values,
    deduplicate_hot_series,
)
from macroloom.session import fits_in_broadcast, repartition_by_input_size


def monthly_values(
    raw_df: DataFrame, series_df: DataFrame | None = None, *registry_cols: str
) -> DataFrame:
    """Return ``series_id``, ``month``, ``month_number`` and the monthly ``value``.

    ``series_df`` restricts the result to those registry rows and supplies ``registry_cols``.
    The result is partitioned by series, so windows over a series need no further shuffle. For a
    large archive, the current vintages are selected after that shuffle, in tasks of bounded size.
    """

    def get_partitioned_values(df: DataFrame) -> DataFrame:
        if fits_in_broadcast(raw_df):
            return repartition_by_input_size(present_values(df), "series_id")
        candidates_df = deduplicate_hot_series(
            df.select(*OBSERVATION_KEY, *VINTAGE_ORDER)
        )
        return present_values(repartition_by_input_size(candidates_df, "series_id"))

    return (
        flag_anomalies(
            aggregate_selected_series(
                get_partitioned_values, raw_df, series_df, *registry_cols
            )
        )
        .filter("NOT is_anomaly")
        .groupBy("series_id", *registry_cols, trunc("date", "month").alias("month"))
        .agg(avg("value").alias("value"))
        .withColumn("month_number", month_number("month"))
    )


def indicator_panel(
    raw_df: DataFrame, registry_df: DataFrame, *indicators: str
) -> DataFrame:
    """Return ``economy_id``, ``month``, ``month_number`` and a column for each indicator.

    The result is partitioned by economy. Large economies do not cause skew, because each economy
    has at most one series for each of the few ``indicators``.
    """
    values_df = repartition_by_input_size(
        get_indicator_values(raw_df, registry_df, *indicators), "economy_id"
    )
    return (
        flag_anomalies(values_df, ["economy_id", "indicator"])
        .filter("NOT is_anomaly")
        .groupBy("economy_id", trunc("date", "month").alias("month"))
        .agg(*(avg(when_indicator(name)).alias(name) for name in indicators))
        .withColumn("month_number", month_number("month"))
    )


def month_window(key: str = "economy_id") -> WindowSpec:
    """Return a window partitioned by ``key`` whose range frames count calendar months."""
    return Window.partitionBy(key).orderBy("month_number")


def lag_months(column: Column | str, months: int, key: str = "economy_id") -> Column:
    """Lag ``column`` by exactly ``months`` calendar months; null if that month is missing."""
    return F.max(column).over(month_window(key).rangeBetween(-months, -months))


def yearly_change(column: str) -> Column:
    """Return the year-over-year difference in ``column`` for each economy."""
    return col(column) - lag_months(column, 12)


def yearly_ratio(column: str) -> Column:
    """Return the year-over-year ratio for each economy; null unless both values are positive."""
    return positive(column) / positive(lag_months(column, 12))


def collect_monthly_history(*columns: Column | str) -> Column:
    """Collect ``month_number`` and ``columns`` into an array of structs sorted by month.

    With one row per key and month, the array length is bounded by the calendar.
    """
    return sort_array(collect_list(struct("month_number", *columns)))
