"""Map series to their economies and indicators using the registry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from macroloom.functions.numbers import as_column
from macroloom.operators.joins import possibly_listed
from macroloom.operators.vintages import present_values


def filter_by_indicators(registry_df: DataFrame, *indicators: str) -> DataFrame:
    """Return the registry rows for the given indicators."""
    return registry_df.filter(col("indicator").isin(*indicators))


def filter_by_frequencies(registry_df: DataFrame, *frequencies: str) -> DataFrame:
    """Return the registry rows for the given frequency codes."""
    return registry_df.filter(col("frequency").isin(*frequencies))


def aggregate_selected_series(
    aggregate_fn: Callable[[DataFrame], DataFrame],
    raw_df: DataFrame,
    series_df: DataFrame | None,
    *registry_cols: str,
) -> DataFrame:
    """Aggregate the series in ``series_df`` and add its ``registry_cols``; all series if ``None``.

    ``aggregate_fn`` aggregates raw rows per series and date or vintage. Other series are
    prefiltered at the scan to avoid shuffling them. The exact join runs after the aggregation,
    because joining raw rows would send a hot series to a single task.
    """
    if series_df is None:
        return aggregate_fn(raw_df)
    aggregated_df = aggregate_fn(possibly_listed(raw_df, series_df, "series_id"))
    return aggregated_df.join(
        series_df.select("series_id", *registry_cols), "series_id"
    )


def owners(registry_df: DataFrame, *indicators: str) -> DataFrame:
    """Return ``series_id``, ``economy_id`` and ``indicator`` for each series of ``indicators``."""
    return filter_by_indicators(registry_df, *indicators).select(
        "series_id", "economy_id", "indicator"
    )


def get_indicator_values(
    raw_df: DataFrame, registry_df: DataFrame, *indicators: str
) -> DataFrame:
    """Return non-null current values of ``indicators``, with economy, indicator and frequency."""
    series_df = filter_by_indicators(registry_df, *indicators)
    return aggregate_selected_series(
        present_values, raw_df, series_df, "economy_id", "indicator", "frequency"
    )


def when_indicator(indicator: str, column: Column | str = "value") -> Column:
    """Return ``column`` for ``indicator`` rows and null otherwise, for conditional aggregation."""
    return when(col("indicator") == indicator, as_column(column))
