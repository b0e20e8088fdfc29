"""Point-in-time lookup of a series' latest value as of a given date.

The *headline* of a series is its latest non-null observation as published by the as-of date. It
usually advances with each release, but reverts to an earlier one when a value is withdrawn.
Joining dates to all earlier vintages would be quadratic, so each vintage is first restricted to
the short validity interval in which it can be the headline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    greatest,
    least,
    sequence,
    struct,
    unix_date,
    when,
)

from macroloom.functions.calendar import month_number
from macroloom.operators.joins import skew_safe_join
from macroloom.operators.registry import when_indicator
from macroloom.operators.vintages import vintage_window, vintage_end_date
from macroloom.session import repartition_by_input_size


def headline_spans(vintages_df: DataFrame) -> DataFrame:
    """Return non-null vintages with their validity span, ``valid_from`` to ``valid_to``.

    A span ends at the next vintage, or when a later date gets a value that is never withdrawn.
    Of the spans that cover an as-of date, the one with the latest observation date is the headline.
    """
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    last_withdrawal = expr("max(if(value IS NULL, realtime_start, NULL))")
    validity_cols = {
        "valid_from": col("realtime_start"),
        "valid_to": vintage_end_date(),
        "_withdrawn": last_withdrawal.over(
            vintage_window().rowsBetween(*unbounded_frame)
        ),
    }
    non_withdrawn_start = when(
        expr("_withdrawn IS NULL OR valid_from > _withdrawn"), col("valid_from")
    )
    later_dates_window = (
        Window.partitionBy("series_id")
        .orderBy(unix_date("date").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    superseded_on = F.min(non_withdrawn_start).over(later_dates_window)
    return (
        repartition_by_input_size(vintages_df, "series_id")
        .withColumns(validity_cols)
        .filter("value IS NOT NULL")
        .withColumn("valid_to", least("valid_to", date_sub(superseded_on, 1)))
        .filter("valid_to IS NULL OR valid_from <= valid_to")
        .drop("realtime_start", "_withdrawn")
    )


def explode_range(start: Column, end: Column) -> Column:
    """Generate a row per integer from ``start`` to ``end`` inclusive; none for an empty range."""
    return explode(when(start <= end, sequence(start, end)))


def with_headline_values(
    events_df: DataFrame,
    spans_df: DataFrame,
    as_of_date: Column,
    indicators: Sequence[str],
) -> DataFrame:
    """Add a struct per indicator with the ``date`` and ``value`` of its headline on ``as_of_date``.

    Both inputs must have an ``economy_id``. Spans are collected per economy and month, so each
    event matches at most one row in an equi-join. The join is salted by the event columns to avoid
    skew from large economies or events with a null as-of date.
    """
    dated_df = events_df.withColumn("_day", as_of_date).withColumn(
        "_month", month_number("_day")
    )
    month_bounds_df = dated_df.groupBy("economy_id").agg(
        F.min("_month").alias("_first"), F.max("_month").alias("_last")
    )
    months = explode_range(
        greatest(month_number("valid_from"), "_first"),
        least(month_number("valid_to"), "_last"),
    )
    span_struct = struct("date", "value", "valid_from", "valid_to")
    candidates_df = (
        spans_df.join(month_bounds_df, "economy_id")
        .filter("_first IS NOT NULL")
        .withColumn("_month", months)
        .groupBy("economy_id", "_month")
        .agg(
            *(
                collect_list(when_indicator(name, span_struct)).alias(name)
                for name in indicators
            )
        )
    )

    def covers_as_of_date(span: Column) -> Column:
        return as_of_date.between(
            span["valid_from"], coalesce(span["valid_to"], as_of_date)
        )

    headline_cols = (
        array_max(F.filter(name, covers_as_of_date)).alias(name) for name in indicators
    )
    join_key = struct("economy_id", "_month").alias("_slot")
    lookup_df = candidates_df.select(join_key, *indicators)
    joined_df = skew_safe_join(
        dated_df.select("*", join_key), lookup_df, "_slot", events_df.columns, "left"
    )
    return joined_df.select(*events_df.columns, *headline_cols)
