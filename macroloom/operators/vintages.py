"""Deduplicate and version observations across repeated loads and revisions.

A *vintage* is the value published for a series and date on a given day, its ``realtime_start``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from macroloom.functions.numbers import finite_or_null
from macroloom.session import fits_in_broadcast, repartition_by_input_size

OBSERVATION_KEY = ("series_id", "date")

# Prefer the latest vintage, then its latest fetch. The value only breaks ties between duplicates
# within a single response.
VINTAGE_ORDER = ("realtime_start", "fetched_at", "value")

# A series with more rows than this is a hot key and is deduplicated before being sent to one task.
HOT_ROWS = 200_000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each key according to ``order``, with nulls sorting first.

    The remaining columns break ties, so the result is deterministic. Uses an aggregation rather
    than a window so that a hot key is reduced to one row per task before the shuffle.
    ``extra_aggs`` are additional aggregates computed over all rows of the key.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest_row = expr(f"max(struct({', '.join([*order, *other_cols])})) AS _winner")
    agg_exprs = [agg.alias(name) for name, agg in extra_aggs.items()]
    aggregated_df = rows.groupBy(*keys).agg(latest_row, *agg_exprs)
    return aggregated_df.selectExpr(*keys, "_winner.*", *extra_aggs).selectExpr(
        *rows.columns, *extra_aggs
    )


def get_latest_observations(
    raw: DataFrame, *columns: str, within: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each series and date, replacing non-finite values with null.

    If ``columns`` are given, only those and the key and ordering columns are read and shuffled.
    ``within`` lists additional grouping keys.
    """
    keys = [*within, *OBSERVATION_KEY]
    if columns:
        raw = raw.select(*dict.fromkeys([*keys, *VINTAGE_ORDER, *columns]))
    cleaned_df = raw.withColumn("value", finite_or_null("value"))
    return get_latest_per_key(cleaned_df, keys, VINTAGE_ORDER, **extra_aggs)


def build_hot_series_filter(raw: DataFrame) -> Column | None:
    """Return a predicate matching rows of hot series, or None if there are no hot series.

    Eagerly runs a count per series, which reads little more than the ID column.
    """
    counts_df = raw.groupBy("series_id").count()
    hot_ids = [
        row.series_id for row in counts_df.filter(col("count") > HOT_ROWS).collect()
    ]
    if not hot_ids:
        return None
    matches_hot_id = col("series_id").isin(
        [series_id for series_id in hot_ids if series_id is not None]
    )
    return when(isnull("series_id"), None in hot_ids).otherwise(matches_hot_id)


def deduplicate_hot_series(raw: DataFrame, *apart: str) -> DataFrame:
    """Deduplicate each hot series to its latest row per date and additional keys in ``apart``.

    Other series are left unchanged: most have too few rows per date to justify an extra shuffle.
    """
    is_hot = build_hot_series_filter(raw)
    if is_hot is None:
        return raw
    return raw.filter(~is_hot).unionByName(
        get_latest_observations(raw.filter(is_hot), within=apart)
    )


def repartition_by_series(raw: DataFrame, *apart: str) -> DataFrame:
    """Repartition a large archive by series so deduplication and windows share one shuffle.

    Superseded rows may be dropped; see ``deduplicate_hot_series``. A small archive is returned
    unchanged because a second shuffle is cheaper than detecting hot series.
    """
    if fits_in_broadcast(raw):
        return raw
    return repartition_by_input_size(deduplicate_hot_series(raw, *apart), "series_id")


def current_values(raw: DataFrame) -> DataFrame:
    """Return ``series_id``, ``date`` and the latest ``value``, which may be null."""
    return get_latest_observations(raw, "value").select(*OBSERVATION_KEY, "value")


def present_values(raw: DataFrame) -> DataFrame:
    """Return the ``current_values`` that are not null."""
    return current_values(raw).filter(col("value").isNotNull())


def vintages(raw: DataFrame, column: str = "value") -> DataFrame:
    """Return ``column`` from the latest fetch of each vintage, dropping rows without a vintage."""
    value_expr = finite_or_null(column) if column == "value" else col(column)
    return (
        raw.filter(col("realtime_start").isNotNull())
        .groupBy(*OBSERVATION_KEY, "realtime_start")
        .agg(max_by(value_expr, "fetched_at").alias(column))
    )


def vintage_window() -> WindowSpec:
    """Return a window over each observation's vintages, oldest first."""
    return Window.partitionBy(*OBSERVATION_KEY).orderBy("realtime_start")


def vintage_end_date() -> Column:
    """Return the day before the observation's next vintage, or null for its latest vintage."""
    return date_sub(lead("realtime_start").over(vintage_window()), 1)


def build_version_history(vintages_df: DataFrame) -> DataFrame:
    """Collapse ``vintages`` output into an SCD Type 2 history, with versions numbered from 1.

    A version applies from ``valid_from`` through ``valid_to``, which is null for the current one.
    Republishing an unchanged value does not create a new version.
    """
    window = vintage_window()
    is_new = (row_number().over(window) == 1) | ~lag("value").over(window).eqNullSafe(
        col("value")
    )
    return (
        vintages_df.withColumn("is_new", is_new)
        .filter("is_new")
        .select(
            *OBSERVATION_KEY,
            row_number().over(window).alias("version"),
            "value",
            col("realtime_start").alias("valid_from"),
            vintage_end_date().alias("valid_to"),
        )
    )
