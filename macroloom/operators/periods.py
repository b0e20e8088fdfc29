"""Join dated rows to the recession periods of their economy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, collect_set, date_add, expr, greatest


def clean_recessions(recessions_df: DataFrame) -> DataFrame:
    """Drop periods that end before they start, and deduplicate by economy, start and end."""
    return (
        recessions_df.filter("recession_start <= recession_end")
        .groupBy("economy_id", "recession_start", "recession_end")
        .agg(F.min("recession_name").alias("recession_name"))
    )


def tag_recessions(df: DataFrame, recessions_df: DataFrame, date_col: str) -> DataFrame:
    """Add ``recession_name`` and ``in_recession``; period start and end dates are inclusive.

    Where periods overlap, the earliest start takes precedence, then the smallest name. The periods
    are first trimmed to disjoint intervals, so the range join never duplicates a row.
    """
    preceding_window = (
        Window.partitionBy("economy_id")
        .orderBy("recession_start", "recession_name", "recession_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_date = date_add(F.max("recession_end").over(preceding_window), 1)
    disjoint_df = (
        clean_recessions(recessions_df)
        .withColumn("_from", greatest("recession_start", first_uncovered_date))
        .selectExpr(
            "economy_id AS _economy", "_from", "recession_end AS _to", "recession_name"
        )
        .filter("_from <= _to")
    )
    join_condition = expr(
        f"economy_id = _economy AND {date_col} >= _from AND {date_col} <= _to"
    )
    return df.join(disjoint_df, join_condition, "left").selectExpr(
        *df.columns, "recession_name", "_from IS NOT NULL AS in_recession"
    )


def with_next_recession(
    df: DataFrame, recessions_df: DataFrame, after_date: Column
) -> DataFrame:
    """Add ``recession_start``, the economy's first recession start later than ``after_date``."""
    starts_df = (
        clean_recessions(recessions_df)
        .groupBy("economy_id")
        .agg(collect_set("recession_start").alias("_starts"))
    )
    next_start = array_min(F.filter("_starts", lambda start: start > after_date))
    return df.join(starts_df, "economy_id", "left").select(
        *df.columns, next_start.alias("recession_start")
    )
