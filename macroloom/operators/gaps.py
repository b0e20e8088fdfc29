"""Detect missing expected dates in tables with one row per series and date.

Each row is compared with the next one, so no calendar table or join is needed. The frequency of
a series' earliest row determines its calendar.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lead

from macroloom.functions.calendar import calendar_date, calendar_position
from macroloom.functions.windows import SERIES_KEYS, date_window, full_series_window
from macroloom.operators.runs import assign_run_ids


def with_missing_count(
    rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, **extra_window_cols: Column
) -> DataFrame:
    """Add ``n_missing``, the number of expected dates between each row and the next.

    Also adds the series' ``calendar``, the row's ``position`` on it, and any ``extra_window_cols``,
    which are evaluated here to avoid a separate pass.
    """
    window_cols = {
        "calendar": first("frequency").over(full_series_window(keys)),
        "_next": lead("date").over(date_window(keys)),
    }
    position_cols = {
        "position": calendar_position("date", "calendar"),
        "_last_missing": calendar_position("date_sub(_next, 1)", "calendar"),
    }
    return (
        rows.withColumns(window_cols | extra_window_cols)
        .withColumns(position_cols)
        .selectExpr(
            "* EXCEPT (_next, _last_missing)",
            "zeroifnull(_last_missing - position) AS n_missing",
        )
    )


def fill_gaps(
    rows: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    inherit: Sequence[str] = ("frequency",),
    holidays: Collection[date] = (),
    carried: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Insert a row for each missing expected date and flag it with ``is_gap``.

    Gap rows take the ``inherit`` columns from the series' earliest row and are otherwise null.
    Daily series are not expected to report on ``holidays``. The ``carried`` window expressions
    are evaluated on the input rows and forward-filled into the gap rows.
    """
    series_window = full_series_window(keys)
    carried = carried or {}
    first_value_cols = {
        f"_first_{name}": first(name).over(series_window) for name in inherit
    }
    step_expr = (
        "explode_outer(if(n_missing > 0, sequence(0, int(n_missing)), NULL)) AS _step"
    )
    fill_cols = {"date": "_gap_date", **{name: f"_first_{name}" for name in inherit}}
    output_exprs = (
        (
            name
            if name in keys
            else f"if(_step > 0, {fill_cols.get(name, 'NULL')}, {name}) AS {name}"
        )
        for name in rows.columns
    )
    filled_df = (
        with_missing_count(rows, keys, **first_value_cols, **carried)
        .selectExpr("*", step_expr)
        .withColumn("_gap_date", calendar_date("position + _step", "calendar"))
        .selectExpr(*output_exprs, *carried, "(_step > 0) IS TRUE AS is_gap")
    )
    if not holidays:
        return filled_df
    return filled_df.filter(
        ~(expr("is_gap AND frequency = 'd'") & col("date").isin(*holidays))
    )


def find_gap_ranges(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return ``gap_start``, ``gap_end``, ``n_missing`` and ``frequency`` for each run of gaps.

    An off-calendar row can extend the date range of a series, but does not split a run.
    """
    window = date_window(keys)
    gaps_df = with_missing_count(rows, keys).filter("n_missing > 0")
    is_contiguous = expr("lag(position + n_missing)").over(window) == col("position")
    return (
        assign_run_ids(gaps_df, window, is_contiguous)
        .groupBy(*keys, "calendar", "run")
        .agg(F.min("position").alias("position"), F.sum("n_missing").alias("n_missing"))
        .select(
            *keys,
            calendar_date("position + 1", "calendar").alias("gap_start"),
            calendar_date("position + n_missing", "calendar").alias("gap_end"),
            "n_missing",
            col("calendar").alias("frequency"),
        )
    )
