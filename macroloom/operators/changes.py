"""Growth rates and rolling means over row-based windows of a series.

Gap rows count like any other row, and the frequency of a series' earliest row determines its
number of rows per year.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, first

from macroloom.functions.calendar import lookup
from macroloom.functions.windows import (
    SERIES_KEYS,
    expanding_window,
    full_series_window,
)

# Rows per year by frequency code, with a default for any other code.
ROWS_PER_YEAR = {"d": 252, "m": 12, "q": 4, "a": 1}
DEFAULT_ROWS_PER_YEAR = 12

MIN_ROLLING_VALUES = 3

# Spark recomputes a sliding frame for every row, so a year of daily data is summed as seven blocks
# of this many rows. Nothing is subtracted, so values outside the window cannot affect the result.
BLOCK_ROWS = 36


def rows_per_year(keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Return a window expression for the series' number of rows per year."""
    year_length = lookup("frequency", ROWS_PER_YEAR, DEFAULT_ROWS_PER_YEAR)
    return first(year_length).over(full_series_window(keys))


def add_changes(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    infinite_growth: bool = True,
    year: str | None = None,
) -> DataFrame:
    """Add ``value_mom_change``, ``value_yoy_change`` and ``value_rolling_12m``.

    Changes are fractional, relative to the values one row and one year of rows earlier. Growth from
    zero is a signed infinity, or null if ``infinite_growth`` is false. The rolling mean covers a
    year of rows and requires ``MIN_ROLLING_VALUES`` values. ``year`` can name a precomputed
    ``rows_per_year`` column, which saves a window pass for callers that select only the changes.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY date"
    year_lengths = ROWS_PER_YEAR.values()

    def lag(column: str, n: int) -> str:
        return f"lag({column}, {n}) OVER ({window_spec})" if n else column

    def case_by_year_length(build_expr: Callable[[int], str]) -> str:
        """Build one CASE branch per year length, as lag offsets and frames must be constants."""
        return f"CASE _year {' '.join(f'WHEN {n} THEN {build_expr(n)}' for n in year_lengths)} END"

    def block_sum(n: int) -> str:
        return (
            f"sum(value) OVER ({window_spec} ROWS {min(n, BLOCK_ROWS) - 1} PRECEDING)"
        )

    def year_sum(n: int) -> str:
        return " + ".join(
            f"zeroifnull({lag('_block', offset)})" for offset in range(0, n, BLOCK_ROWS)
        )

    def growth_rate(base: str) -> str:
        from_zero = (
            "nullif(sign(value), 0) * double('inf')" if infinite_growth else "NULL"
        )
        return f"if({base} = 0, {from_zero}, value / {base} - 1)"

    return (
        df.select(
            "*",
            (col(year) if year else rows_per_year(keys)).alias("_year"),
            count("value").over(expanding_window(keys)).alias("_count"),
            *(expr(f"{block_sum(n)} AS _block_{n}") for n in year_lengths),
        )
        .selectExpr(
            *df.columns,
            "_year",
            "_count",
            case_by_year_length("_block_{}".format) + " AS _block",
        )
        .selectExpr(
            *df.columns,
            f"{lag('value', 1)} AS _previous",
            f"{case_by_year_length(partial(lag, 'value'))} AS _year_ago",
            f"_count - zeroifnull({case_by_year_length(partial(lag, '_count'))}) AS _count",
            f"{case_by_year_length(year_sum)} AS _sum",
        )
        .selectExpr(
            *df.columns,
            f"{growth_rate('_previous')} AS value_mom_change",
            f"{growth_rate('_year_ago')} AS value_yoy_change",
            f"if(_count >= {MIN_ROLLING_VALUES}, _sum / _count, NULL) AS value_rolling_12m",
        )
    )
