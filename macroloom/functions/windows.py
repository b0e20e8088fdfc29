"""Window specs for tables with one row per series and date.

All specs share the same ordering, even where none is needed, so that Spark can evaluate all
window expressions in a projection in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec

SERIES_KEYS = ("series_id",)


def date_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return the base window for offsets and frames, partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def expanding_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return date_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_series_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a window over all rows of the series."""
    return date_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
