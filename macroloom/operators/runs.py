"""Assign run IDs to ordered rows (gaps and islands) and compute lags over skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lag, last, struct, when


def assign_run_ids(
    df: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a ``run`` ID that increments at every row where ``continues_run`` is false or null."""
    start_flag = when(continues_run, 0).otherwise(1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flagged_df = df.withColumn("_starts", start_flag)
    return flagged_df.withColumn("run", F.sum("_starts").over(cumulative_window)).drop(
        "_starts"
    )


def assign_run_ids_by_value(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Assign a run ID to each sequence of consecutive rows with the same ``value_col``."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    return assign_run_ids(df, window, lag(value_col).over(window) == col(value_col))


def assign_run_ids_by_gap(
    df: DataFrame, keys: Sequence[str], date_col: str, max_gap_days: int
) -> DataFrame:
    """Assign run IDs, starting a new run after any gap longer than ``max_gap_days``."""
    window = Window.partitionBy(*keys).orderBy(date_col)
    return assign_run_ids(
        df, window, datediff(date_col, lag(date_col).over(window)) <= max_gap_days
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    buckets: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` from preceding rows of the same key.

    This is a lag for skewed event data, where one key can be too large for one task. ``buckets``
    are listed from coarse to fine and must be non-decreasing along ``order_cols``, e.g. a timestamp
    truncated to the minute. Rows are sorted only within their finest bucket, and one value is
    carried forward from earlier buckets. ``df`` is read twice, so it should be stored or
    checkpointed.
    """
    bucket_exprs = {f"_block{depth}": bucket for depth, bucket in enumerate(buckets)}
    lagged_df = _propagate_previous_value(
        df.withColumns({**bucket_exprs, "_value": value}),
        keys,
        order_cols,
        list(bucket_exprs),
    )
    return lagged_df.select(*df.columns, col("_previous").alias(output_col))


def _propagate_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket_cols: Sequence[str],
) -> DataFrame:
    partition_cols = [*keys, *bucket_cols]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_value = last("_value", ignorenulls=True).over(preceding_window)
    if not bucket_cols:
        return df.withColumn("_previous", previous_value)
    last_non_null = F.max(
        when(col("_value").isNotNull(), struct(*order_cols, "_value"))
    )
    bucket_values_df = df.groupBy(*partition_cols).agg(
        last_non_null["_value"].alias("_value")
    )
    carryover_df = _propagate_previous_value(
        bucket_values_df, keys, bucket_cols, bucket_cols[:-1]
    )
    return df.join(
        carryover_df.selectExpr(*partition_cols, "_previous AS _inherited"),
        partition_cols,
        "left",
    ).withColumn("_previous", coalesce(previous_value, "_inherited"))
