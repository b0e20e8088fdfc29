"""Observation version history, point-in-time snapshots and validity interval checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lead, lit, struct, when

from macroloom.functions.numbers import finite_or_null
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    VINTAGE_ORDER,
    vintage_window,
    build_version_history,
    vintages,
)
from macroloom.sources.inputs import InputReader
from macroloom.sources.responses import OPEN_END_DATE
from macroloom.sources.warehouse import Warehouse

HISTORY_TABLE = "history.observation_versions"

SNAPSHOT_DAYS = (date(2010, 6, 30), date(2016, 12, 31), date(2022, 3, 15))


def build_snapshots(raw: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the effective vintage of every observation as of each date in ``days``.

    Vintages are selected by publication date, not load date. A null value stays null rather than
    falling back to an older vintage. All snapshots are computed in one pass over the archive.
    """
    vintage = struct(*VINTAGE_ORDER)
    effective_vintages = (
        struct(
            lit(as_of).alias("as_of"),
            F.max(when(col("realtime_start") <= as_of, vintage)).alias("vintage"),
        )
        for as_of in sorted(set(days))
    )
    return (
        raw.filter(col("realtime_start") <= max(days))
        .withColumn("value", finite_or_null("value"))
        .groupBy(*OBSERVATION_KEY)
        .agg(array(*effective_vintages).alias("in_force"))
        .select(*OBSERVATION_KEY, inline("in_force"))
        .filter("vintage IS NOT NULL")
        .select("as_of", *OBSERVATION_KEY, "vintage.value", "vintage.realtime_start")
    )


def find_invalid_intervals(raw: DataFrame) -> DataFrame:
    """List the vintages whose stored validity interval is not contiguous with the next vintage's.

    The ``fault`` is ``reversed``, ``overlap`` or ``hole``, or ``expired`` for a last vintage that
    has been closed without a successor.
    """
    end = col("realtime_end")
    next_start = col("next_start")
    violation_type = (
        when(end < col("realtime_start"), "reversed")
        .when(next_start.isNotNull() & (end.isNull() | (end >= next_start)), "overlap")
        .when(datediff(next_start, end) > 1, "hole")
        .when(next_start.isNull() & (end != OPEN_END_DATE), "expired")
    )
    return (
        vintages(raw, "realtime_end")
        .withColumn("next_start", lead("realtime_start").over(vintage_window()))
        .withColumn("fault", violation_type)
        .filter("fault IS NOT NULL")
    )


def vintage_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each observation with its validity interval (SCD Type 2)."""
    history = build_version_history(vintages(InputReader(spark, data_dir).raw))
    history = history.withColumn("is_current", col("valid_to").isNull())
    return Warehouse.in_output(spark, output_dir).replace_table(HISTORY_TABLE, history)


def snapshot_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = SNAPSHOT_DAYS
) -> DataFrame:
    """Return a point-in-time snapshot of all series for each of the given dates."""
    return build_snapshots(InputReader(spark, data_dir).raw, days)


def vintage_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored validity intervals that would make point-in-time queries incorrect."""
    return find_invalid_intervals(InputReader(spark, data_dir).raw)
