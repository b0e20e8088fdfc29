"""Timeliness checks for late or missing observations and stale series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    inline,
    lit,
    max_by,
    struct,
    when,
    year,
)

from macroloom.functions.calendar import lookup, utc_day
from macroloom.operators.gaps import find_gap_ranges
from macroloom.operators.joins import skew_safe_join
from macroloom.operators.registry import aggregate_selected_series
from macroloom.operators.vintages import get_latest_observations, get_latest_per_key
from macroloom.session import repartition_for_expansion
from macroloom.sources.inputs import InputReader

# Staleness thresholds in days by frequency code, with a default for all other frequencies.
MAX_AGE_DAYS = {"d": 7, "w": 21, "q": 280, "a": 1000}
DEFAULT_MAX_AGE_DAYS = 125

DEFAULT_CHECK_DATE = date(2024, 12, 31)


def get_due_releases(calendar: DataFrame, today: date) -> DataFrame:
    """Return the release periods due by ``today`` according to their latest announcement."""
    latest_announcements = get_latest_per_key(
        calendar, ["release_id", "period_start"], ["announced_at", "scheduled_date"]
    )
    return latest_announcements.filter(col("scheduled_date") <= today).drop(
        "announced_at"
    )


def get_due_observations(
    raw: DataFrame, registry: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Return the observations due by ``today`` with ``published_on``, null if still unpublished.

    A series is expected to cover all due periods of its release from its first date onward, even
    after it has stopped reporting. An observation with a null value counts as published.
    """

    def get_first_publication_dates(df: DataFrame) -> DataFrame:
        return df.groupBy("series_id", col("date").alias("period_start")).agg(
            F.min("realtime_start").alias("published_on")
        )

    scheduled_series = registry.filter("release_id IS NOT NULL").select(
        "series_id", "release_id"
    )
    first_dates = raw.groupBy("series_id").agg(F.min("date").alias("first_date"))
    published = aggregate_selected_series(
        get_first_publication_dates,
        raw.filter(raw.realtime_start <= today),
        scheduled_series,
    )
    periods = collect_list(struct("period_start", "scheduled_date")).alias("periods")
    schedules = get_due_releases(calendar, today).groupBy("release_id").agg(periods)
    series_starts = scheduled_series.join(first_dates, "series_id")
    return (
        repartition_for_expansion(
            skew_safe_join(series_starts, schedules, "release_id", ["series_id"])
        )
        .select("series_id", "release_id", "first_date", inline("periods"))
        .filter("period_start >= first_date")
        .join(published.hint("merge"), ["series_id", "period_start"], "left")
        .select(
            "series_id", "period_start", "release_id", "scheduled_date", "published_on"
        )
    )


def find_overdue_observations(due_observations: DataFrame, today: date) -> DataFrame:
    """Return the ``late`` or ``missing`` due observations, with their delay as of ``today``."""
    return due_observations.filter(
        "published_on IS NULL OR published_on > scheduled_date"
    ).withColumns(
        {
            "status": when(col("published_on").isNull(), "missing").otherwise("late"),
            "days_late": datediff(
                coalesce("published_on", lit(today)), "scheduled_date"
            ),
        }
    )


def punctuality(due_observations: DataFrame) -> DataFrame:
    """Aggregate due observations into timeliness metrics per release and scheduled year."""
    delay = datediff("published_on", "scheduled_date")
    days_late = when(delay > 0, delay)
    return due_observations.groupBy(
        "release_id", year("scheduled_date").alias("year")
    ).agg(
        count("*").alias("n_due"),
        count(days_late).alias("n_late"),
        count_if(delay.isNull()).alias("n_missing"),
        (count_if(delay <= 0) / count("*")).alias("punctual_share"),
        avg(days_late).alias("mean_days_late"),
        F.max(days_late).alias("max_days_late"),
    )


def check_freshness(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify each registered series as ``fresh``, ``stale`` or ``no_data``.

    The age of the latest non-null value is measured from the archive's last load date, so results
    are reproducible on an old copy of the archive.
    """
    date_with_value = when(col("value").isNotNull(), col("date"))
    latest_per_series = (
        get_latest_observations(raw, "value", last_fetch=F.max("fetched_at"))
        .groupBy("series_id")
        .agg(
            F.max(date_with_value).alias("last_date"),
            max_by("value", date_with_value).alias("last_value"),
            F.max("last_fetch").alias("last_fetched_at"),
        )
    )
    last_load_date = raw.agg(utc_day("max(fetched_at)")).scalar()
    max_age = lookup("frequency", MAX_AGE_DAYS, DEFAULT_MAX_AGE_DAYS)
    status = (
        when(col("last_date").isNull(), "no_data")
        .when(col("age_days") > max_age, "stale")
        .otherwise("fresh")
    )
    return (
        registry.join(latest_per_series, "series_id", "left")
        .withColumn("age_days", datediff(last_load_date, "last_date"))
        .select(
            "series_id",
            "frequency",
            "last_date",
            "last_value",
            "age_days",
            "last_fetched_at",
        )
        .withColumn("status", status)
    )


def late_releases(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_CHECK_DATE
) -> DataFrame:
    """List the observations that were not published by their scheduled release date."""
    inputs = InputReader(spark, data_dir)
    due_observations = get_due_observations(
        inputs.raw, inputs.registry, inputs.release_calendar, today
    )
    return find_overdue_observations(due_observations, today)


def release_punctuality(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_CHECK_DATE
) -> DataFrame:
    """Report on-time publication metrics per release and year."""
    inputs = InputReader(spark, data_dir)
    return punctuality(
        get_due_observations(
            inputs.raw, inputs.registry, inputs.release_calendar, today
        )
    )


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each registered series' latest value and flag stale series."""
    inputs = InputReader(spark, data_dir)
    return check_freshness(inputs.raw, inputs.registry)


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of expected dates missing from each series, for backfilling."""
    return find_gap_ranges(
        get_latest_observations(InputReader(spark, data_dir).raw, "frequency")
    )
