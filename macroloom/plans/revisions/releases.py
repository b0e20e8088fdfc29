"""Measure the reliability of first releases from their subsequent revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    first,
    get,
    inline,
    lag,
    last,
    lead,
    max_by,
    median,
    min_by,
    sort_array,
    struct,
    when,
)

from macroloom.functions.numbers import round_float_noise, growth_rate, positive
from macroloom.functions.windows import date_window
from macroloom.operators.registry import (
    aggregate_selected_series,
    filter_by_frequencies,
)
from macroloom.operators.vintages import OBSERVATION_KEY, vintage_window, vintages
from macroloom.sources.inputs import InputReader

MIN_BENCHMARK_DATES = 12

# Ages, in months since first release, at which an observation is compared with its latest value.
REVISION_AGES = (0, 1, 3, 12, 36)


def measure_release_bias(raw: DataFrame) -> DataFrame:
    """Summarise per series the revision from each date's first non-null value to its latest.

    Dates that were never revised count as a revision of zero. ``median_lag_days`` is the median
    lag between an observation date and its first release.
    """
    revisions = (
        vintages(raw)
        .filter("value IS NOT NULL")
        .repartition("series_id")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            (
                max_by("value", "realtime_start") - min_by("value", "realtime_start")
            ).alias("revision"),
            datediff(F.min("realtime_start"), "date").alias("lag_days"),
        )
    )
    revision = col("revision")
    return revisions.groupBy("series_id").agg(
        count("*").alias("n_dates"),
        count_if(revision != 0).alias("n_revised"),
        count_if(revision > 0).alias("n_upward"),
        round_float_noise(avg(revision)).alias("mean_revision"),
        round_float_noise(avg(F.abs(revision))).alias("mean_abs_revision"),
        F.max(F.abs(revision)).alias("max_abs_revision"),
        median("lag_days").alias("median_lag_days"),
    )


def find_benchmark_revisions(
    raw: DataFrame, min_dates: int = MIN_BENCHMARK_DATES
) -> DataFrame:
    """Return the release dates that revised at least ``min_dates`` observations of a series.

    First releases, unchanged values and changes from or to null do not count as revisions.
    """
    change = col("value") - lag("value").over(vintage_window())
    return (
        vintages(raw)
        .withColumn("change", change)
        .filter("change != 0")
        .groupBy("series_id", "realtime_start")
        .agg(
            count("*").alias("n_revised"),
            count_if(col("change") > 0).alias("n_upward"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            avg(F.abs("change")).alias("mean_abs_change"),
            F.max(F.abs("change")).alias("max_abs_change"),
        )
        .filter(col("n_revised") >= min_dates)
    )


def compare_first_and_latest_growth(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute first-release and latest month-over-month growth for each monthly series.

    First-release growth uses the previous month's value as of the release date.
    """
    history = sort_array(collect_list(struct("realtime_start", "value")))
    is_consecutive = lag("date").over(date_window()) == add_months("date", -1)
    monthly_history = (
        aggregate_selected_series(
            vintages, raw.filter("day(date) = 1"), filter_by_frequencies(registry, "m")
        )
        .repartition("series_id")
        .groupBy(*OBSERVATION_KEY)
        .agg(history.alias("own"))
        .withColumn("before", when(is_consecutive, lag("own").over(date_window())))
        .withColumn(
            "release", get(F.filter("own", lambda row: row["value"].isNotNull()), 0)
        )
        .filter("release IS NOT NULL")
    )
    released_on = col("release.realtime_start")
    previous_as_of_release = F.filter(
        "before", lambda row: row["realtime_start"] <= released_on
    )

    def get_latest_value(vintage_array: Column | str) -> Column:
        return array_max(vintage_array)["value"]

    growth_rates = monthly_history.select(
        *OBSERVATION_KEY,
        released_on.alias("released_on"),
        growth_rate(
            "release.value", positive(get_latest_value(previous_as_of_release))
        ).alias("first_growth"),
        growth_rate(
            get_latest_value("own"), positive(get_latest_value("before"))
        ).alias("latest_growth"),
    )
    sign_flipped = expr("(sign(first_growth) * sign(latest_growth) < 0) IS TRUE")
    return growth_rates.withColumn("sign_flipped", sign_flipped)


def measure_revisions_by_age(
    raw: DataFrame, registry: DataFrame, ages: Sequence[int] = REVISION_AGES
) -> DataFrame:
    """Compare, per indicator, observation values at each of ``ages`` with their latest values.

    Only observations old enough for all ages are included, so the ages are comparable. The
    remaining revision is relative to the mean magnitude of the two values, so it is at most 2.
    """
    window = vintage_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    vintage_columns = {
        "released_on": first("realtime_start").over(unbounded_window),
        "latest": last("value").over(unbounded_window),
        "replaced_on": lead("realtime_start").over(window),
    }
    remaining_revision = (
        "if(value = latest, 0, 2 * abs(latest - value) / (abs(latest) + abs(value)))"
    )

    def aggregate_at_age(months: int) -> Column:
        as_of = f"add_months(released_on, {months})"
        is_effective = f"realtime_start <= {as_of} AND (replaced_on IS NULL OR {as_of} < replaced_on)"
        return expr(
            f"""struct({months} AS age_months, count_if({is_effective}) AS n_figures,
                       avg(if({is_effective}, int(value = latest), NULL)) AS settled_share,
                       avg(if({is_effective}, {remaining_revision}, NULL)) AS mean_remaining_revision)"""
        )

    return (
        vintages(raw)
        .filter("value IS NOT NULL")
        .withColumns(vintage_columns)
        .filter(
            add_months("released_on", max(ages))
            <= raw.agg(F.max("realtime_start")).scalar()
        )
        .join(registry.select("series_id", "indicator"), "series_id")
        .groupBy("indicator")
        .agg(array(*map(aggregate_at_age, ages)).alias("by_age"))
        .select("indicator", inline("by_age"))
    )


def first_release_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size, frequency and direction of revisions to first releases, per series."""
    return measure_release_bias(InputReader(spark, data_dir).raw)


def benchmark_revisions(
    spark: SparkSession, data_dir: str, min_dates: int = MIN_BENCHMARK_DATES
) -> DataFrame:
    """Find the release dates on which an agency revised many observations of a series at once."""
    return find_benchmark_revisions(InputReader(spark, data_dir).raw, min_dates)


def realtime_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's first-release growth with its growth after all revisions."""
    inputs = InputReader(spark, data_dir)
    return compare_first_and_latest_growth(inputs.raw, inputs.registry)


def revision_settling(
    spark: SparkSession, data_dir: str, ages: Sequence[int] = REVISION_AGES
) -> DataFrame:
    """Measure how many months each indicator's values take to stabilise after first release."""
    inputs = InputReader(spark, data_dir)
    return measure_revisions_by_age(inputs.raw, inputs.registry, ages)
