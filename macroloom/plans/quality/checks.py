"""Data quality checks that validate the archive against its own rules and the registry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from macroloom.functions.calendar import is_on_calendar
from macroloom.functions.numbers import difference, finite_or_null
from macroloom.operators.gaps import with_missing_count
from macroloom.operators.outliers import anomaly_zscore, is_anomaly
from macroloom.operators.registry import get_indicator_values, when_indicator
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    build_hot_series_filter,
    get_latest_observations,
)
from macroloom.session import fits_in_broadcast, repartition_by_input_size
from macroloom.sources.inputs import InputReader

# Maximum combined rounding error of three values that are each published with two decimals.
SPREAD_TOLERANCE = 0.015


def aggregate_check_results(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    """Aggregate ``df`` into one row per check, with ``check_name``, ``n_failed`` and ``passed``."""
    check_structs = (
        struct(lit(name).alias("check_name"), zeroifnull(count).alias("n_failed"))
        for name, count in counts.items()
    )
    results = df.agg(array(*check_structs).alias("results")).select(inline("results"))
    return results.withColumn("passed", col("n_failed") == 0)


def count_violations(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Run the eleven archive checks; see ``aggregate_check_results`` for the output schema.

    Row-level violations are pre-aggregated per series before any shuffle, and only those counts are
    joined to the registry. Both duplicate checks share one pass; see ``count_rows_per_date``.
    """
    is_expected_date = is_on_calendar("date", "frequency")
    row_violations = {
        "null_value": expr("value IS NULL"),
        "non_finite_value": col("value").isNotNull() & finite_or_null("value").isNull(),
        "null_vintage": expr("realtime_start IS NULL"),
        "reversed_interval": expr("realtime_end < realtime_start"),
        "unknown_frequency": is_expected_date.isNull(),
        "off_calendar": ~is_expected_date,
    }
    metadata = registry.selectExpr(
        "series_id", "struct(category, frequency) AS registered"
    )
    per_series = (
        raw.groupBy("series_id", "category", "frequency")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in row_violations.items()
            ),
        )
        .join(metadata, "series_id", "full")
    )
    counts = {
        **{name: F.sum(name) for name in row_violations},
        "unregistered_series": expr("sum(if(registered IS NULL, n_rows, 0))"),
        "registry_mismatch": expr(
            "sum(if(registered != (category, frequency), n_rows, 0))"
        ),
        "series_without_rows": expr("count_if(n_rows IS NULL)"),
    }
    duplicate_counts = {
        "repeated_row": expr("sum(n_rows - n_distinct)"),
        "repeated_date": expr("sum(n_rows - 1)"),
    }
    return aggregate_check_results(per_series, counts).unionByName(
        aggregate_check_results(count_rows_per_date(raw), duplicate_counts)
    )


def count_rows_per_date(raw: DataFrame) -> DataFrame:
    """Count total (``n_rows``) and distinct (``n_distinct``) rows for each series and date.

    A large archive is shuffled once, into partitions sized to avoid spilling. Only hot series
    are shuffled for each aggregation, which spreads even a single date's rows across partitions.
    """

    def count_rows(df: DataFrame) -> DataFrame:
        by_date = df.groupBy(*raw.columns).count().groupBy(*OBSERVATION_KEY)
        return by_date.agg(
            F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct")
        )

    if fits_in_broadcast(raw):
        return count_rows(raw)
    is_hot = build_hot_series_filter(raw)
    if is_hot is None:
        return count_rows(repartition_by_input_size(raw, "series_id"))
    non_hot_rows = repartition_by_input_size(raw.filter(~is_hot), "series_id")
    return count_rows(non_hot_rows).unionByName(count_rows(raw.filter(is_hot)))


def summarize_series(raw: DataFrame) -> DataFrame:
    """Count the rows that cleaning drops, adds and flags per series, without building gap rows."""
    latest = get_latest_observations(raw, "frequency", n_loaded=F.count("*"))
    return (
        with_missing_count(latest, anomaly_zscore=anomaly_zscore())
        .groupBy("series_id")
        .agg(
            F.sum("n_loaded").alias("raw_rows"),
            (F.sum("n_loaded") - F.count("*")).alias("dropped_rows"),
            (F.count("*") + F.sum("n_missing")).alias("clean_rows"),
            F.sum("n_missing").alias("n_gaps"),
            count_if(col("value").isNull()).alias("n_null"),
            count_if(is_anomaly()).alias("n_anomalies"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
        )
    )


def reconcile_spreads(
    raw: DataFrame, registry: DataFrame, tolerance: float = SPREAD_TOLERANCE
) -> DataFrame:
    """Find dates with both yields where the published spread is ``missing`` or a ``mismatch``."""
    columns = {
        "treasury_10y": "treasury_10y",
        "treasury_2y": "treasury_2y",
        "yield_spread_10y2y": "published_spread",
    }
    implied_spread = col("treasury_10y") - col("treasury_2y")
    violation = when(col("published_spread").isNull(), "missing").when(
        F.abs("difference") > tolerance, "mismatch"
    )
    return (
        get_indicator_values(raw, registry, *columns)
        .groupBy("economy_id", "date")
        .agg(
            *(
                F.max(when_indicator(indicator)).alias(name)
                for indicator, name in columns.items()
            )
        )
        .filter(implied_spread.isNotNull())
        .withColumn("difference", difference(implied_spread, "published_spread"))
        .withColumn("fault", violation)
        .filter("fault IS NOT NULL")
    )


def raw_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's violations of each data quality rule. Failed checks do not raise."""
    inputs = InputReader(spark, data_dir)
    return count_violations(inputs.raw, inputs.registry)


def series_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series: duplicates, gaps, nulls, anomalies, date range, mean and stddev."""
    return summarize_series(InputReader(spark, data_dir).raw)


def spread_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = SPREAD_TOLERANCE
) -> DataFrame:
    """Find dates where the published spread differs from the ten-year minus the two-year yield."""
    inputs = InputReader(spark, data_dir)
    return reconcile_spreads(inputs.raw, inputs.registry, tolerance)
