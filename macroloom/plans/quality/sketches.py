"""Monitor loaded data with approximate quantiles and mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
    year,
)

from macroloom.functions.calendar import utc_day
from macroloom.functions.numbers import finite_or_null
from macroloom.operators.joins import skew_safe_join
from macroloom.session import resolve_output_dir
from macroloom.sources.inputs import InputReader
from macroloom.sources.tables import overwrite_table

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14


def compute_raw_quantiles(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Profile finite values per indicator and fetch year, including duplicates and old vintages.

    The count, minimum and maximum are exact; the ``QUANTILES`` are approximate.
    """
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    finite_values = raw.filter(finite_or_null("value").isNotNull())
    indicators = registry.select("series_id", "indicator")
    return (
        skew_safe_join(finite_values, indicators, "series_id", ["fetched_at", "value"])
        .groupBy("indicator", year(utc_day("fetched_at")).alias("fetch_year"))
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def build_monthly_sketches(raw: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the series and observations per category and fetch month."""
    month = trunc(utc_day("fetched_at"), "month")
    return raw.groupBy("category", month.alias("month")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("series_id"), SKETCH_BITS).alias("series"),
        hll_sketch_agg(xxhash64("series_id", "date"), SKETCH_BITS).alias(
            "observations"
        ),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts by month, year and overall (``all``)."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("series")).alias("n_series"),
            hll_sketch_estimate(hll_union_agg("observations")).alias("n_observations"),
        )
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the loaded values per indicator and fetch year."""
    inputs = InputReader(spark, data_dir)
    return compute_raw_quantiles(inputs.raw, inputs.registry)


def approx_load_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly load sketches and use them to estimate the coverage of each period."""
    sketches = build_monthly_sketches(InputReader(spark, data_dir).raw)
    return estimate_coverage(
        overwrite_table(
            sketches, f"{resolve_output_dir(spark, output_dir)}/load_sketches"
        )
    )
