"""Detect anomalies that a single z-score over the full series would miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    row_number,
    sign,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from macroloom.functions.numbers import difference
from macroloom.functions.windows import (
    date_window,
    expanding_window,
    full_series_window,
)
from macroloom.operators.outliers import (
    THRESHOLD,
    iterative_sigma_clip,
    trailing_outliers,
    zscore,
)
from macroloom.operators.vintages import present_values
from macroloom.sources.inputs import InputReader

MIN_FLAT_VALUES = 6
BASELINE_LENGTH = 36

# A misplaced decimal point multiplies a value by one of these factors. The corrected value must
# be within this relative tolerance of the nearest non-anomalous value.
DECIMAL_SHIFT_FACTORS = (10, 100, 1000)
DECIMAL_SHIFT_TOLERANCE = 0.25

DRIFT_SPAN_YEARS = 5
MIN_DRIFT_SAMPLE = 12

# Critical value coefficient of the two-sample Kolmogorov-Smirnov test at 5% significance.
KS_CRITICAL_FACTOR = 1.358


def find_flat_runs(values: DataFrame, min_values: int = MIN_FLAT_VALUES) -> DataFrame:
    """Find runs of at least ``min_values`` equal values; missing dates do not break a run.

    ``whole_series`` distinguishes a constant series from a stuck feed, and ``is_ongoing`` flags
    runs that have not ended. Only the first and last row of a run are kept after the first pass.
    """
    if min_values < 2:
        raise ValueError("A run has at least two values")
    window = date_window()
    run_boundaries = values.withColumns(
        {
            "opens": ~lag("value").over(window).eqNullSafe(col("value")),
            "closes": ~lead("value").over(window).eqNullSafe(col("value")),
            "place": row_number().over(window),
            "is_ongoing": lead("date").over(window).isNull(),
        }
    ).filter("opens != closes")
    return (
        run_boundaries.withColumn("first", lag(struct("date", "place")).over(window))
        .filter("closes")
        .selectExpr(
            "series_id",
            "first.date AS run_start",
            "date AS run_end",
            "place - first.place + 1L AS n_values",
            "value",
            "is_ongoing",
            "is_ongoing AND first.place = 1 AS whole_series",
        )
        .filter(col("n_values") >= min_values)
    )


def classify_anomalies(values: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Classify each anomaly by its likely ``kind``, based on the surrounding values.

    A ``decimal_slip`` is close to the last non-anomalous value (``sound_value``) after a decimal
    shift, which gives the ``suggested_value``. A ``shock`` has an adjacent value whose z-score
    exceeds half the threshold in the same direction. Any other anomaly is an isolated ``spike``.
    """
    window, score = date_window(), col("zscore")
    scored = values.withColumn("zscore", zscore("value", full_series_window()))
    neighbor_columns = {
        "sound_value": coalesce(
            last("sound", ignorenulls=True).over(expanding_window()),
            first("sound", ignorenulls=True).over(full_series_window()),
        ),
        "echo": greatest(
            sign(score) * lag(score).over(window),
            sign(score) * lead(score).over(window),
        ),
    }
    candidates = (col("value") / factor for factor in DECIMAL_SHIFT_FACTORS)
    tolerance = DECIMAL_SHIFT_TOLERANCE * F.abs("sound_value")
    corrections = (
        when(F.abs(x - col("sound_value")) <= tolerance, x) for x in candidates
    )
    kind = (
        when(col("suggested_value").isNotNull(), "decimal_slip")
        .when(col("echo") > threshold / 2, "shock")
        .otherwise("spike")
    )
    return (
        scored.withColumn("sound", when(F.abs(score) <= threshold, col("value")))
        .withColumns(neighbor_columns)
        .filter(F.abs(score) > threshold)
        .withColumn("suggested_value", coalesce(*corrections))
        .withColumn("kind", kind)
        .drop("sound", "echo")
    )


def measure_drift(
    values: DataFrame, last_year: int, years: int = DRIFT_SPAN_YEARS
) -> DataFrame:
    """Compare each series' changes in the ``years`` up to ``last_year`` with the prior period.

    ``distance`` is the Kolmogorov-Smirnov statistic: the largest gap between the empirical CDFs.
    """
    window = Window.partitionBy("series_id")
    cdf_window = window.orderBy("change")
    is_recent = year("date") > last_year - years

    def empirical_cdf(sample: Column) -> Column:
        return try_divide(
            count_if(sample).over(cdf_window), count_if(sample).over(window)
        )

    critical_value = KS_CRITICAL_FACTOR * sqrt(
        1 / col("n_baseline") + 1 / col("n_recent")
    )
    return (
        values.filter(year("date") <= last_year)
        .withColumn("previous", lag("value").over(window.orderBy("date")))
        .filter(col("previous").isNotNull() & (year("date") > last_year - 2 * years))
        .withColumn("change", difference("value", "previous"))
        .withColumn("gap", F.abs(empirical_cdf(is_recent) - empirical_cdf(~is_recent)))
        .groupBy("series_id")
        .agg(
            count_if(~is_recent).alias("n_baseline"),
            count_if(is_recent).alias("n_recent"),
            F.max("gap").alias("distance"),
        )
        .filter(least("n_baseline", "n_recent") >= MIN_DRIFT_SAMPLE)
        .withColumn("drifted", col("distance") > critical_value)
    )


def anomaly_triage(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Distinguish data entry errors from real shocks among anomalies excluded from the mart."""
    return classify_anomalies(
        present_values(InputReader(spark, data_dir).raw), threshold
    )


def flatline_runs(
    spark: SparkSession, data_dir: str, min_values: int = MIN_FLAT_VALUES
) -> DataFrame:
    """Find stuck feeds: runs in which a series keeps repeating the same value."""
    return find_flat_runs(present_values(InputReader(spark, data_dir).raw), min_values)


def trailing_anomalies(
    spark: SparkSession,
    data_dir: str,
    length: int = BASELINE_LENGTH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Find values that are outliers relative to a trailing window of preceding values."""
    values = present_values(InputReader(spark, data_dir).raw)
    return trailing_outliers(values, length, threshold=threshold)


def distribution_drift(
    spark: SparkSession,
    data_dir: str,
    last_year: int = 2024,
    years: int = DRIFT_SPAN_YEARS,
) -> DataFrame:
    """Test whether the distribution of each series' changes has drifted from the prior period."""
    return measure_drift(
        present_values(InputReader(spark, data_dir).raw), last_year, years
    )


def repeated_outlier_clipping(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Apply iterative sigma clipping to detect outliers that are masked by larger ones."""
    return iterative_sigma_clip(
        present_values(InputReader(spark, data_dir).raw), threshold=threshold
    )
