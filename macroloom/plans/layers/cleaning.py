"""Clean raw observations: one row per series and date, with quality flags and changes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from macroloom.functions.calendar import utc_midnight
from macroloom.operators.changes import add_changes, rows_per_year
from macroloom.operators.gaps import fill_gaps
from macroloom.operators.joins import possibly_listed
from macroloom.operators.outliers import (
    MIN_VALUES,
    THRESHOLD,
    anomaly_zscore,
    is_anomaly,
)
from macroloom.operators.registry import aggregate_selected_series
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    repartition_by_series,
    get_latest_observations,
)
from macroloom.schemas import (
    CLEANED_OBSERVATIONS,
    LONG,
    STRING,
    TIMESTAMP,
    conform_to_schema,
    create_empty_df,
    struct_of,
)
from macroloom.session import cached, checkpointed, resolve_output_dir
from macroloom.sources.files import HadoopFileSystem
from macroloom.sources.inputs import InputReader
from macroloom.sources.raw_folder import (
    cast_to_raw_schema,
    read_permissive,
    read_raw_folder,
)
from macroloom.sources.tables import (
    LOAD_NUMBER_COLUMN,
    GroupedTable,
    VersionedTable,
    overwrite_table,
)

logger = logging.getLogger(__name__)

HAS_KEY = "series_id IS NOT NULL AND date IS NOT NULL"

# Spark's error condition for a file that is corrupt or does not match the declared schema.
UNREADABLE_FILE_ERROR = "FAILED_READ_FILE"

FAILURES = struct_of(
    series_id=STRING, status=STRING, n_bad=LONG, file=STRING, error=STRING
)
APPLIED_FILES = struct_of(
    file_path=STRING, file_size=LONG, file_modification_time=TIMESTAMP
)


@dataclass(frozen=True)
class CleaningRules:
    """Configuration options for cleaning.

    A value is an anomaly beyond ``threshold`` deviations, in a series with at least
    ``min_values`` values. Daily series get no gap rows on ``holidays``. Without
    ``infinite_growth``, growth from zero is null.
    """

    threshold: float = THRESHOLD
    min_values: int = MIN_VALUES
    holidays: Sequence[date] = ()
    infinite_growth: bool = True


DEFAULT_RULES = CleaningRules()


def clean(
    raw: DataFrame,
    series: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean all series of ``raw``, or only those listed in ``series``.

    Keeps the latest vintage of each date, flags anomalies, inserts gap rows for missing dates,
    and adds changes and a rolling mean. Dates and values may be strings. In a large archive, only
    hot series are shuffled twice; all others need a single shuffle by series.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_observations(repartition_by_series(df))

    keyed = cast_to_raw_schema(raw).filter(HAS_KEY)
    return clean_latest(aggregate_selected_series(deduplicate, keyed, series), rules)


def clean_latest(
    latest: DataFrame, rules: CleaningRules = DEFAULT_RULES, apart: Sequence[str] = ()
) -> DataFrame:
    """Run the steps of ``clean`` that follow deduplication by series and date.

    ``apart`` lists extra key columns that identify versions of a series, each cleaned separately.
    """
    keys = ["series_id", *apart]
    gap_filled = fill_gaps(
        latest,
        keys,
        inherit=["category", "frequency", "fetched_at"],
        holidays=rules.holidays,
        carried={
            "score": anomaly_zscore(keys, rules.min_values),
            "year": rows_per_year(keys),
        },
    )
    return (
        add_changes(
            gap_filled, keys, infinite_growth=rules.infinite_growth, year="year"
        )
        .selectExpr("*", "if(is_gap, NULL, score) AS anomaly_zscore")
        .withColumn("is_anomaly", is_anomaly(rules.threshold))
        .selectExpr(*CLEANED_OBSERVATIONS.names, *apart)
    )


def get_cleaned_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the cleaned table, in which each load replaces only the series it contains."""
    return GroupedTable(spark, path, CLEANED_OBSERVATIONS, ["series_id"])


def build_cleaning_report(
    raw: DataFrame, cleaned: DataFrame, failures: DataFrame
) -> DataFrame:
    """Report each series' ``status``, stored row counts and number of raw rows with a null key.

    Each unreadable ``file`` gets a separate row with its ``error`` and a null ``series_id``.
    """
    unusable = raw.filter(f"NOT ({HAS_KEY})").selectExpr(
        "series_id", "true AS is_unusable"
    )
    per_series = (
        cleaned.unionByName(unusable, allowMissingColumns=True)
        .unionByName(failures.filter("series_id IS NOT NULL"), allowMissingColumns=True)
        .groupBy("series_id")
        .agg(
            coalesce(F.min("status"), lit("cleaned")).alias("status"),
            zeroifnull(F.sum("n_bad")).alias("n_bad"),
            count("is_gap").alias("n_rows"),
            count("value").alias("n_values"),
            count_if("is_gap").alias("n_gaps"),
            count_if("is_anomaly").alias("n_anomalies"),
            count("is_unusable").alias("n_unusable"),
        )
    )
    files = failures.filter("file IS NOT NULL").selectExpr(
        "'unreadable' AS status", "file", "error"
    )
    return per_series.unionByName(files.distinct(), allowMissingColumns=True)


def find_failures(df: DataFrame, last_good: DataFrame) -> DataFrame:
    """Return, as ``FAILURES``, the series that the permissively read ``df`` must not overwrite.

    A series is ``failed`` if it has an invalid date or is in an unreadable file. If a file's series
    cannot be identified, those missing a previously stored vintage are ``failed``. All other stored
    series might be incomplete too, so they are ``held`` until the file is repaired or removed.
    """
    bad_counts = df.filter("is_bad").groupBy("series_id").agg(count("*").alias("n_bad"))
    unreadable = df.filter("error IS NOT NULL").select("series_id", "file", "error")
    failures = bad_counts.unionByName(unreadable, allowMissingColumns=True)
    failures = conform_to_schema(failures.withColumn("status", lit("failed")), FAILURES)
    if unreadable.filter("series_id IS NULL").isEmpty():
        return failures
    vintage = struct("realtime_start", "fetched_at")
    latest_vintages = df.groupBy(*OBSERVATION_KEY).agg(F.max(vintage).alias("newest"))
    has_missing_vintage = bool_or(col("newest").isNull() | (col("newest") < vintage))
    stored = last_good.filter("NOT is_gap").join(
        latest_vintages, list(OBSERVATION_KEY), "left"
    )
    status = when(has_missing_vintage, "failed").otherwise("held").alias("status")
    return failures.unionByName(
        stored.groupBy("series_id").agg(status), allowMissingColumns=True
    )


def clean_raw_folder(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    lenient: bool = False,
) -> DataFrame:
    """Clean a folder of raw Parquet files into ``cleaned``, overwriting the previous result.

    If a file is corrupt or has mismatched column types, the folder is reread file by file, which
    ``lenient`` does from the start. A series that then fails keeps its last good rows without
    blocking the others; see ``find_failures``. ``cleaning_report`` records each series' status.
    """
    table = get_cleaned_table(spark, f"{output_dir}/cleaned")

    def write_report(raw: DataFrame, failures: DataFrame) -> DataFrame:
        cleaned = table.read()
        overwrite_table(
            build_cleaning_report(raw, cleaned, failures),
            f"{output_dir}/cleaning_report",
        )
        return cleaned

    if lenient:
        with HadoopFileSystem(spark, output_dir).draft(output_dir) as temp_dir:
            return write_report(
                *_clean_permissive(table, raw_dir, f"{temp_dir}/coerced", rules)
            )
    raw = read_raw_folder(spark, raw_dir)
    try:
        table.replace(clean(raw, rules=rules))
    except (Py4JJavaError, PySparkException) as error:
        if UNREADABLE_FILE_ERROR not in str(error):
            raise
        return clean_raw_folder(spark, raw_dir, output_dir, rules, lenient=True)
    return write_report(raw, create_empty_df(spark, FAILURES))


def import_raw_files(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean loosely typed files written by other tools and return the cleaning report."""
    clean_raw_folder(spark, raw_dir, output_dir, rules, lenient=True)
    return VersionedTable(spark, f"{output_dir}/cleaning_report").read()


def _clean_permissive(
    table: VersionedTable, raw_dir: str, temp_dir: str, rules: CleaningRules
) -> tuple[DataFrame, DataFrame]:
    """Replace the valid series in ``table`` and return the usable raw rows and the failures.

    The coerced rows are read several times, so they are materialized in the new folder
    ``temp_dir``. As Parquet they use about as much disk space as the raw files; a checkpoint would
    not be compressed.
    """
    coerced = read_permissive(table.spark, raw_dir)
    coerced.write.parquet(temp_dir, compression="zstd")
    df = table.spark.read.schema(coerced.schema).parquet(temp_dir)
    last_good = table.read()
    if not table.exists() and df.agg(bool_and(col("error").isNotNull())).first()[0]:
        raise FileNotFoundError(f"No readable file is left in {raw_dir}")
    failures = checkpointed(find_failures(df, last_good))
    counts = failures.agg(count_distinct("series_id"), count_distinct("file")).first()
    if any(counts):
        logger.error("%d series were not cleaned and %d files are unreadable", *counts)

    raw = df.filter("error IS NULL AND NOT is_bad")
    failed = failures.select("series_id")
    valid = clean(raw, rules=rules).join(failed, "series_id", "left_anti")
    fallback = possibly_listed(last_good, failed, "series_id").join(
        failed, "series_id", "left_semi"
    )
    table.replace(valid.unionByName(fallback))
    return raw, failures


def clean_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the whole archive: latest vintages, outlier flags, gap rows and changes."""
    raw_dir = InputReader(spark, data_dir).path("raw_observations")
    return clean_raw_folder(
        spark, raw_dir, resolve_output_dir(spark, output_dir), rules
    )


def incremental_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_since: date = date(2024, 12, 20),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Update the cleaned table for only the series that have rows in unprocessed files.

    A new value changes the mean of its series, so a series is always cleaned in full. The first
    run cleans the rows fetched before ``loaded_since`` and treats the rest as the first incremental
    load; so does a run that finds an applied file modified or deleted. Returns the whole table,
    with ``refreshed`` set on the series of the last load.
    """
    inputs = InputReader(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    table = get_cleaned_table(spark, f"{folder}/cleaned")
    applied = VersionedTable(
        spark, f"{folder}/applied_files", APPLIED_FILES, ["file_path"]
    )
    listing = spark.read.format("binaryFile").load(inputs.path("raw_observations"))
    files = listing.select(*(f"_metadata.{name}" for name in APPLIED_FILES.names))
    raw = inputs.raw

    if table.exists() and applied.exists() and applied.read().subtract(files).isEmpty():
        files = checkpointed(files.subtract(applied.read()))
        mark_applied = applied.upsert
        # Spark prunes files older than the oldest new file without opening them.
        (min_mtime,) = files.agg(F.min(unix_micros("file_modification_time"))).first()
        is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
            lit(min_mtime)
        )
        file_series = (
            raw.filter(is_recent).select("_metadata.file_path", "series_id").distinct()
        )
        batch = file_series.join(files, "file_path")
    else:
        is_new = col("fetched_at") >= utc_midnight(loaded_since)
        table.replace(clean(raw.filter(~is_new), rules=rules))
        batch = raw.filter(is_new)
        mark_applied = applied.replace
    with cached(batch.select("series_id").distinct()) as affected_series:
        if n_affected := affected_series.count():
            table.upsert(clean(raw, affected_series, rules))
    logger.info("Cleaned %d series anew", n_affected)
    mark_applied(files)
    is_last_load = col(LOAD_NUMBER_COLUMN) == max(table.n_loads - 1, 1)
    return table.current(table.history().withColumn("refreshed", is_last_load))
