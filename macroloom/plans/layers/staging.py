"""Load the cleaned dataset into the warehouse and publish the staging view over it."""

from __future__ import annotations

import json
import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from macroloom.plans.layers.cleaning import (
    HAS_KEY,
    clean,
    clean_observations,
    get_cleaned_table,
)
from macroloom.sources.inputs import InputReader
from macroloom.sources.warehouse import Warehouse, export_to_database

logger = logging.getLogger(__name__)

SOURCE_TABLE = "raw.cleaned_observations"
STAGING_VIEW = "staging.observations"

# Defined as SQL expressions so that the view and the DataFrame function share one definition.
STAGED_COLUMNS = (
    "series_id",
    "date(date) AS observation_date",
    "nanvl(double(value), NULL) AS value",
    "is_anomaly IS TRUE AS is_anomaly",
    "is_gap IS TRUE AS is_gap",
    "nanvl(double(anomaly_zscore), NULL) AS anomaly_zscore",
    "nanvl(double(value_mom_change), NULL) AS value_mom_pct_change",
    "nanvl(double(value_yoy_change), NULL) AS value_yoy_pct_change",
    "nanvl(double(value_rolling_12m), NULL) AS value_rolling_12m_avg",
    "category",
    "frequency",
    "date(realtime_start) AS realtime_start",
    "date(realtime_end) AS realtime_end",
    "fetched_at",
    "current_timestamp() AS loaded_at",
)


def stage(cleaned: DataFrame, *extra_columns: str) -> DataFrame:
    """Rename and cast columns to the staging schema, with non-null flags and a load timestamp.

    Despite their names, the two ``pct_change`` columns are fractions: 0.02 is two percent.
    Other columns are dropped unless they are listed in ``extra_columns``.
    """
    return cleaned.filter(HAS_KEY).selectExpr(*STAGED_COLUMNS, *extra_columns)


def publish_staging(warehouse: Warehouse, source: str = SOURCE_TABLE) -> DataFrame:
    """Publish ``stage`` as a view, so it always reflects the source table's current contents."""
    warehouse.publish_table(source)
    from_sql = f"{warehouse.catalog_name(source)} WHERE {HAS_KEY}"
    return warehouse.publish_view(
        STAGING_VIEW, f"SELECT {', '.join(STAGED_COLUMNS)} FROM {from_sql}"
    )


def summarize_table(cleaned: DataFrame) -> DataFrame:
    """Count series, rows, non-null values and flagged rows by category and frequency."""
    return cleaned.groupBy("category", "frequency").agg(
        count_distinct("series_id").alias("n_series"),
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        count_if("is_gap").alias("n_gaps"),
        count_if("is_anomaly").alias("n_anomalies"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def load_cleaned(
    warehouse: Warehouse, cleaned_dir: str, table: str = SOURCE_TABLE
) -> DataFrame:
    """Overwrite a warehouse table with the cleaned dataset in ``cleaned_dir``."""
    source = get_cleaned_table(warehouse.spark, cleaned_dir)
    if not source.exists():
        raise FileNotFoundError(
            f"There is no cleaned data set in {cleaned_dir}; clean first."
        )
    cleaned = source.read()
    loaded = warehouse.replace_table(table, cleaned)
    logger.info(
        "Read %d cleaned rows and wrote %d to %s",
        cleaned.count(),
        loaded.count(),
        table,
    )
    return loaded


def load_cleaned_folder(
    spark: SparkSession, cleaned_dir: str, warehouse_dir: str, table: str = SOURCE_TABLE
) -> DataFrame:
    """Overwrite a warehouse table with a stored cleaned dataset, creating its schema if needed."""
    return load_cleaned(Warehouse(spark, warehouse_dir), cleaned_dir, table)


def load_warehouse_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = SOURCE_TABLE,
) -> DataFrame:
    """Clean the archive, load it into the warehouse and return a summary of the loaded table."""
    warehouse = Warehouse.in_output(spark, output_dir)
    clean_observations(spark, data_dir, warehouse.output_dir)
    return summarize_table(
        load_cleaned(warehouse, f"{warehouse.output_dir}/cleaned", table)
    )


def stage_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the archive, write it directly to the warehouse and publish the staging view."""
    warehouse = Warehouse.in_output(spark, output_dir)
    warehouse.replace_table(SOURCE_TABLE, clean(InputReader(spark, data_dir).raw))
    return publish_staging(warehouse).drop("loaded_at")


def export_table(
    spark: SparkSession,
    output_dir: str,
    jdbc_url: str,
    table: str = SOURCE_TABLE,
    options_file: str | None = None,
) -> DataFrame:
    """Export a warehouse table over JDBC, overwriting the target table of the same name.

    ``options_file`` holds a JSON object of JDBC options, which keeps passwords off the command
    line.
    """
    options = (
        json.loads(Path(options_file).read_text("utf-8")) if options_file else None
    )
    df = Warehouse.in_output(spark, output_dir).table(table)
    export_to_database(df, jdbc_url, table, options)
    return df
