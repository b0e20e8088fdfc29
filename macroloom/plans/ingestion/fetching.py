"""Determine which series to fetch and which to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from macroloom.operators.vintages import get_latest_per_key
from macroloom.sources.defaults import build_us_recessions, build_us_registry
from macroloom.sources.inputs import InputReader
from macroloom.sources.responses import FETCH_ORDER, parse_responses

TOO_MANY_REQUESTS = 429

# Failure causes that usually resolve on retry. All others require manual investigation.
TRANSIENT_CAUSES = (
    "not_requested",
    "timeout",
    "throttled",
    "server_error",
    "malformed",
)


def find_series_to_refetch(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """List the registered series with no accepted response in the latest run.

    ``cause`` describes the series' last attempt in that run, ``worth_retrying`` indicates whether
    it is in ``TRANSIENT_CAUSES``, and ``days_behind`` is the number of days from ``last_good_run``
    to the latest run.
    """
    order_cols = ["run_date", *FETCH_ORDER]
    attempts_df = parse_responses(responses).select(
        "series_id", *order_cols, "http_status", "reason"
    )
    last_good_run = expr("max(if(reason IS NULL, run_date, NULL))")
    latest_attempts_df = get_latest_per_key(
        attempts_df, ["series_id"], order_cols, last_good_run=last_good_run
    )
    cause_expr = f"""CASE WHEN NOT (run_date = latest_run) IS TRUE THEN 'not_requested'
                     WHEN reason != 'http_error' THEN reason
                     WHEN http_status IS NULL THEN 'timeout'
                     WHEN http_status = {TOO_MANY_REQUESTS} THEN 'throttled'
                     WHEN http_status >= 500 THEN 'server_error'
                     ELSE 'refused' END"""
    return (
        registry.join(latest_attempts_df, "series_id", "left")
        .withColumn("latest_run", responses.agg(F.max("run_date")).scalar())
        .filter("last_good_run IS NULL OR last_good_run < latest_run")
        .withColumn("cause", expr(cause_expr))
        .select(
            "series_id",
            "cause",
            col("cause").isin(*TRANSIENT_CAUSES).alias("worth_retrying"),
            "last_good_run",
            datediff("latest_run", "last_good_run").alias("days_behind"),
        )
    )


def start_data_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new data directory with the default US series registry and recession periods."""
    inputs = InputReader(spark, data_dir)
    build_us_registry(spark).coalesce(1).write.parquet(inputs.path("series_registry"))
    build_us_recessions(spark).coalesce(1).write.parquet(
        inputs.path("recession_periods")
    )
    return inputs.registry


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List series that failed or were skipped in the latest run, with a cause and retry flag."""
    inputs = InputReader(spark, data_dir)
    return find_series_to_refetch(inputs.responses, inputs.registry)
