"""Chart datasets for each economy: unemployment, inflation vs. policy rate, and the yield curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    last_day,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from macroloom.functions.numbers import to_decimal
from macroloom.operators.runs import assign_run_ids_by_gap
from macroloom.plans.layers.dashboard import (
    MART_KEY,
    SPREAD_DECIMALS,
    get_current_mart,
    get_or_create_mart,
)
from macroloom.plans.layers.indicators import build_indicators_from_archive
from macroloom.session import repartition_by_input_size
from macroloom.sources.inputs import InputReader
from macroloom.sources.warehouse import Warehouse

# Maximum gap in days between consecutive rows of a band, so a missing month starts a new band.
MAX_BAND_STEP = 50

N_LATEST_ROWS = 3


def select_chart_series(mart: DataFrame) -> DataFrame:
    """Select the chart columns with metrics as doubles, partitioned by economy, sorted by date."""
    spread = col("yield_spread_10y2y")
    chart_series = mart.select(
        *MART_KEY,
        "in_recession",
        "recession_name",
        "unemployment_rate",
        "unemployment_3m_avg",
        col("cpi_yoy_pct").cast("double"),
        "fed_funds_rate",
        "real_fed_funds_rate",
        spread.cast("double"),
        when(spread < 0, "inverted").when(spread >= 0, "normal").alias("curve_side"),
    )
    return repartition_by_input_size(chart_series, "economy_id").sortWithinPartitions(
        *MART_KEY
    )


def summarize_mart(mart: DataFrame, n_latest: int = N_LATEST_ROWS) -> DataFrame:
    """Return row and recession counts, date range and latest rows (oldest first) per economy."""
    summary_row = struct(
        "observation_date",
        "in_recession",
        "unemployment_rate",
        col("cpi_yoy_pct").cast("double").alias("cpi_yoy_pct"),
        "fed_funds_rate",
        col("yield_spread_10y2y").cast("double").alias("yield_spread_10y2y"),
    )
    recency_window = Window.partitionBy("economy_id").orderBy(desc("observation_date"))
    with_latest_rows = mart.withColumn(
        "shown", when(row_number().over(recency_window) <= n_latest, summary_row)
    )
    return with_latest_rows.groupBy("economy_id").agg(
        count("*").alias("n_rows"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        count_if("in_recession").alias("recession_rows"),
        sort_array(collect_list("shown")).alias("latest"),
    )


def merge_into_bands(flagged_months: DataFrame, *aggregations: Column) -> DataFrame:
    """Merge each economy's consecutive months into bands that end on the last day of a month."""
    return (
        assign_run_ids_by_gap(
            flagged_months, ["economy_id"], "observation_date", MAX_BAND_STEP
        )
        .groupBy("economy_id", "run")
        .agg(
            F.min("observation_date").alias("band_start"),
            last_day(F.max("observation_date")).alias("band_end"),
            *aggregations,
        )
        .drop("run")
    )


def build_recession_bands(mart: DataFrame) -> DataFrame:
    """Return bands of recession months. Adjacent recessions merge under the first one's name."""
    return merge_into_bands(
        mart.filter("in_recession"),
        count("*").alias("n_rows"),
        min_by("recession_name", "observation_date").alias("recession_name"),
    )


def build_inversion_bands(indicators: DataFrame) -> DataFrame:
    """Return bands where the yield spread, rounded as in the mart, is negative, and its minimum."""
    spread = to_decimal("yield_spread_10y2y_avg", SPREAD_DECIMALS).cast("double")
    min_spread_row = F.min(struct("spread", "observation_date"))
    return merge_into_bands(
        indicators.withColumn("spread", spread).filter("spread < 0"),
        count("*").alias("n_months"),
        min_spread_row["spread"].alias("deepest_spread"),
        min_spread_row["observation_date"].alias("deepest_month"),
    )


def report_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the chart series from the stored mart, building the mart first if it does not exist."""
    warehouse = Warehouse.in_output(spark, output_dir)
    return select_chart_series(
        get_or_create_mart(warehouse, InputReader(spark, data_dir))
    )


def report_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each economy's report header: coverage, recession months and latest values."""
    return summarize_mart(get_current_mart(spark, data_dir, output_dir))


def recession_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the recession periods to shade on each economy's charts."""
    return build_recession_bands(get_current_mart(spark, data_dir, output_dir))


def inversion_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each economy's yield curve inversions with their duration and minimum spread."""
    inputs = InputReader(spark, data_dir)
    spreads = build_indicators_from_archive(
        inputs.raw, inputs.registry, "yield_spread_10y2y"
    )
    return build_inversion_bands(spreads)
