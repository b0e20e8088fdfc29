"""Streaming jobs for API responses and raw observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_set, count, expr, trunc, year

from macroloom.functions.numbers import round_float_noise
from macroloom.operators.registry import (
    aggregate_selected_series,
    when_indicator,
    owners,
)
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    VINTAGE_ORDER,
    get_latest_observations,
)
from macroloom.plans.ingestion.provider import IngestStore
from macroloom.schemas import (
    DATE,
    DOUBLE,
    LONG,
    RAW_OBSERVATIONS,
    STRING,
    TIMESTAMP,
    struct_of,
)
from macroloom.session import cached, repartition_small_input
from macroloom.streaming.runner import StreamOptions, StreamRun

YIELD_INDICATORS = ("treasury_10y", "treasury_2y", "yield_spread_10y2y")

LATEST_YIELDS = struct_of(
    series_id=STRING,
    date=DATE,
    value=DOUBLE,
    realtime_start=DATE,
    fetched_at=TIMESTAMP,
    economy_id=LONG,
    indicator=STRING,
)


def compute_monthly_yields(latest_yields: DataFrame) -> DataFrame:
    """Compute the monthly average of each yield indicator per economy.

    The input must include ``economy_id`` and ``indicator``. A month whose values have all been
    withdrawn still has a row, with ``n_values`` set to 0.
    """
    avg_columns = (
        round_float_noise(avg(when_indicator(name))).alias(f"{name}_avg")
        for name in YIELD_INDICATORS
    )
    return (
        latest_yields.groupBy("economy_id", trunc("date", "month").alias("month"))
        .agg(count("value").alias("n_values"), *avg_columns)
        .withColumn(
            "yield_curve_inverted", expr("(yield_spread_10y2y_avg < 0) IS TRUE")
        )
    )


def summarize_ingestion_state(store: IngestStore) -> DataFrame:
    """Return the received and rejected response counts and the stored response for each series."""
    return (
        store.outcomes()
        .groupBy("series_id")
        .agg(count("*").alias("n_responses"), count("reason").alias("n_rejected"))
        .join(store.hashes.read(), "series_id", "left")
        .selectExpr(
            "series_id",
            "n_responses",
            "n_rejected",
            "response_id AS stored_response_id",
            "coalesce(n_rows, 0) AS n_rows",
            "content_hash",
        )
    )


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Ingest API responses incrementally, using the same tables and rules as batch ingestion."""
    run = StreamRun(spark, data_dir, output_dir, "ingestion", options)
    store = IngestStore(spark, run.folder)
    run.follow(
        run.source("api_responses"),
        lambda batch_df, _: store.ingest(
            repartition_small_input(batch_df), run.inputs.registry
        ),
    )
    return summarize_ingestion_state(store)


def stream_current_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a table with the latest vintage of every observation.

    Stored and incoming rows are ranked by the same ordering, so a late-arriving older vintage
    never overwrites a newer one.
    """
    run = StreamRun(spark, data_dir, output_dir, "current_values", options)
    table = run.table(
        "observations", RAW_OBSERVATIONS, key=OBSERVATION_KEY, order=VINTAGE_ORDER
    )
    observations = run.source("raw_observations")
    run.follow(
        observations,
        lambda batch_df, _: table.upsert(get_latest_observations(batch_df)),
    )
    return table.read()


def stream_monthly_yields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain monthly average yields per economy, with revisions replacing earlier values."""
    run = StreamRun(spark, data_dir, output_dir, "monthly_yields", options)
    partition_spec = {"year": "year(date)"}
    latest_table = run.table(
        "latest",
        LATEST_YIELDS,
        key=OBSERVATION_KEY,
        order=VINTAGE_ORDER,
        partitions=partition_spec,
    )
    monthly_table = run.table(
        "months",
        compute_monthly_yields(latest_table.read()).schema,
        key=["economy_id", "month"],
    )

    def get_latest_values(df: DataFrame) -> DataFrame:
        return get_latest_observations(df, "value")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        yield_series = owners(run.inputs.registry, *YIELD_INDICATORS)
        month = trunc("date", "month").alias("month")
        with cached(
            aggregate_selected_series(
                get_latest_values, batch_df, yield_series, "economy_id", "indicator"
            )
        ) as yields:
            affected_years = yields.agg(collect_set(year("date"))).first()[0]
            latest_table.upsert(yields)
            stored_yields = (
                latest_table.history()
                .filter(col("year").isin(affected_years))
                .select("*", month)
            )
            affected_yields = stored_yields.join(
                yields.select("economy_id", month).distinct(), monthly_table.key
            )
            monthly_table.upsert(
                compute_monthly_yields(latest_table.current(affected_yields))
            )

    run.follow(
        run.source("raw_observations").drop("realtime_end", "category", "frequency"),
        process_batch,
    )
    return monthly_table.read().filter("n_values > 0")
