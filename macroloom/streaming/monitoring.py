"""Monitor the quote feed for outliers, gaps, duplicates and delays."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from macroloom.functions.calendar import (
    MINUTE,
    time_bucket_start,
    seconds_between,
    time_bucket,
)
from macroloom.operators.joins import skew_safe_join
from macroloom.operators.outliers import MIN_VALUES, THRESHOLD
from macroloom.operators.runs import assign_run_ids
from macroloom.operators.vintages import present_values
from macroloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from macroloom.session import cached, run_concurrently
from macroloom.streaming.changes import Batch
from macroloom.streaming.quotes import (
    delay_seconds,
    consume_unseen_quotes,
    consume_valid_quotes,
    is_malformed,
    is_late,
)
from macroloom.streaming.runner import StreamOptions, StreamRun

logger = logging.getLogger(__name__)

SESSION_GAP_SECONDS = 30 * MINUTE

HEALTH_WINDOW_SECONDS = 60 * MINUTE
HEALTH_SLIDE_SECONDS = 15 * MINUTE

BASELINES = struct_of(series_id=STRING, mean=DOUBLE, deviation=DOUBLE)
PASSED_QUOTES = struct_of(
    event_id=LONG, series_id=STRING, event_time=TIMESTAMP, value=DOUBLE, zscore=DOUBLE
)
QUARANTINED_QUOTES = struct_of(PASSED_QUOTES, reason=STRING)
SESSIONS = struct_of(
    series_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    n_quotes=LONG,
    low_value=DOUBLE,
    high_value=DOUBLE,
)
HEALTH_COUNTS = ("n_deliveries", "n_duplicates", "n_broken", "n_late")
HEALTH = struct_of(
    window_start=TIMESTAMP,
    **dict.fromkeys(HEALTH_COUNTS, LONG),
    max_delay_seconds=DOUBLE,
)
SEEN_DELIVERIES = struct_of(event_id=LONG, received_at=TIMESTAMP)


def compute_baselines(raw: DataFrame) -> DataFrame:
    """Return the mean and standard deviation of each non-constant series with enough values."""
    is_eligible = (count("*") >= MIN_VALUES) & (F.min("value") < F.max("value"))
    return (
        present_values(raw)
        .groupBy("series_id")
        .agg(
            avg("value").alias("mean"),
            when(is_eligible, stddev_samp("value")).alias("deviation"),
        )
        .filter("deviation IS NOT NULL")
    )


def score_quotes(quotes: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``zscore`` and a quarantine ``reason``, which is null for quotes that pass."""
    zscore = try_divide(F.abs(col("value") - col("mean")), "deviation")
    reason = when(zscore.isNull(), "no_baseline").when(zscore > THRESHOLD, "outlier")
    return skew_safe_join(quotes, baselines, "series_id", ["event_id"], "left").select(
        *quotes.columns, zscore.alias("zscore"), reason.alias("reason")
    )


def build_partial_sessions(quotes: DataFrame) -> DataFrame:
    """Pre-aggregate quotes into buckets the size of the session gap, so none spans two sessions."""
    return (
        quotes.groupBy(
            "series_id", time_bucket("event_time", SESSION_GAP_SECONDS).alias("block")
        )
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("n_quotes"),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
        )
        .drop("block")
    )


def compute_session_updates(
    partial_sessions: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Merge new ``partial_sessions`` with ``stored_sessions`` and return the changed sessions.

    A stored session whose start moves earlier is also returned, marked ``retracted``. Each series
    has few partial and stored sessions, regardless of its quote volume.
    """
    window = Window.partitionBy("series_id").orderBy("session_start", "is_new")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = partial_sessions.withColumn("is_new", lit(True))
    sessions = sessions.unionByName(stored_sessions.withColumn("is_new", lit(False)))
    is_within_gap = seconds_between("reached", "session_start") <= SESSION_GAP_SECONDS
    merged = (
        assign_run_ids(
            sessions.withColumn("reached", max_previous_end), window, is_within_gap
        )
        .groupBy("series_id", "run")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_quotes").alias("n_quotes"),
            F.min("low_value").alias("low_value"),
            F.max("high_value").alias("high_value"),
            bool_or("is_new").alias("has_changed"),
            collect_list(when(~col("is_new"), col("session_start"))).alias(
                "old_starts"
            ),
        )
    )
    return (
        merged.filter("has_changed")
        .selectExpr(
            "*", "explode(array_union(old_starts, array(session_start))) AS start"
        )
        .withColumn("retracted", col("start") != col("session_start"))
        .withColumn("session_start", col("start"))
        .select(*SESSIONS.names, "retracted")
    )


def aggregate_health_metrics(health: DataFrame) -> DataFrame:
    """Aggregate ``HEALTH`` rows by ``window_start``."""
    sums = (F.sum(name).alias(name) for name in HEALTH_COUNTS)
    max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
    return health.groupBy("window_start").agg(*sums, max_delay)


def compute_health_deltas(
    deliveries: DataFrame, first_deliveries: DataFrame
) -> DataFrame:
    """Return the metric deltas that ``deliveries`` add to each one-hour sliding window.

    Every delivery counts as a duplicate, offset by -1 for each quote's first delivery. Metrics are
    pre-aggregated into 15-minute buckets, then rolled up into the overlapping windows.
    """
    bucket_start = time_bucket_start("received_at", HEALTH_SLIDE_SECONDS)
    quality_flags = (
        when(condition, 1).otherwise(0) for condition in (is_malformed(), is_late())
    )
    delivery_metrics = deliveries.select(
        bucket_start, *map(lit, (1, 1, 0, 0)), delay_seconds()
    )
    quote_metrics = first_deliveries.select(
        bucket_start, lit(0), lit(-1), *quality_flags, delay_seconds()
    )
    bucket_metrics = aggregate_health_metrics(
        delivery_metrics.union(quote_metrics).toDF(*HEALTH.names)
    )
    durations = f"{HEALTH_WINDOW_SECONDS} seconds", f"{HEALTH_SLIDE_SECONDS} seconds"
    return aggregate_health_metrics(
        bucket_metrics.withColumn(
            "window_start", F.window("window_start", *durations)["start"]
        )
    )


def stream_quote_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Route live quotes to ``passed`` or ``held`` by z-score and return the quarantined quotes.

    Baselines are computed from each series' history on the first run and then stay fixed, so a
    quote gets the same result regardless of when it is delivered.
    """
    run = StreamRun(spark, data_dir, output_dir, "quote_anomalies", options)
    baselines = run.table("baselines", BASELINES)
    passed = run.appended_table("passed", PASSED_QUOTES, "event_time")
    quarantined = run.appended_table("held", QUARANTINED_QUOTES, "event_time")
    if not baselines.exists():
        baselines.replace(compute_baselines(run.inputs.raw))

    def process_batch(batch: Batch) -> None:
        with cached(score_quotes(batch.rows, baselines.read())) as scored:
            logger.info("Scored %d quotes", scored.count())
            run_concurrently(
                spark,
                lambda: passed.append_new(
                    scored.filter("reason IS NULL"), ["event_id"]
                ),
                lambda: quarantined.append_new(
                    scored.filter("reason IS NOT NULL"), ["event_id"]
                ),
            )

    consume_valid_quotes(run, process_batch)
    return quarantined.read()


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sessionize quotes per series, starting a new session after a gap of over 30 minutes.

    Sessions are partitioned by end time, so a batch reads only those it could affect.
    """
    run = StreamRun(spark, data_dir, output_dir, "feed_sessions", options)
    sessions = run.change_log(
        "sessions", SESSIONS, ["series_id", "session_start"], "session_end"
    )

    def process_batch(new_quotes: DataFrame, batch: Batch) -> None:
        candidates = sessions.around(batch, back=SESSION_GAP_SECONDS, ahead=math.inf)
        stored_sessions = sessions.current(
            candidates.join(new_quotes.select("series_id").distinct(), "series_id")
        )
        sessions.record(
            compute_session_updates(
                build_partial_sessions(new_quotes), stored_sessions
            ),
            batch,
        )

    consume_unseen_quotes(run, process_batch)
    return sessions.current()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count deliveries, duplicates, malformed and late quotes per hour, sliding by 15 minutes."""
    run = StreamRun(spark, data_dir, output_dir, "feed_health", options)
    seen = run.change_log("seen", SEEN_DELIVERIES, ["event_id"], "received_at")
    health = run.change_log("health", HEALTH, ["window_start"], "window_start")

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        batch = Batch(deliveries.distinct(), batch_id, "received_at")
        first_deliveries = seen.unseen(batch)
        deltas = compute_health_deltas(deliveries, first_deliveries)
        candidates = health.around(batch, back=HEALTH_WINDOW_SECONDS)
        stored_metrics = health.current(
            candidates.join(deltas, "window_start", "left_semi")
        )
        run_concurrently(
            spark,
            lambda: seen.record(first_deliveries, batch),
            lambda: health.record(
                aggregate_health_metrics(deltas.unionByName(stored_metrics)), batch
            ),
        )

    run.follow(run.source("yield_quotes"), process_batch)
    return health.current()
