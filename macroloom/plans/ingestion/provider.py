"""Ingest the API responses that a fetcher has landed from the data provider."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
)

from macroloom.operators.joins import possibly_listed
from macroloom.plans.ingestion.hashes import (
    HASHES,
    flag_revisions,
    hash_store,
    log_revisions,
    newest_hashes,
    not_older_than,
    store_hashes,
    upsert_hashes,
    with_content_hash,
)
from macroloom.schemas import (
    API_RESPONSES,
    BOOLEAN,
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    struct_of,
)
from macroloom.session import cached, checkpointed, resolve_output_dir, run_concurrently
from macroloom.sources.inputs import InputReader
from macroloom.sources.landing import read_landing_folder
from macroloom.sources.raw_folder import get_raw_table
from macroloom.sources.responses import (
    DEFAULT_START,
    METADATA,
    VALIDATION_RESULT,
    check_responses,
    get_latest_nonempty_responses,
    explode_observations,
    with_metadata,
)
from macroloom.sources.tables import AppendOnlyTable, VersionedTable

logger = logging.getLogger(__name__)

RESPONSE_KEY = ["series_id", "response_id"]

QUARANTINE = struct_of([*API_RESPONSES, *VALIDATION_RESULT])

INGEST_LOG = struct_of(
    response_id=LONG,
    series_id=STRING,
    fetched_at=TIMESTAMP,
    n_rows=LONG,
    prior_hash=STRING,
    current_hash=STRING,
    revision_detected=BOOLEAN,
    run_date=DATE,
    metadata=METADATA,
)

INGESTED = struct_of(
    series_id=STRING, response_id=LONG, fetched_at=TIMESTAMP, n_rows=LONG, start=DATE
)


class IngestStore:
    """The ingestion tables stored in ``folder``.

    Every step is idempotent. Responses are recorded in ``ingested`` last, so rerunning resumes
    an interrupted run and skips a completed one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.raw = get_raw_table(spark, f"{folder}/raw")
        self.hashes = hash_store(spark, folder)
        self.log = VersionedTable(
            spark, f"{folder}/ingest_log", INGEST_LOG, RESPONSE_KEY
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", QUARANTINE, "fetched_at"
        )
        self.ingested = VersionedTable(
            spark, f"{folder}/ingested", INGESTED, RESPONSE_KEY
        )

    def ingest(
        self, responses: DataFrame, registry: DataFrame, start: date = DEFAULT_START
    ) -> None:
        """Run all ingestion steps on the responses not yet ingested with this ``start``."""
        processed = self.ingested.read().filter(col("start") == start)
        if self.ingested.exists():
            pending = responses.join(processed, RESPONSE_KEY, "left_anti")
            min_fetched_at = F.min(unix_micros("fetched_at"))
            run_dates, min_micros = pending.agg(
                collect_set("run_date"), min_fetched_at
            ).first()
            if not run_dates:
                return
            is_recent = col("fetched_at") >= timestamp_micros(lit(min_micros))
            responses = responses.filter(col("run_date").isin(run_dates) & is_recent)
        checked = check_responses(responses, registry, start).join(
            processed, RESPONSE_KEY, "left_anti"
        )
        with cached(with_content_hash(checked)) as hashed:
            logger.info("Ingesting %d responses", hashed.count())
            latest_hashes = not_older_than(
                newest_hashes(hashed), get_latest_nonempty_responses(processed)
            )
            latest_responses = hashed.join(latest_hashes, RESPONSE_KEY, "left_semi")

            def track_revisions() -> None:
                self.log_accepted(hashed)
                store_hashes(self.hashes, latest_hashes)

            run_concurrently(
                hashed.sparkSession,
                track_revisions,
                lambda: self.set_aside(hashed, responses),
                lambda: self.raw.upsert(explode_observations(latest_responses)),
            )
            self.ingested.upsert(hashed.withColumn("start", lit(start)))

    def set_aside(self, checked: DataFrame, responses: DataFrame) -> None:
        """Quarantine the rejected ``responses``, with their bodies and the reason for each."""
        failures = checked.filter("reason IS NOT NULL").select(
            *RESPONSE_KEY, *VALIDATION_RESULT.names
        )
        rejected = possibly_listed(responses, failures, "response_id").join(
            failures, RESPONSE_KEY
        )
        self.quarantine.append_new(rejected, RESPONSE_KEY)

    def log_accepted(self, hashed: DataFrame) -> None:
        """Log the accepted responses. This must happen before their hashes are stored."""
        accepted = hashed.filter("reason IS NULL").withColumnRenamed(
            "content_hash", "current_hash"
        )
        log_revisions(self.log, self.hashes, with_metadata(accepted))

    def outcomes(self) -> DataFrame:
        """Return one row per processed response, with ``reason`` null if it was accepted."""
        return self.log.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )


def summarize_runs(outcomes: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the responses, and the registered series by outcome, for each run.

    A series has succeeded if any of its responses in the run was accepted, has failed if all
    were rejected, and is missing if it has none.
    """
    per_series = outcomes.groupBy("run_date", "series_id").agg(
        count("*").alias("n_responses"),
        count("reason").alias("n_rejected"),
        bool_or(~col("reason").eqNullSafe("unregistered")).alias("registered"),
        bool_or(col("reason").isNull()).alias("succeeded"),
        bool_or("revision_detected").alias("revised"),
    )
    per_run = per_series.groupBy("run_date").agg(
        F.sum("n_responses").alias("n_responses"),
        F.sum("n_rejected").alias("n_rejected"),
        count_if("succeeded").alias("n_succeeded"),
        count_if(col("registered") & ~col("succeeded")).alias("n_failed"),
        count_if("revised").alias("n_revised"),
    )
    return per_run.withColumn(
        "n_registered", registry.agg(count("*")).scalar()
    ).selectExpr(
        "run_date",
        "n_responses",
        "n_rejected",
        "n_registered",
        "n_succeeded",
        "n_failed",
        "n_registered - n_succeeded - n_failed AS n_missing",
        "n_revised",
    )


def report_last_run(store: IngestStore, registry: DataFrame) -> None:
    """Log how many of the registered series were ingested in the latest run."""
    last_run = (
        summarize_runs(store.outcomes(), registry).orderBy(desc("run_date")).first()
    )
    if last_run:
        logger.info(
            "Run of %(run_date)s: fetched %(n_succeeded)d of %(n_registered)d series; "
            "%(n_failed)d failed and %(n_revised)d were revised",
            last_run.asDict(),
        )


def ingest_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = DEFAULT_START,
) -> DataFrame:
    """Validate landed responses and store the latest valid one per series as raw rows.

    Observations before ``start`` are excluded. Rejected responses go to the quarantine, accepted
    ones to the ingest log and the hash store. A response is processed once, unless ``start``
    changes. Returns all stored raw rows.
    """
    inputs = InputReader(spark, data_dir)
    store = IngestStore(spark, resolve_output_dir(spark, output_dir))
    store.ingest(inputs.responses, inputs.registry, start)
    report_last_run(store, inputs.registry)
    return store.raw.read()


def ingest_json_folder(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    start: date = DEFAULT_START,
) -> DataFrame:
    """Ingest responses saved as JSON files, one per series, the same way as landed responses."""
    registry = InputReader(spark, data_dir).registry
    store = IngestStore(spark, output_dir)
    store.ingest(read_landing_folder(spark, landing_dir), registry, start)
    report_last_run(store, registry)
    return store.raw.read()


def ingest_revision_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = DEFAULT_START,
) -> DataFrame:
    """Log each accepted response with its hash, the previous hash and whether they differ.

    This tracks revisions without storing any observations.
    """
    inputs = InputReader(spark, data_dir)
    store = IngestStore(spark, resolve_output_dir(spark, output_dir))
    checked = check_responses(inputs.responses, inputs.registry, start)
    with cached(with_content_hash(checked).drop("observations")) as hashed:
        store.log_accepted(hashed)
        upsert_hashes(store.hashes, hashed)
    return store.log.read().drop("run_date", "metadata")


def ingest_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the responses that fail validation and return them with their reasons."""
    inputs = InputReader(spark, data_dir)
    store = IngestStore(spark, resolve_output_dir(spark, output_dir))
    checked = check_responses(inputs.responses, inputs.registry)
    with cached(
        checked.select(*RESPONSE_KEY, *VALIDATION_RESULT.names)
    ) as validation_results:
        logger.info("Checked %d responses", validation_results.count())
        store.set_aside(validation_results, inputs.table("api_responses"))
    return store.quarantine.read().select(
        "response_id", "series_id", "run_date", *VALIDATION_RESULT.names
    )


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that succeeded, failed, were skipped or were revised in each fetch run."""
    inputs = InputReader(spark, data_dir)
    hashed = with_content_hash(check_responses(inputs.responses, inputs.registry))
    outcomes = flag_revisions(
        checkpointed(hashed.select("run_date", "reason", *HASHES.names))
    )
    return summarize_runs(outcomes, inputs.registry)
