"""Send an alert exactly once each time an economy's quoted yield spread crosses zero."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, min_by, struct, when

from macroloom.functions.calendar import MINUTE, seconds_between, time_bucket
from macroloom.operators.joins import skew_safe_join
from macroloom.operators.runs import with_previous_value
from macroloom.operators.vintages import get_latest_per_key
from macroloom.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from macroloom.session import checkpointed, run_concurrently
from macroloom.streaming.changes import Batch
from macroloom.streaming.quotes import (
    ENRICHED_QUOTES,
    QUOTE_ORDER,
    consume_valid_quotes,
    get_indicator_quotes,
)
from macroloom.streaming.runner import StreamOptions, StreamRun

ALERTS = struct_of(
    event_id=LONG,
    economy_id=LONG,
    event_time=TIMESTAMP,
    value=DOUBLE,
    alert=STRING,
    seconds_since_last=LONG,
    last_alert_at=TIMESTAMP,
)
SENT_ALERTS = struct_of(ALERTS, notice=STRING, batch=LONG)

# Whether an economy's curve is inverted, and since when; event_time is null before its first alert.
STATE_COLUMNS = ("economy_id", "is_inverted", "event_time")
STATES = struct_of(
    economy_id=LONG, is_inverted=BOOLEAN, event_time=TIMESTAMP, batch=LONG
)


def detect_zero_crossings(spreads: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Return an ``ALERTS`` row per zero crossing, starting each economy from ``initial_states``."""

    def with_previous_state(df: DataFrame, column: str, name: str) -> DataFrame:
        combined = df.unionByName(initial_states, allowMissingColumns=True)
        buckets = [
            time_bucket("coalesce(event_time, TIMESTAMP_LTZ '0001-01-01')", MINUTE)
        ]
        lagged = with_previous_value(
            combined, ["economy_id"], QUOTE_ORDER, buckets, col(column), name
        )
        return lagged.filter("event_id IS NOT NULL")

    flagged = with_previous_state(
        spreads.selectExpr("*", "value < 0 AS is_inverted"), "is_inverted", "was"
    )
    crossings = with_previous_state(
        flagged.filter("is_inverted != was"), "event_time", "last_alert_at"
    )
    alert_columns = {
        "alert": when(col("is_inverted"), "inverted").otherwise("normalized"),
        "seconds_since_last": floor(seconds_between("last_alert_at", "event_time")),
    }
    return crossings.withColumns(alert_columns).select(*ALERTS.names)


def build_notifications(
    detected_alerts: DataFrame, active_alerts: DataFrame, alert_history: DataFrame
) -> DataFrame:
    """Diff ``detected_alerts`` against ``active_alerts`` and return the notifications to send.

    A quote is sent as an ``alert`` at most once. After that it can only get a ``retraction`` or
    a ``correction``, which also reactivates a retracted alert.
    """

    def pack_alerts(alerts: DataFrame, name: str) -> DataFrame:
        return alerts.select("event_id", struct(*ALERTS.names).alias(name))

    notice = "CASE WHEN new IS NULL THEN 'retraction' WHEN sent THEN 'correction' ELSE 'alert' END"
    return (
        pack_alerts(detected_alerts, "new")
        .join(pack_alerts(active_alerts, "old"), "event_id", "full")
        .filter("NOT new <=> old")
        .join(
            alert_history.selectExpr("event_id", "true AS sent").distinct(),
            "event_id",
            "left",
        )
        .selectExpr(
            "coalesce(new, old) AS row",
            f"{notice} AS notice",
            "new IS NULL AS retracted",
        )
        .select("row.*", "notice", "retracted")
    )


class AlertStore:
    """Stores processed quotes, active alerts, sent notifications and per-economy state."""

    def __init__(self, run: StreamRun):
        self.quotes = run.change_log(
            "quotes", ENRICHED_QUOTES, ["event_id"], "event_time"
        )
        self.alerts = run.change_log("alerts", ALERTS, ["event_id"], "event_time")
        self.sent = run.appended_table("sent_alerts", SENT_ALERTS, "event_time")
        self.states = run.table("states", STATES, key=["economy_id"])

    def apply(self, batch: Batch) -> None:
        """Replay each economy from its earliest new quote (just this batch for in-order data)."""
        # States are written last, so their presence means this batch has already completed.
        if not self.states.history().filter(col("batch") == batch.number).isEmpty():
            return
        new_quotes = checkpointed(
            self.quotes.unseen(batch).select(*ENRICHED_QUOTES.names)
        )
        replay_starts = new_quotes.groupBy("economy_id").agg(
            F.min("event_time").alias("since")
        )

        def filter_to_replay_range(df: DataFrame) -> DataFrame:
            joined = skew_safe_join(df, replay_starts, "economy_id", ["event_id"])
            return joined.filter("event_time >= since").drop("since")

        alert_history = checkpointed(
            filter_to_replay_range(self.alerts.around(batch, ahead=math.inf))
        )
        active_alerts = self.alerts.current(alert_history)
        replay_quotes = self.quotes.current(
            filter_to_replay_range(self.quotes.around(batch, ahead=math.inf))
        )
        stored_states = self.states.current(
            self.states.history().join(replay_starts, "economy_id", "left_semi")
        )
        initial_states = checkpointed(
            _get_replay_start_states(replay_starts, active_alerts, stored_states)
        )
        detected_alerts = checkpointed(
            detect_zero_crossings(new_quotes.unionByName(replay_quotes), initial_states)
        )

        changes = build_notifications(
            detected_alerts, active_alerts, alert_history
        ).withColumn("batch", lit(batch.number))
        run_concurrently(
            batch.rows.sparkSession,
            lambda: self.quotes.record(new_quotes, batch),
            lambda: self.alerts.record(changes, batch),
            lambda: self.sent.append_new(changes, ["event_id", "batch"]),
        )
        transitions = detected_alerts.withColumn("is_inverted", col("value") < 0)
        all_states = transitions.unionByName(initial_states, allowMissingColumns=True)
        final_states = get_latest_per_key(
            all_states, ["economy_id"], QUOTE_ORDER
        ).select(*STATE_COLUMNS)
        changed_states = final_states.subtract(stored_states.select(*STATE_COLUMNS))
        self.states.upsert(changed_states.withColumn("batch", lit(batch.number)))


def _get_replay_start_states(
    replay_starts: DataFrame, active_alerts: DataFrame, stored_states: DataFrame
) -> DataFrame:
    """Return each economy's state before its first replayed alert, or else its latest state."""
    prior_state = struct((col("value") >= 0).alias("is_inverted"), "last_alert_at")
    first_prior_state = min_by(prior_state, struct(*QUOTE_ORDER))
    restored_states = active_alerts.groupBy("economy_id").agg(
        first_prior_state.alias("was")
    )
    return (
        replay_starts.join(stored_states, "economy_id", "left")
        .join(restored_states, "economy_id", "left")
        .selectExpr(
            "economy_id",
            "coalesce(was.is_inverted, is_inverted, false) AS is_inverted",
            "if(was IS NULL, event_time, was.last_alert_at) AS event_time",
        )
    )


def stream_inversion_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Record an alert each time an economy's quoted spread turns negative or recovers.

    Subscribers read the append-only ``sent_alerts`` table. Out-of-order quotes add corrections
    and retractions to it. Returns the active alerts.
    """
    run = StreamRun(spark, data_dir, output_dir, "inversion_alerts", options)
    store = AlertStore(run)

    def process_batch(batch: Batch) -> None:
        spreads = get_indicator_quotes(
            batch.rows, run.inputs.registry, "yield_spread_10y2y"
        )
        store.apply(replace(batch, rows=spreads))

    consume_valid_quotes(run, process_batch)
    return store.alerts.current().drop("last_alert_at")
