"""Streaming jobs produce the same tables regardless of row order, batching and restarts."""

from __future__ import annotations

import os
import time
from datetime import date, timedelta
from random import Random

import pytest

from macroloom.jobs import JOBS
from macroloom.plans.ingestion.provider import ingest_revision_log
from macroloom.plans.layers.cleaning import clean_observations
from macroloom.streaming.yields import stream_quote_board
from tests.helpers import (
    NOON,
    collect_columns,
    run_cases_concurrently,
    month,
    make_registry_row,
    rows_written,
    make_series,
    write_table,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]

SOURCES = {
    "stream_ingest_responses": ("api_responses", "fetched_at"),
    "stream_current_values": ("raw_observations", "fetched_at"),
    "stream_monthly_yields": ("raw_observations", "fetched_at"),
}
QUOTE_SOURCE = ("yield_quotes", "received_at")


def split_into_batches(rows, time_column):
    """Split rows into three batches: a random half, the remaining later rows, and a backfill of earlier rows."""
    rows = Random(1).sample(rows, len(rows))
    sampled = rows[::2]
    remaining = sorted(rows[1::2], key=lambda row: row[time_column])
    return sampled, remaining[len(remaining) // 2 :], remaining[: len(remaining) // 2]


def make_quote(event_id, minute, value, series_id="SPREAD"):
    event_time = NOON + timedelta(minutes=minute)
    timestamps = {"event_time": event_time, "received_at": event_time}
    return {"event_id": event_id, "series_id": series_id, "value": value} | timestamps


YIELD_REGISTRY = [
    make_registry_row("SPREAD", indicator="yield_spread_10y2y"),
    make_registry_row("LONG", indicator="treasury_10y"),
    make_registry_row("SHORT", indicator="treasury_2y"),
]
REVISION = make_series([9], series_id="LONG", realtime_start=month(99))[0]

# For each job: one additional input row and the expected number of rows written to each table.
ONE_ROW_BATCHES = {
    "stream_current_values": (REVISION, {"observations": 1}),
    "stream_monthly_yields": (REVISION, {"latest": 1, "months": 1}),
    "stream_quote_board": (make_quote(999, 99, 1), {"board": 1}),
    "stream_yield_bars": (make_quote(999, 20, 1), {"seen": 1, "bars": 1}),
    "stream_feed_sessions": (make_quote(999, 99, 1), {"seen": 1, "sessions": 1}),
    "stream_feed_health": (make_quote(999, 20, 1), {"seen": 1, "health": 4}),
    "stream_live_spread": (
        make_quote(999, 21, 1, "SHORT"),
        {"quotes": 1, "spreads": 1},
    ),
    "stream_inversion_alerts": (
        make_quote(999, 99, -1),
        {"quotes": 1, "alerts": 1, "sent_alerts": 1, "states": 1},
    ),
}


@pytest.fixture(scope="module")
def one_more_row(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("one_more_row")
    quotes = [
        make_quote(n, n, n % 2 - 0.5, YIELD_REGISTRY[n % 3]["series_id"])
        for n in range(90)
    ]

    def run_case(job):
        data_dir = root / job
        write_table(data_dir, "series_registry", YIELD_REGISTRY)
        write_table(data_dir, "yield_quotes", quotes)
        write_table(
            data_dir, "raw_observations", make_series(range(30), series_id="LONG")
        )
        JOBS[job](spark, str(data_dir), str(data_dir / "out"))
        write_table(
            data_dir, SOURCES.get(job, QUOTE_SOURCE)[0], [ONE_ROW_BATCHES[job][0]]
        )
        with rows_written(data_dir / "out") as row_counts:
            JOBS[job](spark, str(data_dir), str(data_dir / "out"))
        return row_counts

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("job", ONE_ROW_BATCHES)
def test_single_row_batch_writes_only_affected_keys(one_more_row, job):
    assert one_more_row(job) == ONE_ROW_BATCHES[job][1]


def test_alert_is_sent_once_then_only_retracted_or_corrected(spark, tmp_path):
    write_table(tmp_path, "series_registry", YIELD_REGISTRY)
    # Quote 1 is redelivered, superseded by late-arriving quote 3, then becomes a crossing again.
    batches = [
        [make_quote(1, 30, -1)],
        [make_quote(1, 30, -1), make_quote(3, 10, -1)],
        [make_quote(4, 20, 0)],
    ]
    for batch in batches:
        write_table(tmp_path, "yield_quotes", batch)
        with rows_written(tmp_path / "out"):
            alerts_df = JOBS["stream_inversion_alerts"](
                spark, str(tmp_path), str(tmp_path / "out")
            )
    sent_df = spark.read.parquet(str(tmp_path / "out/inversion_alerts/sent_alerts"))
    assert sorted(
        map(tuple, sent_df.select("batch", "event_id", "notice").collect())
    ) == [
        (0, 1, "alert"),
        (1, 1, "retraction"),
        (1, 3, "alert"),
        (2, 1, "correction"),
        (2, 4, "alert"),
    ]
    active_alerts = collect_columns(alerts_df, "event_time")
    assert (active_alerts["event_id"], active_alerts["seconds_since_last"]) == (
        [3, 4, 1],
        [None, 600, 600],
    )
