"""Tests for ingestion and the refresh pipeline across multiple runs, including failure recovery."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from macroloom.plans.ingestion import provider
from macroloom.plans.ingestion.provider import (
    IngestStore,
    ingest_json_folder,
    ingest_revision_log,
)
from macroloom.plans.layers.refresh import RefreshPipeline, refresh_layer
from macroloom.schemas import API_RESPONSES, SERIES_REGISTRY
from macroloom.sources.inputs import InputReader
from tests.comparison import assert_same_rows, run_sql_definition
from tests.helpers import (
    make_response_body,
    collect_columns,
    make_api_observation,
    run_cases_concurrently,
    create_df,
    make_registry_row,
    make_response,
    rows_written,
    write_table,
)

REGISTRY = [
    make_registry_row(series_id, economy_id=n) for n, series_id in enumerate("ABC")
]

FIRST_RUN = [
    make_response(
        n, make_response_body(make_api_observation(value="1")), series_id=series_id
    )
    for n, series_id in enumerate("ABC", 1)
]

# A is revised, B has no observations, and C is intentionally malformed.
SECOND_RUN = [
    make_response(
        4, make_response_body(make_api_observation(value="2")), series_id="A"
    ),
    make_response(5, make_response_body(), series_id="B"),
    make_response(6, "<html>", series_id="C"),
]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def stop(*_):
    raise SimulatedJobFailure


def ingest(spark, store, responses):
    store.ingest(
        create_df(spark, API_RESPONSES, responses),
        create_df(spark, SERIES_REGISTRY, REGISTRY),
    )


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("resumed")

    def fail_and_resume(failing_table):
        store_dir = str(root / failing_table)
        store = IngestStore(spark, store_dir)
        ingest(spark, store, FIRST_RUN)
        table = getattr(store, failing_table)
        table.upsert = table.append = stop
        with pytest.raises(SimulatedJobFailure):
            ingest(spark, store, SECOND_RUN)
        store = IngestStore(spark, store_dir)
        ingest(spark, store, FIRST_RUN + SECOND_RUN)
        return store

    yield from run_cases_concurrently(request, fail_and_resume)


@pytest.mark.parametrize(
    "failing_table", ["quarantine", "log", "raw", "hashes", "ingested"]
)
def test_rerun_recovers_from_partial_failure(resumed, failing_table):
    store = resumed(failing_table)
    assert collect_columns(store.raw.read(), "series_id")["value"] == [2, 1, 1]
    assert collect_columns(store.quarantine.read())["body"] == ["<html>"]
    assert collect_columns(store.hashes.read(), "series_id")["response_id"] == [4, 2, 3]
    log = collect_columns(store.log.read(), "response_id")
    assert log["revision_detected"] == [False, False, False, True, True]
    assert log["prior_hash"] == [None, None, None, *log["current_hash"][:2]]
    assert log["current_hash"][-1] == ""


# Response 2 revises response 1, response 3 reverts that revision, and response 4 is empty.
REVERTING_RESPONSES = {
    str(n): make_response(
        n,
        make_response_body(*(make_api_observation(value=value) for value in values)),
        series_id="A",
    )
    for n, values in enumerate(["1", "2", "1", ""], 1)
}


@pytest.fixture(scope="module")
def in_steps(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("in_steps")

    def ingest_batches(steps):
        store = IngestStore(spark, str(root / steps))
        for batch in steps.split("-"):
            ingest(
                spark,
                store,
                [REVERTING_RESPONSES[response_id] for response_id in batch],
            )
        return store

    yield from run_cases_concurrently(request, ingest_batches)


@pytest.mark.parametrize("steps", ["1234", "134-2", "14-23", "4-3-12", "24-1234"])
def test_final_state_is_independent_of_batching_and_order(in_steps, steps):
    store = in_steps(steps)
    log = collect_columns(store.log.read(), "response_id")
    assert log["revision_detected"] == [False, True, True, True]
    assert log["prior_hash"] == [None, *log["current_hash"][:3]]
    assert collect_columns(store.hashes.read())["response_id"] == [3]
    assert collect_columns(store.raw.read())["fetched_at"] == [
        REVERTING_RESPONSES["3"]["fetched_at"]
    ]


def test_incremental_ingest_processes_only_new_responses(spark, tmp_path, monkeypatch):
    series_ids = [f"S{n}" for n in range(100)]
    body = make_response_body(
        make_api_observation("2024-01-01"), make_api_observation("2024-02-01")
    )
    write_table(
        tmp_path,
        "series_registry",
        [make_registry_row(series_id) for series_id in series_ids],
    )
    responses = [
        make_response(n, body, series_id=series_id)
        for n, series_id in enumerate(series_ids)
    ]
    write_table(tmp_path, "api_responses", responses)
    dirs = str(tmp_path), str(tmp_path / "out")
    provider.ingest_observations(spark, *dirs)

    write_table(tmp_path, "api_responses", [make_response(100, body, series_id="S7")])
    with rows_written(tmp_path / "out") as write_counts:
        provider.ingest_observations(spark, *dirs)
    assert write_counts == {"raw": 2, "hashes": 1, "ingest_log": 1, "ingested": 1}

    monkeypatch.setattr(provider, "check_responses", stop)
    with rows_written(tmp_path / "out") as write_counts:
        provider.ingest_observations(spark, *dirs)
    assert not write_counts
    assert spark.table(IngestStore(spark, dirs[1]).raw.catalog_name).count() == 200


def test_refresh_stops_on_failure_and_resumes_from_failed_layer(spark, tmp_path):
    write_table(tmp_path, "api_responses", FIRST_RUN + SECOND_RUN)
    write_table(tmp_path, "series_registry", REGISTRY)
    write_table(tmp_path, "recession_periods", [])
    inputs = InputReader(spark, str(tmp_path))
    output_dir = str(tmp_path / "out")

    failing_pipeline = RefreshPipeline(inputs, output_dir)
    failing_pipeline.load = stop
    with pytest.raises(SimulatedJobFailure):
        failing_pipeline.run()
    assert not (tmp_path / "out/warehouse/marts").exists()

    resumed_pipeline = RefreshPipeline(inputs, output_dir)
    resumed_pipeline.ingest = resumed_pipeline.clean = stop
    assert resumed_pipeline.run() == {
        "ingest": 3,
        "clean": 3,
        "load": 3,
        "stage": 3,
        "mart": 3,
    }
    mart_df = refresh_layer(spark, str(tmp_path), output_dir, "mart")
    assert_same_rows(
        mart_df.drop("loaded_at"), run_sql_definition("refresh_all_layers", tmp_path)
    )
    assert "loaded_at" in mart_df.columns

    # After a successful refresh, the next run restarts from the first layer.
    with pytest.raises(SimulatedJobFailure):
        resumed_pipeline.run()
