"""Tests for the seed tables and the refetch plan."""

from __future__ import annotations

from macroloom.plans.ingestion.fetching import refetch_plan, start_data_folder
from macroloom.plans.layers.indicators import INDICATOR_COLUMNS
from macroloom.sources.inputs import InputReader
from tests.helpers import (
    make_response_body,
    make_api_observation,
    make_registry_row,
    make_response,
    collect_rows,
    write_table,
)


def test_refetch_plan_flags_only_retryable_series(spark, tmp_path):
    statuses = {"FINE": 200, "REFUSED": 400, "THROTTLED": 429}
    responses = [
        make_response(
            n,
            make_response_body(make_api_observation()),
            series_id=series_id,
            http_status=status,
        )
        for n, (series_id, status) in enumerate(statuses.items())
    ]
    write_table(tmp_path, "api_responses", responses)
    write_table(
        tmp_path,
        "series_registry",
        [make_registry_row(series_id) for series_id in [*statuses, "SKIPPED"]],
    )
    assert sorted(row[:3] for row in refetch_plan(spark, str(tmp_path)).collect()) == [
        ("REFUSED", "refused", False),
        ("SKIPPED", "not_requested", True),
        ("THROTTLED", "throttled", True),
    ]


def test_seed_tables_cover_all_mart_inputs(spark, tmp_path):
    registry = collect_rows(start_data_folder(spark, str(tmp_path)))
    assert len({row["series_id"] for row in registry}) == len(registry) == 15
    assert all(row["description"] and row["frequency"] in "dmqa" for row in registry)
    registered_indicators = {(row["category"], row["indicator"]) for row in registry}
    assert registered_indicators >= {
        source[:2] for source in INDICATOR_COLUMNS.values()
    }
    assert ("regional", "local_unemployment") in registered_indicators
    assert (
        InputReader(spark, tmp_path)
        .recessions.filter("recession_start < recession_end")
        .count()
        == 3
    )
