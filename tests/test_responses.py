"""Tests for parsing and validating provider responses. The invalid payloads are synthetic."""

from __future__ import annotations

import hashlib
import os
from datetime import UTC, date, datetime

import numpy as np
import pytest
from macroloom.schemas import API_RESPONSES, RAW_OBSERVATIONS, SERIES_REGISTRY
from macroloom.sources.landing import read_landing_folder
from macroloom.sources.responses import (
    check_responses,
    extract_observations,
    with_metadata,
)
from tests.helpers import (
    NOON,
    make_response_body,
    collect_columns,
    make_api_observation,
    create_df,
    month,
    make_registry_row,
    make_response,
    collect_rows,
)

VALIDATION_CASES = {
    "sound": ({"body": make_response_body(make_api_observation())}, None, None, None),
    "no observations": ({"body": "{}"}, None, None, None),
    "empty observations": ({"body": make_response_body()}, None, None, None),
    "junk value": (
        {"body": make_response_body(make_api_observation(value="n/a"))},
        None,
        None,
        None,
    ),
    "other case": (
        {"series_id": "jobless", "http_status": 500},
        "unregistered",
        None,
        None,
    ),
    "timeout": ({"http_status": None}, "http_error", None, None),
    "throttled": (
        {"http_status": 429, "body": make_response_body(make_api_observation())},
        "http_error",
        None,
        None,
    ),
    "no body": ({}, "malformed", None, None),
    "cut off": (
        {
            "body": make_response_body(make_api_observation(), make_api_observation())[
                :-30
            ]
        },
        "malformed",
        None,
        None,
    ),
    "trailing junk": (
        {"body": make_response_body(make_api_observation()) + "}"},
        "malformed",
        None,
        None,
    ),
    "junk that reopens": (
        {"body": make_response_body(make_api_observation()) + '],"x":[1'},
        "malformed",
        None,
        None,
    ),
    "two objects": (
        {"body": make_response_body(make_api_observation()) + ",{}"},
        "malformed",
        None,
        None,
    ),
    "number among entries": (
        {"body": make_response_body(make_api_observation(), 1)},
        "malformed",
        None,
        None,
    ),
    "two fields absent": (
        {"body": make_response_body({"value": "1", "realtime_start": "never"})},
        "missing_field",
        ["date", "realtime_end"],
        None,
    ),
    "impossible days": (
        {
            "body": make_response_body(
                make_api_observation("1999-02-29"),
                make_api_observation(realtime_start="2024-1-5"),
                make_api_observation(None),
            )
        },
        "bad_date",
        None,
        2,
    ),
    "null date": (
        {
            "body": make_response_body(
                make_api_observation(), make_api_observation(None)
            )
        },
        "null_date",
        None,
        1,
    ),
}


@pytest.fixture(scope="module")
def registry(spark):
    return create_df(spark, SERIES_REGISTRY, [make_registry_row()])


@pytest.fixture(scope="module")
def verdicts(spark, registry):
    responses = (
        make_response(n, None) | overrides
        for n, (overrides, *_) in enumerate(VALIDATION_CASES.values())
    )
    checked_df = check_responses(create_df(spark, API_RESPONSES, responses), registry)
    return dict(
        zip(VALIDATION_CASES, collect_rows(checked_df, "response_id"), strict=True)
    )


def parse_response_bodies(spark, registry, *bodies, **options):
    responses_df = create_df(
        spark,
        API_RESPONSES,
        (make_response(*id_and_body) for id_and_body in enumerate(bodies)),
    )
    return extract_observations(responses_df, registry, **options)


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_response_validation(verdicts, case):
    row = verdicts[case]
    assert (row["reason"], row["missing_fields"], row["n_bad"]) == VALIDATION_CASES[
        case
    ][1:]


def test_observations_are_cast_and_enriched_from_registry(spark, registry):
    body = make_response_body(
        make_api_observation(),
        make_api_observation("2024-02-01", ".", realtime_end="2024-07-01"),
    )
    observations_df = parse_response_bodies(spark, registry, body)
    assert observations_df.schema.simpleString() == RAW_OBSERVATIONS.simpleString()
    assert collect_columns(observations_df, "date") == {
        "series_id": ["JOBLESS"] * 2,
        "date": [date(2024, 1, 1), date(2024, 2, 1)],
        "value": [3.7, None],
        "realtime_start": [date(2024, 6, 1)] * 2,
        "realtime_end": [None, date(2024, 7, 1)],
        "category": ["labor"] * 2,
        "frequency": ["m"] * 2,
        "fetched_at": [NOON] * 2,
    }


def test_only_finite_decimals_are_parsed_as_numbers(spark, registry):
    expected = {" 4.5 ": 4.5, "-1E-2": -0.01, "+.5": 0.5, "7.": 7.0}
    expected |= dict.fromkeys(
        ["", "1d", "1,204.5", "NaN", "inf", "1e999", "0x1p3", "4\n", "٤"]
    )
    body = make_response_body(
        *(
            make_api_observation(str(month(n)), raw_value)
            for n, raw_value in enumerate(expected)
        )
    )
    assert collect_columns(parse_response_bodies(spark, registry, body), "date")[
        "value"
    ] == list(expected.values())


def test_uses_latest_response_with_rows_on_or_after_start_date(spark, registry):
    latest_eligible_body = make_response_body(
        make_api_observation("2009-12-31", "2"), make_api_observation("2010-01-01", "3")
    )
    bodies = [
        make_response_body(make_api_observation(value="1")),
        latest_eligible_body,
        make_response_body(make_api_observation("2005-01-01", "4")),
        make_response_body(),
        "broken",
    ]
    observations_df = parse_response_bodies(
        spark, registry, *bodies, start=date(2010, 1, 1)
    )
    assert collect_columns(observations_df)["value"] == [3.0]


def test_metadata_keeps_parseable_fields(spark):
    metadata_body = """{"seriess": [{"title": "\\u00c5by", "popularity": "high",
                            "last_updated": "2025-01-03 19:44:00-06"}, {"notes": "Second"}]}"""
    responses = [
        make_response(1, None, metadata_body=metadata_body),
        make_response(2, None, metadata_body=metadata_body[:40]),
    ]
    complete_row, truncated_row = collect_rows(
        with_metadata(create_df(spark, API_RESPONSES, responses)), "response_id"
    )
    non_null_fields = {
        name: value
        for name, value in complete_row["metadata"].items()
        if value is not None
    }
    assert non_null_fields == {
        "title": "Åby",
        "last_updated": datetime(2025, 1, 4, 1, 44, tzinfo=UTC),
    }
    assert truncated_row["metadata"] is None


def test_reads_landing_files_as_responses(spark, tmp_path):
    (tmp_path / "run").mkdir()
    files = {
        "A B+1.json": "{\n}",
        "run/JOBLESS.json": make_response_body(),
        "run/JOBLESS.meta.json": "{}",
    }
    for name, text in (files | {"notes.txt": "ignored", "_state.json": "{}"}).items():
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (NOON.timestamp(),) * 2)
    responses = collect_columns(read_landing_folder(spark, str(tmp_path)), "series_id")
    assert responses["series_id"] == ["A B+1", "JOBLESS"]
    assert responses["body"] == ["{\n}", make_response_body()]
    assert responses["metadata_body"] == [None, "{}"]
    assert responses["fetched_at"] == [NOON] * 2
    assert len(set(responses["response_id"])) == 2
