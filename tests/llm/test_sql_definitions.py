"""Tests that corpus jobs expressible in plain SQL match their reference queries."""

from __future__ import annotations

import pytest

from macroloom.llm import jobs
from tests.comparison import assert_same_rows, run_sql_definition


@pytest.mark.parametrize("job", [jobs.exact_neighbours, jobs.near_duplicate_components])
def test_job_matches_sql_definition(spark, folders, job):
    assert_same_rows(
        job(spark, folders["medium"]),
        run_sql_definition(job.__name__, folders["medium"]),
    )
