"""Tests comparing each job with its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

import inspect
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from macroloom.definitions import list_definition_names
from macroloom.jobs import JOBS
from tests.comparison import assert_same_rows, run_sql_definition
from tests.helpers import run_cases_concurrently, plan_of


def count_required_params(job):
    return sum(
        param.default is param.empty
        for param in inspect.signature(job).parameters.values()
    )


JOBS_WITH_SQL = [name for name in JOBS if name in list_definition_names()]

# Remaining jobs that require only a session and a data directory, excluding those that write to it.
WRITER_JOBS = ["start_data_folder", "archive_responses"]
JOBS_WITHOUT_SQL = [
    name
    for name in JOBS
    if name not in JOBS_WITH_SQL + WRITER_JOBS
    and count_required_params(JOBS[name]) == 2
]


@pytest.fixture(scope="module")
def stored_plans():
    """Capture the plan of each written or checkpointed DataFrame, keyed by the session's ``test.job``."""
    plans = defaultdict(list)

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            df = get_df(self)
            if job := df.sparkSession.conf.get("test.job", None):
                plans[job].append(plan_of(df))
            return method(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        write_parquet = with_plan_capture(
            DataFrameWriter.parquet, lambda writer: writer._df
        )
        patch.setattr(DataFrameWriter, "parquet", write_parquet)
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_capture(DataFrame.checkpoint, lambda df: df),
        )
        yield plans


@pytest.fixture(scope="module")
def outcome(request, spark, folders, stored_plans):
    """Run each job, disabling auto-broadcast joins on the sample tables to exercise large-input paths."""

    def run_job(job, tables):
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set("test.job", job)
        if tables == "small":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result_df = JOBS[job](session, folders[tables])
        return "".join([*stored_plans[job], plan_of(result_df)]), result_df.toArrow()

    yield from run_cases_concurrently(request, run_job)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward", "small", "empty"])
def test_job_matches_sql_definition(outcome, folders, job, tables):
    _, result = outcome(job, tables)
    assert_same_rows(result, run_sql_definition(job, folders[tables]))
    assert result.num_rows or tables != "awkward"


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward"])
def test_plans_avoid_cross_joins_nested_loops_and_row_wise_udfs(outcome, job, tables):
    plan, _ = outcome(job, tables)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_no_rows(outcome, job, tables):
    _, result = outcome(job, tables)
    assert result.num_rows == 0


@pytest.mark.parametrize(
    "other",
    [
        {"key": [1, 2], "value": [0.5, 0.0]},
        {"key": [1, 2], "value": [0.5, float("nan")]},
        {"key": [1, 2], "value": [0.500001, None]},
        {"key": [1.0, 2.0], "value": [0.5, None]},
        {"key": [1, 2, 2], "value": [0.5, None, None]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": [2, 1], "value": [None, 0.5]}), pa.table(other)
        )
