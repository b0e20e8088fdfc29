"""Tests that ScratchSpace deletes temporary tables on exit and keeps results readable."""

from __future__ import annotations

import pytest

from macroloom.llm.scratch import SHUFFLE_CLEANUP, ScratchSpace
from macroloom.sources.files import HadoopFileSystem


def test_result_is_readable_after_scratch_tables_are_deleted(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    with ScratchSpace(spark) as scratch:
        scratch_df = scratch.table(spark.range(100).repartition(3))
        result_df = scratch.result(scratch_df.selectExpr("id % 7").distinct())
        path = scratch_df.inputFiles()[0]
    assert not HadoopFileSystem(spark, path).exists(path)
    assert (
        result_df.count() == 7 and spark.conf.get(SHUFFLE_CLEANUP) == original_setting
    )


def test_failed_run_deletes_only_its_own_tables(spark):
    with ScratchSpace(spark) as outer_scratch:
        outer_df = outer_scratch.table(spark.range(5))
        with pytest.raises(ConnectionError), ScratchSpace(spark) as inner_scratch:
            path = inner_scratch.table(spark.range(5)).inputFiles()[0]
            raise ConnectionError
        assert outer_df.count() == 5 and not HadoopFileSystem(spark, path).exists(path)
