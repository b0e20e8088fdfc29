"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from macroloom.operators.joins import (
    possibly_listed,
    skew_safe_join,
    prepare_for_skew_join,
)
from macroloom.operators.monthly import indicator_panel
from macroloom.operators.vintages import present_values
from macroloom.plans.layers.cleaning import clean
from macroloom.plans.layers.dashboard import build_mart_from_archive
from macroloom.plans.reports.regions import economy_rankings
from macroloom.plans.revisions.history import snapshot_as_of
from macroloom.sources.inputs import InputReader
from macroloom.sources.responses import check_responses
from tests.comparison import assert_same_rows
from tests.helpers import collect_columns, plan_of


@pytest.fixture
def inputs(spark, folders):
    return InputReader(spark, folders["small"])


@pytest.fixture
def at_scale(spark):
    """Return a session with auto-broadcast and partition coalescing off to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


def get_pre_shuffle_operators(plan):
    """Return the plan text between the archive scan and the first downstream shuffle."""
    downstream_plan = re.split(r"FileScan parquet \[series_id|\+- Subquery", plan)[0]
    return downstream_plan.rpartition("Exchange hashpartitioning")[2]


def test_cleaning_uses_one_scan_two_shuffles_and_three_window_operators(inputs):
    plan = plan_of(clean(inputs.raw))
    assert [
        plan.count(operator) for operator in ("FileScan", "Exchange", "Window [")
    ] == [1, 2, 3]
    assert plan_of(clean(inputs.raw).drop("value_rolling_12m")).count("Window [") == 2


def test_response_bodies_are_not_shuffled(at_scale, inputs):
    at_scale_inputs = InputReader(at_scale, inputs.folder)
    checked_df = check_responses(
        at_scale_inputs.table("api_responses"), at_scale_inputs.registry
    )
    plan = at_scale._jvm.PythonSQLUtils.explainString(
        checked_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        re.search(r"\bbody#", columns) for columns in shuffle_inputs
    )


def test_raw_rows_are_partially_aggregated_by_date_before_shuffle(inputs):
    first_stage = get_pre_shuffle_operators(plan_of(clean(inputs.raw)))
    assert re.match(r"\(series_id#\d+, date#\d+,", first_stage)
    assert "partial_max" in first_stage


def test_mart_scans_archive_once_and_avoids_single_partition_shuffle(inputs):
    plan = plan_of(build_mart_from_archive(inputs))
    assert plan.count("FileScan") == 3
    assert "SinglePartition" not in plan
    assert "FullOuter" not in plan


def test_unused_columns_are_pruned(inputs):
    scan = plan_of(present_values(inputs.raw)).partition("FileScan parquet")[2]
    assert not re.search("realtime_end|category|frequency", scan)


def test_vintage_filter_is_pushed_down_to_scan(spark, inputs):
    assert "LessThanOrEqual(realtime_start" in plan_of(
        snapshot_as_of(spark, inputs.folder)
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, inputs):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(economy_rankings(spark, inputs.folder))
    )


def test_series_are_filtered_before_first_shuffle_with_or_without_broadcast(
    at_scale, inputs
):
    at_scale_inputs = InputReader(at_scale, inputs.folder)
    default_df, at_scale_df = (
        indicator_panel(reader.raw, reader.registry, "cpi")
        for reader in (inputs, at_scale_inputs)
    )
    assert "LeftSemi" in get_pre_shuffle_operators(plan_of(default_df))
    assert "Join" not in get_pre_shuffle_operators(plan_of(at_scale_df))
    assert re.search(
        r"Filter .*Subquery.*xxhash64", get_pre_shuffle_operators(plan_of(at_scale_df))
    )
    assert "partial_max" in get_pre_shuffle_operators(plan_of(at_scale_df))
    assert "Broadcast" not in plan_of(at_scale_df)
    assert_same_rows(default_df, at_scale_df)


@pytest.mark.parametrize("n_listed", [0, 1, 50_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    at_scale, n_listed
):
    df = at_scale.range(200_000)
    keys_df = at_scale.range(n_listed)
    filtered = collect_columns(possibly_listed(df, keys_df, "id"), "id")
    assert (
        filtered["id"][:n_listed] == list(range(n_listed))
        and len(filtered["id"]) < n_listed + 50
    )


def test_aqe_splits_skewed_partition_only_when_aggregate_is_prepared(at_scale):
    at_scale.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    at_scale.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = at_scale.range(20_000, numPartitions=4).selectExpr(
        "id", "greatest(id, 19900) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    for right_df, expect_split in [
        (counts_df, False),
        (prepare_for_skew_join(counts_df, "key"), True),
    ]:
        joined_df = skewed_df.join(right_df, "key")
        assert (
            len(joined_df.collect()) == 20_000
            and ("skew=true" in plan_of(joined_df)) == expect_split
        )


def test_skew_safe_join_spreads_hot_key_across_partitions(at_scale):
    events_df = at_scale.range(1000).selectExpr("id", "greatest(id, 990) AS series_id")
    series_df = at_scale.range(995).selectExpr("id AS series_id", "true AS is_known")
    joined_df = skew_safe_join(events_df, series_df, "series_id", ["id"], "left")
    actual = collect_columns(joined_df.withColumn("task", spark_partition_id()))
    assert (len(actual["id"]), actual["is_known"].count(True)) == (1000, 995)
    assert max(map(actual["task"].count, range(8))) < 300
