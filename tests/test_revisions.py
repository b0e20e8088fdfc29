"""Tests for revisions between loads and point-in-time lookups."""

from __future__ import annotations

import re
from datetime import date

import pytest

from macroloom.operators.vintages import build_version_history, vintages
from macroloom.plans.revisions.features import (
    feature_store_monthly,
    read_features,
    with_loan_features,
)
from macroloom.plans.revisions.loads import (
    compare_loads,
    merge_observations,
    merged_values,
)
from macroloom.schemas import LOANS, RAW_OBSERVATIONS, SERIES_REGISTRY
from tests.helpers import (
    collect_columns,
    create_df,
    month,
    plan_of,
    make_registry_row,
    collect_rows,
    rows_written,
    make_series,
    write_table,
)

# January's value is revised in April. February's is published in March and withdrawn in May.
RELEASES = [
    *make_series([5.0], [month(0)], realtime_start=month(1)),
    *make_series([5.5], [month(0)], realtime_start=month(3)),
    *make_series([6.0], [month(1)], realtime_start=month(2)),
    *make_series([None], [month(1)], realtime_start=month(4)),
]


def load(spark, **values_by_series):
    rows = [
        row
        for series_id, values in values_by_series.items()
        for row in make_series(values, series_id=series_id)
    ]
    return create_df(spark, RAW_OBSERVATIONS, rows)


def test_only_changed_values_count_as_revisions(spark):
    prior_df = load(
        spark, blank=[1, None], gone=[1], many=range(12), one=[3.7, 3.9], same=[1, 2]
    )
    current_df = load(
        spark,
        blank=[None, 2],
        many=range(5, 17),
        new=[1],
        one=[3.7, 3.8],
        same=[1, 2, 3],
    )
    summary = collect_columns(compare_loads(prior_df, current_df), "series_id")
    assert summary["series_id"] == ["blank", "many", "new", "one", "same"]
    assert summary["revision_count"] == [0, 12, 0, 1, 0]
    assert summary["max_absolute_change"] == pytest.approx([0, 5, None, 0.1, 0])
    assert [detail["date"] for detail in summary["details"][1]] == [
        month(n) for n in range(10)
    ]


def test_empty_loads_have_no_revisions(spark):
    assert compare_loads(load(spark), load(spark)).isEmpty()


def test_version_history_deduplicates_only_consecutive_values(spark):
    releases = enumerate([1, 1, None, None, 1])
    rows = [
        row
        for n, value in releases
        for row in make_series([value], realtime_start=month(n))
    ]
    history = collect_columns(
        build_version_history(vintages(create_df(spark, RAW_OBSERVATIONS, rows))),
        "version",
    )
    assert history["value"] == [1, None, 1]
    assert history["valid_to"] == [date(2020, 2, 29), date(2020, 4, 30), None]


def test_merge_ignores_older_vintages_and_is_idempotent(spark, tmp_path):
    target_table = merged_values(spark, str(tmp_path))
    merge_observations(target_table, load(spark, JOBLESS=[1, 2, 3, 4]))
    incoming_rows = make_series([2, None, 5], [month(1), month(2), month(4)])
    source_df = create_df(
        spark, RAW_OBSERVATIONS, make_series([9], realtime_start=None) + incoming_rows
    )
    with rows_written(tmp_path) as written_counts:
        first_run, second_run = (
            collect_columns(merge_observations(target_table, source_df), "date")
            for _ in "12"
        )
    assert written_counts == {"merged_values": 2}
    assert first_run["action"] == [
        "outdated",
        "confirmed",
        "revised",
        "untouched",
        "inserted",
    ]
    assert first_run["value"] == [1, 2, None, 4, 5]
    assert (second_run["value"], second_run["realtime_start"]) == (
        first_run["value"],
        first_run["realtime_start"],
    )


def test_loan_features_use_only_values_published_before_origination(spark):
    expected = {
        date(2020, 2, 1): None,
        date(2020, 2, 2): 5.0,
        date(2020, 3, 2): 6.0,
        date(2020, 5, 1): 6.0,
        date(2020, 5, 2): 5.5,
        None: None,
    }
    loans_df = create_df(spark, LOANS, [(n, 1, day) for n, day in enumerate(expected)])
    raw_df = create_df(spark, RAW_OBSERVATIONS, RELEASES)
    registry_rows = [make_registry_row()]
    features_df = with_loan_features(
        loans_df, raw_df, create_df(spark, SERIES_REGISTRY, registry_rows)
    )
    assert collect_columns(features_df, "loan_id")["unemployment_rate"] == list(
        expected.values()
    )


def test_reads_features_by_date_with_partition_pruning(spark, tmp_path):
    write_table(tmp_path, "raw_observations", RELEASES)
    write_table(tmp_path, "series_registry", [make_registry_row()])
    feature_store_monthly(
        spark, str(tmp_path), str(tmp_path / "out"), first=date(2019, 1, 31)
    )
    features_df = read_features(spark, str(tmp_path / "out"), date(2020, 5, 31))
    (row,) = collect_rows(features_df)
    assert (row["unemployment_rate"], row["unemployment_date"]) == (5.5, month(0))
    assert re.search(r"PartitionFilters: [^]]*year#\d+ = 2020", plan_of(features_df))
