"""Disk usage, shuffles and task sizing on inputs that are treated as large."""

from __future__ import annotations

import re
import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from macroloom import session
from macroloom.jobs import JOBS
from macroloom.operators import vintages
from macroloom.operators.monthly import monthly_values
from macroloom.plans.layers import cleaning, export
from macroloom.schemas import CLEANED_OBSERVATIONS, RAW_OBSERVATIONS
from macroloom.sources.inputs import TABLE_SCHEMAS, InputReader
from tests.comparison import assert_same_rows, run_sql_definition
from tests.helpers import (
    NOON,
    create_df,
    month,
    plan_of,
    make_registry_row,
    make_series,
    write_table,
)


@pytest.fixture
def large(spark):
    """Return a session with auto-broadcast disabled to exercise the large-input code paths."""
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return isolated_spark


@pytest.fixture
def data_dir(tmp_path):
    rows_by_table = {
        "raw_observations": make_series(range(1, 41)),
        "series_registry": [make_registry_row()],
    }
    for name in TABLE_SCHEMAS:
        write_table(tmp_path / "data", name, rows_by_table.get(name, []))
    return tmp_path / "data"


@pytest.fixture
def written(monkeypatch):
    """Capture the executed plan of every DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_import_leaves_no_intermediate_copy_of_raw_rows(
    large, data_dir, tmp_path, monkeypatch
):
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    output_dir = tmp_path / "out"
    report_df = cleaning.import_raw_files(
        large, f"{data_dir}/raw_observations.parquet", str(output_dir)
    )
    assert report_df.select("status", "n_rows").collect() == [("cleaned", 40)]
    assert not any("value" in df.columns for df in checkpointed_dfs)
    assert not list(output_dir.glob("_draft*"))


def get_folder_size(folder):
    return sum(path.stat().st_size for path in folder.iterdir())


SORTING_JOBS = [
    "seasonal_adjustment",
    "frequency_rollup",
    "forecast_backtest",
    "smoothing_forecast",
    "diffusion_index",
    "feature_store_monthly",
    "macro_indicators",
    "economic_dashboard",
    "report_extract",
    "monthly_panel",
    "mart_data_checks",
    "report_totals",
]


@pytest.mark.parametrize("job", SORTING_JOBS)
def test_partition_count_scales_with_archive_size(
    large, data_dir, written, monkeypatch, job
):
    task_bytes = get_folder_size(data_dir / "raw_observations.parquet") // 4
    monkeypatch.setattr(session, "TASK_BYTES", task_bytes)
    plans = plan_of(JOBS[job](large, str(data_dir))) + "".join(written)
    assert re.search(r"hashpartitioning\(series_id#\d+, 6\), REPARTITION_BY_NUM", plans)
    assert int(large.conf.get(session.SPLIT_SETTING)) == session.LARGEST_SPLIT


def polled(**columns):
    """Build rows for three dates fetched 30 times over two years, with a NaN in the latest fetch."""
    return [
        row | {"fetched_at": NOON - timedelta(days=25 * n)}
        for n in range(30)
        for row in make_series([n or float("nan"), n + 1, n + 2], **columns)
    ]


def test_only_hot_series_are_deduplicated_before_repartitioning(large, monkeypatch):
    monkeypatch.setattr(vintages, "HOT_ROWS", 50)
    rows = polled(series_id="HOT") + polled(series_id=None) + polled()[:12]
    repartitioned_df = vintages.repartition_by_series(
        create_df(large, RAW_OBSERVATIONS, rows)
    )
    row_counts = dict(repartitioned_df.groupBy("series_id").count().collect())
    assert row_counts == {"HOT": 3, None: 3, "JOBLESS": 12}


def test_cleaned_table_reads_current_rows_without_window_function(large, tmp_path):
    table = cleaning.get_cleaned_table(large, str(tmp_path / "cleaned"))
    for load_index, series_ids in enumerate(["ABC", "BC", "CD"]):
        rows = [
            row
            for series_id in series_ids
            for row in make_series([load_index], series_id=series_id)
        ]
        table.upsert(create_df(large, CLEANED_OBSERVATIONS, rows))
    current_df = table.read().select("series_id", "value")
    assert sorted(current_df.collect()) == [("A", 0), ("B", 1), ("C", 2), ("D", 2)]
    assert "Window" not in plan_of(current_df)


HOT_SERIES_JOBS = [
    "incremental_clean",
    "export_plain_dataset",
    "dashboard_changes",
]


@pytest.mark.parametrize("job", HOT_SERIES_JOBS)
def test_hot_series_deduplication_preserves_results(large, data_dir, monkeypatch, job):
    monkeypatch.setattr(vintages, "HOT_ROWS", 50)
    write_table(data_dir, "raw_observations", polled(series_id="HOT"))
    write_table(data_dir, "series_registry", [make_registry_row("HOT", economy_id=2)])
    assert_same_rows(
        JOBS[job](large, str(data_dir)), run_sql_definition(job, str(data_dir))
    )


def test_export_shuffles_archive_once(large, data_dir, tmp_path, written, monkeypatch):
    monkeypatch.setattr(export, "ROWS_PER_WRITER", 10)
    changes_df = export.export_current(
        InputReader(large, str(data_dir)).raw, str(tmp_path / "export")
    )
    assert sorted(row.n_changed for row in changes_df.collect()) == [4, 12, 12, 12]
    assert [plan.count("Exchange") for plan in written] == [1]


def test_export_diff_detects_swapped_nulls_duplicates_and_missing_rows(large):
    rows = make_series(range(6), [month(n) for n in (0, 1, 12, 24, 25, 36)])
    swapped_null_row = rows[0] | {
        "realtime_start": None,
        "realtime_end": rows[0]["realtime_start"],
    }
    existing_rows = [swapped_null_row, rows[1], *[rows[2]] * 3, rows[3], rows[5]]
    dfs = (
        create_df(large, RAW_OBSERVATIONS, records) for records in (rows, existing_rows)
    )
    changes = {
        partition[:4]: n for partition, n in export.diff_partitions(*dfs).collect()
    }
    assert changes == {"2020": 1, "2021": 0, "2022": 1}


STORING_JOBS = [
    "clean_observations",
    "stage_observations",
    "load_warehouse_table",
]


@pytest.mark.parametrize("job", STORING_JOBS)
def test_cleaned_rows_are_shuffled_once_and_zstd_compressed(
    large, data_dir, tmp_path, written, job
):
    JOBS[job](
        large, str(data_dir), str(output_dir := tmp_path / f"trial-{uuid.uuid4().hex}")
    )
    assert written[0].count("Exchange") == 1
    footers = [pq.read_metadata(path) for path in output_dir.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def write_aligned_series_archive(spark, folder):
    """Write an archive of six series that share the same 20,000 dates and irregular fetch times."""
    df = spark.range(120_000).selectExpr(
        "concat('S', id div 20000) AS series_id",
        "date_from_unix_date(int(id % 20000)) AS date",
        "1D AS value",
        "timestamp_micros(pmod(xxhash64(id % 20000), 1000000000000000)) AS fetched_at",
        "'yield' AS category",
        "'d' AS frequency",
    )
    df.write.parquet(f"{folder}/raw_observations.parquet")
    return str(folder)


def bytes_per_fetch_time(folder):
    column_index = CLEANED_OBSERVATIONS.names.index("fetched_at")
    footers = [pq.read_metadata(path) for path in folder.rglob("*.parquet")]
    compressed_bytes = sum(
        footer.row_group(0).column(column_index).total_compressed_size
        for footer in footers
    )
    return compressed_bytes / sum(footer.num_rows for footer in footers)


def test_staging_compresses_repeated_fetch_times(large, tmp_path):
    output_dir = tmp_path / f"trial-{uuid.uuid4().hex}"
    staged_df = JOBS["stage_observations"](
        large, write_aligned_series_archive(large, tmp_path), str(output_dir)
    )
    assert staged_df.count() == 120_000
    assert bytes_per_fetch_time(output_dir / "warehouse") < 4


def test_cleaned_and_warehouse_tables_compress_repeated_fetch_times(large, tmp_path):
    output_dir = tmp_path / f"trial-{uuid.uuid4().hex}"
    summary_df = JOBS["load_warehouse_table"](
        large, write_aligned_series_archive(large, tmp_path), str(output_dir)
    )
    assert summary_df.select("n_series", "n_rows").collect() == [(6, 120_000)]
    assert all(
        bytes_per_fetch_time(output_dir / layer) < 4
        for layer in ("cleaned", "warehouse")
    )


def test_both_marts_share_one_archive_shuffle(large, data_dir):
    plan = plan_of(JOBS["dashboard_changes"](large, str(data_dir)))
    below_registry_join = plan.partition("FileScan")[0].rpartition("Join [series_id")[2]
    assert below_registry_join.count("Exchange") == 1


@pytest.mark.parametrize("given", [2**20, 2**30])
def test_duplicate_checks_cap_split_size_and_preserve_lower_setting(
    large, data_dir, given
):
    large.conf.set(session.SPLIT_SETTING, given)
    JOBS["raw_data_checks"](large, str(data_dir))
    assert int(large.conf.get(session.SPLIT_SETTING)) == min(
        given, session.LARGEST_SPLIT
    )


MONTHLY_JOBS = [
    "forecast_backtest",
    "smoothing_forecast",
    "diffusion_index",
]


@pytest.mark.parametrize("job", MONTHLY_JOBS)
def test_monthly_values_are_selected_within_size_bounded_partitions(
    large, data_dir, job
):
    plan = plan_of(JOBS[job](large, str(data_dir)))
    assert not re.search(r"hashpartitioning\(series_id#\d+, date#", plan)
    assert "partial_max" not in plan.partition("REPARTITION_BY_NUM")[2]


def test_hot_series_deduplication_preserves_monthly_values(large, monkeypatch):
    monkeypatch.setattr(vintages, "HOT_ROWS", 50)
    raw_df = create_df(large, RAW_OBSERVATIONS, polled(series_id="HOT") + polled()[:12])
    values = monthly_values(raw_df).select("series_id", "month", "value").collect()
    assert sorted(values) == [
        (series_id, month(n), n) for series_id in ("HOT", "JOBLESS") for n in (1, 2)
    ]


def get_economy_shuffles(plan):
    """Return the extra keys, partition count and origin of each economy_id shuffle above the first scan."""
    pattern = r"hashpartitioning\(economy_id#\d+L, (.*)\), (\w+)"
    return re.findall(pattern, plan.partition("FileScan")[0])


MART_JOBS = [
    "macro_indicators",
    "economic_dashboard",
    "mart_data_checks",
    "report_totals",
]


@pytest.mark.parametrize("job", MART_JOBS)
def test_mart_is_shuffled_once_by_economy_into_size_bounded_partitions(
    large, data_dir, written, monkeypatch, job
):
    task_bytes = get_folder_size(data_dir / "raw_observations.parquet") // 4
    monkeypatch.setattr(session, "TASK_BYTES", task_bytes)
    result_df = JOBS[job](large, str(data_dir))
    plan = "".join(written) + plan_of(result_df)
    assert get_economy_shuffles(plan) == [("6", "REPARTITION_BY_NUM")]


STORED_MART_READERS = [
    "report_extract",
    "mart_data_checks",
    "report_totals",
]


@pytest.mark.parametrize("job", STORED_MART_READERS)
def test_partition_count_scales_with_stored_mart_size(
    large, data_dir, tmp_path, monkeypatch, job
):
    output_dir = tmp_path / f"trial-{uuid.uuid4().hex}"
    JOBS[job](large, str(data_dir), str(output_dir))
    task_bytes = sum(path.stat().st_size for path in output_dir.rglob("*.parquet")) // 4
    monkeypatch.setattr(session, "TASK_BYTES", task_bytes)
    plan = plan_of(JOBS[job](large, str(data_dir), str(output_dir)))
    assert get_economy_shuffles(plan) == [("6", "REPARTITION_BY_NUM")]


def test_both_duplicate_checks_share_one_size_bounded_shuffle(
    large, data_dir, monkeypatch
):
    task_bytes = get_folder_size(data_dir / "raw_observations.parquet") // 4
    monkeypatch.setattr(session, "TASK_BYTES", task_bytes)
    plan = plan_of(JOBS["raw_data_checks"](large, str(data_dir)))
    assert not re.search(r"hashpartitioning\(series_id#\d+, date#", plan)
    assert plan.count(", 6), REPARTITION_BY_NUM") == 1


def test_duplicates_are_counted_in_hot_and_regular_series(large, data_dir, monkeypatch):
    monkeypatch.setattr(vintages, "HOT_ROWS", 50)
    write_table(
        data_dir, "raw_observations", 2 * polled(series_id="HOT") + 3 * polled()[:12]
    )
    checks_df = JOBS["raw_data_checks"](large, str(data_dir))
    failure_counts = dict(checks_df.drop("passed").collect())
    # The data_dir fixture already wrote one row for each of the regular series' three dates.
    assert (failure_counts["repeated_row"], failure_counts["repeated_date"]) == (
        90 + 24,
        177 + 36,
    )
    assert_same_rows(checks_df, run_sql_definition("raw_data_checks", str(data_dir)))
