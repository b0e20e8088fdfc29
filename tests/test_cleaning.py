"""Tests for the cleaning rules, using series small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from macroloom.operators.changes import add_changes
from macroloom.operators.gaps import find_gap_ranges
from macroloom.plans.layers.cleaning import (
    CleaningRules,
    clean,
    clean_raw_folder,
    incremental_clean,
)
from macroloom.schemas import CLEANED_OBSERVATIONS, RAW_OBSERVATIONS
from macroloom.sources.tables import VersionedTable
from tests.comparison import assert_same_rows
from tests.helpers import (
    NOON,
    collect_columns,
    create_df,
    month,
    collect_rows,
    rows_written,
    make_series,
    write_table,
)

JANUARY = [month(0)]
WEEK = [date(2024, 1, day) for day in (1, 2, 4, 5, 8)]
QUARTERS = [date(2020, 1, 1), date(2020, 5, 17), date(2020, 10, 1)]
ZERO_BASE_VALUES = [0, 0, 5, None, 6, -2, 3, 0, -1]

CASES = {
    "revised": make_series([3.9], JANUARY, realtime_start=month(5))
    + make_series([3.7], JANUARY),
    "undated vintage": make_series([9], JANUARY, realtime_start=None)
    + make_series([1], JANUARY),
    "refetched": make_series([9], JANUARY)
    + make_series([1], JANUARY, fetched_at=NOON + timedelta(1)),
    "withdrawn": make_series([9], JANUARY)
    + make_series([math.nan], JANUARY, realtime_start=month(1)),
    "short": make_series([100, 102, 104]),
    "calm": make_series([3.5, 3.6, 3.8, 4.0, 3.7] * 8),
    "spike": make_series([3.5] * 20 + [99]),
    "constant": make_series([0.1] * 20),
    "no march": make_series([1, 2, 6, 7], [month(n) for n in (0, 1, 3, 4)]),
    "no wednesday": make_series(range(5), WEEK, frequency="d"),
    "off calendar": make_series(range(3), QUARTERS, frequency="q"),
    "weekly": make_series(range(3), QUARTERS, frequency="w"),
    "annual": make_series([2, 3, 4], [month(0), month(12), month(36)], frequency="a"),
    "from zero": make_series(ZERO_BASE_VALUES),
    "huge start": make_series([3e20] + [0.1, 0.2] * 7),
    "huge filler": make_series([1e30] + [2e13] * 20),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    """Clean all cases in one DataFrame, which also verifies that series are processed independently."""
    raw_rows = [
        row | {"series_id": name} for name, rows in CASES.items() for row in rows
    ]
    rows = collect_rows(
        clean(create_df(spark, RAW_OBSERVATIONS, raw_rows * 2)), "series_id", "date"
    )
    grouped = (
        (name, list(group))
        for name, group in groupby(rows, lambda row: row["series_id"])
    )
    return {
        name: {key: [row[key] for row in group] for key in group[0]}
        for name, group in grouped
    }


@pytest.mark.parametrize(
    ("case", "column", "expected"),
    [
        ("revised", "value", [3.9]),
        ("undated vintage", "value", [1]),
        ("refetched", "value", [1]),
        ("withdrawn", "value", [None]),
        ("short", "value", [100, 102, 104]),
        ("short", "anomaly_zscore", [None] * 3),
        ("short", "value_mom_change", [None, 0.02, 2 / 102]),
        ("short", "value_rolling_12m", [None, None, 102]),
        ("calm", "is_anomaly", [False] * 40),
        ("calm", "is_gap", [False] * 40),
        ("spike", "is_anomaly", [False] * 20 + [True]),
        ("spike", "anomaly_zscore", [21**-0.5] * 20 + [20 * 21**-0.5]),
        ("constant", "anomaly_zscore", [None] * 20),
        ("constant", "is_anomaly", [False] * 20),
        ("no march", "value", [1, 2, None, 6, 7]),
        ("no march", "is_gap", [False, False, True, False, False]),
        ("no march", "is_anomaly", [False] * 5),
        ("no march", "category", ["labor"] * 5),
        ("no march", "realtime_start", [month(0), month(1), None, month(3), month(4)]),
        ("no march", "value_mom_change", [None, 1, None, None, 1 / 6]),
        ("no march", "value_rolling_12m", [None, None, None, 3, 4]),
        ("no wednesday", "date", sorted([*WEEK, date(2024, 1, 3)])),
        ("off calendar", "is_gap", [False, True, False, True, False]),
        ("weekly", "date", QUARTERS),
        ("annual", "value_yoy_change", [None, 0.5, None, None]),
        (
            "from zero",
            "value_mom_change",
            [None, None, math.inf, None, None, -4 / 3, -2.5, -1, -math.inf],
        ),
    ],
)
def test_cleaned_column_matches_expected(cleaned, case, column, expected):
    assert cleaned[case][column] == pytest.approx(expected)


def test_outlier_does_not_affect_rolling_means_outside_its_window(cleaned):
    assert cleaned["huge start"]["value_rolling_12m"][12:] == pytest.approx(
        [0.15] * 3, abs=1e-14
    )
    assert cleaned["huge filler"]["value_rolling_12m"][12:] == [2e13] * 9


def test_long_daily_series_matches_pandas(spark):
    rng = np.random.default_rng(3)
    dates = pd.bdate_range("2020-01-01", periods=900)
    values = pd.Series(rng.lognormal(15, 2, 900), dates).where(rng.random(900) > 0.1)
    values = values[values.first_valid_index() : values.last_valid_index()]
    non_null = values.dropna()
    raw_df = create_df(
        spark,
        RAW_OBSERVATIONS,
        make_series(non_null, list(non_null.index.date), frequency="d"),
    )
    result = clean(raw_df).toPandas().sort_values("date")
    expected = {
        "anomaly_zscore": (values - values.mean()).abs() / values.std(),
        "value_yoy_change": values / values.shift(252) - 1,
        "value_rolling_12m": values.rolling(252, min_periods=3).mean(),
    }
    for name, column in expected.items():
        np.testing.assert_allclose(result[name], column, rtol=1e-11)


def test_applies_custom_cleaning_rules(spark):
    raw_df = create_df(
        spark, RAW_OBSERVATIONS, make_series([0, 1, 2, 1, 9], WEEK, frequency="d")
    )
    rules = CleaningRules(
        1.5, 5, [date(2024, 1, 2), date(2024, 1, 3)], infinite_growth=False
    )
    result = collect_columns(clean(raw_df, rules=rules), "date")
    assert result["date"] == WEEK
    assert result["is_anomaly"] == [False] * 4 + [True]
    assert result["value_mom_change"] == [None, None, 1, -0.5, 8]


def test_add_changes_supports_custom_partition_keys(spark):
    values = [1, None, 3, 4, None, None, None]
    rows = [
        (town, month(3 * n), value, "q")
        for town in "AB"
        for n, value in enumerate(values)
    ]
    df = create_df(
        spark, "town string, date date, value double, frequency string", rows
    )
    means = collect_columns(add_changes(df, ["town"]), "town", "date")[
        "value_rolling_12m"
    ]
    assert means == pytest.approx([None, None, None, 8 / 3, None, None, None] * 2)


def test_off_calendar_date_does_not_split_gap_range(spark):
    (gap,) = collect_rows(
        find_gap_ranges(create_df(spark, RAW_OBSERVATIONS, CASES["off calendar"]))
    )
    assert (gap["gap_start"], gap["gap_end"], gap["n_missing"]) == (
        month(3),
        month(6),
        2,
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="Missing columns .*: date, realtime_end"):
        clean(
            create_df(spark, RAW_OBSERVATIONS, make_series([1])).drop(
                "date", "realtime_end"
            )
        )


def test_empty_directory_returns_empty_dataframe(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    result_df = clean_raw_folder(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert result_df.columns == CLEANED_OBSERVATIONS.names
    assert result_df.isEmpty()


def test_reports_corrupt_files_and_invalid_rows_without_failing(
    spark, tmp_path, caplog
):
    write_table(tmp_path, "raw_observations", CASES["no march"])
    write_table(
        tmp_path, "raw_observations", make_series([1], [None], series_id="UNDATED")
    )
    raw_dir = tmp_path / "raw_observations.parquet"
    # These files are intentionally corrupt; the last one still has a valid footer.
    content = next(raw_dir.iterdir()).read_bytes()
    (raw_dir / "_ignored.parquet").write_text("no Parquet")
    (raw_dir / "broken.parquet").write_text("no Parquet")
    (raw_dir / "bad pages.parquet").write_bytes(content[:4] + bytes(60) + content[64:])
    assert clean_raw_folder(spark, str(raw_dir), str(tmp_path / "out")).count() == 5
    assert "2 files are unreadable" in caplog.text
    report = collect_columns(read_cleaning_report(spark, tmp_path), "series_id", "file")
    assert [path and path.rpartition("/")[2] for path in report.pop("file")] == [
        *[None, None],
        *["bad pages.parquet", "broken.parquet"],
    ]
    assert all(report.pop("error")[2:])
    assert {name: column[:2] for name, column in report.items()} == {
        "series_id": ["JOBLESS", "UNDATED"],
        "status": ["cleaned", "cleaned"],
        "n_bad": [0, 0],
        "n_rows": [5, 0],
        "n_values": [4, 0],
        "n_anomalies": [0, 0],
        "n_gaps": [1, 0],
        "n_unusable": [0, 1],
    }


def read_cleaning_report(spark, data_dir):
    return VersionedTable(spark, str(data_dir / "out/cleaning_report")).read()


def run_cleaning(spark, data_dir):
    """Clean the raw observations in ``data_dir`` and return each series' status and values."""
    raw_dir = str(data_dir / "raw_observations.parquet")
    rows = collect_rows(clean_raw_folder(spark, raw_dir, str(data_dir / "out")), "date")
    report_df = (
        read_cleaning_report(spark, data_dir)
        .where("series_id IS NOT NULL")
        .select("series_id", "status")
    )
    return {
        series_id: (
            status,
            [row["value"] for row in rows if row["series_id"] == series_id],
        )
        for series_id, status in report_df.collect()
    }


@pytest.mark.parametrize(
    ("damaged_column", "bystander"),
    [("value", ("cleaned", [5, 6])), ("series_id", ("held", [5]))],
)
def test_corrupt_file_does_not_restore_stale_vintages_or_create_false_gaps(
    spark, tmp_path, damaged_column, bystander
):
    newer_rows = make_series([9, 2, 3], realtime_start=month(8)) + make_series(
        [7], series_id="ONLY HERE"
    )
    write_table(tmp_path, "raw_observations", newer_rows)
    (path,) = (tmp_path / "raw_observations.parquet").iterdir()
    older_rows = make_series([1, 4], [month(0), month(3)]) + make_series(
        [5], series_id="OTHER"
    )
    write_table(tmp_path, "raw_observations", older_rows)
    run_cleaning(spark, tmp_path)

    # Intentionally corrupt one column chunk in the file.
    chunk = (
        pq.read_metadata(path)
        .row_group(0)
        .column(RAW_OBSERVATIONS.names.index(damaged_column))
    )
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset)
        file.write(bytes(chunk.total_compressed_size))
    next_batch = make_series([6], [month(1)], series_id="OTHER") + make_series(
        [8], series_id="NEW"
    )
    write_table(tmp_path, "raw_observations", next_batch)
    assert run_cleaning(spark, tmp_path) == {
        "JOBLESS": ("failed", [9, 2, 3, 4]),
        "ONLY HERE": ("failed", [7]),
        "OTHER": bystander,
        "NEW": ("cleaned", [8]),
    }


def test_coerces_external_files_and_fails_only_series_with_invalid_date(
    spark, tmp_path
):
    write_table(
        tmp_path,
        "raw_observations",
        make_series([1]) + make_series([1], series_id="BAD"),
    )
    raw_dir = tmp_path / "raw_observations.parquet"
    run_cleaning(spark, tmp_path)
    pandas_df = pd.DataFrame(
        make_series([2], [pd.Timestamp("2020-02-01")], realtime_end=pd.NaT)
    )
    pandas_df.to_parquet(raw_dir / "pandas.parquet")
    string_rows = make_series(
        [" 3e0 ", "n/a", "5"], ["2020-03-01", "2020-04-01", None], realtime_end="soon"
    )
    string_rows += make_series(
        ["2", "3"], ["2020-02-01", "2020-02-30"], series_id="BAD"
    )
    pd.DataFrame(string_rows).to_parquet(raw_dir / "texts.parquet")
    assert run_cleaning(spark, tmp_path) == {
        "JOBLESS": ("cleaned", [1, 2, 3, None]),
        "BAD": ("failed", [1]),
    }
    cleaned_df = clean(spark.createDataFrame(pd.DataFrame(string_rows[:2])))
    assert collect_columns(cleaned_df, "date")["value"] == [3, None]


def test_raises_without_writing_cleaned_table_when_all_files_are_corrupt(
    spark, tmp_path
):
    (tmp_path / "raw").mkdir()
    # This file is intentionally corrupt.
    (tmp_path / "raw/broken.parquet").write_text("no Parquet")
    with pytest.raises(FileNotFoundError, match="No readable file"):
        clean_raw_folder(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert not VersionedTable(spark, str(tmp_path / "out/cleaned")).exists()


def test_incremental_clean_reprocesses_only_affected_series(spark, tmp_path):
    def run_incremental():
        return incremental_clean(spark, str(tmp_path), str(tmp_path / "out"))

    old_fetch_time = {"fetched_at": datetime(2021, 1, 1, tzinfo=UTC)}
    unchanged_rows = [
        row for n in range(98) for row in make_series([5] * 5, series_id=f"QUIET {n}")
    ]
    initial_load = (
        CASES["no march"] + make_series([5], series_id="LATE") + unchanged_rows
    )
    write_table(
        tmp_path, "raw_observations", [row | old_fetch_time for row in initial_load]
    )
    assert run_incremental().where("is_gap AND NOT refreshed").count() == 1

    backdated_rows = make_series([6], [month(1)], series_id="LATE", **old_fetch_time)
    write_table(
        tmp_path, "raw_observations", make_series([4], [month(2)]) + backdated_rows
    )
    with rows_written(tmp_path / "out") as write_counts:
        updated_df = run_incremental()
        rerun_df = run_incremental()
    assert write_counts == {"cleaned": 7, "applied_files": 1}
    result = collect_columns(updated_df.where("refreshed"), "series_id", "date")
    assert result["value"] == [1, 2, 4, 6, 7, 5, 6]
    assert_same_rows(rerun_df, updated_df)
    raw_df = spark.read.parquet(str(tmp_path / "raw_observations.parquet"))
    assert_same_rows(updated_df.drop("refreshed"), clean(raw_df))
