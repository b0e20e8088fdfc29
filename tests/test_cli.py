"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

import macroloom
from macroloom.cli import build_parser, run, get_job_summary
from macroloom.jobs import JOBS
from tests.helpers import collect_columns, make_series, write_table


def test_every_job_is_documented_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = (
        Path(macroloom.__file__).parents[1].joinpath("README.md").read_text("utf-8")
    )
    for name, job in JOBS.items():
        assert name in help_text
        assert get_job_summary(job) in help_text
        assert f"`{name}`" in readme


def test_missing_data_dir_option_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["economic_dashboard"])
    assert "--data-dir" in capsys.readouterr().err


def test_passes_date_list_to_job_and_saves_result(spark, tmp_path):
    write_table(tmp_path, "raw_observations", make_series([1, 2]))
    args = [
        "snapshot_as_of",
        "--data-dir",
        str(tmp_path),
        "--save",
        str(tmp_path / "result"),
    ]
    run(spark, build_parser().parse_args([*args, "--days", "2019-01-01", "2020-01-15"]))
    saved = collect_columns(spark.read.parquet(str(tmp_path / "result")))
    assert (saved["as_of"], saved["value"]) == ([date(2020, 1, 15)], [1])


def test_exposes_settings_as_options_and_prints_result(spark, tmp_path, capsys):
    write_table(tmp_path, "raw_observations", make_series([0, 2]))
    args = ["clean_observations", "--data-dir", str(tmp_path), "--no-infinite-growth"]
    run(spark, build_parser().parse_args(args))
    stdout = capsys.readouterr().out
    assert "JOBLESS" in stdout
    assert "Infinity" not in stdout
