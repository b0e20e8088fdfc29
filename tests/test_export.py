"""Tests for the plain Parquet export, read back without Spark."""

from __future__ import annotations

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from macroloom.plans.layers.export import export_plain_dataset
from macroloom.sources.files import HadoopFileSystem
from tests.helpers import month, make_series, write_table


def test_export_rewrites_only_changed_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    export_dir = tmp_path / "export"
    old_fetch_time = {"fetched_at": datetime(2022, 1, 1, tzinfo=UTC)}

    def read_exported_rows():
        return sorted(
            (row["category"], row["value"])
            for row in pq.read_table(export_dir).to_pylist()
        )

    initial_load = make_series([1, 2], [month(0), month(12)]) + make_series(
        [3], series_id="B", category="Labor "
    )
    write_table(
        tmp_path, "raw_observations", [row | old_fetch_time for row in initial_load]
    )
    write_table(tmp_path, "raw_observations", make_series([4], [month(13)]))
    partitions_df = export_plain_dataset(spark, str(tmp_path), str(export_dir))
    assert sorted(map(tuple, partitions_df.collect())) == [
        ("Labor ", 2020, 1, 1, 1, 0, False),
        ("labor", 2020, 1, 1, 1, 0, False),
        ("labor", 2021, 1, 2, 2, 1, True),
    ]
    unchanged_files = set(export_dir.glob("section=2021*/*"))

    def fail_before_partition_commit(
        fs, source, target, original_move=HadoopFileSystem.put_in_place
    ):
        if "_draft" in source:
            raise ConnectionError
        original_move(fs, source, target)

    # Series B moves to another category, leaving its old partition empty.
    write_table(tmp_path, "raw_observations", make_series([5], series_id="B"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopFileSystem, "put_in_place", fail_before_partition_commit)
        export_plain_dataset(spark, str(tmp_path), str(export_dir))
    assert export_plain_dataset(spark, str(tmp_path), str(export_dir)).count() == 2
    assert read_exported_rows() == [
        ("labor", 1),
        ("labor", 2),
        ("labor", 4),
        ("labor", 5),
    ]
    assert (
        unchanged_files == set(export_dir.glob("section=2021*/*"))
        and len(list(export_dir.iterdir())) == 2
    )
