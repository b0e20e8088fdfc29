"""Table writes are atomic, and the warehouse stays in sync with the underlying tables."""

from __future__ import annotations

import json
from datetime import timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from macroloom.jobs import JOBS
from macroloom.plans.layers.staging import (
    export_table,
    load_cleaned_folder,
    publish_staging,
)
from macroloom.schemas import CLEANED_OBSERVATIONS, LONG, TIMESTAMP, struct_of
from macroloom.session import get_shared_dir, run_concurrently
from macroloom.sources import tables
from macroloom.sources.files import HadoopFileSystem
from macroloom.sources.tables import AppendOnlyTable, VersionedTable, overwrite_table
from macroloom.sources.warehouse import Warehouse
from tests.helpers import (
    NOON,
    collect_columns,
    create_df,
    make_registry_row,
    rows_written,
    make_series,
    write_table,
)

PAIR_SCHEMA = struct_of(id=LONG, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), PAIR_SCHEMA, ["id"])


def pairs(df):
    return sorted(map(tuple, df.collect()))


def test_unwritten_table_reads_as_empty(table):
    assert not table.exists()
    assert pairs(table.read()) == []


@pytest.mark.parametrize("write", [VersionedTable.replace, VersionedTable.upsert])
def test_failed_write_preserves_existing_rows(spark, table, write):
    table.replace(create_df(spark, PAIR_SCHEMA, [(1, 1)]))
    failing_df = spark.range(9).selectExpr(
        "id", "if(id < 8, 0, raise_error('stopped')) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        write(table, failing_df)
    assert pairs(VersionedTable(spark, table.path).read()) == [(1, 1)]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table, tmp_path):
    table.replace(create_df(spark, PAIR_SCHEMA, [(1, 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id", "value"))
    assert pairs(table.read()) == pairs(spark.table(table.catalog_name)) == [(11, 1)]
    assert pairs(snapshot_df) == [(1, 1)]
    assert pq.read_table(tmp_path / "a table/version=2")["id"].to_pylist() == [11]


def test_upsert_writes_only_incoming_rows_and_updates_catalog(spark, table, tmp_path):
    table.upsert(create_df(spark, PAIR_SCHEMA, [(1, 1), (1, 2), (2, 3)]))
    with rows_written(tmp_path) as row_counts:
        table.upsert(create_df(spark, PAIR_SCHEMA, [(1, 7)]))
        table.upsert(create_df(spark, PAIR_SCHEMA, []))
    assert row_counts == {"a table": 1} and table.n_loads == 2
    assert (
        pairs(table.read())
        == pairs(spark.table(table.catalog_name))
        == [(1, 7), (2, 3)]
    )


def test_exceeding_max_loads_compacts_into_new_version(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LOADS", 2)
    for value in range(3):
        table.upsert(create_df(spark, PAIR_SCHEMA, [(value % 2, value)]))
    assert (table.version, table.n_loads) == (2, 2)
    assert pairs(spark.table(table.catalog_name)) == [(0, 2), (1, 1)]


def test_append_skips_existing_keys_and_read_filters_by_period(spark, tmp_path):
    schema = struct_of(id=LONG, seen_at=TIMESTAMP)
    log = AppendOnlyTable(spark, str(tmp_path / "log"), schema, "seen_at")
    with rows_written(tmp_path) as row_counts:
        for n in (0, 3, 4, 4):
            rows = [(key, NOON + timedelta(key // 2)) for key in range(n)]
            log.append_new(create_df(spark, schema, rows), ["id"])
    assert row_counts == {"log": 4}
    assert collect_columns(spark.table(log.catalog_name), "id")["id"] == [0, 1, 2, 3]
    assert collect_columns(log.read(log.periods()[1:]), "id")["id"] == [2, 3]


def test_trial_runs_and_reports_do_not_modify_published_mart(spark, tmp_path):
    for name, values in {"real": [4, 5, 6], "other": [9]}.items():
        write_table(tmp_path / name, "raw_observations", make_series(values))
        write_table(tmp_path / name, "series_registry", [make_registry_row()])
        write_table(tmp_path / name, "recession_periods", [])
        write_table(tmp_path / name, "api_responses", [])
    other_dirs = str(tmp_path / "other"), str(tmp_path / "other/out")
    JOBS["economic_dashboard"](spark, *other_dirs)
    JOBS["economic_dashboard"](
        spark, str(tmp_path / "real"), str(tmp_path / "real/out")
    )
    original_files = spark.table("marts.economic_dashboard").inputFiles()

    for job in ("report_extract", "economic_dashboard", "refresh_all_layers"):
        JOBS[job](spark, other_dirs[0])
    assert JOBS["report_extract"](spark, *other_dirs).count() == 1
    published_df = spark.table("marts.economic_dashboard")
    assert (published_df.inputFiles(), published_df.count()) == (original_files, 3)


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "note")
    fs.publish_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "second")
    assert fs.read_text(path) == "first"


def test_load_replaces_table_and_staging_view_reflects_it(spark, tmp_path):
    cleaned_dir = str(tmp_path / "cleaned")
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))

    def load(values):
        overwrite_table(
            create_df(spark, CLEANED_OBSERVATIONS, make_series(values)), cleaned_dir
        )
        load_cleaned_folder(spark, cleaned_dir, warehouse.root, "fresh_schema.cleaned")

    load([1, 2])
    publish_staging(warehouse, "fresh_schema.cleaned")
    load([7])
    assert collect_columns(spark.sql("SELECT value FROM staging.observations"))[
        "value"
    ] == [7]


def test_load_requires_cleaned_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="clean first"):
        load_cleaned_folder(spark, str(tmp_path / "absent"), str(tmp_path))


def test_replace_table_allows_schema_changes_but_rejects_managed_tables_and_invalid_names(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    renamed_df = spark.range(1).toDF("other")
    warehouse.replace_table("evolving.ours", spark.range(1))
    assert warehouse.replace_table("evolving.ours", renamed_df).columns == ["other"]
    spark.range(3).write.saveAsTable("evolving.theirs")
    with pytest.raises(ValueError, match="owns its files"):
        warehouse.replace_table("evolving.theirs", renamed_df)
    assert spark.table("evolving.theirs").count() == 3
    with pytest.raises(ValueError, match="schema.table"):
        warehouse.replace_table("a.b; DROP TABLE c", renamed_df)


def test_jdbc_export_overwrites_in_batches(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda _, *args, **kwargs: calls.append((*args, kwargs)),
    )
    Warehouse.in_output(spark, str(tmp_path)).replace_table(
        "exported.numbers", spark.range(1)
    )
    # The JDBC URL and user are dummy values.
    (tmp_path / "options.json").write_text(json.dumps({"user": "reader"}))
    export_table(
        spark, str(tmp_path), "jdbc:stub", "exported.numbers", tmp_path / "options.json"
    )
    expected_kwargs = {
        "mode": "overwrite",
        "properties": {"batchsize": "1000", "user": "reader"},
    }
    assert calls == [("jdbc:stub", "exported.numbers", expected_kwargs)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_raises_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]
